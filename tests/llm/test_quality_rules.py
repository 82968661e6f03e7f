import math
import random
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from castweave.llm.binomial import binomial_lower_tail
from castweave.llm.quality_rules import (
    RiskBudget,
    calibrate_slacks,
    apply_quality_rules,
)
from tests.builders import multiset, frame, rows
from tests.llm import brute_force
from tests.llm.builders import (
    EDGE_CASE_ROWS,
    documents,
    generate_graded_texts,
    labels,
    generate_text,
)

METRIC_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def exact_binomial_tail(events, trials, rate=Fraction(1, 20)):
    return float(
        sum(
            math.comb(trials, k) * rate**k * (1 - rate) ** (trials - k)
            for k in range(events + 1)
        )
    )


def test_metrics_match_brute_force_and_only_base_rules_apply_without_labels(spark):
    rng = random.Random(1)
    passage = generate_text(1, 15)
    fragments = ["a ", "b ", "#<|\n", "\n", " \r\n"]
    texts = [
        (i, "".join(rng.choices(fragments, [9, 3, 1, 1, 1], k=60))) for i in range(30)
    ]
    boundary_rows = [
        (40 + delta, f"{passage} {generate_text(2, 70 - delta)} {passage}")
        for delta in (0, 1)
    ]
    texts += [
        *boundary_rows,
        (42, generate_text(3, 19)),
        (43, generate_text(3, 20)),
        (44, "a " * 9),
        (45, "a " * 50_000),
        *EDGE_CASE_ROWS,
    ]
    result_rows = apply_quality_rules(
        documents(spark, texts), labels(spark, [])
    ).collect()
    assert multiset(
        *((row.doc_id, *(row[name] for name in METRIC_COLUMNS)) for row in result_rows)
    ) == multiset(
        *((doc_id, *brute_force.compute_text_metrics(text)) for doc_id, text in texts)
    )
    assert all(
        row.kept != row.base_failed and row.guarantee is None for row in result_rows
    )
    assert {row.doc_id for row in result_rows if row.kept} & {
        40,
        41,
        42,
        43,
        900,
        901,
    } == {40, 43}


def test_large_strata_get_own_guarantee_and_small_strata_are_pooled(spark, plans):
    graded_texts = generate_graded_texts(800)
    rare_languages = [None, "de", "fr", "es", "it", "pt", "nl"]
    texts = [
        (doc_id, text, "en" if doc_id < 1_500 else rare_languages[doc_id % 7])
        for doc_id, text, _ in graded_texts
    ]
    quality_labels = {doc_id: label for doc_id, _, label in graded_texts}
    result_df = apply_quality_rules(
        documents(spark, texts), labels(spark, list(quality_labels.items()))
    )
    result_rows = result_df.collect()
    assert {row.doc_id: int(row.kept) for row in result_rows} == quality_labels
    assert {(row.doc_id < 1_500, row.guarantee) for row in result_rows} == {
        (True, "stratum"),
        (False, "pool"),
    }
    assert plans.with_python(result_df) == []


def test_threshold_is_relaxed_until_corrected_binomial_test_passes(spark):
    # Rejecting at excess >= 1 would catch all bad documents, but also reject some good ones.
    def make_stratum_rows(name, n_good, n_at_risk):
        return (
            [((name,), 1, -8)] * (n_good - n_at_risk)
            + [((name,), 1, 3)] * n_at_risk
            + [((name,), 0, 3)] * 500
        )

    holdout = (
        make_stratum_rows("safe", 400, 10)
        + make_stratum_rows("risky", 400, 11)
        + make_stratum_rows("tiny", 10, 0)
    )
    assert exact_binomial_tail(10, 400) < 0.05 / 3 < exact_binomial_tail(11, 400) < 0.05
    schema = "stratum struct<name: string>, label int, excess int"
    slacks_df = calibrate_slacks(frame(spark, holdout, schema), RiskBudget())
    assert rows(slacks_df.select("stratum.name", "slack")) == multiset(
        ("safe", 0), ("risky", 3), (None, None)
    )


def test_binomial_tail_is_exact(spark):
    cases = [(0, 1), (0, 59), (1, 21), (21, 700), (170, 4_000)]
    counts_df = frame(spark, [*cases, (5, 100), (0, 0)], "events long, trials long")
    tails = [
        row[0]
        for row in counts_df.select(
            binomial_lower_tail(col("events"), col("trials"), 0.05)
        ).collect()
    ]
    assert tails == pytest.approx(
        [*(exact_binomial_tail(*case) for case in cases), 1, 1], rel=1e-9
    )


def test_empty_input_returns_no_rows(spark, no_documents):
    assert apply_quality_rules(no_documents, labels(spark, [(1, 1)])).count() == 0
