import numpy as np
import pytest
from pyspark.sql.functions import col

from castweave.llm.byte_network import ByteNetwork, chunk_text
from castweave.llm.quality_classifier import fit_quality_model, quality_score
from castweave.llm.training import SampleLimits, sample_examples
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_graded_texts,
    generate_junk_text,
    labels,
    generate_text,
)

GRADED_TEXTS = generate_graded_texts(400)


@pytest.fixture(scope="module")
def table(spark):
    return documents(spark, [*(row[:2] for row in GRADED_TEXTS), *EDGE_CASE_ROWS])


@pytest.fixture(scope="module")
def taught(spark):
    return labels(spark, [(doc_id, label) for doc_id, _, label in GRADED_TEXTS[:250]])


@pytest.fixture(scope="module")
def model(table, taught):
    return fit_quality_model(table, taught)


def test_classifies_held_out_texts_and_scores_edge_cases(table, model):
    scored_rows = table.select("doc_id", quality_score(model, col("text"))).collect()
    scores = dict(scored_rows)
    assert (
        np.mean(
            [
                (scores[doc_id] >= 0.3) == label
                for doc_id, _, label in GRADED_TEXTS[250:]
            ]
        )
        >= 0.98
    )
    assert len(scored_rows) == len(GRADED_TEXTS) + len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert scores[900] == scores[901]


def test_long_text_is_not_truncated_and_scores_are_batch_independent(model):
    short_text = generate_text(1, 40).encode()
    clean_score, junk_score, batched_score = model.probabilities(
        [LONG_TEXT.encode(), (LONG_TEXT + generate_junk_text(2)).encode(), short_text]
    )
    assert junk_score < clean_score
    assert batched_score == pytest.approx(model.probabilities([short_text])[0])


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork.untrained(rng, np.float64)
    texts = [generate_text(1, 60).encode(), generate_junk_text(3).encode()]
    targets = np.array([1, 0])
    for param in (network.weights, network.filter_bias):
        param += rng.normal(0, 0.1, param.shape)

    def perturb_and_compute_loss(param, delta):
        param += delta
        return -np.log(np.abs(1 - targets - network.probabilities(texts))).mean()

    for param, gradient in zip(
        network.parameters,
        network.gradients([chunk_text(text) for text in texts], targets),
    ):
        step = rng.normal(0, 1e-7, param.shape)
        assert perturb_and_compute_loss(param, step) - perturb_and_compute_loss(
            param, -step
        ) == pytest.approx((gradient * step).sum(), rel=1e-3)


def test_sample_is_bounded_order_independent_and_preserves_log_odds(table, taught):
    limits = SampleLimits(rows=20)
    first, second = (
        sample_examples(df, taught, "quality", limits)
        for df in (table, table.repartition(5))
    )
    assert first.texts == second.texts and np.bincount(first.labels).tolist() == [
        20,
        20,
    ]
    assert first.log_odds == pytest.approx(np.log(201 / 51))


@pytest.mark.parametrize(
    ("marks", "expected"), [([], 0.5), ([(1_001, 1), (1_002, 1)], 0.75)]
)
def test_falls_back_to_base_rate_when_a_class_is_missing(spark, table, marks, expected):
    model = fit_quality_model(table, labels(spark, marks))
    assert model.probabilities([b"", generate_junk_text(0).encode()]) == pytest.approx(
        [expected] * 2
    )


def test_empty_input_returns_no_rows(no_documents, taught):
    assert (
        no_documents.select(
            quality_score(fit_quality_model(no_documents, taught), col("text"))
        ).collect()
        == []
    )
