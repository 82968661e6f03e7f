"""Rule-based quality filtering with a bounded false rejection rate, using only DataFrame functions.

Follows the "Learn then Test" framework. One third of the labelled documents is used to propose a
threshold for each rule, and the rest form the holdout set. In each stratum, an exact binomial test
determines how far the thresholds must be loosened, or may be tightened, to keep the combined false
rejection rate of all rules within budget.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    ceil,
    col,
    create_map,
    desc,
    explode,
    expr,
    floor,
    greatest,
    lead,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from castweave.llm.binomial import binomial_lower_tail
from castweave.llm.text_measures import compute_text_metrics
from castweave.llm.training import clean_labels
from castweave.plans.snapshots import table_snapshot

# Each rule is a (numerator, denominator) pair of text metrics whose ratio is high in low-quality documents.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "long_words": ("word_chars", "n_words"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_passages": ("n_repeat_words", "n_words"),
    "stutter": ("n_stutters", "n_words"),
}

# Ratios are bucketed into log-scale grades. Slack, the offset applied to all thresholds, is measured in grades.
_GRADES_PER_DOUBLING = 4
_MIN_RATIO = 2.0**-12
_TIGHTEST, _LOOSEST = -8, 24


@dataclass(frozen=True)
class RiskBudget:
    """With probability `confidence`, no stratum's false rejection rate exceeds `false_rejection`.

    When choosing among thresholds that satisfy this bound, rejecting one good document costs as much
    as accepting `rejection_cost` bad ones.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95
    rejection_cost: int = 5

    def level(self, num_strata: int) -> float:
        """Return the Bonferroni-corrected significance level for each stratum's tests."""
        return (1 - self.confidence) / max(num_strata, 1)

    def fewest_labels(self, num_strata: int) -> int:
        """Return the minimum number of good documents needed for any test to pass."""
        return math.ceil(
            math.log(self.level(num_strata)) / math.log1p(-self.false_rejection)
        )


def apply_quality_rules(
    documents: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    budget: RiskBudget = RiskBudget(),
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Return `doc_id`, the text metrics, `base_failed`, `kept`, `failed_rule` and `guarantee` for each row.

    A document fails the base filter if it has fewer than `min_words` words (including null and empty
    text) or if more than `max_repeat_percent` percent of its words are in repeated passages. Other
    documents are kept unless a rule strictly exceeds its threshold. `labels` must have `doc_id` and
    `quality` (1 = good). Duplicate rows count as one label.

    `guarantee` is `stratum` if the risk budget was verified for the row's own stratum; null counts as
    a stratum. Strata with too few labels are tested together and marked `pool`. If the budget could not
    be verified, for example without labels, `guarantee` is null and no rule rejects the row.
    """
    stratum_struct = struct(col(stratum_col).alias("name")).alias("stratum")
    metrics_df = compute_text_metrics(
        documents.select("doc_id", "text", stratum_struct)
    )
    base_failed_sql = f"n_words < {min_words} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    flagged_df = table_snapshot(
        metrics_df.withColumn("base_failed", expr(base_failed_sql))
    ).frame
    labelled_df = (
        flagged_df.filter("NOT base_failed")
        .join(clean_labels(labels, "quality"), "doc_id")
        .distinct()
    )
    labelled_df = table_snapshot(labelled_df).frame

    is_training = pmod(xxhash64("doc_id"), lit(3)) == 0
    worst_rule = _find_worst_rule(
        propose_grade_thresholds(labelled_df.filter(is_training), budget)
    )
    holdout_df = labelled_df.filter(~is_training).select(
        "stratum", "label", worst_rule["excess"].alias("excess")
    )
    slacks = table_snapshot(
        calibrate_slacks(holdout_df, budget),
        pool=expr("max(if(stratum IS NULL, slack, NULL))"),
    )

    has_stratum_slack = col("own").isNotNull()
    slack = when(has_stratum_slack, col("slack")).otherwise(lit(slacks.facts["pool"]))
    failed_rule = when(worst_rule["excess"] > slack, worst_rule["rule"])
    return flagged_df.join(
        slacks.for_join().withColumn("own", lit(True)), "stratum", "left"
    ).select(
        *flagged_df.drop("stratum").columns,
        (~col("base_failed") & failed_rule.isNull()).alias("kept"),
        failed_rule.alias("failed_rule"),
        when(
            slack.isNotNull(), when(has_stratum_slack, "stratum").otherwise("pool")
        ).alias("guarantee"),
    )


def _compute_grade(rule: str) -> Column:
    ratio = greatest(try_divide(*RULES[rule]), lit(_MIN_RATIO))
    return ceil(_GRADES_PER_DOUBLING * log2(ratio)).cast("int")


def _find_worst_rule(thresholds: Mapping[str, int]) -> Column:
    """Return a struct of the `rule` whose grade is furthest above its threshold, and that `excess`."""
    excesses = [
        (lit(_TIGHTEST), None),
        *(
            (_compute_grade(rule) - threshold, rule)
            for rule, threshold in thresholds.items()
        ),
    ]
    entries = [
        struct(excess.alias("excess"), lit(rule).cast("string").alias("rule"))
        for excess, rule in excesses
    ]
    return array_max(array(*entries))


def _label_counts() -> list[Column]:
    return [expr("count_if(label = 1) AS good"), expr("count_if(label = 0) AS bad")]


def propose_grade_thresholds(
    labelled_df: DataFrame, budget: RiskBudget
) -> dict[str, int]:
    """Return the maximum allowed grade for each rule with a positive cost-weighted gain.

    The threshold is the midpoint between the two adjacent observed grades that give the best split.
    """
    grades = create_map(
        *(part for rule in RULES for part in (lit(rule), _compute_grade(rule)))
    )
    graded_df = labelled_df.select("label", explode(grades).alias("rule", "grade"))
    grade_desc_window = Window.partitionBy("rule").orderBy(desc("grade"))
    splits = (
        graded_df.groupBy("rule", "grade")
        .agg(*_label_counts())
        .select(
            "rule",
            F.sum(col("bad") - budget.rejection_cost * col("good"))
            .over(grade_desc_window)
            .alias("gain"),
            floor((col("grade") + lead("grade").over(grade_desc_window)) / 2).alias(
                "middle"
            ),
        )
    )
    best_splits = (
        splits.filter("gain > 0 AND middle IS NOT NULL")
        .groupBy("rule")
        .agg(expr("max(struct(gain, middle)).middle"))
    )
    return dict(sorted(best_splits.collect()))


def calibrate_slacks(holdout_df: DataFrame, budget: RiskBudget) -> DataFrame:
    """Return the `slack` for each `stratum`; rows whose `excess` is above it are rejected.

    Small strata are pooled under a null `stratum`. `slack` is null if no value passes its test.
    Increasing the slack never rejects more rows, so the tests within a stratum form a fixed
    sequence and need no multiple-testing correction.
    """
    counts = holdout_df.groupBy("stratum", "excess").agg(*_label_counts())
    counts_with_size = table_snapshot(
        counts.withColumn("size", F.sum("good").over(Window.partitionBy("stratum")))
    ).frame
    has_enough_labels = col("size") >= budget.fewest_labels(
        counts_with_size.select("stratum").distinct().count()
    )
    pooled_counts = counts_with_size.withColumn(
        "stratum", when(has_enough_labels, col("stratum"))
    )
    alpha = budget.level(pooled_counts.select("stratum").distinct().count())
    candidates = (
        pooled_counts.withColumn(
            "slack", explode(sequence(lit(_TIGHTEST), lit(_LOOSEST)))
        )
        .groupBy("stratum", "slack")
        .agg(
            expr("sum(good) AS good"),
            expr("sum(if(excess > slack, good, 0)) AS rejected"),
            expr("sum(if(excess > slack, 0, bad)) AS missed"),
        )
    )
    passes_test = (
        binomial_lower_tail(col("rejected"), col("good"), budget.false_rejection)
        <= alpha
    )
    cost = struct(
        budget.rejection_cost * col("rejected") + col("missed"), F.abs("slack"), "slack"
    )
    return candidates.groupBy("stratum").agg(
        F.min(when(passes_test, cost))["slack"].alias("slack")
    )
