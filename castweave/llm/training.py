"""Training utilities shared by the classifiers: label cleaning, bounded sampling and optimization."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, length, lit, pmod, xxhash64

from castweave.llm.corpus import text_or_empty
from castweave.plans.snapshots import table_snapshot

_SAMPLING_HASH_RANGE = 1 << 40


@dataclass(frozen=True)
class SampleLimits:
    """Training sample limits: at most `rows` untruncated texts per label, each at most `text_bytes` long.

    Their product bounds the memory needed by a single process. Longer texts are excluded from
    training but are still scored.
    """

    rows: int = 1_000
    text_bytes: int = 1 << 16


@dataclass(frozen=True)
class TrainingExamples:
    """Texts with binary `labels`. Adding `prior_shift` to a logit corrects for the sample's altered class balance."""

    texts: list[bytes]
    labels: np.ndarray
    prior_shift: float = 0.0

    @property
    def has_both_labels(self) -> bool:
        return len(np.unique(self.labels)) == 2

    @property
    def log_odds(self) -> float:
        """The smoothed log odds of label 1 across all labelled rows, or 0 if there are none."""
        return _log_odds(np.bincount(self.labels, minlength=2)) + self.prior_shift


def _log_odds(counts: Sequence[int]) -> float:
    return math.log((counts[1] + 1) / (counts[0] + 1))


def held_out(num_folds: int = 5) -> Column:
    """Return whether a row is in the holdout fold, assigned by the CRC-32 of `doc_id`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(0)


def clean_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping null ids, values other than 0 and 1, and ids with conflicting labels."""
    non_null_df = labels.select(
        "doc_id", col(label_col).cast("int").alias("label")
    ).filter("doc_id IS NOT NULL")
    labels_by_doc = non_null_df.filter("label IN (0, 1)").groupBy("doc_id")
    label_range_df = labels_by_doc.agg(
        F.min("label").alias("label"), F.max("label").alias("most")
    )
    return label_range_df.filter("label = most").drop("most")


def sample_texts(
    documents: DataFrame, ids: DataFrame, limits: SampleLimits
) -> tuple[list[bytes], int]:
    """Return the texts for a bounded sample of the distinct `doc_id`s in `ids`, and the total number of ids.

    Ids are sampled by hash, so the result does not depend on row order or partitioning.
    """
    total_count = ids.count()
    sample_hash = pmod(xxhash64("doc_id"), lit(_SAMPLING_HASH_RANGE))
    # Pre-filter by hash to keep the final sort small regardless of the number of partitions.
    candidate_ids = ids.filter(
        sample_hash
        < _SAMPLING_HASH_RANGE * min(1.0, (2 * limits.rows + 100) / max(total_count, 1))
    )
    sampled_ids = (
        candidate_ids.orderBy(sample_hash, "doc_id").limit(limits.rows).select("doc_id")
    )
    texts_df = documents.select(
        "doc_id", text_or_empty().cast("binary").alias("text")
    ).join(broadcast(sampled_ids), "doc_id")
    within_limit_df = texts_df.filter(length("text") <= limits.text_bytes).distinct()
    return [
        bytes(row.text)
        for row in within_limit_df.orderBy("doc_id", "text")
        .limit(limits.rows)
        .collect()
    ], total_count


def sample_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, limits: SampleLimits
) -> TrainingExamples:
    """Draw a bounded sample stratified by label, so that the minority class is well represented."""
    labelled_df = table_snapshot(
        clean_labels(labels, label_col).join(
            documents.select("doc_id"), "doc_id", "semi"
        )
    ).frame
    ids_by_class = [labelled_df.filter(col("label") == label) for label in (0, 1)]
    samples, total_counts = zip(
        *(sample_texts(documents, ids, limits) for ids in ids_by_class)
    )
    sample_counts = [len(sample) for sample in samples]
    return TrainingExamples(
        samples[0] + samples[1],
        np.repeat([0, 1], sample_counts),
        _log_odds(total_counts) - _log_odds(sample_counts),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


class Adam:
    """Adam optimizer that updates `parameters` in place."""

    def __init__(self, parameters: Sequence[np.ndarray]) -> None:
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, gradients: Sequence[np.ndarray], learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= math.sqrt(1 - 0.999**self._steps) / (1 - 0.9**self._steps)
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            param -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
