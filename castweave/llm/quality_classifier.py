"""Document quality classification with a byte-level convolutional network."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from castweave.llm.batches import apply_text_scorer
from castweave.llm.byte_network import ByteNetwork, fit_network
from castweave.llm.training import SampleLimits, sample_examples


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ByteNetwork:
    """Train a classifier for `labels.quality` (1 = good) on a sample capped by `limits`, using only the text as input.

    Null and conflicting labels are ignored, and duplicate labels count once. Unless both classes are
    present, the model predicts the smoothed base rate for every text, or 0.5 if there are no labels.
    """
    return fit_network(sample_examples(documents, labels, "quality", limits))


def quality_score(model: ByteNetwork, text: Column) -> Column:
    """Return the probability that the full text is good quality, without a shuffle. Null text is scored as empty."""
    return apply_text_scorer(lambda slices: map(model.probabilities, slices), text)
