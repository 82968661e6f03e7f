"""Paragraph-level detection of licence notices in a corpus."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, lit, struct, transform

from castweave.llm.batches import map_slices, to_utf8_bytes
from castweave.llm.corpus import text_or_empty
from castweave.llm.licence_model import (
    NONE,
    UNKNOWN,
    LicenceModel,
    fit_licence_model,
    split_paragraphs,
)
from castweave.llm.training import SampleLimits, sample_texts

_FINDINGS_TYPE = "array<struct<paragraph: int, family: string, probability: double, similarity: double>>"
_ARROW_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "paragraph": pa.int32(),
            "family": pa.string(),
            "probability": pa.float64(),
            "similarity": pa.float64(),
        }
    )
)


def train_licence_model(
    documents: DataFrame, limits: SampleLimits = SampleLimits(500, 1 << 14)
) -> LicenceModel:
    """Train on the known notices, with negatives from a possibly empty sample of `documents` capped by `limits`."""
    texts, _ = sample_texts(documents, documents.select("doc_id").distinct(), limits)
    return fit_licence_model(
        sorted({paragraph for text in texts for paragraph in split_paragraphs(text)})
    )


def scan_licences(documents: DataFrame, model: LicenceModel) -> DataFrame:
    """Return `doc_id`, `licence`, `probability`, `similarity` and the per-paragraph `findings` for each row.

    A paragraph is assigned a family if the classifier is confident enough and one of that family's
    notices matches. Other licence text is labelled `unknown`. A document gets its most probable
    family (the earliest on a tie), falling back to `unknown` and then to `none` with null scores.
    Null and empty texts also get `none`. The scan requires no shuffle.
    """

    def scan_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "findings": pa.array(
                model.findings(to_utf8_bytes(batch["text"])), _ARROW_FINDINGS_TYPE
            ),
        }

    texts_df = documents.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )
    sortable_findings = transform(
        "findings",
        lambda finding: struct(
            finding.family == UNKNOWN, -finding.probability, finding.alias("found")
        ),
    )
    best_finding = array_min(sortable_findings)["found"]
    return map_slices(
        texts_df, scan_batch, f"doc_id long, findings {_FINDINGS_TYPE}"
    ).select(
        "doc_id",
        coalesce(best_finding["family"], lit(NONE)).alias("licence"),
        best_finding["probability"].alias("probability"),
        best_finding["similarity"].alias("similarity"),
        "findings",
    )
