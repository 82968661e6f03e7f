"""Predefined corpus queries over a folder of tables, each a function of `(spark, folder)`.

Each query runs one operator over the `documents` table and replaces large outputs, such as text, with digests.
Queries that can be expressed in DuckDB SQL have an equivalent `.sql` file of the same name in this directory.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    sort_array,
    transform,
)

from castweave.llm.corpus import read_corpus_table, text_or_empty
from castweave.llm.decontamination import flag_contaminated
from castweave.llm.identifiers import IDENTIFIER_RULES
from castweave.llm.jaccard_join import cluster_near_duplicates
from castweave.llm.licences import scan_licences, train_licence_model
from castweave.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from castweave.llm.packing import tokenise_and_chunk, pack_pieces
from castweave.llm.parity_sketch import SimilarityConfig
from castweave.llm.quality_classifier import fit_quality_model, quality_score
from castweave.llm.quality_rules import apply_quality_rules
from castweave.llm.sanitisation import TERM_KIND, sanitise
from castweave.llm.substring_dedup import remove_repeated_spans
from castweave.llm.toxicity import fit_toxicity_model, toxicity_score
from castweave.llm.training import held_out

GOOD_QUALITY, TOXIC = 0.3, 0.5
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
SEQUENCE_TOKENS = 1024


def read_equivalent_sql(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_corpus_table(spark, folder, "documents")


def read_training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Read the labels, excluding the 20% holdout split."""
    return read_corpus_table(spark, folder, "labels").filter(~held_out())


def _predict_labels(documents: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored_df = documents.select(
        "doc_id", held_out().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def build_packing_plan(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Assign each document piece a sequence and offset. `tokenizer_folder` defaults to `$TOKENIZER_DIR`."""
    tokenizer_path = os.path.join(
        tokenizer_folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_pieces(
        tokenise_and_chunk(documents, tokenizer_path, END_ID, SEQUENCE_TOKENS).drop(
            "ids"
        ),
        SEQUENCE_TOKENS,
    )


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Compute text metrics and apply quality rules calibrated to a false rejection rate of at most 5% per language."""
    evaluated_df = apply_quality_rules(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "labels")
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return evaluated_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", "failed_rule", "guarantee"
    )


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents with at least 90% Jaccard similarity over three-word shingles, and count their matches."""
    clusters = cluster_near_duplicates(
        _read_documents(spark, folder),
        SimilarityConfig(shingle_words=3, percent=90),
        count_links=True,
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that occur in ten or more documents, and hash each document's remaining text."""
    documents = _read_documents(spark, folder)
    deduplicated_df = apply_bitmaps(
        documents, compute_keep_bitmaps(documents, min_documents=10, keep_first=False)
    )
    return deduplicated_df.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, regardless of the order of its passages."""
    return flag_contaminated(
        _read_documents(spark, folder), read_corpus_table(spark, folder, "benchmark")
    )


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for quality, using a model trained without the `held_out` labels."""
    documents = _read_documents(spark, folder)
    model = fit_quality_model(documents, read_training_labels(spark, folder))
    return _predict_labels(documents, quality_score(model, col("text")), GOOD_QUALITY)


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document for toxicity, using a model trained without the `held_out` labels."""
    documents = _read_documents(spark, folder)
    model = fit_toxicity_model(documents, read_training_labels(spark, folder))
    return _predict_labels(documents, toxicity_score(model, col("text")), TOXIC)


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each document's licence, and list the licence `families` of all its notices."""
    documents = _read_documents(spark, folder)
    scanned_df = scan_licences(documents, train_licence_model(documents))
    families = array_join(sort_array(array_distinct("findings.family")), ",")
    return scanned_df.withColumns(
        {"families": families, "n_notices": size("findings").cast("long")}
    ).drop("findings")


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove every 35-word sequence that occurs more than once in the corpus, and hash each document's remaining text."""
    deduplicated_df = remove_repeated_spans(_read_documents(spark, folder), window=35)
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count the PII identifiers in each document, and list the spans of identifiers and of terms that reveal them."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    identifier_spans = F.filter("spans", lambda span: span.kind != TERM_KIND)
    return sanitise(_read_documents(spark, folder)).select(
        "doc_id",
        *map(count_spans, IDENTIFIER_RULES),
        sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 1,024-token sequences using best-fit decreasing."""
    return build_packing_plan(_read_documents(spark, folder))
