"""The ready-made corpus queries on the sample tables, against their SQL or the labels that they have not seen."""

import zlib

import duckdb
import numpy as np
import pytest

from castweave.llm import queries
from castweave.llm.corpus import read_corpus_table
from tests.builders import multiset, rows
from tests.llm import brute_force
from tests.llm.builders import documents, replace_words, generate_text


@pytest.fixture(scope="module")
def texts(spark, medium_tables):
    return dict(
        read_corpus_table(spark, medium_tables, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "query", [queries.jaccard_join, queries.line_dedup, queries.substring_dedup]
)
def test_query_matches_equivalent_sql(spark, small_tables, plans, query):
    result_df = query(spark, small_tables)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{small_tables}/documents.parquet").create_view("documents")
        expected = conn.sql(queries.read_equivalent_sql(query.__name__))
        assert (result_df.columns, rows(result_df)) == (
            expected.columns,
            multiset(*expected.fetchall()),
        )
    assert plans.with_cross_joins(result_df) == plans.with_row_udfs() == []


def test_jaccard_join_counts_links_to_exact_and_near_duplicates(spark, folder):
    original = generate_text("page", 100)
    near_duplicate = replace_words(original, 20)
    corpus = [
        original,
        original,
        near_duplicate,
        f"{near_duplicate} {generate_text('tail', 8)}",
        generate_text("other", 100),
        None,
    ]
    documents(spark, list(enumerate(corpus))).write.parquet(
        f"{folder}/documents.parquet"
    )
    result_df = queries.jaccard_join(spark, folder).select(
        "doc_id", "component_id", "n_links"
    )
    assert rows(result_df) == multiset(
        (0, 0, 2), (1, 0, 2), (2, 0, 3), (3, 0, 1), (4, 4, 0), (5, 5, 0)
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_classifier, "quality"), (queries.toxicity, "toxic")],
)
def test_held_out_labels_are_predicted(spark, medium_tables, query, label):
    scored_rows = (
        query(spark, medium_tables)
        .join(read_corpus_table(spark, medium_tables, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in scored_rows
    )
    assert (
        np.mean([row.predicted == row[label] for row in scored_rows if row.held_out])
        >= 0.95
    )


def test_quality_rules_meet_retention_guarantee_and_reject_bad_documents(
    spark, medium_tables
):
    result_df = queries.quality_rules(spark, medium_tables).filter("NOT base_failed")
    labelled_rows = result_df.join(
        read_corpus_table(spark, medium_tables, "labels"), "doc_id"
    ).collect()
    bad_retention, good_retention = (
        np.mean([row.kept for row in labelled_rows if row.quality == label])
        for label in (0, 1)
    )
    assert good_retention >= 0.95 and bad_retention <= 0.1


def test_decontamination_flags_documents_containing_benchmark_items(
    spark, medium_tables, texts
):
    benchmark_items = [
        " ".join(row.text.split())
        for row in read_corpus_table(spark, medium_tables, "benchmark").collect()
    ]
    normalised_texts = {
        doc_id: " ".join(text.split()) for doc_id, text in texts.items()
    }
    flagged_df = queries.decontamination(spark, medium_tables).select(
        "doc_id", "contaminated"
    )
    assert dict(flagged_df.collect()) == {
        doc_id: any(item in text for item in benchmark_items)
        for doc_id, text in normalised_texts.items()
    }


def test_personal_data_is_listed_by_kind_and_start(spark, medium_tables, texts):
    for row in queries.personal_data(spark, medium_tables).collect():
        spans = brute_force.find_identifier_spans(texts[row.doc_id])
        assert row.spans.partition(",term")[0] == ",".join(
            ":".join(map(str, span)) for span in spans
        )
        assert list(row[1:5]) == [
            [span[0] for span in spans].count(kind) for kind in brute_force.IDENTIFIERS
        ]
