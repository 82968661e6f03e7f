from pyspark.sql import functions as F

from castweave.llm import jaccard_join
from castweave.llm.corpus import select_keyed_texts
from castweave.llm.parity_sketch import SimilarityConfig
from tests.builders import multiset, rows
from tests.llm import brute_force
from tests.llm.builders import documents, generate_text
from tests.llm.test_jaccard_join import make_corpus


def test_bucket_size_stays_bounded_as_boilerplate_corpus_grows(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_TEXT_BYTES", 100_000)

    def get_max_bucket_size(n_documents):
        records = [
            (
                doc_id,
                f"{generate_text('boilerplate', 200)} {generate_text(doc_id, 100)}",
            )
            for doc_id in range(n_documents)
        ]
        buckets_df = jaccard_join._build_segment_buckets(
            select_keyed_texts(documents(spark, records)), SimilarityConfig()
        )
        return max(
            size
            for _, size in buckets_df.groupBy("bucket")
            .agg(F.sum(F.size("segment")))
            .collect()
        )

    assert get_max_bucket_size(2_000) < 2 * get_max_bucket_size(500)


def test_exact_duplicates_store_shingles_once(spark):
    records = [
        *((doc_id, generate_text("page", 200)) for doc_id in range(100)),
        (100, f"{generate_text('page', 200)} more"),
    ]
    shingled_df = jaccard_join._shingle_texts(
        select_keyed_texts(documents(spark, records).coalesce(1)), SimilarityConfig()
    )
    assert shingled_df.filter("size(shingles) > 0").count() == 2


def test_preserves_links_across_text_chunks(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "BUCKET_TEXT_BYTES", 5_000)
    clusters_df = jaccard_join.cluster_near_duplicates(
        documents(spark, make_corpus()), SimilarityConfig(3, 90), count_links=True
    )
    expected = brute_force.similarity_groups(make_corpus(), 3, 90)
    assert rows(
        clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")
    ) == multiset(*expected)
