from pyspark.sql.functions import spark_partition_id

from castweave.llm import jaccard_join
from castweave.llm.corpus import select_keyed_texts
from castweave.llm.parity_sketch import SimilarityConfig
from tests.llm.builders import documents, generate_text

TEXTS = [
    *((doc_id, generate_text(doc_id, 60)) for doc_id in range(200)),
    (200, f"{generate_text(0, 60)} more"),
]


def max_partition_rows(df):
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


def make_single_partition_df(spark, texts):
    """Create a single-partition DataFrame in a session where any join would shuffle it into four partitions."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return documents(session, texts).coalesce(1)


def test_shingling_does_not_shuffle_texts(spark):
    shingled_df = jaccard_join._shingle_texts(
        select_keyed_texts(make_single_partition_df(spark, TEXTS)), SimilarityConfig()
    )
    assert max_partition_rows(shingled_df) == len(TEXTS)


def test_rows_without_near_duplicates_are_not_shuffled(spark):
    deduplicated_df = jaccard_join.drop_near_duplicates(
        make_single_partition_df(spark, TEXTS)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(200))
    assert max_partition_rows(deduplicated_df) >= 195
