from castweave.plans import filters
from castweave.plans.filters import BloomFilter
from castweave.plans.snapshots import snapshot


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter(snapshot(spark.range(0, 20_000, 10)), "id")
    passing_df = bloom_filter.passing(spark.range(20_000))
    failing_df = bloom_filter.failing(spark.range(20_000))
    assert passing_df.filter("id % 10 = 0").count() == 2_000
    assert 20_000 - failing_df.count() == passing_df.count() < 2_300


def test_saturated_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(filters, "MOST_WORDS", 2)
    keys = snapshot(spark.range(1_000).selectExpr("struct(nullif(id, 7) AS id) AS key"))
    assert BloomFilter(keys, "key").passing(keys.frame).count() == 1_000


def test_empty_bloom_filter_rejects_all_rows(spark):
    assert (
        BloomFilter(snapshot(spark.range(0)), "id").failing(spark.range(5)).count() == 5
    )
