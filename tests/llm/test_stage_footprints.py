from castweave.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from tests.llm.test_text_shuffles import make_single_partition_df, max_partition_rows


def test_texts_without_dropped_lines_are_not_shuffled(spark):
    documents_df = make_single_partition_df(
        spark, [(doc_id, f"line {doc_id % 200}") for doc_id in range(202)]
    )
    deduplicated_df = apply_bitmaps(documents_df, compute_keep_bitmaps(documents_df))
    assert sorted(
        row.doc_id for row in deduplicated_df.filter("n_dropped = 1").collect()
    ) == [200, 201]
    assert max_partition_rows(deduplicated_df.filter("n_dropped = 0")) >= 195
