import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from castweave.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from castweave.llm.neighbourhoods import CandidateIndex
from castweave.llm.parity_sketch import SimilarityConfig, hamming_distances
from castweave.llm.words import mix64
from tests.builders import multiset, frame, rows
from tests.llm import brute_force
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
)


def make_corpus():
    """Build a corpus with near-duplicates around the threshold and band limits, a transitive chain, a tie and boilerplate."""
    rng = random.Random(2)
    texts = ["one", "ONE", "É", "é", "a b", "A\tB ", "a b a b a b", "b a b a b a b"]
    for seed, size in enumerate([12, 35, 66, 130, 258]):
        words = generate_text(seed, size).split()
        for _ in range(14):
            truncated = " ".join(words[: size - rng.randint(0, size // 8)])
            texts.append(
                replace_words(
                    truncated, *rng.sample(range(size), rng.randint(0, size // 40))
                )
            )
    chain_words = generate_text("chain", 160).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 60, 4)]
    texts += [generate_text("tie", size) for size in (11, 12, 14)]
    texts += [
        f"{generate_text('boilerplate', 60)} {generate_text(f'own {size}', size)}"
        for size in range(1, 20)
    ]
    return [
        *enumerate(texts + texts[20:24]),
        *EDGE_CASE_ROWS,
        (800, replace_words(LONG_TEXT, 5, 99_999)),
        (801, generate_text("no id", 30)),
    ]


def sorted_hashes(values):
    return np.sort(mix64(np.array(values)))


@pytest.mark.parametrize(
    ("similarity", "block_sets"),
    [(SimilarityConfig(3, 90), 128), (SimilarityConfig(5, 80), 3)],
)
def test_clusters_and_link_counts_match_brute_force(
    spark, request, similarity, block_sets
):
    if block_sets == 3:
        request.getfixturevalue("no_broadcasts")
    clusters_df = cluster_near_duplicates(
        documents(spark, make_corpus()),
        similarity,
        count_links=True,
        block_sets=block_sets,
    )
    expected = brute_force.similarity_groups(
        make_corpus(), similarity.shingle_words, similarity.percent
    )
    assert rows(
        clusters_df.select("doc_id", "n_shingles", "component_id", "n_links")
    ) == multiset(*expected)


def test_pruning_resolved_sets_does_not_change_clusters(spark):
    clusters_df = cluster_near_duplicates(
        documents(spark, make_corpus()), SimilarityConfig(3, 90), block_sets=1
    )
    expected = [row[:3] for row in brute_force.similarity_groups(make_corpus(), 3, 90)]
    assert rows(clusters_df.select("doc_id", "n_shingles", "component_id")) == multiset(
        *expected
    )


def test_connects_large_cluster_without_comparing_all_block_pairs(spark, monkeypatch):
    max_tiles_per_member = []
    original_fn = CandidateIndex._compared

    def record_tile_count(candidate_index, tiled_df):
        max_tiles_per_member.append(
            tiled_df.groupBy("pivot", "id").count().groupBy().max("count").first()[0]
        )
        return original_fn(candidate_index, tiled_df)

    monkeypatch.setattr(CandidateIndex, "_compared", record_tile_count)
    near_duplicates_df = documents(
        spark,
        [
            (doc_id, f"{generate_text('page', 100)} visitor{doc_id}")
            for doc_id in range(2_000)
        ],
    )
    assert rows(
        cluster_near_duplicates(near_duplicates_df, block_sets=32).select(
            "component_id"
        )
    ) == multiset(*[(0,)] * 2_000)
    assert max_tiles_per_member == [2, None]


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 2**40),
    st.integers(1, 300),
    st.sampled_from([10, 50, 80, 90, 100]),
    st.floats(0, 1),
)
def test_sets_at_threshold_share_a_segment_key_and_have_bounded_mismatches(
    start, overlap, threshold_pct, split_ratio
):
    similarity = SimilarityConfig(1, threshold_pct)
    max_diff = (100 - threshold_pct) * overlap // threshold_pct
    n_left_only = round(max_diff * split_ratio)
    hash_sets = sorted_hashes(
        range(start, start + n_left_only + overlap)
    ), sorted_hashes(range(start + n_left_only, start + overlap + max_diff))
    band = min(map(len, hash_sets)).bit_length()
    key_sets = [
        set(similarity.segment_keys(hashes, band, 1.25)) for hashes in hash_sets
    ]
    assert key_sets[0] & key_sets[1]
    for hashes, keys, other_keys in zip(hash_sets, key_sets, key_sets[::-1]):
        assert band in similarity.bands(len(hashes))
        assert len(keys - other_keys) <= similarity.differences(len(hashes), band)
    assert hamming_distances(hash_sets, words=2)[0, 1] <= max_diff


def test_keeps_one_intact_row_per_cluster_with_unorderable_columns(spark):
    page_text = generate_text("page", 120)
    other_text = generate_text("other", 50)
    records = [
        (1, page_text, {"day": 2}),
        (1, page_text, {"day": 1}),
        (2, replace_words(page_text, 60), {}),
        (3, other_text, None),
        (4, None, {}),
    ]
    deduplicated_df = drop_near_duplicates(
        frame(spark, records, "doc_id long, text string, `row.tags` map<string, int>")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "row.tags"]
    assert [tuple(row) for row in deduplicated_df.orderBy("doc_id").collect()] == [
        records[1],
        *records[3:],
    ]


def test_empty_input_returns_no_rows(no_documents):
    assert cluster_near_duplicates(no_documents).count() == 0
