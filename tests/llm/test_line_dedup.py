import random

import pytest

from castweave.llm.line_dedup import apply_bitmaps, compute_keep_bitmaps
from tests.builders import multiset, rows
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_ROWS, documents

LINES = [
    "Menu",
    " menu\r",
    "MENU\x0b",
    "Été",
    "été",
    "ÉTé",
    " menu",
    "",
    " ",
    *(f"line {i}" for i in range(150)),
]


def make_corpus():
    rng = random.Random(3)
    texts = [
        "\n".join(rng.choices(LINES, k=rng.choice([1, 5, 63, 64, 65, 130])))
        for _ in range(25)
    ]
    long_text = "\n".join(
        "menu" if i % 9_000 == 0 else f"own {i % 20_000}" for i in range(30_000)
    )
    return [*enumerate([*texts, long_text]), (None, "first\nmenu"), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(10, False), (2, True), (1, True)]
)
def test_line_deduplication_matches_brute_force(
    spark, no_broadcasts, plans, min_documents, keep_first
):
    documents_df = documents(spark, make_corpus())
    cleaned_df = apply_bitmaps(
        documents_df, compute_keep_bitmaps(documents_df, min_documents, keep_first)
    )
    assert rows(cleaned_df) == multiset(
        *brute_force.remove_recurring_lines(make_corpus(), min_documents, keep_first)
    )
    assert plans.with_python(cleaned_df) == []


def test_sparse_bitmap_omits_words_with_no_dropped_lines(spark):
    lines = ["shared" if i in (641, 703) else f"own {i}" for i in range(5_000)]
    (bitmap,) = compute_keep_bitmaps(
        documents(spark, [(1, "shared"), (2, "\n".join(lines))])
    ).collect()
    assert (bitmap.doc_key.doc_id, bitmap.keep_bitmap) == (2, [(10, 2**63 - 1 - 2)])


def test_empty_input_returns_no_rows(no_documents):
    assert apply_bitmaps(no_documents, compute_keep_bitmaps(no_documents)).count() == 0
