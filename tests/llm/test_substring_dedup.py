import random

import pytest

from castweave.llm import substring_dedup
from castweave.llm.substring_dedup import remove_repeated_spans, find_repeated_spans
from tests.builders import multiset, rows
from tests.llm import brute_force
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
)


def make_corpus(window):
    """Build a corpus with overlapping passages, branching and cyclic walks, and repeats at and just below the window size."""
    rng = random.Random(8)
    passage = generate_text("passage", 4 * window).split()
    excerpts = [
        " ".join(passage[rng.randrange(window) : -rng.randint(1, window)])
        for _ in range(12)
    ]
    texts = [f"{generate_text(i, i)} {excerpt}" for i, excerpt in enumerate(excerpts)]
    texts += [" ".join(rng.choices("ab", [window, 2], k=3 * window)) for _ in range(8)]
    texts += [
        f"{generate_text('cycle', 7)} " * window,
        "z " * window,
        "y " * (window + 1),
    ]
    texts += [
        separator.join(generate_text(size, size).split())
        for size in (window - 1, window)
        for separator in (" ", "\t\n")
    ]
    texts += [
        generate_text("copy", 90),
        generate_text("copy", 90),
        generate_text("copy", 90).upper(),
        replace_words(generate_text("copy", 90), 45),
    ]
    return [*enumerate(texts), (800, LONG_TEXT[-900:]), *EDGE_CASE_ROWS]


@pytest.mark.parametrize("window", [5, 35])
def test_span_removal_matches_brute_force(spark, request, window):
    if window == 5:
        request.getfixturevalue("no_broadcasts")
    deduplicated_df = remove_repeated_spans(
        documents(spark, make_corpus(window)), window
    )
    assert rows(deduplicated_df) == multiset(
        *brute_force.without_repeated_spans(make_corpus(window), window)
    )


def test_path_is_split_into_spans_only_at_branch_points(spark):
    texts = [
        (1, generate_text(1, 300)),
        (2, f"before {generate_text(1, 300)} after"),
        (3, generate_text(1, 100)),
    ]
    spans_df = find_repeated_spans(documents(spark, texts), window=10).select(
        "doc_key.doc_id", "start", "end"
    )
    assert rows(spans_df) == multiset(
        (1, 0, 100), (1, 91, 300), (2, 1, 101), (2, 92, 301), (3, 0, 100)
    )


def test_candidate_spans_are_verified_against_source_text(spark, monkeypatch):
    # Simulate a hash collision: the graph reports a span one word longer than the texts share.
    spans_expr = "array(struct(0 AS start, 21 AS end)) AS spans"
    monkeypatch.setattr(
        substring_dedup,
        "_compacted",
        lambda walks, node_words: walks.selectExpr("walk", spans_expr),
    )
    texts = [(doc_id, f"{generate_text(1, 20)} ending{doc_id}") for doc_id in (1, 2)]
    assert find_repeated_spans(documents(spark, texts), window=10).count() == 0


def test_empty_input_returns_no_rows(no_documents):
    assert remove_repeated_spans(no_documents).count() == 0
