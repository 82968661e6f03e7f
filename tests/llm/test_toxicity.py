import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col

from castweave.llm import string_kernel
from castweave.llm.string_kernel import LandmarkIndex
from castweave.llm.toxicity import fit_toxicity_model, toxicity_score
from tests.llm.builders import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_text,
)

# The insults and obfuscations below are synthetic test data.
INSULTS = ["blockhead", "dimwit", "numbskull", "scoundrel", "halfwit"]
OBFUSCATIONS = {
    "punctuated": ".".join,
    "spaced out": " ".join,
    "starred": lambda word: f"{word[:2]}*{word[2:].upper()}",
    "letter inserted": lambda word: f"{word[:3]}x{word[3:]}",
    "letter doubled": lambda word: word[:2] + word[1:],
}


def generate_toxic_text(seed, obfuscate=str):
    rng = random.Random(seed)
    words = generate_text(seed, 60).split()
    for position in (5, 25, 45):
        words.insert(position, obfuscate(rng.choice(INSULTS)))
    return " ".join(words)


LABELLED_ROWS = [
    (i, generate_text(i, 60), 0) if i % 4 else (i, generate_toxic_text(i), 1)
    for i in range(1_000, 1_400)
]


@pytest.fixture(scope="module")
def table(spark):
    return documents(
        spark,
        [
            *(row[:2] for row in LABELLED_ROWS),
            *EDGE_CASE_ROWS,
            (800, f"{LONG_TEXT} {generate_toxic_text(0)}"),
        ],
    )


@pytest.fixture(scope="module")
def model(spark, table):
    return fit_toxicity_model(
        table,
        labels(spark, [(doc_id, label) for doc_id, _, label in LABELLED_ROWS[:250]]),
    )


def test_classifies_held_out_texts_and_scores_edge_cases_as_non_toxic(table, model):
    scored_rows = table.select("doc_id", toxicity_score(model, col("text"))).collect()
    assert len(scored_rows) == table.count() and all(
        0 <= score <= 1 for _, score in scored_rows
    )
    assert {doc_id for doc_id, score in scored_rows if score >= 0.5} == {
        800,
        *(i for i, _, label in LABELLED_ROWS if label),
    }


@pytest.mark.parametrize("disguise", OBFUSCATIONS)
def test_detects_toxicity_under_unseen_obfuscations(model, disguise):
    (scores,) = model.probabilities(
        [
            [
                generate_toxic_text(seed, OBFUSCATIONS[disguise]).encode()
                for seed in range(50)
            ]
        ]
    )
    assert np.mean(scores >= 0.5) >= 0.9


def test_subsequence_kernel_matches_brute_force_and_is_exact_on_landmarks():
    def extract_features(word):
        weights, padded = Counter(), f"\n{word}\n"
        for indices in combinations(range(len(padded)), 3):
            if (skipped := indices[-1] - indices[0] - 2) <= string_kernel.MAX_SKIPPED:
                weights["".join(padded[i] for i in indices)] += (
                    string_kernel.DECAY**skipped
                )
        return weights

    def compute_kernel(left, right):
        dot_product = sum(left[key] * right[key] for key in left)
        return (
            dot_product / math.hypot(*left.values()) / math.hypot(*right.values())
        ) ** string_kernel.KERNEL_EXPONENT

    words = ["dimwit", "dimxwit", "a", "banana", "bañana", "twit"]
    expected = np.array(
        [
            [
                compute_kernel(extract_features(left), extract_features(right))
                for right in words
            ]
            for left in words
        ]
    )
    landmarks = LandmarkIndex([word.encode() for word in words])
    embeddings = landmarks.kernel(landmarks.words) @ landmarks.whitening()
    assert landmarks.kernel(landmarks.words) == pytest.approx(expected, abs=1e-5)
    assert embeddings @ embeddings.T == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(
    ("marks", "expected"),
    [([], 0.5), ([(1_001, 0), (1_002, 0)], 0.25), ([(901, 1), (902, 0)], 0.5)],
)
def test_falls_back_to_base_rate_when_a_class_has_no_sentences(
    spark, table, marks, expected
):
    (scores,) = fit_toxicity_model(table, labels(spark, marks)).probabilities(
        [[b"", generate_toxic_text(0).encode()]]
    )
    assert scores == pytest.approx([expected] * 2)


def test_empty_input_returns_no_rows(no_documents, model):
    assert no_documents.select(toxicity_score(model, col("text"))).collect() == []
