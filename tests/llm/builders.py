"""Builders for small test corpora. All texts, labels, toxic language and PII in these tests are synthetic."""

import random

from pyspark.sql.functions import lit

from castweave.llm.corpus import SCHEMAS
from tests.builders import frame

SYLLABLES = "ba ke mi no pu ra se ti vo zu lé dö an el ig".split()

# Column names that the operators use internally, added to inputs to catch name collisions.
CLASHING_NAMES = (
    "doc_key words lines position count id label score spans stratum kept digest length keep_bitmap row seeds n_words"
).split()


def generate_text(seed, n_words):
    """Generate sentences of random pseudo-words with no long repeated n-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(word + "." * (i % 9 == 8) for i, word in enumerate(words))


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"edit{i}of{len(positions)}" if i in positions else word
        for i, word in enumerate(text.split())
    )


LONG_TEXT = generate_text("long", 170_000)

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n\x0b\x0c\r\n"),
    (None, generate_text("no id", 30)),
    (None, generate_text("no id either", 30)),
    (None, None),
    (903, generate_text("repeated row", 40)),
    (903, generate_text("repeated row", 40)),
    (904, generate_text("shared id", 25)),
    (904, generate_text("same id, other text", 25)),
    (-905, "İß 😀 ΣΑΣ  x\x00y " * 3),
    (906, LONG_TEXT),
    (907, "z" * 5_000),
]


def documents(spark, records):
    """Build `documents` from (id, text) rows, padding missing columns with null and adding colliding column names."""
    df = frame(
        spark,
        [(*row, *[None] * (5 - len(row))) for row in records],
        SCHEMAS["documents"],
    )
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("clash")))


def labels(spark, records):
    """Build `labels` from (id, label) pairs, filling both label columns and adding null, duplicate and conflicting rows."""
    edge_cases = (
        [(None, 1), (900, None), (904, 0), (904, 1), (99_999, 0), *records[:1]]
        if records
        else []
    )
    df = frame(
        spark,
        [(doc_id, label, label) for doc_id, label in [*records, *edge_cases]],
        SCHEMAS["labels"],
    )
    return df.withColumns(dict.fromkeys(["text", "label"], lit("clash")))


def generate_junk_text(seed):
    """Generate low-quality text using one of four corruption patterns."""
    words = generate_text(seed, 60).split()
    return [
        " ".join(word.upper() + "!!" for word in words),
        " | ".join(words),
        " ".join(word + "$$$" for word in words),
        " ".join(word for word in words[:9] for _ in range(7)),
    ][seed % 4]


def generate_graded_texts(count):
    """Generate (id, text, quality label) tuples in which every fifth text is junk."""
    return [
        (
            (i, generate_text(i, 30 + i % 70), 1)
            if i % 5
            else (i, generate_junk_text(i // 5), 0)
        )
        for i in range(1_000, 1_000 + count)
    ]
