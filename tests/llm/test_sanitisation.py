import random

import pytest

from castweave.llm.sanitisation import DisclosureConfig, sanitise
from tests.builders import multiset
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_ROWS, documents, generate_text

# Synthetic PII: reserved domains, IP addresses and phone numbers, and a test card number.
EMAIL = "ada.vale+x@mail.example.com"
IP = "192.0.2.7"
CARD = "4111 1111-1111 1111"
PHONE = "+1 (202) 555-0142"
FRAGMENTS = [
    EMAIL,
    IP,
    CARD,
    PHONE,
    "0000255",
    "256",
    "4111111111111112",
    "a@b.c_d@e.f",
    *"@.-+ 1é😀\n",
    " ",
    ", ",
]


def test_identifier_spans_match_reference_patterns(spark, plans):
    rng = random.Random(9)
    texts = [
        *((i, "".join(rng.choices(FRAGMENTS, k=25))) for i in range(150)),
        *EDGE_CASE_ROWS,
    ]
    result_df = sanitise(documents(spark, texts))
    actual = [
        (row.doc_id, *(span[:3] for span in row.spans if span.kind != "term"))
        for row in result_df.collect()
    ]
    assert multiset(*actual) == multiset(
        *((doc_id, *brute_force.find_identifier_spans(text)) for doc_id, text in texts)
    )
    assert plans.with_python(result_df) == []


def test_handles_long_character_runs_and_many_matches(spark):
    texts = [
        "7" * 300_000,
        "a" * 300_000 + " @",
        f"1.1.{'9' * 100_000}.1",
        "a@b" + ".c" * 20_000,
        f"{IP}, " * 5_000,
    ]
    sanitised_texts = {
        row.doc_id: row.text
        for row in sanitise(documents(spark, list(enumerate(texts)))).collect()
    }
    assert sanitised_texts == dict(enumerate([*texts[:3], "[EMAIL]", "[IP], " * 5_000]))


def test_quasi_identifiers_are_generalised_or_redacted(spark, no_broadcasts):
    background_rows = [
        (100 + i, f"the harbour {generate_text(i, 20)}") for i in range(60)
    ]
    sensitive_rows = [
        (i, f"The Harpsichordist Quixby, {EMAIL}, said {word}.")
        for i, word in enumerate(["yes", "no", "so"])
    ]
    duplicate_rows = [(10 + i, f"Zebulon {PHONE}") for i in range(5)]
    overlap_rows = [(20, f"+{IP}.12.3 😀 {CARD}")]
    rows_by_id = {
        row.doc_id: row
        for row in sanitise(
            documents(
                spark, background_rows + sensitive_rows + duplicate_rows + overlap_rows
            )
        ).collect()
    }
    assert rows_by_id[0].text == "The har* [REMOVED], [EMAIL], [REMOVED] [REMOVED]."
    assert [span[:3] for span in rows_by_id[0].spans][:3] == [
        ("email", 27, 54),
        ("term", 4, 18),
        ("term", 19, 25),
    ]
    assert rows_by_id[10].text == "[REMOVED] [PHONE]"
    assert rows_by_id[20].text == "[PHONE] 😀 [CARD]"
    assert all(
        (rows_by_id[doc_id].text, rows_by_id[doc_id].spans) == (text, [])
        for doc_id, text in background_rows
    )


@pytest.mark.parametrize("copies", [1, 2_000])
def test_redacts_name_next_to_identifier_unique_to_one_text(spark, copies):
    background_texts = [
        f"call the harbour on {generate_text(i, 20)}" for i in range(60)
    ]
    texts = [*background_texts, *[f"Call Zebulon on {PHONE}"] * copies]
    sanitised_df = sanitise(documents(spark, list(enumerate(texts)))).select(
        "doc_id", "text"
    )
    assert dict(sanitised_df.collect()) == dict(
        enumerate([*background_texts, *["Call [REMOVED] on [PHONE]"] * copies])
    )


def test_redacts_name_with_context_sensitive_lowercasing(spark):
    texts = [f"ΖΕΒΟΥΛΟΣ.Κ {PHONE}", *(generate_text(i, 20) for i in range(60))]
    sanitised_df = sanitise(documents(spark, list(enumerate(texts)))).filter(
        "doc_id = 0"
    )
    assert sanitised_df.first().text == "[REMOVED].[REMOVED] [PHONE]"


def test_smoothing_discounts_single_occurrence_more_than_repeated_occurrences(spark):
    texts = [
        f"Zebulon {PHONE}",
        *[f"Quixby {EMAIL}"] * 20,
        *(generate_text(i, 20) for i in range(60)),
    ]
    sanitised_df = sanitise(
        documents(spark, list(enumerate(texts))), DisclosureConfig(smoothing=1.0)
    ).filter("doc_id < 2")
    assert dict(sanitised_df.select("doc_id", "text").collect()) == {
        0: "Zebulon [PHONE]",
        1: "[REMOVED] [EMAIL]",
    }


def test_redacts_quasi_identifier_in_documents_without_direct_identifiers(spark):
    texts = [
        *[f"Call Zebulon on {PHONE}"] * 30,
        *(f"call the harbour on {generate_text(i, 20)}" for i in range(200)),
    ]
    name_only_rows = [(None, "Call ZEBULON, the 😀 Zebulon")] * 2
    sanitised_rows = sanitise(
        documents(spark, [*enumerate(texts), *name_only_rows])
    ).collect()
    expected = "Call [REMOVED], the 😀 [REMOVED]", [("term", 5, 12), ("term", 20, 27)]
    assert [
        (row.text, [span[:3] for span in row.spans])
        for row in sanitised_rows
        if row.doc_id is None
    ] == [expected] * 2
    assert sorted(row.text for row in sanitised_rows if not row.spans) == sorted(
        texts[30:]
    )


def test_empty_input_returns_no_rows(no_documents):
    assert sanitise(no_documents).count() == 0
