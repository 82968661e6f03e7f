import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from castweave.llm.corpus import SCHEMAS
from castweave.llm.decontamination import flag_contaminated
from castweave.llm.tiling import greedy_string_tiling
from castweave.llm.words import mix64
from tests.builders import multiset, frame, rows
from tests.llm import brute_force
from tests.llm.builders import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

SEQUENCES = st.lists(st.integers(0, 2), max_size=25)


def benchmark(spark, items):
    return frame(spark, items, SCHEMAS["benchmark"]).withColumn("doc_id", lit("clash"))


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 4))
def test_greedy_string_tiling_matches_brute_force(item, document, min_match):
    tiles = greedy_string_tiling(
        mix64(np.array(item)), mix64(np.array(document)), min_match
    )
    assert tiles == brute_force.greedy_tiles(item, document, min_match)


def test_flags_only_contaminated_documents_ignoring_order_case_and_punctuation(
    spark, no_broadcasts
):
    words = generate_text("item", 40).split()
    template = "which of the following is"
    chunks = [" ".join(words[start : start + 8]) for start in range(0, 40, 8)]
    items = [
        *[(7, " ".join(words))] * 2,
        (8, None),
        (9, ""),
        (10, "too short"),
        (None, generate_text("anonymous", 20)),
    ]
    items += [(item_id, generate_text("tie", 10)) for item_id in (12, 11)]
    items += [
        (100 + index, f"{template} {generate_text(f'question {index}', 5)}")
        for index in range(30)
    ]
    cases = {
        f"{generate_text(1, 50)} {' '.join(words)} {generate_text(2, 50)}": (1, 7, 1.0),
        " filler ".join(reversed(chunks)): (1, 7, 1.0),
        "“" + ",\n".join(words).upper() + "”": (1, 7, 1.0),
        f"{LONG_TEXT} {' '.join(words)}": (1, 7, 1.0),
        " filler ".join(chunks[:3]): (1, 7, 0.6),
        " filler ".join(chunks[:3]).rpartition(" ")[0]: None,
        " filler ".join(chunks[:2] * 9): None,
        " ".join(words[:13]): (1, 7, 13 / 40),
        " ".join(words[:12]): None,
        generate_text("anonymous", 20): (1, None, 1.0),
        generate_text("tie", 10): (2, 11, 1.0),
        f"{template} {generate_text('question 3', 1)}": (1, 103, 0.6),
        f"{template} too short": None,
    }
    contaminated_rows = [
        (3_000, generate_text("tie", 10)),
        (3_000, generate_text("tie", 10)),
        (None, generate_text("tie", 10)),
    ]
    documents_df = documents(
        spark, [*enumerate(cases), *contaminated_rows, *EDGE_CASE_ROWS]
    )
    expected_matches = [
        *enumerate(cases.values()),
        *((i, (2, 11, 1.0)) for i, _ in contaminated_rows),
        *((i, None) for i, _ in EDGE_CASE_ROWS),
    ]
    expected = [
        (doc_id, match is not None, *(match or (0, None, 0.0)))
        for doc_id, match in expected_matches
    ]
    assert rows(flag_contaminated(documents_df, benchmark(spark, items))) == multiset(
        *expected
    )


def test_handles_empty_documents_or_benchmark(spark, no_documents):
    assert (
        flag_contaminated(
            no_documents, benchmark(spark, [(1, generate_text(1, 20))])
        ).count()
        == 0
    )
    result_df = flag_contaminated(
        documents(spark, [(1, generate_text(1, 20))]), benchmark(spark, [])
    )
    assert rows(result_df) == multiset((1, False, 0, None, 0.0))
