import os
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from castweave.llm.best_fit import best_fit_decreasing
from castweave.llm.packing import assemble_sequences, tokenise_and_chunk, pack_pieces
from castweave.llm.tokenising import Encoder
from tests.builders import multiset
from tests.llm import brute_force
from tests.llm.builders import EDGE_CASE_ROWS, documents, generate_text

END_ID, CAPACITY = 2, 128
FRAGMENTS = [
    "the",
    "Word",
    "é",
    "ß×",
    "'s",
    "'",
    "12",
    "<|endoftext|>",
    "😀",
    " ",
    " ",
    "\x85",
    *" \n\t\r.,!\x00 ",
]


def tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    path = tokenizer_path(request.param)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    ids, offsets = encoders[0].encode([text.encode() for text in texts])
    expected = [
        encoders[1].encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.dictionaries(st.integers(1, 16), st.integers(1, 12)),
    st.sampled_from([16, 17, 31]),
)
def test_run_placements_match_per_piece_best_fit(counts, capacity):
    placements = best_fit_decreasing(counts, capacity)
    bin_fills = Counter()
    for length in sorted(counts, reverse=True):
        for rank in range(counts[length]):
            run = max(
                run
                for run in placements
                if run.length == length and run.first_rank <= rank
            )
            bin_offset, slot = divmod(rank - run.first_rank, run.per_bin)
            assert bin_fills[run.first_bin + bin_offset] == run.filled + slot * length
            bin_fills[run.first_bin + bin_offset] += length
    assert sorted(bin_fills.values()) == brute_force.best_fit_fills(
        Counter(counts).elements(), capacity
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    assert (
        len(
            best_fit_decreasing(
                {length: 10**11 // length for length in range(1, 1_025)}, 1_024
            )
        )
        < 10 * 1_024
    )


def test_packed_sequences_preserve_documents_and_match_global_best_fit(
    spark, no_broadcasts
):
    boundary_rows = [
        (800 + delta, " the" * (CAPACITY + delta)) for delta in (-2, -1, 0)
    ]
    texts = [
        *((i, generate_text(i, i % 70)) for i in range(200)),
        *boundary_rows,
        *EDGE_CASE_ROWS,
    ]
    packed_df = pack_pieces(
        tokenise_and_chunk(documents(spark, texts), tokenizer_path(), END_ID, CAPACITY),
        CAPACITY,
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    pieces = packed_df.drop("ids").collect()

    tokenizer = Tokenizer.from_file(tokenizer_path())
    expected = []
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        for piece_index, end in enumerate(reversed(range(len(ids), 0, -CAPACITY))):
            piece_tokens = ids[max(end - CAPACITY, 0) : end]
            expected.append(
                (
                    doc_id,
                    piece_index,
                    end - len(piece_tokens),
                    zlib.crc32(np.array(piece_tokens, "<u4")),
                    *piece_tokens,
                )
            )
    actual = [
        (*p[:3], p.ids_crc32, *sequences[p.sequence_id][p.offset : p.offset + p.length])
        for p in pieces
    ]
    assert multiset(*actual) == multiset(*expected)

    partial_lengths = [piece.length for piece in pieces if piece.length < CAPACITY]
    expected_fills = brute_force.best_fit_fills(partial_lengths, CAPACITY) + [
        CAPACITY
    ] * (len(pieces) - len(partial_lengths))
    assert (
        sorted(len(sequences[sequence_id]) for sequence_id in range(len(sequences)))
        == expected_fills
    )


def test_empty_input_returns_no_rows(no_documents):
    assert (
        pack_pieces(
            tokenise_and_chunk(no_documents, tokenizer_path(), END_ID, CAPACITY),
            CAPACITY,
        ).count()
        == 0
    )
