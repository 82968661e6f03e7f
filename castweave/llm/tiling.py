"""Greedy string tiling of two sequences of word hashes, with Karp-Rabin matching."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from castweave.llm.batches import offsets
from castweave.llm.words import RollingHash


class Tile(NamedTuple):
    item_start: int
    doc_start: int
    length: int


class _MarkedSequence:
    """A sequence of word hashes that tracks which positions are already covered by a tile."""

    def __init__(self, words: np.ndarray) -> None:
        self.words = words
        self.marked = np.zeros(len(words), bool)
        self._hash = RollingHash(words)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start positions and fingerprints of the windows that contain no marked words."""
        cumulative_marks = offsets(self.marked)
        starts = np.flatnonzero(cumulative_marks[length:] == cumulative_marks[:-length])
        return starts, self._hash.windows(length)[starts]


def greedy_string_tiling(
    item: np.ndarray, document: np.ndarray, min_match: int
) -> list[Tile]:
    """Repeatedly tile the longest common run of unmarked words, down to a length of `min_match`.

    Tiles never overlap in either sequence and may appear in any order. Ties are broken by the
    earliest position in the item, then in the document.
    """
    sequences = (_MarkedSequence(item), _MarkedSequence(document))
    tiles = []
    max_length = min(len(item), len(document))
    while tile := _find_longest_match(*sequences, min_match, max_length):
        for sequence, start in zip(sequences, tile[:2]):
            sequence.marked[start : start + tile.length] = True
        tiles.append(tile)
        max_length = min(tile.length, int(np.count_nonzero(~sequences[0].marked)))
    return tiles


def _find_longest_match(
    item: _MarkedSequence, document: _MarkedSequence, min_length: int, max_length: int
) -> Tile | None:
    """Find the longest unmarked match by binary search on its length, trying `max_length` first."""
    best_match, length = None, max_length
    while min_length <= max_length:
        if match := _find_first_match(item, document, length):
            best_match, min_length = match, length + 1
        else:
            max_length = length - 1
        length = (min_length + max_length) // 2
    return best_match


def _find_first_match(
    item: _MarkedSequence, document: _MarkedSequence, length: int
) -> Tile | None:
    (item_starts, item_fingerprints), (doc_starts, doc_fingerprints) = (
        item.free_windows(length),
        document.free_windows(length),
    )
    is_candidate = np.isin(item_fingerprints, doc_fingerprints)
    for item_start, fingerprint in zip(
        item_starts[is_candidate].tolist(), item_fingerprints[is_candidate]
    ):
        for doc_start in doc_starts[doc_fingerprints == fingerprint]:
            if np.array_equal(
                item.words[item_start : item_start + length],
                document.words[doc_start : doc_start + length],
            ):
                return Tile(item_start, int(doc_start), length)
    return None
