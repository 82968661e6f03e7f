"""Parity sketches for sets of 64-bit hashes, with the bounds needed for an exact similarity join.

Each set element flips the sketch bit selected by its hash. Shared elements cancel out, so the
Hamming distance between two sketches is a lower bound on the size of the sets' symmetric difference.
If the sketches are split into more segments than the maximum allowed difference, similar sets must
match in at least one whole segment (pigeonhole principle).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from castweave.llm.batches import find_run_starts

_HALF_WORD_BITS = np.uint64(32)
_MAX_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `shingle_words`-word shingles is at least `percent` percent."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the percentage must be from 1 to 100"
            )

    def bands(self, size: int) -> range:
        """Return the size bands to search for matches of a set of this size.

        Band b covers the sizes with bit length b. A pair is compared in the band of its smaller set.
        """
        min_match_size = -(-size * self.percent // 100)
        return range(max(min_match_size.bit_length(), 1), size.bit_length() + 1)

    def differences(self, size: int, band: int) -> int:
        """Return the maximum symmetric difference between a set of this size and any match in `band`."""
        return (100 - self.percent) * min(size, (1 << band) - 1) // self.percent

    def segment_keys(
        self, hashes: np.ndarray, band: int, segments_per_difference: float
    ) -> np.ndarray:
        """Return the join keys of a sorted hash set, one per non-empty sketch segment.

        Every match in the band shares at least one of any `differences + 1` of these keys.
        A key is the XOR of the full hashes in a segment, because the few sketch bits they set would
        often collide. Sets with too few non-empty segments also get a shared fallback key.
        """
        num_segments = (
            int(segments_per_difference * self.differences(1 << band, band)) + 16
        )
        keys = np.bitwise_xor.reduceat(
            hashes, find_run_starts(_hash_to_positions(hashes, num_segments))
        )
        if len(keys) <= self.differences(len(hashes), band):
            keys = np.append(keys, np.uint64(0))
        return keys + np.uint64(band)

    def links(
        self, sets: Sequence[np.ndarray], candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs in the symmetric `candidate_mask` that meet the similarity threshold.

        Only pairs that pass the sketch distance filter are verified exactly.
        """
        sizes = np.array([len(members) for members in sets])
        size_sums = sizes[:, None] + sizes
        max_distance = (100 - self.percent) * size_sums // (100 + self.percent)
        match_mask = candidate_mask & (
            hamming_distances(sets, words=int(max_distance.max()) // 8 + 1)
            <= max_distance
        )
        verify_indices = np.flatnonzero(match_mask.any(axis=1))
        submatrix = np.ix_(verify_indices, verify_indices)
        match_mask[submatrix] &= (
            size_sums[submatrix]
            - 2 * intersection_sizes([sets[index] for index in verify_indices])
            <= max_distance[submatrix]
        )
        return match_mask


def _hash_to_positions(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to `num_buckets` buckets, preserving their order."""
    return (hashes >> _HALF_WORD_BITS) * np.uint64(num_buckets) >> _HALF_WORD_BITS


def hamming_distances(sets: Sequence[np.ndarray], words: int) -> np.ndarray:
    """Return the pairwise Hamming distances between the sets' parity sketches, each `words` 64-bit words long."""
    num_bits = 64 * words
    parities = [
        np.bincount(
            _hash_to_positions(members, num_bits).astype(np.int64), minlength=num_bits
        )
        & 1
        == 1
        for members in sets
    ]
    sketches = np.packbits(parities, axis=1).view(np.uint64)
    return np.array(
        [
            np.bitwise_count(sketches ^ sketch).sum(axis=1, dtype=np.int64)
            for sketch in sketches
        ]
    )


def intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Only the off-diagonal entries are meaningful."""
    set_indices = np.repeat(np.arange(len(sets)), [len(members) for members in sets])
    members = np.concatenate([np.empty(0, np.uint64), *sets])
    order = np.argsort(members)
    member_counts = np.diff(find_run_starts(members[order]), append=len(members))
    shared_counts = member_counts[member_counts > 1]
    set_indices = set_indices[order][np.repeat(member_counts > 1, member_counts)]
    columns = np.repeat(np.arange(len(shared_counts)), shared_counts)

    sizes = np.zeros((len(sets), len(sets)), np.int64)
    block_width = _MAX_MATRIX_CELLS // max(len(sets), 1)
    for block_start in range(0, len(shared_counts), block_width):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + block_width])
        )
        incidence = np.zeros(
            (len(sets), min(block_width, len(shared_counts) - block_start)), np.float32
        )
        incidence[set_indices[block], columns[block] - block_start] = 1
        sizes += (incidence @ incidence.T).astype(np.int64)
    return sizes
