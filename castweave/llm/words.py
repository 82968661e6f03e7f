"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from castweave.llm.batches import offsets, expand_ranges
from castweave.llm.expressions import WHITE_SPACE

# Lookup tables that flag which byte values are part of a word.
NON_SPACE_TABLE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.astype(np.uint64) + np.uint64(_ROLLING_HASH_BASE)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def split_at_offsets(data: bytes, byte_offsets: np.ndarray) -> pa.Array:
    """Return zero-copy slices of `data` between consecutive `byte_offsets`."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(byte_offsets) - 1, buffers)


def folded(text: bytes) -> bytes:
    """Lowercase UTF-8 text, including non-ASCII characters."""
    return text.decode(errors="replace").lower().encode()


class WordBatch:
    """The concatenated words of a batch of texts. Text `i` has the word indices `bounds[i]:bounds[i + 1]`."""

    def __init__(
        self, texts: list[bytes], word_byte_table: bytes = NON_SPACE_TABLE
    ) -> None:
        # Pad the buffer so that the last word can also be read in 8-byte blocks.
        self.data = b"\n".join([b"", *texts, b" " * 8])
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts, self.ends = self._edges[0::2], self._edges[1::2]
        self.bounds = np.searchsorted(
            self.starts, offsets([len(text) + 1 for text in texts])
        )
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all of its bytes."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        word_indices, block_indices = expand_ranges(
            np.ones_like(extra_block_counts), extra_block_counts
        )
        block_starts = self.starts[long_words][word_indices] + 8 * block_indices
        blocks = (
            uint64_view[block_starts]
            & _LOW_BYTE_MASKS[
                np.minimum(self.ends[long_words][word_indices] - block_starts, 8)
            ]
        )
        hashes[long_words] += np.add.reduceat(
            mix64(blocks ^ mix64(block_indices)), offsets(extra_block_counts)[:-1]
        )
        return mix64(hashes)

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the words at `indices` as a binary array."""
        return split_at_offsets(self.data, np.append(self._edges, len(self.data))).take(
            2 * indices
        )

    def joined(self, indices: np.ndarray, group_offsets: np.ndarray) -> pa.Array:
        """Group the words at `indices` by `group_offsets` and join each group with single spaces."""
        groups = pa.LargeListArray.from_arrays(group_offsets, self.strings(indices))
        return pc.binary_join(groups, pa.scalar(b" ", pa.large_binary()))

    def line_starts(self) -> np.ndarray:
        """Return the indices of the words that start a line."""
        newline_positions = np.flatnonzero(
            np.frombuffer(self.data, np.uint8) == ord("\n")
        )
        first_word_indices = np.unique(np.searchsorted(self.starts, newline_positions))
        return first_word_indices[first_word_indices < len(self)]


class RollingHash:
    """Karp-Rabin fingerprints of a sequence of word hashes, in constant time per window of any length."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._powers = np.cumprod(np.full(len(hashes), _ROLLING_HASH_BASE, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(hashes), pow(_ROLLING_HASH_BASE, -1, 1 << 64), np.uint64)
        )
        self._sums = np.concatenate(
            [np.zeros(1, np.uint64), np.cumsum(hashes * inverse_powers)]
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the fingerprint of every sliding window of `length` words."""
        window_sums = self._sums[length:] - self._sums[:-length]
        return window_sums * self._powers[: len(window_sums)]

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the fingerprints of variable-length windows. `ends` are exclusive."""
        return (self._sums[ends] - self._sums[starts]) * self._powers[starts]
