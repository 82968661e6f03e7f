"""Gap-weighted subsequence kernel between words, with a Nyström approximation.

Words are similar if they share three-character subsequences, contiguous or not. Each skipped
character multiplies an occurrence's weight by `DECAY`, and occurrences that skip more than
`MAX_SKIPPED` characters are pruned. Word boundaries count as characters.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np

from castweave.llm.batches import offsets, expand_ranges, find_run_starts
from castweave.llm.words import mix64

DECAY, MAX_SKIPPED = 0.6, 2

# Cosine similarity is raised to this power to downweight small overlaps, such as one shared syllable.
KERNEL_EXPONENT = 3

_SKIP_PATTERNS = [
    skips
    for skips in product(range(MAX_SKIPPED + 1), repeat=2)
    if sum(skips) <= MAX_SKIPPED
]
_FEATURE_BITS = 20
_SKIP_BITS = MAX_SKIPPED.bit_length()
_WORDS_PER_BATCH = 512


def extract_subsequence_features(
    words: Sequence[bytes],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalised feature vectors in sparse COO format: word index, hashed subsequence and weight."""
    padded_text = (b"\n" + b"\n\n".join(words) + b"\n").decode(errors="replace")
    code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
    word_indices = (np.cumsum(code_points == ord("\n")) - 1) // 2
    first_hashes = mix64(code_points)
    second_hashes = mix64(first_hashes)
    third_hashes = mix64(second_hashes)
    entries = []
    for left_gap, right_gap in _SKIP_PATTERNS:
        span = left_gap + right_gap + 2
        starts = np.flatnonzero(word_indices[span:] == word_indices[:-span])
        features = (
            first_hashes[starts]
            + second_hashes[starts + left_gap + 1]
            + third_hashes[starts + span]
        ) >> np.uint64(64 - _FEATURE_BITS)
        entries.append(
            (word_indices[starts] << _FEATURE_BITS | features.view(np.int64))
            << _SKIP_BITS
            | left_gap + right_gap
        )
    sorted_entries = np.sort(np.concatenate(entries))
    keys = sorted_entries >> _SKIP_BITS
    skip_counts = sorted_entries & (1 << _SKIP_BITS) - 1
    run_starts = find_run_starts(keys)
    weights = np.add.reduceat(
        (DECAY ** np.arange(MAX_SKIPPED + 1))[skip_counts], run_starts
    )
    rows = keys[run_starts] >> _FEATURE_BITS
    features = keys[run_starts] & (1 << _FEATURE_BITS) - 1
    return rows, features, weights / np.sqrt(np.bincount(rows, weights**2))[rows]


class LandmarkIndex:
    """Inverted index from subsequences to a small set of landmark words, used to evaluate the kernel against them."""

    def __init__(self, words: Sequence[bytes]) -> None:
        self.words = list(words)
        rows, features, weights = extract_subsequence_features(words)
        order = np.argsort(features, kind="stable")
        self._holders = rows[order]
        self._weights = weights[order]
        self._bounds = offsets(
            np.bincount(features, minlength=1 << _FEATURE_BITS)
        ).astype(np.int32)

    def kernel(self, words: Sequence[bytes]) -> np.ndarray:
        """Return the kernel matrix, with one row per word and one column per landmark."""
        return np.concatenate(
            [np.empty((0, len(self.words)), np.float32), *self._blocks(words)]
        )

    def expansion(self, words: Sequence[bytes], coefficients: np.ndarray) -> np.ndarray:
        """Compute `kernel(words) @ coefficients` without materialising the full kernel matrix."""
        return np.concatenate(
            [np.empty(0), *(block @ coefficients for block in self._blocks(words))]
        )

    def whitening(self) -> np.ndarray:
        """Return the Nyström projection, which maps `kernel` rows to vectors whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.words).astype(np.float64)
        )
        return eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
            eigenvalues[eigenvalues > 1e-6]
        )

    def _blocks(self, words: Sequence[bytes]) -> Iterator[np.ndarray]:
        num_landmarks = len(self.words)
        for block_start in range(0, len(words), _WORDS_PER_BATCH):
            block = words[block_start : block_start + _WORDS_PER_BATCH]
            rows, features, weights = extract_subsequence_features(block)
            starts = self._bounds[features]
            entries, postings = expand_ranges(
                starts, self._bounds[features + 1] - starts
            )
            flat_indices = (rows * num_landmarks)[entries] + self._holders[postings]
            cosines = np.bincount(
                flat_indices,
                weights[entries] * self._weights[postings],
                len(block) * num_landmarks,
            )
            yield cosines.astype(np.float32).reshape(
                len(block), num_landmarks
            ) ** KERNEL_EXPONENT
