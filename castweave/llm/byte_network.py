"""A small byte-level convolutional text classifier, implemented in NumPy.

Each text is split into overlapping chunks. Learned filters are convolved with the byte embeddings
and max-pooled per chunk. Mean and max pooling across chunks, which capture how much of a text
matches a pattern and whether any of it does, feed a single logistic output unit.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from castweave.llm.batches import offsets
from castweave.llm.training import Adam, TrainingExamples, sigmoid

CHUNK, STRIDE = 128, 120
WIDTH, CHANNELS, FILTERS = 5, 8, 24

# Flag a byte as a repeat if the n-gram ending at it also occurred shortly before. Filters are too narrow to detect this.
_ECHO_RUN, _ECHO_REACH = 8, 24
_ECHO, _PADDING = 256, 512

_CHUNKS_PER_BATCH = 32


def chunk_text(text: bytes) -> np.ndarray:
    """Encode a text as rows of `CHUNK` token ids. Every filter window fits in a row; an empty text yields one row."""
    num_chunks = max(-(-len(text) // STRIDE), 1)
    tokens = np.full((num_chunks - 1) * STRIDE + CHUNK, _PADDING, np.uint16)
    tokens[: len(text)] = np.frombuffer(text, np.uint8)
    if len(text) > _ECHO_RUN:
        ngrams = np.ndarray(
            len(text) - _ECHO_RUN + 1, np.uint64, text, strides=(1,)
        ).copy()
        is_repeat = np.zeros(len(ngrams), bool)
        for lag in range(1, _ECHO_REACH + 1):
            is_repeat[lag:] |= ngrams[lag:] == ngrams[:-lag]
        tokens[_ECHO_RUN - 1 : len(text)][is_repeat] += _ECHO
    return np.ndarray(
        (num_chunks, CHUNK),
        np.uint16,
        tokens,
        strides=(STRIDE * tokens.itemsize, tokens.itemsize),
    )


@dataclass(frozen=True)
class ByteNetwork:
    """Byte-level CNN classifier.

    `embedding` has one row per byte value, plus a final row that is added for bytes flagged as repeats.
    `weights` has one row for the mean-pooled features and one for the max-pooled features.
    """

    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, rng: np.random.Generator, dtype: type = np.float32
    ) -> ByteNetwork:
        embedding = rng.normal(0, 0.3, (_ECHO + 1, CHANNELS))
        filters = rng.normal(0, (WIDTH * CHANNELS) ** -0.5, (FILTERS, WIDTH * CHANNELS))
        parameters = (
            embedding,
            filters,
            np.zeros(FILTERS),
            np.zeros((2, FILTERS)),
            np.zeros(1),
        )
        return cls(*(values.astype(dtype) for values in parameters))

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embedding, self.filters, self.filter_bias, self.weights, self.bias]

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        documents = [chunk_text(text) for text in texts]
        chunk_maxima = np.concatenate(
            [block.max(axis=2) for block in self._convolved(np.concatenate(documents))]
        )
        return self._combined(
            chunk_maxima, np.array([len(chunks) for chunks in documents])
        )[-1]

    def gradients(
        self, documents: Sequence[np.ndarray], labels: np.ndarray
    ) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss over chunked texts.

        Because of max pooling, only the argmax position of each filter in each chunk receives a gradient.
        """
        chunks, counts = np.concatenate(documents), np.array(
            [len(chunks) for chunks in documents]
        )
        max_positions = np.concatenate(
            [block.argmax(axis=2) for block in self._convolved(chunks)]
        )
        tokens = chunks[
            np.arange(len(chunks))[:, None, None],
            max_positions[:, :, None] + np.arange(WIDTH),
        ]
        windows = (
            self._symbol_vectors()
            .take(tokens, axis=0)
            .reshape(len(chunks), FILTERS, -1)
        )
        activations, pooled, probabilities = self._combined(
            np.einsum("cfw,fw->cf", windows, self.filters), counts
        )

        grad_logits = (probabilities - labels) / len(labels)
        doc_indices = np.repeat(np.arange(len(counts)), counts)
        is_max = activations == pooled[doc_indices, 1]
        max_share = (
            is_max
            / np.add.reduceat(is_max, offsets(counts)[:-1], dtype=int)[doc_indices]
        )
        activation_weights = (
            self.weights[0] / counts[doc_indices, None] + self.weights[1] * max_share
        )
        grad_maxima = (
            grad_logits[doc_indices, None] * activation_weights * (activations > 0)
        )

        tap_indices = tokens.astype(np.int64) * FILTERS * WIDTH + np.arange(
            FILTERS * WIDTH
        ).reshape(FILTERS, WIDTH)
        grad_taps = np.bincount(
            tap_indices.ravel(),
            np.repeat(grad_maxima, WIDTH),
            (_PADDING + 1) * FILTERS * WIDTH,
        )
        grad_tokens = grad_taps.reshape(_PADDING + 1, -1) @ self.filters.reshape(
            -1, CHANNELS
        )
        grad_bytes = grad_tokens[:_ECHO]
        grad_repeats = grad_tokens[_ECHO:_PADDING]
        return [
            np.vstack([grad_bytes + grad_repeats, grad_repeats.sum(axis=0)]),
            np.einsum("cfw,cf->fw", windows, grad_maxima.astype(windows.dtype)),
            grad_maxima.sum(axis=0),
            np.einsum("d,dpf->pf", grad_logits, pooled),
            grad_logits.sum(keepdims=True),
        ]

    def _symbol_vectors(self) -> np.ndarray:
        byte_vectors = self.embedding[:_ECHO]
        repeat_vector = self.embedding[_ECHO:]
        return np.vstack(
            [byte_vectors, byte_vectors + repeat_vector, np.zeros_like(repeat_vector)]
        )

    def _convolved(self, chunks: np.ndarray) -> Iterator[np.ndarray]:
        """Yield convolution outputs of shape (chunk, filter, position), one small batch of chunks at a time."""
        vectors = self._symbol_vectors()
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            block = chunks[start : start + _CHUNKS_PER_BATCH]
            embedded = vectors.take(block, axis=0).reshape(len(block), -1)
            windows = sliding_window_view(embedded, WIDTH * CHANNELS, axis=1)[
                :, ::CHANNELS
            ].copy()
            yield self.filters @ windows.mT

    def _combined(
        self, chunk_maxima: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the ReLU activations per chunk, their mean and max per text, and each text's probability."""
        activations = np.maximum(chunk_maxima.astype(np.float64) + self.filter_bias, 0)
        starts = offsets(counts)[:-1]
        pooled = np.stack(
            [
                np.add.reduceat(activations, starts) / counts[:, None],
                np.maximum.reduceat(activations, starts),
            ],
            1,
        )
        return (
            activations,
            pooled,
            sigmoid(np.einsum("dpf,pf->d", pooled, self.weights) + self.bias),
        )


def fit_network(
    examples: TrainingExamples, steps: int = 250, batch_size: int = 16, seed: int = 0
) -> ByteNetwork:
    """Train on class-balanced mini-batches. If either class is missing, the model always predicts the base rate."""
    rng = np.random.default_rng(seed)
    network = ByteNetwork.untrained(rng)
    if examples.has_both_labels:
        documents = [chunk_text(text) for text in examples.texts]
        class_indices = [np.flatnonzero(examples.labels == label) for label in (0, 1)]
        optimiser = Adam(network.parameters)
        for step in range(steps):
            batch_indices = np.concatenate(
                [rng.choice(indices, batch_size // 2) for indices in class_indices]
            )
            gradients = network.gradients(
                [documents[index] for index in batch_indices],
                examples.labels[batch_indices],
            )
            optimiser.step(gradients, 0.03 * (1 - step / steps))
    network.bias[0] += examples.log_odds
    return network
