"""Toxicity classification using a sentence-level SVM with a subsequence string kernel.

The kernel of two sentences is the sum of their word kernels, so an insult obfuscated with inserted
characters still resembles the original. A Nystroem approximation makes the SVM linear, and scoring
costs one comparison against the landmarks per distinct word.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from castweave.llm.batches import (
    MemoizedFunction,
    offsets,
    expand_ranges,
    find_run_starts,
    apply_text_scorer,
)
from castweave.llm.string_kernel import LandmarkIndex
from castweave.llm.training import (
    TrainingExamples,
    SampleLimits,
    sample_examples,
    sigmoid,
)
from castweave.llm.words import WordBatch, folded, mix64

_SENTENCE_END_TABLE = bytes.maketrans(b"!?\t\r", b"..  ")
_PUNCTUATION = string.punctuation.encode()
_SPACED_LETTERS_PATTERN = re.compile(rb"(?<=\s)\w(?: \w){3,}(?!\S)")

# Assumed fraction of an insult's occurrences that are in toxic texts, and the initial log-odds threshold for an insult.
_INSULT_PURITY, _INSULT_LOG_ODDS = 0.95, 7.0

_FIT_ROUNDS = 3
_AUGMENTATION_INTERVAL = 4
_SLICE_BYTES = 3 << 20


class SentenceBatch:
    """The sentences of a batch of texts, each stored as a set of normalized words.

    Normalization lowercases the text, strips punctuation and joins spaced-out letters.
    """

    def __init__(self, texts: Sequence[bytes]) -> None:
        words = WordBatch([self._plain(text) for text in texts])
        sentence_starts = words.line_starts()
        sentence_ids = np.repeat(
            np.arange(len(sentence_starts), dtype=np.uint64),
            np.diff(sentence_starts, append=len(words)),
        )
        _, unique_indices = np.unique(
            sentence_ids << np.uint64(36) | words.hashes >> np.uint64(28),
            return_index=True,
        )
        self.words = words.strings(unique_indices)
        self.firsts = find_run_starts(sentence_ids[unique_indices])
        self.lengths = np.diff(self.firsts, append=len(unique_indices))
        self.owners = np.searchsorted(words.bounds, sentence_starts, side="right") - 1
        self.texts = len(texts)

    @staticmethod
    def _plain(text: bytes) -> bytes:
        sentence_lines = (
            (b" " + folded(text))
            .translate(_SENTENCE_END_TABLE)
            .replace(b". ", b"\n")
            .translate(None, _PUNCTUATION)
        )
        return _SPACED_LETTERS_PATTERN.sub(
            lambda match: match[0].replace(b" ", b""), sentence_lines
        )

    def margins(self, word_scores: np.ndarray, bias: float) -> np.ndarray:
        return np.add.reduceat(word_scores, self.firsts) + bias

    def worst(self, margins: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and zero-based ranks of the top `k` sentences by margin in each text."""
        order = np.lexsort((-margins, self.owners))
        ranks = np.arange(len(order)) - np.searchsorted(self.owners, self.owners)
        return order[ranks < k], ranks[ranks < k]

    def evidence(self, margins: np.ndarray) -> np.ndarray:
        """Return per-text calibration features from the top two margins (damped) and the fraction of toxic sentences."""
        top_margins = np.full((self.texts, 2), np.arcsinh(-1))
        top_indices, ranks = self.worst(margins, 2)
        top_margins[self.owners[top_indices], ranks] = np.arcsinh(
            np.maximum(margins[top_indices], -1)
        )
        toxic_counts, total_counts = (
            np.bincount(self.owners, weights, self.texts)
            for weights in (sigmoid(6 * margins), None)
        )
        return np.column_stack(
            [
                top_margins,
                np.sqrt(toxic_counts / np.maximum(total_counts, 1)),
                np.ones(self.texts),
            ]
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted sentence-level SVM with text-level calibration.

    A sentence's margin is `bias` plus the dot product of `coefficients` and its kernel values against
    `landmarks`. `calibration` maps the features aggregated from a text's sentences to log odds.
    """

    landmarks: list[bytes]
    coefficients: np.ndarray
    bias: float
    calibration: np.ndarray

    def probabilities(self, batches: Iterable[Sequence[bytes]]) -> Iterator[np.ndarray]:
        landmarks = LandmarkIndex(self.landmarks)
        score_words = MemoizedFunction(
            lambda words: pa.array(
                landmarks.expansion(words.to_pylist(), self.coefficients)
            )
        )
        for texts in batches:
            sentences = SentenceBatch(texts)
            margins = sentences.margins(
                score_words(sentences.words).to_numpy(), self.bias
            )
            yield sigmoid(sentences.evidence(margins) @ self.calibration)


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(text_bytes=1 << 14),
    landmark_count: int = 256,
) -> ToxicityModel:
    """Fit a model that predicts `labels.toxic` from the text alone, on a sample bounded by `limits`.

    Texts may be single sentences or whole documents. Null and conflicting labels are ignored, and
    duplicate labels count once. Unless both classes are present, the model predicts the smoothed
    base rate for every text, which is 0.5 when there are no labels.
    """
    return fit_sentence_classifier(
        sample_examples(documents, labels, "toxic", limits), landmark_count
    )


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Return the probability that a text is toxic, based on all its sentences. Null or wordless text scores as non-toxic."""
    return apply_text_scorer(model.probabilities, text, _SLICE_BYTES)


def fit_sentence_classifier(
    examples: TrainingExamples, landmark_count: int = 256
) -> ToxicityModel:
    """Fit a sentence classifier from text-level labels (multiple-instance learning).

    Every sentence of a non-toxic text is a negative. In a toxic text, the positives are the sentences
    with a word that rarely occurs in non-toxic texts or, failing that, the highest-scoring sentence.
    That fallback sentence and the hard negatives are updated after each round.
    """
    sentences = SentenceBatch(examples.texts)
    in_toxic_text = examples.labels[sentences.owners] == 1
    if in_toxic_text.all() or not in_toxic_text.any():
        return ToxicityModel(
            [b"-"], np.zeros(1), -1.0, np.array([0, 0, 0, examples.log_odds])
        )
    encoded_words = sentences.words.dictionary_encode()
    vocabulary = np.array(encoded_words.dictionary.to_pylist(), object)
    word_ids = encoded_words.indices.to_numpy()
    word_scores = _insult_log_odds(sentences, word_ids, in_toxic_text)
    landmark_ids = np.argsort(-word_scores, kind="stable")[: landmark_count // 2]
    hard_negatives = np.empty(0, np.int64)
    margins = (
        np.maximum.reduceat(word_scores[word_ids], sentences.firsts) - _INSULT_LOG_ODDS
    )
    seed_indices = np.flatnonzero(margins > 0)
    in_unseeded_text = ~np.isin(sentences.owners, sentences.owners[seed_indices])
    augment = partial(_insert_random_letter, chance=random.Random(0))
    for round_index in range(_FIT_ROUNDS):
        if round_index:
            # Add high-scoring words from non-toxic texts as landmarks so the model can tell them apart from insults.
            negative_counts = np.bincount(
                word_ids[np.repeat(~in_toxic_text, sentences.lengths)],
                minlength=len(vocabulary),
            )
            false_positive_ids = np.argsort(
                -np.maximum(word_scores, 0) ** 2 * np.sqrt(negative_counts),
                kind="stable",
            )
            landmarks_per_round = landmark_count // 2 // (_FIT_ROUNDS - 1)
            landmark_ids = np.concatenate(
                [
                    landmark_ids,
                    false_positive_ids[~np.isin(false_positive_ids, landmark_ids)][
                        :landmarks_per_round
                    ],
                ]
            )
        landmarks = LandmarkIndex(vocabulary[landmark_ids])
        top_indices, ranks = sentences.worst(margins, 3)
        hard_negatives = np.union1d(
            hard_negatives, top_indices[~in_toxic_text[top_indices]]
        )
        positive_candidates = np.union1d(
            seed_indices, top_indices[(ranks == 0) & in_unseeded_text[top_indices]]
        )
        train_indices = np.concatenate(
            [positive_candidates[in_toxic_text[positive_candidates]], hard_negatives]
        )
        # Data augmentation: repeat some sentences with a random letter inserted into every word.
        augmented_indices = train_indices[::_AUGMENTATION_INTERVAL]
        kernel = np.concatenate(
            [
                _sentence_kernel(landmarks, sentences, *args)
                for args in [(train_indices, bytes), (augmented_indices, augment)]
            ]
        )
        whitening = landmarks.whitening()
        weights, bias = _fit_svm(
            kernel @ whitening,
            np.where(
                in_toxic_text[np.concatenate([train_indices, augmented_indices])],
                1.0,
                -1.0,
            ),
        )
        coefficients = whitening @ weights
        word_scores = landmarks.expansion(vocabulary, coefficients)
        margins = sentences.margins(word_scores[word_ids], bias)
    calibration = _fit_logistic(sentences.evidence(margins), examples.labels)
    calibration[-1] += examples.prior_shift
    return ToxicityModel(landmarks.words, coefficients, bias, calibration)


def _insult_log_odds(
    sentences: SentenceBatch, word_ids: np.ndarray, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Return each word's log-likelihood ratio of being an insult rather than a neutral word.

    Occurrences in sentences with the same MinHash and label count once, so near-duplicate texts add little evidence.
    """
    context_hashes = np.repeat(
        mix64(np.minimum.reduceat(mix64(word_ids), sentences.firsts) + in_toxic_text),
        sentences.lengths,
    )
    _, unique_indices = np.unique(
        context_hashes + word_ids.astype(np.uint64), return_index=True
    )
    is_toxic = np.repeat(in_toxic_text, sentences.lengths)[unique_indices]
    toxic_counts, non_toxic_counts = (
        np.bincount(word_ids[unique_indices], weights)
        for weights in (is_toxic, ~is_toxic)
    )
    base_rate = min(is_toxic.mean(), 0.9)
    return toxic_counts * np.log(
        _INSULT_PURITY / base_rate
    ) + non_toxic_counts * np.log((1 - _INSULT_PURITY) / (1 - base_rate))


def _insert_random_letter(word: bytes, chance: random.Random) -> bytes:
    letters = word.decode()
    position = chance.randint(1, max(len(letters) - 1, 1))
    return (
        letters[:position] + chance.choice(string.ascii_lowercase) + letters[position:]
    ).encode()


def _sentence_kernel(
    landmarks: LandmarkIndex,
    sentences: SentenceBatch,
    sentence_indices: np.ndarray,
    transform_word: Callable[[bytes], bytes],
) -> np.ndarray:
    blocks = []
    for chunk in np.array_split(sentence_indices, len(sentence_indices) // 64 + 1):
        _, word_indices = expand_ranges(
            sentences.firsts[chunk], sentences.lengths[chunk]
        )
        kernel = landmarks.kernel(
            [
                transform_word(word)
                for word in sentences.words.take(word_indices).to_pylist()
            ]
        )
        blocks.append(np.add.reduceat(kernel, offsets(sentences.lengths[chunk])[:-1]))
    return np.concatenate(blocks)


def _fit_svm(
    features: np.ndarray, signed_labels: np.ndarray, l2_penalty: float = 0.1
) -> tuple[np.ndarray, float]:
    """Minimize the squared hinge loss with Newton's method, solving least squares on the points inside the margin."""
    signed_features = (
        np.column_stack([features, np.ones(len(features))]) * signed_labels[:, None]
    )
    active_mask = np.ones(len(signed_features), bool)
    for _ in range(30):
        support_vectors = signed_features[active_mask]
        weights = np.linalg.solve(
            support_vectors.T @ support_vectors
            + l2_penalty * np.eye(signed_features.shape[1]),
            support_vectors.sum(axis=0),
        )
        previous_mask = active_mask
        active_mask = signed_features @ weights < 1
        if np.array_equal(previous_mask, active_mask):
            break
    return weights[:-1], float(weights[-1])


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.05
) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(30):
        probabilities = sigmoid(features @ weights)
        hessian = features.T * (
            probabilities * (1 - probabilities)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= np.linalg.solve(
            hessian, features.T @ (probabilities - labels) + l2_penalty * weights
        )
    return weights
