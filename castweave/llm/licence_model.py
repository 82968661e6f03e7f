"""Sparse logistic regression that classifies paragraphs by licence family using word n-grams."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

from castweave.llm import licence_notices
from castweave.llm.batches import offsets, expand_ranges, find_run_starts
from castweave.llm.training import Adam
from castweave.llm.words import ALPHANUMERIC_TABLE, WordBatch, mix64

NONE, UNKNOWN = "none", "unknown"

_MAX_NGRAM_LENGTH = 3
# A line continues the paragraph if it starts in lower case and the previous line does not end a sentence.
_PARAGRAPH_BREAK = re.compile(rb"\n(?:(?<=[.!?]\n)|(?![ \t#*/]*[a-z]))")
_LOOKUP_MASK = np.uint64((1 << 16) - 1)


def split_paragraphs(text: bytes) -> list[bytes]:
    return _PARAGRAPH_BREAK.split(text)


def _words(texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each word and the index of the text it belongs to."""
    words = WordBatch(
        [text.lower().replace(b"licenc", b"licens") for text in texts],
        ALPHANUMERIC_TABLE,
    )
    return words.hashes, np.repeat(np.arange(len(texts)), words.counts)


@dataclass(frozen=True)
class SparseBinaryMatrix:
    """A sparse binary matrix in coordinate (COO) format, with entries sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    height: int

    def times(self, matrix: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.bincount(self.rows, column[self.columns], self.height)
                for column in matrix.T
            ]
        )

    def transposed(self, width: int) -> SparseBinaryMatrix:
        order = np.argsort(self.columns, kind="stable")
        return SparseBinaryMatrix(self.columns[order], self.rows[order], width)


class NgramVectorizer:
    """Vectorizes texts using the n-grams of the given notices. Out-of-vocabulary n-grams are ignored."""

    def __init__(self, notices: Sequence[bytes]) -> None:
        hashes, text_indices = _words(notices)
        ngrams, vocabulary = hashes, [hashes]
        for shift in range(1, _MAX_NGRAM_LENGTH):
            ngrams = mix64(ngrams[:-1]) + hashes[shift:]
            vocabulary.append(ngrams[text_indices[shift:] == text_indices[:-shift]])
        self._hashes = np.unique(np.concatenate(vocabulary))
        self.is_phrase = ~np.isin(self._hashes, hashes)
        self._possible = np.zeros(int(_LOOKUP_MASK) + 1, bool)
        self._possible[self._hashes & _LOOKUP_MASK] = True

    def __len__(self) -> int:
        return len(self._hashes)

    def find(self, texts: Sequence[bytes]) -> SparseBinaryMatrix:
        """Return the text-by-feature matrix. Only known n-grams are extended, as every prefix of one is also known."""
        hashes, text_indices = _words(texts)
        text_indices = np.append(text_indices, -1)
        ends = np.arange(len(hashes))
        ngrams = hashes
        entries = []
        for _ in range(_MAX_NGRAM_LENGTH):
            candidates = np.flatnonzero(
                self._possible[(ngrams & _LOOKUP_MASK).view(np.int64)]
            )
            features = np.searchsorted(self._hashes, ngrams[candidates]) % len(self)
            in_vocabulary = self._hashes[features] == ngrams[candidates]
            ends = ends[candidates[in_vocabulary]]
            features = features[in_vocabulary]
            entries.append(text_indices[ends] * len(self) + features)
            has_next_word = text_indices[ends + 1] == text_indices[ends]
            ends = ends[has_next_word] + 1
            ngrams = mix64(self._hashes[features[has_next_word]]) + hashes[ends]
        flat_indices = np.sort(np.concatenate(entries))
        return SparseBinaryMatrix(
            *np.divmod(flat_indices[find_run_starts(flat_indices)], len(self)),
            len(texts),
        )


class TemplateMatcher:
    """Matches paragraphs against the known notices. N-grams shared by many families are down-weighted."""

    def __init__(
        self, vectorizer: NgramVectorizer, notices: Sequence[bytes], classes: np.ndarray
    ) -> None:
        self._classes = classes
        postings = vectorizer.find(notices).transposed(len(vectorizer))
        family_counts = np.bincount(
            np.unique(
                np.column_stack([postings.rows, classes[postings.columns]]), axis=0
            )[:, 0]
        )
        weights = (
            np.where(vectorizer.is_phrase[postings.rows], 1.0, 0.5)
            / family_counts[postings.rows]
        )
        self._shares = (
            weights / np.bincount(postings.columns, weights)[postings.columns]
        )
        self._holders = postings.columns
        self._bounds = offsets(np.bincount(postings.rows, minlength=len(vectorizer)))

    def similarity(
        self, features: SparseBinaryMatrix, row: int, family: int | None = None
    ) -> float:
        """Return the highest weighted fraction of any notice contained in paragraph `row`, optionally within `family`."""
        feature_ids = features.columns[
            slice(*np.searchsorted(features.rows, [row, row + 1]))
        ]
        _, entries = expand_ranges(
            self._bounds[feature_ids],
            self._bounds[feature_ids + 1] - self._bounds[feature_ids],
        )
        scores = np.bincount(
            self._holders[entries], self._shares[entries], len(self._classes)
        )
        return float(
            min(
                scores.max(initial=0, where=family is None or self._classes == family),
                1,
            )
        )


@dataclass(frozen=True)
class LicenceModel:
    """`classes` starts with `none` and `unknown`. Assigning a family requires both `min_probability` and `min_similarity`."""

    classes: list[str]
    ngrams: NgramVectorizer
    templates: TemplateMatcher
    weights: np.ndarray
    bias: np.ndarray
    min_probability: float
    min_similarity: float

    def logits(self, features: SparseBinaryMatrix) -> np.ndarray:
        return features.times(self.weights) + self.bias

    def findings(
        self, texts: Sequence[bytes]
    ) -> list[list[tuple[int, str, float, float]]]:
        """Return, per text, a (paragraph index, family, probability, similarity) tuple for each licence paragraph."""
        paragraphs_by_text = [split_paragraphs(text) for text in texts]
        bounds = offsets([len(paragraphs) for paragraphs in paragraphs_by_text])
        features = self.ngrams.find(
            [paragraph for paragraphs in paragraphs_by_text for paragraph in paragraphs]
        )
        logits = self.logits(features)
        rows = np.flatnonzero(logits.argmax(axis=1))
        results = [[] for _ in texts]
        for row, text_index, probabilities in zip(
            rows,
            np.searchsorted(bounds, rows, side="right") - 1,
            _softmax(logits[rows]),
        ):
            best_class = int(probabilities.argmax())
            similarity = self.templates.similarity(features, row, best_class)
            is_confirmed = (
                probabilities[best_class] >= self.min_probability
                and similarity >= self.min_similarity
            )
            family = self.classes[best_class] if is_confirmed else UNKNOWN
            results[text_index].append(
                (
                    int(row - bounds[text_index]),
                    family,
                    float(probabilities[best_class]),
                    similarity,
                )
            )
        return results


def fit_licence_model(
    background: Sequence[bytes],
    max_false_positive_rate: float = 0.05,
    min_similarity: float = 0.5,
    seed: int = 0,
) -> LicenceModel:
    """Train on the known notices, both alone and appended to `background` paragraphs, which also serve as negatives.

    Probabilities are calibrated by temperature scaling on held-out examples. The probability threshold is then
    set so that at most `max_false_positive_rate` of the held-out unknown licences are assigned a family.
    """
    rng = np.random.default_rng(seed)
    notices_by_family = licence_notices.templates()
    classes = [NONE, UNKNOWN, *notices_by_family]
    notices = [
        notice.encode()
        for family_notices in notices_by_family.values()
        for notice in family_notices
    ]
    family_labels = np.repeat(
        np.arange(2, len(classes)),
        [len(family_notices) for family_notices in notices_by_family.values()],
    )
    train_unknown, holdout_unknown = (
        _render_notices(licence_notices.OTHER_LICENCE_NAMES[start::2])
        for start in (0, 1)
    )
    vectorizer = NgramVectorizer(notices + train_unknown)
    matcher = TemplateMatcher(vectorizer, notices, family_labels)

    features = vectorizer.find(background)
    negatives = [
        text
        for row, text in enumerate(background)
        if matcher.similarity(features, row) < min_similarity
    ]
    negatives.insert(0, b"")
    # Add hard negatives: notice words in random order must not be classified as a notice.
    vocabulary = b" ".join(notices).split()
    hard_negatives = [
        b" x ".join(rng.choice(vocabulary, rng.integers(1, 12)))
        for _ in range(len(notices))
    ]

    def build_examples(
        unknown_notices: list[bytes], negative_texts: list[bytes]
    ) -> tuple[SparseBinaryMatrix, np.ndarray]:
        positives = (
            notices
            + unknown_notices
            + 3
            * _render_notices(
                ["x", "x License", "x Public License", "x License, Version 2.0"]
            )
        )
        labels = np.concatenate(
            [family_labels, np.ones(len(positives) - len(notices), np.int64)]
        )
        augmented = [
            negatives[rng.integers(len(negatives))] + b" x " + notice
            for notice in positives
        ]
        labels = np.concatenate(
            [labels, labels, np.zeros(len(negative_texts), np.int64)]
        )
        return vectorizer.find(positives + augmented + negative_texts), labels

    weights, bias = _fit_softmax(
        *build_examples(train_unknown, negatives[0::2] + hard_negatives),
        len(vectorizer),
        len(classes),
    )
    model = LicenceModel(
        classes, vectorizer, matcher, weights, bias, 0.5, min_similarity
    )
    return _calibrate_model(
        model,
        *build_examples(holdout_unknown, negatives[1::2]),
        max_false_positive_rate,
    )


def _render_notices(names: Sequence[str]) -> list[bytes]:
    return [
        template.format(name).encode()
        for name in names
        for template in licence_notices.NOTICE_TEMPLATES
    ]


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def _fit_softmax(
    features: SparseBinaryMatrix,
    labels: np.ndarray,
    num_features: int,
    num_classes: int,
    steps: int = 120,
    l2_penalty: float = 0.05,
) -> tuple[np.ndarray, np.ndarray]:
    weights = np.zeros((num_features, num_classes), order="F")
    bias = np.zeros(num_classes)
    optimiser = Adam([weights, bias])
    transposed = features.transposed(num_features)
    targets = np.eye(num_classes)[labels]
    for step in range(steps):
        errors = _softmax(features.times(weights) + bias) - targets
        optimiser.step(
            [transposed.times(errors) + l2_penalty * weights, errors.sum(axis=0)],
            0.5 * (1 - step / steps),
        )
    return weights, bias


def _calibrate_model(
    model: LicenceModel,
    features: SparseBinaryMatrix,
    labels: np.ndarray,
    max_false_positive_rate: float,
) -> LicenceModel:
    logits = model.logits(features)

    def log_loss(temperature: float) -> float:
        return -np.log(
            _softmax(logits / temperature)[np.arange(len(labels)), labels] + 1e-12
        ).mean()

    temperature = min(np.geomspace(0.5, 4, 13), key=log_loss)
    unknown_scores = _softmax(logits[labels == 1] / temperature)[:, 2:].max(axis=1)
    score_quantile = np.quantile(
        unknown_scores, 1 - max_false_positive_rate, method="higher"
    )
    threshold = max(float(np.nextafter(score_quantile, 1)), model.min_probability)
    return replace(
        model,
        weights=model.weights / temperature,
        bias=model.bias / temperature,
        min_probability=threshold,
    )
