"""Batch tokenization that produces the same token ids as encoding each text with the `tokenizers` library."""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from castweave.llm.batches import MemoizedFunction, offsets
from castweave.llm.words import split_at_offsets

_OTHER, _SIGN, _LETTER, _SPACE, _STOP = range(5)
_WORDS_PER_CALL = 256


def _classify_byte(character: str) -> int:
    if character in " \n":
        return _SPACE
    if not "!" <= character <= "~":
        return _OTHER
    return _LETTER if character.isalpha() else _STOP if character in ".," else _SIGN


_BYTE_CLASSES = bytes(_classify_byte(chr(byte)) for byte in range(256))


class Encoder:
    """Batch encoder built from a tokenizer's JSON config. It does not add special tokens.

    A standard byte-level BPE never merges across the start of a word, so each distinct word is encoded
    once and cached, which is about ten times faster. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        # Disable the built-in word cache: it outlives the tokenizer, so every task on a worker would leak one.
        if hasattr(self._tokenizer.model, "_resize_cache"):
            self._tokenizer.model._resize_cache(0)
        self._word_ids = None
        if _supports_per_word_encoding(json.loads(tokenizer_json)):
            vocabulary = self._tokenizer.get_vocab()
            token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            token_bytes[list(vocabulary.values())] = [
                len(token) for token in vocabulary
            ]
            # Memoizing a bound method would create a reference cycle that keeps the encoder and cache alive after the task.
            self._word_ids = MemoizedFunction(
                partial(_encode_words, self._tokenizer, token_bytes)
            )

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._word_ids is None:
            token_ids = [_encode_text(self._tokenizer, text) for text in texts]
            return np.concatenate(token_ids), offsets([len(ids) for ids in token_ids])
        data = b"".join(texts)
        text_offsets = offsets([len(text) for text in texts])
        word_offsets = _find_word_boundaries(data, text_offsets)
        token_ids = self._word_ids(split_at_offsets(data, word_offsets))
        return (
            token_ids.values.to_numpy(),
            token_ids.offsets.to_numpy().astype(np.int64)[
                np.searchsorted(word_offsets, text_offsets)
            ],
        )


def _encode_text(tokenizer: Tokenizer, text: bytes) -> np.ndarray:
    (encoding,) = tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)
    return np.array(encoding.ids, np.int32)


def _encode_words(
    tokenizer: Tokenizer, token_bytes: np.ndarray, words: pa.Array
) -> pa.ListArray:
    """Encode adjacent words in one call where no token can span them, then split the ids per word by byte length."""
    data = b"".join(words.to_pylist())
    word_offsets = offsets(pc.binary_length(words).to_numpy())
    is_chunk_boundary = ~_find_safe_token_boundaries(data)[word_offsets]
    is_chunk_boundary[::_WORDS_PER_CALL] = is_chunk_boundary[-1] = True
    chunks = split_at_offsets(data, word_offsets[is_chunk_boundary]).to_pylist()
    token_ids = np.concatenate(
        [np.empty(0, np.int32), *(_encode_text(tokenizer, chunk) for chunk in chunks)]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(offsets(token_bytes[token_ids]), word_offsets), token_ids
    )


def _supports_per_word_encoding(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    required_settings = {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "use_regex": True,
    }

    def is_safe_added_token(token: dict) -> bool:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        return not is_context_sensitive and all(
            _classify_byte(character) in (_LETTER, _SIGN)
            for character in token["content"]
        )

    return (
        config["normalizer"] is None
        and config["model"]["type"] == "BPE"
        and required_settings.items() <= pre_tokenizer.items()
        and all(is_safe_added_token(token) for token in config["added_tokens"])
    )


def _find_safe_token_boundaries(data: bytes) -> np.ndarray:
    """Return a mask of the byte offsets that are guaranteed token boundaries, so each side can be encoded separately.

    An offset is safe before a space or newline that follows a visible character, and before a period
    or comma that follows an ASCII letter. All two-byte characters from U+00C0 up are visible.
    """
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    raw_bytes = np.frombuffer(data, np.uint8)
    is_visible = (byte_classes != _OTHER) & (byte_classes != _SPACE)
    is_visible[1:] |= (raw_bytes[:-1] >= 0xC3) & (raw_bytes[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & (byte_classes[1:] == _SPACE) | (
        byte_classes[:-1] == _LETTER
    ) & (byte_classes[1:] == _STOP)
    return is_boundary


def _find_word_boundaries(data: bytes, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = _find_safe_token_boundaries(data)
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
