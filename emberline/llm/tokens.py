"""Encode texts to token ids using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import json
import os
import string
from itertools import chain
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from emberline.llm import arrays

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Larger blocks of text have fewer distinct words per byte.
BLOCK_BYTES = 6 * 1024**2

_MAX_CACHE_BYTES = 32 * 1024**2
_WORDS_PER_CALL = 128

_SPACES, _PUNCTUATION = " \n", ".,;:!?"

# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]


class Encoder:
    """Encodes blocks of texts to the same ids as the underlying tokenizer, without adding special tokens.

    The vocabulary is read on the driver and broadcast. It defaults to ``byte_bpe_50k.json``
    in the directory given by the ``TOKENIZER_DIR`` environment variable.

    A plain byte-level BPE never merges a word with the text before its leading space or with trailing
    punctuation. With such a vocabulary, each worker encodes every distinct word once and caches the
    result; otherwise it encodes whole texts.
    """

    def __init__(
        self, spark: SparkSession, path: str | os.PathLike | None = None
    ) -> None:
        tokenizer_json = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        definition = json.loads(tokenizer_json)
        empty_array = pa.array([], pa.binary())
        self._token_bytes = (
            _token_bytes(definition) if _supports_word_splitting(definition) else None
        )
        # Workers reuse their copy of a broadcast across tasks, which preserves the tokenizer and the word cache.
        worker_state = SimpleNamespace(
            definition=tokenizer_json,
            tokenizer=None,
            words=empty_array,
            word_ids=empty_array,
        )
        self._own = spark.sparkContext.broadcast(worker_state)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        if self._token_bytes is None:
            return self._tokenize(texts)
        data, text_offsets = arrays.to_byte_buffer(texts)
        boundaries = _find_word_boundaries(data, text_offsets)
        words = arrays.from_byte_buffer(data, boundaries).dictionary_encode()
        ids, word_offsets = arrays.to_byte_buffer(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return (
            ids.view("<u4"),
            word_offsets[np.searchsorted(boundaries, text_offsets)] // 4,
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return the token ids for each of the distinct ``words``, encoding and caching any cache misses."""
        state = self._own.value
        if state.words.nbytes + state.word_ids.nbytes > _MAX_CACHE_BYTES:
            # Evict the newer half of the cache, since the words seen first are likely the most frequent.
            state.words, state.word_ids = (
                state.words[: len(state.words) // 2],
                state.word_ids[: len(state.words) // 2],
            )
        matches = pc.index_in(state.words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(state.words) + np.arange(len(new_words))

        # Per-call overhead exceeds the cost of a word, so concatenate words that the tokenizer will split again.
        data, offsets = arrays.to_byte_buffer(new_words)
        joins_previous = _mark_spaces_before_words(data, offsets)[offsets] & (
            np.arange(len(offsets)) % _WORDS_PER_CALL > 0
        )
        ids, _ = self._tokenize(
            arrays.from_byte_buffer(data, offsets[~joins_previous]).cast(pa.string())
        )
        new_ids = arrays.from_byte_buffer(
            ids,
            np.searchsorted(arrays.counts_to_offsets(self._token_bytes[ids]), offsets),
        )
        state.words, state.word_ids = pa.concat_arrays(
            [state.words, new_words]
        ), pa.concat_arrays([state.word_ids, new_ids])
        return state.word_ids.take(cache_indices)

    def _tokenize(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        state = self._own.value
        if state.tokenizer is None:
            # Spark already runs a task on every core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state.tokenizer = Tokenizer.from_str(state.definition)
            state.tokenizer.no_truncation()
            state.tokenizer.no_padding()
        ids = [
            state.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), "<u4"), arrays.counts_to_offsets(
            list(map(len, ids))
        )


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = _mark_spaces_before_words(data, text_offsets)
    punctuation_offsets = _find_character_positions(data, _PUNCTUATION)
    is_boundary[
        punctuation_offsets[
            np.isin(data[punctuation_offsets - 1], list(string.ascii_letters.encode()))
        ]
    ] = is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _mark_spaces_before_words(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the spaces and newlines that are followed by a visible character in the same text."""
    space_offsets = _find_character_positions(data[:-1], _SPACES)
    mask = np.zeros(len(data) + 1, bool)
    is_visible = np.arange(256) > ord(" ")
    is_visible[_UNICODE_SPACE_LEAD_BYTES] = False
    mask[space_offsets] = is_visible[data[space_offsets + 1]]
    mask[text_offsets - 1] = False
    return mask


def _find_character_positions(data: np.ndarray, characters: str) -> np.ndarray:
    mask = np.zeros(len(data), bool)
    for byte in characters.encode():
        mask |= data == byte
    return np.flatnonzero(mask)


def _supports_word_splitting(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    return (
        definition.get("normalizer") is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= set(ByteLevel.alphabet())
        and not any(map(_may_cross_word_boundary, definition["added_tokens"]))
    )


def _may_cross_word_boundary(added_token: dict) -> bool:
    is_context_sensitive = any(
        map(added_token.get, ("lstrip", "rstrip", "single_word"))
    )
    return is_context_sensitive or not set(added_token["content"]).isdisjoint(
        _SPACES + _PUNCTUATION
    )


def _token_bytes(definition: dict) -> np.ndarray:
    """Return each token's byte length, indexed by id. A byte-level vocabulary uses one character per byte."""
    byte_lengths = {
        token_id: len(token) for token, token_id in definition["model"]["vocab"].items()
    }
    byte_lengths |= {
        token["id"]: len(token["content"].encode())
        for token in definition["added_tokens"]
    }
    return np.bincount(list(byte_lengths), list(byte_lengths.values())).astype(np.int32)
