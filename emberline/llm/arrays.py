"""NumPy and Arrow array helpers for vectorized code that runs on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from emberline.llm.corpus import text_or_empty

# Target size of a block of texts. Task memory scales with this or the longest text, whichever is larger.
BLOCK_BYTES = 1024**2

# Per-row overhead added to the text size, which caps the number of rows in a block.
_ROW_BYTES = 256

# Odd multiplier (2^64 divided by the golden ratio) used to combine the hashes of consecutive items.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens in order: each has a text index (``owner``) and a ``vocabulary`` index (``code``)."""

    owner: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array


def iter_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of ``texts``. A slice exceeds ``max_bytes`` only if it holds a single text."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text: Column | str = "text",
    max_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to blocks of texts in an Arrow UDF. Nulls become empty strings and invalid UTF-8 is replaced."""

    def map_blocks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in iter_blocks(texts, max_bytes)]
        )

    return F.arrow_udf(map_blocks, return_type)(F.make_valid_utf8(text_or_empty(text)))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and value offsets of a string or binary array without nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array, inverting :func:`to_byte_buffer`. ``offsets`` are in elements of ``data``."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def matrix_to_binary(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix as one binary value."""
    return from_byte_buffer(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


def binary_to_matrix(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of :func:`matrix_to_binary`. Requires at least one row."""
    return to_byte_buffer(values)[0].view(dtype).reshape(len(values), -1)


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def lists_to_matrix(values: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return values.flatten().to_numpy().reshape(len(values), -1)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Build a struct array from equal-length field arrays."""
    return pa.record_batch(fields).to_struct_array()


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand group sizes into each item's group index and its position within that group."""
    group_ids = np.repeat(np.arange(len(counts)), counts)
    return group_ids, np.arange(len(group_ids)) - counts_to_offsets(counts)[group_ids]


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and for each row that differs from the previous one."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection that mixes values uniformly across all 64 bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def generate_odd_multipliers(count: int) -> np.ndarray:
    """Generate a deterministic sequence of pseudorandom odd 64-bit multipliers."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * HASH_MULTIPLIER
    ) | np.uint64(1)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace, dropping empty tokens."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = tokens.flatten().dictionary_encode()
    token_ids = encoded.indices.to_numpy()
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[token_ids]
    return TokenizedTexts(
        tokens.value_parent_indices().to_numpy()[is_word],
        token_ids[is_word],
        encoded.dictionary,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each string."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def ngram_hashes(
    token_hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and last-token index of each n-gram that lies within a single text."""
    window_count = max(len(token_hashes) - n + 1, 0)
    hashes = np.zeros(window_count, np.uint64)
    for offset in range(n):
        hashes += token_hashes[offset : offset + window_count]
        hashes *= HASH_MULTIPLIER
    starts = np.flatnonzero(text_indices[:window_count] == text_indices[n - 1 :])
    return hashes[starts], starts + n - 1
