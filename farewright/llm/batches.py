"""Array helpers for the Arrow batches that tasks work on."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_CHUNK_BYTES = 1 << 19
# Scripts written without spaces count character by character; other non-ASCII punctuation separates words.
_WORD_BREAKS = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}])|[^\pL\pN\pM\x00-\x7f]"
_ASCII_BREAKS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


class WordHashes(NamedTuple):
    """The words of several texts as 64-bit hashes, end to end. Text i has `hashes[bounds[i]:bounds[i + 1]]`."""

    hashes: np.ndarray
    bounds: np.ndarray

    def of_text(self, index: int) -> np.ndarray:
        return self.hashes[self.bounds[index] : self.bounds[index + 1]]

    def owners(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(
            np.arange(len(self.bounds) - 1, dtype=np.int32), np.diff(self.bounds)
        )


def hash_words(texts: Iterable[list[bytes]]) -> WordHashes:
    hashed = [
        np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
        for words in texts
    ]
    return WordHashes(
        np.concatenate([np.empty(0, np.uint64), *hashed]),
        np.cumsum([0, *map(len, hashed)]),
    )


def as_bytes(texts: pa.Array | pa.ChunkedArray) -> list[bytes]:
    return texts.cast(pa.binary()).to_pylist()


def tokenize_words(texts: pa.Array) -> Iterator[list[bytes]]:
    """Each text's runs of letters and digits, in lower case."""
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), _WORD_BREAKS, r" \1 ")
    return (text.translate(_ASCII_BREAKS).split() for text in as_bytes(spaced))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every run of `size` consecutive hashes."""
    count = max(len(hashes) - size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(size):
        combined += hashes[offset : offset + count]
        combined *= HASH_MULTIPLIER
    return combined


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """True for the first row, and for each row that differs from the one before it."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([values[1:] != values[:-1] for values in columns])
    return starts


def position_in_run(starts: np.ndarray) -> np.ndarray:
    """Each row's position, from 0, in the runs that `run_starts` found."""
    positions = np.arange(len(starts))
    return positions - np.maximum.accumulate(positions * starts)


def chunks(values: pa.Array, sizes: pa.Array, limit: int) -> Iterator[pa.Array]:
    """Consecutive slices that exceed a total size of `limit` by their last value at most."""
    sizes = sizes.to_numpy()
    cuts = np.flatnonzero(run_starts((np.cumsum(sizes) - sizes) // limit))
    return (values[start:stop] for start, stop in pairwise([*cuts, len(values)]))


def text_udf(
    function: Callable[[pa.Array], Iterable],
    returns: pa.DataType,
    chunk_bytes: int = _CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """An Arrow UDF that hands `function` whole, non-null texts in chunks, which bounds its working memory."""

    def apply(texts: pa.Array) -> pa.Array:
        parts = [
            pa.array(function(chunk), returns)
            for chunk in chunks(texts, pc.binary_length(texts), chunk_bytes)
        ]
        return pa.concat_arrays([pa.array([], returns), *parts])

    return F.arrow_udf(apply, from_arrow_type(returns))


def as_matrix(
    lists: pa.Array | pa.ChunkedArray, width: int, dtype=np.float64
) -> np.ndarray:
    """Lists of at most `width` numbers as the rows of a matrix, filled up with zeros."""
    matrix = np.zeros((len(lists), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        pc.list_flatten(lists).to_numpy()
    )
    return matrix
