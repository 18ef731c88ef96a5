"""Count how many of a host's pages contain each token shingle, for hosts of any size.

The host's suffix array is built in partitions, one per group of pages. Each partition counts pages per shingle, and
the counts are summed by shard, so no task holds an entire host and the totals don't depend on the partitioning.

Within long blocks, the suffix array is sampled using minimizers (Grabowski and Raniszewski, 2015). Identical text
yields identical, overlapping samples, so a repeated block is fully covered, and a repeated span within a block is
covered except for less than one shingle at either end.
"""

from collections.abc import Sequence

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from farewright.llm.batches import WordHashes, hash_words, run_starts, window_hashes
from farewright.llm.markup import Block

# A shingle's key is a hash of its tokens. The bits above the lowest `_CODE_BITS` are its shard ID.
_CODE_BITS = 44
MAX_SHARDS = (1 << 64 - _CODE_BITS) - 1
# Blocks up to this multiple of the shingle size keep all their suffixes.
_SHORT_BLOCK_RUNS = 4
# Fraction of tokens that must be covered for a block to count as covered. Allows for a date or name in boilerplate.
_COVERAGE_THRESHOLD = 0.7


class PageShingles:
    """Shingles of `min_tokens` tokens from a set of distinct pages. `keys` holds their unique keys in ascending order.

    Each block has one markup token plus one token per word, so a sequence of one-word links also forms a shingle.
    """

    def __init__(self, pages: Sequence[Sequence[Block]], min_tokens: int, shards: int):
        blocks = [block for page in pages for block in page]
        words = hash_words(
            [f"<{block.place} {block.tag}>".encode(), *block.text.encode().split()]
            for block in blocks
        )
        self._words = words
        self._min_tokens = min_tokens
        self._page_sizes = [len(page) for page in pages]
        page_ids = np.repeat(np.arange(len(pages)), self._page_sizes)[words.owners()]
        hashes = window_hashes(words.hashes, min_tokens)

        suffixes, matches_previous = suffix_array(words.hashes, min_tokens)
        is_sampled = _sample_shingle_starts(words, hashes, page_ids, min_tokens)[
            suffixes
        ]
        self._suffixes = suffixes[is_sampled]
        is_new = run_starts(np.cumsum(~matches_previous)[is_sampled])
        keys = hashes[self._suffixes[is_new]] % np.uint64(shards << _CODE_BITS)
        self.keys, key_indices = np.unique(keys, return_inverse=True)
        self._runs, self._pages = (
            key_indices[np.cumsum(is_new) - 1],
            page_ids[self._suffixes],
        )

    def by_shard(self) -> dict[int, slice]:
        """Map each shard ID to its slice of `keys`. Return a single empty shard if there are no shingles."""
        shard_ids, starts, sizes = np.unique(
            self.keys >> _CODE_BITS, return_index=True, return_counts=True
        )
        return dict(zip(shard_ids.tolist(), map(slice, starts, starts + sizes))) or {
            0: slice(0)
        }

    def page_counts(self, page_mask: np.ndarray) -> np.ndarray:
        """For each key, count the pages selected by `page_mask` that contain its shingle."""
        is_counted = run_starts(self._runs, self._pages) & page_mask[self._pages]
        return np.bincount(self._runs[is_counted], minlength=len(self.keys))

    def block_spreads(self, totals: np.ndarray) -> list[list[int]]:
        """Return each block's page frequency, by page, from the `totals` of the shingles covering it; 1 if unique."""
        start_freqs = np.ones(len(self._words.hashes), np.int64)
        bounds = self._words.bounds
        start_freqs[self._suffixes] = totals[self._runs]
        token_freqs = start_freqs.copy()
        for offset in range(1, self._min_tokens):
            np.maximum(
                token_freqs[offset:], start_freqs[:-offset], out=token_freqs[offset:]
            )
        sorted_freqs = (
            np.sort(self._words.owners().astype(np.int64) << 36 | token_freqs)
            & (1 << 36) - 1
        )
        block_freqs = sorted_freqs[
            bounds[:-1] + (np.diff(bounds) * (1 - _COVERAGE_THRESHOLD)).astype(int)
        ]
        return [
            part.tolist()
            for part in np.split(block_freqs, np.cumsum(self._page_sizes)[:-1])
        ]


def suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first `depth` tokens using prefix doubling (Manber and Myers, 1993).

    Also returns a mask of the suffixes that share this prefix with the previous one; ties are in text order.
    A deeper sort is unnecessary, since any longer repeat is covered by the repeats of length `depth` within it.
    """
    ranks = np.unique(tokens, return_inverse=True)[1] + 1
    prefix_len = 1
    base = len(tokens) + 1
    while prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        pairs = ranks * base
        pairs[:-step] += ranks[step:]
        ranks = np.unique(pairs, return_inverse=True)[1] + 1
        prefix_len = prefix_len + step
    ranks, suffixes = np.divmod(np.sort(ranks * base + np.arange(len(tokens))), base)
    return suffixes, ~run_starts(ranks)


def _sample_shingle_starts(
    words: WordHashes, hashes: np.ndarray, page_ids: np.ndarray, size: int
) -> np.ndarray:
    """Mark sampled shingle starts: all of a short block, both ends of any block, and minimizers of `size` hashes."""
    is_sampled = (np.diff(words.bounds) <= _SHORT_BLOCK_RUNS * size)[words.owners()]
    is_sampled[words.bounds[:-1]] = is_sampled[
        words.bounds[words.bounds >= size] - size
    ] = True
    remaining_in_page = np.cumsum(np.bincount(page_ids))[page_ids] - np.arange(
        len(page_ids)
    )
    if len(hashes) >= size:
        minimizer_offsets = sliding_window_view(hashes, size).argmin(axis=1)
        window_starts = np.flatnonzero(remaining_in_page >= 2 * size - 1)
        is_sampled[window_starts + minimizer_offsets[window_starts]] = True
    return is_sampled & (remaining_in_page >= size)


def sum_counts_by_key(
    keys: list[np.ndarray], counts: list[np.ndarray]
) -> list[np.ndarray]:
    """Sum counts by key across all partitions and return the totals aligned with each partition's keys."""
    key_indices = np.unique(np.concatenate(keys), return_inverse=True)[1]
    totals = np.bincount(key_indices, np.concatenate(counts))[key_indices]
    return np.split(
        totals, np.cumsum([len(partition_keys) for partition_keys in keys])[:-1]
    )


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Byte-shuffle and compress non-negative integers, so the zero high bytes of small values compress well."""
    return zstandard.compress(
        numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def unpack_numbers(packed: bytes) -> np.ndarray:
    return (
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(8, -1)
        .T.flatten()
        .view(np.uint64)
    )
