"""Cross-document substring deduplication with a count-min sketch prefilter.

Most word windows in a corpus are unique, and shuffling each with its digest and position would move several times
the corpus size. Instead, documents are hash-partitioned into blocks and processed in three steps:

1. Build a sketch of each block's windows. The sketches are merged by addition and can only overestimate.
2. Hash and group only the windows estimated to occur in multiple documents, to find their first document.
3. In each block, remove the windows that first occurred in another document.

A fixed-size sketch would saturate and filter out nothing, so this one scales with the corpus. It is sharded by hash
range, with one task merging each shard, and is never collected or broadcast. The texts are shuffled once.
"""

from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from xxhash import xxh3_128_digest

from farewright.llm.batches import (
    HASH_MULTIPLIER,
    hash_words,
    position_in_run,
    run_starts,
    window_hashes,
)
from farewright.llm.rows import text_or_empty
from farewright.operators.sizes import get_shuffle_partitions

_SKETCH_ROWS = 3
_BLOCKS_PER_SHARD = 2
_CODE_BITS = 32
_MAX_ID = np.iinfo(np.int64).max

# Sparse sketch for one block and shard: each 32-bit hash code increments one counter in every sketch row.
_SKETCH_SCHEMA = pa.schema(
    {"block": pa.int64(), "shard": pa.int64(), "codes": pa.binary()}
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        "words": pa.int64(),
        "block": pa.int64(),
        "settled": pa.bool_(),
        "doc_id": pa.int64(),
        "high": pa.int64(),
        "low": pa.int64(),
        "start": pa.int64(),
    }
)
_RESULT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_words": pa.int64(),
        "n_removed": pa.int64(),
        "removed_spans": pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()})),
        "kept_text": pa.string(),
    }
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    block_bytes: int = 8 << 20,
    counters_per_window: float = 4,
) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller integer id.

    Returns `doc_id`, `n_words`, `n_removed`, `removed_spans` (zero-based, half-open word ranges) and `kept_text`,
    the remaining words joined by single spaces. Windows are taken from the original input and compared by 128-bit
    digest, without normalising words. Null texts have no words, and nothing is removed from texts shorter than a
    window. Duplicates within a document, or between rows with the same id, are ignored. Null ids sort last.

    `block_bytes` is the amount of text a task holds at a time, and `counters_per_window` sets the sketch width: 4
    gives a false positive rate of about 1% on unique windows. Neither affects the result.
    """
    if window < 1:
        raise ValueError("A window has at least one word")
    total_bytes = (
        docs.select(F.sum(F.octet_length(text_or_empty()) + 8)).first()[0] or 0
    )
    num_blocks = max(total_bytes // block_bytes + 1, get_shuffle_partitions(docs))
    num_shards = max(num_blocks // _BLOCKS_PER_SHARD, get_shuffle_partitions(docs))

    def group_by_block() -> GroupedData:
        df = docs.select(
            F.col("doc_id").cast("bigint").alias("doc_id"),
            text_or_empty().cast("binary").alias("text"),
        )
        return df.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_blocks))
        ).groupBy("block")

    sketch_schema, candidates_schema, result_schema = map(
        from_arrow_schema, (_SKETCH_SCHEMA, _CANDIDATES_SCHEMA, _RESULT_SCHEMA)
    )
    sketches = group_by_block().applyInArrow(
        lambda block: _build_sketch(window, num_shards, block), sketch_schema
    )
    frequent_codes = sketches.groupBy("shard").applyInArrow(
        lambda shard: _merge_sketches(counters_per_window, shard), sketch_schema
    )
    cogrouped = group_by_block().cogroup(frequent_codes.groupBy("block"))
    candidates = cogrouped.applyInArrow(
        lambda block, codes: _hash_candidate_windows(window, num_shards, block, codes),
        candidates_schema,
    )
    first_id = F.min("doc_id").over(Window.partitionBy("high", "low", "settled"))
    repeats = candidates.withColumn("first_id", first_id).where(
        "settled OR first_id < doc_id"
    )
    return (
        group_by_block()
        .cogroup(repeats.select("words", "block", "start").groupBy("block"))
        .applyInArrow(_remove_repeated_spans, result_schema)
    )


def _sort_block(block: pa.Table) -> tuple[pa.ChunkedArray, list[bytes]]:
    """Return a block's ids and texts in deterministic order, so word offsets are stable across steps and retries."""
    sorted_block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return sorted_block["doc_id"], sorted_block["text"].to_pylist()


def _window_keys(
    texts: list[bytes], window: int, num_shards: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window keys (shard and hash code), the windows' word offsets, and the texts' word offsets."""
    words = hash_words(text.split() for text in texts)
    hashes = window_hashes(words.hashes, window)
    doc_indices = words.owners()
    starts = np.flatnonzero(doc_indices[: len(hashes)] == doc_indices[window - 1 :])
    return hashes[starts] % np.uint64(num_shards << _CODE_BITS), starts, words.bounds


def _build_sketch(window: int, num_shards: int, block: pa.Table) -> pa.Table:
    """Sketch each window's document frequency within a block, capped at 2 because the filter only tests for > 1."""
    keys, starts, doc_offsets = _window_keys(
        block["text"].to_pylist(), window, num_shards
    )
    order = np.argsort(keys)
    keys = keys[order]
    doc_indices = np.searchsorted(doc_offsets, starts, "right")[order]
    is_new_key = run_starts(keys)
    sketch_keys = np.sort(
        np.concatenate(
            [keys[is_new_key], np.unique(keys[~is_new_key & run_starts(doc_indices)])]
        )
    )
    shard_ids = sketch_keys >> _CODE_BITS
    codes = sketch_keys.astype(np.uint32)
    shard_starts = np.flatnonzero(run_starts(shard_ids))
    compressed = [
        _compress_codes(codes[start:stop])
        for start, stop in pairwise([*shard_starts, len(codes)])
    ]
    return pa.table(
        [
            [block["block"][0].as_py()] * len(compressed),
            shard_ids[shard_starts],
            compressed,
        ],
        schema=_SKETCH_SCHEMA,
    )


def _compress_codes(codes: np.ndarray) -> bytes:
    """Delta-encode, byte-shuffle and compress sorted codes. The deltas' high bytes compress well when grouped."""
    return zstandard.compress(
        np.diff(codes, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes(),
        1,
    )


def _decompress_codes(packed: bytes) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(4, -1)
    return byte_planes.T.flatten().view(np.uint32).cumsum(dtype=np.uint32)


def _merge_sketches(counters_per_window: float, sketches: pa.Table) -> pa.Table:
    """Merge all block sketches for one shard and return each block's codes with an estimated count above 1."""
    block_codes = list(map(_decompress_codes, sketches["codes"].to_pylist()))
    width = int(counters_per_window * sum(map(len, block_codes))) + 1
    is_frequent = count_min_estimates(np.concatenate(block_codes), width) > 1
    block_masks = np.split(
        is_frequent, np.cumsum([len(codes) for codes in block_codes])[:-1]
    )
    frequent_codes = [
        _compress_codes(codes[mask]) for codes, mask in zip(block_codes, block_masks)
    ]
    return pa.table(
        [sketches["block"], sketches["shard"], frequent_codes], schema=_SKETCH_SCHEMA
    )


def count_min_estimates(codes: np.ndarray, width: int) -> np.ndarray:
    """Return the count-min estimate for each code, an upper bound on its frequency in `codes`."""
    estimates = np.full(len(codes), np.iinfo(np.uint32).max, np.uint32)
    hashes = codes.astype(np.uint64)
    for _ in range(_SKETCH_ROWS):
        hashes = (hashes ^ hashes >> 29) * HASH_MULTIPLIER
        buckets = ((hashes >> 32) * np.uint64(width) >> 32).view(np.int64)
        counters = np.zeros(width, np.uint32)
        np.add.at(counters, buckets, np.uint32(1))
        np.minimum(estimates, counters[buckets], out=estimates)
    return estimates


def _hash_candidate_windows(
    window: int, num_shards: int, block: pa.Table, frequent_codes: pa.Table
) -> pa.Table:
    """Return the windows that pass the prefilter, each with the high and low halves of its digest.

    A window found in an earlier document of the same block is a known duplicate (`settled`) and is keyed by document
    and block instead of by digest. This limits skew: each digest's group gets only one document per block. Adjacent
    windows that are all known duplicates, or all identical, are merged into a row covering `words` words from `start`.
    """
    ids, texts = _sort_block(block)
    keys, starts, doc_offsets = _window_keys(texts, window, num_shards)
    candidate_keys = [
        _decompress_codes(codes) | np.uint64(shard << _CODE_BITS)
        for shard, codes in zip(
            frequent_codes["shard"].to_pylist(), frequent_codes["codes"].to_pylist()
        )
    ]
    starts = starts[
        pc.is_in(keys, pa.chunked_array(candidate_keys, pa.uint64())).to_numpy(
            zero_copy_only=False
        )
    ]
    digests = bytearray()
    candidate_bounds = np.searchsorted(starts, doc_offsets)
    for row in np.flatnonzero(np.diff(candidate_bounds)):
        words, positions = (
            texts[row].split(),
            starts[candidate_bounds[row] : candidate_bounds[row + 1]]
            - doc_offsets[row],
        )
        digests += b"".join(
            [
                xxh3_128_digest(b" ".join(words[pos : pos + window]))
                for pos in positions.tolist()
            ]
        )
    high, low = np.frombuffer(digests, np.int64).reshape(-1, 2).T.copy()
    doc_indices = np.repeat(np.arange(len(texts)), np.diff(candidate_bounds))
    doc_ids = ids.fill_null(_MAX_ID).to_numpy()[doc_indices]

    order = np.lexsort((low, high))
    is_duplicate = np.empty(len(starts), bool)
    first_occurrence = order[
        np.arange(len(order)) - position_in_run(run_starts(high[order], low[order]))
    ]
    is_duplicate[order] = doc_ids[first_occurrence] < doc_ids[order]
    block_ids = np.full(len(starts), block["block"][0].as_py())
    high[is_duplicate], low[is_duplicate] = (
        doc_ids[is_duplicate],
        block_ids[is_duplicate],
    )
    run_offsets = np.flatnonzero(
        run_starts(high, low, doc_indices, starts - np.arange(len(starts)))
    )
    run_columns = [
        values[run_offsets]
        for values in (block_ids, is_duplicate, doc_ids, high, low, starts)
    ]
    return pa.table(
        [np.diff(run_offsets, append=len(starts)) + window - 1, *run_columns],
        schema=_CANDIDATES_SCHEMA,
    )


def _remove_repeated_spans(block: pa.Table, repeats: pa.Table) -> pa.Table:
    ids, texts = _sort_block(block)
    repeats, offset, rows = repeats.sort_by("start"), 0, []
    starts = repeats["start"].to_numpy()
    stops = starts + repeats["words"].to_numpy()
    for text in texts:
        kept_words = words = text.split()
        first, last, spans = *starts.searchsorted([offset, offset + len(words)]), []
        if first < last:
            start_counts, stop_counts = (
                np.bincount(positions[first:last] - offset, minlength=len(words) + 1)
                for positions in (starts, stops)
            )
            keep_mask = np.cumsum(start_counts - stop_counts) == 0
            span_bounds = np.flatnonzero(np.diff(keep_mask, prepend=True)).tolist()
            kept_words = list(compress(words, keep_mask.tolist()))
            spans = list(zip(span_bounds[::2], span_bounds[1::2]))
        rows.append(
            (len(words), len(words) - len(kept_words), spans, b" ".join(kept_words))
        )
        offset += len(words)
    return pa.table([ids, *map(list, zip(*rows))], schema=_RESULT_SCHEMA)
