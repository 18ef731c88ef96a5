"""Near-duplicate detection with SimHash (Charikar, 2002) and pigeonhole blocking (Manku et al., 2007).

Two fingerprints within Hamming distance d match on at least one of any d + 1 disjoint bit blocks, so only
fingerprints that share a block are compared. A bucket that is too large for one task is split recursively in the
same way, on the bits not yet in its mask. This misses no pairs and always terminates, since f unmasked bits allow
only 2**f distinct fingerprints.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from farewright.llm.batches import as_bytes, chunks, text_udf
from farewright.llm.components import connected_components
from farewright.llm.rows import (
    join_group_columns,
    pack_passthrough,
    passthrough_hash,
    text_or_empty,
    unpack_passthrough,
)
from farewright.sources.scratch import materialize, materialize_with_totals
from farewright.sources.tables import create_small_table

_BITS = 64
_HASH_SEED = 42
_MEMBERS_PER_CHUNK = 1 << 15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a non-null text column as a bigint.

    Only ASCII letters are lowercased. Every shingle, including duplicates, is hashed with XXH64, and a bit is set
    if it is set in more than half of the hashes. A text shorter than `shingle_words` is a single shingle, and a
    text with no words has fingerprint 0.
    """
    return text_udf(
        lambda texts: [
            _compute_simhash(text, shingle_words) for text in as_bytes(texts)
        ],
        pa.int64(),
    )(text)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    bucket_size: int = 1024,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Null and empty texts have
    fingerprint 0 and are matched normally. Duplicate rows are preserved. Null ids are ignored when taking the
    minimum, so a component with only null ids has a null `component_id`. `bucket_size` limits the number of
    fingerprints compared pairwise in one bucket; it affects the plan but never the result.
    """
    if not 0 <= max_distance < _BITS or bucket_size < 2**max_distance:
        raise ValueError(
            "max_distance must be from 0 to 63, and bucket_size at least 2**max_distance"
        )
    fingerprints = materialize(
        docs.select(
            "doc_id", fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
        )
    )
    return _with_components(fingerprints, max_distance, bucket_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all its columns.

    Null ids sort last, and ties are broken by a hash of the text. Distinct documents are therefore retained even
    if their ids are equal or null, while duplicate rows are reduced to one. The texts are shuffled at most
    once.
    """
    doc_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(text_or_empty()).alias("digest"),
    )
    groups = near_duplicate_groups(
        docs.select(doc_key.alias("doc_id"), "text"), shingle_words, max_distance
    )
    keep_flags = groups.groupBy(
        F.col("doc_id").alias("identity"), F.expr("doc_id = component_id AS stays")
    ).count()
    keep_flags, totals = materialize_with_totals(
        keep_flags, repeated="count_if(count > 1)"
    )
    keyed_docs = docs.select(
        doc_key.alias("identity"), pack_passthrough(docs, docs.columns)
    )
    if totals.repeated:
        # Spark drops each task's duplicates before the shuffle, so a heavily duplicated row doesn't skew the join.
        row_number = F.row_number().over(
            Window.partitionBy("identity").orderBy(passthrough_hash())
        )
        keyed_docs = keyed_docs.withColumn("copy", row_number).filter("copy = 1")
    return unpack_passthrough(
        keyed_docs.join(keep_flags.filter("stays"), "identity", "left_semi")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, _BITS)
        .sum(axis=0, dtype=np.int32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _with_components(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Add `component_id`, matching only distinct fingerprints so that exact duplicates add no comparisons."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    components = connected_components(
        find_near_duplicate_edges(
            distinct.select("fingerprint"), max_distance, bucket_size
        )
    )
    connected = materialize(
        distinct.join(
            components.withColumnRenamed("node", "fingerprint"), "fingerprint"
        )
    )
    min_ids = connected.groupBy("component").agg(
        F.min("first_id").alias("least_id"), F.count("*").alias("members")
    )
    labels = join_group_columns(connected, min_ids, ["component"], "members").select(
        "fingerprint", "least_id"
    )
    labelled = distinct.join(labels, "fingerprint", "left").selectExpr(
        "fingerprint", "copies", "coalesce(least_id, first_id) AS component_id"
    )
    return join_group_columns(
        fingerprints, materialize(labelled), ["fingerprint"], "copies"
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return edges (`node`, `other`) over distinct fingerprints that give the same components as all matching pairs."""
    num_blocks = max_distance + 1
    bucket_keys = ["mask", "block"]
    completed = []
    members = fingerprints.withColumn(
        "mask", F.explode(F.lit(_refine_mask(0, num_blocks)).cast("array<bigint>"))
    )
    while True:
        members = members.selectExpr(
            "mask", "fingerprint & mask AS block", "fingerprint"
        )
        oversized = materialize(
            members.groupBy(*bucket_keys).count().filter(F.col("count") > bucket_size)
        )
        if not (masks := oversized.agg(F.collect_set("mask")).first()[0]):
            break
        completed.append(members.join(oversized, bucket_keys, "left_anti"))
        overflow = join_group_columns(
            members, oversized, bucket_keys, "count"
        ).selectExpr("mask AS parent", "fingerprint")
        splits = [
            (mask, child_mask)
            for mask in masks
            for child_mask in _refine_mask(mask, num_blocks)
        ]
        splits = create_small_table(
            members.sparkSession, splits, "parent bigint, mask bigint"
        )
        members = materialize(overflow).join(F.broadcast(splits), "parent")
    members = reduce(DataFrame.unionByName, completed, members)
    buckets = members.groupBy(*bucket_keys).agg(
        F.collect_list("fingerprint").alias("members")
    )
    candidate_buckets = buckets.filter(F.size("members") > 1).select("members")
    return candidate_buckets.mapInArrow(
        partial(_verify_candidates, max_distance), "node bigint, other bigint"
    )


def _refine_mask(mask: int, num_blocks: int) -> list[int]:
    """Split the unmasked bits evenly into blocks and return `mask` extended by each, as signed 64-bit integers."""
    unmasked_bits = [1 << bit for bit in range(_BITS) if not mask >> bit & 1]
    sign = 1 << (_BITS - 1)
    return [
        ((mask | sum(unmasked_bits[block::num_blocks])) + sign) % (2 * sign) - sign
        for block in range(num_blocks)
    ]


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Check Hamming distances within each bucket, emitting a spanning forest instead of all matching pairs."""
    for batch in batches:
        for buckets in chunks(
            batch["members"], pc.list_value_length(batch["members"]), _MEMBERS_PER_CHUNK
        ):
            fingerprints = buckets.flatten().to_numpy()
            sizes = pc.list_value_length(buckets).to_numpy()
            bits = fingerprints.view(np.uint64)
            bucket_ends = np.repeat(np.cumsum(sizes), sizes)
            roots = np.arange(len(fingerprints))
            left = np.arange(len(fingerprints))
            for offset in range(1, sizes.max()):
                left = left[left + offset < bucket_ends[left]]
                matches = left[
                    np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
                ]
                roots = _union_find(roots, matches, matches + offset)
            has_edge = fingerprints != fingerprints[roots]
            yield pa.record_batch(
                {"node": fingerprints[has_edge], "other": fingerprints[roots][has_edge]}
            )


def _union_find(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each (`left`, `right`) pair with a vectorised union-find and return the root of every element."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
