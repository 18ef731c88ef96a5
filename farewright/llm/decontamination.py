"""Detect benchmark contamination in training documents using fuzzy matching.

Benchmark items are indexed by length (see `cgk`), and the index is broadcast. Each task slides item-sized windows
over its documents, looks up their keys, and verifies each hit by exact edit distance. The corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.llm.batches import hash_words, tokenize_words, text_udf, window_hashes
from farewright.llm.cgk import WindowIndex, find_best_match_end
from farewright.llm.rows import (
    ID_ONLY,
    pack_passthrough,
    text_or_empty,
    unpack_passthrough,
)
from farewright.sources.scratch import materialize

# Embedding distance grows quadratically with the number of edits, so longer items are split into segments.
_MAX_WINDOW_WORDS = 64
_LEAK_TYPE = pa.struct(
    {
        "distance": pa.int32(),
        "item_id": pa.int64(),
        "start": pa.int64(),
        "stop": pa.int64(),
    }
)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_share: float = 0.2,
    recall: float = 0.99,
    items_per_pass: int = 10_000,
    seed: int = 0,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Return a `contaminated` flag and `leaks`, the matching `benchmark` (item_id, text) items, for each document.

    Texts are compared as lowercase alphanumeric tokens. An item of n words is a leak if a span of the document is
    within `max_edit_share * n` word edits of it. Each leak has the edit `distance`, the `item_id`, and the span's
    `start` and `stop` word offsets; leaks are sorted by distance, then item ID. There are no false positives, and
    exact matches are always found. `recall` is the detection rate for leaks with the maximum allowed edits.

    Documents and items that are null or have no words never match. Duplicate items count once. To bound the
    broadcast size, a benchmark with more than `items_per_pass` items (counting each segment of a long item) is
    processed in multiple passes over the corpus.
    """
    if not 0 <= max_edit_share < 0.5 or not 0 < recall < 1:
        raise ValueError(
            "max_edit_share must be at least 0 and under 0.5, and recall between 0 and 1"
        )
    items = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty().alias("text")
    )
    num_segments = (
        items.select(
            F.sum(F.floor(F.octet_length("text") / (6 * _MAX_WINDOW_WORDS)) + 1)
        ).first()[0]
        or 0
    )
    num_passes = num_segments // items_per_pass + 1

    def find_pass_leaks(pass_id: int) -> Column:
        batch = (
            items.filter(
                F.pmod(F.xxhash64("item_id", "text"), F.lit(num_passes)) == pass_id
            )
            .distinct()
            .toArrow()
        )
        return text_udf(
            BenchmarkIndex(batch, max_edit_share, recall, seed).leaks,
            pa.list_(_LEAK_TYPE),
        )("text")

    df = docs.select(
        pack_passthrough(docs, keep), text_or_empty().alias("text")
    ).withColumn("leaks", find_pass_leaks(0))
    for pass_id in range(1, num_passes):
        df = materialize(df).withColumn(
            "leaks", F.concat("leaks", find_pass_leaks(pass_id))
        )
    return unpack_passthrough(
        df, contaminated=F.size("leaks") > 0, leaks=F.sort_array("leaks")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that `find_leaks` flags as contaminated, preserving all input columns."""
    packed = docs.select(
        "text", pack_passthrough(docs, docs.columns).alias("whole_row")
    )
    return (
        find_leaks(packed, benchmark, keep=["whole_row"], **options)
        .filter("NOT contaminated")
        .select("whole_row.*")
    )


class BenchmarkIndex:
    """An index of benchmark items, with one `WindowIndex` per length-dependent edit threshold."""

    def __init__(
        self, items: pa.Table, max_edit_share: float, recall: float, seed: int
    ):
        items = items.sort_by([("text", "ascending"), ("item_id", "ascending")])
        self._ids = items["item_id"].to_pylist()
        self._words = hash_words(tokenize_words(items["text"]))
        self._edits = (np.diff(self._words.bounds) * max_edit_share + 1e-9).astype(int)
        segments_by_edits = defaultdict(list)
        for item_idx in np.flatnonzero(np.diff(self._words.bounds)):
            words = self._words.of_text(item_idx)
            segments = np.array_split(words, -(-len(words) // _MAX_WINDOW_WORDS))
            # By the pigeonhole principle, at least one segment has no more than the average number of edits.
            segments_by_edits[int(self._edits[item_idx]) // len(segments)] += [
                (item_idx, seg) for seg in segments
            ]
        self.sizes = [
            (
                WindowIndex([seg for _, seg in segments], max_edits, recall, seed),
                np.array([idx for idx, _ in segments]),
            )
            for max_edits, segments in sorted(segments_by_edits.items())
        ]

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words = hash_words(tokenize_words(texts))
        hits = defaultdict(list)
        bigram_hashes = window_hashes(words.hashes, 2)
        for index, item_indices in self.sizes:
            text_ids, starts, passage_ids = index.search(words, bigram_hashes)
            for text_id, item_idx, start in zip(
                text_ids.tolist(), item_indices[passage_ids].tolist(), starts.tolist()
            ):
                hits[text_id, item_idx].append(start)
        leaks = [[] for _ in range(len(texts))]
        for (text_id, item_idx), starts in hits.items():
            leaks[text_id] += self._verified(
                words.of_text(text_id), item_idx, np.sort(starts)
            )
        return leaks

    def _verified(
        self, text: np.ndarray, item_idx: int, starts: np.ndarray
    ) -> list[tuple]:
        """Return the item's best-matching span near the candidate windows, if it is within the edit threshold."""
        pattern = self._words.of_text(item_idx).tolist()
        max_edits = self._edits[item_idx]
        max_span, matches = len(pattern) + max_edits, []
        for cluster in np.split(starts, np.flatnonzero(np.diff(starts) > max_span) + 1):
            offset = max(cluster[0] - max_span, 0)
            distance, stop = find_best_match_end(
                pattern, text[offset : cluster[-1] + max_span + max_edits].tolist()
            )
            matches.append((distance, offset + stop))
        distance, stop = min(matches)
        if distance > max_edits:
            return []
        _, length = find_best_match_end(
            pattern[::-1], text[max(stop - max_span, 0) : stop][::-1].tolist()
        )
        return [(distance, self._ids[item_idx], stop - length, stop)]
