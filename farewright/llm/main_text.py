"""Main text extraction for web pages, based on content repeated across the pages of a host.

The token streams of a host's pages are concatenated, and a suffix array gives the number of distinct pages containing
each shingle (a long token sequence). Unique shingles locate the article, and blocks covered by repeated shingles are
boilerplate. Non-repeating boilerplate, such as an advert or comment on a single page, is detected by DOM path and markup.
"""

import json
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_128_digest

from farewright.llm.batches import text_udf
from farewright.llm.host_repeats import (
    MAX_SHARDS,
    PageShingles,
    sum_counts_by_key,
    pack_numbers,
    unpack_numbers,
)
from farewright.llm.markup import ARTICLE_PATH, Block, parse_blocks
from farewright.llm.rows import (
    join_group_columns,
    pack_passthrough,
    text_or_empty,
    unpack_passthrough,
)
from farewright.sources.scratch import materialize

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)"
_GROUPS_PER_SHARD = 8
# Articles can share passages, so an article paragraph is only boilerplate if it appears on nearly all pages.
_TEMPLATE_SHARE, _LEAST_TEMPLATE_PAGES = 0.8, 5
# Score multiplier for a path that contains the headline, applied again if the path is inside an article element.
_MARKUP_BONUS = 4
_FIXTURE_SHARE, _LEAST_FIXTURE_PAGES = 0.25, 3
# Sentinel path that is present on every page and contains no blocks.
_ROOT_PATH = ""

_GROUP_KEY_FIELDS = {"host": pa.string(), "group": pa.int64()}
_DIGESTS_SCHEMA = pa.schema(_GROUP_KEY_FIELDS | {"digest": pa.binary()})
# A group's shingle counts for one shard. `counted` is a bitmap marking its distinct pages that are in no earlier group.
_TOTALS_SCHEMA = pa.schema(
    _GROUP_KEY_FIELDS
    | {"shard": pa.int64(), "counted": pa.binary(), "counts": pa.binary()}
)
_COUNTS_SCHEMA = _TOTALS_SCHEMA.append(pa.field("key_gaps", pa.binary()))
_SUM_FIELDS = dict.fromkeys(("pages", "unique", "repeated"), pa.int64())
# A group's totals for one path. The root path's row also holds `spreads`, the page frequency of each block in the group.
_PATH_STATS_SCHEMA = pa.schema(
    _GROUP_KEY_FIELDS
    | {"place": pa.string()}
    | _SUM_FIELDS
    | {"spreads": pa.list_(pa.list_(pa.int64()))}
)
_RESULT_COLUMNS = "text string, n_blocks bigint, n_repeated bigint"


class _HostLayout(NamedTuple):
    """Host-level layout statistics: the mean number of unique and repeated characters per DOM path.

    `fixtures` holds the paths found on many pages, which belong to the site template rather than to one article.
    """

    unique: dict[str, float]
    repeated: dict[str, float]
    fixtures: set[str]
    pages: int


def extract_main_text(
    pages: DataFrame,
    min_tokens: int = 8,
    group_pages: int = 256,
    group_bytes: int = 16 << 20,
    keep: Sequence[str] = ("page_id", "url"),
) -> DataFrame:
    """Extract the main `text` of each row of `pages` (page_id, url, html), joining the retained blocks with spaces.

    `n_blocks` is the page's total block count. `n_repeated` is the number of dropped blocks covered by sequences of at
    least `min_tokens` tokens shared with other pages. Null or empty HTML yields empty text. Pages without a parseable
    host are treated as one host. Pages with identical blocks are counted once, so duplicates retain their article,
    as does a host's only page.

    Each host is split into groups of at most roughly `group_pages` pages and `group_bytes` of HTML, so no task has to
    process a whole host. Neither setting affects the result: each group emits one partial count per shingle or path,
    and these are summed across all groups. Pages are parsed once and shuffled once.
    """
    if min(min_tokens, group_pages, group_bytes) < 1:
        raise ValueError("min_tokens, group_pages and group_bytes must be positive")
    host = F.lower(F.regexp_extract(text_or_empty("url"), _HOST_PATTERN, 1))
    input_df = pages.select(
        pack_passthrough(pages, keep),
        "page_id",
        "url",
        host.alias("host"),
        text_or_empty("html").alias("html"),
    )
    num_groups = F.ceil(
        F.greatest(
            F.count("*") / group_pages, F.sum(F.octet_length("html")) / group_bytes
        )
    )
    host_stats_df = materialize(
        input_df.groupBy("host").agg(
            F.count("*").alias("pages"), num_groups.alias("groups")
        )
    )
    parsed_df = join_group_columns(input_df, host_stats_df, ["host"], "pages").select(
        "host",
        F.pmod(F.xxhash64("page_id", "url"), "groups").alias("group"),
        F.least(F.ceil(F.col("groups") / _GROUPS_PER_SHARD), F.lit(MAX_SHARDS)).alias(
            "shards"
        ),
        "carried",
        text_udf(
            lambda htmls: map(_parse_and_compress_page, htmls.to_pylist()), pa.binary()
        )("html").alias("page"),
    )

    def group_by_key(df: DataFrame) -> GroupedData:
        return df.toDF(*df.columns).groupBy(*_GROUP_KEY_FIELDS)

    def cogroup_with_pages(other_df: DataFrame) -> PandasCogroupedOps:
        return group_by_key(parsed_df).cogroup(group_by_key(other_df))

    digests_schema, counts_schema, totals_schema, path_stats_schema = map(
        from_arrow_schema,
        (_DIGESTS_SCHEMA, _COUNTS_SCHEMA, _TOTALS_SCHEMA, _PATH_STATS_SCHEMA),
    )
    digests_df = group_by_key(parsed_df).applyInArrow(
        _compute_page_digests, digests_schema
    )
    first_groups_df = digests_df.groupBy("host", "digest").agg(
        F.min("group").alias("group")
    )
    counts_df = cogroup_with_pages(first_groups_df).applyInArrow(
        lambda group, digests: _count_shingles(min_tokens, group, digests),
        counts_schema,
    )
    totals_df = counts_df.groupBy("host", "shard").applyInArrow(
        _merge_shard_counts, totals_schema
    )
    path_stats_df = cogroup_with_pages(totals_df).applyInArrow(
        lambda group, parts: _aggregate_path_stats(min_tokens, group, parts),
        path_stats_schema,
    )
    layout_df = path_stats_df.withColumns(
        {
            name: F.sum(name).over(Window.partitionBy("host", "place"))
            for name in _SUM_FIELDS
        }
    )
    output_schema = StructType(
        [input_df.schema["carried"], *StructType.fromDDL(_RESULT_COLUMNS)]
    )
    extracted_df = cogroup_with_pages(layout_df).applyInArrow(
        _extract_group_text, output_schema
    )
    return unpack_passthrough(
        extracted_df, text="text", n_blocks="n_blocks", n_repeated="n_repeated"
    )


def _parse_and_compress_page(html: str) -> bytes:
    return zstandard.compress(
        json.dumps(parse_blocks(html), ensure_ascii=False).encode()
    )


def _blocks(packed: bytes) -> list[Block]:
    return list(map(Block._make, json.loads(zstandard.decompress(packed))))


def _distinct_pages(group: pa.Table) -> list[bytes]:
    """Return a group's distinct pages, sorted so that page indices are stable across stages and retries."""
    return sorted(set(group["page"].to_pylist()))


def _build_group_table(
    group: pa.Table, rows: list[tuple], schema: pa.Schema
) -> pa.Table:
    key = [group[name][0].as_py() for name in _GROUP_KEY_FIELDS]
    return pa.table(
        list(map(list, zip(*((*key, *row) for row in rows)))), schema=schema
    )


def _compute_page_digests(group: pa.Table) -> pa.Table:
    return _build_group_table(
        group,
        [(xxh3_128_digest(page),) for page in _distinct_pages(group)],
        _DIGESTS_SCHEMA,
    )


def _count_shingles(
    min_tokens: int, group: pa.Table, first_occurrences: pa.Table
) -> pa.Table:
    """Count the pages containing each shingle. A page duplicated across groups is only counted in the first group."""
    pages = _distinct_pages(group)
    owned_digests = set(first_occurrences["digest"].to_pylist())
    is_counted = np.array([xxh3_128_digest(page) in owned_digests for page in pages])
    shingles = PageShingles(
        list(map(_blocks, pages)), min_tokens, group["shards"][0].as_py()
    )
    counts = shingles.page_counts(is_counted)
    counted_bitmap = np.packbits(is_counted).tobytes()
    shard_rows = [
        (
            shard,
            counted_bitmap,
            pack_numbers(counts[indices]),
            pack_numbers(np.diff(shingles.keys[indices], prepend=np.uint64(0))),
        )
        for shard, indices in shingles.by_shard().items()
    ]
    return _build_group_table(group, shard_rows, _COUNTS_SCHEMA)


def _merge_shard_counts(parts: pa.Table) -> pa.Table:
    """Sum the partial counts for one shard of a host, and return the totals for each group's shingles."""
    keys = [unpack_numbers(deltas).cumsum() for deltas in parts["key_gaps"].to_pylist()]
    totals = sum_counts_by_key(
        keys, list(map(unpack_numbers, parts["counts"].to_pylist()))
    )
    return pa.table(
        [
            *parts.select(_TOTALS_SCHEMA.names[:-1]).columns,
            list(map(pack_numbers, totals)),
        ],
        schema=_TOTALS_SCHEMA,
    )


def _aggregate_path_stats(
    min_tokens: int, group: pa.Table, parts: pa.Table
) -> pa.Table:
    """Count pages, unique characters and repeated characters per DOM path, over the group's deduplicated pages."""
    pages = list(map(_blocks, _distinct_pages(group)))
    totals = np.concatenate(
        list(map(unpack_numbers, parts.sort_by("shard")["counts"].to_pylist()))
    )
    block_freqs = PageShingles(
        pages, min_tokens, group["shards"][0].as_py()
    ).block_spreads(totals)
    unique_chars = Counter()
    repeated_chars = Counter()
    page_counts = Counter({block.place: 0 for page in pages for block in page})
    counted_indices = np.flatnonzero(
        np.unpackbits(np.frombuffer(parts["counted"][0].as_py(), np.uint8))
    )
    for page_idx in counted_indices:
        page_counts.update({block.place for block in pages[page_idx]})
        for block, count in zip(pages[page_idx], block_freqs[page_idx]):
            if not block.is_furniture and not block.is_links:
                (unique_chars if count == 1 else repeated_chars)[block.place] += len(
                    block.text
                )
    path_rows = [
        (path, count, unique_chars[path], repeated_chars[path], None)
        for path, count in page_counts.items()
    ]
    return _build_group_table(
        group,
        [(_ROOT_PATH, len(counted_indices), 0, 0, block_freqs), *path_rows],
        _PATH_STATS_SCHEMA,
    )


def _extract_group_text(group: pa.Table, places: pa.Table) -> pa.Table:
    root_row, *path_rows = places.sort_by("place").to_pylist()
    mean_chars = (
        {row["place"]: row[field] / row["pages"] for row in path_rows}
        for field in ("unique", "repeated")
    )
    fixture_threshold = max(_FIXTURE_SHARE * root_row["pages"], _LEAST_FIXTURE_PAGES)
    layout = _HostLayout(
        *mean_chars,
        {row["place"] for row in path_rows if row["pages"] >= fixture_threshold},
        root_row["pages"],
    )
    results = {}
    for packed, block_freqs in zip(_distinct_pages(group), root_row["spreads"]):
        page = _blocks(packed)
        main_indices = _select_main_blocks(page, block_freqs, layout)
        num_repeated = sum(count > 1 for count in block_freqs) - sum(
            block_freqs[index] > 1 for index in main_indices
        )
        results[packed] = (
            " ".join(page[index].text for index in main_indices),
            len(page),
            num_repeated,
        )
    columns = map(list, zip(*map(results.get, group["page"].to_pylist())))
    return pa.table(
        [group["carried"], *columns], ["carried", "text", "n_blocks", "n_repeated"]
    )


def _find_content_root(blocks: list[Block], layout: _HostLayout) -> str | None:
    """Return the page's DOM path with the most unique text host-wide. The page's own text length breaks near ties."""
    scores = {}
    headline_paths = {block.place for block in blocks if block.tag == "h1"}
    for block in blocks:
        if not block.is_links:
            scores[block.place] = (
                scores.get(block.place, layout.unique[block.place])
                + len(block.text) / 100
            )
    bonuses = {
        path: _MARKUP_BONUS ** ((path in headline_paths) + (ARTICLE_PATH in path))
        for path in scores
    }
    return max(scores, key=lambda path: scores[path] * bonuses[path], default=None)


def _is_in_content_root(content_root: str, path: str, layout: _HostLayout) -> bool:
    """Check whether `path` is in the content root. Roots outside an article exclude template paths, except tables."""
    if ARTICLE_PATH in content_root:
        return path.startswith("".join(content_root.partition(ARTICLE_PATH)[:2]))
    is_inside = path.startswith("".join(content_root.partition("/main/")[:2]))
    return (
        path == content_root
        or path.startswith(content_root + "td")
        or is_inside
        and path not in layout.fixtures
    )


def _select_main_blocks(
    page: Sequence[Block], block_freqs: list[int], layout: _HostLayout
) -> list[int]:
    """Return the indices of the non-boilerplate blocks from the headline to the end of the content root."""
    candidates = {
        index: block for index, block in enumerate(page) if not block.is_furniture
    }
    if (content_root := _find_content_root(list(candidates.values()), layout)) is None:
        return []
    # A republished article repeats in full, so only blocks more frequent than the article itself are boilerplate.
    root_stats = sorted(
        (block_freqs[index], len(block.text))
        for index, block in candidates.items()
        if block.place == content_root
    )
    cumulative_lengths = np.cumsum([length for _, length in root_stats])
    repeat_threshold = (
        2
        * root_stats[np.searchsorted(cumulative_lengths, cumulative_lengths[-1] / 10)][
            0
        ]
    )
    template_threshold = max(
        repeat_threshold, _TEMPLATE_SHARE * layout.pages, _LEAST_TEMPLATE_PAGES
    )

    content_indices = [
        index
        for index, block in candidates.items()
        if _is_in_content_root(content_root, block.place, layout)
    ]
    headline_indices = [
        index
        for index, block in candidates.items()
        if block.tag == "h1" and index <= content_indices[-1]
    ]
    start = min(
        [
            content_indices[0],
            *(
                index
                for index in headline_indices[-1:]
                if block_freqs[index] < template_threshold
            ),
        ]
    )

    def should_keep(block: Block, page_count: int) -> bool:
        is_prose = (
            block.place == content_root
            or layout.unique[block.place] > layout.repeated[block.place]
        )
        return page_count < (template_threshold if is_prose else repeat_threshold) and (
            not block.is_links or ARTICLE_PATH in content_root and is_prose
        )

    return [
        index
        for index, block in candidates.items()
        if start <= index <= content_indices[-1]
        and should_keep(block, block_freqs[index])
    ]
