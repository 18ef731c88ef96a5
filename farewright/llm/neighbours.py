"""Approximate nearest neighbour search by inner product, over learned partitions (see `routing`).

Each row is assigned to its most probable partition. A query probes several of its most probable partitions and ranks
their rows exactly. The number of probes is calibrated by measuring recall against a brute-force search of all rows.

Inputs have the columns `vec_id` and `embedding`. A row is excluded, as both query and candidate, if its ID is null
or its vector is null, empty, all zeros or has a null or non-finite component. Shorter vectors are zero-padded.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farewright.llm.batches import as_matrix, position_in_run, run_starts
from farewright.llm.routing import Router, fit_router
from farewright.sources.scratch import materialize

_SAMPLE_ROWS = 8192
_MIN_PARTITIONS = 64
_ROWS_PER_PARTITION = 4096
_SAMPLED_ROWS_PER_PARTITION = 32
_ELEMENTS_PER_TILE = 1 << 22
_PRODUCTS_PER_BLOCK = 1 << 21
_HITS_SCHEMA = "query_id bigint, vec_id bigint, score double"


class NeighbourIndex(NamedTuple):
    """All valid rows with their `partition`, materialized in the shared scratch directory, and the partition sizes."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray

    @property
    def dimensions(self) -> int:
        return len(self.router.weights)


def build_index(vectors: DataFrame, sample_rows: int = _SAMPLE_ROWS) -> NeighbourIndex:
    """Learn partitions from at most `sample_rows` rows, and assign every row to a partition.

    Targets one partition per 4,096 rows with a minimum of 64, capped at one per 32 distinct sampled vectors.
    """
    vectors_df = _filter_valid_vectors(vectors)
    row_count, dimensions = vectors_df.select(
        F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(1))
    ).first()
    sample = np.unique(
        as_matrix(
            _sample_by_id_hash(vectors_df, row_count, sample_rows)["embedding"],
            dimensions,
        ),
        axis=0,
    )
    target_partitions = max(row_count // _ROWS_PER_PARTITION, _MIN_PARTITIONS)
    router = fit_router(
        sample,
        max(min(target_partitions, len(sample) // _SAMPLED_ROWS_PER_PARTITION), 1),
    )

    @F.arrow_udf("bigint")
    def assign_partition(embeddings: pa.Array) -> pa.Array:
        return pa.array(router.logits(as_matrix(embeddings, dimensions)).argmax(axis=1))

    vectors_df = materialize(
        vectors_df.withColumn("partition", assign_partition("embedding"))
    )
    sizes = np.zeros(len(router.biases), int)
    for partition, size in vectors_df.groupBy("partition").count().collect():
        sizes[partition] = size
    return NeighbourIndex(vectors_df, router, sizes)


def measure_recall(
    index: NeighbourIndex, queries: DataFrame, k: int, sample_rows: int = 500
) -> np.ndarray:
    """Return recall@k for 1, 2, ... probes, measured on at most `sample_rows` queries.

    The sampled queries are sent to every task and compared with all rows. Recall is 1 if there are no true neighbours.
    """
    queries = _prepare_queries(queries, index)
    dimensions = index.dimensions
    sample = _sample_by_id_hash(queries, queries.count(), sample_rows)

    def search_brute_force(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hits, row_indices = _exact_knn(sample, batch, k, dimensions)
            yield from hits.append_column(
                "partition", batch["partition"].take(row_indices)
            ).to_batches()

    ground_truth = _rank_top_k(
        index.rows.mapInArrow(search_brute_force, f"{_HITS_SCHEMA}, partition bigint"),
        k,
    ).toArrow()
    if not len(ground_truth):
        return np.ones(len(index.sizes))
    partition_ranks = np.argsort(
        index.router.ranking(as_matrix(sample["embedding"], dimensions)), axis=1
    )
    hit_partition_ranks = partition_ranks[
        np.searchsorted(sample["vec_id"], ground_truth["query_id"]),
        ground_truth["partition"].to_numpy(),
    ]
    return np.bincount(hit_partition_ranks, minlength=len(index.sizes)).cumsum() / len(
        ground_truth
    )


def search(index: NeighbourIndex, queries: DataFrame, k: int, probes: int) -> DataFrame:
    """Find the k nearest rows in each query's top `probes` partitions, probing more if those have too few rows.

    Returns `query_id`, a 1-based `rank`, `vec_id` and `score`, the inner product in double precision. Ties are broken
    by ascending ID, and rows with the query's own ID are excluded. Queries with the same ID share one result list.

    Large partitions are split into tiles and queries into blocks, which limits each task to a few million values
    even under heavy skew, such as a third of all rows having the same vector.
    """
    queries, (_, router, sizes), dimensions = (
        _prepare_queries(queries, index),
        index,
        index.dimensions,
    )
    max_tile_rows = max(_ELEMENTS_PER_TILE // max(dimensions, k), 1)
    tile_counts = -(-sizes // min(max_tile_rows, 2 * int(sizes.mean()) + 1))
    tile_offsets = np.cumsum(tile_counts) - tile_counts
    num_blocks = queries.count() // max_tile_rows + 1

    @F.arrow_udf("array<bigint>")
    def route_to_tiles(embeddings: pa.Array) -> pa.Array:
        ranking = router.ranking(as_matrix(embeddings, dimensions))
        is_probed = (np.arange(len(sizes)) < probes) | (
            np.cumsum(sizes[ranking], axis=1) - sizes[ranking] <= k
        )
        tiles_per_probe = tile_counts[ranking] * is_probed
        probe_indices = np.repeat(
            np.arange(tiles_per_probe.size), tiles_per_probe.ravel()
        )
        tile_ids = tile_offsets[ranking.ravel()[probe_indices]] + position_in_run(
            run_starts(probe_indices)
        )
        return pa.ListArray.from_arrays(
            np.cumsum([0, *tiles_per_probe.sum(axis=1)]), tile_ids
        )

    partition_idx = F.col("partition").cast("int")
    tile_offset, tile_count = (
        F.get(F.lit(values), partition_idx) for values in (tile_offsets, tile_counts)
    )
    candidates_df = index.rows.select(
        (tile_offset + F.pmod(F.xxhash64("vec_id"), tile_count)).alias("tile"),
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(num_blocks - 1))).alias(
            "block"
        ),
        "vec_id",
        "embedding",
    )
    routed_queries_df = queries.select(
        F.explode(route_to_tiles.asNondeterministic()("embedding")).alias("tile"),
        F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).alias("block"),
        "vec_id",
        "embedding",
    )
    cogrouped = routed_queries_df.groupBy("tile", "block").cogroup(
        candidates_df.groupBy("tile", "block")
    )
    return _rank_top_k(
        cogrouped.applyInArrow(
            lambda query_block, candidates: _exact_knn(
                query_block, candidates, k, dimensions
            )[0],
            _HITS_SCHEMA,
        ),
        k,
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    recall: float = 0.95,
    sample_rows: int = _SAMPLE_ROWS,
) -> DataFrame:
    """Index `vectors` and `search` them with the fewest probes whose measured recall reaches `recall`.

    The `probes` and `measured_recall` columns report the chosen setting. `sample_rows` limits the training sample,
    and therefore the number of partitions; increase it for tables with many millions of rows.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be positive, and recall over 0 and at most 1")
    index = build_index(vectors, sample_rows)
    recall_curve = measure_recall(index, queries, k)
    probes = int(np.searchsorted(recall_curve, recall)) + 1
    calibration_cols = {
        "probes": F.lit(probes),
        "measured_recall": F.lit(float(recall_curve[probes - 1])),
    }
    return search(index, queries, k, probes).withColumns(calibration_cols)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    # Spark orders NaN above infinity, so checking a vector's min and max detects any non-finite component.
    max_abs_expr = "greatest(abs(array_max(embedding)), abs(array_min(embedding)))"
    not_null_expr = "vec_id IS NOT NULL AND NOT exists(embedding, x -> x IS NULL)"
    df = vectors.selectExpr("BIGINT(vec_id) AS vec_id", "embedding")
    return df.filter(
        f"{not_null_expr} AND {max_abs_expr} > 0 AND {max_abs_expr} < DOUBLE('inf')"
    )


def _prepare_queries(queries: DataFrame, index: NeighbourIndex) -> DataFrame:
    """Truncate valid queries to the index's dimensions, since extra components would only be multiplied by zero."""
    return _filter_valid_vectors(queries).withColumn(
        "embedding", F.slice("embedding", 1, index.dimensions)
    )


def _sample_by_id_hash(df: DataFrame, row_count: int, sample_size: int) -> pa.Table:
    """Sample at most `sample_size` of `row_count` rows by ID hash, and return them sorted by ID."""
    hash_fraction = (
        F.shiftrightunsigned(F.xxhash64(F.lit("sample"), "vec_id"), 11) / 2**53
    )
    return (
        df.filter(hash_fraction * row_count < 2 * sample_size)
        .orderBy(hash_fraction)
        .limit(sample_size)
        .toArrow()
        .sort_by("vec_id")
    )


def _rank_top_k(hits_df: DataFrame, k: int) -> DataFrame:
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return hits_df.select("query_id", rank, *hits_df.columns[1:]).filter(
        F.col("rank") <= k
    )


def _exact_knn(
    queries: pa.Table, candidates: pa.Table, k: int, dimensions: int
) -> tuple[pa.Table, np.ndarray]:
    """Return each query's exact k nearest neighbours, and their row indices in `candidates`."""
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = as_matrix(queries["embedding"], dimensions)
    ids, vectors = candidates["vec_id"].to_numpy(), as_matrix(
        candidates["embedding"], dimensions
    )
    # Among duplicate vectors, only the k + 1 with the smallest IDs can appear in any query's top k.
    group_ids = np.unique(
        vectors.view(f"V{8 * dimensions}").ravel(), return_inverse=True
    )[1]
    order = np.lexsort((ids, group_ids))
    row_indices = order[position_in_run(run_starts(group_ids[order])) <= k]
    ids, vectors = ids[row_indices], vectors[row_indices]

    block_hits = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    block_size = _PRODUCTS_PER_BLOCK // (len(ids) + 1) + 1
    for start in range(0, len(query_vectors) if len(ids) else 0, block_size):
        block, non_self_mask = (
            query_vectors[start : start + block_size],
            query_ids[start : start + block_size, None] != ids,
        )
        products = np.where(non_self_mask, block @ vectors.T, -np.inf)
        # Matmul rounding error varies by position, so use it only to shortlist, then rescore in a fixed summation order.
        tolerance = (
            4
            * dimensions
            * np.finfo(float).eps
            * (np.abs(block) @ np.abs(vectors).max(axis=0))
        )
        threshold = (
            np.partition(products, -min(k, len(ids)), axis=1)[:, -min(k, len(ids))]
            - tolerance
        )
        query_idx, candidate_idx = np.nonzero(
            non_self_mask & (products >= threshold[:, None])
        )
        scores = sum(
            query_col[query_idx] * candidate_col[candidate_idx]
            for query_col, candidate_col in zip(block.T, vectors.T)
        )
        order = np.lexsort((ids[candidate_idx], -scores, query_idx))
        top_k = order[position_in_run(run_starts(query_idx[order])) < k]
        block_hits.append(
            (start + query_idx[top_k], candidate_idx[top_k], scores[top_k])
        )
    query_idx, candidate_idx, scores = map(np.concatenate, zip(*block_hits))
    return (
        pa.table(
            {
                "query_id": query_ids[query_idx],
                "vec_id": ids[candidate_idx],
                "score": scores,
            }
        ),
        row_indices[candidate_idx],
    )
