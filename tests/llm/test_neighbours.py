"""Tests for nearest-neighbour search against brute-force inner product search."""

import numpy as np
import pytest

from farewright.llm.neighbours import (
    build_index,
    measure_recall,
    nearest_neighbours,
    search,
)
from farewright.llm.queries import embedding_neighbours
from farewright.llm.routing import balanced_partition, neighbour_graph
from tests.support.compare import assert_same_rows, run_duckdb_query

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"
HIT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def reference_neighbours(vectors: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    hits = []
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, float(scores[vec_id]))
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        ]
    return hits


@pytest.fixture(scope="module")
def clustered() -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.normal(size=(40, 16))[rng.integers(40, size=4000)] + 0.2 * rng.normal(
        size=(4000, 16)
    )


def test_recall_on_sample_embeddings(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    vectors = np.array(
        run_duckdb_query(data_dir, "FROM embeddings ORDER BY vec_id")[
            "embedding"
        ].to_pylist()
    )
    expected = reference_neighbours(vectors, range(0, len(vectors), 20), 20)
    rows = embedding_neighbours(spark, data_dir).collect()
    assert sorted((row.query_id, row.rank) for row in rows) == [
        hit[:2] for hit in expected
    ]
    assert all(
        row.score
        == pytest.approx(vectors[row.query_id] @ vectors[row.vec_id], abs=1e-14)
        for row in rows
    )
    recall = len(
        {(row.query_id, row.vec_id) for row in rows} & {hit[::2] for hit in expected}
    ) / len(expected)
    assert recall == pytest.approx(rows[0].measured_recall) and recall >= 0.95


def test_clustered_vectors_need_few_probes(table, clustered):
    vectors = table(VECTOR_SCHEMA, enumerate(clustered.tolist()))
    index = build_index(vectors, sample_rows=2500)
    assert len(index.sizes) == 64 and index.sizes.sum() == 4000
    assert measure_recall(index, vectors, 10)[5] > 0.95


def test_partitions_are_balanced_and_colocate_neighbours(clustered):
    points = clustered / np.linalg.norm(clustered, axis=1, keepdims=True)
    graph = neighbour_graph(points, 10)
    partition_ids = balanced_partition(points, graph, 10)
    assert (
        360
        <= np.bincount(partition_ids).min()
        <= np.bincount(partition_ids).max()
        <= 440
    )
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_exhaustive_probing_is_exact_with_many_duplicate_vectors(table, clustered):
    points = clustered[:1500].copy()
    points[::3] = points[0]
    vectors = table(VECTOR_SCHEMA, enumerate(points.tolist()))
    result = search(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), 20, probes=64
    )
    assert_same_rows(
        result, reference_neighbours(points, range(0, 1500, 20), 20), tolerance=0
    )


def test_edge_case_rows(table, with_clashes):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [2.0, 0.0]),
        (2, [2.0]),
        (2, [2.0]),
        (3, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    vectors = with_clashes(
        table(
            VECTOR_SCHEMA,
            [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        )
    )
    result = nearest_neighbours(
        vectors, vectors.filter("vec_id NOT BETWEEN 1 AND 3"), 20
    )
    assert_same_rows(
        result.select(*HIT_COLUMNS),
        [(0, 1, 1, 2.0), (0, 2, 2, 2.0), (0, 3, 2, 2.0), (0, 4, 3, -1.0)],
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]],
    ids=["none", "alone", "no query"],
)
def test_returns_no_rows_without_queries_or_candidates(table, rows):
    vectors = table(VECTOR_SCHEMA, rows)
    assert nearest_neighbours(vectors, vectors.filter("vec_id = 0"), 5).count() == 0
