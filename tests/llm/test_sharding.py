"""Tests for consistent-hash sharding: agreement with a per-key reference, shard balance and data movement."""

import zlib
from bisect import bisect_left
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from farewright.llm.queries import ring_shards
from farewright.llm.sharding import (
    assign_shards,
    ring_points,
    shard_capacities,
    write_shards,
)
from tests.support.compare import assert_same_rows, run_duckdb_query


def assert_balanced(rows: list, num_shards: int) -> None:
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {len(slots_by_shard[shard]) for shard in range(num_shards)} <= {
        len(rows) // num_shards,
        -(-len(rows) // num_shards),
    }


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(6000).toDF("doc_id")


def test_corpus_shards_are_balanced_and_colocate_identical_texts(spark, corpus_dir):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in run_duckdb_query(corpus_dir, "FROM documents").to_pylist()
    }
    rows = ring_shards(spark, corpus_dir).collect()
    assert_balanced(rows, 24)
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(
        [
            (row.doc_id, row.size, row.text_crc32, row.law, row.grown_shard)
            for row in rows
        ],
        expected,
    )
    assert (
        len({(texts[row.doc_id], row.shard) for row in rows})
        < len(set(texts.values())) + 24
    )


def test_overflow_is_reassigned_clockwise_on_hash_ring(spark, ids):
    points, owners = zip(
        *sorted(ring_points(spark, 10, 16).select("point", "home_shard").collect())
    )
    hashed = ids.select("doc_id", F.xxhash64("doc_id")).collect()
    pending = sorted(
        (bisect_left(points, position) % len(points), position, doc_id)
        for doc_id, position in hashed
    )
    remaining_capacity = shard_capacities(6000, 10, 0)
    expected = {}
    for hops in range(len(points)):
        for arc, _, doc_id in pending:
            if (
                doc_id not in expected
                and remaining_capacity[shard := owners[(arc + hops) % len(points)]]
            ):
                expected[doc_id] = (
                    doc_id,
                    shard,
                    600 - remaining_capacity[shard],
                    owners[arc],
                )
                remaining_capacity[shard] -= 1
    assert_same_rows(assign_shards(ids, 10, points_per_shard=16), expected.values())


@pytest.mark.parametrize("slack", [0, 0.1])
def test_adding_shard_moves_few_rows(ids, slack):
    before, after = (
        dict(assign_shards(ids, n, slack=slack).select("doc_id", "shard").collect())
        for n in (24, 25)
    )
    assert sum(before[doc_id] != after[doc_id] for doc_id in before) < 6000 * 3 / 25
    assert max(Counter(after.values()).values()) <= 240 * (1 + slack) + 1


def test_skewed_key_is_spread_across_shards_and_partitions(ids, as_if_large, settings):
    settings({"spark.sql.shuffle.partitions": "24"})
    docs = ids.withColumn("site", F.expr("IF(doc_id % 3 = 0, NULL, doc_id)"))
    sharded = assign_shards(docs, 24, key="site")
    rows = sharded.withColumn("task", F.spark_partition_id()).collect()
    assert_balanced(rows, 24)
    assert max(Counter(row.task for row in rows).values()) < 6000 / 10
    assert_same_rows(assign_shards(docs.repartition(3), 24, key="site"), sharded)
    assert "Python" not in sharded._jdf.queryExecution().executedPlan().toString()


def test_edge_case_rows(documents, odd_rows):
    docs = documents(odd_rows)
    rows = assign_shards(docs, 4, key="text", keep=docs.columns).collect()
    assert_balanced(rows, 4)
    assert_same_rows([row[:4] for row in rows], odd_rows)


def test_empty_input(documents):
    assert assign_shards(documents(), 3).count() == 0


def test_shard_files_are_in_slot_order(ids, tmp_path):
    write_shards(assign_shards(ids, 3), str(tmp_path / "shards"))
    files = list(tmp_path.glob("shards/shard=*/*.parquet"))
    assert [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files] == [
        list(range(2000))
    ] * 3


def test_slot_assignment_with_duplicate_ids_is_independent_of_input_order(documents):
    rows = [(doc_id, f"text {i}") for doc_id in (None, 1) for i in range(10)]
    forward, backward = (
        assign_shards(documents(rows[::step]), 3, keep=["doc_id", "text"])
        for step in (1, -1)
    )
    assert set(forward.collect()) == set(backward.collect())
