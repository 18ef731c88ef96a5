"""Sharding by consistent hashing with bounded loads (Mirrokni et al., 2018), using only DataFrame operations.

Each shard has many points (virtual nodes) on a 64-bit hash ring. A row maps to the first point at or after its key's
hash and overflows clockwise past full shards. All rows in an arc follow the same probe sequence, so overflow is
computed from per-arc row counts, and a row's rank within its arc then determines its shard and slot.
"""

import json
import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farewright.functions.sql import column
from farewright.llm.rows import (
    ID_ONLY,
    pack_passthrough,
    passthrough_hash,
    unpack_passthrough,
)
from farewright.sources.scratch import materialize

_LOWEST, _HIGHEST = -(2**63), 2**63 - 1
_PLACEMENTS_TYPE = "array<struct<arc: int, first_rank: bigint, stop_rank: bigint, shard: int, first_slot: bigint>>"


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    points_per_shard: int = 256,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Assign each row a zero-based `shard`, a contiguous zero-based `slot` in it, and its `home_shard` before overflow.

    With `slack=0`, shard row counts differ by at most one. Otherwise no shard exceeds the mean by more than that
    fraction, rounded up, and fewer rows overflow. Rows with the same `key` are colocated unless their shard reaches
    capacity partway through them. Null is a regular key, and duplicate rows each get a slot. The result is
    independent of input order and partitioning. Rows are shuffled once, and keys may be arbitrarily skewed: hot
    keys are salted by `doc_id`, so only rows that also share an id must be sorted by a single task.
    """
    if num_shards < 1 or points_per_shard < 1 or slack < 0:
        raise ValueError(
            "shards and points_per_shard must be positive, and slack at least 0"
        )
    spark = docs.sparkSession
    hashed_docs = docs.select(
        pack_passthrough(docs, keep),
        F.xxhash64(column(key)).alias("position"),
        F.xxhash64("doc_id").alias("tie"),
    )
    hashes = materialize(hashed_docs.select("position", "tie"))
    total_rows = hashes.count()
    ring = materialize(ring_points(spark, num_shards, points_per_shard))

    # Rank each arc in salted buckets (`lane`) of about sqrt(total_rows) rows. At most that many keys span buckets,
    # and there are at most 3 * sqrt(total_rows) buckets beyond one per arc, so both tables can always be broadcast.
    bucket_size = math.isqrt(total_rows) + 1
    hot_keys = materialize(
        hashes.groupBy("position").count().filter(F.col("count") > bucket_size)
    )
    salt = F.coalesce(
        -1 - F.pmod("tie", F.ceil(F.col("count") / bucket_size)),
        F.pmod("position", F.lit(bucket_size // (num_shards * points_per_shard) + 1)),
    )

    def assign_buckets(df: DataFrame) -> DataFrame:
        return (
            _with_arc(df, ring)
            .join(F.broadcast(hot_keys), "position", "left")
            .withColumn("lane", salt)
        )

    buckets = (
        assign_buckets(hashes).groupBy("arc", "lane").agg(F.count("*").alias("rows"))
    )
    bucket_offset = F.sum("rows").over(
        Window.partitionBy("arc").orderBy("lane")
    ) - F.col("rows")
    buckets = materialize(buckets.withColumn("before", bucket_offset))
    arcs = ring.join(
        buckets.groupBy("arc").agg(F.sum("rows").alias("rows")), "arc", "left"
    )
    _, home_shards, loads = zip(
        *sorted(arcs.selectExpr("arc", "home_shard", "coalesce(rows, 0)").collect())
    )
    placements = assign_arcs_to_shards(
        home_shards, loads, shard_capacities(total_rows, num_shards, slack)
    )
    placements = spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(json.dumps(placements)), _PLACEMENTS_TYPE))
    )

    bucket_window = Window.partitionBy("arc", "lane").orderBy(
        "position", "tie", passthrough_hash()
    )
    rank = F.col("before") + F.row_number().over(bucket_window) - 1
    ranked = (
        assign_buckets(hashed_docs)
        .join(F.broadcast(buckets), ["arc", "lane"])
        .withColumn("rank", rank)
    )
    assigned = ranked.join(F.broadcast(placements), "arc").filter(
        "rank >= first_rank AND rank < stop_rank"
    )
    return unpack_passthrough(
        assigned,
        shard="shard",
        slot=F.expr("first_slot + rank - first_rank"),
        home_shard="home_shard",
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the output of `assign_shards` as one Parquet file per shard, in slot order. The path must not exist."""
    sharded.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def ring_points(
    spark: SparkSession, num_shards: int, points_per_shard: int
) -> DataFrame:
    """Build the hash ring: one row per `point`, with its `home_shard` and the index of the `arc` that ends at it.

    A shard's points are independent of the shard count, so adding a shard only moves hash ranges to the new shard.
    """
    nodes = spark.range(0, num_shards * points_per_shard, 1, 1)
    points = nodes.selectExpr(
        f"INT(id DIV {points_per_shard}) AS home_shard",
        "xxhash64('point', id) AS point",
    )
    return points.withColumn(
        "arc", F.row_number().over(Window.orderBy("point", "home_shard")) - 1
    )


def shard_capacities(total_rows: int, num_shards: int, slack: float) -> list[int]:
    if slack:
        return [math.ceil((1 + slack) * total_rows / num_shards)] * num_shards
    return [
        total_rows // num_shards + (shard < total_rows % num_shards)
        for shard in range(num_shards)
    ]


def assign_arcs_to_shards(
    home_shards: Sequence[int], loads: Sequence[int], capacities: Sequence[int]
) -> list[dict]:
    """Map the rank ranges of each arc to a shard and a starting slot.

    All pending rows advance one point per round, so no row displaces one that is closer to its home shard. An arc
    is split only when a shard reaches capacity, giving at most one placement per arc plus one per shard.
    """
    shard_sizes = [0] * len(capacities)
    assigned_counts = [0] * len(loads)
    placements = []
    pending_arcs, hops = range(len(loads)), 0
    while pending_arcs := [
        arc for arc in pending_arcs if assigned_counts[arc] < loads[arc]
    ]:
        for arc in pending_arcs:
            shard = home_shards[(arc + hops) % len(home_shards)]
            if num_rows := min(
                loads[arc] - assigned_counts[arc],
                capacities[shard] - shard_sizes[shard],
            ):
                rank_range = {
                    "arc": arc,
                    "first_rank": assigned_counts[arc],
                    "stop_rank": assigned_counts[arc] + num_rows,
                }
                placements.append(
                    rank_range | {"shard": shard, "first_slot": shard_sizes[shard]}
                )
                assigned_counts[arc] += num_rows
                shard_sizes[shard] += num_rows
        hops += 1
    return placements


def _with_arc(df: DataFrame, ring: DataFrame) -> DataFrame:
    """Add the `arc` and `home_shard` of each `position`, using a hash join on its leading bits."""
    ring_window = Window.orderBy("arc")
    arc_start = F.lag("point").over(ring_window) + 1
    last_point = F.max("point").over(Window.partitionBy())
    arcs = ring.withColumns(
        {
            "low": F.coalesce(arc_start, F.lit(_LOWEST)),
            "high": F.col("point"),
            "last": last_point,
        }
    )
    wraparound_arc = arcs.filter("arc = 0").withColumns(
        {"low": F.col("last") + 1, "high": F.lit(_HIGHEST)}
    )
    range_bins = arcs.union(wraparound_arc).selectExpr(
        "arc",
        "home_shard",
        "low",
        "high",
        "explode(sequence(shiftright(low, 50), shiftright(high, 50))) AS sector",
    )
    join_condition = F.expr(
        "shiftright(position, 50) = sector AND position BETWEEN low AND high"
    )
    return df.join(F.broadcast(range_bins), join_condition).drop(
        "low", "high", "sector"
    )
