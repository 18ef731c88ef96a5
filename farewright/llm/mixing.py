"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

Each source is first replicated as many whole times as fit in its target. The remainder is a fixed-size sample with
unequal inclusion probabilities: documents with probability 1 are always included, and the others are selected in
ascending order of their random odds divided by their inclusion odds.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farewright.llm.rows import (
    ID_ONLY,
    WORD_PATTERN,
    join_group_columns,
    pack_passthrough,
    passthrough_hash,
    text_or_empty,
    unpack_passthrough,
)
from farewright.sources.scratch import materialize

# SQL expression for a document's contribution to the sample size, keyed by the unit of that size.
_COST_EXPRESSIONS = {"words": "size", "documents": "1L"}


def mix_sources(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_copies: int = 2,
    importance: Column | None = None,
    fixed: str = "words",
    seed: int = 0,
    keep: Sequence[str] = ID_ONLY,
) -> DataFrame:
    """Compute each row's number of `copies` in the mix, along with its `size` in words, `source_size` and `target`.

    A budget of `volume` times the total word count is split across sources by `weight`, an expression over a table
    with one row per source and the columns `source` and `source_size`. Targets are capped at `max_copies` times the
    source size, and the excess is redistributed by weight. A null source is treated as a regular source; a null or
    negative weight is treated as 0.

    Within a source, the probability of an extra copy is proportional to `importance`, an expression over `docs`
    quantized to about 1%. It defaults to the log of the size, so fragments are sampled less often than full documents.
    `fixed` is the unit of the sample size. With "words", each source is within half a document of its target;
    with "documents", the document count is exact and the word count matches in expectation.

    Rows with no words or without a positive importance only get whole copies. Ties are broken by ascending ID, and
    duplicate rows are ranked consecutively. The result depends on the rows and the seed, not on partitioning or order.
    """
    if fixed not in _COST_EXPRESSIONS or volume < 0 or max_copies < 1:
        raise ValueError(
            f"fixed must be one of {', '.join(_COST_EXPRESSIONS)}, volume at least 0 and max_copies at least 1"
        )
    input_df = materialize(
        _with_sampling_columns(docs, importance, seed, keep).withColumn(
            "cost", F.expr(_COST_EXPRESSIONS[fixed])
        )
    )
    plans_df = materialize(_build_source_plans(input_df, weight, volume, max_copies))
    cutoffs_df = _compute_sample_cutoffs(
        _with_pareto_rank(input_df, plans_df)
    ).withColumnRenamed("source", "cut_source")
    plans_df = materialize(
        plans_df.join(cutoffs_df, F.expr("source <=> cut_source"), "left").drop(
            "cut_source"
        )
    )

    # Only each source's cutoff bucket is sorted. No other rows are shuffled.
    ranked_df = _with_pareto_rank(input_df, plans_df)
    in_cutoff_bucket = F.expr("coalesce(bucket = cut_bucket, false)")
    rank_window = Window.partitionBy("source").orderBy(
        "pareto_rank", "doc_id", "size", passthrough_hash()
    )
    cumulative_cost = F.col("cost_before") + F.sum("cost").over(
        rank_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    cutoff_bucket_df = ranked_df.filter(in_cutoff_bucket).withColumn(
        "sampled", cumulative_cost - F.col("cost") / 2 <= F.col("sample_size")
    )
    other_buckets_df = ranked_df.filter(~in_cutoff_bucket).withColumn(
        "sampled", F.expr("coalesce(bucket < cut_bucket, chance = 1)")
    )
    return unpack_passthrough(
        other_buckets_df.unionByName(cutoff_bucket_df),
        size="size",
        source_size="source_size",
        target="target",
        chance="chance",
        copies=F.expr("INT(whole_copies + INT(sampled))"),
    )


def mixed_corpus(docs: DataFrame, weight: Column, **options) -> DataFrame:
    """Return the rows of `docs` unchanged, each repeated by the number of copies that `mix_sources` assigns it."""
    packed_df = docs.withColumn("whole_row", pack_passthrough(docs, docs.columns))
    plan_df = mix_sources(packed_df, weight, keep=["whole_row"], **options)
    return plan_df.select(F.inline(F.array_repeat("whole_row", F.col("copies"))))


def _with_sampling_columns(
    docs: DataFrame, importance: Column | None, seed: int, keep: Sequence[str]
) -> DataFrame:
    word_count = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("bigint")
    importance_cols = (
        [] if importance is None else [importance.cast("double").alias("importance")]
    )
    df = docs.select(
        pack_passthrough(docs, keep),
        "doc_id",
        F.col("source").cast("string"),
        word_count.alias("size"),
        *importance_cols,
    )
    raw_importance = F.log1p("size") if importance is None else F.col("importance")
    # Quantizing limits each source to a few hundred importance levels, regardless of its document count.
    quantized_importance = F.when(
        (raw_importance > 0) & (raw_importance < float("inf")),
        F.exp(F.round(F.log(raw_importance), 2)),
    ).otherwise(0.0)
    sampling_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "size"), 12)
    return df.withColumns(
        {
            "importance": F.signum("size") * quantized_importance,
            "draw": (sampling_hash + 0.5) / 2**52,
        }
    )


def _build_source_plans(
    df: DataFrame, weight: Column, volume: float, max_copies: int
) -> DataFrame:
    """Compute each source's target, whole copy count, importance-to-probability factor and sample size."""
    levels_df = df.groupBy("source", "importance").agg(
        F.count("*").alias("documents"),
        F.sum("size").alias("words"),
        F.sum("cost").alias("cost"),
    )
    sources_df = levels_df.groupBy("source").agg(
        F.sum("documents").alias("documents"),
        F.sum("words").alias("source_size"),
        F.collect_list(F.struct("importance", "words", "cost")).alias("levels"),
    )
    sources_df = sources_df.withColumns(
        {
            "weight": F.greatest(weight.cast("double"), F.lit(0.0)),
            "cap": F.col("source_size") * max_copies,
        }
    )
    sources_df = sources_df.withColumn(
        "budget", volume * F.sum("source_size").over(Window.partitionBy())
    )
    targets_df = _with_fill_factor(sources_df, [], "source").withColumn(
        "target", F.expr("least(cap, factor * weight)")
    )
    targets_df = targets_df.withColumn(
        "whole_copies", F.expr("floor(target / greatest(source_size, 1))")
    )

    plan_cols = ["source", "documents", "source_size", "target", "whole_copies"]
    remainders_df = targets_df.select(*plan_cols, F.inline("levels")).selectExpr(
        "*",
        "importance * words AS weight",
        "words AS cap",
        "target - whole_copies * source_size AS budget",
    )
    sample_size = F.expr(
        "round(sum(IF(factor * importance < 1, factor * importance * cost, 0)), 3) AS sample_size"
    )
    return (
        _with_fill_factor(remainders_df, ["source"], "importance")
        .groupBy(*plan_cols, "factor")
        .agg(sample_size)
    )


def _with_fill_factor(
    df: DataFrame, partition_cols: Sequence[str], tiebreak_col: str
) -> DataFrame:
    """Add the water-filling `factor` at which allocations `least(cap, factor * weight)` sum to `budget` or are all capped.

    Rows saturate in order of cap / weight. Assuming the wrong number of saturated rows underestimates the factor,
    so the maximum over all candidates is the solution and no iteration is needed.
    """
    asc_window = Window.partitionBy(*partition_cols).orderBy(
        F.try_divide("cap", "weight").asc_nulls_last(), tiebreak_col
    )
    saturated_total = F.sum("cap").over(
        asc_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("cap")
    desc_window = Window.partitionBy(*partition_cols).orderBy(
        F.try_divide("cap", "weight").desc_nulls_first(), F.desc(tiebreak_col)
    )
    remaining_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidates_df = df.withColumn(
        "factor", F.try_divide(F.col("budget") - saturated_total, remaining_weight)
    )
    return candidates_df.withColumn(
        "factor",
        F.coalesce(
            F.max("factor").over(Window.partitionBy(*partition_cols)), F.lit(0.0)
        ),
    )


def _with_pareto_rank(df: DataFrame, plans_df: DataFrame) -> DataFrame:
    """Assign a Pareto rank and one of sqrt(documents) rank-ordered buckets to rows with 0 < `chance` < 1."""
    joined_df = join_group_columns(df, plans_df, ["source"], "documents")
    rank_expr = "IF(chance > 0 AND chance < 1, (draw / (1 - draw)) / (chance / (1 - chance)), NULL)"
    return (
        joined_df.withColumn("chance", F.expr("least(1D, factor * importance)"))
        .withColumn("pareto_rank", F.expr(rank_expr))
        .withColumn(
            "bucket", F.expr("floor(sqrt(documents) * (1 - 1 / (1 + pareto_rank)))")
        )
    )


def _compute_sample_cutoffs(ranked_df: DataFrame) -> DataFrame:
    """Return the bucket in which each source reaches its sample size, and the total cost of the preceding buckets."""
    candidates_df = ranked_df.filter("bucket IS NOT NULL")
    buckets_df = candidates_df.groupBy("source", "sample_size", "bucket").agg(
        F.sum("cost").alias("cost")
    )
    cost_before = F.sum("cost").over(
        Window.partitionBy("source").orderBy("bucket")
    ) - F.col("cost")
    within_budget_df = buckets_df.withColumn("before", cost_before).filter(
        "before <= sample_size"
    )
    return within_budget_df.groupBy("source").agg(
        F.max("bucket").alias("cut_bucket"), F.max("before").alias("cost_before")
    )
