"""Column distribution drift relative to a baseline."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.functions.sql import as_double, quoted
from farewright.operators.columns import require_columns
from farewright.operators.ranking import RunningTotal, with_running_totals


def measure_drift(
    baseline: DataFrame, recent: DataFrame, columns: Sequence[str], period_col: str
) -> DataFrame:
    """Measure each column's drift from the baseline for every non-null string value of `period_col` in `recent`.

    Returns `row_count`, `baseline_mean`, `period_mean` and the exact Kolmogorov-Smirnov `distance`: the
    maximum difference between the two empirical CDFs. Rows are pre-aggregated by value and the CDFs are
    computed over range partitions, so no column is sorted in a single task.
    Returns no rows if the baseline is empty.
    """
    require_columns(baseline, columns, "The baseline")
    require_columns(recent, [period_col, *columns])
    unpivot_expr = (
        f"posexplode(array({', '.join(map(as_double, columns))})) AS (place, value)"
    )
    unpivoted_df = baseline.selectExpr(
        "true AS is_baseline", "'' AS period", unpivot_expr
    ).union(
        recent.filter(f"{quoted(period_col)} IS NOT NULL").selectExpr(
            "false", quoted(period_col), unpivot_expr
        )
    )
    counts_df = unpivoted_df.groupBy("place", "value", "is_baseline", "period").count()
    cumulative_df = with_running_totals(
        counts_df,
        ["place", "value"],
        RunningTotal("base", F.expr("IF(is_baseline, count, 0)"), ["place"]),
        RunningTotal("own", F.col("count"), ["place", "is_baseline", "period"]),
    )
    # A period's CDF is constant between its values, so the maximum difference is at or just below one of them.
    gap_at_value = "abs(base / base_total - own / own_total)"
    gap_below_value = "abs(base_before / base_total - own_before / own_total)"
    summary_df = (
        cumulative_df.filter("base_total > 0")
        .groupBy("place", "is_baseline", "period")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("sum(count * value) / sum(count) AS period_mean"),
            F.expr(f"max(greatest({gap_at_value}, {gap_below_value})) AS distance"),
        )
    )
    comparison_df = summary_df.selectExpr(
        "*",
        "max(IF(is_baseline, period_mean, NULL)) OVER (PARTITION BY place) AS baseline_mean",
    )
    return comparison_df.filter("NOT is_baseline").select(
        F.col("period").alias(period_col),
        F.lit(list(columns))[F.col("place")].alias("column_name"),
        "row_count",
        "baseline_mean",
        "period_mean",
        "distance",
    )
