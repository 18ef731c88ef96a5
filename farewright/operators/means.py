"""Per-category means for bar charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from farewright.functions.missing import nan_to_null
from farewright.functions.sql import column
from farewright.operators.columns import require_columns
from farewright.operators.ranking import with_row_number


def group_means(
    df: DataFrame, by: str, measures: Sequence[str] | None = None
) -> DataFrame:
    """Compute the mean of each measure per non-null category, defaulting to all numeric and boolean columns.

    Booleans average to a proportion. Missing values are ignored per column; the mean is null if all are missing.
    """
    if measures is None:
        measure_types = (NumericType, BooleanType)
        measures = [
            field.name
            for field in df.schema
            if isinstance(field.dataType, measure_types) and field.name != by
        ]
    require_columns(df, [by, *measures])
    non_null_df = df.filter(column(by).isNotNull())
    if not measures:
        return non_null_df.select(column(by)).distinct()
    return non_null_df.groupBy(column(by)).agg(
        *(F.avg(nan_to_null(name)).alias(name) for name in measures)
    )


def build_bar_series(means_df: DataFrame, category: str, measure: str) -> DataFrame:
    """Select one measure from the group means and add `bar_position`, the row number in category order."""
    require_columns(means_df, [category, measure])
    bars_df = with_row_number(
        means_df.select(column(category), column(measure)), category, "bar_position"
    )
    return bars_df.withColumn("bar_position", F.col("bar_position").cast("int"))
