"""Regression metrics as aggregate expressions for global, grouped and streaming aggregations.

A missing label or prediction is not skipped: it makes the metrics NaN.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farewright.functions.sql import as_double

SCORE_SCHEMA = "r2_score double, mae double, max_error double"


def r2(label_col: str, prediction_col: str) -> Column:
    """Compute the coefficient of determination (R-squared), which may be negative.

    The result is NaN for a single row. For constant labels it is 1 if the predictions are exact and 0 otherwise.
    """
    actual = as_double(label_col)
    residual = _residual_sql(label_col, prediction_col)
    return F.expr(
        f"""CASE WHEN count(*) < 2 OR isnan(max(abs({residual}))) THEN DOUBLE('nan')
                 WHEN min({actual}) = max({actual}) THEN DOUBLE(max(abs({residual})) = 0)
                 ELSE 1 - try_divide(sum({residual} * {residual}) / count(*), var_pop({actual})) END"""
    )


def mae(label_col: str, prediction_col: str) -> Column:
    """Compute the mean absolute error."""
    return F.expr(
        f"try_divide(sum(abs({_residual_sql(label_col, prediction_col)})), count(*))"
    )


def max_error(label_col: str, prediction_col: str) -> Column:
    """Compute the maximum absolute error."""
    return F.expr(f"max(abs({_residual_sql(label_col, prediction_col)}))")


def scores(label_col: str, prediction_col: str = "prediction") -> list[Column]:
    """Return the `r2_score`, `mae` and `max_error` expressions for use in a single aggregation."""
    return [
        r2(label_col, prediction_col).alias("r2_score"),
        mae(label_col, prediction_col).alias("mae"),
        max_error(label_col, prediction_col).alias("max_error"),
    ]


def _residual_sql(label_col: str, prediction_col: str) -> str:
    return (
        f"coalesce({as_double(label_col)} - {as_double(prediction_col)}, DOUBLE('nan'))"
    )
