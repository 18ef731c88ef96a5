"""Means and covariances of many columns from one aggregation: the sufficient statistics for least squares."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewright.errors import BadInputError
from farewright.functions.sql import as_double, number, quoted
from farewright.operators.columns import require_columns
from farewright.operators.condense import variance_name, get_weight_expr

# Maximum ratio of squared mean to variance. Sums of squares lose about this factor of precision to cancellation.
_MAX_CANCELLATION_RATIO = 1e3
# With more columns, the pairwise sums exceed Spark's 100-field limit for whole-stage codegen.
_MAX_PAIRWISE_COLUMNS = 10


@dataclass(frozen=True)
class Moments:
    """The total weight (row count if unweighted), means and population covariances of a set of columns.

    A constant column has covariances of exactly 0.
    """

    columns: tuple[str, ...]
    weight: float
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_sums(
        cls, columns: Sequence[str], sums: Sequence[float], origin: Any = 0.0
    ) -> Moments:
        """Build moments from one `moment_sums` array computed relative to `origin`."""
        sums = np.asarray(sums, dtype=float)
        num_cols = len(columns)
        weight, varies, totals, products = np.split(
            sums, [1, 1 + num_cols, 1 + 2 * num_cols]
        )
        if not np.isfinite(sums).all():
            non_finite_cols = [
                name for name, total in zip(columns, totals) if not np.isfinite(total)
            ]
            raise BadInputError(
                f"Missing or infinite values in {', '.join(non_finite_cols or columns)}"
            )
        means = totals / weight
        upper = np.zeros((num_cols, num_cols))
        upper[np.triu_indices(num_cols)] = products / weight
        covariances = (upper + np.triu(upper, 1).T - np.outer(means, means)) * np.outer(
            varies, varies
        )
        return cls(tuple(columns), float(weight[0]), means + origin, covariances + 0.0)

    @classmethod
    def from_dict(cls, data: dict[str, Any]) -> Moments:
        return cls(
            tuple(data["columns"]),
            data["weight"],
            np.array(data["means"]),
            np.array(data["covariances"]),
        )

    def to_dict(self) -> dict[str, Any]:
        """Return the moments as a JSON-serialisable dict."""
        return {name: np.asarray(value).tolist() for name, value in vars(self).items()}

    def mean(self, names: Sequence[str]) -> np.ndarray:
        return self.means[self._places(names)]

    def covariance(self, rows: Sequence[str], columns: Sequence[str]) -> np.ndarray:
        return self.covariances[np.ix_(self._places(rows), self._places(columns))]

    def deviation(self, names: Sequence[str]) -> np.ndarray:
        """Return the population standard deviations."""
        return np.sqrt(np.maximum(np.diag(self.covariance(names, names)), 0))

    def correlation(self, col1: str, col2: str) -> float | None:
        """Return the Pearson correlation, or None if either column is constant."""
        scale = self.deviation([col1, col2]).prod()
        return (
            float(np.clip(self.covariance([col1], [col2]).item() / scale, -1, 1))
            if scale
            else None
        )

    def merge(self, other: Moments) -> Moments:
        """Return the combined moments of both datasets."""
        weight = self.weight + other.weight
        fraction = other.weight / weight
        # Ignore rounding differences between the means, so that a constant column keeps zero variance.
        is_close = np.isclose(other.means, self.means, rtol=1e-14, atol=0)
        delta = np.where(is_close, 0.0, other.means - self.means)
        within_cov = (1 - fraction) * self.covariances + fraction * other.covariances
        between_cov = fraction * (1 - fraction) * np.outer(delta, delta)
        return Moments(
            self.columns,
            weight,
            self.means + fraction * delta,
            within_cov + between_cov,
        )

    def _places(self, names: Sequence[str]) -> np.ndarray:
        return np.array([self.columns.index(name) for name in names], dtype=int)


def moment_sums(
    df: DataFrame,
    columns: Sequence[str],
    group_col: Column | None = None,
    origin: Sequence[str] | None = None,
) -> DataFrame:
    """Aggregate one `sums` array per `group` for `Moments.from_sums`. The input may be pre-aggregated or weighted.

    The array holds the total weight, a non-constant flag per column, a weighted sum per column, and the
    weighted sums of products in upper-triangular order.

    `origin` holds one SQL expression per column, which is subtracted first for numerical stability.
    """
    require_columns(df, columns)
    indices = range(len(columns))
    origin = origin or ["0"] * len(columns)
    variance_cols = {
        i: variance_name(name)
        for i, name in enumerate(columns)
        if variance_name(name) in df.columns
    }
    groups = [] if group_col is None else ["group"]
    values = (
        df if group_col is None else df.withColumn("_group", group_col)
    ).selectExpr(
        *(f"_group AS {name}" for name in groups),
        f"DOUBLE({get_weight_expr(df)}) AS w",
        *(
            f"coalesce({as_double(columns[i])} - {origin[i]}, DOUBLE('nan')) AS x{i}"
            for i in indices
        ),
        *(f"{quoted(name)} AS v{i}" for i, name in variance_cols.items()),
    )
    variances = [f"v{i}" if i in variance_cols else "0D" for i in indices]
    return (
        _sum_column_pairs if len(columns) <= _MAX_PAIRWISE_COLUMNS else _sum_by_column
    )(values, groups, variances)


def _sum_column_pairs(
    values: DataFrame, groups: list[str], variances: list[str]
) -> DataFrame:
    """Compute the moment sums with one aggregate per pair of columns."""
    indices = range(len(variances))
    sums = [
        "sum(w)",
        *(_is_non_constant_sql(f"x{i}", variances[i]) for i in indices),
        *(_total(f"x{i}") for i in indices),
        *(
            f"sum(w * (x{i} * x{j}{f' + {variances[i]}' if i == j else ''}))"
            for i in indices
            for j in indices[i:]
        ),
    ]
    return values.groupBy(*groups).agg(F.expr(f"array({', '.join(sums)}) AS sums"))


def _sum_by_column(
    values: DataFrame, groups: list[str], variances: list[str]
) -> DataFrame:
    """Compute the moment sums by grouping on column index, so the query plan grows linearly with the column count."""
    indices = range(len(variances))
    cols = ", ".join(f"x{i}" for i in indices)
    cases = " ".join(
        f"WHEN {i} THEN {variance}" for i, variance in enumerate(variances)
    )
    long_df = values.selectExpr("*", f"posexplode(array({cols})) AS (i, x)").selectExpr(
        "*", f"CASE i {cases} END AS v"
    )
    products = ", ".join(
        f"sum(w * (x * x{j})) + IF(i = {j}, sum(w * v), 0)" for j in indices
    )
    sums_sql = f"""struct(i, sum(w) AS weight, {_is_non_constant_sql("x", "v")} AS varies, {_total("x")} AS total,
                      slice(array({products}), i + 1, {len(indices)}) AS products) AS line"""
    grouped = long_df.groupBy(*groups, "i").agg(F.expr(sums_sql)).groupBy(*groups)
    return grouped.agg(F.sort_array(F.collect_list("line")).alias("lines")).selectExpr(
        *groups,
        "concat(array(get(lines.weight, 0)), lines.varies, lines.total, flatten(lines.products)) AS sums",
    )


def _is_non_constant_sql(value: str, variance: str) -> str:
    return f"DOUBLE(min({value}) < max({value}) OR max({variance}) > 0)"


def _total(value: str) -> str:
    """Return SQL for the weighted sum. Constant columns use one multiplication to avoid rounding drift in the mean."""
    return f"IF(min({value}) = max({value}), sum(w) * min({value}), sum(w * {value}))"


def measure(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of a DataFrame. Raise on empty input or on null, NaN or infinite values."""
    moments = compute_group_moments(df, columns, None)
    if not moments:
        raise BadInputError("There are no rows to learn from")
    return moments[None]


def compute_group_moments(
    df: DataFrame, columns: Sequence[str], group_col: Column | None
) -> dict[Any, Moments]:
    """Compute the moments for each value of a low-cardinality key, such as fold or month.

    Takes one pass, plus a second, mean-centred pass if a column's mean is large relative to its standard deviation.
    """

    def collect_sums(origin: np.ndarray) -> dict[Any, np.ndarray]:
        sums_df = moment_sums(
            df, columns, group_col, [number(float(value)) for value in origin]
        )
        if group_col is None:
            return {
                None: np.array(row.sums)
                for row in sums_df.collect()
                if row.sums[0] is not None
            }
        return {row.group: np.array(row.sums) for row in sums_df.collect()}

    sums = collect_sums(np.zeros(len(columns)))
    moments = {
        group: Moments.from_sums(columns, values) for group, values in sums.items()
    }
    if not any(
        _is_imprecise(moments[group], values[1 : 1 + len(columns)])
        for group, values in sums.items()
    ):
        return moments
    origin = reduce(Moments.merge, moments.values()).means
    return {
        group: Moments.from_sums(columns, values, origin)
        for group, values in collect_sums(origin).items()
    }


def _is_imprecise(moments: Moments, varies: np.ndarray) -> bool:
    return bool(
        (
            varies * moments.means**2
            > _MAX_CANCELLATION_RATIO * np.diag(moments.covariances)
        ).any()
    )
