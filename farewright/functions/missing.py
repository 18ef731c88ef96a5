"""Missing-value helpers. A value is missing if it is null, or NaN in a floating-point column."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from farewright.functions.sql import as_double, is_finite, quoted


def is_floating(field: StructField) -> bool:
    """Return whether the field is floating-point and can therefore contain NaN."""
    return isinstance(field.dataType, (DoubleType, FloatType))


def all_present(fields: Iterable[StructField]) -> Column:
    """Return true if no field is null or NaN. Uses one predicate per column to allow predicate pushdown."""
    # `<= inf` filters out both null and NaN, and a single predicate evaluates a computed column only once.
    predicates = [
        quoted(field.name)
        + (" <= DOUBLE('inf')" if is_floating(field) else " IS NOT NULL")
        for field in fields
    ]
    return F.expr(" AND ".join(predicates) or "true")


def all_finite(columns: Iterable[str]) -> Column:
    """Return true if none of the numeric or boolean columns is null, NaN or infinite."""
    predicates = [
        f"{quoted(name)} IS NOT NULL AND {is_finite(as_double(name))}"
        for name in columns
    ]
    return F.expr(" AND ".join(predicates) or "true")


def non_finite_column_names(columns: Iterable[str]) -> Column:
    """Return the comma-separated names of the columns that are null, NaN or infinite in each row."""
    return F.concat_ws(
        ",",
        *(
            F.when(F.expr(f"NOT {is_finite(as_double(name))}"), name)
            for name in columns
        ),
    )


def nan_to_null(name: str) -> Column:
    """Cast a numeric or boolean column to double and replace NaN with null, so that aggregates skip it."""
    return F.expr(f"nanvl({as_double(name)}, DOUBLE(NULL))")
