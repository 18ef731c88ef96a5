"""Schema inference for raw files, based on a full scan of their values."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from farewright.functions import text
from farewright.sources.entries import FileFormat, ColumnSelection, deduplicate_names
from farewright.sources.raw_files import FileList

_TYPES = {
    dtype.simpleString(): dtype
    for dtype in (LongType(), DoubleType(), BooleanType(), StringType())
}

# Value types are bit flags so that a single aggregate can combine them per column.
_WHOLE, _NUMBER, _BOOLEAN, _TEXT = 1, 2, 4, 8


def infer_types(
    files: FileList, file_format: FileFormat, id_cols: Collection[str] = ()
) -> DataFrame:
    """Return `column_name`, `inferred_type`, `value_count` and `place` (mean header index) per column in any header.

    The type is the first of bigint, double, boolean and string that fits every value, so a single value can
    widen it. Missing values are ignored, and an all-null column is double. Only digit strings count as bigint,
    except in `id_cols`, where whole numbers such as `7.0` also count because a double can't represent every ID.
    """
    entries_df = file_format.entries(files, ColumnSelection(every_column=True))
    header_sql = "transform(cells, (name, place) -> struct(name AS column_name, place))"
    column_structs = F.expr(
        f"IF(is_header, {header_sql}, array(struct(text0 AS column_name, INT(NULL) AS place)))"
    )
    cell = F.col("cell")
    flag = (
        F.when(text.parse_digits(cell).isNotNull(), _WHOLE)
        .when(
            F.col("column_name").isin(*id_cols)
            & text.parse_whole_number(cell).isNotNull(),
            _WHOLE,
        )
        .when(text.parse_number(cell).isNotNull(), _NUMBER)
        .when(text.parse_boolean(cell).isNotNull(), _BOOLEAN)
        .when(cell.isNotNull(), _TEXT)
    )
    cells_df = entries_df.select(
        F.inline(column_structs), text.null_if_missing(F.col("text1")).alias("cell")
    )
    grouped = cells_df.filter("column_name IS NOT NULL").groupBy("column_name")
    return grouped.agg(
        F.bit_or(flag).alias("kinds"),
        F.count(cell).alias("n"),
        F.avg("place").alias("place"),
    ).selectExpr(
        "column_name",
        f"""CASE WHEN kinds = {_WHOLE} THEN 'bigint'
                 WHEN kinds IS NULL OR kinds <= {_WHOLE | _NUMBER} THEN 'double'
                 WHEN kinds = {_BOOLEAN} THEN 'boolean'
                 ELSE 'string' END AS inferred_type""",
        "n AS value_count",
        "place",
    )


def infer_schema(
    files: FileList, file_format: FileFormat, id_cols: Collection[str] = ()
) -> tuple[list[str], StructType]:
    """Return the column names from all headers, ordered by mean position, and the inferred schema.

    Spark column names are case-insensitive, so the later of `note` and `Note` gets a suffix in the schema.
    """
    columns = sorted(
        infer_types(files, file_format, id_cols)
        .select("place", "column_name", "inferred_type")
        .collect()
    )
    names = [row.column_name for row in columns]
    fields = zip(
        deduplicate_names(names, str.lower),
        (_TYPES[row.inferred_type] for row in columns),
    )
    return names, StructType([StructField(*field) for field in fields])
