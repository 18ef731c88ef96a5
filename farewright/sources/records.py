"""Convert raw file entries to typed rows, rejects and audits using only native Spark expressions."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructType,
)

from farewright.errors import BadInputError, MissingColumnError
from farewright.functions import text
from farewright.functions.sql import quoted
from farewright.sources.entries import (
    MISSING_COLUMNS,
    INVALID_VALUE,
    FileFormat,
    ColumnSelection,
)
from farewright.sources.inference import infer_schema
from farewright.sources.raw_files import list_files
from farewright.sources.scratch import materialize_with_totals
from farewright.sources.tables import write_table

_PARSERS = {
    LongType(): text.parse_whole_number,
    DoubleType(): text.parse_number,
    BooleanType(): text.parse_boolean,
}


class LoadStats(NamedTuple):
    """Accepted and rejected counts for a load. `absent_columns` lists the missing columns of one rejected file."""

    accepted_records: int
    rejected_records: int
    rejected_files: int
    absent_columns: str | None

    @property
    def is_wholly_rejected(self) -> bool:
        return (
            self.accepted_records == 0
            and self.rejected_records + self.rejected_files > 0
        )

    def __str__(self) -> str:
        counts = "{} records accepted, {} records and {} files rejected".format(*self)
        return (
            f"{counts}; absent columns: {self.absent_columns}"
            if self.absent_columns
            else counts
        )


@dataclass(frozen=True)
class RawTable:
    """The parsed contents of a table's raw files. Accepted rows, rejects and the audit derive from the same plan.

    `tally` holds the load statistics and is populated by `set_rejects_aside`.
    """

    entries: DataFrame
    columns: Sequence[str]
    tally: LoadStats | None = None

    @classmethod
    def from_entries(cls, entries_df: DataFrame, schema: StructType) -> Self:
        """Cast the cells to the schema's types, rejecting records in which a non-missing value fails to parse."""
        text_cols = ColumnSelection(schema.names).texts
        text_df = entries_df.withColumns(
            {f"{col}_value": text.null_if_missing(F.col(col)) for col in text_cols}
        )
        parsed_cols, type_checks = {}, []
        for col, field in zip(text_cols, schema):
            if field.dataType != StringType():
                value = F.col(f"{col}_value")
                parsed_cols |= {
                    f"{col}_given": value.isNotNull(),
                    f"{col}_value": _parse(value, field.dataType),
                }
                type_checks.append(
                    F.when(F.expr(f"{col}_given AND {col}_value IS NULL"), field.name)
                )
        missing_cols = F.array_join(
            F.array_except(F.lit(schema.names).cast("array<string>"), "cells"), ","
        )
        failed_cols = F.when(
            F.col("reason") == MISSING_COLUMNS, missing_cols
        ).otherwise(F.concat_ws(",", *type_checks))
        projection = {
            "_file_name": "file_name",
            "_is_header": "is_header",
            "_reason": f"coalesce(reason, IF(faults = '', NULL, '{INVALID_VALUE}'))",
            "_faults": "IF(faults = '', NULL, faults)",
            "_cells": f"CASE WHEN reason IS NOT NULL THEN cells WHEN faults <> '' THEN array({', '.join(text_cols)}) END",
            **{
                quoted(name): f"{col}_value"
                for col, name in zip(text_cols, schema.names)
            },
        }
        # The `stack` generator blocks predicate pushdown, which would duplicate all the parsing inside filters.
        stack_sql = (
            f"stack(1, {', '.join(projection.values())}) AS ({', '.join(projection)})"
        )
        return cls(
            text_df.withColumns(parsed_cols)
            .withColumn("faults", failed_cols)
            .selectExpr(stack_sql),
            schema.names,
        )

    def accepted(self, file_name: bool = False) -> DataFrame:
        """Return the valid typed rows, including duplicates, optionally with `file_name` as the first column."""
        file_cols = ["_file_name AS file_name"] if file_name else []
        return self.entries.filter("NOT _is_header AND _reason IS NULL").selectExpr(
            *file_cols, *map(quoted, self.columns)
        )

    def rejected(self) -> DataFrame:
        """Return each rejected file or record with its rejection reason, failing columns and raw cells."""
        return self.entries.filter("_reason IS NOT NULL").selectExpr(
            "_file_name AS file_name",
            "IF(_is_header, 'file', 'record') AS scope",
            "_reason AS reason",
            "_faults AS column_names",
            "_cells AS cells",
        )

    def by_outcome(self) -> DataFrame:
        """Return the entries with an `outcome` column ('accepted' or 'rejected') for a single partitioned write."""
        return self.entries.selectExpr(
            "*", "IF(_reason IS NULL, 'accepted', 'rejected') AS outcome"
        )

    def audit(self) -> DataFrame:
        """Return each file's status, missing required columns, and accepted and rejected record counts."""
        # Pre-aggregate the counts, because max() on a string column would make Spark sort all records.
        counts_df = self.entries.groupBy(
            "_file_name", "_is_header", "_reason", "_faults"
        ).count()
        return counts_df.groupBy(F.col("_file_name").alias("file_name")).agg(
            F.expr("coalesce(max(IF(_is_header, _reason, NULL)), 'ok') AS status"),
            F.expr("max(IF(_is_header, _faults, NULL)) AS missing_columns"),
            F.expr(
                "sum(IF(NOT _is_header AND _reason IS NULL, count, 0)) AS accepted_records"
            ),
            F.expr(
                "sum(IF(NOT _is_header AND _reason IS NOT NULL, count, 0)) AS rejected_records"
            ),
        )

    def set_rejects_aside(self, path: str, strict: bool = False) -> Self:
        """Materialize the decoded entries and quarantine the rejects at `path`. If `strict`, raise on any reject."""
        entries_df, stats = materialize_with_totals(
            self.entries,
            accepted_records="count_if(NOT _is_header AND _reason IS NULL)",
            rejected_records="count_if(NOT _is_header AND _reason IS NOT NULL)",
            rejected_files="count_if(_is_header AND _reason IS NOT NULL)",
            absent_columns="max(IF(_is_header, _faults, NULL))",
        )
        materialized = replace(
            self, entries=entries_df, tally=LoadStats(**stats.asDict())
        )
        rejected_df = write_table(materialized.rejected(), path)
        if strict and (reject := rejected_df.orderBy("scope", "file_name").first()):
            error_cls = (
                MissingColumnError
                if reject.reason == MISSING_COLUMNS
                else BadInputError
            )
            detail = " ".join(filter(None, [reject.reason, reject.column_names]))
            raise error_cls(
                f"{reject.file_name}: {detail}. All rejected input is listed in {path}"
            )
        return materialized


def read_raw(
    spark: SparkSession,
    path: str,
    file_format: FileFormat,
    schema: StructType | None,
    id_cols: Collection[str] = (),
) -> RawTable:
    """Read raw files, each of which must contain the schema's columns in any order. Extra columns are ignored.

    Without a schema, the columns from all headers are read with inferred types (see `inference`), and columns
    missing from a file are filled with nulls.
    """
    files = list_files(spark, path)
    if schema is not None:
        return RawTable.from_entries(
            file_format.entries(files, ColumnSelection(schema.names, schema.names)),
            schema,
        )
    names, schema = infer_schema(files, file_format, id_cols)
    return RawTable.from_entries(
        file_format.entries(files, ColumnSelection(names)), schema
    )


def _parse(cell: Column, data_type: DataType) -> Column:
    return (
        _PARSERS[data_type](cell) if data_type in _PARSERS else cell.try_cast(data_type)
    )
