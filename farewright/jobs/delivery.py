"""Input sources: paths, formats and schemas of the raw companies, shuttles and reviews."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from farewright.functions.text import parse_whole_number
from farewright.market import schemas
from farewright.sources.csv_files import CsvFormat
from farewright.sources.entries import FileFormat
from farewright.sources.location import Location
from farewright.sources.records import RawTable, read_raw
from farewright.sources.workbooks import WorkbookFormat

# Which columns to read: the full marketplace schema, only those the jobs use, or those inferred from the files.
COLUMN_CHOICES = ("all", "essential", "inferred")

_ID_COLUMNS = ("id", "company_id", "shuttle_id")


class InputDefaults(NamedTuple):
    suffixes: tuple[str, ...]
    file_format: type[CsvFormat | WorkbookFormat]
    schema: StructType
    essential_schema: StructType


INPUT_DEFAULTS = {
    "companies": InputDefaults(
        (".csv", ".csv.gz"),
        CsvFormat,
        schemas.RAW_COMPANIES,
        schemas.ESSENTIAL_COMPANIES,
    ),
    "shuttles": InputDefaults(
        (".xlsx",), WorkbookFormat, schemas.RAW_SHUTTLES, schemas.ESSENTIAL_SHUTTLES
    ),
    "reviews": InputDefaults(
        (".csv", ".csv.gz"), CsvFormat, schemas.RAW_REVIEWS, schemas.ESSENTIAL_REVIEWS
    ),
}


@dataclass(frozen=True)
class RawInput:
    """A raw input table, stored as a file or a folder of files. Without a schema, types are inferred."""

    name: str
    path: str
    file_format: FileFormat
    schema: StructType | None

    @classmethod
    def named(
        cls,
        name: str,
        path: str,
        columns: str = "all",
        schema: StructType | str | None = None,
        **options,
    ) -> Self:
        """Build an input from `INPUT_DEFAULTS` and the format `options`. An explicit `schema` overrides `columns`."""
        defaults = INPUT_DEFAULTS[name]
        default_schema = dict(
            zip(COLUMN_CHOICES, (defaults.schema, defaults.essential_schema, None))
        )[columns]
        schema = (
            StructType.fromDDL(schema)
            if isinstance(schema, str)
            else schema or default_schema
        )
        return cls(name, path, defaults.file_format(**options), schema)

    def read(self, spark: SparkSession) -> RawTable:
        return read_raw(spark, self.path, self.file_format, self.schema, _ID_COLUMNS)

    @staticmethod
    def with_plain_ids(df: DataFrame) -> DataFrame:
        """Normalise whole numbers in string join keys, so `7.0` matches `007` even when other ids are non-numeric."""
        string_id_cols = [
            name
            for name, dtype in df.dtypes
            if name in _ID_COLUMNS and dtype == "string"
        ]
        normalised = {
            name: F.coalesce(parse_whole_number(F.col(name)).cast("string"), name)
            for name in string_id_cols
        }
        return df.withColumns(normalised)


@dataclass(frozen=True)
class Delivery:
    """The three inputs of the preparation job.

    A fully rejected input fails the job. If `must_load` is false, it does so only when the job would
    otherwise overwrite a non-empty model input with an empty one.
    """

    companies: RawInput
    shuttles: RawInput
    reviews: RawInput
    must_load: bool = True

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        raw_dir: str | None,
        columns: str = "all",
        **overrides: Mapping[str, Any],
    ) -> Self:
        """Inputs that lie in `raw_dir` under their usual names, such as `reviews/` or `reviews.csv.gz`.

        `own` holds, by input, arguments of `RawInput.named` that differ, such as its `path` or its `separator`.
        """
        if unknown := overrides.keys() - INPUT_DEFAULTS.keys():
            raise ValueError(
                f"Unknown inputs {sorted(unknown)}; there are {', '.join(INPUT_DEFAULTS)}"
            )
        inputs = {}
        for name in INPUT_DEFAULTS:
            kwargs = {"columns": columns, **overrides.get(name, {})}
            inputs[name] = RawInput.named(
                name,
                kwargs.pop("path", None) or _find_default_path(spark, raw_dir, name),
                **kwargs,
            )
        return cls(**inputs, must_load=bool(overrides))


def _find_default_path(spark: SparkSession, raw_dir: str | None, name: str) -> str:
    if raw_dir is None:
        raise ValueError(f"Give a path for {name}, or a folder of raw files")
    candidates = [name + suffix for suffix in ("", *INPUT_DEFAULTS[name].suffixes)]
    for candidate in candidates:
        if (location := Location(spark, raw_dir) / candidate).exists():
            return location.path
    raise FileNotFoundError(f"{raw_dir} holds none of {', '.join(candidates)}")
