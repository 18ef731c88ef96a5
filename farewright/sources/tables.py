"""Read and write the Parquet tables passed between jobs, and create small in-memory result tables."""

import re
from collections.abc import Iterable, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farewright.sources.location import Location

# Expected contents of a table folder: data files, markers, checksums, and staging files from an interrupted write.
_TABLE_FILE = re.compile(
    r"part-\d+-.*\.parquet|_[A-Z_]+|\..*\.crc|_temporary|__magic.*"
)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder, preserving its types."""
    return spark.read.parquet(path)


def read_in_batches(
    spark: SparkSession, path: str, num_batches: int
) -> list[DataFrame]:
    """Split a stored table into `num_batches` batches of similar size, for backfilling an incremental job.

    Each row is assigned to exactly one batch by a hash of its file name and row index. Each batch therefore
    uses the whole cluster, but row order is not preserved.
    """
    df = read_table(spark, path)
    row_hash = F.xxhash64("_metadata.file_name", "_metadata.row_index")
    bounds = [2**64 * batch // num_batches - 2**63 for batch in range(num_batches + 1)]
    return [df.where(row_hash.between(low, high - 1)) for low, high in pairwise(bounds)]


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` and return a DataFrame that reads the written files.

    Fails if the path contains anything other than table files, so a mistyped path can't delete unrelated data.
    """
    target = Location(df.sparkSession, path)
    unexpected_files = [
        name for name in target.names() if not _TABLE_FILE.fullmatch(name)
    ]
    if unexpected_files:
        raise FileExistsError(
            f"{path} is not a stored table: it holds {unexpected_files[0]}"
        )
    df.write.mode("overwrite").parquet(path)
    target.mark_finished()
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_small_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as coefficients, with exact size statistics for the optimizer."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
