"""Parquet tables hash-bucketed into folders by key, so that lookups can prune files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farewright.functions.sql import column
from farewright.operators.sizes import estimate_size_bytes, get_shuffle_partitions
from farewright.sources.location import Location

BUCKET_BYTES = 128 * 1024 * 1024

_BUCKET = "bucket_of_key"
_COUNT_FILE = "_BUCKETS"
# Cap the bucket count to keep a batch's bucket list short. Larger tables get larger buckets instead.
_MAX_BUCKETS = 1 << 16
_UNKNOWN_BYTES = 1 << 56


def write_buckets(
    df: DataFrame, key: str, folder: Location, bucket_bytes: int = BUCKET_BYTES
) -> None:
    """Write a DataFrame to a power-of-two number of buckets. A bucket with a hot key is written by several tasks."""
    size_bytes = estimate_size_bytes(df)
    bucket_estimate = (
        size_bytes // bucket_bytes
        if size_bytes < _UNKNOWN_BYTES
        else get_shuffle_partitions(df) - 1
    )
    num_buckets = min(1 << bucket_estimate.bit_length(), _MAX_BUCKETS)
    if num_buckets == 1:
        df.write.parquet(folder.path)
    else:
        bucketed_df = df.withColumn(
            _BUCKET, F.pmod(F.xxhash64(column(key)), F.lit(num_buckets))
        )
        bucketed_df.hint("rebalance", _BUCKET).write.partitionBy(_BUCKET).parquet(
            folder.path
        )
        (folder / _COUNT_FILE).write_text(str(num_buckets))


def get_bucket_paths(folders: Sequence[Location], keys_df: DataFrame) -> list[str]:
    """Return the paths within the given tables that may contain a key from the single-column `keys_df`."""
    count_files = [folder / _COUNT_FILE for folder in folders]
    bucket_counts = [
        int(count_file.read_text()) if count_file.exists() else 1
        for count_file in count_files
    ]
    if max(bucket_counts) == 1:
        return [folder.path for folder in folders]
    # Every bucket count divides the largest, so IDs computed for the largest map to the others by modulo.
    bucket_ids = [
        bucket
        for (bucket,) in keys_df.select(
            F.pmod(F.xxhash64(keys_df[0]), F.lit(max(bucket_counts)))
        )
        .distinct()
        .collect()
    ]
    paths = []
    for folder, num_buckets in zip(folders, bucket_counts):
        bucket_dirs = {
            f"{_BUCKET}={bucket % num_buckets}" for bucket in bucket_ids
        }.intersection(folder.names())
        paths += (
            [folder.path]
            if num_buckets == 1
            else [(folder / name).path for name in sorted(bucket_dirs)]
        )
    return paths
