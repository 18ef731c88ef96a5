"""Optimizer size estimates for DataFrames, compared with the session's configured thresholds."""

from pyspark.sql import DataFrame

# Estimates are based on compressed file sizes; rows are roughly this many times larger in a shuffle.
_DECOMPRESSION_FACTOR = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to choose join strategies. It is based on file sizes and triggers no job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def estimate_partition_count(df: DataFrame) -> int:
    """Estimate how many shuffle partitions the DataFrame needs at the session's advisory partition size."""
    spark = df.sparkSession
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    partition_bytes = java_utils.byteStringAsBytes(
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    )
    return _DECOMPRESSION_FACTOR * estimate_size_bytes(df) // partition_bytes + 1


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
