"""Scratch storage in the cluster's shared checkpoint folder, which survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from farewright.sources.location import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CLEANUP_STACK: ContextVar[ExitStack | None] = ContextVar("clean_up", default=None)


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, empty folder under `spark.checkpoint.dir`.

    It lasts as long as the application, or as the `temporary_scratch` block in which it is made.
    """
    folder = (
        Location(spark, _get_scratch_root(spark))
        / f"farewright-{purpose}-{uuid.uuid4().hex}"
    )
    delete_folder = folder.create_until_exit()
    if cleanup_stack := _CLEANUP_STACK.get():
        cleanup_stack.callback(delete_folder)
    return folder.path


@contextmanager
def temporary_scratch() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_CLEANUP_STACK.reset, _CLEANUP_STACK.set(cleanup_stack))
        yield


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage by writing it to scratch storage and reading it back.

    Unlike a checkpoint, this gives downstream plans column pruning and accurate size statistics.
    """
    path = f"{create_scratch_folder(df.sparkSession, 'table')}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_with_totals(df: DataFrame, **metrics: str) -> tuple[DataFrame, Row]:
    """Materialize a DataFrame and compute the given SQL aggregate expressions in the same pass."""
    observation = Observation()
    aggregates = [F.expr(expr).alias(name) for name, expr in metrics.items()]
    materialized_df = materialize(df.observe(observation, *aggregates))
    # Spark reports no observed metrics if the optimizer can tell that the DataFrame is empty.
    return materialized_df, (
        Row(**observation.get)
        if observation.get
        else materialized_df.agg(*aggregates).first()
    )


def _get_scratch_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return tempfile.gettempdir()
