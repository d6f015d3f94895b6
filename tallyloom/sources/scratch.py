"""Materialize intermediate results in shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyloom.sources import filesystem

# A SparkContext local property, inherited by threads that run steps concurrently.
_SCRATCH_SCOPE_KEY = "tallyloom.scratchScope"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = _create_subfolder(spark, tempfile.gettempdir())
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Return a new checkpoint subfolder, deleted when its scope (or else the application) ends."""
    if scope_folder := spark.sparkContext.getLocalProperty(_SCRATCH_SCOPE_KEY):
        return f"{scope_folder}/{uuid.uuid4().hex}"
    return _create_subfolder(spark, get_checkpoint_folder(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch folders that were created inside the ``with`` block."""
    context = spark.sparkContext
    folder = f"{get_checkpoint_folder(spark)}/tallyloom-{uuid.uuid4().hex}"
    outer_scope = context.getLocalProperty(_SCRATCH_SCOPE_KEY)
    context.setLocalProperty(_SCRATCH_SCOPE_KEY, folder)
    try:
        yield
    finally:
        context.setLocalProperty(_SCRATCH_SCOPE_KEY, outer_scope)
        filesystem.delete_folder(spark, folder)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` and truncate their lineage, for results read more than once."""
    get_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_as_table(rows: DataFrame) -> DataFrame:
    """Like :func:`materialize`, but through Parquet, so downstream plans see the actual size.

    A checkpoint inherits its plan's size estimate, and the error compounds in iterative joins.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, /, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize_as_table`, but also return aggregates observed during the write."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return (
        materialize_as_table(rows.observe(observation, *metric_columns)),
        observation.get,
    )


def compute_metrics(rows: DataFrame, /, **aggregates: Column) -> dict:
    """Compute bounded-size aggregates over materialized rows in one pass, without a shuffle."""
    observation = Observation()
    metric_columns = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    rows.observe(observation, *metric_columns).write.format("noop").mode(
        "append"
    ).save()
    return observation.get


def _create_subfolder(spark: SparkSession, parent: str) -> str:
    folder = f"{parent.rstrip('/')}/tallyloom-{uuid.uuid4().hex}"
    filesystem.make_temp_folder(spark, folder)
    return folder
