"""Partitioning and concurrency helpers that keep the cluster utilized on small inputs."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tallyloom.settings import get_shuffle_partitions
from tallyloom.sources import filesystem

# Typical size of a Parquet row group, the smallest unit that can be assigned to a task.
_ROW_GROUP_BYTES = 128 * 1024 * 1024

# Up to this size, reading the input in a single task is faster than a shuffle.
_SMALL_INPUT_BYTES = 1024 * 1024

# Up to this many small files per core, writing them directly is faster than a shuffle.
_TARGET_FILE_COUNT = 8

# Keys and counts from this many shuffle partitions are smaller than one partition of full rows.
_PARTITIONS_PER_FILE = 32


def repartition_small_input(df: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Repartition an input of a few small files across all cores before expensive per-row work.

    Inputs that are large enough to be read in parallel, or smaller than ``min_bytes``, are
    returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    file_count, total_bytes = filesystem.get_input_file_stats(df)
    should_repartition = (
        0 < 2 * file_count <= cores
        and min_bytes <= total_bytes <= file_count * _ROW_GROUP_BYTES
    )
    return df.repartition(cores) if should_repartition else df


def repartition_for_fan_out(df: DataFrame) -> DataFrame:
    """Ensure a small, materialized DataFrame has at least one partition per core before a fan-out."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce to one partition if the input files are small, to avoid downstream shuffles."""
    return (
        df.coalesce(1)
        if filesystem.estimate_input_bytes(df) <= _SMALL_INPUT_BYTES
        else df
    )


def rebalance_filtered_rows(df: DataFrame) -> DataFrame:
    """Coalesce or rebalance sparse partitions after a filter to avoid writing small files."""
    coalesced_df = coalesce_if_small(df)
    return df.hint("rebalance") if coalesced_df is df else coalesced_df


def compact_output_partitions(df: DataFrame) -> DataFrame:
    """Repartition the narrow output of a large shuffle to avoid writing one small file per task.

    Upstream stages keep their parallelism. This is a no-op if there are few shuffle partitions.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    shuffle_partitions = get_shuffle_partitions(spark)
    if shuffle_partitions <= _TARGET_FILE_COUNT * cores:
        return df
    return df.repartition(max(cores, shuffle_partitions // _PARTITIONS_PER_FILE))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
