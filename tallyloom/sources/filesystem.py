"""File system operations that PySpark has no Python API for.

They use the Hadoop FileSystem API, so they support every scheme the cluster can read.
"""

import re
import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tallyloom.settings import overridden

# Hierarchical file systems, where listing a folder takes about a millisecond.
_FAST_LISTING_PREFIXES = ("/", "file:", "hdfs:", "viewfs:")
_MAX_FAST_LISTINGS = 1024
_PARTITION_DISCOVERY_CONF = "spark.sql.sources.parallelPartitionDiscovery"
_listing_lock = threading.RLock()


def _hadoop_conf(spark: SparkSession):
    return spark._jsparkSession.sessionState().newHadoopConf()


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(_hadoop_conf(spark)), hadoop_path


def get_hadoop_settings(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session's Hadoop settings under ``prefix``, with the prefix stripped from keys."""
    return dict(_hadoop_conf(spark).getPropsWithPrefix(prefix))


@contextmanager
def listing_settings(spark: SparkSession, path: str) -> Iterator[None]:
    """Temporarily make Spark's parallel file listing use one task per core, not one per path.

    On file systems with fast listing, a listing job is only launched for very many paths.
    """
    settings = {
        f"{_PARTITION_DISCOVERY_CONF}.parallelism": spark.sparkContext.defaultParallelism
    }
    if path.startswith(_FAST_LISTING_PREFIXES):
        settings[f"{_PARTITION_DISCOVERY_CONF}.threshold"] = _MAX_FAST_LISTINGS
    with _listing_lock, overridden(spark, settings):
        yield


def resolved(spark: SparkSession, path: str) -> str:
    """Resolve an existing path through any mount points that the session defines."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.resolvePath(hadoop_path).toString()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in file listings."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return (
        file_system.exists(hadoop_path)
        and file_system.getFileStatus(hadoop_path).isDirectory()
    )


def literally(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat paths as globs."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def make_empty_file(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.createNewFile(hadoop_path):
        raise FileExistsError(path)


def make_temp_folder(spark: SparkSession, path: str) -> None:
    """Create a new folder that is deleted when the Spark application exits."""
    if exists(spark, path):
        raise FileExistsError(path)
    make_folder(spark, path)
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.deleteOnExit(hadoop_path)


def list_child_names(spark: SparkSession, path: str) -> list[str]:
    """Return the names of a folder's direct children, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    statuses_to_paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
    # Fetch all paths as one string, since each Py4J call takes as long as a listing.
    to_scala_seq = getattr(spark._jvm, "scala.Predef").genericWrapArray
    joined_paths = to_scala_seq(
        statuses_to_paths(file_system.listStatus(hadoop_path))
    ).mkString("\0")
    return [child.rpartition("/")[2] for child in joined_paths.split("\0") if child]


def delete_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller has just created."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.delete(hadoop_path, True)


def get_input_file_stats(source: DataFrame) -> tuple[int, int]:
    """Return a source's input file count and total size in bytes, from Spark's file listing."""
    size_bytes = source._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return len(source._jdf.inputFiles()), int(str(size_bytes))


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate a query's total input size. A source of unknown size yields a very large value."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
