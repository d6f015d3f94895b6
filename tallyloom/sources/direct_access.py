"""Direct storage access from Python tasks, for cases Spark's built-in sources do not support.

Those sources skip empty files and names that start with ``_`` or a dot, and they cannot open names
containing a colon. They also cannot write a file under a given name, or read a folder without
collecting its entire listing on the driver.
"""

import io
import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import islice
from typing import NamedTuple, Self
from urllib.parse import quote, urlsplit

import pyarrow as pa
import pyarrow.fs
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.pandas.types import from_arrow_schema

from tallyloom.sources import filesystem
from tallyloom.sources.scratch import materialize_with_metrics

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sentinel length for a file that cannot be opened.
UNKNOWN_LENGTH = -1

# After listing this many folders, a task returns the rest to be redistributed across all tasks.
_FOLDERS_PER_TASK = 4096
_BATCH_BYTES = 8 * 1024 * 1024

# Maps Hadoop S3 settings (without the "fs.s3a." prefix) to pyarrow option names.
_S3_SETTINGS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}

_ENTRY_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified": pa.int64(),
        "has_stale_checksum": pa.bool_(),
        "lacks_checksum": pa.bool_(),
    }
)
_CONTENT_SCHEMA = pa.schema(
    {"name": pa.string(), "modified": pa.int64(), "content": pa.binary()}
)
_LINE_SCHEMA = pa.schema(
    {"name": pa.string(), "place": pa.int64(), "line": pa.binary()}
)


class StorageLocation(NamedTuple):
    """A folder's resolved URL, with the session's credentials and endpoint for it."""

    url: str
    options: dict[str, str]

    def open(self) -> tuple[FileSystem, str]:
        """Return the file system and the folder's path within it."""
        scheme, _, path = self.url.partition("://")
        if scheme in ("s3", "s3a"):
            return pyarrow.fs.S3FileSystem(**self.options), path
        return FileSystem.from_uri(quote(self.url, safe="/:@"))

    def reachable(self) -> Self | None:
        try:
            file_system, root = self.open()
            return (
                self
                if file_system.get_file_info(root).type == FileType.Directory
                else None
            )
        except (OSError, pa.ArrowException):
            return None

    def __repr__(self) -> str:
        return f"Store({self.url})"


def resolve_storage_location(spark: SparkSession, path: str) -> StorageLocation:
    """Resolve an existing folder's location. Per-bucket settings override the global ones."""
    url = filesystem.resolved(spark, path)
    options = {}
    if url.startswith(("s3:", "s3a:")):
        for prefix in ("fs.s3a.", f"fs.s3a.bucket.{urlsplit(url).hostname}."):
            s3_conf = filesystem.get_hadoop_settings(spark, prefix)
            options |= {
                name: s3_conf[key]
                for key, name in _S3_SETTINGS.items()
                if s3_conf.get(key)
            }
            if ssl_enabled := s3_conf.get("connection.ssl.enabled"):
                options["scheme"] = "http" if ssl_enabled == "false" else "https"
    return StorageLocation(url, options)


def list_files(spark: SparkSession, store: StorageLocation) -> DataFrame:
    """Recursively list each file's relative ``name``, ``length`` and ``modified`` time in ms.

    Hadoop checksum files are excluded. ``has_stale_checksum`` flags a file that is newer than its
    checksum file, meaning another tool has overwritten it. ``lacks_checksum`` flags a file that has
    no checksum file.
    """
    walk = partial(_walk_folders, store=store, limit=_FOLDERS_PER_TASK)
    folders_df = _root_folder_df(spark)
    files_df = None
    while True:
        entries_df = _flat_map_entries(folders_df, walk, _ENTRY_SCHEMA)
        entries_df, metrics = materialize_with_metrics(
            entries_df, unlisted=count_if("is_folder")
        )
        new_files_df = entries_df.where(~col("is_folder")).drop("is_folder")
        files_df = new_files_df if files_df is None else files_df.union(new_files_df)
        if not metrics["unlisted"]:
            return files_df
        folders_df = entries_df.where("is_folder").repartition(
            spark.sparkContext.defaultParallelism
        )


def file_count_exceeds(spark: SparkSession, store: StorageLocation, count: int) -> bool:
    """Return whether there are more than ``count`` files, stopping as soon as that is known."""

    def take_first_excess_file(folders: Iterable[str]) -> Iterator[tuple]:
        return islice(_walk_folders(folders, store, sys.maxsize), count, count + 1)

    return bool(
        _flat_map_entries(
            _root_folder_df(spark), take_first_excess_file, _ENTRY_SCHEMA
        ).collect()
    )


def read_whole(files: DataFrame, store: StorageLocation) -> DataFrame:
    """Read the given files as ``(name, modified, content)`` rows, skipping unreadable ones."""
    return _flat_map_entries(
        files, partial(_iter_file_contents, store=store), _CONTENT_SCHEMA
    )


def read_lines(files: DataFrame, store: StorageLocation) -> DataFrame:
    """Read the given files as ``(name, place, line)`` rows, each up to its first I/O error."""
    return _flat_map_entries(
        files, partial(_iter_file_lines, store=store), _LINE_SCHEMA
    )


def _root_folder_df(spark: SparkSession) -> DataFrame:
    return spark.range(1, numPartitions=1).select(lit("").alias("name"))


def _walk_folders(
    folders: Iterable[str], store: StorageLocation, limit: int
) -> Iterator[tuple]:
    (file_system, root), queue = store.open(), deque(folders)
    for _ in range(max(limit, len(queue))):
        if not queue:
            break
        folder = queue.popleft()
        selector = FileSelector(
            f"{root}/{folder}".rstrip("/"), allow_not_found=bool(folder)
        )
        children = dict(map(_resolve_entry, file_system.get_file_info(selector)))
        for name, info in children.items():
            if info is None:
                yield folder + name, False, UNKNOWN_LENGTH, 0, False, False
            elif info.type == FileType.Directory:
                queue.append(f"{folder}{name}/")
            elif not (name == f".{name[1:-4]}.crc" and name[1:-4] in children):
                checksum_info = children.get(f".{name}.crc")
                modified_ms = info.mtime_ns // 1_000_000
                is_stale = (checksum_info or info).mtime_ns < info.mtime_ns
                yield folder + name, False, info.size, modified_ms, is_stale, checksum_info is None
    for folder in queue:
        yield folder, True, 0, 0, False, False


def _resolve_entry(info: FileInfo) -> tuple[str, FileInfo | None]:
    """Return ``(name, info)`` for an entry, or ``(name, None)`` if it cannot be opened."""
    try:
        return info.base_name, (
            info if info.type in (FileType.File, FileType.Directory) else None
        )
    except UnicodeDecodeError as error:
        return error.object.decode(errors="backslashreplace"), None


def _iter_file_contents(
    names: Iterable[str], store: StorageLocation
) -> Iterator[tuple]:
    file_system, root = store.open()
    for name in names:
        try:
            with file_system.open_input_stream(
                f"{root}/{name}", compression=None
            ) as file:
                content = file.read()
            modified_ns = file_system.get_file_info(f"{root}/{name}").mtime_ns or 0
        except OSError:
            continue
        yield name, modified_ns // 1_000_000, content


def _iter_file_lines(names: Iterable[str], store: StorageLocation) -> Iterator[tuple]:
    file_system, root = store.open()
    for name in names:
        try:
            with file_system.open_input_stream(
                f"{root}/{name}", compression=None
            ) as file:
                for line_index, line in enumerate(io.BufferedReader(file)):
                    yield name, line_index, line.removesuffix(b"\n")
        except OSError:
            continue


def _flat_map_entries(
    entries: DataFrame, generate_rows: Callable, schema: pa.Schema
) -> DataFrame:
    """Flat-map each partition's names to rows. Only a row's first and last values may be large."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in generate_rows(
            name for batch in batches for name in batch["name"].to_pylist()
        ):
            buffer.append(row)
            buffer_bytes += (
                64 + len(row[0]) + (len(row[-1]) if isinstance(row[-1], bytes) else 0)
            )
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer, strict=True)), schema)
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer, strict=True)), schema)

    return entries.select("name").mapInArrow(
        generate_batches, from_arrow_schema(schema)
    )
