"""Statement archives: tables with one ``(file_path, content)`` row per file."""

import os
from collections.abc import Iterator
from functools import reduce
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    length,
    lit,
    posexplode,
    regexp_replace,
    replace,
    split,
    url_decode,
    url_encode,
    zeroifnull,
)

from tallyloom.parallelism import repartition_small_input
from tallyloom.settings import MAX_WHOLE_FILE_BYTES
from tallyloom.sources import filesystem
from tallyloom.sources.direct_access import UNKNOWN_LENGTH, resolve_storage_location
from tallyloom.sources.large_statements import parse_lines
from tallyloom.sources.statement_files import (
    parse_files,
    decode_utf8,
    is_statement_file,
)
from tallyloom.sources.statement_folder import StatementFolder

# Up to this size, writing an archive from a single task is faster than shuffling it.
_SMALL_FILE_BYTES = 64 * 1024


def parse_archive(archive_df: DataFrame) -> DataFrame:
    """Parse like ``parse_files``, but split very large files into lines to parse in parallel."""
    text = decode_utf8(col("content"))
    is_large = length("content") > MAX_WHOLE_FILE_BYTES.of(archive_df.sparkSession)
    should_split = (
        is_large & is_statement_file(col("file_path")) & text.isNotNull()
    ).eqNullSafe(True)
    large_files_df = archive_df.filter(should_split)
    if large_files_df.isEmpty():
        return parse_files(repartition_small_input(archive_df))
    lines_df = large_files_df.select(
        "file_path", posexplode(split(text, "\n")).alias("place", "line")
    )
    return parse_files(archive_df.filter(~should_split)).unionByName(
        parse_lines(lines_df)
    )


class UnpackedArchive(StatementFolder):
    """A statement folder populated by extracting an archive.

    Archived paths are arbitrary strings. They are escaped on write and unescaped on read to prevent
    path traversal and name collisions. Characters that the file system is known to support, such as
    a colon, can be exempted through ``unescaped``.
    """

    def __init__(self, spark: SparkSession, path: str, unescaped: str = ""):
        super().__init__(spark, path)
        self._unescaped = unescaped
        filesystem.make_folder(spark, self.path)
        self._without_file: list[DataFrame] = []

    def add(self, archive_df: DataFrame, modified: Column | None = None) -> None:
        """Write or overwrite files from the executors. Task retries are idempotent.

        On a mounted file system, ``modified`` sets each file's modification time, in epoch
        milliseconds.
        """
        store = resolve_storage_location(self.spark, self.path)

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = store.open()
            # The temp file is not named like a statement, so partial writes are never parsed.
            temp_path = f"{root}/.{uuid4().hex}"
            for batch in batches:
                for entry in batch.to_pylist():
                    path = f"{root}/{entry['name']}"
                    file_system.create_dir(path.rpartition("/")[0])
                    with file_system.open_output_stream(
                        temp_path, compression=None
                    ) as file:
                        file.write(entry["content"])
                    if entry["modified"] is not None:
                        os.utime(temp_path, ns=(entry["modified"] * 1_000_000,) * 2)
                    file_system.move(temp_path, path)
                yield batch.select(["name"])

        is_file = col("content").isNotNull() & col("file_path").rlike(r"[^/]\z")
        escaped_name = _escape_path(col("file_path"), self._unescaped)
        entries_df = archive_df.withColumns(
            {"name": escaped_name, "modified": lit(modified).cast("long")}
        )
        files_df = repartition_small_input(
            entries_df.filter(is_file).select("name", "modified", "content"),
            _SMALL_FILE_BYTES,
        )
        files_df.mapInArrow(write_files, "name string").write.format("noop").mode(
            "append"
        ).save()
        self._without_file.append(
            entries_df.filter(~is_file).select("name", "file_path", "modified")
        )

    def files(self) -> DataFrame:
        """List files, including entries without content, which are later reported as unreadable."""
        default_metadata = {
            "length": lit(UNKNOWN_LENGTH),
            "modified": zeroifnull("modified"),
            "has_stale_checksum": lit(False),
            "lacks_checksum": lit(False),
        }
        unwritten_dfs = [df.withColumns(default_metadata) for df in self._without_file]
        return reduce(DataFrame.unionByName, unwritten_dfs, super().files())

    def _file_path(self, name: Column) -> Column:
        return _unescape_path(name)


def _escape_path(path: Column, unescaped: str) -> Column:
    """URL-encode a path, which leaves ``~`` free to use as a marker.

    A ``~`` is appended to every folder name, and to any file name that could be mistaken for a
    folder or a checksum file. Names too long for a file system are split into nested folders
    ending in ``~~``.
    """
    encoded = replace(url_encode(path), lit("*"), lit("%2A"))
    for char in unescaped:
        encoded = replace(encoded, lit(f"%{ord(char):02X}"), lit(char))
    nested = replace(encoded, lit("%2F"), lit("~/"))
    chunked = regexp_replace(nested, "[^~/]{200}(?=[^~/]{10})", "$0~~/")
    return regexp_replace(chunked, r"\.(crc)?\z", "$0~")


def _unescape_path(name: Column) -> Column:
    return url_decode(regexp_replace(name, "~~/|~", ""))
