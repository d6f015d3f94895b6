"""Recursive listing and reading of statement folders, regardless of file names.

Statements are read with Spark's ``binaryFile`` source, or its ``text`` source if too large for one
task. Both use the session's storage settings and verify checksums. They silently skip unreadable
files, so their output is reconciled with a listing and every listed file gets a status.

Those sources also collect the metadata of every file on the driver. For large file counts, the
listing is distributed instead and each task opens its files directly. The Spark sources then read
only files that are large or have a checksum to verify.
"""

import logging
import math
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from functools import cached_property, reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_set,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    now,
    octet_length,
    regexp_replace,
    replace,
    struct,
    substr,
    unix_millis,
    url_decode,
    when,
    xxhash64,
)

from tallyloom.operators.joins import prepare_lookup
from tallyloom.settings import (
    MAX_LISTED_FILES,
    MAX_NAMED_FILES,
    MAX_WHOLE_FILE_BYTES,
    overridden,
)
from tallyloom.sources import direct_access, filesystem
from tallyloom.sources.large_statements import parse_lines
from tallyloom.sources.scratch import (
    materialize_as_table,
    materialize_with_metrics,
    compute_metrics,
)
from tallyloom.sources.statement_files import (
    UNFINISHED,
    parse_files,
    select_data_records,
    ends_with_complete_record,
    select_file_statuses,
    is_data_record,
    is_statement_file,
)

log = logging.getLogger(__name__)

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
_TOLERANT_READ_OPTIONS = {
    "recursiveFileLookup": True,
    "ignoreCorruptFiles": True,
    "ignoreMissingFiles": True,
}
# Paths that Spark's listing skips, and file names that it cannot open even by explicit path.
_HIDDEN_PATH_PATTERN = r"(?:\A|/)[_.]|\._COPYING_(?:/|\z)"
_UNOPENABLE_PATH_PATTERN = r"(?:(?:\A|/)[_.]|:)[^/]*\z"
# File length minus the total length of its lines, counting one line feed each. The last line may
# lack the line feed, and a byte order mark may have been stripped from the first.
_ALLOWED_LENGTH_DELTAS = (-1, 0, 2, 3)
_EPOCH = datetime.fromtimestamp(0, UTC)
# Spark's default open cost is 4 MiB per file, which creates one task per 32 small statements.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": 32 * 1024}
_FILES_PER_TASK = 8192


class Uploads(NamedTuple):
    """Selects files by modification time.

    Files modified at or before ``after`` are excluded. Files modified after ``settled_at`` may
    still be uploading and are reported as ``unfinished``. With ``trusts_record_ends``, such a file
    is still read if it ends exactly on a record boundary.
    """

    after: datetime | None = None
    settled_at: datetime | None = None
    trusts_record_ends: bool = False

    @classmethod
    def quiet_for(cls, period: timedelta) -> Self:
        """Accept all files except those that end mid-record and changed in the last ``period``."""
        return cls(
            None,
            datetime.now(UTC) - period if period else None,
            trusts_record_ends=True,
        )

    def is_included(self) -> Column:
        return _is_modified_after(self.after) if self.after else lit(True)

    def is_young(self) -> Column:
        return _is_modified_after(self.settled_at) if self.settled_at else lit(False)


class FileListing(NamedTuple):
    """Materialized ``files``, each with its read method (``way``), and metrics for read planning.

    Spark reads most files ``by folder``, or ``by name`` if only a subset is needed, and large ones
    as ``lines``. File names that Spark cannot open use ``direct`` or ``direct lines``. The status
    of an ``unread`` or ``waiting`` file is derived from the listing alone.
    """

    files: DataFrame
    uploads: Uploads
    size: int
    ways: list[str]
    by_name: int
    fingerprint: int | None

    @classmethod
    def of(
        cls, files: DataFrame, upload_window: Uploads, is_whole_folder: bool = False
    ) -> Self:
        """Assign a read method to each file, given rows from :meth:`StatementFolder.files`."""
        name = col("name")
        length = col("length")
        is_large = _is_large_file(files.sparkSession)
        can_check_record_end = (
            ~is_large & (length > 0) & upload_window.trusts_record_ends
        )
        read_method = (
            when(~is_statement_file(col("file_path")) | (length < 0), "unread")
            .when(upload_window.is_young() & ~can_check_record_end, "waiting")
            .when(length == 0, "unread")
            .when(name.rlike(_UNOPENABLE_PATH_PATTERN), _direct_read_method(is_large))
            .when(is_large, "lines")
            .when(name.rlike(_HIDDEN_PATH_PATTERN) | (not is_whole_folder), "by name")
            .otherwise("by folder")
        )
        planned = files.filter(upload_window.is_included()).withColumn(
            "way", read_method
        )
        if is_whole_folder:
            return cls(
                planned,
                upload_window,
                **compute_metrics(planned, **_listing_aggregates()),
            )
        materialized, metrics = materialize_with_metrics(
            planned, **_listing_aggregates()
        )
        return cls(materialized, upload_window, **metrics)

    def is_long(self) -> bool:
        """Return whether there are too many files to collect their metadata on the driver."""
        return self.size > MAX_LISTED_FILES.of(self.files.sparkSession)

    def left_to_tasks(self) -> Self:
        """Switch files that need neither splitting nor checksum verification to ``direct`` reads.

        The listing is returned unchanged if too many files would remain to load by explicit path.
        """
        is_read_whole = col("way").isin("by folder", "by name")
        whole_file_method = when(col("lacks_checksum"), "direct").otherwise("by name")
        planned = self.files.withColumn(
            "way", when(is_read_whole, whole_file_method).otherwise(col("way"))
        )
        updated = self._replace(
            files=planned, **compute_metrics(planned, **_listing_aggregates())
        )
        return (
            updated
            if updated.by_name <= MAX_NAMED_FILES.of(planned.sparkSession)
            else self
        )


class ScanResult(NamedTuple):
    """The ``records`` parsed from valid files, and the status of each of the ``files``."""

    records: DataFrame
    files: DataFrame

    @classmethod
    def of(cls, materialized: DataFrame) -> Self:
        return cls(
            select_data_records(materialized), select_file_statuses(materialized)
        )


class StatementFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = filesystem.qualify_path(spark, str(path)).rstrip("/")

    def scan(self, upload_window: Uploads = Uploads()) -> ScanResult:
        """Read every file and report invalid ones. Raises if the folder cannot be listed."""
        return ScanResult.of(self.read(self.listing(upload_window))[0])

    def listing(self, upload_window: Uploads = Uploads()) -> FileListing:
        return FileListing.of(self.files(), upload_window, is_whole_folder=True)

    def files(self) -> DataFrame:
        """Return a snapshot of each ``file_path`` with its ``length`` and ``modified`` time."""
        if not filesystem.is_folder(self.spark, self.path):
            raise FileNotFoundError(f"{self.path} is not a folder")
        if self._store is None:
            return materialize_as_table(self._as_listed(self._whole_folder()))
        listed = direct_access.list_files(self.spark, self._store)
        return listed.withColumn("file_path", self._file_path(col("name")))

    def is_very_full(self) -> bool:
        """Return whether tasks can list the folder and it has too many files to collect."""
        if not filesystem.is_folder(self.spark, self.path) or self._store is None:
            return False
        return direct_access.file_count_exceeds(
            self.spark, self._store, MAX_LISTED_FILES.of(self.spark)
        )

    def arrivals(self, max_files_per_batch: int) -> DataFrame:
        """Return a stream of rows like :meth:`files`, emitting each file Spark discovers once."""
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        source = reader.options(
            **_TOLERANT_READ_OPTIONS, maxFilesPerTrigger=max_files_per_batch
        )
        return self._as_listed(source.load(filesystem.literally(self.path)))

    def read(
        self,
        listing: FileListing,
        transform: Callable[[DataFrame], DataFrame] = lambda df: df,
        **aggregates: Column,
    ) -> tuple[DataFrame, dict]:
        """Parse the listed files, apply ``transform``, and return the result and ``aggregates``.

        ``transform`` receives rows in the format of ``parse_files``. The result is materialized
        eagerly so that all downstream steps see the same statements.
        """
        if self._would_collect_many(listing):
            listing = listing.left_to_tasks()
        fingerprint = bit_xor(when(~is_data_record(), xxhash64("file_path")))
        parts = [
            self._cut(method, listing) for method in sorted(listing.ways) or ["unread"]
        ]
        parsed = transform(reduce(DataFrame.unionByName, parts))
        with overridden(parsed.sparkSession, _SMALL_FILE_SETTINGS):
            materialized, metrics = materialize_with_metrics(
                parsed, _seen=fingerprint, **aggregates
            )
        if metrics["_seen"] != listing.fingerprint:
            missed = materialize_as_table(
                transform(self._cut_missed(listing, materialized))
            )
            materialized = materialized.unionByName(missed)
            metrics = compute_metrics(materialized, _seen=fingerprint, **aggregates)
        return materialized, {name: metrics[name] for name in aggregates}

    @cached_property
    def _store(self) -> direct_access.StorageLocation | None:
        location = direct_access.resolve_storage_location(
            self.spark, self.path
        ).reachable()
        if location is None:
            log.warning(
                "only Spark can reach %s, so empty and hidden files go unseen",
                self.path,
            )
        return location

    def _would_collect_many(self, listing: FileListing) -> bool:
        """Return whether Spark's sources would collect a large listing that direct reads avoid."""
        if listing.is_long():
            return self._store is not None
        # Reading by folder also lists the files that predate the upload window.
        lists_older_files = (
            listing.uploads.after is not None and "by folder" in listing.ways
        )
        return lists_older_files and self.is_very_full()

    def _file_path(self, name: Column) -> Column:
        """Map a folder-relative file name to the ``file_path`` reported in results."""
        return name

    def _name(self, path: Column) -> Column:
        return substr(path, lit(len(self.path) + 2)).alias("name")

    def _as_listed(self, binary_files: DataFrame) -> DataFrame:
        listed = binary_files.select(
            self._name(col("path")), "length", _modified_millis()
        )
        checksum_defaults = dict.fromkeys(
            ["has_stale_checksum", "lacks_checksum"], lit(False)
        )
        return listed.withColumns(
            checksum_defaults | {"file_path": self._file_path(col("name"))}
        )

    def _cut(self, read_method: str, listing: FileListing) -> DataFrame:
        files = listing.files.filter(col("way") == read_method)
        upload_window = listing.uploads
        if listing.by_name > MAX_NAMED_FILES.of(self.spark) and self._store:
            read_method = {"by name": "direct", "lines": "direct lines"}.get(
                read_method, read_method
            )
        match read_method:
            case "by folder":
                return self._cut_contents(
                    self._visible_contents(upload_window), upload_window
                )
            case "by name":
                binary_files = self._load_named(
                    self.spark.read.format("binaryFile"), files
                )
                return self._cut_contents(
                    self._as_contents(binary_files), upload_window
                )
            case "direct":
                contents = direct_access.read_whole(
                    self._dealt(files, listing.size), self._store
                )
                return self._cut_contents(contents, upload_window)
            case "lines":
                return self._cut_lines(self._text_lines(files), files)
            case "direct lines":
                lines = direct_access.read_lines(self._dealt(files), self._store)
                return self._cut_lines(
                    lines.withColumn("line", lines.line.cast("string")), files
                )
            case "waiting":
                return _classify_unread_files(files).withColumn(
                    "status", lit(UNFINISHED)
                )
        return _classify_unread_files(files)

    def _cut_missed(self, listing: FileListing, parsed: DataFrame) -> DataFrame:
        """Retry skipped files that have a stale checksum, and mark the rest as unreadable."""
        missed = listing.files.join(
            select_file_statuses(parsed), "file_path", "left_anti"
        )
        retry_method = when(
            col("has_stale_checksum"), _direct_read_method(_is_large_file(self.spark))
        )
        missed = missed.withColumn("way", retry_method)
        missed, metrics = materialize_with_metrics(missed, ways=collect_set("way"))
        if not metrics["ways"]:
            return _classify_unread_files(missed)
        retries = [
            self._cut(method, listing._replace(files=missed))
            for method in metrics["ways"]
        ]
        recovered = materialize_as_table(reduce(DataFrame.unionByName, retries))
        unreadable = missed.join(
            select_file_statuses(recovered), "file_path", "left_anti"
        )
        return recovered.unionByName(_classify_unread_files(unreadable))

    def _whole_folder(self, **options: str) -> DataFrame:
        reader = self.spark.read.format("binaryFile").options(
            **_TOLERANT_READ_OPTIONS, **options
        )
        with filesystem.listing_settings(self.spark, self.path):
            return reader.load(filesystem.literally(self.path))

    def _visible_contents(self, upload_window: Uploads) -> DataFrame:
        """Read non-hidden files. Time and length filters are pushed down to avoid opening files."""
        options = {"timeZone": "UTC", "pathGlobFilter": "*.csv"}
        if upload_window.after:
            options["modifiedAfter"] = (
                f"{upload_window.after.astimezone(UTC):%Y-%m-%dT%H:%M:%S.%f}"
            )
        files = self._whole_folder(**options).filter(~_is_large_file(self.spark))
        if upload_window.settled_at and not upload_window.trusts_record_ends:
            files = files.filter(col("modificationTime") <= upload_window.settled_at)
        return self._as_contents(files).filter(
            ~col("name").rlike(f"{_HIDDEN_PATH_PATTERN}|{_UNOPENABLE_PATH_PATTERN}")
        )

    def _load_named(self, reader: DataFrameReader, files: DataFrame) -> DataFrame:
        paths = [f"{self.path}/{row.name}" for row in files.select("name").collect()]
        # Disable globbing, which fails on paths that contain a colon or no longer exist.
        with filesystem.listing_settings(self.spark, self.path):
            return reader.options(**_TOLERANT_READ_OPTIONS, __globPaths__=False).load(
                paths
            )

    def _as_contents(self, binary_files: DataFrame) -> DataFrame:
        """Select file contents, treating a file that grew during the read as modified just now."""
        is_length_unchanged = F.length("content") == col("length")
        modified = when(is_length_unchanged, _modified_millis()).otherwise(
            unix_millis(now())
        )
        return binary_files.select(
            self._name(col("path")), modified.alias("modified"), "content"
        )

    def _text_lines(self, files: DataFrame) -> DataFrame:
        lines = self._load_named(
            self.spark.read.format("text").option("lineSep", "\n"), files
        )
        path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
        order_in_split = monotonically_increasing_id().alias("within_split")
        return lines.select(
            self._name(regexp_replace(path, r"\A([^/]+)///", "$1/")),
            struct("_metadata.file_block_start", order_in_split).alias("place"),
            col("value").alias("line"),
        )

    def _dealt(self, files: DataFrame, file_count: int = 1) -> DataFrame:
        """Repartition to a multiple of the core count that scales with ``file_count``."""
        cores = self.spark.sparkContext.defaultParallelism
        return files.repartition(
            cores * math.ceil(file_count / (cores * _FILES_PER_TASK))
        )

    def _cut_contents(self, contents: DataFrame, upload_window: Uploads) -> DataFrame:
        is_unfinished = upload_window.is_young()
        if upload_window.trusts_record_ends:
            is_unfinished &= ~ends_with_complete_record(col("content"))
        with_paths = contents.withColumn("file_path", self._file_path(col("name")))
        return parse_files(with_paths, is_unfinished)

    def _cut_lines(self, lines: DataFrame, files: DataFrame) -> DataFrame:
        """Parse large files by line. As with small files, a partial read rejects the whole file."""
        lines = materialize_as_table(lines)
        bytes_read = lines.groupBy("name").agg(
            F.sum(octet_length("line") + 1).alias("bytes")
        )
        length_matches = (col("length") - col("bytes")).isin(*_ALLOWED_LENGTH_DELTAS)
        complete_files = prepare_lookup(
            files.join(bytes_read, "name")
            .filter(length_matches)
            .select("name", "file_path")
        )
        return parse_lines(lines.join(complete_files, "name").drop("name"))


def _listing_aggregates() -> dict[str, Column]:
    return {
        "size": count("*"),
        "ways": collect_set("way"),
        "by_name": count_if(col("way").isin("by name", "lines")),
        "fingerprint": bit_xor(xxhash64("file_path")),
    }


def _classify_unread_files(files: DataFrame) -> DataFrame:
    """Mark files as ignored, empty or otherwise unreadable, without reading their content."""
    return parse_files(files.withColumn("content", when(col("length") == 0, lit(b""))))


def _is_large_file(spark: SparkSession) -> Column:
    """Check if a file must be read by line. A BOM-only file has no lines, so it is never large."""
    return col("length") > max(MAX_WHOLE_FILE_BYTES.of(spark), *_ALLOWED_LENGTH_DELTAS)


def _direct_read_method(is_large: Column) -> Column:
    return when(is_large, "direct lines").otherwise("direct")


def _modified_millis() -> Column:
    return unix_millis("modificationTime").alias("modified")


def _is_modified_after(cutoff: datetime) -> Column:
    return col("modified") > (cutoff - _EPOCH) // timedelta(milliseconds=1)
