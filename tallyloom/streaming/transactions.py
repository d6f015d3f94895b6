"""Streams that insert new transactions into the ledger, the source of truth for deduplication."""

import math
import time
from collections.abc import Iterator
from dataclasses import replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    desc,
    lit,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tallyloom.ingest import IngestRun, IngestTables, Reading
from tallyloom.operators.dedup import TransactionBatch
from tallyloom.parallelism import rebalance_filtered_rows
from tallyloom.sources import filesystem
from tallyloom.sources.scratch import materialize_with_metrics, scratch_scope
from tallyloom.sources.statement_files import OK, UNFINISHED, UNREADABLE
from tallyloom.sources.statement_folder import FileListing, StatementFolder, Uploads
from tallyloom.sources.warehouse import Warehouse
from tallyloom.streaming.runner import Feed, start_stream

_FILE_VERSION_COLUMNS = ("modified", "length")


def follow_statement_files(
    warehouse: Warehouse, feed: Feed, folder: StatementFolder | None = None
) -> StreamingQuery:
    """Run the full ingest pipeline on new, modified and previously unreadable files.

    Spark's file source tracks new files, but it never emits a file twice and misses some entirely.
    At startup and then every ``feed.recheck_every``, the folder listing is therefore reconciled
    with the ``seen_files`` table, which records each file after it has been ingested.

    That source also collects the full folder listing for every batch. If the folder has too many
    files for this when the stream starts, every batch discovers files by reconciliation instead.

    A file that ends mid-record is ``unfinished`` and yields no rows until it is completed or has
    been unmodified for ``feed.quiet_period``.
    """
    spark = warehouse.spark
    watched_folder = folder = folder or StatementFolder(spark, feed.inbox)
    if folder.is_very_full():
        # Resuming from a checkpoint requires the same number of sources, so watch an empty folder.
        watched_folder = StatementFolder(
            spark, warehouse.path("progress/no_statement_files")
        )
        filesystem.make_folder(spark, watched_folder.path)
        feed = replace(feed, recheck_every=timedelta(0))
    # The heartbeat carries no data. It only triggers a micro-batch when no new files arrive.
    heartbeat = (
        spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()
    )
    with filesystem.listing_settings(spark, folder.path):
        new_files = watched_folder.arrivals(feed.max_files_per_batch)
        source = new_files.unionByName(heartbeat.select(), allowMissingColumns=True)
        checkpoint_dir = warehouse.path("progress/statement_files")
        return start_stream(
            source,
            _FileIngestor(warehouse, feed, folder),
            checkpoint_dir,
            feed.interval,
        )


class _FileIngestor:
    """Ingests a micro-batch of files from the file source, plus any found by a folder rescan."""

    def __init__(self, warehouse: Warehouse, feed: Feed, folder: StatementFolder):
        self._tables = IngestTables.of(warehouse)
        self._seen_files = warehouse.table("seen_files")
        self._feed, self._folder = feed, folder
        self._next_recheck = -math.inf

    def __call__(self, batch: DataFrame, name: str) -> None:
        listing = self._due(batch.dropna(subset="name"))
        if listing is None or not listing.size:
            return
        for chunk in _iter_file_chunks(listing, 2 * self._feed.max_files_per_batch):
            with scratch_scope(batch.sparkSession):
                self._ingest(chunk, name)

    def _ingest(self, listing: FileListing, name: str) -> None:
        read_result = Reading.of(self._folder, listing)
        listed_files = (
            listing.files.hint("merge") if listing.is_long() else listing.files
        )
        statuses = read_result.files.join(listed_files, "file_path")
        new_statuses, counts = materialize_with_metrics(
            rebalance_filtered_rows(
                statuses.filter(~array_contains("verdicts", col("status")))
            ),
            files=count("*"),
            skipped=count_if(col("status") != OK),
        )
        if not counts["files"]:
            return
        # Include the digest so a replayed batch is the same run only if it reads the same input.
        run = IngestRun(self._tables, f"{name}-{read_result.digest}")
        run.complete(
            read_result._replace(files=new_statuses, skipped=counts["skipped"])
        )
        lineage_columns = lit(self._folder.path).alias("folder"), lit(run.name).alias(
            "run"
        )
        self._seen_files.append(
            new_statuses.select(
                "file_path", *_FILE_VERSION_COLUMNS, "status", *lineage_columns
            )
        )

    def _due(self, batch_files: DataFrame) -> FileListing | None:
        """Return the files to read: this batch's and, on a periodic rescan, any missed ones."""
        seen_files = self._seen_files.read().filter(col("folder") == self._folder.path)
        files = batch_files.withColumn("is_announced", lit(True))
        if time.monotonic() >= self._next_recheck:
            self._next_recheck = (
                time.monotonic() + self._feed.recheck_every.total_seconds()
            )
            files = files.unionByName(
                self._folder.files().withColumn("is_announced", lit(False))
            )
        elif batch_files.isEmpty():
            return None
        else:
            seen_files = seen_files.join(
                broadcast(batch_files), "file_path", "left_semi"
            )
        return FileListing.of(
            _get_unfinalized_files(files, seen_files),
            Uploads.quiet_for(self._feed.quiet_period),
        )


def _iter_file_chunks(listing: FileListing, limit: int) -> Iterator[FileListing]:
    """Yield all files, ``limit`` at a time. None are deferred, as there may be no next batch."""
    while listing.size > limit:
        prioritized = listing.files.orderBy(
            desc("is_announced"), size("verdicts"), "file_path"
        )
        chunk = FileListing.of(prioritized.limit(limit), listing.uploads)
        yield chunk
        remaining = listing.files.join(
            chunk.files.hint("merge"), "file_path", "left_anti"
        )
        listing = FileListing.of(remaining, listing.uploads)
    yield listing


def _get_unfinalized_files(files: DataFrame, seen_files: DataFrame) -> DataFrame:
    """Return each file's latest version and its prior statuses (``verdicts``), if none is final."""
    version = struct(*_FILE_VERSION_COLUMNS)
    file_info = struct(
        *_FILE_VERSION_COLUMNS, "name", "has_stale_checksum", "lacks_checksum"
    ).alias("file")
    combined = files.select("file_path", "is_announced", file_info).unionByName(
        seen_files.select(
            "file_path", struct(version.alias("version"), "status").alias("note")
        ),
        allowMissingColumns=True,
    )
    by_file = combined.groupBy("file_path").agg(
        F.max("file").alias("file"),
        bool_or("is_announced").alias("is_announced"),
        collect_set("note").alias("notes"),
    )
    existing_files = by_file.dropna(subset="file").select(
        "file_path", "is_announced", "notes", "file.*"
    )
    prior_statuses = F.filter("notes", lambda entry: entry.version == version).status
    final_statuses = array_except("verdicts", lit([UNREADABLE, UNFINISHED]))
    return (
        existing_files.withColumn("verdicts", prior_statuses)
        .drop("notes")
        .filter(size(final_statuses) == 0)
    )


def follow_statement_rows(warehouse: Warehouse, feed: Feed) -> StreamingQuery:
    """Clean, deduplicate, classify and store statement rows that arrive already parsed."""
    tables = IngestTables.of(warehouse)

    def ingest_batch(rows: DataFrame, name: str) -> None:
        run = IngestRun(tables, name)
        run.insert(TransactionBatch.of(run.clean(rows)))

    rows = feed.rows(warehouse, "statement_rows")
    return start_stream(
        rows, ingest_batch, warehouse.path("progress/statement_rows"), feed.interval
    )
