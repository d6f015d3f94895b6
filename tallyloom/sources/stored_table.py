"""Parquet tables with atomic commits that never overwrite existing files.

Spark cannot overwrite a folder that it is reading, and a failed overwrite loses rows. Each write
therefore goes to a new numbered folder, such as ``000007.append``, and is committed only once Spark
has written its ``_SUCCESS`` marker. Concurrent writers are not supported.

A commit appends rows, or replaces the table or some of its partitions. A read is a plain scan of
the folders that have not been superseded, and lists only the requested partitions.
"""

import re
from collections import Counter
from collections.abc import Callable, Collection
from functools import cache, reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from tallyloom.schemas import TableSpec
from tallyloom.settings import overridden
from tallyloom.sources import filesystem

MONTH, IS_PENDING = "month", "is_pending"

_WRITE_MODES = "append|replace|replace-months|replace-pending"
_FOLDER_NAME_PATTERN = re.compile(rf"(\d+)\.({_WRITE_MODES})(?:\.(.+))?")
_SUCCESS_MARKER = "_SUCCESS"
# Even a small batch writes files to many month partitions, which is too slow for a single task.
_MAX_PARALLELISM_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"
}


class _Commit(NamedTuple):
    number: int
    mode: str
    tag: str | None
    path: str


class _Partition(NamedTuple):
    path: str
    month: int | None = None
    is_pending: bool = False


class _ReplacedPartitions(NamedTuple):
    """The partitions replaced by later commits."""

    months: frozenset[int] = frozenset()
    pending: bool = False

    def covers(self, partition: _Partition) -> bool:
        return partition.month in self.months or (self.pending and partition.is_pending)


class StoredTable:
    """A table under ``path``, seeded from ``initial``: another table, a DataFrame loader, or None.

    Each write returns its rows as read back from storage, so counting or reusing them never
    triggers recomputation. Columns outside the schema are stored for that purpose but are not part
    of the table. A write whose ``tag`` was already committed is skipped, so replays are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: Self | Callable[[], DataFrame] | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self._schema = _parse_schema(spec.columns)
        partitioning = {IS_PENDING: spec.is_pending, MONTH: spec.month}
        self._partitioning = {name: sql for name, sql in partitioning.items() if sql}
        # Listing a large table is slow, so load it lazily and cache the result.
        self._initial = cache(initial) if callable(initial) else initial
        self._own_folders: set[str] = set()
        self._finished_folders: set[str] = set()
        self._partitions_by_folder: dict[str, list[_Partition]] = {}

    def read(
        self, months: Collection[int] | None = None, pending: bool | None = None
    ) -> DataFrame:
        """Return a snapshot of the table, optionally filtered by ``months`` and ``pending``.

        Later writes do not change the returned DataFrame.
        """
        return self._read(months, pending).drop(*self._partitioning)

    def month(self) -> Column:
        """Return the expression that derives a row's month partition from its other columns."""
        return expr(self._partitioning[MONTH])

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        return self._write(df, "append", tag)

    def replace(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        return self._write(df, "replace", tag)

    def replace_months(
        self, df: DataFrame, tag: str | None = None, is_clustered: bool = False
    ) -> DataFrame:
        """Overwrite the month partitions present in ``df``, leaving other months unchanged.

        Set ``is_clustered`` to skip the shuffle if rows come straight from the table's partitions.
        """
        return self._write(df, "replace-months", tag, is_clustered)

    def replace_pending(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Atomically delete all pending rows and append ``df``, leaving other rows unchanged."""
        return self._write(df, "replace-pending", tag)

    def clear(self) -> None:
        path = self._next_folder("replace", None)
        filesystem.make_empty_file(self.spark, f"{path}/{_SUCCESS_MARKER}")
        self._own_folders.add(path)

    def compact(self) -> None:
        """Rewrite the months, or the whole unpartitioned table, fragmented across several commits.

        Initial data that is not yet partitioned is rewritten into partitions.
        """
        folder_counts = Counter(
            (p.month, p.is_pending) for p in self._live_partitions()[0]
        )
        fragmented_months = {
            month for (month, _), count in folder_counts.items() if count > 1
        }
        if self._partitioning and not self.is_partitioned():
            self.replace(self.read())
        elif self._partitioning and fragmented_months:
            self.replace_months(self.read(fragmented_months))
        elif fragmented_months:
            self.replace(self.read().hint("rebalance"))

    def is_partitioned(self) -> bool:
        """Return whether all rows are stored in partitions, so that reads can prune by month."""
        initial = self._current_initial(self._current_writes())
        if isinstance(initial, StoredTable):
            return initial.is_partitioned()
        return initial is None and bool(self._partitioning)

    def is_written(self) -> bool:
        return bool(self._current_writes())

    def last_tag(self) -> str | None:
        """Return the latest commit's tag: empty if it is untagged, None if there are no commits."""
        return next((commit.tag or "" for commit in self._current_writes()), None)

    def next_write_number(self) -> int:
        """Return a sequence number not used by any earlier write, committed or not."""
        return 1 + max((commit.number for commit in self._all_writes()), default=0)

    def superseded_folders(self) -> list[str]:
        """Return the folders that the table no longer needs, for a retention policy to expire."""
        current = self._current_writes()
        folders = [
            commit.path
            for commit in self._all_writes()
            if current and commit.number < current[0].number and commit not in current
        ]
        for commit, replaced in zip(
            current, self._replaced_after(current), strict=False
        ):
            if commit.mode == "replace-months":
                # Keep its pending folders, which may be the only record that a month was replaced.
                replaced = replaced._replace(pending=False)
            folders += [p.path for p in self._partitions(commit) if replaced.covers(p)]
        return sorted(folders)

    def free_own_superseded_writes(self) -> None:
        """Delete superseded folders written by this instance, invalidating DataFrames on them."""
        for folder in self._own_folders.intersection(self.superseded_folders()):
            filesystem.delete_folder(self.spark, folder)
            self._own_folders.remove(folder)

    def _read(self, months: Collection[int] | None, pending: bool | None) -> DataFrame:
        """Return the requested rows, including their partition columns."""
        commits = self._current_writes()
        live, replaced = self._live_partitions(commits)
        paths = [
            p.path
            for p in live
            if (months is None or p.month in months) and pending in (None, p.is_pending)
        ]
        parts = [self._load_partitions(paths)] if paths else []
        if (initial := self._current_initial(commits)) is not None:
            parts += self._remainder_of(initial, replaced, months, pending)
        df = reduce(DataFrame.unionByName, parts) if parts else self._no_rows()
        if months is not None:
            df = df.filter(_is_month_in(months))
        return df if pending is None else df.filter(col(IS_PENDING) == pending)

    def _remainder_of(
        self,
        initial,
        replaced: _ReplacedPartitions,
        months: Collection[int] | None,
        pending: bool | None,
    ) -> list[DataFrame]:
        """Return the initial rows not yet replaced, or an empty list if none can match."""
        months = None if months is None else set(months) - replaced.months
        if months == set() or (pending and replaced.pending):
            return []
        if isinstance(initial, StoredTable):
            df = initial._read(months, False if replaced.pending else pending)
        else:
            df = self._with_partition_columns(initial())
        if replaced.months:
            df = df.filter(~_is_month_in(replaced.months))
        return [df.filter(~col(IS_PENDING)) if replaced.pending else df]

    def _write(
        self, df: DataFrame, mode: str, tag: str | None, is_clustered: bool = False
    ) -> DataFrame:
        tagged = (c for c in self._all_writes() if tag is not None and c.tag == tag)
        path = next(
            (c.path for c in tagged if c.mode == mode and self._is_finished(c)), None
        )
        if path is None:
            path = self._next_folder(mode, tag)
            self._store(df, path, is_clustered)
        with filesystem.listing_settings(self.spark, path):
            reader = self.spark.read.schema(df.schema)
            return reader.parquet(filesystem.literally(path), recursiveFileLookup=True)

    def _store(self, df: DataFrame, path: str, is_clustered: bool) -> None:
        df = self._with_partition_columns(df)
        partition_columns = list(self._partitioning)
        needs_shuffle = bool(partition_columns) and not is_clustered
        writer = (
            df.hint("rebalance", *partition_columns) if needs_shuffle else df
        ).write
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        with overridden(
            df.sparkSession, _MAX_PARALLELISM_SETTINGS if needs_shuffle else {}
        ):
            writer.parquet(path, partitionBy=partition_columns)
        self._own_folders.add(path)

    def _next_folder(self, mode: str, tag: str | None) -> str:
        suffix = "" if tag is None else f".{tag}"
        return f"{self.path}/{self.next_write_number():06d}.{mode}{suffix}"

    def _all_writes(self) -> list[_Commit]:
        """Return all commits, including incomplete ones, newest first."""
        commits = []
        for name in filesystem.list_child_names(self.spark, self.path):
            if match := _FOLDER_NAME_PATTERN.fullmatch(name):
                commits.append(
                    _Commit(int(match[1]), match[2], match[3], f"{self.path}/{name}")
                )
            elif name.partition(".")[0].isdigit():
                raise ValueError(
                    f"{self.path}/{name} is a kind of write that cannot be read"
                )
        return sorted(commits, key=lambda commit: -commit.number)

    def _is_finished(self, commit: _Commit) -> bool:
        finished = self._finished_folders
        if commit.path not in finished and filesystem.exists(
            self.spark, f"{commit.path}/{_SUCCESS_MARKER}"
        ):
            finished.add(commit.path)
        return commit.path in finished

    def _current_writes(self) -> list[_Commit]:
        """Return completed commits back to and including the last ``replace``, newest first."""
        current = []
        for commit in filter(self._is_finished, self._all_writes()):
            current.append(commit)
            if commit.mode == "replace":
                break
        return current

    def _current_initial(self, commits: list[_Commit]):
        return None if commits and commits[-1].mode == "replace" else self._initial

    def _replaced_after(self, commits: list[_Commit]) -> list[_ReplacedPartitions]:
        """Return the partitions replaced since each commit, and finally since the initial data."""
        states = [_ReplacedPartitions()]
        for commit in commits:
            months, pending = states[-1]
            if commit.mode == "replace-months":
                months |= {p.month for p in self._partitions(commit)}
            states.append(
                _ReplacedPartitions(months, pending or commit.mode == "replace-pending")
            )
        return states

    def _live_partitions(
        self, commits: list[_Commit] | None = None
    ) -> tuple[list[_Partition], _ReplacedPartitions]:
        commits = self._current_writes() if commits is None else commits
        *states, replaced_since_initial = self._replaced_after(commits)
        pairs = zip(map(self._partitions, commits), states, strict=True)
        live = [
            p
            for partitions, replaced in pairs
            for p in partitions
            if not replaced.covers(p)
        ]
        return live, replaced_since_initial

    def _partitions(self, commit: _Commit) -> list[_Partition]:
        """Discover the partitions of a completed commit from its folder names alone."""
        if not self._partitioning:
            return [_Partition(commit.path)]
        if commit.path not in self._partitions_by_folder:
            parent_dirs = {False: commit.path}
            if IS_PENDING in self._partitioning:
                parent_dirs = {
                    s == "true": f"{commit.path}/{IS_PENDING}={s}"
                    for s in ("false", "true")
                }
            self._partitions_by_folder[commit.path] = [
                _Partition(
                    f"{parent_dir}/{name}", int(name.partition("=")[2]), is_pending
                )
                for is_pending, parent_dir in parent_dirs.items()
                for name in filesystem.list_child_names(self.spark, parent_dir)
                if name.startswith(f"{MONTH}=")
            ]
        return self._partitions_by_folder[commit.path]

    def _load_partitions(self, paths: list[str]) -> DataFrame:
        schema = StructType([*self._schema])
        reader = self.spark.read
        for name in self._partitioning:
            schema.add(name, "integer" if name == MONTH else "boolean")
        if self._partitioning:
            # Without ignoreInvalidPartitionPaths, Spark requires all partitions to share a parent.
            reader = reader.options(
                basePath=self.path, ignoreInvalidPartitionPaths=True
            )
        with filesystem.listing_settings(self.spark, self.path):
            return reader.schema(schema).parquet(*map(filesystem.literally, paths))

    def _no_rows(self) -> DataFrame:
        null_exprs = [
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}"
            for f in self._schema
        ]
        return self._with_partition_columns(
            self.spark.range(0).selectExpr(*null_exprs)
        ).limit(0)

    def _with_partition_columns(self, df: DataFrame) -> DataFrame:
        partition_exprs = [
            f"{sql} AS {name}" for name, sql in self._partitioning.items()
        ]
        return df.selectExpr("*", *partition_exprs) if partition_exprs else df


@cache
def _parse_schema(columns: str) -> StructType:
    return StructType.fromDDL(columns)


def _is_month_in(months: Collection[int]) -> Column:
    return expr(
        f"{MONTH} IN ({', '.join(map(str, sorted(months)))})" if months else "false"
    )
