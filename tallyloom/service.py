"""Incremental ledger updates, in cycles that apply rule changes and patches, then ingest files.

Each cycle covers a time window and reads all its state from stored tables. Writes are tagged with
the cycle name, making them idempotent so that a failed cycle can be safely retried.
"""

from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from tallyloom.ingest import IngestSummary, IngestTables, ingest_folder
from tallyloom.parallelism import run_concurrently
from tallyloom.schemas import LEDGER, RUN_COUNTERS
from tallyloom.sources.scratch import scratch_scope
from tallyloom.sources.statement_folder import StatementFolder, Uploads
from tallyloom.sources.warehouse import Warehouse
from tallyloom.updates import apply_patch_log, apply_request_log

# A file that has not been modified for this long is considered fully uploaded.
UPLOAD_GRACE_PERIOD = timedelta(hours=24)


class CycleWindow(NamedTuple):
    """The half-open time interval ``[since, until)``. ``None`` leaves that side unbounded."""

    since: datetime | None
    until: datetime | None

    @property
    def name(self) -> str:
        """The cycle's run ID, written to ``inserted_by`` on the rows it inserts."""
        bounds = (
            f"{bound.astimezone(UTC):%Y%m%dT%H%M%S.%f}" if bound else "open"
            for bound in self
        )
        return "-".join(["cycle", *bounds])

    def holds(self, timestamp_col: str) -> Column:
        start_filter = col(timestamp_col) >= self.since if self.since else lit(True)
        return (
            start_filter & (col(timestamp_col) < self.until)
            if self.until
            else start_filter
        )

    def uploads(self, grace_period: timedelta) -> Uploads:
        """Return the upload window for files whose grace period expires during this cycle."""
        return Uploads(*(bound and bound - grace_period for bound in self))


class LedgerService:
    """Incrementally updates a warehouse from a statement folder and the request and patch logs."""

    def __init__(
        self,
        warehouse: Warehouse,
        folder: StatementFolder,
        grace_period: timedelta = UPLOAD_GRACE_PERIOD,
    ):
        self._warehouse = warehouse
        self._folder = folder
        self._upload_time = grace_period
        self._cycles = warehouse.table("service_cycles")

    def advance(self, until: datetime | None) -> list[IngestSummary]:
        """Process input up to ``until`` and return the ingest summary of each cycle run.

        An incomplete previous cycle is retried first. ``None`` processes all remaining input
        regardless of age; no further cycles can run after that.
        """
        last_cycle, is_finished = self._last_cycle()
        pending_cycles = [] if is_finished else [last_cycle]
        if last_cycle is None:
            pending_cycles.append(CycleWindow(None, until))
        elif last_cycle.until is not None and (
            until is None or until > last_cycle.until
        ):
            pending_cycles.append(CycleWindow(last_cycle.until, until))
        return [self.run(cycle) for cycle in pending_cycles]

    def run(self, cycle: CycleWindow) -> IngestSummary:
        """Apply the cycle's rule requests and patches, then ingest its files."""
        warehouse = self._warehouse
        self._note(cycle, None)
        requests_df = self._log("rule_requests").filter(cycle.holds("requested_at"))
        patches_df = self._log("ledger_patches").filter(cycle.holds("patched_at"))

        def update_rules() -> None:
            if not requests_df.isEmpty():
                apply_request_log(warehouse, requests_df, cycle.name)

        def update_ledger() -> None:
            if not (ledger_table := warehouse.table(LEDGER)).is_partitioned():
                ledger_table.compact()
            if not patches_df.isEmpty():
                apply_patch_log(warehouse, patches_df, cycle.name)

        with scratch_scope(warehouse.spark):
            # Safe to run concurrently because neither step reads the other's output.
            run_concurrently(warehouse.spark, update_rules, update_ledger)
        upload_window = cycle.uploads(self._upload_time)
        summary = ingest_folder(
            self._folder, IngestTables.of(warehouse), upload_window, cycle.name
        )
        self._note(cycle, summary)
        return summary

    def history(self) -> DataFrame:
        """Return the completed cycles with their time windows and counters."""
        return self._cycles.read().dropna(subset=list(RUN_COUNTERS))

    def _log(self, table_name: str) -> DataFrame:
        return self._warehouse.table(table_name).read()

    def _last_cycle(self) -> tuple[CycleWindow | None, bool]:
        is_finished = col("total_read").isNotNull().alias("is_finished")
        cycles_df = self._cycles.read().select("since", "until", is_finished)
        latest_row = cycles_df.orderBy(desc("since"), desc("is_finished")).first()
        if latest_row is None:
            return None, True
        return (
            CycleWindow(*(bound and bound.astimezone(UTC) for bound in latest_row[:2])),
            latest_row.is_finished,
        )

    def _note(self, cycle: CycleWindow, summary: IngestSummary | None) -> None:
        """Record the start of a cycle or, if ``summary`` is given, its completion and counters."""
        bounds = {
            name: lit(bound).cast("timestamp")
            for name, bound in cycle._asdict().items()
        }
        counters = {
            name: lit(getattr(summary, name, None)).cast("long")
            for name in RUN_COUNTERS
        }
        run_id_df = self._warehouse.spark.range(1, numPartitions=1).select(
            lit(cycle.name)
        )
        status_df = run_id_df.toDF("run").withColumns(bounds | counters)
        self._cycles.append(
            status_df, f"{cycle.name}-{'finished' if summary else 'begun'}"
        )
