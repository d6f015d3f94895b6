"""Access to the named tables in a data folder, which jobs read and maintain.

A table ``name`` is seeded from ``name.parquet``, a plain Parquet file or folder that is never
modified. Jobs write their changes to the sibling folder ``name``.
"""

import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tallyloom.schemas import TABLE_SPECS
from tallyloom.sources import filesystem
from tallyloom.sources.archive import UnpackedArchive
from tallyloom.sources.scratch import create_scratch_folder
from tallyloom.sources.statement_folder import StatementFolder
from tallyloom.sources.stored_table import StoredTable

log = logging.getLogger(__name__)


def open_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    """Open a table for reading and writing. A table that does not exist yet is empty."""
    spec = TABLE_SPECS[name]
    path = f"{data_dir}/{name}"

    def read_initial_parquet() -> DataFrame:
        return spark.read.schema(spec.columns).parquet(f"{path}.parquet")

    initial = (
        read_initial_parquet if filesystem.exists(spark, f"{path}.parquet") else None
    )
    return StoredTable(spark, path, spec, initial)


def existing_table(spark: SparkSession, data_dir: str, name: str) -> StoredTable:
    table = open_table(spark, data_dir, name)
    if not (filesystem.exists(spark, f"{table.path}.parquet") or table.is_written()):
        raise FileNotFoundError(f"no table {name} in {data_dir}")
    return table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return the current rows of a table, raising if it does not exist."""
    return existing_table(spark, data_dir, name).read()


class Warehouse:
    """A job's view of the tables in ``data_dir``, with its changes written to ``out_dir``.

    * If ``out_dir`` equals ``data_dir``, the tables are updated in place.
    * Any other ``out_dir`` stores the changes as an overlay, leaving ``data_dir`` unmodified.
    * Omitting ``out_dir`` makes a dry run, whose changes last until the Spark application ends.
    """

    def __init__(self, spark: SparkSession, data_dir: str, out_dir: str | None = None):
        self.spark = spark
        self.data_dir = filesystem.qualify_path(spark, str(data_dir))
        self.out_dir = filesystem.qualify_path(
            spark, str(out_dir or create_scratch_folder(spark))
        )
        if out_dir is None:
            log.info(
                "trial run: changes go to %s until the application ends", self.out_dir
            )

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def table(self, name: str) -> StoredTable:
        base_table = open_table(self.spark, self.data_dir, name)
        if self.out_dir == self.data_dir:
            return base_table
        return StoredTable(self.spark, self.path(name), TABLE_SPECS[name], base_table)

    def existing_table(self, name: str) -> StoredTable:
        if not filesystem.exists(self.spark, self.path(name)):
            existing_table(self.spark, self.data_dir, name)
        return self.table(name)

    def read(self, name: str) -> DataFrame:
        """Return the current rows of a table, raising if it does not exist."""
        return self.existing_table(name).read()

    def statement_folder(self) -> StatementFolder:
        """Unpack the archived ``statement_files`` into a scratch folder and return it."""
        folder = UnpackedArchive(self.spark, create_scratch_folder(self.spark))
        folder.add(self.read("statement_files"))
        return folder

    def export_folder(self, name: str) -> str:
        """Return a new export path, timestamped so that earlier exports are not overwritten."""
        return self.path(f"exports/{name}/{datetime.now(UTC):%Y%m%dT%H%M%S.%f}")
