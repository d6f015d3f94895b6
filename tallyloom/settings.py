"""Size thresholds at which an operator switches from its fast strategy to its scalable fallback.

Each threshold is a Spark session setting. They affect execution only, never results.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession


class ConfigLimit(NamedTuple):
    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum memory a broadcast pattern index may use in each Python worker.
MAX_PATTERN_INDEX_BYTES = ConfigLimit(
    "spark.tallyloom.maxPatternIndexBytes", 128 * 1024 * 1024
)

# Maximum size of a broadcast lookup table.
MAX_BROADCAST_BYTES = ConfigLimit("spark.tallyloom.maxBroadcastBytes", 64 * 1024 * 1024)

# Maximum number of 8-byte key hashes to broadcast to avoid shuffling a large table.
MAX_BROADCAST_KEYS = ConfigLimit("spark.tallyloom.maxBroadcastKeys", 2_000_000)

# Maximum rows in a window partition that a single task may sort.
MAX_WINDOW_ROWS = ConfigLimit("spark.tallyloom.maxWindowRows", 2_000_000)

# Maximum rows per side in one tile of an all-pairs comparison within a group.
MAX_TILE_ROWS = ConfigLimit("spark.tallyloom.maxTileRows", 256)

# Maximum number of graph edges a single task may contract at once.
MAX_TASK_LINKS = ConfigLimit("spark.tallyloom.maxTaskLinks", 1_000_000)

# Maximum size of a statement file that a single task may read whole.
MAX_WHOLE_FILE_BYTES = ConfigLimit(
    "spark.tallyloom.maxWholeFileBytes", 64 * 1024 * 1024
)

# Maximum file count for Spark's sources, which collect the listing. Above it, tasks read directly.
MAX_LISTED_FILES = ConfigLimit("spark.tallyloom.maxListedFiles", 10_000)

# Maximum number of individual file names to collect and pass to a Spark data source.
MAX_NAMED_FILES = ConfigLimit("spark.tallyloom.maxNamedFiles", 1_000_000)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, object]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
