"""Running aggregates over ordered groups of any size.

A window function sorts each group in a single task. When a group is too large for that, the rows
are range partitioned into slices, the window runs within each slice, and the aggregate of the
preceding (or following) slices is carried over.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    col,
    count,
    desc,
    greatest,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from tallyloom.settings import MAX_WINDOW_ROWS, get_shuffle_partitions
from tallyloom.sources.scratch import materialize

_SLICE_COLUMN = "_slice"
# Up to this many rows, processing a group in a single task is faster than slicing it.
_MAX_UNSPLIT_GROUP_ROWS = 200_000
_SortDirection = Callable[[str], Column]


class RunningAggregate(NamedTuple):
    """An aggregate of ``value`` whose partial results can be merged with ``combine``."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(value, F.min, least)


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum that is zero, rather than null, over an empty window."""
    return RunningAggregate(value, F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b))


class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, nulls first.

    Pass :attr:`rows` to :meth:`before` or :meth:`after`. It may first be filtered or extended with
    more columns, so running aggregates can be chained.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._keys = list(keys)
        self._order = list(order)
        self.rows = materialize(rows) if keys else rows
        self._sliced = not keys or self._has_large_group()
        if self._sliced:
            partitioned = self.rows.repartitionByRange(*keys, *order)
            # Range boundaries are sampled, so materialize the slice ids to keep them stable.
            self.rows = materialize(
                partitioned.withColumn(_SLICE_COLUMN, spark_partition_id())
            )

    def before(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add aggregates over the rows of the group that come strictly before each row."""
        return self._scan(rows, columns, asc)

    def after(self, rows: DataFrame, **columns: RunningAggregate) -> DataFrame:
        """Add aggregates over the rows of the group that come strictly after each row."""
        return self._scan(rows, columns, desc)

    def _has_large_group(self) -> bool:
        """Return whether any group exceeds the window row limit or is large enough to cause skew."""
        spark = self.rows.sparkSession
        group_sizes = self.rows.groupBy(*self._keys).count()
        max_group_size, total_rows = (
            group_sizes.agg(F.max("count"), F.sum("count")).fillna(0).first()
        )
        skew_threshold = max(
            total_rows / get_shuffle_partitions(spark), _MAX_UNSPLIT_GROUP_ROWS
        )
        return max_group_size > min(MAX_WINDOW_ROWS.of(spark), skew_threshold)

    def _scan(
        self,
        rows: DataFrame,
        columns: dict[str, RunningAggregate],
        direction: _SortDirection,
    ) -> DataFrame:
        partition_cols = self._keys
        carry_values = dict.fromkeys(columns, lit(None))
        if self._sliced:
            partition_cols = [*self._keys, _SLICE_COLUMN]
            rows = self._with_carry(rows, columns, direction)
            carry_values = {name: col("_carry")[name] for name in columns}
        window = _preceding_rows_window(partition_cols, self._order, direction)
        results = {
            name: agg.combine(agg.aggregate(agg.value).over(window), carry_values[name])
            for name, agg in columns.items()
        }
        return rows.withColumns(results).drop("_carry")

    def _with_carry(
        self,
        rows: DataFrame,
        columns: dict[str, RunningAggregate],
        direction: _SortDirection,
    ) -> DataFrame:
        """Add the aggregates over each group's earlier slices, then repartition by slice."""
        rows = rows if rows is self.rows else materialize(rows)
        partition_cols = [*self._keys, _SLICE_COLUMN]
        slice_totals = rows.groupBy(*partition_cols).agg(
            *[agg.aggregate(agg.value).alias(name) for name, agg in columns.items()]
        )
        window = _preceding_rows_window(self._keys, [_SLICE_COLUMN], direction)
        fields = [
            agg.aggregate(name).over(window).alias(name)
            for name, agg in columns.items()
        ]
        carry = when(count("*").over(window) > 0, struct(*fields)).alias("_carry")
        # Only a slice's first group can start in an earlier slice, so this is at most one row each.
        carry_df = broadcast(
            slice_totals.select(*partition_cols, carry).dropna(subset="_carry")
        )
        num_slices = max(self.rows.rdd.getNumPartitions(), 1)
        return rows.join(carry_df, partition_cols, "left").repartitionById(
            num_slices, _SLICE_COLUMN
        )


def _preceding_rows_window(
    partition_cols: list[str], order: list[str], direction: _SortDirection
) -> WindowSpec:
    window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_global_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number in the given order, without a single-partition sort."""
    ordered = OrderedGroups(rows, [], order)
    with_counts = ordered.before(ordered.rows, _earlier=running_sum(lit(1)))
    return with_counts.select(*rows.columns, (col("_earlier") + 1).alias(output_col))
