"""Skew-resistant joins for tables with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_set,
    count_if,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from tallyloom.settings import (
    MAX_BROADCAST_BYTES,
    MAX_TILE_ROWS,
    get_shuffle_partitions,
)
from tallyloom.sources.scratch import (
    materialize,
    materialize_with_metrics,
    compute_metrics,
)

NUM_SALTS_COLUMN = "_salts"
_SALT_COLUMN = "_salt"
_MAX_SALTS = 1024


class SaltedGroups:
    """Aggregate per group and join the result back to the group's rows, using salting.

    A window or a plain join would send all rows of a key to one task. Here each row gets a salt
    from its id, and a group's result is replicated once per salt present in the group. A hot key
    is thus spread across the cluster, while a key with a single row is not replicated at all.

    As in any equi-join, rows with a null key do not match.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], row_id: Sequence[str]):
        num_salts = min(4 * get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
        self._keys = list(keys)
        self._rows = rows.withColumn(
            _SALT_COLUMN, pmod(xxhash64(*row_id), lit(num_salts)).cast("int")
        )

    def agg(
        self, *aggregates: Column, together_with: DataFrame | None = None
    ) -> DataFrame:
        """Aggregate to one row per group.

        The result may be transformed freely as long as it keeps the keys and ``NUM_SALTS_COLUMN``.
        Rows of ``together_with`` contribute to the aggregates but are excluded from the join back.
        """
        rows = self._rows
        if together_with is not None:
            rows = rows.unionByName(together_with, allowMissingColumns=True)
        return rows.groupBy(*self._keys).agg(
            collect_set(_SALT_COLUMN).alias(NUM_SALTS_COLUMN), *aggregates
        )

    def join_back(self, groups: DataFrame, how: str = "inner") -> DataFrame:
        replicated = groups.withColumn(_SALT_COLUMN, explode(NUM_SALTS_COLUMN)).drop(
            NUM_SALTS_COLUMN
        )
        return self._rows.join(replicated, [*self._keys, _SALT_COLUMN], how).drop(
            _SALT_COLUMN
        )


def estimate_row_bytes() -> Column:
    """Return a conservative (high) estimate of a row's in-memory size in bytes."""
    return (
        octet_length(to_json(struct("*"), {"ignoreNullFields": "false"})).cast("long")
        + 16
    )


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Prepare the right side of a join whose left side is large and may have hot keys.

    The table is materialized and its size estimated. A small table is broadcast. Otherwise it uses
    a sort-merge join, where adaptive query execution (AQE) splits skewed partitions; AQE could not
    do so if the table came directly from an aggregation. Either way Spark never broadcasts the
    left side, whose size it underestimates after an ``explode``.
    """
    df = materialize(df)
    size_bytes = compute_metrics(df, size=F.sum(estimate_row_bytes()))["size"] or 0
    return df.hint(
        "broadcast"
        if size_bytes <= MAX_BROADCAST_BYTES.of(df.sparkSession)
        else "merge"
    )


class LookupTable:
    """A lookup table, materialized and sized once, for joins with rows that may have hot keys."""

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table, metrics = materialize_with_metrics(
            table, size=F.sum(estimate_row_bytes())
        )
        self._keys = list(keys)
        self._size = metrics["size"] or 0

    def is_empty(self) -> bool:
        return not self._size

    def join(
        self, rows: DataFrame, row_id: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` to the table with a broadcast join if it is small, else a salted join."""
        if self._size <= MAX_BROADCAST_BYTES.of(rows.sparkSession):
            return rows.join(broadcast(self.table), self._keys, how)
        by_key = SaltedGroups(rows, self._keys, row_id)
        salted = by_key.agg().join(self.table.hint("merge"), self._keys)
        return by_key.join_back(salted.hint("merge"), how)


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, ids: tuple[str, str]
) -> DataFrame:
    """Inner join on a ``key`` that may be skewed on both sides. ``ids`` are the row id columns.

    Each side of a key is hashed into blocks by row id, and each pair of blocks is a tile that can
    run in any task. Each pair of rows falls in exactly one tile. Both inputs are read repeatedly.
    """
    spark = left.sparkSession
    sides = ("_left", "_right")
    block_size = max(MAX_TILE_ROWS.of(spark), 1)
    tagged_keys = [
        rows.select(key, lit(side).alias("side"))
        for rows, side in zip((left, right), sides)
    ]
    num_blocks = [
        ceil(count_if(col("side") == side) / block_size).alias(side) for side in sides
    ]
    blocks_per_key = DataFrame.union(*tagged_keys).groupBy(key).agg(*num_blocks)
    grid_sizes = LookupTable(blocks_per_key.filter(least(*sides) > 0), [key])

    def assign_tiles(
        rows: DataFrame, row_id: str, this_side: str, other_side: str
    ) -> DataFrame:
        with_block = grid_sizes.join(rows, [row_id]).withColumn(
            this_side, pmod(xxhash64(row_id), col(this_side))
        )
        replicated = with_block.withColumn(
            other_side, explode(sequence(lit(0), col(other_side) - 1))
        )
        # Tiles are small but expensive to process, so AQE must not coalesce them into one task.
        return replicated.repartition(get_shuffle_partitions(spark), key, *sides).hint(
            "merge"
        )

    joined = assign_tiles(left, ids[0], *sides).join(
        assign_tiles(right, ids[1], *sides[::-1]), [key, *sides]
    )
    return joined.drop(*sides)
