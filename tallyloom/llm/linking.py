"""Find connected components of similar members within groups, without materialising all pairs.

Only a spanning forest is returned, and members that are already connected are never compared.
A group that is too large for one task is split into blocks:

1. Each block is linked independently, together with a few *pivots* replicated to every block of
   the group. A cluster of near-duplicates of any size links to a pivot here at linear cost.
2. The *strays* (members outside the group's largest component) are compared with all blocks, one
   bounded tile at a time. No link is missed, and the cost is O(members * strays). If there are
   many strays, the caller can first split their groups into smaller ones.
"""

from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    create_map,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyloom.llm.arrays import align_batches_to_groups
from tallyloom.llm.corpus import ROW_KEY, materialize
from tallyloom.operators.joins import LookupTable
from tallyloom.parallelism import compact_output_partitions
from tallyloom.settings import ConfigLimit, get_shuffle_partitions

# Block size limit: the number of members of one group that a task compares pairwise.
MAX_BLOCK_MEMBERS = ConfigLimit("spark.tallyloom.maxBlockMembers", 128)

_BLOCK_BYTES = 16 * 1024 * 1024
_PIVOTS = 4
_STRAY_BLOCKS_THRESHOLD = 8

# Roles in sort order within a tile. A leader is compared with the followers that sort after it.
_LEADER, _PIVOT, _MEMBER, _FOLLOWER = range(4)

# Takes a payload column and returns a similarity predicate over pairs of row indices.
Comparison = Callable[[pa.Array], Callable[[np.ndarray, np.ndarray], np.ndarray]]


class Regrouping(NamedTuple):
    """Smaller groups of ``members``, plus ``followers`` that need no comparison with each other."""

    members: DataFrame
    followers: DataFrame


# Takes the members of the groups to split and the payloads of only those members.
Regroup = Callable[[DataFrame, DataFrame], Regrouping]


def link_groups(
    members: DataFrame,
    payloads: DataFrame,
    comparison: Comparison,
    regroup: Regroup | None = None,
    is_costly: bool = False,
) -> DataFrame:
    """Return ``(row_key, root)`` edges with the same components as all similar pairs within groups.

    ``members`` has ``group``, ``row_key`` and the payload size in ``bytes``. ``payloads`` has
    ``row_key`` and the ``payload`` to compare. ``regroup`` must split groups without changing the
    resulting components. It is called if a group has very many strays or, when ``is_costly`` marks
    the comparison as expensive, consists mostly of strays.
    """
    return _link_blocked_members(
        _build_block_tiles(members), payloads, comparison, regroup, is_costly
    )


def _link_blocked_members(
    tiled_df: DataFrame,
    payloads: DataFrame,
    comparison: Comparison,
    regroup: Regroup | None = None,
    is_costly: bool = False,
) -> DataFrame:
    roots_df = _connect_tiles(tiled_df, payloads, comparison)

    multi_block_df = roots_df.filter(col("blocks") > 1)
    stray_groups = LookupTable(
        compact_output_partitions(_find_groups_with_strays(multi_block_df)), ["group"]
    )
    if stray_groups.is_empty():
        return _links(roots_df)
    unresolved_df = stray_groups.join(multi_block_df, [ROW_KEY])
    needs_regroup = col("stray_blocks") > _STRAY_BLOCKS_THRESHOLD
    if is_costly:
        needs_regroup |= col("stray_share") > 0.5
    if regroup and not stray_groups.table.filter(needs_regroup).isEmpty():
        unresolved_members = unresolved_df.select("group", ROW_KEY)
        # Later passes need only these payloads; materialise them as the source may be the full corpus.
        payloads = materialize(payloads.join(unresolved_members, ROW_KEY, "left_semi"))
        regrouping = regroup(unresolved_members, payloads)
        tiled_df = _build_block_tiles(regrouping.members)
        if not regrouping.followers.isEmpty():
            follower_tiles_df = _build_follower_tiles(regrouping)
            tiled_df = tiled_df.unionByName(follower_tiles_df, allowMissingColumns=True)
        return _links(roots_df).union(
            _link_blocked_members(tiled_df, payloads, comparison)
        )
    cross_block_roots_df = _connect_tiles(
        _build_stray_tiles(unresolved_df), payloads, comparison
    )
    return _links(roots_df.union(cross_block_roots_df))


def _links(roots_df: DataFrame) -> DataFrame:
    return roots_df.filter(col(ROW_KEY) != col("root")).select(ROW_KEY, "root")


def _build_block_tiles(members: DataFrame) -> DataFrame:
    """Assign members to tiles that each hold one block of a group and all of its pivots."""
    size = col("size")
    limit = MAX_BLOCK_MEMBERS.of(members.sparkSession)
    key_hash = F.hash(ROW_KEY)
    group_stats = members.groupBy("group").agg(
        count("*").alias("size"),
        F.sum("bytes").alias("bytes"),
        F.min(key_hash).alias("least_lot"),
    )
    num_blocks = least(size, ceil(greatest(size / limit, col("bytes") / _BLOCK_BYTES)))
    multi_member_groups = (
        group_stats.filter(size > 1).withColumn("blocks", num_blocks).drop("bytes")
    )
    group_lookup = LookupTable(
        compact_output_partitions(multi_member_groups), ["group"]
    )
    # The minimum hash guarantees one pivot. Sampling the rest by hash keeps the aggregate narrow.
    is_pivot = (key_hash == col("least_lot")) | (_assign_block("size") < _PIVOTS - 1)
    block_ids = when(is_pivot, _all_block_ids("blocks")).otherwise(
        array(_assign_block("blocks"))
    )
    return group_lookup.join(members, [ROW_KEY]).withColumns(
        {"role": when(is_pivot, _PIVOT).otherwise(_MEMBER), "tiles": block_ids}
    )


def _find_groups_with_strays(members: DataFrame) -> DataFrame:
    component_sizes = members.groupBy("group", "blocks", "root").count()
    stray_share = 1 - F.max("count") / F.sum("count")
    group_stats = component_sizes.groupBy("group").agg(
        F.max(struct("count", "root")).root.alias("main_root"),
        ceil(F.max("blocks") * stray_share).alias("stray_blocks"),
        stray_share.alias("stray_share"),
    )
    return group_stats.filter(col("stray_blocks") > 0)


def _build_stray_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair a block of strays (leaders) with a block of members (followers).

    Every pair of strays shares at least one tile.
    """
    is_stray = col("root") != col("main_root")
    num_blocks = col("blocks")
    tile_row = _assign_block("stray_blocks")
    tile_col = _assign_block("blocks")
    follower_rows = when(is_stray, sequence(lit(0), tile_row)).otherwise(
        _all_block_ids("stray_blocks")
    )
    leader_tiles = when(
        is_stray,
        transform(_all_block_ids("blocks"), lambda j: tile_row * num_blocks + j),
    )
    follower_tiles = transform(follower_rows, lambda i: i * num_blocks + tile_col)
    tiles_by_role = create_map(
        lit(_LEADER), leader_tiles, lit(_FOLLOWER), follower_tiles
    )
    return members.select("*", explode(tiles_by_role).alias("role", "tiles"))


def _build_follower_tiles(regrouping: Regrouping) -> DataFrame:
    """Build tiles that pair each block of a group's members (leaders) with each follower block.

    Tile IDs are negative so they can share a pass with the group's block tiles without colliding.
    """
    rows = regrouping.members.withColumn("role", lit(_LEADER)).unionByName(
        regrouping.followers.withColumn("role", lit(_FOLLOWER))
    )
    is_leader = col("role") == _LEADER
    num_blocks = col("blocks")
    min_fraction = lit(1 / MAX_BLOCK_MEMBERS.of(rows.sparkSession))
    block_fraction = least(
        greatest(min_fraction, col("bytes") / _BLOCK_BYTES), lit(1.0)
    )
    block_counts = rows.groupBy("group").agg(
        ceil(F.sum(when(is_leader, block_fraction))).alias("leading_blocks"),
        ceil(F.sum(when(~is_leader, block_fraction))).alias("blocks"),
    )
    leader_tiles = transform(
        _all_block_ids("blocks"),
        lambda j: _assign_block("leading_blocks") * num_blocks + j,
    )
    follower_tiles = transform(
        _all_block_ids("leading_blocks"),
        lambda i: i * num_blocks + _assign_block("blocks"),
    )
    tiles = transform(
        when(is_leader, leader_tiles).otherwise(follower_tiles), lambda tile: -1 - tile
    )
    joined_df = LookupTable(
        compact_output_partitions(block_counts.dropna()), ["group"]
    ).join(rows, [ROW_KEY])
    return joined_df.withColumn("tiles", tiles)


def _connect_tiles(
    tiled_df: DataFrame, payloads: DataFrame, comparison: Comparison
) -> DataFrame:
    with_payloads = tiled_df.select("group", ROW_KEY, "blocks", "role", "tiles").join(
        payloads, ROW_KEY
    )
    rows = with_payloads.withColumn("tile", explode("tiles")).drop("tiles")
    # Pivots are replicated, so count each as a member of a split group only in its assigned block.
    num_blocks = when(col("tile") == _assign_block("blocks"), col("blocks"))
    rows = rows.withColumns({"tile": xxhash64("group", "tile"), "blocks": num_blocks})
    partitioned_df = rows.repartition(get_shuffle_partitions(rows.sparkSession), "tile")
    output_schema = rows.select(
        "group", ROW_KEY, "blocks", col(ROW_KEY).alias("root")
    ).schema
    connect = partial(_connect_batches, comparison=comparison)
    sorted_df = partitioned_df.sortWithinPartitions("tile", "role", ROW_KEY)
    roots_df = sorted_df.mapInArrow(connect, output_schema.toNullable())
    linked_or_split_df = roots_df.filter(
        (col(ROW_KEY) != col("root")) | (col("blocks") > 1)
    )
    return materialize(compact_output_partitions(linked_or_split_df))


def _connect_batches(
    batches: Iterator[pa.RecordBatch], comparison: Comparison
) -> Iterator[pa.RecordBatch]:
    for batch in align_batches_to_groups(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        roles = batch["role"].to_numpy()
        roots = batch[ROW_KEY].take(
            _find_component_roots(tiles, roles, comparison(batch["payload"]))
        )
        yield batch.select(["group", ROW_KEY, "blocks"]).append_column("root", roots)


def _find_component_roots(
    tiles: np.ndarray, roles: np.ndarray, are_similar: Callable
) -> np.ndarray:
    """Return, for each row, the index of the first row in its connected component within the tile.

    Step ``n`` compares the ``n``-th row of every tile with the followers not yet connected to it.
    A tile is finished once it is fully connected or has no leaders left.
    """
    rows = np.arange(len(tiles))
    tile_starts = np.searchsorted(tiles, tiles)
    tile_sizes = np.searchsorted(tiles, tiles, side="right")
    tile_sizes -= tile_starts
    roots, parents, step = rows.copy(), rows.copy(), 0
    while len(rows):
        leaders = tile_starts[rows] + step
        is_candidate = (
            (rows > leaders)
            & (roles[rows] != _LEADER)
            & (roots[rows] != roots[leaders])
        )
        is_candidate &= roles[leaders] != _FOLLOWER
        is_match = are_similar(leaders[is_candidate], rows[is_candidate])
        leader_roots = roots[leaders[is_candidate][is_match]]
        match_roots = roots[rows[is_candidate][is_match]]
        np.minimum.at(parents, leader_roots, match_roots)
        parents[match_roots] = parents[leader_roots]
        roots[rows] = parents[roots[rows]]

        step += 1
        is_disconnected = np.zeros(len(tiles), bool)
        is_disconnected[tile_starts[rows[roots[rows] != tile_starts[rows]]]] = True
        has_leaders = (step + 1 < tile_sizes[rows]) & (roles[leaders] != _FOLLOWER)
        rows = rows[is_disconnected[tile_starts[rows]] & has_leaders]
    return roots


def _assign_block(count_col: str) -> Column:
    return pmod(xxhash64(ROW_KEY, lit(count_col)), col(count_col))


def _all_block_ids(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)
