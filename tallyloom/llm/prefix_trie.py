"""Prefix trie over conversations, for finding shared prefixes and the savings from caching them.

1. Each text is hashed map-side. The turns of a conversation are split into fixed-length blocks,
   and each block gets a ``stem``, the digest of all preceding blocks.
2. Blocks with the same stem are siblings. If they are all identical, the whole block is one
   *segment* of the trie. Only diverging blocks are split into one segment per turn.
3. A segment is owned by its smallest member id. Every subtree metric is therefore a sum, over the
   members of the subtree's root, of what each one owns or reuses further down its own path.

The number of shuffles is independent of depth, and text is never shuffled. Members of a shared
prefix are pre-aggregated before the shuffle, and very long conversations are split into slices.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    every,
    explode,
    greatest,
    length,
    lit,
    md5,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.llm.corpus import materialize, text_or_empty
from tallyloom.operators.joins import LookupTable
from tallyloom.operators.ordered import (
    OrderedGroups,
    RunningAggregate,
    running_max,
    running_min,
    running_sum,
)

BLOCK_TURNS = 4

# Field names for the two halves of a 128-bit digest.
_HASH_HALVES = ("high", "low")
_NODE_KEY = ["conv_id", "depth"]
# Ids that differ only in this many low bits are serialized together as one range.
_ID_RANGE_BITS = 12
_END_DIGESTS_SCHEMA = "conv_id long, depth long, ends_sha256 string"
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by their smallest member ``conv_id`` and ``depth`` (root is 0).

    A node's last turn is therefore turn number ``depth`` of that conversation. ``nodes`` also has
    ``parent_conv_id``, ``n_convs``, ``n_children``, the ``n_tokens`` of that turn, and two subtree
    totals: ``n_leaves`` and ``saved_tokens``, the tokens saved by computing shared turns only once.
    ``ends`` maps each ``member_id`` to the node at which that conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame

    @classmethod
    def of(
        cls,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        block_turns: int = BLOCK_TURNS,
        tokens: Column | None = None,
    ) -> "PrefixTrie":
        """Build the trie from rows of ``conv_id``, a sortable ``turn``, ``role`` and ``text``.

        ``conversations`` may list additional ``conv_id``s, which have no turns and end at the root.
        ``tokens`` computes a turn's token count from its role and text. It defaults to the length
        of the text in code points.

        A null role or text is treated as empty, and texts are hashed without truncation. Null turn
        numbers sort first, and ties are broken by digest. Duplicate rows count as repeated turns.
        Rows with a null ``conv_id`` are ignored. With no conversations, the trie has no nodes, not
        even a root.
        """
        if block_turns < 1:
            raise ValueError("block_turns must be positive")
        tokens = length(text_or_empty()) if tokens is None else tokens
        blocks = _blocks(_hash_turns(turns, tokens), conversations, block_turns)
        segments = _with_segment_owners(
            _build_segments(materialize(_with_prefix_digests(blocks)))
        )
        paths = OrderedGroups(segments, ["member_id"], ["depth"])
        ends = paths.rows.filter("is_last").select("member_id", *_NODE_KEY)
        return cls(_explode_nodes(_aggregate_segments(paths)), ends)

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, the hash of the ids that end at each node.

        Ids are sorted ascending and joined with commas. SHA-256 cannot be computed in parallel, so
        each node's ids are streamed through it one range at a time.
        """
        id_range = shiftright("member_id", _ID_RANGE_BITS).alias("id_range")
        ids = sort_array(collect_list("member_id")).cast("array<string>")
        ranges = self.ends.groupBy(*_NODE_KEY, id_range).agg(
            array_join(ids, ",").alias("ids")
        )
        sorted_ranges = ranges.repartition(*_NODE_KEY).sortWithinPartitions(
            *_NODE_KEY, "id_range"
        )
        digests = sorted_ranges.mapInArrow(_digest_ranges, _END_DIGESTS_SCHEMA)
        joined = self.nodes.join(digests, _NODE_KEY, "left")
        return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _hash_turns(turns: DataFrame, tokens: Column) -> DataFrame:
    role = coalesce(col("role").cast("string"), lit(""))
    content = concat_ws(":", length(role), role, text_or_empty())
    return turns.filter(col("conv_id").isNotNull()).select(
        _member_id(),
        "turn",
        unhex(md5(content)).alias("digest"),
        zeroifnull(tokens).cast("long").alias("tokens"),
    )


def _blocks(
    turns: DataFrame, conversations: DataFrame | None, block_size: int
) -> DataFrame:
    """Group turns into blocks of ``(member_id, first_depth, digests, tokens)``.

    The root is a block with one empty turn.
    """
    ordered = OrderedGroups(turns, ["member_id"], ["turn", "digest"])
    numbered = ordered.before(ordered.rows, place=running_sum(lit(1)))
    first_depth = (col("place") - col("place") % block_size + 1).alias("first_depth")
    sorted_turns = sort_array(collect_list(struct("place", "digest", "tokens")))
    blocks = numbered.groupBy("member_id", first_depth).agg(
        sorted_turns.digest.alias("digests"), sorted_turns.tokens.alias("tokens")
    )
    members = ordered.rows.select("member_id")
    if conversations is not None:
        members = members.union(conversations.select(_member_id()).dropna())
    root_cols = {"first_depth": lit(0), "digests": array(lit(b"")), "tokens": lit([0])}
    return blocks.unionByName(members.distinct().withColumns(root_cols))


def _with_prefix_digests(blocks: DataFrame) -> DataFrame:
    """Add ``stem``, the XOR of all preceding block digests, and ``is_last_block``.

    Block digests include their depth, so the XOR is sensitive to block order.
    """

    def xor_digests(left: Column, right: Column) -> Column:
        return zeroifnull(left).bitwiseXOR(zeroifnull(right))

    ordered = OrderedGroups(blocks, ["member_id"], ["first_depth"])
    digests = col("digests")
    prefix_aggs = {
        half: RunningAggregate(_block_digest(half, digests), bit_xor, xor_digests)
        for half in _HASH_HALVES
    }
    scanned = ordered.after(
        ordered.before(ordered.rows, **prefix_aggs), later=running_sum(lit(1))
    )
    is_last_block = (col("later") == 0).alias("is_last_block")
    return scanned.select(
        *blocks.columns, struct(*_HASH_HALVES).alias("stem"), is_last_block
    )


def _build_segments(blocks: DataFrame) -> DataFrame:
    """Return each conversation's path as ``(prefix, depth, tokens, is_last)`` per segment end."""
    block_size = size("digests")
    full_digest = _prefix_digest(col("digests"))
    diverges = greatest(
        *[F.min(full_digest[half]) != F.max(full_digest[half]) for half in _HASH_HALVES]
    )
    branch_points = (
        blocks.groupBy("stem").agg(diverges.alias("diverges")).filter("diverges")
    )
    flagged = LookupTable(branch_points, ["stem"]).join(blocks, ["member_id"], "left")

    step = when(col("diverges"), 1).otherwise(block_size)
    segment_end = col("cut")
    return flagged.withColumn("cut", explode(sequence(step, block_size, step))).select(
        "member_id",
        _prefix_digest(F.slice("digests", 1, segment_end)).alias("prefix"),
        (col("first_depth") + segment_end - 1).alias("depth"),
        F.slice("tokens", segment_end - step + 1, step).alias("tokens"),
        (col("is_last_block") & (segment_end == block_size)).alias("is_last"),
    )


def _with_segment_owners(segments: DataFrame) -> DataFrame:
    """Add each segment's owner (its smallest member id) and whether all its members end there."""
    prefix_stats = segments.groupBy("prefix").agg(
        F.min("member_id").alias("conv_id"),
        every("is_last").alias("is_leaf"),
        count("*").alias("members"),
    )
    shared_prefixes = LookupTable(
        prefix_stats.filter(col("members") > 1).drop("members"), ["prefix"]
    )
    unshared_defaults = {
        "conv_id": coalesce("conv_id", "member_id"),
        "is_leaf": coalesce("is_leaf", "is_last"),
    }
    return (
        shared_prefixes.join(segments, ["member_id"], "left")
        .withColumns(unshared_defaults)
        .drop("prefix")
    )


def _aggregate_segments(paths: OrderedGroups) -> DataFrame:
    """Aggregate the paths to one row per segment.

    Owner ids never decrease along a path, so a running max and min give the adjacent owners.
    """
    owner = col("conv_id")
    member = col("member_id")
    owns_leaf = ((owner == member) & col("is_leaf")).cast("long")
    scanned = paths.after(
        paths.before(paths.rows, parent_conv_id=running_max(owner)),
        next_owner=running_min(owner),
        leaves_below=running_sum(owns_leaf),
        saved_below=running_sum(when(owner != member, _array_sum(col("tokens")))),
    )
    return scanned.groupBy(*_NODE_KEY, "parent_conv_id", "tokens").agg(
        count("*").alias("n_convs"),
        count_if(col("next_owner") == member).alias("n_children"),
        F.sum(owns_leaf + col("leaves_below")).alias("n_leaves"),
        F.sum("saved_below").alias("saved_below"),
    )


def _explode_nodes(segments: DataFrame) -> DataFrame:
    n_above = col("above")
    n_below = size("tokens") - 1 - n_above
    saved_in_segment = (col("n_convs") - 1) * _array_sum(
        F.slice("tokens", n_above + 1, n_below + 1)
    )
    parent_id = when(n_above > 0, col("conv_id")).otherwise(col("parent_conv_id"))
    return segments.select("*", posexplode("tokens").alias("above", "n_tokens")).select(
        "conv_id",
        (col("depth") - n_below).alias("depth"),
        parent_id.alias("parent_conv_id"),
        "n_convs",
        when(n_below > 0, 1).otherwise(col("n_children")).alias("n_children"),
        "n_leaves",
        (saved_in_segment + col("saved_below")).alias("saved_tokens"),
        "n_tokens",
    )


def _digest_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[int, int, str]]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        for node_key, ranges in groupby(rows, lambda row: row[:2]):
            hasher = hashlib.sha256()
            for index, (*_, ids) in enumerate(ranges):
                hasher.update(f",{ids}".encode() if index else ids.encode())
            yield *node_key, hasher.hexdigest()

    for digest_rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            list(zip(*digest_rows, strict=True)), [*_NODE_KEY, "ends_sha256"]
        )


def _member_id() -> Column:
    return col("conv_id").cast("long").alias("member_id")


def _block_digest(half: str, digests: Column) -> Column:
    return xxhash64(lit(half), "first_depth", digests)


def _prefix_digest(digests: Column) -> Column:
    """Return the digest of a conversation from its start through a block's given leading turns."""
    halves = (
        col("stem")[half].bitwiseXOR(_block_digest(half, digests))
        for half in _HASH_HALVES
    )
    return struct(
        *[value.alias(half) for half, value in zip(_HASH_HALVES, halves, strict=True)]
    )


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)
