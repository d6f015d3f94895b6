"""Best-fit packing of documents into training sequences, keeping related documents apart.

As in Ding et al., "Fewer Truncations Improve Language Modeling", 2024, only documents longer than a
sequence are split, and pieces are placed longest first. In addition, no sequence gets two pieces
from the same duplicate cluster, which would teach a model to copy, or from the same source.

Best fit is sequential, so pieces are hash partitioned into pools of a few thousand that are packed
independently. This also avoids skew: a source, cluster or duplicate row that dominates the corpus
is spread across all pools.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    explode,
    floor,
    inline,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)

from tallyloom.llm.corpus import materialize, text_or_empty
from tallyloom.llm.tokenization import broadcast_tokenizer, token_count
from tallyloom.operators.ordered import OrderedGroups, running_sum

CAPACITY = 2048
POOL_PIECES = 4096

# A source with more than this fraction of a pool's pieces gets an index of the bins without it.
_FREQUENT_SOURCE_FRACTION = 1 / 8

_PLACEMENTS_SCHEMA = (
    "doc_id long, piece long, token_start long, n_tokens long, bin_id long, bin_offset long, "
    "source string, cluster string"
)


@dataclass(slots=True)
class _Bin:
    """A sequence being filled, with bitmasks of the sources and clusters it contains."""

    used: int = 0
    sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame,
    capacity: int = CAPACITY,
    tokenizer_path: str | None = None,
    cluster: Column | None = None,
) -> DataFrame:
    """Pack documents by token count plus one EOS token. By default, identical texts form a cluster.

    A null text is treated as empty and takes one token. See :func:`pack` for the output schema.
    """
    n_tokens = token_count(
        col("text"), broadcast_tokenizer(docs.sparkSession, tokenizer_path)
    )
    cluster = (md5(text_or_empty()) if cluster is None else cluster).alias("cluster")
    return pack(
        docs.select("doc_id", "source", cluster, (n_tokens + 1).alias("n_tokens")),
        capacity,
    )


def pack(
    items: DataFrame, capacity: int = CAPACITY, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Pack rows of ``(doc_id, source, cluster, n_tokens)`` into bins of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, its ``token_start`` and ``n_tokens`` in the
    document, ``bin_id``, ``bin_offset``, ``source`` and ``cluster``. Bin ids are unique but not
    consecutive.

    A null source or cluster never conflicts, so an all-null column disables that constraint. Rows
    whose ``n_tokens`` is null or 0 produce no pieces. Duplicate rows and rows with a null id are
    packed normally. Ties in length are broken by hash, and ties in free space by bin creation
    order, so the result does not depend on partitioning. Empty input returns no rows.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    numeric_cols = [col(name).cast("long") for name in ("doc_id", "n_tokens")]
    label_cols = [col(name).cast("string") for name in ("source", "cluster")]
    items = materialize(items.select(*numeric_cols, *label_cols)).filter(
        col("n_tokens") > 0
    )

    last_piece = floor((col("n_tokens") - 1) / capacity)
    n_pools = -(-(items.agg(F.sum(last_piece + 1)).first()[0] or 1) // pool_pieces)
    token_start = col("piece") * capacity
    piece_hash = xxhash64("identity", "copy", "piece")
    exploded = _number_duplicate_rows(items).withColumn(
        "piece", explode(sequence(lit(0), last_piece))
    )
    pieces = exploded.withColumns(
        {
            "token_start": token_start,
            "n_tokens": least(col("n_tokens") - token_start, lit(capacity)),
            "lot": piece_hash,
            "pool": pmod(piece_hash, lit(n_pools)),
        }
    ).select(*items.columns, "piece", "token_start", "lot", "pool")

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("n_tokens", "descending"), ("lot", "ascending")])
        lengths = pool["n_tokens"].to_numpy().tolist()
        placements = best_fit(
            lengths,
            _label_bitmasks(pool["source"]),
            _label_bitmasks(pool["cluster"]),
            capacity,
        )
        bin_indices, offsets = np.array(placements, np.int64).T
        packed = pool.append_column(
            "bin_id", pa.array((pool["pool"].to_numpy() << 32) + bin_indices)
        )
        return packed.append_column("bin_offset", pa.array(offsets)).drop_columns(
            ["lot", "pool"]
        )

    return pieces.groupBy("pool").applyInArrow(pack_pool, _PLACEMENTS_SCHEMA)


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[int],
    clusters: Sequence[int],
    capacity: int,
) -> list[tuple[int, int]]:
    """Assign each piece a bin and offset, in input order. Sources and clusters are bitmasks.

    Open bins are kept sorted by free space. The search starts at the first bin that fits the piece
    and scans forward until it finds one without a conflict. For a frequent source, only the bins
    that do not contain it are searched.
    """
    source_counts = Counter(filter(None, sources))
    frequent_sources = [
        source
        for source, count in source_counts.items()
        if count > _FREQUENT_SOURCE_FRACTION * len(sources)
    ]
    bins_without: dict[int, list[tuple[int, int]]] = {
        source: [] for source in (0, *frequent_sources)
    }
    bins: list[_Bin] = []
    placements = []
    for length, source, cluster in zip(lengths, sources, clusters, strict=True):
        open_bins = bins_without.get(source, bins_without[0])
        for position in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            bin_index = open_bins[position][1]
            if not (
                bins[bin_index].sources & source or bins[bin_index].clusters & cluster
            ):
                break
        else:
            bin_index = len(bins)
            bins.append(_Bin())
        target_bin = bins[bin_index]
        free_space = capacity - target_bin.used
        for excluded_source, open_bins in bins_without.items():
            if target_bin.used and not target_bin.sources & excluded_source:
                del open_bins[bisect_left(open_bins, (free_space, bin_index))]
            if (
                free_space > length
                and not (target_bin.sources | source) & excluded_source
            ):
                insort(open_bins, (free_space - length, bin_index))
        placements.append((bin_index, target_bin.used))
        target_bin.used += length
        target_bin.sources |= source
        target_bin.clusters |= cluster
    return placements


def assemble_sequences(placements: DataFrame, encoded: DataFrame) -> DataFrame:
    """Build the packed sequences, without padding, as ``(bin_id, doc_ids, lengths, ids)``.

    ``encoded`` is :meth:`TokenFiles.documents` for the same documents. The join on ``doc_id`` is
    null-safe. Duplicate document ids raise an error, because their pieces would be ambiguous.
    """
    placements = materialize(placements)
    join_key = struct("doc_id").alias("identity")
    id_counts = placements.filter(col("token_start") == 0).groupBy("doc_id").count()
    if duplicate := id_counts.filter(col("count") > 1).first():
        raise ValueError(f"several documents have the id {duplicate.doc_id}")
    placement = struct("bin_id", "bin_offset", "token_start", "n_tokens")
    by_document = placements.groupBy(join_key).agg(
        collect_list(placement).alias("places")
    )

    def with_token_ids(placement: Column) -> Column:
        token_ids = substring(
            "ids", 4 * placement.token_start + 1, 4 * placement.n_tokens
        )
        return placement.withField("ids", token_ids)

    joined = encoded.select("doc_id", "ids", join_key).join(by_document, "identity")
    pieces = joined.select("doc_id", inline(transform("places", with_token_ids)))
    sorted_pieces = sort_array(
        collect_list(struct("bin_offset", "doc_id", "n_tokens", "ids"))
    )
    sequences = pieces.groupBy("bin_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "bin_id",
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.n_tokens").alias("lengths"),
        aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
    )


def _number_duplicate_rows(items: DataFrame) -> DataFrame:
    """Add a ``copy`` number to distinguish identical rows. Their order does not matter."""
    key_cols = {
        "identity": xxhash64(*items.columns),
        "arrival": monotonically_increasing_id(),
    }
    row_groups = OrderedGroups(items.withColumns(key_cols), ["identity"], ["arrival"])
    return row_groups.before(row_groups.rows, copy=running_sum(lit(1)))


def _label_bitmasks(labels: pa.ChunkedArray) -> list[int]:
    """Assign a bit to each label repeated in the pool. The rest cannot conflict and map to 0."""
    codes = (
        labels.combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy() + 1
    )
    can_conflict = np.bincount(codes) > 1
    can_conflict[0] = False
    bitmasks = {
        code: 1 << bit for bit, code in enumerate(np.flatnonzero(can_conflict).tolist())
    }
    return [bitmasks.get(code, 0) for code in codes.tolist()]
