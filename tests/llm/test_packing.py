from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyloom.llm.jobs import packed_sequences
from tallyloom.llm.packing import (
    CAPACITY,
    assemble_sequences,
    best_fit,
    pack,
    pack_documents,
)
from tallyloom.llm.token_files import TokenFiles
from tests.llm.support import (
    collect_multiset,
    documents,
    random_text,
    with_clashing_columns,
    with_edge_case_rows,
)

ITEM_SCHEMA = "doc_id long, source string, cluster long, n_tokens long"
BITS = st.sampled_from([0, 1, 2, 4])


def validate_bins(placements, capacity):
    bins = defaultdict(list)
    for piece in sorted(placements, key=lambda piece: piece.bin_offset):
        bins[piece.bin_id].append(piece)
    for pieces in bins.values():
        *offsets, used = accumulate((piece.n_tokens for piece in pieces), initial=0)
        assert [piece.bin_offset for piece in pieces] == offsets and used <= capacity
        for column in ("source", "cluster"):
            values = [piece[column] for piece in pieces if piece[column] is not None]
            assert len(values) == len(set(values))
    return bins


def brute_force_packing(pieces, capacity):
    """Yield the best-fit bin and offset for each piece by scanning every bin."""
    bins = defaultdict(list)
    for length, source, cluster in pieces:
        candidates = [
            (bin_id, used)
            for bin_id, bin_pieces in bins.items()
            if (used := sum(other[0] for other in bin_pieces)) + length <= capacity
            and not any(other[1] & source or other[2] & cluster for other in bin_pieces)
        ]
        placement = max(
            candidates, key=lambda candidate: candidate[1], default=(len(bins), 0)
        )
        bins[placement[0]].append((length, source, cluster))
        yield placement


@given(st.lists(st.tuples(st.integers(1, 10), BITS, BITS), min_size=1, max_size=40))
def test_best_fit_selects_tightest_compatible_bin(pieces):
    assert best_fit(*zip(*pieces), 10) == list(brute_force_packing(pieces, 10))


def test_pack_matches_brute_force_with_skewed_source(spark):
    pieces = [
        (400 - 2 * n, 1 << (n % 7 if n % 3 == 0 else 0), 1 << n % 41)
        for n in range(200)
    ]
    rows = [
        (n, str(source), cluster, length)
        for n, (length, source, cluster) in enumerate(pieces)
    ]
    packed_df = pack(spark.createDataFrame(rows, ITEM_SCHEMA), 512)
    assert collect_multiset(packed_df, "doc_id", "bin_id", "bin_offset") == Counter(
        (n, *placement) for n, placement in enumerate(brute_force_packing(pieces, 512))
    )


def test_pack_skips_tighter_bins_with_conflicts(spark):
    rows = [(1, "a", 1, 8), (2, "b", 2, 7), (3, "c", 3, 6), (4, "a", 2, 2)]
    bins = validate_bins(
        pack(spark.createDataFrame(rows, ITEM_SCHEMA), 10).collect(), 10
    )
    doc_ids_per_bin = [[piece.doc_id for piece in pieces] for pieces in bins.values()]
    assert sorted(doc_ids_per_bin) == [[1], [2], [3, 4]]


def test_packs_hot_keys_nulls_and_duplicates_regardless_of_partitioning(spark):
    rows = [
        (i, "hot" if i % 3 else f"s{i % 7}", i * (i % 2), 1 + i * 37 % 150)
        for i in range(600)
    ]
    rows += [(None, None, None, 5)] * 3 + [
        (700, "a", 1, 0),
        (701, "a", 1, None),
        (702, "a", 1, 128),
    ]
    items = with_clashing_columns(spark.createDataFrame(rows, ITEM_SCHEMA))
    packed_df = pack(items, 64, pool_pieces=100)
    bins = validate_bins(packed_df.collect(), 64)
    assert collect_multiset(packed_df, "doc_id", "token_start", "n_tokens") == Counter(
        (doc_id, start, min(64, total - start))
        for doc_id, _, _, total in rows
        for start in range(0, total or 0, 64)
    )
    assert (
        max(
            Counter(p.bin_id >> 32 for pieces in bins.values() for p in pieces).values()
        )
        < 150
    )
    assert collect_multiset(
        pack(items.repartition(5), 64, pool_pieces=100)
    ) == collect_multiset(packed_df)


def test_duplicate_rows_are_distributed_across_pools(spark, either_strategy):
    items = spark.createDataFrame([(None, None, None, 8)] * 1_000, ITEM_SCHEMA)
    packed_df = pack(items, 64, pool_pieces=100)
    bins = validate_bins(packed_df.collect(), 64)
    pool_sizes = Counter(
        piece.bin_id >> 32 for pieces in bins.values() for piece in pieces
    )
    assert pool_sizes.total() == 1_000 and max(pool_sizes.values()) < 150
    assert collect_multiset(
        pack(items.repartition(5), 64, pool_pieces=100)
    ) == collect_multiset(packed_df)


def test_packing_preserves_token_counts_of_edge_case_documents(spark, tmp_path):
    docs = documents(
        spark,
        with_edge_case_rows(
            [random_text(1, 9), random_text(2, 30), random_text(3, 2_000) * 200]
        ),
    )
    packed_df = pack_documents(docs, 512)
    validate_bins(packed_df.collect(), 512)
    encoded_df = TokenFiles.write(docs, tmp_path).documents()
    token_counts = [
        collect_multiset(df.groupBy("doc_id").sum("n_tokens"))
        for df in (packed_df, encoded_df)
    ]
    assert token_counts[0] == token_counts[1]


def test_assemble_sequences_concatenates_token_ids_per_bin(spark, tmp_path):
    docs = documents(
        spark, [(i or None, random_text(i, i), "en", f"s{i % 9}") for i in range(40)]
    )
    packed_df = pack_documents(docs, 50)
    encoded_df = TokenFiles.write(docs, tmp_path).documents()
    token_ids = {row.doc_id: bytes(row.ids) for row in encoded_df.collect()}
    sequences = assemble_sequences(packed_df, encoded_df).collect()
    assert {row.bin_id: bytes(row.ids) for row in sequences} == {
        bin_id: b"".join(
            token_ids[p.doc_id][4 * p.token_start :][: 4 * p.n_tokens] for p in pieces
        )
        for bin_id, pieces in validate_bins(packed_df.collect(), 50).items()
    }
    with pytest.raises(ValueError, match="several documents"):
        assemble_sequences(packed_df.union(packed_df), encoded_df)


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, [])).isEmpty()


def test_sample_data_is_packed_with_low_padding(spark, sample_data):
    pieces = packed_sequences(spark, sample_data).collect()
    assert sum(p.n_tokens for p in pieces) > 0.98 * CAPACITY * len(
        validate_bins(pieces, CAPACITY)
    )
