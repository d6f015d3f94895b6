import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tallyloom.llm.jobs import shard_assignment
from tallyloom.llm.sharding import SlotMapStore, assign_shards, rebalance, write_shards
from tests.llm.support import (
    collect_multiset,
    documents,
    random_text,
    read_corpus_texts,
    with_edge_case_rows,
)


def validate_shard_sizes(rows, position_col="position"):
    """Assert that each shard's positions are contiguous from 0 and return the shard sizes."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(r[position_col] for r in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return [sum(row.size for row in shards[shard]) for shard in sorted(shards)]


def document_fingerprints(rows):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    return Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded
    )


def test_shards_are_balanced_on_sample_data(spark, sample_data):
    result = shard_assignment(spark, sample_data)
    sizes = validate_shard_sizes(result.collect(), "slot")
    assert len(sizes) == 16 and max(sizes) < 1.01 * min(sizes)
    assert collect_multiset(
        result, "doc_id", "size", "text_crc32"
    ) == document_fingerprints(read_corpus_texts(sample_data))


def test_heavily_duplicated_text_does_not_skew_shards(spark, either_strategy, tmp_path):
    rows = [(i, random_text(i if i % 3 else 0, 10)) for i in range(1500)]
    store = SlotMapStore(spark, tmp_path)
    sizes = validate_shard_sizes(assign_shards(documents(spark, rows), store).collect())
    assert len(sizes) == 16 and max(sizes) < 1.03 * min(sizes)


def test_virtual_slot_is_independent_of_other_records(spark, tmp_path):
    rows = [(i, random_text(i if i % 3 else 0, 10)) for i in range(300)]
    subset_slots, all_slots = (
        collect_multiset(
            assign_shards(docs, SlotMapStore(spark, tmp_path / name)),
            "doc_id",
            "virtual_slot",
        )
        for name, docs in {
            "a": documents(spark, rows[:3]),
            "b": documents(spark, rows),
        }.items()
    )
    assert subset_slots < all_slots


def test_matches_brute_force(spark, tmp_path):
    docs = documents(spark, [(i, random_text(i % 200, i % 30)) for i in range(600)])
    result = assign_shards(docs, SlotMapStore(spark, tmp_path), n_shards=5)
    slot = "pmod(xxhash64(doc_id, text), 4096)"
    size = "length(text) + 1"
    records = sorted(docs.selectExpr(slot, "doc_id", size).collect())
    slot_bytes = Counter()
    for slot, _, size in records:
        slot_bytes[slot] += size
    loads = [0] * 5
    shard_by_slot = {}
    doc_ids_by_shard = defaultdict(list)
    for slot, size in slot_bytes.most_common():
        shard_by_slot[slot] = loads.index(min(loads))
        loads[shard_by_slot[slot]] += size
    for slot, doc_id, _ in records:
        doc_ids_by_shard[shard_by_slot[slot]].append(doc_id)
    assert collect_multiset(result, "shard", "position", "doc_id") == Counter(
        (shard, *placement)
        for shard, ids in doc_ids_by_shard.items()
        for placement in enumerate(ids)
    )


@pytest.mark.parametrize("n_shards", [15, 17])
def test_rebalance_data_movement_is_near_minimal(n_shards):
    slot_bytes = np.random.default_rng(0).integers(1, 1000, 4096).astype(float)
    before = rebalance([-1] * 4096, slot_bytes, 16)
    after = rebalance(before, slot_bytes, n_shards)
    loads = np.bincount(after, slot_bytes)
    assert len(loads) == n_shards and np.ptp(loads) <= 0.01 * loads.mean()
    assert slot_bytes[before != after].sum() < 1.05 * slot_bytes.sum() / max(
        16, n_shards
    )


def test_slot_map_is_versioned_only_on_change_and_matches_written_shards(
    spark, tmp_path
):
    docs = documents(spark, [(i, random_text(i, 10)) for i in range(400)])
    store = SlotMapStore(spark, tmp_path / "map")
    initial_assignment = collect_multiset(assign_shards(docs, store, 4))
    assert (
        collect_multiset(assign_shards(docs.repartition(5), store, 4))
        == initial_assignment
    )

    (tmp_path / "map" / "v000002").mkdir()
    resharded_df = assign_shards(docs, store, 5)
    assert store.versions() == [1, 3] and store.load(1).n_shards == 4
    assert write_shards(docs, store.load(), tmp_path / "shards") == "shard_"
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_multiset(written_df, "doc_id", "shard_") == collect_multiset(
        resharded_df, "doc_id", "shard"
    )
    assert collect_multiset(written_df.drop("shard_")) == collect_multiset(docs)


def test_handles_edge_case_rows(spark, tmp_path):
    rows = with_edge_case_rows([random_text(1, 5), random_text(2, 5), "é" * 2_000_000])
    result = assign_shards(documents(spark, rows), SlotMapStore(spark, tmp_path))
    assert max(validate_shard_sizes(result.collect())) == 4_000_001
    assert collect_multiset(
        result, "doc_id", "size", "text_crc32"
    ) == document_fingerprints(rows)


def test_empty_input_produces_uniform_slot_map(spark, tmp_path):
    store = SlotMapStore(spark, tmp_path)
    assert assign_shards(documents(spark, []), store).isEmpty()
    assert set(Counter(store.load().shard_of_slot).values()) == {256}
