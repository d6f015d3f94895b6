from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, input_file_name, lit

from tallyloom.llm import hash_index
from tallyloom.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tallyloom.llm.hash_index import KEY_BITS, HashIndex
from tallyloom.settings import MAX_BROADCAST_BYTES, overridden
from tests.llm.support import (
    collect_multiset,
    documents,
    random_text,
    with_edge_case_rows,
)


def make_edge_case_corpus():
    long_text = random_text(1, 200_000)
    texts = ["hot" if i % 3 == 0 else f"text {i % 70}" for i in range(150)]
    return with_edge_case_rows(
        [*texts, "Hot", "hot ", "é", "e\u0301", long_text, long_text, f"{long_text}."]
    )


def group_ids_by_text(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    return groups


def max_doc_id(ids):
    return max((doc_id for doc_id in ids if doc_id is not None), default=None)


@pytest.mark.parametrize("key_bits", [KEY_BITS, 3])
def test_groups_identical_texts_despite_hash_collisions(spark, either_cut, key_bits):
    rows = make_edge_case_corpus()
    result = find_exact_duplicates(
        documents(spark, rows), bucket_keys=8, key_bits=key_bits
    )
    assert collect_multiset(
        result, "doc_id", "keep_id", "group_size", "kept"
    ) == Counter(
        (doc_id, max_doc_id(ids), len(ids), doc_id == max_doc_id(ids))
        for ids in group_ids_by_text(rows).values()
        for doc_id in ids
    )


def test_directory_doubles_and_only_overflowing_buckets_split(spark, tmp_path):
    texts = spark.range(2_000).select(
        col("id").alias("doc_id"), F.hex("id").alias("text")
    )
    HashIndex.build(texts, str(tmp_path), bucket_keys=16)
    index = HashIndex(spark, str(tmp_path))
    entries = index.entries().withColumn("file", input_file_name()).collect()
    bucket_by_prefix = {row.prefix: row.bucket for row in index.directory.collect()}
    depth_by_bucket = {row.bucket: row.local_depth for row in index.directory.collect()}

    assert sorted(bucket_by_prefix) == list(range(2**index.global_depth))
    assert (
        min(depth_by_bucket.values())
        == 7
        < max(depth_by_bucket.values())
        == index.global_depth
    )
    assert all(
        e.bucket == bucket_by_prefix[e.key >> KEY_BITS - index.global_depth]
        for e in entries
    )
    assert max(Counter(entry.bucket for entry in entries).values()) <= 16
    initial_sizes = Counter(entry.key >> KEY_BITS - 7 for entry in entries)
    assert all(
        (depth_by_bucket[e.bucket] > 7) == (initial_sizes[e.key >> KEY_BITS - 7] > 16)
        for e in entries
    )
    files = [entry.file for entry in sorted(entries, key=lambda entry: entry.key)]
    assert files == sorted(files) and len(set(files)) == 8
    assert not any(entry.chained_text for entry in entries)


def test_directory_grows_beyond_a_million_entries(spark):
    keys = spark.createDataFrame([(0,), (1 << KEY_BITS - 21,)], "key long")
    directory = hash_index._grow_directory(keys, bucket_keys=1, key_bits=KEY_BITS)
    assert tuple(directory.agg(count("*"), F.max("local_depth")).first()) == (2**21, 21)


def test_sort_merge_join_on_directory_matches_broadcast_join(spark):
    docs = documents(spark, make_edge_case_corpus())
    no_broadcast = {
        MAX_BROADCAST_BYTES.key: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with overridden(spark, no_broadcast):
        result = find_exact_duplicates(docs, bucket_keys=8)
        plan = result._jdf.queryExecution().executedPlan().toString()
        groups = collect_multiset(result)
    assert "SortMergeJoin [prefix" in plan and "BroadcastHashJoin [prefix" not in plan
    assert groups == collect_multiset(find_exact_duplicates(docs, bucket_keys=8))


def test_keeps_exactly_one_full_row_per_text(spark):
    rows = make_edge_case_corpus()
    docs = documents(spark, rows).withColumn("tags", create_map(lit("a"), lit(1)))
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert Counter(
        (row.doc_id, row.text or "") for row in deduplicated.collect()
    ) == Counter(
        (max_doc_id(ids), text) for text, ids in group_ids_by_text(rows).items()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
