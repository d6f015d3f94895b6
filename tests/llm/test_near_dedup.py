import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from tallyloom.llm import minhash, near_dedup
from tallyloom.llm.linking import MAX_BLOCK_MEMBERS, link_groups
from tallyloom.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tallyloom.settings import overridden
from tests.llm.support import (
    collect_multiset,
    documents,
    edit_words,
    random_text,
    with_edge_case_rows,
)


def shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_groups(rows, width):
    sets, groups = [shingles(text, width) for _, text in rows], [
        {i} for i in range(len(rows))
    ]
    for a, b in combinations(range(len(rows)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            merged = groups[a] | groups[b]
            groups = [
                merged if i in merged else group for i, group in enumerate(groups)
            ]
    for (doc_id, _), doc_shingles, group in zip(rows, sets, groups):
        min_id = min(
            (rows[i][0] for i in group), key=lambda i: math.inf if i is None else i
        )
        yield doc_id, len(doc_shingles), min_id, doc_id == min_id


def outcome(spark, rows, width):
    groups = find_near_duplicates(documents(spark, rows), width)
    return collect_multiset(groups, "doc_id", "n_shingles", "component_id", "kept")


def test_matches_brute_force(spark, either_cut):
    rng = random.Random(1)
    base = random_text(1, 120)
    passage = random_text(2, 60)
    texts = [
        edit_words(base, *rng.sample(range(120), rng.randint(1, 3)), mark=i)
        for i in range(50)
    ]
    texts += [f"{passage} {random_text(i, i % 20)}" for i in range(100, 130)]
    words = random_text(3, 200).split()
    texts += [" ".join(words[start : start + 100]) for start in range(0, 100, 8)]
    texts += [
        "One two",
        "one\tTWO\n",
        "one two three",
        "É",
        "é",
        "a " * 50,
        "a a a a",
        "a\0",
        "a",
    ]
    texts += [f"{'w' * 40}{suffix}" for suffix in "12"]
    rng.shuffle(texts)
    rows = with_edge_case_rows(texts)
    assert outcome(spark, rows, 4) == Counter(brute_force_groups(rows, 4))


def test_large_input_strategies_match_brute_force(spark, as_if_large):
    words = random_text(3, 130).split()
    rows = with_edge_case_rows(
        [" ".join(words[start : start + 100]) for start in (8, 0, 16, 30)]
    )
    assert outcome(spark, rows, 4) == Counter(brute_force_groups(rows, 4))


def test_links_pairs_at_threshold_but_not_just_below(spark):
    rows = []
    for pair in range(300):
        words = random_text(pair, 104).split()
        rows += [
            (2 * pair, " ".join(words)),
            (2 * pair + 1, " ".join(words[: 84 - pair % 2])),
        ]
    dropped = {doc_id for doc_id, _, _, kept in outcome(spark, rows, 5) if not kept}
    assert dropped == set(range(1, 600, 4))


@pytest.mark.parametrize("shared", [0, 100, 160, 200])
def test_similarity_estimate_is_unbiased_with_theoretical_variance(shared):
    word_lists = [
        [f"w{pair}.{position}" for position in range(400)] for pair in range(400)
    ]
    sides = [
        [" ".join(words[start:][:200]) for words in word_lists]
        for start in (0, 200 - shared)
    ]
    left, right = (
        minhash.pack_signatures(
            minhash.compute_minhashes(minhash.shingle_sets(pa.array(texts), 1))
        )
        for texts in sides
    )
    estimates = minhash.estimate_similarity(left, right)
    similarity = shared / (400 - shared)
    match_prob = (1 + 3 * similarity) / 4
    assert left[0].nbytes == 64
    assert estimates.mean() == pytest.approx(similarity, abs=0.01)
    assert (
        estimates.std() <= 1.15 * math.sqrt(match_prob * (1 - match_prob) / 256) / 0.75
    )


def test_large_duplicate_group_needs_about_one_comparison_per_row(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def always_similar(payloads):
        return lambda left, right: comparisons.add(len(left)) or np.ones(
            len(left), bool
        )

    keys = spark.range(5_000).select(
        col("id").cast("string").cast("binary").alias("row_key")
    )
    members = keys.withColumns({"group": lit(0), "bytes": lit(1)})
    with overridden(spark, {MAX_BLOCK_MEMBERS.key: 100}):
        links = link_groups(members, keys.withColumn("payload", lit(0)), always_similar)
    assert links.distinct().groupBy("root").count().first()["count"] == 4_999
    assert comparisons.value < 5_500


def test_splits_oversized_group_with_shared_passage_without_losing_links(
    spark, monkeypatch
):
    passage = random_text(0, 60)
    regroup = near_dedup._by_rare_shingles
    group_sizes = []
    texts = [f"{passage} {random_text(i, 30)}" for i in range(1, 400)]
    texts += [edit_words(text, 70) for text in texts[:30]] + [
        f"{passage} {i}" for i in range(4)
    ]

    def regroup_spy(*args, **kwargs):
        subgroups = regroup(*args, **kwargs)
        group_sizes.extend(collect_multiset(subgroups.members, "group").values())
        return subgroups

    monkeypatch.setattr(near_dedup, "_by_rare_shingles", regroup_spy)
    rows = list(enumerate(texts))
    with overridden(spark, {MAX_BLOCK_MEMBERS.key: 5}):
        assert outcome(spark, rows, 4) == Counter(brute_force_groups(rows, 4))
    assert group_sizes and max(group_sizes) <= 5


def make_templated_texts(count):
    return [
        f"{random_text('template', 170)} {random_text(i, 30)}" for i in range(count)
    ]


def test_comparisons_scale_linearly_with_templated_texts(spark, monkeypatch):
    compare = near_dedup._compare_sets
    comparisons = spark.sparkContext.accumulator(0)
    costs = []

    def compare_spy(texts, **kwargs):
        are_similar = compare(texts, **kwargs)
        return lambda left, right: comparisons.add(len(left)) or are_similar(
            left, right
        )

    monkeypatch.setattr(near_dedup, "_compare_sets", compare_spy)
    for count in (1_000, 2_000):
        assert all(
            kept
            for *_, kept in outcome(
                spark, list(enumerate(make_templated_texts(count))), 4
            )
        )
        costs.append(comparisons.value - sum(costs))
    assert costs[1] < 2.2 * costs[0] < 2.2 * 100_000


def test_links_in_oversized_templated_group_match_brute_force(spark):
    template, texts = random_text("template", 170), make_templated_texts(150)
    texts += [edit_words(text, 185) for text in texts[:5]]
    texts += [
        f"{template} {random_text(-n_words, n_words)}"
        for n_words in (13, 18, 20, 21, 27, 28, 29)
    ]
    texts += [
        f"{edit_words(template, 9 * n)} {random_text(f'short {n}', 14)}"
        for n in range(1, 9)
    ]
    rows = list(enumerate(texts))
    with overridden(spark, {MAX_BLOCK_MEMBERS.key: 5}):
        assert outcome(spark, rows, 4) == Counter(brute_force_groups(rows, 4))


def test_splitting_oversized_group_adds_only_one_corpus_scan(spark):
    docs = documents(spark, list(enumerate(make_templated_texts(300)))).select(
        "doc_id", "text"
    )
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    groups = find_near_duplicates(docs.mapInArrow(count_rows, docs.schema), 4)
    assert collect_multiset(groups, "kept") == {(True,): 300}
    assert rows_read.value <= 3 * 300


def test_link_file_count_is_bounded_with_many_shuffle_partitions(spark):
    key = col("id").cast("string").cast("binary")
    group = col("id") % 1_000
    members = spark.range(2_000).withColumns(
        {"row_key": key, "group": group, "bytes": lit(1)}
    )
    payloads = members.select("row_key", lit(0).alias("payload"))
    cores = spark.sparkContext.defaultParallelism

    def always_similar(_):
        return lambda left, right: np.ones(len(left), bool)

    with overridden(spark, {"spark.sql.shuffle.partitions": 10 * cores}):
        links = link_groups(members, payloads, always_similar)
    assert links.count() == 1_000
    assert len(links.inputFiles()) <= cores


def test_keeps_one_full_row_per_group(spark):
    long_text = random_text(1, 300_000)
    rows = [
        (3, long_text),
        (2, edit_words(long_text, 5)),
        (4, f"{long_text[:100_000]} {random_text(2, 99_000)}"),
    ]
    rows += [
        (5, "twice", None, "a"),
        (5, "twice", None, "a"),
        (6, None),
        (7, None),
        (None, "Twice"),
    ]
    docs = documents(spark, rows)
    assert collect_multiset(drop_near_duplicates(docs)) == collect_multiset(
        docs.filter("doc_id in (2, 4, 5, 6, 7)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert not outcome(spark, [], 5)
