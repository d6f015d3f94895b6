"""Test the generic operators against brute-force references on random input with hot keys."""

import math
from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from tallyloom.operators.components import connected_components
from tallyloom.operators.dedup import prefilter_by_batch_keys
from tallyloom.operators.forests import minimum_spanning_forest
from tallyloom.operators.intervals import find_best_active_entry
from tallyloom.operators.joins import SaltedGroups, tiled_join
from tallyloom.operators.misreadings import find_single_edit_edges
from tallyloom.operators.ordered import (
    OrderedGroups,
    with_global_row_number,
    running_min,
    running_sum,
)
from tallyloom.operators.substrings import PatternIndex
from tallyloom.settings import (
    MAX_BROADCAST_KEYS,
    MAX_TILE_ROWS,
    MAX_WINDOW_ROWS,
    overridden,
)
from tests.support import assert_same_rows, timestamp_at, make_ledger_entry, make_df


def table(spark, column_names: str, rows):
    return spark.createDataFrame(pa.table(dict(zip(column_names.split(), zip(*rows)))))


def random_words(rng: Random, alphabet: str, max_length: int, count: int) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
        for _ in range(count)
    ]


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def reference_connected_components(edges) -> dict:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if node != min(component)
    }


def test_salted_groups_distribute_hot_key_and_preserve_rows(spark, as_if_large):
    df = spark.range(20_000).withColumn(
        "key", when(col("id") < 100, col("id")).otherwise(-1)
    )
    groups = SaltedGroups(df, ["key"], ["id"])
    joined_df = groups.join_back(groups.agg(F.count("*").alias("size")))
    assert Counter(row.size for row in joined_df.collect()) == {1: 100, 19_900: 19_900}
    assert largest_partition_share(joined_df) < 0.3


@pytest.mark.parametrize(("limit", "kept"), [(3, "abc"), (1, "abcd"), (0, "abcde")])
def test_prefilter_respects_broadcast_limit_and_keeps_matching_rows(spark, limit, kept):
    existing = [
        make_ledger_entry(name, value=value)
        for name, value in zip("abcd", [0.0, math.nan, 1.0, 2.0])
    ]
    ledger_df = make_df(
        spark,
        "ledger_entries",
        [*existing, make_ledger_entry("e", value=1.0, installment="2/3")],
    )
    batch_df = make_df(
        spark,
        "ledger_entries",
        [make_ledger_entry("", value=v) for v in (-0.0, math.nan, 1.0)],
    )
    with overridden(spark, {MAX_BROADCAST_KEYS.key: limit}):
        assert_same_rows(
            prefilter_by_batch_keys(ledger_df, batch_df).select("txn_id"), zip(kept)
        )


def test_running_aggregates(spark, either_strategy):
    rng = Random(1)
    rows = [
        (rng.choice("aaaabc"), n, rng.choice([None, *range(99)])) for n in range(500)
    ]
    groups = OrderedGroups(table(spark, "key n value", rows), ["key"], ["n"])
    summed_df = groups.before(groups.rows, total=running_sum(col("value")))
    result_df = groups.after(summed_df, least=running_min(col("value")))

    def get_values(key, positions):
        return [v for k, n, v in rows if k == key and n in positions and v is not None]

    expected = [
        (
            n,
            sum(get_values(key, range(n))),
            min(get_values(key, range(n + 1, 500)), default=None),
        )
        for key, n, _ in rows
    ]
    assert_same_rows(result_df.select("n", "total", "least"), expected)


def test_global_row_number_is_distributed_across_partitions(spark, as_if_large):
    result_df = with_global_row_number(
        spark.range(20_000).select((-col("id")).alias("n")), ["n"], "place"
    )
    assert result_df.filter(col("place") != col("n") + 20_000).isEmpty()
    assert largest_partition_share(result_df.filter("place > 0")) < 0.35


def test_skewed_group_is_split_even_below_window_limit(spark, as_if_large):
    key = when(col("id") < 300_000, -1).otherwise(col("id"))
    with overridden(spark, {MAX_WINDOW_ROWS.key: MAX_WINDOW_ROWS.default}):
        groups = OrderedGroups(
            spark.range(600_000).withColumn("key", key), ["key"], ["id"]
        )
    counted_df = groups.before(groups.rows, earlier=running_sum(lit(1)))
    assert counted_df.agg(F.max("earlier")).first()[0] == 299_999
    assert largest_partition_share(counted_df.filter("earlier >= 0")) < 0.25


def test_pattern_index_matches_brute_force_substring_search(spark, either_strategy):
    rng = Random(2)
    texts = [
        *random_words(rng, "ab🛒.\n", 30, 300),
        "",
        None,
        "x" * 50_000 + "needle at the end",
    ]
    substrings = [text[2:20] for text in texts[:40] if len(text) > 2]
    distinct = sorted(
        {*random_words(rng, "ab🛒.\n%", 5, 150), *substrings, "needle at the end"}
    )
    patterns = [(rng.randrange(9), pattern) for pattern in distinct]
    index = PatternIndex(table(spark, "rank pattern", patterns))

    texts_df = table(spark, "id text", enumerate(texts))
    matched_df = index.with_best(
        index.with_all(texts_df, col("text"), "all"), col("text"), "best"
    )
    result = matched_df.collect()
    assert len(result) == len(texts)
    for row in result:
        expected = sorted(entry for entry in patterns if entry[1] in (row.text or ""))
        assert (row.all or [], row.best) == (expected, min(expected, default=None))


def test_finds_best_active_entry_among_overlapping_intervals(spark, either_strategy):
    rng = Random(3)
    hours = [None, *range(60)]
    spans = [
        (rng.choice("aaab"), rng.choice(hours), rng.choice(hours)) for _ in range(150)
    ]
    # Rank shorter intervals first so that the best active entry changes often.
    spans.sort(key=lambda span: (span[2] or 99) - (span[1] or -99))
    points = [(key, hour) for key in ("a", "b", "c", "ab") for hour in range(-1, 62)]

    def to_timestamp(hour):
        return None if hour is None else timestamp_at(hour)

    def get_active_entries(keys, hour):
        return [
            entry
            for entry, (key, start, end) in enumerate(spans)
            if key in keys
            and (start is None or start <= hour)
            and (end is None or hour < end)
        ]

    probes = [
        (key, timestamp_at(hour), n)
        for n, (keys, hour) in enumerate(points)
        for key in keys
    ]
    intervals = [
        (key, to_timestamp(start), to_timestamp(end), n)
        for n, (key, start, end) in enumerate(spans)
    ]
    result_df = find_best_active_entry(
        table(spark, "key at point", probes),
        table(spark, "key valid_from valid_to entry", intervals),
    )
    assert_same_rows(
        result_df,
        [
            (n, min(active))
            for n, point in enumerate(points)
            if (active := get_active_entries(*point))
        ],
    )


@pytest.mark.parametrize("shape", ["chain", "hub", "sparse"])
def test_connected_components(spark, as_if_large, shape):
    rng = Random(4)
    nodes = rng.sample(range(10_000), 400)
    edges = {
        "chain": list(zip(nodes, nodes[1:])),
        "hub": [(10_000, node) for node in nodes] + [(1, 1)],
        "sparse": [tuple(rng.choices(nodes, k=2)) for _ in range(250)] * 2,
    }[shape]
    roots_df = connected_components(table(spark, "one other", edges))
    assert_same_rows(roots_df, reference_connected_components(edges).items())


def test_minimum_spanning_forest_matches_kruskal(spark):
    rng = Random(6)
    edges = [(rng.randrange(5), *rng.sample(range(40), 2)) for _ in range(90)] * 2
    expected = []
    for cost, src, dst in sorted(edges):
        roots = reference_connected_components([edge[1:] for edge in expected])
        if roots.get(src, src) != roots.get(dst, dst):
            expected.append((cost, src, dst))
    assert_same_rows(
        minimum_spanning_forest(table(spark, "cost one other", edges).repartition(4)),
        expected,
    )


def test_tiled_join_emits_each_matching_pair_once(spark, either_strategy):
    left = list(enumerate("a" * 30 + "bbc"))
    right = list(enumerate("a" * 20 + "bd"))
    with overridden(spark, {MAX_TILE_ROWS.key: 4}):
        joined_df = tiled_join(
            table(spark, "x k", left), table(spark, "y k", right), "k", ("x", "y")
        )
    assert_same_rows(
        joined_df,
        [(key, x, y) for x, key in left for y, right_key in right if key == right_key],
    )


def test_single_edit_edges_give_same_components_as_all_pairs(spark):
    names = sorted(set(random_words(Random(5), "abcé🛒", 7, 400)))

    def is_one_edit_apart(left, right):
        short, long = sorted((left, right), key=len)
        if len(short) == len(long):
            return sum(a != b for a, b in zip(short, long)) == 1
        return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))

    labelled_df = table(spark, "name label", zip(names, names))
    edges = find_single_edit_edges(labelled_df, "name", "label").collect()
    assert all(is_one_edit_apart(*edge) for edge in edges)
    all_pairs = [pair for pair in combinations(names, 2) if is_one_edit_apart(*pair)]
    assert reference_connected_components(edges) == reference_connected_components(
        all_pairs
    )


def test_single_edit_edges_do_not_truncate_long_names(spark):
    name = "".join(Random(6).choices("abcé", k=6400))
    names = [name, name[:63] + name[64:], name[:-1] + "x", f"y{name[1:-1]}y"]
    edges_df = find_single_edit_edges(
        table(spark, "name label", zip(names, range(4))), "name", "label"
    )
    assert set(map(tuple, edges_df.collect())) == {(1, 0), (2, 0)}
