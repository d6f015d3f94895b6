"""All chat turns here are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import length, lit

from tallyloom.llm import prefix_trie
from tallyloom.llm.prefix_trie import PrefixTrie
from tests.llm.support import collect_multiset, with_clashing_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
NODE_STAT_COLUMNS = (
    "conv_id depth parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256"
).split()


def brute_force_node_stats(conversations):
    """Yield each trie node's statistics, given ``(role, text)`` lists keyed by conversation ID."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(node[:-1] for node in members if node)
    for node, conv_ids in members.items():
        subtree = [other for other in members if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(c) for c in conv_ids if len(conversations[c]) == len(node)
        )
        yield (
            conv_ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(conv_ids),
            child_counts[node],
            sum(not child_counts[other] for other in subtree),
            sum(
                (len(members[other]) - 1) * len(other[-1][1])
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )


def make_turns_df(spark, conversations):
    rows = [
        (c, 3 * n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return with_clashing_columns(spark.createDataFrame(rows, TURN_SCHEMA))


def make_branching_conversations():
    """Generate conversations with shared prefixes. A third are duplicates, and some are empty."""
    rng = random.Random(1)
    conversations = [[("user", f"step {n}") for n in range(14)]]
    for i in range(120):
        prefix = rng.choice(conversations)[: rng.randrange(16)]
        suffix = [(rng.choice("ua"), "é😀"[: rng.randrange(3)]) for _ in range(i % 7)]
        conversations.append(prefix + suffix if i % 3 else conversations[0][:8])
    return dict(
        zip(
            rng.sample(range(-9_000, 90_000), len(conversations) + 2),
            [*conversations, [], []],
        )
    )


@pytest.mark.parametrize("block_turns", [1, 4, 50])
def test_matches_brute_force_regardless_of_block_size(spark, block_turns):
    conversations = make_branching_conversations()
    ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conversations], "conv_id long"
    )
    trie = PrefixTrie.of(make_turns_df(spark, conversations), ids_df, block_turns)
    assert collect_multiset(trie.with_end_digests(), *NODE_STAT_COLUMNS) == Counter(
        brute_force_node_stats(conversations)
    )
    assert collect_multiset(trie.ends, "member_id", "depth") == {
        (c, len(turns)): 1 for c, turns in conversations.items()
    }


def test_matches_brute_force_with_skewed_conversation_lengths(spark, as_if_large):
    conversations = {
        conv_id: turns
        for conv_id, turns in make_branching_conversations().items()
        if turns
    }
    conversations[100_000] = [("user", f"step {n}") for n in range(500)]
    conversations[100_001] = [*conversations[100_000][:301], ("user", "something else")]
    trie = PrefixTrie.of(make_turns_df(spark, conversations))
    assert collect_multiset(trie.with_end_digests(), *NODE_STAT_COLUMNS) == Counter(
        brute_force_node_stats(conversations)
    )


def test_only_blocks_with_diverging_siblings_are_refined(spark):
    base_turns = [("user", f"step {n}") for n in range(12)]
    turns_df = make_turns_df(
        spark, {1: base_turns, 2: [*base_turns[:6], ("user", "other"), *base_turns[7:]]}
    )
    blocks = prefix_trie._blocks(prefix_trie._hash_turns(turns_df, lit(1)), None, 4)
    segments = prefix_trie._build_segments(prefix_trie._with_prefix_digests(blocks))
    assert collect_multiset(segments, "depth") == {
        (depth,): 2 for depth in (0, 4, 5, 6, 7, 8, 12)
    }


def test_handles_edge_case_rows(spark):
    long_text = "long " * 1_000_000
    rows = [
        *[(1, 5, "user", "again")] * 2,
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", "again"),
        (3, 0, "ab", "c"),
        (4, 0, "a", "bc"),
        (5, 0, "user", f"{long_text}a"),
        (6, 0, "user", f"{long_text}b"),
        (2**63 - 1, 0, "user", f"{long_text}b"),
        (None, 0, "user", "nobody's"),
    ]
    conversations = defaultdict(list)
    for conv_id, _, role, text in sorted(rows[:-1], key=lambda row: row[1] is not None):
        conversations[conv_id].append((role or "", text or ""))
    trie = PrefixTrie.of(
        with_clashing_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    )
    assert collect_multiset(trie.with_end_digests(), *NODE_STAT_COLUMNS) == Counter(
        brute_force_node_stats(conversations)
    )


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 7, "user", "b"),
        (2, 7, "user", "a"),
    ]
    trie = PrefixTrie.of(
        spark.createDataFrame(rows, TURN_SCHEMA), tokens=length("role")
    )
    assert collect_multiset(trie.nodes, "depth", "n_convs", "saved_tokens").keys() == {
        (0, 2, 8),
        (1, 2, 8),
        (2, 2, 4),
    }


def test_empty_input_returns_no_nodes(spark):
    assert PrefixTrie.of(make_turns_df(spark, {})).with_end_digests().isEmpty()
