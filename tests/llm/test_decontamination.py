import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.decontamination import (
    MAX_AUTOMATON_CHARS,
    decontaminate,
    find_contamination,
)
from tallyloom.llm.jobs import read_corpus_table
from tallyloom.llm.suffix_automaton import Automaton
from tallyloom.llm.words import PUNCTUATION_SPLIT_TABLE, Words
from tests.llm.support import (
    collect_multiset,
    documents,
    get_plan_nodes,
    random_text,
    with_clashing_columns,
    with_edge_case_rows,
)


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def find_occurrences(text, item, window):
    words = split_words(text)
    item_words = split_words(item)
    size = min(window, len(item_words))
    ngrams = {
        tuple(item_words[i : i + size])
        for i in range(len(item_words) - size + 1)
        if size
    }
    return [
        (i, i + size) for i in range(len(words)) if tuple(words[i : i + size]) in ngrams
    ]


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def phrase_lists(alphabet, max_words):
    return st.lists(
        st.lists(st.sampled_from(alphabet), max_size=max_words).map(" ".join),
        max_size=5,
    )


@settings(deadline=None, max_examples=300)
@given(
    phrase_lists("abc", 9),
    phrase_lists("aabbccd", 30),
    st.integers(1, 5),
    st.sampled_from([1, 9]),
)
def test_automaton_finds_all_matching_ngrams_and_their_items(
    items, texts, window, repeats
):
    texts = [f"{text} " * repeats for text in texts]
    automaton = Automaton.build(pa.array(items, pa.string()), window)
    words = Words.of(pa.array(texts, pa.string()), PUNCTUATION_SPLIT_TABLE)
    starts, ends, states = automaton.find(words)
    match_indices, item_indices = automaton.items_of(states)
    assert sorted(
        zip(starts[match_indices], ends[match_indices], item_indices)
    ) == sorted(
        (offset + start, offset + end, item_index)
        for text, offset in zip(texts, words.offsets)
        for item_index, item in enumerate(items)
        for start, end in find_occurrences(text, item, window)
    )
    assert len(automaton.links) <= 1 + 2 * sum(len(item.split()) for item in items)


@pytest.mark.parametrize("max_chars", [MAX_AUTOMATON_CHARS, 250])
def test_matches_brute_force(spark, max_chars):
    passage = random_text(1, 30).split()
    items = [
        (2, " ".join(passage)),
        (10, " ".join(passage[15:]) + " and more"),
        (3, "Who, me?"),
        (3, "é 7"),
    ]
    items += [(4, None), (5, "?!"), (None, "no id"), (2, " ".join(passage))]
    texts = [
        f"a {'-'.join(passage).upper()} z",
        " ".join(passage[3:13]),
        " ".join(passage[3:12]),
    ]
    texts += [
        " ".join(passage[:6]),
        " ".join(passage[6:12]),
        "who me who_me",
        "É 7",
        "é 7, no id",
        "whom e",
    ]
    rows = with_edge_case_rows(texts)

    def expected_row(doc_id, text):
        matches = [
            (item_id, find_occurrences(text, item, 10)) for item_id, item in items
        ]
        hit_positions = {
            pos for _, spans in matches for span in spans for pos in range(*span)
        }
        ids = sorted(
            {
                str(item_id)
                for item_id, spans in matches
                if spans and item_id is not None
            }
        )
        return doc_id, len(split_words(text)), len(hit_positions), ",".join(ids)

    result = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), 10, max_chars
    )
    result = result.selectExpr(
        "doc_id", "n_words", "n_hit", "array_join(item_ids, ',')"
    )
    assert collect_multiset(result) == Counter(expected_row(*row) for row in rows)


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    item = random_text(1, 12)
    clean_text = random_text(2, 12)
    long_text = random_text(3, 500_000)
    rows = [
        (1, f"{clean_text}: «a {item} b»"),
        (2, f"{item} end"),
        (3, clean_text),
        (4, None),
        (None, f"{long_text} {item}"),
    ]
    docs = documents(spark, [*rows, rows[0]])
    items = make_benchmark_df(spark, [(1, item)])
    cleaned = decontaminate(docs, items)
    assert cleaned.dtypes == docs.dtypes
    assert collect_multiset(cleaned, "doc_id", "text") == {
        (1, f"{clean_text}: «a  b»"): 2,
        (3, clean_text): 1,
        (4, None): 1,
        (None, f"{long_text} "): 1,
    }
    assert collect_multiset(
        decontaminate(docs, items, max_coverage=0)
    ) == collect_multiset(docs.filter("doc_id in (3, 4)"))


def test_empty_tables(spark):
    docs = documents(spark, [(1, "two words")])
    assert collect_multiset(
        find_contamination(docs, make_benchmark_df(spark, [])), "n_words", "n_hit"
    ) == {(2, 0): 1}
    assert decontaminate(
        documents(spark, []), make_benchmark_df(spark, [(1, "two words")])
    ).isEmpty()


def test_corpus_is_not_shuffled(spark, sample_data):
    tables = (
        read_corpus_table(spark, sample_data, name)
        for name in ("documents", "benchmark")
    )
    assert "Exchange" not in get_plan_nodes(find_contamination(*tables))
