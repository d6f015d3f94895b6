import hashlib
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyloom.llm.deep_shallow import rank_suffixes
from tallyloom.llm.jobs import repeated_passages
from tallyloom.llm.repeated_spans import remove_repeated_spans
from tests.llm.support import (
    collect_multiset,
    documents,
    edit_words,
    random_text,
    read_corpus_texts,
    with_edge_case_rows,
)


def brute_force_repeated_spans(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = tuple(match.span() for match in re.finditer(b"\1+", removal_mask))
        yield doc_id, len(text), spans, bytes(
            b for b, is_removed in zip(text, removal_mask) if not is_removed
        )


def outcome(spark, rows, length):
    result = remove_repeated_spans(documents(spark, rows), length).collect()
    return Counter(
        (r.doc_id, r.n_bytes, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in result
    )


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a", b"\xff", b"\0", b"ab" * 9, b"a" * 40]),
        min_size=1,
        max_size=40,
    ),
    st.integers(8, 70),
    st.sampled_from([0, 8, 24]),
    st.integers(1, 3),
)
def test_suffix_ranks_match_naive_sort(parts, depth, shallow_depth, n_buckets):
    text = b"".join(parts) + bytes(depth)
    starts = np.arange(len(text) - depth + 1)
    keys = [(start % n_buckets, text[start : start + depth]) for start in starts]
    data = np.frombuffer(text, np.uint8)
    ranks = rank_suffixes(data, starts, starts % n_buckets, depth, shallow_depth)
    assert ranks.tolist() == list(map(sorted(keys).index, keys))


@pytest.mark.parametrize("length", [17, 200])
def test_matches_brute_force(spark, either_cut, length):
    base = random_text(1, 300)
    passage = random_text(2, 70)
    text_to_split = random_text(3, 50)
    texts = [
        base,
        edit_words(base, 40, 200),
        "é" * 150,
        "ab" * 100,
        "z" * 201,
        f"{passage} | {passage}",
    ]
    texts += [
        f"{random_text(i, i % 9)} {passage} {random_text(-i, i % 7, 'xyz')}"
        for i in range(10, 70)
    ]
    texts += [text_to_split[:150], text_to_split[150:], text_to_split]
    rows = with_edge_case_rows(texts)
    assert outcome(spark, rows, length) == Counter(
        brute_force_repeated_spans(rows, length)
    )


def test_removes_200_byte_repeats_and_keeps_199_byte_repeats(spark):
    at_threshold = random_text(1, 60)[:200]
    below_threshold = random_text(2, 60)[:199]
    rows = [
        (1, f"<{at_threshold}>"),
        (2, f"[[{at_threshold}]"),
        (3, f"<{below_threshold}>"),
        (4, f"[{below_threshold}]"),
    ]
    spans = {doc_id: spans for doc_id, _, spans, _ in outcome(spark, rows, 200)}
    assert spans == {1: ((1, 201),), 2: ((2, 202),), 3: (), 4: ()}


def test_very_long_texts_are_scanned_without_truncation(spark):
    long_text = random_text(1, 400_000)
    rows = [(1, long_text), (2, f"#{long_text[-300:]}"), (3, "-" * 300_000)]
    assert outcome(spark, rows, 200) == {
        (
            1,
            len(long_text),
            ((len(long_text) - 300, len(long_text)),),
            long_text[:-300].encode(),
        ): 1,
        (2, 301, ((1, 301),), b"#"): 1,
        (3, 300_000, ((0, 300_000),), b""): 1,
    }


def test_empty_input_returns_no_rows(spark):
    assert not outcome(spark, [], 200)


def test_job_matches_brute_force_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    assert collect_multiset(repeated_passages(spark, data_dir)) == Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_repeated_spans(
            read_corpus_texts(data_dir), 200
        )
    )
