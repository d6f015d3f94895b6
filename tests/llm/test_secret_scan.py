"""All credentials in these tests are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col

from tallyloom.llm.jobs import read_corpus_table, secret_findings
from tallyloom.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    peak_entropy,
    scan_secrets,
)
from tests.llm.support import (
    collect_multiset,
    documents,
    get_plan_nodes,
    random_text,
    read_corpus_texts,
    with_edge_case_rows,
    write_corpus,
)

BASE64 = string.ascii_letters + string.digits + "+/"
ASSIGNMENT_PATTERN = r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_PATTERNS = [
    ("assign", ASSIGNMENT_PATTERN, 2, 12),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def entropy(window):
    return -sum(
        count / 20 * math.log2(count / 20) for count in Counter(window).values()
    )


def max_window_entropy(text):
    return max(
        (entropy(text[start : start + 20]) for start in range(len(text) - 19)),
        default=None,
    )


def is_high_entropy(candidate):
    allow_patterns = (
        pattern.replace(r"\p{XDigit}", "[0-9a-fA-F]") for pattern in ALLOW_LIST
    )
    min_entropy = next(
        bits
        for charset, bits in CHARACTER_CLASSES
        if re.fullmatch(f"[{charset}]+", candidate)
    )
    is_allowed = any(re.search(pattern, candidate) for pattern in allow_patterns)
    return not is_allowed and max_window_entropy(candidate) >= min_entropy - 1e-9


def reference_regex_scan(doc_id, text):
    def format_spans(spans):
        return ",".join(
            f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)
        )

    spans = [
        (match.start(), order, kind, match.end())
        for order, (kind, pattern, group, min_length) in enumerate(SECRET_PATTERNS)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    candidates = re.finditer("[0-9A-Za-z+/_-]{20,}", text or "")
    entropy_spans = [
        (m.start(), len(SECRET_PATTERNS), "entropy", m.end())
        for m in candidates
        if is_high_entropy(m[0])
    ]
    counts = Counter(order for _, order, _, _ in spans)
    digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
    return (
        doc_id,
        counts[0],
        counts[1],
        counts[2],
        digest,
        format_spans(spans + entropy_spans),
    )


def collect_secret_spans(spark, texts, **options):
    findings_df = scan_secrets(documents(spark, list(enumerate(texts))), **options)
    return [list(map(tuple, row.spans)) for row in sorted(findings_df.collect())]


def test_spans_at_min_length_boundaries(spark):
    cases = {
        "😀 Token = 'hunter-hunte'": [("assign", 2, 23)],
        "token=hunter-hunt": [],
        "token=secret: the-short-match-hides-this": [],
        f"AKIA{'Q' * 14} AKIA{'Q' * 13}": [("access", 0, 18)],
        f"{'f' * 15} {'f' * 16}": [("hex", 16, 32)],
        f"apikey:{'f' * 16}": [("assign", 0, 23), ("hex", 7, 23)],
    }
    assert collect_secret_spans(spark, cases) == list(cases.values())


def test_job_matches_reference_regex_scan(spark, tmp_path, sample_data):
    parts = [
        "token",
        "PassWD",
        "api_key",
        "toKen",
        "=",
        ": ",
        '"',
        "AKIA",
        "Z7" * 4,
        "0af" * 3,
        " ",
        "😀",
        "\n",
    ]
    rng = random.Random(1)
    rows = with_edge_case_rows(["".join(rng.choices(parts, k=80)) for _ in range(200)])
    for data_dir in (write_corpus(tmp_path, rows), sample_data):
        expected = Counter(
            reference_regex_scan(*row) for row in read_corpus_texts(data_dir)
        )
        assert collect_multiset(secret_findings(spark, data_dir)) == expected


def test_incremental_peak_entropy_matches_brute_force(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(BASE64[:size], k=15 + size)) for size in range(1, 65)]
    docs = documents(spark, list(enumerate(texts)))
    for text, peak in docs.select("text", peak_entropy(col("text"))).collect():
        assert peak == pytest.approx(max_window_entropy(text), abs=1e-9)


@pytest.mark.parametrize(
    "alphabet", [BASE64, string.ascii_uppercase + "234567", "0123456789ABCDEF"]
)
def test_detects_random_keys_of_each_character_class(spark, alphabet):
    rng = random.Random(3)
    texts = [f"é {''.join(rng.choices(alphabet, k=40))}." for _ in range(100)]
    assert (
        sum(("entropy", 2, 42) in spans for spans in collect_secret_spans(spark, texts))
        >= 97
    )


def test_detects_key_in_low_entropy_padding_and_skips_allow_listed_strings(spark):
    padded_key = f"{'_' * 200}q8Zr3LmX0vTb6YhK1sWn{'_' * 200}"
    non_secrets = [
        "JumpingWizardsBoxQuickly",
        "docs/how-to/fix_my_bugz/v2",
        "c9F0b8A7-6e5D-4321-aBdC-Ef0918273645",
        "q8Zr3LmX0vTb6YhKEXAMPLE",
        string.ascii_uppercase,
    ]
    assert collect_secret_spans(spark, [padded_key, *non_secrets]) == [
        [("entropy", 0, 420)],
        [],
        [],
        [],
        [],
        [],
    ]
    assert all(collect_secret_spans(spark, non_secrets, allow_list=()))


def test_very_long_texts_and_candidates(spark):
    repeated_hex = f"{'a' * 16} é " * 20_000
    blob = "".join(random.Random(4).choices(BASE64, k=100_000))
    long_text = random_text(1, 200_000)
    words = "ab-" * 50_000
    spans = collect_secret_spans(
        spark, [repeated_hex, blob, f"{long_text} {'1' * 16}", words, "Ab1" * 20_000]
    )
    assert spans[0] == [
        ("hex", start, start + 16) for start in range(0, len(repeated_hex), 19)
    ]
    assert spans[1:] == [
        [("entropy", 0, len(blob))],
        [("hex", len(long_text) + 1, len(long_text) + 17)],
        [],
        [],
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_secret_spans(spark, []) == []


def test_scan_plan_has_no_python_udfs_or_shuffles(spark, sample_data):
    nodes = get_plan_nodes(scan_secrets(read_corpus_table(spark, sample_data)))
    assert not [
        node for node in nodes if re.search("Python|Arrow|Pandas|Exchange", node)
    ]
