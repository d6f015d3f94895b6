"""Detect secrets in text using only built-in Spark expressions, without a shuffle.

Regex patterns match secrets with a known format. In addition, every long run of key-like characters
is a candidate for entropy detection. A candidate is reported if the Shannon entropy of any sliding
window reaches the threshold for its character class, unless it matches the allow-list.
"""

import math
import string
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_repeat,
    call_function,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    get,
    instr,
    least,
    length,
    lit,
    log2,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from tallyloom.functions.evaluation import let, with_columns_once
from tallyloom.llm.corpus import text_or_empty


class SecretPattern(NamedTuple):
    """A rule for leftmost non-overlapping ``pattern`` matches with ``min_chars`` or more in ``group``.

    ``clues`` is an optional substring prefilter: texts that contain none of them are skipped.
    """

    kind: str
    pattern: str
    clues: tuple[str, ...] = ()
    group: int = 0
    min_chars: int = 0


class CharacterClass(NamedTuple):
    """The entropy threshold, in bits per character, for candidates made only of ``characters``."""

    characters: str
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        clues=(":", "="),
        group=2,
        min_chars=12,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{14,}", clues=("AKIA",)),
    SecretPattern("hex", "[0-9a-f]{16,}"),
)

ENTROPY = "entropy"
WINDOW = 20

# Ordered from narrowest to widest: hexadecimal, uppercase keys, standard and URL-safe base64.
# Nearly all random strings of a class reach its threshold in at least one 20-character window.
CHARACTER_CLASSES = (
    CharacterClass("0-9a-fA-F", 3.0),
    CharacterClass("0-9A-Z", 3.5),
    CharacterClass("0-9A-Za-z+/_-", 3.7),
)

# Known false positives: numbers, UUIDs, words and camel-case names, paths and identifiers made of
# words and numbers, placeholders, and alphabetic or numeric sequences.
ALLOW_LIST = (
    r"^[0-9+/_-]++$",
    r"^\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^(?:[A-Z]?[a-z]{2,}+)++[0-9]{0,4}$",
    r"^[+/_-]*+(?:(?:[A-Z]?[a-z]++|[A-Z]++|[0-9]++)[0-9]{0,2}(?:[+/_-]++|$))++$",
    r"(?i)example|placeholder|changeme|redacted|x{6}",
    r"(?i)abcdefgh|01234567|12345678",
)

_ALPHABET = string.digits + string.ascii_letters + "+/_-"


def scan_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    char_classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = WINDOW,
) -> DataFrame:
    """Scan the full ``text`` of each document and return ``doc_id`` and the ``spans`` of secrets.

    A span is a struct of ``kind``, ``start`` and ``end``, using zero-based code point offsets with
    an exclusive end. Spans are sorted by start, then in ``patterns`` order with ``entropy`` last.
    Spans of different kinds may overlap. The allow-list suppresses only ``entropy`` spans.

    Returns one row per input row, including duplicates. Null or empty text has no spans, a null
    ``doc_id`` is preserved, and empty input returns no rows. Texts and candidates may be any length.
    """
    text = col("text")
    match_arrays = [_find_pattern_matches(text, rule) for rule in patterns]
    match_arrays.append(
        _find_high_entropy_matches(text, char_classes, allow_list, window)
    )
    kinds = array([lit(kind) for kind in (*(rule.kind for rule in patterns), ENTROPY)])

    def add_sort_key(matches: Column, order: int) -> Column:
        return transform(
            matches, lambda m: _struct(start=m.start, order=lit(order), end=m.end)
        )

    ordered = sort_array(
        concat(*[add_sort_key(matches, i) for i, matches in enumerate(match_arrays)])
    )
    spans = transform(
        ordered, lambda s: _struct(kind=kinds[s.order], start=s.start, end=s.end)
    )
    texts_df = docs.select("doc_id", text_or_empty().alias("text"))
    return with_columns_once(texts_df, spans=spans).drop("text")


def peak_entropy(candidate: Column, window: int = WINDOW) -> Column:
    """Return the maximum sliding-window entropy of a base64-like string, in bits per character.

    For character counts ``c``, the entropy is ``log2(window) - sum(c * log2(c)) / window``. Each
    step changes two counts, so only those terms of the sum are updated. Returns null if the string
    is shorter than the window.
    """
    entropy_terms = lit(
        [count * math.log2(max(count, 1)) for count in range(window + 1)]
    )

    def update_count(state: Column, symbol: Column, delta: int) -> Column:
        count = element_at(state.counts, symbol)
        before = F.slice(state.counts, 1, symbol - 1)
        after = F.slice(state.counts, symbol + 1, len(_ALPHABET))
        return _struct(
            counts=concat(before, array(count + delta), after),
            total=state.total + entropy_terms[count + delta] - entropy_terms[count],
            least=state.least,
        )

    def find_min_total(symbols: Column) -> Column:
        def slide_window(state: Column, i: Column) -> Column:
            after_evict = when(
                i >= window, update_count(state, symbols[i - window], -1)
            ).otherwise(state)
            after_add = let(
                after_evict, lambda state: update_count(state, symbols[i], 1)
            )
            return let(
                after_add, lambda state: state.withField("least", update_min(state, i))
            )

        def update_min(state: Column, i: Column) -> Column:
            return least(state.least, when(i >= window - 1, state.total))

        counts = array_repeat(lit(0), len(_ALPHABET))
        initial_state = _struct(
            counts=counts, total=lit(0.0), least=lit(None).cast("double")
        )
        return aggregate(
            transform(symbols, lambda _, i: i), initial_state, slide_window
        ).least

    characters = regexp_extract_all(candidate, lit("."), 0)
    symbols = transform(characters, lambda character: instr(lit(_ALPHABET), character))
    return math.log2(window) - let(symbols, find_min_total) / window


def _find_pattern_matches(text: Column, rule: SecretPattern) -> Column:
    if rule.clues:
        has_keyword = array_contains(
            array([text.contains(keyword) for keyword in rule.clues]), True
        )
        text = when(has_keyword, text).otherwise("")

    def is_long_enough(value: Column) -> Column:
        return length(regexp_extract(value, rule.pattern, rule.group)) >= rule.min_chars

    return _find_match_spans(text, rule.pattern, is_long_enough)


def _find_high_entropy_matches(
    text: Column,
    char_classes: Sequence[CharacterClass],
    allow_list: Sequence[str],
    window: int,
) -> Column:
    allow_regex = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def is_secret(value: Column) -> Column:
        thresholds = [
            when(value.rlike(f"^[{c.characters}]++$"), c.min_entropy)
            for c in char_classes
        ]
        threshold = coalesce(*thresholds, lit(math.inf))
        return ~value.rlike(allow_regex) & (
            peak_entropy(value, window) >= threshold - 1e-9
        )

    return _find_match_spans(text, f"[0-9A-Za-z+/_-]{{{window},}}", is_secret)


def _find_match_spans(
    text: Column, pattern: str, predicate: Callable[[Column], Column]
) -> Column:
    """Return the ``start`` and ``end`` of each match whose text satisfies ``predicate``.

    Spark returns the matched text but not its offsets. These are derived from the cumulative lengths
    of the matches and the gaps between them, and only for texts with at least one accepted match.
    """

    def compute_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        ends = _prefix_sums(
            zip_with(gaps, matches, lambda gap, m: length(gap) + m.chars)
        )
        spans = zip_with(
            matches,
            ends,
            lambda m, end: when(m.wanted, _struct(start=end - m.chars, end=end)),
        )
        accepted_spans = F.filter(spans, lambda span: span.isNotNull())
        return when(exists(matches, lambda m: m.wanted), accepted_spans).otherwise(
            array()
        )

    values = regexp_extract_all(text, lit(pattern), 0)
    flagged_matches = transform(
        values, lambda m: _struct(chars=length(m), wanted=predicate(m))
    )
    return let(flagged_matches, compute_spans)


def _prefix_sums(numbers: Column) -> Column:
    """Compute prefix sums of a non-empty array by recursive doubling, as appending copies the array."""

    def add_shifted(sums: Column, power: Column) -> Column:
        stride = call_function("shiftleft", lit(1), power)
        return transform(sums, lambda x, i: coalesce(x + get(sums, i - stride), x))

    def scan(numbers: Column) -> Column:
        powers = sequence(lit(0), log2(size(numbers)).cast("int"))
        return aggregate(powers, numbers, add_shifted)

    return let(numbers, scan)


def _struct(**fields: Column) -> Column:
    return struct([column.alias(name) for name, column in fields.items()])
