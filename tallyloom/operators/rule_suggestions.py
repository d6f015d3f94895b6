"""Suggest new patterns and similar existing rules for unmatched transactions."""

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_intersect,
    array_sort,
    arrays_overlap,
    bit_count,
    bitwise_not,
    call_function,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    lower,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tallyloom.functions.evaluation import with_columns_once
from tallyloom.functions.text import fingerprint, char_ngrams, extract_words
from tallyloom.operators.classification import get_usable_rules
from tallyloom.operators.joins import LookupTable, SaltedGroups
from tallyloom.parallelism import repartition_for_fan_out
from tallyloom.sources.scratch import materialize

# Candidate combinations are collected to the driver; this caps each pass at 2**16 small rows.
_CANDIDATES_PER_PASS = 16

_SELECTION_SCHEMA = pa.schema(
    {
        "round_no": "int32",
        "pattern": "string",
        "newly_covered": "int64",
        "still_uncovered": "int64",
    }
)


class _PatternSelection(NamedTuple):
    pattern: str
    newly_covered: int
    still_uncovered: int


def select_greedy_patterns(
    unmatched: DataFrame, max_patterns: int = 20, min_length: int = 4
) -> DataFrame:
    """Select up to ``max_patterns`` words by greedy set cover over the unmatched rows.

    Each round selects the word that occurs in the most uncovered rows, and one pass over the data
    can resolve several rounds. A pass counts the rows for each combination of the top candidates,
    which gives their exact marginal gains after any selection. Gains never increase, so a selection
    is final as long as it outranks the best non-candidate word.
    """
    word_set = array_sort(array_distinct(extract_words(col("description"), min_length)))
    uncovered = materialize(
        unmatched.groupBy(word_set.alias("words")).agg(count("*").alias("rows"))
    )
    selections: list[_PatternSelection] = []
    while len(selections) < max_patterns and (
        top_words := _get_top_candidates(uncovered)
    ):
        new_selections = list(_iter_guaranteed_selections(uncovered, top_words))
        selections += new_selections
        selected_words = lit([selection.pattern for selection in new_selections])
        uncovered = uncovered.filter(~arrays_overlap("words", selected_words))
    rows = [
        {"round_no": n, **selection._asdict()}
        for n, selection in enumerate(selections[:max_patterns], start=1)
    ]
    return unmatched.sparkSession.createDataFrame(
        pa.Table.from_pylist(rows, _SELECTION_SCHEMA)
    )


def _get_top_candidates(uncovered: DataFrame) -> list[Row]:
    """Return the candidate words for one pass, followed by the best non-candidate word."""
    occurrences = uncovered.select(explode("words").alias("word"), "rows")
    gains = occurrences.groupBy("word").agg(F.sum("rows").alias("rows"))
    return gains.orderBy(desc("rows"), "word").take(_CANDIDATES_PER_PASS + 1)


def _iter_guaranteed_selections(
    uncovered: DataFrame, top_words: list[Row]
) -> Iterator[_PatternSelection]:
    """Yield greedy selections until a non-candidate word could outrank the remaining candidates."""
    candidates = lit([row.word for row in top_words[:_CANDIDATES_PER_PASS]])
    non_candidates = [(-row.rows, row.word) for row in top_words[_CANDIDATES_PER_PASS:]]
    combinations = (
        uncovered.groupBy(array_intersect(candidates, "words")).sum("rows").collect()
    )
    while True:
        gains = Counter()
        for words, row_count in combinations:
            gains.update(dict.fromkeys(words, row_count))
        best = min(
            [(-gain, word) for word, gain in gains.items()] + non_candidates,
            default=None,
        )
        if best is None or best in non_candidates:
            return
        word = best[1]
        combinations = [
            (words, row_count) for words, row_count in combinations if word not in words
        ]
        yield _PatternSelection(
            word, gains[word], sum(row_count for _, row_count in combinations)
        )


def _trigram_bitmask(trigrams: Column) -> Column:
    """Build a 64-bit signature by hashing each trigram to one bit."""

    def set_bit(mask: Column, trigram: Column) -> Column:
        position = F.hash(trigram).bitwiseAND(63)
        return mask.bitwiseOR(call_function("shiftleft", lit(1).cast("long"), position))

    return aggregate(trigrams, lit(0).cast("long"), set_bit)


def find_similar_rules(
    descriptions: DataFrame,
    rules: DataFrame,
    threshold: float = 0.75,
    min_trigrams: int = 5,
) -> DataFrame:
    """Join distinct descriptions to rules with a trigram containment of at least ``threshold``.

    Containment is the fraction of a pattern's trigrams that occur in the description. Two cheap
    filters prune candidates without false negatives. Prefix filter: a description missing at most
    ``k`` of a pattern's trigrams must contain one of any ``k + 1``, so each pattern is indexed by
    only its ``k + 1`` rarest. Bitmap filter: such a description cannot be missing more than ``k``
    bits of the pattern's signature.
    """
    texts = materialize(
        repartition_for_fan_out(materialize(descriptions.select("description")))
        .withColumn("has", char_ngrams(lower("description"), 3))
        .withColumns(
            {
                "has_bits": _trigram_bitmask(col("has")),
                "text_id": xxhash64("description"),
            }
        )
    )
    usable_rules = get_usable_rules(rules).select("rule_id", "pattern")
    patterns = (
        with_columns_once(
            usable_rules.select("pattern").distinct(),
            needs=char_ngrams(col("pattern"), 3),
        )
        .filter(size("needs") >= min_trigrams)
        .withColumn("pattern_id", fingerprint(col("pattern")))
    )

    text_trigrams = texts.select("text_id", "has_bits", explode("has").alias("trigram"))
    missing_bits = bit_count(col("needs_bits").bitwiseAND(bitwise_not("has_bits")))
    candidates = (
        LookupTable(
            _select_rarest_trigrams(patterns, text_trigrams, threshold), ["trigram"]
        )
        .join(text_trigrams, ["text_id"])
        .filter(missing_bits <= col("may_lack"))
        .select("text_id", "pattern_id")
        .distinct()
    )
    pairs = candidates.join(texts, "text_id").join(patterns, "pattern_id")
    similarity = size(array_intersect("needs", "has")) / size("needs")
    matches = pairs.withColumn("similarity", similarity).filter(
        col("similarity") >= threshold
    )
    return matches.join(usable_rules, "pattern").select(
        "description", "rule_id", "similarity"
    )


def _select_rarest_trigrams(
    patterns: DataFrame, text_trigrams: DataFrame, threshold: float
) -> DataFrame:
    """Select each pattern's ``may_lack + 1`` trigrams that occur in the fewest descriptions.

    ``may_lack`` is the maximum number of the pattern's trigrams that a match can be missing.
    """
    pattern_trigrams = patterns.select("pattern_id", explode("needs").alias("trigram"))
    by_trigram = SaltedGroups(pattern_trigrams, ["trigram"], ["pattern_id"])
    with_frequency = by_trigram.join_back(
        by_trigram.agg(count("text_id").alias("holders"), together_with=text_trigrams)
    )
    sorted_trigrams = with_frequency.groupBy("pattern_id").agg(
        sort_array(collect_list(struct("holders", "trigram")))["trigram"].alias("needs")
    )
    max_missing = (size("needs") - ceil(size("needs") * threshold - 1e-9)).cast("int")
    return sorted_trigrams.select(
        "pattern_id",
        max_missing.alias("may_lack"),
        _trigram_bitmask(col("needs")).alias("needs_bits"),
        F.slice("needs", 1, max_missing + 1).alias("trigram"),
    ).withColumn("trigram", explode("trigram"))
