"""Multi-pattern substring matching without a cross join of texts and patterns."""

from itertools import accumulate, chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    length,
    lit,
    min_by,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from tallyloom.functions.evaluation import with_columns_once
from tallyloom.functions.text import fingerprint, char_ngrams
from tallyloom.operators.joins import (
    NUM_SALTS_COLUMN,
    LookupTable,
    SaltedGroups,
    estimate_row_bytes,
)
from tallyloom.parallelism import repartition_for_fan_out
from tallyloom.settings import MAX_PATTERN_INDEX_BYTES
from tallyloom.sources.scratch import materialize

_BYTES_PER_TRIE_NODE = 56
# The automaton is built and copied recursively, one stack frame per character of a pattern.
_MAX_TRIE_DEPTH = 20_000
_ANCHOR_WIDTHS = (1, 2, 4, 8)


class PatternIndex:
    """An index of literal patterns for substring matching.

    ``patterns`` has one row per distinct, non-empty ``pattern``. A *match* is one such row as a
    struct. Matches are ranked by struct ordering, so put the ranking columns first.

    If the table is within the size limits, it is broadcast as an Aho-Corasick automaton, which
    scans each text once and needs no shuffle. Larger tables fall back to join-based matching.
    """

    def __init__(self, patterns: DataFrame):
        pattern_length = length("pattern").cast("long")
        pattern_bytes = pattern_length * _BYTES_PER_TRIE_NODE + estimate_row_bytes()
        total_bytes, trie_depth = patterns.agg(
            F.sum(pattern_bytes), F.max(pattern_length)
        ).first()
        fits_in_memory = (total_bytes or 0) <= MAX_PATTERN_INDEX_BYTES.of(
            patterns.sparkSession
        )
        if fits_in_memory and (trie_depth or 0) <= _MAX_TRIE_DEPTH:
            self._matcher = _BroadcastMatcher(patterns)
        else:
            self._matcher = _JoinMatcher(patterns)

    def with_best(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add a column with the best match in ``text``, or null if nothing matches."""
        return self._matcher.match(df, text, output_col, best_only=True)

    def with_all(self, df: DataFrame, text: Column, output_col: str) -> DataFrame:
        """Add an array of all matches in ``text``, best first; empty or null if nothing matches."""
        return self._matcher.match(df, text, output_col, best_only=False)


class _BroadcastMatcher:
    def __init__(self, patterns: DataFrame):
        sort_keys = [(name, "ascending") for name in patterns.columns]
        table = patterns.toArrow().sort_by(sort_keys, null_placement="at_start")
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for rank, pattern in enumerate(table["pattern"].to_pylist()):
            automaton.add_word(pattern, rank)
        automaton.make_automaton()
        self._is_empty = table.num_rows == 0
        self._match_type = patterns.schema.toNullable()
        matches = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in table.columns], table.column_names
        )
        self._shared = patterns.sparkSession.sparkContext.broadcast(
            (automaton, matches)
        )

    def match(
        self, df: DataFrame, text: Column, output_col: str, best_only: bool
    ) -> DataFrame:
        result_type = self._match_type if best_only else ArrayType(self._match_type)
        if self._is_empty:
            return df.withColumn(output_col, lit(None).cast(result_type))
        broadcast_index = self._shared

        @arrow_udf(result_type)
        def find_patterns(texts: pa.Array) -> pa.Array:
            automaton, matches = broadcast_index.value
            # Descriptions repeat often, so search each distinct text in the batch only once.
            encoded = texts.dictionary_encode()
            ranks_per_text = [
                sorted({rank for _, rank in automaton.iter(distinct_text)})
                for distinct_text in encoded.dictionary.to_numpy(zero_copy_only=False)
            ]
            if best_only:
                best_ranks = pa.array(
                    [ranks[0] if ranks else None for ranks in ranks_per_text],
                    pa.int32(),
                )
                return matches.take(best_ranks.take(encoded.indices))
            offsets = pa.array(
                accumulate(map(len, ranks_per_text), initial=0), pa.int32()
            )
            values = matches.take(
                pa.array(chain.from_iterable(ranks_per_text), pa.int32())
            )
            return pa.ListArray.from_arrays(offsets, values).take(encoded.indices)

        return with_columns_once(df, **{output_col: find_patterns(text)})


class _JoinMatcher:
    """Join-based matcher that indexes each pattern by its rarest n-gram, called its *anchor*.

    A text can only contain a pattern if it contains the anchor. The n-grams of each distinct
    text are therefore joined to the anchors, and only the resulting candidates are verified.
    """

    def __init__(self, patterns: DataFrame):
        eligible_widths = [
            when(length("pattern") >= width, width) for width in _ANCHOR_WIDTHS
        ]
        anchor_width = greatest(*eligible_widths).alias("width")
        with_width = materialize(
            patterns.select("pattern", struct("*").alias("match"), anchor_width)
        )
        self._widths = [
            row.width for row in with_width.select("width").distinct().collect()
        ]
        ngrams_by_width = [
            when(col("width") == w, char_ngrams(col("pattern"), w))
            for w in self._widths
        ]
        pattern_id = fingerprint(col("pattern")).alias("pattern_id")
        pattern_ngrams = with_width.select(
            pattern_id, explode(coalesce(*ngrams_by_width)).alias("piece")
        )

        by_ngram = SaltedGroups(pattern_ngrams, ["piece"], ["pattern_id"])
        with_frequency = by_ngram.join_back(by_ngram.agg(count("*").alias("uses")))
        rarest_ngram = min_by("piece", struct("uses", "piece")).alias("piece")
        anchors = with_frequency.groupBy("pattern_id").agg(rarest_ngram)
        anchored_patterns = anchors.join(
            with_width.select(pattern_id, "match"), "pattern_id"
        ).drop("pattern_id")
        self._anchors = LookupTable(anchored_patterns, ["piece"])

    def match(
        self, df: DataFrame, text: Column, output_col: str, best_only: bool
    ) -> DataFrame:
        by_text = SaltedGroups(df.withColumn("_text", text), ["_text"], df.columns)
        texts = materialize(by_text.agg().withColumn("text_id", xxhash64("_text")))
        # Shuffle n-grams with a hash instead of the full text. A collision only adds a candidate.
        all_ngrams = concat(
            *[char_ngrams(col("_text"), width) for width in self._widths]
        )
        text_ngrams = repartition_for_fan_out(texts).select(
            "text_id", explode(all_ngrams).alias("piece")
        )
        candidates = self._anchors.join(text_ngrams, ["text_id"]).join(texts, "text_id")
        verified = candidates.filter(col("_text").contains(col("match.pattern")))
        match_agg = F.min("match") if best_only else sort_array(collect_set("match"))
        matches = verified.groupBy("_text", NUM_SALTS_COLUMN).agg(
            match_agg.alias(output_col)
        )
        return by_text.join_back(matches, "left").drop("_text")
