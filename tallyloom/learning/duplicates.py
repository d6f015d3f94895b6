"""Probabilistic record linkage to distinguish duplicate extractions from similar purchases.

Exact-key deduplication has both false negatives (a duplicate with a misread character) and false
positives (two people paying the same toll). This module uses an unsupervised Fellegi-Sunter model
instead. Similar records a few days apart are known non-matches, so they provide the non-match
agreement probabilities. The match probabilities and the duplicate rate are then fitted to the
same-day pairs by expectation maximisation.
"""

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_intersect,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.functions.amounts import is_finite
from tallyloom.functions.dates import calendar_day
from tallyloom.functions.evaluation import with_columns_once
from tallyloom.functions.text import char_ngrams, normalize_description
from tallyloom.learning.pair_model import PairModel
from tallyloom.operators.forests import minimum_spanning_forest
from tallyloom.operators.joins import LookupTable, SaltedGroups, tiled_join
from tallyloom.operators.ordered import OrderedGroups, running_max, running_min
from tallyloom.schemas import ROW_ID, TRANSACTION_FIELDS, TRANSACTION_KEY
from tallyloom.sources.scratch import materialize, materialize_as_table

MAX_DAYS_APART = 7

# Initial m-probabilities: for each comparison, the probability of each level given a duplicate.
_INITIAL_MATCH_PROBS = {
    "wording": {"same": 0.88, "same_fixed_price": 0.08, "near": 0.039, "other": 0.001},
    "account": {"same": 0.999, "other": 0.001},
    "payment": {"same": 0.9, "other": 0.1},
    "origin": {
        "next_line": 0.1,
        "same_extraction": 0.1,
        "same_name": 0.4,
        "other": 0.4,
    },
}
# The document type is excluded because it can differ between two extractions of one statement.
_ACCOUNT_COLUMNS = ("owner", "bank")
_TRIGRAMS_PER_LETTER = 3


def score_pairs(
    batch_df: DataFrame, ledger_df: DataFrame, max_days_apart: int = MAX_DAYS_APART
) -> DataFrame:
    """Score the duplicate probability of record pairs with the same value, date and installment.

    An id is a ``txn_id``, or ``file_path:row_no`` for a batch row. ``same_key`` shows whether the
    exact keys match, and the four comparison columns explain the score. Each record is paired with
    its nearest candidate, so ``n`` duplicates form a connected chain of ``n - 1`` pairs. Likewise,
    any two ``near`` texts with the same account, amount and date are connected through such pairs.
    Candidates on different days, up to ``max_days_apart``, serve as non-match examples. That limit
    affects only model fitting, not which pairs are scored.
    """
    blocks = _blocks(_prepare_records(batch_df, ledger_df))
    adjacent_pairs = _compare_pairs(_pair_adjacent_records(blocks, max_days_apart))
    non_adjacent_pairs = _compare_pairs(_find_non_adjacent_pairs(blocks.rows))
    pairs = materialize(adjacent_pairs.union(non_adjacent_pairs).distinct())
    # There are only 64 possible comparison vectors, which bounds the size of this collect.
    same_day_counts = Counter()
    cross_day_counts = Counter()
    for row in pairs.groupBy("same_day", *_INITIAL_MATCH_PROBS).count().collect():
        (same_day_counts if row.same_day else cross_day_counts)[row[1:-1]] = row[
            "count"
        ]
    model = PairModel.fit(
        same_day_counts, cross_day_counts, _INITIAL_MATCH_PROBS, anchor="account"
    )
    probability = model.probability_column()
    return pairs.filter("same_day").select(
        "first_id",
        "second_id",
        "same_key",
        *_INITIAL_MATCH_PROBS,
        F.round(probability, 6).alias("duplicate_probability"),
        (probability >= 0.5).alias("is_duplicate"),
    )


def _prepare_records(batch_df: DataFrame, ledger_df: DataFrame) -> DataFrame:
    incoming_df = batch_df.select(
        concat_ws(":", *ROW_ID).alias("id"), *ROW_ID, *TRANSACTION_FIELDS
    )
    existing_df = ledger_df.filter(is_finite(col("value"))).select(
        col("txn_id").alias("id"), *TRANSACTION_FIELDS
    )
    return with_columns_once(
        incoming_df.unionByName(existing_df, allowMissingColumns=True),
        day=unix_date(calendar_day(col("date"))),
        text=normalize_description(col("description")),
    )


def _is_misread_or_truncated(left: Column, right: Column) -> Column:
    """Check whether the longer text contains the shorter, allowing for one misread character.

    Both arguments are trigram arrays. Unlike edit distance, this runs in linear time on long texts.
    """
    min_overlap = least(size(left), size(right)) - _TRIGRAMS_PER_LETTER
    return size(array_intersect(left, right)) >= greatest(
        min_overlap, lit(_TRIGRAMS_PER_LETTER)
    )


def _blocks(records_df: DataFrame) -> OrderedGroups:
    """Group records with the same amount and installment by two blocking keys, ordered by date.

    Blocking on description finds duplicates and coincidental matches across accounts. Blocking on
    account finds duplicates whose description was misread.
    """
    # Unparseable dates can still match on their raw string.
    base_key = ("value", "installment", when(col("day").isNull(), col("date")))
    blocking_keys = array(
        xxhash64(lit(0), *base_key, "text"),
        xxhash64(lit(1), *base_key, *_ACCOUNT_COLUMNS),
    )
    record = struct(
        zeroifnull("day").alias("day"),
        xxhash64(*_ACCOUNT_COLUMNS).alias("account"),
        "text",
        *ROW_ID,
        "id",
        xxhash64(*TRANSACTION_KEY).alias("key"),
        # Matching due dates and file names are only meaningful within the same account.
        xxhash64(*_ACCOUNT_COLUMNS, "payment_date").alias("payment"),
        xxhash64(*_ACCOUNT_COLUMNS, "source_file").alias("name"),
        xxhash64(
            *_ACCOUNT_COLUMNS, "file_path", "source_file", "extraction_date"
        ).alias("extraction"),
    )
    blocked_df = records_df.select(
        record.alias("second"), posexplode(blocking_keys).alias("by_account", "block")
    )
    return OrderedGroups(blocked_df, ["block"], ["second"])


def _pair_adjacent_records(blocks: OrderedGroups, max_days_apart: int) -> DataFrame:
    """Pair each record with its predecessor and flag whether the amount ``recurs`` on other days."""
    first, second = col("first"), col("second")
    pairs = blocks.before(
        blocks.rows, first=running_max(second), earliest=running_min(second.day)
    )
    pairs = blocks.after(pairs, latest=running_max(second.day))
    is_recurring = (col("earliest") < first.day) | (col("latest") > second.day)
    found_in_both_blocks = (col("by_account") == 1) & (first.text == second.text)
    candidate_pairs = pairs.filter(
        (second.day - first.day <= max_days_apart) & ~found_in_both_blocks
    )
    return candidate_pairs.select(first, second, is_recurring.alias("recurs"))


def _find_non_adjacent_pairs(blocked_df: DataFrame) -> DataFrame:
    """Pair similar texts with the same account, amount and date that may not be adjacent when sorted.

    Texts are deduplicated and all near-duplicate pairs are found. Only a minimum spanning forest is
    kept, so a group's weight in the fit grows linearly rather than quadratically with its size.
    """
    record = col("second")
    group_key = xxhash64("block", record.day)
    text_id = xxhash64("block", record.day, record.text)
    grouped_by_text = blocked_df.filter(col("by_account") == 1).groupBy(
        group_key.alias("occasion"), text_id.alias("text_id")
    )
    text_bounds = grouped_by_text.agg(
        F.min(record).alias("opening"), F.max(record).alias("closing")
    )
    salted_groups = SaltedGroups(text_bounds, ["occasion"], ["text_id"])
    large_groups = salted_groups.agg(count("*").alias("texts")).filter(col("texts") > 2)
    candidate_texts = materialize_as_table(salted_groups.join_back(large_groups))

    edges = minimum_spanning_forest(
        _find_similar_text_pairs(
            candidate_texts.select("occasion", "text_id", "opening.text")
        )
    )
    bounds_lookup = LookupTable(
        candidate_texts.select("text_id", "opening", "closing"), ["text_id"]
    )
    edges_with_bounds = bounds_lookup.join(edges, ["other_id"]).select(
        "other_id", "text_id", "opening", "closing"
    )
    reversed_edges = edges_with_bounds.toDF(
        "text_id", "other_id", "other_opening", "other_closing"
    )
    pairs = bounds_lookup.join(reversed_edges, ["other_id"])
    # Select the two records that would be adjacent if no other texts sorted between them.
    return pairs.select(
        least("closing", "other_closing").alias("first"),
        greatest("opening", "other_opening").alias("second"),
        lit(False).alias("recurs"),
    )


def _find_similar_text_pairs(texts_df: DataFrame) -> DataFrame:
    """Find near-duplicate text pairs within each ``occasion``, as rows that sort most similar first.

    Uses prefix filtering: the longer text lacks at most three of the shorter text's trigrams, so it
    must contain one of the four rarest. A pair may be returned more than once. Ties favour the pair
    with more frequent trigrams, so a misread text links to the correct text rather than to another
    misread one.
    """
    trigrams = char_ngrams(col("text"), 3)
    postings = texts_df.withColumn("trigram", explode(trigrams)).select(
        "text_id", xxhash64("occasion", "trigram").alias("piece")
    )
    trigram_groups = SaltedGroups(postings, ["piece"], ["text_id"])
    postings_with_freq = trigram_groups.join_back(
        trigram_groups.agg(count("*").alias("holders"))
    )
    sorted_by_freq = sort_array(collect_list(struct("holders", "piece")))
    prefix = F.filter(
        F.slice(sorted_by_freq, 1, _TRIGRAMS_PER_LETTER + 1), lambda x: x.holders > 1
    )
    text_stats = postings_with_freq.groupBy("text_id").agg(
        prefix.piece.alias("rarest"), F.sum("holders").alias("support")
    )
    texts_with_stats = materialize_as_table(texts_df.join(text_stats, "text_id"))

    features = struct(trigrams.alias("trigrams"), "support")
    probe_df = texts_with_stats.select(
        "text_id", features.alias("short"), explode("rarest").alias("piece")
    )
    matched_postings = LookupTable(probe_df.select("piece").distinct(), ["piece"]).join(
        postings, ["text_id"]
    )
    index_df = matched_postings.join(texts_with_stats, "text_id").select(
        col("text_id").alias("other_id"), features.alias("long"), "piece"
    )
    short_trigrams = col("short.trigrams")
    long_trigrams = col("long.trigrams")
    size_diff = size(long_trigrams) - size(short_trigrams)
    is_ordered = (size_diff > 0) | (
        (size_diff == 0) & (col("text_id") < col("other_id"))
    )
    candidate_pairs = tiled_join(probe_df, index_df, "piece", ("text_id", "other_id"))
    return candidate_pairs.filter(
        is_ordered & _is_misread_or_truncated(short_trigrams, long_trigrams)
    ).select(
        (size_diff + 2 * size(array_except(short_trigrams, long_trigrams))).alias(
            "unshared_trigrams"
        ),
        (-col("short.support") - col("long.support")).alias("rarity"),
        "text_id",
        "other_id",
    )


def _compare_pairs(pairs: DataFrame) -> DataFrame:
    first, second = col("first"), col("second")

    def matches_on(field: str) -> Column:
        return first[field] == second[field]

    wording_level = (
        when(
            matches_on("text"),
            when(col("recurs"), "same_fixed_price").otherwise("same"),
        )
        .when(
            _is_misread_or_truncated(
                char_ngrams(first.text, 3), char_ngrams(second.text, 3)
            ),
            "near",
        )
        .otherwise("other")
    )
    origin_level = (
        when(
            matches_on("extraction") & (second.row_no - first.row_no == 1), "next_line"
        )
        .when(matches_on("extraction"), "same_extraction")
        .when(matches_on("name"), "same_name")
        .otherwise("other")
    )
    return pairs.select(
        first.id.alias("first_id"),
        second.id.alias("second_id"),
        matches_on("day").alias("same_day"),
        matches_on("key").alias("same_key"),
        wording_level.alias("wording"),
        when(matches_on("account"), "same").otherwise("other").alias("account"),
        when(matches_on("payment"), "same").otherwise("other").alias("payment"),
        origin_level.alias("origin"),
    )
