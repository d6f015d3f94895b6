"""Link each line of a rescanned statement to the stored transaction that it duplicates.

Deduplicating on the exact key does not work for a rescan: lines with OCR errors would be stored
twice. A rescan is still useful, as it recovers purchases that the first extraction missed. Each
line therefore goes through record linkage instead:

1. Blocking: candidates are all stored transactions with the same owner, bank, amount and
   installment, dated on the line's day or shortly before, since a scan may show the posting date.
   The ``occasion`` column holds this blocking key.
2. Scoring: manual review verdicts give the match probability by text similarity and date lag.
3. Matching: a scan lists each transaction once, so pairs are assigned greedily, most likely first.

Identical lines within a scan are compared only once. The first represents the group and can match
as many transactions as there are copies; its matches are distributed among the copies at the end.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    size,
    struct,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.functions.dates import calendar_day, day_first
from tallyloom.functions.evaluation import with_columns_once
from tallyloom.functions.text import char_ngrams, normalize_description
from tallyloom.operators.joins import LookupTable, SaltedGroups, tiled_join
from tallyloom.operators.ordered import OrderedGroups, running_min, running_sum
from tallyloom.sources.scratch import materialize_as_table, materialize_with_metrics

MAX_DAYS_LATE = 2
MIN_PROBABILITY = 0.5

_PAIR_KEY = ["rescan_id", "txn_id"]
# Similarity is the character bigram overlap coefficient in tenths; identical texts score 11.
_TENTHS, _IDENTICAL = 10, 11
# Weight of each bucket's prior match rate, as a pseudo-count of verdicts.
_PRIOR_VERDICT_COUNT = 4


def latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return ``(rescan_id, txn_id, is_same)`` from the latest conclusive review of each pair."""
    decided = reviews.filter(col("verdict").isin("same", "different")).dropna(
        subset=_PAIR_KEY
    )
    latest_verdict = max_by("verdict", struct("reviewed_at", "review_id"))
    return decided.groupBy(_PAIR_KEY).agg((latest_verdict == "same").alias("is_same"))


def link_rescans(
    rescans: DataFrame,
    ledger: DataFrame,
    verdicts: DataFrame,
    max_days_late: int = MAX_DAYS_LATE,
) -> DataFrame:
    """Return each rescanned line with its matching ``txn_id``, or flagged ``is_new`` if unmatched.

    Matched lines also have ``days_late`` and ``match_probability``. If a transaction is stored more
    than once, the smallest id is used. An invalid date matches only the same invalid date. With no
    ``verdicts``, texts match if they share about half of their character bigrams. Among identical
    lines in one scan, the smaller id gets the more likely transaction.
    """
    if max_days_late < 0:
        raise ValueError("max_days_late must not be negative")
    lines = _number_duplicate_lines(rescans)
    distinct_lines = lines.groupBy(
        col("first_id").alias("rescan_id"), "scan", "price", "day", "text"
    )
    distinct_lines = materialize_as_table(
        distinct_lines.agg(count("*").alias("copies"))
    )
    keyed_lines = _explode_blocking_keys(
        distinct_lines, max_days_late, "scan", "copies"
    )
    ledger_texts = _lookup_ledger_texts(
        keyed_lines.select("occasion").distinct(), ledger
    )
    reviewed = _explode_blocking_keys(
        verdicts.join(lines, "rescan_id"), max_days_late, "txn_id", "is_same"
    )
    probability = _empirical_match_rate(
        _compare_pairs(reviewed.join(ledger_texts, ["occasion", "txn_id"]), "is_same")
    )

    pairs = tiled_join(keyed_lines, ledger_texts, "occasion", ("rescan_id", "txn_id"))
    scored = _compare_pairs(pairs, "scan", "copies").withColumn(
        "match_probability", probability
    )
    matches = _greedy_matching(
        scored.filter(col("match_probability") >= MIN_PROBABILITY)
    )
    links = _rank_pairs(matches).withColumnsRenamed(
        {"rescan_id": "first_id", "better": "copy"}
    )
    matched_lines = links.join(lines, ["first_id", "copy"]).select(
        *_PAIR_KEY, "days_late", "match_probability"
    )
    return rescans.join(matched_lines, "rescan_id", "left").withColumn(
        "is_new", col("txn_id").isNull()
    )


def _number_duplicate_lines(rescans: DataFrame) -> DataFrame:
    """Group identical lines per scan, adding their ``first_id`` and a 0-based ``copy`` number."""
    scan = xxhash64("source_file", "extraction_date").alias("scan")
    lines = _prepare_for_comparison(rescans, "rescan_id", scan).select(
        "*", _blocking_key(col("day"))
    )
    duplicate_groups = OrderedGroups(lines, ["scan", "occasion", "text"], ["rescan_id"])
    numbered = duplicate_groups.before(
        duplicate_groups.rows,
        copy=running_sum(lit(1)),
        first_id=running_min(col("rescan_id")),
    )
    return numbered.withColumn("first_id", coalesce("first_id", "rescan_id"))


def _explode_blocking_keys(
    lines: DataFrame, max_days_late: int, *kept: str
) -> DataFrame:
    """Explode each line into one row per blocking key under which its purchase may be stored."""
    max_lag = when(col("day").isNull(), 0).otherwise(max_days_late)
    lagged = lines.withColumn("days_late", explode(sequence(lit(0), max_lag)))
    blocking_key = _blocking_key(col("day") - col("days_late"))
    return lagged.select(
        "rescan_id",
        *kept,
        "days_late",
        blocking_key,
        _text_with_bigrams().alias("line")
    )


def _prepare_for_comparison(entries: DataFrame, *kept: str | Column) -> DataFrame:
    with_day = with_columns_once(entries, day=unix_date(calendar_day(col("date"))))
    invalid_date = when(col("day").isNull(), day_first(col("date")))
    price_key = xxhash64("value", "installment", "owner", "bank", invalid_date).alias(
        "price"
    )
    return with_day.select(
        *kept, price_key, "day", normalize_description(col("description")).alias("text")
    )


def _blocking_key(day: Column) -> Column:
    return xxhash64("price", day).alias("occasion")


def _lookup_ledger_texts(blocking_keys: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct ledger texts for the given blocking keys, scanning the ledger once."""
    entries = _prepare_for_comparison(ledger, "txn_id").select(
        "*", _blocking_key(col("day"))
    )
    candidates = LookupTable(blocking_keys, ["occasion"]).join(entries, ["txn_id"])
    deduplicated = candidates.groupBy("occasion", "text").agg(
        F.min("txn_id").alias("txn_id")
    )
    return materialize_as_table(deduplicated).select(
        "occasion", "txn_id", _text_with_bigrams().alias("entry")
    )


def _text_with_bigrams() -> Column:
    """Return a struct of the text and its bigrams, so they are not recomputed for every pair."""
    return struct("text", char_ngrams(col("text"), 2).alias("bigrams"))


def _compare_pairs(pairs: DataFrame, *kept: str) -> DataFrame:
    compared = with_columns_once(
        pairs, likeness=_text_similarity(col("line"), col("entry"))
    )
    return compared.select(*_PAIR_KEY, *kept, "days_late", "likeness")


def _text_similarity(line: Column, other: Column) -> Column:
    bigrams = line.bigrams, other.bigrams
    min_size = greatest(least(*map(size, bigrams)), lit(1))
    overlap_tenths = floor(_TENTHS * size(array_intersect(*bigrams)) / min_size)
    return (
        when(line.text == other.text, _IDENTICAL).otherwise(overlap_tenths).cast("int")
    )


def _empirical_match_rate(reviewed: DataFrame) -> Column:
    """Return the smoothed match rate of reviewed pairs, using 24 buckets of similarity and lag."""
    bucket = 2 * col("likeness") + (col("days_late") > 0).cast("int")
    counts = reviewed.groupBy(bucket).agg(count_if("is_same"), count("*"))
    counts_by_bucket = {
        bucket_id: (matches, total) for bucket_id, matches, total in counts.collect()
    }

    def smoothed_rate(bucket_id: int) -> float:
        similarity, is_late = divmod(bucket_id, 2)
        prior = 1 / (1 + math.exp(_TENTHS / 2 + is_late - similarity))
        matches, total = counts_by_bucket.get(bucket_id, (0, 0))
        return round(
            (matches + _PRIOR_VERDICT_COUNT * prior) / (total + _PRIOR_VERDICT_COUNT), 6
        )

    return lit([smoothed_rate(bucket_id) for bucket_id in range(2 * (_IDENTICAL + 1))])[
        bucket
    ]


def _pair_priority() -> Column:
    """Return the pair sort key. A hash tiebreak keeps passes logarithmic on chains of ties."""
    tiebreakers = (-col("days_late")).alias("promptness"), xxhash64(*_PAIR_KEY).alias(
        "lot"
    )
    return struct("match_probability", "likeness", *tiebreakers)


def _rank_pairs(pairs: DataFrame) -> DataFrame:
    """Add ``better``, the number of higher-priority pairs for the same line."""
    by_line = OrderedGroups(
        pairs.withColumn("merit", _pair_priority()), ["rescan_id"], ["merit"]
    )
    return by_line.after(by_line.rows, better=running_sum(lit(1))).drop("merit")


def _greedy_matching(pairs: DataFrame) -> DataFrame:
    """Accept pairs by priority while the line has ``copies`` left and the transaction is unmatched.

    Each pass accepts every pair that ranks first for its transaction within the scan, and whose
    line would still have a copy left if all its higher-priority pairs were accepted.
    """
    line_key = ["rescan_id"]
    txn_key = ["txn_id", "scan"]
    accepted = []
    while True:
        ranked = _rank_pairs(pairs)
        best_per_txn = ranked.groupBy(txn_key).agg(
            max_by(struct("*"), _pair_priority()).alias("pair")
        )
        mutual_best = (
            best_per_txn.select("pair.*")
            .filter(col("better") < col("copies"))
            .drop("better")
        )
        mutual_best = materialize_as_table(mutual_best)
        accepted.append(mutual_best)
        with_match_counts = LookupTable(
            mutual_best.groupBy(line_key).count(), line_key
        ).join(ranked, ["txn_id"], "left")
        with_copies_left = with_match_counts.withColumn(
            "copies", col("copies") - zeroifnull("count")
        )
        by_txn = SaltedGroups(
            with_copies_left.filter(col("copies") > 0).select(pairs.columns),
            txn_key,
            line_key,
        )
        remaining = by_txn.join_back(
            by_txn.agg().join(mutual_best, txn_key, "left_anti")
        )
        pairs, metrics = materialize_with_metrics(remaining, pairs=count("*"))
        if not metrics["pairs"]:
            return reduce(DataFrame.unionByName, accepted)
