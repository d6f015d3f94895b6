"""Extract merchant names from transaction descriptions without supervision.

No list of gateways, business types or towns is required. A word followed by many different words,
such as a payment gateway, is treated as a prefix of the name. A word preceded by many different
words, such as a town or a branch abbreviation, is treated as a suffix. Neighbour diversity is
measured as perplexity, which does not grow with the size of the ledger (segmentation by branching
entropy; Jin and Tanaka-Ishii, 2006).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_distinct,
    exp,
    explode,
    first,
    get,
    left,
    lit,
    ln,
    lower,
    max_by,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyloom.functions.text import fingerprint, fold_lookalikes
from tallyloom.operators.joins import NUM_SALTS_COLUMN, LookupTable, SaltedGroups
from tallyloom.operators.misreadings import find_single_edit_edges
from tallyloom.sources.scratch import materialize

# Words may contain isolated digits (letters misread by OCR), but not multi-digit numbers.
_WORD = r"(?:(?<![0-9])[0-9])?\p{L}(?:[\p{L}\p{M}]|[0-9](?![0-9]))*+"
# A misread variant may have at most one purchase plus this fraction of the correct word's count.
_MAX_MISREAD_RATIO = 0.02
_MIN_MISREAD_LENGTH = 3
_TEXT_KEY = ["text_id"]


def learn_names(ledger: DataFrame, min_perplexity: float = 6.0) -> DataFrame:
    """Return each distinct description with its ``merchant``, which is null if it has no words.

    ``covered`` indicates whether a rule with the merchant as its pattern matches the description.
    """
    descriptions = materialize(
        ledger.groupBy("description").agg(
            count("*").alias("txn_count"),
            # Installments and duplicate rows repeat the same OCR error, so count them only once.
            count_distinct("value", "date").alias("purchases"),
        )
    )
    words = regexp_extract_all(
        lower(fold_lookalikes(col("description"))), lit(_WORD), 0
    )
    tokenized = descriptions.withColumn("words", words).withColumn(
        "text_id", fingerprint(array_join("words", " "))
    )
    by_text = SaltedGroups(tokenized, ["text_id"], ["description"])
    texts = materialize(
        by_text.agg(
            first("words").alias("words"), F.sum("purchases").alias("purchases")
        )
    )
    names = _shorten_merchant_names(
        materialize(
            _extract_name_spans(materialize(_repair_texts(texts)), min_perplexity)
        )
    )
    with_merchant = by_text.join_back(
        texts.select("text_id", NUM_SALTS_COLUMN).join(names, "text_id"), "left"
    )
    covered = lower("description").contains(col("merchant")).eqNullSafe(True)
    return with_merchant.select(
        "description", "merchant", "txn_count", covered.alias("covered")
    )


def _tokenize(texts: DataFrame) -> DataFrame:
    """Explode texts into words with their position and neighbours (empty at a text boundary)."""
    padding = array(lit(""))
    left_words = concat(padding, col("words")).alias("left")
    right_words = F.slice(concat(col("words"), padding), 2, size("words")).alias(
        "right"
    )
    trigrams = F.slice(
        arrays_zip(left_words, col("words").alias("word"), right_words),
        1,
        size("words"),
    )
    exploded = texts.select(
        "text_id", "purchases", posexplode(trigrams).alias("place", "token")
    )
    return exploded.select("text_id", "purchases", "place", "token.*")


def _collect_in_order(value: Column) -> Column:
    """Aggregate ``value`` over a text's tokens into an array ordered by position."""
    return sort_array(collect_list(struct("place", value.alias("value"))))["value"]


def _most_frequent_word() -> Column:
    return max_by("word", struct("purchases", "word"))


def _repair_texts(texts: DataFrame) -> DataFrame:
    """Complete truncated last words and correct OCR errors in each text."""
    tokens = _tokenize(texts).withColumn("is_last", col("right") == "")
    bigram_counts = materialize(
        tokens.groupBy("left", "word", "is_last").agg(
            F.sum("purchases").alias("purchases")
        )
    )
    completed = LookupTable(
        _find_completions(bigram_counts), ["left", "word", "is_last"]
    ).join(tokens, _TEXT_KEY, "left")
    corrected = LookupTable(_find_corrections(bigram_counts), ["word"]).join(
        completed, _TEXT_KEY, "left"
    )
    return corrected.groupBy("text_id").agg(
        _collect_in_order(coalesce("completed", "corrected", "word")).alias("words"),
        F.max("purchases").alias("purchases"),
    )


def _find_completions(bigram_counts: DataFrame) -> DataFrame:
    """Find last words that are a prefix of a more frequent word with the same preceding word."""
    words = bigram_counts.groupBy("left", "word").agg(
        F.sum("purchases").alias("purchases")
    )
    lengths = collect_set(F.length("word")).alias("lengths")
    # Only generate prefixes of the lengths seen among last words with the same preceding word.
    prefix_lengths = F.filter("lengths", lambda length: length <= F.length("word"))
    completions = (
        LookupTable(
            bigram_counts.filter("is_last").groupBy("left").agg(lengths), ["left"]
        )
        .join(words, ["word"])
        .withColumn("length", explode(prefix_lengths))
        .groupBy(xxhash64("left", left("word", "length")).alias("start"))
        .agg(_most_frequent_word().alias("completed"))
    )
    last_words = bigram_counts.filter("is_last").join(
        completions, xxhash64("left", "word") == col("start")
    )
    truncated = last_words.filter(col("completed") != col("word"))
    return truncated.select("left", "word", "is_last", "completed")


def _find_corrections(bigram_counts: DataFrame) -> DataFrame:
    """Map rare words to a much more frequent word at edit distance one."""
    vocabulary = bigram_counts.groupBy("word").agg(
        F.sum("purchases").alias("purchases")
    )
    # Sorts the most frequent word first and, unlike the word itself, has a small fixed size.
    rank = struct((-col("purchases")).alias("rarity"), xxhash64("word"))
    eligible_words = vocabulary.filter(F.length("word") >= _MIN_MISREAD_LENGTH)
    ranked = materialize(eligible_words.select("word", rank.alias("rank")))
    word_count = -col("rank.rarity")
    neighbour_count = -col("smallest.rarity")
    misread = (
        find_single_edit_edges(ranked, "word", "rank")
        .filter(
            (word_count < neighbour_count)
            & (word_count <= 1 + _MAX_MISREAD_RATIO * neighbour_count)
        )
        .groupBy("rank")
        .agg(F.min("smallest").alias("meant"))
    )
    corrections = ranked.toDF("corrected", "meant")
    return (
        misread.join(ranked, "rank")
        .join(corrections, "meant")
        .select("word", "corrected")
    )


def _extract_name_spans(texts: DataFrame, min_perplexity: float) -> DataFrame:
    """Extract each text's words between the last prefix word and the first suffix word."""
    tokens = _tokenize(texts)
    n = col("n")
    perplexity = exp(ln(F.sum(n)) - F.sum(n * ln(n)) / F.sum(n))
    affix_words = (
        tokens.unpivot(["word", "purchases"], ["left", "right"], "side", "neighbour")
        .groupBy("word", "side", "neighbour")
        .agg(F.sum("purchases").alias("n"))
        .groupBy("word", "side")
        .agg(F.round(perplexity, 6).alias("variety"))
        .filter(col("variety") >= min_perplexity)
        .groupBy("word")
        .agg(
            bool_or(col("side") == "right").alias("leads"),
            bool_or(col("side") == "left").alias("trails"),
        )
    )
    with_boundaries = (
        LookupTable(affix_words, ["word"])
        .join(tokens, _TEXT_KEY, "left")
        .groupBy("text_id")
        .agg(
            _collect_in_order(col("word")).alias("words"),
            collect_list(when(col("leads"), col("place") + 1)).alias("starts"),
            collect_list(when(col("trails"), col("place"))).alias("ends"),
            F.min(when(~col("leads").eqNullSafe(True), col("place"))).alias(
                "after_leads"
            ),
            F.max("purchases").alias("purchases"),
        )
    )
    ends = F.filter("ends", lambda pos: pos > col("after_leads"))
    with_end = with_boundaries.withColumn(
        "end", coalesce(array_min(ends), size("words"))
    )
    start = zeroifnull(array_max(F.filter("starts", lambda pos: pos < col("end"))))
    span = F.slice("words", start + 1, col("end") - start)
    return with_end.select("text_id", "purchases", span.alias("span"))


def _shorten_merchant_names(spans: DataFrame) -> DataFrame:
    """Set ``merchant`` to a word of the span that is a complete name elsewhere, or to the span.

    This strips towns and suffixes that are too rare to be detected by perplexity.
    """
    single_word_names = (
        spans.filter(size("span") == 1)
        .groupBy(get("span", 0).alias("word"))
        .agg(F.sum("purchases").alias("purchases"))
    )
    words = spans.filter(size("span") > 1).select(
        "text_id", explode("span").alias("word")
    )
    candidates = LookupTable(single_word_names, ["word"]).join(words, _TEXT_KEY)
    core_names = candidates.groupBy("text_id").agg(_most_frequent_word().alias("core"))
    merchant = coalesce("core", array_join("span", " ")).alias("merchant")
    return spans.join(core_names, "text_id", "left").select("text_id", merchant)
