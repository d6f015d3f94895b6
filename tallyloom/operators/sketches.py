"""Approximate aggregations and membership tests based on mergeable sketches."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    shiftrightunsigned,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from tallyloom.functions.amounts import is_charge
from tallyloom.operators.joins import LookupTable
from tallyloom.schemas import ROW_ID, TRANSACTION_KEY

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14
# The relative rank error of a reported quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000
# A frequent-items sketch with m counters overcounts by at most 3.5 / m of all rows.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_FAN_IN = 256

# Sixteen bits per key, set in eight words of one block, give about 0.1% false positives.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32


def estimate_distinct_counts(transactions: DataFrame) -> DataFrame:
    """Count rows and estimate distinct keys and descriptions, per bank and in total."""
    per_bank = transactions.groupBy("bank").agg(
        count("*").alias("rows"),
        hll_sketch_agg(xxhash64(*TRANSACTION_KEY), _HLL_PRECISION).alias("keys"),
        # Hash first, because the sketch ignores empty strings.
        hll_sketch_agg(xxhash64("description"), _HLL_PRECISION).alias("descriptions"),
        lit(False).alias("is_total"),
    )
    total = per_bank.agg(
        F.sum("rows").alias("rows"),
        hll_union_agg("keys").alias("keys"),
        hll_union_agg("descriptions").alias("descriptions"),
        lit(True).alias("is_total"),
    )
    return per_bank.unionByName(total, allowMissingColumns=True).select(
        "is_total",
        "bank",
        zeroifnull("rows").alias("row_count"),
        hll_sketch_estimate("keys").alias("distinct_keys"),
        hll_sketch_estimate("descriptions").alias("distinct_descriptions"),
    )


def estimate_charge_quantiles(ledger: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of the charges in each category."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx("value", list(quantiles.values()), _QUANTILE_ACCURACY)
    return (
        ledger.filter(is_charge(col("value")))
        .groupBy("category")
        .agg(
            count("*").alias("txn_count"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def estimate_frequent_descriptions(
    ledger: DataFrame, min_support: float = 0.001
) -> DataFrame:
    """Find all descriptions that occur in at least a ``min_support`` fraction of the rows.

    Descriptions below half that frequency are never returned, and counts are overestimated by at
    most ``min_support / 4`` of the rows. Only sketches are shuffled, and they are merged in two
    stages so that no single task receives one from every input partition.
    """
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (min_support / 4))
    sketch = call_function(
        "approx_top_k_accumulate", col("description"), lit(num_counters)
    )
    partial_sketches = (
        ledger.select(
            "description", floor(spark_partition_id() / _MERGE_FAN_IN).alias("part")
        )
        .groupBy("part")
        .agg(count("*").alias("rows"), sketch.alias("sketch"))
    )
    # Group by a constant: a global aggregate would also run on empty input, where the merge fails.
    merged = partial_sketches.groupBy(lit("all")).agg(
        F.sum("rows").alias("rows"),
        call_function("approx_top_k_combine", col("sketch"), lit(num_counters)).alias(
            "sketch"
        ),
    )
    top_items = call_function(
        "approx_top_k_estimate", col("sketch"), lit(math.ceil(2 / min_support))
    )
    return (
        merged.select("rows", inline(top_items))
        .filter(col("count") >= 0.75 * min_support * col("rows"))
        .select(col("item").alias("description"), col("count").alias("estimated_count"))
    )


def _block_index(block_count: int) -> Column:
    return pmod(xxhash64(*TRANSACTION_KEY), lit(block_count).cast("long")).alias(
        "block"
    )


def _bit_hash() -> Column:
    return xxhash64(lit("bits"), *TRANSACTION_KEY).alias("choice")


def _word_bitmask(word_index: int) -> Column:
    """Return the key's single-bit mask for one block word, from six bits of its ``choice`` hash."""
    position = shiftrightunsigned("choice", 6 * word_index).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), position)


def build_bloom_filter(ledger: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter over the ledger's keys, using about two bytes per row.

    The filter is a DataFrame of blocks rather than one bit array, so it need not fit on one node.
    """
    block_count = ledger.count() // _KEYS_PER_BLOCK + 1
    words = array(*[bit_or(_word_bitmask(i)) for i in range(_WORDS_PER_BLOCK)])
    by_block = ledger.select(_block_index(block_count), _bit_hash()).groupBy("block")
    return by_block.agg(
        lit(block_count).cast("long").alias("block_count"), words.alias("words")
    )


def probe_bloom_filter(transactions: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Test each row's key against a filter from :func:`build_bloom_filter`.

    The ``maybe_stored`` flag can have false positives, but never false negatives.
    """
    first_row = bloom_filter.select("block_count").first()
    probes = transactions.select(
        *ROW_ID, _block_index(first_row[0] if first_row else 1), _bit_hash()
    )
    bit_checks = [
        col("words")[i].bitwiseAND(_word_bitmask(i)) != 0
        for i in range(_WORDS_PER_BLOCK)
    ]
    maybe_stored = coalesce(least(*bit_checks), lit(False)).alias("maybe_stored")
    return (
        LookupTable(bloom_filter, ["block"])
        .join(probes, ROW_ID, "left")
        .select(*ROW_ID, maybe_stored)
    )
