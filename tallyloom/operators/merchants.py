"""Merchant reports, where a merchant is a description normalized to its lowercase words."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    length,
    min_by,
    row_number,
    struct,
)

from tallyloom.functions.amounts import is_charge, total_spent
from tallyloom.functions.evaluation import with_columns_once
from tallyloom.functions.text import fingerprint, merchant
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import LookupTable, SaltedGroups
from tallyloom.operators.misreadings import find_single_edit_edges
from tallyloom.operators.ordered import OrderedGroups, running_sum
from tallyloom.sources.scratch import materialize


def _with_merchant(df: DataFrame) -> DataFrame:
    with_merchant = with_columns_once(df, merchant=merchant(col("description")))
    return with_merchant.filter(col("merchant") != "")


def _frequency_order() -> list[Column]:
    return [desc("txn_count"), asc("merchant")]


def get_top_merchants(transactions: DataFrame, limit: int = 100) -> DataFrame:
    """Return the top merchants by transaction count, with rank (``place``) and total ``spent``."""
    merchants = (
        _with_merchant(transactions)
        .groupBy("merchant")
        .agg(count("*").alias("txn_count"), total_spent(col("value")).alias("spent"))
    )
    top_merchants = merchants.orderBy(*_frequency_order()).limit(limit)
    rank = row_number().over(Window.orderBy(*_frequency_order()))
    return top_merchants.select(rank.alias("place"), "*")


def get_top_merchants_by_category(ledger: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top merchants by number of charges in each category.

    Spark applies the rank limit before the shuffle, so a very large category does not cause skew.
    """
    merchants = (
        _with_merchant(ledger.filter(is_charge(col("value"))))
        .groupBy("category", "merchant")
        .agg(
            count("*").alias("txn_count"),
            F.sum("value").alias("spent"),
            count_distinct("owner").alias("owners"),
        )
    )
    rank = row_number().over(
        Window.partitionBy("category").orderBy(*_frequency_order())
    )
    top_merchants = merchants.withColumn("place", rank).filter(col("place") <= limit)
    return top_merchants.select(
        "category", "place", "merchant", "txn_count", "spent", "owners"
    )


def find_outlier_charges(
    ledger: DataFrame, factor: float = 5.0, min_charges: int = 5
) -> DataFrame:
    """Find charges above ``factor`` times their merchant's exact lower median.

    Spark's exact percentile holds a group's values in memory, so running counts are used instead:
    the median is the value with less than half of the charges below it and at most half above it.
    """
    charges = _with_merchant(ledger.filter(is_charge(col("value"))))
    value_counts = OrderedGroups(
        charges.groupBy("merchant", "value").count(), ["merchant"], ["value"]
    )
    num_equal = col("count")
    num_below = col("below")
    num_above = col("above")
    cumulative_counts = value_counts.after(
        value_counts.before(value_counts.rows, below=running_sum(num_equal)),
        above=running_sum(num_equal),
    )
    total = num_below + num_equal + num_above
    median_rows = cumulative_counts.filter(
        (total >= min_charges) & (2 * num_below < total) & (2 * num_above <= total)
    )

    medians = median_rows.select("merchant", col("value").alias("median"))
    with_median = LookupTable(medians, ["merchant"]).join(charges, row_id=["txn_id"])
    outliers = with_median.filter(col("value") > factor * col("median"))
    ratio = (col("value") / col("median")).alias("ratio")
    return outliers.select("txn_id", "merchant", "value", "median", ratio)


def group_merchant_variants(ledger: DataFrame, min_length: int = 10) -> DataFrame:
    """Cluster merchants connected by single-character edits under their most frequent spelling.

    Names shorter than ``min_length`` are not clustered, since one letter often distinguishes them.
    """
    merchants = materialize(
        _with_merchant(ledger).groupBy("merchant").agg(count("*").alias("txn_count"))
    ).withColumn("node", fingerprint(col("merchant")))
    candidates = merchants.filter(length("merchant") >= min_length)
    edges = find_single_edit_edges(candidates, "merchant", "node")
    clustered = merchants.join(connected_components(edges), "node", "left").select(
        "merchant", "txn_count", coalesce("root", "node").alias("group")
    )
    by_cluster = SaltedGroups(clustered, ["group"], ["merchant"])
    clusters = by_cluster.agg(
        min_by("merchant", struct(-col("txn_count"), "merchant")).alias("canonical"),
        count("*").alias("variants"),
    )
    return by_cluster.join_back(clusters).select(
        "merchant", "txn_count", "canonical", "variants"
    )
