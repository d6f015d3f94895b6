"""Transaction deduplication within a batch and against the ledger.

Duplicates are always removed by aggregation, which combines them map-side before the shuffle. Even
a transaction sent a billion times contributes at most one row per input partition to any task.
"""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    sha2,
    struct,
    to_json,
    when,
    xxhash64,
)

from tallyloom.functions.amounts import is_finite
from tallyloom.functions.dates import calendar_day
from tallyloom.functions.evaluation import with_columns_once
from tallyloom.functions.text import normalize_description
from tallyloom.operators.joins import SaltedGroups
from tallyloom.schemas import MONTH_OF_DATE, ROW_ID, TRANSACTION_KEY
from tallyloom.settings import MAX_BROADCAST_KEYS
from tallyloom.sources.scratch import materialize, materialize_with_metrics


class TransactionBatch(NamedTuple):
    """Materialized transactions, their count, and the ledger ``months`` that can hold duplicates.

    There are only 2,401 possible months, so the list stays small regardless of the input dates.
    """

    rows: DataFrame
    size: int
    months: list[int]

    @classmethod
    def of(cls, transactions: DataFrame) -> Self:
        months = collect_set(expr(MONTH_OF_DATE))
        df, metrics = materialize_with_metrics(
            transactions, size=count("*"), months=months
        )
        return cls(df, **metrics)

    @classmethod
    def of_keys(cls, transactions: DataFrame) -> Self:
        return cls.of(transactions.select(*ROW_ID, *TRANSACTION_KEY))


def transaction_id() -> Column:
    """Derive a deterministic id from the transaction key, stable across task retries and reruns."""
    return sha2(to_json(struct(*TRANSACTION_KEY)), 256).substr(1, 32)


def deduplicate_transactions(
    df: DataFrame, order_by: Sequence[str] = ROW_ID
) -> DataFrame:
    """Keep the first row per transaction key by ``order_by``, with the row count in ``copies``."""
    string_keys = TRANSACTION_KEY[1:]
    # Carry the value in the struct, because grouping keys normalize -0.0 to 0.0.
    payload_cols = [
        name for name in df.columns if name not in (*order_by, *string_keys)
    ]
    grouped = df.groupBy(*TRANSACTION_KEY).agg(
        F.min(struct(*order_by, *payload_cols)).alias("first"),
        count("*").alias("copies"),
    )
    return grouped.select(*string_keys, "first.*", "copies").select(
        *df.columns, "copies"
    )


def prefilter_by_batch_keys(
    df: DataFrame, batch: DataFrame, batch_size: int | None = None
) -> DataFrame:
    """Filter out rows of a large table that cannot match ``batch``, before they are shuffled.

    For a small batch, the key hashes are broadcast. For a large one, the hashes of its distinct
    (date, installment) pairs are broadcast instead; these do not grow with the number of accounts
    and keep only the months the batch covers. If they also exceed the limit, ``df`` is returned
    unfiltered. The caller must still do the exact join. ``batch`` should be stored or materialized;
    pass ``batch_size`` to avoid counting it.
    """
    max_keys = MAX_BROADCAST_KEYS.of(df.sparkSession)
    key_hash = xxhash64(*TRANSACTION_KEY)
    hashes = batch.select(key_hash.alias("_hash"))
    if (batch_size or batch.count()) > max_keys:
        key_hash = xxhash64("date", "installment")
        hashes = materialize(batch.select(key_hash.alias("_hash")).distinct())
        if hashes.count() > max_keys:
            return df
    return df.join(broadcast(hashes), key_hash == col("_hash"), "left_semi")


def get_new_transactions(
    batch: DataFrame, ledger: DataFrame, batch_size: int | None = None
) -> DataFrame:
    """Return the first occurrence of each transaction not in the ledger, with a new ``txn_id``.

    Ledger keys are unioned in with a null ``file_path``, so they sort first. A single shuffle then
    removes both in-batch duplicates and existing rows. ``batch`` should be stored or materialized.
    """
    existing_keys = prefilter_by_batch_keys(
        ledger.select(*TRANSACTION_KEY), batch, batch_size
    )
    deduplicated = deduplicate_transactions(
        batch.unionByName(existing_keys, allowMissingColumns=True)
    )
    new_rows = deduplicated.filter(col("file_path").isNotNull())
    return new_rows.select(transaction_id().alias("txn_id"), *batch.columns)


def get_dedup_outcomes(batch: TransactionBatch, ledger: DataFrame) -> DataFrame:
    """Label each batch row ``new``, ``repeat``, or ``in_ledger`` with the existing ``txn_id``."""
    batch_keys = batch.rows.select(*ROW_ID, *TRANSACTION_KEY)
    existing_keys = prefilter_by_batch_keys(
        ledger.select(*TRANSACTION_KEY, "txn_id"), batch_keys, batch.size
    )
    by_key = SaltedGroups(batch_keys, TRANSACTION_KEY, ROW_ID)
    row_id = struct(*ROW_ID)
    groups = by_key.agg(
        F.min(when(col("txn_id").isNull(), row_id)).alias("first"),
        F.min("txn_id").alias("txn_id"),
        together_with=existing_keys,
    )
    outcome = (
        when(col("txn_id").isNotNull(), "in_ledger")
        .when(col("first") == row_id, "new")
        .otherwise("repeat")
    )
    return by_key.join_back(groups).select(*ROW_ID, outcome.alias("outcome"), "txn_id")


def find_key_collisions(batch: DataFrame, ledger: DataFrame) -> DataFrame:
    """Find keys shared by multiple (owner, bank) pairs: real purchases treated as duplicates."""
    account_key_cols = (*TRANSACTION_KEY, "owner", "bank")
    incoming = batch.select(*account_key_cols, lit(False).alias("stored"))
    existing = ledger.filter(is_finite(col("value"))).select(
        *account_key_cols, lit(True).alias("stored")
    )
    key_counts = (
        incoming.unionByName(existing)
        .groupBy(*TRANSACTION_KEY)
        .agg(
            count_distinct("owner", "bank").alias("holders"),
            count_if(~col("stored")).alias("batch_rows"),
            count_if("stored").alias("ledger_rows"),
        )
    )
    return key_counts.filter(col("holders") > 1)


def find_near_duplicates(ledger: DataFrame) -> DataFrame:
    """Find transactions whose keys differ only in date format, case, whitespace or alphabet."""
    normalized = with_columns_once(
        ledger.filter(is_finite(col("value"))).select("txn_id", *TRANSACTION_KEY),
        day=calendar_day(col("date")),
        loose=normalize_description(col("description")),
    )
    by_normalized_key = SaltedGroups(
        normalized.filter(col("day").isNotNull()),
        ["value", "day", "loose", "installment"],
        ["txn_id"],
    )
    raw_fields = struct("date", "description")
    groups = by_normalized_key.agg(
        F.min("txn_id").alias("group_id"),
        count("*").alias("group_rows"),
        (F.min(raw_fields) != F.max(raw_fields)).alias("spelled_differently"),
    )
    near_duplicates = by_normalized_key.join_back(groups.filter("spelled_differently"))
    return near_duplicates.select("txn_id", "group_id", "group_rows")
