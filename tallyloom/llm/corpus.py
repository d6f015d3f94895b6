"""Helpers for applying operator results to documents while shuffling as little text as possible.

Operators work on narrow rows: hashes, signatures, positions. Most results affect few documents,
so only those are joined, and the rest pass from the scan to the output without a shuffle.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    conv,
    count,
    every,
    getbit,
    lit,
    lpad,
    min_by,
    pmod,
    right,
    shiftright,
    struct,
    substring,
    to_json,
    unhex,
    when,
    xxhash64,
)

from tallyloom.settings import ConfigLimit, overridden
from tallyloom.sources.scratch import materialize_as_table

ROW_KEY = "row_key"

# Size of a broadcast key filter in bits. More bits mean fewer false positives on a large corpus.
KEY_FILTER_BITS = ConfigLimit("spark.tallyloom.keyFilterBits", 1 << 24)

_SIGN_BIT = -(1 << 63)
_Item = TypeVar("_Item")


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Build a non-null join key from ``doc_id`` and ``text`` that sorts by id, nulls last.

    The key distinguishes rows even when ids are missing or reused for different texts.
    """

    def to_hex(value: Column, width: int) -> Column:
        return right(lpad(F.hex(value), 16, "0"), lit(width))

    unsigned_id = col("doc_id").cast("long").bitwiseXOR(_SIGN_BIT)
    id_hex = coalesce(
        concat(lit("00"), to_hex(unsigned_id, 16)),
        concat(lit("01"), to_hex(xxhash64(text_or_empty()), 16)),
    )
    return unhex(concat(id_hex, to_hex(F.hash(text_or_empty()), 8))).alias(ROW_KEY)


def extract_doc_id(key: Column) -> Column:
    """Decode the ``doc_id`` from a row key."""
    key_hex = F.hex(key)
    doc_id = conv(substring(key_hex, 3, 16), 16, -10).cast("long").bitwiseXOR(_SIGN_BIT)
    return when(key_hex.startswith("00"), doc_id)


def to_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``(doc_id, row_key, text)``, replacing null texts with empty strings."""
    return docs.select(
        col("doc_id").cast("long"), row_key(), text_or_empty().alias("text")
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and clean up its upstream shuffle files."""
    cleanup_conf = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": True}
    with overridden(df.sparkSession, cleanup_conf):
        return materialize_as_table(df)


class KeyFilter:
    """A fixed-size, single-hash Bloom filter that tests rows for a set of keys without a shuffle.

    It has no false negatives. The false positive rate grows with the number of keys.
    """

    def __init__(self, keys: DataFrame, column: str):
        self._bit = pmod(xxhash64(column), lit(KEY_FILTER_BITS.of(keys.sparkSession)))
        mask = call_function(
            "shiftleft", lit(1).cast("long"), (self._bit % 64).cast("int")
        )
        self._words = keys.groupBy(self._word()).agg(bit_or(mask).alias("_mask"))

    def mark(self, df: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean column that is true where the row's key may be in the filter."""
        joined = df.select("*", self._word()).join(
            broadcast(self._words), "_word", "left"
        )
        is_set = getbit("_mask", (self._bit % 64).cast("int")).eqNullSafe(1)
        return joined.select(*df.columns, is_set.alias(flag_col))

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        flagged = self.mark(df, "_may_hold")
        may_match = col("_may_hold")
        return flagged.filter(may_match).drop("_may_hold"), flagged.filter(
            ~may_match
        ).drop("_may_hold")

    def candidates(self, df: DataFrame) -> DataFrame:
        return self.split(df)[0]

    def _word(self) -> Column:
        return shiftright(self._bit, 6).alias("_word")


def left_join_findings(df: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` on the row key, shuffling only the rows that may have a match."""
    candidates, unmatched = KeyFilter(findings, ROW_KEY).split(df)
    joined = candidates.join(findings, ROW_KEY, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def select_kept_docs(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept`` in ``decisions``, with all their columns.

    Rows with the same id and text are deduplicated, using a hash of the whole row as tiebreaker.
    """
    by_key = decisions.groupBy(ROW_KEY).agg(
        every("kept").alias("kept"), count("*").alias("n")
    )
    affected_keys = materialize(by_key.filter(~col("kept") | (col("n") > 1)))
    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    candidates, unaffected = KeyFilter(affected_keys, ROW_KEY).split(keyed_docs)
    retained = candidates.join(affected_keys.filter(~col("kept")), ROW_KEY, "left_anti")
    min_hash_row = min_by("row", xxhash64(to_json("row")))
    deduplicated = retained.groupBy(ROW_KEY).agg(min_hash_row.alias("row"))
    return unaffected.unionByName(deduplicated).select("row.*")


def batch_for_broadcast(
    items: Iterable[_Item], size_fn: Callable[[_Item], int], limit: int
) -> Iterator[list[_Item]]:
    """Group items into batches small enough to broadcast. Always yields at least one batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_fn(item) > limit:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    yield batch
