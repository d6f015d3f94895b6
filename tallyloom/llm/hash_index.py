"""An extendible hash index of texts on shared storage, built with DataFrame operations only.

Based on Fagin et al., "Extendible Hashing", 1979. The key is a hash of the text. The index folder
contains:

* ``directory``: maps each ``global_depth``-bit key prefix to its ``bucket``. A bucket with a
  smaller ``local_depth`` covers several adjacent prefixes, so every bucket is a contiguous key
  range.
* ``buckets``: one entry per distinct text, with the id to keep and the number of copies. Texts
  whose keys collide form a chain. Only those texts are stored, to resolve the collision.

Each task writes the buckets of one key range, so every file has a single writer. The directory can
double without limit. Lookups use a broadcast join while it is small, and a salted join otherwise.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tallyloom.llm.corpus import KeyFilter, materialize
from tallyloom.operators.joins import LookupTable, SaltedGroups
from tallyloom.settings import get_shuffle_partitions
from tallyloom.sources import filesystem

KEY_BITS = 63
BUCKET_KEYS = 256

# Keys with more rows than this are pre-aggregated before being shuffled to their writer task.
_HOT_KEY_THRESHOLD = 16


class HashIndex:
    def __init__(self, spark: SparkSession, path: str):
        self.directory = spark.read.parquet(filesystem.literally(f"{path}/directory"))
        self._buckets = f"{path}/buckets"
        metadata = self.directory.first()
        self._key_bits = metadata.key_bits
        self.global_depth = metadata.global_depth
        self._addresses = LookupTable(
            self.directory.select("prefix", "bucket"), ["prefix"]
        )

    @classmethod
    def build(
        cls,
        texts: DataFrame,
        path: str,
        bucket_keys: int = BUCKET_KEYS,
        key_bits: int = KEY_BITS,
    ) -> "HashIndex":
        """Build an index in a new folder from rows of ``doc_id`` and non-null ``text``.

        A bucket is split when it has more than ``bucket_keys`` distinct keys. Reducing ``key_bits``
        only makes the collision chains longer.
        """
        hashed = texts.select(
            _hash_key(key_bits), "text", col("doc_id").alias("keep_id")
        )
        key_counts = materialize(hashed.groupBy("key").count())
        _grow_directory(key_counts, bucket_keys, key_bits).write.parquet(
            f"{path}/directory"
        )
        index = cls(texts.sparkSession, path)
        singleton_groups = hashed.withColumn("group_size", lit(1).cast("long"))
        index._write_buckets(_build_insertions(singleton_groups, key_counts))
        return index

    def entries(self) -> DataFrame:
        """Return ``(bucket, key, link, keep_id, group_size, chained_text)`` per distinct text."""
        return self.directory.sparkSession.read.parquet(
            filesystem.literally(self._buckets)
        )

    def look_up(self, texts: DataFrame) -> DataFrame:
        """Look up previously indexed rows, replacing ``text`` with ``keep_id`` and ``group_size``."""
        entries = self.entries()
        collision_filter = KeyFilter(entries.dropna(subset="chained_text"), "key")
        flagged = collision_filter.mark(
            texts.select("*", _hash_key(self._key_bits)), "is_chained"
        )
        pruned = flagged.withColumn("text", when(col("is_chained"), col("text")))
        probes = self._with_bucket(materialize(pruned), "doc_id")
        by_key = SaltedGroups(probes, ["bucket", "key"], ["doc_id"])
        chains = by_key.agg().join(entries, ["bucket", "key"])
        matches = by_key.join_back(chains)
        is_text_match = col("chained_text").isNull() | (
            col("chained_text") == col("text")
        )
        matches = matches.filter(is_text_match)
        return matches.select(*texts.drop("text").columns, "keep_id", "group_size")

    def _write_buckets(self, insertions: DataFrame) -> None:
        num_partitions = get_shuffle_partitions(insertions.sparkSession)
        partition_id = shiftright(
            col("bucket") * num_partitions, self.global_depth
        ).cast("int")
        bucketed = self._with_bucket(insertions, "keep_id").withColumn(
            "owner", partition_id
        )
        partitioned = bucketed.repartitionById(num_partitions, "owner")
        deduplicated = _combine_duplicates(partitioned, "owner", "bucket", "key")
        chain_window = Window.partitionBy("owner", "bucket", "key")
        deduplicated.select(
            "bucket",
            "key",
            (row_number().over(chain_window.orderBy("text")) - 1).alias("link"),
            "keep_id",
            "group_size",
            when(count("*").over(chain_window) > 1, col("text")).alias("chained_text"),
        ).write.parquet(self._buckets)

    def _with_bucket(self, df: DataFrame, id_col: str) -> DataFrame:
        df = df.withColumn("prefix", _key_prefix(self._key_bits, self.global_depth))
        return self._addresses.join(df, [id_col]).drop("prefix")


def _grow_directory(keys: DataFrame, bucket_keys: int, key_bits: int) -> DataFrame:
    """Double the directory and split overflowing buckets until none remain.

    Starts at the minimum depth that could fit the keys. A bucket within capacity is never split,
    so only buckets at the global depth can overflow.
    """
    depth = (max(keys.count() - 1, 0) // bucket_keys).bit_length()
    prefixes = keys.sparkSession.range(1 << depth).toDF("prefix")
    directory = prefixes.withColumn("local_depth", lit(depth))
    while True:
        prefix_counts = (
            keys.groupBy(_key_prefix(key_bits, depth)).count().toDF("prefix", "load")
        )
        overflowing = prefix_counts.filter(col("load") > bucket_keys)
        if overflowing.isEmpty():
            break
        child_prefixes = array(2 * col("prefix"), 2 * col("prefix") + 1)
        directory = directory.join(overflowing, "prefix", "left").select(
            explode(child_prefixes).alias("prefix"),
            (col("local_depth") + col("load").isNotNull().cast("int")).alias(
                "local_depth"
            ),
        )
        depth += 1
    prefixes_per_bucket = F.pow(2, depth - col("local_depth")).cast("long")
    return directory.withColumns(
        {
            "bucket": col("prefix") - col("prefix") % prefixes_per_bucket,
            "global_depth": lit(depth),
            "key_bits": lit(key_bits),
        }
    )


def _build_insertions(df: DataFrame, key_counts: DataFrame) -> DataFrame:
    """Build the rows to shuffle to the writer tasks, pre-aggregating hot keys.

    A text whose key occurs once needs no comparison, so it can be nulled out before the shuffle.
    """
    hot_rows, cold_rows = KeyFilter(
        key_counts.filter(col("count") > _HOT_KEY_THRESHOLD), "key"
    ).split(df)
    combined = _combine_duplicates(hot_rows, "key").unionByName(cold_rows)
    flagged = KeyFilter(key_counts.filter(col("count") > 1), "key").mark(
        combined, "has_rival"
    )
    return flagged.withColumn("text", when(col("has_rival"), col("text"))).drop(
        "has_rival"
    )


def _combine_duplicates(df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate byte-identical texts into one row per group."""
    return df.groupBy(*group_cols, "text").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")
    )


def _hash_key(key_bits: int) -> Column:
    if not 1 <= key_bits <= KEY_BITS:
        raise ValueError(f"key_bits must be from 1 to {KEY_BITS}")
    return shiftrightunsigned(xxhash64("text"), 64 - key_bits).alias("key")


def _key_prefix(key_bits: int, depth: int) -> Column:
    return shiftright("key", key_bits - depth)
