"""Exact deduplication using an extendible hash index."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2

from tallyloom.llm.corpus import to_keyed_texts, select_kept_docs
from tallyloom.llm.hash_index import BUCKET_KEYS, KEY_BITS, HashIndex
from tallyloom.sources.scratch import create_scratch_folder


def find_exact_duplicates(
    docs: DataFrame,
    index_dir: str | None = None,
    bucket_keys: int = BUCKET_KEYS,
    key_bits: int = KEY_BITS,
) -> DataFrame:
    """Group byte-identical texts and flag the largest ``doc_id`` in each group as kept.

    Returns one row per row of ``docs``: ``doc_id``, ``row_key``, ``text_sha256``, ``keep_id``,
    ``group_size`` and ``kept``. The index is written to ``index_dir`` (default: a scratch folder).

    Null texts are treated as empty, and texts are compared in full regardless of length. A null id
    sorts lowest. Duplicate rows all count towards ``group_size`` and get the same result. Empty
    input returns no rows.
    """
    texts = to_keyed_texts(docs)
    index_dir = index_dir or create_scratch_folder(docs.sparkSession)
    index = HashIndex.build(texts, index_dir, bucket_keys, key_bits)
    matches = index.look_up(texts.withColumn("text_sha256", sha2("text", 256)))
    return matches.withColumn("kept", col("doc_id").eqNullSafe(col("keep_id")))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one row per distinct text, preserving all columns."""
    return select_kept_docs(docs, find_exact_duplicates(docs))
