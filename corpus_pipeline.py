"""Pipeline that filters, deduplicates and packs raw documents into training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All
but the last only filter rows and preserve the schema, so stages can be skipped or run on their own.
Every stage handles nulls in any column, texts of any length and duplicate rows, and returns an
empty result for empty input. The last stage returns the token placements; :func:`write_sequences`
also writes the sequences themselves.
"""

import argparse
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyloom.llm.arrays import CHUNK_BYTES
from tallyloom.llm.corpus import materialize
from tallyloom.llm.decontamination import decontaminate
from tallyloom.llm.exact_dedup import drop_exact_duplicates
from tallyloom.llm.jobs import read_corpus_table
from tallyloom.llm.language_id import LanguageModel, filter_identified_docs
from tallyloom.llm.near_dedup import drop_near_duplicates, minhash_cluster_key
from tallyloom.llm.packing import assemble_sequences, pack_documents
from tallyloom.llm.token_files import TokenFiles
from tallyloom.parallelism import repartition_small_input
from tallyloom.session import build_session
from tallyloom.settings import overridden

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _get_arrow_batch_bytes(spark: SparkSession) -> str:
    """Return the session's Arrow batch size limit, or a small default if it is not set.

    Python workers are reused across stages and retain the memory used by their largest batch.
    """
    return spark.conf.get(_BATCH_SETTING, None) or str(2 * CHUNK_BYTES)


def _limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager:
    return overridden(spark, {_BATCH_SETTING: _get_arrow_batch_bytes(spark)})


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, have no letters, or are not mostly in one of the corpus languages.

    The language model is trained on the rows that have a ``lang``. If there is no training data,
    all rows are kept.

    The filter is evaluated lazily, so calling this stage on its own leaves the Arrow batch size
    limit set on the session; :func:`run` restores the previous setting.
    """
    spark.conf.set(_BATCH_SETTING, _get_arrow_batch_bytes(spark))
    model = LanguageModel.fit(docs)
    return (
        filter_identified_docs(repartition_small_input(docs), model)
        if model.languages
        else docs
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the largest id. Null and empty texts are treated as equal."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% five-word shingle overlap), keeping the smallest id per cluster.

    Texts without words never match and are kept. Identical rows are reduced to one.
    """
    with _limit_arrow_batch_size(spark):
        return drop_near_duplicates(repartition_small_input(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that overlaps the benchmark, since nearby text may leak the answer.

    Texts without words are kept. Duplicate rows are either all kept or all dropped.
    """
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    with _limit_arrow_batch_size(spark):
        return decontaminate(repartition_small_input(docs), benchmark, max_coverage=0.0)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences. A null or empty text yields only its end-of-text token.

    Duplicates have already been removed, so the clusters to keep apart are texts sharing a passage.
    """
    with _limit_arrow_batch_size(spark):
        return pack_documents(
            repartition_small_input(docs), cluster=minhash_cluster_key(col("text"))
        )


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    return _apply_stages(STAGES, read_corpus_table(spark, sf_dir), sf_dir)


def write_sequences(spark: SparkSession, sf_dir: str, out_dir: str) -> None:
    """Run all stages and store ``placements``, ``tokens`` and ``sequences`` in a new folder."""
    docs = _apply_stages(STAGES[:-1], read_corpus_table(spark, sf_dir), sf_dir)
    placements = _apply_stages(STAGES[-1:], docs, sf_dir)
    placements.write.parquet(f"{out_dir}/placements")
    token_files = TokenFiles.write(docs, f"{out_dir}/tokens")
    assemble_sequences(placements, token_files.documents()).write.parquet(
        f"{out_dir}/sequences"
    )


def _apply_stages(stages: Sequence[tuple], docs: DataFrame, sf_dir: str) -> DataFrame:
    spark = docs.sparkSession
    with _limit_arrow_batch_size(spark):
        for _, stage in stages:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=write_sequences.__doc__)
    parser.add_argument(
        "data", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="new folder for the results")
    arguments = parser.parse_args()
    write_sequences(build_session(), arguments.data, arguments.out)
