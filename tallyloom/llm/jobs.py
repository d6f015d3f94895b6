"""Jobs that run each operator on the tables in a data folder and return per-document metrics.

Large outputs are replaced by digests so that two runs, or two copies of a corpus, can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    sha2,
    size,
    struct,
    transform,
    try_sum,
)

from tallyloom.llm.corpus import materialize
from tallyloom.llm.decontamination import find_contamination
from tallyloom.llm.exact_dedup import find_exact_duplicates
from tallyloom.llm.language_id import LanguageModel, identify_languages
from tallyloom.llm.near_dedup import find_near_duplicates
from tallyloom.llm.packing import pack_documents
from tallyloom.llm.repeated_spans import remove_repeated_spans
from tallyloom.llm.secret_scan import ENTROPY, SECRET_PATTERNS, scan_secrets
from tallyloom.llm.sharding import SlotMapStore, assign_shards
from tallyloom.llm.token_files import TokenFiles
from tallyloom.llm.toxicity import ToxicityModel, score_toxicity
from tallyloom.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from tallyloom.llm.vector_codes import VectorForest
from tallyloom.operators.joins import LookupTable
from tallyloom.parallelism import repartition_small_input
from tallyloom.sources.scratch import create_scratch_folder

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_in_fold(fold: int, folds: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(fold)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every 200-byte span that repeats in the corpus, and report removals per document."""
    return remove_repeated_spans(
        repartition_small_input(read_corpus_table(spark, data_dir))
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out a quarter of the documents from training."""
    docs = read_corpus_table(spark, data_dir)
    held_out = _is_in_fold(2, folds=4)
    predictions = identify_languages(
        repartition_small_input(docs), LanguageModel.fit(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_stream(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the corpus as bit-packed token files, and read back each document's offset and length."""
    files = TokenFiles.write(
        read_corpus_table(spark, data_dir), out_dir or create_scratch_folder(spark)
    )
    checksum = crc32("ids").alias("ids_crc32")
    return files.documents().select("doc_id", "start", "n_tokens", checksum)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, with no source or text repeated in a sequence."""
    return pack_documents(repartition_small_input(read_corpus_table(spark, data_dir)))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the most specific rule that matches its URL."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in each document."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("spans", lambda span: span.kind == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(formatted, ",")

    pattern_spans = F.filter("spans", lambda span: span.kind != ENTROPY)
    return scan_secrets(
        repartition_small_input(read_corpus_table(spark, data_dir))
    ).select(
        "doc_id",
        *[count_spans(pattern.kind) for pattern in SECRET_PATTERNS],
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Balance the corpus over 16 shards by bytes. ``slot`` is a document's position in its shard."""
    store = SlotMapStore(spark, out_dir or create_scratch_folder(spark))
    return assign_shards(read_corpus_table(spark, data_dir), store).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        "map_version",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the documents that share 80% of their four-word shingles."""
    groups = find_near_duplicates(
        repartition_small_input(read_corpus_table(spark, data_dir)), shingle_words=4
    )
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and the benchmark items they match."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, t) for t in ("documents", "benchmark")
    )
    return find_contamination(repartition_small_input(docs), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the latest one (largest ``doc_id``) with identical text."""
    groups = find_exact_duplicates(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize each embedding to four bytes, and report the error per vector and per label."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    forest = VectorForest(embeddings, carried=["label"])
    codebooks = forest.train()
    # Wrap the label in a struct to make the join key null-safe.
    codes = materialize(forest.encode(codebooks)).withColumn("group", struct("label"))
    label_errors = codes.groupBy("group").agg(try_sum("error").alias("label_error"))
    return (
        LookupTable(label_errors, ["group"])
        .join(codes, ["vec_id"])
        .select(
            "vec_id",
            lower(F.hex("code")).alias("code"),
            "error",
            "label_error",
            lit(codebooks.sha256()).alias("codebooks_sha256"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a fifth of the labels from training."""
    docs = repartition_small_input(read_corpus_table(spark, data_dir))
    held_out = _is_in_fold(0, folds=5)
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(docs, ToxicityModel.fit(docs, train_labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
