"""Near-duplicate detection using b-bit MinHash.

1. A single pass computes each text's shingle set digest, packed signature and LSH band keys.
   Identical sets are deduplicated to one representative row for the remaining steps.
2. Sets that share a band key are candidates. Their 64-byte signatures select the pairs that may
   reach the threshold. The connected components of those pairs are called *neighbourhoods*.
3. Only texts in a neighbourhood are shuffled. Their links are then verified on the full sets.

Boilerplate shared by many texts produces an oversized bucket of dissimilar sets. Such a bucket is
split using the sets' rare shingles and their counts of common shingles, without losing any link.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    sort_array,
    struct,
    xxhash64,
)

from tallyloom.llm import minhash
from tallyloom.llm.arrays import Texts, chunk_bounds, split_text_batches
from tallyloom.llm.corpus import (
    ROW_KEY,
    KeyFilter,
    extract_doc_id,
    to_keyed_texts,
    materialize,
    select_kept_docs,
)
from tallyloom.llm.linking import MAX_BLOCK_MEMBERS, Regrouping, link_groups
from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import LookupTable
from tallyloom.parallelism import compact_output_partitions

SHINGLE_WORDS = 5
THRESHOLD = 0.8

# Small enough for a chunk's shingles to stay in the CPU cache across all permutations.
_SKETCH_CHUNK_BYTES = 512 * 1024
# Prevents floating-point error in a bound from excluding a pair exactly at the threshold.
_SIMILARITY_TOLERANCE = 1e-6
_SKETCHES_SCHEMA = (
    "doc_id long, row_key binary, bytes long, n_shingles long, digest binary, signature binary, "
    "bands array<long>"
)
_SHINGLES_SCHEMA = "row_key binary, bytes long, n_shingles long, shingle long"


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Group texts whose word shingle sets have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace, and A to Z are lowercased. Returns one row per row of
    ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the connected
    component), a ``kept`` flag, and ``row_key``. Links have no false positives, and the probability
    of missing a true link is less than one in a million.

    Texts are never truncated, and a text with too few words forms a single shingle. Null texts and
    texts without words are never linked. Null ids sort last. Rows with the same id and text get the
    same result; if linked texts share the smallest id, a hash breaks the tie for ``kept``. Empty
    input returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    banding = minhash.Banding.for_threshold(threshold)
    texts = to_keyed_texts(docs)
    sketch_fn = partial(_compute_sketches, width=shingle_words, banding=banding)
    sketches = materialize(texts.mapInArrow(sketch_fn, _SKETCHES_SCHEMA))
    distinct_sets = materialize(_deduplicate_shingle_sets(sketches))

    similarity_args = {"width": shingle_words, "threshold": Fraction(str(threshold))}

    def regroup_buckets(oversized: DataFrame, _: DataFrame) -> Regrouping:
        member_texts = _lookup_member_texts(oversized, texts).join(
            oversized, ROW_KEY, "left_semi"
        )
        return _by_rare_shingles(oversized, member_texts, **similarity_args)

    def regroup_neighbourhoods(
        oversized: DataFrame, member_payloads: DataFrame
    ) -> Regrouping:
        return _by_rare_shingles(
            oversized,
            member_payloads.withColumnRenamed("payload", "text"),
            **similarity_args,
        )

    signatures = distinct_sets.select(ROW_KEY, col("signature").alias("payload"))
    estimate_fn = partial(_compare_signatures, least=banding.min_estimate)
    candidate_links = link_groups(
        _explode_band_buckets(distinct_sets), signatures, estimate_fn, regroup_buckets
    )
    members = materialize(
        compact_output_partitions(
            _summarize_neighbourhoods(candidate_links, distinct_sets)
        )
    )
    payloads = _lookup_member_texts(members, texts).withColumnRenamed("text", "payload")
    verify_fn = partial(_compare_sets, **similarity_args)
    verified_links = link_groups(
        members, payloads, verify_fn, regroup_neighbourhoods, is_costly=True
    )
    components = connected_components(verified_links)

    root = coalesce("root", ROW_KEY)
    with_roots = LookupTable(components.toDF(ROW_KEY, "root"), [ROW_KEY]).join(
        distinct_sets, [ROW_KEY], "left"
    )
    duplicate_sets = with_roots.filter(col("root").isNotNull() | (col("rows") > 1))
    root_lookup = LookupTable(
        duplicate_sets.select("digest", root.alias("root")), ["digest"]
    )
    return root_lookup.join(sketches, [ROW_KEY], "left").select(
        "doc_id",
        "n_shingles",
        extract_doc_id(root).alias("component_id"),
        (root == col(ROW_KEY)).alias("kept"),
        ROW_KEY,
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`find_near_duplicates`."""
    return select_kept_docs(docs, find_near_duplicates(docs, shingle_words, threshold))


def minhash_cluster_key(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return a cluster key that two texts share with probability equal to their similarity.

    Needs no shuffle, and can also group texts below the duplicate threshold. Texts without words
    get 0.
    """

    @arrow_udf("long")
    def min_shingle_hash(texts: pa.Array) -> pa.Array:
        min_hashes = np.zeros(len(texts), np.int64)
        for bounds in chunk_bounds(texts, _SKETCH_CHUNK_BYTES):
            min_hashes[bounds] = minhash.min_shingle_hashes(
                texts[bounds], shingle_words
            )
        return pa.array(min_hashes)

    return min_shingle_hash(text.cast("string"))


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    by_digest = sketches.dropna(subset="digest").groupBy("digest")
    return by_digest.agg(
        F.min(ROW_KEY).alias(ROW_KEY),
        count("*").alias("rows"),
        F.max("bytes").alias("bytes"),
        *[any_value(name).alias(name) for name in ("signature", "bands")],
    )


def _explode_band_buckets(distinct_sets: DataFrame) -> DataFrame:
    signature_bytes = lit(minhash.NUM_PERMUTATIONS * minhash.BITS_PER_HASH // 8).alias(
        "bytes"
    )
    return distinct_sets.select(
        ROW_KEY, signature_bytes, explode("bands").alias("group")
    )


def _summarize_neighbourhoods(links: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    member_key = explode(array("node", "root")).alias(ROW_KEY)
    members = connected_components(links).select(
        xxhash64("root").alias("group"), member_key
    )
    combined = members.unionByName(
        distinct_sets.select(ROW_KEY, "bytes"), allowMissingColumns=True
    )
    agg_exprs = [F.max(name).alias(name) for name in ("group", "bytes")]
    return combined.groupBy(ROW_KEY).agg(*agg_exprs).dropna()


def _lookup_member_texts(members: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one text row per member. The key filter may also let some non-members through."""
    candidates = KeyFilter(members, ROW_KEY).candidates(texts.select(ROW_KEY, "text"))
    return candidates.dropDuplicates([ROW_KEY])


def _by_rare_shingles(
    members: DataFrame, texts: DataFrame, width: int, threshold: Fraction
) -> Regrouping:
    """Split groups into smaller ones while preserving the connectivity of their similar pairs.

    The few sets containing a given rare shingle form a group. If two sets share no rare shingle,
    their intersection is at most the smaller of their common shingle counts, and their remaining
    shingles only add to the union. To be similar, one of them must therefore be mostly
    *boilerplate*: similar to a set with the same common shingles and an equally large but disjoint
    remainder.

    Boilerplate sets with the same common shingles are all similar to each other, and the one with
    the smallest remainder is at least as similar to any other set. Only these leaders are compared
    with each other and with the remaining sets.

    ``texts`` must contain exactly one row per member and no other rows.
    """
    shingles = materialize(
        texts.mapInArrow(partial(_explode_shingles, width=width), _SHINGLES_SCHEMA)
    )
    shingle_counts = shingles.groupBy("shingle").count().filter(col("count") > 1)
    shared = LookupTable(compact_output_partitions(shingle_counts), ["shingle"]).join(
        shingles, [ROW_KEY]
    )
    is_rare = col("count") <= MAX_BLOCK_MEMBERS.of(members.sparkSession)

    posting_list = sort_array(collect_list(struct(ROW_KEY, "bytes"))).alias("holders")
    rare_groups = (
        shared.filter(is_rare)
        .groupBy("shingle")
        .agg(posting_list)
        .select("holders")
        .distinct()
    )
    n_common = col("common")
    n_shingles = col("n_shingles")
    common_stats = shared.filter(~is_rare).groupBy(ROW_KEY, "bytes", "n_shingles")
    common_stats = common_stats.agg(
        count("*").alias("common"), bit_xor("shingle").alias("common_part")
    )

    def may_match(other_remainder: Column) -> Column:
        return (
            n_common
            >= (n_shingles + other_remainder) * float(threshold) - _SIMILARITY_TOLERANCE
        )

    candidates = materialize(
        compact_output_partitions(
            members.join(common_stats.filter(may_match(lit(0))), ROW_KEY)
        )
    )
    is_boilerplate = may_match(n_shingles - n_common)
    member_cols = ["group", ROW_KEY, "bytes"]
    leader = F.min(
        struct((n_shingles - n_common).alias("rest"), ROW_KEY, "bytes")
    ).alias("barest")
    leaders = (
        candidates.filter(is_boilerplate).groupBy("group", "common_part").agg(leader)
    )
    min_remainders = leaders.groupBy("group").agg(
        F.min("barest.rest").alias("least_rest")
    )
    others = LookupTable(compact_output_partitions(min_remainders), ["group"]).join(
        candidates.filter(~is_boilerplate), [ROW_KEY]
    )
    boilerplate_groups = (
        candidates.filter(is_boilerplate)
        .select("common_part", ROW_KEY, "bytes")
        .distinct()
    )
    groups = (
        leaders.select("group", "barest.*")
        .select(member_cols)
        .union(boilerplate_groups)
        .union(rare_groups.select(xxhash64("holders"), inline("holders")))
    )
    followers = others.filter(may_match(col("least_rest"))).select(member_cols)
    return Regrouping(materialize(compact_output_partitions(groups)), followers)


def _explode_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches):
        sets = minhash.shingle_sets(chunk["text"], width)
        sizes = np.array([len(shingles) for shingles in sets])
        row_indices = np.repeat(np.arange(len(sets)), sizes)
        yield pa.record_batch(
            {
                ROW_KEY: chunk[ROW_KEY].take(row_indices),
                "bytes": np.diff(Texts.of(chunk["text"]).offsets)[row_indices],
                "n_shingles": sizes[row_indices],
                "shingle": np.concatenate(sets).view(np.int64),
            }
        )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], width: int, banding: minhash.Banding
) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches, _SKETCH_CHUNK_BYTES):
        sets = minhash.shingle_sets(chunk["text"], width)
        sizes = np.array([len(shingles) for shingles in sets])
        # Empty sets are sketched with a placeholder and get a null digest, so they stay unlinked.
        min_hashes = minhash.compute_minhashes(
            [s if len(s) else np.zeros(1, np.uint64) for s in sets]
        )
        band_keys = minhash.band_keys(min_hashes, banding).ravel()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                ROW_KEY: chunk[ROW_KEY],
                "bytes": np.diff(Texts.of(chunk["text"]).offsets),
                "n_shingles": sizes,
                "digest": pa.array(
                    list(map(xxhash.xxh3_128_digest, sets)), mask=sizes == 0
                ),
                "signature": [
                    row.tobytes() for row in minhash.pack_signatures(min_hashes)
                ],
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(sets) + 1) * banding.bands, band_keys
                ),
            }
        )


def _compare_signatures(payloads: pa.Array, least: float) -> Callable:
    signatures = Texts.of(payloads).data.view(np.uint64).reshape(len(payloads), -1)

    def may_be_similar(left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        pair = signatures.take(left_rows, axis=0), signatures.take(right_rows, axis=0)
        return minhash.estimate_similarity(*pair) >= least

    return may_be_similar


def _compare_sets(texts: pa.Array, width: int, threshold: Fraction) -> Callable:
    chunks = (texts[bounds] for bounds in chunk_bounds(texts, _SKETCH_CHUNK_BYTES))
    sets = [
        shingles for chunk in chunks for shingles in minhash.shingle_sets(chunk, width)
    ]
    numerator, denominator = threshold.as_integer_ratio()

    def is_similar(left_row: int, right_row: int) -> bool:
        small, large = sorted((sets[left_row], sets[right_row]), key=len)
        if denominator * len(small) < numerator * len(large):
            return False
        overlap = int(
            np.count_nonzero(
                large.take(large.searchsorted(small), mode="clip") == small
            )
        )
        return denominator * overlap >= numerator * (len(small) + len(large) - overlap)

    def are_similar(left_rows: np.ndarray, right_rows: np.ndarray) -> np.ndarray:
        return np.fromiter(
            map(is_similar, left_rows.tolist(), right_rows.tolist()),
            bool,
            len(left_rows),
        )

    return are_similar
