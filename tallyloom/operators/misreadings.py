"""Fuzzy matching of names at edit distance 1, without pairwise comparison."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    arrays_zip,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    explode_outer,
    flatten,
    length,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    substring,
    transform,
    xxhash64,
)

from tallyloom.functions.evaluation import let
from tallyloom.parallelism import repartition_for_fan_out

_BLOCK_CHARS = 64


def find_single_edit_edges(df: DataFrame, name_col: str, id_col: str) -> DataFrame:
    """Return edges between distinct names that differ by one insertion, deletion or substitution.

    All names that match a wildcard template, such as ``pad?ria``, are one edit apart. Each gets an
    edge only to the ``smallest`` id among them, which yields the same connected components as
    emitting every pair. ``df`` should be materialized.
    """
    templates = repartition_for_fan_out(df.select(name_col, id_col)).select(
        id_col, explode_outer(_wildcard_hashes(col(name_col))).alias("template")
    )
    # The alphabet size bounds the number of names per template, and nearly all have just one.
    by_template = templates.groupBy(xxhash64("template"), "template.head")
    ids_per_template = by_template.agg(collect_list(id_col).alias("labels"))
    edges = ids_per_template.filter(size("labels") > 1).select(
        explode("labels").alias(id_col), array_min("labels").alias("smallest")
    )
    return edges.filter(col(id_col) != col("smallest"))


def _wildcard_hashes(name: Column) -> Column:
    """Return (prefix, suffix) hashes for a wildcard at each character and each insertion point."""

    def build_templates(prefixes: Column, suffixes: Column) -> Column:
        def zip_with_gap(gap_width: int) -> Column:
            count = size(prefixes) - gap_width
            slices = F.slice(prefixes, 1, count), F.slice(
                suffixes, 1 + gap_width, count
            )
            return arrays_zip(slices[0].alias("head"), slices[1].alias("tail"))

        return concat(zip_with_gap(0), zip_with_gap(1))

    affix_hashes = array(_prefix_hashes(name), reverse(_prefix_hashes(reverse(name))))
    return let(affix_hashes, lambda hashes: build_templates(hashes[0], hashes[1]))


def _prefix_hashes(text: Column) -> Column:
    """Return the hash of every prefix, from the empty string to the full text.

    Each block of characters is chained onto the hash of the preceding text, which avoids
    extracting long prefixes from very long strings.
    """

    def append_block_hashes(acc: Column, block: Column) -> Column:
        lengths = sequence(lit(1), length(block))
        previous_hash = element_at(element_at(acc, -1), -1)
        block_hashes = transform(
            lengths, lambda n: xxhash64(previous_hash, substring(block, 1, n))
        )
        return concat(acc, array(block_hashes))

    blocks = regexp_extract_all(text, lit(f"(?s).{{1,{_BLOCK_CHARS}}}"), 0)
    return flatten(
        aggregate(blocks, array(array(lit(0).cast("long"))), append_block_hashes)
    )
