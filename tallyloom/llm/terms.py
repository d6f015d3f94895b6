"""Extract terms from texts and score their association with a label.

A term is a lowercased word, or the stem of a longer word: its first five characters plus ``*``.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    least,
    lit,
    log,
    try_divide,
    zeroifnull,
)

from tallyloom.llm import minhash
from tallyloom.llm.arrays import sliding_uint64_view, splitmix64, split_text_batches
from tallyloom.llm.words import PUNCTUATION_SPLIT_TABLE, Words

STEM_CHARS = 5

_WIDE_PUNCTUATION = r"[^\x00-\x7f\pL\pM\pN]"
_PREFIX_HASH_BITS = 18
_COUNTS_SCHEMA = (
    "term string, is_repeated boolean, texts long, positives double, witnesses long"
)


class TermBags(NamedTuple):
    """Sparse term counts for a batch: ``terms[codes[i]]`` occurs ``counts[i]`` times in ``rows[i]``."""

    terms: pa.Array
    rows: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    n_words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: Sequence[str] | None = None) -> "TermBags":
        """Count the terms in each text. Words are runs of letters and digits; null text has none.

        If ``vocabulary`` is given, most other terms are filtered out early, which is much faster.
        """
        normalized = pc.utf8_lower(
            pc.replace_substring_regex(texts, _WIDE_PUNCTUATION, " ")
        )
        words = Words.of(normalized, PUNCTUATION_SPLIT_TABLE)
        n_words = np.diff(words.offsets)
        tokens = words.to_arrow().view(pa.string())
        row_keys = np.repeat(np.arange(len(texts)) << 32, n_words)
        if vocabulary is not None:
            prefix_filter = np.zeros(1 << _PREFIX_HASH_BITS, bool)
            prefix_filter[
                _hash_word_prefixes(
                    Words.of(pa.array(vocabulary, pa.string()), PUNCTUATION_SPLIT_TABLE)
                )
            ] = True
            candidate_idx = np.flatnonzero(prefix_filter[_hash_word_prefixes(words)])
            tokens = tokens.take(candidate_idx)
            row_keys = row_keys[candidate_idx]

        encoded = tokens.dictionary_encode()
        distinct_words = encoded.dictionary
        word_codes = encoded.indices.to_numpy()
        is_long = pc.utf8_length(distinct_words).to_numpy() > STEM_CHARS
        prefixes = pc.utf8_slice_codeunits(
            distinct_words.filter(is_long), 0, STEM_CHARS
        )
        stems = pc.binary_join_element_wise(prefixes, "*", "").dictionary_encode()
        stem_codes = np.zeros(len(distinct_words), np.int64)
        stem_codes[is_long] = len(distinct_words) + stems.indices.to_numpy()

        has_stem = is_long[word_codes]
        row_term_keys = [
            row_keys | word_codes,
            row_keys[has_stem] | stem_codes[word_codes[has_stem]],
        ]
        pairs, counts = np.unique(np.concatenate(row_term_keys), return_counts=True)
        terms = pa.concat_arrays([distinct_words, stems.dictionary])
        return cls(terms, pairs >> 32, pairs & 0xFFFFFFFF, counts, n_words)

    def find(self, terms: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, index into ``terms`` and count for each given term found in each text."""
        term_idx = (
            pc.index_in(self.terms, pa.array(terms, pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        match_idx = np.flatnonzero((term_idx >= 0)[self.codes])
        return (
            self.rows[match_idx],
            term_idx[self.codes[match_idx]],
            self.counts[match_idx],
        )


def compute_term_evidence(texts_df: DataFrame, base_rate: float) -> DataFrame:
    """Score how strongly each term predicts the label, given ``text`` and ``positive`` (0 to 1).

    Returns one row for the texts that contain a ``term`` and one for those where it ``is_repeated``,
    each only if its positive rate exceeds ``base_rate``. ``precision`` is that rate, and
    ``evidence`` is its log-likelihood ratio against the base rate.

    Near-duplicates must not count as independent observations. Each positive text therefore sets
    one of 64 bits based on its minimum shingle hash, and a term's support (``witnesses``) is the
    number of distinct bits set by its texts.
    """
    counts_df = texts_df.select("text", "positive").mapInArrow(
        _count_terms, _COUNTS_SCHEMA
    )
    totals_df = counts_df.groupBy("term", "is_repeated").agg(
        least(F.round(F.sum("positives") / F.sum("texts"), 9), lit(1.0)).alias(
            "precision"
        ),
        bit_count(bit_or("witnesses")).alias("witnesses"),
    )

    def kl_term(observed: Column, expected: float) -> Column:
        return zeroifnull(observed * log(try_divide(observed, lit(expected))))

    precision = col("precision")
    divergence = kl_term(precision, base_rate) + kl_term(1 - precision, 1 - base_rate)
    predictive_df = totals_df.filter((precision > base_rate) & (col("witnesses") > 0))
    evidence = try_divide(col("witnesses") * divergence, precision)
    return predictive_df.select(
        "term", "is_repeated", "precision", evidence.alias("evidence")
    )


def _hash_word_prefixes(words: Words) -> np.ndarray:
    """Hash the leading bytes of each word, so that a word and its stem get the same hash."""
    unused_bits = 64 - 8 * np.minimum(words.ends - words.starts, STEM_CHARS)
    prefix_bytes = sliding_uint64_view(words.texts.data)[
        words.starts
    ] << unused_bits.view(np.uint64)
    return (splitmix64(prefix_bytes) >> np.uint64(64 - _PREFIX_HASH_BITS)).view(
        np.int64
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches):
        bags, labels = TermBags.of(chunk["text"]), chunk["positive"].to_numpy()
        is_positive = labels >= 0.5
        bits = np.zeros(len(chunk), np.int64)
        bits[is_positive] = 1 << (
            minhash.min_shingle_hashes(chunk["text"].filter(is_positive)) & 63
        )
        for is_repeated in (False, True):
            rows, codes = (
                array[bags.counts > is_repeated] for array in (bags.rows, bags.codes)
            )
            doc_freqs = np.bincount(codes)
            support_bitmaps = np.zeros(len(bags.terms), np.int64)
            np.bitwise_or.at(
                support_bitmaps, codes[is_positive[rows]], bits[rows[is_positive[rows]]]
            )
            present_codes = np.flatnonzero(doc_freqs)
            yield pa.record_batch(
                {
                    "term": bags.terms.take(present_codes),
                    "is_repeated": np.full(len(present_codes), is_repeated),
                    "texts": doc_freqs[present_codes],
                    "positives": np.bincount(codes, labels[rows])[present_codes].astype(
                        float
                    ),
                    "witnesses": support_bitmaps[present_codes],
                }
            )
