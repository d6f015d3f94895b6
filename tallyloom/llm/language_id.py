"""Language identification with a byte-level recurrent network.

The network is trained on a bounded sample and serialised with the tasks, so prediction needs no
shuffle. It processes each full text in both directions, in bounded memory. In addition to the
languages, it learns a catch-all label from synthetic noise in many scripts.
"""

from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    col,
    create_map,
    greatest,
    length,
    lit,
    pmod,
    row_number,
    shiftrightunsigned,
    struct,
    substring,
    xxhash64,
)

from tallyloom.llm import gru
from tallyloom.llm.arrays import (
    Texts,
    chunk_bounds,
    lengths_to_offsets,
    find_segment_ids,
    ragged_indices,
    split_text_batches,
)

UNDETERMINED = "und"
MIN_SCORE = 0.5

_SNIPPET_BYTES = 48
_SNIPPETS_PER_BATCH = 96

# Inclusive code point ranges for Greek, Cyrillic, Armenian, Hebrew, Arabic, the scripts from
# Devanagari to Thai, Georgian, Kana, Han and Hangul.
_NON_LATIN_RANGES = (
    (0x03B1, 0x03C9),
    (0x0430, 0x044F),
    (0x0561, 0x0586),
    (0x05D0, 0x05EA),
    (0x0627, 0x064A),
    (0x0905, 0x0E2E),
    (0x10D0, 0x10F0),
    (0x3041, 0x30FA),
    (0x4E00, 0x9FFF),
    (0xAC00, 0xD7A3),
)
_NOISE_TEXTS = 600


class TrainingConfig(NamedTuple):
    """Sampling and training hyperparameters.

    At most ``sample_rows`` labelled rows are sampled, with an equal quota per language. Each gives
    an excerpt of at most ``excerpt_chars`` from a random offset. ``hidden`` is the hidden state size
    per direction; increase it and ``steps`` for more than a handful of languages.
    """

    sample_rows: int = 4000
    excerpt_chars: int = 512
    hidden: int = 8
    steps: int = 300
    learning_rate: float = 0.05
    seed: int = 0


class LanguageModel(NamedTuple):
    languages: tuple[str, ...]
    network: gru.Network

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
    ) -> "LanguageModel":
        """Train on ``text`` and ``lang``, skipping rows with no language or no letters.

        The result does not depend on partitioning or duplicate rows. If no rows are usable, the
        model has no languages and labels every text as undetermined.
        """
        sample = _sample_excerpts(labelled_df, config)
        rng = np.random.default_rng(config.seed)
        network = gru.init_network(config.hidden, len(sample) + 1, rng)
        if sample:
            learning_rates = np.linspace(
                config.learning_rate, 0, config.steps, endpoint=False
            ).tolist()
            batches = _generate_training_batches(
                [*sample.values(), _generate_noise_texts(rng)], rng
            )
            network = gru.train(network, batches, learning_rates)
        return cls(tuple(sample), network)

    def predict(self, text: Column) -> Column:
        """Return a struct of ``lang_pred`` and ``score``, its mean probability over all bytes.

        Null texts and texts without letters get ``und`` with score 0. Ties go to the language that
        sorts first. A text in an unknown language gets the most likely known one, with a low score.
        """

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            totals = np.zeros((len(texts), len(self.network.bias)))
            for chunk_slice in chunk_bounds(texts):
                totals[chunk_slice] = self._totals(Texts.of(texts[chunk_slice]))
            mean_probs = totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)
            mean_probs[:, -1] = 0
            has_letter = _has_letter(texts)
            names = self._names(
                np.where(has_letter, mean_probs.argmax(axis=1), len(self.languages))
            )
            scores = has_letter * mean_probs.max(axis=1)
            return pa.StructArray.from_arrays(
                [names, pa.array(scores)], ["lang_pred", "score"]
            )

        return predict_language(text.cast("string"))

    def spans(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, start, end, lang)`` for each maximal run of bytes with the same label.

        The spans show where a text switches language, with ``und`` for unrecognised content. Null
        and empty texts produce no rows.
        """

        def extract_spans(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in split_text_batches(batches):
                texts = Texts.of(chunk["text"])
                label_chunks = [probs.argmax(axis=0) for probs in self._read(texts)]
                labels = np.concatenate([np.zeros(0, np.int64), *label_chunks])
                row_indices, positions = ragged_indices(np.diff(texts.offsets))
                span_starts = np.flatnonzero(
                    (positions == 0) | (np.diff(labels, prepend=-1) != 0)
                )
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"].take(row_indices[span_starts]),
                        "start": positions[span_starts],
                        "end": positions[span_starts]
                        + np.diff(span_starts, append=len(labels)),
                        "lang": self._names(labels[span_starts]),
                    }
                )

        texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
        return texts.mapInArrow(
            extract_spans, "doc_id long, start long, end long, lang string"
        )

    def _read(self, texts: Texts) -> Iterator[np.ndarray]:
        """Yield probabilities of shape ``(label, byte)`` for consecutive chunks of bytes."""
        stream = np.insert(texts.data.astype(np.int16), texts.offsets[1:], gru.PADDING)
        for probs in gru.predict_probabilities(self.network, stream):
            consumed, stream = np.split(stream, [probs.shape[1]])
            if (is_byte := consumed != gru.PADDING).any():
                yield probs.compress(is_byte, axis=1)

    def _totals(self, texts: Texts) -> np.ndarray:
        """Sum the per-byte probabilities for each text and label."""
        totals = np.zeros((len(texts.offsets) - 1, len(self.network.bias)))
        offset = 0
        for probs in self._read(texts):
            starts = np.unique(texts.offsets.clip(offset, offset + probs.shape[1]))[:-1]
            sums = np.add.reduceat(probs, starts - offset, axis=1)
            totals[find_segment_ids(texts.offsets, starts)] += sums.T
            offset += probs.shape[1]
        return totals

    def _names(self, labels: np.ndarray) -> pa.Array:
        return pa.array([*self.languages, UNDETERMINED]).take(labels)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict ``(doc_id, lang_pred, score)`` from ``text`` alone for each row, including duplicates.

    See :meth:`LanguageModel.predict` for edge cases and ties. Empty input produces no rows.
    """
    predictions = docs.select("doc_id", model.predict(col("text")).alias("prediction"))
    return predictions.select("doc_id", "prediction.*")


def filter_identified_docs(
    docs: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose text scores at least ``min_score`` for one of the model's languages.

    All columns are preserved. Duplicate rows are kept or dropped together, and empty input produces
    no rows.
    """
    scored_df = docs.select(
        struct("*").alias("row"), model.predict(col("text")).alias("found")
    )
    is_confident = (col("found.lang_pred") != UNDETERMINED) & (
        col("found.score") >= min_score
    )
    return scored_df.filter(is_confident).select("row.*")


def _sample_excerpts(
    labelled_df: DataFrame, config: TrainingConfig
) -> dict[str, list[str]]:
    """Return excerpts by language, sampled from the distinct texts with the smallest hashes."""
    rows = labelled_df.select(
        col("lang").cast("string"), col("text").cast("string")
    ).dropna()
    rows = rows.filter(col("text").rlike(r"\p{L}"))
    rows = rows.withColumn(
        "lot", shiftrightunsigned(xxhash64("text", lit(config.seed)), 1)
    )
    language_counts = rows.groupBy("lang").agg(approx_count_distinct("lot"))
    counts = language_counts.limit(config.sample_rows + 1).collect()
    if not counts:
        return {}
    if len(counts) > config.sample_rows:
        raise ValueError("there are more languages than sample_rows")
    quota = config.sample_rows // len(counts)

    # Pre-sample to about twice the quota so a dominant language does not skew one window partition.
    fractions = [
        lit(item) for lang, count in counts for item in (lang, (2 * quota + 20) / count)
    ]
    presampled = rows.filter(col("lot") / 2.0**63 < create_map(fractions)[col("lang")])
    num_starts = greatest(length("text") - config.excerpt_chars + 1, lit(1))
    start = (pmod("lot", num_starts) + 1).cast("int")
    excerpt = substring("text", start, config.excerpt_chars).alias("excerpt")
    rank = row_number().over(Window.partitionBy("lang").orderBy("lot", "excerpt"))
    ranked = (
        presampled.select("lang", "lot", excerpt).distinct().withColumn("place", rank)
    )
    sampled = sorted(ranked.filter(col("place") <= quota).collect())
    return {
        lang: [row.excerpt for row in group]
        for lang, group in groupby(sampled, lambda r: r.lang)
    }


def _generate_noise_texts(rng: np.random.Generator) -> list[str]:
    """Generate texts of random words, some with repeated letters. Half use the Latin script."""

    def generate_text(first: int, last: int) -> str:
        letters = rng.integers(first, last + 1, 100)
        letters = letters.repeat(rng.integers(1, rng.choice([2, 2, 5]), len(letters)))
        word_ends = rng.integers(2, 10, len(letters)).cumsum()
        return "".join(
            map(chr, np.insert(letters, word_ends[word_ends < len(letters)], ord(" ")))
        )

    scripts = [*_NON_LATIN_RANGES, *[(ord("a"), ord("z"))] * len(_NON_LATIN_RANGES)]
    return [generate_text(*scripts[i % len(scripts)]) for i in range(_NOISE_TEXTS)]


def _generate_training_batches(
    excerpts: list[list[str]], rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield ``(symbols, labels)`` batches indefinitely, with one label per symbol.

    Some snippets are truncated to simulate short texts. Some switch language midway, which trains
    the network to label individual positions rather than whole sequences.
    """
    texts = Texts.of(pa.array([excerpt for group in excerpts for excerpt in group]))
    label_offsets = lengths_to_offsets([len(group) for group in excerpts])
    positions = np.arange(_SNIPPET_BYTES)[:, None]

    def sample_snippets() -> tuple[np.ndarray, np.ndarray]:
        labels = rng.integers(len(excerpts), size=_SNIPPETS_PER_BATCH)
        text_indices = rng.integers(label_offsets[labels], label_offsets[labels + 1])
        starts = texts.offsets[text_indices]
        ends = texts.offsets[text_indices + 1]
        starts = rng.integers(starts, np.maximum(ends - _SNIPPET_BYTES, starts) + 1)
        return _to_padded_symbols(texts.data, starts, ends, _SNIPPET_BYTES), labels

    def sample_suffix_mask(fraction: float) -> np.ndarray:
        return positions >= rng.integers(
            2, _SNIPPET_BYTES / fraction, _SNIPPETS_PER_BATCH
        )

    while True:
        switch_mask = sample_suffix_mask(0.1)
        symbols, labels = (
            np.where(switch_mask, *pair)
            for pair in zip(sample_snippets(), sample_snippets(), strict=True)
        )
        yield np.where(sample_suffix_mask(0.25), gru.PADDING, symbols), labels


def _to_padded_symbols(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, steps: int
) -> np.ndarray:
    positions = starts + np.arange(steps)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.int16(gru.PADDING)
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    matches = pc.match_substring_regex(texts, r"\p{L}").fill_null(False)
    return matches.to_numpy(zero_copy_only=False)
