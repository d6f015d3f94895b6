"""Benchmark decontamination: remove benchmark passages from training text.

The benchmark items are compiled into a broadcast suffix automaton, so the corpus is scanned
without a shuffle. A benchmark that is too large for one automaton is applied in several passes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_union,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
    when,
)

from tallyloom.llm.arrays import (
    SPANS_TYPE,
    Spans,
    Texts,
    to_list_array,
    find_segment_ids,
    split_text_batches,
)
from tallyloom.llm.corpus import (
    ROW_KEY,
    left_join_findings,
    batch_for_broadcast,
    to_keyed_texts,
    row_key,
    materialize,
)
from tallyloom.llm.suffix_automaton import Automaton
from tallyloom.llm.words import PUNCTUATION_SPLIT_TABLE, Words

WINDOW_WORDS = 10
MAX_COVERAGE = 0.5
MAX_AUTOMATON_CHARS = 4 * 1024 * 1024

_FINDINGS_SCHEMA = (
    f"doc_id long, row_key binary, n_words long, n_hit long, spans {SPANS_TYPE}, "
    "item_ids array<string>, earlier_item_ids array<string>, clean_text string"
)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_automaton_chars: int = MAX_AUTOMATON_CHARS,
) -> DataFrame:
    """Find runs of ``window`` or more words from a benchmark item. Shorter items must match in full.

    ``benchmark`` has ``item_id`` and ``text``. Text is split into words on non-alphanumeric ASCII
    characters, and A to Z are lowercased. Returns one row per row of ``docs``: ``doc_id``,
    ``row_key``, ``n_words``, ``n_hit``, the maximal ``spans`` of matched words, the distinct
    ``item_ids`` sorted as strings, and ``clean_text`` (the text with the spans removed, or null if
    nothing matched).

    A null text in either input has no words. Items may be duplicated or share an id; an item with a
    null id still matches but is omitted from ``item_ids``. Duplicate documents each get a row, and
    a null ``doc_id`` is preserved. An empty benchmark matches nothing, and empty ``docs`` returns
    no rows. Texts are never truncated, and an item longer than ``max_automaton_chars`` gets its own
    automaton.
    """
    if window < 1:
        raise ValueError("window must be positive")
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    items = items.dropna(subset="text").toLocalIterator()
    texts, findings = to_keyed_texts(docs), None
    for batch in batch_for_broadcast(
        items, lambda item: len(item.text) + 1, max_automaton_chars
    ):
        item_ids, item_texts = (
            pa.array([item[i] for item in batch], pa.string()) for i in (0, 1)
        )
        automaton = Automaton.build(item_texts, window)
        automaton_bc = docs.sparkSession.sparkContext.broadcast((item_ids, *automaton))
        findings = _with_previous_findings(texts, findings).mapInArrow(
            partial(_scan, shared=automaton_bc), _FINDINGS_SCHEMA
        )
        all_ids = array_union("item_ids", coalesce("earlier_item_ids", array()))
        findings = findings.withColumn("item_ids", sort_array(array_compact(all_ids)))
    return findings.drop("earlier_item_ids")


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    max_coverage: float = MAX_COVERAGE,
) -> DataFrame:
    """Remove benchmark passages from ``text``, preserving all other columns.

    A document is dropped if the fraction of matched words exceeds ``max_coverage``, so 0 drops
    every contaminated document. Documents without a match are returned unchanged.
    """
    hits = find_contamination(docs, benchmark, window).filter(col("n_hit") > 0)
    should_drop = col("n_hit") > max_coverage * col("n_words")
    clean_text = when(~should_drop, col("clean_text")).alias("clean_text")
    decisions = materialize(
        hits.select(ROW_KEY, should_drop.alias("is_spoilt"), clean_text).distinct()
    )
    joined = left_join_findings(
        docs.select(row_key(), struct("*").alias("row")), decisions
    )
    cleaned_row = col("row").withField("text", coalesce("clean_text", "row.text"))
    retained = joined.filter(~col("is_spoilt").eqNullSafe(True))
    return retained.withColumn("row", cleaned_row).select("row.*")


def _with_previous_findings(texts: DataFrame, findings: DataFrame | None) -> DataFrame:
    """Add the ``spans`` and ``item_ids`` found by earlier passes to the texts."""
    if findings is None:
        column_types = {"spans": SPANS_TYPE, "item_ids": "array<string>"}
        return texts.withColumns(
            {name: lit(None).cast(dtype) for name, dtype in column_types.items()}
        )
    hits = findings.filter(col("n_hit") > 0).select(ROW_KEY, "spans", "item_ids")
    return left_join_findings(texts, materialize(hits.distinct()))


def _scan(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    item_ids, *automaton_arrays = shared.value
    automaton = Automaton(*automaton_arrays)
    for chunk in split_text_batches(batches):
        words = Words.of(chunk["text"], PUNCTUATION_SPLIT_TABLE)
        starts, ends, states = automaton.find(words)
        rows = find_segment_ids(words.offsets, starts)
        new_spans = Spans(
            rows, starts - words.offsets[rows], ends - words.offsets[rows]
        )
        spans = Spans(*map(np.append, new_spans, Spans.of(chunk["spans"]))).merged()
        n_hit = np.bincount(spans.rows, spans.ends - spans.starts, len(chunk)).astype(
            np.int64
        )

        rows, states = _distinct_pairs(rows, states)
        match_indices, item_indices = automaton.items_of(states)
        rows, item_indices = _distinct_pairs(rows[match_indices], item_indices)
        remaining_texts = Texts.of(chunk["text"]).without(_to_byte_spans(spans, words))
        clean_texts = remaining_texts.to_arrow().view(pa.string())
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                ROW_KEY: chunk[ROW_KEY],
                "n_words": np.diff(words.offsets),
                "n_hit": n_hit,
                "spans": spans.to_arrow(len(chunk)),
                "item_ids": to_list_array(
                    item_ids.take(item_indices), rows, len(chunk)
                ),
                "earlier_item_ids": chunk["item_ids"],
                "clean_text": clean_texts.take(
                    pa.array(np.arange(len(chunk)), mask=n_hit == 0)
                ),
            }
        )


def _to_byte_spans(spans: Spans, words: Words) -> Spans:
    first_word = words.offsets[spans.rows]
    # Skip the space that precedes each text in the ``words.texts`` buffer.
    first_byte = words.texts.offsets[spans.rows] + 1
    starts = words.starts[first_word + spans.starts]
    ends = words.ends[first_word + spans.ends - 1]
    return Spans(spans.rows, starts - first_byte, ends - first_byte)


def _distinct_pairs(
    rows: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((rows << 32) + values), 1 << 32)
