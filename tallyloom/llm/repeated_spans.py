"""Suffix-array deduplication: remove every long byte string that is repeated in the corpus.

A *window* is a string of ``min_length`` bytes. Shuffling one record per window would move hundreds
of times the corpus size, so the suffix array is built in buckets, and only where a repeat is
possible:

1. Each window gets a content-defined *core*: a fixed-length substring next to its minimizer, about
   half the window long. Identical windows have identical cores, and a *run* of dozens of
   consecutive windows shares one core.
2. Only the core hashes are shuffled. A run with a unique core cannot contain a repeat.
3. The bytes of the remaining runs are range partitioned by core and split into slices. Within each
   slice, deep-shallow sorting ranks the suffixes, and equal ranks indicate repeats.
4. A very frequent core spans many slices. For the first and last core of a slice, each distinct
   window is therefore also compared across slices by its 128-bit digest.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, collect_set, count, struct, when, xxhash64

from tallyloom.llm.arrays import (
    SPANS_TYPE,
    Spans,
    Texts,
    sliding_uint64_view,
    list_parent_indices,
    splitmix64,
    find_segment_ids,
    ragged_indices,
    split_text_batches,
)
from tallyloom.llm.corpus import (
    ROW_KEY,
    KeyFilter,
    left_join_findings,
    to_keyed_texts,
    materialize,
)
from tallyloom.llm.deep_shallow import rank_suffixes

MIN_LENGTH = 200

# Minimizers are computed per block, so that a 16-bit position can be packed with a 16-bit hash.
_BLOCK_SIZE = 1 << 16
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RUNS_SCHEMA = (
    "row_key binary, start int, end int, lead short, core long, is_shared boolean"
)
_RUN_BYTES_SCHEMA = "row_key binary, start int, lead short, core long, stretch binary"
_REPEATS_SCHEMA = "row_key binary, start int, end int, digest binary"


def remove_repeated_spans(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove every byte covered by a substring of ``min_length`` bytes that also occurs elsewhere.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, the maximal removed ``spans`` as
    UTF-8 byte offsets, and the ``kept`` bytes, which may start or end in the middle of a character.

    All occurrences are removed, including overlapping ones and those within a single text. Matches
    never cross text boundaries. A null text is treated as empty, and texts shorter than
    ``min_length`` are unchanged. Duplicate rows count as repeats. A null ``doc_id`` is passed
    through, and empty input returns no rows. Texts are never truncated; each only has to fit in the
    memory of the task that reads it.
    """
    if not 16 <= min_length <= _BLOCK_SIZE // 2:
        raise ValueError(f"min_length must be from 16 to {_BLOCK_SIZE // 2}")
    texts = to_keyed_texts(docs)
    # Sort so that a retried task combines the same texts, regardless of their input order.
    sorted_texts = texts.drop("doc_id").sortWithinPartitions(ROW_KEY)
    runs = sorted_texts.mapInArrow(
        partial(_extract_runs, length=min_length), _RUNS_SCHEMA
    )
    runs = materialize(_filter_repeated_cores(runs))
    candidate_runs = runs.filter(col("core").isNotNull())
    matches = materialize(_find_repeats_by_core(texts, candidate_runs, min_length))

    slice_count = count("*").over(Window.partitionBy("digest"))
    boundary_windows = matches.dropna(subset="digest").withColumn("slices", slice_count)
    repeat_dfs = (
        runs.filter(col("core").isNull()),
        matches.filter(col("digest").isNull()),
        boundary_windows.filter(col("slices") > 1),
    )
    repeats = reduce(
        DataFrame.union, [df.select(ROW_KEY, "start", "end") for df in repeat_dfs]
    )
    spans = collect_set(struct("start", "end")).alias("spans")
    spans_by_text = materialize(repeats.groupBy(ROW_KEY).agg(spans))
    output_schema = f"doc_id long, n_bytes long, spans {SPANS_TYPE}, kept binary"
    return left_join_findings(texts, spans_by_text).mapInArrow(
        _remove_spans, output_schema
    )


def _filter_repeated_cores(runs: DataFrame) -> DataFrame:
    """Keep the runs whose core occurs more than once.

    Runs already known to be shared are partitioned by their own hash, not by core, to avoid skew.
    """
    partition_key = when(col("is_shared"), xxhash64(ROW_KEY, "start")).otherwise(
        col("core")
    )
    counted = runs.withColumn("n", count("*").over(Window.partitionBy(partition_key)))
    is_repeated = col("is_shared").isNotNull() | (col("n") > 1)
    return counted.filter(is_repeated).drop("n", "is_shared")


def _find_repeats_by_core(texts: DataFrame, runs: DataFrame, length: int) -> DataFrame:
    run_struct = struct("start", "end", "lead", "core")
    runs_by_text = runs.groupBy(ROW_KEY).agg(collect_set(run_struct).alias("runs"))
    texts_with_runs = (
        KeyFilter(runs, ROW_KEY)
        .candidates(texts.drop("doc_id"))
        .join(runs_by_text, ROW_KEY)
    )
    run_bytes = texts_with_runs.mapInArrow(_extract_run_bytes, _RUN_BYTES_SCHEMA)
    sorted_runs = run_bytes.repartitionByRange(
        "core", ROW_KEY, "start"
    ).sortWithinPartitions("core")
    return sorted_runs.mapInArrow(
        partial(_find_repeats, length=length), _REPEATS_SCHEMA
    )


def _extract_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the runs of each text, combining them per chunk to avoid skew from frequent cores.

    Runs with identical bytes are deduplicated to one, and all of them are also emitted immediately
    as repeats, with a null core. Among runs with the same core, ``is_shared`` is false for the
    first and true for the rest. It is null if the core is unique in the chunk.
    """
    for chunk in split_text_batches(batches):
        texts = Texts.of(chunk["text"])
        starts, ends, core_offsets, cores = _split_into_runs(texts, length)
        rows = find_segment_ids(texts.offsets, starts)
        spans = Spans(rows, starts - texts.offsets[rows], ends - texts.offsets[rows])

        is_first_of_core, core_counts = _count_occurrences(cores)
        shared_runs = np.flatnonzero(core_counts > 1)
        run_bytes = texts.excerpts(starts[shared_runs], (ends - starts)[shared_runs])
        is_first_copy, copy_counts = _count_occurrences(
            run_bytes.dictionary_encode().indices.to_numpy()
        )
        keep_mask = np.ones(len(starts), bool)
        keep_mask[shared_runs] = is_first_copy

        is_shared = pa.array(~is_first_of_core, mask=core_counts == 1)
        extra_cols = {
            "lead": core_offsets.astype(np.int16),
            "core": cores,
            "is_shared": is_shared,
        }
        yield _build_span_batch(chunk, spans, **extra_cols).filter(keep_mask)
        duplicate_spans = Spans(
            *(field[shared_runs[copy_counts > 1]] for field in spans)
        ).merged()
        n_spans = len(duplicate_spans.rows)
        null_core_cols = {
            "lead": pa.nulls(n_spans, pa.int16()),
            "core": pa.nulls(n_spans, pa.int64()),
        }
        yield _build_span_batch(
            chunk, duplicate_spans, **null_core_cols, is_shared=np.ones(n_spans, bool)
        )


def _split_into_runs(texts: Texts, length: int) -> tuple[np.ndarray, ...]:
    """Return each run's start and end in ``texts.data``, its core's offset and its core's hash.

    Windows that share a minimizer form two runs: those with the minimizer in their first half, and
    those with it in their second. The core is the substring that all such windows must contain.
    """
    if len(texts.data) < length:
        return (np.zeros(0, np.int64),) * 4
    half = (length - 6) // 2
    change_points, minimizers = _find_minimizers(texts.data, length)
    midpoints = minimizers - half + 1
    in_range = (midpoints > change_points) & (
        midpoints < np.append(change_points[1:], len(texts.data))
    )
    past_last_window = np.maximum(texts.offsets[1:] - length + 1, texts.offsets[:-1])
    boundary_arrays = [
        change_points,
        midpoints[in_range],
        texts.offsets,
        past_last_window,
    ]
    boundaries = np.sort(np.concatenate(boundary_arrays))
    starts = boundaries[:-1][np.diff(boundaries) > 0]
    stops = boundaries[1:][np.diff(boundaries) > 0]
    fits_in_text = starts < past_last_window[find_segment_ids(texts.offsets, starts)]
    starts = starts[fits_in_text]
    stops = stops[fits_in_text]

    core_offsets = (minimizers[find_segment_ids(change_points, starts)] - starts) % half
    n_core_words = (length - half + 1) // 8
    words = sliding_window_view(texts.data, 8 * n_core_words)[
        starts + core_offsets
    ].view(np.uint64)
    cores = splitmix64(
        words + _HASH_MULTIPLIER * np.arange(n_core_words, dtype=np.uint64)
    ).sum(axis=1)
    return starts, stops - 1 + length, core_offsets, cores.view(np.int64)


def _find_minimizers(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets at which the minimizer changes, and each new minimizer's position.

    A window's minimizer is its leftmost 8-byte substring with the smallest hash.
    """
    change_points, positions = [], []
    block_offsets = np.arange(_BLOCK_SIZE, dtype=np.uint32)
    n_candidates = length - 7
    for base in range(0, len(data) - length + 1, _BLOCK_SIZE - length + 1):
        hashes = (
            sliding_uint64_view(data[base : base + _BLOCK_SIZE]) * _HASH_MULTIPLIER
        ) >> np.uint64(48)
        rolling_min = (hashes.astype(np.uint32) << np.uint32(16)) | block_offsets[
            : len(hashes)
        ]
        covered = 1
        while covered < n_candidates:
            step = min(covered, n_candidates - covered)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            covered += step
        changed = np.flatnonzero(
            np.concatenate([[True], rolling_min[1:] != rolling_min[:-1]])
        )
        change_points.append(base + changed)
        positions.append(base + (rolling_min[changed] % _BLOCK_SIZE).astype(np.int64))
    return np.concatenate(change_points), np.concatenate(positions)


def _extract_run_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches):
        texts, runs = Texts.of(chunk["text"]), chunk["runs"].flatten()
        rows, starts, ends = Spans.of(chunk["runs"])
        yield pa.record_batch(
            {
                ROW_KEY: chunk[ROW_KEY].take(list_parent_indices(chunk["runs"])),
                **{name: runs.field(name) for name in ("start", "lead", "core")},
                "stretch": texts.excerpts(texts.offsets[rows] + starts, ends - starts),
            }
        )


def _find_repeats(
    slices: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Yield the repeats within each slice, and digests of windows that may occur in other slices."""
    for runs in filter(len, slices):
        encoded = runs["stretch"].dictionary_encode()
        texts = Texts.of(encoded.dictionary)
        text_ids = encoded.indices.to_numpy()
        starts, core_offsets, cores = (
            runs[name].to_numpy() for name in ("start", "lead", "core")
        )
        sizes = np.diff(texts.offsets)[text_ids]
        is_first_copy, copy_counts = _count_occurrences(text_ids)

        # Identical runs are sorted only once, and a core with one distinct run needs no sorting.
        core_ids = np.cumsum(np.concatenate([[False], cores[1:] != cores[:-1]]))
        at_boundary = (core_ids == 0) | (core_ids == core_ids[-1])
        has_distinct_runs = np.bincount(core_ids, is_first_copy)[core_ids] > 1
        run_ids, window_offsets = ragged_indices(
            np.where(
                is_first_copy & (has_distinct_runs | at_boundary), sizes - length + 1, 0
            )
        )
        suffixes = texts.offsets[text_ids[run_ids]] + window_offsets
        dense_core_ids = np.cumsum(np.diff(core_ids[run_ids], prepend=0) > 0)
        buckets = (
            dense_core_ids * (length // 2) + core_offsets[run_ids] - window_offsets
        )
        ranks = rank_suffixes(texts.data, suffixes, buckets, length)

        windows = Spans(
            run_ids,
            starts[run_ids] + window_offsets,
            starts[run_ids] + window_offsets + length,
        )
        is_repeat, duplicate_runs = np.bincount(ranks)[ranks] > 1, np.flatnonzero(
            copy_counts > 1
        )
        duplicate_spans = Spans(
            duplicate_runs, starts[duplicate_runs], (starts + sizes)[duplicate_runs]
        )
        repeats = Spans(
            *(
                np.append(a[is_repeat], b)
                for a, b in zip(windows, duplicate_spans, strict=True)
            )
        )
        repeats = repeats.merged()
        yield _build_span_batch(
            runs, repeats, digest=pa.nulls(len(repeats.rows), pa.binary())
        )

        boundary_indices = np.flatnonzero(at_boundary[run_ids])
        boundary_indices = boundary_indices[
            np.unique(ranks[boundary_indices], return_index=True)[1]
        ]
        data = memoryview(texts.data)
        positions = suffixes[boundary_indices].tolist()
        digests = [
            xxhash.xxh3_128_digest(data[pos : pos + length]) for pos in positions
        ]
        boundary_windows = Spans(*(field[boundary_indices] for field in windows))
        yield _build_span_batch(
            runs, boundary_windows, digest=pa.array(digests, pa.binary())
        )


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in split_text_batches(batches):
        texts = Texts.of(chunk["text"])
        spans = Spans.of(chunk["spans"]).merged()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(texts.offsets),
                "spans": spans.to_arrow(len(chunk)),
                "kept": texts.without(spans).to_arrow(),
            }
        )


def _count_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, per element, whether it is its value's first occurrence, and that value's count."""
    _, first_indices, inverse, counts = np.unique(
        values, return_index=True, return_inverse=True, return_counts=True
    )
    return first_indices[inverse] == np.arange(len(values)), counts[inverse]


def _build_span_batch(
    source: pa.RecordBatch, spans: Spans, **extra_cols: object
) -> pa.RecordBatch:
    bounds = {
        "start": spans.starts.astype(np.int32),
        "end": spans.ends.astype(np.int32),
    }
    return pa.record_batch(
        {ROW_KEY: source[ROW_KEY].take(spans.rows), **bounds, **extra_cols}
    )
