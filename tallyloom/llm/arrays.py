"""Helpers for processing Arrow batches as flat numpy arrays on executors."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text per chunk. Working memory is a small multiple of this, or of a single larger text.
CHUNK_BYTES = 2 * 1024 * 1024


class Texts(NamedTuple):
    """Byte strings in one contiguous buffer: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Build from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        large_array = pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        )
        return large_array.cast(pa.binary())

    def excerpts(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Return the given slices of ``data``, which may overlap."""
        buffer = self.data.tobytes()
        bounds = zip(starts.tolist(), (starts + lengths).tolist(), strict=True)
        return pa.array([buffer[start:end] for start, end in bounds], pa.binary())

    def without(self, spans: "Spans") -> "Texts":
        """Return the texts with ``spans`` removed. Spans must be sorted and must not overlap."""
        starts, ends = (
            self.offsets[spans.rows] + bound for bound in (spans.starts, spans.ends)
        )
        boundaries = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(
            np.arange(len(boundaries) - 1) % 2 == 0, np.diff(boundaries)
        )
        removed_bytes = np.bincount(
            spans.rows, ends - starts, len(self.offsets) - 1
        ).astype(np.int64)
        return Texts(
            self.data[keep_mask], self.offsets - lengths_to_offsets(removed_bytes)
        )


class Spans(NamedTuple):
    """Half-open intervals, each within the text of one row of a batch."""

    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Spans":
        """Build from an ``array<struct<start, end>>`` column, treating nulls as empty."""
        spans = column.flatten()
        bounds = (
            spans.field(name).to_numpy().astype(np.int64) for name in ("start", "end")
        )
        return cls(list_parent_indices(column), *bounds)

    def merged(self) -> "Spans":
        """Merge overlapping and adjacent spans, and return them sorted."""
        if not len(self.rows):
            return self
        shift = self.rows * (int(self.ends.max()) + 1)
        order = np.argsort(self.starts + shift)
        starts = (self.starts + shift)[order]
        max_ends = np.maximum.accumulate((self.ends + shift)[order])
        run_first = np.flatnonzero(np.concatenate([[True], starts[1:] > max_ends[:-1]]))
        run_last = np.append(run_first[1:], len(order)) - 1
        first_spans = order[run_first]
        return Spans(
            self.rows[first_spans],
            self.starts[first_spans],
            max_ends[run_last] - shift[first_spans],
        )

    def to_arrow(self, n_rows: int) -> pa.Array:
        """Convert sorted spans to a column of :data:`SPANS_TYPE`."""
        bounds = [pa.array(bound, pa.int32()) for bound in (self.starts, self.ends)]
        return to_list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]), self.rows, n_rows
        )


SPANS_TYPE = "array<struct<start: int, end: int>>"


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the segment id and position within the segment for each element of a ragged array."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def find_segment_ids(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, side="right") - 1


def list_parent_indices(column: pa.Array) -> np.ndarray:
    """Return the row index of each element of a flattened list column."""
    return np.repeat(
        np.arange(len(column)), column.value_lengths().fill_null(0).to_numpy()
    )


def to_list_array(values: pa.Array, rows: np.ndarray, n_rows: int) -> pa.Array:
    """Build a list column from values that are sorted by row index."""
    offsets = lengths_to_offsets(np.bincount(rows, minlength=n_rows))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view whose element ``i`` is bytes ``i`` to ``i + 7`` read as a uint64."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def chunk_bounds(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``limit`` bytes. An oversized text gets its own slice."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        end = max(int(find_segment_ids(offsets, offsets[start] + limit)), start + 1)
        yield slice(start, end)
        start = end


def split_text_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the byte size of their ``text`` column."""
    for batch in batches:
        for bounds in chunk_bounds(batch["text"], limit):
            yield batch[bounds]


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by the numeric column ``key`` so that no group spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start or (buffered and buffered[0][key][0].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)
