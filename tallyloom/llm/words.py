"""Vectorised word tokenisation for batches of texts, with ASCII lowercasing."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyloom.llm.arrays import (
    Texts,
    sliding_uint64_view,
    splitmix64,
    lengths_to_offsets,
    ragged_indices,
)

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Byte translation tables that lowercase ASCII letters and map every delimiter to a space.
WHITESPACE_SPLIT_TABLE = bytes(
    _SPACE if bytes([b]).isspace() else b for b in range(256)
).lower()
PUNCTUATION_SPLIT_TABLE = bytes(
    b if b > 127 or bytes([b]).isalnum() else _SPACE for b in range(256)
).lower()


class Words(NamedTuple):
    """A tokenised batch of texts.

    Word ``i`` is ``texts.data[starts[i]:ends[i]]``. The words of text ``t`` start at ``offsets[t]``.
    """

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array, translation_table: bytes) -> "Words":
        padded = pc.binary_join_element_wise(
            b" ", column.cast(pa.binary()).fill_null(b""), b""
        )
        data, text_offsets = Texts.of(padded)
        data = np.frombuffer(
            data.tobytes().translate(translation_table) + b" " * 8, np.uint8
        )
        in_word = data != _SPACE
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        starts = boundaries[::2] + 1
        ends = boundaries[1::2] + 1
        return cls(
            Texts(data, text_offsets),
            starts,
            ends,
            np.searchsorted(starts, text_offsets),
        )

    def to_arrow(self) -> pa.Array:
        word_bytes = np.frombuffer(
            self.texts.data.tobytes().translate(None, b" "), np.uint8
        )
        return Texts(word_bytes, lengths_to_offsets(self.ends - self.starts)).to_arrow()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte blocks."""
        uint64_view = sliding_uint64_view(self.texts.data)
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_words] - 1) // 8
        parent_indices, block_indices = ragged_indices(extra_block_counts)
        word_indices = long_words[parent_indices]
        byte_offsets = 8 * (block_indices + 1)
        blocks = (
            uint64_view[self.starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        blocks = splitmix64(blocks + splitmix64(byte_offsets.view(np.uint64)))
        hashes[long_words] += np.add.reduceat(
            blocks, lengths_to_offsets(extra_block_counts)[:-1]
        )
        return splitmix64(hashes)
