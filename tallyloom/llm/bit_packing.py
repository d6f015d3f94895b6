"""Fixed-width bit packing of unsigned integers, least significant bit first.

Eight values of ``bits`` bits fill exactly ``bits`` bytes. Packing and unpacking therefore work on
groups of eight, with a few vectorized operations for each position in the group.
"""

import numpy as np

IDS_PER_GROUP = 8


def required_bits(vocabulary_size: int) -> int:
    """Return the minimum bit width that can represent every id in a vocabulary."""
    return max((vocabulary_size - 1).bit_length(), 1)


def packed_size(count: int, bits: int) -> int:
    return -(-count * bits // 8)


def pack(ids: np.ndarray, bits: int) -> bytes:
    if not 1 <= bits <= 32 or int(ids.max(initial=0)) >> bits:
        raise ValueError(f"the ids do not fit in {bits} bits")
    groups = np.zeros((-(-len(ids) // IDS_PER_GROUP), IDS_PER_GROUP), np.uint64)
    groups.ravel()[: len(ids)] = ids
    words = np.zeros((-(-bits // 8), len(groups)), "<u8")
    for position in range(IDS_PER_GROUP):
        word_index, shift = divmod(position * bits, 64)
        words[word_index] |= groups[:, position] << np.uint64(shift)
        if shift + bits > 64:
            words[word_index + 1] |= groups[:, position] >> np.uint64(64 - shift)
    group_bytes = np.ascontiguousarray(words.T).view(np.uint8)
    return group_bytes[:, :bits].tobytes()[: packed_size(len(ids), bits)]


def unpack(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` values as little-endian unsigned 32-bit integers."""
    if len(packed) < packed_size(count, bits):
        raise EOFError(f"{len(packed)} bytes cannot hold {count} ids of {bits} bits")
    groups = np.empty((-(-count // IDS_PER_GROUP), IDS_PER_GROUP), "<u4")
    padded = packed + bytes(bits + 8)
    for position in range(IDS_PER_GROUP):
        byte_offset, shift = divmod(position * bits, 8)
        words = np.ndarray(len(groups), "<u8", padded, byte_offset, (bits,))
        groups[:, position] = (words >> np.uint64(shift)) & np.uint64((1 << bits) - 1)
    return groups.ravel()[:count]
