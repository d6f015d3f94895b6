"""Encode texts with a pretrained tokenizer from the ``tokenizers`` library.

Most words in a corpus repeat many times. For byte-level BPE tokenizers, texts are therefore split
at boundaries that no token can span, and each distinct piece is encoded once per task and cached.
This produces the same ids as encoding the whole text, at a fraction of the cost. Other tokenizers
fall back to encoding whole texts.
"""

import os
from collections.abc import Iterable
from functools import cached_property
from itertools import batched, chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Encoding, Tokenizer, models, pre_tokenizers

from tallyloom.llm.arrays import Texts, chunk_bounds, lengths_to_offsets

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_MAX_CACHED_PIECES = 350_000
_MAX_CACHE_BYTES = 32 * 1024 * 1024
_PIECES_PER_CALL = 512
# Splitting text into pieces takes over ten times its size in working memory.
_COUNT_CHUNK_BYTES = 1024 * 1024
# Latin or Cyrillic letters with an optional leading space, which the pre-tokenizer would not split.
_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏЀ-џ]+$"
_LETTER, _OTHER_ASCII, _VISIBLE = 1, 2, 4


def _classify_byte(byte: int) -> int:
    """Classify a character by its first UTF-8 byte, as a bitmask of the flags above."""
    if bytes([byte]).isalpha():
        return _LETTER | _VISIBLE
    if byte < 0x80:
        return _OTHER_ASCII | (_VISIBLE if 0x20 < byte < 0x7F else 0)
    # All non-ASCII whitespace starts with C2, E1, E2 or E3.
    return _VISIBLE if 0xC3 <= byte <= 0xE0 or byte >= 0xE4 else 0


_BYTE_CLASSES = bytes(map(_classify_byte, range(256)))


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Load and broadcast a tokenizer, by default the byte-level one in ``$TOKENIZER_DIR``."""
    tokenizer = Tokenizer.from_file(
        str(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return spark.sparkContext.broadcast(tokenizer)


def token_count(text: Column, tokenizer: Broadcast) -> Column:
    """Count the tokens in the full text, without adding special tokens. Null counts as 0.

    This is a scalar Arrow UDF, so Spark runs it in the same Python worker as other scalar Arrow
    UDFs on the row. An iterator UDF would need a second worker per core.
    """
    task_state = _TaskState(tokenizer)

    @arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        chunks = (texts[bounds] for bounds in chunk_bounds(texts, _COUNT_CHUNK_BYTES))
        counts = [np.diff(task_state.encoder.encode(chunk)[1]) for chunk in chunks]
        return pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))

    return count(text.cast("string"))


class _TaskState:
    """Per-task state. Each task unpickles its own copy and reuses one encoder across batches."""

    def __init__(self, tokenizer: Broadcast):
        self._tokenizer = tokenizer

    @cached_property
    def encoder(self) -> "Encoder":
        _release_memory()
        return Encoder(self._tokenizer.value)

    def __del__(self):
        if "encoder" in vars(self):
            del self.encoder
            _release_memory()


class Encoder:
    """Encodes the texts of one task, using a bounded cache of encoded pieces."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._added = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._token_bytes = (
            _get_token_byte_lengths(tokenizer)
            if _is_plain_byte_level(tokenizer)
            else None
        )
        self._for_words = Tokenizer(tokenizer.model)
        self._for_words.pre_tokenizer = pre_tokenizers.ByteLevel(False, use_regex=False)
        self._known: dict[str, bytes] = {}
        self._known_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Null text is treated as empty."""
        texts = texts.fill_null("")
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return _flatten_token_ids(encodings), lengths_to_offsets(
                [len(encoding) for encoding in encodings]
            )
        pieces, piece_offsets = self._cut(texts)
        dict_encoded = pieces.dictionary_encode()
        ids, offsets = Texts.of(
            self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return ids.view(np.uint32), offsets[piece_offsets] // 4

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces, and return them with the index of each text's first piece.

        The byte-level pre-tokenizer always splits between a letter and a following non-letter, and
        before the last whitespace character preceding a visible one. If that character is a newline,
        it forms its own piece. Added tokens follow different rules, so texts with one are not split.
        """
        data, offsets = Texts.of(texts)
        raw_bytes = data.tobytes()
        classes = np.frombuffer(raw_bytes.translate(_BYTE_CLASSES), np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = True
        before_visible = ((classes[1:] & _VISIBLE) > 0) & ~is_boundary[1:-1]
        is_newline_piece = (data[:-1] == ord("\n")) & before_visible
        is_word_end = ((classes[:-1] & _LETTER) > 0) & (
            (classes[1:] & _OTHER_ASCII) > 0
        )
        is_boundary[1:-1] |= is_newline_piece | is_word_end
        is_boundary[:-2] |= is_newline_piece | (
            (data[:-1] == ord(" ")) & before_visible
        )
        for token in (token for token in self._added if token.encode() in raw_bytes):
            for row in pc.indices_nonzero(pc.match_substring(texts, token)).to_pylist():
                is_boundary[offsets[row] : offsets[row + 1]] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Texts(data, boundaries).to_arrow().view(pa.string()), np.searchsorted(
            boundaries, offsets
        )

    def _look_up(self, pieces: pa.Array) -> pa.Array:
        """Return the 32-bit token ids of distinct pieces as a binary array, encoding cache misses."""
        if (
            len(self._known) > _MAX_CACHED_PIECES
            or self._known_bytes > _MAX_CACHE_BYTES
        ):
            self._known, self._known_bytes = {}, 0
        token_ids = np.array(
            list(map(self._known.get, pieces.to_numpy(zero_copy_only=False))), object
        )
        is_miss = ~token_ids.astype(bool)
        is_word = pc.match_substring_regex(pieces, _WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        is_word &= not any(
            token.strip().isalpha() or token.isspace() for token in self._added
        )
        for mask, tokenizer in (
            (is_word, self._for_words),
            (~is_word, self._tokenizer),
        ):
            token_ids[is_miss & mask] = self._learn(
                pieces.filter(is_miss & mask), tokenizer
            )
        return pa.array(token_ids, pa.binary())

    def _learn(self, pieces: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
        texts = pieces.to_numpy(zero_copy_only=False)
        # An Encoding uses over 100 bytes per id, so keep only one in memory at a time.
        ids = _flatten_token_ids(
            tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0]
            for batch in batched(texts, _PIECES_PER_CALL)
        )
        # Byte-level tokens cover the input bytes exactly, so their lengths give each piece's id range.
        id_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), Texts.of(pieces).offsets
        )
        encoded = Texts(ids.view(np.uint8), 4 * id_offsets).to_arrow()
        self._known_bytes += pieces.nbytes + encoded.nbytes
        encoded = encoded.to_numpy(zero_copy_only=False)
        self._known.update(zip(texts, encoded, strict=True))
        return encoded


def _release_memory() -> None:
    """Release unused memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _flatten_token_ids(encodings: Iterable[Encoding]) -> np.ndarray:
    return np.fromiter(
        chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
    )


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and not any(token.lstrip or token.rstrip for token in added_tokens)
        and all(
            model.token_to_id(byte) is not None for byte in pre_tokenizer.alphabet()
        )
    )


def _get_token_byte_lengths(tokenizer: Tokenizer) -> np.ndarray:
    vocabulary = tokenizer.get_vocab()
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        lengths[token_id] = len(token.content.encode())
    return lengths
