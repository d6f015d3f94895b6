import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tallyloom.llm import bit_packing
from tallyloom.llm.jobs import token_stream
from tallyloom.llm.token_files import TokenFiles
from tallyloom.llm.tokenization import DEFAULT_TOKENIZER, Encoder
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    read_corpus_texts,
    with_edge_case_rows,
)

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\0\x7f'.,|<5aZé—漢😀\u0301",
    *("'s", "'ll", "the", "  ", "\n\n", "<|endoftext|>"),
]


def load(name=DEFAULT_TOKENIZER):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = load()
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(load())


def encode_per_text(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@settings(deadline=None)
@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), max_size=40))
def test_bit_packing_is_contiguous_and_round_trips(bits, values):
    ids = [value % 2**bits for value in values]
    packed = bit_packing.pack(np.array(ids, np.uint32), bits)
    expected_int = sum(value << bits * i for i, value in enumerate(ids))
    assert packed == expected_int.to_bytes((bits * len(ids) + 7) // 8, "little")
    assert bit_packing.unpack(packed, bits, len(ids)).tolist() == ids


def test_required_bits_returns_minimum_width():
    widths = {1: 1, 2: 1, 3: 2, 32_000: 15, 65_536: 16, 65_537: 17}
    assert {size: bit_packing.required_bits(size) for size in widths} == widths
    with pytest.raises(ValueError):
        bit_packing.pack(np.array([8]), 3)


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.none()
        | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=25).map("".join)
    )
)
def test_piecewise_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    assert encode_per_text(encoder, texts) == list(map(plain_ids, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    tokenizer = load("word_bpe_49k.json")
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert encode_per_text(Encoder(tokenizer), EDGE_CASE_TEXTS) == expected


@pytest.mark.parametrize(("end_id", "bits"), [(0, 16), (70_000, 17)])
def test_round_trip_and_random_access(spark, tmp_path, plain_ids, end_id, bits):
    rows = with_edge_case_rows(
        [random_text(i, 3 * i) for i in range(40)] + [random_text(1, 5_000) * 80]
    )
    files = TokenFiles.write(
        documents(spark, rows), tmp_path / "a folder", end_id=end_id
    )
    loaded_rows = sorted(files.documents().collect(), key=lambda row: row.start)
    ids_per_doc = [np.frombuffer(row.ids, "<u4").tolist() for row in loaded_rows]

    assert [row.doc_id for row in loaded_rows] == [None] * 3 + sorted(
        i for i, _ in rows if i is not None
    )
    expected = sorted(
        (str(doc_id), [*plain_ids(text), end_id]) for doc_id, text in rows
    )
    assert (
        sorted((str(row.doc_id), ids) for row, ids in zip(loaded_rows, ids_per_doc))
        == expected
    )
    assert [row.start + row.n_tokens for row in loaded_rows] == list(
        accumulate(map(len, ids_per_doc))
    )

    stream = [token for ids in ids_per_doc for token in ids]
    for start, count in [
        (0, 5),
        (13, 9_000),
        (len(stream) - 3, 10),
        (len(stream), 1),
        (9, 0),
    ]:
        assert files.ids(start, count).tolist() == stream[start : start + count]
    stored_bytes = sum(
        file.stat().st_size for file in (tmp_path / "a folder").glob("*.bin")
    )
    assert 0 <= stored_bytes - len(stream) * bits / 8 < files.index().count()


def test_ignores_orphan_files_and_detects_corruption(spark, tmp_path):
    docs = documents(spark, [(1, "some text")])
    files = TokenFiles.write(docs, tmp_path)
    (data_file,) = Path(tmp_path).glob("*.bin")
    # Simulate an orphan file left by a failed task, then a corrupted data file.
    (tmp_path / "ids-000000-0.bin").write_bytes(b"half a block")
    assert files.documents().count() == 1
    with pytest.raises(FileExistsError):
        TokenFiles.write(docs, tmp_path)
    data_file.write_bytes(bytes(data_file.stat().st_size))
    with pytest.raises(PythonException, match="damaged block"):
        files.documents().collect()


def test_empty_input_produces_empty_stream(spark, tmp_path):
    files = TokenFiles.write(documents(spark, []), tmp_path)
    assert files.documents().isEmpty() and not len(files.ids(0, 10))


def test_job_matches_reference_encoding_on_sample_data(spark, sample_data, plain_ids):
    expected, start = [], 0
    for doc_id, text in sorted(read_corpus_texts(sample_data)):
        ids = np.array([*plain_ids(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(map(tuple, token_stream(spark, sample_data).collect())) == expected
