"""Store a corpus as one stream of token ids in bit-packed binary files with random access.

A token directory contains:

* ``ids-*.bin``: blocks of ids, packed at the minimum bit width for the vocabulary. Blocks are
  byte-aligned and contain whole documents. Each task writes one file for one ``doc_id`` range.
* ``index``: one Parquet row per block, with its ``file``, ``byte_offset``, ``bits``, ``n_ids``,
  ``start`` in the stream, ``crc32``, and the ``doc_ids`` and ``doc_lengths`` of its documents.

The index is written last and commits the data. Each task attempt writes to a unique file name, so
orphaned files from lost executors are never read.
"""

import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from tallyloom.llm import bit_packing
from tallyloom.llm.arrays import Texts, lengths_to_offsets, split_text_batches
from tallyloom.llm.corpus import materialize, text_or_empty
from tallyloom.llm.tokenization import Encoder, broadcast_tokenizer
from tallyloom.operators.ordered import OrderedGroups, running_sum
from tallyloom.settings import get_shuffle_partitions
from tallyloom.sources import filesystem
from tallyloom.sources.direct_access import StorageLocation, resolve_storage_location

END_ID = 0

_BLOCKS_SCHEMA = (
    "part int, file string, byte_offset long, bits int, n_ids long, crc32 long, "
    "doc_ids array<long>, doc_lengths array<long>"
)


class TokenFiles:
    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = filesystem.qualify_path(spark, str(path))

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        path: str,
        tokenizer_path: str | None = None,
        end_id: int = END_ID,
    ) -> "TokenFiles":
        """Tokenize each full ``text``, append ``end_id`` and write in ascending ``doc_id`` order.

        Null or empty text encodes to just ``end_id``. Null ids sort first, rows with duplicate ids
        are all written, ordered by text hash, and empty input produces an empty index. Documents
        are never split across blocks. The directory must not already contain an index.
        """
        spark = docs.sparkSession
        files = cls(spark, path)
        if filesystem.exists(spark, f"{files.path}/index"):
            raise FileExistsError(f"{files.path} already holds token files")
        filesystem.make_folder(spark, files.path)
        tokenizer = broadcast_tokenizer(spark, tokenizer_path)
        bits = bit_packing.required_bits(
            max(end_id, *tokenizer.value.get_vocab().values()) + 1
        )

        texts_df = docs.select(
            col("doc_id").cast("long"), text_or_empty().alias("text")
        )
        sort_keys = ["doc_id", xxhash64("text")]
        partitioned_df = texts_df.repartitionByRange(
            get_shuffle_partitions(spark), *sort_keys
        )
        encode_options = {"tokenizer": tokenizer, "end_id": end_id, "bits": bits}
        write_partition = partial(
            _write_file,
            folder=resolve_storage_location(spark, files.path),
            **encode_options,
        )
        blocks_df = materialize(
            partitioned_df.sortWithinPartitions(*sort_keys).mapInArrow(
                write_partition, _BLOCKS_SCHEMA
            )
        )

        ordered_blocks = OrderedGroups(blocks_df, [], ["part", "byte_offset"])
        index_df = ordered_blocks.before(
            ordered_blocks.rows, start=running_sum(col("n_ids"))
        )
        index_df.select(*blocks_df.columns, "start").write.parquet(
            f"{files.path}/index"
        )
        return files

    def index(self) -> DataFrame:
        index_path = filesystem.literally(f"{self.path}/index")
        return self._spark.read.schema(f"{_BLOCKS_SCHEMA}, start long").parquet(
            index_path
        )

    def documents(self) -> DataFrame:
        """Read all documents from the token files as ``(doc_id, start, n_tokens, ids)``.

        ``ids`` contains little-endian unsigned 32-bit integers, ready for ``numpy.frombuffer``.
        The read fails if a block does not match its checksum.
        """
        blocks_df = self.index().repartitionByRange(
            get_shuffle_partitions(self._spark), "start"
        )
        read_partition = partial(
            _read_documents, folder=resolve_storage_location(self._spark, self.path)
        )
        return blocks_df.mapInArrow(
            read_partition, "doc_id long, start long, n_tokens long, ids binary"
        )

    def ids(self, start: int, count: int) -> np.ndarray:
        """Return up to ``count`` ids from stream offset ``start``, reading only the bytes needed."""
        end = start + count
        overlaps = (col("start") < end) & (col("start") + col("n_ids") > start)
        parts = [np.zeros(0, "<u4")]
        folder = resolve_storage_location(self._spark, self.path)
        blocks_df = self.index().select("start", "n_ids", "file", "byte_offset", "bits")
        for block in sorted(blocks_df.filter(overlaps).collect()):
            skip_groups, skip_ids = divmod(
                max(start - block.start, 0), bit_packing.IDS_PER_GROUP
            )
            n_to_read = (
                min(end - block.start, block.n_ids)
                - skip_groups * bit_packing.IDS_PER_GROUP
            )
            size = bit_packing.packed_size(n_to_read, block.bits)
            packed = _read(
                folder, block.file, block.byte_offset + skip_groups * block.bits, size
            )
            parts.append(bit_packing.unpack(packed, block.bits, n_to_read)[skip_ids:])
        return np.concatenate(parts)


def _write_file(
    batches: Iterator[pa.RecordBatch],
    folder: StorageLocation,
    tokenizer: Broadcast,
    end_id: int,
    bits: int,
) -> Iterator[pa.RecordBatch]:
    chunks = split_text_batches(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    task = TaskContext.get()
    encoder = Encoder(tokenizer.value)
    file_name = f"ids-{task.partitionId():06d}-{task.taskAttemptId()}.bin"
    fs, root = folder.open()
    with fs.open_output_stream(f"{root}/{file_name}", compression=None) as file:
        for chunk in chain([first_chunk], chunks):
            ids, offsets = encoder.encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            packed = bit_packing.pack(ids, bits)
            block = {
                "part": pa.array([task.partitionId()], pa.int32()),
                "file": [file_name],
                "byte_offset": [file.tell()],
                "bits": pa.array([bits], pa.int32()),
                "n_ids": [len(ids)],
                "crc32": [zlib.crc32(packed)],
                "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
                "doc_lengths": [np.diff(offsets) + 1],
            }
            file.write(packed)
            yield pa.record_batch(block)


def _read_documents(
    batches: Iterator[pa.RecordBatch], folder: StorageLocation
) -> Iterator[pa.RecordBatch]:
    rows = (batch.slice(row, 1) for batch in batches for row in range(len(batch)))
    for (block,) in map(pa.RecordBatch.to_pylist, rows):
        size = bit_packing.packed_size(block["n_ids"], block["bits"])
        packed = _read(folder, block["file"], block["byte_offset"], size)
        if zlib.crc32(packed) != block["crc32"]:
            raise OSError(
                f"damaged block at byte {block['byte_offset']} of {block['file']}"
            )
        ids = bit_packing.unpack(packed, block["bits"], block["n_ids"])
        offsets = lengths_to_offsets(block["doc_lengths"])
        yield pa.record_batch(
            {
                "doc_id": pa.array(block["doc_ids"], pa.int64()),
                "start": block["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": Texts(ids.view(np.uint8), 4 * offsets).to_arrow(),
            }
        )


def _read(folder: StorageLocation, file_name: str, offset: int, size: int) -> bytes:
    fs, root = folder.open()
    with fs.open_input_file(f"{root}/{file_name}") as file:
        return file.read_at(size, offset)
