"""Product quantisation: a vector is encoded as one byte per subspace, indexing a codebook centroid.

Each task splits its vectors into bounded blocks and builds a ball tree per subspace and block. The
trees are materialized once and searched in every k-means iteration, which broadcasts the codebooks
and collects a count and a sum per centroid. Vectors are never shuffled. Assignments and updates use
exact arithmetic, so the result does not depend on partitioning or on the shape of the trees.
"""

import hashlib
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    arrow_udf,
    asc_nulls_last,
    col,
    desc,
    greatest,
    row_number,
    size,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from tallyloom.llm.arrays import Texts
from tallyloom.llm.ball_tree import LEAF_POINTS, BallTree, Codebook
from tallyloom.llm.corpus import materialize

DEFAULT_NUM_SUBSPACES = 4
DEFAULT_NUM_CENTROIDS = 256
DEFAULT_ITERATIONS = 4
DEFAULT_SCALE = 1024

# Together these limits bound the block size and keep per-block sums within 64 bits.
_MAX_BLOCK_VECTORS = 1 << 14
_MAX_BLOCK_COMPONENTS = 1 << 22
_MAX_COMPONENT_VALUE = 2**48

# The smallest ids are first selected within this many groups, to bound the data collected.
_SEED_GROUPS = 16
_CENTROID_TOTALS_SCHEMA = "part long, entry long, count long, sums array<long>"


class Codebooks(NamedTuple):
    """Integer ``entries`` of shape (subspace, centroid, dimension), in units of ``1 / scale``."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Return the digest of all components as comma-separated decimals in row-major order."""
        return hashlib.sha256(
            ",".join(map(str, self.entries.flat)).encode()
        ).hexdigest()

    def decode(self, code: Column) -> Column:
        """Reconstruct the vector from its code. A null code decodes to null."""
        centroids = self.entries / self.scale

        @arrow_udf("array<double>")
        def reconstruct(codes: pa.Array) -> pa.Array:
            centroid_ids, offsets = Texts.of(codes)
            subvectors = centroids[
                np.arange(len(centroid_ids)) % len(centroids), centroid_ids
            ]
            list_offsets = pa.array(offsets * centroids.shape[-1], pa.int32())
            return pa.ListArray.from_arrays(
                list_offsets, subvectors.ravel(), mask=codes.is_null()
            )

        return reconstruct(code)


class VectorForest:
    """Ball trees over the valid vectors in a DataFrame of ``vec_id`` and ``embedding``.

    A vector is dropped if it is null or empty, contains a null or non-finite component, or does not
    have the most common length (the shorter on a tie). That length must be a multiple of ``parts``,
    the number of subspaces. A component ``x`` becomes ``floor(scale * x)``, clipped to +/-2**48.

    Duplicate rows all count and get identical codes, and rows with a null id are encoded as usual.
    Empty input produces empty codebooks and no codes. The columns in ``carried`` are passed through
    alongside the codes, which avoids a join.
    """

    def __init__(
        self,
        vectors: DataFrame,
        parts: int = DEFAULT_NUM_SUBSPACES,
        scale: int = DEFAULT_SCALE,
        carried: Sequence[str] = (),
        leaf_points: int = LEAF_POINTS,
    ):
        vector = col("embedding")
        rows = vectors.select(struct("vec_id", *carried).alias("row"), vector)
        finite_rows = rows.filter(_is_finite(vector))
        length_counts = finite_rows.groupBy(size(vector).alias("length")).count()
        most_common = length_counts.orderBy(desc("count"), "length").first()
        self._length = most_common.length if most_common else parts
        if parts < 1 or self._length % parts:
            raise ValueError(
                f"{self._length} components do not make {parts} equal parts"
            )
        self._parts, self._scale = parts, scale
        self._usable = finite_rows.filter(size(vector) == self._length)

        self._row_type = rows.schema["row"].dataType.toNullable()
        block_schema = StructType().add("rows", ArrayType(self._row_type))
        quantise_kwargs = {"length": self._length, "parts": parts, "scale": scale}
        build_trees = partial(
            _build_ball_trees, leaf_points=leaf_points, **quantise_kwargs
        )
        blocks = self._usable.mapInArrow(
            build_trees, block_schema.add("trees", ArrayType(BinaryType()))
        )
        self._blocks = materialize(blocks)

    def train(
        self,
        num_centroids: int = DEFAULT_NUM_CENTROIDS,
        iterations: int = DEFAULT_ITERATIONS,
    ) -> Codebooks:
        """Run k-means over all vectors, seeded with the vectors that have the smallest ids.

        Null ids sort last, and ties are broken by vector. Each centroid is updated to the mean of
        its subvectors, rounded down; the centroid of an empty cluster is unchanged. With fewer than
        ``num_centroids`` vectors, there is one centroid per vector.
        """
        if not 1 <= num_centroids <= DEFAULT_NUM_CENTROIDS:
            raise ValueError(
                f"a code byte can name from 1 to {DEFAULT_NUM_CENTROIDS} entries"
            )
        codebooks = Codebooks(self._first_vectors(num_centroids), self._scale)
        for _ in range(iterations):
            codebooks = self._improved(codebooks)
        return codebooks

    def encode(self, codebooks: Codebooks) -> DataFrame:
        """Return ``vec_id``, the ``carried`` columns, the binary ``code`` and its squared ``error``.

        Each subvector is assigned to its nearest centroid, with ties going to the lowest index. An
        error that overflows a long is null.
        """
        parts, _, subspace_dim = codebooks.entries.shape
        if (parts, parts * subspace_dim, codebooks.scale) != (
            self._parts,
            self._length,
            self._scale,
        ):
            raise ValueError("the codebooks were made for other parts or another scale")
        code_schema = StructType().add("row", self._row_type).add("code", BinaryType())
        encode = partial(_encode_vectors, shared=self._share(codebooks))
        codes = self._blocks.mapInArrow(encode, code_schema.add("error", LongType()))
        return codes.select("row.*", "code", "error")

    def _first_vectors(self, count: int) -> np.ndarray:
        sort_keys = [asc_nulls_last("row.vec_id"), "embedding"]
        grouped = self._usable.withColumn("group", spark_partition_id() % _SEED_GROUPS)
        rank = row_number().over(Window.partitionBy("group").orderBy(*sort_keys))
        candidates = grouped.withColumn("place", rank).filter(col("place") <= count)
        seeds = (
            candidates.orderBy(*sort_keys)
            .limit(count)
            .toArrow()["embedding"]
            .combine_chunks()
        )
        return _quantise_vectors(seeds, self._length, self._parts, self._scale)

    def _improved(self, codebooks: Codebooks) -> Codebooks:
        compute_totals = partial(
            _compute_centroid_totals, shared=self._share(codebooks)
        )
        partial_totals = self._blocks.select("trees").mapInArrow(
            compute_totals, _CENTROID_TOTALS_SCHEMA
        )
        dims = range(self._length // self._parts)
        sums = array(*[F.sum(col("sums")[dim].cast("decimal(38)")) for dim in dims])
        totals = partial_totals.groupBy("part", "entry").agg(F.sum("count"), sums)
        new_centroids = codebooks.entries.copy()
        for subspace, centroid_id, count, component_sums in totals.collect():
            new_centroids[subspace, centroid_id] = [
                int(total) // count for total in component_sums
            ]
        return codebooks._replace(entries=new_centroids)

    def _share(self, codebooks: Codebooks) -> Broadcast:
        return self._blocks.sparkSession.sparkContext.broadcast(codebooks.entries)


def _is_finite(vector: Column) -> Column:
    """Check that all components are finite. Null if the vector is null, empty or contains a null."""
    max_abs = greatest(array_max(vector), -array_min(vector))
    return ~array_contains(vector, float("nan")) & (max_abs < float("inf"))


def _quantise_vectors(
    vectors: pa.Array, length: int, parts: int, scale: int
) -> np.ndarray:
    """Convert vectors to a fixed-point integer array of shape (subspace, vector, dimension)."""
    limit = _MAX_COMPONENT_VALUE / scale
    scaled = np.floor(
        scale * vectors.flatten().to_numpy().astype(float).clip(-limit, limit)
    )
    return scaled.astype(np.int64).reshape(-1, parts, length // parts).swapaxes(0, 1)


def _build_ball_trees(
    batches: Iterator[pa.RecordBatch],
    length: int,
    parts: int,
    scale: int,
    leaf_points: int,
) -> Iterator[pa.RecordBatch]:
    block_size = max(1, min(_MAX_BLOCK_VECTORS, _MAX_BLOCK_COMPONENTS // length))
    for block in (
        batch[i : i + block_size]
        for batch in batches
        for i in range(0, len(batch), block_size)
    ):
        points = _quantise_vectors(block["embedding"], length, parts, scale)
        trees = [
            BallTree.of(subvectors, leaf_points).to_bytes() for subvectors in points
        ]
        rows = pa.ListArray.from_arrays([0, len(block)], block["row"])
        yield pa.record_batch({"rows": rows, "trees": [trees]})


def _deserialize_trees(serialized: pa.ListScalar) -> Iterator[BallTree]:
    return map(BallTree.from_bytes, serialized.as_py())


def _compute_centroid_totals(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    codebooks = [*map(Codebook, shared.value)]
    sums = np.zeros_like(shared.value)
    counts = np.zeros(sums.shape[:2], np.int64)
    for serialized in (
        serialized for batch in batches for serialized in batch["trees"]
    ):
        for subspace, tree in enumerate(_deserialize_trees(serialized)):
            tree_counts, tree_sums = tree.totals(codebooks[subspace])
            counts[subspace] += tree_counts
            sums[subspace] += tree_sums
    subspace, centroid_id = non_empty = counts.nonzero()
    offsets = np.arange(len(subspace) + 1, dtype=np.int32) * sums.shape[-1]
    sum_lists = pa.ListArray.from_arrays(offsets, sums[non_empty].ravel())
    yield pa.record_batch(
        {
            "part": subspace,
            "entry": centroid_id,
            "count": counts[non_empty],
            "sums": sum_lists,
        }
    )


def _encode_vectors(
    batches: Iterator[pa.RecordBatch], shared: Broadcast
) -> Iterator[pa.RecordBatch]:
    codebooks = [*map(Codebook, shared.value)]
    for batch in batches:
        for rows, serialized in zip(batch["rows"], batch["trees"], strict=True):
            assignments, errors = zip(
                *map(BallTree.nearest, _deserialize_trees(serialized), codebooks),
                strict=True,
            )
            codes = np.column_stack(assignments).astype(np.uint8)
            error = sum(errors)
            overflows = error > np.iinfo(np.int64).max
            error = np.where(overflows, 0, error).astype(np.int64)
            yield pa.record_batch(
                {
                    "row": rows.values,
                    "code": Texts(
                        codes.ravel(), np.arange(len(codes) + 1) * len(assignments)
                    ).to_arrow(),
                    "error": pa.array(error, mask=overflows),
                }
            )
