import hashlib
import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from tallyloom.llm.ball_tree import BallTree, Codebook
from tallyloom.llm.jobs import compressed_embeddings
from tallyloom.llm.vector_codes import VectorForest
from tests.llm.support import collect_multiset, get_plan_nodes, with_clashing_columns

EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)
POINTS = st.lists(st.tuples(*[st.integers(-4, 4)] * 3), min_size=1, max_size=60).map(
    np.array
)


def arrow_embeddings(rows):
    return pa.Table.from_pylist(
        [dict(zip(EMBEDDING_SCHEMA.names, row)) for row in rows], EMBEDDING_SCHEMA
    )


def make_embeddings_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(arrow_embeddings(rows)).repartition(3)
    )


def pairwise_squared_distances(points, centroids):
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def brute_force_codes(rows, dtype=np.int64):
    """Compute the expected job output by comparing every subvector with every centroid."""
    rows = sorted(rows)
    vectors = np.array(
        [[math.floor(1024 * x) for x in vector] for _, vector, _ in rows], dtype
    )
    codes, errors, components = [], 0, []
    for points in np.split(vectors, 4, axis=1):
        centroids = points[:256].copy()
        for _ in range(4):
            nearest = pairwise_squared_distances(points, centroids).argmin(axis=1)
            for centroid_id in set(nearest):
                members = points[nearest == centroid_id]
                centroids[centroid_id] = members.sum(axis=0) // len(members)
        codes.append(
            pairwise_squared_distances(points, centroids).argmin(axis=1).tolist()
        )
        errors += pairwise_squared_distances(points, centroids).min(axis=1)
        components += centroids.ravel().tolist()
    digest = hashlib.sha256(",".join(map(str, components)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors.tolist()):
        error_by_label[row[2]] += error
    return Counter(
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(rows, zip(*codes), errors.tolist())
    )


def make_clustered_vectors(count, width, num_clusters=12):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(num_clusters, width))[
        rng.integers(num_clusters, size=count)
    ]
    return (centres + 0.01 * rng.normal(size=(count, width))).astype(np.float32)


@settings(deadline=None)
@given(POINTS, POINTS, st.sampled_from([1, 2**40]))
def test_ball_tree_matches_brute_force_including_ties(points, centroids, scale):
    tree = BallTree.from_bytes(BallTree.of(points * scale, leaf_points=2).to_bytes())
    distances = pairwise_squared_distances(points, centroids)
    codebook = Codebook(centroids * scale)
    nearest, errors = tree.nearest(codebook)
    assert nearest.tolist() == distances.argmin(axis=1).tolist()
    assert errors.tolist() == [
        min_distance * scale**2 for min_distance in distances.min(axis=1).tolist()
    ]
    for centroid_id, (count, total) in enumerate(zip(*tree.totals(codebook))):
        members = points[nearest == centroid_id] * scale
        assert (count, total.tolist()) == (len(members), members.sum(axis=0).tolist())


def test_ball_tree_nodes_are_nested_and_bound_their_points():
    tree = BallTree.of((1024 * make_clustered_vectors(3000, 5)).astype(np.int64))
    assert sorted(tree.rows) == list(range(3000))
    for node, (start, count, right_child) in enumerate(
        zip(tree.starts, tree.counts, tree.seconds)
    ):
        members = tree.points[start : start + count]
        assert tree.sums[node].tolist() == members.sum(axis=0).tolist()
        assert (
            np.linalg.norm(members - tree.sums[node] // count, axis=1).max()
            == tree.radii[node]
        )
        assert (
            tree.counts[[node + 1, right_child]].sum() == count
            if right_child
            else count <= 64
        )


def test_search_assigns_each_cluster_subtree_to_one_centroid():
    points = (1024 * make_clustered_vectors(3000, 5)).astype(np.int64)
    is_near = pairwise_squared_distances(points[:200], points[:200]) < 200**2
    representatives = points[:200][~np.tril(is_near, -1).any(axis=1)]
    results = list(BallTree.of(points).search(Codebook(representatives)))
    assert len(results) == 12 and all(len(candidates) == 1 for _, candidates in results)


def test_sample_data_codes_match_brute_force(spark, sample_data):
    rows = zip(*pq.read_table(f"{sample_data}/embeddings.parquet").to_pydict().values())
    assert collect_multiset(
        compressed_embeddings(spark, sample_data)
    ) == brute_force_codes(rows)


def test_drops_invalid_vectors_and_handles_skew(spark, tmp_path, either_cut):
    vectors = make_clustered_vectors(900, 8).tolist()
    valid_rows = [
        (7 * n % 900, vectors[n if n % 3 else 0], n % 4 or None) for n in range(900)
    ]
    valid_rows += [valid_rows[1], (-5, [-1e-9, -0.0] * 4, 9)]
    invalid_vectors = [None, [], [1.0] * 4]
    invalid_vectors += [
        [1.0] * 7 + [last] for last in (None, math.nan, math.inf, -math.inf)
    ]
    rows = [
        *valid_rows,
        *((-n, vector, 1) for n, vector in enumerate(invalid_vectors, 10)),
    ]
    pq.write_table(arrow_embeddings(rows), tmp_path / "embeddings.parquet")
    assert collect_multiset(
        compressed_embeddings(spark, str(tmp_path))
    ) == brute_force_codes(valid_rows)


def test_large_components_do_not_lose_precision(spark, tmp_path):
    rows = [(n, [2.0**20 + n % 271 / 8, -(2.0**20), n / 4, 0.0], 0) for n in range(280)]
    pq.write_table(arrow_embeddings(rows), tmp_path / "embeddings.parquet")
    assert collect_multiset(
        compressed_embeddings(spark, str(tmp_path))
    ) == brute_force_codes(rows, object)


def test_codebooks_round_trip_and_encode_unseen_vectors(spark):
    rows = [(None, [1.0, 2.0], 1), (1, [3.0, -0.5], 2), (1, [0.25, 8.0], None)]
    forest = VectorForest(make_embeddings_df(spark, rows), parts=2, carried=["label"])
    codebooks = forest.train()
    decoded_df = forest.encode(codebooks).select(
        "vec_id", codebooks.decode(col("code")), "label"
    )
    assert sorted(map(tuple, decoded_df.collect()), key=str) == sorted(rows, key=str)

    unseen_rows = [(2, [3.0, 7.0], 0), (3, [1e30, 8.0], 0)]
    codes_df = VectorForest(make_embeddings_df(spark, unseen_rows), parts=2).encode(
        codebooks
    )
    assert collect_multiset(codes_df) == {
        (2, b"\x01\x00", 1024**2): 1,
        (3, b"\x01\x00", None): 1,
    }
    assert "Exchange" not in get_plan_nodes(codes_df)


def test_rejects_dimension_not_divisible_by_subvector_count(spark):
    with pytest.raises(ValueError, match="equal parts"):
        VectorForest(make_embeddings_df(spark, [(1, [1.0] * 6, 0)]))


def test_empty_input_produces_no_codes(spark, tmp_path):
    pq.write_table(arrow_embeddings([]), tmp_path / "embeddings.parquet")
    assert compressed_embeddings(spark, str(tmp_path)).isEmpty()
