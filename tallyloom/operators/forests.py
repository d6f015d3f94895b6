"""Minimum spanning forest of a graph, computed in a logarithmic number of iterations.

The heaviest edge of a cycle is never in the forest, so each task first prunes such edges locally.
Boruvka's algorithm then repeatedly selects each component's lightest edge to another component.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, struct

from tallyloom.operators.components import connected_components
from tallyloom.operators.joins import LookupTable
from tallyloom.settings import MAX_TASK_LINKS
from tallyloom.sources.scratch import materialize_as_table, materialize_with_metrics

_PARTITION_COLUMNS = ("part", "other_part")


def minimum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the subset of ``edges`` that forms the minimum spanning forest.

    The last two columns are the edge's endpoints. Edges are ranked by sorting on all columns, so
    the result does not depend on how they are partitioned.
    """
    components = [
        col(endpoint).alias(name)
        for endpoint, name in zip(edges.columns[-2:], _PARTITION_COLUMNS)
    ]
    candidates = _prune_edges_per_partition(edges).select(
        struct(*edges.columns).alias("link"), *components
    )
    forest_edges = []
    while True:
        candidates, metrics = materialize_with_metrics(candidates, links=count("*"))
        if not metrics["links"]:
            return reduce(
                DataFrame.union, forest_edges, candidates.select("link")
            ).select("link.*")
        by_component = candidates.withColumn(
            "end", explode(array(*_PARTITION_COLUMNS))
        ).groupBy("end")
        min_edges = by_component.agg(
            F.min(struct("link", *_PARTITION_COLUMNS)).alias("best")
        )
        min_edges = materialize_as_table(min_edges.select("best.*").distinct())
        forest_edges.append(min_edges.select("link"))
        roots = LookupTable(
            connected_components(min_edges.select(*_PARTITION_COLUMNS)), ["node"]
        )
        for name in _PARTITION_COLUMNS:
            with_root = roots.join(
                candidates.withColumn("node", col(name)), ["link"], "left"
            )
            candidates = with_root.withColumn(name, coalesce("root", name)).select(
                "link", *_PARTITION_COLUMNS
            )
        candidates = candidates.filter(col("part") != col("other_part"))


def _prune_edges_per_partition(edges: DataFrame) -> DataFrame:
    max_edges = MAX_TASK_LINKS.of(edges.sparkSession)
    sort_keys = [(name, "ascending") for name in edges.columns]

    def run_kruskal(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk).sort_by(sort_keys)
        parents = {}
        keep_mask = []

        def find_root(node):
            while (parent := parents.get(node, node)) != node:
                parents[node] = parents.get(parent, parent)
                node = parent
            return node

        for endpoints in zip(*(column.to_pylist() for column in table.columns[-2:])):
            src_root, dst_root = map(find_root, endpoints)
            parents[src_root] = dst_root
            keep_mask.append(src_root != dst_root)
        return table.filter(pa.array(keep_mask, pa.bool_())).to_batches()

    def prune_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, num_rows = [], 0
        for batch in batches:
            chunk.append(batch)
            num_rows += len(batch)
            if num_rows > max_edges:
                yield from run_kruskal(chunk)
                chunk, num_rows = [], 0
        if chunk:
            yield from run_kruskal(chunk)

    return edges.mapInArrow(prune_partition, edges.schema.toNullable())
