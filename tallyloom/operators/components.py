"""Connected components in a number of iterations that is logarithmic in the component size.

Implements the alternating large-star/small-star algorithm (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014). Between iterations each task also runs union-find on its own edges,
which resolves short chains at once. When few edges remain between stars, a single task merges them.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from tallyloom.operators.joins import LookupTable, SaltedGroups
from tallyloom.parallelism import compact_output_partitions
from tallyloom.settings import MAX_TASK_LINKS
from tallyloom.sources.scratch import (
    materialize,
    materialize_as_table,
    materialize_with_metrics,
)


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for the graph given by a two-column edge list.

    ``root`` is the smallest node in the component. Roots themselves have no row in the output.
    """
    src, dst = links.columns
    edges = links.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    while True:
        by_node = edges.distinct().hint("rebalance", "node")
        edges = materialize_as_table(
            compact_output_partitions(_collapse_within_tasks(by_node))
        )
        shared = compact_output_partitions(_find_shared_nodes(edges))
        shared, metrics = materialize_with_metrics(shared, links=F.sum("links"))
        if not metrics["links"]:
            return edges
        if metrics["links"] <= MAX_TASK_LINKS.of(links.sparkSession):
            return materialize_as_table(_merge_stars(edges, shared))
        edges = _small_star(materialize(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's root with the smallest node that the root itself points to, if any."""
    by_root = SaltedGroups(edges, ["root"], ["node"])
    next_hops = edges.select(col("node").alias("root"), col("root").alias("next"))
    min_next_hops = by_root.agg(F.min("next").alias("next"), together_with=next_hops)
    return by_root.join_back(min_next_hops).select(
        "node", coalesce("next", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its roots to the smallest of those roots."""
    by_node = SaltedGroups(edges, ["node"], ["root"])
    joined = by_node.join_back(by_node.agg(F.min("root").alias("lowest")))
    new_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return joined.select(new_node.alias("node"), col("lowest").alias("root"))


def _find_shared_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple roots, or both a root and children. ``links`` is the out-degree."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    out_degree = count_if(col("side") == 0).alias("links")
    degrees = endpoints.groupBy("node").agg(count("*").alias("uses"), out_degree)
    return degrees.filter((col("links") > 0) & (col("uses") > 1)).drop("uses")


def _merge_stars(edges: DataFrame, shared: DataFrame) -> DataFrame:
    """Collapse the edges of ``shared`` nodes in one task, then remap all other nodes by root."""
    collapsed = _collapse_within_tasks(
        edges.join(shared, "node", "left_semi").repartition(1)
    )
    root_mapping = LookupTable(collapsed.toDF("root", "lowest"), ["root"])
    leaves = root_mapping.join(
        edges.join(shared, "node", "left_anti"), ["node"], "left"
    )
    return leaves.select("node", coalesce("lowest", "root").alias("root")).union(
        root_mapping.table
    )


def _collapse_within_tasks(edges: DataFrame) -> DataFrame:
    max_edges = MAX_TASK_LINKS.of(edges.sparkSession)

    def union_find(chunk: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        table = pa.Table.from_batches(chunk)
        node_ids = pc.unique(
            pa.chunked_array(table["node"].chunks + table["root"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(column, node_ids).to_numpy() for column in table.columns
        )
        parent = np.arange(len(node_ids))
        while (parent[src] != parent[dst]).any():
            roots = parent[src], parent[dst]
            np.minimum.at(parent, np.maximum(*roots), np.minimum(*roots))
            while (parent[parent] != parent).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(node_ids)))
        return pa.table(
            {"node": node_ids.take(non_roots), "root": node_ids.take(parent[non_roots])}
        ).to_batches()

    def collapse_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += len(batch)
            if num_edges > max_edges:
                yield from union_find(chunk)
                chunk, num_edges = [], 0
        if chunk:
            yield from union_find(chunk)

    return edges.mapInArrow(collapse_partition, edges.schema.toNullable())
