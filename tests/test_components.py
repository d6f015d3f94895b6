"""Test how the connected components workload is distributed across tasks."""

from pyspark.sql.functions import spark_partition_id

from tallyloom.operators import components
from tallyloom.settings import overridden
from tests.support import assert_same_rows


def test_small_graph_is_distributed_across_partitions(spark, monkeypatch):
    original_collapse = components._collapse_within_tasks
    partition_sizes = []

    def collapse_spy(edges_df):
        counts_df = (
            edges_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        partition_sizes.extend(row["count"] for row in counts_df.collect())
        return original_collapse(edges_df)

    monkeypatch.setattr(components, "_collapse_within_tasks", collapse_spy)
    hub_edges = [(hub, hub + 1) for hub in range(19)]
    edges = (
        hub_edges + [(node, node % 20) for node in range(20, 2_000)] + [(5_000, 5_001)]
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        roots_df = components.connected_components(
            spark.createDataFrame(edges, "one int, other int")
        )
    assert_same_rows(
        roots_df, [(node, 0) for node in range(1, 2_000)] + [(5_001, 5_000)]
    )
    assert max(partition_sizes) < len(edges) / 4
