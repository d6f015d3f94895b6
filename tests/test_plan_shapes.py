"""Tests for the physical plan properties that job performance depends on at scale."""

import re

import pytest

from tallyloom.operators.misreadings import find_single_edit_edges
from tallyloom.parallelism import repartition_small_input
from tallyloom.plans import (
    classification,
    rules,
    spending,
    statements,
)
from tallyloom.schemas import LEDGER
from tallyloom.settings import overridden
from tallyloom.sources.warehouse import Warehouse


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain(job) -> str:
        job(spark, sample_data).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.MULTILINE))


@pytest.mark.parametrize("job", [statements.validate_files])
def test_cleaning_avoids_python_udfs_and_shuffles(plan_of, job):
    plan = plan_of(job)
    assert "Python" not in plan and "Exchange" not in plan


def test_matching_runs_one_udf_with_pushdown_and_pruning_and_no_shuffle(plan_of):
    plan = plan_of(classification.unmatched_transactions)
    assert count_nodes(plan, "ArrowEvalPython") == 1 and "Exchange" not in plan
    assert "EqualTo(classification_review_status,pending)" in plan
    assert "bank" not in re.search("ReadSchema: .*", plan)[0]


@pytest.mark.parametrize(
    "job",
    [
        classification.match_rules,
        classification.approx_nearest_rule,
        rules.search_rules,
        spending.refund_matches,
    ],
)
def test_jobs_avoid_cartesian_and_nested_loop_joins(plan_of, either_strategy, job):
    plan = plan_of(job)
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


@pytest.fixture
def no_automatic_broadcast(spark):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield


@pytest.mark.parametrize("job", [classification.reclassify_pending])
def test_read_after_update_needs_no_join_or_shuffle(
    tmp_path, plan_of, no_automatic_broadcast, job
):
    assert count_nodes(plan_of(lambda *args: job(*args, tmp_path)), "Exchange") == 0
    read_plan = plan_of(lambda *args: Warehouse(*args, tmp_path).read(LEDGER))
    assert "Exchange" not in read_plan and "Join" not in read_plan


def test_single_edit_matching_avoids_python_udfs(plan_of):
    def build_edges(spark, _):
        return find_single_edit_edges(
            spark.range(99).selectExpr("hex(id) AS name", "id"), "name", "id"
        )

    assert "Python" not in plan_of(build_edges)


def test_rank_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(spending.top_merchants))


def test_repartitions_only_inputs_with_few_files(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for num_files in (1, parallelism):
        path = str(tmp_path / f"{num_files}-files")
        spark.range(0, 1000, numPartitions=num_files).write.mode("ignore").parquet(path)
        df = spark.read.parquet(path)
        assert (repartition_small_input(df) is df) == (num_files == parallelism)
