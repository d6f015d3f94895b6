"""Tests for stored tables, data folders and scratch space."""

from functools import partial
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import raise_error

from tallyloom.parallelism import run_concurrently
from tallyloom.schemas import TableSpec
from tallyloom.settings import overridden
from tallyloom.sources import filesystem
from tallyloom.sources.scratch import (
    materialize_as_table,
    create_scratch_folder,
    scratch_scope,
    get_checkpoint_folder,
)
from tallyloom.sources.stored_table import StoredTable
from tallyloom.sources.warehouse import Warehouse, read_table
from tests.support import (
    assert_same_rows,
    make_df,
    rule,
    list_stored_partitions,
    write_tables,
)

TABLE_SPEC = TableSpec("id string, n int")
PARTITIONED_SPEC = TABLE_SPEC._replace(month="n", is_pending="id <=> 'pending'")
RULES = "classification_rules"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, TABLE_SPEC.columns).coalesce(1)


@pytest.fixture
def table(spark, tmp_path, rows):
    return StoredTable(
        spark, str(tmp_path / "table"), TABLE_SPEC, lambda: rows(("a", 0), (None, 0))
    )


def test_writes_apply_in_order(table, rows):
    table.append(rows(("b", 2), ("c", 3)))
    assert_same_rows(table.read(), [(None, 0), ("a", 0), ("b", 2), ("c", 3)])
    table.replace(table.read().filter("n = 2"))
    table.append(rows(("d", 4)))
    assert_same_rows(table.read(), [("b", 2), ("d", 4)])


def test_read_returns_snapshot_unaffected_by_later_writes(table, rows):
    table.append(rows(("b", 1)))
    snapshot_df = table.read()
    table.clear()
    assert (snapshot_df.count(), table.read().count()) == (3, 0)


def test_failed_and_uncommitted_writes_are_ignored(table, rows):
    with pytest.raises(PySparkException):
        table.replace(rows(("x", 1)).withColumn("n", raise_error("lost").cast("int")))
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    rows(("x", 1)).write.options(**no_success_marker).parquet(
        f"{table.path}/000005.replace"
    )
    table.append(rows(("b", 1)))
    assert_same_rows(table.read(), [(None, 0), ("a", 0), ("b", 1)])


def test_tagged_append_is_idempotent(table, rows):
    table.append(rows(("b", 1)), tag="batch-1")
    assert_same_rows(table.append(rows(("c", 2)), tag="batch-1"), [("b", 1)])
    assert table.read().count() == 3


@pytest.mark.parametrize(
    "is_on_a_table", [False, True], ids=["on plain rows", "on a table"]
)
def test_partitioned_writes_match_in_memory_model(spark, tmp_path, rows, is_on_a_table):
    expected = [(name, month) for name in ("old", "pending") for month in range(6)]
    initial = partial(rows, *expected)
    if is_on_a_table:
        initial = StoredTable(
            spark, str(tmp_path / "initial"), PARTITIONED_SPEC, initial
        )
        initial.compact()

    def open_table() -> StoredTable:
        return StoredTable(spark, str(tmp_path / "table"), PARTITIONED_SPEC, initial)

    rng = Random(1)
    operations = ["replace_months", "append", "replace_pending"] * 2
    for index, operation in enumerate([*operations, "replace_months"]):
        new_rows = [(name, rng.randrange(7)) for name in ("pending", str(index))]
        if operation == "replace_months":
            expected = [
                row for row in expected if row[1] not in dict(new_rows).values()
            ]
        elif operation == "replace_pending":
            expected = [row for row in expected if row[0] != "pending"]
        expected += new_rows
        assert_same_rows(getattr(open_table(), operation)(rows(*new_rows)), new_rows)
        assert_same_rows(open_table().read(), expected)

    for folder in open_table().superseded_folders():
        filesystem.delete_folder(spark, folder)
    assert_same_rows(open_table().read(), expected)
    assert_same_rows(
        open_table().read([1, 5]), [row for row in expected if row[1] in (1, 5)]
    )
    assert_same_rows(
        open_table().read(pending=True),
        [row for row in expected if row[0] == "pending"],
    )
    assert (
        open_table().read([]).isEmpty()
        and open_table().is_partitioned() == is_on_a_table
    )


def test_read_prunes_partitions(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path / "a [table]"), PARTITIONED_SPEC)
    table.append(rows(("a", 1), ("b", 2), ("pending", 3)))
    table.append(rows(("c", 1)))

    def list_partitions(**filters) -> list[str]:
        return [Path(file).parent.name for file in table.read(**filters).inputFiles()]

    assert list_partitions(months=[1, 9]) == ["month=1"] * 2 and list_partitions(
        pending=True
    ) == ["month=3"]


@pytest.mark.parametrize(
    ("month", "rewritten"), [(None, ""), ("n % 2", "-months/month=1")]
)
def test_compaction_merges_small_writes_and_preserves_tags(
    spark, tmp_path, rows, month, rewritten
):
    table = StoredTable(spark, str(tmp_path), TABLE_SPEC._replace(month=month))
    for n in (1, 2, 3):
        table.append(rows(("x", n)), tag=str(n))
    for _ in range(2):
        table.compact()
    assert_same_rows(table.append(rows(("again", 1)), tag="1"), [("x", 1)])
    assert list_stored_partitions(tmp_path)[3:] == [f"000004.replace{rewritten}"]
    assert_same_rows(table.read(), [("x", n) for n in (1, 2, 3)])


def test_read_raises_on_unknown_write_mode(table):
    Path(table.path, "000001.other").mkdir(parents=True)
    with pytest.raises(ValueError, match="cannot be read"):
        table.read()


def test_only_in_place_jobs_modify_data_folder(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", classification_rules=[rule("r1", "a", "A")]
    )
    for out_dir, expected_source_count in [
        (None, 1),
        (tmp_path / "apart", 1),
        (data_dir, 2),
    ]:
        warehouse = Warehouse(spark, data_dir, out_dir)
        warehouse.table(RULES).append(make_df(spark, RULES, [rule("r2", "b", "B")]))
        assert warehouse.read(RULES).count() == 2
        assert read_table(spark, data_dir, RULES).count() == expected_source_count


def test_read_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), RULES)


def test_scratch_folder_is_created_in_configured_checkpoint_dir(spark, tmp_path):
    checkpoint_conf = {"spark.checkpoint.dir": tmp_path}
    with overridden(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": False}):
        with overridden(spark, checkpoint_conf):
            assert Path(create_scratch_folder(spark)).parent == tmp_path


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize_as_table(spark.range(1))
    with scratch_scope(spark):
        (scoped_df,) = run_concurrently(
            spark, lambda: materialize_as_table(spark.range(1))
        )
    tables = (outer_df, scoped_df, materialize_as_table(spark.range(1)))
    assert [filesystem.exists(spark, t.inputFiles()[0]) for t in tables] == [
        True,
        False,
        True,
    ]


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=context, conf={}))
