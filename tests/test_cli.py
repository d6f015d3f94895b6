"""Test the CLI end to end, from an empty data folder to reports."""

import json
from pathlib import Path

import pytest

from tallyloom.cli import JOBS, main
from tests.support import (
    assert_same_rows,
    line,
    rule,
    make_statement_file,
    write_files,
    write_tables,
)


def test_ingest_migrate_follow_and_report(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path / "data", classification_rules=[rule("r1", "hotel", "Viagem")]
    )
    inbox = write_files(
        tmp_path / "inbox", {"a.csv": make_statement_file(line(description="Hotel"))}
    )

    main(["ingest", inbox, "--data", data_dir])
    assert json.loads(capsys.readouterr().out)["total_inserted"] == 1

    main(["run", "remap_taxonomy", "--data", data_dir, "--out", data_dir])
    write_files(
        Path(inbox),
        {"b.csv": make_statement_file(line(description="Hotel", amount="-4"))},
    )
    main(["follow", "statement_files", inbox, "--data", data_dir, "--quiet", "0"])

    main(
        [
            "run",
            "period_category_totals",
            "--data",
            data_dir,
            "--save",
            str(tmp_path / "totals"),
        ]
    )
    totals_df = spark.read.parquet(str(tmp_path / "totals")).filter("depth = 2")
    expected = [("Viagem", 10.0, 0.0), ("Entretenimento", 0.0, 4.0)]
    assert_same_rows(totals_df.select("category", "spent", "received"), expected)

    capsys.readouterr()
    main(["superseded", "--data", data_dir])
    folders = capsys.readouterr().out.split()
    assert {Path(folder).parent.name for folder in folders} == {"staged_entries"}


def test_rule_crud_starting_from_empty_data_folder(spark, tmp_path, capsys):
    def run_rule_command(*args: str) -> str:
        main(["rule", *args, "--data", str(tmp_path)])
        return capsys.readouterr().out

    options = ["--pattern", "Café", "--category", "Food", "--subcategory", "Out"]
    added = json.loads(run_rule_command("add", *options))
    rule_id = added["rule_id"]
    patched = json.loads(
        run_rule_command("patch", rule_id, "--category", "Drink", "--no-subcategory")
    )
    changes = {
        "outcome": "updated",
        "manual_category": "Drink",
        "manual_subcategory": None,
    }
    assert patched == added | changes
    assert rule_id in run_rule_command("find", "--pattern", "FÉ")
    assert rule_id not in run_rule_command(
        "find", "--pattern", "FÉ", "--subcategory", "out"
    )

    rejected_commands = {
        "invalid": ("add", "--pattern", "no category"),
        "empty_patch": ("patch", rule_id),
        "not_found": ("patch", "unknown", "--category", "x"),
    }
    for reason, args in rejected_commands.items():
        with pytest.raises(SystemExit, match=reason):
            run_rule_command(*args)

    run_rule_command("delete", rule_id)
    assert rule_id not in run_rule_command("find")


def test_job_parameters_can_be_set(spark, awkward_data, tmp_path):
    output_path = str(tmp_path / "forecast")
    settings = ["--set", "first_period=11-2023", "--set", "history_months=6"]
    main(
        [
            "run",
            "forecast_category_spend",
            "--data",
            awkward_data,
            "--save",
            output_path,
            *settings,
        ]
    )
    periods_df = spark.read.parquet(output_path).select("settlement_period").distinct()
    assert_same_rows(periods_df, [("05-2024",), ("06-2024",), ("07-2024",)])


def test_report_job_rejects_output_folder(empty_data):
    with pytest.raises(SystemExit, match="changes no table"):
        main(["run", "list_rules", "--data", empty_data, "--out", empty_data])


def test_every_job_is_listed_with_a_summary(capsys):
    main(["jobs"])
    lines = capsys.readouterr().out.splitlines()
    assert [entry.split()[0] for entry in lines] == list(JOBS)
    assert all(entry.endswith((".", "?")) for entry in lines)
