"""Reading real files. The broken statements are made up for the tests."""

import csv
import io
import os
import zlib
from random import Random

import pyarrow.fs
import pytest

from tallyloom.operators.cleaning import trim_statement_fields
from tallyloom.plans.statements import scan_statements
from tallyloom.schemas import STATEMENT_FIELDS
from tallyloom.settings import (
    MAX_NAMED_FILES,
    MAX_WHOLE_FILE_BYTES,
    MAX_WINDOW_ROWS,
    overridden,
)
from tallyloom.sources import direct_access, filesystem
from tallyloom.sources.archive import UnpackedArchive
from tallyloom.sources.statement_files import check_files
from tallyloom.sources.statement_folder import StatementFolder, Uploads
from tallyloom.sources.warehouse import read_table
from tests.support import (
    EDGE_CASE_FILE_NAMES,
    HEADER,
    WRONG_CHECKSUM,
    assert_same_rows,
    timestamp_at,
    make_df,
    line,
    make_statement_file,
    write_files,
)

SMALL_SPLIT_SETTINGS = {
    MAX_WHOLE_FILE_BYTES.key: 0,
    MAX_WINDOW_ROWS.key: 0,
    "spark.sql.files.maxPartitionBytes": 4096,
}


def collect_descriptions(scan) -> list[tuple]:
    return (
        trim_statement_fields(scan.records)
        .select("file_path", "row_no", "description")
        .collect()
    )


def test_reports_status_for_every_file(spark, tmp_path, either_strategy):
    files = {
        "deep/er/good (1)+%20[x].csv": make_statement_file(line()),
        "header only.csv": HEADER.encode(),
        "zero +%41.csv": b"",
        "blank.csv": "\ufeff \n\xa0".encode(),
        "upper.CSV": make_statement_file(line()),
        "latin.csv": make_statement_file(line(), line(description="caf?")).replace(
            b"?", b"\xe9"
        ),
        "few.csv": HEADER.replace("owner", "x").replace("bank", "y").encode()
        + b"\n1|2",
    }
    scan = StatementFolder(spark, write_files(tmp_path / "in [box]", files)).scan()
    expected_statuses = [
        ("deep/er/good (1)+%20[x].csv", "ok", None),
        ("header only.csv", "ok", None),
        ("zero +%41.csv", "empty", None),
        ("blank.csv", "empty", None),
        ("upper.CSV", "ignored", None),
        ("latin.csv", "bad_encoding", None),
        ("few.csv", "missing_columns", "bank,owner"),
    ]
    assert_same_rows(scan.files, expected_statuses)
    assert_same_rows(
        collect_descriptions(scan), [("deep/er/good (1)+%20[x].csv", 2, "Corner Shop")]
    )


def test_reports_unreadable_file_without_failing_scan(spark, tmp_path):
    files = {
        "damaged.csv": make_statement_file(line()),
        "good.csv": make_statement_file(line()),
    }
    folder = write_files(tmp_path, files | {".damaged.csv.crc": WRONG_CHECKSUM})
    scan = StatementFolder(spark, folder).scan()
    assert_same_rows(
        scan.files, [("damaged.csv", "unreadable", None), ("good.csv", "ok", None)]
    )


@pytest.mark.parametrize("settings", [{}, SMALL_SPLIT_SETTINGS], ids=["whole", "split"])
def test_partially_corrupt_file_yields_no_rows(spark, tmp_path, settings):
    content = make_statement_file(*[line()] * 200)
    chunk_crcs = (
        zlib.crc32(content[offset : offset + 512]).to_bytes(4)
        for offset in range(0, len(content), 512)
    )
    checksums = WRONG_CHECKSUM[:8] + b"".join(chunk_crcs)
    files = {
        "damaged.csv": content[:9000] + b"?" + content[9001:],
        ".damaged.csv.crc": checksums,
    }
    files |= {"_sound:1.csv": content, "._sound:1.csv.crc": checksums}
    with overridden(spark, settings):
        scan = StatementFolder(spark, write_files(tmp_path, files)).scan()
    expected_statuses = [
        ("damaged.csv", "unreadable", None),
        ("_sound:1.csv", "ok", None),
    ]
    assert_same_rows(scan.files, expected_statuses)
    assert_same_rows(scan.records.groupBy("file_path").count(), [("_sound:1.csv", 200)])


@pytest.mark.parametrize("settings", [{}, SMALL_SPLIT_SETTINGS], ids=["whole", "split"])
def test_ignores_stale_checksum(spark, tmp_path, settings):
    write_files(
        tmp_path, {".replaced.csv.crc": WRONG_CHECKSUM}, modified=timestamp_at(0)
    )
    folder = StatementFolder(
        spark, write_files(tmp_path, {"replaced.csv": make_statement_file(line())})
    )
    with overridden(spark, settings):
        assert_same_rows(
            collect_descriptions(folder.scan()), [("replaced.csv", 2, "Corner Shop")]
        )


def test_reads_regular_files_without_python_fallback(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(direct_access, "read_whole")
    monkeypatch.delattr(direct_access, "read_lines")
    files = dict.fromkeys(
        ["a.csv", "_old/b.csv", "c:d/e.csv"], make_statement_file(line())
    )
    files["large +%41.csv"] = "\ufeff".encode() + make_statement_file(*[line()] * 9, "")
    with overridden(spark, {MAX_WHOLE_FILE_BYTES.key: 500}):
        scan = StatementFolder(spark, write_files(tmp_path, files)).scan()
    assert_same_rows(
        scan.records.groupBy("file_path").count(), zip(files, [1, 1, 1, 9])
    )


def test_reads_files_when_max_named_files_is_exceeded(spark, tmp_path):
    folder = StatementFolder(
        spark, write_files(tmp_path, {"_old/b.csv": make_statement_file(line())})
    )
    with overridden(spark, {MAX_NAMED_FILES.key: 0}):
        assert_same_rows(
            collect_descriptions(folder.scan()), [("_old/b.csv", 2, "Corner Shop")]
        )


@pytest.mark.parametrize("is_reachable", [True, False])
def test_resolves_folder_from_session_config(
    spark, tmp_path, monkeypatch, is_reachable
):
    write_files(
        tmp_path, dict.fromkeys(["a.csv", "_b.csv"], make_statement_file(line()))
    )
    if not is_reachable:
        monkeypatch.setattr(direct_access.StorageLocation, "reachable", lambda _: None)
    mount_table = f"mounts{int(is_reachable)}"
    with overridden(
        spark, {f"fs.viewfs.mounttable.{mount_table}.link./in": tmp_path.as_uri()}
    ):
        scan = StatementFolder(spark, f"viewfs://{mount_table}/in").scan()
    expected_paths = ["a.csv", "_b.csv"] if is_reachable else ["a.csv"]
    assert_same_rows(scan.records.select("file_path"), zip(expected_paths))


def test_opens_s3_bucket_with_session_credentials(spark, monkeypatch):
    # The credentials, endpoint and bucket are dummy values.
    settings = {
        "fs.s3a.access.key": "general-key",
        "fs.s3a.secret.key": "made-up-secret",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.bucket.books.access.key": "own-key",
        "fs.s3a.bucket.books.endpoint": "storage.invalid",
    }
    monkeypatch.setattr(filesystem, "resolved", lambda _, path: path)
    monkeypatch.setattr(pyarrow.fs, "S3FileSystem", dict)
    with overridden(spark, settings):
        location = direct_access.resolve_storage_location(spark, "s3a://books/in")
    expected_options = {
        "access_key": "own-key",
        "secret_key": "made-up-secret",
        "scheme": "http",
    }
    assert location.open() == (
        expected_options | {"endpoint_override": "storage.invalid"},
        "books/in",
    )
    assert "secret" not in repr(location)


@pytest.mark.parametrize("trusts_record_ends", [False, True])
def test_classifies_uploads_by_modification_time(spark, tmp_path, trusts_record_ends):
    terminated = make_statement_file(line(), "")
    unterminated = make_statement_file(line())
    write_files(tmp_path, {"done with.csv": terminated}, modified=timestamp_at(1))
    write_files(
        tmp_path,
        {"settled.csv": unterminated, "_settled.csv": unterminated},
        modified=timestamp_at(2),
    )
    partial_uploads = {
        "cut.csv": unterminated,
        "_cut.csv": unterminated,
        "empty.csv": b"",
    }
    partial_uploads["in quotes.csv"] = terminated + b'1|"a\n'
    write_files(
        tmp_path,
        partial_uploads | {"young.csv": terminated},
        modified=timestamp_at(2.001),
    )
    scan = StatementFolder(spark, tmp_path).scan(
        Uploads(timestamp_at(1), timestamp_at(2), trusts_record_ends)
    )
    expected_statuses = dict.fromkeys([*partial_uploads, "young.csv"], "unfinished")
    expected_paths = [
        "settled.csv",
        "_settled.csv",
        *["young.csv"] * trusts_record_ends,
    ]
    expected_statuses |= dict.fromkeys(expected_paths, "ok")
    assert_same_rows(
        scan.files.select("file_path", "status"), expected_statuses.items()
    )
    assert_same_rows(scan.records.select("file_path"), zip(expected_paths))


@pytest.mark.parametrize("folders_per_task", [1, 100])
def test_discovers_files_with_edge_case_names(
    spark, tmp_path, monkeypatch, folders_per_task
):
    monkeypatch.setattr(direct_access, "_FOLDERS_PER_TASK", folders_per_task)
    names = [*EDGE_CASE_FILE_NAMES, "x/y/z.csv"]
    files = dict.fromkeys(
        [*names, os.fsdecode(b"caf\xe9.csv")], make_statement_file(line())
    )
    scan = StatementFolder(spark, write_files(tmp_path, files)).scan()
    assert_same_rows(
        collect_descriptions(scan), [(name, 2, "Corner Shop") for name in names]
    )
    assert_same_rows(
        scan.files.filter("status != 'ok'"), [(r"caf\xe9.csv", "unreadable", None)]
    )


@pytest.mark.parametrize("name", ["absent", "a.csv", "*"])
def test_raises_when_path_is_not_a_directory(spark, tmp_path, name):
    write_files(tmp_path, {"a.csv": make_statement_file(line())})
    with pytest.raises(FileNotFoundError, match="not a folder"):
        StatementFolder(spark, tmp_path / name).scan()


def test_maps_columns_by_per_file_header(spark, tmp_path):
    columns = ["description", "", *reversed(STATEMENT_FIELDS), "extra"]
    header = "|".join(f'" {name.upper()} "' for name in columns)
    record = "|".join(
        ["shadowed", "unnamed", *reversed(STATEMENT_FIELDS), "x", "surplus"]
    )
    files = {
        "a/s.csv": f"\ufeff\r\n \r\n{header}\r\n\r\n{record}\r\n \r\n".encode(),
        "b/s.csv": make_statement_file(HEADER, "1|NULL|"),
    }
    records_df = trim_statement_fields(
        StatementFolder(spark, write_files(tmp_path, files)).scan().records
    )
    expected = [
        ("a/s.csv", 2, "s.csv", *STATEMENT_FIELDS),
        ("b/s.csv", 2, "s.csv", *STATEMENT_FIELDS),
        ("b/s.csv", 3, "s.csv", "1", "NULL", "", *[None] * 7),
    ]
    assert_same_rows(records_df, expected)


def test_unbalanced_quote_does_not_affect_other_records(spark, tmp_path):
    raw_descriptions = ['"never closed', "plain", '"Bar" do 5" C\\', '"a|b"']
    files = {
        "s.csv": make_statement_file(
            *[line(description=text) for text in raw_descriptions]
        )
    }
    expected = ['"never closed', "plain", 'Bar do 5" C\\', "a|b"]
    scan = StatementFolder(spark, write_files(tmp_path, files)).scan()
    assert_same_rows(
        collect_descriptions(scan),
        [("s.csv", n, text) for n, text in enumerate(expected, 2)],
    )


@pytest.mark.parametrize("settings", [{}, SMALL_SPLIT_SETTINGS], ids=["whole", "split"])
def test_csv_writer_output_round_trips(spark, tmp_path, settings):
    rng = Random(3)
    tokens = ["a", "é🛒", "|", '"', '""', "\n", "\r\n", "\n\n", "\\", " "]
    records = [
        ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in STATEMENT_FIELDS]
        for _ in range(600)
    ]
    records.append(['"x"\n' * 4000, *"abcdefghi"])
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|").writerows([STATEMENT_FIELDS, *records])
    folder = write_files(tmp_path, {"s.csv": buffer.getvalue().encode()})
    with overridden(spark, settings):
        parsed_df = trim_statement_fields(StatementFolder(spark, folder).scan().records)
    expected = [
        ("s.csv", n, "s.csv", *map(str.strip, r)) for n, r in enumerate(records, 2)
    ]
    assert_same_rows(parsed_df, expected)


def test_parsed_sample_statements_match_stdlib_csv_reader(spark, sample_data):
    archive_df = read_table(spark, sample_data, "statement_files")
    valid_files_df = archive_df.join(
        check_files(archive_df).filter("status = 'ok'"), "file_path"
    )
    expected = []
    for file in valid_files_df.collect():
        buffer = io.StringIO(file.content.decode().removeprefix("\ufeff").strip())
        header, *records = filter(None, csv.reader(buffer, delimiter="|"))
        column_indices = {
            name.strip().lower(): index for index, name in enumerate(header)
        }
        for row_no, record in enumerate(records, 2):
            values = dict(enumerate(map(str.strip, record)))
            fields = [values.get(column_indices[name]) for name in STATEMENT_FIELDS]
            expected.append((file.file_path, row_no, *fields))
    assert_same_rows(scan_statements(spark, sample_data).drop("source_file"), expected)


def test_whole_file_and_split_reads_agree_on_malformed_quoting(spark, tmp_path):
    rng = Random(4)
    tokens = ["a", "|", "|", '"', '"', "\n", "\r\n", " "]
    files = {
        f"{n}.csv": make_statement_file("".join(rng.choices(tokens, k=3000)))
        for n in range(8)
    }
    folder = StatementFolder(spark, write_files(tmp_path, files))
    with overridden(spark, SMALL_SPLIT_SETTINGS):
        split_scan = folder.scan()
    assert_same_rows(
        trim_statement_fields(split_scan.records),
        trim_statement_fields(folder.scan().records),
    )


def test_archive_extraction_prevents_path_traversal(spark, tmp_path):
    paths = [
        "../up.csv",
        "/root.csv",
        "_a/.b.csv",
        ".csv",
        "x.csv",
        "x.csv/y.csv",
        "n" * 400 + ".csv",
    ]
    entries = [
        {"file_path": path, "content": make_statement_file(line())} for path in paths
    ]
    archive = UnpackedArchive(spark, tmp_path / "folder")
    archive.add(
        make_df(spark, "statement_files", [*entries, {"file_path": "lost.csv"}])
    )
    expected_statuses = [(path, "ok", None) for path in paths] + [
        ("lost.csv", "unreadable", None)
    ]
    assert_same_rows(archive.scan().files, expected_statuses)
    assert [child.name for child in tmp_path.iterdir()] == ["folder"]
