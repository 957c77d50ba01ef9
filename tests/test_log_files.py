"""Tests for log file ingestion. All file contents, including corrupt files, are synthetic."""

import bz2
import gzip
import zlib

import pyarrow.parquet as pq
import pytest

from logweir.plans import etl, lines, shared_sql, streams
from logweir.plans.etl_sql import saved_reports_sql
from logweir.schemas import LOG_LINES_SCHEMA
from logweir.sources.log_paths import RANGE_BYTES, read_log_paths
from tests.builders import make_arrow_table
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_with_views,
    collect_rows,
)
from tests.odd_tables import generate_fuzzed_rows


def reference_lines(name: str, content: bytes) -> list[str] | None:
    try:
        decompressed = gzip.decompress(content) if name.endswith(".gz") else content
    except (OSError, EOFError, zlib.error):
        return None
    return [line.decode("latin-1") for line in decompressed.splitlines()]


def reference_numbered_lines(uploads: list[tuple]) -> list[tuple]:
    return [
        (upload_id, name, line_number, line)
        for upload_id, name, content in uploads
        for line_number, line in enumerate(
            reference_lines(name, content) or [], start=1
        )
    ]


def load_uploads_and_database(data_dir: str) -> tuple:
    """Return the sorted uploads and a DuckDB connection with their lines registered as ``upload_lines``."""
    uploads = sorted(collect_rows(pq.read_table(f"{data_dir}/log_uploads.parquet")))
    conn = create_duckdb_with_views(data_dir)
    conn.register(
        "upload_lines",
        make_arrow_table(reference_numbered_lines(uploads), LOG_LINES_SCHEMA),
    )
    return uploads, conn


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_read_log_files_returns_numbered_lines(spread_spark, data_dirs, tables):
    uploads, _ = load_uploads_and_database(data_dirs[tables])
    numbered_lines = enumerate(reference_numbered_lines(uploads), start=1)
    expected = (
        (upload_id, line_number, name, position, line)
        for position, (upload_id, name, line_number, line) in numbered_lines
    )
    assert_same_rows(lines.read_log_files(spread_spark, data_dirs[tables]), expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_check_log_files_reports_status_counts_and_duplicates(spark, data_dirs, tables):
    uploads, conn = load_uploads_and_database(data_dirs[tables])
    per_file_sql = f"SELECT file_id, count(*) FROM {shared_sql.parsed_records_sql('upload_lines')} GROUP BY file_id"
    record_counts = dict(conn.sql(per_file_sql).fetchall())
    expected, first_id_by_content = [], {}
    for upload_id, name, content in uploads:
        raw_lines = reference_lines(name, content)
        status = "corrupt" if raw_lines is None else "ok" if raw_lines else "empty"
        first_id = (
            first_id_by_content.setdefault(content, upload_id)
            if raw_lines
            else upload_id
        )
        duplicate_of = first_id if first_id != upload_id else None
        expected.append(
            (
                upload_id,
                name,
                len(content),
                status,
                len(raw_lines or []),
                record_counts.get(upload_id, 0),
                duplicate_of,
            )
        )
    assert_same_rows(lines.check_log_files(spark, data_dirs[tables]), expected)


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_run_from_files_saves_only_selected_reports(spark, data_dirs, tables):
    _, conn = load_uploads_and_database(data_dirs[tables])
    reports_sql = saved_reports_sql(shared_sql.parsed_records_sql("upload_lines"))
    expected_sql = f"SELECT * EXCLUDE (resource_path) FROM ({reports_sql}) WHERE query_name <> 'q2'"
    assert_matches_sql(
        etl.etl_run_from_files(spark, data_dirs[tables]), conn, expected_sql
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
def test_watch_log_folder_deduplicates_identical_files(spark, data_dirs, tables):
    uploads, conn = load_uploads_and_database(data_dirs[tables])
    parsed_sql = shared_sql.parsed_records_sql("upload_lines")
    per_file_sql = f"SELECT file_id, count(*), sum(bytes_transferred) FROM {parsed_sql} GROUP BY file_id"
    totals_by_file = {row[0]: row[1:] for row in conn.sql(per_file_sql).fetchall()}
    ids_by_dedup_key = {}
    for upload_id, name, content in uploads:
        ids_by_dedup_key.setdefault((".gz" * name.endswith(".gz"), content), []).append(
            upload_id
        )
    expected = []
    for dedup_key, ids in ids_by_dedup_key.items():
        raw_lines, (record_count, total_bytes) = reference_lines(
            *dedup_key
        ), totals_by_file.get(ids[0], (0, 0))
        status = "corrupt" if raw_lines is None else "ok" if raw_lines else "empty"
        expected.append(
            (
                ids[0],
                len(ids),
                status,
                record_count,
                total_bytes,
                len(raw_lines or []) - record_count,
            )
        )
    assert_same_rows(streams.watch_log_folder(spark, data_dirs[tables]), expected)


@pytest.mark.parametrize(
    "range_bytes", [RANGE_BYTES, 70_001], ids=["in one range", "in several"]
)
def test_reads_files_of_any_name_and_size_in_listed_order(
    spark, tmp_path, caplog, range_bytes
):
    line_endings = [b"\n", b"\r\n", b"\r"]
    large_log = b"".join(
        b"line %d \xe9\x85\x0c%s" % (i, line_endings[i % 3]) for i in range(15_000)
    )
    files = {
        name: content for _, name, content in generate_fuzzed_rows()["log_uploads"]
    } | {
        "z long+%41[1]*.log": large_log,
        "long.gz": gzip.compress(large_log),
        "padded.gz": gzip.compress(b"padded") + bytes(80_000),
        "marked.log": b"\xef\xbb\xbf" + large_log[:80_000],
        "x.bz2": bz2.compress(large_log) * 9,
        "plain.deflate": large_log[:80_000],
        "_hidden.log": b"underscore",
        ".hidden.log": b"dot",
        "bad sum.gz": gzip.compress(large_log)[:-8] + bytes(8),
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    names = [*reversed(files), "a.log"]

    source = read_log_paths(
        spark, [tmp_path / name for name in names], range_bytes
    ).name_corrupt_files()

    assert_same_rows(
        source.lines(),
        reference_numbered_lines(
            [(n, name, files[name]) for n, name in enumerate(names, start=1)]
        ),
    )
    assert {name for name in files if f"{name}, is corrupt" in caplog.text} == {
        "cut.gz",
        "plain.gz",
        "bad sum.gz",
    }
    assert (source.ranges.count() > len(names)) == (range_bytes < len(large_log))


@pytest.mark.side_by_side
@pytest.mark.parametrize("range_bytes", [1, 2, 5])
def test_byte_ranges_can_split_lines_and_line_endings(spark, tmp_path, range_bytes):
    content = b"\r\na\r\r\n\n\rbb\r\na line longer than a range\n\r\nend"
    path = tmp_path / f"{range_bytes}.log"
    path.write_bytes(content)
    source = read_log_paths(spark, [f"file://{path}"], range_bytes)
    assert_same_rows(
        source.lines(), reference_numbered_lines([(1, path.name, content)])
    )


def test_rejects_directories_and_missing_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match=f"absent.log, .*{tmp_path.name}$"):
        read_log_paths(spark, [tmp_path / "absent.log", tmp_path])
