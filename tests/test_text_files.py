"""Tests for batch files, report files and the CSV export. Malformed lines are synthetic."""

import csv
from pathlib import Path

from logweir.operators import staged
from logweir.operators.batches import FileBatches, FixedBatches
from logweir.operators.checked_log import CheckedLog
from logweir.operators.report_lines import filter_valid_rows, parse_report_lines
from logweir.report_kinds import DAILY_TRAFFIC, TOP_RESOURCES
from logweir.schemas import RUN_TABLE_SCHEMAS
from logweir.sources.csv_export import CsvExport
from logweir.sources.report_files import ReportFiles
from logweir.sources.staged_files import read_batch_files, write_batch_files
from logweir.storage.files import SharedPath
from tests.builders import make_child_session, make_df, make_log_line, log_lines, run
from tests.compare import assert_same_rows
from tests.executions import executed_plans
from tests.odd_tables import EDGE_CASE_STRINGS


def read_text_files(folder, pattern: str) -> str:
    return "".join(
        file.read_text("utf-8") for file in sorted(Path(str(folder)).glob(pattern))
    )


def test_writes_batch_as_single_utf8_file_in_input_order(spark, folder, tmp_path):
    log = CheckedLog(
        log_lines(
            spark, [make_log_line("\xe9", size=size) for size in range(50)]
        ).repartition(4)
    )
    write_batch_files(log.records(), FixedBatches(30).spans(log), folder / "staged")
    (second_batch_file,) = tmp_path.glob("staged/batch=batch_000002/*/*.txt")
    expected = [
        f"\xe9\t2023-05-01\t0\tGET\t/\tHTTP/1.0\t200\t{size}" for size in range(30, 50)
    ]
    assert second_batch_file.read_text("utf-8").splitlines() == expected


def test_splits_large_batch_into_ordered_parts_in_one_directory(spark, folder):
    log = CheckedLog(
        make_df(
            spark,
            [(1, "a.log", size * 9000, make_log_line(size=size)) for size in range(12)],
            "log_lines",
        )
    )
    write_batch_files(
        log.records(),
        FileBatches().spans(log),
        folder / "staged",
        lines_per_file=4,
        spans_per_pass=3,
    )
    assert (folder / "staged/batch=batch_000001").names() == [
        "part=000000",
        "part=000001",
        "part=000002",
    ]
    assert [
        int(line.split()[-1])
        for line in read_text_files(folder, "staged/*/*/*.txt").splitlines()
    ] == list(range(12))
    parsed_df = staged.with_staged_fields(read_batch_files(folder / "staged"))
    expected = [(1, size + 1, size) for size in range(12)]
    assert_same_rows(
        parsed_df.select("batch_file_id", "line_number", "bytes_transferred"), expected
    )


def test_computes_file_names_per_span_not_per_record(spark, folder):
    log = CheckedLog(log_lines(spark, [make_log_line()] * 3))
    with executed_plans(spark) as plans:
        write_batch_files(log.records(), FixedBatches(2).spans(log), folder / "staged")
    assert ["line_text" in plan for plan in plans if "format_string" in plan] == [False]


def test_batch_files_preserve_order_with_duplicates_empty_lines_and_null_keys(
    spark, folder
):
    # Synthetic malformed rows.
    numbered_lines = [
        (1, make_log_line("a")),
        (2, None),
        (3, ""),
        (3, ""),
        (4, make_log_line("b")),
        (40_000, make_log_line("c")),
    ]
    rows = [
        *((1, None, number, text) for number, text in numbered_lines),
        (2, None, None, make_log_line("d")),
        (None, None, 1, "junk"),
    ]
    log = CheckedLog(make_df(spark, rows, "log_lines"))
    write_batch_files(
        log.records(), FixedBatches(2).spans(log), folder / "staged", spans_per_pass=1
    )
    batch_contents = (
        read_text_files(folder, f"staged/batch=batch_00000{number}/part=000000/*.txt")
        for number in (1, 2)
    )
    assert [
        [line[0] for line in content.splitlines()] for content in batch_contents
    ] == [["a", "b"], ["c"]]


def test_reads_and_validates_arbitrary_tsv_directory(spark, tmp_path):
    edge_case_line = '"\xe9\t2023-05-01\tx\tGET\t\t\t200\t+5\textra'
    input_dir = tmp_path / "batch_99"
    input_dir.mkdir()
    (input_dir / "batch_000007.tsv").write_text(f"{edge_case_line}\n", "utf-8")
    (input_dir / "other.tsv").write_text(
        "".join(f"h{number}\n" for number in range(1, 101))
    )
    (input_dir / "third.tsv").write_text(f" \n{edge_case_line}", "utf-8")
    session = make_child_session(spark, {"spark.sql.files.maxPartitionBytes": "150"})
    lines_df = read_batch_files(SharedPath(session, str(input_dir)))
    parsed_df = staged.with_staged_fields(lines_df)
    expected_fields = ('"\xe9', "2023-05-01", None, "GET", None, None, 200, 5)
    host_only_rows = [
        (8, number, f"h{number}", *[None] * 7) for number in range(1, 101)
    ]
    expected = [
        (7, 1, *expected_fields),
        *host_only_rows,
        (9, 1, " ", *[None] * 7),
        (9, 2, *expected_fields),
    ]
    assert_same_rows(parsed_df.drop("line_text", "field_count"), expected)
    file_stats_df = staged.with_sample_lines(
        staged.count_faults_by_file(parsed_df), lines_df
    )
    expected = [
        (7, 1, [edge_case_line]),
        (8, 0, ["h1", "h2"]),
        (9, 1, [edge_case_line]),
    ]
    assert_same_rows(
        file_stats_df.select("batch_file_id", "usable_rows", "sample_lines"), expected
    )


def test_warns_on_unusable_or_empty_staged_input(spark, caplog):
    lines_df = make_df(
        spark,
        [(1, 1, "h\td\t0\tGET\t/\t\t200\t1"), (2, 1, "h,d,0,GET,/,,200,1")],
        "staged_lines",
    )
    for input_df in (lines_df, lines_df.limit(0)):
        staged.warn_if_unusable(
            staged.count_faults_by_file(staged.with_staged_fields(input_df))
        )
    assert caplog.messages == [
        "1 of 2 staged files have no usable row; the first is 2",
        "the staged input is empty",
    ]


def test_report_files_are_sorted_and_overwrite_previous_output(spark, folder):
    schema = "resource_path string, request_count bigint, total_bytes bigint, distinct_hosts bigint"
    rows = [("", 1, 0, 1), ("\ta\t1\t", 9, -5, 2), ('"b\\', 1, 7, 1)]
    report_files = ReportFiles(folder, TOP_RESOURCES).write(
        make_df(spark, [("/old", 1, 1, 1)], schema)
    )
    assert_same_rows(report_files.write(make_df(spark, rows, schema)).read(), rows)
    assert (
        read_text_files(folder, "**/*.txt")
        == '\ta\t1\t\t9\t-5\t2\n\t1\t0\t1\n"b\\\t1\t7\t1\n'
    )


def test_warns_on_dropped_lines_and_missing_reports(spark, folder, caplog):
    raw_lines = ["d\t200\t1\t2", " ", "WARN something", "d\t200\t1\t2.0"]
    lines_df = make_df(
        spark,
        [("r", "q1", number, text) for number, text in enumerate(raw_lines)],
        "result_lines",
    )
    assert filter_valid_rows(parse_report_lines(lines_df)).count() == 1
    assert ReportFiles(folder, DAILY_TRAFFIC).read().isEmpty()
    for warning in (
        "dropped 2 report lines",
        "top_resources report has no rows",
        "daily_traffic report has no files",
    ):
        assert warning in caplog.text


def test_latest_csv_export_round_trips_through_spark_and_stdlib_readers(
    spark, folder, tmp_path
):
    resource_paths = [*EDGE_CASE_STRINGS, "a\rb", '""', "null"]
    resource_rows = [
        (number, "r", "b", "q2", path, 1, 2, 3)
        for number, path in enumerate(resource_paths)
    ]
    history = {name: make_df(spark, [], name) for name in RUN_TABLE_SCHEMAS} | {
        "etl_runs": make_df(spark, [run("r")], "etl_runs")
    }
    (tmp_path / "top_resources").mkdir()
    (tmp_path / "top_resources/notes.txt").write_text("keep")
    for rows in (resource_rows[:2], resource_rows):
        export = CsvExport(folder)
        export.write(
            history
            | {
                "run_top_resources": make_df(spark, rows, "run_top_resources").coalesce(
                    1
                )
            }
        )
    assert_same_rows(export.read()[TOP_RESOURCES], resource_rows)
    assert (tmp_path / "top_resources/notes.txt").read_text() == "keep"
    (csv_path,) = (tmp_path / "top_resources").rglob("*.csv")
    with csv_path.open(encoding="utf-8", newline="") as csv_file:
        header, *rows = csv.reader(csv_file)
    assert header == RUN_TABLE_SCHEMAS["run_top_resources"].names and rows == [
        list(map(str, row)) for row in resource_rows
    ]
