import json
import re
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path
from uuid import UUID

import pytest

from logweir.jobs.checkpoint import Wave
from logweir.jobs.etl import ROUTES, EtlJob
from logweir.jobs.progress import ProgressLines
from logweir.jobs.resumable_load import Waves
from logweir.jobs.run import Run, summarize_batch_timing
from logweir.operators import run_display
from logweir.operators.batches import AdaptiveBatches, FileBatches, FixedBatches
from logweir.operators.run_audit import audit_constraints, reconcile_totals
from logweir.plans import batches, etl, shared_sql
from logweir.sources.tables import read_table
from logweir.storage import scratch
from logweir.storage.warehouse import Warehouse
from tests.builders import make_df, make_log_line, log_lines
from tests.compare import assert_same_rows, create_duckdb_with_views, collect_rows
from tests.executions import executed_plans


@pytest.fixture(scope="module")
def lines(spark):
    return log_lines(
        spark,
        [make_log_line(), "junk", make_log_line(status=404)],
        [make_log_line("b", 3600, "/b")] * 3,
    )


def list_data_files(directory) -> list[Path]:
    return list(Path(str(directory)).rglob("part-*"))


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("route", "batching", "sizes"),
    [
        ("stored", FixedBatches(2), [2, 2, 1]),
        ("direct", FileBatches(), [2, 3]),
        ("staged", AdaptiveBatches(200), [3, 2]),
    ],
)
def test_run_saves_consistent_tables_and_cleans_up(
    folder, lines, route, batching, sizes
):
    warehouse = Warehouse(folder / route)
    summary = EtlJob(warehouse, route, batching).run(lines)

    tables = warehouse.results.read_all()
    avg_size = round(5 / len(sizes), 2)
    assert (
        summary.parsed,
        summary.malformed,
        summary.batches,
        summary.avg_batch_size,
    ) == (5, 1, len(sizes), avg_size)
    expected_run = (
        summary.run_id,
        f"spark-{route}",
        batching.configured_size,
        6,
        1,
        len(sizes),
        Decimal(str(avg_size)),
    )
    assert tables["etl_runs"].first()[:7] == expected_run
    assert_same_rows(
        tables["run_batches"].select("batch_id", "records_in_batch"),
        enumerate(sizes, start=1),
    )
    assert json.loads(tables["run_malformed"].first().sample_lines) == ["junk"]
    assert collect_rows(warehouse.quarantine.read()) == [
        (1, 2, "1.log", None, "missing_brackets", "junk")
    ]
    assert all(row.passed for row in audit_constraints(tables).collect())
    assert reconcile_totals(tables).first().verdict == "ok"
    assert not list_data_files(warehouse.work) and not list_data_files(
        warehouse.record_store().path
    )


def test_retained_files_survive_later_runs(warehouse, lines):
    for route in ROUTES:
        EtlJob(warehouse, route, FixedBatches(3), keep=True).run(lines)
    assert_same_rows(
        warehouse.record_store().read_with_batches().groupBy("batch_id").count(),
        [(1, 3), (2, 2)],
    )
    retained_files = list_data_files(warehouse.work) + list_data_files(
        warehouse.record_store().path
    )
    assert {"batch=batch_000002", "daily_traffic", "hourly_errors"} <= {
        part for file in retained_files for part in file.parts
    }

    EtlJob(warehouse).run(lines)
    assert warehouse.record_store().read().isEmpty() and all(
        file.exists() for file in retained_files
    )
    traffic_df = warehouse.results.read("run_daily_traffic")
    assert (
        traffic_df.select("run_id").distinct().count() == 4
        and traffic_df.select("id").distinct().count() == 8
    )


def test_incomplete_run_is_excluded_from_reports(warehouse, lines, monkeypatch):
    def raise_os_error(*args):
        raise OSError("stopped")

    monkeypatch.setattr(Run, "save_malformed", raise_os_error)
    with pytest.raises(OSError):
        EtlJob(warehouse).run(lines)
    tables = warehouse.results.read_all()
    assert not tables["run_daily_traffic"].isEmpty()
    assert run_display.daily_traffic(
        tables["run_daily_traffic"], tables["etl_runs"]
    ).isEmpty()
    with pytest.raises(LookupError):
        run_display.build_run_report(tables)


@pytest.mark.parametrize(
    ("route", "shuffles"), [("stored", 1), ("direct", 0), ("staged", 1)]
)
def test_run_parses_once_shuffles_records_at_most_once_and_removes_scratch_files(
    spread_spark, data_root, tmp_path, monkeypatch, route, shuffles
):
    monkeypatch.setattr(
        scratch, "_shared_root", lambda spark: str(tmp_path / "scratch")
    )
    lines_df = read_table(spread_spark, str(data_root / "sf0.001"), "log_lines")
    with executed_plans(spread_spark) as plans:
        EtlJob(
            Warehouse.at(spread_spark, tmp_path / "warehouse"),
            route,
            FixedBatches(1000),
            keep=True,
        ).run(lines_df)
    assert (
        sum(
            bool(
                re.search(
                    r"log_lines.parquet]\n(Pushed.*\n)?ReadSchema: .*raw_line", plan
                )
            )
            for plan in plans
        )
        == 1
    )
    shuffle_inputs = {
        columns
        for plan in plans
        for columns in re.findall(r"\) Exchange\nInput.*?: (.*)", plan)
    }
    assert (
        sum(
            "http_method" in columns or "line_text" in columns
            for columns in shuffle_inputs
        )
        == shuffles
    )
    assert not list((tmp_path / "scratch").iterdir())


def test_staged_run_scans_for_malformed_lines_once(spark, warehouse, lines):
    with executed_plans(spark) as plans:
        EtlJob(warehouse, "staged").run(lines)
    assert (
        sum(bool(re.search(r"Condition : .*NOT is_record", plan)) for plan in plans)
        == 1
    )


def test_staged_run_quarantines_duplicate_empty_and_null_field_rows(spark, warehouse):
    # Synthetic malformed rows.
    null_position_rows = [(None, None, 9, "no file"), (1, "a", None, "no number")]
    malformed_rows = [
        *null_position_rows,
        (1, "a", 2, ""),
        (1, "a", 3, "junk"),
        (1, "a", 3, "junk"),
        (1, "a", 4, None),
    ]
    summary = EtlJob(warehouse, "staged").run(
        make_df(spark, [(1, "a", 1, make_log_line()), *malformed_rows], "log_lines")
    )

    assert (summary.parsed, summary.malformed) == (1, 6)
    assert_same_rows(
        warehouse.quarantine.read().select(
            "file_id", "file_name", "line_number", "raw_line"
        ),
        malformed_rows,
    )
    stats = warehouse.results.read("run_malformed").first()
    assert (
        stats.total_malformed,
        stats.empty_line_count,
        stats.missing_brackets_count,
    ) == (6, 1, 4)
    assert json.loads(stats.sample_lines) == [line for *_, line in malformed_rows[:5]]


def test_progress_reports_files_and_batches_per_wave(warehouse, lines):
    messages = []
    EtlJob(
        warehouse,
        batching=FixedBatches(1),
        waves=Waves(3),
        progress=ProgressLines(2, messages.append),
    ).run(lines)
    assert [
        re.sub(r"[\d,]+ records/s", "some speed", message) for message in messages
    ] == [
        "file 1 of 2: reading 1.log",
        "file 1 of 2: 1.log gave 2 records",
        "batch 2 is loaded: 2 parsed and 1 malformed so far, some speed",
        "file 2 of 2: reading 2.log",
        "file 2 of 2: 2.log gave 3 records",
        "batch 4 is loaded: 5 parsed and 1 malformed so far, some speed",
        "done: 5 batches, 5 records, 1 malformed lines",
    ]


def test_batch_timing_uses_throughput_of_completing_wave(spark):
    waves = [
        Wave(0, 0, parsed, 0, seconds)
        for parsed, seconds in ((20, 0.5), (9, 0.001), (21, 2.1), (10, 1.0))
    ]
    rows = [(i + 1, 10 * i + 1, 10) for i in range(6)]
    batches_df = make_df(
        spark, rows, "batch_id bigint, first_record_number bigint, record_count bigint"
    )
    assert summarize_batch_timing(batches_df, waves) == (6, 3.601, 40.0, 3)


@pytest.mark.side_by_side
@pytest.mark.parametrize("tables", ["sample", "empty"])
def test_run_summary_has_exact_counts_and_measured_timings(spark, data_dirs, tables):
    (row,) = etl.etl_run_summary(spark, data_dirs[tables]).collect()
    counts_sql = f"SELECT (SELECT count(*) FROM log_lines), count(*) FROM {shared_sql.PARSED_RECORDS}"
    total, parsed = (
        create_duckdb_with_views(data_dirs[tables]).sql(counts_sql).fetchall()[0]
    )
    assert row[1:6] == (
        "spark-stored",
        total,
        parsed,
        total - parsed,
        round(parsed / (total or 1), 6),
    )
    assert (row.total_batches, row.avg_batch_size) == (parsed > 0, parsed)
    assert row.runtime_seconds > row.total_wall_seconds and (
        row.total_wall_seconds > 0
    ) == (parsed > 0)
    assert row.peak_records_per_second * row.total_wall_seconds == pytest.approx(
        parsed, rel=0.001
    )
    assert row.slowest_batch_id == (parsed > 0)


def test_rejects_unknown_route(warehouse):
    with pytest.raises(ValueError, match="route"):
        EtlJob(warehouse, "scenic")


def test_run_metadata_has_uuid_and_current_utc_timestamps(spark, data_root):
    start_time = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    (row,) = batches.record_run_metadata(spark, str(data_root / "sf0.01")).collect()
    counts_sql = f"SELECT (SELECT count(*) FROM log_lines), count(*) FROM {shared_sql.PARSED_RECORDS}"
    total, parsed = (
        create_duckdb_with_views(data_root / "sf0.01").sql(counts_sql).fetchall()[0]
    )
    batch_count = -(-parsed // 50_000)
    assert row[1:6] == (
        50_000,
        total,
        total - parsed,
        batch_count,
        round(Decimal(parsed) / batch_count, 2),
    )
    assert UUID(row.run_id) and row.runtime_seconds > 0
    assert (
        start_time
        <= row.started_at
        <= row.completed_at
        <= datetime.now(UTC).replace(tzinfo=None)
    )
    assert row.started_at.microsecond == row.completed_at.microsecond == 0
