import gzip
import os
import re
import time
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from pathlib import Path
from random import Random
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from logweir.plans import streams_sql
from logweir.storage.quarantine import Quarantine
from logweir.streaming import ingest, reports, sessions
from logweir.streaming.inbox import Inbox
from logweir.streaming.replay import replay
from tests.builders import make_arrow_table, make_df, make_log_line, log_lines, record
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    create_duckdb_with_views,
    collect_rows,
    parse_utc,
)
from tests.executions import executed_plans
from tests.odd_tables import generate_fuzzed_rows


class IngestOutcomes(ingest.LineIngest):
    result = ingest.LineIngest.outcomes


JOBS = {
    ingest.LineIngest: ("log_lines", streams_sql.INGESTED_LINES_BY_FILE),
    IngestOutcomes: ("log_lines", streams_sql.LINE_OUTCOMES),
    ingest.DistinctRecords: ("access_records", streams_sql.DISTINCT_RECORDS),
    reports.DailyTraffic: ("log_lines", streams_sql.DAILY_TRAFFIC_FROM_LINES),
    reports.TopResources: ("access_records", streams_sql.TOP_RESOURCES),
    reports.HourlyErrors: ("access_records", streams_sql.HOURLY_ERRORS),
    reports.ErrorAlerts: ("access_records", streams_sql.ERROR_ALERTS),
    sessions.VisitorSessions: ("access_records", streams_sql.SESSIONS_WITHOUT_PATHS),
}


def deliver_in(folder, job_class, rows=None):
    """Write rows to the inbox and process all available input with a new job instance, simulating a restart."""
    inbox = Path(folder.uri) / "inbox"
    inbox.mkdir(parents=True, exist_ok=True)
    if rows is not None:
        pq.write_table(
            make_arrow_table(rows, job_class.input.schema), inbox / f"{uuid4()}.parquet"
        )
    job = job_class(folder / "job")
    job.catch_up(Inbox(folder / "inbox"), state_partitions=2)
    return job


@pytest.fixture
def deliver(folder):
    return partial(deliver_in, folder)


@pytest.fixture
def stored_lines(spark, folder):
    log_lines(spark, [make_log_line()] * 5, [make_log_line()] * 4, [""]).write.parquet(
        (folder / "lines").uri
    )
    return spark.read.parquet((folder / "lines").uri)


@pytest.mark.side_by_side
@pytest.mark.parametrize("job_class", JOBS, ids=lambda job_class: job_class.__name__)
def test_out_of_order_input_and_micro_batch_replay_do_not_change_result(
    folder, data_dirs, job_class
):
    class FailAfterWrite(job_class):
        def store(self, changes, delivery):
            super().store(changes, delivery)
            raise OSError("stopped")

    table_name, reference_sql = JOBS[job_class]
    rows = generate_fuzzed_rows()[table_name]
    Random(5).shuffle(rows)
    deliver = partial(deliver_in, folder / job_class.__name__)
    deliver(job_class, rows[:300])
    with pytest.raises(StreamingQueryException, match="stopped"):
        deliver(FailAfterWrite, rows[300:500])
    result_df = deliver(job_class, rows[500:]).result()
    assert_matches_sql(
        result_df, create_duckdb_with_views(data_dirs["odd"]), reference_sql
    )


def test_restart_without_new_input_adds_no_rows(deliver):
    deliver(
        ingest.LineIngest,
        [
            (1, "a.log", 1, make_log_line()),
            (1, "a.log", 2, make_log_line()),
            (1, "a.log", 3, ""),
        ],
    )
    assert collect_rows(deliver(ingest.LineIngest).result()) == [(1, 2, 200, 1)]


def test_stream_accepts_any_file_name_and_records_skipped_files(
    folder, tmp_path, caplog
):
    compressed = gzip.compress(
        f"{make_log_line()}\r\n{make_log_line(status=404)}".encode()
    )
    (tmp_path / "logs").mkdir()
    # Truncate one gzip file to simulate corruption.
    for name, content in {
        "_a.log": f"junk\n{make_log_line()}\n".encode(),
        "b.gz": compressed,
        "cut.gz": compressed[:-3],
    }.items():
        (tmp_path / "logs" / name).write_bytes(content)
    inbox = Inbox(folder / "logs", has_log_files=True, max_files=2)

    ingest_job = ingest.LineIngest(folder / "ingest")
    traffic_job = reports.DailyTraffic(folder / "traffic")
    for job in (ingest_job, traffic_job):
        job.catch_up(inbox)
        ledger_df = job.ledger.table.read().select("file_name", "outcome")
        assert_same_rows(
            ledger_df, [("_a.log", "loaded"), ("b.gz", "loaded"), ("cut.gz", "corrupt")]
        )

    assert_same_rows(ingest_job.result().drop("file_id"), [(1, 100, 1), (2, 200, 0)])
    assert_same_rows(
        traffic_job.result(), [("2023-05-01", 200, 2, 200), ("2023-05-01", 404, 1, 100)]
    )
    assert (
        caplog.messages.count("skipped cut.gz: corrupt")
        == ingest_job.progress.read().count()
        == 2
    )
    with pytest.raises(ValueError, match="parsed records"):
        reports.TopResources(folder / "top").start(inbox)


def test_follow_deduplicates_reuploaded_files(spark, folder, tmp_path, caplog):
    job = ingest.FileIngest(folder / "job")
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job.follow, Inbox(folder / "logs", has_log_files=True), 1)
        try:
            for expected_commits, (name, size) in enumerate(
                [("a.log", 1), ("again.log", 1), ("a.log", 20)], start=1
            ):
                (tmp_path / name).write_text(make_log_line(size=size))
                (tmp_path / name).rename(log_dir / name)
                deadline = time.monotonic() + 120
                while len(job.progress.commit_folders()) < expected_commits:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.1)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert_same_rows(
        job.result().drop("upload_id"), [(2, "ok", 1, 1, 0), (1, "ok", 1, 20, 0)]
    )
    assert "skipped again.log: copy" in caplog.text


def test_replay_splits_single_file_into_micro_batches_parsed_once(spark, folder):
    job = ingest.LineIngest(folder)
    with executed_plans(spark) as plans:
        replay(log_lines(spark, [make_log_line()] * 9), job)
    assert_same_rows(
        job.progress.read().select("delivery", "total_parsed"), [(1, 3), (2, 6), (3, 9)]
    )
    assert sum("RLIKE" in plan for plan in plans) == 3


def test_ingest_writes_records_once_without_rereading(spark, deliver):
    with executed_plans(spark) as plans:
        job = deliver(
            ingest.LineIngest, [(1, "a.log", 1, make_log_line()), (1, "a.log", 2, "")]
        )
    assert sum("protocol_version" in plan for plan in plans) == 1
    assert collect_rows(job.sink.read()) == [(None, 1, 1, None, *record().values())]
    assert collect_rows(job.quarantine.read()) == [
        (1, 2, "a.log", None, "empty_line", "")
    ]


@pytest.mark.parametrize("is_quarantined", [False, True])
def test_ingest_writes_exactly_once_after_quarantine_failure(
    deliver, monkeypatch, is_quarantined
):
    original_append = Quarantine.append

    def fail_on_append(*args):
        if is_quarantined:
            original_append(*args)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(Quarantine, "append", fail_on_append)
        deliver(
            ingest.LineIngest, [(1, "a.log", 1, make_log_line()), (1, "a.log", 2, "")]
        )
    job = deliver(ingest.LineIngest, [(2, "b.log", 1, "")])
    assert_same_rows(job.result(), [(1, 1, 100, 1), (2, 0, 0, 1)])
    assert_same_rows(
        job.progress.read().select("delivery", "total_parsed", "total_malformed"),
        [(1, 1, 1), (2, 1, 2)],
    )
    assert len(job.sink.commit_folders()) == 1


def test_daily_traffic_backfill_does_not_sort(spark, folder, stored_lines):
    with executed_plans(spark) as plans:
        report_df = replay(stored_lines, reports.DailyTraffic(folder))
    assert collect_rows(report_df) == [("2023-05-01", 200, 9, 900)]
    assert plans and not any(re.search(r"\bSort\b", plan) for plan in plans)


@pytest.mark.parametrize(
    "places",
    [
        [(1, 1)] * 4,
        [(None, 1), (None, 2), (None, 3)],
        [(1, None), (2, None), (2, None), (3, 7), (4, None)],
    ],
)
def test_backfill_processes_lines_with_duplicate_or_null_positions_once(
    spark, folder, places
):
    lines = make_df(
        spark,
        [(file_id, "a.log", number, make_log_line()) for file_id, number in places],
        "log_lines",
    )
    assert collect_rows(replay(lines, reports.DailyTraffic(folder))) == [
        ("2023-05-01", 200, len(places), 100 * len(places))
    ]


def test_backfill_reports_progress_without_sorting(spark, folder, stored_lines):
    with executed_plans(spark) as plans:
        outcomes_df = replay(stored_lines, IngestOutcomes(folder))
    assert_same_rows(
        outcomes_df.where("line_count > 0"),
        [("parsed", 9, 0.9), ("empty_line", 1, 0.1)],
    )
    assert plans and not any(re.search(r"\bSort\b", plan) for plan in plans)


def test_ingest_keeps_shuffle_partitions_within_bypass_merge_threshold(
    spark, folder, stored_lines
):
    job = IngestOutcomes(folder / "job")
    with executed_plans(spark) as plans:
        job.catch_up(Inbox(folder / "lines"), state_partitions=400)
    assert_same_rows(
        job.result().where("line_count > 0"),
        [("parsed", 9, 0.9), ("empty_line", 1, 0.1)],
    )
    assert job.sink.read().count() == 9
    partition_counts = [
        int(count)
        for count in re.findall(
            r"hashpartitioning\(log_date#\d+, (\d+)\)", "".join(plans)
        )
    ]
    assert partition_counts and max(partition_counts) <= int(
        spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")
    )


def test_starting_job_leaves_session_config_unchanged(spark, deliver):
    original_conf = spark.conf.getAll
    deliver(reports.DailyTraffic)
    assert spark.conf.getAll == original_conf


def test_file_with_old_modification_time_is_ingested(deliver, tmp_path):
    deliver(ingest.DistinctRecords, [record()])
    late_file = tmp_path / "inbox" / "late.parquet"
    pq.write_table(
        make_arrow_table([record(second=1)], ingest.DistinctRecords.input.schema),
        late_file,
    )
    os.utime(late_file, (1e9, 1e9))
    assert deliver(ingest.DistinctRecords).result().count() == 2


def test_each_micro_batch_writes_progress_row(deliver):
    deliver(ingest.LineIngest, [(1, "a.log", 1, make_log_line()), (1, "a.log", 2, "")])
    progress_df = deliver(
        ingest.LineIngest, [(2, "b.log", 1, make_log_line())]
    ).progress.read()
    actual_df = progress_df.selectExpr(
        "delivery", "total_parsed", "total_malformed", "records_per_second > 0"
    )
    assert_same_rows(actual_df, [(1, 1, 1, True), (2, 2, 1, True)])


def test_alert_is_retracted_when_late_records_lower_error_rate(deliver):
    alerts_df = deliver(
        reports.ErrorAlerts, [record(status=500)] * 5 + [record()] * 20
    ).result()
    assert alerts_df.count() == 4
    alerts_df = deliver(reports.ErrorAlerts, [record(second=-1)]).result()
    assert collect_rows(alerts_df) == [(parse_utc("2023-05-01 00:00"), 5, 25, 0.2)]


def test_late_record_merges_two_sessions(deliver):
    assert (
        deliver(sessions.VisitorSessions, [record(second=0), record(second=3600)])
        .result()
        .count()
        == 2
    )
    merged_df = deliver(
        sessions.VisitorSessions, [record(second=1800, status=404)]
    ).result()
    assert collect_rows(merged_df) == [
        (
            "a.example",
            parse_utc("2023-05-01 00:00"),
            parse_utc("2023-05-01 01:00"),
            3,
            300,
            1,
        )
    ]


def test_micro_batch_reads_only_nearby_days_and_long_sessions(spark, deliver):
    monitor_records = [
        record("monitor", second) for second in range(0, 9 * 86_400, 1800)
    ]
    deliver(
        sessions.VisitorSessions,
        [*monitor_records, *(record(second=day * 86_400) for day in range(9))],
    )
    with executed_plans(spark) as plans:
        job = deliver(sessions.VisitorSessions, [record("monitor", 9 * 86_400)])
    assert set(
        re.findall(r"/sessions/commit.*?, \.\.\. (\d+) entries", "".join(plans))
    ) == {"2"}
    assert_same_rows(
        job.result().select("host", "request_count"),
        [("monitor", 433), *[("a.example", 1)] * 9],
    )


def test_new_top_resource_counts_hosts_from_previous_micro_batches(deliver):
    top_records = [
        record(f"h{visit}", path=f"/{number:02d}")
        for number in range(20)
        for visit in range(3)
    ]
    deliver(
        reports.TopResources,
        [*top_records, record("a", path="/late"), record("b", path="/late")],
    )
    new_records = [
        *(record(host, path="/late") for host in "bbc"),
        record("new", path="/05"),
    ]
    top_rows = collect_rows(deliver(reports.TopResources, new_records).result())
    assert (
        top_rows[:3]
        == [("/late", 1, 5, 500, 3), ("/05", 2, 4, 400, 4), ("/00", 3, 3, 300, 3)]
        and top_rows[-1][0] == "/18"
    )
