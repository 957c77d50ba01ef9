"""Boundary-value tests with hand-computed results for the thresholds of each analysis."""

import math
from datetime import date, timedelta
from decimal import Decimal
from random import Random

import pytest

from logweir.operators import (
    caching,
    hosts,
    log_quality,
    navigation,
    resources,
    run_audit,
    run_history,
    traffic,
)
from logweir.operators.parsing import parse_records
from logweir.schemas import RUN_TABLE_SCHEMAS
from tests.builders import (
    START_TIME,
    access_records,
    make_child_session,
    make_df,
    make_log_line,
    log_lines,
    record,
    run,
)
from tests.compare import assert_same_rows

HOUR, DAY = 3600, 86_400

pytestmark = pytest.mark.side_by_side


def at(offset_seconds: int):
    return START_TIME + timedelta(seconds=offset_seconds)


def test_traffic_gap_must_exceed_one_hour(spark):
    records_df = access_records(
        spark, [record(second=second) for second in (0, 3600, 7201, 7201)]
    )
    assert_same_rows(traffic.traffic_gaps(records_df), [(at(3600), at(7201), 3601)])


def test_spike_requires_five_errors_and_rate_above_3x_trailing_24h_baseline(spark):
    def make_hourly_records(
        hour: int, error_count: int, request_count: int
    ) -> list[dict]:
        return [
            record(second=hour * HOUR, status=500 if i < error_count else 200)
            for i in range(request_count)
        ]

    at_threshold = make_hourly_records(0, 1, 10) + make_hourly_records(1, 6, 20)
    above_threshold = make_hourly_records(100, 1, 10) + make_hourly_records(124, 5, 16)
    too_few_errors = make_hourly_records(200, 0, 10) + make_hourly_records(201, 4, 4)
    without_baseline = make_hourly_records(300, 0, 10) + make_hourly_records(325, 9, 9)
    records_df = access_records(
        spark, at_threshold + above_threshold + too_few_errors + without_baseline
    )
    assert_same_rows(
        traffic.error_rate_spikes(records_df), [(at(124 * HOUR), 5, 16, 0.3125, 0.1)]
    )


def test_burst_window_excludes_request_at_sixty_seconds(spark):
    seconds_by_host = {"a": [-1, 59, 119], "b": [-1, 58, 100, 159]}
    records_df = access_records(
        spark,
        [
            record(host, second)
            for host, seconds in seconds_by_host.items()
            for second in seconds
        ],
    )
    assert_same_rows(
        hosts.request_bursts(records_df), [("a", 3, 1, at(-1)), ("b", 4, 2, at(-1))]
    )


def test_rollup_counts_distinct_hosts_per_period(spark):
    records = [
        record("a", -1),
        record("a", 0),
        record("a", HOUR - 1),
        record("a", HOUR),
        record("b", DAY, status=400),
    ]
    expected = [
        ("hour", "2023-04-30 23", 1, 100, 0, 1),
        ("hour", "2023-05-01 00", 2, 200, 0, 1),
        ("hour", "2023-05-01 01", 1, 100, 0, 1),
        ("hour", "2023-05-02 00", 1, 100, 1, 1),
        ("day", "2023-04-30", 1, 100, 0, 1),
        ("day", "2023-05-01", 3, 300, 0, 1),
        ("day", "2023-05-02", 1, 100, 1, 1),
        ("month", "2023-04", 1, 100, 0, 1),
        ("month", "2023-05", 4, 400, 1, 2),
        ("all", "all", 5, 500, 1, 2),
    ]
    assert_same_rows(traffic.traffic_rollup(access_records(spark, records)), expected)


def test_host_activity_uses_seven_day_window_and_next_day_retention(spark):
    days_by_host = {"a": [0], "b": [6, 7], "c": [6, 8]}
    records_df = access_records(
        spark,
        [
            record(host, day * DAY)
            for host, days in days_by_host.items()
            for day in days
        ],
    )
    expected = [(1, 1, 1, 0, 1), (7, 2, 2, 1, 3), (8, 1, 0, 0, 2), (9, 1, 0, 0, 2)]
    assert_same_rows(
        traffic.daily_host_activity(records_df),
        [(date(2023, 5, day), *metrics) for day, *metrics in expected],
    )


def test_directory_ends_at_last_slash_before_query_string(spark):
    host_by_path = {"/a": "x", "/a/": "x", "/a/b/c?d/e": "y", "a/b/": "z", "": "z"}
    records_df = access_records(
        spark, [record(host, path=path) for path, host in host_by_path.items()]
    )
    expected = [("/", 0, 3, 300, 2), ("/a/", 1, 2, 200, 2), ("/a/b/", 2, 1, 100, 1)]
    assert_same_rows(resources.directory_traffic(records_df), expected)


def test_error_range_is_400_to_599_and_lower_status_breaks_ties(spark):
    statuses = (399, 400, 404, 404, 499, 500, 599, 599, 600, 600)
    records_df = access_records(
        spark,
        [*(record(f"h{code}", status=code) for code in statuses), record(path="/fine")],
    )
    assert_same_rows(
        resources.failing_resources(records_df), [("/", 10, 7, 2, 3, 0.7, 5, 404)]
    )


def test_tfidf_is_zero_for_resource_requested_by_every_host(spark):
    records_df = access_records(
        spark, [record("a"), record("b"), *[record("b", path="/own")] * 3]
    )
    expected = [
        ("a", "/", 1, 2, 0.0),
        ("b", "/", 1, 2, 0.0),
        ("b", "/own", 3, 1, 0.75 * math.log(2)),
    ]
    assert_same_rows(hosts.resource_tfidf(records_df), expected)


def test_late_requires_positive_lag_and_very_late_requires_over_one_hour(spark):
    files = [
        make_log_line(second=second) for second in (5000, 5000, 4999, 1400, 1399)
    ], [make_log_line(second=0)]
    late_df = log_quality.late_records_by_file(parse_records(log_lines(spark, *files)))
    assert_same_rows(late_df, [(1, 5, 3, 1, 3601), (2, 1, 0, 0, 0)])


def test_duplicate_line_counts_as_new_only_in_first_file(spark):
    lines_df = log_lines(spark, ["a", "a", "b"], ["a", "a", "c", "c", "A"], ["c"])
    assert_same_rows(
        log_quality.duplicate_lines_by_file(lines_df),
        [(1, 3, 0, 2, 1), (2, 5, 2, 2, 1), (3, 1, 1, 0, 0)],
    )


def test_runs_on_same_log_use_earliest_run_as_baseline(spark):
    runs = [
        run("late", 1),
        run("b", 0),
        run("a", 0),
        run("other log", 2, total_records=13),
    ]
    reports = {"a": {200: 5, 304: 5, 404: 5}, "b": {200: 5, 304: 6, 500: 5, 503: 5}}
    reports |= {"late": {200: 5}, "other log": {200: 1}}
    rows = [
        (run_id, status, count)
        for run_id, counts in reports.items()
        for status, count in counts.items()
    ]
    traffic_rows = [
        (n, run_id, "spark", "q1", START_TIME.date(), *status_and_count, 0)
        for n, (run_id, *status_and_count) in enumerate(rows)
    ]
    rows_by_table = {"etl_runs": runs, "run_daily_traffic": traffic_rows}
    tables = {
        name: make_df(spark, rows_by_table.get(name, []), name)
        for name in RUN_TABLE_SCHEMAS
    }
    assert_same_rows(
        run_audit.compare_results(tables),
        [("b", "q1", "a", 1, 1, 1, 2), ("late", "q1", "a", 1, 0, 2, 0)],
    )


def test_median_runtime_excludes_untimed_runs_for_even_and_odd_counts(spark):
    runtimes = {"even": [0, 1, 2, 5, 8], "odd": [1, 2, 9], "untimed": [0]}
    runs = [
        run(f"{backend}{s}", 0, backend, runtime_seconds=Decimal(s))
        for backend, seconds in runtimes.items()
        for s in seconds
    ]
    expected = [
        ("even", 10, 5, 4, 3.5, 3.0),
        ("odd", 10, 3, 3, 2.0, 3.0),
        ("untimed", 10, 1, 0, None, None),
    ]
    assert_same_rows(
        run_history.backend_benchmark(make_df(spark, runs, "etl_runs")), expected
    )


def test_batch_timing_counts_each_timed_batch_once(spark):
    batches = [
        (1, 10, 1.0),
        (2, 20, 0.5),
        (3, 5, 0.5),
        (4, 99, 0),
        (5, 1, -1),
        (1, 999, 1.0),
    ]
    batch_rows = [
        (n, "r", "b", batch_id, 20, size, at(0), at(seconds))
        for n, (batch_id, size, seconds) in enumerate(batches)
    ]
    assert_same_rows(
        run_history.batch_timing_summary(make_df(spark, batch_rows, "run_batches")),
        [("r", 3, 2.0, 40.0, 1)],
    )


def test_dead_link_is_attributed_to_last_page_view_within_30_minutes(spread_spark):
    def make_404_record(second: int, path: str, host: str = "a") -> dict:
        return record(host, second, path, status=404)

    records = [
        make_404_record(0, "/before"),
        record("a", 0, "/old/"),
        record("a", 0, "/new/"),
        record("a", 1, "/logo.png"),
    ]
    records += [
        make_404_record(0, "/x"),
        make_404_record(1800, "/x"),
        make_404_record(1801, "/x"),
        make_404_record(5, "/x", "b"),
    ]
    expected = [
        ("/before", None, 1, 1, at(0)),
        ("/x", "/new/", 2, 1, at(1800)),
        ("/x", None, 2, 2, at(1801)),
    ]
    assert_same_rows(
        navigation.dead_link_sources(access_records(spread_spark, records)), expected
    )


def test_cache_entry_expires_exactly_one_ttl_after_last_miss(spark):
    requests = [(0, 1), (0, 2), (59, 4), (60, 8), (119, 16), (120, -32)]
    records_df = access_records(
        spark, [record(second=second, size=size) for second, size in requests]
    )
    assert_same_rows(
        caching.cache_savings(records_df, [60, 61]),
        [("/", 60, 6, 3, -1, 22), ("/", 61, 6, 4, -1, -18)],
    )


def test_cache_state_is_preserved_across_arrow_batches(spark):
    rng = Random(4)
    requests = sorted(
        (rng.choice(["", "/a", "/b"]), rng.randrange(3000)) for _ in range(300)
    )
    expected = []
    for path, ttl in ((path, ttl) for path in ("", "/a", "/b") for ttl in (40, 700)):
        seconds = [second for request_path, second in requests if request_path == path]
        misses = []
        for second in seconds:
            if not misses or second - misses[-1] >= ttl:
                misses.append(second)
        expected.append((path, ttl, len(seconds), len(seconds) - len(misses)))
    session = make_child_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    records_df = access_records(
        session, [record(second=second, path=path) for path, second in requests]
    )
    assert_same_rows(
        caching.cache_savings(records_df, [40, 700]).drop("total_bytes", "saved_bytes"),
        expected,
    )
