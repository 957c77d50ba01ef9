"""Tests for physical plan properties that cannot be verified from query results on small tables."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame

from logweir.operators.parsing import validate_lines
from logweir.plans import history, lines, staging, traffic, visitors
from logweir.schemas import RECORD_FIELDS
from logweir.sources.tables import read_table
from tests.builders import access_records, record

# The JVM interprets methods above this size instead of JIT-compiling them, which is many times slower.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def data_dir(data_root) -> str:
    return str(data_root / "sf0.001")


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize(
    ("query", "columns"),
    [
        (traffic.daily_traffic, "log_date status_code bytes_transferred"),
        (traffic.hourly_errors, "host log_date log_hour status_code"),
        (
            traffic.traffic_rollup,
            "host log_date log_hour status_code bytes_transferred",
        ),
        (lines.malformed_top_reasons, "raw_line"),
    ],
)
def test_report_uses_single_scan_with_column_pruning(spark, data_dir, query, columns):
    (schema,) = re.findall("ReadSchema: (.*)", get_query_plan(query(spark, data_dir)))
    assert re.findall(r"(\w+):", schema) == columns.split()


def test_hosts_are_counted_only_for_top_resources(spark, data_dir):
    plan = get_query_plan(traffic.top_resources(spark, data_dir))
    scanned_columns = sorted(
        re.findall(r"(\w+):", schema) for schema in re.findall("ReadSchema: (.*)", plan)
    )
    assert scanned_columns == [
        ["host", "resource_path"],
        ["resource_path", "bytes_transferred"],
    ]
    assert "BroadcastHashJoin" in plan


def test_error_filter_is_pushed_down_to_scan(spark, data_dir):
    assert "GreaterThanOrEqual(status_code,400)" in get_query_plan(
        traffic.hourly_error_hosts(spark, data_dir)
    )


def test_run_report_pushes_run_id_filter_down_to_every_scan(spark, data_dir):
    pushed_filters = re.findall(
        "PushedFilters: (.*)", get_query_plan(history.run_report(spark, data_dir))
    )
    assert len(pushed_filters) == 5 and all(
        "In(run_id" in scan_filters for scan_filters in pushed_filters
    )


def test_date_filter_prunes_record_store_partitions(spark, warehouse):
    store = warehouse.record_store()
    store.replace(access_records(spark, [record()]))
    assert re.search(
        r"PartitionFilters: .*= 2023-05-01",
        get_query_plan(store.read().where("log_date = '2023-05-01'")),
    )


def test_top_n_limit_is_applied_before_shuffle(spark, data_dir):
    assert "TakeOrderedAndProject" in get_query_plan(
        traffic.top_resources(spark, data_dir)
    )
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_query_plan(traffic.daily_top_resources(spark, data_dir), "simple"),
    )


def test_sessionization_preaggregates_and_shuffles_twice(spark, data_dir):
    plan = get_query_plan(visitors.visitor_sessions(spark, data_dir), "simple")
    assert plan.count("Exchange") == 2 and "partial_count" in plan.split("Exchange")[-1]


@pytest.mark.parametrize(
    "query",
    [
        lambda spark, data_dir: validate_lines(
            read_table(spark, data_dir, "log_lines"), RECORD_FIELDS
        ),
        lines.parse_access_log,
        lines.recover_quarantined_lines,
        lines.normalize_legacy_records,
        staging.read_staged_rows,
        staging.read_result_lines,
    ],
)
def test_parsing_runs_in_single_jit_compilable_codegen_stage(spark, data_dir, query):
    df = query(spark, data_dir)
    (method_size,) = re.findall(
        r"maxMethodCodeSize:(\d+)", get_query_plan(df, "codegen")
    )
    assert int(method_size) < MAX_COMPILED_METHOD_BYTES
    assert not re.search("Exchange|Python|Arrow", get_query_plan(df))
