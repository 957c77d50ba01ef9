from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from logweir.jobs.finish_runs import save_report_rows
from logweir.operators.report_lines import filter_valid_rows, parse_report_lines
from logweir.operators.run_audit import audit_constraints
from logweir.report_kinds import HOURLY_ERRORS
from logweir.schemas import RUN_TABLE_SCHEMAS
from logweir.storage.result_store import ResultStore
from logweir.storage.table import Table
from tests.builders import make_df, run
from tests.compare import assert_same_rows, collect_rows

LOG_DATE = date(2022, 1, 1)


@pytest.fixture
def store(spark, folder) -> ResultStore:
    """Seed a store with runs started 91, 90 and 0 days before the latest, one row per run and one orphan row."""
    run_ids = ["old", "edge", "new", "ghost"]
    traffic = [
        (row_id, run_id, "spark", "q1", LOG_DATE, 200, 1, 1)
        for row_id, run_id in enumerate(run_ids)
    ]
    history = {
        "etl_runs": [run("old", 0), run("edge", 1), run("new", 91)],
        "run_daily_traffic": traffic,
    }
    result_store = ResultStore(folder)
    result_store.import_history(
        {name: make_df(spark, rows, name) for name, rows in history.items()}
    )
    return result_store


def stop(*arguments, **options):
    raise OSError("stopped")


def get_run_ids(store: ResultStore, table_name: str) -> list[str]:
    return sorted(
        run_id for (run_id,) in collect_rows(store.read(table_name).select("run_id"))
    )


def test_create_preserves_existing_tables_and_reports_failures(store, tmp_path):
    (tmp_path / "run_batches").write_text("a file in the way")
    outcomes = store.create()
    assert list(outcomes.values()) == [
        "present",
        "failed",
        "present",
        "created",
        "created",
        "created",
    ]
    assert get_run_ids(store, "etl_runs") == ["edge", "new", "old"]


def test_validate_checks_stored_schema(spark, folder, store):
    store.create()
    assert all(row.passed for row in store.validate().collect())
    drifted_df = (
        make_df(spark, [], "run_batches")
        .drop("id", "backend")
        .withColumnRenamed("run_id", "RUN_ID")
    )
    Table(folder / "run_batches", drifted_df.schema.add("note", "string")).replace(
        drifted_df.withColumn("note", F.lit(""))
    )
    assert collect_rows(store.validate().where("not passed")) == [
        ("run_batches", True, ["backend", "id"], False)
    ]
    assert collect_rows(ResultStore(folder / "nowhere").validate()) == [
        (name, False, [], False) for name in RUN_TABLE_SCHEMAS
    ]


def test_interrupted_delete_completes_on_retry(store, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store.tables["etl_runs"], "replace", stop)
        store.delete_runs_older_than(90)
    store.delete_runs_older_than(90)
    locations = [table.location() for table in store.tables.values()]
    store.delete_runs_older_than(90)
    assert [table.location() for table in store.tables.values()] == locations
    assert get_run_ids(store, "etl_runs") == ["edge", "new"]
    assert get_run_ids(store, "run_daily_traffic") == ["edge", "ghost", "new"]


def test_delete_run_then_truncate(store):
    store.delete_run("new")
    assert get_run_ids(store, "run_daily_traffic") == ["edge", "ghost", "old"]
    store.truncate()
    assert all(df.isEmpty() for df in store.read_all().values())
    assert all(row.passed for row in store.validate().collect())


def test_save_run_rejects_duplicate_run_id(spark, store):
    with pytest.raises(ValueError, match="saved already"):
        store.save_run("old", make_df(spark, [run("old")], "etl_runs"))


def test_schema_violations_are_stored_with_rejection_reason(spark, store):
    schema = (
        "run_id string, backend string, log_date string, log_hour int, error_count bigint, total_requests bigint, "
        "error_rate double, distinct_hosts bigint"
    )
    cases = [
        ("2022-01-01", 1, 1 / 128),
        ("2022-02-30", 1, 0.5),
        ("2022-01-01", 40000, 0.5),
        ("2022-01-01", 2, 1e4),
    ]
    input_df = make_df(
        spark,
        [("new", "spark", day, hour, 1, 128, rate, 1) for day, hour, rate in cases],
        schema,
    )
    assert store.save_report(HOURLY_ERRORS, input_df) == 1
    expected_row = ("new", "spark", "q3", LOG_DATE, 1, 1, 128, Decimal("0.007812"), 1)
    assert collect_rows(store.read("run_hourly_errors").drop("id")) == [expected_row]
    rejection_reasons = [
        "log_date is not a real date",
        "log_hour does not fit smallint",
        "error_rate does not fit decimal(10,6)",
    ]
    assert_same_rows(store.set_aside.read().select("refusal"), zip(rejection_reasons))


def test_save_report_rows_is_idempotent(spark, store):
    report_lines = [
        ("new", "q1", "2022-01-01\t404\t1\t1"),
        ("new", "q2", "/a\t1\t1\t1"),
        ("old", "q2", "/a\t1\t1\t1"),
        ("new", "q3", "2022-13-01\t0\t1\t1\t1.0\t1"),
        ("ghost", "q2", "/a\t1\t1\t1"),
    ]
    lines_df = make_df(
        spark,
        [(run_id, name, 1, text) for run_id, name, text in report_lines],
        "result_lines",
    )

    def save_and_snapshot() -> list:
        save_report_rows(store, filter_valid_rows(parse_report_lines(lines_df)))
        return [
            sorted(collect_rows(df))
            for df in (*store.read_all().values(), store.set_aside.read())
        ]

    first_snapshot = save_and_snapshot()
    assert [len(rows) for rows in first_snapshot] == [3, 0, 4, 2, 0, 0, 1]
    assert save_and_snapshot() == first_snapshot


def test_interrupted_save_completes_on_retry_without_duplicating_rejected_rows(
    spark, store, monkeypatch
):
    raw_lines = ["2022-01-01\t0\t1\t1\t1.0\t1", "2022-13-01\t0\t1\t1\t1.0\t1"]
    lines_df = make_df(
        spark,
        [("new", "q3", number, text) for number, text in enumerate(raw_lines)],
        "result_lines",
    )
    parsed_df = filter_valid_rows(parse_report_lines(lines_df))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(store.tables["run_hourly_errors"], "write", stop)
        save_report_rows(store, parsed_df)
    assert collect_rows(save_report_rows(store, parsed_df)) == [
        ("new", "q3", "saved", 2, 1, 1, Decimal(1))
    ]
    assert store.set_aside.read().count() == 1


def test_appended_rows_get_new_ids(spark, store):
    store.append("run_daily_traffic", store.read("run_daily_traffic").repartition(3))
    assert store.read("run_daily_traffic").select("id").distinct().count() == 8


def test_audit_counts_not_null_violations(spark, store):
    batches = [
        (1, "new", None, 1, 1, 1),
        (2, None, "spark", 1, 1, 1),
        (3, "new", "spark", 2, 1, 1),
    ]
    audit_df = audit_constraints(
        store.read_all() | {"run_batches": make_df(spark, batches, "run_batches")}
    )
    assert collect_rows(audit_df.where("table_name = 'run_batches'")) == [
        ("run_batches", 3, 2, 0, 1, 0, False)
    ]
