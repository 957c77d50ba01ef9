from datetime import date

import pytest

from logweir.jobs.incremental import (
    CurrentDailyTraffic,
    DailyTrafficTotals,
    ResourceTotals,
)
from logweir.storage.keyed_table import KeyedTable
from tests.builders import access_records, make_df, record, run
from tests.compare import assert_same_rows


def test_merge_is_idempotent_across_restarts(spark, folder):
    first_df = access_records(spark, [record(status=200), record(status=304)])
    second_df = access_records(spark, [record(status=200), record(status=404)])
    loads = [("a", first_df), ("b", second_df), ("b", second_df), ("a", first_df)]
    assert [DailyTrafficTotals(folder).merge(*load) for load in loads] == [
        True,
        True,
        False,
        False,
    ]
    expected = [
        (200, 2, 200, "updated"),
        (304, 1, 100, "kept"),
        (404, 1, 100, "inserted"),
    ]
    assert_same_rows(DailyTrafficTotals(folder).read("b").drop("log_date"), expected)


def test_host_counts_stay_exact_when_merge_fails_between_writes(
    spark, folder, monkeypatch
):
    def raise_os_error(*args):
        raise OSError("stopped")

    ResourceTotals(folder).merge(
        "a", access_records(spark, [record("x"), record("x", path="/old")])
    )
    second_df = access_records(
        spark, [record("x"), record("y"), record("y"), record("y", path="")]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(KeyedTable, "upsert", raise_os_error)
        ResourceTotals(folder).merge("b", second_df)
    assert [ResourceTotals(folder).merge("b", second_df) for _ in range(2)] == [
        True,
        False,
    ]
    expected = [("/", 4, 400, 2, 1), ("/old", 1, 100, 1, 0), ("", 1, 100, 1, 1)]
    assert_same_rows(ResourceTotals(folder).read("b"), expected)


@pytest.mark.parametrize("order", [["old", "new"], ["new", "old", "new"]])
def test_latest_run_overwrites_entire_dates_regardless_of_apply_order(
    spark, folder, order
):
    day1, day2 = date(2022, 1, 1), date(2022, 1, 2)
    rows = [
        ("old", day1, 200),
        ("old", day2, 200),
        ("old", day2, 404),
        ("new", day2, 200),
        ("new", day2, 200),
    ]
    traffic_rows = [
        (n, run_id, "?", "q1", day, status, n, 0)
        for n, (run_id, day, status) in enumerate(rows)
    ]
    traffic_df = make_df(spark, traffic_rows, "run_daily_traffic")
    runs = {"old": run("old", 0), "new": run("new", 1)}
    for run_id in order:
        CurrentDailyTraffic(folder).apply(
            make_df(spark, [runs[run_id]], "etl_runs"), traffic_df
        )
    expected = [("spark", day1, 200, "old", 0, 0), ("spark", day2, 200, "new", 3, 0)]
    assert_same_rows(CurrentDailyTraffic(folder).read(), expected)
