from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from logweir.functions import display
from logweir.functions.numbers import rate
from logweir.operators import reports
from logweir.report_kinds import select_reports
from tests.builders import access_records, make_df, record
from tests.compare import assert_same_rows, collect_rows
from tests.odd_tables import generate_fuzzed_rows


@pytest.mark.side_by_side
def test_daily_traffic_counts_duplicate_records(spark):
    records = access_records(
        spark,
        [
            record(size=100),
            record(size=100),
            record(size=400),
            record(status=404, size=-1),
        ],
    )
    assert_same_rows(
        reports.daily_traffic(records),
        [("2023-05-01", 200, 3, 600), ("2023-05-01", 404, 1, -1)],
    )


@pytest.mark.side_by_side
def test_top_resources_break_ties_by_code_point(spark):
    rare = [record(path=f"/{number:02d}") for number in reversed(range(25))]
    common = [record(host, path="/z") for host in ("a", "b", "B", "a")]
    top_rows = collect_rows(reports.top_resources(access_records(spark, rare + common)))
    assert top_rows == [("/z", 1, 4, 400, 3)] + [
        (f"/{number:02d}", number + 2, 1, 100, 1) for number in range(19)
    ]


@pytest.mark.side_by_side
def test_hourly_errors_exclude_error_free_hours_by_default(spark):
    first_hour = [
        record("a", status=400),
        record("a", status=599),
        record("b", status=600),
        record("c", status=399),
    ]
    records = access_records(spark, [*first_hour, record(second=3600)])
    error_row = ("2023-05-01", 0, 2, 4, 0.5, 1)
    error_free_row = ("2023-05-01", 1, 0, 1, 0.0, 0)
    assert_same_rows(reports.hourly_errors(records), [error_row])
    assert_same_rows(reports.hourly_errors_from_parts(records), [error_row])
    errors = reports.hourly_error_counts(records)
    totals = reports.hourly_totals(records)
    assert_same_rows(reports.join_hourly_errors(errors, totals), [error_row])
    assert_same_rows(
        reports.hourly_errors(records, include_error_free=True),
        [error_row, error_free_row],
    )


@pytest.mark.side_by_side
def test_joined_hourly_counts_match_hourly_errors(spark):
    records = make_df(spark, generate_fuzzed_rows()["access_records"], "access_records")
    errors = reports.hourly_error_counts(records)
    totals = reports.hourly_totals(records)
    assert_same_rows(
        reports.join_hourly_errors(errors, totals),
        collect_rows(reports.hourly_errors(records)),
    )
    assert set(
        collect_rows(
            reports.join_hourly_errors(errors, totals.limit(0)).select("error_rate")
        )
    ) == {(1.0,)}


@pytest.mark.side_by_side
def test_rate_rounds_exact_quotient_half_even(spark):
    cases = [
        (1, 128, 0.007812),
        (3, 128, 0.023438),
        (1, 2_000_000, 0.0),
        (500_001, 10**12, 0.000001),
        (0, 0, 0.0),
    ]
    df = make_df(spark, cases, "part bigint, whole bigint, rate double")
    assert (
        collect_rows(df.withColumn("rate", rate(F.col("part"), F.col("whole"))))
        == cases
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("text_of", "kind", "cases"),
    [
        (
            display.byte_text,
            "bigint",
            {0: "0.0 B", 1023: "1023.0 B", 1280: "1.2 KB", -1792: "-1.8 KB"},
        ),
        (
            display.byte_text,
            "bigint",
            {2**20 - 1: "1024.0 KB", 2**40: "1.0 TB", -(2**63): "-8192.0 PB"},
        ),
        (
            display.count_text,
            "bigint",
            {0: "0", -1000: "-1,000", 2**63 - 1: "9,223,372,036,854,775,807"},
        ),
        (display.hour_text, "smallint", {0: "00:00", 23: "23:00", 100: "100:00"}),
        (
            display.percent_text,
            "decimal(10,6)",
            {Decimal("0.01225"): "1.22%", Decimal(12): "1200.00%"},
        ),
    ],
)
def test_display_formatting(spark, text_of, kind, cases):
    df = make_df(spark, zip(cases), f"value {kind}")
    assert_same_rows(df.select("value", text_of(F.col("value"))), cases.items())


@pytest.mark.parametrize(
    ("names", "chosen"),
    [([], "q1 q2 q3"), (["q2", "ALL"], "q1 q2 q3"), (["Q3", "q1", "q1"], "q1 q3")],
)
def test_report_selection_ignores_case_order_and_duplicates(names, chosen):
    assert [report.name for report in select_reports(names)] == chosen.split()


def test_report_selection_rejects_unknown_name():
    with pytest.raises(ValueError, match="q4"):
        select_reports(["all", "q4"])
