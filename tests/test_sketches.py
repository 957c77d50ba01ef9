from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from logweir.operators import sketches
from logweir.plans import estimates, shared_sql
from tests.builders import access_records, record
from tests.compare import assert_same_rows, create_duckdb_with_views, collect_rows


@pytest.fixture(scope="module")
def busy(spread_spark):
    """Generate enough synthetic records to saturate every sketch: 150,000 hosts and a long tail of resources."""
    return spread_spark.range(300_000, numPartitions=6).selectExpr(
        "if(id % 10 = 0, '', concat('h', id div 2)) as host",
        "if(id % 3 = 0, '', concat('/', if(id % 3 = 1, id, 300000 div (id + 1)))) as resource_path",
        "concat('2023-0', 5 + id % 2, '-3', id % 7 % 3) as log_date",
        "200 as status_code",
        "if(id % 5 = 0, 9223372036854775807 - id, xxhash64(id) % 1000) as bytes_transferred",
    )


def test_resource_host_estimates_are_within_tolerance_and_ignore_duplicates(busy):
    exact = busy.groupBy("resource_path").agg(
        F.count("*").alias("requests"), F.count_distinct("host").alias("hosts")
    )
    estimated = sketches.resource_hosts(busy)
    is_inaccurate = "requests != request_count or abs(approx_hosts - hosts) > greatest(0.05 * hosts, 2) or approx_hosts < 1"
    assert (
        estimated.count() == exact.count()
        and estimated.join(exact, "resource_path").where(is_inaccurate).isEmpty()
    )
    with_duplicates = sketches.resource_hosts(
        busy.union(busy.where("host < 'h3'")).repartition(1)
    )
    assert (
        with_duplicates.drop("request_count")
        .exceptAll(estimated.drop("request_count"))
        .isEmpty()
    )


def test_period_hosts_are_estimated_from_daily_summaries(busy):
    hosts, requests = defaultdict(set), Counter()
    for date, host in collect_rows(busy.select("log_date", "host")):
        for period in (("day", date), ("month", date[:7]), ("all", "all")):
            hosts[period].add(host)
            requests[period] += 1
    estimated = {
        row[:2]: row[2:]
        for row in collect_rows(
            sketches.period_hosts(sketches.daily_host_summaries(busy))
        )
    }
    assert estimated == {
        period: (requests[period], pytest.approx(len(hosts[period]), rel=0.05))
        for period in hosts
    }


def test_percentiles_are_observed_values_within_rank_tolerance(busy):
    sizes = defaultdict(list)
    for date, size in sorted(
        collect_rows(busy.select("log_date", "bytes_transferred"))
    ):
        sizes[date].append(size)
    estimated = collect_rows(sketches.response_sizes(busy))
    assert {date: count for date, _, count, *_ in estimated} == {
        date: len(group) for date, group in sizes.items()
    }
    for date, _, count, *values in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            low_rank = bisect_left(sizes[date], value)
            high_rank = bisect_right(sizes[date], value)
            assert (
                low_rank < high_rank
                and low_rank <= (quantile + 0.005) * count + 1
                and high_rank >= (quantile - 0.005) * count - 1
            )


def assert_heavy_hitters(actual_df, requests: list[tuple]) -> None:
    exact = Counter(
        pair for request in requests for pair in zip(("host", "resource"), request)
    )
    estimated = {row[:2]: row[2] for row in collect_rows(actual_df)}
    assert estimated.keys() >= {
        item for item, count in exact.items() if count * 200 >= len(requests)
    }
    for item, count in estimated.items():
        assert (
            exact[item] * 400 >= len(requests)
            and abs(count - exact[item]) <= len(requests) / 1000
        )


def test_heavy_hitters_are_detected_in_long_tailed_data(busy):
    assert_heavy_hitters(
        sketches.heavy_hitters(busy), collect_rows(busy.select("host", "resource_path"))
    )


@pytest.mark.side_by_side
def test_heavy_hitter_threshold_is_inclusive(spark):
    records = access_records(
        spark, [record(f"h{number % 200}") for number in range(1400)]
    )
    assert sketches.heavy_hitters(records).count() == 201


@pytest.mark.side_by_side
def test_approximate_queries_on_sample_tables(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    connection = create_duckdb_with_views(data_dir)
    requests = connection.sql(
        f"SELECT host, resource_path FROM {shared_sql.PARSED_RECORDS}"
    ).fetchall()
    assert_heavy_hitters(estimates.approx_heavy_hitters(spark, data_dir), requests)
    # Host cardinality is low enough for the sketches to be exact.
    counts_sql = "count(*), count(DISTINCT host) FROM access_records GROUP BY ALL"
    resources_df = estimates.approx_resource_hosts(spark, data_dir)
    assert_same_rows(
        resources_df, connection.sql(f"SELECT resource_path, {counts_sql}").fetchall()
    )
    daily_df = (
        estimates.approx_period_hosts(spark, data_dir)
        .where("grain = 'day'")
        .drop("grain")
    )
    assert_same_rows(
        daily_df, connection.sql(f"SELECT log_date, {counts_sql}").fetchall()
    )
