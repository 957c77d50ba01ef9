from collections import Counter
from inspect import getmembers, isfunction

import numpy as np
import pytest
from pyspark.sql import functions as F

from logweir.models import error_risk, forecast, host_segments, next_page, unusual_hosts
from logweir.plans import estimates, visitors_sql
from logweir.sources.tables import read_records
from tests.builders import access_records, make_df, record
from tests.compare import assert_same_rows, create_duckdb_with_views, collect_rows

SECONDS_PER_DAY = 86400
QUERIES = [
    query
    for _, query in getmembers(estimates, isfunction)
    if query.__module__ == estimates.__name__
]


@pytest.mark.side_by_side
@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_output_is_non_null_for_edge_cases_and_empty_for_empty_input(
    spread_spark, data_dirs, query
):
    results = query(spread_spark, data_dirs["odd"]).toArrow().to_pandas()
    assert len(results) and results.notna().all(axis=None)
    assert query(spread_spark, data_dirs["empty"]).isEmpty()


@pytest.mark.side_by_side
def test_segments_explain_most_variance(spark, data_root):
    hosts = (
        estimates.cluster_hosts(spark, str(data_root / "sf0.01")).toArrow().to_pandas()
    )
    features = hosts[list(host_segments.FEATURES)]
    features = features / features.std()
    centroids = features.groupby(hosts.segment).mean()
    sq_distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (sq_distances.argmin(axis=1) == hosts.segment).mean() >= 0.95
    assert (
        sq_distances[np.arange(len(hosts)), hosts.segment].sum()
        <= 0.5 * ((features - features.mean()) ** 2).sum().sum()
    )


@pytest.mark.side_by_side
def test_distinct_host_profiles_get_separate_segments(spark):
    # Synthetic host profiles: (request count, distinct path count, file extension, status code).
    profiles = {
        "casual": (2, 2, ".png", 200),
        "heavy": (90, 60, ".png", 200),
        "crawler": (90, 90, ".html", 200),
        "monitor": (90, 1, ".html", 200),
        "scanner": (9, 9, ".php", 404),
    }
    records = [
        record(
            f"{profile}-{extra_requests}",
            path=f"/{i % path_count}{extension}",
            status=status,
        )
        for profile, (request_count, path_count, extension, status) in profiles.items()
        for extra_requests in range(3)
        for i in range(request_count + extra_requests)
    ]
    hosts_df = host_segments.segment_hosts(access_records(spark, records))
    profile_segments = set(
        collect_rows(hosts_df.select(F.substring_index("host", "-", 1), "segment"))
    )
    assert sorted(segment for _, segment in profile_segments) == [0, 1, 2, 3, 4]


@pytest.mark.side_by_side
def test_handles_fewer_host_profiles_than_segments(spark):
    records_df = access_records(
        spark,
        [record("a"), record("b"), record("c", path="/x", status=404), record("c")],
    )
    expected = [
        ("a", 0.0, 0.0, 0.0, 1.0, 0),
        ("b", 0.0, 0.0, 0.0, 1.0, 0),
        ("c", np.log(2), np.log(2), 0.5, 0.5, 1),
    ]
    assert_same_rows(host_segments.segment_hosts(records_df), expected)


@pytest.mark.side_by_side
def test_forecast_beats_median_baseline(spark, data_root):
    predictions = (
        estimates.forecast_hourly_traffic(spark, str(data_root / "sf0.1"))
        .toArrow()
        .to_pandas()
    )
    actual = predictions.actual_requests
    assert len(predictions) == 7 * 24
    assert (predictions.predicted_requests - actual).abs().mean() <= 0.8 * (
        actual - actual.median()
    ).abs().mean()


@pytest.mark.side_by_side
def test_forecast_captures_weekly_seasonality_despite_outlier_and_invalid_dates(spark):
    def daily_volume(day: int) -> int:
        return 50 if day == 9 else 1 + day % 7

    records = [
        record(second=day * SECONDS_PER_DAY + hour * 3600)
        for day in range(42)
        for hour in (8, 9, 9) * daily_volume(day)
    ]
    records += [
        record(log_date="2023-06-31"),
        record(log_date="2023-07-99"),
        record(log_hour=99),
    ]
    for _, _, actual, predicted in collect_rows(
        forecast.backtest(access_records(spark, records))
    ):
        assert predicted == pytest.approx(actual)


@pytest.mark.side_by_side
def test_forecast_is_robust_to_single_hour_spike(spark):
    baseline = [
        record(second=day * SECONDS_PER_DAY + hour * 3600)
        for day in range(56)
        for hour in (8, 9) * 10
    ]
    predictions = collect_rows(
        forecast.backtest(
            access_records(
                spark, baseline + [record(second=30 * SECONDS_PER_DAY)] * 3000
            )
        )
    )
    assert max(abs(predicted - actual) for _, _, actual, predicted in predictions) < 1


@pytest.mark.side_by_side
def test_holdout_counts_do_not_leak_into_forecast(spark):
    baseline = [
        record(second=day * SECONDS_PER_DAY + 3600 * (day % 2)) for day in range(12)
    ]
    with_spike = baseline + [record(second=11 * SECONDS_PER_DAY + 7200)] * 30
    baseline_df, spike_df = (
        forecast.backtest(access_records(spark, rows)).drop("actual_requests")
        for rows in (baseline, with_spike)
    )
    assert_same_rows(baseline_df, collect_rows(spike_df))


@pytest.mark.side_by_side
def test_forecast_is_zero_without_history(spark):
    forecast_df = forecast.backtest(
        access_records(spark, [record(second=3600), record(log_hour=99)])
    ).drop("log_date")
    assert_same_rows(forecast_df, ((hour, int(hour == 1), 0.0) for hour in range(24)))


@pytest.mark.side_by_side
def test_errors_get_higher_risk_scores_than_other_requests(spark, data_root):
    scored = (
        estimates.predict_request_errors(spark, str(data_root / "sf0.01"))
        .toArrow()
        .to_pandas()
    )
    error_scores, non_error_scores = (
        scored.error_probability[scored.is_error == label].to_numpy()
        for label in (True, False)
    )
    assert (np.sign(error_scores[:, None] - non_error_scores).mean() + 1) / 2 >= 0.75
    assert scored.error_probability.between(0, 1).all()


@pytest.mark.side_by_side
def test_holdout_labels_do_not_leak_into_risk_scores(spark):
    def score_holdout(holdout_status: int):
        train_records = [record(path="/gone", status=404), record(path="/fine")] * 5
        paths = ("/gone", "/fine", "/new")
        holdout_records = [
            record("new", day * SECONDS_PER_DAY, path, holdout_status)
            for day in range(1, 8)
            for path in paths
        ]
        return error_risk.backtest(
            access_records(spark, train_records + holdout_records)
        ).drop("is_error")

    expected = dict(collect_rows(score_holdout(200)))
    assert expected[10] > expected[12] > expected[11]
    assert_same_rows(score_holdout(500), expected.items(), tolerance=1e-6)


@pytest.mark.side_by_side
def test_next_page_predictions_beat_popularity_baseline(spark, data_root):
    data_dir = data_root / "sf0.1"
    transitions_sql = f"SELECT t, record_id, from_page, to_page FROM ({visitors_sql.PAGE_TRANSITION_EVENTS})"
    transitions = create_duckdb_with_views(data_dir).sql(transitions_sql).fetchall()
    cutoff = max(transitions)[0] - 7 * SECONDS_PER_DAY
    top_pages = dict(
        Counter(event[3] for event in transitions if event[0] <= cutoff).most_common(3)
    )
    predictions = collect_rows(estimates.predict_next_page(spark, str(data_dir)))
    assert sorted(row[:3] for row in predictions) == sorted(
        event[1:] for event in transitions if event[0] > cutoff
    )
    assert sum(row[2] in row[3] for row in predictions) >= 1.5 * sum(
        row[2] in top_pages for row in predictions
    )


@pytest.mark.side_by_side
def test_next_page_predictions_are_padded_with_popular_pages(spark):
    transitions = (
        [("/a", "/b")] * 2 + [("/a", "/c")] + [("/x", "/c")] * 3 + [("/x", "/d")] * 3
    )
    model = next_page.NextPage.fit(
        make_df(spark, transitions, "from_page string, to_page string")
    )
    predictions_df = model.predict(
        make_df(spark, [("/a",), ("/unseen",)], "from_page string")
    )
    assert_same_rows(
        predictions_df, [("/a", ["/b", "/c", "/d"]), ("/unseen", ["/c", "/d", "/b"])]
    )


@pytest.mark.side_by_side
def test_injected_attacks_rank_among_most_anomalous_host_days(spark, data_root):
    # Three synthetic attacks: brute-force logins, page scraping and repeated downloads of one large file.
    attacks = [
        record("guesser", second, "/login", 401, http_method="POST")
        for second in range(60)
    ]
    attacks += [record("scraper", second, f"/{second}.html") for second in range(400)]
    attacks += [record("drainer", i * 900, "/big.iso", size=2**31) for i in range(90)]
    records_df = read_records(spark, str(data_root / "sf0.01")).unionByName(
        access_records(spark, attacks)
    )
    host_days = (
        unusual_hosts.score_host_days(records_df)
        .orderBy(F.desc("score"))
        .toArrow()
        .to_pandas()
    )
    assert {"guesser", "scraper", "drainer"} <= set(
        host_days.host[: len(host_days) // 20]
    )
    assert 0 < host_days.is_unusual.mean() < 0.1
