"""Test that task retries do not change the output of jobs that number rows, collect metrics or write tables."""

import pytest
from pyspark.sql import functions as F

from logweir.plans import batches, etl, lines, staging, upkeep
from tests.compare import assert_matches_sql, create_duckdb_with_views
from tests.losses import losing_shuffles
from tests.test_queries_against_sql import SQL_BY_QUERY

QUERIES = (
    etl.etl_run_recovery,
    etl.etl_run_direct,
    batches.assign_adaptive_batches,
    lines.late_records_by_file,
    staging.stage_batch_files,
    upkeep.save_result_rows,
)


def test_shuffle_loss_reruns_completed_tasks(spread_spark):
    task_attempts = spread_spark.sparkContext.accumulator(0)

    def count_attempts(arrow_batches):
        task_attempts.add(1)
        yield from arrow_batches

    df = (
        spread_spark.range(100, numPartitions=4)
        .mapInArrow(count_attempts, "id long")
        .repartition(3, "id")
    )
    with losing_shuffles(spread_spark):
        parity_counts = (
            df.groupBy((F.col("id") % 2).alias("odd")).count().orderBy("odd").collect()
        )
    assert parity_counts == [(0, 50), (1, 50)] and task_attempts.value > 4


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_shuffle_loss_does_not_change_results(spread_spark, data_dirs, query):
    with losing_shuffles(spread_spark):
        assert_matches_sql(
            query(spread_spark, data_dirs["odd"]),
            create_duckdb_with_views(data_dirs["odd"]),
            SQL_BY_QUERY[query],
        )
