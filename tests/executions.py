"""Capture the query plans that Spark executes during a test."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is populated on exit with the physical plan of every query executed in the block."""

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        return [
            executions.apply(i)
            for i in range(max(executions.size() - 200, 0), executions.size())
        ]

    last_id = max(
        (execution.executionId() for execution in get_recent_executions()), default=-1
    )
    plans = []
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in get_recent_executions()
        if execution.executionId() > last_id
    ]
