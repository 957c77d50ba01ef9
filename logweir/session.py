"""SparkSession creation and job submission helpers."""

import sys
import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Logs compress about 10x and parsing is CPU-bound, so even small files are worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # A single run compiles more stages than fit in the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_JOBS = 16
_SETTINGS_LOCK = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library's results do not depend on them."""
    builder = SparkSession.builder.appName("logweir").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings, for example while a streaming query starts and copies them."""
    with _SETTINGS_LOCK:
        previous_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If an action fails, its exception is raised after the others have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: StructType | str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python workers that ``createDataFrame`` starts."""
    struct_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    values = F.array(
        *(F.struct(*(F.lit(value) for value in row)).cast(struct_type) for row in rows)
    )
    return spark.range(1, numPartitions=1).select(
        F.inline(values.cast(ArrayType(struct_type)))
    )


def runs_in_tasks(function: Callable) -> Callable:
    """Register a function's or class's module for pickling by value, so executors do not need the library."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
