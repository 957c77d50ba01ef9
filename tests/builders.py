"""Builders for small test inputs. All hosts and requests are synthetic."""

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from logweir.schemas import TABLE_SCHEMAS

START_TIME = datetime(2023, 5, 1)


def stamp(second: int = 0) -> str:
    """Return the UTC log timestamp ``second`` seconds after ``START_TIME``."""
    return (START_TIME + timedelta(seconds=second)).strftime("%d/%b/%Y:%H:%M:%S +0000")


def make_log_line(
    host="a.example",
    second=0,
    path="/",
    status=200,
    size=100,
    request=None,
    timestamp=None,
) -> str:
    request = f"GET {path} HTTP/1.0" if request is None else request
    return f'{host} - - [{timestamp or stamp(second)}] "{request}" {status} {size}'


def record(
    host="a.example", second=0, path="/", status=200, size=100, **overrides
) -> dict:
    event_time = START_TIME + timedelta(seconds=second)
    return {
        "host": host,
        "log_timestamp": stamp(second),
        "log_date": event_time.date().isoformat(),
        "log_hour": event_time.hour,
        "http_method": "GET",
        "resource_path": path,
        "protocol_version": "HTTP/1.0",
        "status_code": status,
        "bytes_transferred": size,
        **overrides,
    }


def run(run_id: str, day: int = 0, backend: str = "spark", **overrides) -> dict:
    return {
        "run_id": run_id,
        "backend": backend,
        "batch_size": 10,
        "total_records": 12,
        "malformed_records": 2,
        "num_batches": 1,
        "avg_batch_size": Decimal(10),
        "runtime_seconds": Decimal(1),
        "started_at": START_TIME + timedelta(days=day),
        "completed_at": START_TIME + timedelta(days=day, seconds=1),
        **overrides,
    }


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.fieldNames(), row))
        for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(schema.toNullable()))


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], table_or_ddl: str
) -> DataFrame:
    """Create a DataFrame whose schema is given by a table name or a DDL string."""
    schema = TABLE_SCHEMAS.get(table_or_ddl) or StructType.fromDDL(table_or_ddl)
    return spark.createDataFrame(make_arrow_table(rows, schema), schema.toNullable())


def log_lines(spark: SparkSession, *files: Sequence[str]) -> DataFrame:
    rows = (
        (file_id, f"{file_id}.log", line_number, line)
        for file_id, lines in enumerate(files, start=1)
        for line_number, line in enumerate(lines, start=1)
    )
    return make_df(spark, rows, "log_lines")


def access_records(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return make_df(
        spark,
        ({"record_id": record_id, **row} for record_id, row in enumerate(records)),
        "access_records",
    )


def make_child_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Create a session that copies the SQL config of ``spark``, with ``settings`` as overrides."""
    child = spark.newSession()
    for key, value in (spark.conf.getAll | settings).items():
        if child.conf.isModifiable(key):
            child.conf.set(key, value)
    return child
