"""Readers for the input tables, each stored as a ``<name>.parquet`` file or folder."""

from pyspark.sql import DataFrame, SparkSession

from logweir.schemas import RUN_TABLE_SCHEMAS, TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed records of an earlier load."""
    return read_table(spark, data_dir, "access_records")


def read_run_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the six run tables, keyed by name."""
    return {name: read_table(spark, data_dir, name) for name in RUN_TABLE_SCHEMAS}
