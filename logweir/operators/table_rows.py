"""Conform report rows to the run table schemas, whose column types are narrower than the reports'."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, DecimalType, StringType, StructField

from logweir.functions.clock import parse_date
from logweir.report_kinds import COMMON_COLUMNS, Report, normalize_column_names
from logweir.schemas import MAX_STORED_PATH_LENGTH, RUN_TABLE_SCHEMAS


def conform_to_table_schema(
    df: DataFrame, report: Report, keep: Sequence[str] = ("run_id", "backend")
) -> DataFrame:
    """Rename and cast report columns to match the run table's schema.

    ``refusal`` is null for a valid row and otherwise holds the rejection reason for the first invalid
    column. ``offered_row`` holds the original row as JSON.
    """
    schema = RUN_TABLE_SCHEMAS[report.table]
    cast_columns = {
        target: _try_cast_value(F.col(source), schema[target].dataType)
        for source, target in zip(report.columns, report.table_columns)
    }
    rejection_reasons = (
        F.when(value.isNull(), _rejection_reason(schema[target]))
        for target, value in cast_columns.items()
    )
    return normalize_column_names(df).select(
        *keep,
        F.lit(report.name).alias("query_name"),
        *(value.alias(target) for target, value in cast_columns.items()),
        F.coalesce(*rejection_reasons).alias("refusal"),
        F.to_json(F.struct(*report.columns)).alias("offered_row"),
    )


def offered_rows(rejected_df: DataFrame) -> DataFrame:
    """Restore rows rejected by ``conform_to_table_schema`` to the common report schema, with a ``reason`` code."""
    invalid_column = F.substring_index("refusal", " ", 1)
    reason = (
        F.when(invalid_column == "log_date", "bad_date")
        .when(invalid_column == "status_code", "status_out_of_range")
        .when(invalid_column == "resource_path", "path_too_long")
        .otherwise(F.concat(invalid_column, F.lit("_out_of_range")))
    )
    original_row = F.from_json(
        "offered_row",
        ", ".join(f"{name} {data_type}" for name, data_type in COMMON_COLUMNS.items()),
    )
    return rejected_df.withColumn("row", original_row).select(
        "query_name", "row.*", reason.alias("reason")
    )


def _try_cast_value(value: Column, data_type: DataType) -> Column:
    """Cast a value to the table's column type, returning null if it is invalid or does not fit."""
    if isinstance(data_type, DateType):
        return parse_date(value.cast("string"))
    if isinstance(data_type, StringType):
        return F.when(F.length(value) <= MAX_STORED_PATH_LENGTH, value)
    if isinstance(data_type, DecimalType):
        # Round from the string form so ties are exact. Tiny values become 0, as their exponents are slow to expand.
        is_near_zero = F.abs(value.try_cast("double")) < 1e-30
        decimal_value = (
            F.when(is_near_zero, "0")
            .otherwise(value.cast("string"))
            .try_cast("decimal(38,32)")
        )
        return F.bround(decimal_value, data_type.scale).try_cast(data_type)
    return value.try_cast(data_type)


def _rejection_reason(field: StructField) -> str:
    if isinstance(field.dataType, DateType):
        return f"{field.name} is not a real date"
    if isinstance(field.dataType, StringType):
        return (
            f"{field.name} is not text of at most {MAX_STORED_PATH_LENGTH} characters"
        )
    return f"{field.name} does not fit {field.dataType.simpleString()}"
