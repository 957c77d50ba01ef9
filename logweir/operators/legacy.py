"""Normalize records written by older parser versions to the eight-column staging schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, TimestampNTZType

from logweir.functions import clock
from logweir.schemas import STAGED_ROW_SCHEMA

# Source field names for each staged column, in order of precedence.
FIELD_NAMES = {
    "host": ("host", "ip"),
    "http_method": ("method", "http_method"),
    "resource_path": ("url", "resource_path"),
    "protocol": ("protocol", "protocol_version"),
    "status_code": ("status", "status_code"),
    "bytes_transferred": ("size", "bytes", "bytes_transferred"),
}


def normalize_legacy_records(
    records: DataFrame, struct_column: str = "doc"
) -> DataFrame:
    """Replace a struct column, which may contain any of the legacy fields, with the staged columns.

    Nulls, empty strings and 0 are treated as missing. Missing values default to an empty string or 0, and a
    missing or invalid timestamp yields an empty date and hour -1. No time zone conversion is applied.
    """
    available_fields = set(records.schema[struct_column].dataType.fieldNames())

    def get_field(name: str, data_type: DataType) -> Column:
        return (
            F.col(struct_column)[name] if name in available_fields else F.lit(None)
        ).try_cast(data_type)

    columns = {}
    for column, aliases in FIELD_NAMES.items():
        data_type = STAGED_ROW_SCHEMA[column].dataType
        default = F.lit("" if data_type == StringType() else 0)
        columns[column] = F.coalesce(
            *(F.nullif(get_field(name, data_type), default) for name in aliases),
            default
        )

    ts_value = get_field("ts_value", TimestampNTZType())
    ts_text = get_field("ts_text", StringType())
    normalized_text = F.overlay(ts_text, F.initcap(F.substring(ts_text, 4, 3)), 4)
    timestamp = F.col("_timestamp")
    parsed_date = F.when(
        clock.has_valid_local_time(timestamp), clock.extract_date_string(timestamp)
    )
    parsed_hour = F.when(
        clock.has_valid_local_time(timestamp), clock.extract_hour(timestamp)
    )
    columns["log_date"] = F.coalesce(
        ts_value.cast("date").cast("string"), parsed_date, F.lit("")
    )
    columns["log_hour"] = F.coalesce(F.hour(ts_value), parsed_hour, F.lit(-1))

    with_timestamp = records.withColumn(
        "_timestamp", F.when(ts_text.rlike(r"\A\d\d/[A-Za-z]{3}/"), normalized_text)
    )
    staged_columns = (
        columns[name].alias(name) for name in STAGED_ROW_SCHEMA.fieldNames()
    )
    return with_timestamp.select(*records.drop(struct_column).columns, *staged_columns)
