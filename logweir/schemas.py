"""Schema definitions for the input tables and the six run tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_SMALLINT = ShortType()
_INT = IntegerType()
_BIGINT = LongType()
_DATE = DateType()
_TIME = TimestampNTZType()


def required_fields(**columns: DataType) -> list[StructField]:
    """Build a non-nullable ``StructField`` for each column."""
    return [
        StructField(name, data_type, nullable=False)
        for name, data_type in columns.items()
    ]


def optional_fields(**columns: DataType) -> list[StructField]:
    """Build a nullable ``StructField`` for each column."""
    return [
        StructField(name, data_type, nullable=True)
        for name, data_type in columns.items()
    ]


RECORD_SCHEMA = StructType(
    required_fields(
        host=_TEXT,
        log_timestamp=_TEXT,
        log_date=_TEXT,
        log_hour=_INT,
        http_method=_TEXT,
        resource_path=_TEXT,
        protocol_version=_TEXT,
        status_code=_INT,
        bytes_transferred=_BIGINT,
    )
)
RECORD_FIELDS = tuple(RECORD_SCHEMA.fieldNames())

STAGED_ROW_SCHEMA = StructType(
    optional_fields(
        host=_TEXT,
        log_date=_TEXT,
        log_hour=_INT,
        http_method=_TEXT,
        resource_path=_TEXT,
        protocol=_TEXT,
        status_code=_INT,
        bytes_transferred=_BIGINT,
    )
)

_LEGACY_DOCUMENT_SCHEMA = StructType(
    optional_fields(
        host=_TEXT,
        ip=_TEXT,
        ts_value=_TIME,
        ts_text=_TEXT,
        method=_TEXT,
        http_method=_TEXT,
        url=_TEXT,
        resource_path=_TEXT,
        protocol=_TEXT,
        protocol_version=_TEXT,
        status=_INT,
        status_code=_INT,
        size=_BIGINT,
        bytes=_BIGINT,
        bytes_transferred=_BIGINT,
    )
)

LOG_LINES_SCHEMA = StructType(
    required_fields(
        file_id=_BIGINT, file_name=_TEXT, line_number=_BIGINT, raw_line=_TEXT
    )
)
ACCESS_RECORDS_SCHEMA = StructType(
    required_fields(record_id=_BIGINT) + RECORD_SCHEMA.fields
)

LOG_TABLE_SCHEMAS = {
    "log_lines": LOG_LINES_SCHEMA,
    "log_uploads": StructType(
        required_fields(upload_id=_BIGINT, file_name=_TEXT, file_bytes=BinaryType())
    ),
    "access_records": ACCESS_RECORDS_SCHEMA,
    "staged_lines": StructType(
        required_fields(batch_file_id=_BIGINT, line_number=_BIGINT, line_text=_TEXT)
    ),
    "legacy_records": StructType(
        required_fields(legacy_id=_BIGINT)
        + optional_fields(doc=_LEGACY_DOCUMENT_SCHEMA)
    ),
    "result_lines": StructType(
        required_fields(
            run_id=_TEXT, query_name=_TEXT, line_number=_BIGINT, line_text=_TEXT
        )
    ),
}

_RUN_METADATA_FIELDS = required_fields(id=_BIGINT, run_id=_TEXT, backend=_TEXT)
_REPORT_METADATA_FIELDS = _RUN_METADATA_FIELDS + required_fields(query_name=_TEXT)

RUN_TABLE_SCHEMAS = {
    "etl_runs": StructType(
        required_fields(
            run_id=_TEXT,
            backend=_TEXT,
            batch_size=_INT,
            total_records=_BIGINT,
            malformed_records=_BIGINT,
            num_batches=_INT,
            avg_batch_size=DecimalType(12, 2),
            runtime_seconds=DecimalType(12, 3),
            started_at=_TIME,
            completed_at=_TIME,
        )
    ),
    "run_batches": StructType(
        _RUN_METADATA_FIELDS
        + required_fields(batch_id=_INT, batch_size_config=_INT, records_in_batch=_INT)
        + optional_fields(started_at=_TIME, completed_at=_TIME)
    ),
    "run_daily_traffic": StructType(
        _REPORT_METADATA_FIELDS
        + required_fields(
            log_date=_DATE,
            status_code=_SMALLINT,
            request_count=_BIGINT,
            total_bytes=_BIGINT,
        )
    ),
    "run_top_resources": StructType(
        _REPORT_METADATA_FIELDS
        + required_fields(
            resource_path=_TEXT,
            request_count=_BIGINT,
            total_bytes=_BIGINT,
            distinct_host_count=_INT,
        )
    ),
    "run_hourly_errors": StructType(
        _REPORT_METADATA_FIELDS
        + required_fields(
            log_date=_DATE,
            log_hour=_SMALLINT,
            error_request_count=_BIGINT,
            total_request_count=_BIGINT,
            error_rate=DecimalType(10, 6),
            distinct_error_hosts=_INT,
        )
    ),
    "run_malformed": StructType(
        _RUN_METADATA_FIELDS
        + required_fields(
            total_malformed=_BIGINT,
            empty_line_count=_BIGINT,
            missing_brackets_count=_BIGINT,
            missing_quotes_count=_BIGINT,
            bad_timestamp_count=_BIGINT,
            bad_status_count=_BIGINT,
            bad_bytes_count=_BIGINT,
            truncated_count=_BIGINT,
            unknown_count=_BIGINT,
        )
        + optional_fields(sample_lines=_TEXT)
    ),
}

TABLE_SCHEMAS = {**LOG_TABLE_SCHEMAS, **RUN_TABLE_SCHEMAS}

# Maximum length, in characters, of a resource path stored in run_top_resources.
MAX_STORED_PATH_LENGTH = 2048
