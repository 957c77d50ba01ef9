"""Lossless CSV export of saved reports."""

from functools import partial

from pyspark.sql import DataFrame

from logweir.operators.run_history import RunTables, filter_completed_runs
from logweir.report_kinds import REPORTS, Report
from logweir.schemas import RUN_TABLE_SCHEMAS
from logweir.session import run_concurrently
from logweir.storage.files import SharedPath
from logweir.storage.output_folder import OutputFolder

# RFC 4180 quoting with whitespace preserved. Multiline values make files non-splittable on read,
# so the number of records per file is capped.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
    "quoteAll": "true",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "maxRecordsPerFile": "1000000",
    "mode": "FAILFAST",
}


class CsvExport:
    """A CSV export folder with one subfolder per report. Only the latest export is retained."""

    def __init__(self, folder: SharedPath):
        self.folders = {
            report: OutputFolder(folder, report.title, "csv", _CSV_OPTIONS)
            for report in REPORTS
        }

    def write(self, run_tables: RunTables) -> dict[Report, int]:
        """Overwrite the previous export with the reports for the runs in ``etl_runs`` and return the row counts."""
        runs_df = run_tables["etl_runs"]

        def export_report(report: Report) -> int:
            report_df = filter_completed_runs(run_tables[report.table], runs_df)
            return self.folders[report].replace(
                report_df.select(*RUN_TABLE_SCHEMAS[report.table].names)
            )

        return dict(
            zip(
                REPORTS,
                run_concurrently(
                    runs_df.sparkSession,
                    *(partial(export_report, report) for report in REPORTS)
                ),
            )
        )

    def read(self) -> dict[Report, DataFrame]:
        """Read the exported reports, restoring empty strings that Spark reads as null. Saved text is never null."""
        return {
            report: folder.read(RUN_TABLE_SCHEMAS[report.table]).fillna("")
            for report, folder in self.folders.items()
        }
