"""Read and write reports as sorted, tab-separated text files."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweir.operators.report_lines import (
    filter_valid_rows,
    format_report,
    parse_report_lines,
)
from logweir.report_kinds import Report
from logweir.storage.files import SharedPath
from logweir.storage.output_folder import OutputFolder

logger = logging.getLogger(__name__)


class ReportFiles:
    """The output files of one report, stored in a folder named after it."""

    def __init__(self, folder: SharedPath, report: Report):
        self._report = report
        self.folder = OutputFolder(folder, report.title, "text")

    def write(self, df: DataFrame) -> "ReportFiles":
        """Overwrite the previous output with ``df`` in the report's sort order."""
        self.folder.replace(format_report(df, self._report))
        return self

    def read(self) -> DataFrame:
        """Read the rows that pass field and numeric validation, using the common column names."""
        if not self.folder.files():
            logger.warning(
                "the %s report has no files in %s", self._report.title, self.folder.path
            )
        lines_df = self.folder.read("line_text string").withColumn(
            "query_name", F.lit(self._report.name)
        )
        parsed_df = parse_report_lines(lines_df, [self._report], tabs_in_text=True)
        return filter_valid_rows(parsed_df, [self._report]).select(
            *self._report.columns
        )
