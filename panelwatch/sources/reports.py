"""Read and write published reports: directories of CSV or Parquet files with only string columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelwatch.operators.report import sanitize_for_export
from panelwatch.sources.files import require_path

# RFC 4180 with a header in every file. Spark's defaults would trim values and escape with backslashes.
_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "parquet": {},
}
# Multiline CSV files are not splittable, so keep each file small enough for a single task.
_ROWS_PER_FILE = 200_000
# Default maxColumns limit of Spark's CSV reader.
_CSV_MAX_COLUMNS = 20_480


def write_report(
    report: DataFrame,
    path: str,
    file_format: str = "csv",
    max_columns: int | None = None,
) -> None:
    """Create or overwrite a report. Row order is preserved across files sorted by name.

    As with any Spark overwrite, a failure midway leaves no report until the job is rerun.
    Raises ``ValueError`` if the report exceeds ``max_columns``, which for CSV defaults to the reader's limit.
    """
    limit = max_columns or (_CSV_MAX_COLUMNS if file_format == "csv" else None)
    if limit and len(report.columns) > limit:
        raise ValueError(
            f"the report needs {len(report.columns)} columns, more than the limit of {limit}"
        )
    writer = sanitize_for_export(report).write.option(
        "maxRecordsPerFile", _ROWS_PER_FILE
    )
    writer.save(path, file_format, "overwrite", **_get_format_options(file_format))


def read_report(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    max_columns: int | None = None,
) -> DataFrame:
    """Read a report as strings, with column names from its header. Raises ``FileNotFoundError`` if it is missing."""
    reader = spark.read.option("maxColumns", max_columns or _CSV_MAX_COLUMNS)
    return reader.load(
        require_path(spark, path, "published report"),
        file_format,
        **_get_format_options(file_format),
    )


def _get_format_options(file_format: str) -> dict:
    if file_format not in _FORMAT_OPTIONS:
        raise ValueError(
            f"report format {file_format!r} is not one of {', '.join(_FORMAT_OPTIONS)}"
        )
    return _FORMAT_OPTIONS[file_format]
