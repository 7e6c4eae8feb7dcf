"""Input tables in a data directory. Each is stored as ``<name>.parquet``, either a single file or a directory.

Schemas are always explicit. This avoids a schema inference job per read and keeps ``target_date``
partition values as strings.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from panelwatch.catalog import Table
from panelwatch.sources.files import is_folder, require_path, is_same_path


class RawTable(NamedTuple):
    """A table of raw source data that has not yet been parsed into snapshot rows."""

    name: str
    schema: str


CSV_LINES = RawTable(
    "csv_lines",
    "line_id bigint, file_path string, delivered_at timestamp, raw_line string",
)
ARCHIVE_FILES = RawTable(
    "archive_files",
    "file_id bigint, file_path string, text_encoding string, content binary",
)
PAGES = RawTable(
    "sbi_pages",
    "page_id bigint, target_date string, code string, url string, fetched_at timestamp, http_status int, html string",
)
REDESIGNED_PAGES = RawTable("redesigned_pages", PAGES.schema)
SHEET_ROWS = RawTable(
    "sheet_rows",
    "sheet_id bigint, row_no bigint, saved_at timestamp, cells array<string>",
)


def table_path(base_dir: str, table: Table | RawTable) -> str:
    """Return the path of a table under ``base_dir``."""
    return f"{base_dir}/{table.name}.parquet"


def output_table_path(
    spark: SparkSession, data_dir: str, out_dir: str, table: Table | RawTable
) -> str:
    """Return the output path for a new version of an input table. ``out_dir`` must differ from ``data_dir``."""
    if is_same_path(spark, data_dir, out_dir):
        raise ValueError(
            f"the output folder must differ from the data folder {data_dir}"
        )
    return table_path(out_dir, table)


def scan(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read Parquet with an explicit schema, returning all columns, including partition columns, in schema order."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.read.schema(struct)
        .parquet(path)
        .selectExpr(*(f"`{name}`" for name in struct.names))
    )


def read_table(
    spark: SparkSession, data_dir: str, table: Table | RawTable
) -> DataFrame:
    """Read a table from ``data_dir``. Raises ``FileNotFoundError`` if it is missing."""
    return scan(
        spark,
        require_path(spark, table_path(data_dir, table), f"table {table.name}"),
        table.schema,
    )


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table | RawTable,
    files_per_batch: int | None,
) -> DataFrame:
    """Read a table from ``data_dir`` as a streaming file source."""
    path = require_path(spark, table_path(data_dir, table), f"table {table.name}")
    reader = file_stream_reader(spark).schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # File streams require a directory or glob, so a single file is passed as a glob that matches only that file.
    return reader.parquet(
        path if is_folder(spark, path) else f"{data_dir}/{{{table.name}.parquet}}"
    )


def file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Return a stream reader that accepts files of any age.

    By default, Spark skips files more than a week older than the newest file.
    """
    return spark.readStream.option("maxFileAge", "36500d")
