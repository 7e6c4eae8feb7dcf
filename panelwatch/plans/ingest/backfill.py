"""Backfill historical data from archived CSV files and SQLite databases."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from panelwatch.catalog import KEY_COLUMNS, MERGED_FIELDS, TABLES, Table
from panelwatch.operators.panel import project_source
from panelwatch.operators.rows import latest_per_key, union_all
from panelwatch.runtime import materialize, new_scratch_path, run_concurrently
from panelwatch.sources.archives import parse_archive_records, archive_rows
from panelwatch.sources.files import write_summary
from panelwatch.sources.quarantine import write_quarantine
from panelwatch.sources.sqlite import open_sqlite
from panelwatch.sources.store import replace_partitions, save
from panelwatch.sources.tables import ARCHIVE_FILES, read_table, table_path


def backfill_archive_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write archived CSV quotes partitioned by date, keeping the last archived record per date and code."""
    out_dir = out_dir or new_scratch_path(spark, "backfill")
    records = materialize(
        parse_archive_records(read_table(spark, data_dir, ARCHIVE_FILES))
    )
    is_valid = col("reason").isNull()
    latest_rows = latest_per_key(
        archive_rows(records.filter(is_valid)), KEY_COLUMNS, ["file_id", "record_no"]
    ).drop("record_no")
    stored, _ = run_concurrently(
        spark,
        lambda: replace_partitions(latest_rows, f"{out_dir}/archived_quotes"),
        lambda: write_quarantine(records.filter(~is_valid), out_dir, ARCHIVE_FILES),
    )
    return stored


def import_sqlite_files(
    spark: SparkSession,
    paths: Sequence[str],
    out_dir: str | None = None,
    id_column: str = "row_id",
    mount_dir: str | None = None,
) -> DataFrame:
    """Losslessly copy the four history tables from SQLite files, making ``out_dir`` a data directory.

    Nothing is written unless every file has every table and column, and the job fails if a stored
    table's row count differs from SQLite's. Pass ``rowid`` as ``id_column`` for tables without ids.
    Files in HDFS or an object store are first copied to ``mount_dir``, which must be mounted on every
    executor and defaults to the shared directory. Returns the union of the stored tables.
    """
    out_dir = out_dir or new_scratch_path(spark, "imported_history")
    source = open_sqlite(spark, paths, TABLES, id_column, mount_dir=mount_dir)

    def copy_table(table: Table) -> DataFrame:
        # Do not partition by date: partition paths cannot distinguish a null date from an empty string.
        stored = save(source.read(table), table_path(out_dir, table))
        n_stored = stored.count()
        n_source = source.row_counts[table.name]
        if n_stored != n_source:
            raise RuntimeError(
                f"{table.name}: stored {n_stored} rows, but the databases hold {n_source}"
            )
        return project_source(stored, table).withColumn("table_name", lit(table.name))

    tables = run_concurrently(spark, *(partial(copy_table, table) for table in TABLES))
    write_summary(spark, out_dir, n_rows=source.row_counts)
    return union_all(tables).select(
        "table_name", "row_id", "target_date", "code", *MERGED_FIELDS
    )
