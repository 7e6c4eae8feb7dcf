"""Repair the malformed dates and codes that exclude history rows from merges."""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    length,
    lit,
    regexp_replace,
    replace,
    translate,
    when,
)

from panelwatch.catalog import TABLES, Table
from panelwatch.functions.dates import is_valid_date
from panelwatch.functions.text import null_if_empty, trim_space
from panelwatch.operators.gather import repartition_and_apply_by_date
from panelwatch.operators.rows import current_rows, union_all
from panelwatch.operators.skew import join_summary
from panelwatch.runtime import ScratchSpace, new_scratch_path, run_concurrently
from panelwatch.sources.quarantine import write_quarantine
from panelwatch.sources.store import save, overwrite_partitioned_table
from panelwatch.sources.tables import output_table_path, read_table

_REPAIRED_KEY = ("fixed_date", "fixed_code")
# The visible ASCII characters, and their full-width forms.
_ASCII = "".join(map(chr, range(0x21, 0x7F)))
_FULL_WIDTH = "".join(map(chr, range(0xFF01, 0xFF5F)))


def repair_history_keys(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the four history tables with repaired dates and codes, and return an audit log of the affected rows.

    A row's outcome is ``unusable`` if its key cannot be repaired, ``superseded`` if a later row has the
    repaired key, ``replaces`` if only earlier rows have it, or ``restored`` if it is unique. ``out_dir``
    becomes a data directory of current rows, with the audit log saved as ``key_repairs``.
    """
    out_dir = out_dir or new_scratch_path(spark, "repaired_history")
    with ScratchSpace() as scratch:
        repair_tasks = (
            partial(_repair_table_keys, spark, data_dir, out_dir, table, scratch)
            for table in TABLES
        )
        return save(
            union_all(run_concurrently(spark, *repair_tasks)), f"{out_dir}/key_repairs"
        )


def repair_date(raw_date: Column) -> Column:
    """Normalise dates like ``2025-07-14`` and ``250714`` to ``20250714``, returning null for invalid dates."""
    digits = replace(raw_date, lit("-"))
    date_key = when(length(digits) == 6, concat(lit("20"), digits)).otherwise(digits)
    return when(is_valid_date(date_key), date_key)


def repair_code(raw_code: Column) -> Column:
    """Normalise a code to upper-case ASCII and strip padding and any spreadsheet ``.0`` suffix; return null if empty."""
    normalised = translate(
        trim_space(translate(raw_code, _FULL_WIDTH, _ASCII)),
        ascii_lowercase,
        ascii_uppercase,
    )
    return when(raw_code.rlike(r"\A[0-9A-Z]++\z"), raw_code).otherwise(
        null_if_empty(regexp_replace(normalised, r"\.0\z", ""))
    )


def _repair_table_keys(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    table: Table,
    scratch: ScratchSpace,
) -> DataFrame:
    path = output_table_path(spark, data_dir, out_dir, table)
    fixed_date = col("fixed_date")
    fixed_code = col("fixed_code")
    row_id = col("row_id")
    fixed_columns = {
        "fixed_date": repair_date(col("target_date")),
        "fixed_code": repair_code(col("code")),
    }
    rows = scratch.materialize(
        read_table(spark, data_dir, table).withColumns(fixed_columns)
    )
    duplicate_keys = scratch.materialize(_find_duplicate_keys(rows))
    duplicate_counts = duplicate_keys.groupBy(fixed_code.alias("code")).agg(
        F.sum("n_rows").alias("count")
    )
    rekeyed = rows.withColumns({"target_date": fixed_date, "code": fixed_code}).drop(
        *_REPAIRED_KEY
    )
    overwrite_partitioned_table(
        repartition_and_apply_by_date(rekeyed, current_rows, duplicate_counts),
        path,
        gathered=True,
    )
    reason = when(fixed_code.isNull(), "missing_code").when(
        fixed_date.isNull(), "bad_date"
    )
    write_quarantine(
        rows.withColumn("reason", reason).dropna(subset="reason"), out_dir, table
    )

    outcome = (
        when(reason.isNotNull(), "unusable")
        .when(row_id < col("last_id"), "superseded")
        .when(row_id > col("first_id"), "replaces")
        .otherwise("restored")
    )
    malformed_rows = rows.filter(
        reason.isNotNull()
        | (fixed_date != col("target_date"))
        | (fixed_code != col("code"))
    )
    return join_summary(
        malformed_rows, duplicate_keys.hint("merge"), _REPAIRED_KEY, "left"
    ).select(
        lit(table.name).alias("table_name"),
        row_id,
        "target_date",
        "code",
        fixed_date,
        fixed_code,
        outcome.alias("outcome"),
    )


def _find_duplicate_keys(df: DataFrame) -> DataFrame:
    """Return the repaired keys shared by multiple rows, with their ``n_rows``, ``first_id`` and ``last_id``."""
    return (
        df.dropna(subset=_REPAIRED_KEY)
        .groupBy(*_REPAIRED_KEY)
        .agg(
            count("*").alias("n_rows"),
            F.min("row_id").alias("first_id"),
            F.max("row_id").alias("last_id"),
        )
        .filter(col("n_rows") > 1)
    )
