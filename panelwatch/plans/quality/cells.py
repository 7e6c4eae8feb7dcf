"""Data quality checks for parsing raw provider text into numbers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    length,
    octet_length,
)

from panelwatch.catalog import PROVIDERS, QUOTES, RATIOS, Table
from panelwatch.functions.numbers import (
    parse_metric_value,
    percent_to_fraction,
    standard_spelling,
)
from panelwatch.functions.text import is_blank
from panelwatch.operators.panel import melt_raw_text
from panelwatch.operators.rows import (
    current_rows,
    has_valid_key,
    union_all,
    where_computed,
)
from panelwatch.sources.tables import read_table


def percent_grouping_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return percent cells that the parser truncates at a thousands separator, along with the intended fraction."""
    cells_df = _read_current_cells(spark, data_dir, (QUOTES, RATIOS))
    raw = col("raw")
    parsed_df = cells_df.filter(col("percent") & raw.contains(",")).withColumns(
        {
            "standard_value": percent_to_fraction(raw),
            "grouped_value": percent_to_fraction(raw, thousands=True),
        }
    )
    return where_computed(
        parsed_df, col("standard_value") != col("grouped_value")
    ).drop("percent")


def cell_parse_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank, percent, plain numeric and unparseable cells per metric and date."""
    raw, value = col("raw"), col("value")
    profile_dfs = (
        melt_raw_text(
            current_rows(read_table(spark, data_dir, table).filter(has_valid_key())),
            ["target_date"],
            table,
        )
        .withColumn("value", parse_metric_value(raw, col("percent")))
        .groupBy("metric", "target_date")
        .agg(
            count("*").alias("n_cells"),
            count_if(raw.isNull()).alias("n_null"),
            count_if(value.isNull() & is_blank(raw)).alias("n_blank"),
            count_if(value.isNotNull() & raw.contains("%")).alias("n_percent"),
            count_if(value.isNotNull() & ~raw.contains("%")).alias("n_plain"),
            count_if(value.isNull() & ~is_blank(raw)).alias("n_unreadable"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
        for table in PROVIDERS
    )
    return union_all(profile_dfs)


def recoverable_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current cells that fail to parse only because of their formatting, along with the recovered value.

    Such cells are never highlighted. Full-width digits, triangles used as minus signs, units and
    footnote marks are normalized before the standard parser is applied.
    """
    raw = col("raw")
    repaired = col("repaired")
    is_percent = col("percent")
    cells_df = _read_current_cells(spark, data_dir, PROVIDERS)
    # Every repairable format contains a non-ASCII character, so ASCII-only cells can be skipped.
    non_ascii_df = cells_df.filter(octet_length(raw) > length(raw)).withColumn(
        "repaired", standard_spelling(raw)
    )
    parsed_df = non_ascii_df.withColumns(
        {
            "as_written": parse_metric_value(raw, is_percent),
            "value": parse_metric_value(repaired, is_percent),
        }
    )
    return where_computed(parsed_df, isnull("as_written") & isnotnull("value")).drop(
        "percent", "as_written"
    )


def _read_current_cells(
    spark: SparkSession, data_dir: str, tables: Sequence[Table]
) -> DataFrame:
    return union_all(
        melt_raw_text(
            current_rows(read_table(spark, data_dir, table)),
            ["target_date", "code"],
            table,
        )
        for table in tables
    )
