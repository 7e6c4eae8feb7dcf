"""Jobs that process report sheets saved and edited by users. Each sheet has its own header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    element_at,
    lit,
    size,
    struct,
    when,
)

from panelwatch.catalog import METRIC_NAMES, METRICS, PERCENT_METRICS
from panelwatch.functions.numbers import parse_metric_value, percent_to_fraction
from panelwatch.operators.changes import highlight_cells
from panelwatch.operators.gather import repartition_and_apply_by_date
from panelwatch.operators.sheets import (
    find_headerless_sheets,
    normalize_percents,
    rule_count,
    explode_sheet_cells,
    sheet_headers,
    with_layouts,
)
from panelwatch.runtime import (
    ScratchSpace,
    materialize,
    new_scratch_path,
    run_concurrently,
)
from panelwatch.sources.files import write_summary
from panelwatch.sources.store import save, overwrite_partitioned_table
from panelwatch.sources.tables import SHEET_ROWS, output_table_path, read_table

# Values are rounded to this many decimals before comparison, so that 2.5% and 0.025 are equal.
AGREEMENT_DECIMALS = 8

# A task can sort this many candidate cells in under 100 MB.
_CANDIDATES_PER_TASK = 500_000
_PRECEDENCE = ("saved_at", "sheet_id", "row_no", "col_no")


def highlight_saved_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Highlight increases and decreases in each saved sheet, and write a list of the sheets with no header."""
    out_dir = out_dir or new_scratch_path(spark, "sheet_highlights")
    sheets, blocks = with_layouts(read_table(spark, data_dir, SHEET_ROWS))
    cells = highlight_cells(explode_sheet_cells(sheets)).select(
        *("sheet_id", "row_no", "col_no", "code", "metric", "target_date"),
        *("raw", "value", "prev_value", "direction", "color", "display"),
    )
    highlights, _, (n_rules,) = run_concurrently(
        spark,
        lambda: save(cells, f"{out_dir}/sheet_highlights"),
        lambda: save(find_headerless_sheets(blocks), f"{out_dir}/headerless_sheets"),
        blocks.filter(col("block") == 0).agg(F.sum(rule_count(col("layout")))).first,
    )
    write_summary(spark, out_dir, n_rules=n_rules or 0)
    return highlights


def normalize_sheet_percents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the sheets with percent strings converted to fractions, and return the result for each percent cell.

    ``out_dir`` can itself be used as a data directory. The job is idempotent: rerunning it there changes nothing.
    """
    out_dir = out_dir or new_scratch_path(spark, "normalized_sheets")
    path = output_table_path(spark, data_dir, out_dir, SHEET_ROWS)
    sheets = materialize(
        with_layouts(read_table(spark, data_dir, SHEET_ROWS), PERCENT_METRICS)[0]
    )
    save(normalize_percents(sheets), path)
    cells = explode_sheet_cells(sheets).withColumn(
        "fraction", percent_to_fraction(col("raw"))
    )
    unparsed_text = when(col("fraction").isNull(), col("raw"))
    return cells.select(
        "sheet_id",
        "row_no",
        "col_no",
        "metric",
        "fraction",
        unparsed_text.alias("kept_text"),
    )


def recover_history_from_sheets(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rebuild the metric history from the most recently saved sheet cells. ``n_values`` > 1 indicates a conflict."""
    out_dir = out_dir or new_scratch_path(spark, "recovered_history")
    sheets, blocks = with_layouts(read_table(spark, data_dir, SHEET_ROWS))
    cells = explode_sheet_cells(sheets).filter(
        col("code").isNotNull() & (col("raw") != "")
    )
    indexed = cells.withColumn(
        "metric_no", array_position(lit(list(METRIC_NAMES)), col("metric")).cast("int")
    )

    with ScratchSpace() as scratch:
        candidates = scratch.materialize(
            indexed.select("target_date", "code", *_PRECEDENCE, "metric_no", "raw")
        )
        recovered = repartition_and_apply_by_date(
            candidates,
            _get_latest_cells,
            candidates.groupBy("code").count(),
            _CANDIDATES_PER_TASK,
        )
        stored, _ = run_concurrently(
            spark,
            lambda: overwrite_partitioned_table(
                recovered, f"{out_dir}/recovered_history", gathered=True
            ),
            lambda: save(
                find_headerless_sheets(blocks), f"{out_dir}/headerless_sheets"
            ),
        )
    return stored


def sheet_rule_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows, recognized columns, dates and comparison rules in each saved sheet."""
    sheets = read_table(spark, data_dir, SHEET_ROWS)
    layout = col("layout")
    counts = {
        "n_metric_columns": size(layout),
        "n_percent_columns": size(F.filter(layout, lambda entry: entry.percent)),
        "n_other_columns": col("n_columns") - size(layout),
        "n_dates": size(array_distinct(layout.target_date)),
        "n_rules": rule_count(layout),
    }
    header_stats = sheet_headers(sheets).withColumns(counts).select("sheet_id", *counts)
    row_counts = sheets.groupBy("sheet_id").agg(
        count_if(col("row_no") > 1).alias("n_rows")
    )
    return row_counts.join(header_stats, "sheet_id", "left").select(
        "sheet_id",
        col("n_rules").isNotNull().alias("has_header"),
        "n_rows",
        *(coalesce(name, lit(0)).cast("bigint").alias(name) for name in counts),
    )


def _get_latest_cells(candidates: DataFrame) -> DataFrame:
    """Return the latest cell per code, date and metric.

    Parsed values and metric names are derived here to keep them out of the shuffle.
    """
    key_cols = ("target_date", "code", "metric_no")
    metric_name = element_at(lit(list(METRIC_NAMES)), col("metric_no")).alias("metric")
    is_percent = element_at(
        lit([metric.percent for metric in METRICS]), col("metric_no")
    )
    cells = candidates.withColumn("value", parse_metric_value(col("raw"), is_percent))
    # Cast to string because Spark sorts twice when grouping by a double.
    rounded = F.round("value", AGREEMENT_DECIMALS).cast("string")
    per_value = cells.groupBy(*key_cols, rounded.alias("rounded")).agg(
        F.max(struct(*_PRECEDENCE, "raw", "value")).alias("winner"),
        count("*").alias("n_cells"),
    )
    return (
        per_value.groupBy(*key_cols)
        .agg(
            F.max("winner").alias("winner"),
            F.sum("n_cells").alias("n_cells"),
            count("rounded").alias("n_values"),
        )
        .select(
            "code",
            "target_date",
            metric_name,
            "winner.raw",
            "winner.value",
            "winner.sheet_id",
            "n_cells",
            "n_values",
        )
    )
