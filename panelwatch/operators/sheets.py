"""Parse wide sheets using their headers.

A header is parsed into a *layout*: one entry per metric column, referencing the column it is compared
with. Both cells of a comparison are in the same row, so highlighting needs no window over
cells. A published report uses its column names as its header. Saved sheets store each row as a
``cells`` array, and each ``sheet_id`` has its own header in row 1.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    coalesce,
    col,
    count,
    expr,
    floor,
    from_json,
    get,
    inline,
    left,
    length,
    lit,
    nullif,
    right,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from panelwatch.catalog import COLUMN_HEADERS, IDENTITY_COLUMNS, METRICS, Metric
from panelwatch.functions.numbers import parse_metric_value, percent_to_fraction
from panelwatch.functions.text import null_if_empty
from panelwatch.operators.changes import highlight_cells
from panelwatch.operators.rows import where_computed
from panelwatch.operators.skew import MAX_SHARDS
from panelwatch.runtime import materialize

# Each pair of compared columns has one rule for increases and one for decreases.
RULES_PER_PAIR = 2

_ROWS_PER_BLOCK = 1_000
_METRIC_HEADER_PATTERN = r"(?s)(.+)_([0-9]{8})"
_LAYOUT_SCHEMA = (
    "array<struct<col_no: int, metric: string, percent: boolean, target_date: string,"
    " prev_col_no: int, prev_date: string>>"
)


def detect_changes(
    report: DataFrame, catalog: Sequence[Metric] = METRICS, changes_only: bool = False
) -> DataFrame:
    """The metric cells of a published report with value, direction and colour: all, or those that rose or fell."""
    cells = unpivot_report(report, catalog).drop("percent")
    return highlight_cells(
        where_computed(cells, col("value") != col("prev_value"))
        if changes_only
        else cells
    )


def unpivot_report(report: DataFrame, catalog: Sequence[Metric] = METRICS) -> DataFrame:
    """Unpivot to one row per metric cell, including blanks, with the metric's value on the previous date.

    Metrics and dates are parsed from the header only; other columns are ignored.
    """
    df = report.select(
        *(
            null_if_empty(col(COLUMN_HEADERS[name])).alias(name)
            for name in IDENTITY_COLUMNS
        ),
        expr("array(*)").alias("cells"),
        from_json(
            lit(json.dumps(report_layout(report.columns, catalog))), _LAYOUT_SCHEMA
        ).alias("layout"),
    )
    return explode_metric_cells(df).drop("col_no")


def report_layout(
    header: Sequence[str], catalog: Sequence[Metric] = METRICS
) -> list[dict]:
    """Build the layout for a header that is known at planning time; see :func:`header_layout`."""
    by_label = {metric.label: metric for metric in catalog}
    matches = (
        (col_no, re.fullmatch(_METRIC_HEADER_PATTERN, text))
        for col_no, text in enumerate(header, 1)
    )
    columns = [
        (by_label[match[1]], match[2], col_no)
        for col_no, match in matches
        if match and match[1] in by_label
    ]
    layout, prev_by_metric = [], {}
    for metric, date, col_no in sorted(
        columns, key=lambda column: (column[1], -column[2])
    ):
        entry = {
            "col_no": col_no,
            "metric": metric.name,
            "percent": metric.percent,
            "target_date": date,
        }
        layout.append(entry | prev_by_metric.get(metric, {}))
        prev_by_metric[metric] = {"prev_col_no": col_no, "prev_date": date}
    return layout


def report_rule_count(
    header: Sequence[str], catalog: Sequence[Metric] = METRICS
) -> int:
    """The number of comparison rules of a published report."""
    return RULES_PER_PAIR * sum(
        "prev_col_no" in entry for entry in report_layout(header, catalog)
    )


def sheet_headers(sheets: DataFrame, catalog: Sequence[Metric] = METRICS) -> DataFrame:
    """Parse each header row into ``sheet_id``, ``n_columns``, ``code_col_no`` (0 if missing) and ``layout``."""
    headers = sheets.filter(col("row_no") == 1).select(
        "sheet_id",
        size("cells").alias("n_columns"),
        array_position("cells", COLUMN_HEADERS["code"])
        .cast("int")
        .alias("code_col_no"),
        _metric_columns(col("cells"), catalog).alias("columns"),
    )
    return headers.withColumn("layout", header_layout(col("columns"))).drop("columns")


def header_layout(columns: Column) -> Column:
    """Build a layout by pairing each sorted metric column with the next column for the same metric."""

    def build_entry(column: Column, index: Column) -> Column:
        next_column = get(columns, index + 1)
        older_column = when(next_column.metric == column.metric, next_column)
        return struct(
            *(
                column[name].alias(name)
                for name in ("col_no", "metric", "percent", "target_date")
            ),
            older_column.col_no.alias("prev_col_no"),
            older_column.target_date.alias("prev_date"),
        )

    return transform(columns, build_entry)


def rule_count(layout: Column) -> Column:
    """Count the comparison rules in a layout."""
    return (
        size(F.filter(layout, lambda entry: entry.prev_col_no.isNotNull()))
        * RULES_PER_PAIR
    )


def with_layouts(
    sheets: DataFrame, catalog: Sequence[Metric] = METRICS
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with ``code_col_no`` and ``layout`` (null for headerless sheets), and the block metadata.

    The header join is salted by row block to spread a large sheet across tasks. Headers are never
    broadcast, since their count grows with the sheets and each layout takes kilobytes. Block numbers
    are taken modulo ``MAX_SHARDS`` to limit header replication. Each header is parsed once, and the
    blocks are materialized with its layout and their ``n_rows``.
    """
    salted = sheets.withColumn(
        "block", floor(col("row_no") / _ROWS_PER_BLOCK) % MAX_SHARDS
    )
    block_sizes = salted.groupBy("sheet_id", "block").agg(count("*").alias("n_rows"))
    blocks = materialize(
        block_sizes.join(
            sheet_headers(sheets, catalog).hint("merge"), "sheet_id", "left"
        )
    )
    layouts = blocks.select("sheet_id", "block", "code_col_no", "layout")
    return (
        salted.join(layouts.hint("merge"), ["sheet_id", "block"], "left").drop("block"),
        blocks,
    )


def explode_sheet_cells(df: DataFrame) -> DataFrame:
    """Explode the data rows from :func:`with_layouts` into one row per metric cell, with the row's ``code``."""
    code = null_if_empty(_text_at("code_col_no"))
    rows = df.filter(col("row_no") > 1)
    return explode_metric_cells(
        rows.select(
            "sheet_id", "row_no", "saved_at", code.alias("code"), "cells", "layout"
        )
    )


def explode_metric_cells(df: DataFrame) -> DataFrame:
    """Explode each row's ``cells`` using its ``layout``, adding ``raw``, ``value`` and ``prev_value``.

    Out-of-bounds cells are null. Most values do not change between dates, so a pair of
    identical cells is parsed only once.
    """
    raw = col("raw")
    prev_raw = _text_at("prev_col_no")
    percent = col("percent")
    # For a bare column, Spark infers an empty-array filter that repeatedly recomputes each layout.
    cells = df.select("*", inline(coalesce("layout", array()))).withColumn(
        "raw", _text_at("col_no")
    )
    parsed = cells.withColumns(
        {"value": parse_metric_value(raw, percent), "rewritten": nullif(prev_raw, raw)}
    )
    prev_value = coalesce(
        parse_metric_value(col("rewritten"), percent),
        when(prev_raw == raw, col("value")),
    )
    return parsed.withColumn("prev_value", prev_value).drop(
        "cells", "layout", "prev_col_no", "rewritten"
    )


def normalize_percents(df: DataFrame) -> DataFrame:
    """Convert percentage strings to fractions in the columns listed in each row's layout."""

    def normalize_cell(cell: Column, index: Column) -> Column:
        should_convert = (
            (col("row_no") > 1)
            & cell.contains("%")
            & array_contains("layout.col_no", index + 1)
        )
        return coalesce(
            when(should_convert, percent_to_fraction(cell).cast("string")), cell
        )

    return df.withColumn("cells", transform("cells", normalize_cell)).drop(
        "code_col_no", "layout"
    )


def find_headerless_sheets(blocks: DataFrame) -> DataFrame:
    """Return the sheets that cannot be parsed because row 1 is missing, with their ``n_rows``."""
    return (
        blocks.filter(col("layout").isNull())
        .groupBy("sheet_id")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _text_at(position_col: str) -> Column:
    return get("cells", col(position_col) - 1)


def _metric_columns(header: Column, catalog: Sequence[Metric]) -> Column:
    """Extract a header's metric columns, sorted by metric, date (descending) and column position."""
    labels = lit([f"{metric.label}_" for metric in catalog])
    names = lit([metric.name for metric in catalog])
    percent_flags = lit([metric.percent for metric in catalog])

    def parse_header_cell(text: Column, index: Column) -> Column:
        metric_index = (
            array_position(labels, left(text, length(text) - 8)).cast("int") - 1
        )
        return struct(
            metric_index.alias("slot"),
            right(text, lit(8)).alias("key"),
            (index + 1).alias("col_no"),
        )

    def build_metadata(column: Column) -> Column:
        return struct(
            get(names, column.slot).alias("metric"),
            (-column.key.cast("int")).alias("age"),
            column.col_no.alias("col_no"),
            get(percent_flags, column.slot).alias("percent"),
            column.key.alias("target_date"),
        )

    matched = F.filter(
        transform(header, parse_header_cell),
        lambda c: (c.slot >= 0) & c.key.rlike(r"\A\d{8}\z"),
    )
    return sort_array(transform(matched, build_metadata))
