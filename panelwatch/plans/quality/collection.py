"""Data quality checks on ingested data: delivered files, restated weeks and scraped pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lag,
    lit,
    struct,
    when,
)

from panelwatch.catalog import FORECASTS, KEY_COLUMNS, LISTINGS, QUOTES, RATIOS, Table
from panelwatch.functions.dates import is_valid_date, parse_date_key, utc_day
from panelwatch.functions.numbers import parse_metric_value
from panelwatch.functions.records import first_field
from panelwatch.operators.calendar import available_dates, filter_dates
from panelwatch.operators.panel import melt, merge_sources, melt_raw_text
from panelwatch.operators.rows import (
    current_rows,
    has_key,
    has_valid_key,
    union_all,
    where_computed,
)
from panelwatch.runtime import materialize, run_concurrently
from panelwatch.sources.pages import HTTP_OK, extract_figures, fetch_outcome
from panelwatch.sources.tables import CSV_LINES, PAGES, read_table
from panelwatch.sources.weekly_csv import (
    Arrivals,
    delivered_rows,
    has_valid_path,
    is_valid_line,
    is_skipped,
    latest_arrivals,
    path_date,
)


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, skipped and invalid line counts, days late and status of each delivered file."""
    delivery_keys = ("file_path", "delivered_at")
    lines = read_table(spark, data_dir, CSV_LINES).select(
        *delivery_keys,
        "line_id",
        is_skipped().alias("skipped"),
        when(is_valid_line(), first_field(col("raw_line"))).alias("code"),
    )
    deliveries = materialize(
        lines.distinct()
        .groupBy(*delivery_keys)
        .agg(
            count("*").alias("n_lines"),
            count("code").alias("n_good"),
            count_if("skipped").alias("n_skipped"),
            count_if(col("code").isNull() & ~col("skipped")).alias("n_bad"),
            count_distinct("code").alias("n_codes"),
        )
    )
    has_valid_lines = col("n_good") > 0
    # Safe to broadcast: only valid paths have valid lines, so there is at most one row per feed and calendar day.
    latest = broadcast(
        deliveries.filter(has_valid_lines)
        .groupBy("file_path")
        .agg(F.max("delivered_at").alias("latest"))
    )
    status = (
        when(~has_valid_path(), "bad_path")
        .when(~has_valid_lines, "unusable")
        .when(col("delivered_at") < col("latest"), "superseded")
        .otherwise("in_use")
    )
    days_late = when(
        has_valid_path(),
        datediff(utc_day(col("delivered_at")), parse_date_key(path_date())),
    )
    audited = deliveries.join(latest, "file_path", "left")
    return audited.select(
        *deliveries.columns, days_late.alias("days_late"), status.alias("status")
    )


def restatement_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cell-level diff of delivered files against stored weeks, ignoring formatting-only changes."""
    lines = read_table(spark, data_dir, CSV_LINES)
    cells = union_all(
        _restated_cells(read_table(spark, data_dir, table), lines, table, arrivals)
        for table, arrivals in latest_arrivals(lines, (QUOTES, FORECASTS)).items()
    )
    old_raw = col("old_raw")
    new_raw = col("new_raw")
    is_percent = col("percent")
    parsed = cells.filter(~old_raw.eqNullSafe(new_raw)).withColumns(
        {
            "old_value": parse_metric_value(old_raw, is_percent),
            "new_value": parse_metric_value(new_raw, is_percent),
        }
    )
    return where_computed(parsed, ~col("old_value").eqNullSafe(col("new_value"))).drop(
        "percent"
    )


def page_layout_drift(
    spark: SparkSession, data_dir: str, tolerance: float = 0.05
) -> DataFrame:
    """Return each ratio's extraction rate from HTTP 200 pages per date, flagging drops larger than ``tolerance``."""
    pages = read_table(spark, data_dir, PAGES)
    ok_pages = pages.filter(
        (col("http_status") == HTTP_OK) & is_valid_date(col("target_date"))
    )
    extracted = extract_figures(
        ok_pages.select("page_id", "target_date", "html")
    ).distinct()
    metric_counts = (
        melt_raw_text(extracted, ["target_date"], RATIOS)
        .groupBy("target_date", "metric")
        .agg(
            count("*").alias("n_pages"),
            count("raw").alias("n_found"),
            count(parse_metric_value(col("raw"), col("percent"))).alias("n_readable"),
        )
    )
    return (
        metric_counts.withColumn("found_share", col("n_found") / col("n_pages"))
        .withColumn(
            "prev_share",
            lag("found_share").over(
                Window.partitionBy("metric").orderBy("target_date")
            ),
        )
        .withColumn(
            "drifted",
            coalesce(col("prev_share") - col("found_share") > tolerance, lit(False)),
        )
    )


def pages_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scraper's backlog: listed stocks still missing ratios on dates for which pages were fetched.

    The stock list for a date comes from its active delivery, falling back to the stored rows. Stocks
    with a usable page or a stored ratios row are excluded. ``last_outcome`` is the outcome of the latest
    fetch, or ``never_fetched``, and ``sbiurl`` is the URL to fetch.
    """
    pages = read_table(spark, data_dir, PAGES).filter(has_valid_key())
    outcomes = extract_figures(pages).select(
        "page_id", *KEY_COLUMNS, "fetched_at", fetch_outcome().alias("outcome")
    )
    lines = read_table(spark, data_dir, CSV_LINES)
    fetches, arrivals = run_concurrently(
        spark,
        lambda: materialize(outcomes.distinct()),
        lambda: latest_arrivals(lines, [LISTINGS])[LISTINGS],
    )
    fetch_stats = fetches.groupBy(*KEY_COLUMNS).agg(
        count("*").alias("n_fetches"),
        F.max(col("outcome") == "usable").alias("served"),
        F.max(struct("fetched_at", "page_id", "outcome")).alias("last"),
    )

    dates = available_dates(fetches).dates
    stored = filter_dates(
        read_table(spark, data_dir, LISTINGS), sorted(set(dates) - set(arrivals))
    )
    delivered = delivered_rows(
        lines, LISTINGS, {date: arrivals[date] for date in dates if date in arrivals}
    )
    ratio_keys = (
        filter_dates(read_table(spark, data_dir, RATIOS), dates)
        .select(*KEY_COLUMNS)
        .distinct()
    )
    unmatched = union_all([current_rows(stored), delivered]).join(
        ratio_keys.hint("merge"), list(KEY_COLUMNS), "left_anti"
    )
    return (
        merge_sources(unmatched, [fetch_stats])
        .filter(~col("served").eqNullSafe(True))
        .select(
            *("target_date", "code", "name", "sbiurl"),
            coalesce("n_fetches", lit(0)).alias("n_fetches"),
            col("last.fetched_at").alias("last_fetched_at"),
            coalesce("last.outcome", lit("never_fetched")).alias("last_outcome"),
        )
    )


def _restated_cells(
    stored: DataFrame, lines: DataFrame, table: Table, arrivals: Arrivals
) -> DataFrame:
    """Return the stored and delivered raw text of each cell, for dates present in both sources."""
    dates = available_dates(filter_dates(stored, arrivals).filter(has_key())).dates
    cells = array(*(metric.column for metric in table.metrics))
    old = current_rows(filter_dates(stored, dates)).select(
        *KEY_COLUMNS, cells.alias("old")
    )
    new = delivered_rows(lines, table, {date: arrivals[date] for date in dates}).select(
        *KEY_COLUMNS, cells.alias("new")
    )
    change_type = (
        when(col("old").isNull(), "added")
        .when(col("new").isNull(), "removed")
        .otherwise("changed")
    )
    return melt(
        old.join(new, list(KEY_COLUMNS), "full").withColumn("kind", change_type),
        ["target_date", "code", "kind"],
        table.metric_names,
        percent=lit([metric.percent for metric in table.metrics]),
        old_raw=col("old"),
        new_raw=col("new"),
    ).select("target_date", "code", "metric", "kind", "old_raw", "new_raw", "percent")
