"""Basic views of the history: the snapshot calendar, joined provider rows and snapshot comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    isnull,
    lit,
    when,
)

from panelwatch.catalog import (
    IDENTITY_COLUMNS,
    KEY_COLUMNS,
    LISTINGS,
    MERGED_FIELDS,
    METRIC_NAMES,
    PROVIDERS,
)
from panelwatch.functions.dates import parse_date_key
from panelwatch.operators.calendar import snapshot_at
from panelwatch.operators.panel import project_source
from panelwatch.operators.report import align_snapshots, pivot_snapshots, suffix_metrics
from panelwatch.operators.rows import has_valid_key, latest_per_key
from panelwatch.operators.skew import merge_skewed_sources
from panelwatch.runtime import new_scratch_path
from panelwatch.sources.history import History
from panelwatch.sources.store import overwrite_partitioned_table
from panelwatch.sources.tables import read_table


def snapshot_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row and code counts per date string in the stock list, plus the ordinal and day gap of valid dates."""
    history = History(spark, data_dir)
    listings = history.table(LISTINGS).filter(col("target_date").isNotNull())
    counts = listings.groupBy("target_date").agg(
        count("*").alias("n_rows"), count_distinct("code").alias("n_codes")
    )
    snapshot_day = parse_date_key(col("target_date"))
    return history.calendar.place(counts).select(
        "target_date",
        snapshot_day.alias("snapshot_day"),
        "ordinal",
        "prev_date",
        datediff(snapshot_day, parse_date_key(col("prev_date"))).alias("gap_days"),
        "n_rows",
        "n_codes",
    )


def merge_provider_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three provider tables to the stock list without deduplicating, so duplicate keys multiply rows."""
    providers = [
        project_source(read_table(spark, data_dir, table), table) for table in PROVIDERS
    ]
    merged = merge_skewed_sources(
        read_table(spark, data_dir, LISTINGS), providers, KEY_COLUMNS
    )
    return merged.select("target_date", "code", *MERGED_FIELDS)


def align_two_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest and earliest snapshots side by side, including stocks present in only one of them."""
    history = History(spark, data_dir)
    dates = history.calendar.dates
    date_by_suffix = {"new": max(dates, default=None), "old": min(dates, default=None)}
    panel = history.text_panel(dates, ("name", "sector", *METRIC_NAMES))
    snapshots = [
        suffix_metrics(snapshot_at(panel, date), METRIC_NAMES, suffix).withColumn(
            f"is_{suffix}", lit(True)
        )
        for suffix, date in date_by_suffix.items()
    ]
    presence = (
        when(isnull("is_old"), "new_only")
        .when(isnull("is_new"), "old_only")
        .otherwise("both")
    )
    metric_cols = (
        f"{metric}_{suffix}" for suffix in date_by_suffix for metric in METRIC_NAMES
    )
    return align_snapshots(snapshots).select(
        *IDENTITY_COLUMNS, presence.alias("presence"), *metric_cols
    )


def latest_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name and provider links from the latest listing of every stock ever listed."""
    listings = read_table(spark, data_dir, LISTINGS).filter(has_valid_key())
    return latest_per_key(listings, ["code"], ["target_date", "row_id"]).select(
        *KEY_COLUMNS, *LISTINGS.fields
    )


def typed_panel(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the full merged history with numeric metrics: percentages as fractions and unparseable values as null."""
    out_dir = out_dir or new_scratch_path(spark, "typed_panel")
    panel = History(spark, data_dir).values("name", "sector", *METRIC_NAMES)
    snapshot_day = parse_date_key(col("target_date")).alias("snapshot_day")
    return overwrite_partitioned_table(
        panel.select("target_date", snapshot_day, *IDENTITY_COLUMNS, *METRIC_NAMES),
        f"{out_dir}/typed_panel",
    )


def month_end_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's price, P/E ratio and rating at the last snapshot of each month, latest month first."""
    history = History(spark, data_dir)
    metrics = ("price", "per", "rating")
    dates = history.calendar.month_ends().dates
    month_by_date = {date: date[:6] for date in reversed(dates)}
    return pivot_snapshots(
        history.values(*metrics, dates=dates), ["code"], metrics, month_by_date
    )
