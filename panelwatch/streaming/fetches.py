"""Streaming jobs for scraped pages. Only a few small columns are logged per fetch, never the page content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    unix_micros,
    when,
)

from panelwatch.catalog import KEY_COLUMNS
from panelwatch.functions.dates import (
    is_valid_date,
    time_bucket,
    to_date_key,
    utc_day,
    utc_hour,
)
from panelwatch.operators.series import cumulative_window
from panelwatch.runtime import new_scratch_path
from panelwatch.sources.pages import HTTP_OK, extract_figures, fetch_outcome
from panelwatch.sources.tables import PAGES, stream_table
from panelwatch.streaming.batches import maintain_date_aggregates

BURST_GAP_SECONDS = 30 * 60

_OUTCOME_COUNTS = {
    "n_usable": "usable",
    "n_no_figures": "no_figures",
    "n_throttled": "throttled",
    "n_timeouts": "timeout",
    "n_other_errors": "other_error",
}
_HOURLY_HEALTH_SCHEMA = "hour_start timestamp, " + ", ".join(
    f"{name} bigint" for name in ("n_fetches", *_OUTCOME_COUNTS, "n_codes")
)
_BURSTS_SCHEMA = (
    "target_date string, code string, first_at timestamp, last_at timestamp,"
    " n_fetches bigint, n_failed bigint, succeeded boolean"
)


def stream_scrape_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain fetch counts by outcome and an exact distinct stock count for each UTC hour."""
    pages = extract_figures(stream_table(spark, data_dir, PAGES, files_per_batch))
    fetched_at = col("fetched_at")
    fetches = pages.select(
        "page_id",
        "code",
        fetch_outcome().alias("outcome"),
        utc_hour(fetched_at).alias("hour_start"),
        to_date_key(utc_day(fetched_at)).alias("fetch_day"),
    )
    out_dir = out_dir or new_scratch_path(spark, "scrape_health")
    return maintain_date_aggregates(
        fetches,
        out_dir,
        "scrape_health",
        _aggregate_hourly_health,
        _HOURLY_HEALTH_SCHEMA,
        by="fetch_day",
    )


def stream_fetch_bursts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Sessionize each stock's fetches into bursts with gaps of at most 30 minutes. A late fetch may merge two bursts."""
    pages = stream_table(spark, data_dir, PAGES, files_per_batch)
    # target_date may hold text that is unsafe in a directory name, so malformed dates share one partition.
    week = when(is_valid_date(col("target_date")), col("target_date")).otherwise(
        "other"
    )
    succeeded = col("http_status").eqNullSafe(HTTP_OK)
    fetches = pages.select(
        "page_id",
        *KEY_COLUMNS,
        "fetched_at",
        succeeded.alias("succeeded"),
        week.alias("week"),
    )
    out_dir = out_dir or new_scratch_path(spark, "fetch_bursts")
    return maintain_date_aggregates(
        fetches, out_dir, "fetch_bursts", _sessionize_fetches, _BURSTS_SCHEMA, by="week"
    )


def _aggregate_hourly_health(fetches: DataFrame) -> DataFrame:
    outcome_counts = (
        count_if(col("outcome") == outcome).alias(name)
        for name, outcome in _OUTCOME_COUNTS.items()
    )
    return (
        fetches.distinct()
        .groupBy("fetch_day", "hour_start")
        .agg(
            count("*").alias("n_fetches"),
            *outcome_counts,
            count_distinct("code").alias("n_codes"),
        )
    )


def _sessionize_fetches(fetches: DataFrame) -> DataFrame:
    """Group fetches into bursts.

    Fetches in the same 30-minute bucket always share a burst, so they are pre-aggregated to limit the window input.
    """
    partition_cols = ["week", *KEY_COLUMNS]
    buckets = (
        fetches.distinct()
        .groupBy(
            *partition_cols,
            time_bucket(col("fetched_at"), BURST_GAP_SECONDS).alias("slot"),
        )
        .agg(
            F.min("fetched_at").alias("first_at"),
            F.max("fetched_at").alias("last_at"),
            count("*").alias("n_fetches"),
            count_if(~col("succeeded")).alias("n_failed"),
        )
    )
    window = Window.partitionBy(*partition_cols).orderBy("slot")
    gap_micros = unix_micros("first_at") - unix_micros(lag("last_at").over(window))
    bursts = (
        buckets.withColumn("starts", gap_micros > BURST_GAP_SECONDS * 1_000_000)
        .withColumn("burst", count_if("starts").over(cumulative_window(window)))
        .groupBy(*partition_cols, "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("n_fetches").alias("n_fetches"),
            F.sum("n_failed").alias("n_failed"),
        )
    )
    return bursts.drop("burst").withColumn(
        "succeeded", col("n_failed") < col("n_fetches")
    )
