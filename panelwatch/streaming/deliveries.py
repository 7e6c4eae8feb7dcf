"""Streaming jobs for the weekly CSV files."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, struct, unix_micros

from panelwatch.catalog import FEEDS, FORECASTS, KEY_COLUMNS, LISTINGS, QUOTES, Table
from panelwatch.operators.calendar import available_dates
from panelwatch.operators.ranges import range_join
from panelwatch.operators.rows import latest_per_key, union_all
from panelwatch.runtime import new_scratch_path, run_concurrently, create_local_df
from panelwatch.sources.csv_folder import FILE_LINES_SCHEMA, CsvFolder, stream_csv_files
from panelwatch.sources.ledger import UNDATED, date_or_undated
from panelwatch.sources.quarantine import quarantine_path
from panelwatch.sources.store import read_result
from panelwatch.sources.tables import CSV_LINES, stream_table
from panelwatch.sources.weekly_csv import (
    filter_invalid_lines,
    parse_feed_rows,
    path_date,
)
from panelwatch.streaming.batches import (
    ArrivalLog,
    run_available_now,
    maintain_date_aggregates,
)

PAIRING_HOURS = 48

_PUBLISHED_SCHEMA = (
    "target_date string, code string, name string, nikkeiurl string, quickurl string, sbiurl string,"
    " delivered_at timestamp"
)
_PAIRS_SCHEMA = (
    "quote_line_id bigint, forecast_line_id bigint, target_date string, code string, quote_at timestamp,"
    " forecast_at timestamp, sector string, price string, rating string, profit string"
)


def stream_ingest_weekly_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append deduplicated valid lines, including late ones, to each feed's landing table; return the forecasts."""
    lines = stream_table(spark, data_dir, CSV_LINES, files_per_batch)
    out_dir = out_dir or new_scratch_path(spark, "landing")
    landing = _LandingZone(lines, out_dir)
    run_available_now(lines, out_dir, partial(landing.add, repeats=True))
    return landing.tables(spark)[FORECASTS]


def ingest_csv_files(
    spark: SparkSession, root: str, out_dir: str | None = None, encoding: str = "utf-8"
) -> DataFrame:
    """Append new ``<root>/<table>/*.csv`` files to the landing tables and return all ingested rows.

    Parsing matches ``load_csv_files``, including quoted line breaks, and rows get the same ``line_id``.
    """
    out_dir = out_dir or new_scratch_path(spark, "landing")
    landing = _LandingZone(create_local_df(spark, [], FILE_LINES_SCHEMA), out_dir)

    def process_batch(files_df: DataFrame, batch_id: int) -> None:
        with CsvFolder(
            files_df.sparkSession, root, encoding, listing=files_df
        ) as folder:
            landing.add(folder.lines(), batch_id, repeats=False)

    run_available_now(stream_csv_files(spark, root), out_dir, process_batch)
    landing_tables = landing.tables(spark)
    return union_all(
        df.select(lit(table.name).alias("table_name"), "*")
        for table, df in landing_tables.items()
    )


def stream_publish_snapshots(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Publish the latest delivery of each date's stock list, regardless of arrival order."""
    listings = parse_feed_rows(
        stream_table(spark, data_dir, CSV_LINES, files_per_batch), LISTINGS
    )
    out_dir = out_dir or new_scratch_path(spark, "published_listings")
    return maintain_date_aggregates(
        listings, out_dir, "published_listings", _latest_deliveries, _PUBLISHED_SCHEMA
    )


def stream_merge_providers(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Left join quote lines to forecast lines for the same stock and date delivered within 48 hours.

    A late forecast retracts the quote's null-padded row, which a stream-stream join cannot do.
    """
    lines = stream_table(spark, data_dir, CSV_LINES, files_per_batch)

    def build_join_side(table: Table, side: str, *fields: str) -> DataFrame:
        metadata_cols = (
            col("line_id").alias(f"{side}_line_id"),
            col("delivered_at").alias(f"{side}_at"),
        )
        return parse_feed_rows(lines, table).select(
            *KEY_COLUMNS, struct(*metadata_cols, *fields).alias(side)
        )

    combined_df = union_all(
        [
            build_join_side(QUOTES, "quote", "sector", "price"),
            build_join_side(FORECASTS, "forecast", "rating", "profit"),
        ]
    )
    return maintain_date_aggregates(
        combined_df,
        out_dir or new_scratch_path(spark, "paired_lines"),
        "paired_lines",
        _join_quotes_to_forecasts,
        _PAIRS_SCHEMA,
    )


class _LandingZone:
    """Manages the ``landing/<table>`` and ``quarantine`` tables for batches with the schema of ``lines``."""

    def __init__(self, lines: DataFrame, out_dir: str) -> None:
        self._rejects = ArrivalLog(
            quarantine_path(out_dir, CSV_LINES), _invalid_lines_with_date(lines).schema
        )
        self._logs = {
            table: ArrivalLog(
                f"{out_dir}/landing/{table.name}", parse_feed_rows(lines, table).schema
            )
            for table in FEEDS
        }

    def add(self, batch_df: DataFrame, batch_id: int, repeats: bool) -> None:
        """Route lines to the landing and quarantine tables, deduplicating by ``line_id`` if ``repeats`` is set."""
        spark = batch_df.sparkSession
        # A duplicate line has the same date as the original, so only these partitions are scanned.
        dates = (
            available_dates(batch_df.withColumn("target_date", path_date())).dates
            if repeats and batch_id
            else ()
        )

        def append_to_log(log: ArrivalLog, df: DataFrame) -> None:
            log.compact(spark, batch_id)
            if repeats:
                existing_df = log.read(spark, [*dates, UNDATED], batch_id)
                df = df.distinct().join(
                    existing_df.select("line_id"), "line_id", "left_anti"
                )
            log.append(df, batch_id)

        feed_writes = (
            partial(append_to_log, log, parse_feed_rows(batch_df, table))
            for table, log in self._logs.items()
        )
        run_concurrently(
            spark,
            partial(append_to_log, self._rejects, _invalid_lines_with_date(batch_df)),
            *feed_writes,
        )

    def tables(self, spark: SparkSession) -> dict[Table, DataFrame]:
        """Return the landing table for each feed."""
        return {
            table: read_result(spark, log.path, log.schema)
            for table, log in self._logs.items()
        }


def _invalid_lines_with_date(lines: DataFrame) -> DataFrame:
    return (
        filter_invalid_lines(lines)
        .withColumn("target_date", path_date())
        .withColumn("target_date", date_or_undated())
    )


def _latest_deliveries(listings: DataFrame) -> DataFrame:
    # Small enough to broadcast: one row per date.
    latest = broadcast(
        listings.groupBy("target_date").agg(F.max("delivered_at").alias("delivered_at"))
    )
    return latest_per_key(
        listings.join(latest, latest.columns, "left_semi"), KEY_COLUMNS, ["line_id"]
    ).drop("line_id")


def _join_quotes_to_forecasts(lines: DataFrame) -> DataFrame:
    quotes, forecasts = (
        lines.dropna(subset=side).select(*KEY_COLUMNS, f"{side}.*").distinct()
        for side in ("quote", "forecast")
    )
    tolerance_micros = PAIRING_HOURS * 3_600 * 1_000_000
    return range_join(
        quotes,
        forecasts,
        KEY_COLUMNS,
        unix_micros("quote_at"),
        unix_micros("forecast_at"),
        tolerance_micros,
    )
