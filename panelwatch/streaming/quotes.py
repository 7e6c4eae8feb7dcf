"""Streaming jobs for the quote history, which includes late-arriving rows and corrections."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from panelwatch.catalog import KEY_COLUMNS, QUOTES
from panelwatch.operators.calendar import filter_dates
from panelwatch.operators.changes import flag_changes
from panelwatch.operators.panel import project_source, parse_metric_columns
from panelwatch.operators.rows import current_rows, has_valid_key
from panelwatch.operators.series import lag_snapshot
from panelwatch.runtime import new_scratch_path
from panelwatch.sources.history import History
from panelwatch.sources.store import (
    new_snapshots,
    read_result,
    overwrite_date_partitions,
)
from panelwatch.sources.tables import stream_table
from panelwatch.streaming.batches import ArrivalLog, UpsertTable, run_available_now

_FLAGS_SCHEMA = "code string, target_date string, prev_date string, price double, prev_price double, direction string, color string"


def stream_latest_quotes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain a table of the latest quote per stock. A late row for an older date never overwrites it.

    Each batch upserts one row per stock in that batch, and no streaming state is held between batches.
    Consumers read the table with ``read_latest_quotes``.
    """
    out_dir = out_dir or new_scratch_path(spark, "latest_quotes")
    quotes = stream_table(spark, data_dir, QUOTES, files_per_batch).filter(
        has_valid_key()
    )
    run_available_now(
        quotes.withColumn("n_rows", lit(1).cast("long")),
        out_dir,
        _latest_quotes_table(out_dir).upsert,
    )
    return read_latest_quotes(spark, out_dir)


def read_latest_quotes(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the table that ``stream_latest_quotes`` maintains in ``out_dir``."""
    return parse_metric_columns(
        project_source(_latest_quotes_table(out_dir).read(spark), QUOTES),
        QUOTES.metrics,
    )


def _latest_quotes_table(out_dir: str) -> UpsertTable:
    def get_latest_quotes(df: DataFrame) -> DataFrame:
        latest_quote = F.max(struct("target_date", "row_id", *QUOTES.fields))
        aggregated_df = df.groupBy("code").agg(
            latest_quote.alias("quote"), F.sum("n_rows").alias("n_rows")
        )
        return aggregated_df.select("code", "quote.*", "n_rows")

    return UpsertTable(
        f"{out_dir}/latest_quotes",
        StructType.fromDDL(f"{QUOTES.schema}, n_rows bigint"),
        get_latest_quotes,
    )


def stream_price_changes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain the table of price change flags. A late row updates the flags for its date and the next snapshot.

    Quotes are logged even if their date is not yet a snapshot. Once that date appears in the stock list,
    the next run computes its flags and recomputes the following snapshot's flags against it.
    """
    out_dir = out_dir or new_scratch_path(spark, "price_flags")
    path = f"{out_dir}/price_flags"
    calendar = History(spark, data_dir).calendar
    quotes = stream_table(spark, data_dir, QUOTES, files_per_batch).filter(
        has_valid_key()
    )
    prices = parse_metric_columns(
        quotes.select("row_id", *KEY_COLUMNS, "price"), QUOTES.metrics
    )
    log = ArrivalLog(f"{out_dir}/arrivals", prices.schema)

    def recompute_flags(changed_dates: Iterable[str]) -> None:
        if dates := calendar.affected_by(changed_dates):
            current_df = calendar.place(
                current_rows(log.read(spark, calendar.needed_for(dates)))
            )
            lagged_df = current_df.select(
                *KEY_COLUMNS,
                "prev_date",
                "price",
                lag_snapshot("price").alias("prev_price"),
            )
            flags = flag_changes(lagged_df, "price", "prev_price").dropna(
                subset="direction"
            )
            overwrite_date_partitions(filter_dates(flags, dates), path, dates)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.compact(spark, batch_id)
        recompute_flags(log.append(batch_df, batch_id))

    with new_snapshots(spark, path, calendar) as new_dates:
        recompute_flags(new_dates)
    run_available_now(prices, out_dir, process_batch)
    return read_result(spark, path, _FLAGS_SCHEMA)
