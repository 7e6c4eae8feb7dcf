"""Parse scraped provider pages and upsert them into the ratio history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from panelwatch.catalog import KEY_COLUMNS, RATIOS
from panelwatch.operators.calendar import available_dates, filter_dates
from panelwatch.operators.rows import has_valid_key, stored_id, union_all
from panelwatch.plans.ingest.intake import new_history_rows
from panelwatch.runtime import ScratchSpace, new_scratch_path, run_concurrently
from panelwatch.sources.history import History
from panelwatch.sources.ledger import (
    date_or_undated,
    filter_by_dates,
    stamps,
    taking_in,
)
from panelwatch.sources.pages import extract_figures, fetch_outcome
from panelwatch.sources.quarantine import write_quarantine_partitions
from panelwatch.sources.store import rewrite_partitions
from panelwatch.sources.tables import PAGES, output_table_path, read_table, scan

_STORED_RATIOS_SCHEMA = (
    f"{RATIOS.schema}, page_id bigint, fetched_at timestamp, action string"
)


def extract_page_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seven labelled ratios from every stored page as strings, regardless of status or malformed HTML."""
    pages = read_table(spark, data_dir, PAGES).select(
        "page_id", "target_date", "code", "html"
    )
    return extract_figures(pages).distinct()


def upsert_scraped_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the latest usable page per stock and date into the ratio history, and return that history.

    ``action`` indicates whether a row was ``kept`` unchanged, ``updated`` from a page or ``inserted``.
    """
    pages = read_table(spark, data_dir, PAGES)
    stored = upsert_ratios(
        History(spark, data_dir), pages, out_dir or new_scratch_path(spark, "history")
    )
    return stored.select("target_date", "code", *RATIOS.fields, "page_id", "action")


def upsert_ratios(history: History, pages: DataFrame, out_dir: str) -> DataFrame:
    """Incrementally upsert history rows and scraped pages into the ratio table in ``out_dir``.

    Only the pages of dates with new fetches are parsed, and only dates with new rows or pages are written.
    """
    spark = history.spark
    path = output_table_path(spark, history.data_dir, out_dir, RATIOS)
    with (
        taking_in(
            spark, path, "pages", stamps(pages, ("page_id", "fetched_at"))
        ) as pending_dates,
        new_history_rows(history, RATIOS, out_dir) as (history_rows, history_dates),
        ScratchSpace() as scratch,
    ):
        outcome = when(has_valid_key(), fetch_outcome()).otherwise("bad_key")
        parsed = scratch.materialize(
            extract_figures(filter_by_dates(pages, pending_dates)).withColumn(
                "reason", outcome
            )
        )
        is_usable = col("reason") == "usable"
        usable_pages = parsed.filter(is_usable).select(
            *KEY_COLUMNS, *RATIOS.fields, "page_id", "fetched_at"
        )
        rejected_pages = parsed.filter(~is_usable).select(
            "page_id", *KEY_COLUMNS, "url", "fetched_at", "http_status", "reason"
        )
        changed_dates = history_dates.union(available_dates(usable_pages).dates)

        def merge_updates(existing_rows: DataFrame) -> DataFrame:
            tagged_history = history_rows.withColumn("action", lit("kept"))
            return _merge_latest_ratios(
                union_all([filter_dates(existing_rows, changed_dates), tagged_history]),
                usable_pages,
            )

        def write_changed_partitions() -> None:
            if changed_dates:
                rewrite_partitions(spark, path, _STORED_RATIOS_SCHEMA, merge_updates)

        run_concurrently(
            spark,
            write_changed_partitions,
            lambda: write_quarantine_partitions(
                rejected_pages, out_dir, PAGES, date_or_undated(), pending_dates
            ),
        )
    return scan(spark, path, _STORED_RATIOS_SCHEMA)


def _merge_latest_ratios(existing_rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Select the latest fetched page per key, falling back to the latest stored row, in a single aggregation."""
    incoming_rows = pages.withColumns(
        {"row_id": stored_id("page_id", collected=True), "action": lit("inserted")}
    )
    candidates = union_all([existing_rows, incoming_rows])
    merged = candidates.groupBy(*KEY_COLUMNS).agg(
        F.max(struct("fetched_at", "page_id", "row_id", *RATIOS.fields)).alias(
            "winner"
        ),
        F.max(col("action") != "inserted").alias("was_stored"),
    )
    action = (
        when(col("winner.page_id").isNull(), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return merged.select(*KEY_COLUMNS, "winner.*", action.alias("action"))
