"""The end-to-end weekly refresh pipeline."""

from __future__ import annotations

from contextlib import AbstractContextManager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct

from panelwatch.catalog import (
    FORECASTS,
    IDENTITY_COLUMNS,
    LINK_COLUMNS,
    QUOTES,
    RATIOS,
    TABLES,
)
from panelwatch.plans.ingest.scraped_pages import upsert_ratios
from panelwatch.plans.ingest.weekly_files import upsert_feeds
from panelwatch.plans.reports.publishing import publish_dates, publish_with_highlights
from panelwatch.runtime import new_scratch_path, run_concurrently, create_local_df
from panelwatch.sources.csv_folder import CsvFolder
from panelwatch.sources.history import History
from panelwatch.sources.tables import CSV_LINES, PAGES, read_table
from panelwatch.sources.weekly_csv import LineTable


def weekly_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    weeks: int = 4,
    csv_dir: str | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Load new files and pages into the history, publish the latest weeks, and return the cells that changed.

    Files are read from ``csv_dir`` if given, otherwise from the data directory's ``csv_lines``. ``out_dir``
    receives the four history tables, ``quarantine``, ``report`` and ``highlights``, and can be the data
    directory of any job that reads the history. Reruns are incremental and idempotent: they process only
    dates with new input and produce the same state as a fresh run, so a failed job can simply be retried.
    """
    out_dir = out_dir or new_scratch_path(spark, "weekly_refresh")
    source = History(spark, data_dir)
    pages = read_table(spark, data_dir, PAGES)
    with _open_deliveries(spark, data_dir, csv_dir, encoding) as deliveries:
        feeds, ratios = run_concurrently(
            spark,
            lambda: upsert_feeds(source, deliveries, out_dir),
            lambda: upsert_ratios(source, pages, out_dir),
        )
    history = History(spark, out_dir, feeds | {RATIOS: ratios})
    changes = publish_with_highlights(
        history, history.calendar.newest(weeks).dates, out_dir, changes_only=True
    )
    return changes.drop("raw", "display")


def report_from_csv_folder(
    spark: SparkSession,
    root: str,
    out_dir: str | None = None,
    weeks: int = 4,
    encoding: str = "utf-8",
) -> DataFrame:
    """Build the history using only a directory of weekly CSV files, and publish its latest weeks.

    Returns the published report unpivoted to one row per report row and date. Ratios are excluded because
    the files do not contain them. If no stock list has arrived, the existing report is left unchanged.
    Reruns behave as in ``weekly_refresh``.
    """
    out_dir = out_dir or new_scratch_path(spark, "csv_report")
    empty_tables = {table: create_local_df(spark, [], table.schema) for table in TABLES}
    with CsvFolder(spark, root, encoding) as folder:
        feeds = upsert_feeds(History(spark, root, empty_tables), folder, out_dir)
    history = History(spark, out_dir, empty_tables | feeds)
    dates = history.calendar.newest(weeks).dates
    published = publish_dates(history, dates, out_dir)

    metrics = (*QUOTES.metric_names, *FORECASTS.metric_names)
    week_schema = (
        "struct<"
        + ", ".join(f"{name}: string" for name in ("target_date", *metrics))
        + ">"
    )
    week_structs = array(
        *(
            struct(lit(date), *(f"{metric}_{date}" for metric in metrics)).cast(
                week_schema
            )
            for date in dates
        )
    )
    return published.select(
        "report_dates",
        *IDENTITY_COLUMNS,
        inline(week_structs.cast(f"array<{week_schema}>")),
        *LINK_COLUMNS,
    )


def _open_deliveries(
    spark: SparkSession, data_dir: str, csv_dir: str | None, encoding: str
) -> AbstractContextManager:
    if csv_dir:
        return CsvFolder(spark, csv_dir, encoding)
    return nullcontext(LineTable(read_table(spark, data_dir, CSV_LINES)))
