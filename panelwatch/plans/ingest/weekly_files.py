"""Stage and merge the weekly CSV files, and upsert them into the stored history."""

from __future__ import annotations

from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, unix_micros, when

from panelwatch.catalog import (
    FEEDS,
    FORECASTS,
    KEY_COLUMNS,
    LINK_COLUMNS,
    QUOTES,
    Table,
)
from panelwatch.operators.calendar import filter_dates
from panelwatch.operators.panel import merge_sources, project_source
from panelwatch.operators.rows import current_rows, union_all
from panelwatch.plans.ingest.intake import new_history_rows
from panelwatch.runtime import ScratchSpace, new_scratch_path, run_concurrently
from panelwatch.sources.csv_folder import CsvFolder
from panelwatch.sources.history import History
from panelwatch.sources.ledger import UNDATED, taking_in
from panelwatch.sources.quarantine import write_quarantine, write_quarantine_partitions
from panelwatch.sources.store import list_partition_values, replace_partitions, save
from panelwatch.sources.tables import CSV_LINES, output_table_path, read_table, scan
from panelwatch.sources.weekly_csv import (
    Arrivals,
    LineTable,
    filter_invalid_lines,
    delivered_rows,
    parse_feed_rows,
    latest_arrivals,
    path_key,
    with_reasons,
)


def load_weekly_csv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse every delivered line into its feed's staging table, and quarantine invalid lines."""
    return stage_lines(
        read_table(spark, data_dir, CSV_LINES),
        out_dir or new_scratch_path(spark, "staging"),
    )


def load_csv_files(
    spark: SparkSession, root: str, out_dir: str | None = None, encoding: str = "utf-8"
) -> DataFrame:
    """Stage lines like ``load_weekly_csv``, reading directly from ``<root>/<table>/<yyyyMMdd>.csv``."""
    with CsvFolder(spark, root, encoding) as folder:
        return stage_lines(
            folder.lines(), out_dir or new_scratch_path(spark, "staging")
        )


def stage_lines(lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``staging/<table>`` for each feed, including superseded deliveries, and return their union."""

    def stage_feed(table: Table) -> DataFrame:
        staged = save(
            parse_feed_rows(lines.distinct(), table), f"{out_dir}/staging/{table.name}"
        )
        table_name = lit(table.name).alias("table_name")
        return staged.select(
            "line_id", table_name, "target_date", "delivered_at", "code", *table.fields
        )

    tasks = [partial(stage_feed, table) for table in FEEDS]
    *staged, _ = run_concurrently(
        lines.sparkSession,
        *tasks,
        lambda: write_quarantine(filter_invalid_lines(lines), out_dir, CSV_LINES),
    )
    return union_all(staged)


def merge_weekly_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Join each week's stock list, quote file and forecast file, and write the result partitioned by date."""
    out_dir = out_dir or new_scratch_path(spark, "merged_weeks")
    lines = read_table(spark, data_dir, CSV_LINES)
    arrivals, _ = run_concurrently(
        spark,
        lambda: latest_arrivals(lines),
        lambda: write_quarantine(filter_invalid_lines(lines), out_dir, CSV_LINES),
    )
    stock_list, *providers = (
        project_source(delivered_rows(lines, table, arrivals[table]), table).select(
            *KEY_COLUMNS, *table.merged_fields
        )
        for table in FEEDS
    )
    merged = merge_sources(stock_list, providers).select(
        "target_date",
        "code",
        "name",
        *QUOTES.merged_fields,
        *FORECASTS.merged_fields,
        *LINK_COLUMNS,
    )
    return replace_partitions(merged, f"{out_dir}/merged_weeks")


def store_weekly_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert the weekly deliveries into the stored history of all three feeds, and return the stored quotes."""
    deliveries = LineTable(read_table(spark, data_dir, CSV_LINES))
    stored = upsert_feeds(
        History(spark, data_dir),
        deliveries,
        out_dir or new_scratch_path(spark, "history"),
    )
    origin = when(col("delivered_at").isNull(), "stored").otherwise("delivered")
    return stored[QUOTES].select(
        "target_date", "code", *QUOTES.fields, origin.alias("origin")
    )


def upsert_feeds(
    history: History, deliveries: LineTable | CsvFolder, out_dir: str
) -> dict[Table, DataFrame]:
    """Incrementally upsert history rows and delivered files into the three feed tables in ``out_dir``.

    Each date partition holds its latest delivery, falling back to the history's current rows. Only paths with
    new lines are read, each line is validated once, and only partitions that may have changed are written.
    """
    spark = history.spark
    paths = {
        table: output_table_path(spark, history.data_dir, out_dir, table)
        for table in FEEDS
    }
    fingerprints = deliveries.stamps()
    with ExitStack() as ledger_stack, ScratchSpace() as scratch:
        pending_paths = set()
        for table in FEEDS:
            feed_fingerprints = {
                key: fingerprint
                for key, fingerprint in fingerprints.items()
                if key.startswith((table.name, UNDATED))
            }
            pending_paths |= ledger_stack.enter_context(
                taking_in(spark, paths[table], "deliveries", feed_fingerprints)
            )
        lines = scratch.materialize(with_reasons(deliveries.lines(pending_paths)))
        arrivals = latest_arrivals(lines)
        tasks = (
            partial(_upsert_feed, history, table, lines, arrivals[table], out_dir)
            for table in FEEDS
        )
        *stored, _ = run_concurrently(
            spark,
            *tasks,
            lambda: write_quarantine_partitions(
                filter_invalid_lines(lines),
                out_dir,
                CSV_LINES,
                path_key(),
                pending_paths,
            ),
        )
    return dict(zip(FEEDS, stored, strict=True))


def _upsert_feed(
    history: History, table: Table, lines: DataFrame, arrivals: Arrivals, out_dir: str
) -> DataFrame:
    spark = history.spark
    path = output_table_path(spark, history.data_dir, out_dir, table)
    with new_history_rows(history, table, out_dir) as (history_rows, history_dates):
        stored_arrivals = _read_stored_arrivals(
            spark, path, history_dates | arrivals.keys()
        )
        arrivals_to_write = {
            date: arrival
            for date, arrival in arrivals.items()
            if arrival >= stored_arrivals.get(date, arrival)
        }
        history_only_dates = history_dates - arrivals.keys() - stored_arrivals.keys()
        if arrivals_to_write or history_only_dates:
            fallback_rows = current_rows(filter_dates(history_rows, history_only_dates))
            replace_partitions(
                union_all(
                    [fallback_rows, delivered_rows(lines, table, arrivals_to_write)]
                ),
                path,
            )
    return scan(spark, path, f"{table.schema}, delivered_at timestamp")


def _read_stored_arrivals(spark: SparkSession, path: str, dates: set[str]) -> Arrivals:
    """Return the arrival timestamp for each of ``dates`` whose stored partition came from a delivery."""
    stored_dates = dates.intersection(list_partition_values(spark, path, "target_date"))
    if not stored_dates:
        return {}
    delivery_times = filter_dates(
        scan(spark, path, "target_date string, delivered_at timestamp"), stored_dates
    ).dropna()
    return dict(
        delivery_times.groupBy("target_date")
        .agg(unix_micros(F.max("delivered_at")))
        .collect()
    )
