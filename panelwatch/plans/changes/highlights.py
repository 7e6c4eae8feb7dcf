"""Detect metric changes over the full history, including those the report's comparison rule misses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, struct, when

from panelwatch.catalog import LISTINGS, METRIC_NAMES, QUOTES
from panelwatch.functions.highlights import change_direction
from panelwatch.operators.calendar import filter_dates
from panelwatch.operators.changes import panel_changes
from panelwatch.operators.panel import melt
from panelwatch.operators.rows import union_all
from panelwatch.operators.series import stock_window, preceding_window, lag_snapshot
from panelwatch.runtime import ScratchSpace, new_scratch_path, run_concurrently
from panelwatch.sources.history import History
from panelwatch.sources.ledger import stamps, taking_in
from panelwatch.sources.store import overwrite_date_partitions, save
from panelwatch.sources.tables import CSV_LINES, read_table, scan
from panelwatch.sources.weekly_csv import LineTable, delivered_rows, latest_arrivals


def change_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write all metric changes found by the report's comparison rule, partitioned by date."""
    out_dir = out_dir or new_scratch_path(spark, "change_history")
    panel = History(spark, data_dir).values("name", "sector", *METRIC_NAMES)
    return save(
        panel_changes(panel, METRIC_NAMES, by_date=True),
        f"{out_dir}/change_history",
        "target_date",
    )


def refresh_changes_after_reload(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Update the stored quote highlights for restated weeks and return the cells whose direction changed.

    The first run backfills the full history. Later runs overwrite only dates with new listings, quotes
    or deliveries, plus the snapshot after each, and read only those dates and their adjacent snapshots.
    """
    out_dir = out_dir or new_scratch_path(spark, "quote_highlights")
    path = f"{out_dir}/quote_highlights"
    history = History(spark, data_dir)
    listings = history.table(LISTINGS)
    quotes = history.table(QUOTES)
    lines = read_table(spark, data_dir, CSV_LINES)
    calendar, arrivals, listing_versions, quote_versions, csv_versions = (
        run_concurrently(
            spark,
            lambda: history.calendar,
            lambda: latest_arrivals(lines, [QUOTES])[QUOTES],
            lambda: stamps(listings, ["row_id"]),
            lambda: stamps(quotes, ["row_id"]),
            LineTable(lines).stamps,
        )
    )
    restated = {date: arrivals[date] for date in calendar.dates if date in arrivals}
    unchanged_quotes = quotes.filter(~col("target_date").isin(*restated))
    reloaded = history.with_provider(
        QUOTES, union_all([unchanged_quotes, delivered_rows(lines, QUOTES, restated)])
    )

    versions = {
        d: str(
            [
                listing_versions[d],
                quote_versions.get(d),
                csv_versions.get(f"{QUOTES.name}-{d}"),
            ]
        )
        for d in calendar.dates
    }
    with taking_in(
        spark, path, "inputs", versions
    ) as pending_dates, ScratchSpace() as scratch:
        if stale_dates := calendar.affected_by(pending_dates):
            overwrite_date_partitions(
                scratch.materialize(_quote_changes(reloaded, stale_dates)),
                path,
                stale_dates,
            )

    affected_dates = calendar.affected_by(restated)
    old_changes = _quote_changes(history, affected_dates)
    new_changes = filter_dates(scan(spark, path, old_changes.schema), affected_dates)
    join_keys = ["code", "metric", "target_date"]
    old_df = old_changes.select(*join_keys, col("direction").alias("old_direction"))
    new_df = new_changes.select(*join_keys, col("direction").alias("new_direction"))
    return old_df.join(new_df, join_keys, "full").filter(
        ~col("old_direction").eqNullSafe(col("new_direction"))
    )


def hidden_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that no report highlights because of a ``gap`` in the values or an ``identity`` change."""
    history = History(spark, data_dir)
    identity = struct("name", "sector")

    def get_last_non_null(template: str) -> Column:
        window = preceding_window(stock_window())
        return array(
            *(
                expr(f"last({template.format(name)}, true)").over(window)
                for name in METRIC_NAMES
            )
        )

    # Forward-fill each metric before unpivoting to avoid shuffling or sorting individual cells.
    wide_df = history.values("name", "sector", *METRIC_NAMES).select(
        "code",
        "target_date",
        "ordinal",
        (lag_snapshot(identity) != identity).alias("renamed"),
        array(*METRIC_NAMES).alias("now"),
        get_last_non_null("{}").alias("before"),
        get_last_non_null("nvl2({}, ordinal, NULL)").alias("seen"),
    )
    cells = melt(
        wide_df,
        ["code", "target_date", "ordinal", "renamed"],
        METRIC_NAMES,
        value=col("now"),
        prev_value=col("before"),
        prev_ordinal=col("seen"),
    )
    value = col("value")
    prev_value = col("prev_value")
    reason = when(col("prev_ordinal") < col("ordinal") - 1, "gap").when(
        col("renamed"), "identity"
    )
    return cells.filter((value != prev_value) & reason.isNotNull()).select(
        "code",
        "metric",
        "target_date",
        history.calendar.date_at(col("prev_ordinal")).alias("prev_date"),
        value,
        prev_value,
        change_direction(value, prev_value).alias("direction"),
        reason.alias("reason"),
    )


def _quote_changes(history: History, dates: Sequence[str]) -> DataFrame:
    """Compute the quote metric highlights for ``dates``."""
    panel = history.values(
        "name", "sector", *QUOTES.metric_names, dates=history.calendar.needed_for(dates)
    )
    return filter_dates(panel_changes(panel, QUOTES.metric_names), dates)
