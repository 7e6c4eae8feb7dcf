"""Change detection for incremental ingestion of history rows."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from panelwatch.catalog import Table
from panelwatch.operators.rows import has_key, invalid_key_rows, stored_id
from panelwatch.runtime import meanwhile
from panelwatch.sources.history import History
from panelwatch.sources.ledger import (
    UNDATED,
    date_or_undated,
    filter_by_dates,
    stamps,
    taking_in,
)
from panelwatch.sources.quarantine import write_quarantine_partitions
from panelwatch.sources.tables import table_path


@contextmanager
def new_history_rows(
    history: History, table: Table, out_dir: str
) -> Iterator[tuple[DataFrame, set[str]]]:
    """Yield all rows for dates with new, late or corrected data since ``table`` was last written, and those dates.

    Rows with a missing code or an invalid date are quarantined. The dates are marked as ingested once
    the ``with`` block exits without an error.
    """
    spark = history.spark
    source = history.table(table)

    def quarantine_invalid_rows(pending_dates: set[str]) -> None:
        if pending_dates:
            write_quarantine_partitions(
                invalid_key_rows(filter_by_dates(source, pending_dates)),
                out_dir,
                table,
                date_or_undated(),
                pending_dates,
            )

    with (
        taking_in(
            spark, table_path(out_dir, table), "history", stamps(source, ["row_id"])
        ) as pending_dates,
        meanwhile(spark, lambda: quarantine_invalid_rows(pending_dates)),
    ):
        dates = pending_dates - {UNDATED}
        yield filter_by_dates(source, dates).filter(has_key()).withColumn(
            "row_id", stored_id("row_id", collected=False)
        ), dates
