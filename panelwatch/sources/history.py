"""Read the snapshot history in a data directory as a panel."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from panelwatch.catalog import KEY_COLUMNS, LISTINGS, MERGED_FIELDS, PROVIDERS, Table
from panelwatch.operators.calendar import Calendar, available_dates, filter_dates
from panelwatch.operators.panel import (
    merge_sources,
    project_source,
    parse_metric_columns,
)
from panelwatch.operators.rows import current_rows
from panelwatch.sources.tables import read_table


class History:
    """Snapshot history reader that loads only the requested tables, columns and dates.

    The panel has one row per listed code and snapshot. Each table is deduplicated by date and code,
    keeping the last stored row. ``overrides`` supplies DataFrames to use in place of stored tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        overrides: Mapping[Table, DataFrame] | None = None,
    ):
        self.spark = spark
        self.data_dir = data_dir
        self._tables = dict(overrides or {})

    def table(self, table: Table) -> DataFrame:
        """Return all stored rows of a table. Its files are listed once, so a job gets a consistent view."""
        if table not in self._tables:
            self._tables[table] = read_table(self.spark, self.data_dir, table)
        return self._tables[table]

    @cached_property
    def calendar(self) -> Calendar:
        """The snapshot calendar, built from the valid dates in the listings table."""
        return available_dates(self.table(LISTINGS))

    def with_provider(self, table: Table, df: DataFrame) -> History:
        """Return a copy with the same calendar and one provider's table replaced by ``df``."""
        updated = History(self.spark, self.data_dir, self._tables | {table: df})
        updated.calendar = self.calendar
        return updated

    def text_panel(
        self, dates: Sequence[str], columns: Sequence[str] = MERGED_FIELDS
    ) -> DataFrame:
        """Return the panel for ``dates``, with ``columns`` as raw provider strings."""
        return self._panel(columns, dates, as_values=False)

    def values(self, *columns: str, dates: Sequence[str] | None = None) -> DataFrame:
        """Return the panel with numeric metrics and each snapshot's ``ordinal`` and ``prev_date``."""
        panel = self._panel(
            columns, self.calendar.dates if dates is None else dates, as_values=True
        )
        return self.calendar.place(panel)

    def _panel(
        self, columns: Sequence[str], dates: Sequence[str], as_values: bool
    ) -> DataFrame:
        def read_latest_rows(table: Table) -> DataFrame:
            fields = [name for name in table.merged_fields if name in columns]
            df = project_source(
                filter_dates(self.table(table), dates), table
            ).selectExpr("row_id", *KEY_COLUMNS, *fields)
            # Parse metrics before the shuffle so it moves only eight bytes per value.
            return current_rows(
                parse_metric_columns(df, table.metrics) if as_values else df
            ).drop("row_id")

        providers = [
            read_latest_rows(table)
            for table in PROVIDERS
            if set(table.merged_fields) & set(columns)
        ]
        return merge_sources(read_latest_rows(LISTINGS), providers).selectExpr(
            "target_date", "code", *columns
        )
