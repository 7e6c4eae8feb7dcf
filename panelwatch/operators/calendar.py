"""Date spec parsing and the snapshot calendar.

The calendar is the only data that jobs hold in driver memory. It has at most one entry per calendar
day, regardless of the number of stocks, and determines report columns and which date partitions are read.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, get, lit

from panelwatch.functions.dates import is_valid_date
from panelwatch.operators.rows import where_computed
from panelwatch.runtime import create_local_df

_DATE_SPEC = re.compile(
    r"(?P<year>\d{4})(?P<day>\d{4})(?:-(?P<end_year>\d{4})?(?P<end_day>\d{4}))?",
    re.ASCII,
)


@dataclass(frozen=True)
class DateSpan:
    """An inclusive date range, empty if ``end`` is before ``start``."""

    start: str
    end: str

    @classmethod
    def of(cls, spec: str) -> DateSpan:
        """Read ``20250728``, ``20250701-0731`` or ``20241220-20250110``; a short end takes the start's year."""
        parts = _DATE_SPEC.fullmatch(spec)
        if not parts:
            raise ValueError(
                f"date spec {spec!r} is not yyyyMMdd, yyyyMMdd-MMdd or yyyyMMdd-yyyyMMdd"
            )
        start = parts["year"] + parts["day"]
        end = (parts["end_year"] or parts["year"]) + (parts["end_day"] or parts["day"])
        for date_key in (start, end):
            try:
                date.fromisoformat(date_key)
            except ValueError:
                raise ValueError(
                    f"date spec {spec!r} names {date_key}, which is not a calendar day"
                ) from None
        return cls(start, end)

    def covers(self, date_key: Column) -> Column:
        """Return whether ``date_key`` falls within the range."""
        return date_key.between(self.start, self.end)


@dataclass(frozen=True)
class Calendar:
    """Snapshot dates in ascending order. "Previous" means the preceding entry, regardless of the gap in days."""

    dates: tuple[str, ...]

    def __len__(self) -> int:
        return len(self.dates)

    def within(self, span: DateSpan) -> Calendar:
        """Return the snapshots within ``span``."""
        return Calendar(
            tuple(
                date_key
                for date_key in self.dates
                if span.start <= date_key <= span.end
            )
        )

    def newest(self, n: int) -> Calendar:
        """Return the latest ``n`` snapshots, or all of them if there are fewer."""
        return Calendar(self.dates[max(len(self) - n, 0) :])

    def month_ends(self) -> Calendar:
        """Return the last snapshot of each month."""
        return Calendar(
            tuple({date_key[:6]: date_key for date_key in self.dates}.values())
        )

    def affected_by(self, changed_dates: Iterable[str]) -> list[str]:
        """Return the snapshots whose comparisons depend on ``changed_dates``: each date and the next snapshot."""
        known_dates = set(changed_dates) & set(self.dates)
        return sorted(
            known_dates
            | {newer for older, newer in pairwise(self.dates) if older in known_dates}
        )

    def needed_for(self, target_dates: Iterable[str]) -> list[str]:
        """Return the snapshots required to compare ``target_dates``: each date and the previous snapshot."""
        known_dates = set(target_dates) & set(self.dates)
        return sorted(
            known_dates
            | {older for older, newer in pairwise(self.dates) if newer in known_dates}
        )

    def date_at(self, ordinal: Column) -> Column:
        """Return the date at the 1-based ``ordinal``, or null if it is out of range."""
        return get(lit(list(self.dates)).cast("array<string>"), ordinal - 1)

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per snapshot, with ``target_date``, ``ordinal`` and ``prev_date``."""
        rows = zip(self.dates, range(1, len(self) + 1), (None, *self.dates))
        return create_local_df(
            spark, rows, "target_date string, ordinal int, prev_date string"
        )

    def place(self, df: DataFrame) -> DataFrame:
        """Add ``ordinal`` and ``prev_date``. Both are null for dates that are not in the calendar."""
        return df.join(broadcast(self.frame(df.sparkSession)), "target_date", "left")


def available_dates(df: DataFrame) -> Calendar:
    """Return a calendar of the distinct valid dates in ``df``. Malformed dates are dropped before collecting."""
    dates_df = where_computed(
        df.select("target_date").distinct(), is_valid_date(col("target_date"))
    )
    return Calendar(tuple(sorted(row.target_date for row in dates_df.collect())))


def filter_date_range(df: DataFrame, spec: str) -> DataFrame:
    """Filter to the date range in ``spec``. Raises ``ValueError`` if the spec is malformed."""
    return df.filter(DateSpan.of(spec).covers(col("target_date")))


def filter_dates(df: DataFrame, dates: Iterable[str]) -> DataFrame:
    """Filter to the given dates, using a literal predicate to enable partition pruning."""
    return df.filter(col("target_date").isin(list(dates)))


def snapshot_at(df: DataFrame, date_key: str | None) -> DataFrame:
    """Return the rows for one date, without the ``target_date`` column."""
    return df.filter(col("target_date") == lit(date_key)).drop("target_date")
