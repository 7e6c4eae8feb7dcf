"""Validate and parse weekly CSV files, given as rows of ``file_path``, ``delivered_at``, ``line_id`` and ``raw_line``.

A valid path is ``<table>/<yyyyMMdd>.csv``. A line is *skipped* if it is empty or a header, *valid* if
it is a well-formed record for its table with a code, and *invalid* otherwise. A *delivery* is the set of
lines that share a path and an arrival time; a provider may redeliver a path to correct it.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    lit,
    substring,
    substring_index,
    timestamp_micros,
    unix_micros,
    when,
)

from panelwatch.catalog import FEEDS, KEY_COLUMNS, Table
from panelwatch.functions.dates import is_valid_date
from panelwatch.functions.records import (
    is_valid_record,
    named_fields,
    record_error_reason,
    split_fields,
)
from panelwatch.operators.rows import latest_per_key, stored_id
from panelwatch.runtime import create_local_df
from panelwatch.sources.ledger import UNDATED, Stamps, stamps

_FEED_PATH_PATTERN = rf"\A(?:{'|'.join(table.name for table in FEEDS)})/\d{{8}}\.csv\z"

# Maps each date of a feed to the arrival time of its selected delivery, in epoch microseconds.
Arrivals = Mapping[str, int]


@dataclass(frozen=True)
class LineTable:
    """A source of delivered CSV lines backed by a table."""

    rows: DataFrame

    def stamps(self) -> Stamps:
        """Compute a fingerprint for each :func:`path_key` without reading ``raw_line``."""
        return stamps(self.rows, ("line_id", "delivered_at"), "file_path", path_key())

    def lines(self, keys: Collection[str]) -> DataFrame:
        """Return the lines for the given path keys. The predicate is pushed down unless they include ``UNDATED``."""
        if UNDATED in keys:
            return self.rows.filter(path_key().isin(sorted(keys)))
        return self.rows.filter(
            col("file_path").isin(
                [f"{key.replace('-', '/')}.csv" for key in sorted(keys)]
            )
        )


def path_key() -> Column:
    """Return the partition-safe key ``<table>-<date>`` for a valid ``file_path``, otherwise ``UNDATED``."""
    return when(has_valid_path(), concat_ws("-", path_table(), path_date())).otherwise(
        UNDATED
    )


def path_table() -> Column:
    """Extract the table name from a valid ``file_path``."""
    return substring_index("file_path", "/", 1)


def path_date() -> Column:
    """Extract the date from a valid ``file_path``."""
    return substring("file_path", -len("yyyyMMdd.csv"), 8)


def has_valid_path() -> Column:
    """Return whether ``file_path`` matches a known feed and a valid date."""
    return col("file_path").rlike(_FEED_PATH_PATTERN) & is_valid_date(path_date())


def is_skipped() -> Column:
    """Return whether ``raw_line`` is null, empty or a header. Headers can repeat in concatenated exports."""
    line = col("raw_line")
    return (
        line.isNull()
        | (line == "")
        | line.startswith("code,")
        | line.startswith("\ufeffcode,")
    )


def is_valid_line(feeds: Sequence[Table] = FEEDS) -> Column:
    """Return whether a line is valid for any of the ``feeds``. The result is never null."""
    feed_conditions = (
        col("file_path").startswith(f"{table.name}/")
        & is_valid_record(col("raw_line"), 1 + len(table.fields))
        for table in feeds
    )
    return reduce(or_, feed_conditions) & ~is_skipped() & has_valid_path()


def with_reasons(lines: DataFrame) -> DataFrame:
    """Drop skipped lines and add a rejection ``reason`` column, which is null for valid lines."""
    is_undecodable = (
        col("undecoded").isNotNull() if "undecoded" in lines.columns else lit(False)
    )
    reason = when(is_undecodable, "undecodable").when(~has_valid_path(), "bad_path")
    reason = reason.otherwise(record_error_reason(col("raw_line")))
    return lines.filter(~is_skipped() | is_undecodable).withColumn(
        "reason", when(~is_valid_line(), reason)
    )


def filter_valid_lines(lines: DataFrame, feeds: Sequence[Table] = FEEDS) -> DataFrame:
    """Return the valid lines for ``feeds``. Lines already processed by :func:`with_reasons` are not revalidated."""
    if "reason" in lines.columns:
        return lines.filter(
            col("reason").isNull() & path_table().isin([table.name for table in feeds])
        )
    return lines.filter(is_valid_line(feeds))


def filter_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines with their rejection ``reason``, excluding skipped lines."""
    return (lines if "reason" in lines.columns else with_reasons(lines)).filter(
        col("reason").isNotNull()
    )


def parse_feed_rows(lines: DataFrame, table: Table) -> DataFrame:
    """Parse a feed's valid lines into ``target_date``, ``code`` and the table's string columns.

    ``line_id`` and ``delivered_at`` are preserved if present.
    """
    meta_cols = [name for name in lines.columns if name in ("line_id", "delivered_at")]
    valid = filter_valid_lines(lines, [table])
    parsed = valid.select(
        *meta_cols,
        path_date().alias("target_date"),
        split_fields(col("raw_line")).alias("fields"),
    )
    return parsed.select(
        *meta_cols, "target_date", *named_fields(col("fields"), ("code", *table.fields))
    )


def latest_arrivals(
    lines: DataFrame, feeds: Sequence[Table] = FEEDS
) -> dict[Table, Arrivals]:
    """Return the arrival time of each path's latest delivery with a valid line: at most one per feed and date."""
    latest = (
        filter_valid_lines(lines, feeds)
        .groupBy("file_path")
        .agg(unix_micros(F.max("delivered_at")).alias("arrival"))
        .select(path_table(), path_date(), "arrival")
        .collect()
    )
    return {
        table: {date: arrival for name, date, arrival in latest if name == table.name}
        for table in feeds
    }


def delivered_rows(lines: DataFrame, table: Table, arrivals: Arrivals) -> DataFrame:
    """Convert a feed's deliveries in ``arrivals`` to history table rows, with ``delivered_at``.

    Each delivery is deduplicated by code, keeping the last line.
    """
    selected = create_local_df(
        lines.sparkSession, arrivals.items(), "target_date string, arrival bigint"
    ).select("target_date", timestamp_micros("arrival").alias("delivered_at"))
    df = parse_feed_rows(lines, table).join(
        broadcast(selected), selected.columns, "left_semi"
    )
    row_id = stored_id("line_id", collected=True).alias("row_id")
    return latest_per_key(df, KEY_COLUMNS, ["line_id"]).select(
        row_id, "target_date", "code", *table.fields, "delivered_at"
    )
