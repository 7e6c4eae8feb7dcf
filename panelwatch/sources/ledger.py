"""Track the input a table has ingested, so reruns process only the dates whose input has changed.

Each date's input has a fingerprint (*stamp*): its row count and a checksum of its identifying columns.
Fingerprints are computed from a few narrow columns, and there is at most one per calendar day.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when, xxhash64

from panelwatch.functions.dates import is_valid_date
from panelwatch.sources.files import read_text_file, write_text_file

# Sentinel key for all malformed dates and paths, which are arbitrary strings with unbounded cardinality.
UNDATED = "undated"

Stamps = Mapping[str, str]


def date_or_undated() -> Column:
    """Return ``target_date`` if it is a valid date, otherwise ``UNDATED``."""
    return when(is_valid_date(col("target_date")), col("target_date")).otherwise(
        UNDATED
    )


def stamps(
    df: DataFrame,
    id_columns: Sequence[str],
    by: str = "target_date",
    key: Column | None = None,
) -> Stamps:
    """Compute a fingerprint per date, or per ``key`` derived from the ``by`` column."""
    checksum = F.sum(xxhash64(*id_columns).cast("decimal(20,0)"))
    subtotals = df.groupBy(by).agg(count("*").alias("n"), checksum.alias("checksum"))
    totals = subtotals.groupBy(date_or_undated() if key is None else key).agg(
        F.sum("n"), F.sum("checksum")
    )
    return {name: f"{n} {total}" for name, n, total in totals.collect()}


def filter_by_dates(df: DataFrame, keys: set[str]) -> DataFrame:
    """Filter to the given dates. The predicate is pushed down unless ``keys`` includes ``UNDATED``."""
    return df.filter(
        (date_or_undated() if UNDATED in keys else col("target_date")).isin(
            sorted(keys)
        )
    )


@contextmanager
def taking_in(
    spark: SparkSession, path: str, source: str, current: Stamps
) -> Iterator[set[str]]:
    """Yield the keys whose fingerprint has changed since the table at ``path`` last ingested ``source``.

    The first run yields all keys. Fingerprints are committed only if the ``with`` block succeeds. The ledger is
    stored in the table directory so it cannot outlive the table, and a truncated ledger is treated as empty.
    """
    ledger_path = f"{path}/_taken_in/{source}.json"
    try:
        previous = json.loads(read_text_file(spark, ledger_path) or "")
    except json.JSONDecodeError:
        previous = {}
    yield {
        key for key, fingerprint in current.items() if previous.get(key) != fingerprint
    }
    write_text_file(
        spark, ledger_path, json.dumps(previous | dict(current), sort_keys=True)
    )
