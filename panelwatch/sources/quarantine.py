"""Quarantine invalid input with a ``reason`` alongside a job's outputs, so it is never dropped silently."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame

from panelwatch.catalog import Table
from panelwatch.sources.store import overwrite_date_partitions, save
from panelwatch.sources.tables import RawTable


def quarantine_path(out_dir: str, source: Table | RawTable) -> str:
    """Return the path for an input table's rejected rows."""
    return f"{out_dir}/quarantine/{source.name}"


def write_quarantine(
    rejected: DataFrame, out_dir: str, source: Table | RawTable
) -> None:
    """Write the deduplicated rejected rows of ``source``, overwriting those from any previous run."""
    save(rejected.distinct(), quarantine_path(out_dir, source))


def write_quarantine_partitions(
    rejected: DataFrame,
    out_dir: str,
    source: Table | RawTable,
    key: Column,
    keys: Collection[str],
) -> None:
    """Like :func:`write_quarantine`, for an incremental run that read only the rows whose ``key`` is in ``keys``."""
    overwrite_date_partitions(
        rejected.distinct().withColumn("input", key),
        quarantine_path(out_dir, source),
        keys,
        by="input",
    )
