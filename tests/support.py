"""Test helpers for building small datasets, running the reference SQL and comparing results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from panelwatch.catalog import TABLES
from panelwatch.plans.definitions import with_shared_ctes
from panelwatch.sources.tables import (
    ARCHIVE_FILES,
    CSV_LINES,
    PAGES,
    REDESIGNED_PAGES,
    SHEET_ROWS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}
SCHEMAS = {
    table.name: pa.schema(
        {
            name: _ARROW_TYPES[dtype]
            for name, dtype in map(str.split, table.schema.split(", "))
        }
    )
    for table in (
        *TABLES,
        CSV_LINES,
        ARCHIVE_FILES,
        PAGES,
        REDESIGNED_PAGES,
        SHEET_ROWS,
    )
}


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def add_rows(data_dir: Path | str, **tables: Iterable[dict] | pa.Table) -> str:
    """Append a Parquet file to each named table, and create any other missing tables as empty.

    Omitted columns default to null, except the table's first column, its ID, which auto-increments.
    """
    for name, schema in SCHEMAS.items():
        table_dir = Path(data_dir) / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        files = list(table_dir.iterdir())
        if name not in tables and files:
            continue
        rows = tables.get(name, [])
        if not isinstance(rows, pa.Table):
            first_id = 1 + sum(pq.read_metadata(file).num_rows for file in files)
            rows_with_ids = [
                {schema.names[0]: row_id} | row
                for row_id, row in enumerate(rows, first_id)
            ]
            assert all(row.keys() <= set(schema.names) for row in rows_with_ids)
            rows = pa.Table.from_pylist(rows_with_ids, schema)
        pq.write_table(rows, table_dir / f"part-{len(files):03d}.parquet")
    return str(data_dir)


def add_prices(data_dir: Path | str, prices_by_code: dict[str, list]) -> str:
    """Append daily listings and quotes from 1 July 2025. A ``None`` price means the stock is not listed that day."""
    quotes = [
        {"target_date": f"202507{day:02d}", "code": code, "price": str(price)}
        for code, prices in prices_by_code.items()
        for day, price in enumerate(prices, 1)
        if price is not None
    ]
    listings = [
        {"target_date": quote["target_date"], "code": quote["code"]} for quote in quotes
    ]
    return add_rows(data_dir, consensus_url=listings, nikkei_reports=quotes)


def make_records(columns: str, *rows: tuple) -> list[dict]:
    """Convert tuples to dictionaries keyed by the space-separated column names."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_delivery(path: str, delivered_at: str, *lines: str | None) -> list[dict]:
    """Build one row per line of a delivered file."""
    return [
        {"file_path": path, "delivered_at": at(delivered_at), "raw_line": line}
        for line in lines
    ]


def make_page(
    date: str, code: str, fetched_at: str, html: str | None, status: int | None = 200
) -> dict:
    """Build the row for a fetched page."""
    request = {
        "target_date": date,
        "code": code,
        "url": f"https://pages.example/{code}",
        "fetched_at": at(fetched_at),
    }
    return request | {"http_status": status, "html": html}


def make_sheet(sheet_id: int, saved_at: str, *rows: list | None) -> list[dict]:
    """Build the rows of a saved sheet, numbered from 1. Pass ``None`` to skip a row."""
    return [
        {
            "sheet_id": sheet_id,
            "row_no": row_no,
            "saved_at": at(saved_at),
            "cells": cells,
        }
        for row_no, cells in enumerate(rows, 1)
        if cells is not None
    ]


def list_data_files(directory: Path | str) -> set[str]:
    """List data files recursively. Spark uses new file names on each write, so equal sets mean no rewrite."""
    return {
        str(path.relative_to(directory)) for path in Path(directory).rglob("part-*")
    }


def rewritten_folders(before: set[str], after: set[str]) -> set[str]:
    """Return the directories whose files differ between two results of :func:`list_data_files`."""
    return {str(Path(name).parent) for name in before ^ after}


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the tables in a data directory."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def run_sql_with_ctes(query: str, data_dir: str) -> pa.Table:
    """Run a query that may reference the shared CTEs."""
    return run_sql(with_shared_ctes(query), data_dir)


def collect_sorted_tuples(df, columns: str | None = None) -> list[tuple]:
    """Collect a DataFrame, or the selected columns, as sorted tuples with nulls first."""
    return _sorted_rows((df.select(*columns.split()) if columns else df).toArrow())


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that two tables have the same columns and rows, ignoring row order and floating-point error."""
    assert (
        actual.column_names == expected.column_names
    ), f"{actual.column_names} != {expected.column_names}"
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert got == wanted or all(
            map(_is_close, got, wanted)
        ), f"got {got}, expected {wanted}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"got {actual.num_rows} rows, expected {expected.num_rows}"


def _sorted_rows(table: pa.Table) -> list[tuple]:
    # Put floating-point columns last in the sort key so that rounding error cannot reorder rows.
    sort_indices = sorted(
        range(table.num_columns),
        key=lambda i: pa.types.is_floating(table.schema.types[i]),
    )
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in sort_indices]
    )


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return got == wanted
