"""Parallel, read-only access to snapshot tables in SQLite files.

Files on a path mounted on every executor are read in place by row range, so one large file is
split across many tasks. SQLite cannot open files in HDFS or an object store, so tasks first copy
those files, block by block, to a mounted directory. No file is ever fully loaded into memory.
"""

from __future__ import annotations

import math
import os
import re
import sqlite3
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from panelwatch.catalog import Table
from panelwatch.runtime import materialize, new_scratch_path, register_pickle_by_value
from panelwatch.sources.files import is_local_path, qualify_path

register_pickle_by_value(__name__)

ROWS_PER_RANGE = 500_000
_ROWS_PER_BATCH = 20_000
_COPY_BLOCK_BYTES = 1 << 16
_RANGES_SCHEMA = (
    "uri string, table_name string, first_rowid bigint, n_rows bigint, fault string"
)


@dataclass(frozen=True)
class SqliteFiles:
    """Validated database files. ``row_counts`` holds each table's row count as reported by SQLite."""

    ranges: DataFrame
    row_counts: dict[str, int]
    range_counts: dict[str, int]
    id_column: str

    def read(self, table: Table) -> DataFrame:
        """Read a table from all files. Values are cast to strings and nulls are preserved."""
        ranges = self.ranges.filter(col("table_name") == table.name)
        partitioned_ranges = ranges.repartitionByRange(
            self.range_counts[table.name] or 1, "uri", "first_rowid"
        )
        reader = partial(
            _read_ranges, table=table.name, columns=_columns(table, self.id_column)
        )
        return partitioned_ranges.mapInArrow(reader, table.schema)


def open_sqlite(
    spark: SparkSession,
    paths: Sequence[str],
    tables: Sequence[Table],
    id_column: str = "row_id",
    rows_per_range: int = ROWS_PER_RANGE,
    mount_dir: str | None = None,
) -> SqliteFiles:
    """Validate that every file has all ``tables`` and their columns, and plan row ranges for parallel reads.

    ``paths`` are files, directories or glob patterns. ``id_column`` becomes ``row_id``; pass ``rowid`` for
    tables without an ID column. Remote files are copied into ``mount_dir``, which defaults to the
    shared scratch directory. Raises ``ValueError`` naming the file if validation fails.
    """
    local_paths = [
        path if is_local_path(spark, path) else _copy_to_mount(spark, path, mount_dir)
        for path in paths
    ]
    files = (
        spark.read.format("binaryFile")
        .load(local_paths)
        .select(col("_metadata.file_path").alias("uri"))
    )
    columns = {table.name: _columns(table, id_column) for table in tables}
    ranges = materialize(
        files.mapInArrow(
            partial(_plan_ranges, wanted=columns, size=rows_per_range), _RANGES_SCHEMA
        )
    )

    totals = (
        ranges.groupBy("table_name")
        .agg(F.sum("n_rows"), count("first_rowid"), F.min("fault"))
        .collect()
    )
    if not totals:
        raise FileNotFoundError(f"no database files at {', '.join(paths)}")
    if errors := sorted({error for *_, error in totals if error}):
        raise ValueError("; ".join(errors))
    row_counts = {name: n_rows for name, n_rows, _, _ in totals}
    range_counts = {name: n_ranges for name, _, n_ranges, _ in totals}
    return SqliteFiles(ranges, row_counts, range_counts, id_column)


def _columns(table: Table, id_column: str) -> list[str]:
    return [id_column, "target_date", "code", *table.fields]


def _copy_to_mount(spark: SparkSession, path: str, mount_dir: str | None) -> str:
    """Copy the files at ``path`` to a new directory. Uses RDDs because DataFrames cannot split binary files."""
    staging_dir = (
        f"{mount_dir}/databases-{uuid.uuid4().hex}"
        if mount_dir
        else new_scratch_path(spark, "databases")
    )
    if not is_local_path(spark, staging_dir):
        raise ValueError(
            f"SQLite cannot open {path}; pass as mount_dir a folder that every executor has mounted"
        )
    local_dir = qualify_path(spark, staging_dir).removeprefix("file:")
    copy_rdds = []
    for index, (uri, size) in enumerate(
        spark.read.format("binaryFile").load(path).select("path", "length").collect()
    ):
        blocks = spark.sparkContext.newAPIHadoopFile(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", uri).replace(",", r"{\,}"),
            "org.apache.hadoop.mapreduce.lib.input.FixedLengthInputFormat",
            "org.apache.hadoop.io.LongWritable",
            "org.apache.hadoop.io.BytesWritable",
            conf={
                "fixedlengthinputformat.record.length": str(
                    math.gcd(size, _COPY_BLOCK_BYTES)
                )
            },
        )
        copy_rdds.append(
            blocks.mapPartitions(
                partial(_write_blocks, f"{local_dir}/{index}-{os.path.basename(uri)}")
            )
        )
    if not copy_rdds:
        raise FileNotFoundError(f"no database files at {path}")
    spark.sparkContext.union(copy_rdds).count()
    return staging_dir


def _write_blocks(file: str, blocks: Iterable[tuple[int, bytes]]) -> list[str]:
    """Write each block at its own offset, so tasks can write concurrently and retries are idempotent."""
    os.makedirs(os.path.dirname(file), exist_ok=True)
    with open(os.open(file, os.O_WRONLY | os.O_CREAT, 0o644), "wb") as output:
        for offset, block in blocks:
            output.seek(offset)
            output.write(block)
    return [file]


def _connect(file: dict) -> sqlite3.Connection:
    return sqlite3.connect(f"{file['uri']}?mode=ro", uri=True)


def _build_range_query(table: str, columns: Sequence[str]) -> str:
    # Quote with brackets: SQLite treats a double-quoted name as a string literal if the column is missing.
    text_casts = ", ".join(f"CAST([{name}] AS TEXT)" for name in columns[1:])
    return f"SELECT CAST([{columns[0]}] AS INTEGER), {text_casts} FROM [{table}] WHERE rowid >= ? ORDER BY rowid LIMIT ?"


def _plan_ranges(
    batches: Iterator[pa.RecordBatch], wanted: dict, size: int
) -> Iterator[pa.RecordBatch]:
    dtypes = {
        "uri": "string",
        "table_name": "string",
        "first_rowid": "int64",
        "n_rows": "int64",
        "fault": "string",
    }
    for file in (file for batch in batches for file in batch.to_pylist()):
        for table, columns in wanted.items():
            try:
                with closing(_connect(file)) as conn:
                    conn.execute(_build_range_query(table, columns), (0, 0))
                    ranges = list(_row_ranges(conn, table, size))
            except sqlite3.Error as error:
                ranges = [{"fault": f"cannot read {table} from {file['uri']}: {error}"}]
            rows = [
                {"uri": file["uri"], "table_name": table} | row_range
                for row_range in ranges
            ]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(dtypes))


def _row_ranges(conn: sqlite3.Connection, table: str, size: int) -> Iterator[dict]:
    """Yield ranges of up to ``size`` rows by paging through the rowids, which may have arbitrarily large gaps."""
    first_rowid, remaining = conn.execute(
        f"SELECT min(rowid), count(*) FROM [{table}]"
    ).fetchone()
    next_rowid_query = (
        f"SELECT rowid FROM [{table}] WHERE rowid >= ? ORDER BY rowid LIMIT 1 OFFSET ?"
    )
    while remaining > size:
        yield {"first_rowid": first_rowid, "n_rows": size}
        (first_rowid,) = conn.execute(next_rowid_query, (first_rowid, size)).fetchone()
        remaining -= size
    yield {"first_rowid": first_rowid, "n_rows": remaining}


def _read_ranges(
    batches: Iterator[pa.RecordBatch], table: str, columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    row_type = pa.struct(
        {"row_id": pa.int64()} | dict.fromkeys(columns[1:], pa.string())
    )
    for row_range in (
        row_range for batch in batches for row_range in batch.to_pylist()
    ):
        with closing(_connect(row_range)) as conn:
            cursor = conn.execute(
                _build_range_query(table, columns),
                (row_range["first_rowid"], row_range["n_rows"]),
            )
            while rows := cursor.fetchmany(_ROWS_PER_BATCH):
                yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))
