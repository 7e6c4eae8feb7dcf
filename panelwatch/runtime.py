"""SparkSession setup and runtime helpers for materialization, scratch storage and concurrent actions."""

from __future__ import annotations

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, Self

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelwatch.sources.files import get_fs_and_path

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site per column expression is slow for plans this wide.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Generated classes are cached per class loader. A single loader and a large enough cache avoid recompilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Jobs also accept any other session."""
    builder = SparkSession.builder.appName("panelwatch").config(
        map=SESSION_DEFAULTS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave that setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="panelwatch-")
        sc.setCheckpointDir(root)
    return f"{root.rstrip('/')}/{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint directory and read it back, so it is computed once and survives executor loss."""
    return _write_and_read_back(df, new_scratch_path(df.sparkSession, "stage"))


class ScratchSpace:
    """Context manager that stores intermediate tables in the checkpoint directory and deletes them on exit.

    DataFrames used after the block must not depend on these tables: :func:`materialize` or save them first.
    """

    def __init__(self) -> None:
        self._tables: list[tuple[DataFrame, str]] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.discard(*(table for table, _ in self._tables))

    def materialize(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` like :func:`materialize`, but delete its files when the context exits."""
        path = new_scratch_path(df.sparkSession, "scratch")
        table = _write_and_read_back(df, path)
        self._tables.append((table, path))
        return table

    def discard(self, *dfs: DataFrame) -> None:
        """Delete the given scratch tables early. DataFrames not created by this context are ignored."""
        for table, path in [
            entry for entry in self._tables if any(entry[0] is df for df in dfs)
        ]:
            fs, hadoop_path = get_fs_and_path(table.sparkSession, path)
            fs.delete(hadoop_path, True)
            self._tables.remove((table, path))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from driver-side data, such as a calendar or a fitted model.

    Uses Arrow so that reading the result does not require a Python worker.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def meanwhile(spark: SparkSession, step: Callable[[], Any]) -> Iterator[None]:
    """Run an independent Spark action in a background thread. On exit, wait for it and propagate any exception."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(step))
        yield
    future.result()


def register_pickle_by_value(module_name: str) -> None:
    """Serialize a module's functions by value, so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
