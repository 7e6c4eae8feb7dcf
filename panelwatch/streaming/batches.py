"""Shared streaming utilities: an available-now runner, an arrival log and an upsert table.

Rows can arrive weeks late and must never be dropped, so watermarks cannot be used to close windows or
evict state. Instead of holding all history in the state store, a job appends each micro-batch to a
date-partitioned log and recomputes its result for the affected dates. A replayed batch overwrites its
own log partition and the same output dates, so restarts cause no data loss or duplicates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import LongType, StructField, StructType

from panelwatch.operators.rows import union_all
from panelwatch.runtime import create_local_df
from panelwatch.sources.files import glob_paths, read_text_file, write_text_file
from panelwatch.sources.store import (
    list_partition_values,
    read_result,
    rewrite_partitions,
    save,
    write_partitions,
)

# Per-batch directories are compacted and reused after this many batches.
BATCHES_PER_COMPACTION = 16


def run_available_now(
    stream: DataFrame, out_dir: str, process_batch: Callable[[DataFrame, int], None]
) -> None:
    """Run ``process_batch`` on all data available since the checkpoint in ``out_dir``, then stop."""
    writer = stream.writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
    writer.foreachBatch(process_batch).trigger(
        availableNow=True
    ).start().awaitTermination()


@dataclass(frozen=True)
class ArrivalLog:
    """Log of ingested rows and their ``batch`` ID, partitioned as ``part=<name>/<by>=<date>``.

    Each recent batch has a numbered partition and older batches are merged into ``part=compacted``, so
    listing cost does not grow with the batch count. Call :meth:`compact` at the start of each batch.
    """

    path: str
    schema: StructType
    by: str = "target_date"

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Merge the numbered partitions into ``part=compacted`` if this batch would reuse the first one."""
        if not batch_id or batch_id % BATCHES_PER_COMPACTION:
            return
        folders = glob_paths(spark, f"{self.path}/part=[0-9]*/{self.by}=*")
        if folders and read_text_file(spark, f"{self.path}/_compacted") != str(
            batch_id
        ):
            is_affected_date = col(self.by).isin(
                sorted({folder.rpartition("=")[2] for folder in folders})
            )
            is_older_batch = col("batch") < batch_id - BATCHES_PER_COMPACTION
            recent_df = self._rows(spark, folders)

            def merge_recent(existing_df: DataFrame) -> DataFrame:
                return union_all(
                    [existing_df.filter(is_affected_date & is_older_batch), recent_df]
                )

            staging_path = f"{self.path}/_staged"
            rewrite_partitions(
                spark,
                f"{self.path}/part=compacted",
                recent_df.schema,
                merge_recent,
                self.by,
                staging_path,
            )
        write_text_file(spark, f"{self.path}/_compacted", str(batch_id))
        for part_path in {folder.rpartition("/")[0] for folder in folders}:
            write_partitions(self._rows(spark, []), part_path, self.by, whole=True)

    def append(self, df: DataFrame, batch_id: int) -> list[str]:
        """Write a batch to the log and return the affected dates."""
        folder = f"{self.path}/part={batch_id % BATCHES_PER_COMPACTION}"
        write_partitions(
            df.withColumn("batch", lit(batch_id).cast("long")),
            folder,
            self.by,
            whole=True,
        )
        return list_partition_values(df.sparkSession, folder, self.by)

    def read(
        self, spark: SparkSession, dates: Sequence[str], before: int | None = None
    ) -> DataFrame:
        """Read the rows for ``dates``. Pass the current batch ID as ``before`` to read only earlier batches."""
        folders = (
            glob_paths(spark, f"{self.path}/part=*/{self.by}={{{','.join(dates)}}}")
            if dates
            else []
        )
        if before is not None:
            current_part = f"part={before % BATCHES_PER_COMPACTION}"
            folders = [
                folder for folder in folders if folder.split("/")[-2] != current_part
            ]
        return self._rows(spark, folders).drop("batch")

    def _rows(self, spark: SparkSession, folders: Sequence[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch", LongType())])
        if not folders:
            return create_local_df(spark, [], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*folders)
            .select(*schema.names)
        )


@dataclass(frozen=True)
class UpsertTable:
    """Merge-on-read table: a base snapshot plus per-batch deltas, which ``resolve`` merges into one row per key.

    Each batch writes only its delta, except for periodic compactions that write a new base. The base
    alternates between two directories and a marker file records the last committed batch, so the inputs
    of a replayed batch are still intact.
    """

    path: str
    schema: StructType
    resolve: Callable[[DataFrame], DataFrame]

    def upsert(self, changes: DataFrame, batch_id: int) -> None:
        """Write and commit a batch's changes."""
        spark = changes.sparkSession
        folder = self._folders(batch_id)[-1]
        if batch_id and not batch_id % BATCHES_PER_COMPACTION:
            changes = union_all([self._unresolved(spark, batch_id - 1), changes])
        save(self.resolve(changes), folder)
        write_text_file(spark, f"{self.path}/_last_batch", str(batch_id))

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as of the last committed batch."""
        last_batch = read_text_file(spark, f"{self.path}/_last_batch")
        return self.resolve(
            self._unresolved(spark, int(last_batch))
            if last_batch
            else create_local_df(spark, [], self.schema)
        )

    def _unresolved(self, spark: SparkSession, batch_id: int) -> DataFrame:
        return spark.read.schema(self.schema).parquet(*self._folders(batch_id))

    def _folders(self, batch_id: int) -> list[str]:
        generation, n_deltas = divmod(batch_id, BATCHES_PER_COMPACTION)
        return [
            f"{self.path}/base-{generation % 2}",
            *(f"{self.path}/changes-{n + 1}" for n in range(n_deltas)),
        ]


def maintain_date_aggregates(
    stream: DataFrame,
    out_dir: str,
    name: str,
    aggregate: Callable[[DataFrame], DataFrame],
    schema: str,
    by: str = "target_date",
) -> DataFrame:
    """Incrementally maintain table ``name`` as ``aggregate`` applied to all ingested rows, and return it.

    ``aggregate`` must process each date independently and return at least one row per date.
    """
    log = ArrivalLog(f"{out_dir}/arrivals", stream.schema, by)
    path = f"{out_dir}/{name}"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        log.compact(stream.sparkSession, batch_id)
        if dates := log.append(batch_df, batch_id):
            write_partitions(
                aggregate(log.read(stream.sparkSession, dates)), path, by, whole=False
            )

    run_available_now(stream, out_dir, process_batch)
    return read_result(stream.sparkSession, path, schema)
