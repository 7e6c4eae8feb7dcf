"""Write result tables as Parquet. Writers that return a DataFrame read the table back from storage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from panelwatch.operators.calendar import Calendar
from panelwatch.runtime import create_local_df
from panelwatch.sources.files import exists, glob_paths, read_text_file, write_text_file
from panelwatch.sources.tables import scan


def read_result(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a result table, or return an empty DataFrame if it does not exist yet."""
    return (
        scan(spark, path, schema)
        if exists(spark, path)
        else create_local_df(spark, [], schema)
    )


def save(df: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Overwrite a table without repartitioning. Pass ``by`` only if ``df`` is already partitioned by that column."""
    _overwrite_writer(df, whole=True).parquet(path, partitionBy=by)
    return scan(df.sparkSession, path, df.schema)


def overwrite_partitioned_table(
    df: DataFrame, path: str, by: str = "target_date", gathered: bool = False
) -> DataFrame:
    """Overwrite an entire table, partitioned on ``by``. See :func:`write_partitions` for ``gathered``."""
    write_partitions(df, path, by, whole=True, gathered=gathered)
    return scan(df.sparkSession, path, df.schema)


def replace_partitions(df: DataFrame, path: str, by: str = "target_date") -> DataFrame:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    write_partitions(df, path, by, whole=False)
    return scan(df.sparkSession, path, df.schema)


def overwrite_date_partitions(
    df: DataFrame, path: str, dates: Iterable[str], by: str = "target_date"
) -> None:
    """Overwrite the partitions for ``dates`` with ``df``, truncating any that exist but have no rows in ``df``."""
    dates_to_truncate = set(dates) & set(
        list_partition_values(df.sparkSession, path, by)
    )
    if dates_to_truncate:
        dates_to_truncate -= {key for (key,) in df.select(by).distinct().collect()}
    write_partitions(df, path, by, whole=False)
    for key in dates_to_truncate:
        save(df.drop(by).limit(0), f"{path}/{by}={key}")


def write_partitions(
    df: DataFrame, path: str, by: str, whole: bool, gathered: bool = False
) -> None:
    """Write ``df`` partitioned on ``by``, overwriting the entire table if ``whole``, otherwise only these partitions.

    Rebalancing avoids a small file per task and partition and, unlike ``repartition``, still splits a large
    partition across tasks. Set ``gathered`` to skip the shuffle if ``df`` is already partitioned by that column.
    """
    _overwrite_writer(df if gathered else df.hint("rebalance", by), whole).partitionBy(
        by
    ).parquet(path)


def list_partition_values(spark: SparkSession, path: str, by: str) -> list[str]:
    """Return a table's sorted partition values, parsed from its directory names."""
    return sorted(
        partition_dir.rpartition("=")[2]
        for partition_dir in glob_paths(spark, f"{path}/{by}=*")
    )


def rewrite_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    revise: Callable[[DataFrame], DataFrame],
    by: str = "target_date",
    staging: str | None = None,
) -> DataFrame:
    """Overwrite partitions of a table with the rows that ``revise`` computes from the same table.

    The partition swap is not atomic, and the old partitions are the only source for the new ones. The new
    rows are therefore staged first, and an interrupted swap is completed on the next run before the
    table is read. ``revise`` must be idempotent, since it may be applied to its own output.
    """
    staged_path, state_path = (
        f"{staging or path + '.staged'}/{name}" for name in ("rows", "state")
    )

    def commit_staged(staged_df: DataFrame) -> DataFrame:
        committed_df = replace_partitions(staged_df, path, by)
        write_text_file(spark, state_path, "done")
        return committed_df

    needs_recovery = read_text_file(spark, state_path) == "swapping"
    current_df = (
        commit_staged(scan(spark, staged_path, schema))
        if needs_recovery
        else read_result(spark, path, schema)
    )
    if not list_partition_values(spark, path, by):
        return replace_partitions(revise(create_local_df(spark, [], schema)), path, by)
    revised_df = save(revise(current_df), staged_path)
    write_text_file(spark, state_path, "swapping")
    return commit_staged(revised_df)


@contextmanager
def new_snapshots(
    spark: SparkSession, path: str, calendar: Calendar
) -> Iterator[set[str]]:
    """Yield the snapshot dates added since the table at ``path`` was last updated, or an empty set on the first run.

    The dates are marked as processed only if the ``with`` block succeeds.
    """
    processed_dates = read_text_file(spark, f"{path}.snapshots")
    yield (
        set()
        if processed_dates is None
        else set(calendar.dates) - set(processed_dates.split())
    )
    write_text_file(spark, f"{path}.snapshots", "\n".join(calendar.dates))


def _overwrite_writer(df: DataFrame, whole: bool) -> DataFrameWriter:
    """Return a writer with an explicit partition overwrite mode, independent of session defaults."""
    return df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static" if whole else "dynamic"
    )
