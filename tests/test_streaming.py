"""Streaming jobs produce the same result regardless of arrival order, batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter
from support import (
    add_rows,
    assert_same_rows,
    make_delivery,
    list_data_files,
    make_page,
    make_records,
    rewritten_folders,
    run_sql,
    collect_sorted_tuples,
)

from panelwatch import streaming
from panelwatch.plans import ingest
from panelwatch.plans.definitions import load_job_sql
from panelwatch.runtime import new_scratch_path
from panelwatch.streaming import batches

STREAMED_TABLES = {
    "stream_ingest_weekly_files": "csv_lines",
    "stream_publish_snapshots": "csv_lines",
    "stream_merge_providers": "csv_lines",
    "stream_latest_quotes": "nikkei_reports",
    "stream_price_changes": "nikkei_reports",
    "stream_scrape_health": "sbi_pages",
    "stream_fetch_bursts": "sbi_pages",
}


def inject_failure_before_commit(patch):
    """Fail a micro-batch after its writes but before its commit, forcing the next run to replay it."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, handler):
        def handle_then_fail(batch_df, batch_id):
            handler(batch_df, batch_id)
            raise OSError("stopped before the commit")

        return original_foreach_batch(writer, handle_then_fail)

    patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)


@pytest.mark.parametrize(("name", "table"), STREAMED_TABLES.items())
def test_out_of_order_batches_and_replay_do_not_affect_results(
    spark, awkward, data_dir, out_dir, monkeypatch, name, table
):
    job = getattr(streaming, name)
    rows = pq.read_table(f"{awkward}/{table}.parquet")
    first_batch, *remaining_batches = (
        rows.take(list(range(start, rows.num_rows, 3))) for start in range(3)
    )
    add_rows(
        data_dir,
        consensus_url=pq.read_table(f"{awkward}/consensus_url.parquet"),
        **{table: first_batch},
    )
    job(spark, data_dir, out_dir)

    for batch in remaining_batches:
        add_rows(data_dir, **{table: batch})
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="before the commit"
    ):
        inject_failure_before_commit(patch)
        job(spark, data_dir, out_dir, files_per_batch=1)
    job(spark, data_dir, out_dir, files_per_batch=1)

    files_after_recovery = list_data_files(out_dir)
    assert_same_rows(
        job(spark, data_dir, out_dir).toArrow(), run_sql(load_job_sql(name), awkward)
    )
    assert list_data_files(out_dir) == files_after_recovery


@pytest.mark.parametrize(
    "name",
    ["stream_ingest_weekly_files", "stream_latest_quotes", "stream_scrape_health"],
)
def test_compaction_with_replays_does_not_drop_or_duplicate_rows(
    spark, awkward, data_dir, out_dir, monkeypatch, name
):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    job = getattr(streaming, name)
    table = STREAMED_TABLES[name]
    rows = pq.read_table(f"{awkward}/{table}.parquet")
    for batch_id in range(5):
        add_rows(
            data_dir, **{table: rows.take(list(range(batch_id, rows.num_rows, 5)))}
        )
        if batch_id in (2, 4):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="before the commit"
            ):
                inject_failure_before_commit(patch)
                job(spark, data_dir, out_dir)
        result_df = job(spark, data_dir, out_dir)
    assert_same_rows(result_df.toArrow(), run_sql(load_job_sql(name), awkward))
    dir_names = {
        path.name
        for pattern in ("part=*", "changes-*")
        for path in Path(out_dir).rglob(pattern)
    }
    assert dir_names in ({"part=0", "part=1", "part=compacted"}, {"changes-1"})


def test_quote_batch_writes_only_affected_stocks(spark, data_dir, out_dir):
    def ingest_quotes(date, n_codes):
        add_rows(
            data_dir,
            nikkei_reports=[
                {"target_date": date, "code": str(n)} for n in range(n_codes)
            ]
            * 2,
        )
        return streaming.stream_latest_quotes(spark, data_dir, out_dir)

    ingest_quotes("20250707", 5_000)
    files_before = list_data_files(out_dir)
    assert collect_sorted_tuples(
        ingest_quotes("20250714", 100).groupBy("target_date", "n_rows").count()
    ) == [
        ("20250707", 2, 4_900),
        ("20250714", 4, 100),
    ]
    assert (
        sum(
            pq.read_metadata(f"{out_dir}/{name}").num_rows
            for name in list_data_files(out_dir) - files_before
        )
        == 100
    )


def test_redelivery_republishes_only_affected_partition(spark, data_dir, out_dir):
    lines = make_delivery("consensus_url/20250812.csv", "2025-08-12", "A,a,,,")
    add_rows(
        data_dir,
        csv_lines=lines
        + make_delivery("consensus_url/20250818.csv", "2025-08-18", "A,a,,,", "B,b,,,"),
    )
    streaming.stream_publish_snapshots(spark, data_dir, out_dir)
    files_before = list_data_files(f"{out_dir}/published_listings")

    add_rows(
        data_dir,
        csv_lines=make_delivery("consensus_url/20250818.csv", "2025-08-19", "B,new,,,"),
    )
    published_df = streaming.stream_publish_snapshots(spark, data_dir, out_dir)
    assert collect_sorted_tuples(published_df, "target_date code name") == [
        ("20250812", "A", "a"),
        ("20250818", "B", "new"),
    ]
    assert rewritten_folders(
        files_before, list_data_files(f"{out_dir}/published_listings")
    ) == {"target_date=20250818"}


def test_corrections_and_late_snapshots_update_price_flags(spark, data_dir, out_dir):
    def ingest_and_collect_flags(**tables):
        add_rows(data_dir, **tables)
        return collect_sorted_tuples(
            streaming.stream_price_changes(spark, data_dir, out_dir),
            "target_date prev_date direction",
        )

    def make_quotes(*rows):
        return make_records("code target_date price", *(("A", *row) for row in rows))

    assert ingest_and_collect_flags(
        consensus_url=make_records("target_date", ("20250707",), ("20250722",)),
        nikkei_reports=make_quotes(
            ("20250707", "1"), ("20250714", "9"), ("20250722", "2")
        ),
    ) == [("20250722", "20250707", "up")]
    assert ingest_and_collect_flags(
        consensus_url=make_records("target_date", ("20250714",))
    ) == [
        ("20250714", "20250707", "up"),
        ("20250722", "20250714", "down"),
    ]
    assert ingest_and_collect_flags(nikkei_reports=make_quotes(("20250714", "-"))) == []


def test_late_fetch_merges_two_bursts(spark, data_dir, out_dir):
    def ingest_and_collect_bursts(*fetches):
        pages = [
            make_page("20250812", "A", f"2025-08-12T{time}", None, status)
            for time, status in fetches
        ]
        add_rows(data_dir, sbi_pages=pages)
        return collect_sorted_tuples(
            streaming.stream_fetch_bursts(spark, data_dir, out_dir),
            "n_fetches n_failed succeeded",
        )

    initial_bursts = ingest_and_collect_bursts(
        ("09:00", 429), ("10:00", 200), ("10:30:00.000001", None)
    )
    assert initial_bursts == [(1, 0, True), (1, 1, False), (1, 1, False)]
    assert ingest_and_collect_bursts(("09:30", 503)) == [(1, 1, False), (3, 2, True)]


def test_csv_stream_ingests_only_new_files(spark, tmp_path, out_dir):
    input_dir = tmp_path / "inbox" / "consensus_url"
    input_dir.mkdir(parents=True)
    weeks = ("20250812", "20250818")
    for week in weeks:
        (input_dir / f"{week}.csv").write_text(f"code,name\nA,a,,,\ncut in {week}\n")
        streamed_df = streaming.ingest_csv_files(spark, str(input_dir.parent), out_dir)
    assert collect_sorted_tuples(streamed_df, "table_name target_date code") == [
        ("consensus_url", week, "A") for week in weeks
    ]
    quarantined_df = spark.read.parquet(f"{out_dir}/quarantine/csv_lines")
    assert collect_sorted_tuples(quarantined_df, "raw_line") == [
        (f"cut in {week}",) for week in weeks
    ]


def test_csv_stream_matches_batch_load_and_cleans_up_scratch_tables(
    spark, tmp_path, out_dir
):
    input_dir = tmp_path / "inbox" / "consensus_url"
    input_dir.mkdir(parents=True)
    scratch_root = Path(new_scratch_path(spark, "unused").removeprefix("file:")).parent
    paths_before = set(scratch_root.glob("*"))
    for week in ("20250818", "20250812"):
        # The invalid UTF-8 byte is synthetic.
        (input_dir / f"{week}.csv").write_bytes(
            b'code,name\r\nA,"two\r\nlines",,,\r\nB,\xff,,,\r\nC,c,,,\r\n'
        )
        streamed_df = streaming.ingest_csv_files(spark, str(input_dir.parent), out_dir)
    assert (
        collect_sorted_tuples(streamed_df, "code name")
        == [("A", "two\r\nlines")] * 2 + [("C", "c")] * 2
    )
    assert (
        collect_sorted_tuples(
            spark.read.parquet(f"{out_dir}/quarantine/csv_lines"), "reason"
        )
        == [("undecodable",)] * 2
    )
    batch_df = ingest.load_csv_files(
        spark, str(input_dir.parent), str(tmp_path / "loaded")
    )
    columns = "line_id table_name target_date code name"
    assert collect_sorted_tuples(streamed_df, columns) == collect_sorted_tuples(
        batch_df, columns
    )
    assert set(scratch_root.glob("*")) == paths_before
