"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from support import add_prices, add_rows, collect_sorted_tuples

from panelwatch.catalog import METRIC_NAMES, TABLES
from panelwatch.cli import JOBS
from panelwatch.operators.series import find_consecutive_runs
from panelwatch.operators.sheets import detect_changes
from panelwatch.plans import changes, ingest, market, reports
from panelwatch.runtime import materialize, create_local_df
from panelwatch.sources.history import History
from panelwatch.sources.store import overwrite_partitioned_table
from panelwatch.sources.tables import read_table, table_path


@pytest.fixture
def plan(capsys):
    def explain(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written as Parquet, keyed by output path."""
    dfs_by_path = {}
    original_write = DataFrameWriter.parquet

    def capture_write(writer, path, **options):
        dfs_by_path[path] = writer._df
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_write)
    return dfs_by_path


def test_panel_shuffles_each_table_once_after_map_side_deduplication(
    spark, sample, plan
):
    plan_text = plan(History(spark, sample).values("name", "sector", *METRIC_NAMES))
    assert (
        plan_text.count("Exchange hashpartitioning")
        == len(re.findall(r"WindowGroupLimit .* Partial", plan_text))
        == 4
    )
    assert (
        plan_text.count("SortMergeJoin") == 3
        and plan_text.count("BroadcastExchange") == 1
    )


def test_panel_reads_only_required_tables_and_columns(spark, sample, plan):
    assert re.findall(
        r"ReadSchema: struct<(.*)>",
        plan(History(spark, sample).values("price"), "formatted"),
    ) == [
        "row_id:bigint,target_date:string,code:string",
        "row_id:bigint,target_date:string,code:string,price:string",
    ]


def test_report_prunes_date_partitions_of_every_table(spark, data_dir, out_dir, plan):
    keys = [
        {"target_date": week, "code": "A"}
        for week in ("20250630", "20250707", "20250714")
    ]
    add_rows(data_dir, **{table.name: keys for table in TABLES})
    for table in TABLES:
        overwrite_partitioned_table(
            read_table(spark, data_dir, table), table_path(out_dir, table)
        )
    filters = re.findall(
        r"PartitionFilters: (.*)",
        plan(reports.range_report(spark, out_dir), "formatted"),
    )
    # Spark lists a scan again under each pruning subquery, so tables are counted by their date column.
    assert len({predicate.split()[0] for predicate in filters}) == 4
    assert all("IN (20250707,20250714)" in predicate for predicate in filters)


def test_report_shuffle_count_is_independent_of_date_count(spark, sample, plan):
    short_range_plan, long_range_plan = (
        plan(reports.range_report(spark, sample, spec))
        for spec in ("20250707-0714", "20250401-0731")
    )
    assert short_range_plan.count("Exchange") == long_range_plan.count("Exchange") == 6


def test_report_highlighting_needs_no_shuffle(spark, plan):
    columns = ["コード", "企業名", "セクター", "株価_20250714", "株価_20250707"]
    report_df = materialize(
        create_local_df(
            spark, ["ABC21"], ", ".join(f"`{name}` string" for name in columns)
        )
    )
    assert not re.search(
        "Exchange|Python", plan(detect_changes(report_df, changes_only=True))
    )


def test_recovered_cells_are_shuffled_and_sorted_once(
    spark, awkward, out_dir, written, plan
):
    reports.recover_history_from_sheets(spark, awkward, out_dir)
    plan_text = plan(written[f"{out_dir}/recovered_history"])
    assert plan_text.count("Exchange") == plan_text.count("Sort [") == 1


def test_repaired_tables_shuffle_once_and_repair_log_avoids_aggregation(
    spark, awkward, out_dir, written, plan
):
    ingest.repair_history_keys(spark, awkward, out_dir)
    assert [
        plan(written[table_path(out_dir, table)]).count("Exchange") for table in TABLES
    ] == [1, 1, 1, 1]
    assert not re.search("Aggregate|Broadcast", plan(written[f"{out_dir}/key_repairs"]))


def test_forward_returns_are_ranked_with_one_shuffle_by_band(
    spark, awkward, written, plan
):
    result_df = market.metric_predictive_power(spark, awkward)
    plan_text = "".join(plan(df, "formatted") for df in (*written.values(), result_df))
    (partitioning,) = re.findall(
        r"\) Exchange\nInput .*forward_return.*\nArguments: (.*)", plan_text
    )
    assert re.match(
        r"hashpartitioning\(ordinal#\d+, band#\d+, shard#\d+,", partitioning
    )


def test_consecutive_runs_use_one_sort_and_no_aggregation(spark, plan):
    plan_text = plan(
        find_consecutive_runs(
            create_local_df(
                spark, [("A", "up", 1)], "code string, direction string, ordinal int"
            ),
            "direction",
        )
    )
    assert plan_text.count("Sort [") == 1 and "Aggregate" not in plan_text


def test_streak_partition_count_scales_with_stock_count(spark, tmp_path):
    prices, stocks_per_task = [1, 2, 3], 40
    cells_per_task = stocks_per_task * len(prices) * len(METRIC_NAMES)
    parallelism = spark.sparkContext.defaultParallelism
    for n_tasks in (parallelism, 4 * parallelism):
        codes = [f"{number:05d}" for number in range(n_tasks * stocks_per_task)]
        data_dir = add_prices(tmp_path / str(n_tasks), dict.fromkeys(codes, prices))
        streaks_df = changes.change_streaks(spark, data_dir, cells_per_task)
        partition_sizes = [len(rows) for rows in streaks_df.rdd.glom().collect()]
        assert (
            len(partition_sizes) == n_tasks
            and max(partition_sizes) < 2 * stocks_per_task
        )
        assert collect_sorted_tuples(streaks_df) == [
            (code, "price", "up", 2, "20250702", "20250703", 2) for code in codes
        ]


@pytest.mark.parametrize(
    "job",
    [
        "sector_valuation",
        "sector_percentile_ranks",
        "yield_quintile_backtest",
        "rise_fall_scoreboard",
        "sector_index",
    ],
)
def test_market_wide_jobs_never_shuffle_a_date_into_one_partition(
    spark, awkward, plan, job
):
    plan_text = plan(JOBS[job](spark, awkward))
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python|percentile\\(", plan_text
    )
    assert all(
        "slice" in window
        for window in re.findall(
            r"windowspecdefinition\(target_date.*?specified", plan_text
        )
    )
