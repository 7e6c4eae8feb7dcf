"""Tests for shared scratch storage, concurrent execution and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from support import collect_sorted_tuples

from panelwatch.cli import build_parser, main
from panelwatch.runtime import (
    ScratchSpace,
    materialize,
    meanwhile,
    new_scratch_path,
    run_concurrently,
)


def fake_cluster_session(conf):
    """Return a stub of a SparkSession running on a cluster."""
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_paths_are_unique_and_under_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_scratch_path(session, "stage")
    second = new_scratch_path(session, "stage")
    assert first != second and first.startswith("hdfs:///shared/app/stage-")


def test_cluster_never_falls_back_to_local_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(fake_cluster_session({}), "stage")


def test_scratch_space_deletes_only_its_own_tables(spark):
    def files_exist(df):
        return all(Path(uri.removeprefix("file:")).exists() for uri in df.inputFiles())

    with ScratchSpace() as scratch:
        discarded_df, scoped_df = (
            scratch.materialize(spark.range(3)) for _ in range(2)
        )
        external_df = materialize(scoped_df)
        scratch.discard(discarded_df, external_df)
        assert list(map(files_exist, (discarded_df, scoped_df, external_df))) == [
            False,
            True,
            True,
        ]
    assert not files_exist(scoped_df) and external_df.count() == 3


def test_run_concurrently_raises_after_other_steps_complete(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: completed.append(spark.range(5).count())
        )
    assert completed == [5]


def test_background_step_is_awaited_on_exit_and_propagates_errors(spark):
    completed = []
    with pytest.raises(KeyError), meanwhile(
        spark, lambda: completed.append(spark.range(5).count())
    ):
        raise KeyError
    with pytest.raises(ZeroDivisionError), meanwhile(spark, lambda: 1 / 0):
        completed.append("block")
    assert completed == [5, "block"]


def test_cli_infers_option_types_from_job_signature():
    parser = build_parser()
    args = parser.parse_args(["value_screen", "data", "--max-per", "12.5"])
    assert (args.data_dir, args.max_per, args.min_rating) == ("data", 12.5, 3.0)
    assert (
        parser.parse_args(
            ["stream_fetch_bursts", "data", "--files-per-batch", "3"]
        ).files_per_batch
        == 3
    )
    assert "weekly_refresh" in parser.format_help()


def test_cli_runs_job_and_reports_invalid_arguments(
    spark, sample, out_dir, monkeypatch
):
    monkeypatch.setattr("panelwatch.cli.build_session", lambda: spark)
    main(["report_dry_run", sample, "--specs", "20250728", "July", "--result", out_dir])
    assert collect_sorted_tuples(spark.read.parquet(out_dir), "spec status") == [
        ("20250728", "ready"),
        ("July", "rejected"),
    ]
    with pytest.raises(SystemExit, match="date spec 'July'"):
        main(["range_report", sample, "--spec", "July"])
