"""Tests that a workspace overrides the Spark session config and restores it on exit."""

import pytest

from panelwatch.llm.frames import workspace

from .corpora import make_documents_df, generate_text

SETTINGS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
)


def test_broadcast_join_uses_runtime_size_not_file_size(spark, capsys):
    def uses_broadcast_join(joined_df):
        joined_df.collect()
        joined_df.explain()
        return "BroadcastHashJoin" in capsys.readouterr().out

    with workspace(spark) as scratch:
        # 12 MB of text that compresses to a few kilobytes of Parquet.
        duplicates_df = scratch.materialize(
            make_documents_df(spark, enumerate([generate_text("copy", 4_000)] * 500))
        )
        assert not uses_broadcast_join(
            duplicates_df.join(duplicates_df.toDF("doc_id", "other"), "doc_id")
        )
        assert uses_broadcast_join(
            duplicates_df.join(duplicates_df.select("doc_id"), "doc_id")
        )


def test_restores_config_after_exception_in_nested_workspace(spark):
    original_conf = [spark.conf.get(name, None) for name in SETTINGS]
    with pytest.raises(ZeroDivisionError), workspace(spark):
        workspace_conf = list(map(spark.conf.get, SETTINGS))
        with workspace(spark):
            assert list(map(spark.conf.get, SETTINGS)) == workspace_conf
            raise ZeroDivisionError
    assert [spark.conf.get(name, None) for name in SETTINGS] == original_conf
