"""Track changes to stock names, sectors, listings and codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lag,
    last,
    lead,
    min_by,
    row_number,
    struct,
    when,
)

from panelwatch.catalog import KEY_COLUMNS, LISTINGS
from panelwatch.functions.text import null_if_empty, trim_space
from panelwatch.operators.components import connected_components
from panelwatch.operators.rows import current_rows, has_valid_key
from panelwatch.operators.series import (
    stock_window,
    find_consecutive_runs,
    cumulative_window,
)
from panelwatch.operators.skew import join_summary
from panelwatch.runtime import materialize, new_scratch_path
from panelwatch.sources.history import History
from panelwatch.sources.store import save
from panelwatch.sources.tables import read_table


def identity_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each stock's name and sector history as an SCD Type 2 table. Nulls are forward-filled."""
    out_dir = out_dir or new_scratch_path(spark, "identity_history")
    panel = History(spark, data_dir).values("name", "sector")
    filled = panel.withColumns(
        {
            name: last(name, True).over(cumulative_window(stock_window()))
            for name in ("name", "sector")
        }
    )
    identity = struct("name", "sector")
    flagged = filled.withColumn(
        "starts", ~identity.eqNullSafe(lag(identity).over(stock_window()))
    )
    versions = (
        flagged.withColumn(
            "version",
            count_if("starts").over(cumulative_window(stock_window())).cast("int"),
        )
        .groupBy("code", "version", "name", "sector")
        .agg(F.min("target_date").alias("valid_from"), count("*").alias("n_snapshots"))
    )
    valid_to = lead("valid_from").over(Window.partitionBy("code").orderBy("version"))
    return save(
        versions.select(
            "code",
            "version",
            "name",
            "sector",
            "valid_from",
            valid_to.alias("valid_to"),
            "n_snapshots",
        ),
        f"{out_dir}/identity_history",
    )


def listing_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's continuous listing periods, with their entry and exit types."""
    history = History(spark, data_dir)
    calendar = history.calendar
    start = col("first_ordinal")
    end = col("last_ordinal")
    window = Window.partitionBy("code").orderBy(start)
    gap_length = start - lag(end).over(window) - 1
    has_next_spell = lead(start).over(window).isNotNull()
    return find_consecutive_runs(history.values()).select(
        "code",
        row_number().over(window).alias("spell"),
        calendar.date_at(start).alias("first_date"),
        calendar.date_at(end).alias("last_date"),
        "n_snapshots",
        when(start == 1, "initial")
        .when(gap_length.isNull(), "new")
        .otherwise("back")
        .alias("entry_kind"),
        when(end == len(calendar), "open")
        .when(has_next_spell, "pause")
        .otherwise("gone")
        .alias("exit_kind"),
        gap_length.cast("bigint").alias("missed_before"),
    )


def company_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stock codes into companies using connected components over shared names."""
    listings = (
        read_table(spark, data_dir, LISTINGS)
        .filter(has_valid_key())
        .select("row_id", *KEY_COLUMNS, "name")
    )
    names = materialize(
        current_rows(listings)
        .groupBy("code", null_if_empty(trim_space(col("name"))).alias("name"))
        .agg(F.max(col("target_date").cast("int")).alias("last_listed"))
    )
    # Link each code only to the smallest code with the same name, so the edge count stays linear for common names.
    anchors = (
        names.dropna()
        .groupBy("name")
        .agg(F.min("code").alias("anchor"), count("*").alias("n_codes"))
    )
    edges = join_summary(names, anchors.filter(col("n_codes") > 1), ["name"]).select(
        "code", "anchor"
    )
    companies = connected_components(edges).toDF("code", "company_code")

    codes = names.groupBy("code").agg(F.max("last_listed").alias("last_listed"))
    members = codes.join(companies, "code", "left").withColumn(
        "company_code", coalesce("company_code", "code")
    )
    summaries = members.groupBy("company_code").agg(
        count("*").alias("n_codes"),
        min_by("code", struct(-col("last_listed"), "code")).alias("latest_code"),
    )
    return join_summary(members, summaries, ["company_code"]).select(
        "code", "company_code", "n_codes", "latest_code"
    )
