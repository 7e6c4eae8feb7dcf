"""Learn extraction rules for redesigned pages from each stock's last known metric values.

Ratios change only once a quarter, so most redesigned pages still show the stock's last known ratios.
Each text node has *anchors* that describe its location: the preceding text and tags, its own opening
tag, and its column in a table row. An anchor becomes a metric's rule if its text consistently matches that
metric's known value across stocks. Labels are never compared with the catalog, so a redesign may reword them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    format_string,
    get,
    isnotnull,
    last,
    lit,
    posexplode,
    struct,
    when,
)

from panelwatch.catalog import KEY_COLUMNS, RATIOS
from panelwatch.functions.markup import (
    extract_last_tag,
    extract_table_cells,
    normalize_tags,
    extract_text_nodes,
    strip_comments,
)
from panelwatch.functions.numbers import parse_metric_value
from panelwatch.operators.panel import melt, project_source, parse_metric_columns
from panelwatch.operators.rows import (
    has_valid_key,
    latest_per_key,
    top_per_group,
    union_all,
    where_computed,
)
from panelwatch.operators.series import cumulative_window
from panelwatch.operators.skew import broadcast_if_small, join_summary
from panelwatch.runtime import materialize, new_scratch_path
from panelwatch.sources.files import write_summary
from panelwatch.sources.pages import HTTP_OK, count_non_null_metrics, extract_figures
from panelwatch.sources.store import save
from panelwatch.sources.tables import PAGES, REDESIGNED_PAGES, read_table


def relearn_page_extraction(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_stocks: int = 2,
    min_share: float = 0.3,
) -> DataFrame:
    """Extract the seven ratios from each successfully fetched page, falling back to learned rules for missing ones.

    ``layout`` is ``standard``, ``learned``, ``mixed`` if a page needed both methods, or ``unknown`` if
    neither extracted anything. A rule requires at least ``min_stocks`` matching stocks, making up at least
    ``min_share`` of those that can be checked. Rules are saved as ``page_rules`` with their support counts.
    """
    pages_df = read_table(spark, data_dir, PAGES)
    ratios_df = read_table(spark, data_dir, RATIOS)
    return _learn_and_apply_rules(
        pages_df,
        ratios_df,
        out_dir or new_scratch_path(spark, "page_rules"),
        min_stocks,
        min_share,
    ).drop("fetched_at")


def extract_redesigned_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_stocks: int = 2,
    min_share: float = 0.3,
) -> DataFrame:
    """Extract ratios from the later ``redesigned_pages``, whose labels are reworded or missing.

    Works like ``relearn_page_extraction``, but learns from both stored ratios and those extracted from earlier pages.
    """
    out_dir = out_dir or new_scratch_path(spark, "page_rules")
    ratios_df = read_table(spark, data_dir, RATIOS)
    earlier_ratios_df = _learn_and_apply_rules(
        read_table(spark, data_dir, PAGES),
        ratios_df,
        f"{out_dir}/earlier_pages",
        min_stocks,
        min_share,
    )
    known_ratios_df = union_all(
        [ratios_df, earlier_ratios_df.filter(col("n_found") > 0)]
    )
    pages_df = read_table(spark, data_dir, REDESIGNED_PAGES)
    return _learn_and_apply_rules(
        pages_df, known_ratios_df, out_dir, min_stocks, min_share
    ).drop("fetched_at")


def _learn_and_apply_rules(
    fetches_df: DataFrame,
    ratios_df: DataFrame,
    out_dir: str,
    min_stocks: int,
    min_share: float,
) -> DataFrame:
    successful_df = fetches_df.filter(col("http_status") == HTTP_OK)
    extracted_df = extract_figures(
        successful_df.select(
            "page_id", *KEY_COLUMNS, "fetched_at", "html", col("html").alias("source")
        )
    )
    cleaned_html = when(_has_missing_metric(), strip_comments(col("source")))
    parsed_cols = {
        "nodes": extract_text_nodes(col("source")),
        "cells": extract_table_cells(col("source")),
    }
    pages_df = materialize(
        extracted_df.withColumn("source", cleaned_html)
        .withColumns(parsed_cols)
        .drop("source")
    )

    texts_df = _extract_anchored_texts(pages_df)
    support_df = _count_rule_support(texts_df, _last_known_metrics(ratios_df, pages_df))
    n_agreeing = col("n_agreeing")
    candidates_df = support_df.filter(
        (n_agreeing >= min_stocks) & (n_agreeing >= min_share * col("n_checked"))
    )
    best_rules_df = top_per_group(
        candidates_df, ["anchor"], [n_agreeing.desc(), "metric"], 1
    ).drop("place")
    rules_df = save(best_rules_df, f"{out_dir}/page_rules")
    n_rules = rules_df.count()
    write_summary(pages_df.sparkSession, out_dir, n_rules=n_rules)
    return _fill_metrics_from_rules(
        pages_df, texts_df.join(broadcast_if_small(rules_df, n_rules), "anchor")
    )


def _has_missing_metric() -> Column:
    return col("n_found") < len(RATIOS.metrics)


def _extract_anchored_texts(pages_df: DataFrame) -> DataFrame:
    """Return one row per anchor of each text node or table cell."""
    nodes_df = pages_df.select(
        "page_id", *KEY_COLUMNS, "nodes", posexplode("nodes").alias("position", "node")
    )
    markup = col("node.markup")
    label = get("nodes", col("position") - 1).getField("text")
    # A label must contain a letter; a preceding number is just another value.
    label_anchor = when(
        label.rlike(r"\p{L}"), concat(lit("after "), label, normalize_tags(markup))
    )
    anchors = array(label_anchor, concat(lit("in "), extract_last_tag(markup)))
    node_anchors_df = nodes_df.select(
        "page_id",
        *KEY_COLUMNS,
        "position",
        "node.text",
        explode(anchors).alias("anchor"),
    )
    cells_df = pages_df.select(
        "page_id", *KEY_COLUMNS, posexplode("cells").alias("position", "cell")
    )
    cell_anchor = format_string("cell %d of %s", "cell.number", "cell.row")
    cell_anchors_df = cells_df.select(
        "page_id", *KEY_COLUMNS, "position", "cell.text", cell_anchor.alias("anchor")
    )
    return (
        union_all([node_anchors_df, cell_anchors_df]).dropna().filter(col("text") != "")
    )


def _last_known_metrics(ratios_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Look up the stock's last non-null value of each metric as of the date of each page with missing metrics."""
    sources_df = project_source(
        union_all([ratios_df, pages_df.filter(col("n_found") > 0)]).filter(
            has_valid_key()
        ),
        RATIOS,
    )
    metrics_df = latest_per_key(
        parse_metric_columns(sources_df, RATIOS.metrics),
        KEY_COLUMNS,
        ["fetched_at", "page_id", "row_id"],
    )
    lookup_keys_df = (
        pages_df.filter(has_valid_key() & _has_missing_metric())
        .select(*KEY_COLUMNS, lit(True).alias("wanted"))
        .distinct()
    )
    timeline_df = union_all(
        [metrics_df.select(*KEY_COLUMNS, *RATIOS.metric_names), lookup_keys_df]
    )

    as_of_window = cumulative_window(
        Window.partitionBy("code").orderBy("target_date", asc_nulls_first("wanted"))
    )
    last_known = array(
        *(
            last(name, ignorenulls=True).over(as_of_window)
            for name in RATIOS.metric_names
        )
    )
    return timeline_df.select(*KEY_COLUMNS, "wanted", last_known.alias("known")).filter(
        "wanted"
    )


def _count_rule_support(texts_df: DataFrame, last_known_df: DataFrame) -> DataFrame:
    """Count the checked and matching stocks per anchor and metric. Each stock counts once."""
    numeric_df = where_computed(
        texts_df.withColumn("value", parse_metric_value(col("text"), True)),
        isnotnull("value"),
    )
    comparisons_df = melt(
        join_summary(numeric_df, last_known_df, KEY_COLUMNS),
        ["anchor", "code", "value"],
        RATIOS.fields,
        before=col("known"),
    )
    # A generic anchor shared by all values on a page matches each metric occasionally, but under 50% of the time.
    is_match = avg((col("value") == col("before")).cast("int")) >= 0.5
    votes_df = comparisons_df.groupBy("anchor", "metric", "code").agg(
        is_match.alias("agrees")
    )
    return votes_df.groupBy("anchor", "metric").agg(
        count("agrees").alias("n_checked"), count_if("agrees").alias("n_agreeing")
    )


def _fill_metrics_from_rules(pages_df: DataFrame, matches_df: DataFrame) -> DataFrame:
    """Return one row per page, filling each missing metric with the first match of the most reliable matching rule."""
    sort_key = struct(-col("n_agreeing") / col("n_checked"), "position", "text")
    best_matches = (
        F.min(when(col("metric") == name, sort_key))["text"] for name in RATIOS.fields
    )
    learned_df = matches_df.groupBy("page_id").agg(
        array(*best_matches).alias("learned")
    )
    metric_cols = {
        name: coalesce(name, col("learned")[i]) for i, name in enumerate(RATIOS.fields)
    }
    filled_df = (
        pages_df.drop("nodes", "cells")
        .distinct()
        .join(learned_df, "page_id", "left")
        .withColumns(metric_cols)
    )
    is_standard = col("n_found") > 0
    is_learned = count_non_null_metrics() > col("n_found")
    layout = (
        when(is_standard & is_learned, "mixed")
        .when(is_standard, "standard")
        .when(is_learned, "learned")
    )
    status_cols = layout.otherwise("unknown").alias(
        "layout"
    ), count_non_null_metrics().alias("n_found")
    return filled_df.select(
        "page_id", "target_date", "code", *RATIOS.fields, *status_cols, "fetched_at"
    )
