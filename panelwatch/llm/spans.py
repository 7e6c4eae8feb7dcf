"""Merge and remove spans of words or lines that are duplicated from an earlier document.

A span is a row of ``holder``, ``doc_id``, ``start``, ``end`` (exclusive) and ``source_id``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from panelwatch.llm.arrays import run_start_mask
from panelwatch.llm.frames import join_lookup, map_chunks, text_or_empty

# Takes a text and its sorted spans, and returns the text with those spans removed.
SpanRemover = Callable[[str, list[tuple[int, int]]], str]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``holder``, ``doc_id`` and ``text``, dropping documents with a null id as they cannot be ordered.

    ``holder`` is a hash key that distinguishes different texts with the same id.
    """
    return docs.select(_doc_key(), _doc_id(), text_or_empty().alias("text")).filter(
        col("doc_id").isNotNull()
    )


def build_span_table(
    doc_keys: np.ndarray,
    doc_ids: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    source_ids: np.ndarray,
) -> pa.Table:
    """Build a table of one task's spans, pre-merged as in :func:`merge_spans` to reduce its output rows."""
    order = np.lexsort((starts, doc_ids, doc_keys))
    # Offset each document past the previous one so that a single running maximum works for all of them.
    shift = np.cumsum(run_start_mask(doc_keys[order], doc_ids[order])) * (
        ends.max(initial=0) + 1
    )
    prev_max_end = np.maximum.accumulate(np.append(-1, ends[order] + shift))
    runs = np.flatnonzero(starts[order] + shift > prev_max_end[:-1])
    first = order[runs]
    merged = {
        "end": np.maximum.reduceat(ends[order], runs),
        "source_id": np.minimum.reduceat(source_ids[order], runs),
    }
    return pa.table(
        {"holder": doc_keys[first], "doc_id": doc_ids[first], "start": starts[first]}
        | merged
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans within each document, keeping the minimum ``source_id``."""
    doc_window = Window.partitionBy("holder", "doc_id").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn("after_gap", col("start") > prev_max_end)
    runs = flagged.withColumn("run", count_if("after_gap").over(doc_window)).groupBy(
        "holder", "doc_id", "run"
    )
    merged = runs.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source_id").alias("source_id"),
    )
    return merged.drop("run")


def remove_spans(docs: DataFrame, spans: DataFrame, remover: SpanRemover) -> DataFrame:
    """Remove merged spans from ``text``, recording them in ``removed`` and their total length in ``n_removed``.

    Only texts with spans are sent to Python. All others, including nulls, are unchanged.
    """
    sorted_spans = sort_array(collect_list(struct("start", "end", "source_id")))
    spans_by_doc = spans.groupBy("holder", "doc_id").agg(sorted_spans.alias("spans"))
    span_lookup = spans_by_doc.select(concat_ws(" ", "holder", "doc_id"), "spans")
    joined, spans_col = join_lookup(
        docs, concat_ws(" ", _doc_key(), _doc_id()), span_lookup
    )
    removed = coalesce(col(spans_col), array())

    def remove_chunk_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        bounds = (
            [(span["start"], span["end"]) for span in doc_spans]
            for doc_spans in span_lists.to_pylist()
        )
        return pa.array(
            [
                text and remover(text, doc_spans)
                for text, doc_spans in zip(texts.to_pylist(), bounds)
            ],
            pa.string(),
        )

    cleaned_text = map_chunks(
        remove_chunk_spans,
        "string",
        when(col(spans_col).isNotNull(), text_or_empty()),
        removed,
    )
    n_removed = aggregate(
        removed,
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    result = joined.withColumns(
        {
            "text": coalesce(cleaned_text, "text"),
            "n_removed": n_removed,
            "removed": removed,
        }
    )
    return result.drop(spans_col)


def _doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def _doc_key() -> Column:
    return xxhash64("doc_id", "text").alias("holder")
