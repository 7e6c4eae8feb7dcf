"""Tests for importance resampling: held-out accuracy, sampling distribution and the exact top-k threshold."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from panelwatch.llm import importance, jobs
from panelwatch.runtime import create_local_df
from panelwatch.sources.tables import read_table

from .corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    row_multiset,
    collect_dicts,
    make_documents_df,
    read_sample_rows,
)


def test_quality_selection_is_accurate_on_held_out_documents(spark, large_sample):
    docs, labels = (
        read_table(spark, large_sample, table)
        for table in (jobs.DOCUMENTS, jobs.LABELS)
    )
    predictions = dict(
        importance.select_quality(docs, labels.filter("doc_id % 2 = 0"))
        .select("doc_id", "kept")
        .collect()
    )
    label_rows = read_sample_rows(large_sample, "labels", "doc_id quality")
    confusion = Counter(
        (quality, predictions[doc_id]) for doc_id, quality in label_rows if doc_id % 2
    )
    assert (
        confusion[1, False] <= 0.005 * confusion[1, True]
        and confusion[0, True] <= 0.02 * confusion[0, False]
    )


def test_quality_sample_job_matches_labels(spark, sample):
    predictions = dict(
        jobs.quality_sample(spark, sample).select("doc_id", "kept").collect()
    )
    labels = read_sample_rows(sample, "labels", "doc_id quality")
    assert len(predictions) == len(read_sample_rows(sample))
    assert sum(
        predictions[doc_id] == quality for doc_id, quality in labels
    ) >= 0.99 * len(labels)


def test_resample_follows_weights_regardless_of_partitioning(spark):
    rows = [(doc_id, "rare" if doc_id % 2 else "common") for doc_id in range(40_000)]
    log_ratios = np.zeros(importance.N_BUCKETS)
    log_ratios[importance.hashed_features(pa.array(["common"]))[0]] = math.log(3)
    samples = (
        importance.resample(make_documents_df(spark, rows, n), log_ratios, 1_000)
        for n in (1, 5)
    )
    single_partition, multi_partition = (
        row_multiset(collect_dicts(df), "doc_id text") for df in samples
    )
    assert single_partition == multi_partition and single_partition.total() == 1_000
    assert sum(text == "common" for _, text in single_partition) == pytest.approx(
        750, abs=45
    )


def test_log_ratios_match_smoothed_target_and_source_frequencies(spark):
    docs = make_documents_df(
        spark,
        [*((n, "good") for n in range(100)), *((n, "bad") for n in range(100, 400))],
    )
    log_ratios = importance.fit_log_ratios(docs, docs.filter("doc_id < 100"))
    buckets, _ = importance.hashed_features(pa.array(["good", "bad", "unseen"]))
    assert np.exp(log_ratios[buckets]) == pytest.approx(
        [(100 + 5) / (25 + 5), 5 / (75 + 5), 1]
    )


def test_kth_largest_is_exact_with_outliers_and_ties(spark):
    rng = random.Random(2)
    values = [rng.random() for _ in range(2_000)] + [1e9, -1e9] + [0.5] * 1_000
    df = create_local_df(spark, zip(values), "value double")
    sorted_values = sorted(values, reverse=True)
    actual = [
        importance.kth_largest(df, "value", k) for k in (0, 1, 700, 1_500, 3_002, 3_003)
    ]
    assert actual == [math.inf, 1e9, sorted_values[699], 0.5, -1e9, -math.inf]


def test_handles_edge_case_rows_and_labels(spark, odd_docs, no_docs):
    def make_labels(*rows):
        return create_local_df(spark, rows, "doc_id long, quality int")

    rows = collect_dicts(
        importance.select_quality(
            odd_docs,
            make_labels((8, 1), (8, 1), (10, 1), (10, 0), (None, 0), (5, None)),
        )
    )
    assert row_multiset(rows, "doc_id text") == Counter(EDGE_CASE_ROWS)
    assert [row["doc_id"] for row in rows if not row["kept"]] == [10]
    assert {row["log_weight"] for row in rows if not row["text"]} == {0}
    assert_extra_columns_preserved(rows)
    for insufficient_labels in (
        make_labels(),
        make_labels((8, 1)),
        make_labels((10, 0)),
    ):
        assert all(
            row["kept"]
            for row in collect_dicts(
                importance.select_quality(odd_docs, insufficient_labels).select("kept")
            )
        )
    assert collect_dicts(importance.select_quality(no_docs, make_labels((8, 1)))) == []
