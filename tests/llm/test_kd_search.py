"""Tests for the sharded KD-tree search against a brute-force reference."""

import math
import random

import numpy as np
import pytest
from pyspark.sql.functions import col
from support import assert_same_rows

from panelwatch.llm import definitions, jobs
from panelwatch.llm.kd_search import KDTree, quantize, top_inner_products
from panelwatch.runtime import create_local_df

from .corpora import run_corpus_sql, with_clashing_columns


def make_vectors_df(spark, rows):
    return with_clashing_columns(
        create_local_df(spark, rows, "vec_id long, vector array<long>")
    )


def brute_force(queries, candidates, k):
    for query_id, query in queries:
        scores = (
            (min(sum(map(math.prod, zip(query, vector))), 2**63 - 1), vec_id)
            for vec_id, vector in candidates
        )
        hits = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(hits[:k], 1)
        )


@pytest.mark.parametrize("width", [2, 40])
def test_many_shards_and_blocks_match_brute_force(spark, width):
    rng = random.Random(width)
    rows = [
        (n, [3] * width if n % 3 == 0 else [rng.randint(-5, 5) for _ in range(width)])
        for n in range(900)
    ]
    neighbors_df = top_inner_products(
        make_vectors_df(spark, rows[::10]), make_vectors_df(spark, rows), 5, 100, 40, 8
    )
    assert sorted(neighbors_df.collect()) == list(brute_force(rows[::10], rows, 5))


def test_handles_edge_case_vectors_and_empty_input(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [4]),
        (3, [4]),
        (4, [2**40, 1, 9]),
        (5, [2**40, 0]),
        (6, [2**30 + 1, 1]),
    ]
    df = make_vectors_df(
        spark, [*valid_rows, (None, [9, 9]), (7, None), (8, [None, 9])]
    )
    queries = dict(valid_rows).items()
    assert sorted(top_inner_products(df, df, 9, 3, 2, 1).collect()) == list(
        brute_force(queries, valid_rows, 9)
    )
    assert (
        top_inner_products(df, df.limit(0)).isEmpty()
        and top_inner_products(df.limit(0), df).isEmpty()
    )


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    rows = [
        ([0.5, -0.001, 0.0039],),
        ([],),
        (None,),
        ([None],),
        ([1.0, math.nan],),
        ([-math.inf],),
    ]
    quantized_df = create_local_df(spark, rows, "embedding array<float>").select(
        quantize(col("embedding"))
    )
    assert [row[0] for row in quantized_df.collect()] == [
        [128, -1, 0],
        [],
        None,
        None,
        None,
        None,
    ]


def test_bounds_prune_most_leaves():
    points = np.random.default_rng(1).integers(-999, 999, (8_192, 3)).astype(float)
    random_tree, duplicates_tree = (
        KDTree(np.arange(8_192), vectors, 8)
        for vectors in (points, np.ones_like(points))
    )
    top_hits = random_tree.search(points[0], 0, 5)
    assert duplicates_tree.search(np.ones(3), 1, 3) == [(-3, 0), (-3, 2), (-3, 3)]
    assert (
        baseline_leaves := random_tree.leaves_opened
    ) < 30 and duplicates_tree.leaves_opened == 1
    assert (
        random_tree.search(points[0], 0, 5, bar=top_hits[0]) == []
        and random_tree.leaves_opened < 2 * baseline_leaves
    )


def test_job_matches_reference_sql(spark, large_sample):
    expected = run_corpus_sql(definitions.TOP_INNER_PRODUCTS_SQL, large_sample)
    assert_same_rows(jobs.nearest_embeddings(spark, large_sample).toArrow(), expected)
