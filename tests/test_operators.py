"""Test the generic operators against brute-force results, including skewed keys and edge cases."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, least, lit, spark_partition_id
from support import collect_sorted_tuples

from panelwatch.operators.calendar import Calendar, DateSpan
from panelwatch.operators.components import connected_components
from panelwatch.operators.gather import (
    SKEW_THRESHOLD_ROWS,
    repartition_and_apply_by_date,
)
from panelwatch.operators.moments import grouped_moments, pairwise_correlations
from panelwatch.operators.neighbours import partition_into_cells, nearest_neighbours
from panelwatch.operators.panel import merge_sources
from panelwatch.operators.ranges import range_join
from panelwatch.operators.ranks import (
    count_values,
    exact_quantiles,
    running_totals,
    with_bands,
)
from panelwatch.operators.rows import current_rows
from panelwatch.operators.series import find_consecutive_runs
from panelwatch.operators.skew import (
    join_summary,
    merge_skewed_sources,
    salt_skewed_keys,
)
from panelwatch.runtime import create_local_df


@pytest.mark.parametrize(
    ("spec", "start", "end"),
    [
        ("20250728", "20250728", "20250728"),
        ("20250701-0731", "20250701", "20250731"),
        ("20241220-20250110", "20241220", "20250110"),
        ("20251220-0110", "20251220", "20250110"),
    ],
)
def test_date_spec_parses_to_inclusive_bounds(spec, start, end):
    assert DateSpan.of(spec) == DateSpan(start, end)


@pytest.mark.parametrize(
    "spec",
    [
        "2025-07-28",
        "20250230",
        "20250701-",
        "20250201-0229",
        "2025728",
        "２０２５０７２８",
        "",
    ],
)
def test_malformed_date_spec_is_rejected(spec):
    with pytest.raises(ValueError, match="date spec"):
        DateSpan.of(spec)


def test_calendar_selections():
    calendar = Calendar(("20250623", "20250630", "20250714", "20250804"))
    assert calendar.newest(2).dates == ("20250714", "20250804")
    assert calendar.newest(9) == calendar
    assert calendar.month_ends().dates == ("20250630", "20250714", "20250804")
    assert calendar.affected_by(["20250630", "20250707"]) == ["20250630", "20250714"]
    assert calendar.needed_for(["20250623", "20250804"]) == [
        "20250623",
        "20250714",
        "20250804",
    ]


def test_deduplication_keeps_latest_row_including_null_values(spark):
    rows = [
        (1, "d", "a", "10"),
        (3, "d", "a", None),
        (2, "d", "a", "20"),
        (4, None, "a", "30"),
        (5, "d", None, "40"),
    ]
    df = create_local_df(
        spark, rows, "row_id bigint, target_date string, code string, price string"
    )
    assert collect_sorted_tuples(current_rows(df)) == [(3, "d", "a", None)]


def test_runs_split_on_gaps_and_state_changes_with_null_safe_equality(spark):
    rng = random.Random(3)
    rows, expected = [], []
    for code in "ABCDE":
        states = {
            ordinal: rng.choice(["up", "up", "down", None, "absent"])
            for ordinal in range(1, 101)
        }
        for state, run in groupby(states, states.get):
            if state != "absent":
                ordinals = list(run)
                rows += [(code, state, ordinal) for ordinal in ordinals]
                expected.append((code, state, ordinals[0], ordinals[-1], len(ordinals)))
    rng.shuffle(rows)
    runs_df = find_consecutive_runs(
        create_local_df(spark, rows, "code string, state string, ordinal int"), "state"
    )
    assert Counter(collect_sorted_tuples(runs_df)) == Counter(expected)


class TestHeavyKeys:
    @pytest.fixture
    def frames(self, spark):
        key_counts = [
            {"tall": 300, "wide": 2, "cube": 6, "alone": 40, "plain": 1, None: 50},
            {"tall": 2, "wide": 60, "cube": 7, "unlisted": 90, None: 3},
            {"wide": 1, "cube": 6, "plain": 1},
        ]
        rows = (
            [(n, key, n) for key, count in source.items() for n in range(count)]
            for source in key_counts
        )
        return [
            create_local_df(spark, source, f"row_id int, key string, from_{n} int")
            for n, source in enumerate(rows)
        ]

    @pytest.mark.parametrize("rows_per_shard", [1, 20])
    def test_salted_merge_matches_unsalted_merge(self, frames, rows_per_shard):
        base_df, *provider_dfs = (df.drop("row_id") for df in frames)
        salted_df = merge_skewed_sources(
            frames[0], frames[1:], ["key"], rows_per_shard=rows_per_shard
        )
        assert collect_sorted_tuples(salted_df) == collect_sorted_tuples(
            merge_sources(base_df, provider_dfs, ["key"])
        )

    def test_salting_splits_skewed_key_without_replicating_unskewed_key(self, frames):
        base_df, _, forecasts_df = salt_skewed_keys(
            frames, ["key"], "row_id", rows_per_shard=20
        )
        shard_sizes = Counter(
            collect_sorted_tuples(base_df.where("key = 'tall'"), "shard")
        )
        assert shard_sizes.total() == 300 and max(shard_sizes.values()) < 25
        assert forecasts_df.where("key = 'plain'").count() == 1


def test_join_summary_allows_aqe_skew_join(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", False)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    df = session.range(0, 100_000, numPartitions=8).withColumn(
        "key", least("id", lit(2_000))
    )
    joined_df = (
        join_summary(df, df.groupBy("key").count(), ["key"])
        .groupBy("key")
        .agg(F.sum(col("id") % col("count")))
    )
    assert len(joined_df.collect()) == 2_001
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


class TestRanks:
    @pytest.fixture
    def groups(self):
        rng = random.Random(1)
        extremes = [
            -1e300,
            -5e-324,
            -0.0,
            0.0,
            5e-324,
            1.0,
            np.nextafter(1.0, 2).item(),
            1e300,
        ]
        return {
            "mixed": [rng.gauss(0, 1) * 10 ** rng.randint(-8, 8) for _ in range(600)]
            + [0.25] * 300,
            "extreme": extremes,
            "lone": [3.0],
            "equal": [0.1] * 6,
        }

    @pytest.fixture
    def rows(self, spark, groups):
        records = [
            (name, value)
            for name, values in groups.items()
            for value in (*values, None)
        ]
        return create_local_df(spark, records, "g string, x double").repartition(5)

    def test_ranks_count_smaller_values(self, rows, groups):
        ranked_df = running_totals(
            count_values(rows, ["g"], "x"), ["g"], ["x"], slice_bits=2
        )
        assert set(collect_sorted_tuples(ranked_df, "g x n n_before n_total")) == {
            (name, x, values.count(x), sum(other < x for other in values), len(values))
            for name, values in groups.items()
            for x in values
        }

    @pytest.mark.parametrize("slice_bits", [1, 15])
    def test_quantiles_interpolate_linearly(self, rows, groups, slice_bits):
        probabilities = {"low": 0.0, "tenth": 0.1, "half": 0.5, "q3": 0.75, "high": 1.0}
        quantiles = exact_quantiles(
            rows, ["g"], "x", probabilities, slice_bits
        ).collect()
        actual = {row.g: [row[name] for name in probabilities] for row in quantiles}
        assert actual == {
            name: pytest.approx(np.quantile(x, list(probabilities.values())))
            for name, x in groups.items()
        }

    def test_positions_are_consecutive_when_ties_span_slices(self, spark):
        rows = [("a", n % 2, f"{n:04d}") for n in range(900)] + [("b", 0, "only")]
        df = create_local_df(spark, rows, "g string, x int, code string").withColumn(
            "n", lit(1)
        )
        ranked_df = running_totals(df, ["g"], ["x", "code"], slice_bits=6)
        expected = [(*row, n, 900) for n, row in enumerate(sorted(rows[:-1]))] + [
            ("b", 0, "only", 0, 1)
        ]
        assert collect_sorted_tuples(ranked_df, "g x code n_before n_total") == expected

    def test_bands_preserve_value_order_and_shard_large_ties(self, spark):
        values = [0.0 if n % 3 else (n - 1000) * 1e-12 for n in range(3000)] + [
            float("inf")
        ]
        rows = [(1, str(n), x) for n, x in enumerate(values)] + [(2, "only", 5.0)]
        df = create_local_df(
            spark, rows, "ordinal int, code string, x double"
        ).repartition(5)
        banded_pdf = with_bands(df, "x", slice_bits=7).toPandas()
        assert (
            len(banded_pdf) == len(rows)
            and banded_pdf.groupby(["ordinal", "band", "shard"]).size().max() < 2 * 2**7
        )
        week_pdf = banded_pdf[banded_pdf.ordinal == 1].sort_values("x")
        assert (
            week_pdf.band.is_monotonic_increasing
            and week_pdf.groupby("x").band.nunique().max() == 1
        )
        assert all(
            band.x.nunique() == 1 or band.shard.nunique() == 1
            for _, band in week_pdf.groupby("band")
        )


class TestSettleByDate:
    @staticmethod
    def settled(df, rows_per_task):
        def count_by_key(subset_df):
            tagged_df = subset_df.withColumn("reader", spark_partition_id())
            return tagged_df.groupBy("target_date", "code").agg(
                F.count("*").alias("n"), count_distinct("reader").alias("n_readers")
            )

        return repartition_and_apply_by_date(
            df, count_by_key, df.groupBy("code").count(), rows_per_task
        )

    def test_splits_large_date_and_limits_dates_per_partition(self, spark):
        n_tasks = 4 * spark.sparkContext.defaultParallelism
        df = spark.range(n_tasks * 100).selectExpr(
            "string(least(id % 8, 4)) AS target_date", "string(id) AS code"
        )
        partitions = self.settled(df, 100).rdd.glom().collect()
        assert (
            sum(map(len, partitions)) == n_tasks * 100
            and max(map(len, partitions)) < 150
        )
        assert (
            sum(len({row.target_date for row in partition}) for partition in partitions)
            < n_tasks + 5
        )

    def test_aggregates_skewed_key_map_side_and_preserves_null_keys(self, spark):
        df = spark.range(3 * SKEW_THRESHOLD_ROWS, numPartitions=3).selectExpr(
            "if(id IN (0, 4), NULL, 'd') AS target_date",
            "if(id < 3, NULL, if(id = 3, 'A', 'HOT')) AS code",
        )
        assert collect_sorted_tuples(self.settled(df, SKEW_THRESHOLD_ROWS)) == [
            (None, None, 1, 1),
            (None, "HOT", 1, 1),
            ("d", None, 2, 1),
            ("d", "A", 1, 1),
            ("d", "HOT", 3 * SKEW_THRESHOLD_ROWS - 5, 3),
        ]


class TestJoinWithin:
    def test_matched_and_unmatched_rows_equal_brute_force(self, spark):
        rng = random.Random(9)
        left, right = (
            [
                (rng.choice("aaab" + unmatched_key), n, rng.randrange(60) ** 2)
                for n in range(400)
            ]
            for unmatched_key in "cd"
        )
        dfs = (
            create_local_df(spark, rows, f"k string, {n} int, at_{n} long")
            for rows, n in zip((left, right), "xy")
        )
        expected = [
            (x, y)
            for left_key, x, left_pos in left
            for y in [
                y
                for right_key, y, right_pos in right
                if right_key == left_key and abs(left_pos - right_pos) <= 99
            ]
            or [None]
        ]
        assert (
            collect_sorted_tuples(
                range_join(*dfs, ["k"], col("at_x"), col("at_y"), 99), "x y"
            )
            == expected
        )

    def test_skewed_key_avoids_cartesian_product(self, spark):
        left_df, right_df = (
            spark.range(100_000).select(lit("hot").alias("k"), col("id").alias(name))
            for name in "xy"
        )
        joined_df = range_join(
            left_df, right_df, ["k"], -col("x"), col("y") + 10**9, 10**9
        )
        assert collect_sorted_tuples(joined_df.groupBy("y").count()) == [
            (None, 99_999),
            (0, 1),
        ]


def test_connected_components_handle_long_chains_and_hubs(spark):
    chain = random.Random(2).sample(range(300), 300)
    hub_edges = [(999, n) for n in range(500, 700)]
    edges = [
        *zip(chain, chain[1:]),
        *hub_edges,
        (801, 800),
        (800, 801),
        (900, 900),
        (None, 5),
    ]
    expected = (
        [(n, 0) for n in range(1, 300)]
        + [(n, 500) for n in range(501, 700)]
        + [(801, 800), (999, 500)]
    )
    assert (
        collect_sorted_tuples(
            connected_components(create_local_df(spark, edges, "a int, b int"))
        )
        == expected
    )


class TestMoments:
    def test_correlations_handle_nulls_large_offsets_and_outliers(self, spark):
        rng = np.random.default_rng(3)
        base = rng.normal(size=25_000)
        pdf = pd.DataFrame(
            {"a": base, "b": base + rng.normal(size=base.size), "c": -base, "flat": 0.1}
        )
        pdf = pdf.mask(rng.random(pdf.shape) < 0.3).round(3)
        pdf.loc[0] = [1e13, None, 2.0, None]
        pdf.loc[1] = [None, None, None, 7.0]
        df = (
            spark.createDataFrame(pdf.assign(b=pdf.b + 1e9))
            .replace(float("nan"), None)
            .repartition(2)
        )
        for a, b, n_pairs, correlation, *_ in pairwise_correlations(
            df, list(pdf)
        ).collect():
            pairs_pdf = pdf[[a, b]].dropna()
            assert n_pairs == len(pairs_pdf)
            assert correlation == (
                None
                if b == "flat"
                else pytest.approx(pairs_pdf[a].corr(pairs_pdf[b]), abs=1e-7)
            )

    def test_extreme_value_affects_only_non_null_pairs_in_its_row(self, spark):
        rows = [(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 6.0, 5.0), (1e200, None, 1.0)]
        correlations_df = pairwise_correlations(
            create_local_df(spark, rows, "a double, b double, c double").coalesce(1),
            "abc",
        )
        assert collect_sorted_tuples(
            correlations_df, "metric_a metric_b n_pairs correlation"
        ) == [
            ("a", "b", 3, pytest.approx(1)),
            ("a", "c", 4, pytest.approx(-1)),
            ("b", "c", 3, None),
        ]

    def test_merged_moments_fit_regression_over_all_groups(self, spark):
        rows = [
            (n % 3, float(n), float(n * n % 7), 4 + 2.0 * n - 3 * (n * n % 7))
            for n in range(30)
        ]
        moments = grouped_moments(
            create_local_df(spark, rows, "g int, a double, b double, y double"),
            col("g"),
            "aby",
        )
        intercept, slopes = (moments[0] + moments[1] + moments[2]).least_squares()
        assert [intercept, *slopes] == pytest.approx([4, 2, -3])

    def test_least_squares_returns_none_for_collinear_or_constant_predictors(
        self, spark
    ):
        rows = [("tied", n / 10, 1 - n * 0.3, n % 4.0) for n in range(30)]
        rows += [("flat", n / 10, 0.1, n % 4.0) for n in range(30)]
        df = create_local_df(
            spark, rows, "g string, a double, b double, y double"
        ).repartition(3)
        moments = grouped_moments(df, col("g"), "aby")
        assert (
            moments["tied"].least_squares() is None
            and moments["flat"].least_squares() is None
        )


class TestNeighbours:
    @staticmethod
    def search(spark, vectors, k, **options):
        rows = [(str(n), vector.tolist()) for n, vector in enumerate(vectors)]
        points_df = create_local_df(spark, rows, "id string, vector array<double>")
        knn_pdf = (
            nearest_neighbours(points_df, k, **options)
            .toPandas()
            .astype({"id": int, "neighbour": int})
        )
        assert (knn_pdf.id != knn_pdf.neighbour).all()
        assert knn_pdf.groupby("id").neighbour.nunique().tolist() == [
            min(k, len(vectors) - 1)
        ] * len(vectors)
        assert np.allclose(
            knn_pdf.distance,
            np.linalg.norm(vectors[knn_pdf.id] - vectors[knn_pdf.neighbour], axis=1),
        )
        return knn_pdf

    @staticmethod
    def true_distances(vectors, k):
        return np.array(
            [
                np.partition(np.linalg.norm(vectors - vector, axis=1), k)[k]
                for vector in vectors
            ]
        )

    def test_recall_stays_high_with_duplicates_and_dense_cluster(self, spark):
        rng = np.random.default_rng(4)
        uniform_vectors = rng.integers(1, 11, (2_000, 11)).astype(float)
        vectors = np.vstack(
            [
                uniform_vectors,
                np.full((2_000, 11), 5.0),
                3 + rng.normal(0, 1e-3, (2_000, 11)),
                [[1e9] * 11],
            ]
        )
        knn_pdf = self.search(spark, vectors, 5, cell_size=256)
        hits = knn_pdf.distance <= self.true_distances(vectors, 5)[knn_pdf.id] * (
            1 + 1e-12
        )
        assert (hits.groupby(knn_pdf.id // 2_000).mean()[:3] >= 0.9).all()

    @pytest.mark.parametrize(
        ("n", "overlap", "cell_size"),
        [(6_000, 10, 256), (27_000, 8, 25)],
        ids=["once", "twice"],
    )
    def test_finds_correlated_pairs_in_noise_after_partitioning(
        self, spark, n, overlap, cell_size
    ):
        rng = np.random.default_rng(5)
        vectors = rng.normal(size=(n, 46))
        vectors[:300] = 0.82 * vectors[300:600] + 0.57 * vectors[:300]
        vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
        knn_pdf = self.search(spark, vectors, 1, overlap=overlap, cell_size=cell_size)
        correlated_pdf = knn_pdf[knn_pdf.id < 300]
        assert (correlated_pdf.neighbour == correlated_pdf.id + 300).mean() >= 0.95

    def test_replication_does_not_grow_with_partition_depth(self, spark, monkeypatch):
        monkeypatch.setattr("panelwatch.operators.neighbours._MAX_PIVOTS", 8)
        rows = [
            (str(n), vector.tolist())
            for n, vector in enumerate(np.random.default_rng(6).normal(size=(5_000, 8)))
        ]
        cells_pdf = partition_into_cells(
            create_local_df(spark, rows, "id string, vector array<double>"), 1, 3, 10
        ).toPandas()
        queries_pdf = cells_pdf[cells_pdf.seeks]
        assert (
            cells_pdf.depth.max() >= 3
            and queries_pdf.groupby("cell").size().max() <= 80
        )
        assert (
            queries_pdf.id.nunique() == 5_000
            and queries_pdf.groupby("id").size().max() == 6
        )

    @pytest.mark.parametrize(
        "vectors",
        [np.eye(300), np.arange(900.0).reshape(300, 3) * 1e-200],
        ids=["tied", "tiny"],
    )
    def test_partitioning_terminates_when_distances_are_nearly_equal(
        self, spark, vectors
    ):
        self.search(spark, vectors, 2, overlap=2, cell_size=128)

    def test_returns_all_other_points_when_k_exceeds_point_count(self, spark):
        knn_pdf = self.search(spark, np.array([[0.0], [0.0], [3.0]]), 5)
        assert knn_pdf.sort_values(["id", "place"]).neighbour.tolist() == [
            1,
            2,
            0,
            2,
            0,
            1,
        ]
