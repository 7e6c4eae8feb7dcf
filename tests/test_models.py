"""Tests for model-fitting jobs: parity with NumPy, holdout performance and data leakage."""

import json
import re
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from support import (
    SCHEMAS,
    add_rows,
    run_sql_with_ctes,
    make_page,
    make_records,
    collect_sorted_tuples,
)

from panelwatch.catalog import RATIOS, SCORE_COLUMNS, TABLES
from panelwatch.plans import market, models
from panelwatch.plans.market.valuation import VALUE_FACTORS


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_numbers(data_dir, condition="true"):
    return run_sql_with_ctes(f"FROM numbers WHERE {condition}", data_dir).to_pandas()


def newest(data_dir):
    return (
        query_numbers(data_dir, "ordinal = (FROM newest)")
        .set_index("code")
        .sort_index()
    )


def to_pandas_by_code(df):
    return df.toPandas().set_index("code").sort_index()


def read_summary(out_dir):
    return json.loads(Path(out_dir, "summary.json").read_text())


def copy_history_with_change(source_dir, target_dir, table, replace_expr):
    """Copy the history tables, replacing one column of `table` using `replace_expr`."""
    queries = {spec.name: f"FROM {spec.name}" for spec in TABLES}
    queries[table] = f"SELECT * REPLACE ({replace_expr}) FROM {table}"
    return add_rows(
        target_dir,
        **{
            name: run_sql_with_ctes(query, source_dir).cast(SCHEMAS[name])
            for name, query in queries.items()
        },
    )


def test_fair_values_match_weekly_least_squares_fit(spark, folder):
    rows = query_numbers(
        folder,
        " AND ".join(
            ["pbr > 0", *(f"{name} BETWEEN -1 AND 1" for name in VALUE_FACTORS)]
        ),
    )
    expected = []
    for date, week in rows.groupby("target_date"):
        design_matrix = np.column_stack([week[list(VALUE_FACTORS)], np.ones(len(week))])
        weights, _, rank, _ = np.linalg.lstsq(design_matrix, np.log(week.pbr))
        if len(week) >= 10 and rank == 4:
            fitted = zip(week.code, week.pbr, np.exp(design_matrix @ weights))
            expected += [
                (date, code, pbr, fair_pbr, pbr / fair_pbr, len(week))
                for code, pbr, fair_pbr in fitted
            ]
    assert expected and collect_sorted_tuples(
        market.fair_value_residuals(spark, folder)
    ) == list(map(pytest.approx, sorted(expected)))


def test_principal_components_match_numpy_svd(spark, folder):
    scores = query_numbers(folder)[list(SCORE_COLUMNS)].dropna()
    _, singular_values, components = np.linalg.svd(
        scores - scores.mean(), full_matrices=False
    )
    rows = models.score_components(spark, folder).collect()
    assert len(rows) == 33
    for component_number, metric, *actual in rows:
        component = components[component_number - 1]
        variance = singular_values[component_number - 1] ** 2 / (len(scores) - 1)
        loading = component[SCORE_COLUMNS.index(metric)] * np.sign(
            max(component, key=abs)
        )
        assert actual == pytest.approx(
            [loading, variance, variance / scores.var().sum()], abs=1e-9
        )


def test_variance_overflow_raises_instead_of_treating_score_as_constant(
    spark, data_dir
):
    keys = [{"target_date": "20250804", "code": code} for code in "123"]
    scores = [key | dict.fromkeys(SCORE_COLUMNS, key["code"]) for key in keys]
    add_rows(
        data_dir,
        consensus_url=keys,
        moneyworld_reports=[*scores, scores[0] | {"risk": "1e200"}],
    )
    with pytest.raises(ValueError, match="variance of risk overflows"):
        models.score_components(spark, data_dir)


class TestStyles:
    def test_reports_non_convergence_at_iteration_limit(self, spark, sample, out_dir):
        models.cluster_score_profiles(spark, sample, out_dir, styles=14, max_passes=1)
        assert read_summary(out_dir) == {"n_passes": 1, "settled": False}

    def test_clustering_converges_with_low_inertia(self, spark, large_sample, out_dir):
        scores = newest(large_sample)[list(SCORE_COLUMNS)].dropna()
        result = to_pandas_by_code(
            models.cluster_score_profiles(spark, large_sample, out_dir)
        )
        centroids = scores.groupby(result.cluster_id).mean()
        distances = np.linalg.norm(
            scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
        )
        assert result.index.equals(scores.index) and centroids.index.tolist() == list(
            range(6)
        )
        assert np.allclose(
            result.distance, distances[np.arange(len(result)), result.cluster_id]
        )
        assert (
            result.cluster_size
            == result.groupby("cluster_id").distance.transform("size")
        ).all()
        assert (
            distances.argmin(axis=1) == result.cluster_id
        ).mean() >= 0.98 and read_summary(out_dir)["settled"]
        assert (result.distance**2).sum() <= 0.3 * (
            (scores - scores.mean()) ** 2
        ).to_numpy().sum()
        assert np.allclose(
            [
                row[2:]
                for row in collect_sorted_tuples(
                    spark.read.parquet(f"{out_dir}/style_means")
                )
            ],
            centroids,
        )

    def test_identical_scores_yield_one_cluster_and_no_principal_components(
        self, spark, data_dir
    ):
        keys = [{"target_date": "20250804", "code": code} for code in "ABC"]
        add_rows(
            data_dir,
            consensus_url=keys,
            moneyworld_reports=[
                key | dict.fromkeys(SCORE_COLUMNS, "5") for key in keys
            ],
        )
        assert collect_sorted_tuples(
            models.cluster_score_profiles(spark, data_dir)
        ) == [(code, 0, 3, 0.0) for code in "ABC"]
        assert models.score_components(spark, data_dir).isEmpty()


class TestRatings:
    def test_rmse_is_well_below_rating_stddev(self, spark, sample, out_dir):
        result = to_pandas_by_code(
            models.estimate_missing_ratings(spark, sample, out_dir)
        )
        rmse = np.sqrt(((result.estimate - result.rating) ** 2).mean())
        assert rmse <= 0.6 * result.rating.std() and read_summary(out_dir)[
            "rmse"
        ] == pytest.approx(rmse)

    def test_estimates_every_scored_stock_without_target_leakage(
        self, spark, awkward, data_dir
    ):
        result = to_pandas_by_code(models.estimate_missing_ratings(spark, awkward))
        assert result.rating.equals(
            newest(awkward).dropna(subset=list(SCORE_COLUMNS), how="all").rating
        )
        assert result.estimate.between(1, 5).all()
        copy_history_with_change(
            awkward,
            data_dir,
            "moneyworld_reports",
            "if(code = '0003', '1', rating) AS rating",
        )
        estimate_diff = (
            to_pandas_by_code(models.estimate_missing_ratings(spark, data_dir)).estimate
            - result.estimate
        ).abs()
        assert estimate_diff["0003"] < 1e-12 and estimate_diff.max() > 0.01


class TestSectors:
    def test_holdout_accuracy_exceeds_majority_class_baseline(
        self, spark, sample, out_dir
    ):
        result = to_pandas_by_code(
            models.infer_missing_sectors(spark, sample, out_dir)
        ).dropna()
        accuracy = (result.known_sector == result.predicted_sector).mean()
        assert accuracy >= 0.4 and read_summary(out_dir)["accuracy"] == pytest.approx(
            accuracy
        )

    def test_every_stock_with_ratios_gets_a_known_sector(self, spark, folder):
        query = f"""
            SELECT code, arg_max(sector, ordinal) FILTER (sector <> '') AS sector FROM numbers
            GROUP BY code HAVING count(coalesce({", ".join(RATIOS.metric_names)})) > 0
        """
        sector_by_code = {
            row["code"]: row["sector"]
            for row in run_sql_with_ctes(query, folder).to_pylist()
        }
        rows = collect_sorted_tuples(models.infer_missing_sectors(spark, folder))
        assert [row[:2] for row in rows] == sorted(sector_by_code.items())
        assert {row[2] for row in rows} <= set(sector_by_code.values()) - {None}

    def test_predicts_sectors_without_target_leakage(self, spark, data_dir):
        keys = [{"target_date": "20250804", "code": code} for code in "ABCDEFGH"]
        ratios = [key | {"roe": "5%"} for key in keys]
        add_rows(
            data_dir,
            consensus_url=keys,
            sbi_reports=ratios,
            nikkei_reports=[keys[0] | {"sector": "食品"}],
        )
        assert (
            to_pandas_by_code(
                models.infer_missing_sectors(spark, data_dir)
            ).predicted_sector.tolist()
            == [None] + ["食品"] * 7
        )
        add_rows(data_dir, nikkei_reports=[keys[1] | {"sector": "銀行"}])
        assert collect_sorted_tuples(models.infer_missing_sectors(spark, data_dir))[
            :2
        ] == [("A", "食品", "銀行"), ("B", "銀行", "食品")]


class TestPriceDirection:
    def test_holdout_auc_exceeds_chance_and_saved_model_reproduces_predictions(
        self, spark, sample, out_dir
    ):
        predictions_df = models.predict_price_direction(spark, sample, out_dir)
        labelled = predictions_df.dropna().toPandas()
        n_positives = labelled.went_up.sum()
        auc = (
            labelled.p_up.rank()[labelled.went_up].mean() - (n_positives + 1) / 2
        ) / (len(labelled) - n_positives)
        assert auc >= 0.55 and read_summary(out_dir)["auc"] == pytest.approx(
            auc, abs=0.005
        )
        scored_df = models.score_price_direction(
            spark, sample, f"{out_dir}/price_direction_model", "20250501"
        )
        assert collect_sorted_tuples(scored_df) == collect_sorted_tuples(predictions_df)

    def test_scores_every_holdout_row_without_lookahead_bias(
        self, spark, folder, data_dir
    ):
        query = """
            SELECT panel.code, panel.target_date, price_return > 0 AS went_up
            FROM panel LEFT JOIN price_returns later ON later.code = panel.code AND later.prev_date = panel.target_date
            WHERE panel.target_date >= '20250501' ORDER BY ALL
        """
        rows = collect_sorted_tuples(
            models.predict_price_direction(spark, folder),
            "code target_date went_up p_up",
        )
        assert [row[:3] for row in rows] == [
            tuple(row.values()) for row in run_sql_with_ctes(query, folder).to_pylist()
        ]
        assert all(0 <= row[3] <= 1 for row in rows)

        copy_history_with_change(
            folder,
            data_dir,
            "nikkei_reports",
            "if(target_date > '20250512', '1', price) AS price",
        )
        rerun_rows = collect_sorted_tuples(
            models.predict_price_direction(spark, data_dir).where(
                "target_date = '20250512'"
            ),
            "code p_up",
        )
        assert rerun_rows == [
            (row[0], pytest.approx(row[3])) for row in rows if row[1] == "20250512"
        ]

    def test_returns_probabilities_for_single_class_training_data(
        self, spark, data_dir
    ):
        keys = [
            {"target_date": week, "code": "A"}
            for week in ("20250414", "20250421", "20250428", "20250512")
        ]
        add_rows(
            data_dir,
            consensus_url=keys,
            nikkei_reports=[key | {"price": p} for key, p in zip(keys, "2341")],
        )
        assert collect_sorted_tuples(
            models.predict_price_direction(spark, data_dir)
        ) == [("A", "20250512", 1.0, None)]


class TestSplits:
    @staticmethod
    def adjusted(spark, data_dir, series):
        rows = [
            (f"2025070{day}", code, str(price), str(pbr))
            for code, prices_and_pbrs in series.items()
            for day, (price, pbr) in enumerate(zip(*prices_and_pbrs), 1)
        ]
        listings = make_records("target_date code", *(row[:2] for row in rows))
        add_rows(
            data_dir,
            consensus_url=listings,
            nikkei_reports=make_records("target_date code price pbr", *rows),
        )
        return models.split_adjusted_prices(spark, data_dir)

    def test_detects_simple_fraction_splits_using_nearest_non_null_pbr(
        self, spark, data_dir
    ):
        constant_pbr = [1.0] * 6
        series = {
            "blank crash": ([100] * 3 + [60] * 3, [1.0, 1.0, 1.0, None, 0.6, 0.6]),
            "crash and split": (
                [100, 100, 60, 30, 30, 30],
                [1.0, 1.0, None, None, 0.6, 0.6],
            ),
            "large": ([1200] * 3 + [100] * 3, constant_pbr),
            "no ratios": ([100] * 3 + [50] * 3, [None] * 6),
            "second row": ([200] + [100] * 5, constant_pbr),
            "small": ([120] * 3 + [100] * 3, constant_pbr),
        }
        result_df = self.adjusted(spark, data_dir, series)
        assert collect_sorted_tuples(
            result_df.dropna(how="all", subset=["event", "direction"]),
            "code event split_ratio direction",
        ) == [
            ("blank crash", None, None, "down"),
            ("crash and split", None, None, "down"),
            ("crash and split", "split", 2.0, None),
            ("large", "split", 12.0, None),
            ("no ratios", "unconfirmed", None, "down"),
            ("second row", "split", 2.0, None),
            ("small", "split", 1.2, None),
        ]
        first_prices = dict(
            collect_sorted_tuples(
                result_df.where("target_date = '20250701'"), "code adjusted_price"
            )
        )
        assert first_prices == pytest.approx(
            dict.fromkeys(series, 100) | {"crash and split": 50}
        )

    def test_distinguishes_splits_from_crashes_and_price_errors(self, spark, data_dir):
        constant_pbr = [1.0] * 8
        series = {
            "split twice": (
                [600, 600, 600, 303, 300, 300, 100, 100],
                [1.0, 1.0, 1.0, 1.01, 1.0, 1.0, None, 1.0],
            ),
            "merged": ([10, 10, 10, None, 99, 100, 100, 100], constant_pbr),
            "crashed": ([100] * 4 + [50] * 4, [1.0] * 4 + [0.5] * 4),
            "misread": ([100, 100, 100, 1000, 1000, 100, 100, 100], constant_pbr),
            "just jumped": ([100] * 7 + [50], constant_pbr),
        }
        result_df = self.adjusted(spark, data_dir, series)
        assert collect_sorted_tuples(
            result_df.dropna(subset="event"),
            "code target_date event split_ratio direction",
        ) == [
            ("just jumped", "20250708", "unconfirmed", None, None),
            ("merged", "20250705", "reverse_split", 0.1, None),
            ("misread", "20250704", "misread", None, None),
            ("misread", "20250705", "misread", None, None),
            ("split twice", "20250704", "split", 2.0, "up"),
            ("split twice", "20250707", "split", 3.0, None),
        ]
        first_prices = dict(
            collect_sorted_tuples(
                result_df.where("target_date = '20250701'"), "code adjusted_price"
            )
        )
        assert first_prices == dict.fromkeys(series, 100.0)

    def test_split_adjustment_removes_nearly_all_outlier_returns(
        self, spark, large_sample
    ):
        n_outliers = run_sql_with_ctes(
            "FROM price_returns ANTI JOIN plausible_returns USING (code, ordinal)",
            large_sample,
        ).num_rows
        adjusted = models.split_adjusted_prices(spark, large_sample).toPandas()
        returns = (adjusted.adjusted_price / adjusted.prev_adjusted_price - 1).dropna()
        assert (
            n_outliers > 100
            and (~returns.between(-0.4, 0.6)).sum() <= 0.02 * n_outliers
        )
        assert adjusted.event.notna().sum() <= n_outliers


class TestPageRules:
    def test_learns_relabelled_and_unlabelled_layouts_from_historical_values(
        self, spark, data_dir, out_dir
    ):
        existing_records = [
            {
                "target_date": "20250804",
                "code": str(n),
                "roe": f"{n}.5%",
                "roa": f"{n}.25%",
            }
            for n in range(12)
        ]

        def make_redesigned_html(n):
            # Stock 0 has changed values, and stocks 12 and above have no history.
            roe, roa = ("7.7%", "-") if n == 0 else (f"{n}.50%", f"{n}.25%")
            if n % 2:
                return f'<p>{n}</p><i class="a">{roa}</i><!-- <i class="e">1%</i> --><i class="e">{roe}</i>'
            return f"<b>業種平均</b><u>3.5%</u><b>自己資本利益率</b> <u>{roe}</u><b>総資産利益率</b><u>{roa}&nbsp;</u>"

        pages = [
            make_page("20250908", str(n), "2025-09-08", make_redesigned_html(n))
            for n in range(14)
        ]
        other_bodies = [
            "<th>ROE</th><td>9%</td>",
            "<p>busy</p>",
            None,
            "<b>自己資本利益率</b><u>12",
        ]
        pages += [
            make_page("20250908", "3", "2025-09-09", html) for html in other_bodies
        ]
        add_rows(
            data_dir,
            sbi_reports=existing_records,
            sbi_pages=[*pages, pages[0] | {"page_id": 1}],
        )

        rows = collect_sorted_tuples(
            models.relearn_page_extraction(spark, data_dir, out_dir),
            "page_id roe roa layout n_found",
        )
        assert [row[1:] for row in rows] == [
            ("7.7%", "-", "learned", 2),
            *((f"{n}.50%", f"{n}.25%", "learned", 2) for n in range(1, 14)),
            ("9%", None, "standard", 1),
            *[(None, None, "unknown", 0)] * 3,
        ]

    def test_recovers_moved_metrics_after_partial_redesign(self, spark, data_dir):
        existing_records = [
            {
                "target_date": "20250804",
                "code": str(n),
                "roe": f"{n}.5%",
                "roa": f"{n}.25%",
            }
            for n in range(12)
        ]
        html = "<table><tr><th>ROE</th><td>{0}.5%</td></tr></table><dl><dt>ROA</dt><dd>{0}.25%</dd></dl>"
        pages = [
            make_page("20250908", str(n), "2025-09-08", html.format(n))
            for n in range(12)
        ]
        result_df = models.relearn_page_extraction(
            spark, add_rows(data_dir, sbi_reports=existing_records, sbi_pages=pages)
        )
        assert collect_sorted_tuples(result_df, "page_id roe roa layout") == [
            (n + 1, f"{n}.5%", f"{n}.25%", "mixed") for n in range(12)
        ]

    def test_relabelled_tile_and_grid_extraction_matches_reference_regex(
        self, spark, sample
    ):
        # Each ratio's locator in the three sample layouts: new label, tile CSS class and grid column.
        labels = [
            "売上の伸び",
            "利益の伸び",
            "利ざや",
            "ROE",
            "ROA",
            "資本の厚み",
            "還元の割合",
        ]
        locators = zip(
            RATIOS.fields,
            labels,
            ["q7", "c2", "x4", "m9", "m3", "b8", "t5"],
            [4, 8, 7, 6, 1, 2, 5],
        )
        pages = run_sql_with_ctes(
            "SELECT DISTINCT page_id, html FROM redesigned_pages WHERE http_status = 200",
            sample,
        ).to_pylist()
        rows_by_page_id = {
            row["page_id"]: row
            for row in models.extract_redesigned_pages(spark, sample)
            .toArrow()
            .to_pylist()
        }
        assert len(rows_by_page_id) == len(pages) > 500
        for name, label, tile_class, column in locators:
            grid_pattern = rf'"own">\s*(?:<td>[^<]*</td>\s*){{{column - 1}}}<td>'
            prefix_pattern = rf'>{label}</\w+>\s*<(?:em|td)>|<li class="{tile_class}">|{grid_pattern}'
            for row in pages:
                cell_match = re.search(
                    f"(?:{prefix_pattern})([^<]*)<",
                    re.sub("(?s)<!--.*?(-->|$)", "", row["html"]),
                )
                assert rows_by_page_id[row["page_id"]][name] == (
                    cell_match and cell_match[1].replace("&nbsp;", " ").strip() or None
                ), row

    def test_sample_redesign_extraction_matches_reference_regex(self, spark, sample):
        pages = run_sql_with_ctes(
            "FROM fetches WHERE http_status = 200 AND html LIKE '%<dl>%'", sample
        ).to_pylist()
        result = (
            models.relearn_page_extraction(spark, sample)
            .toPandas()
            .set_index("page_id")
        )
        assert len(pages) > 50
        for row in pages:
            html = re.sub("<!--.*?(-->|$)", "", row["html"])
            for metric in RATIOS.metrics:
                cell_match = re.search(f"<dt>{metric.label}</dt><dd>([^<]*)<", html)
                actual = result.at[row["page_id"], metric.column]
                assert (None if pd.isna(actual) else actual) == (
                    cell_match and cell_match[1].strip() or None
                )
