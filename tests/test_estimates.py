"""Tests that approximate jobs stay within their stated error bounds of the exact results."""

import numpy as np
import pandas as pd
import pytest
from support import add_prices, add_rows, run_sql_with_ctes, collect_sorted_tuples

from panelwatch.catalog import PROVIDERS, SCORE_COLUMNS, TABLES
from panelwatch.plans import estimates
from panelwatch.plans.estimates.sketches import QUANTILES, estimate_distinct_stocks


@pytest.fixture(params=["large_sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["whole", "carved"])
def search_options(request, monkeypatch):
    """Limit the pivot count and optionally the cell size, so even the sample data is partitioned two levels deep."""
    monkeypatch.setattr("panelwatch.operators.neighbours._MAX_PIVOTS", 32)
    return {"cell_size": 30} if request.param == "carved" else {}


def test_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    query = (
        "SELECT metric, unnest([target_date[:6], 'all']) AS period, value FROM cells"
    )
    cells = run_sql_with_ctes(query, folder).to_pandas().dropna()
    groups = {
        key: np.sort(values)
        for key, values in cells.groupby(["metric", "period"]).value
    }
    rows = estimates.approx_metric_quantiles(spark, folder).collect()
    assert sorted((row.metric, row.period) for row in rows) == sorted(groups)
    for row in rows:
        values = groups[row.metric, row.period]
        assert row.n_values == len(values) and list(row[3:]) == sorted(row[3:])
        for name, quantile in QUANTILES.items():
            lower_rank, upper_rank = (
                values.searchsorted(row[name], side) for side in ("left", "right")
            )
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.005) * len(values) + 1
                and upper_rank >= (quantile - 0.005) * len(values) - 1
            )


def test_distinct_counts_are_within_five_percent(spark, folder, out_dir):
    union_sql = " UNION ALL ".join(
        f"SELECT '{t.name}' AS source, target_date, code FROM {t.name}" for t in TABLES
    )
    keys = (
        run_sql_with_ctes(
            f"FROM ({union_sql}) JOIN real_dates USING (target_date)", folder
        )
        .to_pandas(date_as_object=False)
        .dropna()
    )
    keys_by_source = dict(
        list(keys.assign(code=pd.factorize(keys.code)[0]).groupby("source"))
    )

    def get_codes_in_window(source, end_date, days):
        age_days = (
            pd.Timestamp(end_date) - keys_by_source[source].snapshot_day
        ).dt.days
        return keys_by_source[source].code[age_days.between(0, days - 1)]

    rows = estimates.approx_distinct_stocks(spark, folder, out_dir).collect()
    assert len(rows) == keys.groupby(["source", "target_date"]).ngroups
    for source, end_date, n_rows, *counts in rows:
        assert n_rows == len(get_codes_in_window(source, end_date, 1))
        expected = [
            get_codes_in_window(source, end_date, days).nunique()
            for days in (1, 28, 9_999)
        ]
        assert counts == pytest.approx(expected, rel=0.05, abs=2)
    sketches_df = spark.read.parquet(f"{out_dir}/code_sketches")
    for source, n_codes in estimate_distinct_stocks(
        sketches_df, "20250301-0430"
    ).collect():
        assert n_codes == pytest.approx(
            get_codes_in_window(source, "20250430", 61).nunique(), rel=0.05, abs=2
        )


def test_frequent_unparseable_values_approximate_exact_counts(spark, folder):
    result = estimates.approx_frequent_unreadable_cells(spark, folder).toPandas()
    for table in PROVIDERS:
        cells_sql = " UNION ALL ".join(
            f"SELECT {metric.column} AS raw, {metric.percent} AS is_percent FROM {table.name}"
            for metric in table.metrics
        )
        query = f"SELECT raw FROM ({cells_sql}) JOIN text_values USING (raw, is_percent) WHERE value IS NULL"
        exact_counts = run_sql_with_ctes(query, folder).to_pandas().raw.value_counts()
        frequencies = exact_counts / exact_counts.sum()
        reported = result[result.provider == table.name].set_index("raw")
        assert (
            set(frequencies[frequencies >= 0.01].index)
            <= set(reported.index)
            <= set(frequencies[frequencies >= 0.005].index)
        )
        assert (reported.n_unreadable == exact_counts.sum()).all()
        assert (
            (reported.est_count - exact_counts[reported.index]).abs()
            <= 0.005 * exact_counts.sum()
        ).all()


def test_finds_frequent_unparseable_values_in_long_tailed_data(spark, data_dir):
    heavy_hitters = {"-": 20_000, "": 1_000, " ": 700, "5%": 650}
    texts = [
        text
        for text, n in (heavy_hitters | {"n/a": 250, "12": 5_000, None: 5_000}).items()
        for _ in range(n)
    ]
    texts += [f"error {n}" for n in range(40_000)]
    np.random.default_rng(6).shuffle(texts)
    add_rows(data_dir, sbi_reports=[{"roe": "5%", "roa": "x"}])
    add_rows(data_dir, nikkei_reports=[{"price": text} for text in texts[:30_000]])
    add_rows(data_dir, nikkei_reports=[{"price": text} for text in texts[30_000:]])
    total = sum(heavy_hitters.values()) + 250 + 40_000
    assert collect_sorted_tuples(
        estimates.approx_frequent_unreadable_cells(spark, data_dir)
    ) == [
        *(
            (
                PROVIDERS[0].name,
                text,
                pytest.approx(heavy_hitters[text], abs=0.005 * total),
                total,
            )
            for text in sorted(heavy_hitters)
        ),
        (PROVIDERS[1].name, "x", 1, 1),
    ]


def test_similar_stock_search_has_high_recall(spark, folder, search_options):
    latest_snapshot = run_sql_with_ctes(
        "FROM numbers WHERE ordinal = (FROM newest)", folder
    ).to_pandas()
    stocks = latest_snapshot.set_index("code")[list(SCORE_COLUMNS)].dropna()
    scores = stocks.to_numpy()
    distances = np.array([np.linalg.norm(scores - row, axis=1) for row in scores])

    result = estimates.approx_similar_stocks(spark, folder, **search_options).toPandas()
    result = result.sort_values(["code", "distance", "peer_code"])
    stock_idx = stocks.index.get_indexer(result.code)
    peer_idx = stocks.index.get_indexer(result.peer_code)
    assert result.place.tolist() == [1, 2, 3, 4, 5] * len(stocks)
    assert (stock_idx != peer_idx).all() and not result.duplicated(
        ["code", "peer_code"]
    ).any()
    assert np.allclose(result.distance, distances[stock_idx, peer_idx])
    assert (result.distance <= np.sort(distances)[stock_idx, 5] + 1e-9).mean() >= 0.9


def test_comoving_stock_search_has_high_recall(spark, folder, search_options):
    returns = (
        run_sql_with_ctes("FROM price_returns", folder)
        .to_pandas()
        .pivot(index="code", columns="ordinal", values="price_return")
    )
    returns = returns[returns.count(axis=1) >= 26].clip(-0.2, 0.2)
    centred = returns.sub(returns.mean(axis=1), axis=0)
    unit_vectors = (
        centred.div(np.sqrt((centred**2).sum(axis=1)), axis=0).fillna(0).to_numpy()
    )
    similarities = unit_vectors @ unit_vectors.T - 2 * np.eye(len(unit_vectors))

    result = (
        estimates.approx_comoving_stocks(spark, folder, **search_options)
        .toPandas()
        .sort_values("code")
    )
    assert (
        result.code.tolist() == returns.index.tolist()
        and result.n_returns.tolist() == returns.count(axis=1).tolist()
    )
    paired = result.dropna()
    expected = similarities[
        returns.index.get_indexer(paired.code),
        returns.index.get_indexer(paired.partner_code),
    ]
    assert np.allclose(paired.similarity, expected) and (paired.similarity >= 0.8).all()
    max_similarity = similarities.max(axis=1)
    assert (result.similarity >= max_similarity - 0.02).sum() >= int(
        0.9 * (max_similarity >= 0.8).sum()
    )


def test_pairs_identical_series_but_not_constant_inverse_or_short_series(
    spark, data_dir
):
    returns = np.random.default_rng(8).uniform(-0.1, 0.1, 30)
    series = {
        "twin": returns,
        "copy": returns,
        "opposed": -returns,
        "flat": 0 * returns,
        "flat too": 0 * returns,
    }
    series |= {
        "soaring": 1 + returns,
        "soaring too": 1 + returns,
        "short": returns[:26],
    }
    add_prices(
        data_dir,
        {
            code: np.cumprod(1 + stock_returns).tolist()
            for code, stock_returns in series.items()
        },
    )
    rows = collect_sorted_tuples(estimates.approx_comoving_stocks(spark, data_dir))
    assert [row for row in rows if row[2]] == [
        ("copy", 29, "twin", 1.0),
        ("twin", 29, "copy", 1.0),
    ]
    assert {row[0] for row in rows} == series.keys() - {"short"}
