"""Tests that every job with a reference SQL definition returns the same rows as that SQL."""

import inspect

import pytest
from support import add_prices, add_rows, assert_same_rows, make_records, run_sql

from panelwatch.cli import JOBS
from panelwatch.plans.definitions import list_sql_jobs, load_job_sql

DEFINITIONS = {job: load_job_sql(job) for job in list_sql_jobs()}


def needs_only_a_data_folder(job):
    parameters = inspect.signature(JOBS[job]).parameters.values()
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ] == ["spark", "data_dir"]


@pytest.mark.parametrize("folder", ["sample", "awkward"])
@pytest.mark.parametrize("job", DEFINITIONS)
def test_job_matches_reference_sql(spark, request, job, folder):
    data_dir = request.getfixturevalue(folder)
    expected = run_sql(DEFINITIONS[job], data_dir)
    assert expected.num_rows
    assert_same_rows(JOBS[job](spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("job", list(filter(needs_only_a_data_folder, JOBS)))
def test_job_handles_empty_tables(spark, empty, job):
    result = JOBS[job](spark, empty).toArrow()
    if job in DEFINITIONS:
        assert_same_rows(result, run_sql(DEFINITIONS[job], empty))
    else:
        assert result.num_rows == 0


def test_predictive_power_matches_reference_sql_across_buckets_ties_and_edge_cases(
    spark, data_dir
):
    # The quotes and their data quality issues are synthetic test data.
    constant_prices = {f"F{n}": [10 + n % 7] * 3 for n in range(40)}
    varying_prices = {f"M{n}": [10 + n, 30 - n % 11, 9 + n % 4] for n in range(30)}
    add_prices(
        data_dir,
        constant_prices
        | varying_prices
        | {"endless": [1e-300, 1e300, 0], "gap": [5, None, 6]},
    )
    restated_rows = [
        ("20250701", code, str(10 + n % 7), str(n % 5), "1")
        for n, code in enumerate([*constant_prices, *varying_prices])
    ]
    invalid_rows = [
        (None, "F0", "1", "1", "1"),
        ("20250701", None, "1", "1", "1"),
        ("20250702", "M1", None, "-", ""),
    ]
    add_rows(
        data_dir,
        nikkei_reports=make_records(
            "target_date code price per pbr",
            *restated_rows[::2],
            *invalid_rows,
            *invalid_rows,
        ),
    )
    expected = run_sql(DEFINITIONS["metric_predictive_power"], data_dir)
    assert expected.num_rows == 4 and expected["rank_correlation"].null_count == 1
    assert_same_rows(
        JOBS["metric_predictive_power"](spark, data_dir, slice_bits=3).toArrow(),
        expected,
    )
