"""Test that sketches, samples and regression fits are within tolerance of the exact results."""

import math

import numpy as np
import pytest

from tests.brute_force import group_by_key
from tests.helpers import assert_same_rows
from vaxlake.analysis.people import estimate_people_per_vaccine
from vaxlake.cleaning.indicators import INDICATORS
from vaxlake.queries import people, statistics
from vaxlake.queries.inputs import Inputs


@pytest.fixture(scope="module")
def records(spark, data_dir):
    columns = "record_id mun_code state_id ano mes vaccine doses patient_id".split()
    return Inputs(spark, data_dir).records().select(columns).collect()


def filter_patient_records(records):
    return [row for row in records if row.doses > 0 and row.patient_id is not None]


def assert_estimate_within_tolerance(estimate, group):
    exact_count = len({row.patient_id for row in group})
    assert estimate.n_records == len(group)
    assert abs(estimate.people - exact_count) <= max(2, 0.05 * exact_count)


def test_people_per_vaccine(spark, data_dir, records):
    groups = group_by_key(
        filter_patient_records(records),
        lambda row: (row.state_id, row.ano, row.vaccine),
    )
    for estimate in people.approx_people_vaccinated(spark, data_dir).collect():
        assert_estimate_within_tolerance(estimate, groups.pop(estimate[:3]))
    assert not groups


def test_people_estimate_for_high_cardinality_group(spark):
    columns = "1 state_id", "1 ano", "'A' vaccine", "1 doses", "id % 700000 patient_id"
    estimate = estimate_people_per_vaccine(
        spark.range(2_000_000).selectExpr(*columns)
    ).first()
    assert estimate.people == pytest.approx(700_000, rel=0.02)


def test_people_per_rolling_year(spark, data_dir, records):
    by_month = dict(
        group_by_key(
            filter_patient_records(records),
            lambda row: (row.state_id, row.ano * 12 + row.mes),
        )
    )
    estimates = people.approx_people_rolling_year(spark, data_dir).collect()
    assert sorted(
        (row.state_id, row.ano * 12 + row.mes) for row in estimates
    ) == sorted(by_month)
    for estimate in estimates:
        window = [
            (estimate.state_id, estimate.ano * 12 + estimate.mes - lag)
            for lag in range(12)
        ]
        assert_estimate_within_tolerance(
            estimate, [row for month in window for row in by_month.get(month, [])]
        )


def test_approximate_iqr_fences(spark, data_dir, expected):
    rows = [
        row
        for row in expected.stated("coverage_by_vaccine")
        if row["coverage"] is not None
    ]
    groups = group_by_key(rows, lambda row: (row["ano"], row["vaccine"]))
    for fences in statistics.approx_coverage_fences(spark, data_dir).collect():
        values = sorted(row["coverage"] for row in groups.pop(fences[:2]))
        n, margin = len(values), 1.5 * (fences.q3 - fences.q1)
        for quartile, p in ((fences.q1, 0.25), (fences.q3, 0.75)):
            assert quartile in [
                v for i, v in enumerate(values, 1) if abs(i - p * n) <= 0.01 * n + 1
            ]
        bounds = fences.q1 - margin, fences.q3 + margin
        assert (fences.n, fences.lower_fence, fences.upper_fence) == (n, *bounds)
        assert fences.n_outliers == sum(
            not bounds[0] <= value <= bounds[1] for value in values
        )
    assert not groups


def test_stratified_sample(spark, data_dir, records):
    strata = group_by_key(records, lambda row: (row.state_id, row.ano))
    samples = group_by_key(
        statistics.stratified_dose_sample(spark, data_dir).collect(),
        lambda row: row[:2],
    )
    assert samples.keys() == strata.keys()
    for stratum, sample in samples.items():
        stratum_size = len(strata[stratum])
        draw_no_by_id = {
            row.record_id: row.draw_no
            for row in sorted(sample, key=lambda row: row.record_id)
        }
        assert list(draw_no_by_id.values()) == list(
            range(1, math.ceil(stratum_size / 100) + 1)
        )
        assert {row.weight for row in sample} == {stratum_size / len(sample)}
        stratum_rows = {
            (row.record_id, row.mun_code, row.doses) for row in strata[stratum]
        }
        assert {row[3:6] for row in sample} <= stratum_rows


def test_regression_matches_numpy(spark, data_dir, expected):
    columns = ["coverage", *INDICATORS]
    complete_rows = [
        row
        for row in expected.stated("socioeconomic_join")
        if None not in map(row.get, columns)
    ]
    fits = []
    for ano, rows in group_by_key(complete_rows, lambda row: row["ano"]).items():
        target = np.array([row["coverage"] for row in rows])
        design_matrix = np.array([[1, *map(row.get, INDICATORS)] for row in rows])
        coefficients, residuals, rank, _ = np.linalg.lstsq(design_matrix, target)
        if len(rows) >= 5 and rank == 4:
            r_squared = float(1 - residuals[0] / target.var() / len(rows))
            terms = zip(["intercept", *INDICATORS], coefficients.tolist())
            fits += [(ano, *term, len(rows), r_squared) for term in terms]
    assert fits
    assert_same_rows(statistics.coverage_regression(spark, data_dir), fits)
