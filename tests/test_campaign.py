"""Test the campaign report against the reference SQL of the analyses it combines."""

from tests.helpers import assert_same_rows
from vaxlake.queries.coverage import campaign_report


def test_report_matches_each_analysis(spark, data_dir, expected):
    year = max(
        row["ano"]
        for row in expected.stated("refined_coverage")
        if row["coverage"] is not None
    )

    def get_year_rows(name):
        return [row for row in expected.stated(name) if row["ano"] == year]

    ranks = {
        r["mun_code"]: (r["dose_gap"], r["priority"])
        for r in get_year_rows("priority_ranking")
    }
    outliers = {
        r["mun_code"]: r["is_outlier"] for r in get_year_rows("coverage_outliers")
    }
    top_priority_rows = [
        row for row in get_year_rows("priority_groups") if row["priority"] == 1
    ]
    groups = {r["mun_code"]: (r["vaccine"], r["age_band"]) for r in top_priority_rows}
    null_pair = None, None
    rows = [
        (
            code,
            year,
            r["coverage"],
            *ranks.get(code, null_pair),
            outliers.get(code),
            *groups.get(code, null_pair),
        )
        for r in get_year_rows("refined_coverage")
        for code in [r["mun_code"]]
    ]
    report = campaign_report(spark, data_dir)
    assert_same_rows(
        report.drop("mun_name", "state_id", "cluster", "probability"), rows
    )
    segmented_codes = {row["mun_code"] for row in expected.stated("segment_features")}
    for row in report.collect():
        assert (row.cluster is not None) == (row.mun_code in segmented_codes)
        assert (row.probability is not None) == (row.coverage is not None)
