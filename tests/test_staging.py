"""Staging quality jobs match their reference SQL; the profile is checked by hand."""

import pytest

from hiring_mart.plans import staging
from hiring_mart.plans.sql import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

JOBS = {
    "validate_postings": staging.validate_postings_job,
    "epoch_parse_audit": staging.epoch_parse_audit_job,
    "duplicate_postings": staging.duplicate_postings_job,
    "conflicting_job_versions": staging.conflicting_job_versions_job,
    "preview_postings": staging.preview_postings_job,
    "table_row_counts": staging.table_row_counts_job,
}


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_staging_job_matches_reference(spark, source, name):
    src = data_dir(source)
    actual = spark_rows(JOBS[name](spark, src))
    expected = duck_rows(duck(src), reference_sql(name))
    assert_same_rows(actual, expected)


def test_profile_counts_and_extremes(spark):
    src = data_dir("odd")
    prof = {r.summary: r for r in staging.profile_postings_job(spark, src).collect()}
    assert list(prof) == ["count", "mean", "stddev", "min", "max"]
    con = duck(src)
    for c in staging.PROFILED:
        n, lo, hi = con.execute(f"SELECT count({c}), min({c}), max({c}) FROM postings").fetchall()[0]
        assert prof["count"][c] == str(n)
        assert prof["min"][c] == lo and prof["max"][c] == hi


def test_profile_mean_of_numeric_text(spark):
    # Made-up postings: ids that read as numbers and one that does not.
    rows = [("1", None), ("2", None), ("x", None), (None, None)]
    df = spark.createDataFrame(rows, "id string, company string").selectExpr(
        "id", "company", "company as sector", "company as title", "company as city"
    )
    prof = {r.summary: r for r in staging.profile_postings(df).collect()}
    assert prof["count"]["id"] == "3"
    assert float(prof["mean"]["id"]) == 1.5
    assert abs(float(prof["stddev"]["id"]) - 0.7071067811865476) < 1e-12
    assert prof["mean"]["company"] is None
    assert prof["min"]["id"] == "1" and prof["max"]["id"] == "x"
