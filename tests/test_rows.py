"""Row-level views of the postings match their reference SQL."""

import pytest

from hiring_mart.plans import rows
from hiring_mart.plans.sql import reference_sql
from tests.conftest import assert_same_rows, data_dir, duck, duck_rows, spark_rows

JOBS = {
    "unnest_values": rows.benefit_elements_job,
    "unnest_records": rows.applicant_records_job,
    "unnest_nested": rows.applicant_skills_job,
    "epoch_to_date": rows.epoch_conversions_job,
    "age_band": rows.age_bands_job,
    "distinct_rows": rows.distinct_postings_job,
}


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_row_view_matches_reference(spark, source, name):
    src = data_dir(source)
    assert_same_rows(spark_rows(JOBS[name](spark, src)), duck_rows(duck(src), reference_sql(name)))
