"""The account of lost applications adds up, and shared applications hold no personal data."""

from collections import Counter, defaultdict

import pytest

from hiring_mart.functions.epoch import epoch_date
from hiring_mart.plans import sharing, staging
from hiring_mart.plans.sql import reference_sql
from hiring_mart.sources.tables import read_postings
from tests.conftest import data_dir, duck, spark_rows


def _hashable(x):
    return tuple((k, _hashable(v)) for k, v in x.asDict().items()) if hasattr(x, "asDict") else tuple(x) if isinstance(x, list) else x


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_every_application_has_one_fate(spark, source):
    postings = read_postings(spark, data_dir(source))
    rows = postings.withColumn("day", epoch_date("adverts.publicationDateTime")).collect()
    jobs, adverts = defaultdict(set), defaultdict(set)
    for r in rows:
        if None not in (r.id, r.city, r.title, r.sector):
            jobs[r.id].add((r.city, r.title, r.sector))
        if r.adverts is not None and None not in tuple(r.adverts):
            adverts[r.adverts.id].add((r.adverts.activeDays, r.adverts.applyUrl, r.day, r.adverts.status))
    elements, fact_rows, seen = Counter(), Counter(), set()
    for r in rows:
        for a in r.applicants or []:
            tuple_ = (r.id, r.adverts and r.adverts.id, r.adverts and r.adverts.publicationDateTime, r.company, _hashable(a))
            tests = {
                "null_element": a is None,
                "null_job_id": r.id is None,
                "null_company": r.company is None,
                "null_advert": r.adverts is None or r.adverts.id is None or r.adverts.publicationDateTime is None,
                "incomplete_person": a is None or None in (a.firstName, a.lastName, a.age),
                "no_job_row": r.id not in jobs,
                "no_advert_row": r.adverts is None or r.adverts.id not in adverts,
                "repeat": tuple_ in seen,
                "loaded": True,
            }
            fate = next(f for f in sharing.FATES if tests[f])
            elements[fate] += 1
            if fate == "loaded":
                seen.add(tuple_)
                fact_rows[fate] += len(jobs[r.id]) * len(adverts[r.adverts.id])
    found = {r.fate: (r.elements, r.fact_rows) for r in sharing.application_loss_audit_job(spark, data_dir(source)).collect()}
    assert found == {f: (elements[f], fact_rows[f]) for f in sharing.FATES}
    assert found["loaded"][1] == len(duck(data_dir(source)).execute(reference_sql("application_fact")).fetchall())


def test_pseudonyms_stand_for_persons(spark):
    postings = read_postings(spark, data_dir("odd"))
    shared = sharing.pseudonymized_applications(postings, b"made up for this test")
    again = sharing.pseudonymized_applications(postings.repartition(3), b"made up for this test")
    other = sharing.pseudonymized_applications(postings, b"another one")
    assert spark_rows(shared) == spark_rows(again)
    people = Counter((a.firstName, a.lastName, a.age) for r in postings.collect() for a in r.applicants or [] if a is not None)
    complete = Counter({p: n for p, n in people.items() if None not in p})
    pseudonyms = Counter(r.person for r in shared.collect())
    assert sorted(complete.values()) == sorted(n for p, n in pseudonyms.items() if p is not None)
    assert sum(people.values()) == sum(pseudonyms.values())
    assert not {r.person for r in other.collect() if r.person} & set(pseudonyms)
    assert shared.columns == ["job_id", "person", "age_range", "skills", "application_date"]
    assert "made up" not in shared._jdf.queryExecution().toString()


def test_rule_counts_without_ansi_mode(spark):
    postings = read_postings(spark, data_dir("odd"))
    expected = spark_rows(staging.validate_postings(postings))
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", "false")
        assert spark_rows(staging.validate_postings(postings)) == expected
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
