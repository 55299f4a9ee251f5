"""Learned models meet their held-out accuracy bars and save what they fitted."""

import os

import pytest
from pyspark.sql import functions as F

from hiring_mart.plans import models
from hiring_mart.schemas import POSTING_SCHEMA
from hiring_mart.sources.storage import mart_root
from hiring_mart.sources.tables import read_postings
from tests.conftest import data_dir


@pytest.mark.parametrize("source", ["sf0.001", "sf0.01"])
def test_title_sector_classifier_beats_majority(spark, source):
    src = data_dir(source)
    out = models.title_sector_classifier_job(spark, src)
    examples = models.title_sector_examples(read_postings(spark, src))
    train = examples.where(~models.held_out())
    test = examples.where(models.held_out())
    assert out.count() == test.count()
    train_sectors = {r.sector for r in train.select("sector").distinct().collect()}
    assert {r.predicted_sector for r in out.select("predicted_sector").distinct().collect()} <= train_sectors
    accuracy = out.agg(F.avg((F.col("sector") == F.col("predicted_sector")).cast("double"))).first()[0]
    majority = train.groupBy("sector").count().orderBy(F.desc("count"), "sector").first()["sector"]
    base = test.agg(F.avg((F.col("sector") == majority).cast("double"))).first()[0]
    assert accuracy >= 0.45 and accuracy >= base + 0.15
    assert os.path.isdir(f"{mart_root(spark, src)}/models/title_sector_classifier".replace("file:", ""))


@pytest.mark.parametrize("source", ["sf0.001", "sf0.01"])
def test_applicant_volume_model_beats_median(spark, source):
    src = data_dir(source)
    out = models.applicant_volume_model_job(spark, src)
    examples = models.applicant_volume_examples(read_postings(spark, src))
    median = sorted(r.y for r in examples.where(~models.held_out()).select("y").collect())
    median = median[(len(median) - 1) // 2]
    rows = out.collect()
    assert len(rows) == examples.where(models.held_out()).count()
    assert all(r.prediction >= 0 for r in rows)
    mae = sum(abs(r.y - r.prediction) for r in rows) / len(rows)
    base = sum(abs(r.y - median) for r in rows) / len(rows)
    assert mae <= 0.9 * base


def test_skill_recommendations_are_new_and_ranked(spark):
    src = data_dir("sf0.01")
    recs = models.skill_recommendation_job(spark, src)
    rows = recs.collect()
    assert rows and max(r.rank for r in rows) <= 5
    postings = read_postings(spark, src)
    people = {}
    for r in (
        postings.select(F.explode("applicants").alias("a"))
        .select("a.firstName", "a.lastName", "a.age", F.explode("a.skills").alias("s"))
        .collect()
    ):
        people.setdefault((r.firstName, r.lastName, r.age), set()).add(r.s)
    for r in rows:
        assert r.skill not in people[(r.firstName, r.lastName, r.age)]


def test_skill_recommendations_shuffle_no_pairs_of_person_and_rule(spark, capsys):
    person = {"firstName": "Ann", "lastName": "Lee", "age": 30}
    offers = [["a", "b"], ["a", "b", None], ["b", "a", "a"], ["a"], None]
    rows = [{"id": str(i), "applicants": [person | {"lastName": f"Lee {i}", "skills": skills}]} for i, skills in enumerate(offers)]
    recs = models.skill_recommendation(spark.createDataFrame(rows, POSTING_SCHEMA))
    recs.explain()
    # Joining the rules and ranking the offers keep to the tasks in which each person's skills were gathered.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert [(r["lastName"], r["skill"]) for r in recs.collect()] == [("Lee 3", "b")]


def test_job_clusters_and_identities_cover_their_inputs(spark):
    src = data_dir("sf0.001")
    clusters = models.job_skill_clusters_job(spark, src).collect()
    assert clusters and len({r.id for r in clusters}) == len(clusters)
    sizes = {}
    for r in clusters:
        sizes[r.cluster] = sizes.get(r.cluster, 0) + 1
    assert all(r.cluster_size == sizes[r.cluster] for r in clusters)
    people = models.applicant_identity_resolution_job(spark, src).collect()
    assert people
    by_person = {}
    for r in people:
        by_person.setdefault(r.person_id, []).append(r)
    for group in by_person.values():
        years = {r.birth_year for r in group}
        assert years == {None} or max(years) - min(years) <= 1
        assert all(r.person_records == len(group) for r in group)


def test_identity_resolution_merges_variants_and_splits_generations(spark):
    from hiring_mart.schemas import POSTING_SCHEMA

    # Made-up applicants: accent and case variants of one person a year apart, and a namesake 40 years older.
    apps = [
        ("José", "Lee", ["SQL"], 30, "1353880741"),
        ("JOSE ", "lee", ["SQL"], 31, "1385416741"),
        ("Jose", "Lee", ["Go"], 70, "1353880741"),
    ]
    df = spark.createDataFrame([("j1", None, None, "Acme", "IT", "Analyst", "Oslo", apps)], POSTING_SCHEMA)
    rows = models.applicant_identity_resolution(df).collect()
    ids = {(r.firstName, r.age): r.person_id for r in rows}
    assert ids[("José", 30)] == ids[("JOSE ", 31)]
    assert ids[("Jose", 70)] != ids[("José", 30)]


def test_identity_resolution_keeps_undated_records_and_never_chains_years(spark):
    from hiring_mart.schemas import POSTING_SCHEMA

    # Made-up applicants: namesakes born in four years in a row, and two applications without a usable date.
    apps = [("Ann", "Lee", ["SQL"], age, "1353880741") for age in (30, 31, 32, 33)]
    apps += [("Ann", "Lee", ["SQL"], 30, "n/a"), ("ann", "LEE", None, 30, None)]
    df = spark.createDataFrame([("j1", None, None, "Acme", "IT", "Analyst", "Oslo", apps)], POSTING_SCHEMA)
    rows = models.applicant_identity_resolution(df).collect()
    people = {}
    for r in rows:
        people.setdefault(r.person_id, []).append(r.birth_year)
    assert sorted(sorted(years) for years in people.values() if None not in years) == [[1979, 1980], [1981, 1982]]
    assert [years for years in people.values() if None in years] == [[None, None]]


def test_skill_sets_are_gathered_once(spark, tmp_path):
    people = [("Ann", "Lee", [skill], 30, None) for skill in ("Java", "SQL", "Welding")]
    rows = [(f"job {i}", None, None, None, None, None, None, [people[i % 3]]) for i in range(9)]
    spark.createDataFrame(rows, POSTING_SCHEMA).write.parquet(f"{tmp_path}/postings.parquet")
    clusters = models.job_skill_clusters(read_postings(spark, str(tmp_path)), k=3)
    assert {r.id for r in clusters.collect()} == {r[0] for r in rows}
    # The result rests on the stored skill sets and does not read the postings again.
    assert clusters.inputFiles() == []
