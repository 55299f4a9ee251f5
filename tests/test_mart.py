"""The application mart, the completed calendar, two reports and the standard spellings, on small tables."""

import re
import unicodedata
from collections import Counter, defaultdict
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from hiring_mart.functions.epoch import epoch_date
from hiring_mart.plans import reports, standardize
from hiring_mart.plans.warehouse import check_foreign_keys
from hiring_mart.schemas import POSTING_SCHEMA
from hiring_mart.sources.tables import read_postings
from tests.conftest import data_dir, spark_rows


def _applications(spark, source):
    """Per posting: its row, publication date and the (whole element, application date) of complete persons."""
    dates = F.transform("applicants", lambda a: epoch_date(a["applicationDate"]))
    rows = read_postings(spark, data_dir(source)).withColumns({"published": epoch_date("adverts.publicationDateTime"), "dates": dates})
    for r in rows.collect():
        pairs = zip(r.applicants or [], r.dates or [], strict=True)
        yield r, [(str(a), d) for a, d in pairs if a is not None and None not in (a.firstName, a.lastName, a.age)]


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_reports_match_brute_force(spark, source):
    funnel, adverts = defaultdict(set), defaultdict(lambda: ([], []))
    for r, people in _applications(spark, source):
        days = r.adverts and r.adverts.activeDays
        for a, d in people:
            if None not in (r.id, r.sector, r.published, days, d):
                funnel[r.sector].add((r.id, a, r.published, days, -1 if d < r.published else (d - r.published).days >= days))
        if r.company is not None and r.adverts is not None and r.adverts.id is not None:
            published, applied = adverts[(r.company, r.adverts.id)]
            published += [r.published] if r.published else []
            applied += [d for _, d in people if d]
    expected = {}
    for sector, rows in funnel.items():
        fates = Counter(int(x[-1]) for x in rows)
        expected[sector] = (len(rows), *[pytest.approx(fates[k] / len(rows)) for k in (-1, 0, 1)])
    assert {r.sector: tuple(r)[1:] for r in reports.sector_funnel_by_status_job(spark, data_dir(source)).collect()} == expected
    filled = defaultdict(list)
    for (company, _), (published, applied) in adverts.items():
        if published and applied:
            filled[company].append((max(applied) - min(published)).days)
    found = {r.company: (r.adverts, r.median_days) for r in reports.time_to_fill_by_company_job(spark, data_dir(source)).collect()}
    assert found == {c: (len(d), median_low(d)) for c, d in filled.items()}


def _plain(text):
    return re.sub(r"\s+", " ", unicodedata.normalize("NFKC", text)).strip()


def test_standard_spellings(spark):
    postings = read_postings(spark, data_dir("odd"))
    cleaned = standardize.standardize_postings(postings).persist()

    def texts(df):
        out = defaultdict(Counter)
        for r in df.collect():
            for c in standardize.ROW_FIELDS:
                out[c][r[c]] += 1
            out["status"][r.adverts and r.adverts.status] += 1
            out["benefits"].update(r.benefits or [])
            for a in r.applicants or []:
                if a is not None:
                    out["firstName"][a.firstName] += 1
                    out["lastName"][a.lastName] += 1
                    out["skills"].update(a.skills or [])
        return out

    before, after = texts(postings), texts(cleaned)
    for field, values in before.items():
        spellings = defaultdict(Counter)
        for value, n in values.items():
            if value is not None:
                spellings[_plain(value).casefold()][_plain(value)] += n
        standard = {k: min(c, key=lambda s: (-c[s], s)) for k, c in spellings.items()}
        expected = Counter()
        for value, n in values.items():
            expected[value if value is None else standard[_plain(value).casefold()]] += n
        assert after[field] == expected, field
    assert any(before[f] != after[f] for f in before)
    assert spark_rows(standardize.standardize_postings(cleaned)) == spark_rows(cleaned)
    untouched = ["id", "adverts.id", "adverts.applyUrl", F.size("benefits"), "applicants.age", "applicants.applicationDate"]
    assert spark_rows(cleaned.select(*untouched)) == spark_rows(postings.select(*untouched))
    cleaned.unpersist()


def test_copies_of_a_posting_share_its_changes(spark, capsys):
    rows = [("1", " Acme"), ("1", " Acme"), ("2", "Acme"), ("3", "acme")]
    postings = spark.createDataFrame([(i, None, None, c, None, None, None, None) for i, c in rows], POSTING_SCHEMA)
    cleaned = standardize.standardize_postings(postings)
    assert sorted((r.id, r.company) for r in cleaned.collect()) == [("1", "Acme"), ("1", "Acme"), ("2", "Acme"), ("3", "Acme")]
    # Few texts change, so all of them are not shuffled once more only to drop those of copies.
    capsys.readouterr()
    cleaned.explain()
    assert not re.search(r"hashpartitioning\(_row#\d+, field", capsys.readouterr().out)
