"""The warehouse from a folder of files, before and after the folder changes. All files are made up."""

import datetime as dt
import json
import os

from hiring_mart.plans.raw_files import stage_posting_files, warehouse_from_files
from hiring_mart.sources.tables import read_calendar_csv, read_landing_files

HEADER = (
    "date_key,full_date,day_of_week,day_num_in_month,day_name,week_num_in_year,month,month_name,quarter,year,month_end_flag,same_day_year_ago"
)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def _posting(name, company=" Acmé "):
    person = {"firstName": "A", "lastName": "B", "skills": ["x", "y"], "age": 30, "applicationDate": "1353621541"}
    advert = {"id": f"ad-{name}", "activeDays": 5, "applyUrl": "u", "publicationDateTime": "1353621541", "status": "Active"}
    return {"id": name, "adverts": advert, "benefits": ["b"], "company": company, "sector": "s", "title": "t", "city": "c", "applicants": [person]}


def test_reload_follows_the_files(spark, tmp_path):
    folder, sheet = str(tmp_path / "postings"), str(tmp_path / "calendar.csv")
    _write(f"{folder}/2012/lines.json", "\n".join(json.dumps(_posting(x)) for x in "ab") + '\r\n{"id": "c", "adv\n\n')
    _write(f"{folder}/2013/pretty.json", json.dumps([_posting("d", ""), _posting("e", None)], indent=2, ensure_ascii=False))
    row = '20121122,2012-11-22,4,22, Thurs""day,47,11,"",4,2012,,2011-11-22'
    _write(sheet, f"{HEADER}\n{row}\n{row}\n")

    day = read_calendar_csv(spark, sheet).first()
    assert (day.day_name, day.month_name, day.month_end_flag, day.full_date) == (' Thurs""day', "", None, dt.date(2012, 11, 22))

    def load():
        return {r.table_name: r.row_count for r in warehouse_from_files(spark, folder, sheet, "hiring_files_test", str(tmp_path / "dw")).collect()}

    first = load()
    assert len(first) == 12 and first["calendar_dim"] == first["application_date_dim"] == first["adverts_date_dim"] == 2
    assert (first["job_dim"], first["company_dim"], first["application_fact"]) == (4, 2, 3)
    assert {r.company_name for r in spark.table("hiring_files_test.company_dim").collect()} == {" Acmé ", ""}
    report = {os.path.basename(r.source_file): r for r in spark.read.parquet(str(tmp_path / "dw/_staging/staging_report")).collect()}
    assert (report["lines.json"].lines_read, report["lines.json"].objects_staged, report["lines.json"].unparsable_dropped) == (3, 2, 1)
    assert report["pretty.json"].objects_staged == 2

    # One file changes, one goes, one comes.
    _write(f"{folder}/2012/lines.json", json.dumps([_posting("a"), _posting("f", "New")]) + "\n")
    os.remove(f"{folder}/2013/pretty.json")
    _write(f"{folder}/late.json", json.dumps(_posting("g", "Late")))
    load()
    assert {r.job_id for r in spark.table("hiring_files_test.job_dim").collect()} == {"a", "f", "g"}
    assert {r.company_name for r in spark.newSession().table("hiring_files_test.company_dim").collect()} == {" Acmé ", "New", "Late"}


def test_documents_read_by_several_tasks(spark, tmp_path):
    postings = [_posting(f"job {i}") for i in range(3000)]
    _write(str(tmp_path / "in/big.json"), json.dumps(postings, indent=1))
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "60000")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        assert read_landing_files(spark, str(tmp_path / "in")).rdd.getNumPartitions() > 5
        staged = stage_posting_files(spark, str(tmp_path / "in"), str(tmp_path / "staging"))
        assert {r.id for r in staged.select("id").collect()} == {p["id"] for p in postings} and staged.count() == 3000
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
