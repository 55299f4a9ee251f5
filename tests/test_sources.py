"""File sources and sinks: JSON layouts, the calendar CSV export, Parquet round trips."""

import json
import os
from hiring_mart.sources.storage import CommittedTable, write_table
from hiring_mart.sources.tables import read_postings_json


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_json_layouts(spark, scratch):
    # Made-up postings in the three layouts.
    objs = [{"id": "a", "City": "x", "adverts": {"activeDays": "5"}}, {"id": "b", "source": "feed"}]
    lines = "\n".join(json.dumps(o) for o in objs) + "\n\n{\"id\": \"c\", \"adv\n"
    _write(f"{scratch}/json/lines/part.json", lines)
    _write(f"{scratch}/json/array/part.json", json.dumps(objs) + "\n")
    _write(f"{scratch}/json/pretty/part.json", json.dumps(objs, indent=2) + "\n")
    got = read_postings_json(spark, f"{scratch}/json/lines").collect()
    assert sorted((r.id or "") for r in got) == ["", "a", "b"]
    a = [r for r in got if r.id == "a"][0]
    assert a.city is None and a.adverts.activeDays is None
    assert sorted(r.id for r in read_postings_json(spark, f"{scratch}/json/array").collect()) == ["a", "b"]
    pretty = read_postings_json(spark, f"{scratch}/json/pretty", multi_line=True).collect()
    assert sorted(r.id for r in pretty) == ["a", "b"]


def test_parquet_sink_and_committed_versions(spark, scratch):
    df = spark.range(5).selectExpr("id", "cast(id as string) as s")
    assert write_table(df, f"{scratch}/sink/t", "t") == 5
    assert sorted(spark.read.parquet(f"{scratch}/sink/t").collect()) == sorted(df.collect())
    table = CommittedTable(spark, f"{scratch}/sink/versions", "t")
    assert table.latest() is None
    table.commit(df, "one")
    table.commit(df.where("id < 2"), "two")
    assert table.latest()["tag"] == "two" and table.read().count() == 2
