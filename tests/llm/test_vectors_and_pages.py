"""Near vectors against brute force; web archives by round trip. All rows are made up."""

import hashlib
import os

import numpy as np

from hiring_mart.llm import near_vectors as search
from hiring_mart.llm.near_vectors import near_vectors
from hiring_mart.llm.warc import archived_pages


def test_near_vectors(spark):
    rng = np.random.default_rng(4)
    rows = rng.normal(size=(300, 16))
    for i in range(0, 60, 3):  # chains and copies
        rows[i + 1] = rows[i] + rng.normal(scale=0.15, size=16)
        rows[i + 2] = rows[i + 1] + rng.normal(scale=0.15, size=16)
    rows[200:210] = rows[5]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16, [1.0, 2.0], []]
    table = [(i, v.tolist()) for i, v in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r["vec_id"]: r for r in near_vectors(spark.createDataFrame(table, "vec_id long, embedding array<double>")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    component = np.arange(300)
    for _ in range(300):
        component = np.array([component[linked[i]].min() for i in range(300)])
    assert [found[i]["n_links"] for i in range(300)] == (linked.sum(axis=1) - 1).tolist()
    assert [found[i]["component_id"] for i in range(300)] == component.tolist()
    assert all(found[1000 + i]["n_links"] == 0 and found[1000 + i]["kept"] for i in range(len(odd)))
    assert near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_crowded_buckets_lose_no_pair(spark, monkeypatch):
    monkeypatch.setattr(search, "CHUNK", 256)
    rng = np.random.default_rng(6)
    rows = 2 * rng.normal(size=64) + rng.normal(size=(1200, 64))  # at a cosine of about 0.8 to each other
    rows[600:] = rows[:600] + rng.normal(scale=0.4, size=(600, 64))
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    linked = {(int(a), int(b)) for a, b in np.argwhere(np.triu(unit @ unit.T >= 0.95, 1))}
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "id long, vector array<double>")
    edges, crowded = search.first_graph(vectors, len(rows), 0, 0.95)
    assert len(linked) >= 500 and crowded.count() > 500
    assert linked <= {(r["a"], r["b"]) for r in edges.select("a", "b").distinct().collect()}


def test_archives_round_trip(spark, tmp_path):
    long, short = "<p>é\r\n\r\n" * 300, "<p>x</p>"
    rows = [(1, "http://a/ b\n", long), (2, "http://b", long), (3, None, short), (4, "http://c", short), (5, "http://d", None), (6, "http://e", long + "!")]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, length long").repartition(3)
    found = {r["page_id"]: r for r in archived_pages(pages, str(tmp_path / "warc")).collect()}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        assert (found[page_id]["payload_bytes"], found[page_id]["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
    assert {i: r["refers_to"] for i, r in found.items()} == {1: 2, 2: None, 3: None, 4: None, 5: None, 6: None}
    assert found[1]["record_type"] == "revisit" and found[2]["record_type"] == "response"
    assert os.listdir(tmp_path / "warc")
    assert archived_pages(pages.limit(0), str(tmp_path / "none")).count() == 0
