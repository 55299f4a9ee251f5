"""Near-duplicate embeddings, by neighbour descent on a graph of close vectors.

A first graph comes from tables of random hyperplanes: vectors on the same side
of all of a table's planes are compared, block by block where they are many, and
each keeps its closest ones. Then
every vector's neighbours are compared with each other, again and again, until
no list changes. A list in which every neighbour is a duplicate is full and may
grow. Comparing also keeps enough links to join whatever it found linked, so a
full list hides no connection.

Links lie within components, so the number of each vector's links is counted
exactly there, block by block. An audit compares some vectors, other ones each
time and as many from crowded places, with all others; while it finds a missing link, the search goes on with new planes.

Equal vectors are searched for once and counted as often as they occur. Null
and zero vectors and those with null or non-finite components link with
nothing, and neither do vectors of different lengths. An empty table gives an
empty result. Keys must be unique.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiring_mart.llm.graph import connected_components
from hiring_mart.llm.work import stored
from hiring_mart.sources.tables import table_path

THRESHOLD = 0.95
#: Neighbours of a vector's duplicates are at least this close to it.
RADIUS = 2 * THRESHOLD**2 - 1
NEIGHBOURS = 12
BUCKET = 256
CHUNK = 2048
MISS = 1e-7
AUDITED = 200
_EDGES = "a long, b long, cosine double"


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """Vectors of one length as rows of length 1, in double precision."""
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def close_pairs(ids: np.ndarray, rows: np.ndarray, keep: int, threshold: float) -> pd.DataFrame:
    """Each vector's closest others within the radius, and links that join all that are linked here."""
    cosine = rows @ rows.T
    np.fill_diagonal(cosine, -2)
    pairs = []
    near = min(keep, len(ids) - 1)
    if near > 0:
        best = np.argpartition(-cosine, near - 1, axis=1)[:, :near]
        a = np.repeat(np.arange(len(ids)), near)
        pairs.append(np.stack([a, best.ravel()], axis=1))
    linked = cosine >= threshold
    open_ = linked.any(axis=1)
    while open_.any():  # spanning links, breadth first
        wave = np.array([open_.argmax()])
        open_[wave] = False
        while len(wave):
            reached = np.flatnonzero(linked[wave].any(axis=0) & open_)
            if len(reached):
                pairs.append(np.stack([reached, wave[linked[np.ix_(wave, reached)].argmax(axis=0)]], axis=1))
            open_[reached] = False
            wave = reached
    both = np.concatenate(pairs) if pairs else np.zeros((0, 2), dtype=np.int64)
    a, b = both.min(axis=1), both.max(axis=1)
    good = cosine[a, b] >= 2 * threshold**2 - 1
    return pd.DataFrame({"a": ids[a[good]], "b": ids[b[good]], "cosine": cosine[a[good], b[good]]}).drop_duplicates(["a", "b"])


def hyperplane_tables(n: int, threshold: float) -> tuple[int, int]:
    """Planes per table for buckets of a bounded mean size, and tables enough to bring linked vectors together."""
    planes = max(1, math.ceil(math.log2(max(2, n / BUCKET))))
    meet = (1 - math.acos(threshold) / math.pi) ** planes
    return planes, math.ceil(math.log(MISS) / math.log(1 - meet))


def first_graph(vectors: DataFrame, n: int, seed: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """Edges between vectors that fall into the same bucket of any table, and the ids in crowded buckets."""
    planes, tables = hyperplane_tables(n, threshold)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, some in batch.groupby(batch["vector"].str.len()):
                sides = unit_rows(some["vector"]) @ np.random.default_rng([seed, size]).normal(size=(size, planes * tables)) > 0
                keys = sides.reshape(len(some), tables, planes) @ (1 << np.arange(planes, dtype=np.int64))
                yield pd.DataFrame({
                    "id": np.repeat(some["id"].to_numpy(), tables), "size": size,
                    "table": np.tile(np.arange(tables), len(some)), "bucket": keys.ravel(),
                })

    dealt = stored(vectors.mapInPandas(deal, "id long, size int, table int, bucket long"), "buckets")
    key = ["size", "table", "bucket"]
    sizes = dealt.groupBy(*key).agg(F.count("*").alias("n")).where("n > 1")
    sized = dealt.join(sizes, key)
    # In a crowded bucket every two blocks are compared, so that no pair is left out.
    blocks = F.when(F.col("n") > CHUNK, F.ceil(F.col("n") / (CHUNK // 2))).otherwise(1)
    own = sized.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id", "table"), "blocks"))
    others = F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: (x != F.col("block")) | (F.col("blocks") == 1))
    placed = own.withColumn("other", F.explode(others)).select(
        "id", *key, F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    ).join(vectors, "id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return close_pairs(rows["id"].to_numpy(), unit_rows(rows["vector"]), NEIGHBOURS, threshold)

    crowded = sized.where(F.col("n") > CHUNK).select("id").distinct()
    return placed.groupBy(*key, "low", "high").applyInPandas(compare, _EDGES), crowded


def neighbour_lists(edges: DataFrame, threshold: float) -> DataFrame:
    """Both directions of the edges, each vector's closest; twice as many where all of those are duplicates."""
    both = edges.union(edges.select("b", "a", "cosine"))
    ranked = both.withColumn("rank", F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b")))
    full = (F.col("rank") <= 2 * NEIGHBOURS) & (F.col("cosine") >= threshold)
    return ranked.where((F.col("rank") <= NEIGHBOURS) | full).select("a", "b")


def descend(edges: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """Compares neighbours of the same vector with each other until no list changes."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return close_pairs(rows["b"].to_numpy(), unit_rows(rows["vector"]), NEIGHBOURS, threshold)

    merged = lambda x: x.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    edges, before = stored(merged(edges), "graph"), None
    while True:
        lists = stored(neighbour_lists(edges, threshold), "lists")
        state = lists.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges
        before = state
        beside = lists.join(vectors.withColumnRenamed("id", "b"), "b").groupBy("a").applyInPandas(compare, _EDGES)
        edges = stored(merged(edges.union(beside)), "graph")


def count_links(components: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """(id, links): how many vectors each one links with, counting equal ones, by comparing blocks of its component."""
    sizes = components.groupBy("component").agg(F.count("*").alias("members"))
    blocks = F.ceil(F.col("members") / CHUNK)
    own = components.join(sizes, "component").withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    pairs = own.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))).select(
        "component", "id", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    )

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        unit, weight = unit_rows(rows["vector"]), rows["times"].to_numpy()
        block, low, high = rows["block"].to_numpy(), rows["low"].iloc[0], rows["high"].iloc[0]
        links = np.zeros(len(rows), dtype=np.int64)
        a, b = np.flatnonzero(block == low), np.flatnonzero(block == high)
        linked = unit[a] @ unit[b].T >= threshold
        if low == high:
            np.fill_diagonal(linked, False)
        links[a] = linked @ weight[b]
        if low != high:
            links[b] = weight[a] @ linked
        return pd.DataFrame({"id": rows["id"], "links": links})

    counted = pairs.join(vectors, "id").groupBy("component", "low", "high").applyInPandas(count, "id long, links long")
    return counted.groupBy("id").agg(F.sum("links").alias("links"))


def missing_links(vectors: DataFrame, links: DataFrame, crowded: DataFrame, seed: int, threshold: float) -> int:
    """Links that some vectors have among all others and the search did not find."""
    draw = lambda ids: ids.select("id").orderBy(F.xxhash64("id", F.lit(seed))).limit(AUDITED)
    drawn = draw(vectors).union(draw(crowded)).distinct()
    chosen = vectors.join(F.broadcast(drawn), "id").join(links, "id", "left").toPandas()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        groups = {s: (g["id"].to_numpy(), unit_rows(g["vector"])) for s, g in chosen.groupby(chosen["vector"].str.len())}
        for batch in batches:
            for size, some in batch.groupby(batch["vector"].str.len()):
                if size in groups:
                    ids, rows = groups[size]
                    linked = (rows @ unit_rows(some["vector"]).T >= threshold) & (ids[:, None] != some["id"].to_numpy()[None])
                    yield pd.DataFrame({"links": [int((linked @ some["times"].to_numpy()).sum())]})

    true = vectors.mapInPandas(count, "links long").agg(F.sum("links")).first()[0] or 0
    return true - int(chosen["links"].fillna(0).sum())


def near_vectors(embeddings: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per vec_id its links, the smallest vec_id reachable by links, and whether it is that one."""
    broken = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.exists("embedding", lambda x: x != 0) & ~broken
    every = embeddings.select(F.col("vec_id").cast("long"), F.when(usable, F.col("embedding")).alias("vector"))
    vectors = stored(
        every.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("times")), "vectors"
    )
    n, edges, seed = vectors.count(), None, 0
    while True:
        found, crowded = first_graph(vectors, n, seed, threshold)
        edges = descend(found if edges is None else edges.union(found), vectors, threshold)
        components = stored(connected_components(edges.where(F.col("cosine") >= threshold).select("a", "b")), "components")
        links = stored(count_links(components, vectors, threshold), "links")
        if missing_links(vectors, links, crowded, seed, threshold) <= 0:
            break
        seed += 1
    classes = vectors.join(links, "id", "left").join(components, "id", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("times") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return every.join(classes, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def near_vectors_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All embeddings with the component of near duplicates that they belong to."""
    return near_vectors(spark.read.parquet(table_path(source_dir, "embeddings")))
