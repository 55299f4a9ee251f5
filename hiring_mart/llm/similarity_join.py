"""Near-duplicate documents by the Jaccard similarity of their word shingles.

The join partitions similar documents into groups, keeps each group's union of
tokens as a matrix of (token, group) cells, bounds how much a document must
share with a group by counting its cells there, and compares documents only in
groups that reach the bound. Every link is checked on the whole shingle sets.

A token stands for ``ROWS`` shingles at once: those that come first in ``ROWS``
random orders of the set. Sets with the similarity ``s`` agree on a token with the
chance ``s ** ROWS``, so a passage that thousands of documents share brings few
of them together, while just-similar documents share fewer than ``SHARED`` of
their ``TOKENS`` tokens in less than one of 10**9 cases. The same holds for
``AGREED`` of all first shingles, which are compared before any text is read.

Documents with equal sets are joined first and take part once. Null and empty
texts link with nothing. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.llm.graph import connected_components
from hiring_mart.llm.words import batches, mix, shingle_sets
from hiring_mart.llm.work import id_and_text, read_documents, stored

PERCENT = 75
TOKENS = 48
ROWS = 3
SHARED = 2
#: Tokens that a document shares with the leader of its group, at least; a third of what just-similar ones share on average.
LED = 7
#: First shingles in which similar sets agree, at least, of ``TOKENS * ROWS``.
AGREED = 74
#: Texts whose shingles are compared at a time take about so many bytes.
COMPARED_BYTES = 4 << 20
BROADCAST_IDS = 1_000_000
BROADCAST_FIRSTS = 200_000
_ORDERS = np.random.default_rng(75).integers(0, 2**31, (TOKENS * ROWS, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_BLOCK = 4096


def set_tokens(shingles: np.ndarray) -> tuple[np.ndarray, bytes]:
    """The tokens of a set of shingle hashes and one byte of each first shingle; none for an empty set."""
    if len(shingles) == 0:
        return np.zeros(0, dtype=np.int64), b""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    blocks = [(_ORDERS * short[at : at + _BLOCK]).min(axis=1) for at in range(0, len(short), _BLOCK)]
    firsts = np.min(blocks, axis=0).reshape(TOKENS, ROWS).astype(np.uint64)
    tokens = np.arange(TOKENS, dtype=np.uint64)
    for row in firsts.T:
        tokens = mix((tokens << np.uint64(1)) ^ row)
    return tokens.view(np.int64), mix(firsts).astype(np.uint8).tobytes()


def shingled(docs: DataFrame) -> DataFrame:
    """Per document the size of its shingle set, a digest of the set, its tokens and the bytes of its first shingles."""

    def shingle(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            for a, b in batches(texts):
                sets = shingle_sets(texts[a:b])
                tokens = [set_tokens(s) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(a, b - a),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        pa.array([t for t, _ in tokens], pa.list_(pa.int64())),
                        pa.array([f for _, f in tokens], pa.binary()),
                    ],
                    names=["doc_id", "n_shingles", "digest", "tokens", "firsts"],
                )

    return id_and_text(docs).mapInArrow(
        shingle, "doc_id long, n_shingles long, digest binary, tokens array<long>, firsts binary"
    )


def sizes_allow(n: str, least: str, most: str) -> F.Column:
    """Whether a set of ``n`` shingles can be similar enough to one of ``least`` to ``most`` shingles."""
    return (F.col(n) * 100 >= F.col(least) * PERCENT) & (F.col(most) * 100 >= F.col(n) * PERCENT)


def agreeing(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets agree in enough first shingles to be similar."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")
    firsts = sets.select("doc_id", "firsts").join(ids, "doc_id", "left_semi")
    side = F.broadcast(firsts) if ids.count() <= BROADCAST_FIRSTS else firsts

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch[c]), dtype=np.uint8).reshape(len(batch), -1) for c in ("x", "y"))
            yield batch.loc[(x == y).sum(axis=1) >= AGREED, ["a", "b"]]

    with_a = pairs.join(side.toDF("a", "x"), "a")
    return with_a.join(side.toDF("b", "y"), "b").mapInPandas(compare, "a long, b long")


def linked(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids")
    # The texts of few documents are picked out where they are read; many are joined by key.
    side = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = stored(id_and_text(docs).join(side, "doc_id"), "texts")

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            sizes = pc.add(pc.binary_length(batch.column("a_text")), pc.binary_length(batch.column("b_text"))).to_numpy()
            part = np.cumsum(sizes.astype(np.int64)) // COMPARED_BYTES
            cuts = np.flatnonzero(np.diff(part, prepend=-1, append=part[-1] + 1)) if len(part) else part
            for start, end in zip(cuts, cuts[1:]):
                some = batch.slice(start, end - start)
                x_texts, y_texts = some.column("a_text").to_pylist(), some.column("b_text").to_pylist()
                texts = list({*x_texts, *y_texts})
                sets = dict(zip(texts, shingle_sets([t.encode() for t in texts]), strict=True))
                keep = []
                for x, y in zip(map(sets.get, x_texts), map(sets.get, y_texts), strict=True):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(both > 0 and 100 * both >= PERCENT * (len(x) + len(y) - both))
                yield some.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.select("a", "b").join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("a_text")), "a")
    with_b = with_a.join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("b_text")), "b")
    return stored(with_b.mapInArrow(compare, "a long, b long"), "links")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Per document its shingle count and component_id, the smallest doc_id reachable by links.

    ``docs`` is read three times and must have unique keys.
    """
    sets = stored(shingled(docs), "shingles")
    filled = sets.where("n_shingles > 0")
    classes = filled.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    firsts = filled.join(classes, F.col("doc_id") == F.col("first_id"), "left_semi")
    cells = firsts.select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("tokens").alias("token"))
    shared = cells.groupBy("token").agg(F.count("*").alias("df"), F.min("id").alias("leader")).where("df > 1")
    cells = stored(cells.join(shared, "token").select("token", "id", "n", "leader"), "cells")

    # Groups: documents similar to one that leads many of their tokens.
    led = (
        cells.where("id <> leader")
        .groupBy(F.col("id").alias("b"), F.col("leader").alias("a"))
        .agg(F.count("*").alias("cells"))
        .where(F.col("cells") >= LED)
        .select("a", "b")
    )
    links = linked(stored(led, "pairs"), docs)
    groups = stored(connected_components(links), "groups")
    cells = stored(
        cells.join(groups, "id", "left").select("token", "id", "n", F.coalesce("component", "id").alias("group")), "cells"
    )

    # The matrix: each group's union of tokens, with the sizes of the sets behind every cell.
    matrix = cells.groupBy("token", F.col("group").alias("other")).agg(F.min("n").alias("least_n"), F.max("n").alias("most_n"))
    opened = (
        cells.join(matrix, "token")
        .where((F.col("group") < F.col("other")) & sizes_allow("n", "least_n", "most_n"))
        .groupBy("id", "other")
        .agg(F.count("*").alias("cells"))
        .where(F.col("cells") >= SHARED)
        .select("id", "other")
    )
    member = cells.select(F.col("group").alias("other"), F.col("id").alias("member"), F.col("n").alias("member_n"), "token")
    candidates = (
        opened.join(cells.select("id", "n", "token"), "id")
        .join(member, ["other", "token"])
        .where(sizes_allow("n", "member_n", "member_n"))
        .groupBy("id", "member")
        .agg(F.count("*").alias("cells"))
        .where(F.col("cells") >= SHARED)
        .select(F.col("id").alias("a"), F.col("member").alias("b"))
    )
    more = linked(stored(agreeing(stored(candidates, "candidates"), sets), "pairs"), docs)
    components = connected_components(links.union(more))
    return (
        sets.select("doc_id", "n_shingles", "digest")
        .join(classes, "digest", "left")
        .join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("n_shingles") == 0, F.col("doc_id"))
            .otherwise(F.coalesce("component", "first_id"))
            .alias("component_id"),
        )
    )


def near_duplicates_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with the component of near duplicates that they belong to."""
    return near_duplicates(read_documents(spark, source_dir))
