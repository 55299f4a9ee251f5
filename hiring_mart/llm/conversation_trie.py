"""The prefix trie of many conversations, counted in flat arrays.

Every distinct sequence of first turns (role, text) is a node, from the root
without any turn. A node's key is a 128-bit digest of its turns, chained from
its parent's. Conversations are dealt out in shards; a shard gives each of its
distinct nodes a slot by a minimal perfect hash, checks that no two nodes share
one, scatters counts into flat arrays over the slots, and adds every slot to its
parent's, deepest nodes first. What shards say about one node is then summed.

So that sums over subtrees add up across shards, each node's own values are
counted in one conversation only, its smallest member. That needs no more rows
than there are turns, however many conversations share a node, and no node's
members ever meet in one task. A conversation's turns do, as digests of 16 bytes.

Turns ascend by ``turn``, a null one first, equal ones by role and text; null
roles and texts count as empty. Other columns are ignored. No conversations give
no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hiring_mart.llm.token_shards import PerfectHash, mixed
from hiring_mart.llm.work import stored

ROOT = bytes(16)
WORDS = r"[^\x20\x09-\x0D]+"
#: Keys of conversations that end in one node are joined in runs of so many values.
ID_RUN = 4096


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes on each conversation's way from the root, which comes first."""
    for batch in batches:
        paths = []
        for turns in batch.column("turns").to_pylist():
            path = [ROOT]
            for turn in turns:
                path.append(hashlib.blake2b(path[-1] + turn["digest"], digest_size=16).digest())
            paths.append(path)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), batch.column("words")], names=["conv_id", "path", "words"]
        )


def node_paths(turns: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """conv_id, path (the digest of each node, root first) and words (of each node's last turn)."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # The role's length keeps apart what role and text would spell alike.
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    at = F.struct("turn", role.alias("role"), digest.alias("digest"), F.regexp_count(text, F.lit(WORDS)).alias("words"))
    rows = turns.select("conv_id", at.alias("at"))
    if turnless is not None:
        rows = rows.unionByName(turnless.select("conv_id"), allowMissingColumns=True)
    ordered = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("at")).alias("turns"))
    words = F.concat(F.array(F.lit(0)), F.col("turns.words"))
    return ordered.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"))).alias("turns"), words.alias("words")).mapInArrow(
        _chained, "conv_id long, path array<binary>, words array<int>"
    )


def _slots(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each digest's slot, and the digest in each slot. Equal digests share a slot and no others do."""
    seed = 0
    while True:
        keys = mixed(digests[:, 0], seed) ^ digests[:, 1]
        slots = PerfectHash.build(np.unique(keys)).slots(keys)
        table = np.zeros((int(slots.max(initial=-1)) + 1, 2), dtype=np.uint64)
        table[slots] = digests
        if (table[slots] == digests).all():
            return slots, table
        seed += 1


def _shard_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each node of a shard of conversations, the sums over the part of its subtree counted there."""
    for batch in batches:
        lengths = np.asarray(batch.column("length"), dtype=np.int64)
        if not len(lengths):
            continue
        starts = np.cumsum(lengths) - lengths
        flat = batch.column("path").flatten().cast(pa.binary(16))
        digests = np.frombuffer(flat.buffers()[1], dtype=np.uint64)[2 * flat.offset : 2 * (flat.offset + len(flat))].reshape(-1, 2)
        slots, table = _slots(digests)
        depth_at = np.arange(len(digests)) - np.repeat(starts, lengths)
        parent, depth = np.zeros(len(table), dtype=np.int64), np.zeros(len(table), dtype=np.int64)
        parent[slots], depth[slots] = slots[np.maximum(np.arange(len(slots)) - 1, 0)], depth_at

        # A conversation counts the nodes from its first own depth down to its last turn.
        firsts, own = np.asarray(batch.column("first_own"), dtype=np.int64), batch.column("own").flatten()
        counted = slots[depth_at >= np.repeat(firsts, lengths)]
        children, leaves, saved = (np.zeros(len(table), dtype=np.int64) for _ in range(3))
        np.add.at(children, parent[counted[depth[counted] > 0]], 1)
        leaves[counted] = np.asarray(own.field("leaf"))
        saved[counted] = np.asarray(own.field("saved"))
        order = np.argsort(depth, kind="stable")
        levels = np.searchsorted(depth[order], np.arange(depth.max() + 2))
        for d in range(int(depth.max()), 0, -1):
            nodes = order[levels[d] : levels[d + 1]]
            np.add.at(leaves, parent[nodes], leaves[nodes])
            np.add.at(saved, parent[nodes], saved[nodes])
        yield pa.RecordBatch.from_arrays(
            [pa.array([x.tobytes() for x in table], pa.binary()), pa.array(children), pa.array(leaves), pa.array(saved)],
            names=["node", "n_children", "n_leaves", "saved_tokens"],
        )


def _hashed_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The SHA-256 of each node's runs of keys, which arrive in order, joined by commas."""
    node, state = None, None
    for batch in batches:
        done = []
        for key, ids in zip(batch["node"], batch["ids"], strict=True):
            if key == node:
                state.update(b"," + ids.encode())
                continue
            if node is not None:
                done.append((node, state.hexdigest()))
            node, state = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=["node", "ends_sha256"])
    if node is not None:
        yield pd.DataFrame({"node": [node], "ends_sha256": [state.hexdigest()]})


def end_digests(paths: DataFrame) -> DataFrame:
    """Per node in which conversations end, the SHA-256 of their ascending keys, joined by commas."""
    ends = paths.select(F.element_at("path", -1).alias("node"), "conv_id", F.floor(F.col("conv_id") / ID_RUN).alias("run"))
    runs = ends.groupBy("node", "run").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda x: x.cast("string")), ",").alias("ids")
    )
    # A hash goes through its text in order; one task does that for a node, over runs instead of single keys.
    return runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids").mapInPandas(_hashed_runs, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, turnless: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie of ``turns`` (conv_id, turn, role, text).

    ``turnless`` may name further conversations, which have no turns. A node
    shows its smallest member as conv_id, its depth, its parent's conv_id, its
    members (n_convs), children, childless nodes in its subtree (n_leaves, the
    node itself included), the words that its subtree would save if every
    node's last turn were stored once (saved_tokens), and the SHA-256 of the
    keys that end there.
    """
    paths = stored(node_paths(turns, turnless), "trie-paths")
    members = paths.select("conv_id", F.size("path").alias("length"), "words", F.posexplode("path").alias("depth", "node"))
    nodes = members.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        F.max("depth").alias("depth"),
        F.count_if(F.col("depth") == F.col("length") - 1).alias("ends"),
        F.max(F.col("words")[F.col("depth")]).alias("words"),
    )
    nodes = stored(nodes, "trie-nodes")
    # A member's own nodes follow one another down to its last turn, as the smallest member
    # of a node is the smallest of each deeper node that it belongs to.
    own = F.struct(
        "depth", "n_convs", (F.col("ends") == F.col("n_convs")).cast("long").alias("leaf"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    owned = nodes.groupBy("conv_id").agg(F.min("depth").alias("first_own"), F.array_sort(F.collect_list(own)).alias("own"))
    none = F.array().cast(owned.schema["own"].dataType)
    length = F.size("path")
    chains = paths.join(owned, "conv_id", "left").select(
        "conv_id", "path", length.alias("length"), F.coalesce("first_own", length).alias("first_own"), F.coalesce("own", none).alias("own")
    )
    chains = stored(chains, "trie-chains")
    sums = chains.select("path", "length", "first_own", "own").mapInArrow(
        _shard_sums, "node binary, n_children long, n_leaves long, saved_tokens long"
    ).groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])

    # Only a conversation's first own node hangs below a node of another one.
    tops = chains.where("length > first_own").select(
        "conv_id", F.when(F.col("first_own") > 0, F.col("path")[F.col("first_own") - 1]).alias("above")
    )
    above = tops.join(nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("above_conv")), "above", "left").drop("above")
    rows = nodes.join(above, "conv_id").join(owned.select("conv_id", "first_own"), "conv_id")
    parent = F.when(F.col("depth") > F.col("first_own"), F.col("conv_id")).otherwise(F.col("above_conv"))
    return (
        rows.join(sums, "node")
        .join(end_digests(paths), "node", "left")
        .select(
            "conv_id",
            F.col("depth").cast("long").alias("depth"),
            parent.alias("parent_conv_id"),
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        )
    )
