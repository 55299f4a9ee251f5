"""Token ids in binary shards with constant-time access by document key.

A shard is a file of fixed-width little-endian ids, documents one after
another in ascending key order, shards in ascending order too. The index is a
minimal perfect hash per bucket of keys: a key's slot holds a fingerprint of
the key, the shard and the place there, so a lookup costs a few probes
whatever the number of documents, and unknown keys are recognised.

Null and empty texts are stored as the end id alone. Keys must be unique and
not null; an empty table gives no shards and an empty index.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiring_mart.llm.files import attempt_name, coalesced, open_store
from hiring_mart.llm.tokens import encode_documents, id_width, tokenizer_file
from hiring_mart.llm.work import id_and_text, new_folder, read_documents, stored

BUCKET_KEYS = 50_000
READ_BYTES = 8 << 20
SLOT = np.dtype([("fingerprint", "<u4"), ("shard", "<u4"), ("offset", "<u8"), ("tokens", "<u8")])


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A well-spread 64-bit hash of integer keys, another one for each seed."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


@dataclass
class PerfectHash:
    """A minimal perfect hash: each level keeps the keys that hit a place of their own there."""

    levels: list[np.ndarray]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels: list[np.ndarray] = []
        while len(keys):
            size = max(64, 2 * len(keys))
            at = mixed(keys, len(levels)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(alone)
            keys = keys[~alone[at]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each known key's number from 0 on; unknown keys get any number, or -1."""
        out = np.full(len(keys), -1, dtype=np.int64)
        open_, base = np.arange(len(keys)), 0
        for seed, level in enumerate(self.levels):
            at = mixed(keys[open_], seed) % np.uint64(len(level))
            hit = level[at]
            out[open_[hit]] = base + np.cumsum(level)[at[hit]] - 1
            base += int(level.sum())
            open_ = open_[~hit]
        return out

    def packed(self) -> list[bytes]:
        return [len(x).to_bytes(8, "little") + np.packbits(x).tobytes() for x in self.levels]

    @classmethod
    def unpacked(cls, levels: list[bytes]) -> PerfectHash:
        return cls([
            np.unpackbits(np.frombuffer(x[8:], dtype=np.uint8), count=int.from_bytes(x[:8], "little")).astype(bool)
            for x in levels
        ])


def write_shards(docs: DataFrame, folder: str, tokenizer: str, width: int) -> DataFrame:
    """Encodes all texts into shards under ``folder``, ``width`` bytes an id.

    Returns the stored manifest: one row per document with its shard's file,
    shard number, offset in ids, and count of ids. Texts are dealt out by
    ranges of the key, so shards follow its order.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard = TaskContext.get().partitionId()
        name = attempt_name("ids", shard) + ".bin"
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        at = 0
        with store.open_output_stream(f"{path}/{name}") as out:
            for batch in batches:
                ids_of = encode_documents(batch["text"].tolist(), tokenizer)
                counts = np.array([len(x) // 4 for x in ids_of], dtype=np.int64)
                out.write(np.frombuffer(b"".join(ids_of), dtype="<u4").astype(f"<u{width}").tobytes())
                yield pd.DataFrame({
                    "doc_id": batch["doc_id"], "file": name, "shard": shard,
                    "offset": at + np.cumsum(counts) - counts, "tokens": counts,
                })
                at += int(counts.sum())

    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    ordered = id_and_text(docs).repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    manifest = ordered.mapInPandas(write, "doc_id long, file string, shard int, offset long, tokens long")
    return stored(manifest, "manifest")


def build_index(manifest: DataFrame) -> DataFrame:
    """The stored key index: per bucket of keys its perfect hash and its packed slots."""
    n = manifest.count()
    buckets = max(1, -(-n // BUCKET_KEYS))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        keys = rows["doc_id"].to_numpy()
        found = PerfectHash.build(keys)
        slots = np.zeros(len(keys), dtype=SLOT)
        at = found.slots(keys)
        slots["fingerprint"][at] = mixed(keys, 99) >> np.uint64(32)
        for name in ("shard", "offset", "tokens"):
            slots[name][at] = rows[name].to_numpy()
        return pd.DataFrame({"bucket": [rows["bucket"].iloc[0]], "levels": [found.packed()], "slots": [slots.tobytes()]})

    bucketed = manifest.withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    return stored(bucketed.groupBy("bucket").applyInPandas(build, "bucket long, levels array<binary>, slots binary"), "index")


def look_up(keys: DataFrame, index: DataFrame) -> DataFrame:
    """Shard, offset and count of ids for each doc_id of ``keys`` that the index knows."""
    buckets = max(1, index.count())

    def find(_, rows: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
        columns = ["doc_id", "shard", "offset", "tokens"]
        if rows.empty or entry.empty:
            return pd.DataFrame(columns=columns)
        wanted = rows["doc_id"].to_numpy()
        slots = np.frombuffer(entry["slots"].iloc[0], dtype=SLOT)
        at = PerfectHash.unpacked(list(entry["levels"].iloc[0])).slots(wanted)
        known = (at >= 0) & (slots["fingerprint"][at] == mixed(wanted, 99) >> np.uint64(32))
        got = slots[at[known]]
        return pd.DataFrame({"doc_id": wanted[known]} | {c: got[c].astype(np.int64) for c in columns[1:]})

    bucketed = keys.select("doc_id").withColumn("bucket", F.pmod(F.xxhash64("doc_id"), F.lit(buckets)))
    return (
        bucketed.groupBy("bucket")
        .cogroup(index.groupBy("bucket"))
        .applyInPandas(find, "doc_id long, shard long, offset long, tokens long")
    )


def read_ids(places: DataFrame, files: DataFrame, folder: str, width: int) -> DataFrame:
    """Reads the ids at each place back and returns them packed as unsigned 32-bit.

    Places are sorted within a shard and near ones share a read.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, path = open_store(folder)
        name, source = None, None
        for batch in batches:
            for file, rows in batch.groupby("file", sort=False):
                if file != name:
                    name, source = file, store.open_input_file(f"{path}/{file}")
                starts, sizes = (rows["offset"] * width).tolist(), (rows["tokens"] * width).tolist()
                for at, size, first, end in coalesced(list(zip(starts, sizes, strict=True)), 64 << 10, READ_BYTES):
                    got = source.read_at(size, at)
                    ids = [
                        np.frombuffer(got[s - at : s - at + n], dtype=f"<u{width}").astype("<u4").tobytes()
                        for s, n in zip(starts[first:end], sizes[first:end], strict=True)
                    ]
                    some = rows.iloc[first:end]
                    yield pd.DataFrame({
                        "doc_id": some["doc_id"], "shard": some["shard"], "offset": some["offset"],
                        "n_tokens": [len(x) // 4 for x in ids], "ids_crc32": [zlib.crc32(x) for x in ids],
                    })

    # Places are small and what they point to is not, so the number of tasks is stated.
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    located = places.join(files, "shard").repartition(tasks, "shard").sortWithinPartitions("shard", "offset")
    return located.mapInPandas(read, "doc_id long, shard long, offset long, n_tokens long, ids_crc32 long")


def token_shards(docs: DataFrame, folder: str, tokenizer: str) -> DataFrame:
    """Writes shards and index, then reads every document back through both.

    Returns per document its place among all ids, its count of ids and their
    checksum, all taken from the files.
    """
    width = id_width(tokenizer)
    manifest = write_shards(docs, folder, tokenizer, width)
    index = build_index(manifest)
    # One row per shard; their number is the write's number of tasks.
    totals = manifest.groupBy("shard", "file").agg(F.sum("tokens").alias("total"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    files = totals.select("shard", "file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("before"))
    read = read_ids(look_up(manifest, index), files.select("shard", "file"), folder, width)
    return read.join(files.select("shard", "before"), "shard").select(
        "doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )


def token_shards_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents as byte-level BPE ids in shards, read back by key."""
    folder = new_folder(spark, "token-shards")
    return token_shards(read_documents(spark, source_dir), folder, tokenizer_file("byte_bpe_50k.json"))
