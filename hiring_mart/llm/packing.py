"""Packing tokenized documents into fixed-length training sequences.

Every document becomes one piece, or several if it is longer than a sequence.
Only the number of pieces of each length decides how they fit together, so the
plan is made from that histogram, which has at most ``capacity`` entries
whatever the size of the corpus: the gap that a long piece leaves is filled by
one, two or three shorter lengths whose sum is exactly the gap, as long as such
pieces are available; what is left goes best-fit. The pieces themselves are
numbered within their length and join the plan by that number.

Null and empty texts are documents of one token, the end id. An empty table
gives an empty result. Repeated rows are packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiring_mart.llm.tokens import encode_documents, tokenizer_file
from hiring_mart.llm.work import id_and_text, read_documents, stored

SEQUENCE_TOKENS = 2048
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Each document's pieces: where they start in it, how long they are, a checksum of their ids."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            ids_of = encode_documents(batch.column("text").to_pylist(), tokenizer)
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), ids_of, strict=True):
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return id_and_text(docs).mapInArrow(cut, _PIECES)


def exact_complement(left: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three available lengths that sum to ``gap``, the fewest and longest first."""
    if left[gap] > 0:
        return [gap]
    have = np.flatnonzero(left[: gap + 1])

    def pair(total: int, lengths: np.ndarray) -> list[int] | None:
        long = lengths[(2 * lengths >= total) & (lengths < total)]
        ok = long[(left[long] > 0) & (left[total - long] > 0) & ((2 * long != total) | (left[long] > 1))]
        return [int(ok[-1]), int(total - ok[-1])] if len(ok) else None

    if found := pair(gap, have):
        return found
    for first in have[::-1]:
        if 3 * first < gap:
            return None
        if first >= gap:
            continue
        left[first] -= 1
        rest = pair(int(gap - first), have[have <= first])
        left[first] += 1
        if rest:
            return [int(first), *rest]
    return None


def best_fit(left: np.ndarray, gap: int) -> list[int]:
    """Fills ``gap`` with the longest length that fits, again and again."""
    chosen: list[int] = []
    taken: dict[int, int] = {}
    fits = np.flatnonzero(left[: gap + 1])
    while gap > 0 and len(fits):
        length = int(fits[-1])
        if length > gap or left[length] <= taken.get(length, 0):
            fits = fits[:-1]
            continue
        times = int(min(gap // length, left[length] - taken.get(length, 0)))
        chosen += [length] * times
        taken[length] = taken.get(length, 0) + times
        gap -= length * times
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Which numbers of each length go where.

    ``counts`` holds how many pieces of each length there are. Returns rows
    (length, first number, numbers, numbers per sequence, first sequence,
    offset): of a length's pieces, those numbered from the first on fill the
    sequences from the first on, so many in each, side by side from the offset.
    Every step uses up some length or repeats a filling as often as it can, so
    the plan stays small however many pieces there are.

    Exact fillings come first. With few pieces they can use up those that the
    rest would have needed, so a plan of best fits alone is made too, and taken
    where it needs fewer sequences.
    """
    return min((_plan(counts, capacity, exact) for exact in (True, False)), key=lambda plan: plan[1])[0]


def _plan(counts: dict[int, int], capacity: int, exact: bool) -> tuple[list[tuple[int, int, int, int, int, int]], int]:
    """The rows of one plan and its number of sequences."""
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.items():
        left[length] = n
    used = np.zeros(capacity + 1, dtype=np.int64)
    rows, sequences = [], 0

    def place(lengths: list[int]) -> None:
        nonlocal sequences
        need = {x: lengths.count(x) for x in dict.fromkeys(lengths)}
        times = int(min(left[x] // n for x, n in need.items()))
        offset = 0
        for x, n in need.items():
            rows.append((x, int(used[x]), times * n, n, sequences, offset))
            used[x] += times * n
            left[x] -= times * n
            offset += x * n
        sequences += times

    for longest in range(capacity, 0, -1) if exact else ():
        while left[longest] > 0:
            left[longest] -= 1
            rest = [] if longest == capacity else exact_complement(left, capacity - longest)
            left[longest] += 1
            if rest is None:
                break
            place([longest, *rest])
    for longest in range(capacity, 0, -1):
        while left[longest] > 0:
            left[longest] -= 1
            rest = best_fit(left, capacity - longest)
            left[longest] += 1
            place([longest, *rest])
    return rows, sequences


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Adds to each piece its sequence_id and its offset there.

    ``pieces`` has a length between 1 and ``capacity`` in each row and is read
    three times, so pass a stored table. Numbers within a length are dealt out
    by groups of rows, so a length that most pieces share is no single task.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = spark.createDataFrame(
        plan_sequences(counts, capacity),
        "length long, first_number long, numbers long, per_sequence long, first_sequence long, first_offset long",
    )
    groups = max(8, int(spark.conf.get("spark.sql.shuffle.partitions")))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        grouped.groupBy("length", "_group")
        .count()
        .select("length", "_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    )
    in_group = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = (
        grouped.withColumn("_in_group", F.row_number().over(in_group) - 1)
        .join(firsts, ["length", "_group"])
        .withColumn("_number", F.col("_first") + F.col("_in_group"))
    )
    place = F.col("_number") - F.col("first_number")
    # The plan has a bounded number of rows for any corpus: see plan_sequences.
    return (
        numbered.join(F.broadcast(plan), "length")
        .where((place >= 0) & (place < F.col("numbers")))
        .select(
            *pieces.columns,
            (F.col("first_sequence") + F.floor(place / F.col("per_sequence"))).alias("sequence_id"),
            (F.col("first_offset") + F.pmod(place, F.col("per_sequence")) * F.col("length")).alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document: its ids' checksum, its sequence and its place there."""
    path = tokenizer or tokenizer_file("word_bpe_49k.json")
    return pack(stored(token_pieces(docs, path, capacity), "pieces"), capacity)


def packed_documents_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_documents(spark, source_dir))
