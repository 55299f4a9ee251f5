"""Removal of passages that occur more than once anywhere in a corpus.

A byte goes if a string of ``LENGTH`` bytes covers it that also starts at any
other place. Sorting every suffix of a corpus is out of reach, so the suffixes
that can matter are found first: each window of ``LENGTH`` bytes is filed under
the smallest hashed ``GRAM`` bytes in it (its anchor), which equal windows have
in common. Anchors that occur once are dropped. Windows in a row with the same
anchor form one context; equal contexts are counted, not compared. What is left
are contexts with the same anchor that differ somewhere, as at the edges of a
repeated passage. Their suffixes from the anchor on are put in order by
deep-shallow sorting, and neighbours show how far each repeats.

Runs of words are searched for in the same way: each word becomes a code of
``CODE`` bytes, so that words in a row are bytes in a row.

Null and empty texts stay empty. Matches never cross documents. An empty table
gives an empty result. Keys must be unique.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.llm.suffix_sort import common_prefix, deep_shallow_order
from hiring_mart.llm.words import batches, hashed_words, mix, powers, prefix_hashes, span_hashes, word_edges
from hiring_mart.llm.work import id_and_text, read_documents, stored

LENGTH = 400
GRAM = 64
#: Bytes of 7 bits that stand for a word; two words share a code with a chance of 1 in 2**49.
CODE = 7
GROUP_CONTEXTS = 50_000
BROADCAST_IDS = 1_000_000
_PLACE_BITS = np.uint64(27)
_ANCHORS = "doc_id long, gram long, context long, lo long, windows int, lead int"


def smallest_in_window(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    n = len(values) - width + 1
    full = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, dtype=np.uint64)
    full[: len(values)] = values
    rows = full.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def anchors(texts: list[bytes], length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """For all texts: each run of windows with one anchor, where it starts, and hashes of anchor and context."""
    found = defaultdict(list)
    for first, end in batches(texts):
        some = texts[first:end]
        data = np.frombuffer(b"\0".join(some), dtype=np.uint8)
        if len(data) < length:
            continue
        sizes = np.array([len(t) for t in some])
        begins = np.cumsum(sizes + 1) - sizes - 1
        sums = prefix_hashes(data)
        _, down = powers(len(data) + 1)
        grams = mix((sums[gram:] - sums[:-gram]) * down[: len(data) - gram + 1])
        keyed = (grams >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(grams), dtype=np.uint64)
        best = smallest_in_window(keyed, length - gram + 1) & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))
        text_of = np.repeat(np.arange(len(some)), sizes + 1)[: len(best)]
        starts = np.arange(len(best))
        valid = starts + length <= (begins + sizes)[text_of]
        starts, best, text_of = starts[valid], best[valid].astype(np.int64), text_of[valid]
        if not len(starts):
            continue
        new = np.flatnonzero((np.diff(best, prepend=-1) != 0) | (np.diff(text_of, prepend=-1) != 0))
        windows = np.diff(new, append=len(starts))
        lo, at, text = starts[new], best[new], text_of[new]
        found["text"].append(text + first)
        found["gram"].append(grams[at].view(np.int64))
        context = span_hashes(sums, lo, lo + windows - 1 + length)
        found["context"].append(mix(context + (at - lo).astype(np.uint64)).view(np.int64))
        found["lo"].append(lo - begins[text])
        found["windows"].append(windows)
        found["lead"].append(at - lo)
    return {k: np.concatenate(v) for k, v in found.items()}


def repeated_windows(contexts: list[bytes], leads: list[int], length: int = LENGTH) -> list[tuple[int, int] | None]:
    """For each of several contexts with one anchor: the first and last window that another holds too, or None.

    ``leads`` tells where the anchor stands in each context. Two contexts share
    the windows that lie within their common bytes left and right of it. All
    windows hold the anchor, so the first and the last cover every byte that
    repeated windows between them do, and a context needs no more than these
    two, however many others share a part of it.
    """
    out: list[tuple[int, int] | None] = [None] * len(contexts)
    after = [c[a:] for c, a in zip(contexts, leads, strict=True)]
    before = [c[:a][::-1] for c, a in zip(contexts, leads, strict=True)]

    def note(i: int, left: int, right: int) -> None:
        if left + right >= length:
            first, last = leads[i] - left, leads[i] - max(0, length - right)
            known = out[i]
            out[i] = (min(first, known[0]), max(last, known[1])) if known else (first, last)

    if len(contexts) == 2:
        left, right = common_prefix(*before), common_prefix(*after)
        note(0, left, right)
        note(1, left, right)
        return out
    order = deep_shallow_order(after)
    rank = {i: k for k, i in enumerate(deep_shallow_order(before))}
    shared = [common_prefix(after[a], after[b]) for a, b in zip(order, order[1:])]
    least = length - max(leads)
    stack: list[tuple[int, int]] = []  # (shared bytes, first in order) of the branches around the current place
    for k, right in enumerate([*shared, 0]):
        first = k
        while stack and stack[-1][0] > right:
            depth, first = stack.pop()
            if depth < least:
                continue
            members = sorted(order[first : k + 1], key=rank.__getitem__)
            lefts = [0, *(common_prefix(before[a], before[b]) for a, b in zip(members, members[1:])), 0]
            for n, i in enumerate(members):
                note(i, max(lefts[n], lefts[n + 1]), depth)
        if right and (not stack or stack[-1][0] < right):
            stack.append((right, first))
    return out


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open ranges joined where they touch or overlap."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((start, end))
    return out


def _anchor_rows(docs: DataFrame, length: int) -> DataFrame:
    def find(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_:
            found = anchors([t.encode() for t in batch.column("text").to_pylist()], length)
            if found:
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[found["text"]])]
                    + [pa.array(found[k], pa.int64()) for k in ("gram", "context", "lo")]
                    + [pa.array(found[k], pa.int32()) for k in ("windows", "lead")],
                    names=["doc_id", "gram", "context", "lo", "windows", "lead"],
                )

    return docs.mapInArrow(find, _ANCHORS)


def _context_bytes(contexts: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """Adds the bytes of each context, taken from the one place that stands for it."""

    def cut(batches_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches_:
            texts_ = [t.encode() for t in rows["text"]]
            # Contexts overlap, so those of many texts at once would take several times the texts' memory.
            for first, end in batches(texts_):
                parts = [
                    (p["gram"], p["context"], p["lead"], text[p["lo"] : p["lo"] + p["windows"] - 1 + length])
                    for text, places in zip(texts_[first:end], rows["places"].iloc[first:end], strict=True)
                    for p in places
                ]
                yield pd.DataFrame(parts, columns=["gram", "context", "lead", "bytes"])

    place = F.struct("gram", "context", "lead", "lo", "windows")
    by_text = contexts.groupBy("doc_id").agg(F.collect_list(place).alias("places"))
    return by_text.join(texts, "doc_id").mapInPandas(cut, "gram long, context long, lead int, bytes binary")


def _sorted_groups(contexts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of contexts that share an anchor, a group at a time."""

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        found = repeated_windows(rows["bytes"].tolist(), rows["lead"].tolist(), length)
        out = [(g, c, *r) for g, c, r in zip(rows["gram"], rows["context"], found, strict=True) if r]
        return pd.DataFrame(out, columns=["gram", "context", "first", "last"])

    def packs(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.concat([compare(g) for _, g in rows.groupby("gram", sort=False)])

    # Many small groups share a call; a group is never split.
    spread = contexts.withColumn("_pack", F.pmod(F.xxhash64("gram"), F.lit(4096)))
    return spread.groupBy("_pack").applyInPandas(
        lambda rows: packs(rows), "gram long, context long, first long, last long"
    )


def _counted_windows(contexts: DataFrame, length: int) -> DataFrame:
    """The same for anchors with more contexts than one task should hold: windows are counted one by one."""

    def explode(batches_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches_:
            for row in rows.itertuples():
                windows = [hashlib.blake2b(row.bytes[i : i + length], digest_size=16).digest() for i in range(len(row.bytes) - length + 1)]
                yield pd.DataFrame({"gram": row.gram, "context": row.context, "first": range(len(windows)), "window": windows})

    windows = contexts.mapInPandas(explode, "gram long, context long, first long, window binary")
    repeated = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1")
    return windows.join(repeated, "window").groupBy("gram", "context").agg(F.min("first").alias("first"), F.max("first").alias("last"))


def without_repeats(docs: DataFrame, group_contexts: int = GROUP_CONTEXTS, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256, and kept text and removed spans where bytes were removed.

    ``kept`` is null for documents that stay as they are; where a cut parts a
    character, it lacks what is left of the character. ``docs`` is read three
    times.
    """
    docs = id_and_text(docs)
    whole = stored(
        docs.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), F.sha2("text", 256).alias("sha256")),
        "whole",
    )
    # Equal texts: all are repeats as a whole, and one of them stands for all in the search.
    same = whole.where(F.col("n_bytes") >= length).groupBy("sha256").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("texts"))
    copies = whole.join(same.where("texts > 1"), "sha256").select("doc_id", "first_id")
    copies = stored(copies, "copies")
    later = copies.where("doc_id <> first_id").select("doc_id")
    places = stored(_anchor_rows(docs, length), "anchors").join(later, "doc_id", "left_anti")
    frequent = places.groupBy("gram").agg(F.count("*").alias("places")).where("places > 1").select("gram")
    places = stored(places.join(frequent, "gram"), "places")

    one = F.min_by(F.struct("doc_id", "lo", "windows", "lead"), "doc_id").alias("one")
    contexts = stored(places.groupBy("gram", "context").agg(F.count("*").alias("copies"), one), "contexts")
    sizes = contexts.groupBy("gram").agg(F.count("*").alias("contexts"), F.min("copies").alias("fewest"))
    open_ = stored(
        contexts.join(sizes.where("contexts > 1 and fewest = 1"), "gram").select("gram", "context", "contexts", "one.*"), "open"
    )
    ids = stored(places.select("doc_id").distinct(), "ids")
    side = F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids
    texts = stored(docs.join(side, "doc_id"), "texts")
    few, many = open_.where(F.col("contexts") <= group_contexts), open_.where(F.col("contexts") > group_contexts)
    partial = _sorted_groups(_context_bytes(few, texts, length), length)
    if many.take(1):
        partial = partial.union(_counted_windows(_context_bytes(many, texts, length), length))
    whole_context = contexts.where("copies > 1").select(
        "gram", "context", F.lit(0).cast("long").alias("first"), (F.col("one.windows") - 1).cast("long").alias("last")
    )
    ranges = places.join(whole_context.union(partial), ["gram", "context"]).select(
        "doc_id", F.struct((F.col("lo") + F.col("first")).alias("start"), (F.col("lo") + F.col("last") + length).alias("end")).alias("range")
    )
    by_text = ranges.groupBy("doc_id").agg(F.collect_set("range").alias("ranges"))

    def remove(batches_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches_:
            out = []
            for doc_id, text, ranges_ in zip(rows["doc_id"], map(str.encode, rows["text"]), rows["ranges"], strict=True):
                gone = merged([(r["start"], r["end"]) for r in ranges_])
                ends = [0, *(e for _, e in gone)]
                kept = b"".join(text[a:b] for a, b in zip(ends, [*(s for s, _ in gone), len(text)], strict=True))
                out.append((doc_id, len(text) - len(kept), len(gone), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore"), gone))
            yield pd.DataFrame(out, columns=["doc_id", "n_removed", "n_spans", "kept_sha256", "kept", "spans"])

    cut = texts.join(by_text, "doc_id").mapInPandas(
        remove, "doc_id long, n_removed long, n_spans long, kept_sha256 string, kept string, spans array<struct<start: long, end: long>>"
    )
    is_copy = F.col("copy_of").isNotNull()
    return (
        whole.join(copies.select("doc_id", F.col("first_id").alias("copy_of")), "doc_id", "left")
        .join(cut, "doc_id", "left")
        .select(
            "doc_id",
            "n_bytes",
            F.when(is_copy, F.col("n_bytes")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
            F.when(is_copy, F.lit(1)).otherwise(F.coalesce("n_spans", F.lit(0))).cast("long").alias("n_spans"),
            F.when(is_copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "sha256")).alias("kept_sha256"),
            F.when(is_copy, F.lit("")).otherwise(F.col("kept")).alias("kept"),
            F.when(is_copy, F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end")))).otherwise(F.col("spans")).alias("spans"),
        )
    )


def without_repeated_words(docs: DataFrame, words: int) -> DataFrame:
    """(doc_id, kept) of each document that loses words: those in a run of ``words`` words that also starts at any other place.

    Words are compared without case, and whatever white space parts them.
    """
    docs = id_and_text(docs)

    def code(batches_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shifts = np.uint64(7) * np.arange(CODE, dtype=np.uint64)
        for rows in batches_:
            hashes, at = hashed_words([t.encode() for t in rows["text"]])
            codes = ((hashes[:, None] >> shifts) & np.uint64(127)).astype(np.uint8).tobytes().decode("ascii")
            yield pd.DataFrame({"doc_id": rows["doc_id"], "text": [codes[CODE * a : CODE * b] for a, b in zip(at, at[1:])]})

    def cut(batches_: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches_:
            out = []
            for text, spans in zip(map(str.encode, rows["text"]), rows["spans"], strict=True):
                starts, ends = word_edges(np.frombuffer(text, dtype=np.uint8))
                parts, at = [], 0
                for span in spans:
                    # Codes next to a repeated run may agree in some bytes; only whole words go.
                    first, last = -(-span["start"] // CODE), span["end"] // CODE - 1
                    parts.append(text[at : starts[first]])
                    at = ends[last]
                out.append(b"".join([*parts, text[at:]]).decode())
            yield pd.DataFrame({"doc_id": rows["doc_id"], "kept": out})

    coded = stored(docs.mapInPandas(code, "doc_id long, text string"), "coded")
    spans = without_repeats(coded, length=CODE * words).where("n_removed > 0").select("doc_id", "spans")
    return docs.join(spans, "doc_id").mapInPandas(cut, "doc_id long, kept string")


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What stays of each document once repeated passages are gone."""
    return without_repeats(read_documents(spark, source_dir)).drop("kept", "spans")
