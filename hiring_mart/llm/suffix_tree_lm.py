"""Scoring texts with a probabilistic suffix tree, beside a unigram word model.

The tree's symbols are bytes: the most frequent ones each have a symbol, the
others share one, and one ends a text. A context of up to ``DEPTH`` symbols
stays in the tree if the symbols after it are distributed otherwise than after
its longest proper suffix, by a divergence test, and if that suffix is in the
tree. Each state's distribution is smoothed with that of the next shorter one,
and a text is scored by the longest context in the tree at every place.

The tree grows with the training texts, branch by branch, each in one task. A place's
score depends on its gram alone, the symbol there and ``DEPTH`` before it. Each
distinct gram is scored once; the most frequent are looked up in memory, the
others are joined by key.

The word model counts words and text ends in the training texts. Common words,
at most ``1 / COMMON_SHARE`` of them, are looked up in memory; rare ones are
joined by key. Null texts count as empty. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.llm.toxicity import fold_of
from hiring_mart.llm.words import batches, hashed_words
from hiring_mart.llm.work import id_and_text, read_documents, stored

DEPTH = 6
SYMBOLS = 64
#: How often a context in the tree occurs at least, whatever the size of the training texts.
CONTEXT_COUNT = 10
#: The least gain, in nats over all places, for which a context stays apart from its suffix.
DIVERGENCE = 20.0
SMOOTHING = 20.0
COMMON_SHARE = 1e-5
#: Grams that are looked up in memory, at most.
COMMON_GRAMS = 4_000_000
#: Distinct grams that a task holds back while it counts, to send each once.
HELD_GRAMS = 1_500_000
#: The length up to which contexts are held in memory as a whole; longer ones grow branch by branch.
TOP = 2
#: Grams that are scored together, on average.
PACK_GRAMS = 500_000
FOLDS, HELD_OUT = 7, 2
_END = SYMBOLS - 1
_SHARED = SYMBOLS - 2
#: What a row of the scored texts stands for.
_TEXT, _WORD, _GRAM = 0, 1, 2


def to_symbols(texts: list[bytes], symbol_of: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols of all texts, each after ``DEPTH`` line ends; the places that count; and where texts start among those."""
    line = b"\n" * DEPTH
    data = np.frombuffer(line + (b"\0" + line).join(texts).lower() + b"\0", dtype=np.uint8)
    symbols = symbol_of[data].astype(np.int64)
    sizes = np.array([len(t) for t in texts])
    firsts = np.cumsum(sizes + DEPTH + 1) - sizes - 1
    symbols[firsts + sizes] = _END
    counts = np.ones(len(data), dtype=bool)
    counts[(firsts[:, None] - np.arange(1, DEPTH + 1)[None]).ravel()] = False
    return symbols, np.flatnonzero(counts), np.cumsum(sizes + 1) - sizes - 1


def to_grams(texts: list[bytes], symbol_of: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The gram at every place of all texts, the latest symbol in the lowest bits; and where texts start."""
    symbols, places, starts = to_symbols(texts, symbol_of)
    grams = symbols[places]
    for back in range(1, DEPTH + 1):
        grams |= symbols[places - back] << (6 * back)
    return grams, starts


def byte_symbols(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Which symbol each byte has, the most frequent bytes first, and how many bytes share one."""

    def count(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(256, dtype=np.int64)
        for batch in rows:
            total += np.bincount(np.frombuffer("".join(batch["text"]).encode().lower(), dtype=np.uint8), minlength=256)
        yield pd.DataFrame({"byte": np.arange(256), "n": total})

    found = docs.select("text").mapInPandas(count, "byte int, n long").groupBy("byte").agg(F.sum("n").alias("n")).collect()
    ranked = [r["byte"] for r in sorted(found, key=lambda r: (-r["n"], r["byte"])) if r["n"]][:_SHARED]
    symbol_of = np.full(256, _SHARED, dtype=np.uint8)
    symbol_of[ranked] = np.arange(len(ranked))
    return symbol_of, 256 - len(ranked)


def count_grams(docs: DataFrame, symbol_of: np.ndarray) -> DataFrame:
    """(gram, n, places): how often each gram occurs in training texts, and in all."""

    def merge(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        keys, places = (np.concatenate(column) for column in zip(*parts, strict=True))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        new = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[new], np.add.reduceat(places[order], new)

    def frame(keys: np.ndarray, places: np.ndarray) -> pd.DataFrame:
        return pd.DataFrame({"gram": keys >> 1, "n": places * (keys & 1), "places": places})

    def count(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts, held = [], 0
        for batch in rows:
            for training, some in batch.groupby("training"):
                texts = [t.encode() for t in some["text"]]
                for a, b in batches(texts):
                    keys = np.sort(to_grams(texts[a:b], symbol_of)[0]) << 1 | int(training)
                    new = np.flatnonzero(np.diff(keys, prepend=-1))
                    parts.append((keys[new], np.diff(new, append=len(keys))))
                    held += len(new)
                    if held > 2 * HELD_GRAMS:
                        parts = [merge(parts)]
                        held = len(parts[0][0])
                        if held > HELD_GRAMS:
                            yield frame(*parts[0])
                            parts, held = [], 0
        if parts:
            yield frame(*merge(parts))

    counted = docs.select("text", "training").mapInPandas(count, "gram long, n long, places long")
    return counted.groupBy("gram").agg(F.sum("n").alias("n"), F.sum("places").alias("places"))


def grow_tree(grams: np.ndarray, n: np.ndarray, p: np.ndarray, lengths: range) -> tuple[np.ndarray, np.ndarray]:
    """The probability of every gram's last symbol after its longest context in the tree, and whether that has the last length.

    ``n`` counts the distinct ``grams`` in training texts and ``p`` is the probability after the context one shorter
    than the first of ``lengths``, which is in the tree. All grams with the same context of the first length are needed.
    """
    # Symbols from the latest back make equal contexts with equal next symbols neighbours, at every length.
    turned = np.zeros_like(grams)
    for back in range(DEPTH + 1):
        turned = turned << 6 | (grams >> (6 * back)) % SYMBOLS
    rows = np.argsort(turned)
    turned, p = turned[rows], p[rows]
    out = np.empty_like(p)
    inside = np.zeros(len(p), dtype=bool)
    for length in lengths:
        if len(rows) == 0:
            break
        key = turned >> (6 * (DEPTH - length))
        new = np.flatnonzero(np.diff(key, prepend=-1))
        times = np.add.reduceat(n[rows], new).astype(float)
        before = p[new]
        _, context = np.unique(key[new] % SYMBOLS**length, return_inverse=True)
        total = np.bincount(context, weights=times)
        gain = np.bincount(context, weights=times * np.log(np.maximum(times, 1) / before)) - total * np.log(np.maximum(total, 1))
        kept = ((total >= CONTEXT_COUNT) & (gain >= DIVERGENCE))[context]
        after = np.where(kept, (times + SMOOTHING * before) / (total[context] + SMOOTHING), before)
        of_row = np.repeat(np.arange(len(new)), np.diff(new, append=len(rows)))
        p = after[of_row]
        out[rows] = p
        stay = kept[of_row]
        rows, turned, p = rows[stay], turned[stay], p[stay]
    inside[rows] = True
    return out, inside


def score_grams(grams: DataFrame, shared_bytes: int) -> DataFrame:
    """(gram, places, score): the natural logarithm of the last symbol's probability after the others.

    The tree's top has at most ``SYMBOLS ** (TOP + 1)`` grams and grows first. Below it, the contexts that end in the
    same ``TOP + 1`` symbols make a branch, which no other branch bears on; each has at most ``SYMBOLS ** (DEPTH - TOP)``
    grams, whatever the size of the training texts.
    """
    counted = grams.groupBy((F.col("gram") % SYMBOLS ** (TOP + 1)).alias("gram")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds"))
    top = counted.toPandas()
    keys, n = top["gram"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    root = np.bincount(keys % SYMBOLS, weights=n, minlength=SYMBOLS)
    root = (root + 1) / (root.sum() + SYMBOLS)
    p, inside = grow_tree(keys, n, root[keys % SYMBOLS], range(1, TOP + 1))
    probability, deeper = np.ones(SYMBOLS ** (TOP + 1)), np.zeros(SYMBOLS ** (TOP + 1), dtype=bool)
    probability[keys], deeper[keys] = p, inside
    shared = grams.sparkSession.sparkContext.broadcast((probability, deeper))

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        probability, deeper = shared.value
        gram = rows["gram"].to_numpy()
        above = gram % SYMBOLS ** (TOP + 1)
        p = probability[above]
        grows = deeper[above]
        p[grows] = grow_tree(gram[grows], rows["n"].to_numpy()[grows], p[grows], range(TOP + 1, DEPTH + 1))[0]
        spread = np.where(gram % SYMBOLS == _SHARED, np.log(shared_bytes), 0.0)
        return pd.DataFrame({"gram": gram, "places": rows["places"], "score": np.log(p) - spread})

    packs = int(top["kinds"].sum()) // PACK_GRAMS + 1
    branch = F.shiftright("gram", 6) % SYMBOLS ** (TOP + 1)
    packed = grams.withColumn("pack", F.pmod(F.xxhash64(branch), F.lit(packs)))
    return packed.groupBy("pack").applyInPandas(score, "gram long, places long, score double")


def most_frequent(grams: DataFrame, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``limit`` of the most frequent grams, sorted, and their scores; then an entry for all others, without a score."""
    step = F.floor(4 * F.log2("places"))
    least, held = 0, 0
    for r in sorted(grams.groupBy(step.alias("step")).agg(F.count("*").alias("n")).collect(), reverse=True):
        held += r["n"]
        if held > limit:
            least = r["step"] + 1
            break
    table = grams.where(step >= least).select("gram", "score").toArrow()
    gram, score = (table.column(c).to_numpy() for c in ("gram", "score"))
    order = np.argsort(gram)
    return np.append(gram[order], 2**62), np.append(score[order], 0.0)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, count) over all texts; words are 64-bit hashes."""

    def count(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in rows:
            words, n = np.unique(hashed_words([t.encode() for t in batch["text"]])[0], return_counts=True)
            yield pd.DataFrame({"word": words.view(np.int64), "count": n})

    return docs.select("text").mapInPandas(count, "word long, count long").groupBy("word").agg(F.sum("count").alias("count"))


def score_texts(docs: DataFrame, training: F.Column, common_grams: int = COMMON_GRAMS) -> DataFrame:
    """Both models' scores of every text, learned from the rows where ``training`` holds.

    ``docs`` has doc_id and text and is read five times.
    """
    spark = docs.sparkSession
    train = docs.where(training)
    symbol_of, shared_bytes = byte_symbols(train)
    marked = docs.select("text", F.coalesce(training, F.lit(False)).alias("training"))
    grams = stored(score_grams(stored(count_grams(marked, symbol_of), "grams"), shared_bytes), "gram-scores")
    counts = stored(word_counts(train), "words")
    ends = train.count()
    words, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    total, kinds = words + ends, distinct + (ends > 0)
    common = counts.where(F.col("count") >= max(2, total * COMMON_SHARE)).toPandas()
    word, often = common["word"].to_numpy().view(np.uint64), common["count"].to_numpy()
    order = np.argsort(word)
    # The last entry of each table stands for everything that the table lacks.
    shared = spark.sparkContext.broadcast((
        *most_frequent(grams, common_grams),
        np.append(word[order], np.uint64(2**64 - 1)), np.append(np.log10(often[order] + 1.0), 0.0),
    ))

    def rows_of(ids: np.ndarray, kind: int, key, times, score=0.0, known=0, weight=0.0) -> pd.DataFrame:
        return pd.DataFrame(
            {"doc_id": ids, "kind": kind, "key": key, "times": times, "score": score, "known": known, "weight": weight}
        )

    def score(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        common, gram_scores, known, weight = shared.value
        for batch in rows:
            texts = [t.encode() for t in batch["text"]]
            for a, b in batches(texts):
                ids = batch["doc_id"].to_numpy()[a:b]
                words, at = hashed_words(texts[a:b])
                text_of = np.repeat(np.arange(b - a), np.diff(at))
                place = np.searchsorted(known, words)
                found = known[place] == words
                grams, starts = to_grams(texts[a:b], symbol_of)
                distinct, which = np.unique(grams, return_inverse=True)
                at_gram = np.searchsorted(common, distinct)
                held = common[at_gram] == distinct
                yield rows_of(
                    ids, _TEXT, 0, np.diff(at) + 1,
                    np.add.reduceat(np.where(held, gram_scores[at_gram], 0.0)[which], starts),
                    np.bincount(text_of[found], minlength=len(ids)),
                    np.bincount(text_of[found], weights=weight[place[found]], minlength=len(ids)),
                )
                # What the tables lack is joined by key.
                other = np.flatnonzero(~held[which])
                yield rows_of(ids[np.searchsorted(starts, other, side="right") - 1], _GRAM, grams[other], 1)
                yield rows_of(ids[text_of[~found]], _WORD, words[~found].view(np.int64), 1)

    scored = stored(
        docs.mapInPandas(score, "doc_id long, kind int, key long, times long, score double, known long, weight double"), "scored"
    )
    rare = (
        scored.where(F.col("kind") == _WORD)
        .select("doc_id", F.col("key").alias("word"))
        .join(counts, "word")
        .groupBy("doc_id")
        .agg(F.count("*").alias("more"), F.sum(F.log10(F.col("count") + 1.0)).alias("more_weight"))
    )
    rare_grams = (
        scored.where(F.col("kind") == _GRAM)
        .select("doc_id", F.col("key").alias("gram"))
        .join(grams.select("gram", F.col("score").alias("each")), "gram")
        .groupBy("doc_id")
        .agg(F.sum("each").alias("more_score"))
    )
    zero = F.lit(0)
    return scored.where(F.col("kind") == _TEXT).join(rare, "doc_id", "left").join(rare_grams, "doc_id", "left").select(
        "doc_id",
        F.col("times").alias("n_tokens"),
        (F.col("known") + F.coalesce("more", zero) + (1 if ends else 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (
            F.col("weight") + F.coalesce("more_weight", zero) + float(np.log10(ends + 1.0))
            - F.col("times") * float(np.log10(total + kinds + 1.0))
        ).alias("base_score"),
        ((F.col("score") + F.coalesce("more_score", F.lit(0.0))) / float(np.log(10))).alias("score"),
    )


def language_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's log10 probability under both models; one fold of seven is held out of the training."""
    docs = id_and_text(read_documents(spark, source_dir))
    held_out = fold_of("doc_id", FOLDS) == HELD_OUT
    return score_texts(docs, ~held_out).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
