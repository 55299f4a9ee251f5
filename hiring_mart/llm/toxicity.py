"""Toxic documents, found by a small convolutional text classifier.

Words and their beginnings are hashed into embeddings; filters over one, two
and three words in a row slide over the whole text, each keeps its strongest
response, and a logistic layer turns those into a score.

The network learns from every labelled document that is not held out. They are
passed over several times. In each pass every task trains a copy of the network
on its own documents, and the copies are then averaged. Thresholds are set per
language on a fifth of the labelled documents, which the training does not see;
the language is never an input of the score.

Null and empty texts get the score of a text without words. Without labels of
both kinds every score is 0. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.llm.words import _BLANK, batches, prefix_hashes, span_hashes
from hiring_mart.llm.work import id_and_text, read_documents, stored
from hiring_mart.sources.tables import table_path

#: Small tables are passed over until so many texts were seen, within these numbers of passes.
TEXTS_SEEN = 100_000
PASSES = (3, 12)
BUCKETS = 1 << 16
WIDTHS = (1, 2, 3)
FOLDS = 5
_PUNCTUATION = bytes(32 if chr(i) in ".,;:!?\"()[]{}<>|/\\*_~`=+#%&@^$'-" else i for i in range(256))


def fold_of(id_col: str, folds: int) -> F.Column:
    """The remainder of the key's checksum, which assigns rows to folds for good."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def word_features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word, of its first four and its first six bytes; and the words of each text."""
    data = np.frombuffer(b" ".join(texts).lower().translate(_PUNCTUATION) + b" ", dtype=np.uint8)
    visible = np.concatenate([[False], ~_BLANK[data]])
    edges = np.flatnonzero(visible[1:] != visible[:-1])
    starts, ends = edges[0::2], edges[1::2]
    sums = prefix_hashes(data)
    spans = [ends, np.minimum(ends, starts + 4), np.minimum(ends, starts + 6)]
    ids = np.stack([span_hashes(sums, starts, e) % np.uint64(BUCKETS) for e in spans], axis=1).astype(np.int32)
    counts = np.diff(np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts])), prepend=0)
    return ids, counts


@dataclass
class ConvolutionalClassifier:
    """Hashed embeddings, filters of several widths, max pooling, and a logistic layer."""

    size: int = 8
    filters: int = 8
    seed: int = 7
    thresholds: dict[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        rng = np.random.default_rng(self.seed)
        pooled = self.filters * len(WIDTHS)
        self.weights = {
            "embedding": rng.normal(0, 0.1, (BUCKETS + 1, self.size)),
            **{f"filter{w}": rng.normal(0, 0.5, (w, self.size, self.filters)) for w in WIDTHS},
            "bias": np.zeros(pooled),
            "out": np.abs(rng.normal(0, 0.5, pooled)),
            "level": np.array([-1.0]),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}
        self.weights["embedding"][BUCKETS] = 0
        self.known = np.zeros(BUCKETS + 1, dtype=np.int32)

    def _pooled(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The filters' strongest responses per text, and what the gradient needs."""
        pad = max(WIDTHS) - 1
        rows = np.full((len(ids) + pad * len(counts) + 1, ids.shape[1]), BUCKETS, dtype=np.int32)
        rows[np.arange(len(ids)) + pad * np.repeat(np.arange(len(counts)), counts)] = self.known[ids]
        words = self.weights["embedding"][rows].sum(axis=1)
        starts = np.cumsum(counts + pad) - counts - pad
        cuts = np.stack([starts, starts + np.maximum(counts, 1)], axis=1).ravel()
        strongest = []
        for w in WIDTHS:
            kernel = self.weights[f"filter{w}"]
            response = words @ kernel[0]
            for j in range(1, w):
                response[:-j] += words[j:] @ kernel[j]
            strongest.append((response, np.maximum.reduceat(response, cuts, axis=0)[::2]))
        return np.concatenate([s for _, s in strongest], axis=1), rows, cuts, [r for r, _ in strongest]

    def _probability(self, pooled: np.ndarray) -> np.ndarray:
        logit = np.maximum(pooled + self.weights["bias"], 0) @ self.weights["out"] + self.weights["level"]
        return 1 / (1 + np.exp(-np.clip(logit.astype(np.float64), -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability that each text is toxic."""
        out = [np.zeros(0)]
        for first, end in batches(texts):
            out.append(self._probability(self._pooled(*word_features(texts[first:end]))[0]))
        return np.concatenate(out)

    def know(self, seen: np.ndarray) -> None:
        """Takes in how many texts have each feature. Those in fewer than three share the embedding of padding."""
        self.known = np.append(np.where(seen >= 3, np.arange(BUCKETS), BUCKETS), BUCKETS).astype(np.int32)

    def fit(self, groups: Iterable[tuple[list[bytes], np.ndarray]], turn: int = 0, batch: int = 32, rate: float = 0.01) -> int:
        """Trains with Adam in one pass over groups of texts and their labels; returns the number of texts."""
        rng = np.random.default_rng([self.seed, turn])
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.weights.items()}
        step = total = 0
        for texts, labels in groups:
            features = [word_features([t]) for t in texts]
            order = rng.permutation(len(texts))
            total += len(texts)
            for at in range(0, len(order), batch):
                some = order[at : at + batch]
                gradient = self._gradient(
                    np.concatenate([features[i][0] for i in some]), np.concatenate([features[i][1] for i in some]), labels[some]
                )
                step += 1
                for k, g in gradient.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.001 * (g * g - v)
                    self.weights[k] -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)
                self.weights["embedding"][BUCKETS] = 0
        return total

    def _gradient(self, ids: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        pooled, rows, cuts, responses = self._pooled(ids, counts)
        error = ((self._probability(pooled) - labels) / len(labels)).astype(np.float32)
        active = np.maximum(pooled + self.weights["bias"], 0)
        back = error[:, None] * self.weights["out"] * (active > 0)
        out = {k: np.zeros_like(v) for k, v in self.weights.items()}
        out["out"], out["level"], out["bias"] = active.T @ error, error.sum(keepdims=True), back.sum(axis=0)
        for n, w in enumerate(WIDTHS):
            kernel, push = self.weights[f"filter{w}"], back[:, n * self.filters : (n + 1) * self.filters]
            where = np.stack([responses[n][a:b].argmax(axis=0) + a for a, b in cuts.reshape(-1, 2)])
            for j in range(w):
                at = rows[where + j]  # texts x filters x features
                words = self.weights["embedding"][at].sum(axis=2)
                out[f"filter{w}"][j] = np.einsum("tf,tfd->df", push, words)
                to_words = push[:, :, None] * kernel[j].T[None]
                for part in range(at.shape[2]):
                    np.add.at(out["embedding"], at[:, :, part], to_words)
        return out

    def calibrate(self, lang: str, scores: np.ndarray, clean: np.ndarray, toxic: np.ndarray) -> None:
        """Sets a language's threshold to the one with the fewest errors, if it has labels of both kinds.

        ``clean`` and ``toxic`` count the texts at each of the ascending scores.
        """
        if clean.sum() and toxic.sum():
            options = np.append((scores[1:] + scores[:-1]) / 2, 0.5)
            at = np.searchsorted(scores, options)
            wrong = np.append(0, np.cumsum(toxic))[at] + clean.sum() - np.append(0, np.cumsum(clean))[at]
            best = options[wrong == wrong.min()]
            self.thresholds[lang] = float(best[np.abs(best - 0.5).argmin()])


def _summed(rows: DataFrame, of_task: Callable[[Iterator[pa.RecordBatch]], dict[str, np.ndarray]]) -> dict[str, np.ndarray]:
    """The arrays that each task makes of its rows, added up over all tasks."""

    def emit(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, array in of_task(batches_).items():
            yield pa.RecordBatch.from_pydict({"name": [name], "value": [array.astype(np.float32).tobytes()]})

    def add(one: dict[str, np.ndarray], other: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        return {k: one.get(k, 0) + other.get(k, 0) for k in one | other}

    parts = rows.mapInArrow(emit, "name string, value binary").rdd
    return parts.map(lambda r: {r["name"]: np.frombuffer(r["value"], dtype=np.float32)}).treeReduce(add)


def _labelled(batches_: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    for batch in batches_:
        yield [t.encode() for t in batch.column("text").to_pylist()], batch.column("toxic").to_numpy()


def _text_counts(batches_: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """In how many texts each feature is."""
    seen = np.zeros(BUCKETS, dtype=np.int64)
    for texts, _ in _labelled(batches_):
        for text in texts:
            seen[np.unique(word_features([text])[0])] += 1
    return {"seen": seen}


def _pass_over(rows: DataFrame, model: ConvolutionalClassifier, turn: int) -> None:
    """Trains a copy of the model in each task and moves the model to their average.

    A copy counts by its number of texts, and for the embedding of a feature only
    if its texts have that feature, so that rare words are learned at any number of tasks.
    """

    def changes(batches_: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        copy = ConvolutionalClassifier(model.size, model.filters, model.seed)
        copy.weights, copy.known = {k: v.copy() for k, v in model.weights.items()}, model.known
        texts = copy.fit(_labelled(batches_), turn)
        moved = {k: v - model.weights[k] for k, v in copy.weights.items()}
        learned = moved["embedding"].any(axis=1)
        return {k: v * texts for k, v in moved.items()} | {"texts": np.array([texts]), "learned": learned * texts}

    total = _summed(rows, changes)
    for k, v in model.weights.items():
        by = np.maximum(total["learned"], 1)[:, None] if k == "embedding" else total["texts"]
        model.weights[k] = v + total[k].reshape(v.shape) / by


def train(docs: DataFrame, labels: DataFrame) -> ConvolutionalClassifier | None:
    """A classifier from all labelled documents that are not held out, or None without both labels.

    Documents whose fold is 0 are held out and never read here.
    """
    usable = labels.where((fold_of("doc_id", FOLDS) != 0) & F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int"))
    lang = F.col("lang") if "lang" in docs.columns else F.lit("")
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.coalesce(lang, F.lit("")).alias("lang"))
    apart = F.pmod(F.xxhash64("doc_id"), F.lit(5)) == 0
    # Labels may be as many as texts, so they are merged with them at any size. Every pass reads the result again.
    rows = stored(texts.join(usable.hint("merge"), "doc_id").withColumn("apart", apart), "labelled-texts")
    sizes = {r["toxic"]: r["seen"] for r in rows.groupBy("toxic").agg(F.count_if(~F.col("apart")).alias("seen")).collect()}
    if len(sizes) < 2:
        return None
    model = ConvolutionalClassifier()
    training = rows.where("NOT apart").select("text", "toxic")
    if sum(sizes.values()):
        model.know(_summed(training, _text_counts)["seen"])
        for turn in range(int(np.clip(TEXTS_SEEN // sum(sizes.values()), *PASSES))):
            _pass_over(training, model, turn)
    scored = score_documents(rows.where("apart"), model).join(rows.select("doc_id", "lang", "toxic"), "doc_id")
    # Scores are told apart by four decimals, which bounds what the driver gets of each language.
    counts = scored.groupBy("lang", F.round("score", 4).alias("score")).agg(
        F.count_if(F.col("toxic") == 0).alias("clean"), F.count_if(F.col("toxic") == 1).alias("toxic")
    )
    table = counts.orderBy("lang", "score").toPandas()
    for name, own in table.groupby("lang"):
        model.calibrate(str(name), *[own[c].to_numpy() for c in ("score", "clean", "toxic")])
    return model


def score_documents(docs: DataFrame, model: ConvolutionalClassifier | None) -> DataFrame:
    """doc_id and score of every whole text."""

    def score(batches_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches_:
            texts = [t.encode() for t in batch.column("text").to_pylist()]
            scores = model.score(texts) if model else np.zeros(len(texts))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return id_and_text(docs).mapInArrow(score, "doc_id long, score double")


def is_toxic(model: ConvolutionalClassifier | None) -> F.Column:
    """Whether a row's ``score`` reaches the threshold of its ``lang``."""
    out = F.lit(0.5)
    for lang, threshold in (model.thresholds if model else {}).items():
        out = F.when(F.col("lang") == lang, threshold).otherwise(out)
    return F.col("score") >= out


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's toxicity score, learned from the labels of the documents not held out."""
    docs = read_documents(spark, source_dir)
    model = train(docs, spark.read.parquet(table_path(source_dir, "labels")))
    return score_documents(docs, model).select(
        "doc_id",
        (fold_of("doc_id", FOLDS) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
