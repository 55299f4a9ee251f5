"""Language identification by compression.

Each language has a raw-content zstandard dictionary cut from labelled texts. A
text is compressed with every dictionary, in short pieces so that the
dictionary and not the text's own past decides, and the dictionary that leaves
the fewest bytes names the language. Where another one comes close, the
language is rejected.

Only letters count: texts are lower-cased and everything else becomes a blank.
A null text, or one without any letter, has no language and a score of 0.
Equal sizes go to the language with more labelled texts, then to the first in
alphabetical order. Without labelled texts no language is known and every
result is null. Columns other than the key, the text and the label are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.llm.toxicity import fold_of
from hiring_mart.llm.work import read_documents

#: Labelled texts read per language, and the characters taken from the middle of each.
EXCERPTS = 256
EXCERPT_CHARS = 600
DICTIONARY_BYTES = 65_536
PIECE_BYTES = 2000
LEVEL = 6
#: The least share of bytes by which the best language must beat the next.
MARGIN = 0.01
UNKNOWN = "und"
#: Texts whose fold is 1 of these are held out.
FOLDS = 3


def letters(text: Column) -> Column:
    """A text's lower-case words, everything but letters and their marks turned into blanks."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))


@dataclass
class CompressionClassifier:
    """Dictionaries by language, the commonest language first."""

    dictionaries: dict[str, bytes]
    _compressors: list = field(default_factory=list, repr=False)

    def __getstate__(self) -> dict:
        return {"dictionaries": self.dictionaries, "_compressors": []}

    def sizes(self, text: bytes) -> list[int]:
        """The compressed size of a text with each dictionary."""
        if not self._compressors:
            settings = zstandard.ZstdCompressionParameters.from_level(
                LEVEL, write_content_size=False, write_checksum=False, write_dict_id=False
            )
            for content in self.dictionaries.values():
                known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                known.precompute_compress(compression_params=settings)
                self._compressors.append(zstandard.ZstdCompressor(dict_data=known, compression_params=settings))
        pieces = [text[i : i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
        return [sum(len(c.compress(p)) for p in pieces) for c in self._compressors]

    def closest(self, text: bytes) -> tuple[str | None, float, float]:
        """The language with the smallest size, its score, and its lead over the next as a share of bytes.

        The score halves the weight of a language for every byte that it
        needs more than the best one.
        """
        if not text or not self.dictionaries:
            return None, 0.0, 0.0
        sizes = self.sizes(text)
        best = min(sizes)
        following = sorted(sizes)[1] if len(sizes) > 1 else None
        lead = 1.0 if following is None else (following - best) / following
        score = 1 / sum(2.0 ** max(best - s, -1000) for s in sizes)
        return list(self.dictionaries)[sizes.index(best)], score, lead


def learn_languages(docs: DataFrame, excerpts: int = EXCERPTS) -> CompressionClassifier:
    """Dictionaries from at most ``excerpts`` texts of each language of ``docs`` (doc_id, text, lang).

    All labelled texts are dealt into so many groups by a hash of their key,
    and the one with the smallest hash speaks for its group.
    """
    usable = F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    labelled = docs.where(usable).select("lang", "text", F.xxhash64("doc_id").alias("draw"))
    drawn = labelled.groupBy("lang", F.pmod("draw", F.lit(excerpts)).alias("part")).agg(
        F.min("draw").alias("draw"), F.count("*").alias("texts")
    )
    start = F.greatest(F.lit(1), F.floor((F.char_length("text") - EXCERPT_CHARS) / 2)).cast("int")
    # At most ``excerpts`` rows per language, so small enough for every task.
    chosen = labelled.join(F.broadcast(drawn), ["lang", "draw"])
    rows = chosen.select("lang", "draw", "texts", letters(F.col("text")).alias("text")).select(
        "lang", "draw", "texts", F.substring("text", start, F.lit(EXCERPT_CHARS)).alias("text")
    )
    texts: dict[str, list[str]] = {}
    known: dict[str, int] = {}
    for row in sorted(rows.collect()):  # a bounded number of excerpts per language
        texts.setdefault(row["lang"], []).append(row["text"])
        known[row["lang"]] = known.get(row["lang"], 0) + row["texts"]
    order = sorted(texts, key=lambda lang: (-known[lang], lang))
    return CompressionClassifier({x: " ".join(texts[x]).encode()[:DICTIONARY_BYTES] for x in order})


def identify_languages(docs: DataFrame, model: CompressionClassifier, margin: float = MARGIN) -> DataFrame:
    """doc_id, closest language, score, lead, and lang: the closest unless its lead is below ``margin``."""

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.closest(text.as_py().encode()) for text in batch.column("text")]
            closest, scores, leads = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(closest, pa.string()), pa.array(scores, pa.float64()), pa.array(leads, pa.float64())],
                names=["doc_id", "closest", "score", "lead"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(letters(F.col("text")), F.lit("")).alias("text"))
    found = texts.mapInArrow(classify, "doc_id long, closest string, score double, lead double")
    return found.withColumn("lang", F.when(F.col("lead") >= margin, F.col("closest")))


def language_id_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The closest language of every document, learned from the labelled documents that are not held out."""
    docs = read_documents(spark, source_dir)
    held_out = fold_of("doc_id", FOLDS) == 1
    model = learn_languages(docs.where(~held_out))
    return identify_languages(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.coalesce("closest", F.lit(UNKNOWN)).alias("lang_pred"),
        "score",
        F.col("lang").isNull().alias("rejected"),
    )
