"""Documents to packed training sequences, in five stages.

Toxic documents go; of each group of near duplicates the one with the smallest
doc_id stays; passages that repeat anywhere are cut out; documents that hold
benchmark items go; the rest is tokenized and packed. Each stage reads what the
one before it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.llm.decontamination import contaminated
from hiring_mart.llm.packing import pack_documents
from hiring_mart.llm.repeated_passages import without_repeated_words
from hiring_mart.llm.similarity_join import near_duplicates
from hiring_mart.llm.toxicity import is_toxic, score_documents, train
from hiring_mart.llm.work import read_documents, stored
from hiring_mart.sources.tables import table_path

#: A passage of so many words that occurs twice is cut out.
PASSAGE_WORDS = 51


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold of their language; all of them if nothing is labelled."""
    model = train(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    scored = score_documents(docs, model).join(docs.select("doc_id", lang.alias("lang")), "doc_id")
    toxic = scored.where(is_toxic(model)).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest doc_id of each component of near duplicates."""
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without passages of over 50 words that repeat. Documents that consist of nothing else go."""
    kept = without_repeated_words(docs, PASSAGE_WORDS).withColumnRenamed("kept", "_kept")
    text = F.coalesce("_kept", "text")
    joined = docs.join(kept, "doc_id", "left").where(F.col("_kept").isNull() | F.col("_kept").rlike(r"\S"))
    changed = {"text": text}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.char_length(text)).cast("long")
    return joined.withColumns(changed).select(*docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any benchmark item."""
    found = contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark"))).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in the packed sequences."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is stored before the next reads it."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
