"""Shared helpers: reading source tables and storing intermediate ones.

Intermediate tables are written to the session's checkpoint folder, which all
executors share, so a lost executor costs the repetition of a few tasks and
nothing written by others.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.sources.storage import ensure_checkpoint_dir
from hiring_mart.sources.tables import table_path


def read_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table: doc_id and whole texts, with whatever else it carries."""
    return spark.read.parquet(table_path(source_dir, "documents"))


def new_folder(spark: SparkSession, name: str) -> str:
    """A path in the shared checkpoint folder that no earlier run has used."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once, written to the shared checkpoint folder and read back."""
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the key and the text; a null text counts as the empty text."""
    return docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    )
