"""Readers for the staged postings, the landing lines and the calendar sheet.

Each reader takes the folder that holds the tables and returns a DataFrame
under the declared schema, so no schema inference pass runs and Parquet
column pruning and filter pushdown apply to everything downstream.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.schemas import CALENDAR_SCHEMA, POSTING_SCHEMA


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Staged postings, one row per posting document, under the declared nested schema."""
    return spark.read.schema(POSTING_SCHEMA).parquet(table_path(source_dir, "postings"))


def read_posting_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw landing lines: source_file, line_no, landed_at (UTC instant), value."""
    lines = spark.read.parquet(table_path(source_dir, "posting_lines"))
    return lines.select(
        F.col("source_file").cast("string"),
        F.col("line_no").cast("int"),
        F.col("landed_at").cast("timestamp"),
        F.col("value").cast("string"),
    )


def read_calendar_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """The hand-made calendar sheet, typed as declared (date_key as int)."""
    sheet = spark.read.parquet(table_path(source_dir, "calendar_master"))
    return sheet.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in CALENDAR_SCHEMA.fields])


def read_calendar_csv(spark: SparkSession, uri: str) -> DataFrame:
    """The calendar sheet exported as CSV with a header row, under the declared schema.

    Quotes inside a value are doubled, as spreadsheets write them; an empty
    field is null and a quoted empty one an empty text. A header that names
    other columns is an error.
    """
    # A field without anything reads as this character, which no sheet holds, and so as null.
    nothing = "\0"
    options = {"header": True, "enforceSchema": False, "escape": '"', "nullValue": nothing, "emptyValue": "", "multiLine": True}
    return spark.read.schema(CALENDAR_SCHEMA).options(**options).csv(uri)


def read_landing_files(spark: SparkSession, uri: str) -> DataFrame:
    """The lines of all files below a folder, in the columns of the landing lines.

    source_file is the file's path and landed_at its time of change. A file may
    be read by several tasks, so line_no is not counted but put together from
    the place where a task began to read and the line's turn there; it ascends
    within the file and has gaps.
    """
    lines = spark.read.option("recursiveFileLookup", True).option("lineSep", "\n").text(uri)
    turn = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    start = F.col("_metadata.file_block_start").cast("decimal(19,0)")
    return lines.select(
        F.col("_metadata.file_path").alias("source_file"),
        (start * F.lit(1 << 33).cast("decimal(10,0)") + turn.cast("decimal(10,0)")).cast("decimal(30,0)").alias("line_no"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        "value",
    )


def read_postings_json(spark: SparkSession, uri: str, multi_line: bool = False) -> DataFrame:
    """Posting documents from JSON files under the declared schema.

    Line mode (the default) reads one object, or one array of objects, per
    line. ``multi_line`` reads each file as one JSON document, for files
    holding one pretty-printed array; never use it on JSON Lines files, where
    it keeps only a file's first record.
    """
    return spark.read.schema(POSTING_SCHEMA).option("multiLine", multi_line).json(uri)
