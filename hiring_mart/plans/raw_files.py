"""The whole warehouse from files: raw postings and the calendar sheet's export."""

from pyspark.sql import DataFrame, SparkSession

from hiring_mart.plans.landing import staging_report
from hiring_mart.plans.star import Star
from hiring_mart.plans.warehouse import ROLE_VIEWS, load_warehouse
from hiring_mart.schemas import POSTING_COLUMNS
from hiring_mart.sources.landing import landing_objects, landing_values
from hiring_mart.sources.storage import publish, write_table
from hiring_mart.sources.tables import read_calendar_csv, read_landing_files


def stage_posting_files(spark: SparkSession, postings_uri: str, staging: str) -> DataFrame:
    """Stage the postings of all JSON files below a folder, whatever their layout.

    Replaces ``postings`` under ``staging`` as a whole, so files that changed,
    came or went since the last run count as they are now. ``staging_report``
    beside it says per file how many lines were read and how many values, lines
    or documents were dropped.
    """
    lines = read_landing_files(spark, postings_uri)
    values = publish(spark, landing_values(lines), staging, "landing_values")
    write_table(staging_report(lines, values), f"{staging}/staging_report", "staging_report")
    return publish(spark, landing_objects(values).select(*POSTING_COLUMNS), staging, "postings")


def warehouse_from_files(spark: SparkSession, postings_uri: str, calendar_uri: str, database: str, location: str) -> DataFrame:
    """Load the ten tables of ``database`` from posting files and a calendar CSV, and define its two calendar views.

    Returns (table_name, row_count) of every table and view.
    """
    postings = stage_posting_files(spark, postings_uri, f"{location}/_staging")
    counts = load_warehouse(spark, Star(postings, read_calendar_csv(spark, calendar_uri)), database, location)
    counts += [(view, spark.table(f"`{database}`.`{view}`").count()) for view in ROLE_VIEWS]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
