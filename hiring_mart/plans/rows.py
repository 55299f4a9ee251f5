"""Row-level views of the staged postings, one per reshaping step of the star build.

They expose what the dimension and fact jobs see: benefit elements, applicant
elements, applicant skills, converted epoch texts, age bands and the distinct
posting rows. Null and empty arrays give no rows; a null element gives a row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.functions.bands import age_band
from hiring_mart.functions.epoch import epoch_date, epoch_seconds
from hiring_mart.operators.reshape import unnest_records, unnest_values
from hiring_mart.schemas import POSTING_COLUMNS
from hiring_mart.sources.tables import read_postings


def benefit_elements(postings: DataFrame) -> DataFrame:
    """One row per benefits element with its job id."""
    return unnest_values(postings, "benefits", ["id"], alias="benefit")


def applicant_records(postings: DataFrame) -> DataFrame:
    """One row per applicants element with its job id, fields flattened (null elements give null fields)."""
    elements = unnest_records(postings, "applicants", ["id"], alias="app")
    return elements.select("id", "app.firstName", "app.lastName", "app.skills", "app.age", "app.applicationDate")


def applicant_skills(postings: DataFrame) -> DataFrame:
    """One row per skills element of each applicant element: job id, person and skill."""
    elements = unnest_records(postings, "applicants", ["id"], alias="app")
    return elements.select("id", "app.firstName", "app.lastName", "app.age", F.explode("app.skills").alias("skill"))


def epoch_conversions(postings: DataFrame) -> DataFrame:
    """Every publication and application epoch text with its usable seconds and UTC date."""
    publication = postings.where(F.col("adverts").isNotNull()).select(
        F.lit("publication").alias("field"), F.col("adverts.publicationDateTime").alias("text")
    )
    application = (
        postings.select(F.explode("applicants").alias("app"))
        .where(F.col("app").isNotNull())
        .select(F.lit("application").alias("field"), F.col("app.applicationDate").alias("text"))
    )
    texts = publication.unionByName(application)
    return texts.select("field", "text", epoch_seconds("text").alias("seconds"), epoch_date("text").alias("date"))


def age_bands(postings: DataFrame) -> DataFrame:
    """Each distinct non-null applicant age with its band label."""
    ages = postings.select(F.explode("applicants").alias("app")).select(F.col("app.age").alias("age"))
    return ages.where(F.col("age").isNotNull()).distinct().select("age", age_band("age").alias("age_range"))


def distinct_postings(postings: DataFrame) -> DataFrame:
    """Postings rows with exact copies removed (nested values compared whole)."""
    return postings.select(*POSTING_COLUMNS).distinct()


def _postings_job(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(read_postings(spark, source_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


benefit_elements_job = _postings_job(benefit_elements)
applicant_records_job = _postings_job(applicant_records)
applicant_skills_job = _postings_job(applicant_skills)
epoch_conversions_job = _postings_job(epoch_conversions)
age_bands_job = _postings_job(age_bands)
distinct_postings_job = _postings_job(distinct_postings)
