"""What happens to staged applications on their way out: into the fact table, and to other teams."""

import hmac
import secrets

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.functions.bands import age_band
from hiring_mart.functions.epoch import epoch_date
from hiring_mart.operators.reshape import complete_person
from hiring_mart.plans.star import advert_members, job_members
from hiring_mart.sources.storage import mart_root, publish
from hiring_mart.sources.tables import read_postings

#: Session setting with the secret behind the pseudonyms. Spark keeps settings of such names out of its logs.
SECRET_CONF = "hiring_mart.pseudonym.secret"

FATES = [
    "null_element",
    "null_job_id",
    "null_company",
    "null_advert",
    "incomplete_person",
    "no_job_row",
    "no_advert_row",
    "repeat",
    "loaded",
]


def application_loss_audit(postings: DataFrame) -> DataFrame:
    """How many applicant elements reach the fact table, and which rule of its build the others fail first.

    One row per fate: its elements, and the fact rows that they give. An
    application whose job or advert has several versions gives several rows.
    Equal elements are counted together before anything is joined.
    """
    rows = postings.select(
        F.col("id").alias("job_id"),
        F.col("adverts.id").alias("advert_id"),
        F.col("adverts.publicationDateTime").alias("pub_text"),
        "company",
        F.explode("applicants").alias("app"),
    )
    app = F.col("app")
    fate = (
        F.when(app.isNull(), "null_element")
        .when(F.col("job_id").isNull(), "null_job_id")
        .when(F.col("company").isNull(), "null_company")
        .when(F.col("advert_id").isNull() | F.col("pub_text").isNull(), "null_advert")
        .when(~complete_person(app), "incomplete_person")
    )
    # Elements that already have a fate need no more than that.
    grain = [F.when(fate.isNull(), F.col(c)).alias(c) for c in rows.columns]
    counted = rows.select(fate.alias("fate"), *grain).groupBy("fate", *rows.columns).agg(F.count("*").alias("n"))
    jobs = job_members(postings).groupBy(F.col("id").alias("job_id")).agg(F.count("*").alias("job_rows"))
    adverts = advert_members(postings).groupBy(F.col("id").alias("advert_id")).agg(F.count("*").alias("advert_rows"))
    joined = counted.drop("app").join(jobs, "job_id", "left").join(adverts, "advert_id", "left")

    zero = F.lit(0).cast("bigint")
    missing = F.coalesce("fate", F.when(F.col("job_rows").isNull(), "no_job_row").when(F.col("advert_rows").isNull(), "no_advert_row"))
    lost = F.array(F.struct(missing.alias("fate"), F.col("n").alias("elements"), zero.alias("fact_rows")))
    kept = F.array(
        F.struct(F.lit("repeat").alias("fate"), (F.col("n") - 1).alias("elements"), zero.alias("fact_rows")),
        F.struct(F.lit("loaded").alias("fate"), F.lit(1).cast("bigint").alias("elements"), (F.col("job_rows") * F.col("advert_rows")).alias("fact_rows")),
    )
    found = joined.select(F.inline(F.when(missing.isNotNull(), lost).otherwise(kept)))
    # Every fate has a row, whether or not it befell anything.
    none = postings.sparkSession.createDataFrame([(f, 0, 0) for f in FATES], "fate string, elements bigint, fact_rows bigint")
    return found.union(none).groupBy("fate").agg(F.sum("elements").alias("elements"), F.sum("fact_rows").alias("fact_rows"))


def pseudonymized_applications(postings: DataFrame, secret: bytes) -> DataFrame:
    """Every application without personal data: persons as pseudonyms, ages as bands.

    A pseudonym is a keyed digest (HMAC-SHA-256) of first name, last name and
    age, so it is the same for one person wherever the same ``secret`` is used,
    and without the secret no name can be tried out. The digest is taken in a
    Python function because a secret inside a column expression would show in
    query plans and logs. A person without a name or an age has no pseudonym.
    """

    @F.pandas_udf("string")
    def pseudonym(person: pd.Series) -> pd.Series:
        return person.map(lambda p: None if p is None else hmac.digest(secret, p.encode(), "sha256").hex())

    rows = postings.select(F.col("id").alias("job_id"), F.explode("applicants").alias("app")).where(F.col("app").isNotNull())
    # JSON keeps the three apart, whatever characters they hold.
    person = F.when(complete_person(F.col("app")), F.to_json(F.struct("app.firstName", "app.lastName", "app.age")))
    return rows.select(
        "job_id",
        pseudonym(person).alias("person"),
        age_band("app.age").alias("age_range"),
        "app.skills",
        epoch_date("app.applicationDate").alias("application_date"),
    )


def application_loss_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the account of all staged applications."""
    return publish(spark, application_loss_audit(read_postings(spark, source_dir)), mart_root(spark, source_dir), "application_loss_audit")


def pseudonymized_applications_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications to share, under the session's secret; without one, under a secret that is forgotten after this run."""
    secret = spark.conf.get(SECRET_CONF, None)
    return pseudonymized_applications(read_postings(spark, source_dir), secret.encode() if secret else secrets.token_bytes(32))
