"""One spelling for texts of the staged postings that differ in case, blanks or Unicode form only."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.functions.text import plain_and_folded
from hiring_mart.schemas import POSTING_COLUMNS
from hiring_mart.sources.storage import mart_root, publish
from hiring_mart.sources.tables import read_postings

ROW_FIELDS = ["company", "sector", "title", "city"]


def _texts_of_row() -> Column:
    """All texts of a posting that have a standard spelling, with the field that each belongs to."""

    def of(field: str, values: Column) -> Column:
        return F.coalesce(F.transform(values, lambda v: F.struct(F.lit(field).alias("field"), v.alias("value"))), F.array())

    applicants = F.filter("applicants", lambda a: a.isNotNull())
    skills = F.flatten(F.filter(applicants["skills"], lambda s: s.isNotNull()))
    return F.concat(
        *[of(c, F.array(c)) for c in ROW_FIELDS],
        of("status", F.array("adverts.status")),
        of("benefits", F.col("benefits")),
        of("firstName", applicants["firstName"]),
        of("lastName", applicants["lastName"]),
        of("skills", skills),
    )


def spelling_changes(postings: DataFrame) -> DataFrame:
    """(field, value, standard) for every text that is not in its standard spelling.

    Only distinct values are normalised. Variants of one field share their
    plain text after case folding; the commonest plain text among them is the
    standard, the first in code-point order where several are.
    """
    values = postings.select(F.inline(_texts_of_row())).where("value IS NOT NULL").groupBy("field", "value").agg(F.count("*").alias("n"))
    forms = values.withColumn("form", plain_and_folded("value")).select("field", "value", "n", "form.plain", "form.folded")
    spellings = forms.groupBy("field", "folded", "plain").agg(F.sum("n").alias("n"))
    standard = spellings.groupBy("field", "folded").agg(F.min(F.struct((-F.col("n")).alias("rank"), "plain"))["plain"].alias("standard"))
    return forms.join(standard, ["field", "folded"]).where("value <> standard").select("field", "value", "standard")


def standardize_postings(postings: DataFrame) -> DataFrame:
    """The postings with company, sector, title, city, advert status, benefits, names and skills in their standard spelling.

    Each distinct posting learns only the changes to its own texts, so that the
    vocabulary, which grows with the data, is never held in one place.
    """
    # Copies of a posting share an identity, and so their changes. Every text carries it, so it is kept short.
    rows = postings.select(*POSTING_COLUMNS).withColumn("_row", F.unhex(F.md5(F.to_json(F.struct(*POSTING_COLUMNS)))))
    texts = rows.select("_row", F.inline(F.array_distinct(_texts_of_row())))
    entry = F.struct(F.concat("field", F.lit(":"), "value").alias("key"), F.col("standard").alias("value"))
    # The texts of copies come several times, so the set of changes is taken.
    changes = texts.join(spelling_changes(postings), ["field", "value"]).groupBy("_row").agg(F.map_from_entries(F.collect_set(entry)).alias("_changes"))
    joined = rows.join(changes, "_row", "left")

    def standard(field: str, value: Column) -> Column:
        return F.coalesce(F.try_element_at("_changes", F.concat(F.lit(f"{field}:"), value)), value)

    def person(a: Column) -> Column:
        names = {n: standard(n, a[n]) for n in ("firstName", "lastName")}
        skills = F.transform(a["skills"], lambda s: standard("skills", s))
        return F.when(a.isNotNull(), a.withField("firstName", names["firstName"]).withField("lastName", names["lastName"]).withField("skills", skills))

    advert = F.col("adverts")
    changed = {
        **{c: standard(c, F.col(c)) for c in ROW_FIELDS},
        "adverts": F.when(advert.isNotNull(), advert.withField("status", standard("status", F.col("adverts.status")))),
        "benefits": F.transform("benefits", lambda b: standard("benefits", b)),
        "applicants": F.transform("applicants", person),
    }
    return joined.withColumns(changed).select(*POSTING_COLUMNS)


def standardize_postings_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the staged postings in standard spelling."""
    return publish(spark, standardize_postings(read_postings(spark, source_dir)), mart_root(spark, source_dir), "standardized_postings")
