"""Profiling and quality checks of the staged postings.

These jobs size what the dimension rules silently drop or split: rule
violations, unusable epoch texts, exact copies and conflicting versions of a
job, plus the profile, preview and row counts the staging step reports.
Row-level rules are evaluated with array higher-order functions on each
posting, so one pass over the table answers every rule.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.functions.epoch import epoch_category, epoch_date, epoch_seconds
from hiring_mart.operators.quality import describe_columns
from hiring_mart.plans import star
from hiring_mart.schemas import POSTING_COLUMNS
from hiring_mart.sources.tables import read_postings

ROW_RULES = [
    "null_id",
    "null_adverts",
    "null_advert_id",
    "null_company",
    "null_title",
    "long_title",
    "bad_status",
    "bad_publication_epoch",
    "null_benefit_element",
    "null_applicants",
    "empty_applicants",
    "repeated_row",
]
ELEMENT_RULES = [
    "null_element",
    "all_fields_null",
    "age_out_of_range",
    "bad_application_epoch",
    "applied_before_publication",
]


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _count_elements(array: Column, pred) -> Column:
    """Elements of ``array`` meeting ``pred`` (0 for a null array)."""
    return F.coalesce(F.array_size(F.filter(array, pred)), F.lit(0))


def _unpivot(row: DataFrame, names: list[str], name_col: str, value_col: str) -> DataFrame:
    pairs = ", ".join(f"'{n}', `{n}`" for n in names)
    return row.selectExpr(f"stack({len(names)}, {pairs}) as ({name_col}, {value_col})")


def _rule_flags(rows: DataFrame) -> DataFrame:
    """Per posting row: a flag per row rule and a count per element rule (plus ``__copies``)."""
    pub_text = F.col("adverts.publicationDateTime")
    pub_secs = epoch_seconds(pub_text)
    status = F.col("adverts.status")
    apps = F.col("applicants")

    def all_null(a):
        return (
            a["firstName"].isNull()
            & a["lastName"].isNull()
            & a["skills"].isNull()
            & a["age"].isNull()
            & a["applicationDate"].isNull()
        )

    return rows.select(
        "__copies",
        F.col("id").isNull().alias("null_id"),
        F.col("adverts").isNull().alias("null_adverts"),
        F.col("adverts.id").isNull().alias("null_advert_id"),
        F.col("company").isNull().alias("null_company"),
        F.col("title").isNull().alias("null_title"),
        F.coalesce(F.length("title") > 128, F.lit(False)).alias("long_title"),
        (status.isNotNull() & ~status.isin("Active", "Inactive")).alias("bad_status"),
        (pub_text.isNotNull() & epoch_date(pub_text).isNull()).alias("bad_publication_epoch"),
        F.coalesce(F.exists("benefits", lambda b: b.isNull()), F.lit(False)).alias("null_benefit_element"),
        apps.isNull().alias("null_applicants"),
        F.coalesce(F.array_size(apps) == 0, F.lit(False)).alias("empty_applicants"),
        _count_elements(apps, lambda a: a.isNull()).alias("null_element"),
        _count_elements(apps, lambda a: a.isNotNull() & all_null(a)).alias("all_fields_null"),
        _count_elements(apps, lambda a: (a["age"] < 0) | (a["age"] > 100)).alias("age_out_of_range"),
        _count_elements(
            apps,
            lambda a: a["applicationDate"].isNotNull() & epoch_date(a["applicationDate"]).isNull(),
        ).alias("bad_application_epoch"),
        _count_elements(
            apps,
            lambda a: pub_secs.isNotNull()
            & epoch_seconds(a["applicationDate"]).isNotNull()
            & (epoch_seconds(a["applicationDate"]) < pub_secs),
        ).alias("applied_before_publication"),
    )


def validate_postings(postings: DataFrame) -> DataFrame:
    """Postings rows and applicant elements breaking each data rule, one row per rule.

    Rows are grouped by their whole value first; each rule is evaluated once
    per distinct row and weighted by its copies, and the copies beyond the
    first are the repeated rows, so one aggregation answers every rule.
    """
    distinct_rows = postings.groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("__copies"))
    flags = _rule_flags(distinct_rows)
    row_rules = [r for r in ROW_RULES if r != "repeated_row"]
    combined = flags.agg(
        *[F.sum(F.when(F.col(r), F.col("__copies")).otherwise(0)).cast("bigint").alias(r) for r in row_rules],
        *[F.sum(F.col(r) * F.col("__copies")).cast("bigint").alias(r) for r in ELEMENT_RULES],
        F.sum(F.col("__copies") - 1).cast("bigint").alias("repeated_row"),
    )
    return _unpivot(combined, ROW_RULES + ELEMENT_RULES, "rule", "violations").select(
        "rule", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations")
    )


def epoch_parse_audit(postings: DataFrame) -> DataFrame:
    """Epoch texts of adverts and applications by how they parse."""
    publication = postings.where(F.col("adverts").isNotNull()).select(
        F.lit("publication").alias("field"), F.col("adverts.publicationDateTime").alias("text")
    )
    application = (
        postings.select(F.explode("applicants").alias("app"))
        .where(F.col("app").isNotNull())
        .select(F.lit("application").alias("field"), F.col("app.applicationDate").alias("text"))
    )
    values = publication.unionByName(application)
    return values.groupBy("field", epoch_category("text").alias("category")).agg(F.count(F.lit(1)).alias("n_values"))


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Distinct postings rows occurring two or more times, with their copy counts."""
    counted = postings.groupBy(*POSTING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2).select("id", "copies")


VERSIONED_FIELDS = ["adverts", "benefits", "company", "sector", "title", "city", "applicants"]


def conflicting_job_versions(postings: DataFrame) -> DataFrame:
    """Job ids staged in two or more differing versions, and which fields differ."""
    rows = postings.where(F.col("id").isNotNull())
    # A field differs when its smallest and largest values differ; each is
    # wrapped in a struct so a null compares as a value. Only the version count
    # is a distinct aggregate, so rows are not expanded once per field.
    per_id = rows.groupBy("id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.struct(*VERSIONED_FIELDS)).alias("versions"),
        *[(F.min(F.struct(c)) != F.max(F.struct(c))).alias(f"__d_{c}") for c in VERSIONED_FIELDS],
    )
    differing = F.array_sort(
        F.filter(
            F.array(*[F.when(F.col(f"__d_{c}"), F.lit(c)) for c in VERSIONED_FIELDS]),
            lambda x: x.isNotNull(),
        )
    )
    return per_id.where(F.col("versions") >= 2).select("id", "versions", "n_rows", differing.alias("differing_fields"))


PROFILED = ["id", "company", "sector", "title", "city"]


def profile_postings(postings: DataFrame) -> DataFrame:
    """count, mean, stddev, min and max of the flat text columns, each as text."""
    return describe_columns(postings, PROFILED)


PREVIEW_COLUMNS = ["id", "company", "sector", "title", "city", "n_benefits", "n_applicants"]


def preview_postings(postings: DataFrame, rows: int = 20) -> DataFrame:
    """The first ``rows`` postings in a fixed order, flattened for display."""
    flat = postings.select(
        "id",
        "company",
        "sector",
        "title",
        "city",
        F.when(F.col("benefits").isNotNull(), F.size("benefits")).alias("n_benefits"),
        F.when(F.col("applicants").isNotNull(), F.size("applicants")).alias("n_applicants"),
    )
    return flat.orderBy(*[F.col(c).asc_nulls_first() for c in PREVIEW_COLUMNS]).limit(rows)


def table_row_counts(postings: DataFrame) -> DataFrame:
    """Rows of the staged postings, the six derived dimensions and the benefit bridge.

    Dimension sizes are distinct-member counts, so no keys are assigned; the
    bridge count is the benefit pairs times the job versions of each id.
    """
    jobs = star.job_members(postings)
    versions = jobs.groupBy("id").agg(F.count(F.lit(1)).alias("v"))
    bridge = star.job_benefit_pairs(postings).join(versions, "id").agg(F.sum("v").alias("n"))
    counts = [
        ("postings", postings.agg(F.count(F.lit(1)).alias("n"))),
        ("company_dim", star.company_members(postings).agg(F.count(F.lit(1)).alias("n"))),
        ("job_dim", jobs.agg(F.count(F.lit(1)).alias("n"))),
        ("advert_dim", star.advert_members(postings).agg(F.count(F.lit(1)).alias("n"))),
        ("applicant_dim", star.applicant_members(postings).agg(F.count(F.lit(1)).alias("n"))),
        ("benefit_dim", star.benefit_members(postings).agg(F.count(F.lit(1)).alias("n"))),
        ("skill_dim", star.skill_members(postings).agg(F.count(F.lit(1)).alias("n"))),
        ("job_benefit_bridge", bridge),
    ]
    out = None
    for name, df in counts:
        row = df.select(F.lit(name).alias("table_name"), F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("row_count"))
        out = row if out is None else out.unionByName(row)
    return out


def _postings_job(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(read_postings(spark, source_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


validate_postings_job = _postings_job(validate_postings)
epoch_parse_audit_job = _postings_job(epoch_parse_audit)
duplicate_postings_job = _postings_job(duplicate_postings)
conflicting_job_versions_job = _postings_job(conflicting_job_versions)
profile_postings_job = _postings_job(profile_postings)
preview_postings_job = _postings_job(preview_postings)
table_row_counts_job = _postings_job(table_row_counts)
