"""Everything that the star is made of, from one read of the postings.

Each posting gives off its company, job and advert, its benefits and its
applications, as rows of one shape. Equal ones are merged at once, in one
shuffle, and the result is stored with one folder per kind, so that each table
afterwards reads only what concerns it. The members of all dimensions are then
taken from there and numbered together, in one sort.

The columns of a part sort, in their order, as each dimension's key does.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiring_mart.functions.bands import age_band
from hiring_mart.functions.epoch import epoch_date
from hiring_mart.operators.keys import rank_within_groups
from hiring_mart.operators.reshape import complete_person
from hiring_mart.schemas import APPLICANT_TYPE
from hiring_mart.sources.storage import ensure_checkpoint_dir

PART_COLUMNS = {"text1": "string", "number1": "int", "text2": "string", "number2": "int", "text3": "string", "text4": "string"}

#: Per dimension, the part's column behind each of its own. An advert's date is the number of days
#: since 1970-01-01, which the parts of the postings still hold as text4, the epoch text.
MEMBERS = {
    "company_dim": {"name": "text1"},
    "job_dim": {"id": "text1", "city": "text2", "title": "text3", "sector": "text4"},
    "advert_dim": {"id": "text1", "activeDays": "number1", "applyUrl": "text2", "publicationDateTime": "number2", "status": "text3"},
    "applicant_dim": {"firstName": "text1", "lastName": "text2", "age": "number2"},
    "benefit_dim": {"name": "text1"},
    "skill_dim": {"name": "text1"},
}
ADVERT = MEMBERS["advert_dim"] | {"publicationDateTime": "text4"}
BENEFIT_LINK = {"id": "text1", "benefit": "text2"}
APPLICATION = {"job_id": "text1", "pub_text": "text2", "advert_id": "text3", "company": "text4"}


def _part(kind: str, columns: dict[str, str], values: dict[str, Column], app: Column | None = None) -> Column:
    of = {part: values[name] for name, part in columns.items()}
    fields = [of.get(c, F.lit(None)).cast(t).alias(c) for c, t in PART_COLUMNS.items()]
    app = F.lit(None).cast(APPLICANT_TYPE) if app is None else app
    return F.struct(F.lit(kind).alias("kind"), *fields, app.alias("app"))


def _complete(*columns: Column) -> Column:
    out = columns[0].isNotNull()
    for c in columns[1:]:
        out = out & c.isNotNull()
    return out


def star_parts(postings: DataFrame) -> DataFrame:
    """The distinct parts of all postings: kind, the part columns, and an application's applicant element.

    A benefit link may lack its job or its benefit, an application anything but the element.
    """
    c = F.col
    job = {n: c(n) for n in ("id", "city", "title", "sector")}
    advert = {n: c(f"adverts.{n}") for n in ADVERT}
    application = {"job_id": c("id"), "pub_text": c("adverts.publicationDateTime"), "advert_id": c("adverts.id"), "company": c("company")}

    def each(array: str, part) -> Column:
        return F.coalesce(F.transform(array, part), F.array())

    parts = F.concat(
        F.array(
            F.when(c("company").isNotNull(), _part("company_dim", MEMBERS["company_dim"], {"name": c("company")})),
            F.when(_complete(*job.values()), _part("job_dim", MEMBERS["job_dim"], job)),
            F.when(_complete(*advert.values()), _part("advert_dim", ADVERT, advert)),
        ),
        each("benefits", lambda b: _part("benefit_link", BENEFIT_LINK, {"id": c("id"), "benefit": b})),
        each("applicants", lambda a: F.when(a.isNotNull(), _part("application", APPLICATION, application, a))),
    )
    return postings.select(F.explode(parts).alias("part")).where("part IS NOT NULL").select("part.*").distinct()


def dimension_members(parts: DataFrame) -> DataFrame:
    """The distinct members of all dimensions: kind and the part columns."""

    def members(kind: str, rows: DataFrame) -> DataFrame:
        of = {part: F.col(c) for c, part in MEMBERS[kind].items()}
        return rows.select(F.lit(kind).alias("kind"), *[of.get(c, F.lit(None)).cast(t).alias(c) for c, t in PART_COLUMNS.items()])

    applicants = parts.where("kind = 'application'").select("app")
    people = applicants.where(complete_person(F.col("app"))).select("app.firstName", "app.lastName", "app.age")
    skills = applicants.select(F.explode("app.skills").alias("name")).where("name IS NOT NULL")
    benefits = parts.where("kind = 'benefit_link'").select(F.col(BENEFIT_LINK["benefit"]).alias("name"))
    adverts = parts.where("kind = 'advert_dim'").select([F.col(part).alias(c) for c, part in ADVERT.items()])
    adverts = adverts.withColumn("publicationDateTime", F.unix_date(epoch_date("publicationDateTime")))
    rows = parts.where(F.col("kind").isin("company_dim", "job_dim")).select("kind", *PART_COLUMNS)
    for kind, found in {"advert_dim": adverts, "applicant_dim": people, "skill_dim": skills, "benefit_dim": benefits}.items():
        rows = rows.union(members(kind, found))
    return rows.distinct()


def _stored_by_kind(parts: DataFrame, name: str) -> DataFrame:
    spark = parts.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    parts.write.partitionBy("kind").parquet(path)
    return spark.read.schema(parts.schema).parquet(path)


class StoredParts:
    """The parts of some postings, stored, and the dimensions numbered from them."""

    def __init__(self, postings: DataFrame):
        self._parts = _stored_by_kind(star_parts(postings), "star-parts")
        ranked = rank_within_groups(dimension_members(self._parts), ["kind"], list(PART_COLUMNS), rank="key")
        self._members = _stored_by_kind(ranked.withColumn("key", F.col("key").cast("int")), "star-members")

    def dimension(self, name: str) -> DataFrame:
        """A dimension's members with their keys."""
        columns = [F.col(part).alias(c) for c, part in MEMBERS[name].items()]
        out = self._members.where(F.col("kind") == name).select(*columns, "key")
        if name == "advert_dim":
            return out.withColumn("publicationDateTime", F.date_from_unix_date("publicationDateTime"))
        if name == "applicant_dim":
            return out.select("firstName", "lastName", "age", age_band("age").alias("age_range"), "key")
        return out

    def benefit_links(self) -> DataFrame:
        """Distinct (job id, benefit) pairs with both present."""
        return self._parts.where("kind = 'benefit_link'").select([F.col(part).alias(c) for c, part in BENEFIT_LINK.items()]).dropna()

    def applications(self) -> DataFrame:
        """Distinct (job id, publication text, advert id, company, applicant element); only the element is always present."""
        return self._parts.where("kind = 'application'").select(*[F.col(part).alias(c) for c, part in APPLICATION.items()], "app")
