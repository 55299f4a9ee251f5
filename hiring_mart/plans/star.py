"""The job-postings star schema.

Six dimensions derived from the staged postings (company, job, advert,
applicant, benefit, skill), the calendar published from its master sheet, the
benefit bridge, the factless application fact and its skill bridges. Each
builder takes DataFrames and returns a DataFrame; the ``*_job`` functions read
a source folder, write the table as a full overwrite, report its row count and
return the stored table.

Keys follow the rules of each table: whole-row de-duplication compared exactly
(case, blanks and accents count), then a gap-free 1..N key in ascending order
of the listed columns, strings by code point, nulls first. A member with a
null attribute is left out of the job, advert and applicant dimensions, and
inner joins then leave its facts out too.
"""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.functions.bands import age_band
from hiring_mart.functions.epoch import epoch_date, yyyymmdd
from hiring_mart.operators.keys import with_sequential_key
from hiring_mart.operators.reshape import distinct_skills
from hiring_mart.plans.star_parts import StoredParts
from hiring_mart.schemas import CALENDAR_COLUMNS
from hiring_mart.sources.storage import mart_root, publish, write_table
from hiring_mart.sources.tables import read_calendar_master, read_postings

# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------


def calendar_dim(calendar_master: DataFrame) -> DataFrame:
    """The calendar sheet as published: every row and value kept, date_key as int."""
    return calendar_master.select(
        F.col("date_key").cast("int").alias("date_key"), *[c for c in CALENDAR_COLUMNS if c != "date_key"]
    )


def company_members(postings: DataFrame) -> DataFrame:
    return postings.select(F.col("company").alias("name")).where(F.col("name").isNotNull()).distinct()


def company_dim(postings: DataFrame) -> DataFrame:
    """Distinct non-null company names, keyed by name."""
    return with_sequential_key(company_members(postings), ["name"])


def job_members(postings: DataFrame) -> DataFrame:
    return postings.select("id", "city", "title", "sector").dropna(how="any").distinct()


def job_dim(postings: DataFrame) -> DataFrame:
    """Distinct complete (id, city, title, sector) versions, keyed by id then attributes."""
    return with_sequential_key(job_members(postings), ["id", "city", "title", "sector"])


def advert_dim(postings: DataFrame) -> DataFrame:
    """Distinct complete adverts with the publication epoch as a UTC date.

    The date is computed before de-duplication, so two epoch texts of the same
    day merge. An unusable epoch keeps its row with a null date.
    """
    return with_sequential_key(advert_members(postings), ["id", "activeDays", "applyUrl", "publicationDateTime", "status"])


def advert_members(postings: DataFrame) -> DataFrame:
    return (
        postings.select("adverts.*")
        .where(F.col("id").isNotNull())
        .dropna(how="any")
        .select(
            "id",
            "activeDays",
            "applyUrl",
            epoch_date("publicationDateTime").alias("publicationDateTime"),
            "status",
        )
        .distinct()
    )


def applicant_dim(postings: DataFrame) -> DataFrame:
    """Distinct complete (firstName, lastName, age) persons with their age band."""
    return with_sequential_key(applicant_members(postings), ["firstName", "lastName", "age"])


def applicant_members(postings: DataFrame) -> DataFrame:
    return (
        postings.select(F.explode("applicants").alias("app"))
        .select("app.firstName", "app.lastName", "app.age")
        .dropna(how="any")
        .distinct()
        .withColumn("age_range", age_band("age"))
    )


def benefit_dim(postings: DataFrame) -> DataFrame:
    """Distinct benefit elements; a null element is a member and sorts first."""
    return with_sequential_key(benefit_members(postings), ["name"])


def benefit_members(postings: DataFrame) -> DataFrame:
    return postings.select(F.explode("benefits").alias("name")).distinct()


def skill_dim(postings: DataFrame) -> DataFrame:
    """Distinct non-null skills of every applicant element, complete or not."""
    return with_sequential_key(skill_members(postings), ["name"])


def skill_members(postings: DataFrame) -> DataFrame:
    return (
        postings.select(F.explode("applicants").alias("app"))
        .select(F.explode("app.skills").alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )


# ---------------------------------------------------------------------------
# Bridges and fact
# ---------------------------------------------------------------------------


def job_benefit_bridge(pairs: DataFrame, jobs: DataFrame, benefits: DataFrame) -> DataFrame:
    """(job_key, benefit_key) for each distinct (job id, benefit) pair.

    A job id with several versions links every version's key.
    """
    return (
        pairs.join(jobs.select("id", F.col("key").alias("job_key")), "id")
        .join(benefits.select(F.col("name").alias("benefit"), F.col("key").alias("benefit_key")), "benefit")
        .select("job_key", "benefit_key")
    )


def job_benefit_pairs(postings: DataFrame) -> DataFrame:
    """Distinct (job id, benefit) pairs with both present."""
    return postings.select("id", F.explode("benefits").alias("benefit")).dropna(how="any").distinct()


def application_grain(postings: DataFrame) -> DataFrame:
    """Distinct (job id, publication text, advert id, company, whole applicant element)."""
    # Project the nested fields before exploding, so the scan reads only them.
    rows = postings.select(
        F.col("id").alias("job_id"),
        F.col("adverts.publicationDateTime").alias("pub_text"),
        F.col("adverts.id").alias("advert_id"),
        F.col("company"),
        F.col("applicants"),
    ).dropna(how="any")
    return (
        rows.select("job_id", "pub_text", "advert_id", "company", F.explode("applicants").alias("app"))
        .dropna(how="any")
        .distinct()
    )


# Order of the fact's keys, then tie-breakers that make the order total, so
# every use of the keyed fact sees the same numbering.
FACT_ORDER = ["publicationDate_key", "company_key", "job_key", "applicant_key", "advert_key"]
FACT_TIE_BREAKERS = ["app.applicationDate", "app.skills", "pub_text"]


def resolve_fact_keys(
    grain: DataFrame,
    companies: DataFrame,
    jobs: DataFrame,
    applicants: DataFrame,
    adverts: DataFrame,
) -> DataFrame:
    """Grain tuples joined to the four dimensions; each combination of matches is one row.

    Company, job and advert belong to the posting, so their keys are found for
    its distinct ids and names alone. Applications, which carry their applicant,
    then meet these keys and the applicant dimension once each.
    """
    ids = ["company", "job_id", "advert_id"]
    keys = (
        grain.select(ids)
        .distinct()
        .join(companies.select(F.col("name").alias("company"), F.col("key").alias("company_key")), "company")
        .join(jobs.select(F.col("id").alias("job_id"), F.col("key").alias("job_key")), "job_id")
        .join(adverts.select(F.col("id").alias("advert_id"), F.col("key").alias("advert_key")), "advert_id")
    )
    person = ["firstName", "lastName", "age"]
    people = applicants.select(*[F.col(c).alias(f"_{c}") for c in person], F.col("key").alias("applicant_key"))
    return (
        grain.join(keys, ids)
        .join(people, [F.col(f"app.{c}") == F.col(f"_{c}") for c in person])
        .withColumn("publicationDate_key", epoch_date("pub_text"))
        .select("job_id", "pub_text", "app", *FACT_ORDER)
    )


def keyed_fact(
    grain: DataFrame,
    companies: DataFrame,
    jobs: DataFrame,
    applicants: DataFrame,
    adverts: DataFrame,
    start: int = 1,
) -> DataFrame:
    """Applications resolved to dimension keys and numbered from ``start``, with their grain columns kept.

    Holds ``key``, the five fact columns, ``job_id``, ``pub_text`` and the
    applicant element ``app``; the fact, the skill bridges and the dated fact
    are all projections of this one numbered table.
    """
    resolved = resolve_fact_keys(grain, companies, jobs, applicants, adverts)
    return with_sequential_key(resolved, [*FACT_ORDER, *FACT_TIE_BREAKERS], start=start)


def application_fact(keyed: DataFrame) -> DataFrame:
    """The presentation fact: dated by advert publication."""
    return keyed.select(*FACT_ORDER, "key")


def job_applicants(postings: DataFrame) -> DataFrame:
    """(job id, applicant element) of every posting with an id, null elements left out."""
    rows = postings.where(F.col("id").isNotNull()).select(F.col("id").alias("job_id"), F.explode("applicants").alias("app"))
    return rows.where(F.col("app").isNotNull())


def application_skillset_bridge(applicants: DataFrame, keyed: DataFrame, skills: DataFrame) -> DataFrame:
    """Each application linked to the skills of every applicant element of its job.

    ``applicants`` holds the (job_id, app) pairs of the postings, repeats allowed.

    Skill rows are distinct (job id, element, skill); a skill listed by m
    distinct elements of a job appears m times per application of that job.
    The skill rows are first counted per (job id, skill key), so the join on
    job id pairs each application with each distinct skill once and the
    multiplicity is restored by expanding the count.
    """
    skill_rows = (
        applicants.select("job_id", "app", F.explode("app.skills").alias("skill"))
        .where(F.col("skill").isNotNull())
        .distinct()
    )
    per_job = (
        skill_rows.join(skills.select(F.col("name").alias("skill"), F.col("key").alias("skill_key")), "skill")
        .groupBy("job_id", "skill_key")
        .agg(F.count(F.lit(1)).alias("listings"))
    )
    return (
        keyed.select(F.col("key").alias("application_key"), "job_id")
        .join(per_job, "job_id")
        .select("application_key", "skill_key", F.explode(F.array_repeat(F.lit(0), F.col("listings").cast("int"))))
        .select("application_key", "skill_key")
    )


def application_fact_dated(keyed: DataFrame) -> DataFrame:
    """The warehouse fact: same rows and keys, dated by the application date (yyyymmdd)."""
    return keyed.select(
        "key",
        yyyymmdd(epoch_date("app.applicationDate")).alias("date_key"),
        "applicant_key",
        "company_key",
        "job_key",
    )


def application_own_skills(keyed: DataFrame, skills: DataFrame) -> DataFrame:
    """Each application linked to its own applicant's distinct non-null skills."""
    own = keyed.select(F.col("key").alias("application_key"), F.explode(distinct_skills(F.col("app.skills"))).alias("skill"))
    return own.join(skills.select(F.col("name").alias("skill"), F.col("key").alias("skill_key")), "skill").select(
        "application_key", "skill_key"
    )


# ---------------------------------------------------------------------------
# The whole star
# ---------------------------------------------------------------------------

STAR_TABLES = [
    "calendar_dim",
    "company_dim",
    "job_dim",
    "advert_dim",
    "applicant_dim",
    "benefit_dim",
    "skill_dim",
    "job_benefit_bridge",
    "application_fact",
    "application_skillset_bridge",
]

# Tables each star table is computed from (beyond the inputs).
STAR_DEPENDENCIES = {
    "calendar_dim": [],
    "company_dim": [],
    "job_dim": [],
    "advert_dim": [],
    "applicant_dim": [],
    "benefit_dim": [],
    "skill_dim": [],
    "job_benefit_bridge": ["job_dim", "benefit_dim"],
    "application_fact": ["company_dim", "job_dim", "applicant_dim", "advert_dim"],
    "application_skillset_bridge": ["application_fact", "skill_dim"],
}


@dataclass
class Star:
    """Lazily built star tables over the inputs.

    A single dimension is built from the postings' own columns. Once
    :func:`prepare_star` has stored all parts of the star, every table is built
    from these, and the postings are not read again.
    """

    postings: DataFrame
    calendar_master: DataFrame | None = None

    def __post_init__(self):
        self._cache: dict[str, DataFrame] = {}
        self.parts: StoredParts | None = None

    def _get(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    def use(self, name: str, df: DataFrame) -> None:
        """Take a stored table instead of building it."""
        self._cache[name] = df

    def _grain(self) -> DataFrame:
        return self.parts.applications().dropna() if self.parts else application_grain(self.postings)

    def _benefit_links(self) -> DataFrame:
        return self.parts.benefit_links() if self.parts else job_benefit_pairs(self.postings)

    def applicants(self) -> DataFrame:
        """(job_id, app) of all applicant elements of named jobs."""
        if self.parts:
            return self.parts.applications().where("job_id IS NOT NULL").select("job_id", "app")
        return job_applicants(self.postings)

    def table(self, name: str) -> DataFrame:
        p = self.postings
        dimensions = {
            "company_dim": company_dim,
            "job_dim": job_dim,
            "advert_dim": advert_dim,
            "applicant_dim": applicant_dim,
            "benefit_dim": benefit_dim,
            "skill_dim": skill_dim,
        }
        if name in dimensions:
            return self._get(name, lambda: self.parts.dimension(name) if self.parts else dimensions[name](p))
        builders = {
            "calendar_dim": lambda: calendar_dim(self.calendar_master),
            "job_benefit_bridge": lambda: job_benefit_bridge(
                self._benefit_links(), self.table("job_dim"), self.table("benefit_dim")
            ),
            "keyed_fact": lambda: keyed_fact(
                self._grain(),
                self.table("company_dim"),
                self.table("job_dim"),
                self.table("applicant_dim"),
                self.table("advert_dim"),
            ),
            "application_fact": lambda: application_fact(self.table("keyed_fact")),
            "application_skillset_bridge": lambda: application_skillset_bridge(
                self.applicants(), self.table("keyed_fact"), self.table("skill_dim")
            ),
            "application_fact_dated": lambda: application_fact_dated(self.table("keyed_fact")),
            "application_own_skills": lambda: application_own_skills(
                self.table("keyed_fact"), self.table("skill_dim")
            ),
        }
        return self._get(name, builders[name])


# Tables computed from the numbered fact.
FACT_TABLES = {"application_fact", "application_skillset_bridge", "application_fact_dated", "application_own_skills"}


def load_star(spark: SparkSession, source_dir: str) -> Star:
    return Star(read_postings(spark, source_dir), read_calendar_master(spark, source_dir))


def _table_job(name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        star = load_star(spark, source_dir)
        if name in FACT_TABLES:
            prepare_star(star)
        return publish(spark, star.table(name), mart_root(spark, source_dir), name)

    job.__name__ = f"{name}_job"
    job.__doc__ = f"Build {name} from the postings in ``source_dir``, write it as a full overwrite, return it."
    return job


calendar_dim_job = _table_job("calendar_dim")
company_dim_job = _table_job("company_dim")
job_dim_job = _table_job("job_dim")
advert_dim_job = _table_job("advert_dim")
applicant_dim_job = _table_job("applicant_dim")
benefit_dim_job = _table_job("benefit_dim")
skill_dim_job = _table_job("skill_dim")
job_benefit_bridge_job = _table_job("job_benefit_bridge")
application_fact_job = _table_job("application_fact")
application_skillset_bridge_job = _table_job("application_skillset_bridge")
application_fact_dated_job = _table_job("application_fact_dated")
application_own_skills_job = _table_job("application_own_skills")


# Tables written together in each stage of a refresh; a stage starts when the
# tables it reads are written.
STAR_STAGES = [
    ["calendar_dim", "company_dim", "job_dim", "advert_dim", "applicant_dim", "benefit_dim", "skill_dim"],
    ["job_benefit_bridge", "application_fact"],
    ["application_skillset_bridge"],
]


def prepare_star(star: Star) -> Star:
    """Read the postings once, number all dimensions in one sort, then number the fact, ahead of writing."""
    star.parts = StoredParts(star.postings)
    star.table("keyed_fact")
    return star


def build_star_schema(star: Star, root: str, parallelism: int = 4) -> list[tuple[str, int]]:
    """Write the ten presentation tables under ``root``: dimensions, then bridge and fact, then skill bridge.

    The postings are read once, by :func:`prepare_star`. Tables of one stage are
    independent and are submitted as concurrent Spark jobs from ``parallelism``
    threads, so small tables do not leave the cluster idle while each waits for
    the previous one.
    """
    prepare_star(star)
    counts: dict[str, int] = {}

    def build(name: str) -> tuple[str, int]:
        return name, write_table(star.table(name), f"{root}/{name}", name)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        for stage in STAR_STAGES:
            counts.update(dict(pool.map(build, stage)))
    return [(name, counts[name]) for name in STAR_TABLES]


def build_star_schema_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full refresh of the star from one read of the inputs; returns (table_name, row_count)."""
    root = f"{mart_root(spark, source_dir)}/star"
    counts = build_star_schema(load_star(spark, source_dir), root)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
