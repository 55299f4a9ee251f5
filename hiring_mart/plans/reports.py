"""Hiring reports over the staged postings and the star.

Most reports count *applications*: distinct pairs of a non-null job id and a
non-null applicant element whose first name, last name and age are present,
elements compared whole (see :func:`hiring_mart.operators.reshape.applications`).
An application belongs to every value of a row attribute (sector, city,
company...) seen in the rows that hold it. A *person* is (firstName, lastName,
age), compared exactly, as the applicant dimension defines it.

Every report is a DataFrame plan: aggregations combine map-side before the
shuffle, per-group rankings work on already aggregated rows, and medians use
the distributed ranking of :mod:`hiring_mart.operators.keys`.
"""

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hiring_mart.functions.bands import AGE_BANDS, OVER_LABEL, age_band
from hiring_mart.functions.epoch import SECONDS_PER_DAY, epoch_date, epoch_seconds
from hiring_mart.operators.keys import lower_median, rank_within_groups
from hiring_mart.operators.reshape import applications, complete_person, distinct_skills
from hiring_mart.plans.star import Star, prepare_star
from hiring_mart.sources.storage import ensure_checkpoint_dir
from hiring_mart.sources.tables import read_calendar_master, read_postings

PERSON = ["firstName", "lastName", "age"]


def _person(df: DataFrame) -> DataFrame:
    return df.withColumns({"firstName": F.col("app.firstName"), "lastName": F.col("app.lastName"), "age": F.col("app.age")})


def applications_by_sector_year(star: Star) -> DataFrame:
    """Fact rows per (job sector, publication year), read from the star."""
    fact = star.table("application_fact")
    jobs = star.table("job_dim").select(F.col("key").alias("job_key"), "sector")
    return (
        fact.join(jobs, "job_key")
        .groupBy("sector", F.year("publicationDate_key").alias("year"))
        .agg(F.count(F.lit(1)).alias("applications"))
    )


def applications_per_job_top(postings: DataFrame, top: int = 100) -> DataFrame:
    """The ``top`` job ids by applications, ties by id."""
    per_job = applications(postings).groupBy("id").agg(F.count(F.lit(1)).alias("applications"))
    best = per_job.orderBy(F.col("applications").desc(), F.col("id").asc()).limit(top)
    order = Window.orderBy(F.col("applications").desc(), F.col("id").asc())
    return best.select(F.row_number().over(order).alias("rank"), "id", "applications")


def top_skills_by_sector(postings: DataFrame, top: int = 10) -> DataFrame:
    """Per sector, the ``top`` skills by applications listing them."""
    apps = applications(postings, ["sector"]).where(F.col("sector").isNotNull())
    counts = (
        apps.select("sector", F.explode(distinct_skills(F.col("app.skills"))).alias("skill"))
        .groupBy("sector", "skill")
        .agg(F.count(F.lit(1)).alias("applications"))
    )
    order = Window.partitionBy("sector").orderBy(F.col("applications").desc(), F.col("skill").asc())
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("sector", "rank", "skill", "applications")
    )


def benefit_prevalence_by_sector(postings: DataFrame) -> DataFrame:
    """Share of each sector's distinct jobs offering each benefit."""
    rows = postings.where(F.col("id").isNotNull() & F.col("sector").isNotNull())
    jobs = rows.groupBy("sector").agg(F.count_distinct("id").alias("jobs_in_sector"))
    offering = (
        rows.select("sector", "id", F.explode("benefits").alias("benefit"))
        .where(F.col("benefit").isNotNull())
        .groupBy("sector", "benefit")
        .agg(F.count_distinct("id").alias("jobs_with"))
    )
    return offering.join(jobs, "sector").select(
        "sector", "benefit", "jobs_with", "jobs_in_sector", (F.col("jobs_with") / F.col("jobs_in_sector")).alias("share")
    )


def age_band_mix_by_sector(postings: DataFrame) -> DataFrame:
    """Applications per (sector, age band) and their share of the sector."""
    apps = applications(postings, ["sector"]).where(F.col("sector").isNotNull())
    counts = apps.groupBy("sector", age_band("app.age").alias("age_range")).agg(F.count(F.lit(1)).alias("applications"))
    total = F.sum("applications").over(Window.partitionBy("sector"))
    return counts.select("sector", "age_range", "applications", (F.col("applications") / total).alias("share"))


def application_delays(postings: DataFrame) -> DataFrame:
    """(sector, delay in days) per distinct (application, sector, publication seconds)."""
    apps = applications(postings, ["sector", F.col("adverts.publicationDateTime").alias("pub_text")])
    timed = apps.select(
        "id",
        "app",
        "sector",
        epoch_seconds("pub_text").alias("pub_secs"),
        epoch_seconds("app.applicationDate").alias("app_secs"),
    ).where(F.col("sector").isNotNull() & F.col("pub_secs").isNotNull() & F.col("app_secs").isNotNull())
    return timed.distinct().select(
        "sector", ((F.col("app_secs") - F.col("pub_secs")) / F.lit(float(SECONDS_PER_DAY))).alias("delay")
    )


def time_to_apply_stats(postings: DataFrame) -> DataFrame:
    """Per sector: count, mean, lower median, extremes and share before publication of application delays."""
    delays = application_delays(postings).persist(StorageLevel.MEMORY_AND_DISK)
    stats = delays.groupBy("sector").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("delay").alias("mean_days"),
        F.min("delay").alias("min_days"),
        F.max("delay").alias("max_days"),
        F.avg(F.when(F.col("delay") < 0, 1.0).otherwise(0.0)).alias("share_before"),
    )
    median = lower_median(delays, ["sector"], "delay", "median_days")
    result = stats.join(median, "sector").select(
        "sector", "n", "mean_days", "median_days", "min_days", "max_days", "share_before"
    )
    return _release(result, delays)


def _release(result: DataFrame, *cached: DataFrame) -> DataFrame:
    """Checkpoint a small result, then free the inputs cached to compute it."""
    ensure_checkpoint_dir(result.sparkSession)
    result = result.checkpoint(eager=True)
    for df in cached:
        df.unpersist()
    return result


def monthly_application_trend(postings: DataFrame) -> DataFrame:
    """Applications per application month, month-end applications and distinct applicants."""
    apps = applications(postings).withColumn("day", epoch_date("app.applicationDate")).where(F.col("day").isNotNull())
    return (
        _person(apps)
        .groupBy(F.year("day").alias("year"), F.month("day").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("applications"),
            F.count(F.when(F.col("day") == F.last_day("day"), 1)).alias("month_end_applications"),
            F.count_distinct(*PERSON).alias("applicants"),
        )
    )


def company_activity_yearly(postings: DataFrame) -> DataFrame:
    """Per (company, publication year): distinct jobs, adverts and applications."""
    rows = postings.where(F.col("company").isNotNull() & F.col("id").isNotNull()).withColumn(
        "year", F.year(epoch_date("adverts.publicationDateTime"))
    ).where(F.col("year").isNotNull())
    posted = rows.groupBy("company", "year").agg(
        F.count_distinct("id").alias("jobs"), F.count_distinct("adverts.id").alias("adverts")
    )
    applied = (
        applications(rows, ["company", "year"]).groupBy("company", "year").agg(F.count(F.lit(1)).alias("applications"))
    )
    return (
        posted.join(applied, ["company", "year"], "left")
        .select("company", "year", "jobs", "adverts", F.coalesce("applications", F.lit(0)).alias("applications"))
    )


def repeat_applicants(postings: DataFrame, min_jobs: int = 5) -> DataFrame:
    """Persons who applied to at least ``min_jobs`` distinct jobs."""
    apps = _person(applications(postings, ["company"]))
    per_person = apps.groupBy(*PERSON).agg(
        F.count_distinct("id").alias("jobs"),
        F.count_distinct("company").alias("companies"),
        F.count_distinct("id", "app").alias("applications"),
    )
    return per_person.where(F.col("jobs") >= min_jobs)


def skill_pairs(postings: DataFrame) -> DataFrame:
    """One row per unordered pair of distinct skills listed together in one application."""
    sets = applications(postings).select(F.array_sort(distinct_skills(F.col("app.skills"))).alias("s"))
    pairs = sets.select(
        F.explode(
            F.flatten(
                F.transform(
                    "s",
                    lambda a, i: F.transform(
                        F.slice("s", i + 2, F.greatest(F.size("s") - i - 1, F.lit(0))),
                        lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")),
                    ),
                )
            )
        ).alias("p")
    )
    return pairs.select("p.skill_a", "p.skill_b")


def skill_pair_counts(postings: DataFrame) -> DataFrame:
    """Applications listing each co-occurring pair of skills (skill_a < skill_b)."""
    return skill_pairs(postings).groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("applications"))


BAND_COLUMNS = [
    ("0 to 15", "band_0_15"),
    ("15 to 20", "band_15_20"),
    ("20 to 25", "band_20_25"),
    ("25 to 30", "band_25_30"),
    ("30 to 35", "band_30_35"),
    ("35 to 40", "band_35_40"),
    ("40 to 45", "band_40_45"),
    ("45 to 50", "band_45_50"),
    ("50 to 55", "band_50_55"),
    ("50 to 60", "band_50_60"),
    (OVER_LABEL, "band_60_plus"),
]
assert [label for label, _ in BAND_COLUMNS] == [label for _, label in AGE_BANDS] + [OVER_LABEL]


def city_age_band_pivot(postings: DataFrame) -> DataFrame:
    """Applications by city (rows) and age band (columns), with a total."""
    apps = applications(postings, ["city"]).where(F.col("city").isNotNull())
    apps_banded = apps.withColumn("band", age_band("app.age"))
    counts = apps_banded.groupBy("city").pivot("band", [label for label, _ in BAND_COLUMNS]).agg(F.count(F.lit(1)))
    bands = [F.coalesce(F.col(f"`{label}`"), F.lit(0)).cast("bigint").alias(name) for label, name in BAND_COLUMNS]
    out = counts.select("city", *bands)
    return out.withColumn("total", sum((F.col(name) for _, name in BAND_COLUMNS), F.lit(0)).cast("bigint"))


def active_adverts_daily(postings: DataFrame) -> DataFrame:
    """Distinct adverts open on each day, from publication date P and active days A (P..P+A-1).

    Versions of one advert are merged into disjoint open intervals first, so
    each advert counts once a day; then a sweep over the interval ends (one
    row per distinct day, bounded by the calendar) gives the open count, and
    each constant stretch is expanded to its days.
    """
    versions = (
        postings.select(
            F.col("adverts.id").alias("advert_id"),
            epoch_date("adverts.publicationDateTime").alias("start"),
            F.col("adverts.activeDays").alias("days"),
        )
        .where(F.col("advert_id").isNotNull() & F.col("start").isNotNull() & (F.col("days") >= 1))
        .select("advert_id", "start", F.date_add("start", F.col("days")).alias("stop"))
        .distinct()
    )
    by_advert = Window.partitionBy("advert_id").orderBy("start", "stop")
    reach = F.max("stop").over(by_advert.rowsBetween(Window.unboundedPreceding, -1))
    runs = versions.withColumn("new_run", F.when(reach.isNull() | (F.col("start") > reach), 1).otherwise(0)).withColumn(
        "run", F.sum("new_run").over(by_advert.rowsBetween(Window.unboundedPreceding, 0))
    )
    merged = runs.groupBy("advert_id", "run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    events = (
        merged.select(F.col("start").alias("day"), F.lit(1).alias("delta"))
        .unionByName(merged.select(F.col("stop").alias("day"), F.lit(-1).alias("delta")))
        .groupBy("day")
        .agg(F.sum("delta").alias("delta"))
    )
    timeline = Window.orderBy("day")
    stretches = events.select(
        "day",
        F.sum("delta").over(timeline.rowsBetween(Window.unboundedPreceding, 0)).alias("open_adverts"),
        F.lead("day").over(timeline).alias("next_day"),
    ).where((F.col("open_adverts") > 0) & F.col("next_day").isNotNull())
    days = stretches.select(
        F.explode(F.sequence("day", F.date_sub("next_day", 1))).alias("day"), F.col("open_adverts").cast("bigint")
    )
    return days


def late_applications(postings: DataFrame) -> DataFrame:
    """Applications dated before their advert's publication or on/after its closing day."""
    apps = applications(
        postings,
        [F.col("adverts.publicationDateTime").alias("pub_text"), F.col("adverts.activeDays").alias("active_days")],
    )
    dated = apps.select(
        "id",
        "app.firstName",
        "app.lastName",
        "app.age",
        epoch_date("app.applicationDate").alias("application_date"),
        epoch_date("pub_text").alias("publication_date"),
        "active_days",
    ).where(F.col("application_date").isNotNull() & F.col("publication_date").isNotNull() & F.col("active_days").isNotNull())
    category = F.when(F.col("application_date") < F.col("publication_date"), "before_publication").when(
        F.col("application_date") >= F.date_add("publication_date", F.col("active_days")), "after_close"
    )
    return dated.withColumn("category", category).where(F.col("category").isNotNull()).distinct()


def sector_funnel_by_status(postings: DataFrame) -> DataFrame:
    """Per sector, the shares of applications before publication, while the advert is active, and after it closed."""
    published = epoch_date("adverts.publicationDateTime").alias("published")
    apps = applications(postings, ["sector", published, F.col("adverts.activeDays").alias("active_days")]).withColumn(
        "applied", epoch_date("app.applicationDate")
    )
    dated = apps.dropna(subset=["sector", "published", "active_days", "applied"])
    before = F.col("applied") < F.col("published")
    closed = ~before & (F.col("applied") >= F.date_add("published", F.col("active_days")))
    return dated.groupBy("sector").agg(
        F.count("*").alias("applications"),
        (F.count_if(before) / F.count("*")).alias("share_before"),
        (F.count_if(~before & ~closed) / F.count("*")).alias("share_active"),
        (F.count_if(closed) / F.count("*")).alias("share_closed"),
    )


def time_to_fill_by_company(postings: DataFrame) -> DataFrame:
    """Per company, its adverts and the lower median of their days from first publication to last application."""
    dates = F.transform(F.filter("applicants", complete_person), lambda a: epoch_date(a["applicationDate"]))
    adverts = (
        postings.select("company", F.col("adverts.id").alias("advert_id"), epoch_date("adverts.publicationDateTime").alias("published"), F.array_max(dates).alias("applied"))
        .dropna(subset=["company", "advert_id"])
        .groupBy("company", "advert_id")
        .agg(F.datediff(F.max("applied"), F.min("published")).alias("days"))
        .where(F.col("days").isNotNull())
    )
    counts = adverts.groupBy("company").agg(F.count("*").alias("adverts"))
    return counts.join(lower_median(adverts, ["company"], "days", "median_days"), "company")


def status_mix_by_company(postings: DataFrame) -> DataFrame:
    """Distinct advert ids per company by status class: active, inactive, other (null included)."""
    rows = postings.where(F.col("company").isNotNull() & F.col("adverts.id").isNotNull())
    status = F.lower(F.trim(F.col("adverts.status")))
    cls = F.when(status == "active", "active").when(status == "inactive", "inactive").otherwise("other")
    tagged = rows.select("company", F.col("adverts.id").alias("advert_id"), cls.alias("cls")).distinct()
    return tagged.groupBy("company").agg(
        F.count(F.when(F.col("cls") == "active", 1)).alias("active_adverts"),
        F.count(F.when(F.col("cls") == "inactive", 1)).alias("inactive_adverts"),
        F.count(F.when(F.col("cls") == "other", 1)).alias("other_adverts"),
    )


def applications_rollup_sector_city(postings: DataFrame) -> DataFrame:
    """Applications per (sector, city), per sector and overall; nulls are values, level tells them apart."""
    apps = applications(postings, ["sector", "city"])
    rolled = apps.rollup("sector", "city").agg(
        F.count_distinct("id", "app").alias("applications"), F.grouping_id().alias("gid")
    )
    level = F.when(F.col("gid") == 0, 2).when(F.col("gid") == 1, 1).otherwise(0)
    return rolled.select(level.alias("level"), "sector", "city", "applications")


def job_skill_profile(postings: DataFrame) -> DataFrame:
    """Per job: applications, distinct skills offered and the most offered skill with its share."""
    apps = applications(postings)
    per_job = apps.groupBy("id").agg(F.count(F.lit(1)).alias("applications"))
    listed = apps.select("id", F.explode(distinct_skills(F.col("app.skills"))).alias("skill"))
    per_skill = listed.groupBy("id", "skill").agg(F.count(F.lit(1)).alias("n"))
    best = per_skill.groupBy("id").agg(
        F.count(F.lit(1)).alias("distinct_skills"),
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("skill"))).alias("top"),
    )
    return per_job.join(best, "id", "left").select(
        "id",
        "applications",
        F.coalesce("distinct_skills", F.lit(0)).alias("distinct_skills"),
        F.col("top.skill").alias("top_skill"),
        (-F.col("top.neg") / F.col("applications")).alias("top_skill_share"),
    )


def weekday_publication_pattern(postings: DataFrame, calendar_master: DataFrame) -> DataFrame:
    """Distinct (job, publication date) pairs per day name, as the calendar sheet spells it."""
    pairs = (
        postings.select("id", epoch_date("adverts.publicationDateTime").alias("full_date"))
        .where(F.col("id").isNotNull() & F.col("full_date").isNotNull())
        .distinct()
    )
    sheet = calendar_master.select("full_date", "day_name").where(F.col("full_date").isNotNull())
    return pairs.join(sheet, "full_date").groupBy("day_name").agg(F.count(F.lit(1)).alias("postings"))


def year_over_year_sector(postings: DataFrame) -> DataFrame:
    """Applications per (sector, publication year) against the same sector's previous year."""
    apps = applications(
        postings, ["sector", F.year(epoch_date("adverts.publicationDateTime")).alias("year")]
    ).where(F.col("sector").isNotNull() & F.col("year").isNotNull())
    counts = apps.groupBy("sector", "year").agg(F.count(F.lit(1)).alias("applications"))
    prior = counts.select("sector", (F.col("year") + 1).alias("year"), F.col("applications").alias("prior"))
    joined = counts.join(prior, ["sector", "year"], "left").withColumn("prior_applications", F.coalesce("prior", F.lit(0)))
    growth = F.when(
        F.col("prior_applications") != 0,
        (F.col("applications") - F.col("prior_applications")) / F.col("prior_applications"),
    )
    return joined.select("sector", "year", "applications", "prior_applications", growth.alias("growth"))


def applicant_sector_switches(postings: DataFrame) -> DataFrame:
    """Persons whose time-ordered applications move between sectors, with their switch count."""
    apps = applications(postings, ["sector"]).where(F.col("sector").isNotNull())
    entries = (
        _person(apps)
        .select(*PERSON, "id", "sector", epoch_seconds("app.applicationDate").alias("secs"))
        .where(F.col("secs").isNotNull())
        .distinct()
    )
    # Successive entries are paired by their rank within the person, so a
    # person with very many applications is spread over many tasks.
    ranked = rank_within_groups(entries, PERSON, ["secs", "sector", "id"], rank="step")
    nxt = ranked.select(*[F.col(c).alias(f"n_{c}") for c in PERSON], (F.col("step") - 1).alias("n_step"), F.col("sector").alias("n_sector"))
    cond = [ranked[c].eqNullSafe(nxt[f"n_{c}"]) for c in PERSON] + [ranked["step"] == nxt["n_step"]]
    switches = (
        ranked.join(nxt, cond)
        .where(F.col("sector") != F.col("n_sector"))
        .groupBy(*[ranked[c] for c in PERSON])
        .agg(F.count(F.lit(1)).alias("switches"))
    )
    totals = entries.groupBy(*PERSON).agg(F.count(F.lit(1)).alias("entries"), F.count_distinct("sector").alias("sectors"))
    per_person = totals.join(switches, PERSON).select(*PERSON, "entries", "sectors", F.col("switches").cast("bigint"))
    return per_person.where(F.col("switches") >= 1)


def first_application_per_applicant(postings: DataFrame) -> DataFrame:
    """Each person's earliest dated application (ties to the smallest id) and their application count."""
    apps = _person(applications(postings)).withColumn("secs", epoch_seconds("app.applicationDate"))
    per_person = apps.groupBy(*PERSON).agg(
        F.count(F.lit(1)).alias("applications"),
        F.min(F.when(F.col("secs").isNotNull(), F.struct("secs", "id"))).alias("first"),
    )
    return per_person.where(F.col("first").isNotNull()).select(
        *PERSON,
        F.col("first.id").alias("first_id"),
        F.timestamp_seconds(F.col("first.secs")).alias("first_time"),
        "applications",
    )


def applicant_skill_breadth(postings: DataFrame) -> DataFrame:
    """Per person: applications, distinct skills across them and most distinct skills in one."""
    apps = _person(applications(postings)).withColumn("skills", distinct_skills(F.col("app.skills")))
    per_person = apps.groupBy(*PERSON).agg(
        F.count(F.lit(1)).alias("applications"), F.max(F.size("skills")).cast("int").alias("max_skills_in_one")
    )
    skills = (
        apps.select(*PERSON, F.explode("skills").alias("skill"))
        .groupBy(*PERSON)
        .agg(F.count_distinct("skill").alias("distinct_skills"))
    )
    joined = per_person.join(skills, [per_person[c].eqNullSafe(skills[c]) for c in PERSON], "left")
    return joined.select(
        *[per_person[c] for c in PERSON],
        "applications",
        F.coalesce("distinct_skills", F.lit(0)).alias("distinct_skills"),
        "max_skills_in_one",
    )


def sector_monthly_summary(postings: DataFrame) -> DataFrame:
    """Per (sector, publication month): postings, applications, applicants, median days to apply."""
    rows = postings.where(F.col("id").isNotNull()).withColumn("pub_date", epoch_date("adverts.publicationDateTime"))
    rows = rows.where(F.col("pub_date").isNotNull()).withColumn("month", F.trunc("pub_date", "month"))
    posted = rows.groupBy("sector", "month").agg(F.count_distinct("id").alias("postings"))
    apps = _person(applications(rows, ["sector", "month", "pub_date"])).persist(StorageLevel.MEMORY_AND_DISK)
    applied = apps.groupBy("sector", "month").agg(
        F.count_distinct("id", "app").alias("applications"), F.count_distinct(*PERSON).alias("applicants")
    )
    delays = apps.select(
        "sector", "month", F.datediff(epoch_date("app.applicationDate"), F.col("pub_date")).alias("days")
    )
    median = lower_median(delays, ["sector", "month"], "days", "median_days_to_apply")
    keys = ["sector", "month"]
    out = posted.join(applied, [posted[c].eqNullSafe(applied[c]) for c in keys], "left").select(
        posted["sector"], posted["month"], "postings", "applications", "applicants"
    )
    out = out.join(median, [out[c].eqNullSafe(median[c]) for c in keys], "left").select(
        out["sector"],
        out["month"],
        "postings",
        F.coalesce("applications", F.lit(0)).alias("applications"),
        F.coalesce("applicants", F.lit(0)).alias("applicants"),
        F.col("median_days_to_apply").cast("int").alias("median_days_to_apply"),
    )
    return _release(out, apps)


# ---------------------------------------------------------------------------
# Jobs: (spark, source folder) -> DataFrame
# ---------------------------------------------------------------------------


def _postings_job(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(read_postings(spark, source_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


def applications_by_sector_year_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications per (sector, publication year) from the fact joined to the job dimension."""
    return applications_by_sector_year(prepare_star(Star(read_postings(spark, source_dir))))


def weekday_publication_pattern_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per day name of their publication date, as the calendar sheet labels it."""
    return weekday_publication_pattern(read_postings(spark, source_dir), read_calendar_master(spark, source_dir))


applications_per_job_top_job = _postings_job(applications_per_job_top)
top_skills_by_sector_job = _postings_job(top_skills_by_sector)
benefit_prevalence_by_sector_job = _postings_job(benefit_prevalence_by_sector)
age_band_mix_by_sector_job = _postings_job(age_band_mix_by_sector)
time_to_apply_stats_job = _postings_job(time_to_apply_stats)
monthly_application_trend_job = _postings_job(monthly_application_trend)
company_activity_yearly_job = _postings_job(company_activity_yearly)
repeat_applicants_job = _postings_job(repeat_applicants)
skill_pair_counts_job = _postings_job(skill_pair_counts)
city_age_band_pivot_job = _postings_job(city_age_band_pivot)
active_adverts_daily_job = _postings_job(active_adverts_daily)
late_applications_job = _postings_job(late_applications)
status_mix_by_company_job = _postings_job(status_mix_by_company)
applications_rollup_sector_city_job = _postings_job(applications_rollup_sector_city)
job_skill_profile_job = _postings_job(job_skill_profile)
year_over_year_sector_job = _postings_job(year_over_year_sector)
applicant_sector_switches_job = _postings_job(applicant_sector_switches)
first_application_per_applicant_job = _postings_job(first_application_per_applicant)
applicant_skill_breadth_job = _postings_job(applicant_skill_breadth)
sector_monthly_summary_job = _postings_job(sector_monthly_summary)
sector_funnel_by_status_job = _postings_job(sector_funnel_by_status)
time_to_fill_by_company_job = _postings_job(time_to_fill_by_company)
