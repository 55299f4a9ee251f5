"""The warehouse layer: conform presentation tables to the declared schema, load them, check them.

The declared warehouse renames and reorders the presentation columns, dates
the fact by the application date (the warehouse fact) and links each
application to its own applicant's skills (the warehouse skill bridge). Declared
constraints are not enforced by Parquet tables, so they are checked as
distributed aggregations that report violations.
"""

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hiring_mart.plans.star import Star, load_star, prepare_star
from hiring_mart.schemas import (
    WAREHOUSE_FOREIGN_KEYS,
    WAREHOUSE_NOT_NULL,
    WAREHOUSE_PRIMARY_KEYS,
    WAREHOUSE_TABLES,
    WAREHOUSE_TEXT_LIMIT,
    WAREHOUSE_UNBOUNDED_TEXT,
)
from hiring_mart.sources.storage import CommittedTable, input_fingerprint, mart_root

# Presentation table and column feeding each declared warehouse column.
CONFORM_SOURCES = {
    "calendar_dim": ("calendar_dim", {c: c for c, _ in WAREHOUSE_TABLES["calendar_dim"]}),
    "company_dim": ("company_dim", {"key": "key", "company_name": "name"}),
    "job_dim": ("job_dim", {"key": "key", "job_id": "id", "city": "city", "title": "title", "sector": "sector"}),
    "adverts_dim": (
        "advert_dim",
        {
            "key": "key",
            "id": "id",
            "activeDays": "activeDays",
            "applyUrl": "applyUrl",
            "publicationDate": "publicationDateTime",
            "status": "status",
        },
    ),
    "applicant_dim": (
        "applicant_dim",
        {"key": "key", "firstName": "firstName", "lastName": "lastName", "age": "age", "age_range": "age_range"},
    ),
    "benefit_dim": ("benefit_dim", {"key": "key", "benefit_name": "name"}),
    "skill_dim": ("skill_dim", {"key": "key", "skill_name": "name"}),
    "job_benefit_bridge": ("job_benefit_bridge", {"job_key": "job_key", "benefit_key": "benefit_key"}),
    "application_fact": (
        "application_fact_dated",
        {"key": "key", "date_key": "date_key", "applicant_key": "applicant_key", "company_key": "company_key", "job_key": "job_key"},
    ),
    "application_skillset_bridge": (
        "application_own_skills",
        {"application_key": "application_key", "skill_key": "skill_key"},
    ),
}

ROLE_VIEWS = {"application_date_dim": ("app_", "app_full_day"), "adverts_date_dim": ("advert_", "advert_full_day")}


def conform_to_warehouse(table: str, df: DataFrame) -> DataFrame:
    """A presentation table renamed, reordered and typed as its declared warehouse table."""
    _, mapping = CONFORM_SOURCES[table]
    return df.select([F.col(mapping[c]).cast(t).alias(c) for c, t in WAREHOUSE_TABLES[table]])


def warehouse_tables(star: Star) -> dict[str, DataFrame]:
    """The ten declared warehouse tables, conformed from the star."""
    return {t: conform_to_warehouse(t, star.table(src)) for t, (src, _) in CONFORM_SOURCES.items()}


def role_view(calendar: DataFrame, view: str) -> DataFrame:
    """The declared calendar columns under a role prefix; full_date becomes ``<prefix>full_day``."""
    prefix, day = ROLE_VIEWS[view]
    cols = [c for c, _ in WAREHOUSE_TABLES["calendar_dim"]]
    return calendar.select([F.col(c).alias(day if c == "full_date" else prefix + c) for c in cols])


def application_date_dim(star: Star) -> DataFrame:
    return role_view(star.table("calendar_dim"), "application_date_dim")


def adverts_date_dim(star: Star) -> DataFrame:
    return role_view(star.table("calendar_dim"), "adverts_date_dim")


def _ddl(table: str) -> str:
    return ", ".join(f"`{c}` {t}" for c, t in WAREHOUSE_TABLES[table])


def _declare(spark: SparkSession, database: str, location: str, tables: list[str]) -> None:
    """The database and these of its tables, with their data under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    for table in tables:
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({_ddl(table)}) USING parquet "
            f"LOCATION '{location}/{table}'"
        )


def define_role_views(spark: SparkSession, database: str) -> None:
    """The calendar's role views in the catalog of ``database``, where every session finds them.

    This session also reaches them without the database's name.
    """
    for view, (prefix, day) in ROLE_VIEWS.items():
        cols = ", ".join(f"`{c}` AS `{day if c == 'full_date' else prefix + c}`" for c, _ in WAREHOUSE_TABLES["calendar_dim"])
        spark.sql(f"CREATE OR REPLACE VIEW `{database}`.`{view}` AS SELECT {cols} FROM `{database}`.`calendar_dim`")
        spark.table(f"`{database}`.`{view}`").createOrReplaceTempView(view)


def load_warehouse(
    spark: SparkSession, star: Star, database: str, location: str, parallelism: int = 4
) -> list[tuple[str, int]]:
    """Declare the ten tables in ``database`` (data under ``location``), replace their contents, add the role views."""
    prepare_star(star)
    tables = warehouse_tables(star)
    _declare(spark, database, location, list(tables))
    # The ten inserts are independent once the keys are assigned.
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        loaded = dict(pool.map(lambda t: (t, _insert_overwrite(tables[t], f"{database}.{t}", t)), list(tables)))
    define_role_views(spark, database)
    return [(table, loaded[table]) for table in tables]


def load_calendar(spark: SparkSession, star: Star, database: str, location: str) -> int:
    """Replace the warehouse's calendar alone and define its role views; returns its rows."""
    _declare(spark, database, location, ["calendar_dim"])
    calendar = conform_to_warehouse("calendar_dim", star.table("calendar_dim"))
    rows = _insert_overwrite(calendar, f"{database}.calendar_dim", "calendar_dim")
    define_role_views(spark, database)
    return rows


def _insert_overwrite(df: DataFrame, table: str, name: str) -> int:
    from pyspark.sql import Observation
    import uuid

    obs = Observation(f"{name}-{uuid.uuid4().hex}")
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.insertInto(table, overwrite=True)
    return int(obs.get.get("rows", 0) or 0)


def warehouse_database(source_dir: str) -> str:
    import hashlib
    import os

    source = source_dir.rstrip("/")
    source = source if "://" in source else os.path.abspath(source)
    return "hiring_dw_" + hashlib.sha1(source.encode()).hexdigest()[:10]


def _warehouse_location(spark: SparkSession, source_dir: str) -> str:
    return f"{mart_root(spark, source_dir)}/warehouse"


def load_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform and load the ten warehouse tables as catalog tables; returns (table_name, row_count).

    After a successful load, a commit row tagged with the inputs' fingerprint
    records it, so checks can read the loaded tables instead of rebuilding them.
    """
    star = load_star(spark, source_dir)
    location = _warehouse_location(spark, source_dir)
    counts = load_warehouse(spark, star, warehouse_database(source_dir), location)
    loads = CommittedTable(spark, location, "_loads")
    loads.commit(spark.createDataFrame(counts, "table_name string, row_count bigint"), _inputs_tag(star))
    return loads.read()


def _inputs_tag(star: Star) -> str:
    return f"{input_fingerprint(star.postings)}:{input_fingerprint(star.calendar_master)}"


def loaded_warehouse(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The warehouse tables as loaded from ``source_dir``'s current inputs, loading them first if needed."""
    star = load_star(spark, source_dir)
    location = _warehouse_location(spark, source_dir)
    head = CommittedTable(spark, location, "_loads").latest()
    if head is None or head["tag"] != _inputs_tag(star):
        load_warehouse_job(spark, source_dir)
    return {t: spark.read.parquet(f"{location}/{t}") for t in WAREHOUSE_TABLES}


def _role_view_job(view: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        database = warehouse_database(source_dir)
        load_calendar(spark, load_star(spark, source_dir), database, _warehouse_location(spark, source_dir))
        return spark.table(f"`{database}`.`{view}`")

    job.__name__ = f"{view}_job"
    job.__doc__ = f"Load the calendar into the warehouse and return its lasting view {view}."
    return job


application_date_dim_job = _role_view_job("application_date_dim")
adverts_date_dim_job = _role_view_job("adverts_date_dim")


# ---------------------------------------------------------------------------
# Constraint checks
# ---------------------------------------------------------------------------


def check_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared column rule, the rows breaking it (NOT NULL; text at most 128 characters)."""
    out = None
    for table, df in tables.items():
        rules = []
        for c in WAREHOUSE_NOT_NULL.get(table, []):
            rules.append((c, "not_null", F.col(c).isNull()))
        for c, t in WAREHOUSE_TABLES[table]:
            if t == "STRING" and (table, c) not in WAREHOUSE_UNBOUNDED_TEXT:
                rules.append((c, "max_length_128", F.length(c) > WAREHOUSE_TEXT_LIMIT))
        counts = df.agg(*[F.count(F.when(cond, 1)).alias(f"r{i}") for i, (_, _, cond) in enumerate(rules)])
        pairs = ", ".join(f"'{c}', '{rule}', r{i}" for i, (c, rule, _) in enumerate(rules))
        rows = counts.selectExpr(f"stack({len(rules)}, {pairs}) as (column_name, rule, violations)").select(
            F.lit(table).alias("table_name"), "column_name", "rule", F.col("violations").cast("bigint")
        )
        out = rows if out is None else out.unionByName(rows)
    return out


def check_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared primary key: null keys, values held by several rows, and surplus rows."""
    out = None
    for table, key in WAREHOUSE_PRIMARY_KEYS:
        counts = tables[table].groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
        repeated = F.col("k").isNotNull() & (F.col("n") > 1)
        row = counts.agg(
            F.coalesce(F.sum(F.when(F.col("k").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
            F.count(F.when(repeated, 1)).cast("bigint").alias("duplicated_values"),
            F.coalesce(F.sum(F.when(repeated, F.col("n") - 1)), F.lit(0)).cast("bigint").alias("surplus_rows"),
        ).select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"), "null_keys", "duplicated_values", "surplus_rows")
        out = row if out is None else out.unionByName(row)
    return out


def check_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Per declared foreign key: child rows whose non-null value has no parent, and null references."""
    out = None
    for child, ccol, parent, pcol in WAREHOUSE_FOREIGN_KEYS:
        values = tables[child].select(F.col(ccol).alias("v"))
        parents = tables[parent].select(F.col(pcol).alias("v")).where(F.col("v").isNotNull()).distinct()
        found = parents.withColumn("found", F.lit(True))
        row = values.join(found, "v", "left").agg(
            F.count(F.when(F.col("v").isNotNull() & F.col("found").isNull(), 1)).cast("bigint").alias("orphan_rows"),
            F.count(F.when(F.col("v").isNull(), 1)).cast("bigint").alias("null_refs"),
        ).select(
            F.lit(child).alias("child_table"),
            F.lit(ccol).alias("child_column"),
            F.lit(parent).alias("parent_table"),
            F.lit(pcol).alias("parent_column"),
            "orphan_rows",
            "null_refs",
        )
        out = row if out is None else out.unionByName(row)
    return out


def _check_job(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(loaded_warehouse(spark, source_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


check_columns_job = _check_job(check_columns)
check_primary_keys_job = _check_job(check_primary_keys)
check_foreign_keys_job = _check_job(check_foreign_keys)
