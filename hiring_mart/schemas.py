"""Declared input schemas and the warehouse's declared table layouts."""

from pyspark.sql import types as T

ADVERT_TYPE = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("activeDays", T.IntegerType()),
        T.StructField("applyUrl", T.StringType()),
        T.StructField("publicationDateTime", T.StringType()),
        T.StructField("status", T.StringType()),
    ]
)

APPLICANT_TYPE = T.StructType(
    [
        T.StructField("firstName", T.StringType()),
        T.StructField("lastName", T.StringType()),
        T.StructField("skills", T.ArrayType(T.StringType())),
        T.StructField("age", T.IntegerType()),
        T.StructField("applicationDate", T.StringType()),
    ]
)

# A job posting as the recruiting portal publishes it: one job, its one
# advert, the benefits offered and one element per application.
POSTING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("adverts", ADVERT_TYPE),
        T.StructField("benefits", T.ArrayType(T.StringType())),
        T.StructField("company", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("applicants", T.ArrayType(APPLICANT_TYPE)),
    ]
)

POSTING_COLUMNS = [f.name for f in POSTING_SCHEMA.fields]

# Field names the posting schema declares at each object level.
DECLARED_FIELDS = {
    "posting": POSTING_COLUMNS,
    "adverts": [f.name for f in ADVERT_TYPE.fields],
    "applicant": [f.name for f in APPLICANT_TYPE.fields],
}

# The hand-kept calendar sheet, in sheet order.
CALENDAR_SCHEMA = T.StructType(
    [
        T.StructField("date_key", T.IntegerType()),
        T.StructField("full_date", T.DateType()),
        T.StructField("day_of_week", T.IntegerType()),
        T.StructField("day_num_in_month", T.IntegerType()),
        T.StructField("day_name", T.StringType()),
        T.StructField("week_num_in_year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month_end_flag", T.StringType()),
        T.StructField("same_day_year_ago", T.DateType()),
    ]
)

CALENDAR_COLUMNS = [f.name for f in CALENDAR_SCHEMA.fields]

# Declared warehouse tables: (column, SQL type, maximum text length or None).
# Text columns are VARCHAR(128) except the advert's apply link.
WAREHOUSE_TABLES = {
    "calendar_dim": [
        ("date_key", "INT"),
        ("full_date", "DATE"),
        ("day_num_in_month", "INT"),
        ("day_name", "STRING"),
        ("week_num_in_year", "INT"),
        ("month", "INT"),
        ("month_name", "STRING"),
        ("quarter", "INT"),
        ("year", "INT"),
        ("month_end_flag", "STRING"),
        ("same_day_year_ago", "DATE"),
    ],
    "company_dim": [("key", "INT"), ("company_name", "STRING")],
    "job_dim": [
        ("key", "INT"),
        ("job_id", "STRING"),
        ("city", "STRING"),
        ("title", "STRING"),
        ("sector", "STRING"),
    ],
    "adverts_dim": [
        ("key", "INT"),
        ("id", "STRING"),
        ("activeDays", "INT"),
        ("applyUrl", "STRING"),
        ("publicationDate", "DATE"),
        ("status", "STRING"),
    ],
    "applicant_dim": [
        ("key", "INT"),
        ("firstName", "STRING"),
        ("lastName", "STRING"),
        ("age", "INT"),
        ("age_range", "STRING"),
    ],
    "benefit_dim": [("key", "INT"), ("benefit_name", "STRING")],
    "skill_dim": [("key", "INT"), ("skill_name", "STRING")],
    "job_benefit_bridge": [("job_key", "INT"), ("benefit_key", "INT")],
    "application_fact": [
        ("key", "INT"),
        ("date_key", "INT"),
        ("applicant_key", "INT"),
        ("company_key", "INT"),
        ("job_key", "INT"),
    ],
    "application_skillset_bridge": [("application_key", "INT"), ("skill_key", "INT")],
}

# Columns the warehouse declares NOT NULL, per table.
WAREHOUSE_NOT_NULL = {
    "calendar_dim": [c for c, _ in WAREHOUSE_TABLES["calendar_dim"]],
    "company_dim": ["key", "company_name"],
    "job_dim": ["key", "title"],
    "adverts_dim": ["key", "publicationDate", "status"],
    "applicant_dim": ["key"],
    "benefit_dim": ["key", "benefit_name"],
    "skill_dim": ["key", "skill_name"],
    "job_benefit_bridge": ["job_key", "benefit_key"],
    "application_fact": ["key", "date_key", "applicant_key", "company_key", "job_key"],
    "application_skillset_bridge": ["application_key", "skill_key"],
}

# Text columns exempt from the 128-character bound.
WAREHOUSE_UNBOUNDED_TEXT = {("adverts_dim", "applyUrl")}
WAREHOUSE_TEXT_LIMIT = 128

# Declared primary keys.
WAREHOUSE_PRIMARY_KEYS = [
    ("calendar_dim", "date_key"),
    ("adverts_dim", "key"),
    ("applicant_dim", "key"),
    ("job_dim", "key"),
    ("benefit_dim", "key"),
    ("skill_dim", "key"),
    ("company_dim", "key"),
    ("application_fact", "key"),
]

# Declared foreign keys: (child table, child column, parent table, parent column).
WAREHOUSE_FOREIGN_KEYS = [
    ("application_fact", "date_key", "calendar_dim", "date_key"),
    ("application_fact", "applicant_key", "applicant_dim", "key"),
    ("application_fact", "company_key", "company_dim", "key"),
    ("application_fact", "job_key", "job_dim", "key"),
    ("job_benefit_bridge", "job_key", "job_dim", "key"),
    ("job_benefit_bridge", "benefit_key", "benefit_dim", "key"),
    ("application_skillset_bridge", "application_key", "application_fact", "key"),
    ("application_skillset_bridge", "skill_key", "skill_dim", "key"),
]
