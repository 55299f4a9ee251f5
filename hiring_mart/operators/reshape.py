"""Projections, unnesting and de-duplication of nested postings.

``F.explode`` (not ``explode_outer``) is used throughout: a null or empty array
gives no rows, while a null element gives a row with a null value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project_columns(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Select and rename: ``{output name: input column or nested path}``."""
    return df.select([F.col(src).alias(out) for out, src in mapping.items()])


def flatten_struct(df: DataFrame, struct_col: str, fields: list[str] | None = None, prefix: str = "") -> DataFrame:
    """Expand a struct's fields into columns (a null struct gives null fields)."""
    names = fields or [f.name for f in df.schema[struct_col].dataType.fields]
    others = [c for c in df.columns if c != struct_col]
    return df.select(*others, *[F.col(f"{struct_col}.{n}").alias(prefix + n) for n in names])


def drop_incomplete_rows(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Rows with no null top-level value (a struct of null fields is not null)."""
    return df.dropna(how="any", subset=subset)


def unnest_values(df: DataFrame, array_col: str, keep: list[str] = (), alias: str = "value") -> DataFrame:
    """One row per element of a string array, optionally with parent columns."""
    return df.select(*keep, F.explode(array_col).alias(alias))


def unnest_records(df: DataFrame, array_col: str, keep: list[str] = (), alias: str = "element") -> DataFrame:
    """One row per element of a struct array, keeping parent columns."""
    return df.select(*keep, F.explode(array_col).alias(alias))


def complete_person(app: Column) -> Column:
    """A non-null applicant element whose names and age are all present."""
    return app.isNotNull() & app["firstName"].isNotNull() & app["lastName"].isNotNull() & app["age"].isNotNull()


def applicant_elements(postings: DataFrame, keep: list = ()) -> DataFrame:
    """One row per applicants element of each posting, as ``app``, with parent columns."""
    return postings.select(*keep, F.explode("applicants").alias("app"))


def applications(postings: DataFrame, row_cols: list = ()) -> DataFrame:
    """Distinct applications: (id, whole applicant element) plus the given row columns.

    An application is a non-null job id paired with a non-null applicant
    element whose first name, last name and age are present. Elements compare
    whole: skills in order, nulls equal. With ``row_cols`` the result holds one
    row per distinct combination, so an application seen in rows with several
    values of a row column appears once per value.
    """
    # Project (and name) the row columns before exploding, so nested fields are pruned at the scan.
    rows = postings.where(F.col("id").isNotNull()).select("id", *row_cols, "applicants")
    keep = [c for c in rows.columns if c != "applicants"]
    elements = applicant_elements(rows, keep).where(complete_person(F.col("app")))
    return elements.distinct()


def person_columns(app: str = "app") -> list[Column]:
    return [
        F.col(f"{app}.firstName").alias("firstName"),
        F.col(f"{app}.lastName").alias("lastName"),
        F.col(f"{app}.age").alias("age"),
    ]


def distinct_skills(skills: Column) -> Column:
    """Distinct non-null elements of a skills array (empty for a null array)."""
    return F.array_distinct(F.filter(F.coalesce(skills, F.array().cast("array<string>")), lambda s: s.isNotNull()))
