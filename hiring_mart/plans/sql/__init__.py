"""Reference SQL, in DuckDB's dialect, stating what some jobs return.

Each ``NAME.sql`` computes the table of the job NAME over views named after
the source tables (``postings``, ``posting_lines``, ``calendar_master``). The
test suite runs them in DuckDB and compares the Spark jobs with them.
"""

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))
