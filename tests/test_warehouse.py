"""Warehouse conformance, loading and constraint checks, with planted violations."""

from hiring_mart.plans import warehouse
from hiring_mart.schemas import WAREHOUSE_TABLES


def _tables(spark):
    """Made-up warehouse tables holding one violation of each kind."""
    t = {}
    for name, cols in WAREHOUSE_TABLES.items():
        schema = ", ".join(f"`{c}` {ty}" for c, ty in cols)
        t[name] = spark.createDataFrame([], schema)
    t["company_dim"] = spark.createDataFrame([(1, "Acme"), (2, "x" * 129), (2, "Dup"), (None, "Nokey")], "key int, company_name string")
    t["job_benefit_bridge"] = spark.createDataFrame([(1, 1), (9, 1)], "job_key int, benefit_key int")
    t["job_dim"] = spark.createDataFrame([(1, "j1", "Oslo", "Analyst", "IT")], "key int, job_id string, city string, title string, sector string")
    t["benefit_dim"] = spark.createDataFrame([(1, None)], "key int, benefit_name string")
    return t


def test_planted_violations_are_found(spark):
    t = _tables(spark)
    cols = {(r.table_name, r.column_name, r.rule): r.violations for r in warehouse.check_columns(t).collect()}
    assert cols[("company_dim", "key", "not_null")] == 1
    assert cols[("company_dim", "company_name", "max_length_128")] == 1
    assert cols[("benefit_dim", "benefit_name", "not_null")] == 1
    assert cols[("job_dim", "title", "not_null")] == 0
    assert ("adverts_dim", "applyUrl", "max_length_128") not in cols
    pks = {r.table_name: (r.null_keys, r.duplicated_values, r.surplus_rows) for r in warehouse.check_primary_keys(t).collect()}
    assert pks["company_dim"] == (1, 1, 1)
    assert pks["job_dim"] == (0, 0, 0)
    fks = {(r.child_table, r.child_column): (r.orphan_rows, r.null_refs) for r in warehouse.check_foreign_keys(t).collect()}
    assert fks[("job_benefit_bridge", "job_key")] == (1, 0)
    assert fks[("job_benefit_bridge", "benefit_key")] == (0, 0)
