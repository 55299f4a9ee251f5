"""Sequential keys, group ranks and medians agree with brute force."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hiring_mart.operators.keys import extend_keys, lower_median, rank_within_groups, with_sequential_key

# Made-up names covering nulls, blanks, case and accents: null, '', ' z', 'B', 'a', 'É' is the code-point order.
NAMES = [None, "", " z", "B", "a", "É", "Ёлка", "a b", "ab", "aB"]


@pytest.mark.parametrize("partitions", [1, 3, 64])
def test_keys_equal_global_row_number(spark, partitions):
    rng = random.Random(partitions)
    rows = [(rng.choice(NAMES), rng.randint(-3, 3), i) for i in range(300)]
    df = spark.createDataFrame(rows, "name string, n int, i int").repartition(partitions)
    order = ["name", "n", "i"]
    keyed = with_sequential_key(df, order, num_partitions=partitions)
    expected = df.withColumn(
        "key", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order]))
    )
    assert {r.i: r.key for r in keyed.collect()} == {r.i: r.key for r in expected.collect()}


def test_code_point_order_and_start(spark):
    df = spark.createDataFrame([(n,) for n in NAMES[:6]], "name string")
    keyed = with_sequential_key(df, ["name"], start=11)
    got = [r.name for r in keyed.orderBy("key").collect()]
    assert got == [None, "", " z", "B", "a", "É"]
    assert sorted(r.key for r in keyed.collect()) == list(range(11, 17))


def test_empty_input(spark):
    df = spark.createDataFrame([], "name string")
    assert with_sequential_key(df, ["name"]).count() == 0


def test_extend_keys_continues_after_max(spark):
    existing = spark.createDataFrame([("a", 1), ("c", 7)], "name string, key int")
    new = spark.createDataFrame([("b",), ("d",)], "name string")
    out = {r.name: r.key for r in extend_keys(existing, new, ["name"]).collect()}
    assert out == {"b": 8, "d": 9}


def test_rank_within_groups_and_lower_median(spark):
    rng = random.Random(3)
    # One hot group with most rows, a null group and small groups.
    groups = ["hot"] * 500 + [None] * 40 + [f"g{i}" for i in range(60)]
    rows = [(g, rng.randint(-50, 50) if rng.random() > 0.05 else None) for g in groups]
    df = spark.createDataFrame(rows, "g string, v int").repartition(7)
    ranked = rank_within_groups(
        df.where(F.col("v").isNotNull()), ["g"], ["v"], num_partitions=5
    ).collect()
    by_group = {}
    for r in ranked:
        by_group.setdefault(r.g, []).append((r.rank, r.v))
    for g, items in by_group.items():
        items.sort()
        assert [k for k, _ in items] == list(range(1, len(items) + 1))
        assert [v for _, v in items] == sorted(v for _, v in items)
    medians = {r.g: r.m for r in lower_median(df, ["g"], "v", "m").collect()}
    for g in set(groups):
        values = sorted(v for gg, v in rows if gg == g and v is not None)
        if values:
            assert medians[g] == values[(len(values) - 1) // 2]


def test_running_totals_match_brute_force(spark):
    from hiring_mart.operators.keys import running_totals

    rng = random.Random(9)
    # One file holding most lines, as a very large landing file would.
    rows = [("big", i, rng.randint(-2, 3)) for i in range(400)] + [(f"f{i % 7}", i, rng.randint(-2, 3)) for i in range(90)]
    df = spark.createDataFrame(rows, "file string, line int, delta int").repartition(5)
    out = running_totals(
        df, ["file"], ["line"], {"total": F.col("delta"), "ones": F.lit(1)}, num_partitions=6
    ).collect()
    expected = {}
    for f in {r[0] for r in rows}:
        acc = 0
        for n, (_, line, delta) in enumerate(sorted(r for r in rows if r[0] == f)):
            acc += delta
            expected[(f, line)] = (acc, n + 1)
    assert {(r.file, r.line): (r.total, r.ones) for r in out} == expected


def test_keys_follow_a_replaced_input(spark, tmp_path):
    path = str(tmp_path / "names")
    for names in (["a", "b"], ["x", "y", "z"]):
        spark.createDataFrame([(n,) for n in names], "name string").write.mode("overwrite").parquet(path)
        rows = with_sequential_key(spark.read.parquet(path), ["name"]).collect()
        assert sorted((r.key, r.name) for r in rows) == list(enumerate(names, 1))
