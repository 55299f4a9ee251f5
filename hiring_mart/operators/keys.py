"""Gap-free sequential surrogate keys, assigned in parallel.

A key numbers the rows 1..N in ascending order of some columns (nulls first,
strings in code-point order). A window ``row_number()`` over an unpartitioned
ordering would do it in one task; here the rows are range-partitioned on the
order columns and sorted inside each partition, the ranked rows are
checkpointed reliably (range bounds are sampled, so two evaluations could split
differently), and each partition's offset is the running total of the row
counts of the partitions before it. The offsets table has one row per
partition, so broadcasting it is bounded by the partition count, never by the
data.
"""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hiring_mart.sources.storage import ensure_checkpoint_dir

_PART = "__key_part"
_POS = "__key_pos"
_OFFSET = "__key_offset"


def _order(cols) -> list[Column]:
    out = []
    for c in cols:
        column = F.col(c) if isinstance(c, str) else c
        out.append(column.asc_nulls_first())
    return out


def key_partitions(df: DataFrame, requested: int | None = None) -> int:
    if requested:
        return requested
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def with_sequential_key(
    df: DataFrame,
    order_cols,
    key: str = "key",
    start: Column | int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus ``key`` = ``start`` + 0-based rank in the order of ``order_cols``.

    ``start`` may be a literal or a column. Rows tied on every order column
    get distinct, arbitrary consecutive keys; add tie-breakers to make keys
    reproducible. The key is an int, as the warehouse declares; a table past
    2^31 rows fails the cast instead of wrapping around.

    Rows are range-partitioned on the order columns and sorted inside each
    partition; the ranked rows are checkpointed reliably, because range bounds
    are sampled and two evaluations could split differently. Each partition's
    offset is the running total of the row counts of the partitions before
    it; that table has one row per partition, so its broadcast is bounded by
    the partition count.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order = _order(order_cols)
    n = key_partitions(df, num_partitions)
    # The range sample and the sort read one computed copy of the input.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranked = (
        cached.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.col(_PART).cast("long") * F.lit(1 << 33),
        )
        .checkpoint(eager=True)
    )
    cached.unpersist()
    counts = ranked.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias(_OFFSET))
    start_col = start if isinstance(start, Column) else F.lit(start)
    keyed = ranked.join(F.broadcast(offsets), _PART).withColumn(
        key, (start_col + F.col(_OFFSET) + F.col(_POS)).cast("int")
    )
    return keyed.drop(_PART, _POS, _OFFSET)


def max_key(existing: DataFrame, key: str = "key") -> int:
    """Largest key of a keyed table, 0 when it is empty (one scalar to the driver)."""
    top = existing.agg(F.max(key).alias("top")).first()["top"]
    return int(top) if top is not None else 0


def extend_keys(existing: DataFrame, new_rows: DataFrame, order_cols, key: str = "key") -> DataFrame:
    """Keys for ``new_rows`` continuing after the largest key of ``existing`` (0 if empty).

    Existing rows keep their keys; only the new rows are ranked.
    """
    return with_sequential_key(new_rows, order_cols, key=key, start=max_key(existing, key) + 1)


def rank_within_groups(
    df: DataFrame,
    group_cols,
    order_cols,
    rank: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus a 1-based ``rank`` numbering each group's rows in the order of ``order_cols``.

    The same range-partition-and-offsets scheme as :func:`with_sequential_key`
    is used, so a hot group is split across
    many tasks instead of one window task. Its offsets table has one row per
    (partition, group present in it): each group's row count in earlier
    partitions and its first position in this one.
    """
    ensure_checkpoint_dir(df.sparkSession)
    groups = [F.col(c) if isinstance(c, str) else c for c in group_cols]
    gnames = [f"__g{i}" for i in range(len(groups))]
    order = _order([*gnames, *order_cols])
    n = key_partitions(df, num_partitions)
    # The range sample and the sort read one computed copy of the input.
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    ranked = (
        cached.withColumns(dict(zip(gnames, groups)))
        .repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    cached.unpersist()
    counts = ranked.groupBy(_PART, *gnames).agg(F.count(F.lit(1)).alias("__n"), F.min(_POS).alias("__first"))
    before = Window.partitionBy(*gnames).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col(_PART).alias("__p"),
        *[F.col(g).alias(g + "_o") for g in gnames],
        (F.coalesce(F.sum("__n").over(before), F.lit(0)) - F.col("__first")).alias(_OFFSET),
    )
    cond = [F.col(_PART) == F.col("__p")] + [F.col(g).eqNullSafe(F.col(g + "_o")) for g in gnames]
    joined = ranked.join(offsets, cond)
    return joined.withColumn(rank, F.col(_OFFSET) + F.col(_POS) + 1).drop(
        _PART, _POS, _OFFSET, "__p", *gnames, *[g + "_o" for g in gnames]
    )


def lower_median(df: DataFrame, group_cols: list[str], value_col: str, alias: str) -> DataFrame:
    """Exact lower median of ``value_col`` per group (the middle value, or the lower of two).

    Ranks values within groups with :func:`rank_within_groups` and keeps the
    rank (n + 1) div 2, so no group's values are ever collected in one place.
    The result (one row per group) is checkpointed, so the values cached for
    counting and ranking are released before returning.
    """
    # Counted, sized and ranked from one computed copy of the values.
    values = (
        df.select(*group_cols, F.col(value_col).alias("__v"))
        .where(F.col("__v").isNotNull())
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    sizes = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("__size"))
    ranked = rank_within_groups(values, group_cols, ["__v"], rank="__rank")
    cond = [ranked[c].eqNullSafe(sizes[c]) for c in group_cols]
    picked = ranked.join(sizes, cond).where(F.col("__rank") == F.floor((F.col("__size") + 1) / 2))
    result = picked.select(*[ranked[c] for c in group_cols], F.col("__v").alias(alias))
    ensure_checkpoint_dir(df.sparkSession)
    result = result.checkpoint(eager=True)
    values.unpersist()
    return result


def running_totals(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    values: dict[str, Column],
    num_partitions: int | None = None,
) -> DataFrame:
    """``df`` plus, for each ``alias: value`` pair, the running sum of the value within the group.

    Sums are inclusive of the current row, in the order of ``order_cols``.
    Rows are range-partitioned on (group, order) and checkpointed; each
    partition sums its share of a group locally, and adds the group's totals
    from earlier partitions (a table with one row per partition and group
    present in it), so a group holding most of the rows is summed by many
    tasks.
    """
    cached = df.withColumns({f"__val_{a}": v for a, v in values.items()}).persist(StorageLevel.MEMORY_AND_DISK)
    order = _order([*group_cols, *order_cols])
    ensure_checkpoint_dir(df.sparkSession)
    n = key_partitions(df, num_partitions)
    ranked = (
        cached.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .checkpoint(eager=True)
    )
    cached.unpersist()
    local = Window.partitionBy(_PART, *group_cols).orderBy(*_order(order_cols)).rowsBetween(Window.unboundedPreceding, 0)
    summed = ranked.withColumns({f"__loc_{a}": F.sum(f"__val_{a}").over(local) for a in values})
    totals = ranked.groupBy(_PART, *group_cols).agg(*[F.sum(f"__val_{a}").alias(f"__tot_{a}") for a in values])
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        F.col(_PART).alias("__p"),
        *[F.col(g).alias(f"__o_{g}") for g in group_cols],
        *[F.coalesce(F.sum(f"__tot_{a}").over(before), F.lit(0)).alias(f"__off_{a}") for a in values],
    )
    cond = [F.col(_PART) == F.col("__p")] + [F.col(g).eqNullSafe(F.col(f"__o_{g}")) for g in group_cols]
    joined = summed.join(offsets, cond)
    out = joined.withColumns({a: F.col(f"__off_{a}") + F.col(f"__loc_{a}") for a in values})
    helpers = [_PART, "__p", *[f"__o_{g}" for g in group_cols]]
    for a in values:
        helpers += [f"__val_{a}", f"__loc_{a}", f"__off_{a}"]
    return out.drop(*helpers)
