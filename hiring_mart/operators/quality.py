"""Generic profiling of text columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """count, mean, stddev, min and max of text columns, each as text, five rows.

    count counts non-null values; mean and sample stddev run over the values
    that read as decimal numbers; min and max compare by code point.
    """
    aggs = []
    for c in columns:
        number = F.when(F.col(c).rlike(_DECIMAL), F.col(c).try_cast("double"))
        aggs += [
            F.count(c).cast("string").alias(f"count_{c}"),
            F.avg(number).cast("string").alias(f"mean_{c}"),
            F.stddev_samp(number).cast("string").alias(f"stddev_{c}"),
            F.min(c).alias(f"min_{c}"),
            F.max(c).alias(f"max_{c}"),
        ]
    stats = df.agg(*aggs)
    summaries = ["count", "mean", "stddev", "min", "max"]
    rows = ", ".join(f"'{s}', " + ", ".join(f"`{s}_{c}`" for c in columns) for s in summaries)
    return stats.selectExpr(f"stack({len(summaries)}, {rows}) as (summary, {', '.join(columns)})")
