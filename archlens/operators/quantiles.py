"""Exact nearest-rank percentiles per group without sorting a whole group in one task.

Rows are first counted per (group, value) with map-side combining, so a group that holds
a third of all rows arrives at the window as one row per distinct value.  A running sum
over those counts then locates, for each percentile p, the smallest value whose
cumulative count reaches ``ceil(p * n)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank(df: DataFrame, by: Sequence[str], value: str, percentiles: dict[str, float]) -> DataFrame:
    """One row per ``by`` group: ``n`` (non-NULL values), one column per named percentile
    (the value at position ``ceil(p * n)`` in ascending order) and ``max_value``."""
    by = list(by)
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count("*").alias("_c"))
    group = Window.partitionBy(*by)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(
        *by, value, F.sum("_c").over(upto).alias("_cum"), F.sum("_c").over(group).alias("_n")
    )
    picks = [
        F.min(F.when(F.col("_cum") >= F.ceil(F.lit(p) * F.col("_n")), F.col(value))).alias(name)
        for name, p in percentiles.items()
    ]
    return ranked.groupBy(*by).agg(
        F.first("_n").alias("n"), *picks, F.max(value).alias("max_value")
    )


def with_median(df: DataFrame, by: Sequence[str], value: str, out: str) -> DataFrame:
    """Add ``out``, the median of ``value`` within the row's ``by`` group (the mean of the middle two of an
    even number), and ``n``, the group's number of rows.  Neither ``by`` nor ``value`` may be NULL."""
    by = list(by)
    counts = df.groupBy(*by, value).agg(F.count("*").alias("_c"))
    group = Window.partitionBy(*by)
    upto = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counts.select(*by, value, F.sum("_c").over(upto).alias("_cum"), F.sum("_c").over(group).alias("n"))
    lower = F.min(F.when(F.col("_cum") * 2 >= F.col("n"), F.col(value)))
    upper = F.min(F.when(F.col("_cum") * 2 > F.col("n"), F.col(value)))
    return df.drop("n").join(ranked.groupBy(*by, "n").agg(((lower + upper) / 2).alias(out)), by)
