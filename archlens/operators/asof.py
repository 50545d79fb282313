"""As-of join: for each row, the first later row of another table with the same keys.

Joining on the keys alone would pair every row of a busy key with every other.  Instead both
tables are cut into intervals as wide as the longest wait allowed, so a match lies in the
row's own interval or the next.  The first is found in order of time within (keys, interval),
and the second is that interval's earliest row, one for each (keys, interval).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def first_after(rows: DataFrame, later: DataFrame, by: list[str], time: str, later_time: str, within_s: int, largest: str) -> DataFrame:
    """``rows`` with ``later_time`` and ``largest`` of the earliest row of ``later`` from ``time`` to ``within_s`` seconds after it.

    Rows meet if they agree in all columns of ``by``; a NULL there meets nothing.  Of several
    equally early ones, the one with the largest value of ``largest`` is taken, NULL last.
    Rows without a match have NULL in both columns.
    """
    width = within_s * 1_000_000
    known = [F.col(c).isNotNull() for c in by]
    usable = later.where(F.col(later_time).isNotNull())
    for condition in known:
        usable = usable.where(condition)
    at = F.unix_micros(later_time)
    match = F.struct(at.alias("at"), F.col(largest).isNull().alias("unknown"), (-F.col(largest)).alias("minus"))
    events = usable.select(*by, at.alias("_at"), match.alias("_match"), F.lit(None).cast(rows.schema.simpleString()).alias("_row")).unionByName(
        rows.select(*by, F.unix_micros(time).alias("_at"), F.struct(*rows.columns).alias("_row")), allowMissingColumns=True
    ).withColumn("_interval", F.floor(F.col("_at") / F.lit(width)))
    # From the latest to the earliest, so that the frame only grows.
    following = Window.partitionBy(*by, "_interval").orderBy(F.desc("_at")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = events.withColumn("_same", F.min("_match").over(following)).where("_row IS NOT NULL")
    earliest = usable.select(*by, (F.floor(at / F.lit(width)) - 1).alias("_interval"), match.alias("_match")).groupBy(*by, "_interval").agg(F.min("_match").alias("_next"))
    found = same.join(earliest, [*by, "_interval"], "left").withColumn("_found", F.coalesce("_same", "_next"))
    found = found.withColumn("_found", F.when(F.col("_found.at") - F.col("_at") <= width, F.col("_found")))
    return found.select("_row.*", F.timestamp_micros("_found.at").alias(later_time), (-F.col("_found.minus")).alias(largest))
