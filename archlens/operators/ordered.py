"""Running maxima along an order without putting a whole key into one task.

Several reports need, for each row, the largest value of some column among the earlier
rows of the same key: the latest stamp seen so far in a log file, the previous download
of a client, the request line that owns a later line.  A window partitioned by the key
alone would send every row of a busy key (the live log file, the mirror client) to a
single task.  ``running_max`` instead cuts each key into chunks along the order (hours,
or blocks of line numbers):

1. a grouped aggregate gives each (key, chunk) its maximum, with map-side combining;
2. a window over those per-chunk rows, one per chunk, carries the maximum of all earlier
   chunks of the key (this table has one row per chunk, not per input row);
3. a window partitioned by (key, chunk) gives the running maximum inside the chunk, and
   the carried value of step 2 completes it.

Rows are joined back to the per-chunk table on (key, chunk), so the join and the inner
window share one hash partitioning and the chunk split bounds every task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_max(
    df: DataFrame,
    by: Sequence[str],
    order: str,
    value: Column,
    chunk: Column,
    out: str,
    inclusive: bool = True,
) -> DataFrame:
    """Add column ``out``: the largest ``value`` over rows of the same ``by`` whose ``order``
    comes before this row (and the row itself when ``inclusive``); NULL when none.

    ``order`` must be numeric.  Rows tied in ``order`` are treated alike: the exclusive
    form looks only at strictly earlier rows and the inclusive form at every row up to and
    including the tie, so the result never depends on how ties happen to be ordered.
    ``chunk`` must be non-decreasing in ``order`` within a key (e.g. the hour of a
    timestamp, or a line number divided by a block size).
    """
    by = list(by)
    base = df.withColumn("_chunk", chunk).withColumn("_val", value)
    per_chunk = base.groupBy(*by, "_chunk").agg(F.max("_val").alias("_chunk_max"))
    earlier = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(*by, "_chunk", F.max("_chunk_max").over(earlier).alias("_carry"))
    joined = base.join(carried, [*by, "_chunk"], "inner")
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*by, "_chunk").orderBy(order).rangeBetween(Window.unboundedPreceding, end)
    local = F.max("_val").over(inside)
    return joined.withColumn(out, F.greatest(local, F.col("_carry"))).drop("_chunk", "_val", "_carry")


def running_totals(
    df: DataFrame, by: Sequence[str], order: Sequence[str], totals: dict[str, Column], chunk: Column
) -> DataFrame:
    """Add one column per entry of ``totals``: its values summed over the rows of the same ``by`` up to and
    including this one.

    ``order`` must put the rows of a key in one definite order, ``chunk`` must be
    non-decreasing in it, and the ``by`` columns must not be NULL.  A total of ones
    numbers the rows.  Without ``by`` columns only the per-chunk rows meet in one task.
    """
    by = list(by)
    base = df.withColumns({"_chunk": chunk} | {f"_{name}": value for name, value in totals.items()})
    per_chunk = base.groupBy(*by, "_chunk").agg(*[F.sum(f"_{name}").alias(name) for name in totals])
    earlier = Window.partitionBy(*by).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select(
        *by, "_chunk", *[F.coalesce(F.sum(name).over(earlier), F.lit(0)).alias(f"_carry_{name}") for name in totals]
    )
    inside = Window.partitionBy(*by, "_chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return base.join(carried, [*by, "_chunk"]).select(
        *df.columns, *[(F.sum(f"_{name}").over(inside) + F.col(f"_carry_{name}")).alias(name) for name in totals]
    )
