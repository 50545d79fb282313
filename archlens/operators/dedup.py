"""Keep one row per key by an explicit order.

Implemented as a grouped ``min`` over a struct of the sort keys and the row, so Spark
pre-aggregates on the map side: a key that holds a third of all rows is collapsed in
every task before the shuffle instead of landing whole in one task, as a window
``row_number`` would.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[tuple[str, str]]) -> DataFrame:
    """One row per ``keys``: the first by ``order`` ((column, "asc" | "desc"), NULLs last).

    Descending order is supported for numeric columns.  Remaining ties are broken by the
    other columns, so the result is deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    sort_fields = []
    for i, (name, direction) in enumerate(order):
        col = F.col(name)
        sort_fields.append(col.isNull().alias(f"_null{i}"))
        sort_fields.append((col if direction == "asc" else -col).alias(f"_key{i}"))
    picked = F.min(F.struct(*sort_fields, F.struct(*others).alias("_row"))).alias("_pick")
    return df.groupBy(*keys).agg(picked).select(*keys, "_pick._row.*").select(*df.columns)
