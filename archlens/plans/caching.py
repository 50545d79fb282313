"""How many downloads a cache of recently fetched files would serve, for several sizes.

A download is a hit when its file was fetched before and the distinct files fetched since
then, itself included, fit into the cache together.  With the downloads numbered in order,
let each repeated download span from its file's previous download to itself.  The distinct
files within a span weigh as much as all downloads in it, less those that are repeats
within it, that is, whose own spans lie inside.

The weight of the inner spans is summed without comparing spans in pairs.  The starts are
cut into halves, quarters and so on.  If one span starts before another, there is exactly
one such cut that puts them into neighbouring halves of one block.  So each span enters one
block per cut, and there a running total along the span ends gives each span of the lower
half the weight of those in the upper half that end before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archlens.functions.time import utc_hour
from archlens.operators.ordered import running_max, running_totals
from archlens.session import staged

CAPACITIES = [10**10, 10**11, 10**12, 10**13, 10**14]
ROWS_PER_CHUNK = 65_536


def _spans(accesses: DataFrame) -> DataFrame:
    """Every download as ``size, weight, start, stop, passed``: the positions of its file's previous download
    (NULL if none) and of itself, and the weight of all downloads after the first up to the second."""
    c = F.col
    weights = accesses.groupBy("file").agg(F.max("size").cast("decimal(20,0)").alias("weight"))
    rows = accesses.select("ts", "source_file", "thread", "file", "size").join(weights, "file")
    order = ["ts", "source_file", "thread", "file"]
    placed = running_totals(rows, [], order, {"stop": F.lit(1), "total": c("weight")}, utc_hour(c("ts")))
    here = F.struct("stop", "total")
    block = F.floor(c("stop") / F.lit(ROWS_PER_CHUNK))
    before = running_max(placed, ["file"], "stop", here, block, "_before", inclusive=False)
    return before.select(
        "size", "weight", c("_before.stop").alias("start"), "stop", (c("total") - c("_before.total")).alias("passed")
    )


def _inner_weight(spans: DataFrame, last: int) -> DataFrame:
    """Per span (``stop``), the weight of all spans inside it; ``last`` is the largest position."""
    c = F.col
    cut = F.explode(F.sequence(F.lit(0), F.lit(last.bit_length()))).alias("cut")
    halves = spans.select("start", "stop", "weight", cut).select(
        "cut", "stop", F.expr("shiftright(start, cut + 1)").alias("block"),
        (F.expr("shiftright(start, cut)") % 2 == 1).alias("upper"), "weight",
    )
    added = F.when(c("upper"), c("weight")).otherwise(F.lit(0).cast("decimal(20,0)"))
    chunk = F.floor(c("stop") / F.lit(ROWS_PER_CHUNK))
    summed = running_totals(halves, ["cut", "block"], ["stop"], {"inner": added}, chunk)
    return summed.where(~c("upper")).groupBy("stop").agg(F.sum("inner").alias("inner"))


def cache_size_curve(accesses: DataFrame, capacities: Sequence[int] = CAPACITIES) -> DataFrame:
    """Per cache capacity in bytes: downloads, hits, their share, and the bytes they would have saved.

    All clients and hosts share the cache, and a file weighs its largest downloaded size.
    """
    c = F.col
    spans = staged(_spans(accesses), "cache-spans")
    last = spans.agg(F.max("stop")).first()[0] or 0
    inner = _inner_weight(spans.where(c("start").isNotNull()), last)
    needed = spans.join(inner, "stop", "left").select("size", (c("passed") - c("inner")).alias("needed"))
    hit = [c("needed") <= F.lit(capacity) for capacity in capacities]
    totals = needed.agg(
        F.count("*").alias("downloads"),
        *[F.count_if(h).alias(f"hits_{i}") for i, h in enumerate(hit)],
        *[F.sum(F.when(h, c("size"))).alias(f"bytes_{i}") for i, h in enumerate(hit)],
    )
    curve = F.array(*[
        F.struct(
            F.lit(capacity).cast("bigint").alias("capacity"), "downloads", c(f"hits_{i}").alias("hits"),
            F.try_divide(c(f"hits_{i}"), c("downloads")).alias("hit_share"),
            F.coalesce(f"bytes_{i}", F.lit(0)).alias("bytes_saved"),
        )
        for i, capacity in enumerate(capacities)
    ])
    return totals.select(F.inline(curve))
