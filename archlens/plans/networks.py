"""Heavy client networks of any size: hierarchical heavy hitters over address prefixes.

A network is heavy if enough downloads come from its addresses, leaving out those that lie in
smaller heavy networks.  So a busy client is listed once, and not again as the network of
each size around it.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from archlens.functions.grammar import ipv4_to_long

NETWORKS = "network string, prefix_len int, downloads long, rest long, rest_share double"


def heavy_networks(accesses: DataFrame, share: float = 0.01) -> DataFrame:
    """Networks with at least ``share`` of all downloads after their smaller heavy networks are taken off.

    ``rest`` is what remains, ``downloads`` all that come from the network.  Addresses that are
    not IPv4 are left out.  Networks are counted on the executors.  Only those with ``share`` of
    the downloads can be heavy, at most ``33 / share`` in number, and the driver compares these.
    """
    least = Fraction(str(share))
    if not 0 < least <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    address = ipv4_to_long(F.col("ip"))
    clients = accesses.groupBy(address.alias("address")).agg(F.count("*").alias("n")).where("address IS NOT NULL")
    lengths = F.explode(F.sequence(F.lit(0), F.lit(32))).alias("length")
    prefix = F.col("address") - F.expr("address % shiftleft(1L, 32 - length)")
    counted = clients.select("address", "n", lengths).groupBy("length", prefix.alias("first")).agg(F.sum("n").alias("n"))
    # The network of length 0 holds all addresses.
    everything = counted.where("length = 0").agg(F.coalesce(F.max("n"), F.lit(0)))
    large = counted.where(F.col("n") >= F.lit(float(least) * (1 - 1e-9)) * everything.scalar()).collect()
    total = max((row["n"] for row in large), default=0)
    heavy: list[tuple[int, int, int]] = []  # heavy networks that lie in no larger heavy one so far: length, first address, downloads
    found = []
    for row in sorted(large, key=lambda row: -row["length"]):
        size = 1 << 32 - row["length"]
        inside = [h for h in heavy if row["first"] <= h[1] < row["first"] + size]
        rest = row["n"] - sum(h[2] for h in inside)
        if rest >= least * total:
            heavy = [h for h in heavy if h not in inside] + [(row["length"], row["first"], row["n"])]
            name = ".".join(str(row["first"] >> shift & 255) for shift in (24, 16, 8, 0))
            found.append((f"{name}/{row['length']}", row["length"], row["n"], rest, rest / total))
    return accesses.sparkSession.createDataFrame(found, NETWORKS)
