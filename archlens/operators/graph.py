"""Graph and set-similarity operators over client downloads.

``connected_components`` labels the vertices of a bipartite graph (items and the groups
that contain them) with the smallest item of their component.  Co-download edges
between two items are never materialised: two items are connected exactly when a chain
of shared groups links them, so the bipartite graph has the same components with one
edge per (group, item) instead of one per pair of items in a group.  Labels are
propagated by alternating grouped minima (group <- its items, item <- its groups) with
pointer jumping (an item takes the label of its label), until no label changes.  Every
round cuts the lineage with a reliable checkpoint in the shared checkpoint folder.

``jaccard_pairs`` finds all pairs of sets with Jaccard similarity at least ``t``
exactly.  Items that at most ``COMMON`` sets have are counted for each pair of sets that share
them, which gives no more rows than ``COMMON / 2`` times the input.  The few more common items
(such as calibration observations fetched by everyone) pair sets only by prefix filtering: with
the items of every set ordered from rarest to most common, two similar sets share an item among
the first ``|S| - ceil(t |S|) + 1`` items of each.  Pairs that can still reach ``t`` then compare
their lists of common items.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from archlens.session import ensure_checkpoint_dir

#: Most sets that may have an item for it to pair them all.
COMMON = 100


def connected_components(edges: DataFrame, group: list[str], item: str) -> DataFrame:
    """``item, component_id, component_size`` for every item of ``edges``.

    ``edges`` holds one row per (group columns, item); repeats are removed here.
    ``component_id`` is the smallest item reachable through shared groups.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    e = edges.select(*group, F.col(item).alias("v")).distinct().checkpoint()
    labels = e.select("v").distinct().withColumn("label", F.col("v")).checkpoint()
    while True:
        group_label = e.join(labels, "v").groupBy(*group).agg(F.min("label").alias("glabel"))
        via_groups = e.join(group_label, group).groupBy("v").agg(F.min("glabel").alias("nlabel"))
        stepped = labels.join(via_groups, "v", "left").select(
            "v", "label", F.least("label", F.coalesce("nlabel", "label")).alias("nlabel")
        )
        # Pointer jumping: take the label of the vertex named by the new label.
        jump = labels.select(F.col("v").alias("nlabel"), F.col("label").alias("jlabel"))
        jumped = stepped.join(jump, "nlabel", "left").select(
            "v", "label", F.least("nlabel", F.coalesce("jlabel", "nlabel")).alias("next")
        ).checkpoint()
        changed = jumped.where(F.col("next") != F.col("label")).limit(1).count()
        labels = jumped.select("v", F.col("next").alias("label"))
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count("*").alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("v").alias(item), F.col("label").alias("component_id"), "component_size"
    )


def jaccard_pairs(sets: DataFrame, member: str, element: str, threshold: float, min_size: int = 1) -> DataFrame:
    """All unordered pairs of members whose element sets have Jaccard similarity at least
    ``threshold``: ``a, b, size_a, size_b, shared, jaccard`` with ``a < b``.

    ``sets`` holds one row per (member, element); repeats are removed here.  Only members
    with at least ``min_size`` elements take part.
    """
    ensure_checkpoint_dir(sets.sparkSession)
    exact = F.lit(Decimal(str(threshold)))  # as a binary fraction, 0.55 of 100 would be more than 55
    s = sets.select(F.col(member).alias("m"), F.col(element).alias("e")).distinct()
    s = s.join(s.groupBy("e").agg(F.count("*").alias("df")), "e", "left").checkpoint()
    common = F.array_sort(F.collect_list(F.when(F.col("df") > COMMON, F.struct("df", "e"))))
    members = s.groupBy("m").agg(F.count("*").alias("n"), common.alias("common")).where(F.col("n") >= min_size).checkpoint()
    sizes = members.select("m", "n", F.size("common").alias("n_common"))

    def paired(items: DataFrame) -> DataFrame:
        """Pairs that share one of the ``items``, and can be similar by their sizes: J >= t needs min(|A|, |B|) >= t * max(|A|, |B|)."""
        a, b = (items.select("e", F.col("m").alias(x), F.col("n").alias(f"size_{x}"), F.col("n_common").alias(f"common_{x}")) for x in "ab")
        return a.join(b, "e").where((F.col("a") < F.col("b")) & (F.least("size_a", "size_b") >= exact * F.greatest("size_a", "size_b")))

    rare = paired(s.where(F.col("df") <= COMMON).join(sizes, "m")).withColumn("shared", F.lit(1))
    listed = members.select("m", "n", F.size("common").alias("n_common"), F.posexplode("common").alias("i", "item"))
    prefix = listed.where(F.col("n") - F.col("n_common") + F.col("i") <= F.col("n") - F.ceil(exact * F.col("n")))
    candidates = rare.unionByName(paired(prefix.select("m", "n", "n_common", "item.e")).withColumn("shared", F.lit(0)))
    counted = candidates.groupBy("a", "b", "size_a", "size_b", "common_a", "common_b").agg(F.sum("shared").alias("shared"))

    def enough(shared: Column) -> Column:
        return shared >= exact * (F.col("size_a") + F.col("size_b") - shared)

    possible = counted.where(enough(F.col("shared") + F.least("common_a", "common_b")))
    lists = members.select("m", "common")
    both = possible.join(lists.toDF("a", "list_a"), "a").join(lists.toDF("b", "list_b"), "b")
    similar = both.withColumn("shared", F.col("shared") + F.size(F.array_intersect("list_a", "list_b"))).where(enough(F.col("shared")))
    union = F.col("size_a") + F.col("size_b") - F.col("shared")
    return similar.select("a", "b", "size_a", "size_b", "shared", (F.col("shared") / union).alias("jaccard"))
