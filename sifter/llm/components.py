"""Connected components of a link table, by alternating star contraction.

Every step is a grouped minimum followed by a join back, so a node with very
many links is pre-aggregated and its join partition can be split. No node
list, link list or component is ever collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sifter.llm.stored import stored


def _hang_on_smallest(links: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Hang the neighbours ``b`` of each node ``a`` on the smallest of ``a`` and them."""
    hubs = links.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("hub"))
    joined = links.join(hubs, "a")
    if keep_larger_only:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("hub").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("hub").alias("b")) \
            .unionByName(hubs.select("a", F.col("hub").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every node that has a link: ``node``, ``component``.

    ``component`` is the smallest node that can be reached. Links with a null
    end and links of a node to itself say nothing and are ignored; repeated
    links count once. An empty table gives an empty result. The number of
    passes grows with the logarithm of the longest path.
    """
    edges = stored(
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .where(f"`{left}` IS NOT NULL AND `{right}` IS NOT NULL AND a != b").distinct(), "links")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _hang_on_smallest(both, keep_larger_only=True)
        edges = stored(_hang_on_smallest(large, keep_larger_only=False), "stars")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
