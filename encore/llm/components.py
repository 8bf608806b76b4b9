"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.config import checkpointed


def components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for every node of ``edges`` (``a``, ``b``) but the smallest of
    each component, where ``component`` is that smallest node.

    Alternates two rewrites until nothing changes: every node sends its larger
    neighbours to its smallest one, then its smaller neighbours.  Minima are
    combined before the shuffle and joined back, so a node with very many
    edges is no single task's work.
    """
    links = checkpointed(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                         .distinct())
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select("v", "m").union(least)
        links = checkpointed(smaller.toDF("u", "v").distinct())
        before, state = state, links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == before:
            return links.toDF("node", "component")
