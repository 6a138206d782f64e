"""Connected components of links that are too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import stored


def connected(links: DataFrame) -> DataFrame:
    """Rows of (node, component) for every node of the links (a, b); a component is named by its least node.

    Each round, nodes take the least name among their neighbours, and then the
    name that this node has itself, so paths shorten by half or more. It ends
    when a round changes nothing. Links without a node, or from a node to
    itself, add nothing else.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a IS NOT NULL AND b IS NOT NULL").distinct(), "both-ways")
    named = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "names")
    while True:
        seen = named.select(F.col("node").alias("b"), F.col("component").alias("offer"))
        offers = both.join(seen, "b").groupBy(F.col("a").alias("node")).agg(F.min("offer").alias("offer"))
        nearer = named.join(offers, "node").select("node", F.col("component").alias("before"), F.least("component", "offer").alias("name"))
        ahead = named.select(F.col("node").alias("name"), F.col("component").alias("further"))
        moved = stored(nearer.join(ahead, "name").select("node", "before", F.least("name", "further").alias("component")), "names")
        named = moved.select("node", "component")
        if moved.where("component != before").isEmpty():
            return named
