"""Connected components of a link table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velocam.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    `links` has two long columns `a` and `b`; direction, repeats and loops do
    not matter. Returns `node` and `component` for each node with a link to
    another one; an empty link table gives an empty result.

    Each round points a node's larger neighbours, then its smaller ones, at the
    smallest node near it, until the links no longer change: about log(n)
    rounds of joins and map-side combined minima, whatever the shape. No node's
    neighbours are gathered, and the driver sees one checksum per round.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    edges = stored(edges, "links")
    before = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(seen) == before or not seen[0]:
            return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = tuple(seen)
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.union(least).distinct(), "links")
