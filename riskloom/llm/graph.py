"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.session import staged


def components(links: DataFrame) -> DataFrame:
    """(node, component): every node of ``links`` with the smallest node it can reach.

    ``links`` holds undirected pairs of longs in columns ``a`` and ``b``; a null end
    is ignored. Alternates large-star and small-star steps: each step hangs the
    neighbours of a node on the smallest of them, which needs a number of rounds
    logarithmic in the longest path. The smallest neighbour is a map-side combined
    minimum joined back to the links, so a node with very many links is never
    gathered in one task. Each round is written to the shared checkpoint folder.
    """
    links = links.where("a is not null and b is not null and a != b").select(
        F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    links = staged(links, "components")
    before = None
    while True:
        links = staged(_small_star(_large_star(links)), "components")
        after = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(u, v))")).first()
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _large_star(links: DataFrame) -> DataFrame:
    """Hang every larger neighbour of a node on the smallest of the node and its neighbours."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang a node and its smaller neighbours on the smallest of them."""
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()
