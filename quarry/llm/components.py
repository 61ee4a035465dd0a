"""Connected components of links, by alternating large and small stars.

Each round links every node with the least node of its neighbourhood.  Only
minima are aggregated, so a node with very many links is summed up before it is
shuffled, and nothing but two totals reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b) that is not the least of its component.

    ``component`` is the least node that links reach.  Links may be repeated and in
    either direction; a node linked with itself only, and nulls, are left out.
    """
    links = cut_lineage(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low"))
                        .distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        large = (both.join(least, "node").where("low > node")
                 .select(F.col("low").alias("node"), F.least("node", "least").alias("low"))).distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        links = cut_lineage(large.join(least, "node")
                            .select(F.explode(F.array(F.struct("node", F.col("least").alias("low")),
                                                      F.struct(F.col("low").alias("node"), F.col("least").alias("low"))))
                                    .alias("link")).select("link.*").where("node <> low").distinct())
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if now == before:
            return links.withColumnRenamed("low", "component")
        before = now
