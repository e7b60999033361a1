"""Connected components of links between ids, worked out entirely on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``id`` and ``component_id``, the smallest id it reaches, for every id that has a link.

    Alternates two rewrites of the link table until it no longer changes: each id hands
    its larger neighbours to its smallest neighbour, then each id joins its smaller
    neighbours to the smallest of them. The table never grows, chains halve in each round,
    and what remains are stars around each component's smallest id. Minima are combined
    before the shuffle and the joins may be split by Spark, so an id with very many links
    is no single task's work. Each round is checkpointed, so lost executors cost one round.
    """
    a, b = F.col(left), F.col(right)
    links = (
        links.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .where("hi > lo").distinct().checkpoint()
    )
    state = None
    while True:
        both = links.unionByName(links.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        smallest = both.groupBy("hi").agg(F.least("hi", F.min("lo")).alias("root"))
        # Larger neighbours move to the smallest neighbour of the id between them.
        handed = (
            links.join(smallest.withColumnRenamed("hi", "lo"), "lo")
            .select("hi", F.col("root").alias("lo")).distinct()
        )
        # Smaller neighbours are joined to the smallest among them.
        low = handed.groupBy("hi").agg(F.min("lo").alias("root"))
        links = (
            handed.join(low, "hi")
            .select(F.explode(F.array(F.struct("hi", F.col("root").alias("lo")),
                                      F.struct(F.col("lo").alias("hi"), F.col("root").alias("lo")))).alias("x"))
            .select("x.hi", "x.lo").where("hi > lo").distinct().checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = links.select(F.col("lo").alias("id"), F.col("lo").alias("component_id")).distinct()
    return links.select(F.col("hi").alias("id"), F.col("lo").alias("component_id")).unionByName(roots)
