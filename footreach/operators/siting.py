"""Choose sites that together serve as many points as possible, the most useful one first.

The greedy choice looks sequential: take the site that serves the most points still open, then count again.
But a site that beats every site it shares an open point with will be taken whatever happens elsewhere, with
exactly the points it has now. All such sites are taken at once in each round, anywhere on the map.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footreach.session import cut_lineage


def greedy_cover(serves: DataFrame) -> DataFrame:
    """``site`` and ``n``, the points it was the first to serve, for each site that the greedy choice takes.

    ``serves`` has ``site`` and ``point``; repeated rows count once. Sites are taken by most open points,
    then by smallest ``site``, until every point is served.
    """
    serves = cut_lineage(serves.select("site", "point").distinct())
    # Of sites that serve the same points only the smallest can be taken.
    alike = serves.groupBy("site").agg(F.count("*").alias("n"), F.sum(F.xxhash64("point").cast("decimal(20)")).alias("a"), F.bit_xor(F.xxhash64("point", F.lit(1))).alias("b"))
    first = alike.groupBy("n", "a", "b").agg(F.min("site").alias("site")).select("site")
    still = cut_lineage(serves.join(first, "site"))
    taken = []
    while not still.isEmpty():
        rank = F.struct("n", (-F.col("site")).alias("last"))
        ranked = cut_lineage(still.join(still.groupBy("site").agg(F.count("*").alias("n")), "site").withColumn("rank", rank))
        best = ranked.groupBy("point").agg(F.max("rank").alias("best"))
        beaten = ranked.join(best, "point").groupBy("site", "n").agg(F.bool_and(F.col("rank") == F.col("best")).alias("wins"))
        taken.append(cut_lineage(beaten.where("wins").select("site", "n")))
        served = still.join(taken[-1].select("site"), "site", "left_semi").select("point").distinct()
        still = cut_lineage(still.join(served, "point", "left_anti"))
    return reduce(DataFrame.unionByName, taken) if taken else serves.select("site", F.lit(0).cast("long").alias("n"))
