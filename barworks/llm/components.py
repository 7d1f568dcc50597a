"""Connected components of links too many for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barworks.llm.storage import written


def components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (``a``, ``b``: long) the ``root`` that its component shares.

    In each round every node joins its neighbour with the smallest hash, if smaller than its own;
    links are then drawn between the joined nodes, until none is left.  Hashes
    change with the round, so long chains shrink as fast as stars.  A node's
    neighbours are aggregated before the shuffle.
    """
    joined, left, turn = [], written(links.where("a != b").distinct(), "links"), 0
    while not left.isEmpty():
        both = left.select("a", "b").union(left.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(F.struct(F.xxhash64(F.lit(turn), "b").alias("h"), F.col("b"))).alias("best"))
        moved = written(nearest.select(F.col("a").alias("node"), F.when(
            F.col("best.h") < F.xxhash64(F.lit(turn), "a"), F.col("best.b")).otherwise(F.col("a")).alias("root")), "joined")
        joined.append(moved)
        ends = left.join(moved.select(F.col("node").alias("a"), F.col("root").alias("x")), "a") \
            .join(moved.select(F.col("node").alias("b"), F.col("root").alias("y")), "b")
        left = written(ends.where("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"))
                       .distinct(), "links")
        turn += 1
    if not joined:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0)
    roots = joined[0]
    for later in joined[1:]:
        step = later.select(F.col("node").alias("root"), F.col("root").alias("next"))
        roots = roots.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return written(roots, "roots")
