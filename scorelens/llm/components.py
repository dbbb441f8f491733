"""Connected components of a graph of links, kept in tables from start to end."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from scorelens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node of a link.

    ``links`` has two integer columns ``a`` and ``b``. Each round points a node's larger neighbours, then
    the node and its smaller ones, to its smallest neighbour (the alternating large-star and small-star
    steps), until every node points straight at its component's smallest. Rounds grow with the logarithm
    of the graph's diameter, and each one's table is written, so that a lost executor costs one round.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    pairs = links.where("a <> b").select(high.alias("node"), low.alias("parent")).distinct()
    pairs = materialize(pairs, "components")
    state = None
    while True:
        both = pairs.unionByName(pairs.select(F.col("parent").alias("node"), F.col("node").alias("parent")))
        least = both.groupBy("node").agg(F.min("parent").alias("least"))
        large = (
            both.join(least, "node")
            .where("parent > node")
            .select(F.col("parent").alias("node"), F.least("least", "node").alias("parent"))
            .distinct()
        )
        smallest = large.groupBy("node").agg(F.min("parent").alias("least"))
        small = large.join(smallest, "node").select(
            F.explode(F.array("node", "parent")).alias("node"), F.col("least").alias("parent")
        )
        pairs = materialize(small.where("node <> parent").distinct(), "components")
        before, state = state, tuple(
            pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "parent")), F.sum("parent")).first()
        )
        if state == before or state[0] == 0:
            break
    roots = pairs.select(F.col("parent").alias("node")).distinct().withColumn("component", F.col("node"))
    return pairs.withColumnRenamed("parent", "component").unionByName(roots)
