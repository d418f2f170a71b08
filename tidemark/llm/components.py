"""Connected components of an edge table, by alternating star contractions.

Each round points every vertex at the smallest vertex known in its
neighbourhood.  The number of edges never grows, and rounds are logarithmic in
practice.  Edges stay in Spark; each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored


def _stars(edges: DataFrame, everyone: bool) -> DataFrame:
    """Link neighbours to the smallest vertex of each neighbourhood.

    ``everyone``: neighbourhoods count in both directions and larger neighbours
    move; otherwise only smaller neighbours count and all of them move.
    """
    if everyone:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        moved = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        return moved.where("u <> v").distinct()
    least = edges.groupBy("u").agg(F.min("v").alias("m"))
    moved = edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = least.select("u", F.col("m").alias("v"))
    return moved.where("u <> v").unionByName(own).distinct()


def components(edges: DataFrame, folder: str) -> DataFrame:
    """Vertex and smallest vertex of its component, for every vertex that has an edge.

    ``edges`` has two columns of one ordered type; direction, repeats and loops
    do not matter.  The result has columns ``node`` and ``component``; an empty
    edge table gives an empty result.
    """
    a, b = edges.columns
    now = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    now, before, k = stored(now, f"{folder}/round=0"), None, 0
    while True:
        mark = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_003), F.sum(F.xxhash64("v", "u") % 998_244_353)).first()
        if mark == before:
            break
        before, k = mark, k + 1
        now = stored(_stars(_stars(now, True), False), f"{folder}/round={k}")
    roots = now.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
