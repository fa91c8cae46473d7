"""Connected components of a table of links, without leaving Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from clickpulse.workspace import new_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later jobs do not repeat its work."""
    path = new_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected to, for all nodes in links (a, b).

    Each pass hangs larger neighbours on the smallest one, then every node and its smaller
    neighbours on the smallest of these, until nothing moves. Both steps are grouped minima, so a
    node with very many links costs one partial row per task.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    links = stored(links, "links")
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        # every larger neighbour now hangs on the smallest node seen from its centre
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(lowest, "a").select(F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")),
                                                                  F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("l"))
                 .select("l.*").where("a != b").distinct())
        small = stored(small, "links")
        same = small.count() == links.count() and small.join(links, ["a", "b"], "left_anti").isEmpty()
        links = small
        if same:
            break
    roots = links.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
