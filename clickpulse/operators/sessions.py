"""Visitors' sessions in the shop, and products that the same visitors look at."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.schemas import LAKE_COLUMNS
from clickpulse.sources.lake import deal, tasks_for

#: A visitor who does nothing for longer than this begins a new session.
SESSION_GAP_MS = 2 * 60 * 60 * 1000
#: Products of one visitor that are paired in one step.
PRODUCT_BLOCK = 256

VISITOR_SESSIONS_SQL = f"""
WITH e AS (SELECT DISTINCT * FROM activity_lake WHERE visitor IS NOT NULL),
o AS (SELECT *, coalesce(adjustedTimestamp - lag(adjustedTimestamp) OVER w > {SESSION_GAP_MS}, true) AS opens FROM e
      WINDOW w AS (PARTITION BY visitor ORDER BY adjustedTimestamp)),
n AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY visitor ORDER BY adjustedTimestamp RANGE UNBOUNDED PRECEDING) AS session FROM o),
s AS (SELECT *, min(adjustedTimestamp) OVER (PARTITION BY visitor, session) AS session_start FROM n)
SELECT visitor, session_start, max(adjustedTimestamp) AS session_end, count(*) AS event_count, count(DISTINCT product) AS product_count,
       count(*) FILTER (action = 'purchase') AS purchase_count,
       min(referrer) FILTER (adjustedTimestamp = session_start) AS entry_referrer
FROM s GROUP BY visitor, session_start
"""

RELATED_PRODUCTS_SQL = """
WITH v AS (SELECT DISTINCT visitor, product FROM activity_lake WHERE action = 'page_view' AND visitor IS NOT NULL AND product IS NOT NULL),
n AS (SELECT product, count(*) AS viewers FROM v GROUP BY product),
p AS (SELECT a.product, b.product AS related_product, count(*) AS shared_visitors
      FROM v a JOIN v b ON a.visitor = b.visitor AND a.product < b.product GROUP BY ALL)
SELECT p.product, related_product, shared_visitors, shared_visitors / (x.viewers + y.viewers - shared_visitors) AS similarity
FROM p JOIN n x ON x.product = p.product JOIN n y ON y.product = related_product
"""


def visitor_sessions(activity: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Each visitor's sessions: when they began and ended, what was seen and bought, and where from.

    Events at most ``gap_ms`` apart belong together. Time is first cut into steps of that length.
    Events in one step are always in one session, so they are summed up by product before a visitor's
    are put in order, and even a robot with a third of all clicks is a short list by then. Copies of a row
    count once and rows without a visitor are left out; events without a time are one session.

    Rows move twice: to the task of their visitor and step, then, summed up, to that of their visitor.
    """
    time, tasks = F.col("adjustedTimestamp"), tasks_for(activity)
    referrer = F.struct(time.alias("time"), F.isnull("referrer").alias("unknown"), F.col("referrer"))
    # a time of -1 has the step before that of 0
    rows = (activity.select(*LAKE_COLUMNS).where("visitor IS NOT NULL")
            .withColumn("step", time - F.pmod(time, F.lit(gap_ms + 1))))
    steps = (deal(rows, tasks, "visitor", "step").dropDuplicates([*LAKE_COLUMNS, "step"])
             .groupBy("visitor", "step", "product")
             .agg(F.min(time).alias("first"), F.max(time).alias("last"), F.count("*").alias("events"),
                  F.count_if(F.col("action") == "purchase").alias("purchases"), F.min(referrer)["referrer"].alias("referrer"))
             .drop("step"))
    ordered = Window.partitionBy("visitor").orderBy("first")
    before = F.max("last").over(ordered.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.coalesce(F.col("first") - before > gap_ms, F.col("first").isNotNull())
    parts = (deal(steps, tasks, "visitor").withColumn("opens", opens)
             .withColumn("session", F.count_if("opens").over(ordered)))
    entry = F.struct("first", F.isnull("referrer").alias("unknown"), "referrer")
    products = parts.groupBy("visitor", "session", "product").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("events").alias("events"),
        F.sum("purchases").alias("purchases"), F.min(entry).alias("entry"))
    return products.groupBy("visitor", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"), F.sum("events").alias("event_count"),
        F.count("product").alias("product_count"), F.sum("purchases").alias("purchase_count"),
        F.min("entry")["referrer"].alias("entry_referrer")).drop("session")


def related_products(activity: DataFrame) -> DataFrame:
    """Pairs of products that the same visitors viewed, with how many did and the share of all their viewers.

    Visitors who viewed the same products are counted together before pairs are made, and the products
    of very busy visitors are paired block by block, so no task holds all pairs of one visitor.
    """
    viewed = (activity.where("action = 'page_view' AND visitor IS NOT NULL AND product IS NOT NULL")
              .select("visitor", "product").distinct())
    viewers = viewed.groupBy("product").agg(F.count("*").alias("viewers"))
    block = F.transform(F.sequence(F.lit(0), F.floor((F.size("products") - 1) / PRODUCT_BLOCK).cast("int")),
                        lambda i: F.slice("products", i * PRODUCT_BLOCK + 1, PRODUCT_BLOCK))
    # a visitor's products are at most the shop's catalogue
    tastes = (viewed.groupBy("visitor").agg(F.array_sort(F.collect_set("product")).alias("products"))
              .groupBy("products").agg(F.count("*").alias("visitors")).where(F.size("products") > 1).withColumn("blocks", block))
    firsts = tastes.select("visitors", "blocks", F.posexplode("blocks").alias("at", "left"))
    met = firsts.select("visitors", "left", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("right"))
    pairs = (met.select("visitors", F.explode("left").alias("product"), "right")
             .select("visitors", "product", F.explode("right").alias("related_product"))
             .where(F.col("product") < F.col("related_product"))
             .groupBy("product", "related_product").agg(F.sum("visitors").alias("shared_visitors")))
    other = viewers.select(F.col("product").alias("related_product"), F.col("viewers").alias("related_viewers"))
    return pairs.join(viewers, "product").join(other, "related_product").select(
        "product", "related_product", "shared_visitors",
        (F.col("shared_visitors") / (F.col("viewers") + F.col("related_viewers") - F.col("shared_visitors"))).alias("similarity"))
