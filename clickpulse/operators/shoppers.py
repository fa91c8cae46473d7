"""What visitors do over time: how far they get towards a purchase, and which referrer brought them.

A visitor who holds a large share of all rows is never gathered in one task: the funnel works on
grouped minima, and attribution looks back inside hours first and then over one row per hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import hour_bucket
from clickpulse.sources.lake import dedup_replays

INTERNAL = "Internal"

PURCHASE_FUNNEL_SQL = """
WITH e AS (SELECT DISTINCT product, visitor, action, adjustedTimestamp AS t FROM activity_lake WHERE visitor IS NOT NULL),
viewed AS (SELECT product, visitor, min(t) AS t FROM e WHERE action = 'page_view' GROUP BY ALL),
carted AS (SELECT v.product, v.visitor, min(e.t) AS t FROM viewed v JOIN e ON e.visitor = v.visitor
           AND e.product IS NOT DISTINCT FROM v.product AND e.action = 'add_to_cart' AND e.t >= v.t GROUP BY ALL),
bought AS (SELECT DISTINCT c.product, c.visitor FROM carted c JOIN e ON e.visitor = c.visitor
           AND e.product IS NOT DISTINCT FROM c.product AND e.action = 'purchase' AND e.t >= c.t)
SELECT product, count(*) FILTER (stage = 1) AS viewer_count, count(*) FILTER (stage = 2) AS cart_count,
       count(*) FILTER (stage = 3) AS buyer_count
FROM (SELECT product, 1 AS stage FROM viewed UNION ALL SELECT product, 2 FROM carted UNION ALL SELECT product, 3 FROM bought)
GROUP BY product
"""

PURCHASE_ATTRIBUTION_SQL = """
WITH e AS (SELECT DISTINCT * FROM activity_lake),
p AS (SELECT row_number() OVER () AS id, * FROM e WHERE action = 'purchase'),
a AS (SELECT DISTINCT visitor, adjustedTimestamp AS t, referrer FROM e WHERE referrer <> 'Internal'),
credited AS (
    SELECT p.id, p.product, CASE WHEN p.visitor IS NULL AND p.referrer <> 'Internal' THEN p.referrer
                                 ELSE first(a.referrer ORDER BY a.t DESC, a.referrer) END AS referrer
    FROM p LEFT JOIN a ON a.visitor = p.visitor AND a.t <= p.adjustedTimestamp GROUP BY p.id, p.product, p.visitor, p.referrer)
SELECT referrer, product, count(*) AS purchase_count FROM credited GROUP BY referrer, product
"""


def purchase_funnel(activity: DataFrame) -> DataFrame:
    """Per product: visitors who viewed it, put it in the cart after that, and then bought it.

    Rows without a visitor are left out. Stages may lie any time apart or at the same moment.
    """
    def times(action: str) -> DataFrame:
        return (activity.where((F.col("action") == action) & F.col("visitor").isNotNull())
                .select(F.col("product").alias("_product"), F.col("visitor").alias("_visitor"), F.col("adjustedTimestamp").alias("_time")))

    def reached(before: DataFrame, action: str) -> DataFrame:
        later = times(action).distinct()
        same = F.col("product").eqNullSafe(F.col("_product")) & (F.col("visitor") == F.col("_visitor"))
        return (before.join(later, same & (F.col("_time") >= F.col("time")))
                .groupBy("product", "visitor").agg(F.min("_time").alias("time")))

    viewed = times("page_view").toDF("product", "visitor", "time").groupBy("product", "visitor").agg(F.min("time").alias("time"))
    carted = reached(viewed, "add_to_cart")
    stages = [viewed, carted, reached(carted, "purchase")]
    people = [s.groupBy("product").agg(*(F.count_if(F.lit(i == j)).alias(name) for j, name in enumerate(
        ["viewer_count", "cart_count", "buyer_count"]))) for i, s in enumerate(stages)]
    return (people[0].unionByName(people[1]).unionByName(people[2]).groupBy("product")
            .agg(*(F.sum(c).alias(c) for c in ["viewer_count", "cart_count", "buyer_count"])))


def purchase_attribution(activity: DataFrame) -> DataFrame:
    """Purchases per product and the outside referrer that last brought the visitor to the shop.

    Of several referrers at the same time the first in code point order counts. A purchase without
    a visitor can only have its own referrer. Copies of a row count once.
    """
    outside = F.col("referrer").isNotNull() & (F.col("referrer") != INTERNAL)
    # the smallest of these is the latest arrival, with the first referrer among equal times
    arrival = F.when(outside, F.struct((-F.col("adjustedTimestamp")).alias("age"), F.col("referrer").alias("referrer")))
    rows = (dedup_replays(activity).where(outside | (F.col("action") == "purchase"))
            .select("visitor", "product", "action", "adjustedTimestamp", hour_bucket("adjustedTimestamp").alias("hour"), arrival.alias("arrival")))
    known = rows.where(F.col("visitor").isNotNull())
    in_hour = Window.partitionBy("visitor", "hour").orderBy("adjustedTimestamp").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    hours_before = Window.partitionBy("visitor").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (known.groupBy("visitor", "hour").agg(F.min("arrival").alias("arrival"))
               .select("visitor", "hour", F.min("arrival").over(hours_before).alias("earlier")))
    bought = (known.withColumn("arrival", F.min("arrival").over(in_hour)).where("action = 'purchase'")
              .join(earlier, ["visitor", "hour"], "left")
              .select(F.coalesce("arrival", "earlier")["referrer"].alias("referrer"), "product"))
    unknown = rows.where("visitor IS NULL AND action = 'purchase'").select(F.col("arrival")["referrer"].alias("referrer"), "product")
    return bought.unionByName(unknown).groupBy("referrer", "product").agg(F.count("*").alias("purchase_count"))
