"""Stored visitor summaries that later questions are answered from, without going back to the lake.

Bitmaps of numbered visitors merge exactly; theta sketches can also be intersected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import day_bucket, sketch_key
from clickpulse.schemas import PRODUCT_HOUR

#: 2**14 hashes in a theta sketch: a standard error below 1 % of both days' visitors together.
LG_ENTRIES = 14


def number_visitors(lake: DataFrame) -> DataFrame:
    """Each visitor with a number of its own. Store the result: numbers may differ in another run.

    Numbers are dense within the tasks that give them, so that bitmaps of them have few pieces.
    """
    return lake.select("visitor").where("visitor IS NOT NULL").distinct().withColumn("number", F.monotonically_increasing_id())


def visitor_bitmaps(lake: DataFrame, numbers: DataFrame) -> DataFrame:
    """Per product and hour, its visitors as bitmaps of 64 numbers each.

    An hour sees few of all visitors, so larger bitmaps would be nearly empty. A product hour with
    only null visitors has one row without a bitmap.
    """
    bit = F.expr("shiftleft(1L, CAST(number & 63 AS INT))")
    return (lake.select(*PRODUCT_HOUR, "visitor").join(numbers, "visitor", "left")
            .groupBy(*PRODUCT_HOUR, F.shiftright("number", 6).alias("piece")).agg(F.bit_or(bit).alias("visitors")))


def exact_visitors(bitmaps: DataFrame) -> DataFrame:
    """Exact distinct visitors per hour and day, for each product and the whole site, from stored hours.

    All bitmaps of the same visitors meet in one task, which merges them for every group at once.
    """
    hour, day, none = F.col("timestamp_hour"), day_bucket("timestamp_hour"), F.lit(None).cast("string")
    groups = F.array(*[F.struct(F.lit(scope).alias("scope"), product.alias("product"), F.lit(period).alias("period"), start.alias("period_start"))
                       for scope, product in (("product", F.col("product")), ("site", none)) for period, start in (("hour", hour), ("day", day))])
    keys = ["scope", "product", "period", "period_start"]
    merged = (bitmaps.repartition("piece").select(F.explode(groups).alias("g"), "piece", "visitors").select("g.*", "piece", "visitors")
              .groupBy(*keys, "piece").agg(F.coalesce(F.bit_count(F.bit_or("visitors")), F.lit(0)).alias("n")))
    return merged.groupBy(*keys).agg(F.sum("n").cast("long").alias("unique_visitors"))


def daily_summaries(lake: DataFrame) -> DataFrame:
    """One theta sketch of visitors per product and day."""
    return lake.groupBy("product", day_bucket("timestamp_hour").alias("day_start")).agg(
        F.theta_sketch_agg(sketch_key("visitor"), LG_ENTRIES).alias("visitors"))


def returning_visitors(summaries: DataFrame) -> DataFrame:
    """Per product and pair of days, about how many visitors of the first came back on the second."""
    later = summaries.select(F.col("product").alias("same"), F.col("day_start").alias("return_day_start"), F.col("visitors").alias("back"))
    pairs = summaries.join(later, F.col("product").eqNullSafe(F.col("same")) & (F.col("day_start") < F.col("return_day_start")))
    return pairs.select("product", "day_start", "return_day_start",
                        F.theta_sketch_estimate(F.theta_intersection("visitors", "back")).cast("long").alias("returning_visitors"))


EXACT_VISITORS_SQL = """
WITH l AS (SELECT DISTINCT product, timestamp_hour AS h, timestamp_hour // 86400000 * 86400000 AS d, visitor FROM activity_lake)
SELECT 'product' AS scope, product, 'hour' AS period, h AS period_start, count(DISTINCT visitor) AS unique_visitors FROM l GROUP BY ALL
UNION ALL SELECT 'product', product, 'day', d, count(DISTINCT visitor) FROM l GROUP BY ALL
UNION ALL SELECT 'site', NULL, 'hour', h, count(DISTINCT visitor) FROM l GROUP BY ALL
UNION ALL SELECT 'site', NULL, 'day', d, count(DISTINCT visitor) FROM l GROUP BY ALL
"""
