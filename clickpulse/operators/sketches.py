"""Visitor sketches: mergeable HyperLogLog summaries of distinct visitors.

Sketches use 12 bits of register index (4,096 registers, about 1.6% standard error). They are
built with Spark's ``hll_sketch_agg``, which combines rows inside each task before the shuffle,
so only one small sketch per key and task crosses the network. Sketches merge with
``hll_union_agg`` and estimate with ``hll_sketch_estimate``, so hourly sketches can be stored
once and rolled up to days or to the whole site without rescanning events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import action_counts, day_bucket, sketch_key
from clickpulse.schemas import PRODUCT_HOUR

LG_CONFIG_K = 12


def visitor_sketches(activity: DataFrame, keys: list[str] | None = None,
                     lg_k: int = LG_CONFIG_K) -> DataFrame:
    """One sketch of non-null visitors per key (default product and hour), as ``sketch``."""
    keys = keys or PRODUCT_HOUR
    return activity.groupBy(*keys).agg(F.hll_sketch_agg(sketch_key("visitor"), lg_k).alias("sketch"))


def merge_sketches(sketches: DataFrame, keys: list[str]) -> DataFrame:
    """Union the sketches of each key into one; the empty sketch is the identity."""
    return sketches.groupBy(*keys).agg(F.hll_union_agg("sketch").alias("sketch"))


def estimate(sketches: DataFrame, name: str = "unique_visitors") -> DataFrame:
    """Replace ``sketch`` by its distinct-count estimate (rounded to a whole number)."""
    return sketches.withColumn(name, F.hll_sketch_estimate("sketch")).drop("sketch")


def visitor_estimates(activity: DataFrame) -> DataFrame:
    """Estimated distinct visitors per product and hour."""
    return estimate(visitor_sketches(activity))


def activity_and_estimates(activity: DataFrame) -> DataFrame:
    """Action counts and estimated visitors per product and hour, in one aggregation."""
    visitors = F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key("visitor"), LG_CONFIG_K))
    return activity.groupBy(*PRODUCT_HOUR).agg(*action_counts(), visitors.alias("unique_visitors"))


def daily_estimates(hourly_sketches: DataFrame) -> DataFrame:
    """Merge hourly product sketches into daily ones and estimate (a visitor counts once a day)."""
    days = hourly_sketches.withColumn("day_start", day_bucket("timestamp_hour"))
    return estimate(merge_sketches(days, ["product", "day_start"]))


def site_hourly_estimates(hourly_sketches: DataFrame) -> DataFrame:
    """Merge each hour's product sketches into one estimate for the whole site."""
    return estimate(merge_sketches(hourly_sketches, ["timestamp_hour"]))


def write_sketch_store(hourly_sketches: DataFrame, path: str) -> None:
    """Store product-hour sketches partitioned by hour, replacing only the hours written.

    Rows are clustered by hour first, so an hour folder gets one file rather than one per task;
    an hour with very many products is split over several tasks.
    """
    (hourly_sketches.hint("rebalance", "timestamp_hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("timestamp_hour").parquet(path))


# Exact counts the estimates are tested against (DuckDB).
SITE_UNIQUE_VISITORS_EXACT_SQL = """
SELECT timestamp_hour, count(DISTINCT visitor) AS unique_visitors
FROM activity_lake GROUP BY timestamp_hour
"""

DAILY_UNIQUE_VISITORS_EXACT_SQL = """
SELECT product, timestamp_hour // 86400000 * 86400000 AS day_start, count(DISTINCT visitor) AS unique_visitors
FROM activity_lake GROUP BY product, day_start
"""
