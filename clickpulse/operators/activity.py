"""Hourly activity per product: action counts, exact visitors, views per purchase, lookback.

Every aggregation groups by (product, timestamp_hour); a null product is its own key. Spark
plans them as partial aggregation before the shuffle, so a product that carries a large share
of all rows still sends one partial row per task, not its raw rows.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickpulse.functions import action_counts, csv_field_split, views_per_purchase
from clickpulse.schemas import COUNT_COLUMNS, PRODUCT_HOUR

LOOKBACK_S = 6 * 60 * 60


def activity_by_product(activity: DataFrame) -> DataFrame:
    """Purchases, cart adds and page views per product and hour."""
    return activity.groupBy(*PRODUCT_HOUR).agg(*action_counts())


def unique_visitors(activity: DataFrame) -> DataFrame:
    """Exact distinct non-null visitor strings per product and hour, over all actions."""
    return activity.groupBy(*PRODUCT_HOUR).agg(F.count_distinct("visitor").alias("unique_visitors"))


def activity_and_visitors(activity: DataFrame) -> DataFrame:
    """Action counts and exact visitors per product and hour in one aggregation."""
    return (activity.groupBy(*PRODUCT_HOUR)
            .agg(*action_counts(), F.count_distinct("visitor").alias("unique_visitors")))


def with_views_per_purchase(counts: DataFrame) -> DataFrame:
    """Add ``views_per_purchase``: page views div purchases, 0 without purchases."""
    return counts.withColumn("views_per_purchase", views_per_purchase())


def views_per_purchase_by_product(activity: DataFrame) -> DataFrame:
    """Purchases, page views and their integer ratio per product and hour."""
    counts = activity_by_product(activity)
    return with_views_per_purchase(counts).select(
        *PRODUCT_HOUR, "purchase_count", "page_view_count", "views_per_purchase")


def lookback_cutoff_ms(as_of_s: int | None = None, lookback_s: int = LOOKBACK_S) -> int:
    """First hour start (epoch ms) kept by the lookback; ``as_of_s`` defaults to now."""
    now = int(time.time()) if as_of_s is None else int(as_of_s)
    return (now - lookback_s) * 1000


def recent(activity: DataFrame, as_of_s: int | None = None, lookback_s: int = LOOKBACK_S) -> DataFrame:
    """Rows whose hour starts at most ``lookback_s`` before ``as_of_s`` (inclusive).

    Later hours, including future ones, pass. The cutoff is a literal, so on a partitioned lake
    it becomes a partition filter and older hour folders are never listed for reading.
    """
    return activity.where(F.col("timestamp_hour") >= F.lit(lookback_cutoff_ms(as_of_s, lookback_s)))


def activity_by_brand(activity: DataFrame) -> DataFrame:
    """Action counts per brand and hour; the brand is the product's first CSV field.

    Counts are first taken per product and hour, so the brand is parsed once per product-hour
    instead of once per event; the second aggregation runs over those few rows.
    """
    brand, _ = csv_field_split("product")
    per_product = activity_by_product(activity)
    return (per_product.select(brand.alias("brand"), "timestamp_hour", *COUNT_COLUMNS)
            .groupBy("brand", "timestamp_hour")
            .agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS]))


def unknown_products(activity: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lake product keys the catalog does not list, with how many lake rows carry each.

    Rows are counted per product first (partial aggregation), so the anti join sees one row
    per distinct product rather than every lake row.
    """
    counts = (activity.where(F.col("product").isNotNull())
              .groupBy("product").agg(F.count("*").alias("row_count")))
    listed = catalog.select("product").where(F.col("product").isNotNull()).distinct()
    return counts.join(listed, "product", "left_anti")


# Expected-result SQL (DuckDB) over the tables registered as views under their own names.
ACTIVITY_BY_PRODUCT_SQL = """
SELECT product, timestamp_hour,
       count(*) FILTER (WHERE action = 'purchase') AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view') AS page_view_count
FROM activity_lake GROUP BY product, timestamp_hour
"""

UNIQUE_VISITORS_SQL = """
SELECT product, timestamp_hour, count(DISTINCT visitor) AS unique_visitors
FROM activity_lake GROUP BY product, timestamp_hour
"""

VIEWS_PER_PURCHASE_SQL = """
SELECT product, timestamp_hour, purchase_count, page_view_count,
       CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END AS views_per_purchase
FROM (SELECT product, timestamp_hour,
             count(*) FILTER (WHERE action = 'purchase') AS purchase_count,
             count(*) FILTER (WHERE action = 'page_view') AS page_view_count
      FROM activity_lake GROUP BY product, timestamp_hour)
"""

ACTIVITY_BY_PRODUCT_DEDUPED_SQL = """
SELECT product, timestamp_hour,
       count(*) FILTER (WHERE action = 'purchase') AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view') AS page_view_count
FROM (SELECT DISTINCT * FROM activity_lake) GROUP BY product, timestamp_hour
"""

ACTIVITY_BY_BRAND_SQL = """
WITH b AS (
  SELECT timestamp_hour, action,
         CASE WHEN product IS NULL THEN NULL
              WHEN regexp_matches(product, '^"') THEN replace(regexp_extract(product, '^"((?:[^"]|"")*)"', 1), '""', '"')
              ELSE regexp_extract(product, '^([^,]*)', 1) END AS brand
  FROM activity_lake)
SELECT brand, timestamp_hour,
       count(*) FILTER (WHERE action = 'purchase') AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view') AS page_view_count
FROM b GROUP BY brand, timestamp_hour
"""

UNKNOWN_PRODUCTS_SQL = """
SELECT product, count(*) AS row_count FROM activity_lake
WHERE product IS NOT NULL
  AND product NOT IN (SELECT regexp_replace(line, '\\r$', '') FROM product_lines WHERE line IS NOT NULL)
GROUP BY product
"""


def lookback_sql(as_of_s: int) -> str:
    """Expected-result SQL for the lookback rows."""
    return f"SELECT * FROM activity_lake WHERE timestamp_hour >= (CAST({int(as_of_s)} AS BIGINT) - 21600) * 1000"
