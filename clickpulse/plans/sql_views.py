"""The hourly metrics as Spark SQL over a named view, for the lake or for one micro-batch.

Analysts and notebooks query the activity rows by name; the SQL below is planned by Catalyst
exactly like the DataFrame versions in ``operators.activity`` (one conditional-count
aggregation, partial aggregation before the shuffle).
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ACTIVITY_VIEW = "activity"

# Spark SQL: action counts per product and hour over the view named ``activity``.
ACTIVITY_BY_PRODUCT_SPARK_SQL = """
SELECT product, timestamp_hour,
       count_if(action = 'purchase') AS purchase_count,
       count_if(action = 'add_to_cart') AS add_to_cart_count,
       count_if(action = 'page_view') AS page_view_count
FROM activity
GROUP BY product, timestamp_hour
"""

# Spark SQL: exact distinct visitors per product and hour over the view named ``activity``.
VISITORS_BY_PRODUCT_SPARK_SQL = """
SELECT product, timestamp_hour, count(DISTINCT visitor) AS unique_visitors
FROM activity
GROUP BY product, timestamp_hour
"""

# Spark SQL: each hour's sold products over the view named ``activity``, least viewed per purchase first.
UNDEREXPOSED_PRODUCTS_SPARK_SQL = """
WITH sold AS (
    SELECT product, timestamp_hour,
           count_if(action = 'purchase') AS purchase_count,
           count_if(action = 'page_view') AS page_view_count
    FROM activity
    GROUP BY product, timestamp_hour
    HAVING purchase_count > 0
)
SELECT *, page_view_count div purchase_count AS views_per_purchase,
       CAST(rank() OVER (PARTITION BY timestamp_hour ORDER BY page_view_count div purchase_count) AS BIGINT) AS exposure_rank
FROM sold
"""

UNDEREXPOSED_PRODUCTS_SQL = """
WITH sold AS (
    SELECT product, timestamp_hour, count(*) FILTER (action = 'purchase') AS purchase_count,
           count(*) FILTER (action = 'page_view') AS page_view_count
    FROM activity_lake GROUP BY product, timestamp_hour
), rated AS (SELECT *, page_view_count // purchase_count AS views_per_purchase FROM sold WHERE purchase_count > 0)
SELECT *, 1 + (SELECT count(*) FROM rated o WHERE o.timestamp_hour = r.timestamp_hour
               AND o.views_per_purchase < r.views_per_purchase) AS exposure_rank
FROM rated r
"""


def query_view(rows: DataFrame, sql: str, name: str = ACTIVITY_VIEW) -> DataFrame:
    """Register ``rows`` as a temporary view of the given name in its session and run ``sql``.

    Works inside ``foreachBatch`` too, where the view names one micro-batch.
    """
    rows.createOrReplaceTempView(name)
    return rows.sparkSession.sql(sql)


def activity_by_product_sql(rows: DataFrame) -> DataFrame:
    return query_view(rows, ACTIVITY_BY_PRODUCT_SPARK_SQL)


def visitors_by_product_sql(rows: DataFrame) -> DataFrame:
    return query_view(rows, VISITORS_BY_PRODUCT_SPARK_SQL)


def underexposed_products_sql(rows: DataFrame) -> DataFrame:
    return query_view(rows, UNDEREXPOSED_PRODUCTS_SPARK_SQL)
