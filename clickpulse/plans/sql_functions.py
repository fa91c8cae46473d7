"""Ready-made SQL functions for analysts, over the lake as the view ``activity_lake``."""

from __future__ import annotations

from pyspark.sql import DataFrame

HOURLY_ACTIVITY = """
CREATE OR REPLACE TEMPORARY FUNCTION hourly_activity(from_ms BIGINT, until_ms BIGINT)
RETURNS TABLE (product STRING, timestamp_hour BIGINT, purchase_count BIGINT, add_to_cart_count BIGINT, page_view_count BIGINT)
COMMENT 'Actions per product and hour, for hours from from_ms on and before until_ms'
RETURN SELECT product, timestamp_hour, count_if(action = 'purchase'), count_if(action = 'add_to_cart'), count_if(action = 'page_view')
       FROM activity_lake WHERE timestamp_hour >= from_ms AND timestamp_hour < until_ms GROUP BY product, timestamp_hour
"""

HOURS_BEFORE = """
CREATE OR REPLACE TEMPORARY FUNCTION hours_before(ms BIGINT, hours INT) RETURNS BIGINT
COMMENT 'The time so many hours earlier, in epoch milliseconds'
RETURN ms - hours * 3600000L
"""

DAY_OVER_DAY = """
SELECT product, timestamp_hour, sum(purchase) AS purchase_count, sum(cart) AS add_to_cart_count, sum(view) AS page_view_count,
       sum(prior_purchase) AS prior_purchase_count, sum(prior_cart) AS prior_add_to_cart_count, sum(prior_view) AS prior_page_view_count
FROM (
  SELECT product, timestamp_hour, purchase_count AS purchase, add_to_cart_count AS cart, page_view_count AS view,
         0L AS prior_purchase, 0L AS prior_cart, 0L AS prior_view
  FROM hourly_activity(:from_ms, :until_ms)
  UNION ALL
  SELECT product, hours_before(timestamp_hour, -24), 0, 0, 0, purchase_count, add_to_cart_count, page_view_count
  FROM hourly_activity(:from_ms - 86400000L, :until_ms - 86400000L))
GROUP BY product, timestamp_hour
"""


def register_functions(lake: DataFrame) -> None:
    """Offer ``hourly_activity`` and ``hours_before`` to the session's SQL, over ``lake``."""
    lake.createOrReplaceTempView("activity_lake")
    for definition in (HOURLY_ACTIVITY, HOURS_BEFORE):
        lake.sparkSession.sql(definition)


def activity_day_over_day(lake: DataFrame, from_ms: int, until_ms: int) -> DataFrame:
    """Each hour's actions per product beside those of the same hour a day earlier.

    Both days are grouped together, so nothing is joined and null products are one key.
    """
    register_functions(lake)
    return lake.sparkSession.sql(DAY_OVER_DAY, {"from_ms": from_ms, "until_ms": until_ms})


ACTIVITY_DAY_OVER_DAY_SQL = """
WITH h AS (
  SELECT product, timestamp_hour AS t, count(*) FILTER (WHERE action = 'purchase') AS p,
         count(*) FILTER (WHERE action = 'add_to_cart') AS a, count(*) FILTER (WHERE action = 'page_view') AS v
  FROM activity_lake GROUP BY ALL),
k AS (SELECT product, t FROM h UNION SELECT product, t + 86400000 FROM h WHERE t + 86400000 <= (SELECT max(t) FROM h))
SELECT k.product, k.t AS timestamp_hour, coalesce(n.p, 0) AS purchase_count, coalesce(n.a, 0) AS add_to_cart_count, coalesce(n.v, 0) AS page_view_count,
       coalesce(b.p, 0) AS prior_purchase_count, coalesce(b.a, 0) AS prior_add_to_cart_count, coalesce(b.v, 0) AS prior_page_view_count
FROM k LEFT JOIN h n ON k.product IS NOT DISTINCT FROM n.product AND k.t = n.t
LEFT JOIN h b ON k.product IS NOT DISTINCT FROM b.product AND k.t = b.t + 86400000
"""
