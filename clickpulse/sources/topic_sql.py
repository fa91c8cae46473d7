"""Expected-result SQL (DuckDB) for decoding the retained topic, used to test the Spark code.

``GOOD_MESSAGES`` is a WITH-clause prefix defining ``m`` (one row per message of 'shop-clicks'),
``bad`` (undecodable payloads) and ``g`` (decoded good events with ``slot`` and
``timestamp_hour``).
"""

GOOD_MESSAGES = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM click_messages WHERE topic = 'shop-clicks'),
d AS (SELECT *, try(decode(value)) AS s FROM m WHERE value IS NOT NULL),
ok AS (SELECT * FROM d WHERE try(json_type(s)) = 'OBJECT'
        AND try(json_type(s, '$.adjustedTimestamp')) IN ('BIGINT', 'UBIGINT')),
bad AS (SELECT * FROM d WHERE NOT EXISTS (
        SELECT 1 FROM ok WHERE ok."partition" = d."partition" AND ok."offset" = d."offset")),
g AS (SELECT "partition", "offset", epoch_ms("timestamp") // 4000 AS slot, epoch_ms("timestamp") AS arrival_ms,
             CAST(json_extract(s, '$.adjustedTimestamp') AS BIGINT) AS adjustedTimestamp,
             json_extract_string(s, '$.referrer') AS referrer,
             json_extract_string(s, '$.action') AS action,
             json_extract_string(s, '$.prevPage') AS prevPage,
             json_extract_string(s, '$.visitor') AS visitor,
             json_extract_string(s, '$.page') AS page,
             json_extract_string(s, '$.product') AS product,
             CAST(json_extract(s, '$.adjustedTimestamp') AS BIGINT) // 3600000 * 3600000 AS timestamp_hour
      FROM ok)
"""

COUNTS = """count(*) FILTER (WHERE action = 'purchase') AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view') AS page_view_count"""

VPP = "CASE WHEN purchase_count = 0 THEN 0 ELSE page_view_count // purchase_count END AS views_per_purchase"

READ_TOPIC_MESSAGES_SQL = """
SELECT DISTINCT ON (topic, "partition", "offset") * FROM click_messages WHERE topic = 'shop-clicks'
"""

DECODE_MESSAGES_SQL = GOOD_MESSAGES + """
SELECT "partition", "offset", adjustedTimestamp, referrer, action, prevPage, visitor, page, product FROM g
"""

QUARANTINE_SQL = GOOD_MESSAGES + """SELECT "partition", "offset", value FROM bad"""

ACTIVITY_ROWS_SQL = GOOD_MESSAGES + """
SELECT "partition", "offset", timestamp_hour, referrer, action, prevPage, visitor, page, product FROM g
"""

STREAM_ACTIVITY_SQL = GOOD_MESSAGES + f"""
SELECT *, {VPP} FROM (SELECT product, timestamp_hour, {COUNTS} FROM g GROUP BY product, timestamp_hour)
"""

STREAM_INCREMENTS_SQL = GOOD_MESSAGES + f"""
SELECT slot * 4000 AS batch_start, product, timestamp_hour, {COUNTS} FROM g GROUP BY slot, product, timestamp_hour
"""

STREAM_STATE_SNAPSHOT_SQL = GOOD_MESSAGES + f"""
SELECT product, timestamp_hour, purchase_count, add_to_cart_count, page_view_count, {VPP},
       last_slot * 4000 AS last_batch_start
FROM (SELECT product, timestamp_hour, {COUNTS}, max(slot) AS last_slot FROM g GROUP BY product, timestamp_hour)
"""

STREAM_SLIDING_LATEST_SQL = GOOD_MESSAGES + f"""
SELECT product, timestamp_hour, purchase_count, add_to_cart_count, page_view_count, {VPP}
FROM (SELECT product, timestamp_hour, {COUNTS}, max(slot) AS last_slot FROM g GROUP BY product, timestamp_hour)
WHERE last_slot * 4000 >= (SELECT max(epoch_ms("timestamp") // 4000) FROM m) * 4000 - 24000
"""

_WATERMARKED = GOOD_MESSAGES + """,
sm AS (SELECT slot, max(adjustedTimestamp) AS mx FROM g GROUP BY slot),
wm AS (SELECT slot, max(mx) OVER (ORDER BY slot ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 7200000 AS watermark FROM sm),
gw AS (SELECT g.*, wm.watermark, coalesce(g.adjustedTimestamp < wm.watermark, false) AS late FROM g JOIN wm USING (slot))
"""

STREAM_LATE_DATA_SQL = _WATERMARKED + f"""
SELECT *, {VPP} FROM (SELECT product, timestamp_hour, {COUNTS} FROM gw WHERE NOT late GROUP BY product, timestamp_hour)
"""

STREAM_DROPPED_LATE_SQL = _WATERMARKED + """
SELECT "partition", "offset", adjustedTimestamp, product, action, watermark FROM gw WHERE late
"""

STREAM_HOURLY_APPEND_SQL = _WATERMARKED + f"""
SELECT *, {VPP} FROM (SELECT product, timestamp_hour, {COUNTS} FROM gw WHERE NOT late GROUP BY product, timestamp_hour)
WHERE timestamp_hour + 3600000 <= (SELECT max(adjustedTimestamp) FROM g) - 7200000
"""

STREAM_IDLE_EXPIRY_SQL = GOOD_MESSAGES + f""",
ks AS (SELECT product, timestamp_hour, slot, {COUNTS} FROM g GROUP BY product, timestamp_hour, slot),
seg AS (SELECT *, CASE WHEN lag(slot) OVER w IS NULL OR (slot - lag(slot) OVER w) * 4000 > 7200000 THEN 1 ELSE 0 END AS starts
        FROM ks WINDOW w AS (PARTITION BY product, timestamp_hour ORDER BY slot)),
lastseg AS (SELECT product, timestamp_hour, max(CASE WHEN starts = 1 THEN slot END) AS seg_start, max(slot) AS last_slot
            FROM seg GROUP BY product, timestamp_hour),
f AS (SELECT max(epoch_ms("timestamp") // 4000) AS final_slot FROM m)
SELECT s.product, s.timestamp_hour, sum(purchase_count)::BIGINT AS purchase_count,
       sum(add_to_cart_count)::BIGINT AS add_to_cart_count, sum(page_view_count)::BIGINT AS page_view_count,
       CASE WHEN sum(purchase_count) = 0 THEN 0 ELSE sum(page_view_count)::BIGINT // sum(purchase_count)::BIGINT END AS views_per_purchase
FROM seg s JOIN lastseg l ON s.product IS NOT DISTINCT FROM l.product AND s.timestamp_hour = l.timestamp_hour, f
WHERE s.slot >= l.seg_start AND (f.final_slot - l.last_slot) * 4000 <= 7200000
GROUP BY s.product, s.timestamp_hour
"""

STREAM_UNIQUE_VISITORS_EXACT_SQL = GOOD_MESSAGES + """
SELECT product, timestamp_hour, count(DISTINCT visitor) AS unique_visitors FROM g GROUP BY product, timestamp_hour
"""

SPEED_BATCH_RECONCILE_SQL = GOOD_MESSAGES + f""",
s AS (SELECT product, timestamp_hour, {COUNTS} FROM g GROUP BY product, timestamp_hour),
l AS (SELECT product, timestamp_hour, {COUNTS} FROM activity_lake GROUP BY product, timestamp_hour)
SELECT coalesce(s.product, l.product) AS product, coalesce(s.timestamp_hour, l.timestamp_hour) AS timestamp_hour,
       s.purchase_count AS stream_purchase_count, s.add_to_cart_count AS stream_add_to_cart_count,
       s.page_view_count AS stream_page_view_count, l.purchase_count AS lake_purchase_count,
       l.add_to_cart_count AS lake_add_to_cart_count, l.page_view_count AS lake_page_view_count
FROM s FULL JOIN l ON s.product IS NOT DISTINCT FROM l.product AND s.timestamp_hour = l.timestamp_hour
WHERE s.timestamp_hour IS NULL OR l.timestamp_hour IS NULL
   OR s.purchase_count <> l.purchase_count OR s.add_to_cart_count <> l.add_to_cart_count
   OR s.page_view_count <> l.page_view_count
"""

STREAM_VISITORS_IDLE_EXPIRY_EXACT_SQL = GOOD_MESSAGES + """,
ks AS (SELECT DISTINCT product, timestamp_hour, slot FROM g),
seg AS (SELECT *, CASE WHEN lag(slot) OVER w IS NULL OR (slot - lag(slot) OVER w) * 4000 > 7200000 THEN 1 ELSE 0 END AS starts
        FROM ks WINDOW w AS (PARTITION BY product, timestamp_hour ORDER BY slot)),
lastseg AS (SELECT product, timestamp_hour, max(CASE WHEN starts = 1 THEN slot END) AS seg_start, max(slot) AS last_slot
            FROM seg GROUP BY product, timestamp_hour),
f AS (SELECT max(epoch_ms("timestamp") // 4000) AS final_slot FROM m)
SELECT g.product, g.timestamp_hour, count(DISTINCT g.visitor) AS unique_visitors
FROM g JOIN lastseg l ON g.product IS NOT DISTINCT FROM l.product AND g.timestamp_hour = l.timestamp_hour, f
WHERE g.slot >= l.seg_start AND (f.final_slot - l.last_slot) * 4000 <= 7200000
GROUP BY g.product, g.timestamp_hour
"""

# The streaming job resumes after the lake's offsets: counts and exact visitors of what it reads.
STREAMING_JOB_EXACT_SQL = GOOD_MESSAGES.replace(
    "WHERE topic = 'shop-clicks'),",
    """WHERE topic = 'shop-clicks' AND "offset" >= coalesce((SELECT max(untilOffset) FROM activity_lake a
        WHERE a.topic = click_messages.topic AND a.kafkaPartition = click_messages."partition"), -1)),""", 1) + f"""
SELECT *, {VPP} FROM (SELECT product, timestamp_hour, {COUNTS}, count(DISTINCT visitor) AS unique_visitors
                      FROM g GROUP BY product, timestamp_hour)
"""

QUARANTINE_SUMMARY_SQL = GOOD_MESSAGES + """,
k AS (SELECT topic, "partition", "offset", CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_day,
             CASE WHEN try(decode(value)) IS NULL THEN 'invalid_utf8'
                  WHEN try(json_type(s)) IS DISTINCT FROM 'OBJECT' THEN 'malformed_json'
                  WHEN try(json_type(s, '$.adjustedTimestamp')) IS NULL
                    OR try(json_type(s, '$.adjustedTimestamp')) = 'NULL' THEN 'missing_timestamp'
                  ELSE 'timestamp_not_integer' END AS kind
      FROM bad)
SELECT topic, "partition", arrival_day, kind, count(*) AS messages, min("offset") AS first_offset,
       max("offset") AS last_offset
FROM k GROUP BY ALL
"""

LATE_ARRIVAL_EXACT_SQL = GOOD_MESSAGES + """
SELECT timestamp_hour, count(*) AS messages,
       quantile_disc(arrival_ms - adjustedTimestamp, 0.5) AS p50_lateness_ms,
       quantile_disc(arrival_ms - adjustedTimestamp, 0.9) AS p90_lateness_ms,
       quantile_disc(arrival_ms - adjustedTimestamp, 0.99) AS p99_lateness_ms,
       max(arrival_ms - adjustedTimestamp) AS max_lateness_ms,
       count(*) FILTER (WHERE arrival_ms - adjustedTimestamp > 7200000) AS later_than_delay
FROM g GROUP BY timestamp_hour
"""

LATE_ARRIVAL_VALUES_SQL = GOOD_MESSAGES + """
SELECT timestamp_hour, list(arrival_ms - adjustedTimestamp ORDER BY arrival_ms - adjustedTimestamp) AS lateness
FROM g GROUP BY timestamp_hour
"""
