"""Decode the retained topic again and put the result in the place of what the lake got from it.

After a mistake in decoding is mended, the messages that are still there give better rows. Only
those are written. The lake's readers use a catalog view, which is switched to the new rows at once;
no file of the lake is changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.offsets import PARTITION_KEY
from clickpulse.schemas import LAKE, LAKE_COLUMNS
from clickpulse.sources.lake import write_lake
from clickpulse.sources.topic import DEFAULT_TOPIC, bad_payloads, good_events, one_per_offset, subscribe, with_hour
from clickpulse.sources.topic_sql import GOOD_MESSAGES
from clickpulse.streaming.jobs import serve_view

#: Messages of one partition whose rows carry the same offset range, as if one micro-batch had read them.
RANGE_OFFSETS = 100_000

#: The lake afterwards, without the ranges of new rows, which are free within limits.
REPROCESSED_LAKE_SQL = GOOD_MESSAGES + """,
kept AS (SELECT "partition" AS p, min("offset") AS retained FROM m GROUP BY ALL),
starts AS (SELECT p, greatest(retained, coalesce((SELECT max(untilOffset) FROM activity_lake
           WHERE topic = 'shop-clicks' AND kafkaPartition = p AND fromOffset < retained), retained)) AS start FROM kept)
SELECT timestamp_hour, referrer, action, prevPage, page, visitor, product, topic, kafkaPartition, adjustedTimestamp
FROM activity_lake LEFT JOIN starts ON topic = 'shop-clicks' AND kafkaPartition = p WHERE start IS NULL OR fromOffset IS NULL OR fromOffset < start
UNION ALL
SELECT timestamp_hour, referrer, action, prevPage, page, visitor, product, 'shop-clicks', "partition", adjustedTimestamp
FROM g JOIN starts ON "partition" = p WHERE "offset" >= start
"""


def replay_starts(messages: DataFrame, lake: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per partition of the topic's messages: ``start``, the first offset to replay, and ``end``, the one after the last.

    A batch that read messages which are gone by now cannot be replaced, so its whole range is left alone.
    """
    spans = (subscribe(messages, topic).groupBy("topic", F.col("partition").alias("kafkaPartition"))
             .agg(F.min("offset").alias("retained"), (F.max("offset") + 1).alias("end")))
    ranges = lake.select(*PARTITION_KEY, "fromOffset", "untilOffset")
    # one row for each Kafka partition
    older = (ranges.join(F.broadcast(spans), PARTITION_KEY).where(F.col("fromOffset") < F.col("retained"))
             .groupBy(*PARTITION_KEY).agg(F.max("untilOffset").alias("archived")))
    return spans.join(older, PARTITION_KEY, "left").select(*PARTITION_KEY, F.greatest("retained", "archived").alias("start"), "end")


def reprocess_lake(spark: SparkSession, messages: DataFrame, lake_path: str, lake: DataFrame, root: str, view: str,
                   topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Replay ``topic`` over the lake in ``lake_path`` and serve the outcome as the catalog view ``view``.

    New rows go to ``root/rows`` and payloads that cannot be decoded to ``root/quarantine``; both must
    be new folders. Readers of ``view`` see the lake before the replay until all of it is written.
    """
    starts = {r.kafkaPartition: r for r in replay_starts(messages, lake, topic).collect()}  # one row for each Kafka partition
    spans = spark.createDataFrame([(p, r.start, r.end) for p, r in starts.items()], "partition int, start bigint, end bigint")
    due = subscribe(messages, topic).join(F.broadcast(spans), "partition").where(F.col("offset") >= F.col("start"))
    one_per_offset(bad_payloads(due.select(messages.columns))).write.parquet(f"{root}/quarantine")
    first = F.col("offset") - F.pmod("offset", F.lit(RANGE_OFFSETS))
    events = with_hour(one_per_offset(good_events(due).drop("timestamp", "timestampType"))).withColumns({
        "kafkaPartition": F.col("partition"), "fromOffset": F.greatest(first, "start"), "untilOffset": F.least(first + RANGE_OFFSETS, "end")})
    events = events.persist()  # counted by folder before they are written
    try:
        write_lake(events, f"{root}/rows", mode="errorifexists")
    finally:
        events.unpersist()

    columns = ", ".join(f"CAST(`{c}` AS {LAKE[c].dataType.simpleString()}) AS `{c}`" for c in LAKE_COLUMNS)
    name = topic.replace("\\", "\\\\").replace("'", "\\'")
    replaced = " OR ".join(f"(kafkaPartition = {p} AND fromOffset >= {r.start})" for p, r in starts.items()) or "false"
    kept = f"SELECT {columns} FROM parquet.`{lake_path}` WHERE NOT coalesce(topic = '{name}' AND ({replaced}), false)"
    fresh = not spark.read.schema(LAKE).parquet(f"{root}/rows").isEmpty()
    serve_view(spark, view, f"{kept} UNION ALL SELECT {columns} FROM parquet.`{root}/rows`" if fresh else kept)
    return spark.table(view)
