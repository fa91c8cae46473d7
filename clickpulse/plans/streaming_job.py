"""The streaming job: archive the topic and serve running metrics, restartably.

Two queries share one message stream: the archive (lake rows with micro-batch offset ranges,
plus a quarantine of undecodable payloads) and one stateful aggregation holding each product
hour's counts and visitor sketch, served every micro-batch as hour-partitioned catalog tables.
Both keep their own stable checkpoint, so a restart resumes where the last committed
micro-batch ended and neither loses nor repeats rows.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickpulse.operators.offsets import EARLIEST, next_offsets, report_data_loss, spec_for_kafka
from clickpulse.sources.topic import read_kafka
from clickpulse.sources.topic_copy import read_topic_copy
from clickpulse.streaming import jobs as live

# One physical served table; the activity and visitor tables are catalog views over it.
SERVED_TABLES = {"product_hour_metrics": live.metrics_view}
SERVED_VIEWS = {"product_hour_metrics": {
    "activity_by_product": ["product", "timestamp_hour", "purchase_count", "add_to_cart_count",
                            "page_view_count", "views_per_purchase"],
    "visitors_by_product": ["product", "timestamp_hour", "unique_visitors"],
}}


def start_streaming_job(messages: DataFrame, lake_path: str, quarantine_path: str, served_root: str,
                        checkpoint_root: str, trigger: str | None = live.MICRO_BATCH, outcomes_path: str | None = None,
                        serving: DataFrame | None = None) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the archive and the serving query on a message stream already positioned where
    it resumes. ``serving`` is the serving query's own reader, if the source needs one for each."""
    archive = live.archive_stream(messages, lake_path, quarantine_path, f"{checkpoint_root}/archive",
                                  trigger, dedupe_copies=False, outcomes_path=outcomes_path)
    events = live.event_stream(messages if serving is None else serving)
    serve = live.serve_hourly(live.running_activity_and_sketches(events), served_root, SERVED_TABLES,
                              f"{checkpoint_root}/serve", trigger, column_views=SERVED_VIEWS)
    return archive, serve


def kafka_starting_offsets(lake: DataFrame, topic: str, partitions: list[int]) -> str:
    """``startingOffsets`` JSON for a new subscription: each partition resumes at the lake's
    next offset, or at the earliest retained offset when the lake has never seen it.

    Kafka requires every partition of the topic to be named; ``partitions`` is the topic's
    partition list. The lake side is one row per archived partition.
    """
    nxt = {r.kafkaPartition: int(r.nextOffset)
           for r in next_offsets(lake.where(F.col("topic") == F.lit(topic))).collect()}
    return json.dumps({topic: {str(p): nxt.get(p, EARLIEST) for p in partitions}})


def start_from_kafka(spark: SparkSession, brokers: str, topic: str, partitions: list[int], lake: DataFrame,
                     lake_path: str, quarantine_path: str, served_root: str, checkpoint_root: str,
                     trigger: str | None = live.MICRO_BATCH) -> tuple[StreamingQuery, StreamingQuery]:
    """Subscribe to ``topic`` after the lake's archived offsets and start the streaming job.

    The starting offsets only apply to a new checkpoint; an existing checkpoint resumes from its
    own offset log.
    """
    spec = kafka_starting_offsets(lake, topic, partitions)
    messages = read_kafka(spark, brokers, topic, spec)
    return start_streaming_job(messages, lake_path, quarantine_path, served_root, checkpoint_root, trigger)


def run_until_caught_up(spark: SparkSession, copy: str, starts: DataFrame, root: str, trigger: str = live.MICRO_BATCH,
                        max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Run the streaming job live over a stored topic copy, stop it once it has read all, and report.

    ``starts`` is ``operators.offsets.starting_offsets``, where a new job begins; a job that is started
    again in the same ``root`` goes on from its checkpoints, wherever the lake has got to. The
    report has one row per partition: what was read, skipped as null, quarantined and archived
    since the first start, and ``lost_offsets``, those that the topic no longer holds.
    """
    spec, checkpoints = spec_for_kafka(starts), f"{root}/checkpoints"
    readers = [read_topic_copy(spark, copy, spec, max_offsets_per_trigger, fail_on_data_loss=False, checkpoint=f"{checkpoints}/{query}")
               for query in ("archive", "serve")]
    queries = start_streaming_job(readers[0], f"{root}/lake", f"{root}/quarantine", f"{root}/tables", checkpoints,
                                  trigger, f"{root}/outcomes", readers[1])
    try:
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    report_data_loss(starts)
    return run_report(spark, starts, f"{root}/outcomes")


OUTCOMES = "topic string, partition int, fromOffset bigint, untilOffset bigint, null_count bigint, bad_count bigint, good_count bigint"


def run_report(spark: SparkSession, starts: DataFrame, outcomes: str) -> DataFrame:
    """Per partition, the sums of the archive's micro-batch reports. Both tables are as small as the topic has partitions."""
    counts = ["null_count", "bad_count", "good_count"]
    read = spark.read.schema(OUTCOMES).parquet(outcomes).groupBy("partition").agg(
        F.max("untilOffset").alias("until"), *[F.sum(c).alias(c) for c in counts]) if live.path_exists(spark, outcomes) else \
        spark.createDataFrame([], "partition int, until bigint, null_count bigint, bad_count bigint, good_count bigint")
    start = F.when(F.col("start") == EARLIEST, F.col("first_retained")).otherwise(F.col("start"))
    rows = starts.select("partition", start.alias("start_offset")).join(read, "partition", "left").fillna(0, counts)
    messages = F.col("null_count") + F.col("bad_count") + F.col("good_count")
    until = F.coalesce("until", "start_offset")
    return rows.select("partition", "start_offset", until.alias("next_offset"), messages.alias("message_count"), "null_count", "bad_count",
                       F.col("good_count").alias("archived_count"), (until - F.col("start_offset") - messages).alias("lost_offsets"))


LIVE_STREAMING_RUN_SQL = """
WITH m AS (SELECT DISTINCT * FROM click_messages WHERE topic = 'shop-clicks'),
n AS (SELECT kafkaPartition, max(untilOffset) AS next FROM activity_lake WHERE topic = 'shop-clicks' GROUP BY ALL),
s AS (SELECT "partition", coalesce(any_value(next), min("offset")) AS start_offset FROM m LEFT JOIN n ON "partition" = kafkaPartition GROUP BY ALL),
r AS (
  SELECT "partition", count(*) AS message_count, max("offset") + 1 AS until, count(*) FILTER (WHERE value IS NULL) AS null_count
  FROM m JOIN s USING ("partition") WHERE "offset" >= start_offset GROUP BY ALL)
SELECT "partition", start_offset, coalesce(until, start_offset) AS next_offset, coalesce(message_count, 0) AS message_count,
       coalesce(null_count, 0) AS null_count, coalesce(until, start_offset) - start_offset - coalesce(message_count, 0) AS lost_offsets
FROM s LEFT JOIN r USING ("partition")
"""
