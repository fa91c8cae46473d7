"""Offset bookkeeping: where a restarted stream resumes, and which offsets the lake covers.

Each lake row carries the ``[fromOffset, untilOffset)`` range of the micro-batch that archived it,
so the lake doubles as the offset store. ``untilOffset`` is exclusive: it is the next offset to
read, and nothing is added to it. Offsets are numbers, so 104 beats 99.

Tables derived per topic partition (next offsets, first retained offsets) have one row per Kafka
partition, a size fixed by the topic's configuration and not by the data volume, so they are
broadcast where they meet message-sized data.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.sources.topic import DEFAULT_TOPIC, one_per_offset, subscribe

log = logging.getLogger(__name__)

EARLIEST = -2  # Kafka's code for "earliest retained offset" in startingOffsets JSON
PARTITION_KEY = ["topic", "kafkaPartition"]


def next_offsets(lake: DataFrame) -> DataFrame:
    """Per (topic, kafkaPartition): ``nextOffset``, the largest archived ``untilOffset``."""
    return lake.groupBy(*PARTITION_KEY).agg(F.max("untilOffset").alias("nextOffset"))


def unread_messages(messages: DataFrame, lake: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages a restarted stream reads: offsets at or past their partition's next offset.

    Partitions the lake has never seen are read whole. Null and bad payloads are included.
    """
    nxt = (next_offsets(lake.where(F.col("topic") == F.lit(topic)))
           .select(F.col("topic").alias("_t"), F.col("kafkaPartition").alias("_p"), "nextOffset"))
    msgs = one_per_offset(subscribe(messages, topic))
    joined = msgs.join(F.broadcast(nxt), (msgs.topic == nxt._t) & (msgs.partition == nxt._p), "left")
    return (joined.where(F.col("nextOffset").isNull() | (F.col("offset") >= F.col("nextOffset")))
            .select(*messages.columns))


def starting_offsets(messages: DataFrame, lake: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per partition of ``topic``: where a new subscription starts, and what is retained.

    Columns: partition, start (the lake's next offset, or -2 for earliest), first_retained,
    and data_lost (the start lies before the first retained offset, so messages expired
    before they were archived).
    """
    retained = (subscribe(messages, topic).groupBy("partition")
                .agg(F.min("offset").alias("first_retained")))
    nxt = (next_offsets(lake.where(F.col("topic") == F.lit(topic)))
           .select(F.col("kafkaPartition").alias("partition"), "nextOffset"))
    both = retained.join(F.broadcast(nxt), "partition", "left")
    return both.select(
        "partition",
        F.coalesce("nextOffset", F.lit(EARLIEST).cast("long")).alias("start"),
        "first_retained",
        (F.col("nextOffset").isNotNull() & (F.col("nextOffset") < F.col("first_retained")))
        .alias("data_lost"),
    )


def starting_offsets_spec(starts: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The ``startingOffsets`` JSON for a new subscription: {topic: {partition: offset}}.

    One row per topic; the per-partition list is as long as the topic's partition count.
    """
    entries = F.collect_list(F.struct(F.col("partition").cast("string"), F.col("start")))
    inner = F.map_from_entries(F.array_sort(entries))
    return starts.agg(F.to_json(F.create_map(F.lit(topic), inner)).alias("spec")).select(
        F.lit(topic).alias("topic"), "spec")


def report_data_loss(starts: DataFrame) -> list[int]:
    """Log and return the partitions whose start lies before their first retained offset.

    The table has one row per partition of the topic, so reading the flagged rows on the driver
    is bounded by the partition count.
    """
    lost = [r.partition for r in starts.where("data_lost").select("partition").collect()]
    for p in lost:
        log.warning("partition %s resumes before its first retained offset: messages were lost", p)
    return lost


def spec_for_kafka(starts: DataFrame, topic: str = DEFAULT_TOPIC) -> str:
    """The starting-offsets JSON text, ready for ``option("startingOffsets", ...)``."""
    rows = starts.select("partition", "start").collect()
    return json.dumps({topic: {str(r.partition): int(r.start) for r in rows}})


OFFSET_BLOCK = 1 << 20  # ranges are scanned in blocks of about a million offsets


def coverage_gaps(lake: DataFrame) -> DataFrame:
    """Offset runs inside each partition's archived span that no micro-batch range covers.

    Per (topic, kafkaPartition) the distinct ranges are sorted by start; a gap opens where a
    range starts past the furthest end reached by the ranges before it. The span runs from the
    smallest ``fromOffset`` to the largest ``untilOffset``; empty ranges cover nothing.

    The furthest end reached is a prefix maximum, taken in two levels so that no task holds a
    whole partition's history: inside blocks of about a million offsets (clustered by block),
    then across the blocks' own maxima (one row per block).
    """
    ranges = lake.select(*PARTITION_KEY, "fromOffset", "untilOffset").distinct()
    span = ranges.groupBy(*PARTITION_KEY).agg(
        F.min("fromOffset").alias("span_from"), F.max("untilOffset").alias("span_until"))
    covering = (ranges.where(F.col("untilOffset") > F.col("fromOffset"))
                .withColumn("block", F.floor(F.col("fromOffset") / OFFSET_BLOCK)))
    order = ["fromOffset", "untilOffset"]
    inside = (Window.partitionBy(*PARTITION_KEY, "block").orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, -1))
    covering = covering.withColumn("reach_in_block", F.max("untilOffset").over(inside))
    blocks = covering.groupBy(*PARTITION_KEY, "block").agg(F.max("untilOffset").alias("block_reach"))
    across = (Window.partitionBy(*PARTITION_KEY).orderBy("block")
              .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select(*PARTITION_KEY, "block", F.max("block_reach").over(across).alias("reach_before"))
    reach = F.greatest("reach_in_block", "reach_before")
    before = covering.join(blocks, [*PARTITION_KEY, "block"]).withColumn("reach", reach)
    inner = (before.where(F.col("reach") < F.col("fromOffset"))
             .select(*PARTITION_KEY, F.col("reach").alias("gap_from"),
                     F.col("fromOffset").alias("gap_until")))
    cover_span = covering.groupBy(*PARTITION_KEY).agg(
        F.min("fromOffset").alias("cover_from"), F.max("untilOffset").alias("cover_until"))
    edges = span.join(cover_span, PARTITION_KEY, "left")
    head = edges.select(*PARTITION_KEY, F.col("span_from").alias("gap_from"),
                        F.coalesce("cover_from", "span_until").alias("gap_until"))
    tail = (edges.where(F.col("cover_until").isNotNull())
            .select(*PARTITION_KEY, F.col("cover_until").alias("gap_from"),
                    F.col("span_until").alias("gap_until")))
    gaps = inner.unionByName(head).unionByName(tail)
    return gaps.where(F.col("gap_until") > F.col("gap_from"))


def batch_offset_ranges(messages: DataFrame, batch_cols: list[str]) -> DataFrame:
    """Add ``fromOffset`` and ``untilOffset``: the offset range of each message's micro-batch.

    A micro-batch's range in a partition runs from its smallest offset to one past its largest,
    counting every message it read (null and bad payloads too), so ranges of one partition
    never overlap and together cover every offset read. ``messages`` must already hold one row
    per offset; the window is clustered by (topic, partition, batch), so the rows of one
    partition's micro-batch meet in one task.
    """
    w = Window.partitionBy("topic", "partition", *batch_cols)
    return (messages.withColumn("fromOffset", F.min("offset").over(w))
            .withColumn("untilOffset", F.max("offset").over(w) + 1))


def flatten_lineage(tagged: DataFrame, props: str = "inputProps") -> DataFrame:
    """Turn the lineage map of tagged activity rows back into typed lake columns.

    Reads ``topic``, ``kafkaPartition``, ``fromOffset`` and ``untilOffset`` from the map and
    drops the map.
    """
    m = F.col(props)
    return (tagged
            .withColumn("topic", m["topic"])
            .withColumn("kafkaPartition", m["kafkaPartition"].cast("int"))
            .withColumn("fromOffset", m["fromOffset"].cast("long"))
            .withColumn("untilOffset", m["untilOffset"].cast("long"))
            .drop(props))


def lineage_map() -> F.Column:
    """The lineage map of a lake row: topic, partition and offset range as text."""
    return F.create_map(
        F.lit("topic"), F.col("topic"),
        F.lit("kafkaPartition"), F.col("partition").cast("string"),
        F.lit("fromOffset"), F.col("fromOffset").cast("string"),
        F.lit("untilOffset"), F.col("untilOffset").cast("string"),
    )


RESUME_OFFSETS_SQL = """
SELECT topic, kafkaPartition, max(untilOffset) AS nextOffset
FROM activity_lake GROUP BY topic, kafkaPartition
"""

RESUME_FROM_LAKE_SQL = """
WITH m AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM click_messages WHERE topic = 'shop-clicks'),
n AS (SELECT topic, kafkaPartition, max(untilOffset) AS nextOffset FROM activity_lake GROUP BY ALL)
SELECT m.* FROM m LEFT JOIN n ON m.topic = n.topic AND m."partition" = n.kafkaPartition
WHERE n.nextOffset IS NULL OR m."offset" >= n.nextOffset
"""

STARTING_OFFSETS_SQL = """
WITH p AS (SELECT DISTINCT "partition" FROM click_messages WHERE topic = 'shop-clicks'),
n AS (SELECT kafkaPartition, max(untilOffset) AS nextOffset FROM activity_lake
      WHERE topic = 'shop-clicks' GROUP BY ALL),
s AS (SELECT p."partition", coalesce(n.nextOffset, -2) AS start FROM p LEFT JOIN n ON p."partition" = n.kafkaPartition)
SELECT 'shop-clicks' AS topic,
       '{"shop-clicks":{' || string_agg('"' || "partition" || '":' || start, ',' ORDER BY CAST("partition" AS VARCHAR)) || '}}' AS spec
FROM s
"""

OFFSET_COVERAGE_SQL = """
WITH r AS (SELECT DISTINCT topic, kafkaPartition, fromOffset, untilOffset FROM activity_lake),
span AS (SELECT topic, kafkaPartition, min(fromOffset) AS lo, max(untilOffset) AS hi FROM r GROUP BY ALL),
c AS (SELECT * FROM r WHERE untilOffset > fromOffset),
ev AS (
  SELECT topic, kafkaPartition, fromOffset, untilOffset,
         max(untilOffset) OVER (PARTITION BY topic, kafkaPartition ORDER BY fromOffset, untilOffset
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach
  FROM c),
cs AS (SELECT topic, kafkaPartition, min(fromOffset) AS cf, max(untilOffset) AS cu FROM c GROUP BY ALL),
g AS (
  SELECT topic, kafkaPartition, reach AS gap_from, fromOffset AS gap_until FROM ev WHERE reach < fromOffset
  UNION ALL
  SELECT span.topic, span.kafkaPartition, lo, coalesce(cf, hi) FROM span LEFT JOIN cs USING (topic, kafkaPartition)
  UNION ALL
  SELECT cs.topic, cs.kafkaPartition, cu, hi FROM cs JOIN span USING (topic, kafkaPartition))
SELECT * FROM g WHERE gap_until > gap_from
"""
