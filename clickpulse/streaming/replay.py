"""What the click stream reports, recomputed from a retained copy of the topic.

The live stream consumes the topic in micro-batches of 4-second slots of the message time.
Everything it reports depends only on which slot each message falls in, so it can be
recomputed as ordinary distributed batch jobs:

- running state after the last batch is a group-by over all good messages;
- per-batch increments are a group-by that adds the slot to the key;
- the event-time watermark of a slot is a prefix maximum over earlier slots, computed in two
  levels (inside hour-long blocks of slots, then across blocks) so no single task sees every
  slot;
- processing-time idle expiry splits each key's slots into segments wherever the gap exceeds the
  timeout; each key's per-slot partial counts (or sketches) are built first, so a hot key
  shuffles one small row per slot, never its raw events.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickpulse.functions import action_counts, sketch_key, views_per_purchase
from clickpulse.operators.sketches import LG_CONFIG_K
from clickpulse.schemas import COUNT_COLUMNS, PRODUCT_HOUR
from clickpulse.sources.topic import (
    DEFAULT_TOPIC, SLOT_MS, good_events, one_per_offset, retained_events, slot, subscribe, with_hour)
from clickpulse.workspace import materialize

WATERMARK_DELAY_MS = 120 * 60 * 1000
IDLE_TIMEOUT_MS = 120 * 60 * 1000
SLIDING_WINDOW_MS = 28_000
SLOTS_PER_BLOCK = 900  # one hour of 4-second slots

RUNNING_COLUMNS = [*PRODUCT_HOUR, *COUNT_COLUMNS, "views_per_purchase"]


# The event fields the stream's results use; one fixed set keeps one reusable shuffle per query.
STREAM_FIELDS = ["adjustedTimestamp", "action", "visitor", "product"]


def stream_events(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Good events of the topic, one per message, with ``slot`` and ``timestamp_hour``."""
    return retained_events(messages, topic, STREAM_FIELDS)


def final_slot(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> Column:
    """The slot of the last micro-batch (any message of the topic), as a scalar column."""
    return subscribe(messages, topic).select(F.max(slot("timestamp"))).scalar()


def increments(events: DataFrame) -> DataFrame:
    """Per micro-batch, the action counts it adds to each product and hour."""
    return (events.groupBy("slot", *PRODUCT_HOUR).agg(*action_counts())
            .select((F.col("slot") * SLOT_MS).alias("batch_start"), *PRODUCT_HOUR, *COUNT_COLUMNS))


def running_counts(events: DataFrame) -> DataFrame:
    """Running action counts and views per purchase after the last batch, with ``last_slot``."""
    counts = events.groupBy(*PRODUCT_HOUR).agg(*action_counts(), F.max("slot").alias("last_slot"))
    return counts.withColumn("views_per_purchase", views_per_purchase())


def state_snapshot(events: DataFrame) -> DataFrame:
    """Every live key's running counts, with the start of the last batch that updated it."""
    return running_counts(events).select(
        *RUNNING_COLUMNS, (F.col("last_slot") * SLOT_MS).alias("last_batch_start"))


def sliding_latest(events: DataFrame, last_slot: Column, window_ms: int = SLIDING_WINDOW_MS) -> DataFrame:
    """Running counts of the keys updated in the window that ends with the last batch.

    The window holds the slots whose start is at least ``last slot start - (window - 4 s)``.
    """
    span = window_ms // SLOT_MS - 1
    return (running_counts(events).where(F.col("last_slot") >= last_slot - F.lit(span))
            .select(*RUNNING_COLUMNS))


def slot_maxima(events: DataFrame) -> DataFrame:
    """Per slot with good events, the largest event time: one row per 4-second slot.

    The table is checkpointed, so the watermark's branches and the final watermark read it
    rather than decoding the topic again.
    """
    return materialize(events.groupBy("slot").agg(F.max("adjustedTimestamp").alias("slot_max")))


def slot_watermarks(per_slot: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Per slot: the watermark, the largest event time of earlier slots minus the delay (null
    for the first slot).

    Prefix maxima are taken inside hour-long blocks of slots, clustered by block, and then
    across the blocks' own maxima, a table of one row per hour of stream time.
    """
    per_slot = per_slot.withColumn("block", F.floor(F.col("slot") / SLOTS_PER_BLOCK))
    inside = Window.partitionBy("block").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    windowed = per_slot.withColumn("earlier_in_block", F.max("slot_max").over(inside))
    blocks = per_slot.groupBy("block").agg(F.max("slot_max").alias("block_max"))
    across = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", F.max("block_max").over(across).alias("earlier_blocks"))
    joined = windowed.join(blocks, "block")
    earlier = F.greatest("earlier_in_block", "earlier_blocks")
    return joined.select("slot", (earlier - F.lit(delay_ms)).alias("watermark"))


def with_watermark(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS,
                   per_slot: DataFrame | None = None) -> DataFrame:
    """Add each event's slot watermark and ``late``: event time below it."""
    per_slot = slot_maxima(events) if per_slot is None else per_slot
    marked = events.join(slot_watermarks(per_slot, delay_ms), "slot")
    late = F.coalesce(F.col("adjustedTimestamp") < F.col("watermark"), F.lit(False))
    return marked.withColumn("late", late)


def dropped_late_rows(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """The good messages the watermark drops as too late, with their slot's watermark."""
    marked = with_watermark(events, delay_ms)
    return marked.where("late").select(
        "partition", "offset", "adjustedTimestamp", "product", "action", "watermark")


def watermarked_counts(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Final running counts over the messages the watermark keeps."""
    kept = with_watermark(events, delay_ms).where(~F.col("late"))
    return running_counts(kept).select(*RUNNING_COLUMNS)


def hourly_append(events: DataFrame, delay_ms: int = WATERMARK_DELAY_MS) -> DataFrame:
    """Product-hours emitted once in append mode: those whose hour ended at or before the
    final watermark, counted over kept messages."""
    per_slot = slot_maxima(events)
    final_wm = per_slot.select(F.max("slot_max")).scalar() - F.lit(delay_ms)
    kept = with_watermark(events, delay_ms, per_slot).where(~F.col("late"))
    counts = running_counts(kept)
    return (counts.where(F.col("timestamp_hour") + F.lit(3_600_000) <= final_wm)
            .select(*RUNNING_COLUMNS))


def _last_segment(per_slot: DataFrame, last_slot: Column, timeout_ms: int) -> DataFrame:
    """Per-slot rows of each key's last activity segment, for keys still alive at the end.

    A segment starts at a key's first slot and wherever the key's previous slot began more
    than ``timeout_ms`` earlier. Keys whose last slot began more than ``timeout_ms`` before the
    final slot have expired and give nothing.
    """
    by_key = Window.partitionBy(*PRODUCT_HOUR).orderBy("slot")
    whole = by_key.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    prev = F.lag("slot").over(by_key)
    starts = prev.isNull() | ((F.col("slot") - prev) * SLOT_MS > F.lit(timeout_ms))
    marked = per_slot.withColumn("_starts", starts)
    marked = (marked.withColumn("_seg", F.max(F.when(F.col("_starts"), F.col("slot"))).over(whole))
              .withColumn("_last", F.max("slot").over(whole)))
    alive = (last_slot - F.col("_last")) * SLOT_MS <= F.lit(timeout_ms)
    return marked.where(alive & (F.col("slot") >= F.col("_seg")))


def idle_expiry_counts(events: DataFrame, last_slot: Column, timeout_ms: int = IDLE_TIMEOUT_MS) -> DataFrame:
    """Running counts whose state is dropped after ``timeout_ms`` of processing time without
    input; later events start again from zero."""
    per_slot = events.groupBy(*PRODUCT_HOUR, "slot").agg(*action_counts())
    seg = _last_segment(per_slot, last_slot, timeout_ms)
    counts = seg.groupBy(*PRODUCT_HOUR).agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS])
    return counts.withColumn("views_per_purchase", views_per_purchase()).select(*RUNNING_COLUMNS)


def idle_expiry_visitors(events: DataFrame, last_slot: Column,
                         timeout_ms: int = IDLE_TIMEOUT_MS, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """Visitor estimates of each key's last activity segment, expiring idle keys."""
    per_slot = events.groupBy(*PRODUCT_HOUR, "slot").agg(
        F.hll_sketch_agg(sketch_key("visitor"), lg_k).alias("sketch"))
    seg = _last_segment(per_slot, last_slot, timeout_ms)
    merged = seg.groupBy(*PRODUCT_HOUR).agg(F.hll_union_agg("sketch").alias("sketch"))
    return merged.select(*PRODUCT_HOUR, F.hll_sketch_estimate("sketch").alias("unique_visitors"))


def late_arrival_profile(messages: DataFrame, topic: str = DEFAULT_TOPIC,
                         delay_ms: int = WATERMARK_DELAY_MS, accuracy: int = 10_000) -> DataFrame:
    """How far behind their event time good messages arrive, per event hour.

    Lateness is arrival time minus event time (negative when an event is stamped ahead of its
    arrival). Percentiles are approximate (bounded-memory sketches), so
    an hour with many messages never gathers its values in one place; the share of messages
    arriving more than ``delay_ms`` late is exact. Used to choose the watermark delay.
    ``accuracy`` bounds the rank error of a percentile by 1 / accuracy.
    """
    decoded = good_events(subscribe(messages, topic)).select(
        "topic", "partition", "offset", F.unix_millis("timestamp").alias("arrival_ms"), "adjustedTimestamp")
    events = with_hour(one_per_offset(decoded))
    lateness = F.col("arrival_ms") - F.col("adjustedTimestamp")
    pct = F.percentile_approx(lateness, [0.5, 0.9, 0.99], accuracy)
    return (events.groupBy("timestamp_hour")
            .agg(F.count("*").alias("messages"), pct.alias("p"), F.max(lateness).alias("max_lateness_ms"),
                 F.count_if(lateness > F.lit(delay_ms)).alias("later_than_delay"))
            .select("timestamp_hour", "messages",
                    F.col("p")[0].alias("p50_lateness_ms"), F.col("p")[1].alias("p90_lateness_ms"),
                    F.col("p")[2].alias("p99_lateness_ms"), "max_lateness_ms", "later_than_delay"))


def reconcile(stream_counts: DataFrame, lake_counts: DataFrame) -> DataFrame:
    """Keys whose streaming and lake counts differ, or that one side lacks.

    Keys compare null-safely, so a null product is its own key on both sides.
    """
    s = stream_counts.select(*[F.col(c).alias(f"s_{c}") for c in [*PRODUCT_HOUR, *COUNT_COLUMNS]],
                             F.lit(True).alias("s_present"))
    lk = lake_counts.select(*[F.col(c).alias(f"l_{c}") for c in [*PRODUCT_HOUR, *COUNT_COLUMNS]],
                            F.lit(True).alias("l_present"))
    cond = ((F.col("s_product").eqNullSafe(F.col("l_product")))
            & (F.col("s_timestamp_hour") == F.col("l_timestamp_hour")))
    joined = s.join(lk, cond, "full")
    same = F.lit(True)
    for c in COUNT_COLUMNS:
        same = same & F.col(f"s_{c}").eqNullSafe(F.col(f"l_{c}"))
    both = F.col("s_present").isNotNull() & F.col("l_present").isNotNull()
    return joined.where(~(both & same)).select(
        F.coalesce("s_product", "l_product").alias("product"),
        F.coalesce("s_timestamp_hour", "l_timestamp_hour").alias("timestamp_hour"),
        *[F.col(f"s_{c}").alias(f"stream_{c}") for c in COUNT_COLUMNS],
        *[F.col(f"l_{c}").alias(f"lake_{c}") for c in COUNT_COLUMNS],
    )
