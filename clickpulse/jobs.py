"""Jobs over one data folder, each a function of (spark, folder) returning a DataFrame.

These are the entry points a scheduler or a notebook calls: they read the folder's tables (see
``clickpulse.tables``), run one job, and return its result. Jobs that write (lakes, outputs,
quarantines, served tables) write into fresh folders under the session's shared working folder
(``spark.checkpoint.dir``) and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse import tables
from clickpulse.operators import activity as act
from clickpulse.operators import batch_output as bo
from clickpulse.operators import offsets as off
from clickpulse.operators import sessions, shoppers
from clickpulse.operators import sketches as sk
from clickpulse.operators import visitors as vis
from clickpulse.plans import batch_job as bj
from clickpulse.plans import publish as pub
from clickpulse.plans import reprocess, sql_views
from clickpulse.plans import streaming_job as sjob
from clickpulse.plans.sql_functions import activity_day_over_day as activity_day_over_day_sql
from clickpulse.schemas import EVENT_FIELDS, LAKE_COLUMNS
from clickpulse.sources import catalog as cat
from clickpulse.sources import lake as lk
from clickpulse.sources import topic as tp
from clickpulse.sources import topic_copy as cpy
from clickpulse.sources import visitor_store as store
from clickpulse.sources.payload_fields import payload_fields
from clickpulse.streaming import carts
from clickpulse.streaming import jobs as sj
from clickpulse.streaming import replay as rp
from clickpulse.workspace import materialize, new_folder

# ---------------------------------------------------------------- topic and payloads


def read_topic_messages(spark: SparkSession, folder: str, topic: str = tp.DEFAULT_TOPIC) -> DataFrame:
    """Each retained message of one topic once, with the Kafka source columns."""
    return tp.one_per_offset(tp.subscribe(tables.messages(spark, folder), topic))


def _decoded(spark: SparkSession, folder: str) -> DataFrame:
    events = tp.good_events(tp.subscribe(tables.messages(spark, folder)))
    return tp.one_per_offset(events.drop("timestamp", "timestampType"))


def decode_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded click events of good payloads; bad payloads go to a quarantine folder."""
    write_quarantine(spark, folder, new_folder(spark, "quarantine"))
    return _decoded(spark, folder).select("partition", "offset", *EVENT_FIELDS)


def write_quarantine(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Write the undecodable messages of the topic to their own folder; returns them."""
    bad = tp.one_per_offset(tp.bad_payloads(tp.subscribe(tables.messages(spark, folder))))
    bad.write.mode("errorifexists").parquet(target)
    return spark.read.schema(bad.schema).parquet(target)


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload is present but cannot be decoded, kept in a quarantine folder."""
    kept = write_quarantine(spark, folder, new_folder(spark, "quarantine"))
    return kept.select("partition", "offset", "value")


def quarantine_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable payloads per partition, arrival day and kind, to chase faulty producers."""
    bad = tp.one_per_offset(tp.bad_payloads(tp.subscribe(tables.messages(spark, folder))))
    return tp.quarantine_summary(bad)


def activity_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded events with their time floored to the start of the UTC hour."""
    rows = tp.with_hour(_decoded(spark, folder))
    return rows.select("partition", "offset", "timestamp_hour", *EVENT_FIELDS[1:])


def offset_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Each decoded event tagged with its topic, partition and micro-batch offset range.

    Micro-batches are the 4-second slots of the message time. Messages are clustered once by
    (topic, partition, slot); de-duplication and the range window both reuse that clustering.
    """
    msgs = tp.subscribe(tables.messages(spark, folder))
    decoded = tp.decode(msgs.drop("key")).withColumn("slot", tp.slot("timestamp"))
    narrow = decoded.select("topic", "partition", "offset", "slot", "payload_status")
    clustered = tp.one_per_offset(narrow.repartition("topic", "partition", "slot"))
    ranged = off.batch_offset_ranges(clustered, ["slot"])
    good = ranged.where(F.col("payload_status") == tp.GOOD)
    return good.select("partition", "offset", off.lineage_map().alias("inputProps"))


def encode_events(spark: SparkSession, folder: str) -> DataFrame:
    """Lake events with their JSON message bytes."""
    return pub.encode_events(tables.lake(spark, folder))


def event_publish_job(spark: SparkSession, folder: str, topic: str = tp.DEFAULT_TOPIC,
                      brokers: str | None = None) -> DataFrame:
    """Publish every lake event as one message; returns the published messages."""
    target = new_folder(spark, "published")
    pub.publish(pub.to_messages(tables.lake(spark, folder), topic), brokers=brokers, folder=target)
    if brokers:
        return pub.to_messages(tables.lake(spark, folder), topic)
    return pub.read_published(spark, target)


def publish_and_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Publish lake events to a new topic, read it back and decode every message."""
    target = new_folder(spark, "published")
    pub.publish(pub.to_messages(tables.lake(spark, folder), "shop-clicks-replay"), folder=target)
    return pub.decode_published(pub.read_published(spark, target))


def event_log_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lake events exported as tab-separated log lines into a text folder."""
    return pub.write_log_lines(tables.lake(spark, folder), new_folder(spark, "log-lines"))


# ---------------------------------------------------------------- lake upkeep


def lake_layout_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the lake nested by topic, partition and hour, then read it back."""
    target = new_folder(spark, "lake")
    lk.write_lake(tables.lake(spark, folder), target)
    return lk.read_lake(spark, target)


def lake_dedup_replays(spark: SparkSession, folder: str) -> DataFrame:
    """The lake without the second copies written by replayed micro-batches."""
    return lk.dedup_replays(tables.lake(spark, folder))


def lake_replayed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Micro-batch ranges the lake holds more than once, with the extra rows."""
    return lk.replayed_batches(tables.lake(spark, folder))


def recent_activity(spark: SparkSession, folder: str, as_of_s: int | None = None) -> DataFrame:
    """Lake rows of the six hours before ``as_of_s`` (default: end of the archived data)."""
    lake = tables.lake(spark, folder)
    as_of_s = tables.archive_as_of_s(lake) if as_of_s is None else as_of_s
    return act.recent(lake, as_of_s)


def resume_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and partition, the next offset a restarted stream reads."""
    return off.next_offsets(tables.lake(spark, folder))


def resume_from_lake(spark: SparkSession, folder: str) -> DataFrame:
    """The retained messages past the archived offsets of their partition."""
    return off.unread_messages(tables.messages(spark, folder), tables.lake(spark, folder))


def starting_offsets_spec(spark: SparkSession, folder: str) -> DataFrame:
    """The startingOffsets JSON of a new subscription, reporting partitions that lost data."""
    starts = off.starting_offsets(tables.messages(spark, folder), tables.lake(spark, folder)).persist()
    off.report_data_loss(starts)
    return off.starting_offsets_spec(starts)


def offset_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Offset runs the lake misses between its first and last archived offset per partition."""
    return off.coverage_gaps(tables.lake(spark, folder))


# ---------------------------------------------------------------- lookup lists


def load_product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines as product keys with brand and name."""
    return cat.load_product_catalog(tables.product_lines(spark, folder))


def load_referrers(spark: SparkSession, folder: str) -> DataFrame:
    """Referrer names, one per line."""
    return cat.load_referrers(tables.referrer_lines(spark, folder))


def catalog_distinct_products(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct catalog products with first line and line count."""
    return cat.distinct_products(load_product_catalog(spark, folder))


def unknown_products(spark: SparkSession, folder: str) -> DataFrame:
    """Lake products missing from the catalog, with their row counts."""
    return act.unknown_products(tables.lake(spark, folder), load_product_catalog(spark, folder))


# ---------------------------------------------------------------- hourly metrics


def activity_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Action counts per product and hour over the whole lake."""
    return act.activity_by_product(tables.lake(spark, folder))


def unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct visitors per product and hour over the whole lake."""
    return act.unique_visitors(tables.lake(spark, folder))


def views_per_purchase(spark: SparkSession, folder: str) -> DataFrame:
    """Page views per purchase per product and hour over the whole lake."""
    return act.views_per_purchase_by_product(tables.lake(spark, folder))


def activity_by_product_deduped(spark: SparkSession, folder: str) -> DataFrame:
    """Action counts per product and hour after dropping replayed rows."""
    return act.activity_by_product(lk.dedup_replays(tables.lake(spark, folder)))


def activity_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Action counts per brand and hour."""
    return act.activity_by_brand(tables.lake(spark, folder))


# ---------------------------------------------------------------- batch job


def batch_job(spark: SparkSession, folder: str, as_of_s: int | None = None,
              output: str | None = None, print_results: bool = True) -> DataFrame:
    """The batch job: six-hour lookback, counts and exact visitors, written by hour, printed."""
    lake = tables.lake(spark, folder)
    as_of_s = tables.archive_as_of_s(lake) if as_of_s is None else as_of_s
    output = output or new_folder(spark, "batch")
    return bj.run_batch_job(spark, lake, output, as_of_s, print_results)


def batch_job_approx_visitors(spark: SparkSession, folder: str, as_of_s: int | None = None) -> DataFrame:
    """The batch job with sketch-estimated visitors."""
    lake = tables.lake(spark, folder)
    as_of_s = tables.archive_as_of_s(lake) if as_of_s is None else as_of_s
    return bj.run_batch_job(spark, lake, new_folder(spark, "batch-approx"), as_of_s,
                            print_results=False, approximate_visitors=True)


def batch_job_rerun(spark: SparkSession, folder: str, as_of_s: int | None = None) -> DataFrame:
    """The batch job run twice with one cutoff into one folder; the folder holds one result."""
    lake = tables.lake(spark, folder)
    as_of_s = tables.archive_as_of_s(lake) if as_of_s is None else as_of_s
    output = new_folder(spark, "batch-rerun")
    bj.run_batch_job(spark, lake, output, as_of_s, print_results=False)
    return bj.run_batch_job(spark, lake, output, as_of_s, print_results=False)


def batch_output_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and hour, the batch-output row of the latest run."""
    return bo.latest_per_key(tables.batch_output(spark, folder))


def console_report(spark: SparkSession, folder: str) -> DataFrame:
    """Print action and visitor counts of the whole lake; returns them."""
    return bj.console_report(tables.lake(spark, folder))


# ---------------------------------------------------------------- visitor sketches


def visitor_sketch_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-estimated distinct visitors per product and hour."""
    return sk.visitor_estimates(tables.lake(spark, folder))


def visitor_sketch_daily_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Daily distinct-visitor estimates per product from merged hourly sketches."""
    return sk.daily_estimates(sk.visitor_sketches(tables.lake(spark, folder)))


def site_unique_visitors_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Site-wide hourly distinct-visitor estimates from merged product sketches."""
    return sk.site_hourly_estimates(sk.visitor_sketches(tables.lake(spark, folder)))


def visitor_sketch_store(spark: SparkSession, folder: str) -> DataFrame:
    """Store product-hour sketches by hour; returns the stored keys with their estimates."""
    target = new_folder(spark, "sketches")
    sk.write_sketch_store(sk.visitor_sketches(tables.lake(spark, folder)), target)
    stored = spark.read.schema("product STRING, sketch BINARY, timestamp_hour BIGINT").parquet(target)
    return sk.estimate(stored.select("product", "timestamp_hour", "sketch"))


# ---------------------------------------------------------------- stream semantics


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    return rp.stream_events(tables.messages(spark, folder))


def stream_increments(spark: SparkSession, folder: str) -> DataFrame:
    """Counts each 4-second micro-batch adds per product and hour."""
    return rp.increments(_stream(spark, folder))


def stream_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Final running counts and views per purchase of the stream."""
    return rp.running_counts(_stream(spark, folder)).select(*rp.RUNNING_COLUMNS)


def stream_unique_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Final running visitor estimates of the stream."""
    return sk.visitor_estimates(_stream(spark, folder))


def stream_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Every live key's running counts after the last batch, with its last update batch."""
    return rp.state_snapshot(_stream(spark, folder))


def stream_sliding_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts of keys updated in the 28-second window ending with the last batch."""
    msgs = tables.messages(spark, folder)
    return rp.sliding_latest(rp.stream_events(msgs), rp.final_slot(msgs))


def stream_late_data_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Final running counts with a 120-minute watermark dropping late events."""
    return rp.watermarked_counts(_stream(spark, folder))


def stream_dropped_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the 120-minute watermark drops, with the watermark they missed."""
    return rp.dropped_late_rows(_stream(spark, folder))


def stream_hourly_append_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Product-hours emitted once after the watermark passed the hour's end."""
    return rp.hourly_append(_stream(spark, folder))


def stream_idle_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts whose keys expire after 120 idle minutes of processing time."""
    msgs = tables.messages(spark, folder)
    return rp.idle_expiry_counts(rp.stream_events(msgs), rp.final_slot(msgs))


def stream_visitors_idle_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Running visitor estimates whose keys expire after 120 idle minutes."""
    msgs = tables.messages(spark, folder)
    return rp.idle_expiry_visitors(rp.stream_events(msgs), rp.final_slot(msgs))


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per event hour: how late its messages arrived (percentiles, maximum, share past the
    120-minute watermark), to choose the watermark delay."""
    return rp.late_arrival_profile(tables.messages(spark, folder))


def speed_batch_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Keys where the stream's final counts and a lake recount differ."""
    stream_counts = rp.running_counts(_stream(spark, folder))
    lake_counts = act.activity_by_product(tables.lake(spark, folder))
    return rp.reconcile(stream_counts, lake_counts)


# ---------------------------------------------------------------- live streams


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The folder's retained topic copy consumed as a stream (Kafka columns).

    Copies of a message are removed first, into a folder of its own, so the table may be one file
    or many and no message depends on the order in which they are read.
    """
    copy = new_folder(spark, "topic-copy")
    tp.one_per_offset(tables.messages(spark, folder)).write.parquet(copy)
    return tp.subscribe(tp.read_topic_files_stream(spark, copy, "*.parquet"))


def _resumed_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The topic as a stream that a new query begins at the lake's archived offsets.

    The offsets are read once, so a restart does not depend on what was archived meanwhile.
    """
    copy, messages = new_folder(spark, "topic-copy"), tables.messages(spark, folder)
    cpy.write_topic_copy(messages, copy)
    starts = off.starting_offsets(messages, tables.lake(spark, folder))
    return cpy.read_topic_copy(spark, copy, off.spec_for_kafka(starts), fail_on_data_loss=False)


def _run_to_end(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _archive(spark: SparkSession, source: DataFrame, trigger: str | None) -> tuple[str, str]:
    root = new_folder(spark, "archive")
    lake_path, quarantine = f"{root}/lake", f"{root}/quarantine"
    _run_to_end(sj.archive_stream(source, lake_path, quarantine, f"{root}/checkpoint", trigger))
    return lake_path, quarantine


def stream_to_lake(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the whole retained topic into a new lake as a stream that stops when caught up,
    then scan the lake folder."""
    lake_path, _ = _archive(spark, _topic_stream(spark, folder), "availableNow")
    return lk.read_lake(spark, lake_path)


def stream_archive_job(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the topic from the lake's archived offsets onward; returns the appended rows."""
    source = _resumed_topic(spark, folder)
    lake_path, _ = _archive(spark, source, "availableNow")
    return lk.read_lake(spark, lake_path)


def lake_recover_without_checkpoint(spark: SparkSession, folder: str) -> DataFrame:
    """After losing the archive's checkpoint: resume from the lake's offsets into a new folder
    with a new checkpoint, and read the old lake and the new folder together."""
    old = tables.lake(spark, folder)
    source = _resumed_topic(spark, folder)
    lake_path, _ = _archive(spark, source, "availableNow")
    return old.unionByName(lk.read_lake(spark, lake_path))


def _serve(spark: SparkSession, events: DataFrame, views: dict, trigger: str | None) -> str:
    root = new_folder(spark, "served")
    _run_to_end(sj.serve_hourly(sj.running_activity_and_sketches(events), f"{root}/tables", views,
                                f"{root}/checkpoint", trigger))
    return root


def streaming_job(spark: SparkSession, folder: str, trigger: str | None = "availableNow") -> DataFrame:
    """The streaming job: resume after the lake's offsets, archive and quarantine, and serve
    running counts, views per purchase and estimated visitors per product and hour.

    The served tables are hour-partitioned catalog tables refreshed every micro-batch (only the
    hours a batch touched are rewritten). Returns the combined table, read from a session other
    than the streaming one.
    """
    source = _resumed_topic(spark, folder)
    root = new_folder(spark, "streaming-job")
    queries = sjob.start_streaming_job(source, f"{root}/lake", f"{root}/quarantine", f"{root}/tables",
                                       f"{root}/checkpoints", trigger)
    _run_to_end(*queries)
    return sj.read_served(spark.newSession(), "product_hour_metrics")


def live_streaming_run(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming job on its 4-second trigger until it has caught up: per partition, what it read,
    skipped, quarantined, archived and found lost."""
    messages, root = tables.messages(spark, folder), new_folder(spark, "live-run")
    cpy.write_topic_copy(messages, f"{root}/topic")
    starts = materialize(off.starting_offsets(messages, tables.lake(spark, folder)))
    return sjob.run_until_caught_up(spark, f"{root}/topic", starts, root)


def stream_live_views(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts served as a named table every micro-batch, read from another session."""
    events = sj.event_stream(_topic_stream(spark, folder))
    _serve(spark, events, {"activity_by_product": sj.activity_view}, "availableNow")
    return sj.read_served(spark.newSession(), "activity_by_product")


def stream_visitors_live_view(spark: SparkSession, folder: str) -> DataFrame:
    """Running visitor estimates served as a named table, read from another session."""
    events = sj.event_stream(_topic_stream(spark, folder))
    _serve(spark, events, {"visitors_by_product": sj.visitors_view}, "availableNow")
    return sj.read_served(spark.newSession(), "visitors_by_product")


def served_view_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Running counts and visitor estimates served by hour; an hour leaves the table and the state once
    the 120-minute watermark has passed it. Returns the table after the last batch."""
    root = new_folder(spark, "served")
    events = sj.event_stream(_topic_stream(spark, folder))
    _run_to_end(sj.serve_hourly(sj.expiring_metrics(events), f"{root}/tables", {"recent_product_hours": sj.metrics_view},
                                f"{root}/checkpoint", "availableNow", expire_after_ms=rp.WATERMARK_DELAY_MS))
    return sj.read_served(spark.newSession(), "recent_product_hours")


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Products left in visitors' carts for 120 minutes, served every micro-batch, to send reminders."""
    root = new_folder(spark, "carts")
    sink = carts.AbandonedCarts(f"{root}/table", "abandoned_carts")
    _run_to_end(sj.update_stream(sj.event_stream(_topic_stream(spark, folder)), sink, f"{root}/checkpoint", "availableNow"))
    return spark.newSession().table("abandoned_carts")


def visitor_sketch_table_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each micro-batch's visitor sketches into a stored, hour-partitioned sketch table;
    returns its keys with estimates, last-seen times and the batch that last changed them."""
    root = new_folder(spark, "sketch-table")
    table = sj.SketchTable(f"{root}/table")
    events = sj.event_stream(_topic_stream(spark, folder))
    _run_to_end(sj.sketch_table_stream(events, table, f"{root}/checkpoint", "availableNow"))
    stored = table.read(spark)
    return stored.select("product", "timestamp_hour", F.hll_sketch_estimate("sketch").alias("unique_visitors"),
                         "last_seen", "version")


# ---------------------------------------------------------------- shoppers, and both layers at once


def underexposed_products(spark: SparkSession, folder: str) -> DataFrame:
    """Each hour's sold products by page views per purchase, to find those that deserve a better place."""
    return sql_views.underexposed_products_sql(tables.lake(spark, folder))


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors per product who viewed it, then put it in the cart, then bought it."""
    return shoppers.purchase_funnel(tables.lake(spark, folder))


def purchase_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases per product and the outside referrer that last brought their visitor."""
    return shoppers.purchase_attribution(tables.lake(spark, folder))


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each visitor's sessions: how they began, how long they lasted and what was bought."""
    return sessions.visitor_sessions(tables.lake(spark, folder))


def related_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products viewed by the same visitors, for suggestions on a product's page."""
    return sessions.related_products(tables.lake(spark, folder))


def visitor_data_export(spark: SparkSession, folder: str, visitors: tuple[str, ...] = ("Visitor-7", "Visitor-104")) -> DataFrame:
    """Every event that the lake and the topic hold on a few visitors who ask for their data."""
    lake, target = tables.lake(spark, folder), new_folder(spark, "visitor-store")
    store.write_visitor_store(lake, target)
    return store.visitor_events(spark, target, lake, tables.messages(spark, folder), visitors)


def lake_reprocess(spark: SparkSession, folder: str) -> DataFrame:
    """The lake after the retained topic was decoded again and took the place of the rows archived from it."""
    root = new_folder(spark, "reprocessed")
    view = "reprocessed_lake_" + root[-32:]
    return reprocess.reprocess_lake(spark, tables.messages(spark, folder), tables.table_path(folder, "activity_lake"),
                                    tables.lake(spark, folder), root, view)


def merged_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Actions and estimated visitors over the lake and the messages it does not hold yet."""
    columns = ["product", "timestamp_hour", "action", "visitor"]
    lake = tables.lake(spark, folder)
    fresh = tp.with_hour(tp.good_events(off.unread_messages(tables.messages(spark, folder), lake)))
    return sk.activity_and_estimates(lk.dedup_replays(lake).select(columns).unionByName(fresh.select(columns)))


# ---------------------------------------------------------------- stored summaries, payloads over time


def exact_visitor_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct visitors per hour and day, for products and the site, from stored hourly bitmaps."""
    lake, root = tables.lake(spark, folder), new_folder(spark, "visitor-bitmaps")
    vis.number_visitors(lake).write.parquet(f"{root}/numbers")
    vis.visitor_bitmaps(lake, spark.read.parquet(f"{root}/numbers")).write.parquet(f"{root}/hours")
    return vis.exact_visitors(spark.read.parquet(f"{root}/hours"))


def returning_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated visitors of a product on one day who come back to it on a later one."""
    target = new_folder(spark, "daily-visitors")
    vis.daily_summaries(tables.lake(spark, folder)).write.parquet(target)
    return vis.returning_visitors(spark.read.parquet(target))


def payload_field_drift(spark: SparkSession, folder: str) -> DataFrame:
    """The fields and JSON types of each day's payloads, to notice when producers change them."""
    return payload_fields(read_topic_messages(spark, folder))


def activity_day_over_day(spark: SparkSession, folder: str, from_ms: int | None = None, until_ms: int | None = None) -> DataFrame:
    """Hourly activity beside that of the day before, by default for all hours of the lake."""
    lake = tables.lake(spark, folder)
    first, last = lake.select(F.min("timestamp_hour"), F.max("timestamp_hour")).first()
    return activity_day_over_day_sql(lake, (first or 0) if from_ms is None else from_ms, (last or 0) + 1 if until_ms is None else until_ms)
