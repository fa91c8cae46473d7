"""Live Structured Streaming queries fed one file per micro-batch agree with the replays."""

import os

from pyspark.sql import functions as F

from clickpulse.schemas import KAFKA_MESSAGE
from clickpulse.sources import lake as lk
from clickpulse.sources import topic as tp
from clickpulse.streaming import jobs as sj
from clickpulse.streaming import replay as rp

from .conftest import rows_of
from .fixtures import H0, edge_batches, edge_messages, event_payload, message_row, write_batch_files

H = 3_600_000


def arrival():
    """Replays idle time by the arrival of messages instead of the time they are processed."""
    return F.timestamp_millis(F.col("slot") * sj.SLOT_MS)


def _source(spark, folder):
    return tp.read_topic_files_stream(spark, folder, "*.parquet", max_files_per_trigger=1)


def test_served_counts_and_visitors_equal_replay(spark, scratch):
    src = f"{scratch}/topic"
    write_batch_files(src, edge_batches())
    events = sj.event_stream(_source(spark, src))
    served = sj.ServedTable(f"{scratch}/served", {"live_counts": sj.activity_view,
                                                  "live_visitors": sj.visitors_view})
    q = sj.serve_stream(sj.running_activity_and_sketches(events), served, f"{scratch}/ck", "availableNow")
    assert q.awaitTermination(300)
    other = spark.newSession()
    replay_events = rp.stream_events(edge_messages(spark))
    expected = rp.running_counts(replay_events).select(*rp.RUNNING_COLUMNS)
    assert rows_of(sj.read_served(other, "live_counts")) == rows_of(expected)
    visitors = {(r.product, r.timestamp_hour): r.unique_visitors
                for r in sj.read_served(other, "live_visitors").collect()}
    assert visitors == {("A", H0): 4, ("A", H0 + H): 1, ("A", H0 + 5 * H): 2, ("B", H0): 0, ("C", H0): 1}
    # Every micro-batch published a version; only the newest two are kept.
    assert len(os.listdir(f"{scratch}/served/live_counts")) == 2


def test_archive_is_exactly_once_across_restart(spark, scratch):
    src, lake, quarantine, ck = (f"{scratch}/{n}" for n in ("topic", "lake", "quarantine", "ck"))
    batches = edge_batches()
    # Made-up bad payload for the test: a cut-off JSON object in the last batch.
    batches[-1] = batches[-1] + [message_row(4, 1, 5, b'{"adjustedTimestamp": 12')]
    write_batch_files(src, batches[:2])
    q = sj.archive_stream(_source(spark, src), lake, quarantine, ck, "availableNow")
    assert q.awaitTermination(300)
    write_batch_files(src, batches[2:])
    q = sj.archive_stream(_source(spark, src), lake, quarantine, ck, "availableNow")
    assert q.awaitTermination(300)
    rows = lk.read_lake(spark, lake).collect()
    assert sorted((r.kafkaPartition, r.fromOffset, r.untilOffset, r.adjustedTimestamp) for r in rows) == sorted([
        (0, 97, 99, H0), (0, 97, 99, H0 + 1000), (1, 0, 2, H0 + 3599999), (1, 0, 2, H0 + 3600000),
        (0, 99, 102, H0 + 2000), (0, 99, 102, H0 + 3000), (1, 2, 4, H0 + 4000), (1, 2, 4, H0 + 5000),
        (0, 102, 103, H0 + 18000000), (0, 103, 104, H0 + 18001000), (1, 4, 6, H0 + 6000)])
    bad = spark.read.parquet(quarantine).collect()
    assert [(r.partition, r.offset) for r in bad] == [(1, 5)]
    # A replayed micro-batch finds its commit mark and writes nothing.
    writer = sj.ArchiveWriter(lake, quarantine, f"{ck}/archive-commits")
    writer(spark.createDataFrame(batches[0], KAFKA_MESSAGE), 0)
    assert lk.read_lake(spark, lake).count() == 11
    # Partition folders nest topic / kafkaPartition / timestamp_hour.
    assert os.path.isdir(f"{lake}/topic=shop-clicks/kafkaPartition=0/timestamp_hour={H0}")


def test_resume_after_lake_reads_only_new_offsets(spark, scratch):
    src = f"{scratch}/topic"
    write_batch_files(src, edge_batches())
    archived = spark.createDataFrame([("shop-clicks", 0, 99, 102)],
                                     "topic STRING, kafkaPartition INT, fromOffset BIGINT, untilOffset BIGINT")
    lake = archived.select("topic", "kafkaPartition", "fromOffset", "untilOffset")
    resumed = sj.resume_after_lake(_source(spark, src), lake)
    q = resumed.writeStream.format("memory").queryName("resumed").trigger(availableNow=True).start()
    assert q.awaitTermination(300)
    got = sorted((r.partition, r.offset) for r in spark.table("resumed").collect())
    assert got == [(0, 102), (0, 103), (1, 0), (1, 1), (1, 2), (1, 3), (1, 4)]


def test_watermark_stream_drops_late_rows(spark, scratch):
    src = f"{scratch}/topic"
    write_batch_files(src, edge_batches())
    events = sj.event_stream(_source(spark, src))
    seen = []
    q = (sj.watermarked_counts(events).writeStream.outputMode("update")
         .foreachBatch(lambda df, bid: seen.extend((bid, tuple(r)) for r in df.collect()))
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    assert q.awaitTermination(300)
    latest = {}
    for bid, row in sorted(seen, key=lambda t: t[0]):
        latest[(row[0], row[1])] = row[2:]
    assert latest[("A", H0)] == (2, 0, 3, 1)


def test_idle_expiry_stream_matches_replay(spark, scratch):
    src = f"{scratch}/topic"
    pay = lambda a, p: event_payload(H0, a, "v", p)
    plan = [(0, [("purchase", "A"), ("page_view", "B")]), (1, [("page_view", "A")]),
            (2000, [("page_view", "A"), ("page_view", "A")]), (2001, [("purchase", "A")])]
    batches, offset = [], 0
    for slot_no, items in plan:
        rows = []
        for action, product in items:
            rows.append(message_row(slot_no, 0, offset, pay(action, product)))
            offset += 1
        batches.append(rows)
    write_batch_files(src, batches)
    events = sj.event_stream(_source(spark, src))
    sink = sj.LatestPerKey(f"{scratch}/served", "idle_counts", ["product", "timestamp_hour"])
    q = sj.update_stream(sj.idle_expiry_counts(events, clock=arrival()), sink, f"{scratch}/ck", "availableNow")
    assert q.awaitTermination(300)
    live = sj.read_served(spark, "idle_counts").select(
        "product", "timestamp_hour", "purchase_count", "add_to_cart_count", "page_view_count")
    msgs = spark.createDataFrame([r for b in batches for r in b], KAFKA_MESSAGE)
    expected = rp.idle_expiry_counts(rp.stream_events(msgs), rp.final_slot(msgs)).drop("views_per_purchase")
    assert rows_of(live) == rows_of(expected) == [("A", H0, 1, 0, 2)]


def test_sketch_table_merges_each_batch_once(spark, scratch):
    src = f"{scratch}/topic"
    write_batch_files(src, edge_batches())
    table = sj.SketchTable(f"{scratch}/table")
    events = sj.event_stream(_source(spark, src))
    q = sj.sketch_table_stream(events, table, f"{scratch}/ck", "availableNow")
    assert q.awaitTermination(300)
    last = q.lastProgress["batchId"]

    def snapshot():
        return {(r.product, r.timestamp_hour): (r.est, r.last_seen, r.version)
                for r in table.read(spark).select("*", F.hll_sketch_estimate("sketch").alias("est")).collect()}

    got = snapshot()
    assert {k: v[0] for k, v in got.items()} == {
        ("A", H0): 4, ("A", H0 + H): 1, ("A", H0 + 5 * H): 2, ("B", H0): 0, ("C", H0): 1}
    assert got[("A", H0)][2] == 4 and got[("A", H0 + 5 * H)][2] == 3 and got[("B", H0)][2] == 1
    # Running the last batch again (a retry after it had committed) changes nothing.
    table(rp.stream_events(edge_messages(spark)).where(F.col("offset") == 4), last)
    assert snapshot() == got
    # Only the hours a batch touched are rewritten: one folder per hour with data.
    assert sorted(os.listdir(f"{scratch}/table"))[:3] == [
        f"timestamp_hour={H0}", f"timestamp_hour={H0 + H}", f"timestamp_hour={H0 + 5 * H}"]


def test_live_sliding_latest_matches_replay(spark, scratch):
    src = f"{scratch}/topic"
    batches = edge_batches()
    write_batch_files(src, batches)
    events = sj.event_stream(_source(spark, src))
    sink = sj.SlidingLatest(f"{scratch}/served", "sliding_counts")
    q = sj.update_stream(sj.running_counts(events), sink, f"{scratch}/ck", "availableNow")
    assert q.awaitTermination(300)
    live = sj.read_served(spark, "sliding_counts").select(*rp.RUNNING_COLUMNS[:5])
    msgs = edge_messages(spark)
    expected = rp.sliding_latest(rp.stream_events(msgs), rp.final_slot(msgs)).select(*rp.RUNNING_COLUMNS[:5])
    assert rows_of(live) == rows_of(expected)


def test_live_sliding_latest_drops_keys_outside_the_window(spark, scratch):
    src = f"{scratch}/topic"
    plan = [(0, [("purchase", "A"), ("page_view", "C")]), (10, [("page_view", "B")]),
            (12, [("page_view", "A"), ("page_view", "A")])]
    batches, offset = [], 0
    for slot_no, items in plan:
        rows = []
        for action, product in items:
            rows.append(message_row(slot_no, 0, offset, event_payload(H0, action, "v", product)))
            offset += 1
        batches.append(rows)
    write_batch_files(src, batches)
    events = sj.event_stream(_source(spark, src))
    sink = sj.SlidingLatest(f"{scratch}/served", "sliding_window_counts")
    q = sj.update_stream(sj.running_counts(events), sink, f"{scratch}/ck", "availableNow")
    assert q.awaitTermination(300)
    live = sj.read_served(spark, "sliding_window_counts").select(*rp.RUNNING_COLUMNS[:5])
    msgs = spark.createDataFrame([r for b in batches for r in b], KAFKA_MESSAGE)
    expected = rp.sliding_latest(rp.stream_events(msgs), rp.final_slot(msgs)).select(*rp.RUNNING_COLUMNS[:5])
    assert rows_of(live) == rows_of(expected) == [("A", H0, 1, 0, 2), ("B", H0, 0, 0, 1)]


def test_hourly_served_table_updates_only_touched_hours(spark, scratch):
    src = f"{scratch}/topic"
    write_batch_files(src, edge_batches())
    events = sj.event_stream(_source(spark, src))
    q = sj.serve_hourly(sj.running_activity_and_sketches(events), f"{scratch}/tables",
                        {"hourly_counts": sj.activity_view, "hourly_visitors": sj.visitors_view},
                        f"{scratch}/ck", "availableNow")
    assert q.awaitTermination(300)
    other = spark.newSession()
    expected = rp.running_counts(rp.stream_events(edge_messages(spark))).select(*rp.RUNNING_COLUMNS)
    assert rows_of(sj.read_served(other, "hourly_counts")) == rows_of(expected)
    visitors = {(r.product, r.timestamp_hour): r.unique_visitors
                for r in sj.read_served(other, "hourly_visitors").collect()}
    assert visitors == {("A", H0): 4, ("A", H0 + H): 1, ("A", H0 + 5 * H): 2, ("B", H0): 0, ("C", H0): 1}
    # All edge messages come in one batch or several; each hour is served from the last batch that touched it.
    hours = spark.read.parquet(f"{scratch}/tables/hourly_counts/hours").select("timestamp_hour").distinct()
    assert sorted(r[0] for r in hours.collect()) == [H0, H0 + H, H0 + 5 * H]
    assert len(os.listdir(f"{scratch}/tables/hourly_counts/hours/batch=0")) >= 2


def test_a_served_batch_is_aggregated_once(spark, scratch):
    src = f"{scratch}/topic"
    # Each batch updates both products of an hour; from the second one on, that hour is already served.
    write_batch_files(src, [[message_row(n, 0, 2 * n + i, event_payload(H0, "page_view", f"v{n}", product))
                             for i, product in enumerate([None, "A"])] for n in range(3)])
    q = sj.serve_hourly(sj.running_activity_and_sketches(sj.event_stream(_source(spark, src))), f"{scratch}/tables",
                        {"once_counts": sj.activity_view}, f"{scratch}/ck", "availableNow")
    assert q.awaitTermination(300)
    served = sj.read_served(spark, "once_counts").select("product", "page_view_count").collect()
    assert {tuple(r) for r in served} == {(None, 3), ("A", 3)} and len(served) == 2
    assert [p.stateOperators[0].numRowsUpdated for p in q.recentProgress if p.numInputRows] == [2, 2, 2]


def test_sliding_window_stores_only_what_each_batch_updates(spark, scratch):
    schema = "product string, timestamp_hour bigint, page_view_count bigint, last_slot bigint"
    batches = [[("A", H0, 1, 10), (None, H0, 1, 10)], [("B", H0, 1, 12)], [], [("B", H0, 2, 16)], [("C", H0, 1, 3)], [("A", H0, 2, 17)], [("C", H0, 2, 40)], [("D", H0, 1, 41)]]
    shown = []
    for n, rows in enumerate(batches):
        if n in (0, 3):  # a restart
            sink = sj.SlidingLatest(f"{scratch}/served", "pane_counts")
        for _ in range(1 + n % 2):  # a retried batch
            sink(spark.createDataFrame(rows, schema), n)
        shown.append({(r["product"], r.page_view_count) for r in sj.read_served(spark, "pane_counts").collect()})
        assert spark.read.parquet(f"{scratch}/served/pane_counts/panes/batch={n}").count() == len(rows)
    first = {("A", 1), (None, 1)}
    assert shown == [first, first | {("B", 1)}, first | {("B", 1)}, first | {("B", 2)}, first | {("B", 2)}, {("A", 2), ("B", 2)}, {("C", 2)}, {("C", 2), ("D", 1)}]
    kept = {int(f.split("=")[1]) for f in os.listdir(f"{scratch}/served/pane_counts/panes")}
    assert {6, 7} <= kept and not kept & {3, 4, 5}  # folders of the first run are not this one's to remove


def test_sketch_table_idle_expiry_matches_replay(spark, scratch):
    src = f"{scratch}/topic"
    plan = [(0, [("v1", "A"), ("v2", "A"), ("v3", "B")]), (1, [("v4", "A")]),
            (2000, [("v5", "A"), ("v5", "A")]), (2001, [("v6", "A")])]
    batches, offset = [], 0
    for slot_no, items in plan:
        rows = []
        for visitor, product in items:
            rows.append(message_row(slot_no, 0, offset, event_payload(H0, "page_view", visitor, product)))
            offset += 1
        batches.append(rows)
    write_batch_files(src, batches)
    table = sj.SketchTable(f"{scratch}/table", idle_ms=sj.IDLE_TIMEOUT_MS)
    q = sj.sketch_table_stream(sj.event_stream(_source(spark, src)), table, f"{scratch}/ck", "availableNow")
    assert q.awaitTermination(300)
    final_start = 2001 * 4000 + (H0 // 4000) * 4000
    live = (table.read(spark).where(F.col("last_seen") >= F.lit(final_start - sj.IDLE_TIMEOUT_MS))
            .select("product", "timestamp_hour", F.hll_sketch_estimate("sketch").alias("unique_visitors")))
    msgs = spark.createDataFrame([r for b in batches for r in b], KAFKA_MESSAGE)
    expected = rp.idle_expiry_visitors(rp.stream_events(msgs), rp.final_slot(msgs))
    assert rows_of(live) == rows_of(expected) == [("A", H0, 2)]


def test_append_mode_emits_each_closed_hour_once(spark, scratch):
    src = f"{scratch}/topic"
    write_batch_files(src, edge_batches())
    events = sj.event_stream(_source(spark, src))
    q = sj.append_stream(sj.watermarked_counts(events), f"{scratch}/out", f"{scratch}/ck", "availableNow")
    assert q.awaitTermination(300)
    emitted = spark.read.parquet(f"{scratch}/out").select(*rp.RUNNING_COLUMNS)
    expected = rp.hourly_append(rp.stream_events(edge_messages(spark)))
    assert rows_of(emitted) == rows_of(expected)
    assert {(r.product, r.timestamp_hour) for r in emitted.collect()} == {("A", H0), ("A", H0 + H), ("B", H0), ("C", H0)}


def test_state_snapshot_read_from_checkpoint(spark, scratch):
    src = f"{scratch}/topic"
    write_batch_files(src, edge_batches())
    events = sj.event_stream(_source(spark, src))
    q = (sj.running_counts(events).writeStream.outputMode("update")
         .foreachBatch(lambda df, bid: df.write.format("noop").mode("overwrite").save())
         .option("checkpointLocation", f"{scratch}/ck").trigger(availableNow=True).start())
    assert q.awaitTermination(300)
    expected = rp.state_snapshot(rp.stream_events(edge_messages(spark)))
    assert rows_of(sj.counts_state_snapshot(spark, f"{scratch}/ck")) == rows_of(expected)


def test_idle_expiry_sink_survives_restart(spark, scratch):
    src = f"{scratch}/topic"
    pay = lambda a, p: event_payload(H0, a, "v", p)
    plan = [(0, [("purchase", "A"), ("page_view", "B")]), (1, [("page_view", "A")]),
            (3, [("page_view", "C")]), (4, [("purchase", "C")])]
    batches, offset = [], 0
    for slot_no, items in plan:
        rows = []
        for action, product in items:
            rows.append(message_row(slot_no, 0, offset, pay(action, product)))
            offset += 1
        batches.append(rows)

    def run():
        events = sj.event_stream(_source(spark, src))
        sink = sj.LatestPerKey(f"{scratch}/served", "restart_idle_counts", ["product", "timestamp_hour"])
        q = sj.update_stream(sj.idle_expiry_counts(events, clock=arrival()), sink, f"{scratch}/ck", "availableNow")
        assert q.awaitTermination(300)

    write_batch_files(src, batches[:2])
    run()
    write_batch_files(src, batches[2:])
    run()
    live = sj.read_served(spark, "restart_idle_counts").select(
        "product", "timestamp_hour", "purchase_count", "add_to_cart_count", "page_view_count")
    assert rows_of(live) == [("A", H0, 1, 0, 1), ("B", H0, 0, 0, 1), ("C", H0, 1, 0, 1)]


def test_idle_expiry_loses_no_row_of_a_lagging_partition(spark, scratch):
    src = f"{scratch}/topic"
    view = lambda batch, partition, offset, product: message_row(batch, partition, offset, event_payload(H0, "page_view", "v", product))
    hour = 900  # micro-batches
    times = iter([None, 3_000_000_000_000, 3_000_000_000_000 + sj.IDLE_TIMEOUT_MS - 1000, 3_000_000_000_000 + 2 * sj.IDLE_TIMEOUT_MS - 1500])

    def run(rows):
        write_batch_files(src, [rows])
        at = next(times)
        sink = sj.LatestPerKey(f"{scratch}/served", "lagging_idle_counts", ["product", "timestamp_hour"])
        counts = sj.idle_expiry_counts(sj.event_stream(_source(spark, src)), clock=at and F.timestamp_millis(F.lit(at)))
        q = sj.update_stream(counts, sink, f"{scratch}/ck", "availableNow")
        assert q.awaitTermination(120)
        return {r["product"]: r.page_view_count for r in sj.read_served(spark, "lagging_idle_counts").collect()}

    assert run([view(9 * hour, 0, 0, "A"), view(9 * hour, 0, 1, "B")]) == {"A": 1, "B": 1}
    # Partition 1 is nine hours behind. By then both keys have been idle for long.
    assert run([view(0, 1, 0, "A"), view(1, 1, 1, "C")]) == {"A": 1, "C": 1}
    assert run([view(2, 1, 2, "A")]) == {"A": 2, "C": 1}
    assert run([view(3, 1, 3, "A")]) == {"A": 3}


def test_rocksdb_state_store_gives_the_same_counts(spark, scratch):
    from clickpulse import settings
    src = f"{scratch}/topic"
    write_batch_files(src, edge_batches())
    session = spark.newSession()
    settings.apply_streaming_settings(session, state_partitions=4)
    events = sj.event_stream(tp.read_topic_files_stream(session, src, "*.parquet", max_files_per_trigger=1))
    served = sj.ServedTable(f"{scratch}/served", {"rocksdb_counts": sj.activity_view})
    q = sj.serve_stream(sj.running_activity_and_sketches(events), served, f"{scratch}/ck", "availableNow")
    assert q.awaitTermination(300)
    expected = rp.running_counts(rp.stream_events(edge_messages(spark))).select(*rp.RUNNING_COLUMNS)
    assert rows_of(sj.read_served(spark, "rocksdb_counts")) == rows_of(expected)


def test_shuffle_partitions_follow_input_size():
    from clickpulse import settings
    assert settings.shuffle_partitions_for(0, 8) == 16
    assert settings.shuffle_partitions_for(100 * 2**40, 8000) == 819200
