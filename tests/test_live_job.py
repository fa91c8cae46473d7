"""The live job over a stored topic copy, and served hours that survive a crash. All messages are made up."""

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from clickpulse.operators.offsets import starting_offsets
from clickpulse.plans import streaming_job as sjob
from clickpulse.schemas import KAFKA_MESSAGE
from clickpulse.sources import topic_copy
from clickpulse.sources.topic_copy import read_topic_copy, write_topic_copy
from clickpulse.streaming import jobs as sj

from .conftest import rows_of
from .fixtures import H0, event_payload, lake_frame, message_row

H = 3_600_000


def messages(spark, offsets, partition=0, product="A"):
    rows = [message_row(o, partition, o, None if o % 5 == 3 else b"not json" if o % 5 == 4 else event_payload(H0 + o * H // 4, "purchase", f"v{o}", product))
            for o in offsets]
    return spark.createDataFrame(rows, KAFKA_MESSAGE)


def read_all(stream, folder, trigger):
    sizes = []
    rows = []

    def keep(batch, _):
        found = sorted((r.partition, r.offset) for r in batch.collect())
        rows.extend(found)
        sizes.append(len(found))

    query = stream.writeStream.foreachBatch(keep).option("checkpointLocation", folder).trigger(**trigger).start()
    try:
        query.awaitTermination() if "availableNow" in trigger else query.processAllAvailable()
    finally:
        query.stop()
    return rows, [s for s in sizes if s]


def test_a_topic_copy_is_read_from_any_offset_in_bounded_batches(spark, scratch):
    copy, checkpoint = f"{scratch}/topic", f"{scratch}/checkpoint"
    both = messages(spark, range(10, 20)).unionAll(messages(spark, range(3), partition=1))
    write_topic_copy(both.unionAll(both), copy)
    starts = json.dumps({"shop-clicks": {"0": 14, "1": -2}})
    live = {"processingTime": "0 seconds"}
    rows, sizes = read_all(read_topic_copy(spark, copy, starts, 4), checkpoint, live)
    assert sorted(rows) == [(0, o) for o in range(14, 20)] + [(1, o) for o in range(3)] and sizes == [7, 2]
    write_topic_copy(messages(spark, range(20, 30)), copy)
    rows, sizes = read_all(read_topic_copy(spark, copy, starts, 4, checkpoint=checkpoint), checkpoint, live)
    assert rows == [(0, o) for o in range(20, 30)] and sizes == [4, 4, 2]


def test_a_topic_copy_is_decoded_in_small_pieces(spark, scratch):
    write_topic_copy(messages(spark, range(25_000)), f"{scratch}/topic")
    reader = topic_copy.TopicCopyReader({"path": f"{scratch}/topic"})
    ranges = reader.partitions({"0": 0}, {"0": 25_000})
    sizes = [batch.num_rows for r in ranges for batch in reader.read(r)]
    assert sum(sizes) == 25_000 and max(sizes) <= 10_000


def test_removed_offsets_stop_the_stream_unless_told_otherwise(spark, scratch):
    write_topic_copy(messages(spark, range(10, 14)), f"{scratch}/topic")
    starts = json.dumps({"shop-clicks": {"0": 5}})
    once = {"availableNow": True}
    with pytest.raises(Exception, match="no longer there"):
        read_all(read_topic_copy(spark, f"{scratch}/topic", starts), f"{scratch}/a", once)
    rows, _ = read_all(read_topic_copy(spark, f"{scratch}/topic", starts, fail_on_data_loss=False), f"{scratch}/b", once)
    assert rows == [(0, o) for o in range(10, 14)]


def test_a_restart_after_the_archive_ran_ahead_serves_every_message(spark, scratch):
    copy, root = f"{scratch}/topic", f"{scratch}/job"
    lake = lake_frame(spark, [{"topic": "shop-clicks", "kafkaPartition": 0, "fromOffset": 0, "untilOffset": 4, "timestamp_hour": 0, "adjustedTimestamp": 0}])
    write_topic_copy(messages(spark, range(6, 12)), copy)  # offsets 4 and 5 were lost
    starts = starting_offsets(messages(spark, range(6, 30)), lake)
    report = sjob.run_until_caught_up(spark, copy, starts, root, "0 seconds")
    assert rows_of(report) == [(0, 4, 12, 6, 1, 1, 4, 2)]
    write_topic_copy(messages(spark, range(12, 25)), copy)
    ahead = read_topic_copy(spark, copy, fail_on_data_loss=False)
    sj.archive_stream(ahead, f"{root}/lake", f"{root}/quarantine", f"{root}/checkpoints/archive", "availableNow",
                      dedupe_copies=False, outcomes_path=f"{root}/outcomes").awaitTermination()
    report = sjob.run_until_caught_up(spark, copy, starts, root, "0 seconds")
    good = [o for o in range(6, 25) if o % 5 < 3]
    assert rows_of(report) == [(0, 4, 25, 19, 4, 4, len(good), 2)]
    served = sj.read_served(spark.newSession(), "product_hour_metrics")
    assert served.agg(F.sum("purchase_count")).first()[0] == len(good)
    assert spark.read.parquet(f"{root}/lake").count() == len(good)


def state(spark, rows):
    return spark.createDataFrame(rows, "product string, timestamp_hour bigint, purchase_count bigint, newest bigint")


def shape(df):
    return df.select("product", "timestamp_hour", "purchase_count")


def test_a_crash_before_the_switch_loses_no_hour(spark, scratch, monkeypatch):
    table = sj.HourlyServedTable(f"{scratch}/t", "crash_test_counts", shape)
    table(state(spark, [("A", 0, 1, 1), (None, 0, 2, 1), ("A", H, 3, 1)]), 0)
    second = state(spark, [("A", 0, 5, 1), ("B", 2 * H, 1, 1)])
    before = rows_of(spark.table("crash_test_counts"))
    for step in ("createDataFrame", "_switch"):  # before the pointer is written, and before the view is switched
        with monkeypatch.context() as broken:
            broken.setattr(type(spark) if step == "createDataFrame" else table, step, lambda *a, **k: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                table(second, 1)
        assert rows_of(spark.table("crash_test_counts")) == before
    restarted = sj.HourlyServedTable(f"{scratch}/t", "crash_test_counts", shape)
    restarted(second, 1)
    expected = {("A", 0, 5), (None, 0, 2), ("A", H, 3), ("B", 2 * H, 1)}
    assert {tuple(r) for r in spark.table("crash_test_counts").collect()} == expected
    restarted(second, 1)
    assert {tuple(r) for r in spark.table("crash_test_counts").collect()} == expected


def test_hours_are_few_files_and_leave_when_expired(spark, scratch):
    table = sj.HourlyServedTable(f"{scratch}/t", "expiry_test_counts", shape, expire_after_ms=2 * H)
    table(state(spark, [(f"p{i}", h * H, 1, h * H) for h in range(4) for i in range(50)]).repartition(8), 0)
    hours = lambda: {r[0] for r in spark.table("expiry_test_counts").select("timestamp_hour").distinct().collect()}
    assert hours() == {H, 2 * H, 3 * H}  # the first ended two hours before the latest event
    assert len(glob.glob(f"{scratch}/t/hours/batch=0/*/*.parquet")) == 3
    table(state(spark, [("late", 0, 1, 1), ("p", 5 * H, 1, 5 * H + 1)]), 1)
    assert hours() == {3 * H, 5 * H}
    table(state(spark, [("p", 6 * H, 1, 6 * H)]), 2)
    table(state(spark, [("p", 6 * H, 2, 6 * H)]), 3)
    assert hours() == {5 * H, 6 * H} and not os.path.exists(f"{scratch}/t/hours/batch=0/timestamp_hour={H}")
