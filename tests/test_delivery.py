"""Messages are stored and counted once, however the topic is laid out and whatever fails."""

import pytest
from pyspark.sql import functions as F

from clickpulse import jobs, tables
from clickpulse.plans.batch_job import run_batch_job
from clickpulse.schemas import KAFKA_MESSAGE
from clickpulse.sources import lake as lk
from clickpulse.sources import topic as tp
from clickpulse.streaming import jobs as sj

from .conftest import data_dir, rows_of
from .fixtures import H0, event_payload, message_row


def payload():
    return event_payload(H0, "page_view", "v1", "A")


def test_text_around_or_unlike_json_is_bad(spark):
    good = payload()
    # Made-up corrupt payloads for the test.
    bad = [good + b" tail", good + good, good + b"," + good, good.replace(b'"', b"'"), b'{"adjustedTimestamp": NaN}', b"", b"null"]
    rows = spark.createDataFrame([message_row(0, 0, i, v) for i, v in enumerate([good, good + b"\n", *bad])], KAFKA_MESSAGE)
    status = {r.offset: r.payload_status for r in tp.decode(rows).collect()}
    assert status == {0: "good", 1: "good"} | {i + 2: "bad" for i in range(len(bad))}


def test_topic_in_several_files_read_out_of_order(spark, scratch):
    messages = tables.messages(spark, data_dir("sf0.001"))
    late = F.col("partition") == 1
    for part in (messages.where(~late & (F.col("offset") % 2 == 0)), messages.where(~late & (F.col("offset") % 2 == 1)), messages.where(late)):
        part.coalesce(1).write.mode("append").parquet(f"{scratch}/click_messages.parquet")
    tables.lake(spark, data_dir("sf0.001")).write.parquet(f"{scratch}/activity_lake.parquet")
    served = jobs.stream_live_views(spark, scratch)
    assert rows_of(served) == rows_of(jobs.stream_activity(spark, data_dir("sf0.001")).select(*served.columns))
    events = ["adjustedTimestamp", "visitor", "product", "action", "kafkaPartition"]
    assert rows_of(jobs.stream_to_lake(spark, scratch).select(*events)) == rows_of(
        jobs.stream_to_lake(spark, data_dir("sf0.001")).select(*events))


def test_retried_batch_is_stored_once(spark, scratch, monkeypatch):
    # Made-up bad payload for the test: a cut-off JSON object.
    rows = [message_row(0, 0, 0, payload()), message_row(0, 0, 1, payload()), message_row(0, 0, 2, b'{"adjusted')]
    batch = spark.createDataFrame(rows, KAFKA_MESSAGE)
    writer = sj.ArchiveWriter(f"{scratch}/lake", f"{scratch}/quarantine", f"{scratch}/commits")
    stored = sj.write_lake

    def fail_after(*args, **kwargs):
        stored(*args, **kwargs)
        raise OSError("lost")

    monkeypatch.setattr(sj, "write_lake", fail_after)
    with pytest.raises(OSError):
        writer(batch, 7)
    monkeypatch.setattr(sj, "write_lake", stored)
    writer(batch, 7)
    writer(batch, 7)
    assert lk.read_lake(spark, f"{scratch}/lake").count() == 2
    assert [r.offset for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [2]


def test_estimated_batch_job_has_each_key_once(spark, scratch):
    lake = tables.lake(spark, data_dir("odd"))
    newest = lake.agg(F.max("timestamp_hour")).first()[0] // 1000
    result = run_batch_job(spark, lake, f"{scratch}/out", newest, print_results=False, approximate_visitors=True)
    assert result.count() == result.select("product", "timestamp_hour").distinct().count() > 0
    assert result.where("purchase_count is null or unique_visitors is null").isEmpty()


def test_served_name_of_another_owner_is_kept(spark, scratch):
    spark.range(1).createOrReplaceTempView("rows")
    spark.sql("CREATE OR REPLACE VIEW someone_elses AS SELECT 1 AS x")
    with pytest.raises(ValueError):
        sj._claim_catalog_name(spark, "someone_elses")
    assert spark.table("someone_elses").count() == 1
    spark.sql("DROP VIEW someone_elses")
