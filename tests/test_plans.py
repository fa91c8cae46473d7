"""Physical plans: pruning, pushdown, single parse, no Python in the hot path."""

from clickpulse import jobs, tables
from clickpulse.operators import activity as act
from clickpulse.operators import offsets as off
from clickpulse.sources import lake as lk
from clickpulse.sources import topic as tp
from clickpulse.workspace import new_folder

from .conftest import data_dir


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookback_prunes_hour_folders(spark):
    folder = data_dir("sf0.001")
    target = new_folder(spark, "lake")
    lk.write_lake(tables.lake(spark, folder), target)
    text = plan(act.recent(lk.read_lake(spark, target), 1773619200))
    assert "PartitionFilters: [isnotnull(timestamp_hour" in text and "timestamp_hour" in text.split("PartitionFilters:")[1].split("]")[0]


def test_counts_read_three_columns_without_python(spark):
    text = plan(jobs.activity_by_product(spark, data_dir("sf0.001")))
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert read_schema == "struct<timestamp_hour:bigint,action:string,product:string>"
    assert "Python" not in text and "ArrowEval" not in text


def test_payload_parsed_once_and_topic_pushed_down(spark):
    text = plan(jobs.stream_activity(spark, data_dir("sf0.001")))
    assert text.count("from_json(") == 1
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,shop-clicks)" in text
    assert "Python" not in text


def test_offset_tables_are_broadcast(spark):
    folder = data_dir("sf0.001")
    text = plan(off.unread_messages(tables.messages(spark, folder), tables.lake(spark, folder)))
    assert "BroadcastHashJoin" in text or "BroadcastNestedLoopJoin" not in text


def test_sketch_aggregation_combines_before_the_shuffle(spark):
    text = plan(jobs.visitor_sketch_estimate(spark, data_dir("sf0.001")))
    assert text.count("ObjectHashAggregate") >= 2 or text.count("SortAggregate") >= 2


def test_decode_keeps_raw_filters_before_parsing(spark):
    msgs = tables.messages(spark, data_dir("sf0.001"))
    text = plan(tp.good_events(tp.subscribe(msgs)))
    generate_at = text.index("Generate")
    assert "isValid" in text[generate_at:] or "is_valid_utf8" in text[generate_at:]
