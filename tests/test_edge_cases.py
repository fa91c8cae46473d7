"""Edge cases on small inputs built in the tests."""

from clickpulse.functions import csv_field_split, hour_bucket, log_line, views_per_purchase
from clickpulse.operators import activity as act
from clickpulse.operators import batch_output as bo
from clickpulse.operators import offsets as off
from clickpulse.plans import publish as pub
from clickpulse.schemas import BATCH_OUTPUT, EVENT_FIELDS, KAFKA_MESSAGE
from clickpulse.sources import catalog as cat
from clickpulse.sources import topic as tp
from clickpulse.streaming import replay as rp

from .fixtures import H0, edge_messages, lake_frame, message_row

H = 3_600_000


def test_hour_bucket_boundaries(spark):
    df = spark.createDataFrame([(H0,), (H0 + H - 1,), (H0 + H,), (-1,)], "ms BIGINT")
    got = [r[0] for r in df.select(hour_bucket("ms")).collect()]
    assert got == [H0, H0, H0 + H, 0]  # integer division truncates toward zero


def test_views_per_purchase_is_integer_quotient(spark):
    df = spark.createDataFrame([(7, 2), (5, 0), (0, 0), (1, 3)], "page_view_count BIGINT, purchase_count BIGINT")
    assert [r[0] for r in df.select(views_per_purchase()).collect()] == [3, 0, 0, 0]


def test_edge_batch_counts(spark):
    events = rp.stream_events(edge_messages(spark))
    counts = {(r.product, r.timestamp_hour): (r.purchase_count, r.add_to_cart_count, r.page_view_count,
                                             r.views_per_purchase)
              for r in rp.running_counts(events).collect()}
    assert counts == {
        ("A", H0): (2, 0, 4, 2),
        ("A", H0 + H): (0, 0, 1, 0),
        ("A", H0 + 5 * H): (0, 0, 2, 0),
        ("B", H0): (0, 1, 0, 0),
        ("C", H0): (0, 0, 0, 0),
    }
    visitors = {(r.product, r.timestamp_hour): r.unique_visitors
                for r in act.unique_visitors(events).collect()}
    assert visitors[("A", H0)] == 4 and visitors[("B", H0)] == 0 and visitors[("C", H0)] == 1


def test_edge_watermark_drops_the_late_row(spark):
    events = rp.stream_events(edge_messages(spark))
    kept = {(r.product, r.timestamp_hour): (r.purchase_count, r.page_view_count, r.views_per_purchase)
            for r in rp.watermarked_counts(events).collect()}
    assert kept[("A", H0)] == (2, 3, 1)
    dropped = rp.dropped_late_rows(events).collect()
    assert [(r.partition, r.offset, r.watermark) for r in dropped] == [(1, 4, H0 + 18001000 - 7_200_000)]


def test_lookback_bound_is_inclusive_and_future_passes(spark):
    lake = lake_frame(spark, [{"timestamp_hour": H0 + n * H, "product": "A"} for n in (0, 1, 5)])
    as_of_h6 = (H0 + 6 * H) // 1000
    assert lake.transform(lambda d: act.recent(d, as_of_h6)).count() == 3
    assert lake.transform(lambda d: act.recent(d, as_of_h6 + 1)).count() == 2
    assert lake.transform(lambda d: act.recent(d, H0 // 1000)).count() == 3


def test_resume_offsets_compare_as_numbers(spark):
    lake = lake_frame(spark, [
        {"topic": "t", "kafkaPartition": 0, "fromOffset": 97, "untilOffset": 99},
        {"topic": "t", "kafkaPartition": 0, "fromOffset": 99, "untilOffset": 104},
        {"topic": "t", "kafkaPartition": 1, "fromOffset": 0, "untilOffset": 5},
    ])
    got = {(r.kafkaPartition, r.nextOffset) for r in off.next_offsets(lake).collect()}
    assert got == {(0, 104), (1, 5)}


def test_coverage_gaps(spark):
    lake = lake_frame(spark, [
        {"topic": "t", "kafkaPartition": 0, "fromOffset": 0, "untilOffset": 10},
        {"topic": "t", "kafkaPartition": 0, "fromOffset": 0, "untilOffset": 10},
        {"topic": "t", "kafkaPartition": 0, "fromOffset": 5, "untilOffset": 8},
        {"topic": "t", "kafkaPartition": 0, "fromOffset": 12, "untilOffset": 15},
        {"topic": "t", "kafkaPartition": 0, "fromOffset": 20, "untilOffset": 20},
        {"topic": "t", "kafkaPartition": 0, "fromOffset": 25, "untilOffset": 30},
        {"topic": "t", "kafkaPartition": 1, "fromOffset": 3, "untilOffset": 9},
    ])
    got = sorted((r.kafkaPartition, r.gap_from, r.gap_until) for r in off.coverage_gaps(lake).collect())
    assert got == [(0, 10, 12), (0, 15, 25)]


def test_decode_sorts_good_bad_and_null(spark):
    # Made-up payloads for the test: a good event, a quoted time, a cut-off object, invalid
    # UTF-8, an HTML page, a JSON array, a missing time, a null payload, an extra field.
    payloads = [
        b'{"adjustedTimestamp": 5, "product": "p", "sessionHint": "x"}',
        b'{"adjustedTimestamp": "5", "product": "p"}',
        b'{"adjustedTimestamp": 5, "prod',
        b'\xff\xfe{"adjustedTimestamp": 5}',
        b'<html>upstream error</html>',
        b'[{"adjustedTimestamp": 5}]',
        b'{"product": "p"}',
        None,
        b'{"adjustedTimestamp": 7, "visitor": "caf\xc3\xa9"}',
    ]
    msgs = spark.createDataFrame([message_row(0, 0, i, p) for i, p in enumerate(payloads)], KAFKA_MESSAGE)
    status = {r.offset: r.payload_status for r in tp.decode(msgs).collect()}
    assert status == {0: "good", 1: "bad", 2: "bad", 3: "bad", 4: "bad", 5: "bad", 6: "bad",
                      7: "null", 8: "good"}
    good = {r.offset: r for r in tp.good_events(msgs).collect()}
    assert good[0].product == "p" and good[0].visitor is None
    assert good[8].visitor == "café"
    assert sorted(r.offset for r in tp.bad_payloads(msgs).collect()) == [1, 2, 3, 4, 5, 6]


def test_encode_then_decode_returns_the_event(spark):
    rows = [
        (1, "Direct", "page_view", "", "v1", "Page-1", 'Zeffa,"Soft Cable 20, blue"'),
        (2, None, None, None, None, None, None),
        (3, "tab\there", "quote\"s", "\\back", "", "Page-2", "Lumière,Mini Kettle"),
        (-4, "x" * 500, "a", "b", "c", "d", "Sørby,Silent Lamp 7\r"),
    ]
    events = spark.createDataFrame(rows, "adjustedTimestamp BIGINT, referrer STRING, action STRING, "
                                         "prevPage STRING, visitor STRING, page STRING, product STRING")
    decoded = pub.decode_published(pub.to_messages(events))
    assert sorted(decoded.collect(), key=lambda r: r[0]) == sorted(events.collect(), key=lambda r: r[0])
    encoded = pub.encode_events(events).select("value").collect()
    assert all(bytes(r.value).decode("utf-8").startswith("{") for r in encoded)


def test_log_line_prints_null_and_keeps_tabs(spark):
    events = spark.createDataFrame([(1, None, "a\tb", "", "v", "p", "x,y")],
                                   "adjustedTimestamp BIGINT, referrer STRING, action STRING, "
                                   "prevPage STRING, visitor STRING, page STRING, product STRING")
    assert events.select(log_line()).first()[0] == "1\tnull\ta\tb\t\tv\tp\tx,y\n"


def test_log_lines_written_as_text(spark, scratch):
    events = spark.createDataFrame([(1, "r", "a", "", "v", "p", "x")],
                                   ", ".join(f"{n} {'BIGINT' if n == 'adjustedTimestamp' else 'STRING'}"
                                             for n in EVENT_FIELDS))
    lines = pub.write_log_lines(events, f"{scratch}/lines")
    assert lines.first()[0] == "1\tr\ta\t\tv\tp\tx\n"
    written = "".join(r.value + "\n" for r in spark.read.text(f"{scratch}/lines").collect())
    assert written == "1\tr\ta\t\tv\tp\tx\n"


def test_catalog_parsing(spark):
    lines = spark.createDataFrame([
        (1, "Zeffa,\"Soft Cable 20, blue\"\r"),
        (2, " Halden , Padded Stool 3 "),
        (3, "Quillmark,Pen\r"),
        (4, "QUILLMARK,Pen\r"),
        (5, "Solo\r"),
        (6, "\"Quoted, Brand\",Thing\r\r"),
    ], "line_no BIGINT, line STRING")
    got = {r.line_no: (r.product, r.brand, r.name) for r in cat.load_product_catalog(lines).collect()}
    assert got[1] == ('Zeffa,"Soft Cable 20, blue"', "Zeffa", "Soft Cable 20, blue")
    assert got[2] == (" Halden , Padded Stool 3 ", " Halden ", " Padded Stool 3 ")
    assert got[3][1] == "Quillmark" and got[4][1] == "QUILLMARK"
    assert got[5] == ("Solo", "Solo", None)
    assert got[6] == ('"Quoted, Brand",Thing\r', "Quoted, Brand", "Thing\r")


def test_brand_of_null_product_is_null(spark):
    df = spark.createDataFrame([(None,), ("a,b",)], "product STRING")
    brand, name = csv_field_split("product")
    assert [tuple(r) for r in df.select(brand, name).collect()] == [(None, None), ("a", "b")]


def test_batch_output_latest_prefers_written_at_then_run(spark):
    import datetime as dt
    t1 = dt.datetime(2026, 3, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2026, 3, 1, 2, tzinfo=dt.timezone.utc)
    rows = [(1, "A", 0, 1, 1, 1, t2), (2, "A", 0, 2, 2, 2, t1), (3, "A", 0, 3, 3, 3, t2),
            (3, "A", 0, 3, 3, 3, t2), (4, None, 0, 4, 4, 4, t1)]
    out = bo.latest_per_key(spark.createDataFrame(rows, BATCH_OUTPUT))
    got = {(r.product, r.timestamp_hour): r.run_id for r in out.collect()}
    assert got == {("A", 0): 3, (None, 0): 4}


def test_idle_expiry_segments(spark):
    # Key A/H0 gets input in slots 0, 1 and then 2,000 slots (8,000 s) later: the gap exceeds
    # the 7,200 s timeout, so only the last segment counts. Key B stops early and expires.
    msgs = []
    payload = lambda a, p: b'{"adjustedTimestamp": %d, "action": "%s", "product": "%s"}' % (H0, a.encode(), p.encode())
    for i, (batch, action, product) in enumerate([(0, "purchase", "A"), (1, "page_view", "A"),
                                                  (0, "page_view", "B"), (2000, "page_view", "A"),
                                                  (2000, "page_view", "A"), (2001, "purchase", "A")]):
        msgs.append(message_row(batch, 0, i, payload(action, product)))
    messages = spark.createDataFrame(msgs, KAFKA_MESSAGE)
    got = rp.idle_expiry_counts(rp.stream_events(messages), rp.final_slot(messages)).collect()
    assert [(r.product, r.purchase_count, r.page_view_count, r.views_per_purchase) for r in got] == [("A", 1, 2, 2)]


def test_unknown_products_exact_match(spark):
    lake = lake_frame(spark, [{"product": "Lumière,Kettle"}, {"product": "Lumière,Kettle"},
                              {"product": "Lumière,Kettle"}, {"product": None}])
    catalog = cat.load_product_catalog(spark.createDataFrame([(1, "Lumière,Kettle\r")], "line_no BIGINT, line STRING"))
    got = {(r.product, r.row_count) for r in act.unknown_products(lake, catalog).collect()}
    assert got == {("Lumière,Kettle", 2)}


def test_offset_lineage_ranges_cover_and_do_not_overlap(spark):
    msgs = edge_messages(spark)
    decoded = tp.decode(msgs).withColumn("slot", tp.slot("timestamp"))
    ranged = off.batch_offset_ranges(decoded.select("topic", "partition", "offset", "slot", "payload_status"), ["slot"])
    rows = ranged.collect()
    for r in rows:
        assert r.fromOffset <= r.offset < r.untilOffset
    spans = sorted({(r.partition, r.fromOffset, r.untilOffset) for r in rows})
    for (p1, f1, u1), (p2, f2, u2) in zip(spans, spans[1:]):
        assert p1 != p2 or u1 <= f2


def test_coverage_gaps_across_small_blocks(spark, monkeypatch):
    monkeypatch.setattr(off, "OFFSET_BLOCK", 4)
    test_coverage_gaps(spark)


def test_watermarks_across_small_blocks(spark, monkeypatch):
    per_slot = rp.slot_maxima(rp.stream_events(edge_messages(spark)))
    expected = sorted(tuple(r) for r in rp.slot_watermarks(per_slot).collect())
    monkeypatch.setattr(rp, "SLOTS_PER_BLOCK", 2)
    assert sorted(tuple(r) for r in rp.slot_watermarks(per_slot).collect()) == expected


def test_sql_view_matches_dataframe(spark):
    from clickpulse.plans import sql_views
    events = rp.stream_events(edge_messages(spark))
    assert sorted(map(tuple, sql_views.activity_by_product_sql(events).collect())) == \
        sorted(map(tuple, act.activity_by_product(events).collect()))
    assert sorted(map(tuple, sql_views.visitors_by_product_sql(events).collect())) == \
        sorted(map(tuple, act.unique_visitors(events).collect()))


def test_flatten_lineage_round_trip(spark):
    msgs = edge_messages(spark)
    decoded = tp.decode(msgs).withColumn("slot", tp.slot("timestamp"))
    ranged = off.batch_offset_ranges(decoded, ["slot"])
    tagged = ranged.select("offset", off.lineage_map().alias("inputProps"))
    flat = off.flatten_lineage(tagged)
    assert flat.columns == ["offset", "topic", "kafkaPartition", "fromOffset", "untilOffset"]
    assert {tuple(r) for r in flat.collect()} == {
        (r.offset, r.topic, r.partition, r.fromOffset, r.untilOffset) for r in ranged.collect()}


def test_resume_with_empty_lake_reads_everything_and_missing_lake_fails(spark, scratch):
    import pytest
    from pyspark.errors import AnalysisException

    from clickpulse.sources import lake as lk
    msgs = edge_messages(spark)
    empty = lake_frame(spark, [])
    assert off.unread_messages(msgs, empty).count() == msgs.count()
    starts = {r.partition: r.start for r in off.starting_offsets(msgs, empty).collect()}
    assert starts == {0: off.EARLIEST, 1: off.EARLIEST}
    with pytest.raises(AnalysisException):
        lk.read_lake(spark, f"{scratch}/no-lake-here").count()


def test_kafka_starting_offsets_name_every_partition(spark):
    import json

    from clickpulse.plans.streaming_job import kafka_starting_offsets
    lake = lake_frame(spark, [
        {"topic": "shop-clicks", "kafkaPartition": 0, "fromOffset": 90, "untilOffset": 104},
        {"topic": "shop-clicks", "kafkaPartition": 0, "fromOffset": 80, "untilOffset": 99},
        {"topic": "other", "kafkaPartition": 1, "fromOffset": 0, "untilOffset": 7},
    ])
    spec = json.loads(kafka_starting_offsets(lake, "shop-clicks", [0, 1, 2]))
    assert spec == {"shop-clicks": {"0": 104, "1": -2, "2": -2}}


def test_raw_lookup_file_keeps_carriage_returns(spark, scratch):
    path = f"{scratch}/products.csv"
    # Made-up catalog lines for the test: CRLF endings, a quoted name, no final newline.
    with open(path, "wb") as f:
        f.write('Zeffa,"Soft Cable 20, blue"\r\nSørby,Lamp 7\r\nSørby,Lamp 7\r\nLast,Line'.encode("utf-8"))
    lines = cat.read_text_lines(spark, path)
    got = [tuple(r) for r in lines.orderBy("line_no").collect()]
    assert got == [(1, 'Zeffa,"Soft Cable 20, blue"\r'), (2, "Sørby,Lamp 7\r"), (3, "Sørby,Lamp 7\r"),
                   (4, "Last,Line")]
    catalog = cat.load_product_catalog(lines)
    assert [r.product for r in catalog.orderBy("line_no").collect()] == [
        'Zeffa,"Soft Cable 20, blue"', "Sørby,Lamp 7", "Sørby,Lamp 7", "Last,Line"]
    assert {tuple(r) for r in cat.distinct_products(catalog).collect()} == {
        ('Zeffa,"Soft Cable 20, blue"', 1, 1), ("Sørby,Lamp 7", 2, 2), ("Last,Line", 4, 1)}
