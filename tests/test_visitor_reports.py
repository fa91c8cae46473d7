"""Visitor summaries, payload fields and SQL functions on small rows made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from clickpulse.operators import visitors as vis
from clickpulse.plans.sql_functions import activity_day_over_day, register_functions
from clickpulse.schemas import KAFKA_MESSAGE
from clickpulse.sources.payload_fields import payload_fields

from .conftest import data_dir, duck_for, rows_of, sql_rows
from .fixtures import lake_frame

H, DAY = 3_600_000, 86_400_000


def lake(spark, rows):
    return lake_frame(spark, [{"product": p, "timestamp_hour": h, "visitor": v, "action": a} for p, h, v, a in rows])


def test_bitmaps_count_each_visitor_once(spark, scratch):
    rows = [("A", 0, "v", "x"), ("A", 0, "v", "x"), ("A", H, "v", "x"), ("A", H, "", "x"), ("B", H, "v", "x"), (None, H, None, "x"), ("B", DAY, "w", "x")]
    rows += [("C", 0, f"v{i}", "x") for i in range(70_000)]  # more than one piece of a bitmap
    table = lake(spark, rows).repartition(3)
    vis.number_visitors(table).write.parquet(f"{scratch}/numbers")
    found = {tuple(r)[:4]: r.unique_visitors for r in vis.exact_visitors(vis.visitor_bitmaps(table, spark.read.parquet(f"{scratch}/numbers"))).collect()}
    assert found[("product", "A", "hour", H)] == 2 and found[("product", "A", "day", 0)] == 2 and found[("product", None, "hour", H)] == 0
    assert found[("product", "C", "day", 0)] == 70_000 and found[("site", None, "day", 0)] == 70_002 and found[("site", None, "hour", DAY)] == 1
    assert len(found) == 16


def test_an_hour_with_few_visitors_is_stored_small(spark):
    table = lake(spark, [("A", h * H, f"v{h}", "x") for h in range(50)])
    bitmaps = vis.visitor_bitmaps(table, vis.number_visitors(table).localCheckpoint())
    assert bitmaps.agg(F.max(F.length(F.col("visitors").cast("string")))).first()[0] <= 20


def test_returning_visitors_are_close(spark):
    rows = [("A", d * DAY, f"v{i}", "x") for d, span in ((0, range(30_000)), (1, range(20_000, 50_000)), (5, range(60_000, 60_010))) for i in span]
    found = {r[1:3]: r[3] for r in map(tuple, vis.returning_visitors(vis.daily_summaries(lake(spark, rows + [(None, 0, None, "x"), (None, DAY, "v1", "x")]))).collect()) if r[0]}
    assert abs(found[(0, DAY)] - 10_000) <= 2_500 and found[(0, 5 * DAY)] == found[(DAY, 5 * DAY)] == 0


def test_fields_of_payloads(spark):
    at = lambda day: dt.datetime(2024, 1, day, 23, 59, tzinfo=dt.timezone.utc)
    values = [(1, b'{"a": 1, "A": "x", "": null}'), (1, b'{"a": 2.5, "b": [1], "c": {"d": true}}'), (1, b'{"a": "1", "a": "2"}'), (2, b'{"b": false}'), (2, b"{}"),
              (1, b"[1]"), (1, b"null"), (1, b'{"a": 1} x'), (1, b'{"a": 1}, {"a": 1}'), (1, b'\xff{"a": 1}'), (1, None), (1, b"")]
    messages = spark.createDataFrame([(None, v, "t", 0, i, at(d), 0) for i, (d, v) in enumerate(values)], KAFKA_MESSAGE)
    found = {(r.arrival_day.day, r.field, r.json_type): (r.message_count, r.object_count) for r in payload_fields(messages).collect()}
    assert found == {(1, "a", "number"): (2, 3), (1, "a", "string"): (1, 3), (1, "A", "string"): (1, 3), (1, "", "null"): (1, 3),
                     (1, "b", "array"): (1, 3), (1, "c", "object"): (1, 3), (2, "b", "boolean"): (1, 2)}


def test_sql_functions_take_any_period(spark):
    table = lake(spark, [("A", 0, "v", "purchase"), ("A", DAY, "v", "page_view"), (None, DAY, "v", "other"), ("B", 2 * DAY, "v", "purchase")])
    whole = {tuple(r) for r in activity_day_over_day(table, 0, 2 * DAY + 1).collect()}
    assert whole == {("A", 0, 1, 0, 0, 0, 0, 0), ("A", DAY, 0, 0, 1, 1, 0, 0), (None, DAY, 0, 0, 0, 0, 0, 0),
                     ("A", 2 * DAY, 0, 0, 0, 0, 0, 1), (None, 2 * DAY, 0, 0, 0, 0, 0, 0), ("B", 2 * DAY, 1, 0, 0, 0, 0, 0)}
    assert {tuple(r) for r in activity_day_over_day(table, DAY, DAY + 1).collect()} == {r for r in whole if r[1] == DAY}
    register_functions(table)
    assert spark.sql(f"SELECT sum(purchase_count) FROM hourly_activity(0, {DAY})").first()[0] == 1
    assert spark.sql(f"SELECT hours_before({DAY}, 24)").first()[0] == 0


def test_reports_equal_sql_over_the_tables(spark):
    from clickpulse import jobs
    from clickpulse.plans.sql_functions import ACTIVITY_DAY_OVER_DAY_SQL

    folder = data_dir("odd")
    for job, sql in ((jobs.exact_visitor_rollup, vis.EXACT_VISITORS_SQL), (jobs.activity_day_over_day, ACTIVITY_DAY_OVER_DAY_SQL)):
        result = job(spark, folder)
        columns, expected = sql_rows(duck_for(folder), sql)
        assert result.columns == columns and rows_of(result) == expected
