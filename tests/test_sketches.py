"""Sketch estimates stay within max(1, 5%) of the exact distinct counts."""

import pytest
from pyspark.sql import functions as F

from clickpulse import jobs
from clickpulse.operators import sketches as sk
from clickpulse.sources import topic_sql as ts

from .conftest import data_dir, duck_for, sql_rows


def _within(estimates, exact):
    assert set(estimates) == set(exact)
    for key, value in exact.items():
        assert abs(estimates[key] - value) <= max(1, 0.05 * value), (key, estimates[key], value)


def _by_key(rows, n_keys):
    return {tuple(r[:n_keys]): r[n_keys] for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_daily_and_site_estimates(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    exact_hourly = _by_key(sql_rows(con, "SELECT product, timestamp_hour, count(DISTINCT visitor) FROM activity_lake GROUP BY ALL")[1], 2)
    _within(_by_key([tuple(r) for r in jobs.visitor_sketch_estimate(spark, folder).collect()], 2), exact_hourly)
    _within(_by_key([tuple(r) for r in jobs.visitor_sketch_store(spark, folder).collect()], 2), exact_hourly)
    exact_daily = _by_key(sql_rows(con, sk.DAILY_UNIQUE_VISITORS_EXACT_SQL)[1], 2)
    _within(_by_key([tuple(r) for r in jobs.visitor_sketch_daily_merge(spark, folder).collect()], 2), exact_daily)
    exact_site = _by_key(sql_rows(con, sk.SITE_UNIQUE_VISITORS_EXACT_SQL)[1], 1)
    _within(_by_key([tuple(r) for r in jobs.site_unique_visitors_hourly(spark, folder).collect()], 1), exact_site)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_visitor_estimates(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    exact = _by_key(sql_rows(con, ts.STREAM_UNIQUE_VISITORS_EXACT_SQL)[1], 2)
    _within(_by_key([tuple(r) for r in jobs.stream_unique_visitors(spark, folder).collect()], 2), exact)
    _within(_by_key([tuple(r) for r in jobs.stream_visitors_live_view(spark, folder).collect()], 2), exact)
    exact_idle = _by_key(sql_rows(con, ts.STREAM_VISITORS_IDLE_EXPIRY_EXACT_SQL)[1], 2)
    _within(_by_key([tuple(r) for r in jobs.stream_visitors_idle_expiry(spark, folder).collect()], 2), exact_idle)


def test_approximate_batch_job_is_close_to_exact(spark):
    folder = data_dir("sf0.01")
    exact = jobs.batch_job(spark, folder, print_results=False)
    approx = jobs.batch_job_approx_visitors(spark, folder)
    ex = {(r.product, r.timestamp_hour): (r.purchase_count, r.add_to_cart_count, r.page_view_count, r.unique_visitors)
          for r in exact.collect()}
    ap = {(r.product, r.timestamp_hour): (r.purchase_count, r.add_to_cart_count, r.page_view_count, r.unique_visitors)
          for r in approx.collect()}
    assert set(ex) == set(ap)
    for k in ex:
        assert ex[k][:3] == ap[k][:3]
        assert abs(ex[k][3] - ap[k][3]) <= max(1, 0.05 * ex[k][3])


def test_large_group_and_empty_string(spark):
    visitors = spark.range(200_000).select(F.lit("P").alias("product"), F.lit(0).cast("long").alias("timestamp_hour"),
                                           F.concat(F.lit("Visitor-"), F.col("id").cast("string")).alias("visitor"))
    est = sk.visitor_estimates(visitors).first().unique_visitors
    assert abs(est - 200_000) <= 0.05 * 200_000
    tiny = spark.createDataFrame([("P", 0, ""), ("P", 0, None), ("P", 0, "a"), ("Q", 0, None)],
                                 "product STRING, timestamp_hour BIGINT, visitor STRING")
    got = {r.product: r.unique_visitors for r in sk.visitor_estimates(tiny).collect()}
    assert got == {"P": 2, "Q": 0}


def test_merged_sketches_equal_direct_sketch(spark):
    folder = data_dir("sf0.01")
    from clickpulse import tables
    lake = tables.lake(spark, folder)
    direct = {r.product: r.unique_visitors for r in sk.estimate(sk.visitor_sketches(lake, ["product"])).collect()}
    merged = {r.product: r.unique_visitors
              for r in sk.estimate(sk.merge_sketches(sk.visitor_sketches(lake), ["product"])).collect()}
    exact = {r.product: r["count(DISTINCT visitor)"]
             for r in lake.groupBy("product").agg(F.count_distinct("visitor")).collect()}
    _within(direct, exact)
    _within(merged, exact)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_streaming_job_counts_exact_and_visitors_close(spark, scale):
    folder = data_dir(scale)
    got = {(r.product, r.timestamp_hour): tuple(r)[2:] for r in jobs.streaming_job(spark, folder).collect()}
    cols, rows = sql_rows(duck_for(folder), ts.STREAMING_JOB_EXACT_SQL)
    exact = {(r[0], r[1]): r[2:] for r in rows}
    assert len(got) == len(exact) == len(rows)
    for key, (p, a, v, uv, vpp) in exact.items():
        gp, ga, gv, gvpp, guv = got[key]
        assert (gp, ga, gv, gvpp) == (p, a, v, vpp)
        assert abs(guv - uv) <= max(1, 0.05 * uv)


def test_sketch_table_estimates(spark):
    folder = data_dir("odd")
    exact = _by_key(sql_rows(duck_for(folder), ts.STREAM_UNIQUE_VISITORS_EXACT_SQL)[1], 2)
    got = _by_key([tuple(r)[:3] for r in jobs.visitor_sketch_table_merge(spark, folder).collect()], 2)
    _within(got, exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_late_arrival_profile(spark, scale):
    import bisect
    folder = data_dir(scale)
    con = duck_for(folder)
    exact = {r[0]: r[1:] for r in sql_rows(con, ts.LATE_ARRIVAL_EXACT_SQL)[1]}
    values = {r[0]: r[1] for r in sql_rows(con, ts.LATE_ARRIVAL_VALUES_SQL)[1]}
    got = {r[0]: tuple(r)[1:] for r in jobs.late_arrival_profile(spark, folder).collect()}
    assert set(got) == set(exact)
    for hour, (n, _, _, _, mx, late) in exact.items():
        gn, g50, g90, g99, gmx, glate = got[hour]
        assert (gn, gmx, glate) == (n, mx, late)
        vals = values[hour]
        for g, q in ((g50, 0.5), (g90, 0.9), (g99, 0.99)):
            below, at_most = bisect.bisect_left(vals, g) / n, bisect.bisect_right(vals, g) / n
            slack = 1 / 10_000 + 1 / n
            assert g in vals and below - slack <= q <= at_most + slack, (hour, q, g)


def test_streaming_job_serves_activity_and_visitor_views(spark):
    folder = data_dir("sf0.001")
    combined = jobs.streaming_job(spark, folder)
    other = spark.newSession()
    from clickpulse.streaming.jobs import read_served
    activity = read_served(other, "activity_by_product")
    visitors = read_served(other, "visitors_by_product")
    assert activity.columns == ["product", "timestamp_hour", "purchase_count", "add_to_cart_count",
                                "page_view_count", "views_per_purchase"]
    assert visitors.columns == ["product", "timestamp_hour", "unique_visitors"]
    assert activity.count() == visitors.count() == combined.count() > 0


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_merged_activity_counts_each_event_once(spark, scale):
    folder = data_dir(scale)
    con = duck_for(folder)
    con.execute(f"CREATE OR REPLACE TEMP VIEW decoded AS {ts.ACTIVITY_ROWS_SQL}")
    exact = """
    WITH seen AS (SELECT kafkaPartition AS partition, max(CAST(untilOffset AS BIGINT)) AS next FROM activity_lake WHERE topic = 'shop-clicks' GROUP BY ALL),
    both_sides AS (
        SELECT product, timestamp_hour, action, visitor FROM (SELECT DISTINCT * FROM activity_lake)
        UNION ALL
        SELECT product, timestamp_hour, action, visitor FROM decoded d LEFT JOIN seen s ON s.partition = d.partition
        WHERE s.next IS NULL OR d."offset" >= s.next)
    SELECT product, timestamp_hour, count(*) FILTER (action = 'purchase'), count(*) FILTER (action = 'add_to_cart'),
           count(*) FILTER (action = 'page_view'), count(DISTINCT visitor)
    FROM both_sides GROUP BY product, timestamp_hour"""
    expected = {tuple(r[:5]): r[5] for r in con.execute(exact).fetchall()}
    found = [tuple(r) for r in jobs.merged_activity(spark, folder).collect()]
    assert len(found) == len(expected)
    _within({r[:5]: r[5] for r in found}, expected)
