"""Each batch job equals its expected-result SQL run by DuckDB over the same tables."""

import pytest

from clickpulse import jobs
from clickpulse.operators import activity as act
from clickpulse.operators import batch_output as bo
from clickpulse.operators import offsets as off
from clickpulse.operators import sessions, shoppers
from clickpulse.plans import publish as pub
from clickpulse.plans import sql_views
from clickpulse.plans.batch_job import batch_job_sql
from clickpulse.sources import catalog as cat
from clickpulse.sources import lake as lk
from clickpulse.sources import topic_sql as ts
from clickpulse.sources import visitor_store as store
from clickpulse.streaming import carts
from clickpulse.tables import ARCHIVE_AS_OF_SQL

from .conftest import data_dir, duck_for, rows_of, sql_rows

LOOKBACK = f"SELECT * FROM activity_lake WHERE timestamp_hour >= ({ARCHIVE_AS_OF_SQL} - 21600) * 1000"

CASES = {
    "read_topic_messages": (jobs.read_topic_messages, ts.READ_TOPIC_MESSAGES_SQL),
    "decode_messages": (jobs.decode_messages, ts.DECODE_MESSAGES_SQL),
    "quarantine_bad_messages": (jobs.quarantine_bad_messages, ts.QUARANTINE_SQL),
    "activity_rows": (jobs.activity_rows, ts.ACTIVITY_ROWS_SQL),
    "activity_by_product": (jobs.activity_by_product, act.ACTIVITY_BY_PRODUCT_SQL),
    "unique_visitors": (jobs.unique_visitors, act.UNIQUE_VISITORS_SQL),
    "views_per_purchase": (jobs.views_per_purchase, act.VIEWS_PER_PURCHASE_SQL),
    "activity_by_product_deduped": (jobs.activity_by_product_deduped, act.ACTIVITY_BY_PRODUCT_DEDUPED_SQL),
    "activity_by_brand": (jobs.activity_by_brand, act.ACTIVITY_BY_BRAND_SQL),
    "unknown_products": (jobs.unknown_products, act.UNKNOWN_PRODUCTS_SQL),
    "recent_activity": (jobs.recent_activity, LOOKBACK),
    "resume_offsets": (jobs.resume_offsets, off.RESUME_OFFSETS_SQL),
    "resume_from_lake": (jobs.resume_from_lake, off.RESUME_FROM_LAKE_SQL),
    "offset_coverage_audit": (jobs.offset_coverage_audit, off.OFFSET_COVERAGE_SQL),
    "batch_output_latest": (jobs.batch_output_latest, bo.BATCH_OUTPUT_LATEST_SQL),
    "lake_dedup_replays": (jobs.lake_dedup_replays, "SELECT DISTINCT * FROM activity_lake"),
    "lake_layout_roundtrip": (jobs.lake_layout_roundtrip, "SELECT * FROM activity_lake"),
    "stream_activity": (jobs.stream_activity, ts.STREAM_ACTIVITY_SQL),
    "stream_increments": (jobs.stream_increments, ts.STREAM_INCREMENTS_SQL),
    "stream_state_snapshot": (jobs.stream_state_snapshot, ts.STREAM_STATE_SNAPSHOT_SQL),
    "stream_sliding_latest": (jobs.stream_sliding_latest, ts.STREAM_SLIDING_LATEST_SQL),
    "stream_late_data_watermark": (jobs.stream_late_data_watermark, ts.STREAM_LATE_DATA_SQL),
    "stream_dropped_late_rows": (jobs.stream_dropped_late_rows, ts.STREAM_DROPPED_LATE_SQL),
    "stream_hourly_append_watermark": (jobs.stream_hourly_append_watermark, ts.STREAM_HOURLY_APPEND_SQL),
    "stream_idle_expiry": (jobs.stream_idle_expiry, ts.STREAM_IDLE_EXPIRY_SQL),
    "speed_batch_reconcile": (jobs.speed_batch_reconcile, ts.SPEED_BATCH_RECONCILE_SQL),
    "stream_live_views": (jobs.stream_live_views, ts.STREAM_ACTIVITY_SQL),
    "publish_and_decode": (jobs.publish_and_decode, pub.PUBLISH_AND_DECODE_SQL),
    "event_log_lines": (jobs.event_log_lines, pub.EVENT_LOG_LINES_SQL),
    "load_product_catalog": (jobs.load_product_catalog, cat.LOAD_PRODUCT_CATALOG_SQL),
    "load_referrers": (jobs.load_referrers, cat.LOAD_REFERRERS_SQL),
    "catalog_distinct_products": (jobs.catalog_distinct_products, cat.CATALOG_DISTINCT_PRODUCTS_SQL),
    "starting_offsets_spec": (jobs.starting_offsets_spec, off.STARTING_OFFSETS_SQL),
    "quarantine_summary": (jobs.quarantine_summary, ts.QUARANTINE_SUMMARY_SQL),
    "lake_replayed_batches": (jobs.lake_replayed_batches, lk.LAKE_REPLAYED_BATCHES_SQL),
    "underexposed_products": (jobs.underexposed_products, sql_views.UNDEREXPOSED_PRODUCTS_SQL),
    "purchase_funnel": (jobs.purchase_funnel, shoppers.PURCHASE_FUNNEL_SQL),
    "abandoned_carts": (jobs.abandoned_carts, carts.ABANDONED_CARTS_SQL),
    "purchase_attribution": (jobs.purchase_attribution, shoppers.PURCHASE_ATTRIBUTION_SQL),
    "visitor_sessions": (jobs.visitor_sessions, sessions.VISITOR_SESSIONS_SQL),
    "related_products": (jobs.related_products, sessions.RELATED_PRODUCTS_SQL),
    "visitor_data_export": (jobs.visitor_data_export, store.VISITOR_EVENTS_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_expected_sql(spark, name, scale):
    folder = data_dir(scale)
    job, sql = CASES[name]
    got = job(spark, folder)
    cols, expected = sql_rows(duck_for(folder), sql)
    assert got.columns == cols
    assert rows_of(got) == expected


@pytest.mark.parametrize("name", ["activity_by_product", "decode_messages", "stream_late_data_watermark",
                                  "stream_idle_expiry", "offset_coverage_audit"])
def test_matches_expected_sql_at_sf001(spark, name):
    folder = data_dir("sf0.01")
    job, sql = CASES[name]
    assert rows_of(job(spark, folder)) == sql_rows(duck_for(folder), sql)[1]


def test_batch_job_and_rerun(spark):
    folder = data_dir("sf0.001")
    con = duck_for(folder)
    as_of = con.sql(ARCHIVE_AS_OF_SQL[1:-1]).fetchall()[0][0]
    _, expected = sql_rows(con, batch_job_sql(as_of))
    assert rows_of(jobs.batch_job(spark, folder, print_results=False)) == expected
    assert rows_of(jobs.batch_job_rerun(spark, folder)) == expected


def test_small_blocks_match_sql(spark, monkeypatch):
    from clickpulse.operators import offsets
    from clickpulse.streaming import replay
    monkeypatch.setattr(offsets, "OFFSET_BLOCK", 64)
    monkeypatch.setattr(replay, "SLOTS_PER_BLOCK", 7)
    folder = data_dir("sf0.001")
    for name in ["offset_coverage_audit", "stream_dropped_late_rows", "stream_late_data_watermark"]:
        job, sql = CASES[name]
        assert rows_of(job(spark, folder)) == sql_rows(duck_for(folder), sql)[1], name
