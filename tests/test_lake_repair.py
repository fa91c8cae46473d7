"""Sessions of made-up visitors, lookups in the visitor store, and replays over the lake."""

import pytest

from clickpulse import jobs, tables
from clickpulse.operators import sessions
from clickpulse.plans import reprocess
from clickpulse.schemas import LAKE_COLUMNS
from clickpulse.sources import visitor_store as store

from .conftest import data_dir, duck_for, rows_of, sql_rows
from .fixtures import H0, lake_frame


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_replay_replaces_what_the_topic_still_holds(spark, scale, scratch):
    folder = data_dir(scale)
    lake, messages = tables.lake(spark, folder), tables.messages(spark, folder)
    once = jobs.lake_reprocess(spark, folder)
    assert once.columns == LAKE_COLUMNS
    names, expected = sql_rows(duck_for(folder), reprocess.REPROCESSED_LAKE_SQL)
    assert rows_of(once.select(names)) == expected
    starts = {r.kafkaPartition: r.start for r in reprocess.replay_starts(messages, lake).collect()}
    new = once.where("topic = 'shop-clicks'").select("kafkaPartition", "fromOffset", "untilOffset").distinct().collect()
    spans = sorted(tuple(r) for r in new if r.kafkaPartition in starts and r.fromOffset is not None and r.fromOffset >= starts[r.kafkaPartition])
    assert spans and all(a[0] != b[0] or a[2] <= b[1] for a, b in zip(spans, spans[1:]))
    once.write.parquet(f"{scratch}/lake")
    twice = reprocess.reprocess_lake(spark, messages, f"{scratch}/lake", spark.read.parquet(f"{scratch}/lake"), f"{scratch}/again", "replayed_twice")
    assert rows_of(twice.select(names)) == expected
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        reprocess.reprocess_lake(spark, messages, f"{scratch}/lake", lake, f"{scratch}/again", "replayed_twice")
    assert rows_of(spark.table("replayed_twice").select(names)) == expected


def test_a_lookup_reads_few_rows(spark, scratch):
    rows = [{"visitor": f"v{i % 5000}", "adjustedTimestamp": H0 + i, "page": f"p{i}" * 5} for i in range(40_000)]
    store.write_visitor_store(lake_frame(spark, rows + rows[:100]), f"{scratch}/store", row_group_bytes=20_000, visitors_per_file=5000)
    found = store.stored_events(spark, f"{scratch}/store", ["v77", "V77", "nobody"])
    assert found.count() == 8 and set(found.toPandas().visitor) == {"v77"}
    plan = found._jdf.queryExecution().executedPlan()
    plan.executeCollect()
    scan = plan.collectLeaves().head()
    assert 8 <= scan.metrics().apply("numOutputRows").value() < 10_000


def test_sessions_cross_steps_and_null_values(spark):
    gap = 10
    times = {"a": [0, 10, 20, 31, 32, 50], "b": [-11, -1, 0], "c": [None, None, 5]}
    rows = [{"visitor": v, "adjustedTimestamp": t, "product": f"p{i % 2}" if i else None, "fromOffset": i, "action": "purchase" if i == 1 else "page_view",
             "referrer": None if i == 0 else f"r{i}"} for v, ts in times.items() for i, t in enumerate(ts)]
    found = rows_of(sessions.visitor_sessions(lake_frame(spark, rows + rows), gap))
    assert {r[:6] for r in found} == {("a", 0, 20, 3, 2, 1), ("a", 31, 32, 2, 2, 0), ("a", 50, 50, 1, 1, 0),
                                      ("b", -11, 0, 3, 2, 1), ("c", None, None, 2, 1, 1), ("c", 5, 5, 1, 1, 0)}
    assert {r[6] for r in found if r[0] == "a"} == {None, "r3", "r5"}


def test_rows_move_twice_to_make_sessions(spark):
    rows = [{"visitor": f"v{i % 9}", "adjustedTimestamp": H0 + i} for i in range(100)]
    plan = sessions.visitor_sessions(lake_frame(spark, rows))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_pairs_of_busy_visitors_are_made_in_blocks(spark, monkeypatch):
    rows = [{"visitor": v, "product": f"p{i}", "action": "page_view"} for v, n in (("x", 11), ("y", 11), ("z", 3)) for i in range(n)]
    whole = rows_of(sessions.related_products(lake_frame(spark, rows)))
    monkeypatch.setattr(sessions, "PRODUCT_BLOCK", 3)
    assert rows_of(sessions.related_products(lake_frame(spark, rows + rows))) == whole
    assert len(whole) == 55 and ("p0", "p1", 3, 1.0) in whole and ("p0", "p9", 2, 2 / 3) in whole
