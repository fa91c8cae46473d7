"""Lake layout, batch-job reruns and hour-wise upserts."""

import datetime as dt
import os

import pytest

from clickpulse import jobs
from clickpulse.plans import batch_job as bj
from clickpulse.schemas import BATCH_OUTPUT
from clickpulse.sources import lake as lk
from clickpulse.sources import visitor_store

from .conftest import data_dir, rows_of
from .fixtures import H0, lake_frame

H = 3_600_000
UTC = dt.timezone.utc


def test_batch_job_rerun_replaces_its_hours(spark, scratch):
    rows = [{"timestamp_hour": H0 + n * H, "product": p, "action": a, "visitor": v,
             "topic": "t", "kafkaPartition": 0, "fromOffset": 0, "untilOffset": 1, "adjustedTimestamp": H0 + n * H}
            for n, p, a, v in [(0, "A", "purchase", "v1"), (0, "A", "page_view", "v2"), (1, "B", "page_view", ""),
                               (1, "B", None, None), (2, None, "Purchase", "v1")]]
    lake = lake_frame(spark, rows)
    out = f"{scratch}/batch"
    as_of = (H0 + 3 * H) // 1000
    def run():
        return sorted(map(tuple, bj.run_batch_job(spark, lake, out, as_of, print_results=False).collect()),
                      key=lambda r: (r[1], str(r[0])))

    first = run()
    second = run()
    assert first == second
    assert [(r[0], r[1]) for r in second] == [("A", H0), ("B", H0 + H), (None, H0 + 2 * H)]
    assert dict(((r[0], r[1]), r[2:]) for r in second)[("B", H0 + H)] == (0, 0, 1, 1)
    assert sorted(os.listdir(out))[:3] == [f"timestamp_hour={H0}", f"timestamp_hour={H0 + H}", f"timestamp_hour={H0 + 2 * H}"]


def test_upsert_replaces_only_produced_hours(spark, scratch):
    t0 = dt.datetime(2024, 1, 1, 6, tzinfo=UTC)
    old = spark.createDataFrame([(1, "A", H0, 1, 1, 1, t0), (1, "Z", H0, 9, 9, 9, t0),
                                 (1, "A", H0 + H, 5, 5, 5, t0), (1, "A", H0 + H, 5, 5, 5, t0)], BATCH_OUTPUT)
    out = f"{scratch}/out"
    old.write.partitionBy("timestamp_hour").parquet(out)
    lake = lake_frame(spark, [{"timestamp_hour": H0, "product": "A", "action": "purchase", "topic": "t",
                               "kafkaPartition": 0, "fromOffset": 0, "untilOffset": 1, "adjustedTimestamp": H0}])
    bj.upsert_run(spark, lake, out, (H0 + 6 * H) // 1000, 2, t0 + dt.timedelta(hours=1))
    got = sorted((r.run_id, r.product, r.timestamp_hour, r.purchase_count)
                 for r in spark.read.schema(BATCH_OUTPUT).parquet(out).collect())
    assert got == [(1, "A", H0 + H, 5), (1, "A", H0 + H, 5), (2, "A", H0, 1)]


@pytest.mark.parametrize("job", [jobs.lake_dedup_replays, jobs.lake_replayed_batches, jobs.activity_by_product_deduped])
def test_rows_are_dealt_to_tasks_before_copies_are_sought(spark, job):
    """A task that seeks copies in what it reads from a file would keep nearly the whole file in memory."""
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.rindex("Exchange hashpartitioning") > plan.rindex("Aggregate")


def lake_of(spark, hours, rows):
    return lake_frame(spark, [{"topic": "t", "kafkaPartition": 0, "timestamp_hour": i % hours * H, "visitor": f"v{i}", "product": f"p{i % 7}", "fromOffset": i} for i in range(rows)])


def test_a_lake_folder_is_one_file_unless_it_is_large(spark, scratch, monkeypatch):
    size, merged = "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.coalescePartitions.enabled"
    rows = lake_of(spark, 20, 4000).repartition(8)
    spark.conf.set(size, "1k")
    spark.conf.set(merged, "false")
    try:
        lk.write_lake(rows, f"{scratch}/whole")
        monkeypatch.setattr(lk, "FILE_ROWS", 50)
        lk.write_lake(rows, f"{scratch}/dealt")
    finally:
        spark.conf.unset(size)
        spark.conf.unset(merged)
    files = lambda name: [r.files for r in lk.files_per_partition_folder(spark, f"{scratch}/{name}").collect()]
    assert files("whole") == [1] * 20
    dealt = files("dealt")  # some of a folder's four parts may meet in one task
    assert len(dealt) == 20 and max(dealt) == 4 and sum(dealt) > 40
    assert rows_of(lk.read_lake(spark, f"{scratch}/dealt")) == rows_of(lk.read_lake(spark, f"{scratch}/whole")) == rows_of(lk.lake_rows(rows))


def test_a_larger_lake_is_dealt_to_more_tasks(spark, scratch, monkeypatch):
    rows = lake_of(spark, 20, 4000)
    monkeypatch.setattr(lk, "TASK_ROWS", 100)
    once = lk.dedup_replays(rows.unionAll(rows))
    assert once.rdd.getNumPartitions() == 80 and once.count() == 4000


def test_a_larger_visitor_store_has_more_files(spark, scratch, monkeypatch):
    rows = lake_of(spark, 20, 4000)
    monkeypatch.setattr(visitor_store, "FILE_ROWS", 200)
    visitor_store.write_visitor_store(rows, f"{scratch}/store")
    assert len(spark.read.parquet(f"{scratch}/store").inputFiles()) > 8
    assert spark.read.parquet(f"{scratch}/store").count() == 4000
