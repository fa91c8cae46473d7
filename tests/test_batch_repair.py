"""Repairing stored batch results, on rows made up for the test."""

import datetime as dt
import os

from clickpulse.plans.batch_job import repair_batch_output
from clickpulse.schemas import BATCH_OUTPUT

from .fixtures import lake_frame

H = 3_600_000
RUN = [dt.datetime(2024, 1, 1, i, tzinfo=dt.timezone.utc) for i in range(3)]


def files_of(folder):
    return {os.path.join(d, f) for d, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}


def test_only_wrong_hours_are_rewritten(spark, scratch):
    events = [(0, "A", "purchase"), (0, None, "page_view"), (1, "A", "page_view"), (2, "A", "purchase"), (3, "A", "view"), (4, "A", "purchase")]
    lake = lake_frame(spark, [{"timestamp_hour": h * H, "product": p, "action": a} for h, p, a in events])
    stored = [
        (1, "A", 0, 9, 0, 0, RUN[0]), (2, "A", 0, 1, 0, 0, RUN[1]), (2, "A", 0, 1, 0, 0, RUN[1]), (2, None, 0, 0, 0, 1, RUN[1]),  # right, and repeated
        (1, "A", H, 0, 0, 1, RUN[0]), (1, "gone", H, 1, 0, 0, RUN[0]),  # a key the lake lacks
        (1, "A", 2 * H, 1, 0, 0, RUN[2]), (1, "A", 2 * H, 2, 0, 0, RUN[2]),  # latest rows disagree
        (1, "A", 3 * H, 0, 0, 0, RUN[0]),  # right: other actions count as a key with zeros
        (7, "A", 9 * H, 5, 5, 5, RUN[0]),  # an hour the lake lacks
    ]
    output = os.path.join(scratch, "output")
    spark.createDataFrame(stored, BATCH_OUTPUT).write.partitionBy("timestamp_hour").parquet(output)
    before = files_of(output)
    hours = {r[0] for r in repair_batch_output(lake, output).collect()}
    assert hours == {H, 2 * H, 4 * H}  # the last one had no stored rows
    kept = {f for f in before if not any(f"timestamp_hour={h}/" in f for h in hours)}
    assert files_of(output) & before == kept and len(kept) > 0
    rows = spark.read.schema(BATCH_OUTPUT).parquet(output)
    new = rows.where("run_id = 8")
    assert {(r.product, r.timestamp_hour, r.purchase_count, r.page_view_count) for r in new.collect()} == {("A", H, 0, 1), ("A", 2 * H, 1, 0), ("A", 4 * H, 1, 0)}
    assert new.select("written_at").distinct().count() == 1 and rows.count() == 3 + 6
    after = files_of(output)
    assert repair_batch_output(lake, output).collect() == [] and files_of(output) == after
