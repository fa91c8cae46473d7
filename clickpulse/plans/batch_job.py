"""The hourly batch job over the lake.

It scans the lake, keeps the hours that start at most six hours before the run, counts the
three actions and the exact distinct visitors per product and hour, writes the result
partitioned by hour and prints it. The cutoff is fixed once per run, so every part of the run
sees the same hours.

A rerun replaces the hours it covers instead of appending them again: the output is written
with dynamic partition overwrite, and because the lookback always keeps whole hours, each hour
folder it writes is complete.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.activity import (
    activity_and_visitors, activity_by_product, recent)
from clickpulse.operators.batch_output import stamp_run, upsert_hours, wrong_hours
from clickpulse.operators.sketches import activity_and_estimates
from clickpulse.plans.console import print_rows
from clickpulse.schemas import BATCH_OUTPUT, COUNT_COLUMNS, PRODUCT_HOUR
from clickpulse.sources.lake import read_lake
from clickpulse.workspace import materialize

RESULT_COLUMNS = [*PRODUCT_HOUR, *COUNT_COLUMNS, "unique_visitors"]


def _write_by_hour(result: DataFrame, output: str) -> None:
    # Clustering by hour gives one file per hour folder; a large hour is split over several tasks.
    (result.hint("rebalance", "timestamp_hour").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("timestamp_hour").parquet(output))


def read_batch_result(spark: SparkSession, output: str) -> DataFrame:
    """Read the batch job's output folder back with its declared types."""
    schema = ("product STRING, purchase_count BIGINT, add_to_cart_count BIGINT, "
              "page_view_count BIGINT, unique_visitors BIGINT, timestamp_hour BIGINT")
    return spark.read.schema(schema).parquet(output).select(*RESULT_COLUMNS)


def run_batch_job(spark: SparkSession, lake: DataFrame, output: str,
                  as_of_s: int | None = None, print_results: bool = True,
                  approximate_visitors: bool = False) -> DataFrame:
    """Run the batch job once and return its output folder's rows.

    ``approximate_visitors`` replaces the exact distinct count with a 4,096-register
    HyperLogLog estimate, which needs no second shuffle keyed by visitor.
    """
    as_of_s = int(time.time()) if as_of_s is None else int(as_of_s)
    activity = recent(lake, as_of_s)
    if approximate_visitors:
        result = activity_and_estimates(activity)
    else:
        result = activity_and_visitors(activity)
    _write_by_hour(result.select(*RESULT_COLUMNS), output)
    stored = read_batch_result(spark, output)
    if print_results:
        print_rows(stored.select(*PRODUCT_HOUR, *COUNT_COLUMNS))
        print_rows(stored.select(*PRODUCT_HOUR, "unique_visitors"))
    return stored


def run_batch_job_on_folder(spark: SparkSession, lake_path: str, output: str,
                            as_of_s: int | None = None, print_results: bool = True) -> DataFrame:
    """The batch job reading a lake folder."""
    return run_batch_job(spark, read_lake(spark, lake_path), output, as_of_s, print_results)


def upsert_run(spark: SparkSession, lake: DataFrame, output: str, as_of_s: int,
               run_id: int, written_at) -> None:
    """Count the lookback's actions and upsert them into an appended batch output by hour.

    Every hour the run produces replaces that hour's old rows; other hours stay unchanged.
    """
    counts = activity_by_product(recent(lake, as_of_s))
    upsert_hours(stamp_run(counts, run_id, written_at), output)


def repair_batch_output(lake: DataFrame, output: str, written_at: Column | None = None) -> DataFrame:
    """Recount the whole lake and rewrite the hours that an hour-partitioned batch output has wrong.

    The lookback of the hourly job misses events that come later, and hours no run covered. An hour
    is wrong if digests of its recounted and its stored rows differ. Only the folders of wrong hours
    are written; their rows get the next run id and one time. A second repair finds nothing to do.
    Returns the hours rewritten.
    """
    spark = lake.sparkSession
    recount = materialize(activity_by_product(lake))
    stored = spark.read.schema(BATCH_OUTPUT).parquet(output)
    wrong = materialize(wrong_hours(recount, stored))
    if not wrong.isEmpty():
        run_id = (stored.agg(F.max("run_id")).first()[0] or 0) + 1
        rows = recount.join(wrong, "timestamp_hour", "left_semi")
        upsert_hours(stamp_run(rows, run_id, F.current_timestamp() if written_at is None else written_at), output)
    return wrong


def console_report(lake: DataFrame) -> DataFrame:
    """Print the action counts and the exact visitor counts of the whole lake, unordered.

    Returns both results as one table.
    """
    result = activity_and_visitors(lake).persist()
    print_rows(result.select(*PRODUCT_HOUR, *COUNT_COLUMNS))
    print_rows(result.select(*PRODUCT_HOUR, "unique_visitors"))
    return result.select(*RESULT_COLUMNS)


def batch_job_sql(as_of_s: int) -> str:
    """Expected-result SQL (DuckDB) for the batch job's result."""
    return f"""
SELECT product, timestamp_hour,
       count(*) FILTER (WHERE action = 'purchase') AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view') AS page_view_count,
       count(DISTINCT visitor) AS unique_visitors
FROM activity_lake WHERE timestamp_hour >= (CAST({int(as_of_s)} AS BIGINT) - 21600) * 1000
GROUP BY product, timestamp_hour
"""


def upsert_sql(as_of_s: int, run_id: int, written_at: str) -> str:
    """Expected-result SQL (DuckDB) for the batch output after one upserted run."""
    return f"""
WITH n AS (
  SELECT CAST({int(run_id)} AS BIGINT) AS run_id, product, timestamp_hour,
         count(*) FILTER (WHERE action = 'purchase') AS purchase_count,
         count(*) FILTER (WHERE action = 'add_to_cart') AS add_to_cart_count,
         count(*) FILTER (WHERE action = 'page_view') AS page_view_count,
         CAST(TIMESTAMPTZ '{written_at}' AS TIMESTAMPTZ) AS written_at
  FROM activity_lake WHERE timestamp_hour >= (CAST({int(as_of_s)} AS BIGINT) - 21600) * 1000
  GROUP BY product, timestamp_hour)
SELECT * FROM n
UNION ALL
SELECT * FROM batch_output WHERE timestamp_hour NOT IN (SELECT timestamp_hour FROM n)
"""


__all__ = [
    "RESULT_COLUMNS", "batch_job_sql", "console_report", "read_batch_result", "repair_batch_output", "run_batch_job",
    "run_batch_job_on_folder", "upsert_run", "upsert_sql",
]
