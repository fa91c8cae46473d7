"""Upkeep of the batch job's output table: latest row per key, and hour-wise upserts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickpulse.schemas import BATCH_OUTPUT, COUNT_COLUMNS, PRODUCT_HOUR


def latest_per_key(batch_output: DataFrame) -> DataFrame:
    """Per (product, timestamp_hour), the row of the latest run.

    Latest means the largest ``written_at``, then the largest ``run_id``. Whole repeated rows
    count once. A single ``max`` over a struct ordered by those fields does it with partial
    aggregation (no sort of a key's rows), so a key written by many runs stays cheap.
    """
    order = F.struct("written_at", "run_id", *COUNT_COLUMNS)
    best = batch_output.groupBy(*PRODUCT_HOUR).agg(F.max(order).alias("_best"))
    return best.select(
        "_best.run_id", "product", "timestamp_hour", *[f"_best.{c}" for c in COUNT_COLUMNS],
        "_best.written_at")


def stamp_run(counts: DataFrame, run_id: int, written_at) -> DataFrame:
    """Shape action counts as batch-output rows of one run."""
    return counts.select(
        F.lit(run_id).cast("long").alias("run_id"), *PRODUCT_HOUR, *COUNT_COLUMNS,
        F.lit(written_at).cast("timestamp").alias("written_at"))


def upsert_hours(rows: DataFrame, path: str) -> None:
    """Write rows into an hour-partitioned output, replacing only the hours they contain.

    Dynamic partition overwrite: every existing row of a written hour is replaced, including
    products the new rows lack; all other hour folders stay as they are.
    """
    (rows.select(*[F.col(f.name).cast(f.dataType) for f in BATCH_OUTPUT.fields])
     .hint("rebalance", "timestamp_hour")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("timestamp_hour").parquet(path))


def hour_digests(counts: DataFrame, agree: Column | None = None) -> DataFrame:
    """Per hour, how many keys it has and a digest of them and their counts that no order changes.

    ``counts`` has one row per product and hour; ``agree`` says whether a row can be relied on.
    """
    fields = ["product", *COUNT_COLUMNS]
    return counts.groupBy("timestamp_hour").agg(F.struct(
        F.count("*").alias("keys"), F.bit_xor(F.xxhash64(*fields)).alias("a"), F.bit_xor(F.xxhash64(F.lit(1), *fields)).alias("b"),
        F.min(F.lit(True) if agree is None else agree).alias("agree")).alias("digest"))


def stored_counts(batch_output: DataFrame) -> DataFrame:
    """Per product and hour, the counts of its latest run, and whether all rows of that run ``agree``.

    The latest rows that are largest and smallest by their counts are found in one aggregation.
    """
    run = ["written_at", "run_id"]
    best = batch_output.groupBy(*PRODUCT_HOUR).agg(
        F.max(F.struct(*run, *COUNT_COLUMNS)).alias("high"), F.max(F.struct(*run, *[(-F.col(c)).alias(c) for c in COUNT_COLUMNS])).alias("low"))
    agree = F.lit(True)
    for c in COUNT_COLUMNS:
        agree = agree & (F.col("high")[c] == -F.col("low")[c])
    return best.select(*PRODUCT_HOUR, *[F.col("high")[c].alias(c) for c in COUNT_COLUMNS], agree.alias("agree"))


def wrong_hours(recount: DataFrame, batch_output: DataFrame) -> DataFrame:
    """Hours of ``recount`` whose stored keys or counts differ from it in any way, or are missing."""
    old = stored_counts(batch_output)
    old = hour_digests(old, F.col("agree")).withColumnRenamed("digest", "stored")
    return (hour_digests(recount).join(old, "timestamp_hour", "left")
            .where(~F.col("digest").eqNullSafe(F.col("stored"))).select("timestamp_hour"))


BATCH_OUTPUT_LATEST_SQL = """
SELECT run_id, product, timestamp_hour, purchase_count, add_to_cart_count, page_view_count, written_at
FROM (SELECT *, row_number() OVER (PARTITION BY product, timestamp_hour
                                   ORDER BY written_at DESC, run_id DESC, purchase_count DESC,
                                            add_to_cart_count DESC, page_view_count DESC) AS rn
      FROM batch_output)
WHERE rn = 1
"""
