"""Abandoned carts, served while the stream runs.

A visitor's add to the cart is open until they buy the same product at or after it. Messages come in
any order, so what counts is the time of the events: every micro-batch stores its adds per visitor,
product and time and its latest purchases, and the served view weighs them against each other when
it is read. A purchase that comes late thus withdraws its row with the batch that brings it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.sources.topic_sql import GOOD_MESSAGES
from clickpulse.streaming.jobs import latest_version, remove_own_folder, serve_view

ABANDONED_AFTER_MS = 120 * 60 * 1000

#: Latest purchase of each product by each visitor, from stored steps.
PURCHASES = """SELECT visitor, product, max(purchased_at) AS purchased_at FROM {steps}
WHERE purchased_at IS NOT NULL GROUP BY visitor, product"""

#: Adds that no purchase of the same product follows, one row per time.
OPEN_ADDS = f"""SELECT a.visitor, a.product, a.added_at, sum(a.add_count) AS add_count
FROM (SELECT * FROM {{steps}} WHERE added_at IS NOT NULL) a LEFT ANTI JOIN ({PURCHASES}) b
ON a.visitor = b.visitor AND a.product <=> b.product AND b.purchased_at >= a.added_at
GROUP BY a.visitor, a.product, a.added_at"""

CARTS = f"""SELECT visitor, product, max(added_at) AS last_added_at, sum(add_count) AS add_count
FROM ({OPEN_ADDS}) GROUP BY visitor, product
HAVING max(added_at) <= (SELECT max(newest) FROM {{steps}}) - {{after_ms}}"""

ABANDONED_CARTS_SQL = GOOD_MESSAGES + """
SELECT visitor, product, max(adjustedTimestamp) AS last_added_at, count(*) AS add_count
FROM g a WHERE action = 'add_to_cart' AND visitor IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM g p WHERE p.action = 'purchase' AND p.visitor = a.visitor
    AND p.product IS NOT DISTINCT FROM a.product AND p.adjustedTimestamp >= a.adjustedTimestamp)
GROUP BY visitor, product
HAVING max(adjustedTimestamp) <= (SELECT max(adjustedTimestamp) FROM g) - 7200000
"""


def cart_steps(events: DataFrame) -> DataFrame:
    """What some events say about carts: adds per time, latest purchases, and the newest event of any kind.

    Events without a visitor belong to no cart; only their time counts.
    """
    time, action = F.col("adjustedTimestamp"), F.col("action")
    clicks = (events.where(F.col("visitor").isNotNull() & action.isin("add_to_cart", "purchase"))
              .groupBy("visitor", "product", F.when(action == "add_to_cart", time).alias("added_at"))
              .agg(F.count_if(action == "add_to_cart").alias("add_count"),
                   F.max(F.when(action == "purchase", time)).alias("purchased_at")))
    return clicks.unionByName(events.agg(F.max(time).alias("newest")), allowMissingColumns=True)


class AbandonedCarts:
    """``foreachBatch`` sink that keeps the catalog view ``name`` on carts left for ``after_ms``.

    Each micro-batch writes one small step, in a folder of its own that a retry writes again.
    After ``merge_every`` batches the steps become one, without the adds that were bought since. The
    purchases stay, as an add may still come that is older than they are. The view always reads the
    last merged step and those after it, so its result depends neither on the order of messages nor on
    where batches end.
    """

    def __init__(self, path: str, name: str, after_ms: int = ABANDONED_AFTER_MS, merge_every: int = 32):
        self.path, self.name, self.after_ms, self.merge_every = path, name, after_ms, merge_every
        self._made: list[tuple[int, str]] = []

    def _steps(self, merged: int | None, until: int) -> str:
        """The stored steps of batches before ``until`` as a table: merged up to a batch, then one by one."""
        folders = [f"steps/version={n}" for n in range(merged or 0, until)]
        if merged is not None:
            folders.append(f"merged/version={merged}")
        return "(" + " UNION ALL ".join(f"SELECT * FROM parquet.`{self.path}/{f}`" for f in folders) + ")"

    def _merge(self, spark: SparkSession, merged: int | None, batch_id: int) -> None:
        steps = self._steps(merged, batch_id)
        parts = [spark.sql(OPEN_ADDS.format(steps=steps)), spark.sql(PURCHASES.format(steps=steps)),
                 spark.sql(f"SELECT max(newest) AS newest FROM {steps}")]
        rows = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
        self._write(rows, "merged", batch_id)

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        path = f"{self.path}/{kind}/version={batch_id}"
        rows.select("visitor", "product", "added_at", "add_count", "purchased_at", "newest").write.mode("overwrite").parquet(path)
        self._made.append((batch_id, path))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        self._write(cart_steps(batch), "steps", batch_id)
        found = latest_version(spark, f"{self.path}/merged", batch_id)
        merged = int(found.rsplit("=", 1)[1]) if found else None
        unread = -1
        if batch_id - (merged or 0) >= self.merge_every:
            self._merge(spark, merged, batch_id)
            unread, merged = merged or 0, batch_id  # readers may still be in the view before this one
        serve_view(spark, self.name, CARTS.format(steps=self._steps(merged, batch_id + 1), after_ms=self.after_ms))
        for made, path in self._made:
            if made < unread:
                remove_own_folder(spark, path)
        self._made = [m for m in self._made if m[0] >= unread]
