"""A copy of the lake laid out for questions about single visitors.

Rows are sorted by visitor, so a visitor's events lie in few row groups. Parquet's smallest and
largest values rule out most files, and a Bloom filter rules out those that could hold a visitor but
do not. New rows can be appended as further sorted files.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.operators.offsets import unread_messages
from clickpulse.schemas import EVENT_FIELDS, LAKE
from clickpulse.sources.lake import FILE_ROWS, dedup_replays, tasks_for
from clickpulse.sources.topic import DEFAULT_TOPIC, good_events
from clickpulse.sources.topic_sql import GOOD_MESSAGES

ROW_GROUP_BYTES = 16 << 20
#: Different visitors for which a file's Bloom filter is sized.
VISITORS_PER_FILE = 1_000_000

VISITOR_EVENTS_SQL = GOOD_MESSAGES + """,
ends AS (SELECT kafkaPartition, max(untilOffset) AS until FROM activity_lake WHERE topic = 'shop-clicks' GROUP BY ALL),
e AS (SELECT 'lake' AS source, * FROM (SELECT DISTINCT * FROM activity_lake)
      UNION ALL BY NAME
      SELECT 'topic' AS source, g.* FROM g LEFT JOIN ends ON kafkaPartition = "partition" WHERE until IS NULL OR "offset" >= until)
SELECT source, adjustedTimestamp, referrer, action, prevPage, visitor, page, product FROM e WHERE visitor IN ('Visitor-7', 'Visitor-104')
"""


def write_visitor_store(lake: DataFrame, path: str, row_group_bytes: int = ROW_GROUP_BYTES, visitors_per_file: int = VISITORS_PER_FILE) -> None:
    """Append the lake's rows to the store in ``path``, copies of a row once. Rows without a visitor are left out.

    Ranges also split by time, so a visitor with very many events fills several files. A file has
    about ``FILE_ROWS`` rows at most, which one task sorts.
    """
    files, order = tasks_for(lake, FILE_ROWS), ("visitor", "adjustedTimestamp")
    rows = dedup_replays(lake).where("visitor IS NOT NULL")
    many = files > lake.sparkSession.sparkContext.defaultParallelism
    ((rows.repartitionByRange(files, *order) if many else rows.repartitionByRange(*order))
     .sortWithinPartitions(*order).write.mode("append")
     .option("parquet.block.size", row_group_bytes)
     .option("parquet.bloom.filter.enabled#visitor", "true")
     .option("parquet.bloom.filter.expected.ndv#visitor", visitors_per_file)
     .parquet(path))


def stored_events(spark: SparkSession, path: str, visitors: Iterable[str]) -> DataFrame:
    """The stored lake rows of the given visitors; names are compared exactly."""
    return spark.read.schema(LAKE).parquet(path).where(F.col("visitor").isin(list(visitors)))


def visitor_events(spark: SparkSession, path: str, lake: DataFrame, messages: DataFrame, visitors: Iterable[str],
                   topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every event held on the given visitors: from the store in ``path``, and from messages that ``lake`` does not have yet."""
    names = list(visitors)
    waiting = good_events(unread_messages(messages, lake, topic)).where(F.col("visitor").isin(names))
    return (stored_events(spark, path, names).select(F.lit("lake").alias("source"), *EVENT_FIELDS)
            .unionByName(waiting.select(F.lit("topic").alias("source"), *EVENT_FIELDS)))
