"""The activity lake: archived events as Parquet, partitioned by topic, Kafka partition and hour.

The hour is a partition column, so filters on it prune folders before any file is opened, and
scans read only the columns a query uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.schemas import LAKE, LAKE_COLUMNS, LAKE_PARTITION_COLUMNS


def read_lake(spark: SparkSession, path: str) -> DataFrame:
    """Scan a lake folder (or table file) with the declared lake schema.

    Declaring the schema fixes the partition column types (``kafkaPartition INT``,
    ``timestamp_hour BIGINT``) instead of inferring them from folder names.
    """
    return spark.read.schema(LAKE).parquet(path).select(*LAKE_COLUMNS)


def lake_rows(events: DataFrame) -> DataFrame:
    """Shape decoded events with lineage columns into lake rows (column order of the lake)."""
    return events.select(*[F.col(c).cast(LAKE[c].dataType).alias(c) for c in LAKE_COLUMNS])


#: Rows of one partition folder that go into one file.
FILE_ROWS = 1_000_000


def write_lake(rows: DataFrame, path: str, mode: str = "append",
               max_records_per_file: int | None = None) -> None:
    """Write lake rows nested by topic, kafkaPartition and timestamp_hour, in that order.

    A folder's rows meet in one task and make one file, however large the lake is; opening files
    would otherwise take longer than writing rows. A folder of more than ``FILE_ROWS`` rows is dealt
    over several tasks, so a hot hour never lands in a single one. ``rows`` are read twice, first
    only to count them by folder.
    """
    rows = lake_rows(rows)
    # one row for each folder
    folders = rows.groupBy(*LAKE_PARTITION_COLUMNS).agg(F.ceil(F.count("*") / FILE_ROWS).alias("files"))
    share = F.pmod(F.xxhash64(*LAKE_COLUMNS), F.coalesce("files", F.lit(1)))
    clustered = (rows.join(F.broadcast(folders), LAKE_PARTITION_COLUMNS, "left").withColumn("share", share)
                 .repartition(*LAKE_PARTITION_COLUMNS, "share").select(*LAKE_COLUMNS))
    writer = clustered.write.mode(mode).partitionBy(*LAKE_PARTITION_COLUMNS)
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", str(max_records_per_file))
    writer.parquet(path)


def dedup_replays(lake: DataFrame) -> DataFrame:
    """Keep rows equal in all twelve lake columns once (nulls compare equal).

    A micro-batch written twice repeats whole rows, offsets included; rows that differ in any
    column all stay. The shuffle is keyed by the whole row, so a hot product or hour spreads
    over many tasks.
    """
    return by_whole_row(lake).dropDuplicates(LAKE_COLUMNS)


def by_whole_row(lake: DataFrame) -> DataFrame:
    """The lake's rows dealt so that equal ones meet in a task.

    Nearly all rows differ, so a task that groups what it reads from a file before the shuffle
    would only gather the whole file in memory.
    """
    return deal(lake.select(*LAKE_COLUMNS), tasks_for(lake), *LAKE_COLUMNS)


#: Rows that one task groups or sorts, and so holds in memory.
TASK_ROWS = 250_000


def tasks_for(rows: DataFrame, task_rows: int | None = None) -> int:
    """How many tasks share the rows. Counting a stored table reads only the footers of its files."""
    return -(-rows.count() // (task_rows or TASK_ROWS))


def deal(rows: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """Rows equal in ``columns`` meet in one task, of ``tasks`` if that is more than run at once."""
    if tasks > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(tasks, *columns)
    return rows.repartition(*columns)


def replayed_batches(lake: DataFrame) -> DataFrame:
    """Micro-batch ranges whose rows the lake holds more than once.

    Per (topic, kafkaPartition, fromOffset, untilOffset): ``rows`` stored, ``distinct_rows`` and
    ``extra_rows``, the copies a de-duplication would drop. Identical rows are first counted
    per whole row (a shuffle keyed by the row, spread evenly), then per range.
    """
    per_row = by_whole_row(lake).groupBy(*LAKE_COLUMNS).agg(F.count("*").alias("copies"))
    per_batch = per_row.groupBy("topic", "kafkaPartition", "fromOffset", "untilOffset").agg(
        F.sum("copies").cast("long").alias("rows"), F.count("*").alias("distinct_rows"))
    return (per_batch.withColumn("extra_rows", F.col("rows") - F.col("distinct_rows"))
            .where(F.col("extra_rows") > 0))


def compact_lake(spark: SparkSession, source: str, target: str,
                 max_records_per_file: int = 5_000_000) -> DataFrame:
    """Rewrite a lake folder into a new folder with fewer, larger files per partition folder.

    The source is left untouched and the target only becomes complete when the write job
    commits, so readers use either the old folder or the new one, never a mix. Point readers
    (or a catalog table, with ``ALTER TABLE ... SET LOCATION``) at ``target`` afterwards.
    Returns the rewritten folder's rows.
    """
    write_lake(read_lake(spark, source), target, mode="errorifexists",
               max_records_per_file=max_records_per_file)
    return read_lake(spark, target)


LAKE_REPLAYED_BATCHES_SQL = """
SELECT topic, kafkaPartition, fromOffset, untilOffset, sum(copies)::BIGINT AS rows, count(*) AS distinct_rows,
       sum(copies)::BIGINT - count(*) AS extra_rows
FROM (SELECT topic, kafkaPartition, fromOffset, untilOffset, timestamp_hour, referrer, action, prevPage, page,
             visitor, product, adjustedTimestamp, count(*) AS copies FROM activity_lake GROUP BY ALL)
GROUP BY topic, kafkaPartition, fromOffset, untilOffset
HAVING sum(copies) > count(*)
"""


def files_per_partition_folder(spark: SparkSession, path: str) -> DataFrame:
    """Number of data files in each partition folder of a lake (for compaction checks)."""
    files = spark.read.schema(LAKE).parquet(path).select(F.input_file_name().alias("file"))
    folder = F.regexp_extract("file", "^(.*)/[^/]+$", 1)
    return (files.distinct().groupBy(folder.alias("folder"))
            .agg(F.count("*").alias("files")))
