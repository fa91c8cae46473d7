"""Where the tables of one data folder live, and the defaults derived from them.

A data folder holds one Parquet table per name: ``click_messages`` (a retained copy of the
topic), ``activity_lake`` (the archive), ``batch_output`` (appended batch results),
``product_lines`` and ``referrer_lines`` (raw lookup lists).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.schemas import BATCH_OUTPUT
from clickpulse.sources.catalog import read_lines
from clickpulse.sources.lake import read_lake
from clickpulse.sources.topic import read_topic_table


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_topic_table(spark, table_path(folder, "click_messages"))


def lake(spark: SparkSession, folder: str) -> DataFrame:
    return read_lake(spark, table_path(folder, "activity_lake"))


def batch_output(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(BATCH_OUTPUT).parquet(table_path(folder, "batch_output"))


def product_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, table_path(folder, "product_lines"))


def referrer_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_lines(spark, table_path(folder, "referrer_lines"))


def archive_as_of_s(activity: DataFrame) -> int:
    """The end of the newest archived hour, in epoch seconds.

    Reports over a stored snapshot run "as of" the end of its data rather than the wall clock,
    so that rerunning them gives the same cutoff. Reads one aggregate value.
    """
    newest = activity.select(F.max("timestamp_hour")).first()[0]
    return 0 if newest is None else (int(newest) + 3_600_000) // 1000


ARCHIVE_AS_OF_SQL = "(SELECT (max(timestamp_hour) + 3600000) // 1000 FROM activity_lake)"
