"""Publishing events as messages and exporting them as log lines.

Events travel as UTF-8 JSON objects with exactly the seven event fields; a null field is JSON
null and strings keep their exact characters, so decoding a message gives back the event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickpulse.functions import event_json, log_fields, log_line
from clickpulse.schemas import EVENT_FIELDS
from clickpulse.sources.topic import DEFAULT_TOPIC, good_events


def encode_events(events: DataFrame) -> DataFrame:
    """The seven event fields and ``value``, the event's JSON as UTF-8 bytes."""
    return events.select(*EVENT_FIELDS, F.encode(event_json(), "UTF-8").alias("value"))


def to_messages(events: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Events as Kafka producer rows (key, value, topic), one message per event.

    The key is the visitor, so one visitor's events share a partition and keep their order.
    """
    return events.select(
        F.encode(F.col("visitor"), "UTF-8").alias("key"),
        F.encode(event_json(), "UTF-8").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish(messages: DataFrame, brokers: str | None = None, folder: str | None = None) -> None:
    """Write messages to Kafka with acknowledgement from all in-sync replicas.

    Without brokers (tests, backfills into files) the same rows go to a Parquet folder that
    stands in for the topic.
    """
    if brokers:
        (messages.write.format("kafka")
         .option("kafka.bootstrap.servers", brokers)
         .option("kafka.acks", "all")
         .save())
    elif folder:
        messages.write.mode("errorifexists").parquet(folder)
    else:
        raise ValueError("give Kafka brokers or a folder to publish to")


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read messages published to a folder."""
    return spark.read.schema("key BINARY, value BINARY, topic STRING").parquet(folder)


def decode_published(messages: DataFrame) -> DataFrame:
    """Decode published messages: null payloads skipped, bad ones left out."""
    return good_events(messages).select(*EVENT_FIELDS)


def write_log_lines(events: DataFrame, folder: str) -> DataFrame:
    """Write events as tab-separated log lines into a text folder; returns the lines.

    Each written line is the event's fields joined by tabs, ended by the writer's newline.
    """
    lines = events.select(log_line().alias("line"))
    events.select(log_fields().alias("value")).write.mode("errorifexists").text(folder)
    return lines


# Expected-result SQL (DuckDB): publishing then decoding gives back the lake's events.
PUBLISH_AND_DECODE_SQL = """
SELECT adjustedTimestamp, referrer, action, prevPage, visitor, page, product FROM activity_lake
"""

EVENT_LOG_LINES_SQL = """
SELECT coalesce(CAST(adjustedTimestamp AS VARCHAR), 'null') || chr(9) || coalesce(referrer, 'null') || chr(9)
       || coalesce(action, 'null') || chr(9) || coalesce(prevPage, 'null') || chr(9)
       || coalesce(visitor, 'null') || chr(9) || coalesce(page, 'null') || chr(9)
       || coalesce(product, 'null') || chr(10) AS line
FROM activity_lake
"""
