"""The click topic: reading messages, decoding payloads and setting bad ones aside.

Messages have Spark's Kafka source columns (``key, value, topic, partition, offset, timestamp,
timestampType``). They come from Kafka itself, or from a table or folder of rows shaped like it
(a retained copy of the topic), which is how tests and replays feed the same code.

A payload is *good* when it is valid UTF-8, parses as one JSON object and carries
``adjustedTimestamp`` as an unquoted JSON integer. Missing event fields decode as null and extra
fields are ignored. Null payloads are skipped (they are neither good nor bad); every other
payload is *bad* and goes to the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.functions import hour_bucket, int_div
from clickpulse.schemas import EVENT, EVENT_FIELDS, KAFKA_MESSAGE

DEFAULT_TOPIC = "shop-clicks"
MESSAGE_KEY = ["topic", "partition", "offset"]
# Micro-batches of the click stream are 4-second slots of the message (arrival) time.
SLOT_MS = 4000

_CORRUPT = "_corrupt_record"
# A payload is parsed as the only element of an array, because the parser ignores what follows a
# complete top-level object.
_PARSE_SCHEMA = T.StructType([T.StructField("event", T.ArrayType(T.StructType(list(EVENT.fields)))),
                              T.StructField(_CORRUPT, T.StringType())])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT,
                  "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

GOOD, BAD, NULL = "good", "bad", "null"


def read_topic_table(spark: SparkSession, path: str) -> DataFrame:
    """A retained copy of the topic stored as Parquet with the Kafka source columns."""
    return spark.read.schema(KAFKA_MESSAGE).parquet(path)


def read_kafka(spark: SparkSession, brokers: str, topic: str,
               starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to one topic on Kafka as a stream. Offsets are tracked by the checkpoint.

    The stream fails when Kafka has removed messages it has not read; pass
    ``failOnDataLoss="false"`` to go on without them.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", "true"))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic_files_stream(spark: SparkSession, folder: str, file_glob: str = "*",
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Kafka-shaped Parquet files as a stream (each new file is new messages)."""
    reader = spark.readStream.schema(KAFKA_MESSAGE).option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def subscribe(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages of one topic. The filter reaches the Parquet scan when reading a table."""
    return messages.where(F.col("topic") == F.lit(topic))


def one_per_offset(messages: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Rows equal in these three are copies of one message, equal in every column, so
    de-duplicating whole rows keeps exactly one per offset. Grouping by the whole row lets
    Spark use hash aggregation (no sort and no ``first`` over strings), and it fixes the
    exchange's columns, so every branch of a query that reuses the same events reads one
    shuffle instead of decoding and shuffling the topic again.
    """
    return messages.dropDuplicates()


def slot(timestamp: Column | str = "timestamp") -> Column:
    """The 4-second micro-batch slot of a message, from its arrival time."""
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return int_div(F.unix_millis(ts), SLOT_MS)


def decode(messages: DataFrame) -> DataFrame:
    """Add the decoded event fields and ``payload_status`` ('good', 'bad' or 'null').

    Only the event fields of good payloads are set; bad payloads keep their raw ``value``.
    The parsed struct is unpacked by a generator (``inline``), which filters cannot be pushed
    through, so each payload is parsed exactly once however many columns and filters use it.
    Filters on the raw message (topic, null or invalid UTF-8 payloads) still run before parsing.
    """
    text = F.concat(F.lit('{"event":['), F.col("value").cast("string"), F.lit("]}"))
    parsed = F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS)
    keep = [c for c in messages.columns if c not in EVENT_FIELDS and c not in ("event", _CORRUPT)]
    unpacked = messages.select(*keep, F.inline(F.array(parsed)))
    good = (F.is_valid_utf8(F.col("value"))
            & F.col(_CORRUPT).isNull()
            & (F.size("event") == 1)
            & F.get("event", F.lit(0))["adjustedTimestamp"].isNotNull())
    status = (F.when(F.col("value").isNull(), F.lit(NULL))
              .when(good, F.lit(GOOD))
              .otherwise(F.lit(BAD)))
    fields = [F.when(status == GOOD, F.get("event", F.lit(0))[name]).alias(name) for name in EVENT_FIELDS]
    return unpacked.select(*keep, status.alias("payload_status"), *fields)


def good_events(messages: DataFrame) -> DataFrame:
    """Decoded events of good payloads, with the message columns but not the raw bytes.

    Null and invalid UTF-8 payloads are filtered before parsing, next to the scan.
    """
    present = messages.drop("key").where(F.col("value").isNotNull() & F.is_valid_utf8(F.col("value")))
    decoded = decode(present)
    return decoded.where(F.col("payload_status") == GOOD).drop("payload_status", "value")


def bad_payloads(messages: DataFrame) -> DataFrame:
    """The quarantine: messages whose payload is present but cannot be decoded."""
    decoded = decode(messages)
    return decoded.where(F.col("payload_status") == BAD).select(*messages.columns)


def bad_payload_kind() -> Column:
    """Why a bad payload failed: 'invalid_utf8', 'malformed_json' (cut off, not JSON, or not an
    object), 'missing_timestamp' or 'timestamp_not_integer'."""
    text = F.col("value").cast("string")
    keys = F.json_object_keys(text)
    has_ts = F.coalesce(F.array_contains(keys, F.lit("adjustedTimestamp")), F.lit(False))
    ts_text = F.get_json_object(text, "$.adjustedTimestamp")
    return (F.when(~F.is_valid_utf8(F.col("value")), F.lit("invalid_utf8"))
            .when(keys.isNull(), F.lit("malformed_json"))
            .when(~has_ts | ts_text.isNull(), F.lit("missing_timestamp"))
            .otherwise(F.lit("timestamp_not_integer")))


def quarantine_summary(bad: DataFrame) -> DataFrame:
    """Bad payloads per topic, partition, UTC arrival day and kind, with their offset span."""
    day = F.to_date(F.timestamp_millis(F.unix_millis("timestamp")))
    return (bad.select("topic", "partition", "offset", day.alias("arrival_day"),
                       bad_payload_kind().alias("kind"))
            .groupBy("topic", "partition", "arrival_day", "kind")
            .agg(F.count("*").alias("messages"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset")))


def with_hour(events: DataFrame) -> DataFrame:
    """Add ``timestamp_hour``, the start of the event's UTC hour."""
    return events.withColumn("timestamp_hour", hour_bucket("adjustedTimestamp"))


def retained_events(messages: DataFrame, topic: str = DEFAULT_TOPIC,
                    fields: list[str] | None = None) -> DataFrame:
    """Good events of one topic, one per message, with partition, offset, slot and hour.

    Decoding happens before de-duplication, so the shuffle carries the decoded ``fields``
    (default all seven), not the raw payload bytes.
    """
    fields = fields or EVENT_FIELDS
    events = good_events(subscribe(messages, topic))
    events = events.select("topic", "partition", "offset", slot("timestamp").alias("slot"), *fields)
    return with_hour(one_per_offset(events))
