"""Record shapes shared by the batch and streaming code."""

from pyspark.sql import types as T

# The seven fields of a click event, in wire order.
EVENT_FIELDS = ["adjustedTimestamp", "referrer", "action", "prevPage", "visitor", "page", "product"]
EVENT_STRING_FIELDS = EVENT_FIELDS[1:]

EVENT = T.StructType(
    [T.StructField("adjustedTimestamp", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in EVENT_STRING_FIELDS]
)

# Rows as Spark's Kafka source delivers them.
KAFKA_MESSAGE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Archived events. Partition folders are topic / kafkaPartition / timestamp_hour.
LAKE_COLUMNS = [
    "timestamp_hour", "referrer", "action", "prevPage", "page", "visitor", "product",
    "topic", "kafkaPartition", "fromOffset", "untilOffset", "adjustedTimestamp",
]
LAKE_PARTITION_COLUMNS = ["topic", "kafkaPartition", "timestamp_hour"]
LAKE = T.StructType([
    T.StructField("timestamp_hour", T.LongType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("prevPage", T.StringType()),
    T.StructField("page", T.StringType()),
    T.StructField("visitor", T.StringType()),
    T.StructField("product", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafkaPartition", T.IntegerType()),
    T.StructField("fromOffset", T.LongType()),
    T.StructField("untilOffset", T.LongType()),
    T.StructField("adjustedTimestamp", T.LongType()),
])

# Appended results of earlier batch runs.
BATCH_OUTPUT = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("timestamp_hour", T.LongType()),
    T.StructField("purchase_count", T.LongType()),
    T.StructField("add_to_cart_count", T.LongType()),
    T.StructField("page_view_count", T.LongType()),
    T.StructField("written_at", T.TimestampType()),
])

# Result keys and counts.
PRODUCT_HOUR = ["product", "timestamp_hour"]
COUNT_COLUMNS = ["purchase_count", "add_to_cart_count", "page_view_count"]
