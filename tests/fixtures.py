"""Small hand-built inputs: click messages shaped like Spark's Kafka source."""

import datetime as dt
import json

from clickpulse.schemas import KAFKA_MESSAGE, LAKE

H0 = 1704067200000  # 2024-01-01 00:00 UTC, epoch ms
ARRIVAL0 = 1704067200000
UTC = dt.timezone.utc

# The edge cases: (batch, partition, offset, ms after H0 or None for a null payload,
# action, visitor, product). Each batch is one 4-second micro-batch of arrival time.
EDGE_ROWS = [
    (0, 0, 97, 0, "page_view", "v1", "A"),
    (0, 0, 98, 1000, "page_view", "v1", "A"),
    (0, 1, 0, 3599999, "page_view", "v2", "A"),
    (0, 1, 1, 3600000, "page_view", "v2", "A"),
    (1, 0, 99, 2000, "purchase", "v1", "A"),
    (1, 0, 100, None, None, None, None),
    (1, 0, 101, 3000, "purchase", "v3", "A"),
    (1, 1, 2, 4000, "add_to_cart", None, "B"),
    (1, 1, 3, 5000, "signup", "v4", "C"),
    (2, 0, 102, 18000000, "page_view", "v1", "A"),
    (3, 0, 103, 18001000, "page_view", "v5", "A"),
    (4, 1, 4, 6000, "page_view", "v6", "A"),
]


def event_payload(ms, action, visitor, product, referrer="Direct", page="Page-1", prev=""):
    event = {"adjustedTimestamp": ms, "referrer": referrer, "action": action, "prevPage": prev,
             "visitor": visitor, "page": page, "product": product}
    return json.dumps(event).encode("utf-8")


def message_row(batch, partition, offset, value, topic="shop-clicks", key=None):
    arrival = dt.datetime.fromtimestamp((ARRIVAL0 + batch * 4000 + 1) / 1000, tz=UTC)
    return (key, value, topic, partition, offset, arrival, 0)


def edge_messages(spark):
    rows = []
    for batch, part, offset, ms, action, visitor, product in EDGE_ROWS:
        value = None if ms is None else event_payload(H0 + ms, action, visitor, product)
        rows.append(message_row(batch, part, offset, value))
    return spark.createDataFrame(rows, KAFKA_MESSAGE)


def lake_frame(spark, rows):
    """Lake rows from dicts; missing columns are null."""
    names = [f.name for f in LAKE.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LAKE)


def write_batch_files(folder, batches):
    """Write one Parquet file of Kafka rows per micro-batch, oldest first.

    File modification times increase with the batch, which is the order a file stream source
    with ``maxFilesPerTrigger=1`` reads them in.
    """
    import os
    import time

    import pyarrow as pa
    import pyarrow.parquet as pq

    schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                        ("partition", pa.int32()), ("offset", pa.int64()),
                        ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])
    os.makedirs(folder, exist_ok=True)
    base = time.time() - 10_000
    existing = len([f for f in os.listdir(folder) if f.endswith(".parquet")])
    for i, rows in enumerate(batches):
        n = existing + i
        cols = list(zip(*rows)) if rows else [[] for _ in range(7)]
        table = pa.table([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema)
        path = os.path.join(folder, f"batch-{n:06d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (base + n, base + n))


def edge_batches():
    """The edge-case messages grouped by micro-batch, as Kafka rows."""
    batches = {}
    for batch, part, offset, ms, action, visitor, product in EDGE_ROWS:
        value = None if ms is None else event_payload(H0 + ms, action, visitor, product)
        batches.setdefault(batch, []).append(message_row(batch, part, offset, value))
    return [batches[b] for b in sorted(batches)]
