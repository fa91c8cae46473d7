"""Click-stream analytics on Spark.

Shop click events arrive on a Kafka topic as JSON messages. This package decodes and
validates them, archives them in a Parquet lake partitioned by topic, Kafka partition and
hour, and reports per product and hour: purchases, cart adds, page views, page views per
purchase and unique visitors (exact, or estimated with HyperLogLog sketches). The same
DataFrame functions serve batch jobs over the lake and restartable Structured Streaming
queries over the topic.

Layout:

- ``schemas``: the record shapes (Kafka rows, click events, lake rows, results).
- ``functions``: column expressions (hour bucket, action counts, ratios, JSON, log lines).
- ``sources``: the topic (batch or stream), the lake folder and the lookup lists.
- ``operators``: aggregations, visitor sketches, offset bookkeeping, batch-output upkeep.
- ``plans``: the batch job, the publish job and the exports.
- ``streaming``: the live streaming jobs, and batch recomputations of what the stream
  reports when fed in 4-second micro-batches (for audits, backfills and reconciliation).
"""

__all__ = ["schemas", "workspace"]
