"""Session settings for running the jobs on a cluster.

The jobs themselves set nothing global; a deployment applies these once per application.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
TARGET_PARTITION_BYTES = 128 * 1024 * 1024


def shuffle_partitions_for(input_bytes: int, cores: int) -> int:
    """Shuffle partitions for an input size: about one 128 MB partition per task, at least two
    waves of the cluster's cores."""
    return max(2 * cores, -(-input_bytes // TARGET_PARTITION_BYTES))


def apply_batch_settings(spark: SparkSession, input_bytes: int, cores: int) -> None:
    """Adaptive execution with skew handling and partition sizes that fit executor memory."""
    conf = spark.conf
    conf.set("spark.sql.adaptive.enabled", "true")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    conf.set("spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled", "true")
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", str(TARGET_PARTITION_BYTES))
    conf.set("spark.sql.files.maxPartitionBytes", str(TARGET_PARTITION_BYTES))
    conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(input_bytes, cores)))
    conf.set("spark.sql.session.timeZone", "UTC")


def apply_streaming_settings(spark: SparkSession, state_partitions: int) -> None:
    """State in RocksDB (spills to local disk, checkpointed to the shared folder) and a fixed
    number of state partitions.

    Both must be set before a query's first run: its checkpoint records them and a restart
    keeps them.
    """
    conf = spark.conf
    conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
    conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    conf.set("spark.sql.session.timeZone", "UTC")
