"""A stored copy of a topic as a stream that can start at any offset, like Kafka itself.

``write_topic_copy`` lays messages out by partition and offset block. The ``topic_copy`` source keeps
its own offsets: it starts where it is told, opens only the blocks a micro-batch needs, takes a bounded
number of offsets at a time, and stops with an error where messages were removed before they were
read, unless told to go on.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
import pyarrow.fs as pafs
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from clickpulse.schemas import KAFKA_MESSAGE
from clickpulse.sources.topic import DEFAULT_TOPIC, one_per_offset, subscribe

#: Offsets in one folder of a copy, and in one task of a micro-batch.
BLOCK_OFFSETS = 200_000
#: Messages that a task decodes at a time, and bytes of a row group, which it reads at once.
BATCH_ROWS, ROW_GROUP_BYTES = 10_000, 4 << 20
COLUMNS = [f.name for f in KAFKA_MESSAGE.fields]


def write_topic_copy(messages: DataFrame, path: str, topic: str = DEFAULT_TOPIC) -> None:
    """Store each message of ``topic`` once, by partition and block of offsets."""
    rows = one_per_offset(subscribe(messages, topic))
    rows = rows.withColumns({"p": F.col("partition"), "block": F.floor(F.col("offset") / BLOCK_OFFSETS)})
    (rows.repartition("p", "block").write.mode("append").option("parquet.block.size", ROW_GROUP_BYTES)
     .partitionBy("p", "block").parquet(path))


class OffsetRange(InputPartition):
    def __init__(self, folder: str, start: int, end: int):
        self.folder, self.start, self.end = folder, start, end


def open_folder(path: str) -> tuple[pafs.FileSystem, str]:
    if path.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + path[5:].lstrip("/")
    return pafs.FileSystem.from_uri(path) if "://" in path else (pafs.LocalFileSystem(), path)


class TopicCopyReader(DataSourceStreamReader):
    """Offsets are ``{partition: next offset to read}``."""

    def __init__(self, options: dict[str, str]):
        self.fs, self.path = open_folder(options["path"])
        self.most = int(options.get("maxOffsetsPerTrigger", 0))
        self.strict = options.get("failOnDataLoss", "true").lower() != "false"
        self.told = {p: int(o) for p, o in json.loads(options.get("startingOffsets", "{}")).items() if int(o) >= 0}
        self.position: dict[str, int] | None = None

    def folders(self, path: str, name: str) -> dict[int, str]:
        found = self.fs.get_file_info(pafs.FileSelector(path, allow_not_found=True))
        return {int(f.base_name[len(name) + 1:]): f.path for f in found if f.base_name.startswith(name + "=")}

    def retained(self) -> dict[str, tuple[int, int]]:
        """Per partition, its first offset and the one after its last, from the first and last block's statistics."""
        spans = {}
        for partition, folder in self.folders(self.path, "p").items():
            blocks = self.folders(folder, "block")
            ends = [self.span(blocks[b]) for b in {min(blocks), max(blocks)}]
            spans[str(partition)] = (min(a for a, _ in ends), max(b for _, b in ends))
        return spans

    def span(self, folder: str) -> tuple[int, int]:
        lows, highs = [], []
        for file in self.fs.get_file_info(pafs.FileSelector(folder)):
            if file.base_name.endswith(".parquet"):
                with self.fs.open_input_file(file.path) as source:
                    meta = pq.ParquetFile(source).metadata
                for g in range(meta.num_row_groups):
                    columns = (meta.row_group(g).column(c) for c in range(meta.num_columns))
                    stats = next(c.statistics for c in columns if c.path_in_schema == "offset")
                    lows.append(stats.min)
                    highs.append(stats.max + 1)
        return min(lows), max(highs)

    def initialOffset(self) -> dict:
        self.position = {p: self.told.get(p, first) for p, (first, _) in self.retained().items()}
        return self.position

    def latestOffset(self) -> dict:
        spans = self.retained()
        at = self.position or self.told
        ends = {}
        for p, (first, last) in spans.items():
            start = at.get(p, first)
            ends[p] = max(start, min(last, max(start, first) + self.most) if self.most else last)
        self.position = ends
        return ends

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        self.position = dict(end)
        spans, ranges = self.retained(), []
        for p, until in end.items():
            begin, first = start.get(p, spans[p][0]), spans[p][0]
            if begin < min(first, until) and self.strict:
                raise ValueError(f"partition {p}: offsets {begin} to {min(first, until) - 1} are no longer there; set failOnDataLoss to false to go on without them")
            for block, folder in sorted(self.folders(f"{self.path}/p={p}", "block").items()):
                a, b = max(begin, block * BLOCK_OFFSETS), min(until, (block + 1) * BLOCK_OFFSETS)
                if a < b:
                    ranges.append(OffsetRange(folder, a, b))
        return ranges

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        wanted = (pc.field("offset") >= partition.start) & (pc.field("offset") < partition.end)
        files = ds.dataset(partition.folder, filesystem=self.fs, format="parquet")
        schema = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()),
                            ("offset", pa.int64()), ("timestamp", pa.timestamp("us", "UTC")), ("timestampType", pa.int32())])
        for batch in files.to_batches(columns=COLUMNS, filter=wanted, batch_size=BATCH_ROWS, batch_readahead=1, fragment_readahead=1, use_threads=False):
            if batch.num_rows:
                yield batch.cast(schema)
        pa.default_memory_pool().release_unused()  # the worker lives on, and its memory counts for the next task


class TopicCopy(DataSource):
    @classmethod
    def name(cls) -> str:
        return "topic_copy"

    def schema(self):
        return KAFKA_MESSAGE

    def streamReader(self, schema) -> TopicCopyReader:
        return TopicCopyReader(self.options)


def read_topic_copy(spark: SparkSession, path: str, starting_offsets: str | None = None, max_offsets_per_trigger: int | None = None,
                    fail_on_data_loss: bool = True, checkpoint: str | None = None) -> DataFrame:
    """The copy in ``path`` as a stream of messages.

    ``starting_offsets`` is JSON like Kafka's, ``{topic: {partition: offset}}``, where -2 or a missing
    partition means the first offset there is. It holds for a new query only. A restarted query goes on
    from its checkpoint; name that folder to keep its first micro-batch bounded as well.
    ``max_offsets_per_trigger`` bounds each partition's part of a micro-batch.
    """
    spark.dataSource.register(TopicCopy)
    starts = [v for v in json.loads(starting_offsets or "{}").values()]
    at = (checkpoint and last_position(spark, checkpoint)) or (starts[0] if starts else {})
    reader = (spark.readStream.format("topic_copy").option("path", path).option("startingOffsets", json.dumps(at))
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def last_position(spark: SparkSession, checkpoint: str) -> dict | None:
    """The offsets up to which the query of a checkpoint has planned to read, or None for a new one."""
    fs, path = open_folder(f"{checkpoint}/offsets")
    logs = [f for f in fs.get_file_info(pafs.FileSelector(path, allow_not_found=True)) if f.base_name.isdigit()]
    if not logs:
        return None
    with fs.open_input_stream(max(logs, key=lambda f: int(f.base_name)).path) as log:
        return json.loads(log.read().decode().splitlines()[2])
