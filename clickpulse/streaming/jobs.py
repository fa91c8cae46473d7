"""Live Structured Streaming jobs over the click topic.

- ``archive_stream``: resume after the lake's offsets, decode, quarantine bad payloads and
  append one lake row per good message, tagged with its micro-batch's offset range.
- ``counts_stream`` / ``visitors_stream``: running action counts (with views per purchase) and
  running visitor sketches per product and hour, held in Spark's state store.
- ``ServedTable``: publishes a query's result every micro-batch as a new immutable version
  folder and points a global temporary view at it, so other sessions read a complete
  version, never a half-written one.
- ``idle_expiry_counts``: running counts whose keys expire after a stretch of processing time
  without input (``applyInPandasWithState``).
- ``SketchTable``: a stored table of sketches that each micro-batch merges into, keyed by
  version so a retried batch rewrites its own version instead of merging twice.

Every query takes a stable checkpoint folder: restarting on it resumes where the last
committed micro-batch ended, with the state of that batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from clickpulse.functions import MS_PER_HOUR, action_counts, sketch_key, views_per_purchase
from clickpulse.operators.offsets import next_offsets
from clickpulse.operators.sketches import LG_CONFIG_K
from clickpulse.schemas import COUNT_COLUMNS, PRODUCT_HOUR
from clickpulse.sources.lake import lake_rows, read_lake, write_lake
from clickpulse.sources.topic import (
    BAD, DEFAULT_TOPIC, GOOD, NULL, SLOT_MS, decode, good_events, one_per_offset, slot,
    subscribe, with_hour)
from clickpulse.workspace import materialize

MICRO_BATCH = "4 seconds"
IDLE_TIMEOUT_MS = 120 * 60 * 1000


# ---------------------------------------------------------------- file system helpers


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created earlier in the same run."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)


def latest_version(spark: SparkSession, folder: str, below: int) -> str | None:
    """The newest ``version=<n>`` folder under ``folder`` with ``n < below``, if any.

    Sinks that merge over their previous version find it on the file system, so a restarted
    query continues from what it stored rather than from memory.
    """
    fs, p = _fs_path(spark, folder)
    if not fs.exists(p):
        return None
    best = None
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("version=") and name[8:].isdigit():
            n = int(name[8:])
            if n < below and (best is None or n > best):
                best = n
    return None if best is None else f"{folder}/version={best}"


def _start(writer, trigger: str | None):
    if trigger in (None, "availableNow"):
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()


# ---------------------------------------------------------------- sources


def resume_after_lake(messages: DataFrame, lake: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Keep messages at or past their partition's next archived offset (stream-static join).

    The offsets table has one row per topic partition, so it is broadcast. With Kafka itself,
    prefer ``startingOffsets`` (see ``operators.offsets.spec_for_kafka``) so old offsets are
    never fetched; this filter serves sources that cannot seek, such as a retained copy.
    """
    nxt = (next_offsets(lake.where(F.col("topic") == F.lit(topic)))
           .select(F.col("topic").alias("_rt"), F.col("kafkaPartition").alias("_rp"), "nextOffset"))
    joined = messages.join(F.broadcast(nxt),
                           (messages.topic == nxt._rt) & (messages.partition == nxt._rp), "left")
    return (joined.where(F.col("nextOffset").isNull() | (F.col("offset") >= F.col("nextOffset")))
            .select(*messages.columns))


def event_stream(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Good events of a message stream with ``slot`` and ``timestamp_hour``.

    Kafka delivers each offset once. A retained copy of a topic may repeat blocks of messages:
    remove them before streaming it (``sources.topic.one_per_offset``), since a watermark would
    also drop messages that are read late.
    """
    return with_hour(good_events(subscribe(messages, topic)).withColumn("slot", slot("timestamp")))


# ---------------------------------------------------------------- archive


class ArchiveWriter:
    """``foreachBatch`` sink appending a micro-batch to the lake and the quarantine.

    Each good message becomes one lake row whose ``[fromOffset, untilOffset)`` is its
    micro-batch's range in its partition: from the smallest offset read to one past the
    largest, null and bad payloads included, so ranges of a partition never overlap and cover
    every offset read. The range table has one row per topic partition and is broadcast.

    A batch marks its start and, after both appends, its end in ``commits``. A batch replayed
    after its end writes nothing; one replayed after its start writes only the rows that the
    failed attempt did not store, so each message lands in the lake and the quarantine once.

    ``dedupe_copies`` drops repeated copies of a message inside a micro-batch, which retained
    copies of a topic can hold; Kafka delivers each offset once, so pass False there to save
    the shuffle.

    With ``outcomes_path``, each batch also reports per partition the offsets it read and how many
    messages were null, bad and good; a retried batch replaces its report.
    """

    def __init__(self, lake_path: str, quarantine_path: str, commits_path: str,
                 dedupe_copies: bool = True, outcomes_path: str | None = None):
        self.outcomes_path = outcomes_path
        self.lake_path = lake_path
        self.quarantine_path = quarantine_path
        self.commits_path = commits_path
        self.dedupe_copies = dedupe_copies

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marker, started = (f"{self.commits_path}/{state}-{batch_id}" for state in ("batch", "started"))
        if path_exists(spark, marker):
            return
        retry = path_exists(spark, started)
        mark = spark.createDataFrame([(batch_id,)], "batch_id BIGINT")
        mark.write.mode("overwrite").json(started)
        msgs = one_per_offset(batch) if self.dedupe_copies else batch
        ranges = msgs.groupBy("topic", "partition").agg(
            F.min("offset").alias("fromOffset"), (F.max("offset") + 1).alias("untilOffset"))
        # Only the quarantine needs raw payloads.
        decoded = decode(msgs).drop("key", "timestampType").withColumn("value", F.when(F.col("payload_status") == BAD, F.col("value")))
        decoded = decoded.join(F.broadcast(ranges), ["topic", "partition"]).persist()
        try:
            # Fill the cache before two branches of one plan ask for it at once and both decode the batch.
            decoded.count()
            good = lake_rows(with_hour(decoded.where(F.col("payload_status") == GOOD))
                             .withColumnRenamed("partition", "kafkaPartition"))
            if retry and path_exists(spark, self.lake_path):
                written = read_lake(spark, self.lake_path).join(
                    F.broadcast(ranges.withColumnRenamed("partition", "kafkaPartition")),
                    ["topic", "kafkaPartition", "fromOffset", "untilOffset"], "left_semi")
                good = materialize(good.exceptAll(written.select(*good.columns)))
            write_lake(good, self.lake_path)
            bad = decoded.where(F.col("payload_status") == BAD).select(
                "topic", "partition", "offset", "timestamp", "value")
            if retry and path_exists(spark, self.quarantine_path):
                written = spark.read.schema(bad.schema).parquet(self.quarantine_path)
                bad = materialize(bad.join(written, ["topic", "partition", "offset"], "left_anti").select(*bad.columns))
            bad.write.mode("append").parquet(self.quarantine_path)
            if self.outcomes_path:
                status = F.col("payload_status")
                (decoded.groupBy("topic", "partition", "fromOffset", "untilOffset")
                 .agg(*[F.count_if(status == s).alias(f"{s}_count") for s in (NULL, BAD, GOOD)])
                 .coalesce(1).write.mode("overwrite").parquet(f"{self.outcomes_path}/batch={batch_id}"))
        finally:
            decoded.unpersist()
        mark.write.mode("overwrite").json(marker)


def archive_stream(messages: DataFrame, lake_path: str, quarantine_path: str, checkpoint: str,
                   trigger: str | None = MICRO_BATCH, query_name: str | None = None,
                   dedupe_copies: bool = True, outcomes_path: str | None = None) -> StreamingQuery:
    """Start the archive query on a message stream (already positioned where it resumes)."""
    sink = ArchiveWriter(lake_path, quarantine_path, f"{checkpoint}/archive-commits", dedupe_copies, outcomes_path)
    writer = (messages.writeStream
              .foreachBatch(sink)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return _start(writer, trigger)


# ---------------------------------------------------------------- running aggregates


def running_counts(events: DataFrame) -> DataFrame:
    """Streaming running counts per product and hour, with the last update slot."""
    return events.groupBy(*PRODUCT_HOUR).agg(*action_counts(), F.max("slot").alias("last_slot"))


def running_activity_and_sketches(events: DataFrame, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """One streaming aggregation holding counts and the visitor sketch of each key."""
    return events.groupBy(*PRODUCT_HOUR).agg(
        *action_counts(), F.hll_sketch_agg(sketch_key("visitor"), lg_k).alias("sketch"),
        F.max("slot").alias("last_slot"))


def counts_state_snapshot(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every live key of a ``running_counts`` query as of its last committed micro-batch,
    read from the query's checkpoint with Spark's state store data source.

    The snapshot covers keys the last batch did not change, needs no sink, and reads the state
    files in parallel, one task per state partition. ``last_batch_start`` is the start of the
    last 4-second batch that updated the key.
    """
    state = spark.read.format("statestore").load(checkpoint)
    buffers = "struct<purchase_count:bigint,add_to_cart_count:bigint,page_view_count:bigint,last_slot:bigint>"
    flat = state.select("key.product", "key.timestamp_hour", F.col("value").cast(buffers).alias("v"))
    return flat.select(
        *PRODUCT_HOUR, *[F.col(f"v.{c}").alias(c) for c in COUNT_COLUMNS],
        views_per_purchase("v.page_view_count", "v.purchase_count").alias("views_per_purchase"),
        (F.col("v.last_slot") * SLOT_MS).alias("last_batch_start"))


def activity_view(state: DataFrame) -> DataFrame:
    """Serve counts with views per purchase."""
    return state.select(*PRODUCT_HOUR, *COUNT_COLUMNS, views_per_purchase().alias("views_per_purchase"))


def visitors_view(state: DataFrame) -> DataFrame:
    """Serve sketch estimates."""
    return state.select(*PRODUCT_HOUR, F.hll_sketch_estimate("sketch").alias("unique_visitors"))


def metrics_view(state: DataFrame) -> DataFrame:
    """Serve counts, views per purchase and visitor estimates together, one row per key."""
    return state.select(*PRODUCT_HOUR, *COUNT_COLUMNS, views_per_purchase().alias("views_per_purchase"),
                        F.hll_sketch_estimate("sketch").alias("unique_visitors"))


class ServedTable:
    """``foreachBatch`` sink publishing a complete result table every micro-batch.

    Batch ``n`` is written to its own version folder (a retry overwrites the same folder), then
    the global temporary view ``global_temp.<name>`` is pointed at it; other sessions of the
    application read the newest complete version. Version folders this writer made two
    versions back are removed.
    """

    def __init__(self, root: str, views: dict[str, Callable[[DataFrame], DataFrame]]):
        self.root = root
        self.views = views
        self._made: list[tuple[int, str]] = []

    def version_path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/version={batch_id}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state = batch.persist()
        try:
            for name, shape in self.views.items():
                path = self.version_path(name, batch_id)
                shape(state).write.mode("overwrite").parquet(path)
                spark.read.parquet(path).createOrReplaceGlobalTempView(name)
                self._made.append((batch_id, path))
        finally:
            state.unpersist()
        keep = [(b, p) for b, p in self._made if b >= batch_id - 1]
        for b, p in self._made:
            if b < batch_id - 1:
                remove_own_folder(spark, p)
        self._made = keep


#: Marks the catalog entries that serving jobs made and may replace.
SERVED_PROPERTY = "clickpulse.served"


def _claim_catalog_name(spark: SparkSession, name: str) -> None:
    """Check that ``name`` is free for a served view, or was made by an earlier serving job.

    Anything else of that name belongs to someone else, and serving stops with an error.
    """
    if not spark.catalog.tableExists(name):
        return
    if SERVED_PROPERTY not in {r["key"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}:
        raise ValueError(f"{name} exists and is not a served table; choose another name")
    if spark.catalog.getTable(name).tableType != "VIEW":
        spark.sql(f"DROP TABLE {name}")


def serve_view(spark: SparkSession, name: str, query: str) -> None:
    """Point the catalog view ``name`` at a query's rows, at once for all readers."""
    _claim_catalog_name(spark, name)
    spark.sql(f"CREATE OR REPLACE VIEW {name} TBLPROPERTIES ('{SERVED_PROPERTY}' = 'true') AS {query}")


def updated_rows(stored: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """``stored`` with the rows of ``updates`` in place of those with the same keys, and its new ones.

    The plan reads ``updates`` in one place only. For a second one, Spark would not use a micro-batch's
    cached rows, but aggregate the batch and save its state again.
    """
    new = updates.withColumn("_updated", F.lit(True))
    both = stored.join(new, [stored[k].eqNullSafe(new[k]) for k in keys], "full_outer")
    return both.select(*[F.when(new["_updated"], new[c]).otherwise(stored[c]).alias(c) for c in updates.columns])


#: Rows of one hour that go into one file of a served table.
SERVED_FILE_ROWS = 1_000_000
POINTER = "timestamp_hour bigint, batch bigint, n_rows bigint, newest bigint"


class HourlyServedTable:
    """``foreachBatch`` sink keeping a served table up to date hour by hour (update mode).

    A micro-batch brings the new running values of the keys it updated. The hours it touches are
    merged with them and written as new files, which are never changed again; a pointer then lists
    which batch's files hold each hour, and the catalog view ``name`` is switched to it at once.
    Readers in any session see all hours as of one batch, and a crash at any step leaves the
    view as it was. A batch costs what it touched, and a retried one writes the same again.

    ``views`` adds catalog views that select some of the columns. With ``expire_after_ms``, rows
    must carry ``newest``, their latest event time; hours that ended that long before the latest one
    of all leave the table for good.
    """

    def __init__(self, path: str, name: str, shape: Callable[[DataFrame], DataFrame], keys: list[str] | None = None,
                 views: dict[str, list[str]] | None = None, expire_after_ms: int | None = None):
        self.path, self.name, self.shape = path, name, shape
        self.keys = keys or list(PRODUCT_HOUR)
        self.views = views or {}
        self.expire_after_ms = expire_after_ms
        self._registered = False
        self._made: set[tuple[int, int]] = set()

    def _folder(self, batch: int, hour: int) -> str:
        return f"{self.path}/hours/batch={batch}/timestamp_hour={hour}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            self._publish(spark, batch, batch_id)
        finally:
            batch.unpersist()

    def _publish(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        newest = F.max("newest") if self.expire_after_ms is not None else F.lit(None).cast("long")
        # One row for each hour that the batch touched, and for each hour served.
        touched = batch.groupBy("timestamp_hour").agg(F.count("*").alias("n_rows"), newest.alias("newest")).collect()
        before = latest_version(spark, f"{self.path}/pointer", batch_id)
        served = {r.timestamp_hour: r for r in spark.read.schema(POINTER).parquet(before).collect()} if before else {}
        latest = max((r.newest for r in [*touched, *served.values()] if r.newest is not None), default=None)
        alive = lambda hour: latest is None or hour + MS_PER_HOUR > latest - self.expire_after_ms
        fresh = {r.timestamp_hour: r.n_rows for r in touched if alive(r.timestamp_hour)}
        if not touched:
            return
        pointer = {h: (h, r.batch, r.n_rows, latest) for h, r in served.items() if alive(h)}
        if fresh:
            updates = self.shape(batch.where(F.col("timestamp_hour").isin(list(fresh))))
            old = [h for h in fresh if h in pointer]
            rows = {h: n + (pointer[h][2] if h in pointer else 0) for h, n in fresh.items()}
            merged = updates
            if old:
                stored = (spark.read.schema(updates.schema).option("basePath", f"{self.path}/hours")
                          .parquet(*[self._folder(pointer[h][1], h) for h in old]).select(updates.columns))
                merged = updated_rows(stored, updates, self.keys)
            files = {h: -(-n // SERVED_FILE_ROWS) for h, n in rows.items()}
            share = F.element_at(F.create_map(*[F.lit(x) for item in files.items() for x in item]), F.col("timestamp_hour"))
            (merged.repartition(sum(files.values()), "timestamp_hour", F.pmod(F.xxhash64(*self.keys), share))
             .write.mode("overwrite").partitionBy("timestamp_hour").parquet(f"{self.path}/hours/batch={batch_id}"))
            pointer |= {h: (h, batch_id, rows[h], latest) for h in fresh}
            self._made |= {(batch_id, h) for h in fresh}
        version = f"{self.path}/pointer/version={batch_id}"
        spark.createDataFrame(list(pointer.values()), POINTER).coalesce(1).write.mode("overwrite").parquet(version)
        if path_exists(spark, f"{self.path}/hours"):
            self._switch(spark, self.shape(batch).columns, version)
        # The view before this one may still be read; older files of this run are not.
        for gone in [m for m in self._made if m[0] < batch_id and pointer.get(m[1], (0, -1))[1] != m[0]
                     and not (m[1] in served and served[m[1]].batch == m[0])]:
            remove_own_folder(spark, self._folder(*gone))
            self._made.discard(gone)

    def _switch(self, spark: SparkSession, columns: list[str], version: str) -> None:
        if not self._registered:
            for name in (self.name, *self.views):
                _claim_catalog_name(spark, name)
        made = f"TBLPROPERTIES ('{SERVED_PROPERTY}' = 'true')"
        selected = ", ".join("CAST(p.timestamp_hour AS BIGINT) AS timestamp_hour" if c == "timestamp_hour" else f"f.`{c}`" for c in columns)
        spark.sql(f"CREATE OR REPLACE VIEW {self.name} {made} AS SELECT {selected} FROM parquet.`{self.path}/hours` f "
                  f"JOIN parquet.`{version}` p ON f.batch = p.batch AND f.timestamp_hour = p.timestamp_hour")
        if not self._registered:
            for view, chosen in self.views.items():
                spark.sql(f"CREATE OR REPLACE VIEW {view} {made} AS SELECT {', '.join(f'`{c}`' for c in chosen)} FROM {self.name}")
        self._registered = True


class FanOut:
    """``foreachBatch`` sink handing one micro-batch, computed once, to several sinks."""

    def __init__(self, *sinks):
        self.sinks = sinks

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist()
        try:
            for sink in self.sinks:
                sink(cached, batch_id)
        finally:
            cached.unpersist()


def serve_hourly(aggregated: DataFrame, root: str, views: dict[str, Callable[[DataFrame], DataFrame]],
                 checkpoint: str, trigger: str | None = MICRO_BATCH,
                 column_views: dict[str, dict[str, list[str]]] | None = None, expire_after_ms: int | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode, keeping one ``HourlyServedTable`` per view
    (files in ``root/<name>``, catalog view ``<name>``). ``column_views`` maps a table to
    catalog views over some of its columns."""
    column_views = column_views or {}
    sinks = [HourlyServedTable(f"{root}/{name}", name, shape, views=column_views.get(name), expire_after_ms=expire_after_ms)
             for name, shape in views.items()]
    sink = sinks[0] if len(sinks) == 1 else FanOut(*sinks)
    return update_stream(aggregated, sink, checkpoint, trigger)


def serve_stream(aggregated: DataFrame, served: ServedTable, checkpoint: str,
                 trigger: str | None = MICRO_BATCH, query_name: str | None = None) -> StreamingQuery:
    """Run a streaming aggregation in complete mode and serve every micro-batch's result."""
    writer = (aggregated.writeStream.outputMode("complete").foreachBatch(served)
              .option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return _start(writer, trigger)


def read_served(spark: SparkSession, name: str) -> DataFrame:
    """Read a served table (from any session of the application): a catalog table kept by
    ``HourlyServedTable``, else the global temporary view of a versioned sink."""
    if spark.catalog.tableExists(name):
        table = spark.table(name)  # the partition column is stored last; keys come first
        return table.select(*PRODUCT_HOUR, *[c for c in table.columns if c not in PRODUCT_HOUR])
    db = spark.conf.get("spark.sql.globalTempDatabase", "global_temp")
    return spark.table(f"{db}.{name}")


def console_stream(rows: DataFrame, output_mode: str = "update", trigger: str | None = MICRO_BATCH,
                   num_rows: int = 2**31 - 1) -> StreamingQuery:
    """Print every micro-batch's rows to the console (debugging; prints on the driver)."""
    writer = (rows.writeStream.format("console").outputMode(output_mode)
              .option("numRows", str(num_rows)).option("truncate", "false"))
    return _start(writer, trigger)


PANES = "batch bigint, newest bigint"


class SlidingLatest:
    """``foreachBatch`` sink publishing the keys updated in the last ``window_ms`` of stream time.

    Input rows are a running aggregation's updated keys (update mode) with their ``last_slot``. Each
    batch writes only them, as a pane of its own, and a short list of the panes that still reach into
    the window that ends with the newest update. The global view ``name`` shows the latest row of
    each key in these panes. A key that fell out of the window comes back with its full counts when
    it is updated again, since the aggregation's state keeps them. A retried or restarted batch writes
    its own pane and list again, from the list before it.
    """

    def __init__(self, root: str, name: str, window_ms: int = 28_000):
        self.root, self.name, self.window_ms = root, name, window_ms
        self._made: set[int] = set()

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{self.root}/{self.name}"
        pane = lambda n: f"{folder}/panes/batch={n}"
        batch.write.mode("overwrite").parquet(pane(batch_id))
        self._made.add(batch_id)
        updated = spark.read.schema(batch.schema).parquet(pane(batch_id)).select(F.max("last_slot")).first()[0]
        before = latest_version(spark, f"{folder}/window", batch_id)
        shown = {r.batch: r.newest for r in spark.read.schema(PANES).parquet(before).collect()} if before else {}
        panes = shown if updated is None else shown | {batch_id: updated}
        begin = max(panes.values(), default=0) - (self.window_ms // SLOT_MS - 1)
        panes = {n: newest for n, newest in panes.items() if newest >= begin}
        (spark.createDataFrame(list(panes.items()), PANES).coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/window/version={batch_id}"))
        values = [c for c in batch.columns if c not in PRODUCT_HOUR]
        stored = (spark.read.option("basePath", f"{folder}/panes").parquet(*map(pane, panes or [batch_id]))
                  .groupBy(*PRODUCT_HOUR).agg(F.max_by(F.struct(*values), "batch").alias("latest"))
                  .select(*PRODUCT_HOUR, "latest.*"))
        stored.where(F.col("last_slot") >= begin).createOrReplaceGlobalTempView(self.name)
        # The view before this one may still be read; panes that neither shows are not.
        for gone in [n for n in self._made if n < batch_id and n not in panes and n not in shown]:
            remove_own_folder(spark, pane(gone))
            self._made.discard(gone)


# ---------------------------------------------------------------- idle expiry

IDLE_STATE_SCHEMA = "purchase_count LONG, add_to_cart_count LONG, page_view_count LONG, updated_at LONG"
IDLE_OUTPUT_SCHEMA = ("product STRING, timestamp_hour LONG, purchase_count LONG, "
                      "add_to_cart_count LONG, page_view_count LONG, updated_at LONG, expired BOOLEAN")
ACTIONS = ("purchase", "add_to_cart", "page_view")


def _idle_counts_fn(timeout_ms: int):
    """State function: add a batch's counts, restarting from zero after an idle gap."""

    def row(key, counts: list[int], updated_at: int, expired: bool) -> pd.DataFrame:
        return pd.DataFrame([(*key, *counts, updated_at, expired)], columns=[*PRODUCT_HOUR, *COUNT_COLUMNS, "updated_at", "expired"])

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            updated_at = state.get[3]
            state.remove()
            yield row(key, [0, 0, 0], updated_at, True)
            return
        counts, first, last = [0, 0, 0], None, None
        for rows in batches:  # a busy key's rows come in pieces and are never held together
            actions = rows["action"].value_counts()
            counts = [n + int(actions.get(a, 0)) for n, a in zip(counts, ACTIONS)]
            low, high = int(rows["clock_ms"].min()), int(rows["clock_ms"].max())
            first, last = (low, high) if first is None else (min(first, low), max(last, high))
        if state.exists:
            *before, updated_at = state.get
            if first - updated_at <= timeout_ms:
                counts = [a + b for a, b in zip(before, counts)]
            last = max(last, updated_at)
        state.update((*counts, last))
        state.setTimeoutTimestamp(last + timeout_ms + 1)
        yield row(key, counts, last, False)

    return update


def idle_expiry_counts(events: DataFrame, timeout_ms: int = IDLE_TIMEOUT_MS, clock: Column | None = None) -> DataFrame:
    """Running counts per key whose state is dropped after ``timeout_ms`` without input.

    Idle time is processing time: all rows of a micro-batch carry its start, however old their
    messages are, so a partition that lags behind loses nothing. Spark takes that clock for the
    watermark, and once it has passed a key's last update by the timeout, the state is removed and
    a row with ``expired = true`` tells the serving side to drop the key. The clock stands still while
    no messages come at all. A key that gets new input after the gap starts again from zero.

    ``clock`` replays a stream by another time, such as the arrival time of its messages. Rows
    behind the latest time of an earlier micro-batch are then lost.
    """
    # One millisecond of delay, because Spark drops rows that are as old as the watermark.
    clocked = (events.withColumn("batch_time", F.current_timestamp() if clock is None else clock)
               .withWatermark("batch_time", "1 millisecond")
               .select(*PRODUCT_HOUR, "action", "batch_time", F.unix_millis("batch_time").alias("clock_ms")))
    return clocked.groupBy(*PRODUCT_HOUR).applyInPandasWithState(
        _idle_counts_fn(timeout_ms), IDLE_OUTPUT_SCHEMA, IDLE_STATE_SCHEMA, "update",
        GroupStateTimeout.EventTimeTimeout)


class LatestPerKey:
    """``foreachBatch`` sink keeping the latest row per key in versioned folders.

    Each batch merges its updated rows over the newest stored version below it (rows flagged
    ``expired`` are dropped) and writes the result as version ``n``; the global view ``name``
    points at it. A retried or restarted batch finds the same previous version on disk.
    """

    def __init__(self, root: str, name: str, keys: list[str]):
        self.root, self.name, self.keys = root, name, keys

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = f"{self.root}/{self.name}"
        path = f"{folder}/version={batch_id}"
        previous_path = latest_version(spark, folder, batch_id)
        merged = batch
        if previous_path is not None:
            merged = updated_rows(spark.read.parquet(previous_path), batch, self.keys)
        merged.where(~F.col("expired")).write.mode("overwrite").parquet(path)
        spark.read.parquet(path).createOrReplaceGlobalTempView(self.name)


def update_stream(rows: DataFrame, sink, checkpoint: str, trigger: str | None = MICRO_BATCH) -> StreamingQuery:
    """Run a query in update mode into a ``foreachBatch`` sink."""
    writer = rows.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


# ---------------------------------------------------------------- sketch table


class SketchTable:
    """A stored table of visitor sketches that every micro-batch merges into.

    Columns: product, timestamp_hour, sketch, last_seen (start of the last micro-batch that
    saw the key, epoch ms) and version (the batch that last changed the row). The table is a
    folder partitioned by hour; a batch merges its sketches into the hours it touched and
    rewrites only those hour folders, so its cost follows its own input. Merging is a sketch
    union with ``max`` for last_seen and version, all idempotent, so a retried batch that had
    already merged leaves the same rows. With ``idle_ms``, keys in a rewritten hour whose
    last_seen is older than that before the batch are dropped (their state expires).
    """

    def __init__(self, path: str, idle_ms: int | None = None, lg_k: int = LG_CONFIG_K):
        self.path, self.idle_ms, self.lg_k = path, idle_ms, lg_k

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = batch.groupBy(*PRODUCT_HOUR).agg(
            F.hll_sketch_agg(sketch_key("visitor"), self.lg_k).alias("sketch"),
            (F.max("slot") * SLOT_MS).alias("last_seen"),
            F.lit(batch_id).cast("long").alias("version")).persist()
        try:
            # The hours one micro-batch touched, and its clock: bounded by its own spread.
            stats = fresh.groupBy("timestamp_hour").agg(F.max("last_seen").alias("seen")).collect()
            if not stats:
                return
            hours = [r.timestamp_hour for r in stats]
            now = max(r.seen for r in stats)
            merged = fresh
            if path_exists(spark, self.path):
                old = spark.read.schema(fresh.schema).parquet(self.path).where(
                    F.col("timestamp_hour").isin(hours))
                if self.idle_ms is not None:
                    old = old.where(F.col("last_seen") >= F.lit(now - self.idle_ms))
                both = old.unionByName(fresh)
                merged = materialize(both.groupBy(*PRODUCT_HOUR).agg(
                    F.hll_union_agg("sketch").alias("sketch"), F.max("last_seen").alias("last_seen"),
                    F.max("version").alias("version")))
            (merged.hint("rebalance", "timestamp_hour").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("timestamp_hour")
             .parquet(self.path))
        finally:
            fresh.unpersist()

    def read(self, spark: SparkSession) -> DataFrame:
        schema = "product STRING, sketch BINARY, last_seen BIGINT, version BIGINT, timestamp_hour BIGINT"
        return spark.read.schema(schema).parquet(self.path).select(
            "product", "timestamp_hour", "sketch", "last_seen", "version")


def sketch_table_stream(events: DataFrame, table: SketchTable, checkpoint: str,
                        trigger: str | None = MICRO_BATCH) -> StreamingQuery:
    """Merge every micro-batch's visitors into the stored sketch table."""
    writer = (events.select(*PRODUCT_HOUR, "visitor", "slot").writeStream.foreachBatch(table)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


# ---------------------------------------------------------------- event-time watermark

WATERMARK_DELAY = "120 minutes"


def watermarked_counts(events: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Running counts per product and hourly event-time window, with a watermark.

    Hours whose end falls behind the watermark are evicted from the state store (update mode)
    or emitted once and then evicted (append mode); rows for such hours arriving later are
    dropped as too late. The window start equals ``timestamp_hour`` for times after 1970.
    """
    timed = events.withColumn("event_time", F.timestamp_millis("adjustedTimestamp"))
    counts = (timed.withWatermark("event_time", delay)
              .groupBy("product", F.window("event_time", "1 hour").alias("w"))
              .agg(*action_counts()))
    return counts.select(
        "product", (F.unix_millis(F.col("w.start"))).alias("timestamp_hour"), *COUNT_COLUMNS,
        views_per_purchase().alias("views_per_purchase"))


def expiring_metrics(events: DataFrame, delay: str = WATERMARK_DELAY, lg_k: int = LG_CONFIG_K) -> DataFrame:
    """Running counts, visitor sketch and latest event time per product and hour.

    The state of an hour is dropped once the watermark has passed its end, and events of it that
    come later are dropped with it.
    """
    timed = events.withColumn("event_time", F.timestamp_millis("adjustedTimestamp")).withWatermark("event_time", delay)
    state = timed.groupBy("product", F.window("event_time", "1 hour").alias("w")).agg(
        *action_counts(), F.hll_sketch_agg(sketch_key("visitor"), lg_k).alias("sketch"), F.max("adjustedTimestamp").alias("newest"))
    return state.select("product", F.unix_millis(F.col("w.start")).alias("timestamp_hour"), *COUNT_COLUMNS, "sketch", "newest")


def append_stream(rows: DataFrame, path: str, checkpoint: str, trigger: str | None = MICRO_BATCH) -> StreamingQuery:
    """Write a query in append mode to a Parquet folder; the file sink's commit log makes a
    replayed micro-batch land once."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", path).option("checkpointLocation", checkpoint))
    return _start(writer, trigger)
