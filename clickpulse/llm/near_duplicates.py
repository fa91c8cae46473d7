"""Near-duplicate groups by an inverted join over MinHash signature coordinates.

Documents with equal shingle sets count as one text. Every text is posted under each of its
coordinate-value pairs. A posting list merges its texts by counting equal signature values, skips
pairs that an earlier coordinate has joined already, and keeps those above a match threshold. The
full shingle sets confirm each pair before it becomes a link.

Groups of copies are not compared pair by pair: a first pass links each text with its best matches,
and only texts that are still in different groups are compared after that.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from clickpulse.llm.components import connected_components, stored
from clickpulse.llm.text import NOT_SPACE, blocks, shingles, text_bytes, words

SHINGLE = 5
#: A coordinate joins three MinHash values; texts that are 85 % alike share each with a chance of 0.61.
COORDINATES, VALUES = 14, 3
#: One-byte MinHash values by which a posting list estimates likeness.
SIGNATURE = 192
#: How many standard errors below the wanted likeness a pair may match and still be compared in full.
MARGIN = 3.7
#: A posting list with more texts is dealt over shelves of half this size, and every two shelves are
#: compared in a list of their own.
LIST_TEXTS = 4096
#: Best matches of each text that are confirmed first.
BEST = 3
#: The column that tells rows apart; the documents' own keys may be null or repeated.
ROW = "_row_number"

_FACTORS = np.random.default_rng(85).integers(1, 2**63, SIGNATURE, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minhash(hashes: np.ndarray, offsets: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` MinHash values of each row that has hashes, one row each."""
    starts = offsets[:-1][offsets[:-1] < offsets[1:]]
    out = np.empty((len(starts), count), np.uint64)
    if len(starts):
        for i in range(count):
            out[:, i] = np.minimum.reduceat(hashes * _FACTORS[i], starts)
    return out


def coordinate_values(values: np.ndarray) -> np.ndarray:
    """One number for the MinHash values of each coordinate, and so one row of them for each row of ``values``."""
    joined = values[:, :COORDINATES * VALUES].reshape(-1, COORDINATES, VALUES)
    return (joined * np.array([3, 5, 7], np.uint64)).sum(axis=2, dtype=np.uint64) + np.arange(COORDINATES, dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct 40-bit shingle hashes of each text, end to end, their offsets, and how many shingles differ in 64 bits."""
    hashes, offsets = shingles(*words(*text_bytes(texts), NOT_SPACE), SHINGLE)
    sets, sizes = [], []
    for a, b in zip(offsets, offsets[1:]):
        distinct = np.unique(hashes[a:b])
        sizes.append(len(distinct))
        distinct >>= np.uint64(24)
        sets.append(distinct[np.diff(distinct, prepend=~distinct[:1]) != 0])
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return np.concatenate(sets) if sets else hashes, ends, np.array(sizes, np.int64)


def spread(hashes: np.ndarray) -> np.ndarray:
    """40-bit hashes over the whole 64-bit range, for multiplication."""
    return hashes * np.uint64(0x9E3779B97F4A7C15) ^ (hashes << np.uint64(24))


def describe(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per row: the document's own key as ``id``, the size and a digest of its shingle set, and its coordinates."""
    def task(batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            hashes, offsets, sizes = shingle_sets(block.column(text))
            mixed = coordinate_values(minhash(spread(hashes), offsets, COORDINATES * VALUES))
            ends = np.concatenate([[0], np.cumsum(np.where(sizes > 0, COORDINATES, 0))]).astype(np.int32)
            digests = [blake2b(hashes[a:b].tobytes(), digest_size=16).digest() for a, b in zip(offsets, offsets[1:])]
            yield pa.RecordBatch.from_arrays(
                [block.column(ROW), block.column(key).cast(pa.int64()), pa.array(sizes), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(mixed.ravel().view(np.int64)))],
                names=["key", "id", "n_shingles", "set_id", "coordinates"])

    return docs.select(ROW, key, text).mapInArrow(task, "key bigint, id bigint, n_shingles bigint, set_id binary, coordinates array<bigint>")


def candidate_sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """The full shingle set and the long signature of each document, which ends with one byte per coordinate."""
    def task(batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text):
            hashes, offsets, _ = shingle_sets(block.column(text))
            values = minhash(spread(hashes), offsets, SIGNATURE)
            signatures = np.hstack([values >> np.uint64(20), coordinate_values(values) >> np.uint64(40)]).astype(np.uint8)
            packed = hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
            yield pa.RecordBatch.from_arrays(
                [block.column(key).cast(pa.int64()), pa.array([packed[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], pa.binary()),
                 pa.array([s.tobytes() for s in signatures], pa.binary())], names=["key", "hashes", "signature"])

    return docs.select(key, text).mapInArrow(task, "key bigint, hashes binary, signature binary")


def runs(batches: Iterable[pa.RecordBatch], columns: list[str]) -> Iterator[pa.Table]:
    """Re-cut sorted batches so that rows with equal ``columns`` stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        changed = np.zeros(batch.num_rows, bool)
        for c in columns:
            v = batch.column(c).to_numpy(zero_copy_only=False)
            changed[1:] |= v[1:] != v[:-1]
            changed[0] |= bool(held) and held[-1].column(c)[-1].as_py() != v[0]
        cuts = np.flatnonzero(changed)
        if len(cuts):
            if held or cuts[-1]:
                yield pa.Table.from_batches([*held, batch.slice(0, int(cuts[-1]))])
            held = [batch.slice(int(cuts[-1]))]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def paired_shelves(postings: DataFrame) -> DataFrame:
    """``postings`` with ``shelf`` and ``side``, dealt so that any two texts of a value meet on exactly one shelf.

    A value with more than ``LIST_TEXTS`` texts has a shelf for every two of its parts. There, only
    texts of different sides are compared; on a shelf whose side is -1, all are.
    """
    parts = F.when(F.col("texts") > LIST_TEXTS, F.ceil(F.col("texts") * 2 / LIST_TEXTS)).otherwise(1).cast("long")
    dealt = postings.withColumn("parts", parts).withColumn("own", F.pmod(F.xxhash64("key"), "parts"))
    met = dealt.withColumn("met", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    return (met.withColumn("shelf", F.least("own", "met") * F.col("parts") + F.greatest("own", "met"))
            .withColumn("side", F.when(F.col("own") == F.col("met"), -1).otherwise(F.col("own"))).drop("texts", "parts", "own", "met"))


def list_matches(groups: np.ndarray, sides: np.ndarray, signatures: np.ndarray, coordinate: int,
                 least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each text of a posting list: the texts of other groups that match it, and by how many values.

    Pairs that an earlier coordinate has joined are left to that coordinate's list.
    """
    for i in range(len(groups)):
        others = np.flatnonzero((groups != groups[i]) & ((sides != sides[i]) | (sides < 0)))
        same = signatures[others] == signatures[i]
        matches = same[:, :SIGNATURE].sum(axis=1)
        fit = matches >= least
        if coordinate:
            joined = same[:, :coordinate * VALUES].reshape(len(same), coordinate, VALUES).all(axis=2)
            fit &= ~(joined & same[:, SIGNATURE:SIGNATURE + coordinate]).any(axis=1)
        yield i, others[fit], matches[fit]


def lists(table: pa.Table) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray, np.ndarray, int]]:
    """The posting lists in a table that hold more than one group, with their groups, sides, signatures and coordinate."""
    value, shelf, groups, sides = (table.column(c).to_numpy() for c in ("value", "shelf", "component", "side"))
    bounds = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (shelf[1:] != shelf[:-1]), [True]]))
    for a, b in zip(bounds.tolist(), bounds[1:].tolist()):
        if (groups[a:b] != groups[a]).any():
            part = table.slice(a, b - a)
            signatures = np.frombuffer(b"".join(part.column("signature").to_pylist()), np.uint8).reshape(-1, SIGNATURE + COORDINATES)
            yield part, groups[a:b], sides[a:b], signatures, part.column("coordinate")[0].as_py()


def merged(postings: DataFrame, task, schema: str) -> DataFrame:
    """Run ``task`` over tables of whole posting lists."""
    parts = int(postings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (postings.repartition(parts, "value", "shelf").sortWithinPartitions("value", "shelf", "key")
            .mapInArrow(lambda batches: (out for table in runs(batches, ["value", "shelf"]) for out in task(table)), schema))


def best_pairs(postings: DataFrame, least: int) -> DataFrame:
    """Each text's best matches among the texts it shares a posting list with."""
    def task(table: pa.Table) -> Iterator[pa.RecordBatch]:
        pairs = []
        for part, groups, sides, signatures, coordinate in lists(table):
            keys = part.column("key").to_numpy()
            for i, others, matches in list_matches(groups, sides, signatures, coordinate, least):
                top = np.argsort(-matches, kind="stable")[:BEST]
                pairs += [(int(keys[i]), int(keys[j]), int(m)) for j, m in zip(others[top], matches[top])]
        yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in range(3)], names=["key", "other", "matches"])

    order = Window.partitionBy("key").orderBy(F.desc("matches"), "other")
    pairs = merged(postings, task, "key bigint, other bigint, matches bigint").withColumn("place", F.row_number().over(order))
    return pairs.where(F.col("place") <= BEST).select(F.least("key", "other").alias("a"), F.greatest("key", "other").alias("b")).distinct()


def unpack(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 5, 8), np.uint8)
    wide[:, :5] = np.frombuffer(data, np.uint8).reshape(-1, 5)
    return wide.view("<u8").ravel()


def alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    shared = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * shared >= percent * (len(x) + len(y) - shared)


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are at least ``percent`` alike."""
    def task(batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "hashes"):
            linked = [alike(unpack(x), unpack(y), percent) for x, y in zip(
                block.column("hashes").to_pylist(), block.column("other_hashes").to_pylist())]
            yield pa.RecordBatch.from_arrays([block.column("a"), block.column("b")], names=["a", "b"]).filter(pa.array(linked))

    first = sets.select(F.col("key").alias("a"), "hashes")
    second = sets.select(F.col("key").alias("b"), F.col("hashes").alias("other_hashes"))
    return pairs.join(first, "a").join(second, "b").mapInArrow(task, "a bigint, b bigint")


def remaining_links(postings: DataFrame, sets: DataFrame, least: int, percent: int) -> DataFrame:
    """Links between texts that are still in different groups, from comparing all their matches in full.

    A first merge finds the texts that have such matches, so that only their sets are moved to the
    lists; pairs never leave the task that compares them, and two groups are joined once per list.
    """
    columns = ["value", "shelf", "side", "coordinate", "key", "component", "signature"]

    def involved(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for part, groups, sides, signatures, coordinate in lists(table):
            seen = np.zeros(len(groups), bool)
            for i, others, _ in list_matches(groups, sides, signatures, coordinate, least):
                seen[i] |= len(others) > 0
            yield from part.select(columns).filter(pa.array(seen)).combine_chunks().to_batches()

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        links = []
        for part, groups, sides, signatures, coordinate in lists(table):
            keys, sets_, groups = part.column("key").to_numpy(), [unpack(h) for h in part.column("hashes").to_pylist()], groups.copy()
            for i, others, matches in list_matches(groups.copy(), sides, signatures, coordinate, least):
                for j in others[np.argsort(-matches, kind="stable")]:
                    if groups[i] != groups[j] and alike(sets_[i], sets_[j], percent):
                        links.append((int(keys[i]), int(keys[j])))
                        groups[groups == groups[j]] = groups[i]
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in range(2)], names=["a", "b"])

    left = merged(postings, involved, postings.select(columns).schema)
    return merged(left.join(sets.select("key", "hashes"), "key"), compare, "a bigint, b bigint")


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number for each row, stored so that every later scan sees the same numbers."""
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


def near_duplicates(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles are at least ``percent`` alike, directly or in a chain.

    Returns for each row of ``docs`` its ``key``, ``n_shingles``, ``component_id``, the smallest key
    of its group, and ``kept``, which is true for exactly one row of each group: one with the
    smallest key. ``key`` must be an integer column. It may be null or repeated, as each row is a
    document; ``component_id`` is null only if the whole group has no key. Words are lower-cased for
    A-Z. A text of fewer than five words has one shingle; texts without words, and null texts, stand alone.
    """
    return grouped_rows(numbered(docs.select(key, text)), percent, key, text).drop(ROW)


def without_near_duplicates(docs: DataFrame, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near duplicates: one with the group's smallest key."""
    rows = numbered(docs)
    kept = grouped_rows(rows, percent, key, text).where("kept").select(ROW)
    return rows.join(kept, ROW, "left_semi").select(docs.columns)


def grouped_rows(docs: DataFrame, percent: int, key: str, text: str) -> DataFrame:
    """The result of ``near_duplicates`` for numbered rows, with their numbers."""
    described = stored(describe(docs, key, text), "shingle-sets")
    texts = described.where("n_shingles > 0").groupBy("set_id").agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "key", "coordinates")).alias("t")).select("set_id", "t.*")
    posted = texts.select("key", F.posexplode("coordinates").alias("coordinate", "value"))
    shared = posted.groupBy("value").agg(F.count("*").alias("texts")).where("texts > 1")
    posted = stored(posted.join(shared, "value"), "postings")
    wanted = posted.select(F.col("key").alias(ROW)).distinct()
    # A sort-merge join at every size: the wanted keys grow with the corpus.
    sets = stored(candidate_sets(docs.select(ROW, text).join(wanted.hint("merge"), ROW), ROW, text), "candidate-sets")
    postings = stored(posted.join(sets.select("key", "signature"), "key"), "signatures")

    chance = percent / 100
    least = int(SIGNATURE * chance - MARGIN * (SIGNATURE * chance * (1 - chance)) ** 0.5)
    links = stored(confirm(best_pairs(paired_shelves(postings.withColumn("component", F.col("key"))), least), sets, percent), "confirmed")
    groups = connected_components(links)
    grouped = postings.join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    groups = connected_components(links.unionByName(remaining_links(paired_shelves(grouped), sets, least, percent)))
    members = texts.drop("coordinates").join(groups.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key"))
    first = members.groupBy("component").agg(F.min(F.struct("unnamed", "id", "key")).alias("first"))
    members = members.join(first, "component").select("set_id", "first")
    alone = F.col("n_shingles") == 0
    return described.join(members, "set_id", "left").select(
        F.col("key").alias(ROW), F.col("id").alias(key), "n_shingles",
        F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("component_id"), (alone | (F.col("first.key") == F.col("key"))).alias("kept"))
