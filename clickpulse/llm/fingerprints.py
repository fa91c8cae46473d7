"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint keeps the k smallest hashes of a text's shingles. Fingerprints of parts merge into
that of the whole, and two of them estimate resemblance, containment and the number of distinct
shingles.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from collections.abc import Callable, Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickpulse.llm.rows import with_computed
from clickpulse.llm.text import NOT_SPACE, blocks, shingles, text_bytes, words

#: Hashes in a fingerprint. The standard error of a resemblance is at most 0.5 / sqrt(SIZE).
SIZE = 128
HASH_BYTES = 6
SPACE = float(1 << 8 * HASH_BYTES)


def pack(hashes: np.ndarray, size: int = SIZE) -> str:
    """The fingerprint of shingle hashes below 2**48: base64 of the smallest, in order."""
    hashes = np.unique(hashes)[:size]
    return b64encode(hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - HASH_BYTES:].tobytes()).decode("ascii")


def unpack(fingerprint: str | None) -> np.ndarray:
    data = np.frombuffer(b64decode(fingerprint or ""), np.uint8).reshape(-1, HASH_BYTES)
    wide = np.zeros((len(data), 8), np.uint8)
    wide[:, 8 - HASH_BYTES:] = data
    return wide.view(">u8").ravel().astype(np.uint64)


def merge(a: str | None, b: str | None, size: int = SIZE) -> str:
    """The fingerprint of two texts' shingles together."""
    return pack(np.concatenate([unpack(a), unpack(b)]), size)


def distinct_shingles(hashes: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of distinct shingles; exact below ``size``."""
    return float(len(hashes)) if len(hashes) < size else (size - 1) / ((float(hashes[-1]) + 1) / SPACE)


def compare(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> tuple[float, float]:
    """Resemblance of two unpacked fingerprints, and how much of the first the second contains.

    Two texts without shingles resemble each other fully; one without shingles is contained in any.
    """
    both = np.union1d(a, b)[:size]
    if not len(both):
        return 1.0, 1.0
    if not len(a):
        return 0.0, 1.0
    shared = np.isin(both, a, assume_unique=True) & np.isin(both, b, assume_unique=True)
    resemblance = float(shared.mean())
    return resemblance, min(1.0, resemblance * distinct_shingles(both, size) / distinct_shingles(a, size))


def sketches(texts: pa.Array, shingle: int) -> list[np.ndarray]:
    """The smallest shingle hashes of each text, in order."""
    hashes, ends = shingles(*words(*text_bytes(texts), NOT_SPACE), shingle)
    hashes >>= np.uint64(64 - 8 * HASH_BYTES)
    return [np.unique(hashes[a:b])[:SIZE] for a, b in zip(ends, ends[1:])]


def fingerprint(docs: DataFrame, text: str = "text", column: str = "fingerprint", shingle: int = 5) -> DataFrame:
    """``docs`` with the fingerprint of each whole text.

    Words are lower-cased for A-Z. A text with fewer words than a shingle has one, its whole word
    sequence; a null text or one without words has the empty fingerprint. A column that is already
    called ``column`` is replaced.
    """
    def start():
        return lambda block: [pa.array(map(pack, sketches(block.column(text), shingle)), pa.string())]

    return with_computed(docs, text, f"`{column}` string", start)


def likeness(pairs: DataFrame, a: str, b: str, column: str) -> DataFrame:
    """``pairs`` with the estimated resemblance, from 0 to 1, of two fingerprint columns."""
    def start():
        return lambda block: [pa.array([compare(unpack(x), unpack(y))[0] for x, y in zip(
            block.column(a).to_pylist(), block.column(b).to_pylist())], pa.float64())]

    return with_computed(pairs, a, f"`{column}` double", start)


def compare_with_next(docs: DataFrame, edit: Callable[[str, str], str], key: str = "doc_id", text: str = "text", shingle: int = 5) -> DataFrame:
    """Each text against the next one by descending ``key``, and against ``edit(text, next text)``.

    The text after the last one is the first. Returns ``key``, ``n_chars``, the digest of the edited
    text, both fingerprints, and how much the text's fingerprint resembles the edited text's
    (``near_edited``) and the next one's (``near_next``). A null text is empty; keys are whole
    numbers, and rows with equal keys follow each other in any order.

    Ranges of keys are sorted apart from each other; the first text of each also goes to the range
    before it, where it follows the last one. Texts are read once and stay in their task.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile(key, [i / parts for i in range(1, parts)], 0.2 / parts)))
    place = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col(key))) if bounds else F.lit(0)
    docs = docs.select(F.col(key).cast("long").alias("key"), F.coalesce(text, F.lit("")).alias("text"), place.alias("part"))
    firsts = [(r["part"], r["first"]) for r in docs.groupBy("part").agg(F.max("key").alias("first")).orderBy(F.desc("part")).collect()]
    columns = f"`{key}` bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    if not firsts:
        return docs.sparkSession.createDataFrame([], columns)
    follows = F.create_map(*[F.lit(x) for (part, _), (_, first) in zip(firsts, firsts[1:] + firsts[:1]) for x in (first, part)])
    edges = docs.where(F.col("key").isin([first for _, first in firsts])).withColumn("part", follows[F.col("key")])
    rows = docs.withColumn("edge", F.lit(False)).unionByName(edges.withColumn("edge", F.lit(True)))
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]

    def compare_all(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = []
        for block in blocks(batches, "text"):
            held = last + list(zip(*(block.column(c).to_pylist() for c in ("part", "edge", "key", "text")), sketches(block.column("text"), shingle)))
            pairs = [(a, b) for a, b in zip(held, held[1:]) if a[0] == b[0] and not a[1]]
            edited = [edit(a[3], b[3]) for a, b in pairs]
            out = [(a[2], len(a[3]), sha256(e.encode()).hexdigest(), pack(a[4]), pack(s), compare(a[4], s)[0], compare(a[4], b[4])[0])
                   for (a, b), e, s in zip(pairs, edited, sketches(pa.array(edited, pa.string()), shingle))]
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(types)],
                                             names=[key, "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])
            last = held[-1:]

    return rows.repartition(parts, "part").sortWithinPartitions("part", "edge", F.desc("key")).mapInArrow(compare_all, columns)
