"""A distributed positional inverted index, searched for benchmark phrases.

Each shard of the index is one row: the keys and word counts of its documents, its terms in order,
and for each term the positions of all its occurrences. A shard answers a phrase alone: it starts
from the phrase's rarest term, shifts each list by the term's place in the phrase and intersects.
Shards grow with the corpus in number, not in size.

Terms are 64-bit hashes of words, so two different words of one corpus share a term with a chance
below one in a million.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, functions as F

from clickpulse.llm.text import ALPHANUMERIC, blocks, text_bytes, words

SHARD_BYTES = 6_000_000
INDEX_COLUMNS = "counts binary, terms binary, ends binary, positions binary"

MATCHES = "array<struct<doc:bigint,start:bigint,end:bigint,item:string>>"

#: Text of benchmark items that is searched at a time.
PART_BYTES = 4_000_000


def build_index(docs: DataFrame, key: str = "doc_id", text: str = "text", kind: np.ndarray = ALPHANUMERIC) -> DataFrame:
    """One row per shard of documents, with every occurrence of every word.

    A null text has no words. Repeated keys are separate documents of the index.
    """
    key_type = docs.schema[key].dataType.simpleString()

    def task(batches) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, text, SHARD_BYTES):
            terms, counts = [], []
            for part in blocks([block], text):  # hashing needs many times a part's bytes
                hashes, offsets = words(*text_bytes(part.column(text)), kind)
                terms.append(hashes)
                counts.append(np.diff(offsets))
            terms, counts = np.concatenate(terms), np.concatenate(counts)
            positions = np.arange(len(terms)) + np.repeat(np.arange(len(counts)), counts)  # a gap after each document
            order = np.argsort(terms, kind="stable")
            terms, positions = terms[order], positions[order].astype(np.int32)
            last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True)) if len(terms) else np.zeros(0, np.int64)
            keys = block.column(key)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), keys),
                 *(pa.array([x.tobytes()], pa.binary()) for x in (counts.astype(np.int64), terms[last], last.astype(np.int64) + 1, positions))],
                names=["keys", "counts", "terms", "ends", "positions"])

    return docs.select(key, text).mapInArrow(task, f"keys array<{key_type}>, {INDEX_COLUMNS}")


@dataclass(frozen=True)
class Phrases:
    """Word sequences to look for: hashes end to end, where each phrase ends, and the item it is from."""
    terms: np.ndarray
    ends: np.ndarray
    items: list[str | None]


def item_phrases(ids: list[str | None], items: list[str], size: int, kind: np.ndarray = ALPHANUMERIC) -> Phrases:
    """Every run of ``size`` words of each item; an item with fewer words, but not none, is one phrase."""
    hashes, offsets = words(*text_bytes(pa.array(items, pa.string())), kind)
    found = {(tuple(hashes[a:min(a + size, end)].tolist()), i) for i, (begin, end) in enumerate(zip(offsets, offsets[1:]))
             for a in range(begin, max(end - size + 1, begin + (end > begin)))}
    found = sorted(found)
    terms = np.array([t for phrase, _ in found for t in phrase], np.uint64)
    return Phrases(terms, np.cumsum([len(p) for p, _ in found], dtype=np.int64), [ids[i] for _, i in found])


def search_shard(terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, phrases: Phrases, slop: int = 0):
    """Yield (phrase number, its length, start positions) for all phrases the shard holds.

    With ``slop`` above 0, a phrase also matches where each of its terms stands at most that many
    words from its place.
    """
    if not len(terms) or not len(phrases.terms):
        return
    at = np.minimum(np.searchsorted(terms, phrases.terms), len(terms) - 1)
    begins = np.concatenate([[0], ends[:-1]])
    frequency = np.where(terms[at] == phrases.terms, ends[at] - begins[at], 0)
    firsts = np.concatenate([[0], phrases.ends[:-1]])
    for p in np.flatnonzero(np.minimum.reduceat(frequency, firsts) > 0):
        span = slice(firsts[p], phrases.ends[p])
        starts = None
        for place in np.argsort(frequency[span], kind="stable"):
            term = at[span][place]
            postings = positions[begins[term]:ends[term]]
            if starts is None:
                starts = postings - place
                continue
            wanted = starts + place
            after = np.searchsorted(postings, wanted)
            near = np.abs(postings[np.minimum(after, len(postings) - 1)] - wanted) <= slop
            if slop:
                near |= np.abs(postings[np.maximum(after - 1, 0)] - wanted) <= slop
            starts = starts[near]
            if not len(starts):
                break
        if len(starts):
            yield int(p), int(phrases.ends[p] - firsts[p]), starts


def search(phrases: Broadcast[Phrases], slop: int = 0) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's step that adds the matches of ``phrases`` in each shard to those of earlier searches.

    A match is a document of the shard, a range of its words, and the item it belongs to; the
    ranges of one item in one document are disjoint.
    """
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted = phrases.value
        for batch in batches:
            matches = []
            for row in range(batch.num_rows):
                counts, terms, ends, positions = shard_arrays(batch, row)
                firsts = np.cumsum(counts + 1) - counts - 1
                spans: dict[tuple[int, str], list[tuple[int, int]]] = {}
                for phrase, length, starts in search_shard(terms, ends, positions, wanted, slop):
                    docs = np.searchsorted(firsts, starts, side="right") - 1
                    for d, s in zip(docs.tolist(), (starts - firsts[docs]).tolist()):
                        spans.setdefault((d, wanted.items[phrase]), []).append((max(s, 0), min(s + length, int(counts[d]))))
                matches.append(batch.column("matches")[row].as_py() + [
                    {"doc": d, "start": a, "end": b, "item": item} for (d, item), found in spans.items() for a, b in union(found)])
            at = batch.schema.get_field_index("matches")
            yield batch.set_column(at, "matches", pa.array(matches, batch.schema.field(at).type))

    return task


def shard_arrays(batch: pa.RecordBatch, row: int) -> list[np.ndarray]:
    return [np.frombuffer(batch.column(c)[row].as_py(), t) for c, t in
            (("counts", np.int64), ("terms", np.uint64), ("ends", np.int64), ("positions", np.int32))]


def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping and touching spans."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def per_document(index: DataFrame, searches: Sequence[Callable]) -> DataFrame:
    """One row per indexed document: its key, its words, those inside any match, and the items matched.

    All ``searches`` run in the same task, since each step of its own would keep one more Python worker.
    """
    def task(batches) -> Iterator[pa.RecordBatch]:
        for step in searches:
            batches = step(batches)
        for batch in batches:
            for row in range(batch.num_rows):
                counts = np.frombuffer(batch.column("counts")[row].as_py(), np.int64)
                spans, items = {}, {}
                for m in batch.column("matches")[row].as_py():
                    spans.setdefault(m["doc"], []).append((m["start"], m["end"]))
                    items.setdefault(m["doc"], set()).add(m["item"])
                hit = [sum(b - a for a, b in union(spans.get(d, []))) for d in range(len(counts))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("keys")[row].values, pa.array(counts), pa.array(hit, pa.int64()),
                     pa.array([sorted(i for i in items.get(d, ()) if i is not None) for d in range(len(counts))], pa.list_(pa.string()))],
                    names=["key", "n_words", "n_hit", "items"])

    key_type = index.schema["keys"].dataType.elementType.simpleString()
    index = index.withColumn("matches", F.expr(f"cast(array() as {MATCHES})"))
    return index.mapInArrow(task, f"key {key_type}, n_words bigint, n_hit bigint, items array<string>")


def contamination(index: DataFrame, benchmark: DataFrame, item: str = "item_id", text: str = "text", size: int = 13,
                  one_in: int = 20, slop: int = 0) -> DataFrame:
    """Judge every indexed document against the texts of ``benchmark``.

    Returns ``key``, ``n_words``, ``n_hit`` (words inside any phrase found), ``items`` (distinct ids
    of the items found, sorted as strings) and ``contaminated``: hit words exist and are at least
    one in ``one_in``. The benchmark is a query set: it is read in parts of about ``PART_BYTES``,
    and each part is sent to the tasks and searched in turn. Null item texts match nothing; a null
    id is left out of ``items``.
    """
    ids, texts, held, searches = [], [], 0, []
    broadcast = index.sparkSession.sparkContext.broadcast
    rows = benchmark.select(F.col(item).cast("string"), F.col(text)).where(F.length(text) > 0)
    for name, words_ in rows.toLocalIterator():
        ids.append(name)
        texts.append(words_)
        held += len(words_)
        if held > PART_BYTES:
            searches.append(search(broadcast(item_phrases(ids, texts, size)), slop))
            ids, texts, held = [], [], 0
    searches.append(search(broadcast(item_phrases(ids, texts, size)), slop))
    found = per_document(index, searches)
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))
