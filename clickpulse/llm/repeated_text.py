"""Remove passages that an earlier document has too, by merging sorted suffix runs.

Texts are packed in blocks, each a run of its own. Sorting every suffix of a corpus would move many
times its size, so a run holds the suffixes at anchors: positions whose 24 bytes have the smallest
hash of some stretch. Every 50-byte string holds an anchor, and equal strings hold it at the same
place. A first exchange of anchor hashes leaves out suffixes that no other document has.

The runs are front-coded: each suffix is stored as the length of the prefix it shares with the one
before, and the rest. A loser tree merges them and starts each comparison where the known common
prefix ends. Neighbours in the merged order show which 50-byte strings around an anchor occur in a
document with a smaller key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import StructType

from clickpulse.llm.components import stored
from clickpulse.llm.near_duplicates import runs, unpack
from clickpulse.llm.text import _BYTE_CODES, blocks, text_bytes

LENGTH = 50  # bytes of a string that counts as repeated
SEED = 24  # bytes that are hashed at an anchor
BEFORE = LENGTH - SEED  # how far a string can begin before its anchor
SUFFIX = LENGTH + BEFORE  # the bytes from the anchor on, then those before it, backwards
PAD = 0xFF  # stands beyond the ends of a document; UTF-8 never has it

BLOCK_BYTES = 8_000_000
#: Text whose anchors meet in one task.
BUCKET_BYTES = 64_000_000
SEGMENT_BYTES = 500_000


def squeeze(data) -> bytes:
    """Compress what is shuffled; the long window also finds passages that a block repeats."""
    settings = zstandard.ZstdCompressionParameters.from_level(6, window_log=24, enable_ldm=True)
    return zstandard.ZstdCompressor(compression_params=settings).compress(data)


def unsqueeze(data: bytes) -> bytes:
    return zstandard.ZstdDecompressor(max_window_size=1 << 24).decompress(data)


def sliding(values: np.ndarray, width: int, choose) -> np.ndarray:
    """The least or greatest of every ``width`` neighbours, by doubling."""
    reach = 1
    while reach * 2 <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return choose(values[:-rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all anchors in the texts, in order, and the 39-bit hashes of their seeds."""
    places, hashes, at = [], [], 0
    while at < len(offsets) - 1:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + SEGMENT_BYTES, side="right")) - 1)
        start, part = offsets[at], data[offsets[at]:offsets[stop]]
        if len(part) >= LENGTH:
            h, factor, sums = _BYTE_CODES[part], np.uint64(0xD6E8FEB86659FD93), []
            for reach in (1, 2, 4, 8):
                h = h[:-reach] * factor + h[reach:]
                factor = np.uint64(int(factor) ** 2 % 2**64)
                sums.append((h, factor))
            eight, power = sums[2]
            h = h[:len(part) - SEED + 1] * power + eight[16:]
            h ^= h >> np.uint64(32)
            h *= np.uint64(0x9E3779B97F4A7C15)
            order = (h >> np.uint64(32)).astype(np.uint32)
            least = sliding(order, BEFORE + 1, np.minimum)
            edge = np.zeros(BEFORE, np.uint32)
            found = np.flatnonzero(order == sliding(np.concatenate([edge, least, edge]), BEFORE + 1, np.maximum))
            ends = offsets[np.searchsorted(offsets, found + start, side="right")]
            found = found[found + start + SEED <= ends]
            places.append(found + start)
            hashes.append(h[found] >> np.uint64(25))
        at = stop
    return (np.concatenate(places), np.concatenate(hashes)) if places else (np.zeros(0, np.int64), np.zeros(0, np.uint64))


def reach(places: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes before and from each anchor its own strings cover.

    A string belongs to the first of its anchors with the smallest hash, so an anchor's strings end
    before they hold another one that goes first.
    """
    rank = hashes >> np.uint64(7)
    before, after = np.full(len(places), BEFORE), np.full(len(places), LENGTH)
    for step in range(1, BEFORE + 1):
        gap = places[step:] - places[:-step]
        near = gap <= BEFORE
        if not near.any():
            break
        left_first = near & (rank[:-step] <= rank[step:])
        right_first = near & ~left_first
        before[step:][left_first] = np.minimum(before[step:], gap - 1)[left_first]
        after[:-step][right_first] = np.minimum(after[:-step], gap + SEED - 1)[right_first]
    return before, after


class Block:
    """The rows of one block with the bytes of their texts."""

    def __init__(self, payload: bytes, key: str, text: str):
        self.rows = pa.ipc.open_stream(unsqueeze(payload)).read_next_batch()
        self.data, self.offsets = text_bytes(self.rows.column(text))
        self.keys = self.rows.column(key).cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()

    def seeds(self, buckets: int):
        """All anchors by bucket and hash (place, document, bytes before and after, entry), and the entries that are exchanged.

        A hash is sent twice at most, which shows that two documents of the block have it.
        """
        places, hashes = anchors(self.data, self.offsets)
        before, after = reach(places, hashes)
        owns = before + after >= LENGTH
        places, hashes, before, after = places[owns], hashes[owns], before[owns], after[owns]
        docs = np.searchsorted(self.offsets, places, side="right") - 1
        bucket = (hashes % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((docs, hashes, bucket))
        h, d, b = hashes[order], docs[order], bucket[order]
        first = np.ones(len(h), bool)
        first[1:] = h[1:] != h[:-1]
        start = np.flatnonzero(first)
        number = np.cumsum(first) - 1
        several = np.zeros(len(start), bool)
        np.logical_or.at(several, number[1:], ~first[1:] & (d[1:] != d[:-1]))
        return (places[order], d, before[order], after[order], number), h[start], several, b[start]


def pack_blocks(docs: DataFrame, text: str) -> DataFrame:
    """The rows of ``docs`` in blocks, each a compressed Arrow stream with all columns."""
    def task(batches) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        first = TaskContext.get().partitionId() << 32
        held, size, n = [], 0, 0

        def packed():
            rows = pa.Table.from_batches(held).combine_chunks()
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, rows.schema) as out:
                out.write_batch(rows.to_batches()[0])
            return pa.RecordBatch.from_arrays([pa.array([first + n]), pa.array([size]), pa.array([squeeze(sink.getvalue())], pa.binary())],
                                              names=["block", "n_bytes", "payload"])
        for part in blocks(batches, text, BLOCK_BYTES // 4):
            held.append(part)
            size += len(text_bytes(part.column(text))[0])
            if size >= BLOCK_BYTES:
                yield packed()
                held, size, n = [], 0, n + 1
        if held:
            yield packed()

    return docs.mapInArrow(task, "block bigint, n_bytes bigint, payload binary")


def seed_hashes(packed: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    def task(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, payload in zip(batch.column("block").to_pylist(), batch.column("payload")):
                _, hashes, several, bucket = Block(payload.as_py(), key, text).seeds(buckets)
                names, starts = np.unique(bucket, return_index=True)
                bounds = np.append(starts, len(hashes)).tolist()
                coded = (hashes << np.uint64(1) | several.astype(np.uint64)).astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names), pa.array([block] * len(names), pa.int64()), pa.array([coded[a:b].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())],
                    names=["bucket", "block", "hashes"])

    return packed.select("block", "payload").mapInArrow(task, "bucket bigint, block bigint, hashes binary")


def shared_seeds(hashes: DataFrame, buckets: int) -> DataFrame:
    """For each block and bucket, one bit per hash: whether two documents have it."""
    def task(batches) -> Iterator[pa.RecordBatch]:
        for table in by_bucket(batches):
            sent = []
            for data in table.column("hashes").to_pylist():
                sent.append(unpack(data))
            coded = np.concatenate(sent)
            _, number, count = np.unique(coded >> np.uint64(1), return_inverse=True, return_counts=True)
            several = np.bincount(number, coded & np.uint64(1), len(count)) > 0
            shared = ((count > 1) | several)[number]
            ends = np.cumsum([len(x) for x in sent])[:-1]
            yield pa.RecordBatch.from_arrays(
                [table.column("block").combine_chunks(), table.column("bucket").combine_chunks(), pa.array([np.packbits(x).tobytes() for x in np.split(shared, ends)], pa.binary())],
                names=["block", "bucket", "shared"])

    return in_buckets(hashes, buckets).mapInArrow(task, "block bigint, bucket bigint, shared binary")


def in_buckets(df: DataFrame, buckets: int) -> DataFrame:
    return df.repartition(buckets, "bucket").sortWithinPartitions("bucket", "block")


def by_bucket(batches) -> Iterator[pa.Table]:
    for table in runs(batches, ["bucket"]):
        buckets = table.column("bucket").to_numpy()
        bounds = np.flatnonzero(np.concatenate([[True], buckets[1:] != buckets[:-1], [True]])).tolist()
        for a, b in zip(bounds, bounds[1:]):
            yield table.slice(a, b - a)


def front_code(rows: np.ndarray) -> tuple[np.ndarray, bytes]:
    """Common prefix of each row with the one before, and the rest of each row, end to end."""
    shared = np.zeros(len(rows), np.uint8)
    differ = rows[1:] != rows[:-1]
    shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), rows.shape[1])
    return shared, rows[np.arange(rows.shape[1]) >= shared[:, None]].tobytes()


def suffix_runs(packed: DataFrame, shared: DataFrame, key: str, text: str, buckets: int) -> DataFrame:
    """Sorted, front-coded suffixes of each block and bucket, and where the block has each of them."""
    def task(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number, payload, answers in zip(batch.column("block").to_pylist(), batch.column("payload"), batch.column("answers").to_pylist()):
                block = Block(payload.as_py(), key, text)
                found, _, _, bucket = block.seeds(buckets)
                flags = np.zeros(len(bucket), bool)
                for a in answers:
                    begin, end = np.searchsorted(bucket, [a["bucket"], a["bucket"] + 1])
                    flags[begin:end] = np.unpackbits(np.frombuffer(a["shared"], np.uint8), count=end - begin).astype(bool)
                keep = flags[found[-1]]
                *found, entry = (x[keep] for x in found)
                bucket = bucket[entry]
                names, starts = np.unique(bucket, return_index=True)
                bounds = np.append(starts, len(bucket)).tolist()
                out = [(name, number, *one_run(block, *(x[a:b] for x in found))) for name, a, b in zip(names.tolist(), bounds, bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate([pa.int64(), pa.int64()] + [pa.binary()] * 5)],
                                                 names=["bucket", "block", "prefixes", "rests", "least", "places", "firsts"])

    answers = shared.groupBy("block").agg(F.collect_list(F.struct("bucket", "shared")).alias("answers"))
    return packed.select("block", "payload").join(answers.hint("merge"), "block").mapInArrow(
        task, "bucket bigint, block bigint, prefixes binary, rests binary, least binary, places binary, firsts binary")


def one_run(block: Block, places: np.ndarray, docs: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[bytes, ...]:
    rows = np.full((len(places), SUFFIX), PAD, np.uint8)
    begins, ends = np.maximum(places - before, block.offsets[docs]), np.minimum(places + after, block.offsets[docs + 1])
    for i in range(LENGTH):
        inside = places + i < ends
        rows[inside, i] = block.data[places[inside] + i]
    for i in range(BEFORE):
        inside = places - 1 - i >= begins
        rows[inside, LENGTH + i] = block.data[places[inside] - 1 - i]
    text = rows.view(f"S{SUFFIX}").ravel()
    order = np.argsort(text, kind="stable")
    text = text[order]
    first = np.ones(len(text), bool)
    first[1:] = text[1:] != text[:-1]
    starts = np.flatnonzero(first)
    least = np.minimum.reduceat(block.keys[docs[order]], starts)
    prefixes, rests = front_code(rows[order[starts]])
    return tuple(map(squeeze, (prefixes.tobytes(), rests, least.astype("<i8").tobytes(), places[order].astype("<i4").tobytes(), first.tobytes())))


def merge_runs(coded: list[tuple[bytes, bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs: the run of each suffix in the merged order, and its common prefix with the one before."""
    count = len(coded)
    at, rest, sizes = [0] * count, [0] * count, [len(p) for p, _ in coded]
    now, known = [b""] * count, [0] * count

    def advance(r: int) -> None:
        i = at[r]
        if i == sizes[r]:
            now[r], known[r] = None, -1  # a finished run loses every game
            return
        prefixes, rests = coded[r]
        shared = prefixes[i]
        begin = rest[r]
        rest[r] = end = begin + SUFFIX - shared
        now[r] = now[r][:shared] + rests[begin:end]
        known[r] = shared
        at[r] = i + 1

    def beats(a: int, b: int) -> bool:
        """Whether the suffix of run ``a`` comes first; the loser keeps what it shares with the winner."""
        shared = known[a]
        if shared != known[b]:
            return shared > known[b]
        if shared < 0:
            return True
        x, y = now[a][shared:], now[b][shared:]
        if x == y:
            known[b] = SUFFIX
            return True
        same = shared + len(x) - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8
        if x < y:
            known[b] = same
            return True
        known[a] = same
        return False

    for r in range(count):
        advance(r)
    losers, winners = [0] * count, [0] * count + list(range(count))
    for node in range(count - 1, 0, -1):
        a, b = winners[2 * node], winners[2 * node + 1]
        winners[node], losers[node] = (a, b) if beats(a, b) else (b, a)
    winner = winners[1] if count > 1 else 0
    order, shared = np.empty(sum(sizes), np.int32), np.empty(sum(sizes), np.uint8)
    for i in range(len(order)):
        order[i], shared[i] = winner, known[winner]
        advance(winner)
        node = (winner + count) >> 1
        while node:
            other = losers[node]
            if known[winner] < known[other] or known[winner] == known[other] and not beats(winner, other):
                losers[node], winner = winner, other
            node >>= 1
    return order, shared


def earlier_owners(rows: np.ndarray, shared: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For merged suffixes: the smallest key that has each, and which strings around the anchor a smaller one has.

    Bit i of the second result stands for the string that begins i bytes before the anchor.
    """
    first = shared < SUFFIX
    starts, number = np.flatnonzero(first), np.cumsum(first) - 1
    owner = np.minimum.reduceat(least, starts)
    bits = np.zeros(len(starts), np.uint32)
    rows, shared = rows[starts], shared[starts].astype(np.int64)
    alone = shared < SEED
    alone &= np.append(alone[1:], True)
    some = np.flatnonzero(~alone)  # anchors with several surroundings
    if len(some):
        rows, keys = rows[some], owner[some]
        after, before = (rows[:, :LENGTH] != PAD).sum(axis=1), (rows[:, LENGTH:] != PAD).sum(axis=1)
        left = np.ascontiguousarray(rows[:, LENGTH:])
        by_left = np.argsort(left.view(f"S{BEFORE}").ravel(), kind="stable")
        left_shared, _ = front_code(left[by_left])
        for back in range(BEFORE + 1):
            right_class = np.cumsum(shared < LENGTH - back)[some]
            left_class = np.empty(len(some), np.int64)
            left_class[by_left] = np.cumsum(left_shared < back)
            fits = np.flatnonzero((after >= LENGTH - back) & (before >= back))
            if not len(fits):
                continue
            strings = right_class[fits] << 32 | left_class[fits]
            order = np.argsort(strings, kind="stable")
            strings = strings[order]
            new = np.append(True, strings[1:] != strings[:-1])
            smallest = np.minimum.reduceat(keys[fits[order]], np.flatnonzero(new))[np.cumsum(new) - 1]
            hit = fits[order[smallest < keys[fits[order]]]]
            bits[some[hit]] |= np.uint32(1 << back)
    return owner[number], bits[number]


def merge_buckets(suffixes: DataFrame, buckets: int) -> DataFrame:
    def task(batches) -> Iterator[pa.RecordBatch]:
        for table in by_bucket(batches):
            coded = [(unsqueeze(p), unsqueeze(r)) for p, r in zip(table.column("prefixes").to_pylist(), table.column("rests").to_pylist())]
            order, shared = merge_runs(coded)
            by_run = np.argsort(order, kind="stable")  # merged places of the suffixes, run by run
            rows, least = np.empty((len(order), SUFFIX), np.uint8), np.empty(len(order), np.int64)
            rows[by_run] = np.concatenate([decode(*run) for run in coded])
            least[by_run] = np.concatenate([np.frombuffer(unsqueeze(x), "<i8") for x in table.column("least").to_pylist()])
            owner, bits = earlier_owners(rows, shared, least)
            after, before = ((x != PAD).sum(axis=1).astype(np.uint8) for x in (rows[:, :LENGTH], rows[:, LENGTH:]))
            ends = np.cumsum([len(p) for p, _ in coded])[:-1]
            yield pa.RecordBatch.from_arrays(
                [*(table.column(c).combine_chunks() for c in ("block", "places", "firsts")),
                 *(pa.array([squeeze(x.tobytes()) for x in np.split(v[by_run], ends)], pa.binary()) for v in (owner, bits, before, after))],
                names=["block", "places", "firsts", "owner", "strings", "before", "after"])

    return in_buckets(suffixes, buckets).mapInArrow(task, "block bigint, places binary, firsts binary, owner binary, strings binary, before binary, after binary")


def decode(prefixes: bytes, rests: bytes) -> np.ndarray:
    """The rows of a front-coded run."""
    shared = np.frombuffer(prefixes, np.uint8)
    rows = np.zeros((len(shared), SUFFIX), np.uint8)
    own = np.arange(SUFFIX) >= shared[:, None]
    rows[own] = np.frombuffer(rests, np.uint8)
    numbers = np.arange(len(shared))
    for i in range(int(shared.max(initial=0))):
        rows[:, i] = rows[np.maximum.accumulate(np.where(own[:, i], numbers, 0)), i]
    return rows


def remove_repeated_text(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the bytes of 50-byte strings that also begin in a document with a smaller key.

    Strings are judged on the input, and matches never cross documents. Adds ``n_bytes``,
    ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept`` (the remaining bytes, which may
    cut a character in two), replacing columns of these names. ``key`` must be an integer column;
    rows with equal keys keep what they share, null keys count as smallest, and a null text is empty.
    """
    new = StructType.fromDDL("n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    docs = docs.select([c for c in docs.columns if c.lower() not in new.names])
    packed = stored(pack_blocks(docs, text), "text-blocks")
    total = packed.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // BUCKET_BYTES))
    shared = shared_seeds(seed_hashes(packed, key, text, buckets), buckets)
    merged = merge_buckets(suffix_runs(packed, shared, key, text, buckets), buckets)
    found = merged.groupBy("block").agg(F.collect_list(F.struct("places", "firsts", "owner", "strings", "before", "after")).alias("found"))

    def task(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for payload, answers in zip(batch.column("payload"), batch.column("found").to_pylist()):
                block = Block(payload.as_py(), key, text)
                yield cleaned(block, repeated_bytes(block, answers or []))

    return packed.select("block", "payload").join(found.hint("merge"), "block", "left").mapInArrow(task, StructType(docs.schema.fields + new.fields))


def repeated_bytes(block: Block, answers: list[dict]) -> np.ndarray:
    """Which bytes of the block lie in a string that a document with a smaller key has."""
    change = np.zeros(len(block.data) + 1, np.int32)
    for a in answers:
        places, firsts, owner, bits, before, after = (np.frombuffer(unsqueeze(a[c]), t) for c, t in (
            ("places", "<i4"), ("firsts", bool), ("owner", np.int64), ("strings", np.uint32), ("before", np.uint8), ("after", np.uint8)))
        places, suffix = places.astype(np.int64), np.cumsum(firsts) - 1
        owner, bits = owner[suffix], bits[suffix]
        docs = np.searchsorted(block.offsets, places, side="right") - 1
        begin, end = places - before[suffix], places + after[suffix]
        later = block.keys[docs] > owner
        whole = later & (end - begin >= LENGTH)
        np.add.at(change, begin[whole], 1)
        np.add.at(change, end[whole], -1)
        some = np.flatnonzero(~later & (bits > 0))
        for back in range(BEFORE + 1) if len(some) else ():
            hit = places[some[bits[some] >> np.uint32(back) & np.uint32(1) > 0]] - back
            np.add.at(change, hit, 1)
            np.add.at(change, hit + LENGTH, -1)
    return np.cumsum(change[:-1], dtype=np.int32) > 0


def cleaned(block: Block, removed: np.ndarray) -> pa.RecordBatch:
    starts = removed.copy()
    starts[1:] &= ~removed[:-1]
    firsts = block.offsets[:-1][block.offsets[:-1] < block.offsets[1:]]
    starts[firsts] = removed[firsts]
    count = lambda marks: np.diff(np.concatenate([np.zeros(1, np.int32), np.cumsum(marks, dtype=np.int32)])[block.offsets].astype(np.int64))
    n_bytes, n_removed = np.diff(block.offsets), count(removed)
    ends = np.concatenate([[0], np.cumsum(n_bytes - n_removed)]).astype(np.int32)
    kept = pa.Array.from_buffers(pa.binary(), len(n_bytes), [None, pa.py_buffer(ends), pa.py_buffer(block.data[~removed].tobytes())])
    return pa.RecordBatch.from_arrays([*block.rows.columns, pa.array(n_bytes), pa.array(n_removed), pa.array(count(starts)), kept],
                                      names=[*block.rows.schema.names, "n_bytes", "n_removed", "n_spans", "kept"])
