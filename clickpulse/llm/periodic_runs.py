"""Find stretches of text that repeat the same words over and over, and collapse them.

Texts of stuck generators and broken scrapers say ``buy now buy now buy now``. Such a run is found by
internal pattern matching: the words of a block of texts are put into a suffix array, every dyadic
block of words asks a wavelet tree over that array for its next occurrence in the window behind it,
and the distance is the step of the progression in which the block repeats, a candidate period.
Neighbouring blocks with one period join, and the ends are compared word by word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from clickpulse.llm.rows import with_computed
from clickpulse.llm.text import NOT_SPACE, text_bytes

#: A run has at least this many words and repeats its period at least this many times.
SHORTEST, REPEATS = 6, 4

RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All words end to end with a space after each, their lengths with that space, and each row's offsets in them."""
    inside = NOT_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    place = np.flatnonzero(inside)
    starts = np.flatnonzero(begins[place])
    lengths = np.diff(np.append(starts, len(place)))
    spaced = np.full(len(place) + len(starts), 32, np.uint8)
    spaced[np.arange(len(place)) + np.repeat(np.arange(len(starts)), lengths)] = data[place]
    return spaced, lengths + 1, np.searchsorted(place[starts], offsets)


def number_words(spaced: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Equal numbers for equal words."""
    bounds = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    items = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(spaced)])
    return items.dictionary_encode().indices.to_numpy().astype(np.int64)


class SuffixArray:
    """Word positions sorted by what follows them in their own text, compared over ``length`` words.

    ``rank`` is where the group of positions that are equal so far begins in ``order``.
    """

    def __init__(self, numbers: np.ndarray, ends: np.ndarray):
        count, size = len(numbers), int(numbers.max(initial=0)) + 2
        rows = np.repeat(np.arange(len(ends) - 1), np.diff(ends))
        self.stop = np.repeat(ends[1:], np.diff(ends))
        following = np.append(numbers[1:] + 1, 0)
        following[ends[1:][ends[1:] > 0] - 1] = 0
        keys = (rows * size + numbers) * size + following
        self.length = 2
        self.order = np.argsort(keys, kind="stable")
        self.rank = np.empty(count, np.int64)
        self.size = np.empty(count, np.int64)
        self._group(np.arange(count), self.order, keys[self.order])

    def _group(self, slots: np.ndarray, places: np.ndarray, keys: np.ndarray) -> None:
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
        sizes = np.diff(np.append(first, len(keys)))
        self.rank[places] = np.repeat(slots[first], sizes)
        self.size[places] = np.repeat(sizes, sizes)

    def double(self) -> None:
        """Compare over twice as many words; only groups of equal positions are sorted again."""
        slots = np.flatnonzero(self.size[self.order] > 1)
        places = self.order[slots]
        behind = places + self.length
        inside = behind < self.stop[places]
        second = np.where(inside, self.rank[np.where(inside, behind, 0)] + 1, 0)
        keys = self.rank[places] * (len(self.order) + 1) + second
        sort = np.argsort(keys, kind="stable")
        self.order[slots] = places[sort]
        self._group(slots, places[sort], keys[sort])
        self.length *= 2


def successors(values: np.ndarray, low: np.ndarray, high: np.ndarray, least: np.ndarray) -> np.ndarray:
    """The smallest of ``values[low:high]`` that is at least ``least``, or -1, for many ranges at once.

    The levels of the wavelet tree are made one after the other while all queries go down together:
    one range follows the bits of ``least``, another the smallest larger value seen so far.
    """
    a, b = low.copy(), high.copy()
    c, d = np.zeros_like(low), np.zeros_like(low)
    found = np.zeros_like(low)
    for bit in range(int(values.max(initial=0)).bit_length() - 1, -1, -1):
        ones = (values >> bit) & 1
        zeros_before = np.concatenate([[0], np.cumsum(1 - ones)])
        zeros = zeros_before[-1]
        a0, b0, c0, d0 = (zeros_before[x] for x in (a, b, c, d))
        a1, b1, c1, d1 = a - a0 + zeros, b - b0 + zeros, c - c0 + zeros, d - d0 + zeros
        wanted = (least >> bit) & 1 == 1
        nearer = ~wanted & (b1 > a1)  # larger than least, but equal to it in more bits
        left = d0 > c0
        c, d = np.where(nearer, a1, np.where(left, c0, c1)), np.where(nearer, b1, np.where(left, d0, d1))
        found = np.where(nearer, (least >> bit) | 1, found * 2 + np.where(left, 0, 1))
        a, b = np.where(wanted, a1, a0), np.where(wanted, b1, b0)
        values = np.concatenate([values[ones == 0], values[ones == 1]])
    return np.where(b > a, least, np.where(d > c, found, -1))


def find_runs(numbers: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All runs in texts of numbered words, as rows (start, end, period) ordered by start, then period.

    ``ends`` are the texts' offsets in ``numbers``. A run is as long as its period allows, and the
    period is the smallest it has.
    """
    none = np.zeros((0, 3), np.int64)
    longest = int(np.diff(ends).max(initial=0))
    if longest < SHORTEST:
        return none
    suffixes = SuffixArray(numbers, ends)
    suffixes.double()
    asked = []
    repeated = np.cumsum(np.concatenate([[False], suffixes.size[suffixes.order] > 1]))
    slots = np.flatnonzero(np.diff(repeated))
    while True:
        # blocks begin at every half length, so that each run holds one with its next occurrence
        blocks = np.arange(0, len(numbers), suffixes.length // 2)
        blocks = blocks[suffixes.size[blocks] > 1]
        if len(blocks):
            low = repeated[suffixes.rank[blocks]]
            asked.append((np.full(len(blocks), suffixes.length), blocks, low, low + suffixes.size[blocks]))
        if not len(blocks) or suffixes.length * REPEATS >= longest:
            break
        suffixes.double()
    if not asked:
        return none
    length, block, low, high = map(np.concatenate, zip(*asked))
    period = successors(suffixes.order[slots], low, high, block + 1) - block
    near = (period > np.where(length > 4, length // 2, 0)) & (period <= length)
    length, block, period = length[near], block[near], period[near]
    runs = [none]
    for size in np.unique(length):
        here = np.flatnonzero(length == size)
        here = here[np.lexsort((block[here], period[here]))]
        at, step = block[here], period[here]
        new = np.concatenate([[True], (step[1:] != step[:-1]) | (at[1:] - at[:-1] > size // 2)])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(at)) - 1
        start, step = at[first], step[first]
        stop = at[last] + size + step
        row = np.searchsorted(ends, start, side="right") - 1
        reach = np.arange(size // 2)
        before = start[:, None] - 1 - reach
        same = (before >= ends[row][:, None]) & (numbers[np.maximum(before, 0)] == numbers[np.maximum(before, 0) + step[:, None]])
        start = start - np.logical_and.accumulate(same, axis=1).sum(axis=1)
        behind = stop[:, None] + reach
        inside = behind < ends[row + 1][:, None]
        behind = np.where(inside, behind, step[:, None])
        same = inside & (numbers[behind] == numbers[behind - step[:, None]])
        stop = stop + np.logical_and.accumulate(same, axis=1).sum(axis=1)
        whole = stop - start >= np.maximum(SHORTEST, REPEATS * step)
        runs.append(np.stack([start, stop, step], axis=1)[whole])
    runs = np.concatenate(runs)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def with_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed_text") -> DataFrame:
    """``docs`` with the periodic runs of each whole text and the text without their repetitions.

    Words are separated by ASCII white space and numbered from 0. ``runs`` lists every run by its
    start, then its period. ``collapsed`` keeps only the first period of each run, and joins all
    kept words by one space. A null text, or one without words, has no runs and an empty collapsed
    text. Columns that already have these names are replaced.
    """
    def compute(block: pa.RecordBatch) -> list[pa.Array]:
        spaced, lengths, ends = split_words(*text_bytes(block.column(text)))
        found = find_runs(number_words(spaced, lengths), ends)
        row = np.searchsorted(ends, found[:, 0], side="right") - 1
        fields = [found[:, 0] - ends[row], found[:, 1] - found[:, 0], found[:, 2]]
        lists = pa.ListArray.from_arrays(
            pa.array(np.searchsorted(row, np.arange(block.num_rows + 1)).astype(np.int32)),
            pa.StructArray.from_arrays([pa.array(f.astype(np.int64)) for f in fields], names=["start", "length", "period"]))
        change = np.zeros(len(lengths) + 1, np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 1], -1)
        kept = np.cumsum(change[:-1]) == 0
        data = spaced[np.repeat(kept, lengths)].tobytes()
        bounds = np.concatenate([[0], np.cumsum(np.where(kept, lengths, 0))])[ends].tolist()
        return [lists, pa.array([data[a:max(a, b - 1)].decode("utf-8") for a, b in zip(bounds, bounds[1:])], pa.string())]

    return with_computed(docs, text, f"`{runs}` {RUNS}, `{collapsed}` string", lambda: compute)


def strongest_run(runs: str | Column) -> Column:
    """The run that repeats its period most often; of equals the first, then the one with the smallest period."""
    best = F.array_max(F.transform(runs, lambda r: F.struct((r["length"] / r["period"]).alias("exponent"), (-r["start"]).alias("start"),
                                                            (-r["period"]).alias("period"), r["length"].alias("length"))))
    return F.when(best.isNotNull(), F.struct((-best["start"]).alias("start"), best["length"].alias("length"), (-best["period"]).alias("period")))


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: how many runs it has, the strongest one, and digests of all runs and of the collapsed text."""
    found = with_runs(docs.select(key, text), text).withColumn("best", strongest_run("runs"))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.select(
        key, F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed_text").cast("binary"), 256).alias("collapsed_sha256"))
