"""Text columns as flat byte arrays: words, word hashes and shingles for a block of rows at once.

The operators of this package read texts inside Arrow tasks. Working on the bytes of many rows
together keeps the cost per word at a few array operations, and blocks of a fixed size keep memory
bounded however many rows a batch holds.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2_000_000

_RANDOM = np.random.default_rng(20_240_229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def blocks(batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``limit`` bytes; one longer text stands alone.

    For a column of arrays, ``limit`` counts elements.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        length = pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        sizes = pc.fill_null(length(values), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes, dtype=np.int64)
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            stop = max(at + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(at, stop - at)
            at = stop
    pa.default_memory_pool().release_unused()  # the worker lives on, and its memory counts for the next task


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in one array, and the offsets where each begins and ends; null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def byte_class(text: str) -> np.ndarray:
    """A lookup table that marks the given ASCII characters."""
    table = np.zeros(256, bool)
    table[np.frombuffer(text.encode("ascii"), np.uint8)] = True
    return table


#: Words are runs of anything but ASCII white space.
NOT_SPACE = ~byte_class(" \t\n\v\f\r")
#: Words are runs of ASCII letters and digits and of all characters beyond ASCII.
ALPHANUMERIC = byte_class("0123456789abcdefghijklmnopqrstuvwxyz") | (np.arange(256) >= 128)


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)


def words(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the offsets of each row's words in that list.

    ``kind`` marks the bytes that words consist of; A-Z counts as a-z. A word never crosses rows.
    """
    data = lower_ascii(data)
    inside = kind[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
    begins[firsts] = inside[firsts]
    place = np.flatnonzero(inside)
    starts = np.flatnonzero(begins[place])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    lengths = np.diff(np.append(starts, len(place)))
    within = np.arange(len(place)) - np.repeat(starts, lengths)
    terms = _BYTE_CODES[data[place]] * _powers(_BASE, int(lengths.max()))[within]
    return mix(np.add.reduceat(terms, starts)), np.searchsorted(place[starts], offsets)


def shingles(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each row's runs of ``size`` words, and their offsets per row.

    A row with fewer words, but not none, has one shingle: its whole word sequence.
    """
    counts = np.diff(offsets)
    per_row = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_offsets = np.concatenate([[0], np.cumsum(per_row)])
    powers = _powers(_STEP, size)
    padded = np.append(hashes, np.zeros(size, np.uint64))
    starts = np.arange(out_offsets[-1]) + np.repeat(offsets[:-1] - out_offsets[:-1], per_row)
    total = np.zeros(len(starts), np.uint64)
    room = np.repeat(offsets[1:], per_row) - starts
    for i in range(size):
        total += np.where(room > i, padded[starts + i] * powers[i], np.uint64(0))
    return mix(total + np.uint64(1)), out_offsets


def string_chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut texts where white space begins; return the pieces and each row's offsets in them.

    A piece is a run of white space with the word after it. Cuts stand only where a space or line
    end follows a character that is surely not white space, so no tokenizer whose pieces end at
    white space joins two of them.
    """
    white = (data == 32) | (data == 10)
    solid = (data > 32) & (data < 127)
    solid[1:] |= data[:-1] == 0xC3
    cut = np.zeros(len(data), bool)
    cut[1:] = white[1:] & solid[:-1]
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    starts = np.flatnonzero(cut)
    bounds = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(starts, offsets)


def gather(lengths: np.ndarray, which: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices that lay the variable-length items ``which`` end to end, and the offsets of the result.

    ``lengths`` are the lengths of all items in one flat store.
    """
    begins = np.concatenate([[0], np.cumsum(lengths)])[:-1]
    sizes = lengths[which]
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    return np.arange(offsets[-1]) + np.repeat(begins[which] - offsets[:-1], sizes), offsets
