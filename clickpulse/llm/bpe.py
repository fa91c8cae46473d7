"""Byte-level BPE encoding with a pair occurrence index, and decoding.

A block of texts is cut into pieces that the tokenizer never joins, and each distinct piece is
encoded once per task. New words of a block are encoded many at a time: an index maps every adjacent
symbol pair to all its positions, the active merge ranks are applied in ascending order, and each
merge adds the pairs it creates to the lists of their own ranks.
"""

from __future__ import annotations

import heapq
import json
from functools import lru_cache
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from clickpulse.llm.rows import with_computed
from clickpulse.llm.text import gather, string_chunks, text_bytes

#: How byte-level BPE vocabularies split a text into words.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces whose token ids a Python worker remembers from task to task. The first ones hold the
#: frequent ones; later ones are encoded once for each block.
REMEMBERED = 400_000
#: The same for byte-level vocabularies, where the words within pieces are remembered as well.
BYTE_PIECES, BYTE_WORDS = 150_000, 50_000
#: New words that are encoded together. The index over their symbols takes many times their bytes.
WORDS_TOGETHER = 10_000

TEXT_BLOCK_BYTES = 4_000_000


def byte_letters() -> dict[int, str]:
    """The character that stands for each byte in a byte-level vocabulary.

    Printable characters of Latin-1 stand for themselves; the other bytes take the characters from
    U+0100 on, in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (b for b in range(256) if b not in plain)
    return {b: chr(b) for b in plain} | {b: chr(0x100 + i) for i, b in enumerate(rest)}


def token_bytes(described: dict) -> dict[int, bytes]:
    """The bytes that each token id of a byte-level tokenizer definition stands for."""
    of_letter = {c: b for b, c in byte_letters().items()}
    found = {i: bytes(map(of_letter.__getitem__, t)) for t, i in described["model"]["vocab"].items() if all(c in of_letter for c in t)}
    return found | {t["id"]: t["content"].encode() for t in described["added_tokens"]}


class ByteBpe:
    """A byte-level BPE vocabulary as read from a tokenizer JSON file's text."""

    def __init__(self, definition: str):
        described = json.loads(definition)
        vocab = described["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in described["added_tokens"]}
        self.split = regex.compile(WORDS)
        self.split_special = regex.compile("(" + "|".join(map(regex.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        letters = byte_letters()
        self.byte_ids = [vocab[letters[b]] for b in range(256)]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in described["model"]["merges"])
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs]
        self.width = max(vocab.values()) + 2  # one id more, which stands between words
        self.ranks = {a * self.width + b: r for r, (a, b, _) in reversed(list(enumerate(self.merges)))}
        self.known: dict[str, list[int]] = {}

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of words, none of which crosses a border of the split pattern."""
        width, ranks, merges = self.width, self.ranks, self.merges
        gap, ids = width - 1, self.byte_ids
        symbols, firsts = [gap], []
        for word in words:
            firsts.append(len(symbols))
            symbols.extend([ids[b] for b in word.encode("utf-8")])
            symbols.append(gap)
        after = list(range(1, len(symbols) + 1))
        before = list(range(-1, len(symbols) - 1))
        places: dict[int, list[int]] = {}
        for at, r in enumerate(map(ranks.get, [a * width + b for a, b in zip(symbols, symbols[1:])])):
            if r is not None:
                places.setdefault(r, []).append(at)
        active = list(places)
        heapq.heapify(active)
        while active:
            rank = heapq.heappop(active)
            a, b, merged = merges[rank]
            todo = sorted(places.pop(rank))
            for n, at in enumerate(todo):
                right = after[at]
                if symbols[at] != a or symbols[right] != b:
                    continue  # an earlier merge took one of the two
                behind, left = after[right], before[at]
                symbols[at], symbols[right] = merged, -1
                after[at], before[behind] = behind, at
                lower = False
                for place, r in ((left, ranks.get(symbols[left] * width + merged)), (at, ranks.get(merged * width + symbols[behind]))):
                    if r is not None:
                        if r in places:
                            places[r].append(place)
                        else:
                            places[r] = [place]
                            heapq.heappush(active, r)
                        lower |= r < rank
                if lower and n + 1 < len(todo):  # a merge made a pair that goes before the rest of this list
                    if rank not in places:
                        heapq.heappush(active, rank)
                    places.setdefault(rank, []).extend(todo[n + 1:])
                    break
        out = []
        for at in firsts:
            tokens = []
            while symbols[at] != gap:
                tokens.append(symbols[at])
                at = after[at]
            out.append(tokens)
        return out

    def encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Token ids of texts that begin and end where the tokenizer ends a word anyway."""
        special, parts = self.special, []
        for piece in pieces:
            if piece.isalpha() or piece[:1] == " " and piece[1:].isalpha():
                parts.append([piece])
            elif special and any(s in piece for s in special):
                parts.append([w for i, x in enumerate(self.split_special.split(piece)) for w in ([x] if i % 2 else self.split.findall(x))])
            else:
                parts.append(self.split.findall(piece))
        known = self.known
        new = [w for w in dict.fromkeys(chain.from_iterable(parts)) if w not in known]
        if len(known) + len(new) > BYTE_WORDS:
            known = {w: known[w] for w in dict.fromkeys(chain.from_iterable(parts)) if w in known}
        known.update({w: [special[w]] for w in new if w in special})
        new = [w for w in new if w not in special]
        for at in range(0, len(new), WORDS_TOGETHER):
            part = new[at:at + WORDS_TOGETHER]
            known.update(zip(part, self.encode_words(part)))
        return [known[p[0]] if len(p) == 1 else [t for w in p for t in known[w]] for p in parts]


class Decoder:
    """The texts of token ids; bytes that are no UTF-8 become U+FFFD, unknown ids nothing."""

    def __init__(self, bytes_of: dict[int, bytes]):
        self.texts = [bytes_of.get(i, b"") for i in range(max(bytes_of) + 1)]

    def __call__(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        text_of, bounds = self.texts.__getitem__, offsets.tolist()
        return pa.array([b"".join(map(text_of, ids[a:b].tolist())).decode("utf-8", "replace") for a, b in zip(bounds, bounds[1:])], pa.string())


class PieceIds:
    """Token ids of blocks of texts, each distinct piece encoded once while it is remembered."""

    def __init__(self, encode_pieces, remembered: int = REMEMBERED):
        self.encode_pieces = encode_pieces
        self.remembered = remembered
        self.number: dict[bytes, int] = {}
        self.ids = np.zeros(0, np.int32)
        self.sizes = np.zeros(0, np.int64)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = text_bytes(texts)
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        pieces, per_row = string_chunks(data, offsets)
        coded = pieces.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        numbers = np.fromiter(map(self.number.get, distinct, repeat(-1)), np.int64, len(distinct))
        unknown = np.flatnonzero(numbers < 0)
        ids, sizes = self.ids, self.sizes
        if len(unknown):
            new = [distinct[i] for i in unknown]
            tokens = self.encode_pieces([p.decode("utf-8") for p in new])
            numbers[unknown] = np.arange(len(sizes), len(sizes) + len(new))
            lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
            ids = np.concatenate([ids, np.fromiter(chain.from_iterable(tokens), np.int32, int(lengths.sum()))])
            sizes = np.concatenate([sizes, lengths])
            if len(sizes) <= self.remembered:
                self.number.update(zip(new, numbers[unknown].tolist()))
                self.ids, self.sizes = ids, sizes
        at, ends = gather(sizes, numbers[coded.indices.to_numpy()])
        return ids[at], ends[per_row]


@lru_cache(maxsize=1)
def byte_coder(definition: str) -> PieceIds:
    """The encoder of a Python worker, kept for its next tasks."""
    return PieceIds(ByteBpe(definition).encode_pieces, BYTE_PIECES)


@lru_cache(maxsize=1)
def byte_decoder(definition: str) -> Decoder:
    return Decoder(token_bytes(json.loads(definition)))


def id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(ids.astype(np.int32, copy=False)))


def encode(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of each text as an array column.

    ``definition`` is the text of a byte-level tokenizer's JSON file. A null or empty text has an
    empty array; special tokens written in a text become their own ids. Repeated rows stay, and a
    column already called ``ids`` is replaced.
    """
    def start():
        coder = byte_coder(definition)
        return lambda block: [id_lists(*coder(block.column(text)))]

    return with_computed(docs, text, f"`{ids}` array<int>", start, TEXT_BLOCK_BYTES)


def decode(docs: DataFrame, definition: str, ids: str = "token_ids", text: str = "decoded_text") -> DataFrame:
    """``docs`` with the text of each array of token ids; a null array gives an empty text."""
    def start():
        decoder = byte_decoder(definition)

        def compute(block: pa.RecordBatch) -> list[pa.Array]:
            lists = block.column(ids)
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            return [decoder(lists.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(counts)]))]
        return compute

    return with_computed(docs, ids, f"`{text}` string", start)


def round_trip(docs: DataFrame, definition: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded_text") -> DataFrame:
    """``docs`` with the token ids of each text and the text that these give again, as by ``encode`` and ``decode``.

    Both are made in one step, so that ids do not travel to be decoded.
    """
    def start():
        coder, decoder = byte_coder(definition), byte_decoder(definition)

        def compute(block: pa.RecordBatch) -> list[pa.Array]:
            found, offsets = coder(block.column(text))
            return [id_lists(found, offsets), decoder(found, offsets)]
        return compute

    return with_computed(docs, text, f"`{ids}` array<int>, `{decoded}` string", start, TEXT_BLOCK_BYTES)
