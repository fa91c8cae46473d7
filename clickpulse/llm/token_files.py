"""Token ids as Parquet list columns that readers can use selectively.

Rows lie in ascending key order. Ids are dictionary-encoded, the other columns delta-encoded, row
groups have a set size, and page indexes let a reader fetch the tokens of a few keys, or the counts
alone, without the rest.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from clickpulse.llm.bpe import PieceIds, id_lists
from clickpulse.llm.rows import with_computed

#: Word-level vocabularies are encoded in blocks of this size, so that a block's words repeat.
TEXT_BLOCK_BYTES = 4_000_000
#: Pieces whose ids a Python worker remembers; at about 100 bytes each they take less room than byte-level ones.
REMEMBERED = 800_000

PLAIN_WORD = re.compile(r"[ \n]?([A-Za-z]+)([.,]?)")
#: A tokenizer that encodes these like their lower-cased parts does so with every plain word.
PROBES = [" The", "\nWord,", "of.", " Unusualness.", "A", "xqzvk,"]


@lru_cache(maxsize=1)
def library_coder(definition: str) -> PieceIds:
    """The encoder of a Python worker, kept for its next tasks."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    plain, tokenize = PLAIN_WORD.fullmatch, tokenizer.model.tokenize
    marks = {m: [t.id for t in tokenize(m)] for m in ".,"}

    def whole(pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def words(piece: str) -> list[int] | None:
        """Plain words need no normalising, so the tokenizer's model takes them directly."""
        word = plain(piece)
        if word is None:
            return None
        letters, mark = word.groups()
        ids = [t.id for t in tokenize(letters.lower())]
        return ids + marks[mark] if mark else ids

    if [words(p) for p in PROBES] != whole(PROBES):
        return PieceIds(whole, REMEMBERED)

    def encode(pieces: list[str]) -> list[list[int]]:
        found = [words(p) for p in pieces]
        rest = iter(whole([p for p, ids in zip(pieces, found) if ids is None]))
        return [next(rest) if ids is None else ids for ids in found]
    return PieceIds(encode, REMEMBERED)


def encode_texts(docs: DataFrame, definition: str, end_id: int | None = None, text: str = "text",
                 ids: str = "token_ids") -> DataFrame:
    """``docs`` without ``text``, with the ids that the tokenizers library gives for it, and ``end_id`` after them.

    ``n_tokens`` counts a row's ids and ``start_in_part`` those of the earlier rows in its partition.
    ``definition`` is the text of a tokenizer JSON file whose words never hold white space. Special
    tokens are not added, but recognised where a text spells them. A null text counts as empty.
    """
    def start():
        coder, total = library_coder(definition), 0

        def compute(block: pa.RecordBatch) -> list[pa.Array]:
            nonlocal total
            tokens, offsets = coder(block.column(text))
            if end_id is not None:
                tokens = np.insert(tokens, offsets[1:], end_id)
                offsets = offsets + np.arange(len(offsets))
            starts = total + offsets[:-1]
            total += len(tokens)
            return [pa.array(np.diff(offsets).astype(np.int32)), pa.array(starts), id_lists(tokens, offsets)]
        return compute

    added = f"n_tokens int, start_in_part bigint, `{ids}` array<int>"
    return with_computed(docs, text, added, start, TEXT_BLOCK_BYTES, keep=False)


def write_token_files(tokens: DataFrame, path: str, row_group_bytes: int = 32 << 20, page_bytes: int = 256 << 10) -> None:
    """Write rows that are already in order; each partition becomes one file.

    Row groups hold about ``row_group_bytes``; pages, the least that a selective read fetches,
    about ``page_bytes``.
    """
    (tokens.write.option("parquet.writer.version", "v2").option("parquet.enable.dictionary", "true")
     .option("parquet.dictionary.page.size", str(1 << 20)).option("parquet.block.size", str(row_group_bytes))
     .option("parquet.page.size", str(page_bytes)).option("compression", "zstd").parquet(path))


def write_corpus(docs: DataFrame, path: str, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` and write ``key``, ``n_tokens`` and ``token_ids`` in ascending key order.

    The range partitioning moves texts, once; encoding follows it, so that no id is shuffled. Null
    keys come first, and rows with equal keys are ordered by their text.
    """
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(key, text).repartitionByRange(parts, key).sortWithinPartitions(key, text)
    write_token_files(encode_texts(ordered, definition, end_id, text), path)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """The written rows with ``start``: how many ids stand before each row in the whole corpus.

    Rows carry their place within the partition that wrote them; the sizes of the partitions, one
    row for each, come from the narrow columns alone.
    """
    rows = spark.read.parquet(path).withColumn("part", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("int"))
    parts = rows.groupBy("part").agg(F.sum("n_tokens").alias("ids"))
    before = parts.select("part", (F.sum("ids").over(Window.orderBy("part")) - F.col("ids")).alias("before"))
    return rows.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("start_in_part")).drop("part", "before", "start_in_part")


def id_checksums(tokens: DataFrame, ids: str = "token_ids", checksum: str = "ids_crc32") -> DataFrame:
    """``tokens`` with the CRC-32 of each row's ids as little-endian unsigned 32-bit integers."""
    def start():
        from zlib import crc32

        def compute(block: pa.RecordBatch) -> list[pa.Array]:
            lists = block.column(ids)
            data = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4").tobytes()
            counts = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False)
            ends = (4 * np.concatenate([[0], np.cumsum(counts)])).tolist()
            return [pa.array([crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())]
        return compute

    return with_computed(tokens, ids, f"`{checksum}` bigint", start)
