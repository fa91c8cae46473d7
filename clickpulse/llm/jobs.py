"""The corpus jobs over a folder of tables: each takes ``(spark, folder)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickpulse.llm import bpe, html_text, near_duplicates, perspectives, phrase_index, private_terms, repeated_text, token_files, toxicity
from clickpulse.llm.components import stored
from clickpulse.workspace import new_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The text of a tokenizer definition in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def held_out(key: str = "doc_id"):
    """Whether a document is kept from learning: one in four, by the checksum of its id."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(4)) == 2


def toxicity_lexicon(spark: SparkSession, folder: str) -> toxicity.Lexicon:
    """The lexicon learned from the folder's labels, without the held-out documents."""
    return toxicity.learn(table(spark, folder, "documents"), table(spark, folder, "labels").where(~held_out()))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, and 1 as prediction from a score of 0.3 on."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_lexicon(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    pages = html_text.extract_main_text(table(spark, folder, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def dialogue_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation as a training text for each of its participants."""
    return perspectives.rotate_perspectives(table(spark, folder, "conversations"))


def document_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids in document order, and report from the files where each begins.

    Each document ends with id 2.
    """
    path = new_folder(spark, "token-files")
    token_files.write_corpus(table(spark, folder, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    rows = token_files.id_checksums(token_files.read_corpus(spark, path))
    return rows.select("doc_id", "start", F.col("n_tokens").cast("long").alias("n_tokens"), "ids_crc32")


def document_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids again, and report digests of both."""
    coded = bpe.round_trip(table(spark, folder, "documents").select("doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return coded.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark passages of 13 words in every document, through a stored positional index."""
    path = new_folder(spark, "phrase-index")
    phrase_index.build_index(table(spark, folder, "documents")).write.option("compression", "zstd").parquet(path)
    found = phrase_index.contamination(spark.read.parquet(path), table(spark, folder, "benchmark"))
    return found.select(F.col("key").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, by five-word shingles and a likeness of 85 %."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), percent=85)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What each document keeps without the passages that an earlier document has."""
    found = repeated_text.remove_repeated_text(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: e-mail, IP, card and phone values, and the terms that disclose them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    disclosing = stored(private_terms.disclosing_terms(docs), "disclosing-terms")
    found = private_terms.with_private_spans(docs, disclosing)
    base = F.filter("spans", lambda s: s["kind"] < len(private_terms.PATTERNS))
    counts = [private_terms.spans_of_kind(F.col("spans"), kind).alias(f"n_{kind}") for kind in private_terms.PATTERNS]
    return found.select("doc_id", *counts, F.sha2(private_terms.span_list(base).cast("binary"), 256).alias("base_sha256"),
                        private_terms.span_list(F.col("spans")).alias("spans"))
