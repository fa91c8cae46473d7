"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes ``(spark, docs, folder)``, works on all documents that the one before has kept,
and returns a DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from clickpulse.llm import bpe, jobs, toxicity
from clickpulse.llm.components import stored
from clickpulse.llm.near_duplicates import without_near_duplicates
from clickpulse.llm.phrase_index import build_index, contamination
from clickpulse.llm.repeated_text import remove_repeated_text

TOXIC_FROM = 0.3


def unused_name(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below ``TOXIC_FROM``, by a lexicon learned from the folder's labels."""
    lexicon = toxicity.learn(docs, jobs.table(spark, folder, "labels"))
    score = unused_name(docs, "toxic_score")
    return toxicity.score(docs, lexicon, column=score).where(F.col(score) < TOXIC_FROM).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each near-duplicate group, with the group's smallest id."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; every document stays, with its new length.

    A character that a cut splits becomes U+FFFD.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(True).alias("row"), *others).alias("others"))
    text = F.when(F.col("text").isNotNull(), F.make_valid_utf8(F.col("kept").cast("string")))
    cut = remove_repeated_text(packed).select("doc_id", text.alias("text"), *(F.col("others")[c].alias(c) for c in others))
    return cut.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents of whose words less than one in twenty lie in a benchmark passage.

    Documents are known by their text here, so null and repeated ids do no harm.
    """
    digest = unused_name(docs, "text_digest")
    docs_ = docs.withColumn(digest, F.unhex(F.md5(F.coalesce("text", F.lit("")).cast("binary"))))
    index = stored(build_index(docs_, key=digest), "phrase-index")
    found = contamination(index, jobs.table(spark, folder, "benchmark")).where("contaminated").select(F.col("key").alias(digest)).distinct()
    return docs_.join(found, digest, "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add each text's token ids, and whether decoding them gives the text back."""
    coded = bpe.round_trip(docs, jobs.tokenizer_file("byte_bpe_50k.json"))
    return coded.withColumn("round_trip", F.col("decoded_text") == F.coalesce("text", F.lit(""))).drop("decoded_text")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("BPE tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    docs = jobs.table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "corpus")
    return docs
