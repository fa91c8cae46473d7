"""Toxicity scores from a weighted lexicon found with Aho-Corasick matching.

Texts are folded first: case, look-alike letters and digits written for letters. Terms are whole
words or word beginnings, weighted by how much likelier they are in toxic texts. Matches inside an
exception phrase do not count. The summed weight, alone and per word, gives the score.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from clickpulse.llm.rows import with_computed
from clickpulse.llm.text import blocks

#: Cyrillic and Greek letters that look like Latin ones, digits and signs used as letters.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "ё": "e", "н": "h", "і": "i", "ї": "i", "ј": "j", "к": "k", "м": "m", "о": "o",
    "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "β": "b", "ε": "e", "η": "n", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
}
_FOLD = str.maketrans(LOOK_ALIKES)
_OTHER = re.compile(r"[\W_]+")

#: Phrases in which an otherwise toxic word is harmless.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "pathetic fallacy", "white trash bag")


def fold(text: str) -> str:
    """Words in plain lower-case letters, each between single spaces."""
    return " " + _OTHER.sub(" ", text.lower().translate(_FOLD)).strip() + " "


@dataclass(frozen=True)
class Lexicon:
    """``weights`` of terms as they stand in folded text: ``" word "`` or, for a beginning, ``" wor"``.

    ``coefficients`` turn the log of the summed weight and of the weight per 100 words into a score.
    """
    weights: dict[str, float]
    coefficients: tuple[float, float, float] = (-4.0, 1.5, 1.0)
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)


def matcher(lexicon: Lexicon):
    """A function from a text to its two features."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for term, weight in lexicon.weights.items():
        automaton.add_word(term, (len(term), weight))
    for phrase in map(fold, lexicon.exceptions):
        if phrase not in lexicon.weights:
            automaton.add_word(phrase, (len(phrase), None))
    automaton.make_automaton()

    def features(text: str | None) -> tuple[float, float]:
        folded = fold(text or "")
        best: dict[int, float] = {}  # one weight for each word, that of its strongest term
        excused = []
        for end, (size, weight) in automaton.iter(folded):
            start = end - size + 1
            if weight is None:
                excused.append((start, end))
            elif weight > best.get(start, 0):
                best[start] = weight
        total = sum(w for s, w in best.items() if not any(a <= s < b for a, b in excused))
        return float(np.log1p(total)), float(np.log1p(100 * total / max(1, folded.count(" ") - 1)))
    return features if lexicon.weights else lambda text: (0.0, 0.0)


def score(docs: DataFrame, lexicon: Lexicon, text: str = "text", column: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 of each whole text; null and empty texts get the lowest one.

    A column already called ``score`` is replaced.
    """
    def start():
        features, (bias, a, b) = matcher(lexicon), lexicon.coefficients

        def compute(block: pa.RecordBatch) -> list[pa.Array]:
            x = np.array([features(t) for t in block.column(text).to_pylist()])
            return [pa.array(1 / (1 + np.exp(-(bias + x @ np.array([a, b])))))]
        return compute

    return with_computed(docs, text, f"`{column}` double", start)


#: Texts whose terms are listed at a time; each word has up to seven.
TERM_BLOCK_BYTES = 500_000


def term_counts(labelled: DataFrame, text: str, label: str, shortest: int = 4, longest: int = 9) -> DataFrame:
    """In how many different toxic and other texts each word and word beginning occurs.

    Near copies count once: texts with the same smallest word hash are one text.
    """
    def task(batches):
        for batch in blocks(batches, text, TERM_BLOCK_BYTES):
            terms, kinds, groups = [], [], []
            for t, y in zip(batch.column(text).to_pylist(), batch.column(label).to_pylist()):
                words = set(fold(t or "").split())
                if words:
                    found = {f" {w} " for w in words} | {" " + w[:n] for w in words for n in range(shortest, min(longest, len(w)) + 1)}
                    terms += found
                    kinds += [y] * len(found)
                    groups += [min(words, key=lambda w: hash_of(w))] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(kinds, pa.int32()), pa.array(groups, pa.string())],
                                             names=["term", "toxic", "text_group"])

    found = labelled.mapInArrow(task, "term string, toxic int, text_group string").distinct()
    return found.groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("in_toxic"), F.count_if(F.col("toxic") == 0).alias("in_other"))


def hash_of(word: str) -> int:
    from zlib import crc32

    return crc32(word.encode("utf-8", "replace"))


def learn(docs: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
          sample: int = 20_000, terms: int = 5_000, least_odds: float = 12.0) -> Lexicon:
    """Learn term weights and coefficients from at most ``sample`` labelled texts, picked by key hash.

    ``labels`` holds ``key`` and ``label`` (0 or 1); other rows are ignored. At most ``terms`` terms
    are kept, those found in the most toxic texts. Without toxic rows the lexicon is empty.
    """
    chosen = (labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).cast("int").alias("toxic"))
              .orderBy(F.xxhash64(key), key).limit(sample))
    texts = docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key).select("text", "toxic").persist()
    try:
        sizes = Counter({r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()})
        if not sizes[1]:
            return Lexicon({}, (-4.0, 0.0, 0.0))
        odds = ((F.col("in_toxic") + 0.5) / (sizes[1] + 1)) / ((F.col("in_other") + 0.5) / (sizes[0] + 1))
        found = (term_counts(texts, "text", "toxic").where(F.col("in_toxic") >= max(3, sizes[1] // 200))
                 .withColumn("odds", odds).where(F.col("odds") >= least_odds)
                 .orderBy(F.desc("in_toxic"), "term").limit(terms).collect())
        weights = shortest_terms({r["term"]: (float(np.log(r["odds"])), r["in_toxic"]) for r in found})
        features = score_features(texts, Lexicon(weights)).collect()
        return Lexicon(weights, fit(np.array([[r["total"], r["density"]] for r in features]), np.array([r["toxic"] for r in features])))
    finally:
        texts.unpersist()


def shortest_terms(found: dict[str, tuple[float, int]]) -> dict[str, float]:
    """Drop terms that a kept beginning of theirs covers about as well."""
    kept: dict[str, float] = {}
    for term in sorted(found, key=len):
        weight = found[term][0]
        if not any(kept.get(term[:n], -1) >= weight - 0.7 for n in range(2, len(term))):
            kept[term] = weight
    return kept


def score_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    def start():
        features = matcher(lexicon)

        def compute(block: pa.RecordBatch) -> list[pa.Array]:
            x = np.array([features(t) for t in block.column("text").to_pylist()])
            return [pa.array(x[:, 0]), pa.array(x[:, 1])]
        return compute

    return with_computed(texts, "text", "total double, density double", start).select("toxic", "total", "density")


def fit(x: np.ndarray, y: np.ndarray, ridge: float = 0.05) -> tuple[float, float, float]:
    """Logistic regression by Newton's method with a small penalty on the slopes."""
    x = np.column_stack([np.ones(len(x)), x])
    w, penalty = np.zeros(3), np.diag([1e-6, ridge, ridge])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w = w + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return tuple(float(v) for v in w)
