"""Operators that compare documents with each other or with a benchmark."""

import random

import pytest

import corpus_pipeline
from clickpulse.llm import near_duplicates as near, phrase_index
from clickpulse.llm.components import stored
from clickpulse.llm.near_duplicates import near_duplicates
from clickpulse.llm.phrase_index import build_index, contamination
from clickpulse.llm.repeated_text import remove_repeated_text

from .conftest import ODD_TEXTS


def made_up_texts(seed, count=60):
    """Texts with shared passages and edited copies."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdéf", k=rng.randint(1, 6))) for _ in range(400)]
    shared = [" ".join(rng.choices(words, k=25)) for _ in range(3)]
    texts = []
    for _ in range(count):
        if texts and rng.random() < 0.4:
            copy = rng.choice(texts).split(" ")
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
        else:
            texts.append(" ".join(rng.choices(words, k=rng.randint(3, 150)) + [rng.choice(shared)] * rng.randint(0, 1)))
    return texts


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_strings_equal_brute_force(spark, seed):
    texts = made_up_texts(seed) + ODD_TEXTS[:6]
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k:k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        expected[i] = (bytes(b for k, b in enumerate(data) if k not in gone), len(gone), sum(k - 1 not in gone for k in gone))
    found = {r.doc_id: (bytes(r.kept), r.n_removed, r.n_spans) for r in remove_repeated_text(documents(spark, texts)).collect()}
    assert found == expected and any(n for _, n, _ in found.values())


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates_equal_brute_force(spark, percent):
    texts = made_up_texts(3, 120) + ODD_TEXTS[:6]
    split = [(t or "").split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set() for w in split]
    group = list(range(len(sets)))
    for b, y in enumerate(sets):
        for a, x in enumerate(sets[:b]):
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(spark, texts), percent).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert len(set(group)) < len(group) - 10


def test_near_duplicates_meet_in_lists_of_a_common_passage(spark, monkeypatch):
    monkeypatch.setattr(near, "LIST_TEXTS", 8)
    rng = random.Random(5)
    passage = " ".join(f"p{i}" for i in range(160))
    texts = []  # made-up pairs that differ in one word and share most of their text with all others
    for _ in range(60):
        own = [f"w{rng.randrange(10**6)}" for _ in range(40)]
        texts += [f"{passage} {' '.join(own)}", f"{passage} {' '.join(own[:-1])} end"]
    found = {r.doc_id: r.component_id for r in near_duplicates(documents(spark, texts), 85).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_one_row_of_each_text_stays_with_null_and_repeated_ids(spark):
    texts = {c: " ".join(f"{c}{i}" for i in range(30)) for c in "abcd"}
    rows = [(None, "a"), (4, "a"), (3, "a"), (None, "b"), (5, "c"), (5, "c"), (5, "d"), (None, "d")]
    docs = spark.createDataFrame([(i, texts[c]) for i, c in rows], "doc_id bigint, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text[0], r.doc_id) for r in kept) == [("a", 3), ("b", None), ("c", 5), ("d", 5)]


def test_phrases_in_documents(spark):
    item = " ".join(f"w{i}" for i in range(15))
    texts = [f"start {item.upper()} end", " ".join(f"w{i}" for i in range(12)), "x " * 400 + item, "short item", None, "", "shortitem"]
    benchmark = spark.createDataFrame([(7, item), (10, item), (2, "Short, item!"), (3, None), (4, "")], "item_id int, text string")
    found = contamination(build_index(documents(spark, texts)), benchmark).orderBy("key").collect()
    assert [(r.n_words, r.n_hit, r["items"], r.contaminated) for r in found] == [
        (17, 15, ["10", "7"], True), (12, 0, [], False), (415, 15, ["10", "7"], False), (2, 2, ["2"], True),
        (0, 0, [], False), (0, 0, [], False), (1, 0, [], False)]


def test_a_benchmark_in_parts_is_searched_in_one_step(spark, monkeypatch):
    index = stored(build_index(documents(spark, ["one two three four", "five six", "seven"])), "index")
    benchmark = spark.createDataFrame([("a", "one two"), ("b", "three four"), ("c", "six")], "item_id string, text string")
    monkeypatch.setattr(phrase_index, "PART_BYTES", 1)
    found = contamination(index, benchmark)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert [(r.n_hit, r["items"]) for r in found.orderBy("key").collect()] == [(4, ["a", "b"]), (1, ["c"]), (0, [])]


def test_phrases_with_slack(spark):
    index = build_index(documents(spark, ["alpha beta extra gamma", "gamma far from beta and alpha"]))
    benchmark = spark.createDataFrame([(1, "alpha beta gamma")], "item_id int, text string")
    hits = lambda slop: [bool(r.n_hit) for r in contamination(index, benchmark, slop=slop).orderBy("key").collect()]
    assert hits(0) == [False, False] and hits(1) == [True, False]


def test_odd_and_empty_tables(odd_docs, no_docs):
    cleaned = remove_repeated_text(odd_docs)
    assert cleaned.count() == len(ODD_TEXTS) and cleaned.columns.count("kept") == 1
    assert near_duplicates(odd_docs).where("component_id != doc_id").count() == 2
    benchmark = no_docs.selectExpr("doc_id as item_id", "text")
    assert contamination(build_index(odd_docs), benchmark).where("n_hit > 0").isEmpty()
    assert remove_repeated_text(no_docs).isEmpty() and near_duplicates(no_docs).isEmpty() and build_index(no_docs).isEmpty()
