"""Periodic runs of words against a version that tries every period."""

import random

import pytest

from clickpulse.llm.periodic_runs import run_report, with_runs


def runs_of(words):
    """Every stretch of at least 6 words that repeats its smallest period at least 4 times."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            length = end + q - at
            smaller = any(all(words[i] == words[i + p] for i in range(at, end + q - p)) for p in range(1, q))
            if end > at and length >= max(6, 4 * q) and not smaller:
                found.append((at, length, q))
            at = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("seed", range(3))
def test_runs_equal_brute_force(spark, seed):
    rng = random.Random(seed)
    texts = []
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 5)):
            part = [rng.choice("aAbcdé") for _ in range(rng.randint(1, 9))]
            words += (part * rng.randint(1, 7))[:-1]
        texts.append(words)
    docs = spark.createDataFrame([(i, rng.choice([" ", "\n ", "\t"]).join(w)) for i, w in enumerate(texts)], "doc_id bigint, text string")
    found = {r.doc_id: r for r in with_runs(docs).collect()}
    for i, words in enumerate(texts):
        runs = runs_of(words)
        dropped = {k for start, length, q in runs for k in range(start + q, start + length)}
        assert [tuple(r) for r in found[i].runs] == runs
        assert found[i].collapsed_text == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_odd_rows_and_the_strongest_run(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in run_report(odd_docs).collect()}
    assert len(rows) == odd_docs.count() and run_report(no_docs).collect() == []
    assert [(r.start, r.length, r.period, r.exponent_milli) for r in (rows[0], rows[6])] == [(None,) * 4, (0, 30_000, 1, 30_000_000)]
    equal = spark.createDataFrame([(1, "x " + "a b " * 4 + "y " + "c d " * 4)], "doc_id bigint, text string")
    assert run_report(equal).select("n_runs", "start", "period").collect() == [(2, 1, 2)]
    assert set(with_runs(odd_docs).columns) == {*odd_docs.columns, "runs", "collapsed_text"}
