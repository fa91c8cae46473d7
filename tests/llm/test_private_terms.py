"""Personal data against plain pattern search, and terms that give it away."""

import random
import re

from pyspark.sql import functions as F

from clickpulse.llm.jobs import personal_data
from clickpulse.llm.private_terms import base_spans, disclosing_terms, running_sums, with_private_spans

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([ -]?[0-9])+", r"\+[0-9][ ().0-9-]+[0-9]"]


def passes_luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def spans_of(text):
    spans = []
    for kind, pattern in enumerate(PATTERNS):
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match.group())
            if [True, kind == 1 and all(int(p) <= 255 for p in match.group().split(".")),
                    14 <= len(digits) <= 19 and passes_luhn(digits), 10 <= len(digits) <= 15][kind]:
                spans.append((match.start(), kind, match.end()))
    return sorted(spans)


def test_base_spans_equal_plain_search(spark):
    rng = random.Random(6)
    # made-up fragments, none of which is anyone's data
    parts = ["a", "é", "@", ".", "-", " ", "+", "(", "1", "4", "255", "300", "4111111111111111", "😀", "\n", "_", "x@y.zz", "1.2.3.4", "+43 660 1234567"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 50))) for _ in range(2000)] + [None, "", "1.2.3.4 " * 2000, "1" * 2000, "a@b" + ".c" * 20_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r[0]: [tuple(s) for s in r[1]] for r in docs.select("doc_id", base_spans(F.col("text"))).collect()}
    assert found == {i: spans_of(t) for i, t in enumerate(texts)}


def test_each_kind_is_counted_by_itself(spark, scratch):
    # made-up values, none of which is anyone's data
    texts = ["1.2.3.4 and 5.6.7.8", "4111 1111 1111 1111", "x@y.zz, +43 660 1234567, a@b.cc, 9.9.9.9", None]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{scratch}/documents.parquet")
    rows = personal_data(spark, scratch).orderBy("doc_id").select("n_email", "n_ip", "n_card", "n_phone").collect()
    assert [tuple(r) for r in rows] == [(0, 2, 0, 0), (0, 0, 1, 0), (2, 1, 0, 1), (0, 0, 0, 0)]


def test_running_sums(spark):
    lists = [[], [5], list(range(1700)), [1] * 1000]
    got = [r[0] for r in spark.createDataFrame([(i, x) for i, x in enumerate(lists)], "i int, x array<int>").orderBy("i").select(running_sums(F.col("x"))).collect()]
    assert got == [[sum(x[:i + 1]) for i in range(len(x))] for x in lists]


def test_a_name_that_stands_beside_one_address_is_marked_everywhere(spark, odd_docs):
    rng = random.Random(7)
    filler = lambda n: " ".join(f"w{rng.randrange(200)}" for _ in range(n))
    texts = [filler(60) for _ in range(500)]
    for i in range(6):  # a made-up person, and a copied text with a made-up address
        texts[i] = f"{filler(30)} Zorblin zo@mail.example.com {filler(30)}"
    texts[10] = "Then ZORBLIN came."
    texts += ["one two threex fivex@mail.example.com sixx sevenx"] * 20
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    disclosing = disclosing_terms(docs)
    assert [r.term for r in disclosing.collect()] == ["zorblin"]
    rows = {r.doc_id: r for r in with_private_spans(docs, disclosing).collect()}
    assert rows[10].cleaned_text == "Then [name] came." and [tuple(s) for s in rows[10].spans] == [(5, 4, 12)]
    assert "[name] [email] " in rows[0].cleaned_text and rows[20].spans == [] and rows[20].cleaned_text == texts[20]
    odd = {r.doc_id: r for r in with_private_spans(odd_docs, disclosing).collect()}
    assert len(odd) == odd_docs.count() and odd[0].cleaned_text is None and odd[0].spans == []
    assert disclosing_terms(odd_docs.where("false")).collect() == []


def test_two_unlike_places_are_found_among_many(spark):
    # made-up names and addresses; the place that sorts first has none of the names
    filler = [f"w{i} x{i} y{i}" for i in range(300)]
    places = ["aa ab ac one@mail.example.com ad ae af", "Quorbel ba bb one@mail.example.com bc bd be", "Quorbel ca cb one@mail.example.com cc cd ce"]
    # two of these share 6 of 14 terms, but each shares 6 of 10 with the third
    common = "a1 a2 a3 a4 a5 Vintrex"
    places += [f"{common} two@mail.example.com", f"{common} b1 b2 b3 b4 two@mail.example.com", f"{common} c1 c2 c3 c4 two@mail.example.com"]
    docs = spark.createDataFrame(list(enumerate(filler + places)), "doc_id bigint, text string")
    assert {"quorbel", "vintrex"} <= {r.term for r in disclosing_terms(docs).collect()}
    # without the last place, all places of the second address are more alike
    fewer = docs.where(~F.contains("text", F.lit("c1 c2")))
    assert "vintrex" not in {r.term for r in disclosing_terms(fewer).collect()}
