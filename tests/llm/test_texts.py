"""Operators that judge or rewrite one document at a time."""

import json
import os
import random
import tracemalloc
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickpulse.llm import bpe, fingerprints, html_text, token_files, toxicity, url_rules

from .conftest import ODD_TEXTS


def definition(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


# Made-up texts that tokenizers cut in unusual places.
TRICKY = ["  two  spaces ", "don't we'll", "a<|endoftext|>b <|endoftext|>", "x\r\n\r\ny", "１２３ 4５", "aaaaaaaaaaa", "\x00\x1c a", "🙂👍🏽", "I\u0307 ΑΣ"]


def test_byte_bpe_equals_library_and_decodes_back(spark, odd_docs):
    text = definition("byte_bpe_50k.json")
    library = Tokenizer.from_str(text)
    docs = odd_docs.unionByName(spark.createDataFrame([(100 + i, t, None, 0) for i, t in enumerate(TRICKY)], odd_docs.schema))
    rows = bpe.decode(bpe.encode(docs, text), text).collect()
    assert bpe.round_trip(docs, text).collect() == rows
    assert len(rows) == len(ODD_TEXTS) + len(TRICKY)
    for r in rows:
        assert r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded_text == (r.text or "")


def test_a_merge_that_makes_an_earlier_pair():
    """A later merge can create a pair of lower rank, which then goes first."""
    letters = bpe.byte_letters()
    vocab = {c: i for i, c in enumerate(letters[b] for b in range(256))}
    merges = [("ab", "a"), ("a", "b"), ("b", "a")]
    for a, b in merges:
        vocab.setdefault(a + b, len(vocab))
    vocab.setdefault("ab", len(vocab))
    model = {"type": "BPE", "vocab": vocab, "merges": [list(m) for m in merges]}
    text = json.dumps({"version": "1.0", "added_tokens": [], "model": model, "pre_tokenizer": {
        "type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}})
    library, own = Tokenizer.from_str(text), bpe.ByteBpe(text)
    for seed in range(200):
        word = "".join(random.Random(seed).choices("ab", k=9))
        assert own.encode_words([word])[0] == library.encode(word).ids


def test_new_words_are_encoded_and_decoded_in_little_memory():
    """Beside its result, neither step holds much more than the texts."""
    text = definition("byte_bpe_50k.json")
    own, decoder = bpe.ByteBpe(text), bpe.byte_decoder(text)
    words = [f"{random.Random(i).getrandbits(40):x}" for i in range(60_000)]  # made up
    size = sum(map(len, words))
    tracemalloc.start()
    try:
        coded = own.encode_pieces(words)
        held, peak = tracemalloc.get_traced_memory()
        assert peak - held < 35 * size
        ids, ends = np.array([t for tokens in coded for t in tokens], np.int32), np.cumsum([0, *map(len, coded)])
        decoder(ids[:1], np.array([0, 1]))  # loads modules on first use
        held = tracemalloc.get_traced_memory()[0]
        tracemalloc.reset_peak()
        texts = decoder(ids, ends[::100])
        assert tracemalloc.get_traced_memory()[1] - held < 12 * size
    finally:
        tracemalloc.stop()
    assert texts.to_pylist() == ["".join(words[i:i + 100]) for i in range(0, len(words), 100)]


def test_token_files_hold_library_ids_in_order(spark, odd_docs, scratch):
    text = definition("word_bpe_49k.json")
    library = Tokenizer.from_str(text)
    token_files.write_corpus(odd_docs, f"{scratch}/tokens", text, end_id=2)
    start = 0
    for r in token_files.read_corpus(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        assert r.token_ids == library.encode(ODD_TEXTS[r.doc_id] or "", add_special_tokens=False).ids + [2]
        assert (r.start, r.n_tokens) == (start, len(r.token_ids))
        start += r.n_tokens


def test_fingerprints_estimate_likeness_and_merge():
    rng = random.Random(5)
    a, b = (fingerprints.np.array([rng.getrandbits(48) for _ in range(4000)], "uint64") for _ in range(2))
    whole, part = fingerprints.pack(fingerprints.np.concatenate([a, b])), fingerprints.pack(a)
    assert fingerprints.merge(part, fingerprints.pack(b)) == whole
    likeness, contained = fingerprints.compare(*map(fingerprints.unpack, (part, whole)))
    assert abs(likeness - 0.5) < 0.15 and contained > 0.8
    assert abs(fingerprints.distinct_shingles(fingerprints.unpack(whole)) - 8000) < 2500
    assert fingerprints.compare(*map(fingerprints.unpack, ("", ""))) == (1.0, 1.0)


def test_equal_texts_have_equal_fingerprints(odd_docs):
    rows = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(odd_docs, column="fingerprint").collect()}
    assert rows[9] == rows[10] == rows[11] != rows[5] and rows[0] == rows[1] == rows[2] == ""


def test_toxic_words_in_disguise_and_in_harmless_phrases(spark, odd_docs, no_docs):
    lexicon = toxicity.Lexicon({" idiot ": 5.0, " trash ": 5.0, " moro": 5.0})
    features = toxicity.matcher(lexicon)
    assert features("you 1d10t")[0] == features("you IDIОT")[0] > 0  # the second has a Cyrillic letter
    assert features("the trash can")[0] == 0 < features("what trash")[0]
    assert features("morons idiots")[0] == features("moron")[0]
    assert features("idiot")[1] > features("idiot " + "word " * 500)[1]
    scored = toxicity.score(odd_docs, lexicon).collect()
    assert len(scored) == len(ODD_TEXTS) and all(0 <= r.score < 0.3 for r in scored)
    assert toxicity.score(no_docs, lexicon).count() == 0


def test_lexicon_learned_from_labels_finds_held_out_texts(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(300)]

    def text(toxic):  # made-up texts; the toxic ones hold words with a made-up stem
        found = rng.choices(words, k=60)
        for _ in range(3 * toxic):
            found.insert(rng.randrange(60), "zorgl" + rng.choice(words)[:3])
        return " ".join(found)

    rows = [(i, text(i % 5 == 0), int(i % 5 == 0)) for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int")
    lexicon = toxicity.learn(docs.select("doc_id", "text"), docs.where("doc_id < 600").select("doc_id", "toxic"))
    judged = toxicity.score(docs.where("doc_id >= 600"), lexicon).collect()
    assert sum((r.score >= 0.3) == bool(r.toxic) for r in judged) >= 0.98 * len(judged)


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""), ("plain", "plain"),
    ("<nav>menu</nav><article><h1>T</h1><p>a &amp; b<br>c<p>d</article><footer>f</footer>", "T\n\na & b c\n\nd"),
    ("<body><div class='cookie-notice'>ok?</div><div><p>" + "long text " * 20 + "</p></div><div id=comments><p>first!</p></div>", ("long text " * 20).strip()),
    ("<article><p>kept</p><aside>ad</aside><form>name</form><script>var t='</p>'</script><p>too</p></article>", "kept\n\ntoo"),
])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


def test_url_rules(spark):
    rules = [url_rules.site_rule("allow", "com", "/"), url_rules.site_rule("block", "a.com", "/en/"), url_rules.host_word_rule("block", "casino")]
    urls = ["http://x.A.com/en/1", "https://a.com/enx", "http://ba.com/en/", "http://a.com", "http://my-casino.org/", None, "", "no scheme", "x://h?q=://a.com/en/"]
    rows = url_rules.judge_urls(spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "id int, url string"), rules).orderBy("id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in rows] == [
        ("x.a.com", "/en/1", "a.com/en/", "block"), ("a.com", "/enx", "com/", "allow"), ("ba.com", "/en/", "com/", "allow"),
        ("a.com", "", None, "allow"), ("my-casino.org", "/", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("", "", None, "allow"), ("h", "", None, "allow")]


def test_texts_against_their_neighbours(spark):
    texts = {i: " ".join(f"w{(i * 7 + k) % 90}" for k in range(i % 40)) for i in range(60)} | {60: None, 61: "é" * 9}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: r for r in fingerprints.compare_with_next(docs, lambda a, b: a + b[:3]).collect()}
    order = sorted(texts, reverse=True)
    single = {r.doc_id: r.fingerprint for r in fingerprints.fingerprint(docs).collect()}
    for i, following in zip(order, order[1:] + order[:1]):
        edited = (texts[i] or "") + (texts[following] or "")[:3]
        assert found[i].edited_sha256 == sha256(edited.encode()).hexdigest() and found[i].n_chars == len(texts[i] or "")
        assert found[i].fingerprint == single[i]
        assert found[i].near_next == fingerprints.compare(*(fingerprints.unpack(single[k]) for k in (i, following)))[0]
    assert fingerprints.compare_with_next(docs.where("false"), lambda a, b: a).collect() == []


def test_headings_and_paragraphs_stay_whatever_they_are_called():
    page = "<article><h2 id='related-work'>Related work</h2><p class='share-price'>The price rose.</p><div class='share'>Share</div></article>"
    assert html_text.main_text(page) == "Related work\n\nThe price rose."


STORY = "<p>" + "The river rose over night and the town woke to wet streets. " * 3 + "</p>"
CARD = "<article><h3><a href='/x'>More news</a></h3><p>Read on</p></article>"


@pytest.mark.parametrize("page, kept, left_out", [
    (f"<body><div>{STORY * 3}<p>Short.</p></div>{CARD * 4}", ["The river", "Short."], ["More news", "Read on"]),
    (f"<body><main><h1>Flood</h1><article>{STORY * 3}</article>{CARD * 4}</main>", ["Flood", "The river"], ["More news", "Read on"]),
    (f"<body><div><div>{STORY * 3}</div><div><p>All are safe now.</p></div></div>", ["The river", "All are safe now."], []),
    (f"<body><div>{'We keep your data. ' * 90}</div><article>{STORY}<p>Yes.</p></article>", ["The river", "Yes."], ["your data"]),
    (f"<body><div><a href='/a'>{'A long list of links to other pages ' * 5}</a></div><div>{STORY * 3}</div>", ["The river"], ["other pages"]),
])
def test_regions_are_chosen_by_their_text(page, kept, left_out, monkeypatch):
    text = html_text.main_text(page)
    assert all(t in text for t in kept) and not any(t in text for t in left_out)
    monkeypatch.setattr(html_text, "threshold", lambda ratios: -1e9)
    assert all(t in html_text.main_text(page) for t in kept + left_out)
