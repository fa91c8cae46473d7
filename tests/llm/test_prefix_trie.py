"""Shared openings of conversations against plain sets of prefixes."""

import hashlib
import random

from clickpulse.llm import prefix_trie as pt


def openings(conversations):
    members = {}
    for c in sorted(conversations):
        for depth in range(len(conversations[c]) + 1):
            members.setdefault(tuple(conversations[c][:depth]), []).append(c)
    rows = []
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) > len(p) and q[:len(p)] == p for q in members)]
        ends = ",".join(str(c) for c in ids if len(conversations[c]) == len(path))
        rows.append((ids[0], len(path), members[path[:-1]][0] if path else None, len(ids), len(children), len(leaves),
                     sum((len(members[p]) - 1) * len(p[-1][1]) for p in below if p), hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=lambda r: r[:2])


def test_openings_equal_brute_force(spark, monkeypatch):
    rng = random.Random(4)
    conversations = {}  # made-up turns
    for c in rng.sample(range(10_000), 150):
        old = rng.choice(list(conversations.values())) if conversations else []
        conversations[c] = old[:rng.randint(0, len(old))] + [(rng.choice(["user", "assistant"]), rng.choice(["a", "bé", "ccc"])) for _ in range(rng.randint(0, 4))]
    turns = spark.createDataFrame([(c, i, *t, "x") for c, ts in conversations.items() for i, t in enumerate(ts)],
                                  "conv_id bigint, turn int, role string, text string, key string")
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id bigint")
    for turns_held, piece in ((pt.TRIE_TURNS, pt.PIECE_IDS), (5, 10)):
        monkeypatch.setattr(pt, "TRIE_TURNS", turns_held)
        monkeypatch.setattr(pt, "PIECE_IDS", piece)
        assert sorted((tuple(r) for r in pt.prefix_trie(turns, ids).collect()), key=lambda r: r[:2]) == openings(conversations)


def test_paths_leave_the_trie_where_they_differ():
    trie = pt.ZFastTrie()
    paths = {i: [bytes([*p[:k]]) for k in range(1, len(p) + 1)] for i, p in enumerate([b"abcdefgh", b"abcdxy", b"abcd", b"q", b"abcdefgh", b"abcdefghij"])}
    for i, path in paths.items():
        trie.add(i, path, [1] * len(path))
    counts = {row[0]: row[4] for row in trie.expand()}
    assert counts == {k: sum(k in p for p in paths.values()) for p in paths.values() for k in p} | {pt.ROOT: 6}


def test_odd_turns(spark):
    rows = [(1, None, None, None), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, None, "", ""), (None, 1, "user", "lost"), (3, 1, "user", "long " * 50_000)]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    found = {(r.conv_id, r.depth): r.n_convs for r in pt.prefix_trie(turns).collect()}
    assert found == {(1, 0): 3, (1, 1): 2, (1, 2): 1, (1, 3): 1, (3, 1): 1}
    assert pt.prefix_trie(turns.where("false")).collect() == []
