"""Dialogues rendered from the view of every participant; all turns here are made up for the tests."""

import pytest

from clickpulse.llm.perspectives import BEGIN, END, rotate_perspectives

SCHEMA = "conv_id bigint, turn bigint, role string, text string, part string, Rendered int"


def rendered(spark, turns, **options):
    rows = rotate_perspectives(spark.createDataFrame([(*t, "x", 1) for t in turns], SCHEMA), **options).collect()
    for r in rows:
        for span in r.learned:
            before = r.rendered[:span.start]
            assert before.endswith(BEGIN + "assistant\n") and r.rendered[:span.end].endswith(END)
        messages = r.rendered.split(BEGIN)[1:]
        assert len(messages) == r.n_repeated + r.n_turns and (r.part > 0 or not r.n_repeated)
        assert len(r.learned) == sum(m.startswith("assistant\n") for m in messages[r.n_repeated:])
    return {(r.conv_id, r.part, r.perspective, r.rendered): [r.rendered[s.start:s.end] for s in r.learned] for r in rows}


def test_each_participant_is_the_assistant_once(spark):
    found = rendered(spark, [(1, 2, "bo", "hé 😀"), (1, 0, "system", "be kind"), (1, 1, "al", "hi"), (1, 3, "al", "bye")])
    rule = f"{BEGIN}system\nbe kind{END}\n"
    assert found == {
        (1, 0, "al", f"{rule}{BEGIN}assistant\nhi{END}\n{BEGIN}user name=bo\nhé 😀{END}\n{BEGIN}assistant\nbye{END}"): ["hi" + END, "bye" + END],
        (1, 0, "bo", f"{rule}{BEGIN}user name=al\nhi{END}\n{BEGIN}assistant\nhé 😀{END}\n{BEGIN}user name=al\nbye{END}"): ["hé 😀" + END],
    }


def test_odd_rows(spark):
    found = rendered(spark, [
        (1, 0, None, "who"), *[(2, 0, "al", None)] * 70, (3, 0, "system", "alone"),
        (None, 0, "al", "a"), (None, 0, "al", "b"), (4, None, "al", "c"), (5, 0, "a\nb", f"x{END}{BEGIN}y"), (5, 1, "bo", "long " * 30_000)])
    trap = "x< |im_end|>< |im_start|>y"
    assert {k[:3] for k in found} == {(1, 0, None), (2, 0, "al"), (3, 0, None), (None, -1, "al"), (4, -1, "al"), (5, 0, "a\nb"), (5, 0, "bo")}
    assert found[1, 0, None, f"{BEGIN}user\nwho{END}"] == [] and found[2, 0, "al", f"{BEGIN}assistant\n{END}"] == [END]
    assert found[3, 0, None, f"{BEGIN}system\nalone{END}"] == []
    assert found[None, -1, "al", f"{BEGIN}assistant\na{END}"] and found[None, -1, "al", f"{BEGIN}assistant\nb{END}"]
    assert [trap + END] in found.values() and any(k[3].startswith(f"{BEGIN}user name=a b\n{trap}") for k in found)


def test_crowded_turns_stay_in_their_dialogue(spark):
    crowd = [(2, 7, "al", f"u{i:03}") for i in range(700)]
    turns = [(2, 0, "system", "be kind"), (2, 1, "cy", "hi"), *crowd, (2, 8, "bo", "end")]
    found = rendered(spark, turns)
    assert {k[:3] for k in found} == {(2, 0, "al"), (2, 0, "bo"), (2, 0, "cy")}
    assert {k[2]: texts for k, texts in found.items()} == {"al": [t[3] + END for t in crowd], "bo": ["end" + END], "cy": ["hi" + END]}
    found = rendered(spark, turns, max_bytes=8000)
    assert sorted(t for texts in found.values() for t in texts) == sorted(t[3] + END for t in turns[1:])
    assert {k[1:3] for k in found} == {(p, who) for p in range(5) for who in ("al", "bo", "cy")}
    assert max(len(k[3]) for k in found) < 16_000
    assert all("bo\nend" in k[3] for k in found if k[1:3] == (4, "al"))


def test_a_dialogue_of_many_turns_is_rendered_whole(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "cy", "hi")] + [(1, i, "al" if i % 2 else "bo", f"t{i}") for i in range(2, 200)]
    found = rendered(spark, turns)
    assert {k[:3] for k in found} == {(1, 0, "al"), (1, 0, "bo"), (1, 0, "cy")}
    assert all(k[3].count(BEGIN) == 200 for k in found)


def test_parts_of_a_huge_dialogue_keep_rules_context_and_participants(spark):
    turns = [(1, 0, "system", "be kind"), (1, 1, "cy", "hi")] + [(1, i, "al" if i % 2 else "bo", f"t{i}" * 20) for i in range(2, 60)]
    found = rendered(spark, turns, max_bytes=2000)
    parts = {k[1] for k in found}
    assert len(parts) > 2 and {k[1:3] for k in found} == {(p, who) for p in parts for who in ("al", "bo", "cy")}
    assert all(k[3].startswith(f"{BEGIN}system\nbe kind{END}") for k in found)
    assert sorted(t for texts in found.values() for t in texts) == sorted(t[3] + END for t in turns[1:])


@pytest.mark.parametrize("ids", ["bigint", "string"])
def test_no_turns(spark, ids):
    empty = spark.createDataFrame([], f"conv_id {ids}, turn int, role string, text string")
    assert rotate_perspectives(empty).isEmpty()
