"""Dialogues as training texts, once from the view of every participant.

In each rendering one speaker is the assistant and the others are users with their names. Only what
the assistant says is marked for learning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from clickpulse.llm.components import stored

BEGIN, END = "<|im_start|>", "<|im_end|>"
#: Turns before a part that are repeated in it.
REPEATED = 8
#: Messages whose spans are gathered at a time, so that long dialogues do not copy one long list for every turn.
BLOCK = 512


def _plain(text: Column) -> Column:
    """Texts and names cannot open or close a message: a marker in them gets a space after its ``<``."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(?=\|im_(?:start|end)\|>)", "< ")


def _message(said: Column, me: Column) -> Column:
    """A turn's opening and content as ``me`` sees it, and whether it is to be learned: ``me`` said it, and it is not repeated."""
    mine = F.coalesce(said["speaker"] == me, F.lit(False))
    name = F.regexp_replace(_plain(said["speaker"]), r"\s+", " ")
    user = F.when(said["speaker"].isNull(), "user").otherwise(F.concat(F.lit("user name="), name))
    head = F.when(said["system"], "system").when(mine, "assistant").otherwise(user)
    return F.struct(F.concat(F.lit(BEGIN), head, F.lit("\n")).alias("head"), F.concat(said["text"], F.lit(END)).alias("body"), (mine & ~said["repeated"]).alias("learn"))


def _learned(messages: Column) -> Column:
    """Where the learned contents begin and end in the joined text, in characters."""
    no_spans = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, m: Column) -> Column:
        start = done["at"] + F.char_length(m["head"])
        end = start + F.char_length(m["body"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(m["learn"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    def add_block(blocks: Column, i: Column) -> Column:
        begin = F.struct(F.element_at(blocks, -1)["at"].alias("at"), no_spans.alias("spans"))
        return F.concat(blocks, F.array(F.aggregate(F.slice(messages, i * BLOCK + 1, F.lit(BLOCK)), begin, add)))

    first = F.array(F.struct(F.lit(0).alias("at"), no_spans.alias("spans")))
    blocks = F.sequence(F.lit(0), F.floor((F.size(messages) - 1) / BLOCK).cast("int"))
    return F.flatten(F.aggregate(blocks, first, add_block, lambda done: F.transform(done, lambda b: b["spans"])))


def rotate_perspectives(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", speaker: str = "role",
                        text: str = "text", system: str = "system", max_bytes: int = 16 << 20) -> DataFrame:
    """Render every dialogue once for each participant, with that speaker as the assistant.

    Returns the conversation's id, ``part``, ``perspective`` (the speaker who is the assistant),
    ``n_turns``, ``n_repeated``, ``rendered`` and ``learned``: the spans of ``rendered`` to train on, in characters.
    Each span covers one thing the assistant says and the marker that ends it.

    A dialogue is rendered whole, as part 0. Only one with more than ``max_bytes`` of text, which a task
    could not hold once per view, becomes several parts of about that size. Every part is rendered for all participants of the dialogue. It
    begins with ``n_repeated`` messages from before it, which are not learned again: all system
    messages and the last turns. ``n_turns`` does not count them.

    - Turns of the speaker ``system`` are system messages in every view.
    - A null speaker is a user without a name and has no view of its own. A dialogue in which nobody has
      a view is rendered once, with a null ``perspective`` and nothing to learn.
    - A null text is empty. A row that occurs twice counts once.
    - Different rows with the same turn number follow each other by speaker and text. If they alone have
      more than ``max_bytes``, they are dealt over the parts that begin there, and are not repeated.
    - A row without a conversation or turn number has no known neighbours and is a dialogue by itself, with part -1.
    - Other columns are left out, as the rows of a dialogue may differ in them.
    """
    said = ["turn", "speaker", "text", "system"]
    rows = turns.select(F.col(conversation).alias("conversation"), F.col(turn).alias("turn"), F.col(speaker).alias("speaker"),
                        _plain(F.col(text)).alias("text"), F.coalesce(F.col(speaker) == system, F.lit(False)).alias("system"))
    size = F.coalesce(F.octet_length(text), F.lit(0)) + F.coalesce(F.octet_length(speaker), F.lit(0)) + 40
    counted = (turns.where(F.col(conversation).isNotNull() & F.col(turn).isNotNull())
               .groupBy(F.col(conversation).alias("conversation"), F.col(turn).alias("turn")).agg(F.sum(size.cast("long")).alias("bytes")))
    dialogue = Window.partitionBy("conversation")
    end = F.sum("bytes").over(dialogue.orderBy("turn").rowsBetween(Window.unboundedPreceding, 0))
    part = F.floor((end - F.col("bytes")) / max_bytes)
    shelves = F.when(F.col("bytes") > max_bytes, F.floor(end / max_bytes) - part + 1).otherwise(1)
    # few turns are in long dialogues; stored, their size is known when the join is planned
    placed = stored(counted.withColumn("first", part).withColumn("shelves", shelves)
                    .withColumn("last", F.max(F.col("first") + F.col("shelves") - 1).over(dialogue)).where("last > 0")
                    .withColumn("left", F.row_number().over(Window.partitionBy("conversation", "first").orderBy(F.desc("turn"))))
                    .withColumn("left", F.when(F.col("shelves") == 1, F.col("left"))).drop("bytes"), "placed-turns")
    digest = F.xxhash64(*said)
    alone = F.col("conversation").isNull() | F.col("turn").isNull()
    rows = rows.join(placed, ["conversation", "turn"], "left").select(
        "conversation", *said, F.when(alone, -1).otherwise(F.coalesce(F.col("first") + F.pmod(digest, "shelves"), F.lit(0))).cast("long").alias("part"),
        F.when(alone, digest).otherwise(0).alias("shelf"), "last", "left")
    everyone = stored(rows.where((F.col("last") > 0) & ~F.col("system") & F.col("speaker").isNotNull()).groupBy("conversation")
                      .agg(F.collect_set("speaker").alias("everyone")).withColumn("long", F.lit(True)), "participants")
    # a turn of a long dialogue is also part of what follows: system messages to the end, the last turns in the next part
    until = F.when(F.col("system"), F.col("last")).when(F.col("left") <= REPEATED, F.least(F.col("part") + 1, "last")).otherwise(F.col("part"))
    rows = rows.withColumn("in", F.explode(F.sequence("part", F.coalesce(until, "part")))).select(
        "conversation", F.col("in").alias("part"), "shelf", F.struct(*said, (F.col("in") > F.col("part")).alias("repeated")).alias("said"))
    dialogues = (rows.groupBy("conversation", "part", "shelf").agg(F.array_sort(F.collect_set("said")).alias("turns"))
                 .withColumn("long", F.col("part") >= 0).join(everyone, ["conversation", "long"], "left"))
    people = F.array_distinct(F.transform(F.filter("turns", lambda t: ~t["system"] & t["speaker"].isNotNull()), lambda t: t["speaker"]))
    views = dialogues.select("*", F.explode_outer(F.coalesce("everyone", people)).alias("perspective"))
    messages = views.withColumn("messages", F.transform("turns", lambda t: _message(t, F.col("perspective"))))
    repeated = F.size(F.filter("turns", lambda t: t["repeated"]))
    return messages.select(
        F.col("conversation").alias(conversation), "part", "perspective", (F.size("turns") - repeated).alias("n_turns"), repeated.alias("n_repeated"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"])), "\n").alias("rendered"),
        _learned(F.col("messages")).alias("learned"))
