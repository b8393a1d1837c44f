"""Turn trees of replies into conversations for training.

Each path from a first message to a last reply is one conversation. Joining
the table of partial paths with itself doubles their length in each round; a
path is kept as its two ends, its length and its score. Branches of a tree are
ranked by the mean score of their messages, and only the chosen ones are
spelled out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.llm.rows import map_batches, stored

TURN = re.compile(r"<s>([^\n]*)\n(.*?)</s>", re.DOTALL)
#: Strings that chat templates give a meaning. In a text, a backslash follows their first character.
CONTROL = r"(s>|/s>|INST\]|/INST\]|<SYS>>|</SYS>>)"
ESCAPE = re.compile(rf"([<\[])(\\*){CONTROL}")
UNESCAPE = re.compile(rf"([<\[])\\(\\*){CONTROL}")


def escape(text: str) -> str:
    return ESCAPE.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return UNESCAPE.sub(r"\1\2\3", text)


def format_turns(turns: list[tuple[str, str]], learned_role: str = "assistant") -> tuple[str, list[tuple[int, int]]]:
    """The conversation as one text, and the spans of it that a model should learn to write."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, body = "<s>" + escape(role.replace("\\", r"\\").replace("\n", r"\n")) + "\n", escape(text)
        if role == learned_role:
            spans.append((at + len(head), at + len(head) + len(body)))
        parts += [head, body, "</s>"]
        at += len(head) + len(body) + 4
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The turns that ``format_turns`` wrote."""
    roles = {r"\\": "\\", r"\n": "\n"}
    return [(re.sub(r"\\[\\n]", lambda m: roles[m[0]], unescape(role)), unescape(text)) for role, text in TURN.findall(formatted)]


def reply_positions(messages: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Where each message stands in its tree, and tables that lead up the tree.

    ``messages`` has ``message_id``, ``parent_id`` and ``score``. A message
    whose parent is null or missing starts a tree. Messages that answer each
    other in a circle have no start and are left out.

    The first table has ``message_id``, ``first_id``, ``depth`` (1 for a first
    message) and ``total``, the sum of scores down to the message. The others
    have ``message_id`` and ``above``, the message 1, 2, 4, ... replies further
    up. Every row has a fixed size, however long a conversation gets.
    """
    known = messages.select(F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    spans = messages.join(known, "parent_id", "left").select(
        "message_id", F.col("message_id").alias("first_id"), F.lit(1).cast("long").alias("depth"),
        F.coalesce("score", F.lit(0.0)).alias("total"), F.when(F.col("known"), F.col("parent_id")).alias("above"))
    spans, open_before, jumps = stored(spans, "reply-spans"), None, []
    while (still_open := spans.filter("above IS NOT NULL").count()) and still_open != open_before:
        lower, open_before = spans.filter("above IS NOT NULL"), still_open
        jumps.append(lower.select("message_id", "above"))
        upper = spans.select(
            F.col("message_id").alias("above"), F.col("first_id").alias("start"), F.col("depth").alias("more"),
            F.col("total").alias("sum"), F.col("above").alias("further"))
        longer = lower.join(upper, "above").select(
            "message_id", F.col("start").alias("first_id"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("total") + F.col("sum")).alias("total"), F.col("further").alias("above"))
        spans = stored(spans.filter("above IS NULL").unionByName(longer), "reply-spans")
    return spans.filter("above IS NULL").drop("above"), jumps


def reply_paths(ends: DataFrame, jumps: list[DataFrame]) -> DataFrame:
    """All messages on the way from each of ``ends`` up to its first message.

    ``ends`` has ``message_id``, ``depth`` and any other columns, which are kept
    on each row. A join with each table of ``jumps`` doubles the rows.
    """
    others = [F.col(c) for c in ends.columns if c not in ("message_id", "depth")]
    for k, jump in enumerate(jumps):
        here, there = F.struct("message_id", "depth"), F.struct(F.col("above").alias("message_id"), (F.col("depth") - (1 << k)).alias("depth"))
        ends = ends.join(jump, "message_id", "left").select(
            *others, F.inline(F.when(F.col("above").isNull(), F.array(here)).otherwise(F.array(here, there))))
    return ends


def format_reply_trees(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best conversations of each tree, each formatted as one text.

    ``messages`` has distinct ``message_id``, and ``parent_id``, ``role``,
    ``text`` and ``score``; null roles and texts count as empty, null scores as
    0. Returns ``first_id``, ``last_id``, ``rank``, ``formatted`` and
    ``learned``, the spans (``start``, ``end``) of the assistant's texts.
    Branches with equal scores are ranked by their last message.
    """
    answered = messages.select(F.col("parent_id").alias("message_id")).distinct()
    positions, jumps = reply_positions(messages)
    rank = F.row_number().over(Window.partitionBy("first_id").orderBy(F.desc(F.col("total") / F.col("depth")), "message_id"))
    chosen = positions.join(answered, "message_id", "left_anti").withColumn("rank", rank).filter(F.col("rank") <= branches)
    turns = reply_paths(chosen.select("message_id", "depth", "first_id", F.col("message_id").alias("last_id"), "rank"), jumps)
    turns = turns.join(messages.select(
        "message_id", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")), "message_id")
    whole = turns.groupBy("first_id", "last_id", "rank").agg(
        F.array_sort(F.collect_list(F.struct("depth", "role", "text"))).alias("turns"))

    def write(batch: pa.RecordBatch) -> Iterator[dict]:
        done = [format_turns([(t["role"], t["text"]) for t in turns]) for turns in batch.column(3).to_pylist()]
        yield {"first_id": batch.column(0), "last_id": batch.column(1), "rank": batch.column(2), "formatted": [d[0] for d in done],
               "learned": [[{"start": a, "end": b} for a, b in d[1]] for d in done]}

    id_type = messages.schema["message_id"].dataType.simpleString()
    return map_batches(whole, write, f"first_id {id_type}, last_id {id_type}, rank int, formatted string, "
                                     "learned array<struct<start: long, end: long>>")


def conversation_messages(turns: DataFrame) -> DataFrame:
    """Plain conversations as reply trees: each turn answers the one before it.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Turns with equal
    numbers follow each other by role, then text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", F.row_number().over(order).alias("at"), "role", "text")
    return numbered.select(
        F.struct("conv_id", "at").alias("message_id"),
        F.when(F.col("at") > 1, F.struct("conv_id", (F.col("at") - 1).alias("at"))).alias("parent_id"),
        "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and describe what can be read back from the formatted text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` over role and text of each
    turn, ``loss_chars`` and ``loss_sha256`` of the text to be learned, and
    ``formatted_chars``.
    """
    done = format_reply_trees(stored(conversation_messages(turns), "messages"))

    def read(batch: pa.RecordBatch) -> Iterator[dict]:
        rows = []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
            found = read_turns(text)
            learned = "".join(unescape(text[s["start"] : s["end"]]) for s in spans)
            rows.append((len(found), sha256("".join(f"{r}\n{t}\n" for r, t in found).encode()).hexdigest(),
                         len(learned), sha256(learned.encode()).hexdigest(), len(text)))
        names = ("n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars")
        if rows:
            yield {"conv_id": batch.column(0)} | dict(zip(names, zip(*rows, strict=True), strict=True))

    return map_batches(done.select("first_id.conv_id", "formatted", "learned"), read,
                       "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
