"""Linking quotations in conversations to the messages they come from.

Replies often repeat what they answer in lines that begin with ``>``, one for
each level.  Each quoted line is matched, by a hash of its normalised text,
with the latest earlier message of the conversation that holds it as its own.
A message answers the one from which most of its outermost quotations come.
Only quotations that were found in an earlier message are taken out; what is
quoted from elsewhere is part of what the message says.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from payables.functions.skew import join_dealt
from payables.functions.storage import WorkingTables

#: The marks of quotation at the start of a line.
MARKS = r"^(?:\s*>)+"
#: Turns of a conversation that are searched together for the source of a line.
TURNS = 1024


def _passage_key(line: Column) -> Column:
    """Hash of a line without regard to case, punctuation at its ends and white space."""
    spaced = F.regexp_replace(F.lower(line), r"[\s\p{Z}]+", " ")
    return F.xxhash64(F.regexp_replace(spaced, r"^[\s\p{P}]+|[\s\p{P}]+$", ""))


def split_quotations(text: Column) -> Column:
    """The lines of a message as ``(level, raw, passage)``; level 0 is the message's own text, ``passage`` the hash of what the line says."""
    marks = lambda line: F.regexp_extract(line, MARKS, 0)
    said = lambda line: F.trim(F.regexp_replace(line, MARKS, ""))
    return F.transform(
        F.split(F.coalesce(text, F.lit("")), "\n"),
        lambda line: F.struct(
            F.length(F.regexp_replace(marks(line), r"\s", "")).alias("level"),
            line.alias("raw"),
            F.when(said(line) != "", _passage_key(said(line))).alias("passage"),
        ),
    )


def _latest_sources(lines: DataFrame) -> DataFrame:
    """``(conversation, passage, turn, source)``: the latest turn before ``turn`` that says ``passage`` itself.

    Turns are looked at in stretches, to which the last source of the stretches
    before is carried, so that a passage of very many turns spans many tasks.
    """
    said = F.max(F.when(F.col("level") == 0, F.col("turn")))
    turns = lines.groupBy("conversation", "passage", F.floor(F.col("turn") / TURNS).alias("stretch"), "turn").agg(said.alias("own"))
    inside = Window.partitionBy("conversation", "passage", "stretch").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("conversation", "passage").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    stretches = turns.groupBy("conversation", "passage", "stretch").agg(F.max("own").alias("last"))
    carried = stretches.select("conversation", "passage", "stretch", F.max("last").over(before).alias("carried"))
    found = turns.withColumn("inside", F.max("own").over(inside)).join(carried, ["conversation", "passage", "stretch"])
    return found.select("conversation", "passage", "turn", F.coalesce("inside", "carried").alias("source")).where("source IS NOT NULL")


def reply_order(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """Messages without their quotations, each with the turn it answers, in the order of the replies.

    The result has one row per different message: the conversation, ``turn``,
    ``role``, ``text``, ``reply_to`` (NULL if it quotes no earlier message),
    ``quoted_lines`` and ``linked_lines``.  It is sorted by conversation and
    turn; a message always follows the one that it answers.

    ``text`` has the message's own lines as they are, and quoted lines that no
    earlier message holds, with their marks.  Empty lines at its ends are left
    out.  Equal rows count once; different messages of one turn each stay.
    Messages with a NULL conversation or turn keep their text but are linked to
    none.  NULL and empty texts give an empty text.  Other columns are ignored.
    """
    rows = messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).cast("long").alias("turn"), F.col(role).alias("role"), F.col(text).alias("raw")
    ).distinct()
    split = rows.select("conversation", "turn", "role", F.xxhash64("role", "raw").alias("message"), split_quotations(F.col("raw")).alias("lines"))
    usable = split.where("conversation IS NOT NULL AND turn IS NOT NULL")
    lines = usable.select("conversation", "turn", "message", F.inline("lines")).where("passage IS NOT NULL").drop("raw")
    # Written, since several steps read it and texts are slow to take apart.
    lines = WorkingTables(messages.sparkSession, "quotations").save(lines, "lines")
    quoted = lines.where("level > 0")
    linked = join_dealt(quoted, _latest_sources(lines), ["conversation", "passage", "turn"], "message")
    per_source = linked.groupBy("conversation", "turn", "message", "source").agg(
        F.min("level").alias("level"), F.count("*").alias("n"), F.collect_set("passage").alias("passages")
    )
    answers = per_source.groupBy("conversation", "turn", "message").agg(
        F.max(F.struct(-F.col("level"), F.col("n"), F.col("source"))).getField("source").alias("reply_to"),
        F.sum("n").alias("linked_lines"),
        F.flatten(F.collect_list("passages")).alias("passages"),
    )
    joined = split.join(answers, ["conversation", "turn", "message"], "left")
    known = F.coalesce("passages", F.array().cast("array<long>"))
    # The blank lines of a quotation go with it.
    kept = F.filter("lines", lambda part: (part.level == 0) | (part.passage.isNotNull() & ~F.array_contains(known, part.passage)))
    return joined.select(
        F.col("conversation").alias(conversation), F.col("turn").alias(turn), F.col("role").alias(role),
        F.regexp_replace(F.array_join(F.transform(kept, lambda part: part.raw), "\n"), r"^(?:[^\S\n]*\n)+|\s+$", "").alias(text),
        "reply_to",
        F.size(F.filter("lines", lambda part: (part.level > 0) & part.passage.isNotNull())).cast("long").alias("quoted_lines"),
        F.coalesce("linked_lines", F.lit(0)).alias("linked_lines"),
    ).orderBy(conversation, turn, role, text)
