"""Chat transcripts told from every participant's side.

For each participant of a conversation the whole dialogue is rendered with
that speaker as the assistant and everyone else as a named user; system
messages stay what they are.  ``mask`` is a run-length mask over the text: runs
of characters, and whether they are trained on.  Only the speaker's own words
and their closing mark are.

Conversations of more than ``part_turns`` turn numbers continue in further
parts, which joined in order give the whole dialogue.  Messages are ordered by
turn, then speaker and text.  A message that is repeated word for word within a
turn counts once; those without a turn number all count and form part -1.  A
missing speaker is called "unknown", and a missing text is empty.  Messages
without a conversation form one of their own.  A conversation with system
messages only has no participants and gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.text import read

OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"


def header(speaker: Column, perspective: Column) -> Column:
    role = (
        F.when(speaker == "system", F.lit("system"))
        .when(speaker == perspective, F.lit("assistant"))
        .otherwise(F.concat(F.lit("user name="), speaker))
    )
    return F.concat(F.lit(OPEN), role, F.lit("\n"))


def rotate_perspectives(turns: DataFrame, part_turns: int = 256) -> DataFrame:
    """One row per conversation, participant and part: conv_id, perspective, part, n_messages, text, mask.

    ``turns`` needs conv_id, turn, role (the speaker's name) and text.  Marks
    that a text or name itself contains are broken by a space.
    """
    speaker = F.regexp_replace(F.coalesce(F.nullif("role", F.lit("")), F.lit("unknown")), r"[\s<>|]+", "_")
    message = F.struct("turn", speaker.alias("speaker"), F.replace(F.coalesce("text", F.lit("")), F.lit("<|im_"), F.lit("< |im_")).alias("text"))
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-1)).alias("part")
    numbered = F.col("message.turn").isNotNull()
    messages = F.concat(F.collect_set(F.when(numbered, F.col("message"))), F.collect_list(F.when(~numbered, F.col("message"))))
    parts = turns.select("conv_id", part, message.alias("message")).groupBy("conv_id", "part").agg(F.sort_array(messages).alias("messages"))
    people = turns.select("conv_id", speaker.alias("perspective")).distinct().filter("perspective != 'system'")
    told = parts.join(people, parts["conv_id"].eqNullSafe(people["conv_id"])).drop(people["conv_id"])
    perspective = F.col("perspective")
    text = F.transform("messages", lambda m: F.concat(header(m["speaker"], perspective), m["text"], F.lit(CLOSE)))

    def runs(m: Column) -> Column:
        before = F.struct(F.length(header(m["speaker"], perspective)).alias("characters"), F.lit(False).alias("trained"))
        own = (m["speaker"] == perspective) & (m["speaker"] != "system")
        return F.array(before, F.struct((F.length(m["text"]) + len(CLOSE)).alias("characters"), own.alias("trained")))

    return told.select(
        "conv_id",
        "perspective",
        "part",
        F.size("messages").alias("n_messages"),
        F.array_join(text, "").alias("text"),
        F.flatten(F.transform("messages", runs)).alias("mask"),
    )


def conversation_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from every participant's side."""
    return rotate_perspectives(read(spark, folder, "conversations"))
