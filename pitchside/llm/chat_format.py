"""Turn dialogues of several speakers into training examples, one for each speaker.

In each example one participant is the assistant, whose turns are to be
learned; all others are users, told apart by name. System turns stay as they
are. DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchside.sources.tables import read_table

SYSTEM = "system"
# Turns are gathered in stretches first, so that a long dialogue isn't sorted and measured turn by turn in one task.
_STRETCH_TURNS = 512
_MARK = r"<(\\*)\|(im_start|im_end)\|>"


def escaped(text: Column) -> Column:
    """``text`` with one backslash more in everything that looks like a mark between turns."""
    return F.regexp_replace(text, _MARK, r"<$1\\|$2|>")


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """One row for each participant of each dialogue in ``turns(conv_id, turn, role, text)``.

    ``role`` names the speaker. Columns: ``conv_id``, ``speaker`` (the
    assistant here), ``messages`` (role, name, content, and ``train``: whether it is
    to be learned), ``text`` (the whole rendered dialogue) and ``mask`` (begin and end, in
    characters of ``text``, of what is to be learned: content and end mark).

    Turns are ordered by ``turn``, then speaker and text, nulls first; repeated
    rows count once. A null speaker is a user without a name, a null text is
    empty. Marks between turns that a speaker wrote are escaped in ``text``, as
    are line ends in names, so nobody can speak for others. Rows without
    ``conv_id`` belong to no dialogue and are left out, as
    are dialogues with nobody but the system.
    """
    turns = (
        turns.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
        .withColumn("stretch", F.floor(F.col("turn") / _STRETCH_TURNS))
    )
    stretches = turns.groupBy("conv_id", "stretch").agg(
        F.array_sort(F.collect_list(F.struct("turn", "role", F.coalesce("text", F.lit("")).alias("text")))).alias("said"),
        F.collect_set(F.when(F.col("role") != SYSTEM, F.col("role"))).alias("speakers"))
    dialogues = stretches.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("stretch", "said")))["said"].alias("said"),
        F.array_distinct(F.flatten(F.collect_list("speakers"))).alias("speakers"))
    each = dialogues.select("conv_id", F.explode("speakers").alias("speaker"), "said")

    def message(turn):
        own = F.coalesce(turn["role"] == F.col("speaker"), F.lit(False))
        system = F.coalesce(turn["role"] == SYSTEM, F.lit(False))
        role = F.when(own, "assistant").when(system, SYSTEM).otherwise("user")
        return F.struct(role.alias("role"), F.when(~own & ~system, turn["role"]).alias("name"),
                        turn["text"].alias("content"), own.alias("train"))

    def head(m):
        name = F.regexp_replace(escaped(m["name"]), r"[\r\n]+", " ")
        return F.concat(F.lit("<|im_start|>"), m["role"], F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("\n"))

    end = "<|im_end|>\n"
    empty = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("mask"))

    def extend(state, m):
        begin = state["at"] + F.length(head(m))
        stop = begin + F.length(escaped(m["content"])) + len(end)
        span = F.array(F.struct(begin.alias("begin"), stop.alias("end")))
        return F.struct(stop.alias("at"), F.when(m["train"], F.concat(state["mask"], span)).otherwise(state["mask"]).alias("mask"))

    def extend_stretch(state, messages):
        inner = F.aggregate(messages, F.struct(state["at"].alias("at"), empty["mask"].alias("mask")), extend)
        return F.struct(inner["at"].alias("at"), F.concat(state["mask"], inner["mask"]).alias("mask"))

    return (
        each.withColumn("said", F.transform("said", lambda stretch: F.transform(stretch, message)))
        .withColumn("messages", F.flatten("said"))
        .withColumn("text", F.array_join(F.transform("messages", lambda m: F.concat(head(m), escaped(m["content"]), F.lit(end))), ""))
        .withColumn("mask", F.aggregate("said", empty, extend_stretch)["mask"]).drop("said")
    )


def chat_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored conversation from the view of each participant."""
    return rotate_perspectives(read_table(spark, folder, "conversations"))
