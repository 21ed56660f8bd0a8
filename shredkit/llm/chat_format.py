"""Render dialogues for training, once from the perspective of every participant.

In each rendering one speaker is the assistant and all others are named users; only the
assistant's words, with the mark that ends them, are to be learned.  System turns belong to
nobody and keep their role.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"


def rotate_perspectives(
    turns: DataFrame,
    conversation_col: str = "conv_id",
    turn_col: str = "turn",
    speaker_col: str = "role",
    text_col: str = "text",
    system: str = "system",
    part_turns: int = 512,
) -> DataFrame:
    """``conv_id, part, perspective, n_turns, text, learned``: one row per dialogue part and speaker of the dialogue.

    A dialogue is cut into parts of ``part_turns`` turns; most dialogues are one part.  Every part
    is rendered for every speaker of the whole dialogue, and begins with all system turns of the
    parts before it, which ``n_turns`` counts too.  ``learned`` lists the character ranges
    ``start, end`` (end exclusive) of ``text`` that the assistant of this perspective says.

    Turns go by number (NULL first), then speaker and text.  Repeated rows count once.
    A NULL text is an empty one.  A NULL or blank speaker is rendered as the user ``unknown`` and
    gets no perspective; a dialogue where nobody else but the system speaks has no rows.  Markers inside
    texts and names are broken up so that they can't end a turn.
    """

    def plain(value: Column) -> Column:
        return F.replace(F.coalesce(value.cast("string"), F.lit("")), F.lit("<|im_"), F.lit("< |im_"))

    speaker = F.trim(plain(F.col(speaker_col)))
    rows = turns.select(
        F.col(conversation_col).alias("conv_id"),
        F.floor(F.col(turn_col) / part_turns).cast("long").alias("block"),
        F.struct(
            F.col(turn_col).alias("turn"),
            F.when(speaker == "", None).otherwise(F.regexp_replace(speaker, r"\s+", "_")).alias("speaker"),
            plain(F.col(text_col)).alias("text"),
        ).alias("said"),
    ).distinct()
    # turns are counted within blocks of turn numbers first, so that a long dialogue is spread over tasks
    whole = Window.partitionBy("of_conv")
    blocks = (
        rows.groupBy(F.col("conv_id").alias("of_conv"), F.col("block").alias("of_block"))
        .agg(F.count("*").alias("n"))
        .withColumn("last", F.floor((F.sum("n").over(whole) - 1) / part_turns))
        .withColumn("before", F.sum("n").over(whole.orderBy("of_block")) - F.col("n"))
    )
    at = F.row_number().over(Window.partitionBy("conv_id", "block").orderBy("said")) - 1
    part = F.floor((F.col("before") + F.col("at")) / part_turns)
    parts = (
        rows.withColumn("at", at)
        .join(blocks, F.col("conv_id").eqNullSafe(F.col("of_conv")) & F.col("block").eqNullSafe(F.col("of_block")))
        .select(
            "conv_id",
            "said",
            F.explode(F.when(F.col("said.speaker") == system, F.sequence(part, "last")).otherwise(F.array(part))).alias("part"),
        )
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list("said")).alias("said"))
    )
    speakers = (
        rows.select(F.col("conv_id").alias("of_conv"), F.col("said.speaker").alias("perspective"))
        .where(F.col("perspective") != system)
        .distinct()
    )
    views = parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("of_conv"))).drop("of_conv")

    def message(s: Column) -> Column:
        role = (
            F.when(s["speaker"] == F.col("perspective"), "assistant")
            .when(s["speaker"] == system, system)
            .otherwise(F.concat(F.lit("user name="), F.coalesce(s["speaker"], F.lit("unknown"))))
        )
        return F.struct(
            F.concat(F.lit(START), role, F.lit("\n")).alias("head"),
            F.concat(s["text"], F.lit(END)).alias("body"),
            F.coalesce(s["speaker"] == F.col("perspective"), F.lit(False)).alias("own"),
        )

    messages = views.withColumn("messages", F.transform("said", message))
    begin = F.struct(F.lit(0).alias("at"), F.expr("array()").cast("array<struct<start:int,end:int>>").alias("learned"))

    def measure(so_far: Column, m: Column) -> Column:
        start = so_far["at"] + F.length(m["head"])
        end = start + F.length(m["body"])
        own = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            (end + 1).alias("at"),
            F.when(m["own"], F.concat(so_far["learned"], own)).otherwise(so_far["learned"]).alias("learned"),
        )

    return messages.select(
        "conv_id",
        "part",
        "perspective",
        F.size("said").alias("n_turns"),
        F.array_join(F.transform("messages", lambda m: F.concat(m["head"], m["body"], F.lit("\n"))), "").alias("text"),
        F.aggregate("messages", begin, measure)["learned"].alias("learned"),
    )
