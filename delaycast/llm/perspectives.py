"""Rotate multi-party dialogues so that every participant is once the assistant.

For each participant the whole dialogue is rendered with that speaker's turns as
the assistant's, everyone else's as those of named users, and a mask that trains
only on the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNNAMED = "unnamed"


def rotate_perspectives(
    turns: DataFrame,
    dialogue: str = "conv_id",
    turn: str = "turn",
    speaker: str = "role",
    text: str = "text",
    narrator: str = "system",
) -> DataFrame:
    """One row for each participant and turn of a dialogue.

    Returns the dialogue and turn columns, ``perspective`` (who is the assistant),
    ``role`` (assistant, user or system), ``name`` (the speaker, for users),
    ``segment`` (the rendered turn) and ``trained`` (the mask). A dialogue's
    segments in the order of its turns make up its rendering; they stay rows, so
    a dialogue of any length never has to fit into one task.

    Turns of ``narrator`` keep the system role in every perspective and are never
    trained on; a dialogue of only such turns gives no rows. Null or blank speakers
    are one participant, ``unnamed``. Null texts are empty. Repeated turns are kept.
    """
    named = turns.select(
        F.col(dialogue).alias("dialogue"), F.col(turn).alias("turn"),
        F.coalesce(F.nullif(F.trim(F.col(speaker)), F.lit("")), F.lit(UNNAMED)).alias("speaker"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    people = (
        named.where(F.col("speaker") != narrator)
        .select(F.col("dialogue").alias("of"), F.col("speaker").alias("perspective")).distinct()
    )
    own, told = F.col("speaker") == F.col("perspective"), F.col("speaker") == narrator
    role = F.when(own, "assistant").when(told, "system").otherwise("user")
    name = F.when(~own & ~told, F.col("speaker"))
    heading = F.concat(F.lit("<|"), role, F.coalesce(F.concat(F.lit(" name="), name), F.lit("")), F.lit("|>\n"))
    return named.join(people, F.col("dialogue").eqNullSafe(F.col("of"))).select(
        F.col("dialogue").alias(dialogue), "perspective", F.col("turn").alias(turn), role.alias("role"),
        name.alias("name"), F.concat(heading, F.col("text"), F.lit("<|end|>\n")).alias("segment"), own.alias("trained"),
    )
