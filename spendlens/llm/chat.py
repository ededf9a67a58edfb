"""Chat transcripts as training text, built from relational expressions only.

A conversation becomes one list of segments: template marks and message texts,
each with a flag that says whether the model learns from it. Adjacent turns of
one role share an opening and a closing mark, with a joint mark between their
texts. ``<``, ``>`` and the escape character never occur in an escaped text,
so a text cannot imitate a mark and every turn can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Escapes: the escape character is always followed by one of these letters in escaped text.
ESCAPE, LESS, GREATER = "\\-", "\\(", "\\)"
TURN_END, JOINT = "</turn>\n", "<+>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit("\\"), F.lit(ESCAPE)), F.lit("<"), F.lit(LESS)),
                     F.lit(">"), F.lit(GREATER))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(F.replace(text, F.lit(GREATER), F.lit(">")), F.lit(LESS), F.lit("<")),
                     F.lit(ESCAPE), F.lit("\\"))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per ``conv_id``: ``segments`` (text, learned) and ``formatted``, their texts in a row.

    Turns are ordered by turn number, NULL first, then role and text. A NULL
    role or text is empty; a NULL conversation id is a conversation of its own.
    Repeated rows are repeated turns. Other columns are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Each turn next to its neighbours' roles: runs of one role are merged without growing an array step by step.
    roles = F.transform("turns", lambda t: t.role)
    none = F.array(F.lit(None).cast("string"))
    linked = collected.select("conv_id", F.arrays_zip(
        F.col("turns"), F.concat(none, F.slice(roles, 1, F.size("turns") - 1)).alias("before"),
        F.concat(F.slice(roles, 2, F.size("turns")), none).alias("after")).alias("turns"))

    def segment(text: Column, learned: Column) -> Column:
        return F.struct(text.alias("text"), learned.alias("learned"))

    def segments(t: Column) -> Column:
        role, no = t.turns.role, F.lit(False)
        opening = F.when(role.eqNullSafe(t.before), F.lit(JOINT)).otherwise(
            F.concat(F.lit("<turn "), escape(role), F.lit(">")))
        closing = F.when(role.eqNullSafe(t.after), F.lit("")).otherwise(F.lit(TURN_END))
        return F.array(segment(opening, no), segment(escape(t.turns.text), role == LEARNED_ROLE), segment(closing, no))

    built = linked.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))
    return built.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_chats(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations back into ``turns`` (role, text), one per original turn, and the learned text."""
    blocks = F.filter(F.split("formatted", "<turn "), lambda b: b != "")

    def block_turns(block: Column) -> Column:
        role = unescape(F.substring_index(block, ">", 1))
        # What follows the role's mark, up to the closing mark: texts with joints between them.
        body = F.replace(F.substr(block, F.instr(block, ">") + 1), F.lit(TURN_END), F.lit(""))
        return F.transform(F.split(body, r"<\+>", -1), lambda x: F.struct(role.alias("role"), unescape(x).alias("text")))

    learned = F.array_join(F.transform(F.filter("segments", lambda s: s.learned), lambda s: unescape(s.text)), "")
    return formatted.select("conv_id", "formatted", F.flatten(F.transform(blocks, block_turns)).alias("turns"),
                            learned.alias("learned_text"))


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation: turn count, digests of the turns and of the learned text, and lengths in characters."""
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read_chats(formatted).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.char_length("learned_text").cast("long").alias("loss_chars"),
        F.sha2("learned_text", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
