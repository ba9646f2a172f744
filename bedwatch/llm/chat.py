"""Chat transcripts for training, one from each participant's point of view.

Whoever's turn it is to be learnt speaks as the assistant; everyone else is a
user with a name. Only the assistant's text, with its closing mark, is trained
on, and its places in the transcript say so.

Dialogues are rendered whole. On request, a long one is cut into parts. Each
later part then begins with what was said before it, the system turns and the
latest others, so that an answer never stands without its question. That
beginning is not trained on again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Where a conversation is cut, a later part begins with so many of the turns before it, besides the system turns.
CONTEXT = 16


def _spans(lengths: Column) -> Column:
    """Begin and end (in characters) of the trained parts; ``lengths`` has head, text and whether it is trained."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<begin:int,end:int>>").alias("spans"))

    def add(state: Column, x: Column) -> Column:
        begin = state["at"] + x["head"]
        end = begin + x["body"]
        span = F.array(F.struct(begin.alias("begin"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(x["trained"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(lengths, start, add)["spans"]


def _in_parts(rows: DataFrame, turns: int, context: int) -> DataFrame:
    """(conv_id, part, turns) from numbered turns, in parts of ``turns`` that begin with what came before."""
    part, is_system = F.floor(F.col("n") / turns), F.col("role") == "system"
    again = ~is_system & (F.col("n") % turns >= turns - context)  # also begins the next part
    rows = rows.withColumn("own_part", part).withColumn("part", F.explode(F.when(again, F.array(part, part + 1)).otherwise(F.array(part))))
    own = F.col("part") == F.col("own_part")
    parts = rows.groupBy("conv_id", "part").agg(
        F.collect_list(F.struct("n", "role", "body", own.alias("own"))).alias("turns"),
        F.collect_list(F.when(own & is_system, F.struct("n", "role", "body", F.lit(False).alias("own")))).alias("systems"),
        F.bool_or(own).alias("begun"),
    )
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = F.flatten(F.collect_list("systems").over(before))
    return parts.withColumn("systems", earlier).where("begun").select("conv_id", "part", F.sort_array(F.concat("systems", "turns")).alias("turns"))


def rotate_perspectives(conversations: DataFrame, turns: int | None = None, context: int = CONTEXT) -> DataFrame:
    """One transcript per conversation and participant, from rows of (conv_id, turn, role, text).

    Columns: ``conv_id``, ``part`` (0 where nothing is cut), ``speaker`` (who is the assistant), ``n_turns`` (in this
    transcript), ``text`` and ``trained`` (begin and end of what to learn, in characters). Every turn is learnt in one
    transcript. With ``turns``, longer conversations are cut after so many; who has no turn in a part has nothing to learn
    there and gets no transcript of it, and from the second part on, all earlier system turns and up to ``context`` (at most
    ``turns``) others come first. System turns stay as they are and take no perspective. Identical rows count once; a null
    role is the participant ``unknown``; a null text is empty; turns without a number come first, and ties are ordered by role
    and text. Text that looks like a turn mark is broken up by a space.
    """
    role = F.regexp_replace(F.coalesce("role", F.lit("unknown")), r"[\s<>|]+", "_")
    body = F.regexp_replace(F.coalesce("text", F.lit("")), r"<\|im_(start|end)\|>", "< |im_$1|>")
    rows = conversations.select("conv_id", "turn", role.alias("role"), body.alias("body")).repartition("conv_id").distinct()
    rows = rows.withColumn("n", F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "body")) - 1)
    if turns:
        dialogues = _in_parts(rows, turns, context)
    else:
        whole = F.sort_array(F.collect_list(F.struct("n", "role", "body", F.lit(True).alias("own"))))
        dialogues = rows.groupBy("conv_id").agg(whole.alias("turns")).select("conv_id", F.lit(0).cast("long").alias("part"), "turns")
    speakers = F.array_distinct(F.transform(F.filter("turns", lambda t: t["own"] & (t["role"] != "system")), lambda t: t["role"]))
    seen = dialogues.select("conv_id", "part", "turns", F.explode(speakers).alias("speaker"))

    def head(t: Column) -> Column:
        name = F.when(t["role"] == F.col("speaker"), "assistant").when(t["role"] == "system", "system").otherwise(F.concat(F.lit("user name="), t["role"]))
        return F.concat(F.lit("<|im_start|>"), name, F.lit("\n"))

    def said(t: Column) -> Column:
        return F.concat(t["body"], F.lit("<|im_end|>"))

    text = F.concat(F.array_join(F.transform("turns", lambda t: F.concat(head(t), said(t))), "\n"), F.lit("\n"))
    lengths = F.transform(
        "turns",
        lambda t: F.struct(F.length(head(t)).alias("head"), F.length(said(t)).alias("body"), (t["own"] & (t["role"] == F.col("speaker"))).alias("trained")),
    )
    return seen.select("conv_id", "part", "speaker", F.size("turns").alias("n_turns"), text.alias("text"), _spans(lengths).alias("trained"))
