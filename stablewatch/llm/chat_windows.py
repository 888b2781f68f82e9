"""Conversations as training texts of bounded length.

A conversation that is too long for one text becomes several windows. Each
begins with the conversation's system turn and repeats a little history, so
that no answer lacks its context; only answers that no earlier window has
taught are marked as targets.

Which window a turn belongs to follows from the running count of tokens before
it. That count is a distributed prefix sum: conversations are cut into slices
of turns, the slices are summed, and the sum of all earlier slices is added
within each slice. So one endless conversation is spread over many tasks.

A turn reads ``<turn ROLE>``, a line break, the text, ``</turn>`` and a line
break. Texts that hold such marks themselves are escaped: ``~1`` stands for the
``<`` of a mark, ``~2`` for a line break in a role, and ``~0`` for a ``~``
before 0, 1 or 2.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stablewatch.llm.storage import stored

END = "</turn>\n"


def escaped(text: Column) -> Column:
    """``text`` without anything that reads as a mark."""
    return F.regexp_replace(F.regexp_replace(text, r"~(?=[012])", "~0"), r"<(?=/?turn)", "~1")


def unescaped(text: Column) -> Column:
    """What ``escaped`` was given."""
    return F.replace(F.replace(F.replace(text, F.lit("~2"), F.lit("\n")), F.lit("~1"), F.lit("<")), F.lit("~0"), F.lit("~"))


def _placed(turns: DataFrame, budget: int, history: int, slice_turns: int) -> DataFrame:
    """Add each turn's place (``start`` to ``end`` in tokens), its conversation's
    ``stride`` and its window (``bucket``, ``alone``)."""
    turns = turns.withColumn("slice", F.floor(F.coalesce("turn", F.lit(2**62)) / slice_turns))
    order = [F.col("turn").asc_nulls_last(), F.col("role"), F.xxhash64("text")]
    slices = turns.groupBy("conv", "slice").agg(
        F.sum("tokens").alias("slice_tokens"),
        F.min(F.struct(F.col("turn").isNull(), "turn", "role", F.xxhash64("text"), "tokens")).alias("first"),
    )
    earlier = Window.partitionBy("conv").orderBy("slice")
    first = F.first("first").over(earlier)
    slices = slices.select(
        "conv",
        "slice",
        F.coalesce(F.sum("slice_tokens").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset"),
        F.when(first["role"] == "system", first["tokens"]).otherwise(0).alias("system_tokens"),
    )
    inside = Window.partitionBy("conv", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    room = F.greatest(F.lit(budget - history) - F.col("system_tokens"), F.lit(1))
    return (
        turns.withColumn("end", F.sum("tokens").over(inside))
        .join(slices, ["conv", "slice"])
        .withColumn("end", F.col("end") + F.col("offset"))
        .withColumn("start", F.col("end") - F.col("tokens"))
        .withColumn("stride", F.ceil(room / 2))
        .withColumn("bucket", F.floor(F.col("start") / F.col("stride")))
        # Two strides make up the room; a turn that does not fit in what is left gets a window of its own.
        .withColumn("alone", F.col("end") - F.col("bucket") * F.col("stride") > room)
        .select("conv", "role", "text", "start", "end", "stride", "bucket", "alone")
    )


def chat_windows(
    turns: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    tokens: Column | None = None,
    budget: int = 2048,
    history: int = 256,
    slice_turns: int = 256,
) -> DataFrame:
    """Format conversations: ``id_col, first_token, text, repeated, targets``.

    ``turns`` has a row for each turn. A window holds whole turns of at most
    ``budget`` tokens, or a single longer turn, besides what it repeats: the
    system turn, if the conversation begins with one, and up to ``history``
    tokens of the turns just before. ``tokens`` gives the size of a turn; by
    default it is a quarter of the text's bytes, plus 2 for the marks.

    ``first_token`` puts the windows of a conversation in order, ``repeated``
    counts the leading turns that an earlier window has had, and ``targets``
    are the spans of ``text`` (in characters, end exclusive) that hold the
    assistant's new texts; over all windows each text is a target once.

    NULL texts and roles count as empty. Turns with equal numbers follow each
    other by role, those without a number come last, and repeated rows all
    count. Rows without an id form one conversation. Other columns are ignored.
    """
    size = F.ceil(F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) / 4) + 2 if tokens is None else F.greatest(tokens, F.lit(1))
    rows = turns.select(
        F.struct(F.col(id_col).alias("id")).alias("conv"),
        F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("")).alias("role"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
        size.cast("long").alias("tokens"),
    )
    placed = stored(_placed(rows, budget, history, slice_turns), "placed-turns")
    window = ["conv", "bucket", "alone"]
    windows = placed.groupBy(*window).agg(F.min("start").alias("first_token"))
    turn = ["role", "text", "start"]

    system = placed.where("start = 0 and role = 'system'").select("conv", *turn)
    again = windows.where("first_token > 0").join(system, "conv").select(*window, *turn)
    # The windows that begin within ``history`` tokens after a turn's start, but not before its end.
    reach = F.col("start") + history
    buckets = F.sequence(F.floor(F.col("end") / F.col("stride")), F.floor(reach / F.col("stride")))
    near = placed.where((F.col("end") <= reach) & ((F.col("start") > 0) | (F.col("role") != "system")))
    near = near.withColumn("reach", reach).withColumn("bucket", F.explode(buckets)).drop("alone")
    before = near.join(windows, ["conv", "bucket"]).where("first_token between end and reach").select(*window, *turn)

    repeated = again.unionByName(before).withColumn("new", F.lit(False))
    every = repeated.unionByName(placed.select(*window, *turn, F.lit(True).alias("new")))
    role = F.replace(escaped(F.col("role")), F.lit("\n"), F.lit("~2"))
    every = every.withColumn("head", F.concat(F.lit("<turn "), role, F.lit(">\n"))).withColumn("text", escaped(F.col("text")))
    every = every.withColumn("shown", F.concat("head", "text", F.lit(END)))
    inside = Window.partitionBy(*window).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    at = F.coalesce(F.sum(F.char_length("shown")).over(inside), F.lit(0)) + F.char_length("head")
    every = every.withColumn("at", at)
    target = F.when(F.col("new") & (F.col("role") == "assistant"), F.struct(F.col("at").alias("start"), (F.col("at") + F.char_length("text")).alias("end")))
    return (
        every.groupBy(*window)
        .agg(
            F.min(F.when(F.col("new"), F.col("start"))).alias("first_token"),
            F.sort_array(F.collect_list(F.struct("start", "shown"))).alias("turns"),
            F.count_if(~F.col("new")).cast("int").alias("repeated"),
            F.sort_array(F.collect_list(target)).alias("targets"),
        )
        .select(F.col("conv.id").alias(id_col), "first_token", F.array_join("turns.shown", "").alias("text"), "repeated", "targets")
    )


def window_turns(windows: DataFrame) -> DataFrame:
    """Read windows back: their columns, the new turns' (``role``, ``text``) as
    ``turns``, and the texts of the targets as ``answers``."""
    shown = F.split("text", END)
    first = F.col("repeated") + 1
    new = F.slice(shown, first, F.size(shown) - first)
    head = lambda turn: F.substring_index(turn, ">\n", 1)
    parts = lambda turn: F.struct(
        unescaped(F.replace(head(turn), F.lit("<turn "))).alias("role"),
        unescaped(turn.substr(F.char_length(head(turn)) + 3, F.char_length(turn))).alias("text"),
    )
    answer = lambda span: unescaped(F.col("text").substr((span["start"] + 1).cast("int"), (span["end"] - span["start"]).cast("int")))
    return windows.withColumns({"turns": F.transform(new, parts), "answers": F.transform("targets", answer)})
