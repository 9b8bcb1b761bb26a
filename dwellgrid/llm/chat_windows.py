"""Chats as training texts: windows of whole turns within a token budget, with a loss mask.

Prefix sums of the turns' costs cut a chat into spans of whole turns.  Every
window after the first repeats the chat's system turn and the last turns of the
span before it, as far as ``history`` allows.  Only assistant texts count for the
loss, and only where they are not repeated, so each is learnt once.

Everything is a DataFrame expression.  Sums run in blocks of turns, so a very long
chat is spread over many tasks.

A turn is written ``<turn ROLE>TEXT</turn>``; backslashes and angle brackets in
role and text get a backslash before them, so no text can forge a mark and all
can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dwellgrid.llm.arrays import running_total

TURN = r"(?s)<turn ((?:[^\\<>]|\\.)*+)>([^\\<>]*+(?:\\.[^\\<>]*+)*+)</turn>"
BLOCK = 256


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"([\\<>])", r"\\$1")


def _plain(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def turn_cost(text: Column) -> Column:
    """Estimated tokens of a turn: one for four bytes, and four for its marks."""
    return F.ceil(F.octet_length(text) / 4).cast("long") + 4


def _same(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on keys where null equals null; the keys of ``left`` stay."""
    named = right.withColumnsRenamed({k: f"_{k}" for k in keys})
    on = [left[k].eqNullSafe(named[f"_{k}"]) for k in keys]
    return left.join(named, on, how).drop(*[f"_{k}" for k in keys])


def chat_windows(turns: DataFrame, budget: int = 1024, history: int = 128) -> DataFrame:
    """One row per window: conv_id, window, text, repeated and loss.

    ``turns`` has conv_id, turn, role and text; rows of a chat are ordered by
    turn, equal ones by role and text, and all are kept.  Null roles and texts
    count as empty; a null conv_id is a chat of its own.  ``repeated`` is the
    number of turns at the start that an earlier window has too.  ``loss`` lists
    the code points (start, size) to learn from.  A window is over budget only
    where one turn takes more than half the room.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"cost": turn_cost(F.col("text")), "block": F.floor(F.coalesce("turn", F.lit(-1)) / BLOCK)})
    inside = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({"sum": F.sum("cost").over(inside), "place": F.count("*").over(inside)})
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (rows.groupBy("conv_id", "block").agg(F.sum("cost").alias("c"), F.count("*").alias("n"))
              .select("conv_id", "block", F.coalesce(F.sum("c").over(earlier), F.lit(0)).alias("before"),
                      F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("ahead")))
    rows = _same(rows, blocks, ["conv_id", "block"]).select(
        "conv_id", "role", "text", "cost", (F.col("ahead") + F.col("place")).alias("at"),
        (F.col("before") + F.col("sum") - F.col("cost")).alias("start"))

    system = rows.where("at = 1 and role = 'system'").select(
        "conv_id", F.col("role").alias("system_role"), F.col("text").alias("system_text"), F.col("cost").alias("system_cost"))
    room = F.greatest(F.lit(16), F.floor((budget - history - F.coalesce("system_cost", F.lit(0))) / 2))
    rows = _same(rows, system.select("conv_id", "system_cost"), ["conv_id"], "left").withColumn("window", F.floor(F.col("start") / room))

    order = Window.partitionBy("conv_id").orderBy("window")
    spans = (rows.groupBy("conv_id", "window").agg(F.max(F.col("start") + F.col("cost")).alias("stop"))
             .select("conv_id", "window", "stop", F.lead("window").over(order).alias("next")))
    repeated = (_same(rows, spans, ["conv_id", "window"])
                .where((F.col("next").isNotNull()) & (F.col("stop") - F.col("start") <= history)
                       & ~((F.col("at") == 1) & (F.col("role") == "system"))))
    reminders = _same(spans.where("window > 0"), system, ["conv_id"])
    columns = ["conv_id", "window", "at", "again", "role", "text"]
    every = (rows.withColumn("again", F.lit(False)).select(*columns)
             .unionByName(repeated.withColumn("window", F.col("next")).withColumn("again", F.lit(True)).select(*columns))
             .unionByName(reminders.select("conv_id", "window", F.lit(0).cast("long").alias("at"), F.lit(True).alias("again"),
                                           F.col("system_role").alias("role"), F.col("system_text").alias("text"))))
    head = F.concat(F.lit("<turn "), _escaped(F.col("role")), F.lit(">"))
    pieces = every.select("conv_id", "window", F.struct("at", "again", F.length(head).alias("head"), (F.col("role") == "assistant").alias("learn"),
                                                         F.concat(head, _escaped(F.col("text")), F.lit("</turn>")).alias("text")).alias("turn"))
    # A window holds no more turns than its budget, as every turn has a cost.
    windows = pieces.groupBy("conv_id", "window").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    stops = running_total(F.transform("turns", lambda t: F.length(t["text"]).cast("long")))
    spans_ = F.zip_with("turns", "stops", lambda t, stop: F.when(t["learn"] & ~t["again"], F.struct(
        (stop - F.length(t["text"]) + t["head"]).alias("start"), (F.length(t["text"]) - t["head"] - len("</turn>")).alias("size"))))
    return (windows.withColumn("stops", stops)
            .select("conv_id", "window", F.array_join(F.transform("turns", lambda t: t["text"]), "").alias("text"),
                    F.size(F.filter("turns", lambda t: t["again"])).alias("repeated"),
                    F.filter(spans_, lambda s: s.isNotNull()).alias("loss")))


def read_turns(windows: DataFrame) -> DataFrame:
    """``windows`` with ``turns``: role and text of each turn that no earlier window has, read from the text."""
    roles = F.regexp_extract_all("text", F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all("text", F.lit(TURN), F.lit(2))
    turns = F.zip_with(roles, texts, lambda r, t: F.struct(_plain(r).alias("role"), _plain(t).alias("text")))
    return windows.withColumn("turns", F.slice(turns, F.col("repeated") + 1, F.greatest(F.size(turns) - F.col("repeated"), F.lit(0))))


def chat_digests(windows: DataFrame) -> DataFrame:
    """Per chat what its windows say: number and hash of its turns, size and hash of the text to learn, size in all.

    The hashes cover a whole chat, so one row holds the text of one chat.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learnt = F.array_join(F.transform("loss", lambda s: _plain(F.substr("text", s["start"] + 1, s["size"]))), "")
    parts = read_turns(windows).select("conv_id", F.size("turns").alias("n"), F.length("text").alias("chars"),
                                       F.struct("window", said.alias("said"), learnt.alias("learnt")).alias("part"))
    chats = parts.groupBy("conv_id").agg(F.sum("n").alias("n_turns"), F.sum("chars").alias("formatted_chars"),
                                         F.sort_array(F.collect_list("part")).alias("parts"))
    whole = chats.withColumns({name: F.array_join(F.col(f"parts.{name}"), "") for name in ("said", "learnt")})
    return whole.select("conv_id", "n_turns", F.sha2("said", 256).alias("turns_sha256"), F.length("learnt").cast("long").alias("loss_chars"),
                        F.sha2("learnt", 256).alias("loss_sha256"), "formatted_chars")
