"""Format conversations as training windows of a bounded number of tokens.

Prefix sums of the turns' tokens choose spans that start and end at turns.
Every window begins with the conversation's system turn, then repeats a few
turns that came before it, then has its own turns.  Only assistant texts that
are new in a window are under its loss mask, so each is learnt once.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offerlens.llm.text import at, let

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Strings that this or another common chat template gives a meaning to.
CONTROL = (START, MIDDLE, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
BUDGET = 2048
HISTORY_TURNS = 2
HISTORY_TOKENS = 512
_TURN_TOKENS = 4  # for a turn's own marks
_PART = 256  # turn numbers handled together; a longer conversation is split over tasks
_FIRST = -(1 << 63)  # a missing turn number comes first

_RESTS = "|".join(re.escape(c[1:]) for c in CONTROL)


def escaped(text: Column) -> Column:
    """``text`` with a backslash more after the first character of every control string.

    Control strings that already have backslashes there get one more too, so
    :func:`unescaped` restores every text exactly.
    """
    return F.regexp_replace(text, rf"([<\[]\\*)(?={_RESTS})", r"$1\\")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[]\\*)\\(?={_RESTS})", "$1")


def _turn_rows(turns: DataFrame, history: int) -> DataFrame:
    """Rows by part of a conversation, with copies of what a later part repeats from earlier ones."""
    place = F.coalesce(F.col("turn").cast("long"), F.lit(_FIRST))
    text = F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", place.alias("place"), F.floor(place / F.lit(_PART)).cast("long").alias("part"),
        F.coalesce("role", F.lit("")).alias("role"), text.alias("text"), F.lit(False).alias("copied"),
    )
    parts = rows.select("conv_id", "part").distinct()
    # Conversations of one part, nearly all, end here.
    spread = rows.groupBy("conv_id").agg(F.min("place").alias("first"), F.min("part").alias("low"), F.max("part").alias("high")).where("high > low")
    later = parts.join(spread.withColumnRenamed("conv_id", "c"), F.col("conv_id").eqNullSafe(F.col("c"))).where("part > low").select("c", "first", "part")
    system = rows.where("role = 'system'").drop("part").join(
        later, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("place") == F.col("first"))
    )
    recent = rows.where(F.pmod("place", F.lit(_PART)) >= _PART - history).withColumn("part", F.col("part") + 1)
    names = rows.columns
    return rows.unionByName(system.select(names).withColumn("copied", F.lit(True))).unionByName(recent.withColumn("copied", F.lit(True)))


def _spans(turns: Column) -> Column:
    """Where the new assistant texts lie in the joined turns, in code points, end exclusive."""
    zero = F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(done: Column, turn: Column) -> Column:
        start = done["end"] + len(START + MIDDLE) + F.length(turn["role"])
        end = start + F.length(turn["text"])
        learnt = ~turn["repeated"] & (turn["role"] == "assistant")
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + len(END)).alias("end"), F.when(learnt, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(turns, zero, add, lambda done: done["spans"])


def format_conversations(
    turns: DataFrame, budget: int = BUDGET, history_turns: int = HISTORY_TURNS, history_tokens: int = HISTORY_TOKENS
) -> DataFrame:
    """One row per window of ``turns`` (conv_id, turn, role, text).

    Returns conv_id, part, window (their order is the conversation's), n_turns
    and n_repeated (its first turns, which earlier windows have too), n_tokens,
    text, and loss_spans (start, end in code points of ``text``).

    Tokens are words and punctuation marks, plus four for each turn.  A window
    keeps to ``budget`` unless its system turn or a single turn is longer by
    itself: turns are never cut.  Missing roles and texts are empty; a missing
    turn number comes first; turns with equal numbers are ordered by role and
    text, and repeated rows are all kept.
    """
    step_of_room = 0.75
    part = Window.partitionBy("conv_id", "part")
    order = part.orderBy("place", F.col("copied").desc(), "role", "text")
    tokens = F.regexp_count("text", F.lit(r"\w+|[^\w\s]")) + _TURN_TOKENS
    rows = _turn_rows(turns, history_turns).withColumns({"tokens": tokens, "pos": F.row_number().over(order)})
    leads = (F.col("pos") == 1) & (F.col("role") == "system")
    counted = F.when(~F.col("leads") & ~F.col("copied"), F.col("tokens")).otherwise(0)
    rows = rows.withColumn("leads", leads).withColumns({
        "before": F.sum(counted).over(order.rowsBetween(Window.unboundedPreceding, 0)) - counted,
        "system": F.first(F.when(F.col("leads"), F.struct("role", "text", "tokens"))).over(order.rowsBetween(Window.unboundedPreceding, 0)),
    })
    room = F.greatest(F.lit(budget - history_tokens) - F.coalesce(F.col("system.tokens"), F.lit(0)), F.lit(budget // 4))
    step = F.floor(room * F.lit(step_of_room))
    cell = F.floor(F.col("before") / step)
    # A turn that runs over its cell's end stays if the room allows it, or gets a window of its own.
    alone = (F.col("before") + F.col("tokens") > (cell + 1) * step) & (F.col("tokens") > room - step)
    rows = rows.withColumn("own", F.when(F.col("copied"), -1).when(~F.col("leads"), cell * 2 + alone.cast("int")))
    rows = rows.withColumn("own", F.coalesce("own", F.first("own", True).over(order.rowsBetween(1, Window.unboundedFollowing)), F.lit(0)))
    targets, spent, previous = [F.struct(F.col("own").alias("window"), F.lit(False).alias("repeated"))], F.col("tokens"), F.col("own")
    for k in range(1, history_turns + 1):
        window = F.lead("own", k).over(order)
        opens = (window != previous) & (window >= 0) & ~F.col("leads") & (spent <= history_tokens)
        targets.append(F.when(opens, F.struct(window.alias("window"), F.lit(True).alias("repeated"))))
        spent, previous = spent + F.lead("tokens", k).over(order), window
    opening = F.coalesce(F.lag("own").over(order) != F.col("own"), F.lit(True)) & ~F.col("leads")
    rows = rows.withColumns({"targets": F.array_compact(F.array(*targets)), "system": F.when(opening, F.col("system"))})
    placed = rows.select("conv_id", "part", "pos", "role", "text", "tokens", "system", F.explode("targets").alias("to")).where("to.window >= 0")
    repeated = F.col("to.repeated")
    turn = F.struct("pos", repeated.alias("repeated"), escaped(F.col("role")).alias("role"), escaped(F.col("text")).alias("text"), "tokens")
    windows = placed.groupBy("conv_id", "part", F.col("to.window").alias("window")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns"), F.first(F.when(~repeated, F.col("system")), True).alias("system")
    )
    lead = F.struct(
        F.lit(0).alias("pos"), F.lit(True).alias("repeated"), escaped(F.col("system.role")).alias("role"),
        escaped(F.col("system.text")).alias("text"), F.col("system.tokens").alias("tokens"),
    )
    has_own = F.col("system").isNull() | (~at(F.col("turns"), F.lit(0))["repeated"] & (at(F.col("turns"), F.lit(0))["pos"] == 1))
    windows = windows.withColumn("turns", F.when(has_own, F.col("turns")).otherwise(F.concat(F.array(lead), "turns")))
    joined = F.array_join(
        F.transform("turns", lambda t: F.concat(F.lit(START), t["role"], F.lit(MIDDLE), t["text"], F.lit(END))), ""
    )
    return windows.select(
        "conv_id", "part", "window", F.size("turns").alias("n_turns"),
        F.size(F.filter("turns", lambda t: t["repeated"])).alias("n_repeated"),
        F.aggregate("turns", F.lit(0), lambda n, t: n + t["tokens"]).alias("n_tokens"),
        joined.alias("text"), _spans(F.col("turns")).alias("loss_spans"),
    )


def read_turns(text: Column) -> Column:
    """The (role, text) of every turn in a formatted window."""
    return F.transform(
        F.slice(F.split(text, re.escape(START)), F.lit(2), F.length(text)),
        lambda t: let(
            F.split(F.left(t, F.length(t) - len(END)), re.escape(MIDDLE)),
            lambda halves: F.struct(unescaped(halves[0]).alias("role"), unescaped(halves[1]).alias("text")),
        ),
    )


def read_loss(text: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substring(text, s["start"] + 1, s["end"] - s["start"]))), "")


def formatted_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns`` and read every conversation back from its windows.

    Per conv_id: its turns and the learnt text as digests, and their sizes.
    The digests need a conversation's whole text in one row.
    """
    windows = format_conversations(turns)
    new = F.slice(read_turns(F.col("text")), F.col("n_repeated") + 1, F.greatest(F.col("n_turns") - F.col("n_repeated"), F.lit(0)))
    back = windows.select(
        "conv_id",
        F.struct(
            "part", "window",
            F.array_join(F.transform(new, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "").alias("turns"),
            read_loss(F.col("text"), F.col("loss_spans")).alias("loss"),
        ).alias("back"),
        (F.col("n_turns") - F.col("n_repeated")).alias("n_new"), F.length("text").alias("chars"), "n_tokens",
    )
    whole = back.groupBy("conv_id").agg(
        F.sum("n_new").alias("n_turns"), F.array_sort(F.collect_list("back")).alias("back"), F.sum("chars").alias("formatted_chars"),
        F.count("*").alias("n_windows"),
    ).withColumn("loss", F.array_join("back.loss", ""))
    return whole.select(
        "conv_id", "n_turns", F.sha2(F.array_join("back.turns", ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars", "n_windows",
    )
