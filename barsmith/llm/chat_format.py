"""Write conversations as training text and read them back, with Spark expressions only.

A formatted conversation is a row of messages ``<|role|>text<|end|>``.  Neighbouring turns of one
role form one message whose parts are divided by ``<|next|>``.  Within texts every ``<`` that could
begin a mark is written ``<\\``, so no text can imitate a mark and unescaping gives the text back
exactly; roles are written as in a URL.  The loss mask covers what assistants say, without any mark.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, NEXT, END = "<|", "|>", "<|next|>", "<|end|>"
STRETCH = 2_000  # code points
RUN = 200  # turns


def escape(text: Column) -> Column:
    """Make a text safe inside a message: ``<`` gets a backslash where a mark or an escape could begin."""
    return F.regexp_replace(text, r"<(?=[|\\])", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=[|\\])", "<")


def format_chats(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` from ``conv_id``, ``turn``, ``role`` and ``text`` rows.

    Turns are sorted by ``turn``, then role and text where numbers repeat; null numbers come first.  A
    null text or role is written as an empty one.  Rows with a null conv_id form one conversation.
    ``loss_spans`` are the (start, length) of each assistant text in ``formatted``, in code points from 0.
    """
    row = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))
    # What stands before a turn's text depends only on whether the role changes there.
    mark = lambda role: F.concat(F.lit(OPEN), F.url_encode(role), F.lit(CLOSE))
    before = F.transform(
        "turns",
        lambda t, i: F.when(i == 0, mark(t["role"])).when(F.get("turns", i - 1)["role"] == t["role"], F.lit(NEXT)).otherwise(F.concat(F.lit(END), mark(t["role"]))),
    )
    pieces = F.zip_with(before, "turns", lambda b, t: F.struct(b.alias("before"), escape(t["text"]).alias("text"), (t["role"] == "assistant").alias("learn")))
    done = ordered.select("conv_id", pieces.alias("pieces"))
    return done.select(
        "conv_id",
        F.concat(F.array_join(F.transform("pieces", lambda p: F.concat(p["before"], p["text"])), ""), F.lit(END)).alias("formatted"),
        _loss_spans().alias("loss_spans"),
    )


def _loss_spans() -> Column:
    """Where the assistant texts among ``pieces`` stand.

    Adding to an array copies it, so spans are gathered in runs of ``RUN`` turns, and the runs then put behind each other.
    """

    def start(kind: str) -> Column:
        return F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(kind).alias("found"))

    def step(state: Column, piece: Column) -> Column:
        at = state["at"] + F.length(piece["before"])
        span = F.struct(at.alias("start"), F.length(piece["text"]).cast("long").alias("length"))
        return F.struct((at + F.length(piece["text"])).alias("at"), F.when(piece["learn"], F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    def follow(state: Column, run: Column) -> Column:
        moved = F.transform(run["found"], lambda s: F.struct((s["start"] + state["at"]).alias("start"), s["length"].alias("length")))
        return F.struct((state["at"] + run["at"]).alias("at"), F.concat(state["found"], F.array(moved)).alias("found"))

    spans = "array<struct<start:bigint,length:bigint>>"
    firsts = F.sequence(F.lit(1), F.size("pieces"), F.lit(RUN))
    runs = F.transform(firsts, lambda first: F.aggregate(F.slice("pieces", first, F.lit(RUN)), start(spans), step))
    return F.flatten(F.aggregate(runs, start(f"array<{spans}>"), follow)["found"])


def read_chats(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``turns`` (role and text of each) and ``learned`` (the unescaped text under the loss mask) from ``format_chats``."""
    messages = F.filter(F.split("formatted", r"<\|end\|>"), lambda m: m != "")

    def parts(message: Column) -> Column:
        role = F.url_decode(F.regexp_extract(message, r"^<\|(.*?)\|>", 1))
        body = F.regexp_replace(message, r"^<\|.*?\|>", "")
        return F.transform(F.split(body, r"<\|next\|>"), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    return formatted.select("conv_id", "formatted", F.flatten(F.transform(messages, parts)).alias("turns"), F.array_join(_under_mask(), "").alias("learned"))


def _under_mask() -> Column:
    """The unescaped text of each loss span.

    Spark finds a position in a string by counting from its start, so spans are taken from short stretches of
    ``formatted``; a conversation of many turns then takes time in proportion to its length.
    """
    stretches = F.regexp_extract_all("formatted", F.lit(f"(?s).{{1,{STRETCH}}}"), F.lit(0))

    def cut(of: Column, span: Column) -> Column:
        first = F.floor(span["start"] / STRETCH)
        last = F.floor((span["start"] + span["length"]) / STRETCH)
        near = F.array_join(F.slice(of["stretches"], (first + 1).cast("int"), (last - first + 1).cast("int")), "")
        return unescape(F.substring(near, (span["start"] % STRETCH + 1).cast("int"), span["length"].cast("int")))

    # As an element of an array the stretches are made once, not once per span.
    once = F.array(F.struct(stretches.alias("stretches"), F.col("loss_spans").alias("spans")))
    return F.transform(once, lambda of: F.transform(of["spans"], lambda span: cut(of, span)))[0]
