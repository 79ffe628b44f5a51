"""Conversations as single training texts with a loss mask.

A message is a list of typed parts. Each kind of part has its own way into
the text: words are escaped, and an image, audio clip or document becomes a
numbered placeholder whose reference and token count are recorded beside the
text. Control strings all begin with ``<|``, which escaping keeps out of what
people wrote, so a formatted conversation can be taken apart again exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
ATTACHMENTS = ("image", "audio", "document")
PARTS = "array<struct<kind:string,text:string,ref:string,tokens:bigint>>"


def escape(text: Column) -> Column:
    """``text`` without any ``<|``; a backslash marks what was changed.

    A bar at the very beginning is marked too, as the part before may end in ``<``.
    """
    doubled = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, r"(^|<)\|", r"$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def text_part(text: Column) -> Column:
    """The parts of a message that is plain text."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"), text.alias("text"), F.lit(None).cast("string").alias("ref"),
            F.lit(0).cast("long").alias("tokens"),
        )
    )


def _flatten(part: Column, place: Column, turn: Column) -> Column:
    """One part as text. Placeholders carry turn and part numbers, so they are unique."""
    number = F.concat_ws(".", turn.cast("string"), place.cast("string"))
    shown = escape(F.coalesce(part["text"], F.lit("")))
    for kind in ATTACHMENTS:
        shown = F.when(part["kind"] == kind, F.concat(F.lit(f"<|{kind} "), number, F.lit("|>"))).otherwise(shown)
    return shown


def format_conversations(messages: DataFrame) -> DataFrame:
    """One row per ``conv_id`` from messages (``conv_id``, ``turn``, ``role``, ``parts``).

    Returns ``conv_id``, ``formatted``, ``loss`` (character spans of what
    assistants said, end exclusive), ``attachments`` (turn, part, kind,
    reference, tokens, in order) and ``attachment_tokens``, what the
    placeholders expand to. Messages follow ``turn``, equal turns their role
    and then their text. NULL texts, roles and parts are empty; messages with
    a NULL conv_id form one conversation.
    """
    parts = F.coalesce(F.col("parts").cast(PARTS), F.array().cast(PARTS))
    messages = messages.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    content = F.array_join(F.transform("parts", lambda p, k: _flatten(p, k, F.col("turn"))), "")
    numbered = F.transform(
        "parts",
        lambda p, k: F.struct(
            F.col("turn").alias("turn"), k.alias("part"), p["kind"].alias("kind"), p["ref"].alias("ref"),
            F.coalesce(p["tokens"], F.lit(0)).alias("tokens"),
        ),
    )
    head = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS))
    turns = messages.select(
        "conv_id", "turn", "role", head.alias("head"), content.alias("content"),
        F.filter(numbered, lambda p: p["kind"].isin(*ATTACHMENTS)).alias("attached"),
    ).withColumn("piece", F.concat("head", "content", F.lit(END)))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "content")
    turns = turns.withColumn("at", F.row_number().over(order)).withColumn(
        "begin",
        F.sum(F.length("piece").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0))
        - F.length("piece") + F.length("head"),
    )
    said = F.when(
        F.col("role") == "assistant",
        F.struct(F.col("begin").alias("start"), (F.col("begin") + F.length("content")).alias("end")),
    )
    grouped = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("at", "piece", said.alias("said"), "attached"))).alias("turns")
    )
    attachments = F.flatten(F.col("turns.attached"))
    return grouped.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.filter("turns.said", lambda s: s.isNotNull()).alias("loss"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: str = "formatted") -> Column:
    """The messages in a formatted conversation: array of ``role`` and ``text``."""
    pieces = F.split(F.col(formatted), r"<\|turn\|>")
    return F.transform(
        F.slice(pieces, 2, F.size(pieces)),
        lambda p: F.struct(
            unescape(F.substring_index(p, SAYS, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, SAYS, -1), END, 1)).alias("text"),
        ),
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Check figures of formatted conversations, all read back from the text.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line break, text,
    line break for each turn), ``loss_chars`` and ``loss_sha256`` (what the
    mask covers, unescaped and joined) and ``formatted_chars``.
    """
    learned = F.transform(
        "loss",
        lambda s: unescape(F.substring("formatted", (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int"))),
    )
    read = formatted.select("conv_id", "formatted", read_turns().alias("turns"), F.array_join(learned, "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
