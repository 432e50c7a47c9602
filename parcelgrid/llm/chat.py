"""Rebuild conversations from event logs and render them for training.

Only DataFrame functions are used. Each message is folded from its own events, so a long
conversation is many small groups until its text is put together.

The rendered form of a message is ``<s>role``, a line feed, the text and ``</s>``. Control
strings inside texts are escaped with backslashes, so nothing a person wrote can open or
close a message, and the original texts can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that steer common chat templates.
CONTROL = ["<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|"]
#: Messages that are put together first when a conversation is rendered.
CHUNK = 256

_OPENING = r"([<\[])(?=/?(?:s>|INST\]|<SYS>>|</SYS>>|SYS>>)|\|)"
_MESSAGE = r"(?s)<s>((?:[^\\\n]|\\.)*)\n(.*?)</s>"


def escape(text: Column) -> Column:
    """Put a backslash before backslashes and behind the first sign of control strings."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _OPENING, r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Fold an event log into final messages.

    ``events`` has ``conv_id``, ``message_id``, ``seq``, ``kind``, ``role`` and ``text``. In
    order of ``seq``, a ``delta`` adds its text to the message, an ``edit`` replaces all text
    so far, and ``regenerate`` throws it away so that later deltas start anew; its own text,
    if any, comes first. Any other kind counts as a delta.

    Returns one row per message: ``conv_id``, ``message_id``, ``seq`` (of its first event),
    ``role`` (the first that is given) and ``text``. Null texts are empty. Events of one
    message with equal ``seq`` are taken in order of kind and text.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    log = events.groupBy("conv_id", "message_id").agg(F.array_sort(F.collect_list(event)).alias("log"))
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(1))
    final = F.slice("log", F.array_max(resets), F.size("log"))
    return log.select(
        "conv_id",
        "message_id",
        F.col("log")[0]["seq"].alias("seq"),
        F.get(F.filter("log", lambda e: e["role"].isNotNull()), F.lit(0))["role"].alias("role"),
        F.array_join(F.transform(final, lambda e: e["text"]), "").alias("text"),
    )


def render(messages: DataFrame) -> DataFrame:
    """Render the messages of each conversation in order of ``seq``.

    Returns ``conv_id`` and ``segments``, the rendered text in pieces: ``text`` and
    ``trained``, the loss mask, which is true for what an assistant wrote. The rendered text
    is all pieces one after another. Messages with equal ``seq`` are ordered by role, text
    and id; a null role is empty.
    """
    role = F.coalesce("role", F.lit(""))
    opening = F.concat(F.lit("<s>"), F.regexp_replace(escape(role), "\n", "\\\\\n"), F.lit("\n"))

    def piece(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    no = F.lit(False)
    pieces = F.array(piece(opening, no), piece(escape(F.col("text")), role == "assistant"), piece(F.lit("</s>"), no))
    turn = F.struct("seq", role.alias("role"), "text", "message_id", pieces.alias("pieces"))
    chunks = messages.groupBy("conv_id", F.floor(F.col("seq") / CHUNK).alias("chunk")).agg(
        F.array_sort(F.collect_list(turn)).alias("turns")
    )
    chunks = chunks.select("conv_id", "chunk", F.flatten(F.transform("turns", lambda t: t["pieces"])).alias("pieces"))
    whole = chunks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "pieces"))).alias("chunks"))
    return whole.select("conv_id", F.flatten(F.transform("chunks", lambda c: c["pieces"])).alias("segments"))


def formatted(segments: str = "segments") -> Column:
    """The rendered text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_back(text: Column) -> Column:
    """The ``role`` and ``text`` of every message in a rendered text."""
    roles = F.regexp_extract_all(text, F.lit(_MESSAGE), F.lit(1))
    texts = F.regexp_extract_all(text, F.lit(_MESSAGE), F.lit(2))
    return F.zip_with(
        roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text"))
    )


def chat_digests(events: DataFrame) -> DataFrame:
    """Render the conversations of an event log and describe what can be read back.

    One row per conversation: ``conv_id``, ``n_turns``, ``turns_sha256`` over role, line
    feed, text and line feed of every turn, ``loss_chars`` and ``loss_sha256`` of all text
    under the loss mask, and ``formatted_chars``.
    """
    rendered = render(fold_events(events)).withColumn("formatted", formatted())
    turns = read_back(F.col("formatted"))
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"])), "")
    read = rendered.select("conv_id", "formatted", turns.alias("turns"), loss.alias("loss"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "formatted",
    )
