"""Chat transcripts folded from event logs and rendered for training.

A chat service logs events: a message is opened, its text arrives in deltas, an
edit replaces it, a regeneration starts it anew.  ``final_messages`` folds the
log of every conversation, in order of sequence number, into the messages that
remain; ``rendered`` writes each conversation as one text in which control
strings mark the turns, with the spans that a training loss should cover.
Everything is a DataFrame expression.

Events: ``conv_id``, ``message`` (its place in the conversation), ``seq``,
``kind`` (``open``, ``delta``, ``edit``, ``regenerate``), ``role``, ``text``.
An event delivered twice counts once.  A null text is empty, a null role is
empty, an unknown kind changes nothing, a message without text is an empty
turn.  A null conversation id is a conversation of its own.  Events with equal
sequence numbers are taken in order of kind and text.  Other columns are
ignored, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Control strings of a transcript: its start, the marks around a turn's role,
#: and the end of a turn.
START, ROLE_OPEN, ROLE_CLOSE, END = "<s>", "[INST] ", " [/INST]", "</s>"
#: Any control string inside a text, with the backslashes that escape it.
CONTROL, ESCAPED = r"([\[<])(\\*)(/?INST\]|/?s>)", r"([\[<])\\(\\*)(/?INST\]|/?s>)"


def escaped(text: Column) -> Column:
    """Put one more backslash into every control string of ``text``."""
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def final_messages(events: DataFrame) -> DataFrame:
    """The messages that remain: ``conv_id, message, role, text``.

    The events of one message are gathered and sorted; only those since the
    last edit or regeneration count.
    """
    event = F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role")
    logs = events.groupBy("conv_id", "message").agg(F.array_sort(F.array_distinct(F.collect_list(event))).alias("log"))
    resets = F.transform(F.filter("log", lambda e: e["kind"].isin("edit", "regenerate")), lambda e: e["seq"])
    since = F.array_max(resets)
    live = F.filter("log", lambda e: e["kind"].isin("delta", "edit") & (F.col("since").isNull() | (e["seq"] >= F.col("since"))))
    roles = F.filter("log", lambda e: e["role"].isNotNull())
    return logs.withColumn("since", since).select(
        "conv_id", "message", F.coalesce(F.get(roles, F.lit(0))["role"], F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def rendered(messages: DataFrame, learned: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One text per conversation: ``conv_id, formatted, loss_spans``.

    ``loss_spans`` are the character offsets and lengths, in order, of the texts
    of the ``learned`` roles within ``formatted``.
    """
    head = F.concat(F.lit(ROLE_OPEN), escaped(F.col("role")), F.lit(ROLE_CLOSE))
    turns = messages.select("conv_id", "message", "role", head.alias("head"), escaped(F.col("text")).alias("body"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(END)))
    before = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.lit(len(START)) + F.coalesce(F.sum(F.char_length("turn")).over(before), F.lit(0)) + F.char_length("head")
    span = F.when(F.col("role").isin(*learned), F.struct(start.alias("start"), F.char_length("body").cast("long").alias("length")))
    whole = turns.withColumn("span", span).groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("message", "turn"))).alias("turns"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"))
    return whole.select("conv_id", F.concat(F.lit(START), F.array_join(F.transform("turns", lambda t: t["turn"]), "")).alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript: an array of ``role`` and ``text``."""
    parts = F.split(F.substr(formatted, F.lit(len(START) + 1)), END)
    sides = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda t: F.split(t, r" \[/INST\]", 2))
    return F.transform(sides, lambda s: F.struct(
        unescaped(F.substr(F.get(s, F.lit(0)), F.lit(len(ROLE_OPEN) + 1))).alias("role"),
        unescaped(F.get(s, F.lit(1))).alias("text")))


def under_loss(formatted: Column, spans: Column) -> Column:
    """The texts under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(spans, lambda s: unescaped(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def transcripts(events: DataFrame) -> DataFrame:
    """Fold and render an event log, with digests read back from the result.

    ``conv_id``, ``n_turns``, ``turns_sha256`` (role, line feed, text, line feed
    for each turn), ``loss_chars`` and ``loss_sha256`` of the text under the
    mask, ``formatted_chars``, then ``formatted`` and ``loss_spans`` themselves.
    """
    whole = rendered(final_messages(events))
    whole = whole.withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", under_loss(F.col("formatted"), F.col("loss_spans")))
    spoken = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return whole.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"),
                        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                        F.char_length("formatted").cast("long").alias("formatted_chars"), "formatted", "loss_spans")
