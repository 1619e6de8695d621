"""Training text from the event logs of chats.

A chat service logs events, not messages: an answer arrives in pieces, a user
edits a question, an answer is asked for again. :func:`fold` rebuilds the final
messages, :func:`render` turns them into one marked text per conversation, and
:func:`read_back` recovers the messages from that text.

Events have ``conv_id``, ``seq`` (order in the log), ``message`` (place in the
conversation), ``event``, ``role`` and ``text``:

* ``message`` and ``edit`` set the message's text;
* ``delta`` appends to it;
* ``regenerate`` starts the message again and drops the messages after it that
  were sent before, since they answered a text that no longer exists.

An event delivered twice counts once. A null text is empty. A null role reads
back as an empty one; a null ``message`` or ``seq`` comes before all others;
events without ``conv_id`` form one conversation. Columns beyond these six are ignored.

Everything is a DataFrame expression, and one shuffle by ``conv_id`` serves all
steps. A conversation ends as one string, so it must fit in a row (2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<turn", "</turn>\n"
TRAINED_ROLES = ("assistant",)


def fold(events: DataFrame) -> DataFrame:
    """Final messages: one row of ``conv_id``, ``message``, ``role`` and ``text`` each."""
    log = events.select("conv_id", "message", "seq", "event", "role", F.coalesce("text", F.lit("")).alias("text"))
    up_to_here = Window.partitionBy("conv_id").orderBy("message")
    same_message = Window.partitionBy("conv_id", "message")
    restarted = F.max(F.when(F.col("event") == "regenerate", F.col("seq"))).over(up_to_here)
    set_anew = F.max(F.when(F.col("event").isin("message", "edit"), F.col("seq"))).over(same_message)
    live = (log.withColumns({"restarted": restarted, "set_anew": set_anew})
            .where(F.coalesce(F.col("seq") >= F.greatest("restarted", "set_anew"),
                              F.greatest("restarted", "set_anew").isNull())))
    # A set holds an event once, however often it was delivered.
    pieces = F.array_sort(F.collect_set(F.struct("seq", "event", "text")))
    return live.groupBy("conv_id", "message").agg(
        F.max_by("role", F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).alias("role"),
        F.array_join(F.transform(pieces, lambda piece: piece["text"]), "").alias("text"))


def escape(text: Column) -> Column:
    """Text in which no turn marker occurs: a backslash parts each one."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), "<(/?turn)", r"<\\$1")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame, trained_roles: tuple[str, ...] = TRAINED_ROLES) -> DataFrame:
    """One row per conversation: ``conv_id``, marked ``text`` and its ``loss`` mask.

    A turn reads ``<turn ROLE>``, a line feed, the escaped text, ``</turn>`` and
    a line feed; the role is URL-encoded. The mask lists the stretches that a
    model learns to write, those of ``trained_roles``: number of the turn from
    0, first character within the turn from 0, and number of characters.
    """
    turns = F.array_sort(F.collect_list(F.struct(
        "message", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))))
    marked = F.transform("turns", lambda turn: F.struct(
        turn["role"].alias("role"), F.concat(F.lit(OPEN + " "), F.url_encode(turn["role"]), F.lit(">\n")).alias("head"),
        escape(turn["text"]).alias("body")))
    stretches = F.transform("marked", lambda turn, number: F.struct(
        turn["role"].isin(*trained_roles).alias("learnt"), number.alias("turn"),
        F.length(turn["head"]).alias("start"), F.length(turn["body"]).alias("chars")))
    return (messages.groupBy("conv_id").agg(turns.alias("turns"))
            .select("conv_id", marked.alias("marked"))
            .select("conv_id",
                    F.array_join(F.transform("marked", lambda t: F.concat(t["head"], t["body"], F.lit(CLOSE))), "")
                    .alias("text"),
                    F.transform(F.filter(stretches, lambda s: s["learnt"]),
                                lambda s: F.struct(s["turn"], s["start"], s["chars"])).alias("loss")))


def read_back(rendered: DataFrame) -> DataFrame:
    """``rendered`` with ``turns`` (role and text each) and ``loss_text``, read from text and mask alone."""
    parts = F.split("text", CLOSE)
    parts = F.slice(parts, 1, F.size(parts) - 1)  # nothing follows the last marker
    head = lambda part: F.substring_index(part, ">\n", 1)
    turns = F.transform("parts", lambda part: F.struct(
        F.url_decode(F.substring(head(part), F.lit(len(OPEN) + 2), F.length(head(part)))).alias("role"),
        unescape(F.substring(part, F.length(head(part)) + 3, F.length(part))).alias("text")))
    learnt = F.transform("loss", lambda s: unescape(
        F.substring(F.get("parts", s["turn"]), s["start"] + 1, s["chars"])))
    return (rendered.withColumn("parts", parts)
            .select(*rendered.columns, turns.alias("turns"), F.array_join(learnt, "").alias("loss_text")))
