"""Chat conversations rebuilt from their event logs and rendered as training text.

A log holds what happened to each message: its start, streamed pieces of text, edits and
regenerations. The events of a message are sorted and folded into its final text first, then the
messages of a conversation are put in order, so that only finished text meets in one place.

A turn is rendered as ``<|role|>``, a line break, the text, ``<|end|>`` and a line break. Where a
text itself holds a control string, a backslash goes behind its first character, and one more
behind those already there, so that reading back restores every text exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Control strings of common chat templates, without their first character.
_TAILS = r"(\||/?s>|/?INST\])"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*){_TAILS}", r"$1$2\\$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])(\\*)\\{_TAILS}", "$1$2$3")


def _role_name(role: Column) -> Column:
    return F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("|"), F.lit("%7C"))


def _role(name: Column) -> Column:
    return F.replace(F.replace(name, F.lit("%7C"), F.lit("|")), F.lit("%25"), F.lit("%"))


def final_messages(events: DataFrame) -> DataFrame:
    """``(conv_id, turn, message, role, text)``: every message as its events left it.

    ``events`` has ``conv_id``, ``turn`` (place of the message), ``message`` (names it within its
    turn), ``seq`` (order of events), ``kind``, ``role`` and ``text``. The kinds ``start``, ``edit``
    and ``regenerate`` replace the text so far by their own; any other kind adds to it. Null text
    adds nothing. The role is the first one given, or empty. Events of equal ``seq`` are taken in
    the order of kind, role and text.
    """
    ordered = events.groupBy("conv_id", "turn", "message").agg(F.sort_array(F.collect_list(F.struct("seq", "kind", "role", "text"))).alias("log"))
    anew = F.array_max(F.transform("log", lambda e, i: F.when(e["kind"].isin("start", "edit", "regenerate"), i).otherwise(0)))
    last = F.slice("log", anew + 1, F.size("log"))
    text = F.array_join(F.transform(last, lambda e: F.coalesce(e["text"], F.lit(""))), "")
    role = F.get(F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull()), F.lit(0))
    return ordered.select("conv_id", "turn", "message", F.coalesce(role, F.lit("")).alias("role"), text.alias("text"))


def render_conversations(events: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_mask)`` for every conversation in an event log.

    ``formatted`` holds the turns in order; ``loss_mask`` tells for each turn whether its text is
    trained on, which is so for assistants. Turns of equal place follow in the order of role and
    text, null places first. A null conv_id is a conversation like any other. Other columns are
    ignored; an empty log gives an empty result.
    """
    turns = final_messages(events).groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    shown = F.transform("turns", lambda t: F.concat(F.lit("<|"), _role_name(t["role"]), F.lit("|>\n"), escape(t["text"]), F.lit("<|end|>\n")))
    return turns.select("conv_id", F.array_join(shown, "").alias("formatted"), F.transform("turns", lambda t: t["role"] == "assistant").alias("loss_mask"))


def read_back(rendered: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss_mask, turns)`` with the role and text of every turn, taken from the rendered text."""
    parts = F.split("formatted", r"<\|end\|>\n")
    name = lambda part: F.substring_index(F.substr(part, F.lit(3)), "|", 1)
    turn = lambda part: F.struct(_role(name(part)).alias("role"), unescape(F.substr(part, F.length(name(part)) + 6)).alias("text"))
    return rendered.withColumn("parts", F.slice(parts, F.lit(1), F.size(parts) - 1)).select("conv_id", "formatted", "loss_mask", F.transform("parts", turn).alias("turns"))


def conversation_digests(events: DataFrame) -> DataFrame:
    """Sizes and digests of every rendered conversation, read back from its text: all turns, and what is trained on."""
    turns = read_back(render_conversations(events))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join(F.transform(F.filter(F.arrays_zip("turns", "loss_mask"), lambda z: z["loss_mask"]), lambda z: z["turns"]["text"]), "")
    return turns.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"), trained.alias("trained"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", "n_turns", "turns_sha256", F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars"
    )
