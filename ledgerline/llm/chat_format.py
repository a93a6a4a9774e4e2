r"""Render conversations as training text that parses back to the same turns.

A turn is written as ``### role: text</turn>`` and a line feed.  The grammar is simple:
``###`` opens a turn wherever it stands, the first ``: `` after it ends the role, and the
next ``</turn>`` ends the text.  In a role or text, a backslash after a control character
is a mark and is dropped on reading.

Each text is first written as it is and parsed again.  If that gives exactly the turn that
went in, the text stays untouched.  If not, it holds something the grammar would misread,
so every control character in it gets its mark, after which no control string is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, ROLE_END, CLOSE = "###", ": ", "</turn>"
LEARNED_ROLE = "assistant"
TURNS_PER_BLOCK = 256

_TEXT_CONTROL = r"([<#\\])"
_ROLE_CONTROL = r"([<#:\\])"


def _mark(value: Column, control: str) -> Column:
    return F.regexp_replace(value, control, r"$1\\")


def _unmark(value: Column, control: str) -> Column:
    return F.regexp_replace(value, control + r"\\", "$1")


def _render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(f"{OPEN} "), _mark(role, _ROLE_CONTROL), F.lit(ROLE_END), text,
                    F.lit(f"{CLOSE}\n"))


def segments(formatted: Column) -> Column:
    """The rendered turns of a formatted text, each from its ``###`` on."""
    parts = F.split(formatted, OPEN)
    return F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))),
                       lambda part: F.concat(F.lit(OPEN), part))


def parse_turn(segment: Column) -> Column:
    """``role`` and ``text`` of one rendered turn."""
    head = F.substring_index(segment, ROLE_END, 1)
    body = F.substr(segment, F.length(head) + len(ROLE_END) + 1)
    return F.struct(
        _unmark(F.substr(head, F.lit(len(OPEN) + 2)), _ROLE_CONTROL).alias("role"),
        _unmark(F.substring_index(body, CLOSE, 1), _TEXT_CONTROL).alias("text"))


def parse_turns(formatted: Column) -> Column:
    """All turns of a formatted text, in order."""
    return F.transform(segments(formatted), parse_turn)


def learned_text(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, in order, as they were before formatting."""
    parts = segments(formatted)
    return F.transform(loss, lambda span: _unmark(
        F.substr(F.element_at(parts, span["turn"]), span["start"], span["length"]),
        _TEXT_CONTROL))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``(conv_id, formatted, loss)``: one text for each conversation and its loss mask.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are not
    used.  ``loss`` lists the spans a model learns from, one for each assistant turn:
    ``turn`` (from 1), ``start`` (from 1) and ``length`` in characters of that rendered
    turn.

    Turns are put in order of ``turn`` (null first), then role and text.  Null roles and
    texts are written as empty, repeated rows are kept as turns, and a null ``conv_id`` is
    one conversation.  An empty table gives an empty result.  Turns are rendered where
    they are read, then joined in blocks of ``TURNS_PER_BLOCK`` turn numbers, so that a
    conversation with very many turns is put together from few long pieces.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    plain = turns.select("conv_id", "turn", role.alias("role"), text.alias("text")).withColumn(
        "rendered", _render(F.col("role"), F.col("text")))
    same = F.coalesce(parse_turns(F.col("rendered")) == F.array(F.struct("role", "text")), F.lit(False))
    body = F.when(same, F.col("text")).otherwise(_mark(F.col("text"), _TEXT_CONTROL))
    written = plain.withColumn("body", body).select(
        "conv_id", F.floor(F.col("turn") / TURNS_PER_BLOCK).alias("block"), F.struct(
            "turn", "role", "text", _render(F.col("role"), F.col("body")).alias("rendered"),
            F.length("body").alias("length")).alias("part"))
    blocks = written.groupBy("conv_id", "block").agg(
        F.sort_array(F.collect_list("part")).alias("parts"))
    joined = blocks.select("conv_id", F.struct(
        "block", F.array_join("parts.rendered", "").alias("formatted"),
        F.transform("parts", lambda p: F.struct(
            (p["role"] == LEARNED_ROLE).alias("learned"),
            (F.length(p["rendered"]) - p["length"] - len(CLOSE)).alias("start"),
            p["length"].alias("length"))).alias("spans")).alias("piece"))
    whole = joined.groupBy("conv_id").agg(F.sort_array(F.collect_list("piece")).alias("pieces"))
    spans = F.transform(F.flatten("pieces.spans"), lambda s, i: F.struct(
        (i + 1).alias("turn"), s["start"].alias("start"), s["length"].alias("length"),
        s["learned"].alias("learned")))
    return whole.select(
        "conv_id", F.array_join("pieces.formatted", "").alias("formatted"),
        F.transform(F.filter(spans, lambda s: s["learned"]), lambda s: F.struct(
            s["turn"].alias("turn"), s["start"].alias("start"),
            s["length"].alias("length"))).alias("loss"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Per formatted conversation: counts and digests of what parsing it recovers."""
    parsed = formatted.select(
        "conv_id", F.length("formatted").cast("long").alias("formatted_chars"),
        parse_turns(F.col("formatted")).alias("turns"),
        F.array_join(learned_text(F.col("formatted"), F.col("loss")), "").alias("learned"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
