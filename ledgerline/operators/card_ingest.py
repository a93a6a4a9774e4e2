"""Card messages: parse, validate and flatten into warehouse card rows.

A card message is ``{"fullDocument": {"create_at": ..., "RequestBody": {...},
"ResponseBody": {...}}, ...}``.  Every key path below must be present with exact
case (JSON null is allowed, a missing key is not); extra keys are ignored.
Numbers may arrive as JSON integers or as digit text.  Text is copied
unchanged.  Each message position gets a stable name-based id, so a message
processed twice keeps its id and two positions with the same payload stay two
rows.

Rows of the feed that share ``pos`` are copies of one message and collapse to
one row (see :mod:`.messages`).  Valid and rejected messages together account for every position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..functions.ids import name_uuid
from ..functions.timeutil import shift_to_zone
from .messages import evaluate_once, one_row_per_position

# (warehouse column, path under fullDocument, kind, limit).  kind is "time",
# "int", "bigint" or "text"; limit is the maximum length of text values.
CARD_FIELDS = [
    ("transaction_time", "create_at", "time", None),
    ("request_code", "RequestBody.request_code", "int", None),
    ("card_no", "RequestBody.note.pan", "text", 80),
    ("account_number", "RequestBody.accountNumber", "text", 80),
    ("terminal_id", "RequestBody.note.terminal", "text", 80),
    ("terminal_type", "RequestBody.note.terminalType", "int", None),
    ("reference_id", "RequestBody.note.reference_id", "text", 50),
    ("amount", "RequestBody.transactionAmount", "bigint", None),
    ("occurrence_id", "RequestBody.occurrenceId", "text", 100),
    ("response_code", "ResponseBody.ResponseCode", "text", 10),
    ("credit_name", "ResponseBody.toCardHolderName", "text", 50),
    ("debit_name", "ResponseBody.fromCardHolderName", "text", 50),
    ("account_id", "ResponseBody.accountId", "int", None),
]

CARD_ROW_COLUMNS = ["id"] + [name for name, *_ in CARD_FIELDS]
CARD_ID_NAMESPACE = "card"


def _typed(kind: str, text: Column) -> Column:
    if kind == "time":
        return J.epoch_to_timestamp(text)
    if kind in ("int", "bigint"):
        return J.whole_number(text, kind)
    return text


def _nested(struct: Column, path: str) -> Column:
    col = struct
    for part in path.split("."):
        col = col.getField(part)
    return col


def parse_card_messages(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Delivered messages with typed card columns and a rejection ``reason``.

    ``reason`` is null for valid messages.  Input columns ``pos``, ``feed``,
    ``published_at`` and ``value`` are kept.  Copies are not collapsed here:
    the batch outputs below collapse them on the columns they keep, and a
    stream drops redeliveries before parsing.
    """
    parsed = events.select("pos", "feed", "published_at", "value",
                           J.parse(F.col("value")).alias("_v"))
    paths = [path for _, path, _, _ in CARD_FIELDS]
    doc = parsed.select(
        "pos", "feed", "published_at", "value",
        F.col("_v").isNotNull().alias("_readable"),
        J.node(F.col("_v"), "$.fullDocument").isNotNull().alias("_has_doc"),
        J.leaves(F.col("_v"), "$.fullDocument", paths).alias("_doc"))
    nodes = doc.select(
        "pos", "feed", "published_at", "value", "_readable", "_has_doc",
        F.col("_doc").isNotNull().alias("_shaped"),
        *[_nested(F.col("_doc"), path).alias(f"_n_{name}") for name, path, _, _ in CARD_FIELDS])
    texts = nodes.select(
        "pos", "feed", "published_at", "value", "_readable", "_has_doc", "_shaped",
        *[F.col(f"_n_{name}").isNotNull().alias(f"_p_{name}") for name, *_ in CARD_FIELDS],
        *[(J.whole_text if kind in ("int", "bigint") else J.as_text)(F.col(f"_n_{name}"))
          .alias(f"_t_{name}") for name, _, kind, _ in CARD_FIELDS])

    rules: list[tuple[Column, str]] = [
        (F.col("_readable"), "value is not readable JSON"),
        (F.col("_has_doc"), "fullDocument is missing"),
        (F.col("_shaped"), "fullDocument or a section of it is not a JSON object"),
    ]
    rules += [(F.col(f"_p_{name}"), f"key fullDocument.{path} is missing")
              for name, path, _, _ in CARD_FIELDS]
    for name, path, kind, limit in CARD_FIELDS:
        t = F.col(f"_t_{name}")
        if kind == "time":
            rules.append((t.isNotNull(), f"{path} is null"))
            rules.append((J.epoch_ok(t), f"{path} is not a number in the range of times"))
        elif kind in ("int", "bigint"):
            rules.append((J.whole_number_ok(t, kind),
                          f"{path} is not a whole number within {kind} range"))
        else:
            rules.append((J.length_ok(t, limit), f"{path} is longer than {limit} characters"))

    utc = J.epoch_to_timestamp(F.col("_t_transaction_time"))
    local = utc if zone.upper() == "UTC" else shift_to_zone(utc, zone)
    typed = []
    for name, _, kind, _ in CARD_FIELDS:
        col = local if name == "transaction_time" else _typed(kind, F.col(f"_t_{name}"))
        typed.append(col.alias(name))
    out = evaluate_once(texts.select(
        "pos", "feed", "published_at", "value",
        name_uuid(CARD_ID_NAMESPACE, F.col("pos")).alias("id"),
        *typed,
        utc.alias("utc_time"),
        J.first_failure(rules).alias("reason")))
    return out


def card_rows(parsed: DataFrame, columns: Sequence[str] = CARD_ROW_COLUMNS) -> DataFrame:
    """Valid messages as warehouse card rows keyed by ``pos``, copies collapsed.

    ``columns`` names the card columns wanted; only these are shuffled.
    """
    return (parsed.where(F.col("reason").isNull())
            .select("pos", *columns)
            .transform(one_row_per_position))


def card_rejects(parsed: DataFrame) -> DataFrame:
    """Refused messages with their feed, text and reason, one row per ``pos``."""
    return (parsed.where(F.col("reason").isNotNull())
            .select("pos", "feed", "value", "reason")
            .transform(one_row_per_position))


def card_flatten(events: DataFrame, zone: str = "UTC",
                 columns: Sequence[str] = CARD_ROW_COLUMNS) -> DataFrame:
    """Typed card rows of every valid message: ``pos`` plus the warehouse columns."""
    return card_rows(parse_card_messages(events, zone), columns)


def card_event_rejects(events: DataFrame) -> DataFrame:
    """Messages ``card_flatten`` refuses, with the first failed rule."""
    return card_rejects(parse_card_messages(events))


def card_local_time(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Valid card events with their UTC instant and the zone-shifted time.

    ``transaction_time`` is the instant plus the zone's offset at that instant;
    ``offset_seconds`` is the difference.
    """
    parsed = parse_card_messages(events, zone)
    return (parsed.where(F.col("reason").isNull())
            .select("pos", "utc_time", "transaction_time")
            .transform(one_row_per_position)
            .withColumn("offset_seconds",
                        ((F.unix_micros("transaction_time") - F.unix_micros("utc_time"))
                         / F.lit(1_000_000)).cast("int")))
