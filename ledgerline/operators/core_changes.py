"""Core-banking change messages: parse and validate inserts and updates.

A change is ``{"op_type": OP, "after": ROW}``.  Only ``I`` (insert, full row)
and ``U`` (update of status, transaction code and balance) are applied; any
other operation, such as ``D`` or an unknown code, is ignored rather than
rejected.  Rows of the feed sharing ``pos`` are copies of one message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_fields as J
from .messages import evaluate_once, one_row_per_position

# (output column, key under "after", kind, limit)
CORE_FIELDS = [
    ("id", "id", "uuid", None),
    ("transaction_type", "transaction_type_enum", "int", None),
    ("account_id", "account_id", "int", None),
    ("occurrence_id", "occurrence_id", "text", 100),
    ("status", "status", "text", 5),
    ("transaction_code", "transaction_code", "text", 50),
    ("current_balance", "current_balance", "bigint", None),
    ("transaction_date", "transaction_date", "time", None),
]
INSERT_KEYS = [name for name, *_ in CORE_FIELDS]
UPDATE_KEYS = ["id", "status", "transaction_code", "current_balance"]
# The three fields an update changes; the others keep their inserted values.
UPDATED_FIELDS = ["status", "transaction_code", "current_balance"]
KEPT_FIELDS = ["transaction_type", "account_id", "occurrence_id", "transaction_date"]
CHANGE_COLUMNS = ["pos", "op_type"] + INSERT_KEYS
APPLIED_OPS = ("I", "U")


def parse_core_messages(changes: DataFrame) -> DataFrame:
    """Every message with ``op_type``, typed row values, ``kind`` and ``reason``.

    ``kind`` is ``apply`` (a valid I or U), ``reject`` or ``ignore``.  Copies
    of one position are collapsed by the outputs below, on the columns they keep.
    """
    parsed = changes.select("pos", "feed", "published_at", "value",
                            J.parse(F.col("value")).alias("_v"))
    row = parsed.select(
        "pos", "feed", "published_at", "value",
        (F.col("_v").isNotNull() & J.is_object(F.col("_v"))).alias("_object"),
        F.try_variant_get(F.col("_v"), "$.op_type", "string").alias("op_type"),
        J.leaves(F.col("_v"), "$.after", [key for _, key, _, _ in CORE_FIELDS]).alias("_after"))
    nodes = row.select(
        "pos", "feed", "published_at", "value", "_object", "op_type",
        F.col("_after").isNotNull().alias("_shaped"),
        *[F.col("_after").getField(key).alias(f"_n_{name}") for name, key, _, _ in CORE_FIELDS])
    texts = nodes.select(
        "pos", "feed", "published_at", "value", "_object", "op_type", "_shaped",
        *[F.col(f"_n_{name}").isNotNull().alias(f"_p_{name}") for name, *_ in CORE_FIELDS],
        *[(J.whole_text if kind in ("int", "bigint") else J.as_text)(F.col(f"_n_{name}"))
          .alias(f"_t_{name}") for name, _, kind, _ in CORE_FIELDS])

    is_insert = F.col("op_type") == F.lit("I")
    key_of = {name: key for name, key, _, _ in CORE_FIELDS}
    rules: list[tuple[Column, str]] = [(F.col("_shaped"), "after is missing or not a JSON object")]
    for name in INSERT_KEYS:
        required = is_insert if name not in UPDATE_KEYS else F.lit(True)
        rules.append((~required | F.col(f"_p_{name}"), f"key after.{key_of[name]} is missing"))
    for name, key, kind, limit in CORE_FIELDS:
        t = F.col(f"_t_{name}")
        if kind == "uuid":
            rules.append((t.isNotNull() & t.rlike(J.UUID_TEXT), f"after.{key} is not UUID text"))
        elif kind in ("int", "bigint"):
            rules.append((J.whole_number_ok(t, kind),
                          f"after.{key} is not a whole number within {kind} range"))
        elif kind == "text":
            rules.append((J.length_ok(t, limit), f"after.{key} is longer than {limit} characters"))
        else:
            rules.append((~is_insert | J.epoch_ok(t),
                          f"after.{key} of an insert is null or no number in the range of times"))

    applied = F.col("op_type").isin(*APPLIED_OPS)
    failure = J.first_failure(rules)
    kind = (F.when(~F.col("_object"), F.lit("reject"))
            .when(~F.coalesce(applied, F.lit(False)), F.lit("ignore"))
            .when(failure.isNotNull(), F.lit("reject"))
            .otherwise(F.lit("apply")))
    reason = F.when(~F.col("_object"), F.lit("value is not a readable JSON object")) \
        .when(F.coalesce(applied, F.lit(False)), failure)

    typed = []
    for name, _, kind_, _ in CORE_FIELDS:
        t = F.col(f"_t_{name}")
        if kind_ == "uuid":
            typed.append(F.lower(t).alias(name))
        elif kind_ in ("int", "bigint"):
            typed.append(J.whole_number(t, kind_).alias(name))
        elif kind_ == "time":
            typed.append(J.epoch_to_timestamp(t).alias(name))
        else:
            typed.append(t.alias(name))
    out = evaluate_once(
        texts.select("pos", "feed", "published_at", "value", "op_type", *typed,
                     kind.alias("kind"), reason.alias("reason")))
    return out


def change_rows(parsed: DataFrame) -> DataFrame:
    """Valid inserts and updates, one per ``pos``."""
    return (parsed.where(F.col("kind") == "apply")
            .select(*CHANGE_COLUMNS)
            .transform(one_row_per_position))


def change_rejects(parsed: DataFrame) -> DataFrame:
    """Unreadable messages and invalid inserts or updates, one per ``pos``."""
    return (parsed.where(F.col("kind") == "reject")
            .select("pos", "value", "reason")
            .transform(one_row_per_position))


def core_change_flatten(changes: DataFrame) -> DataFrame:
    """Typed insert and update rows ready for applying."""
    return change_rows(parse_core_messages(changes))


def core_change_rejects(changes: DataFrame) -> DataFrame:
    """Core messages that are unreadable or are invalid inserts or updates."""
    return change_rejects(parse_core_messages(changes))
