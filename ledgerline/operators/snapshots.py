"""Stream-state snapshot pages: ``{"all": [element, ...]}`` documents.

All pages of one state (``card`` or ``core``) together form that state's
snapshot.  Rows sharing ``page_id`` are copies of one fetched page.  A page
that is not a JSON object holding an array ``all`` (an error page, say) is
skipped and reported.  Elements are typed to the warehouse tables; elements
failing the warehouse types are quarantined with their page and position.
Core elements written after an update hold some values as one-element lists,
which are unwrapped first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json_fields as J
from ..sources.tables import CARD_COLUMNS, CORE_COLUMNS
from .messages import evaluate_once, one_row_per_position

# (column, kind, limit) of a card element; id and transaction_time are required.
CARD_ELEMENT = [
    ("id", "uuid", None), ("transaction_time", "time", None), ("request_code", "int", None),
    ("card_no", "text", 80), ("account_number", "text", 80), ("terminal_id", "text", 80),
    ("terminal_type", "int", None), ("reference_id", "text", 50), ("amount", "bigint", None),
    ("occurrence_id", "text", 100), ("response_code", "text", 10), ("credit_name", "text", 50),
    ("debit_name", "text", 50), ("account_id", "int", None),
]
# (column, kind, limit) of a core element; id and transaction_date are required.
CORE_ELEMENT = [
    ("id", "uuid", None), ("transaction_type", "int", None), ("account_id", "int", None),
    ("occurrence_id", "text", 100), ("status", "text", 5), ("transaction_code", "text", 50),
    ("current_balance", "bigint", None), ("transaction_date", "time", None),
]


def snapshot_elements(pages: DataFrame, state: str) -> DataFrame:
    """Elements of readable pages of ``state`` as ``(page_id, element_index, element)``,
    plus unreadable pages with a null element.  Column ``readable`` tells which.
    """
    one = one_row_per_position(
        pages.where(F.col("state") == state).select("page_id", "state", "body"))
    parsed = one.select("page_id", "state",
                        F.try_variant_get(J.parse(F.col("body")), "$.all", "array<variant>")
                        .alias("_all"))
    unreadable = parsed.where(F.col("_all").isNull()).select(
        "page_id", "state", F.lit(False).alias("readable"),
        F.lit(None).cast("int").alias("element_index"),
        F.lit(None).cast("variant").alias("element"))
    elements = parsed.where(F.col("_all").isNotNull()).select(
        "page_id", "state", F.lit(True).alias("readable"),
        F.posexplode("_all").alias("element_index", "element"))
    return elements.unionByName(unreadable)


def _unwrap(node: Column) -> Column:
    """A one-element list becomes its element; anything else is kept."""
    arr = F.try_variant_get(node, "$", "array<variant>")
    return F.when(F.size(arr) == 1, arr[0]).otherwise(node)


def type_elements(elements: DataFrame, spec, unwrap_lists: bool) -> DataFrame:
    """Typed warehouse columns and a rejection ``reason`` for each element."""
    base = elements.where(F.col("readable")).select(
        "page_id", "state", "element_index",
        J.leaves(F.col("element"), "$", [name for name, _, _ in spec]).alias("_el"))
    nodes = base.select(
        "page_id", "state", "element_index",
        *[(_unwrap(F.col("_el").getField(name)) if unwrap_lists
           else F.col("_el").getField(name)).alias(f"_n_{name}")
          for name, _, _ in spec])
    texts = nodes.select(
        "page_id", "state", "element_index",
        F.try_variant_get(F.col("_n_id"), "$", "string").alias("_id_string"),
        F.when(F.col("_n_id").isNotNull() & (F.schema_of_variant(F.col("_n_id")) == "STRING"),
               J.as_text(F.col("_n_id"))).alias("_id_json_string"),
        *[(J.whole_text if kind in ("int", "bigint") else J.as_text)(F.col(f"_n_{name}"))
          .alias(f"_t_{name}") for name, kind, _ in spec])
    rules: list[tuple[Column, str]] = []
    typed: list[Column] = []
    for name, kind, limit in spec:
        t = F.col(f"_t_{name}")
        if kind == "uuid":
            rules.append((F.col("_id_json_string").rlike(J.UUID_TEXT),
                          f"{name} is absent, null or not UUID text"))
            typed.append(F.lower(F.col("_id_json_string")).alias(name))
        elif kind == "time":
            rules.append((J.epoch_ok(t), f"{name} is absent, null or no number in the range of times"))
            typed.append(J.epoch_to_timestamp(t).alias(name))
        elif kind in ("int", "bigint"):
            rules.append((J.whole_number_ok(t, kind),
                          f"{name} is not a whole number within {kind} range"))
            typed.append(J.whole_number(t, kind).alias(name))
        else:
            rules.append((J.length_ok(t, limit), f"{name} is longer than {limit} characters"))
            typed.append(t.alias(name))
    return evaluate_once(texts.select("page_id", "state", "element_index",
                                      F.col("_id_json_string").alias("element_id"),
                                      *typed, J.first_failure(rules).alias("reason")),
                         keep="page_id")


SPECS = {"card": (CARD_ELEMENT, False, CARD_COLUMNS), "core": (CORE_ELEMENT, True, CORE_COLUMNS)}


def typed_state(pages: DataFrame, state: str) -> DataFrame:
    """Every element (and unreadable page) of ``state`` with typed columns and ``reason``.

    Unreadable pages appear once each with a null ``element_index``.
    """
    spec, unwrap, _ = SPECS[state]
    elements = snapshot_elements(pages, state)
    typed = type_elements(elements, spec, unwrap_lists=unwrap)
    bad_pages = elements.where(~F.col("readable")).select(
        "page_id", "state", "element_index", F.lit(None).cast("string").alias("element_id"),
        F.lit("page is not a JSON object holding an array 'all'").alias("reason"))
    return typed.unionByName(bad_pages, allowMissingColumns=True)


def valid_rows(typed: DataFrame, state: str) -> DataFrame:
    """Warehouse rows of the valid elements (elements are not de-duplicated)."""
    return typed.where(F.col("reason").isNull()).select(*SPECS[state][2])


def rejects(typed: DataFrame) -> DataFrame:
    """Unreadable pages and invalid elements with where they came from."""
    return typed.where(F.col("reason").isNotNull()).select(
        "page_id", "state", "element_index", F.col("element_id").alias("id"), "reason")


def card_snapshot_rows(pages: DataFrame) -> DataFrame:
    """Valid card elements as warehouse card rows (elements are not de-duplicated)."""
    return valid_rows(typed_state(pages, "card"), "card")


def core_snapshot_rows(pages: DataFrame) -> DataFrame:
    """Valid core elements as warehouse core rows (repeated ids stay separate)."""
    return valid_rows(typed_state(pages, "core"), "core")


def snapshot_rejects(pages: DataFrame) -> DataFrame:
    """Unreadable pages and elements failing the warehouse types, for both states."""
    return rejects(typed_state(pages, "card")).unionByName(rejects(typed_state(pages, "core")))
