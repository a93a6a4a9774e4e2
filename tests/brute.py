"""Plain-Python statements of the parsing and change-applying rules.

They read the feed tables with pandas and apply the rules message by message
with the standard ``json`` module, independently of the Spark code.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

import pandas as pd

WHOLE = re.compile(r"^-?[0-9]+$")
UUID = re.compile(r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$")
INT_RANGE = (-2**31, 2**31 - 1)
BIGINT_RANGE = (-2**63, 2**63 - 1)
MISSING = object()


def _dup_free(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def loads(text):
    if text is None:
        return MISSING
    try:
        return json.loads(text, object_pairs_hook=_dup_free)
    except (ValueError, RecursionError):
        return MISSING


def get(doc, path):
    node = doc
    for key in path.split("."):
        if not isinstance(node, dict) or key not in node:
            return MISSING
        node = node[key]
    return node


def text_of(v):
    if v is None or v is MISSING:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def whole(v, bounds):
    """(ok, value) for null or a whole number within ``bounds``."""
    if v is None:
        return True, None
    if isinstance(v, bool):
        return False, None
    if isinstance(v, int):
        return bounds[0] <= v <= bounds[1], v
    if isinstance(v, str) and WHOLE.match(v):
        n = int(v)
        return bounds[0] <= n <= bounds[1], n
    return False, None


def epoch(v):
    """Epoch seconds (number or numeric text) to a UTC datetime, or None."""
    if v is None or isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    try:
        d = Decimal(str(v).strip()) if isinstance(v, str) else Decimal(repr(v) if isinstance(v, float) else v)
    except InvalidOperation:
        return None
    if not d.is_finite():
        return None
    micros = int((d * 1_000_000).quantize(Decimal(1), rounding=ROUND_HALF_UP))
    return dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)


CARD_PATHS = [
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


def card_message(value):
    """(row dict, None) for a valid card message, else (None, reason)."""
    doc = loads(value)
    if doc is MISSING:
        return None, "unreadable"
    full = get(doc, "fullDocument")
    row = {}
    for name, path, kind, limit in CARD_PATHS:
        v = get(full, path) if isinstance(full, dict) else MISSING
        if v is MISSING:
            return None, f"missing {path}"
        if kind == "time":
            t = epoch(v)
            if t is None:
                return None, "bad time"
            row[name] = t
        elif kind in ("int", "bigint"):
            ok, n = whole(v, INT_RANGE if kind == "int" else BIGINT_RANGE)
            if not ok:
                return None, f"bad {path}"
            row[name] = n
        else:
            t = text_of(v)
            if t is not None and len(t) > limit:
                return None, f"long {path}"
            row[name] = t
    return row, None


CORE_KEYS = [
    ("id", "id", "uuid", None), ("transaction_type", "transaction_type_enum", "int", None),
    ("account_id", "account_id", "int", None), ("occurrence_id", "occurrence_id", "text", 100),
    ("status", "status", "text", 5), ("transaction_code", "transaction_code", "text", 50),
    ("current_balance", "current_balance", "bigint", None),
    ("transaction_date", "transaction_date", "time", None),
]
UPDATE_KEYS = {"id", "status", "transaction_code", "current_balance"}


def core_message(value):
    """('apply', row) / ('reject', reason) / ('ignore', None)."""
    doc = loads(value)
    if doc is MISSING or not isinstance(doc, dict):
        return "reject", "unreadable"
    op = doc.get("op_type", MISSING)
    if op not in ("I", "U"):
        return "ignore", None
    after = doc.get("after", MISSING)
    row = {"op_type": op}
    for name, key, kind, limit in CORE_KEYS:
        v = after.get(key, MISSING) if isinstance(after, dict) else MISSING
        if v is MISSING:
            if op == "I" or key in UPDATE_KEYS:
                return "reject", f"missing {key}"
            row[name] = None
            continue
        if kind == "uuid":
            if not isinstance(v, str) or not UUID.match(v):
                return "reject", "bad id"
            row[name] = v.lower()
        elif kind in ("int", "bigint"):
            ok, n = whole(v, INT_RANGE if kind == "int" else BIGINT_RANGE)
            if not ok:
                return "reject", f"bad {key}"
            row[name] = n
        elif kind == "text":
            t = text_of(v)
            if t is not None and len(t) > limit:
                return "reject", f"long {key}"
            row[name] = t
        else:
            t = epoch(v)
            if t is None and op == "I":
                return "reject", "bad date"
            row[name] = t
    return "apply", row


def feed_messages(path: str) -> pd.DataFrame:
    return pd.read_parquet(path).drop_duplicates("pos")


def apply_sequentially(changes: list[dict]) -> dict[str, dict]:
    """Apply change rows one by one in position order."""
    state: dict[str, dict] = {}
    for ch in sorted(changes, key=lambda c: c["pos"]):
        if ch["op_type"] == "I":
            state[ch["id"]] = {k: ch[k] for k in ("transaction_type", "account_id", "occurrence_id",
                                                  "status", "transaction_code", "current_balance",
                                                  "transaction_date")}
        elif ch["id"] in state:
            for k in ("status", "transaction_code", "current_balance"):
                state[ch["id"]][k] = ch[k]
    return state


def card_rows_frame(path: str) -> pd.DataFrame:
    """Valid card rows of a feed table with pos and published_at."""
    msgs = feed_messages(path)
    out = []
    for pos, value, published in zip(msgs.pos, msgs.value, msgs.published_at):
        row, _ = card_message(value)
        if row is not None:
            row["pos"] = int(pos)
            row["published_at"] = published.tz_convert("UTC").tz_localize(None).to_pydatetime()
            out.append(row)
    return pd.DataFrame(out)


def change_rows(path: str) -> list[dict]:
    msgs = feed_messages(path)
    out = []
    for pos, value, published in zip(msgs.pos, msgs.value, msgs.published_at):
        kind, row = core_message(value)
        if kind == "apply":
            row["pos"] = int(pos)
            row["published_at"] = published.tz_convert("UTC").tz_localize(None).to_pydatetime()
            out.append(row)
    return out


def history(changes: list[dict]) -> list[dict]:
    """Applied versions per id in position order, with ``valid_to_pos``."""
    state: dict[str, dict] = {}
    versions: dict[str, list[dict]] = {}
    for ch in sorted(changes, key=lambda c: c["pos"]):
        i = ch["id"]
        if ch["op_type"] == "I":
            state[i] = {k: ch[k] for k in ("transaction_type", "account_id", "occurrence_id",
                                           "status", "transaction_code", "current_balance",
                                           "transaction_date")}
        elif i in state:
            for k in ("status", "transaction_code", "current_balance"):
                state[i][k] = ch[k]
        else:
            continue
        versions.setdefault(i, []).append(dict(state[i], id=i, pos=ch["pos"], op_type=ch["op_type"],
                                               published_at=ch["published_at"]))
    out = []
    for vs in versions.values():
        for a, b in zip(vs, vs[1:] + [None]):
            out.append(dict(a, valid_to_pos=None if b is None else b["pos"]))
    return out
