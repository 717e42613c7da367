"""Plain-Python restatements of the rules, used only to check the Spark jobs."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

JS_WS = "\t\n\x0b\x0c\r \u00a0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200b)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"
PERMANENT = {"SCHEMA_VALIDATION_FAILED", "INVALID_DATE_OF_BIRTH", "NAME_UNSPLITTABLE", "GEOCODE_REJECTED"}


def js_trim(s):
    return s.strip(JS_WS)


def _reject_constants(x):
    raise ValueError(x)


def parse(body):
    """The JSON value of a body, or raises; repeated keys keep the last value."""
    if len(body.encode("utf-8")) > 1_048_576:
        raise OverflowError
    return json.loads(body, parse_constant=_reject_constants)


def door(body):
    if len(body.encode("utf-8")) > 1_048_576:
        return "OVERSIZE", None
    try:
        v = parse(body)
    except Exception:
        return "MALFORMED", None
    kind = {dict: "object", list: "array", str: "string", bool: "boolean", type(None): "null"}.get(type(v), "number")
    return ("ACCEPTED" if kind == "object" else "NOT_OBJECT"), kind


def _numbers_as_doubles(v):
    if isinstance(v, bool) or v is None or isinstance(v, str):
        return v
    if isinstance(v, (int, float)):
        f = float(v)
        return 0.0 if f == 0 else f
    if isinstance(v, list):
        return [_numbers_as_doubles(x) for x in v]
    return {k: _numbers_as_doubles(x) for k, x in v.items()}


def canonical(v):
    return json.dumps(_numbers_as_doubles(v), sort_keys=True, separators=(",", ":"), ensure_ascii=False)


def session_key(v):
    s = v.get("session_id")
    if isinstance(s, str) and js_trim(s):
        return js_trim(s)
    return None


EMAIL = re.compile(r"^(?!\.)(?!.*\.\.)[A-Za-z0-9_'+.-]*[A-Za-z0-9_+-]@([A-Za-z0-9][A-Za-z0-9-]*\.)+[A-Za-z]{2,}\Z")
CONTRACT = [("session_id", "req"), ("application_reference", "req"), ("name", "req"), ("email", "email"),
            ("gender", "enum"), ("date_of_birth", "req"), ("phone_number", "opt"), ("mobile_number", "req"),
            ("address", [("address_line_1", "req"), ("address_line_2", "req"), ("address_line_3", "opt"),
                         ("postcode", "req"), ("country", "req")])]
_MISSING = object()


def issues(v, contract=CONTRACT, prefix=""):
    out = []
    for name, rule in contract:
        x = v.get(name, _MISSING) if isinstance(v, dict) else _MISSING
        path = prefix + name
        if isinstance(rule, list):
            if not isinstance(x, dict):
                out.append((path, "invalid_type"))
            else:
                out.extend(issues(x, rule, path + "."))
        elif rule == "req":
            if not isinstance(x, str):
                out.append((path, "invalid_type"))
            elif js_trim(x) == "":
                out.append((path, "too_small"))
        elif rule == "email":
            if not isinstance(x, str):
                out.append((path, "invalid_type"))
            elif not EMAIL.search(x):
                out.append((path, "invalid_format"))
        elif rule == "enum":
            if x not in ("male", "female", "other") or not isinstance(x, str):
                out.append((path, "invalid_value"))
        elif rule == "opt":
            if x is not _MISSING and not isinstance(x, str):
                out.append((path, "invalid_type"))
    return out


def fold_form(rows, max_attempts=5):
    """rows: (attempt_id, kind, error_code, ts, claimed_at) in attempt_id order.
    Returns per-row (status_after, attempts_after, error_after, counted) and final."""
    status, attempts, err, claim = "PENDING", 0, None, None
    out = []
    for aid, kind, code, ts, claimed_at in rows:
        counted = None
        if status == "READY":
            counted = True if kind == "SUCCESS" else (False if kind in ("FAILURE", "RECLAIM") else None)
        elif kind == "CLAIM":
            status, claim = "PROCESSING", ts
        elif kind == "SUCCESS":
            status, err, counted = "READY", None, True
        elif kind in ("FAILURE", "RECLAIM"):
            counted = status == "PROCESSING" and claimed_at is not None and claimed_at == claim
            if counted:
                attempts += 1
                err = "WORKER_CRASHED" if kind == "RECLAIM" else code
                if err in PERMANENT:
                    status = "FAILED_VALIDATION"
                elif attempts >= max_attempts:
                    status = "DEAD_LETTER"
                else:
                    status = "PENDING"
        elif kind == "RETRY":
            status, attempts = "PENDING", 0
        out.append((aid, status, attempts, err, counted))
    return out, (status, attempts, err, claim)


def fold_email(rows, max_attempts=5):
    """rows: (send_id, kind, ts, error) in send_id order."""
    status, attempts, last_error, sent_at = "PENDING", 0, None, None
    for _, kind, ts, error in rows:
        if status == "SENT":
            continue
        if kind == "CLAIM":
            attempts += 1
        elif kind == "SENT":
            status, sent_at, last_error = "SENT", ts, None
        elif kind == "FAILED":
            status = "DEAD_LETTER" if attempts >= max_attempts else "PENDING"
            last_error = error
        elif kind == "REVIVE" and status == "DEAD_LETTER":
            status, attempts = "PENDING", 0
    return status, attempts, last_error, sent_at


def utc(ts):
    return ts.astimezone(dt.timezone.utc) if ts.tzinfo else ts.replace(tzinfo=dt.timezone.utc)


def isclose(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b))
