"""A plain-Python statement of the decoding rules, used to check the Spark decoder
message by message. Slow and single-threaded on purpose: it is a test oracle."""

import datetime as dt
import json
import re
from decimal import ROUND_HALF_UP, Decimal, InvalidOperation

from logbridge.spec import ITEM_SPEC

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$")


def parse_object(text):
    """The JSON object at the start of ``text`` (trailing text ignored), or None."""
    if text is None or not text.strip():
        return None
    s = text.lstrip()
    if s.startswith("{'") and '"' not in s:
        s = s.replace("'", '"')
    try:
        obj, _ = json.JSONDecoder().raw_decode(s)
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def as_int(v, bits):
    if v is None:
        return None, True
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None, False
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None, False
    if not d.is_finite() or d != d.to_integral_value():
        return None, False
    n = int(d)
    lim = 2 ** (bits - 1)
    return (n, True) if -lim <= n < lim else (None, False)


def as_decimal(v, precision, scale):
    """(value, parsed, fits)"""
    if v is None:
        return None, True, True
    if isinstance(v, bool) or isinstance(v, (dict, list)):
        return None, False, False
    try:
        d = Decimal(str(v).strip())
    except InvalidOperation:
        return None, False, False
    if not d.is_finite():
        return None, False, False
    q = d.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    if abs(q) >= Decimal(10) ** (precision - scale):
        return None, True, False
    return q, True, True


def as_time(v):
    if v is None:
        return None, True
    if not isinstance(v, str) or not ISO.match(v):
        return None, False
    date, _, clock = v.partition("T")
    parts = clock.split(":")
    sec, frac = (parts[2].split(".") + [""])[:2] if len(parts) > 2 else ("0", "")
    try:
        y, m, d = (int(x) for x in date.split("-"))
        return dt.datetime(y, m, d, int(parts[0]), int(parts[1]), int(sec), int((frac + "000000")[:6])), True
    except ValueError:
        return None, False


def decode(value_bytes):
    """Dict with accepted, decodable, violations and typed fields, for one message value."""
    out = {"accepted": False, "decodable": False, "violations": None}
    text = None if value_bytes is None else bytes(value_bytes).decode("utf-8", "replace")
    obj = parse_object(text)
    if obj is None:
        return out
    typed, type_ok, limits = {}, True, []
    for f in ITEM_SPEC.fields:
        raw = obj.get(f.wire)
        if f.kind in ("int", "bigint"):
            v, ok = as_int(raw, 32 if f.kind == "int" else 64)
            type_ok &= ok
        elif f.kind == "timestamp":
            v, ok = as_time(raw)
            type_ok &= ok
        elif f.kind == "decimal":
            v, parsed, fits = as_decimal(raw, f.precision, f.scale)
            type_ok &= parsed
            if not fits and parsed:
                limits.append(f.name)
        else:
            v = as_text(raw)
            if f.kind == "char" and v is not None and len(v) != 1:
                limits.append(f.name)
                v = None
            if f.kind == "text" and v is not None and len(v) > f.max_length:
                limits.append(f.name)
        typed[f.name] = v
    out.update(typed)
    if not type_ok:
        return out
    char_or_decimal = [n for n in limits if ITEM_SPEC.by_name[n].kind in ("char", "decimal")]
    out["decodable"] = not char_or_decimal
    out["accepted"] = not limits
    out["violations"] = sorted(limits)
    return out
