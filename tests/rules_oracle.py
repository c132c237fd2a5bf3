"""Plain-Python statement of the message rules, used as a brute-force oracle in tests.

It parses one message at a time, so it is only for checking the Spark jobs on
small inputs; the library itself never calls it.
"""

from __future__ import annotations

import json
from decimal import Decimal

_WS = " \t\n\r"


class _Obj(list):
    """Ordered object: first position of a key, last value (list of pairs)."""


def _pairs(pairs):
    out = _Obj()
    index = {}
    for k, v in pairs:
        if k in index:
            out[index[k]] = (k, v)
        else:
            index[k] = len(out)
            out.append((k, v))
    return out


def _reject_constant(name):
    raise ValueError(name)


class _Num:
    """A JSON number with the text it was written as."""

    def __init__(self, text):
        self.text = text

    @property
    def is_integer(self):
        return not any(c in self.text for c in ".eE")


_decoder = json.JSONDecoder(
    object_pairs_hook=_pairs,
    parse_constant=_reject_constant,
    parse_int=_Num,
    parse_float=_Num,
)


def loads_first(text):
    """Parse the first JSON value of ``text``; trailing text is ignored.

    Returns (ok, value). ``ok`` is False for text that does not start with
    one strict JSON value.
    """
    if text is None:
        return False, None
    i = 0
    while i < len(text) and text[i] in _WS:
        i += 1
    try:
        value, _ = _decoder.raw_decode(text, i)
    except (ValueError, RecursionError):
        return False, None
    return True, value


def java_double(x: float) -> str:
    """Shortest text that reads back as the same double, written the Java way."""
    if x == 0:
        return "-0.0" if str(x).startswith("-") else "0.0"
    sign = "-" if x < 0 else ""
    d = Decimal(repr(abs(x)))
    t = d.as_tuple()
    digits = "".join(map(str, t.digits)).rstrip("0") or "0"
    exp10 = t.exponent + len(t.digits) - 1  # exponent of the first digit
    if 1e-3 <= abs(x) < 1e7:
        s = format(d, "f")
        if "." not in s:
            s += ".0"
        ip, fp = s.split(".")
        fp = fp.rstrip("0") or "0"
        return sign + ip + "." + fp
    mant = digits[0] + "." + (digits[1:] or "0")
    return f"{sign}{mant}E{exp10}"


def _escape(s: str) -> str:
    out = ['"']
    for ch in s:
        o = ord(ch)
        if ch == '"':
            out.append('\\"')
        elif ch == "\\":
            out.append("\\\\")
        elif o < 0x20:
            short = {8: "\\b", 9: "\\t", 10: "\\n", 12: "\\f", 13: "\\r"}.get(o)
            out.append(short or "\\u%04X" % o)
        else:
            out.append(ch)
    out.append('"')
    return "".join(out)


def render(v) -> str:
    """JSON text of a parsed value: compact, order kept, numbers Java-style."""
    if v is None:
        return "null"
    if v is True:
        return "true"
    if v is False:
        return "false"
    if isinstance(v, _Num):
        if v.is_integer:
            return str(int(v.text))
        return java_double(float(v.text))
    if isinstance(v, str):
        return _escape(v)
    if isinstance(v, _Obj):
        return "{" + ",".join(_escape(k) + ":" + render(x) for k, x in v) + "}"
    if isinstance(v, list):
        return "[" + ",".join(render(x) for x in v) + "]"
    raise TypeError(type(v))


def get(obj, key):
    """(present, value) of a key in a parsed object."""
    for k, v in obj:
        if k == key:
            return True, v
    return False, None


def code_text(v) -> str:
    if isinstance(v, str):
        return v
    if isinstance(v, (_Obj, list)):
        return ""
    return render(v)


def elements(component):
    if isinstance(component, _Obj):
        return [v for _, v in component]
    if isinstance(component, list) and not isinstance(component, _Obj):
        return list(component)
    return None


CHANNELS = ("fhr1", "fhr2", "fhr3")


def validate(text):
    """Error code of a message text, or None when accepted."""
    ok, msg = loads_first(text)
    if not ok or text == "":
        return "malformed_json"
    if not isinstance(msg, _Obj):
        return "not_an_object"
    has_comp, comp = get(msg, "component")
    if not has_comp:
        return "missing_component"
    elems = elements(comp)
    if elems is not None:
        for e in elems:
            if not isinstance(e, _Obj) or not get(e, "code")[0]:
                return "missing_code"
        for e in elems:
            if code_text(get(e, "code")[1]) in CHANNELS and not get(e, "hr")[0]:
                return "missing_hr"
        for e in elems:
            if code_text(get(e, "code")[1]) == "utrine" and not get(e, "value")[0]:
                return "missing_value"
    if not get(msg, "kafka_start_time")[0]:
        return "missing_start_time"
    return None


def parse(text):
    """(start_time, components) of an accepted message, as JSON text."""
    _, msg = loads_first(text)
    start = render(get(msg, "kafka_start_time")[1])
    elems = elements(get(msg, "component")[1])
    if elems is None:
        return start, None
    comps = []
    for e in elems:
        has_hr, hr = get(e, "hr")
        has_v, val = get(e, "value")
        comps.append(
            (
                code_text(get(e, "code")[1]),
                render(hr) if has_hr else None,
                render(val) if has_v else None,
            )
        )
    return start, comps


def pairs(text, channels=CHANNELS, shared="utrine"):
    """Channel pairs (channel, hr, uterine, start_time) of an accepted message."""
    start, comps = parse(text)
    if not comps:
        return []
    uterine = None
    for code, _, value in comps:
        if code == shared:
            uterine = value
    out = []
    for ch in channels:
        hr = None
        for code, h, _ in comps:
            if code == ch:
                hr = h
        if hr is not None and uterine is not None:
            out.append((ch, hr, uterine, start))
    return out


def reply_accepted(status, body) -> bool:
    if status is None or not (200 <= status <= 299):
        return False
    ok, obj = loads_first(body)
    return ok and body != "" and isinstance(obj, _Obj)


def failure_reason(status, body):
    if status is None:
        return "no_answer"
    if not (200 <= status <= 299):
        return "http_error"
    if not reply_accepted(status, body):
        return "not_an_object"
    return None


def stamp(body, key, millis) -> str:
    """The answer with ``key`` set to ``millis``: replaced in place, else appended."""
    _, obj = loads_first(body)
    out = _Obj(obj)
    for i, (k, _) in enumerate(out):
        if k == key:
            out[i] = (k, None if millis is None else _Num(str(millis)))
            break
    else:
        out.append((key, None if millis is None else _Num(str(millis))))
    return render(out)
