"""A plain-Python model of the request-log rules, for brute-force comparison.

It decodes records one at a time with the standard library, independently of
the Spark expressions under test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re
from collections import Counter, defaultdict
from urllib.parse import unquote

import pyarrow.parquet as pq

SLIDE = 600_000
SIZE = 1_800_000

_TIME = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}")
_INT = re.compile(r"\s*([+-]?[0-9]+)\s*")
_SCHEME = re.compile(r"[A-Za-z][A-Za-z0-9+.\-]*:")
_BAD_CHARS = set(' "<>\\^`{|}')


def read_rows(folder: str, name: str) -> list[dict]:
    """A table of a data folder as plain Python rows."""
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


def loads(text):
    """Strict JSON: NaN and Infinity are refused."""
    return json.loads(text, parse_constant=_no_constants)


def json_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def unwrap(value, depth=1):
    """(payload dict, None) or (None, reason)."""
    if value is None:
        return None, "null_value"
    try:
        env = loads(value)
    except ValueError:
        return None, "bad_envelope"
    if not isinstance(env, dict):
        return None, "bad_envelope"
    reasons = ["bad_inner_envelope", "bad_payload"] if depth == 2 else ["bad_payload"]
    content = env.get("jsonContent")
    for reason in reasons:
        if isinstance(content, str):
            try:
                content = loads(content)
            except ValueError:
                return None, reason
        if not isinstance(content, dict):
            return None, reason
        if reason == "bad_inner_envelope":
            content = content.get("jsonContent")
    return content, None


def event_time_ms(text):
    if text is None or not _TIME.fullmatch(text):
        return None
    y, mo, d, h, mi, s = (int(x) for x in re.split("[- :]", text))
    try:
        t = dt.datetime(y, mo, d, h, mi, s, tzinfo=dt.timezone.utc)
    except ValueError:
        return None
    return int(t.timestamp()) * 1000


def user_id(text):
    if text is None:
        return None
    m = _INT.fullmatch(text)
    if not m:
        return None
    v = int(m.group(1))
    return v if -(2**63) <= v < 2**63 else None


def raw_path(url):
    """Raw path of a URI reference (java.net.URI rules); None if no path or invalid."""
    if url is None:
        return None
    if any(c in _BAD_CHARS or ord(c) < 0x20 or ord(c) == 0x7F for c in url):
        return None
    for m in re.finditer("%", url):
        if not re.fullmatch("[0-9A-Fa-f]{2}", url[m.start() + 1 : m.start() + 3]):
            return None
    rest = url.split("#", 1)[0]
    scheme = _SCHEME.match(rest)
    if scheme:
        rest = rest[scheme.end() :]
        if not rest.startswith("/"):
            return None
    elif ":" in rest.split("/", 1)[0] and not rest.startswith("/"):
        return None
    rest = rest.split("?", 1)[0]
    if rest.startswith("//"):
        after = rest[2:]
        cut = after.find("/")
        authority = after if cut < 0 else after[:cut]
        if "[" in authority or "]" in authority:
            if not re.fullmatch(r"(.*@)?\[[0-9A-Fa-f:.]+\](:[0-9]*)?", authority):
                return None
        rest = "" if cut < 0 else after[cut:]
    return rest


def url_action(url):
    path = raw_path(url)
    if path is None:
        return None
    decoded = unquote(path, encoding="utf-8", errors="replace")
    if decoded == "":
        return ""
    parts = [p for p in decoded.split("/") if p]
    return parts[-1] if parts else None


def decode(value, depth=1):
    """dict with reason and parsed fields."""
    payload, reason = unwrap(value, depth)
    out = {"reason": reason}
    if payload is None:
        return out
    out.update(
        time=json_text(payload.get("time")),
        request_url=json_text(payload.get("requestUrl")),
        user_id_text=json_text(payload.get("userId")),
        exchange_pattern=json_text(payload.get("exchangePattern")),
        cost_ms=user_id(json_text(payload.get("costMs"))),
    )
    out["event_time_ms"] = event_time_ms(out["time"])
    out["action"] = url_action(out["request_url"])
    out["user_id"] = user_id(out["user_id_text"])
    for field, why in (("event_time_ms", "bad_time"), ("action", "bad_action"), ("user_id", "bad_user_id")):
        if out[field] is None:
            out["reason"] = why
            break
    return out


def distinct_records(rows):
    seen = {}
    for r in rows:
        seen.setdefault((r["topic"], r["kafka_partition"], r["kafka_offset"]), r)
    return list(seen.values())


def is_request(pattern):
    return pattern is not None and pattern.lower() == "request"


def requests(rows, depth=1):
    out = []
    for r in distinct_records(rows):
        d = decode(r["value"], depth)
        if d["reason"] is None and is_request(d["exchange_pattern"]):
            d.update(kafka_partition=r["kafka_partition"], kafka_offset=r["kafka_offset"],
                     kafka_timestamp=r["kafka_timestamp"])
            out.append(d)
    return out


def window_ends(ms, size=SIZE, slide=SLIDE):
    first = ms - ms % slide + slide
    return [first + k * slide for k in range(size // slide)]


def sliding_counts(reqs, key="action", size=SIZE, slide=SLIDE):
    c = Counter()
    for r in reqs:
        for e in window_ends(r["event_time_ms"], size, slide):
            c[(e, r[key])] += 1
    return c


def top_n(counts, n=3):
    by_window = defaultdict(list)
    for (e, k), v in counts.items():
        by_window[e].append((k, v))
    out = {}
    for e, items in by_window.items():
        items.sort(key=lambda kv: (-kv[1], kv[0].encode("utf-8") if isinstance(kv[0], str) else kv[0]))
        for i, (k, v) in enumerate(items[:n]):
            out[(e, k)] = (v, i + 1)
    return out
