"""A plain-Python statement of the reply-parsing rules, used to check the Spark operators."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import re

CATEGORIES = {"military_conflict", "sanctions", "security_incidents", "nuclear_diplomacy", "diplomatic_shifts"}
FIELDS = ["event_date", "event_category", "event_summary", "severity", "date_confidence", "actors", "location",
          "description", "source_hint"]


def reply_text(candidates):
    try:
        return candidates[0]["content"]["parts"][0]["text"]
    except (TypeError, IndexError, KeyError):
        return None


def clean(text):
    if text is None:
        return None
    t = text.strip()
    if t.startswith("```"):
        t = t.split("\n", 1)[1] if "\n" in t else ""
        t = t.rstrip()
        if t.endswith("```"):
            t = t[:-3]
        t = t.strip()
    return t.replace("\u2018", "'").replace("\u2019", "'").replace("\u201c", '\\"').replace("\u201d", '\\"')


def parse(text):
    """The member list, or None when the cleaned text is not a JSON array."""
    if text is None or not text.startswith("["):
        return None
    try:
        v = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    return v if isinstance(v, list) else None


def _text(v, quote_strings=False):
    if v is None:
        return None
    if isinstance(v, str):
        return json.dumps(v, ensure_ascii=False) if quote_strings else v
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def members(reply):
    """Parsed rows of one reply (status 200 only), as dicts with ``event_pos``."""
    if reply["http_status"] != 200:
        return []
    items = parse(clean(reply_text(reply["candidates"])))
    out = []
    for pos, m in enumerate(items or []):
        d = m if isinstance(m, dict) else {}
        row = {f: _text(d.get(f), quote_strings=(f == "severity")) for f in FIELDS}
        row.update(reply_id=reply["reply_id"], event_pos=pos, window_start=reply["window_start"],
                   window_end=reply["window_end"], topic=reply["topic"])
        out.append(row)
    return out


def severity_value(text):
    if text is None:
        return None
    try:
        v = json.loads(text)
    except ValueError:
        return None
    if isinstance(v, bool) or not isinstance(v, (int, float)):
        return None
    if v != int(v) or not 1 <= v <= 5:
        return None
    return int(v)


def own_date(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        return None
    try:
        return dt.date.fromisoformat(text)
    except ValueError:
        return None


def validate(row):
    sev = severity_value(row["severity"])
    d = own_date(row["event_date"])
    if row["event_category"] not in CATEGORIES:
        reason = "category"
    elif sev is None:
        reason = "severity"
    elif d is None or not row["window_start"] <= d <= row["window_end"]:
        reason = "date"
    else:
        reason = None
    return reason, sev


def url_hash(row):
    text = (row["event_date"] or "") + "-" + (row["event_summary"] or "")
    return hashlib.md5(text.encode("utf-8")).hexdigest()


def chosen(replies):
    """Per (topic, window): (reply used or None, latest reply, attempts)."""
    groups = {}
    for r in replies:
        groups.setdefault((r["topic"], r["window_start"], r["window_end"]), []).append(r)
    out = {}
    for key, rs in groups.items():
        rs = sorted(rs, key=lambda r: (r["requested_at"], r["reply_id"]))
        usable = [r for r in rs if r["http_status"] == 200 and parse(clean(reply_text(r["candidates"]))) is not None]
        out[key] = (usable[-1] if usable else None, rs[-1], len(rs))
    return out
