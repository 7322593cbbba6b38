"""Plain-Python readings of the landed pages, catalog and load marks.

These re-derive, record by record with the json module, what the page jobs compute with
Spark; the tests compare the two on the small test tables.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pandas as pd

UTC = dt.timezone.utc
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})$")
CHANGE = "hs_lastmodifieddate"


def load(data_dir: str, table: str) -> pd.DataFrame:
    return pd.read_parquet(os.path.join(data_dir, f"{table}.parquet"))


def naive_utc(ts) -> dt.datetime | None:
    if ts is None or (not isinstance(ts, dt.datetime) and pd.isna(ts)):
        return None
    if isinstance(ts, pd.Timestamp):
        ts = ts.to_pydatetime()
    if ts.tzinfo is not None:
        ts = ts.astimezone(UTC).replace(tzinfo=None)
    return ts


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def parse_iso(text):
    if not isinstance(text, str) or not ISO.match(text):
        return None
    s = text.replace("Z", "+00:00")
    m = re.match(r"^(.*T\d{2}:\d{2}:\d{2})(\.\d+)?(.*)$", s)
    frac = (m.group(2) or "")[:7]
    zone = m.group(3)
    if len(zone) == 5:
        zone = zone[:3] + ":" + zone[3:]
    try:
        return dt.datetime.fromisoformat(m.group(1) + frac + zone).astimezone(UTC).replace(tzinfo=None)
    except ValueError:
        return None


def parse_change(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=v)
    if isinstance(v, str) and v and all("0" <= ch <= "9" for ch in v):
        return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(v))
    return parse_iso(v) if isinstance(v, str) else None


def pages(data_dir: str) -> list[dict]:
    df = load(data_dir, "contact_pages")
    out = []
    for r in df.itertuples(index=False):
        out.append({
            "page_id": int(r.page_id), "landed_at": naive_utc(r.landed_at),
            "request_after": r.request_after, "body": r.body, "json": json.loads(r.body),
        })
    return out


def records(data_dir: str) -> list[dict]:
    out = []
    for p in pages(data_dir):
        results = p["json"].get("results") or []
        for i, rec in enumerate(results):
            props = rec.get("properties") or {}
            out.append({
                "page_id": p["page_id"], "landed_at": p["landed_at"], "record_index": i, "rec": rec,
                "id": as_text(rec.get("id")), "props": props,
                "change_time": parse_change(props.get(CHANGE)),
            })
    return out


def reason(r) -> str | None:
    if "id" not in r["rec"]:
        return "missing id"
    if r["rec"]["id"] is None:
        return "null id"
    if as_text(r["rec"]["id"]).strip() == "":
        return "empty id"
    return None


def current_marks(data_dir: str) -> dict:
    df = load(data_dir, "load_marks")
    best: dict = {}
    for r in df.itertuples(index=False):
        mark = parse_change(r.mark) if isinstance(r.mark, str) else None
        key = (naive_utc(r.saved_at), mark is not None, mark or dt.datetime.min)
        if r.target not in best or key > best[r.target][0]:
            best[r.target] = (key, mark, r.after)
    return {t: v[1] for t, v in best.items()}


def catalog_scan(data_dir: str) -> list[tuple]:
    df = load(data_dir, "contact_properties").sort_values(["fetched_at", "position"])
    out = []
    for fetched, grp in df.groupby("fetched_at", sort=True):
        seen: list[str] = []
        for name in grp["name"]:
            if name not in seen:
                seen.append(name)
        if CHANGE not in seen:
            seen.append(CHANGE)
        out.extend((naive_utc(fetched), i, n) for i, n in enumerate(seen))
    return out


def latest_catalog(data_dir: str) -> list[str]:
    scan = catalog_scan(data_dir)
    latest = max(f for f, _, _ in scan)
    return [n for f, _, n in sorted(scan) if f == latest]


def json_type(v) -> str:
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, int):
        return "integer"
    if isinstance(v, float):
        return "number"
    return "other"
