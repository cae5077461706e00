"""The cleaning rules restated in plain Python, row by row, for tests."""

from __future__ import annotations

import datetime
import math
import re

NULL_TOKENS = {"", "N/A", "NA", "NULL", "null", "NaN", "nan", "None", "n/a", "#N/A"}
PLAIN = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?)?$")


def token_null(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return None if v in NULL_TOKENS else v


def clean(v, default="Unknown"):
    v = token_null(v)
    if v is None:
        return default
    s = re.sub(r"\s+", " ", v).strip()
    return s.title() if s else default


def number(v):
    v = token_null(v)
    if v is None:
        return None
    s = v.strip()
    if not PLAIN.match(s):
        return None
    f = float(s)
    return f if math.isfinite(f) else None


def drop_date(batch_id):
    return datetime.datetime.strptime(str(batch_id), "%Y%m%d").date()


def iso_date(v):
    v = token_null(v)
    if v is None:
        return None
    s = v.strip()
    if ISO.match(s):
        try:
            return datetime.date.fromisoformat(s[:10])
        except ValueError:
            return None
    return None


def url_missing(u):
    u = token_null(u)
    return u is None or u.strip() == ""


def failed_batches(raw):
    return {r["batch_id"] for r in raw if url_missing(r["source_url"])}


def clean_rows(raw, validate=True):
    bad = failed_batches(raw) if validate else set()
    out = []
    for r in raw:
        if r["batch_id"] in bad:
            continue
        p, a = number(r["price_egp"]), number(r["area_sqm"])
        if p is None or not p > 0:
            continue
        if a is not None and not a > 0:
            continue
        d = iso_date(r["listing_date"]) or drop_date(r["batch_id"])
        out.append(
            dict(
                ingest_seq=r["ingest_seq"], batch_id=r["batch_id"],
                source_listing_id=token_null(r["listing_id"]),
                title=clean(r["title"], "Untitled Listing"), city=clean(r["city"]),
                district=clean(r["district"]), property_type=clean(r["property_type"]),
                price_egp=p, area_sqm=a, bedrooms=number(r["bedrooms"]),
                bathrooms=number(r["bathrooms"]), listing_date=d,
                source_url=token_null(r["source_url"]).strip(),
            )
        )
    return out


def latest(rows, key):
    best = {}
    for r in rows:
        k = key(r)
        o = (r["listing_date"], r["source_url"], r["ingest_seq"])
        if k not in best or o > best[k][0]:
            best[k] = (o, r)
    return [v[1] for v in best.values()]
