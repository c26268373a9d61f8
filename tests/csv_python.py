"""A plain-Python parse of CSV export lines, used to check the Spark parser row by row."""

from __future__ import annotations

import csv
import math
import re
from datetime import date

DAY = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$")
WHOLE = re.compile(r"^-?[0-9]+(\.0+)?$")


def _day(v):
    if v is None or not DAY.match(v):
        return None
    try:
        return date(int(v[:4]), int(v[5:7]), int(v[8:10]))
    except ValueError:
        return None


def _int(v):
    if v is None or not WHOLE.match(v):
        return None
    n = int(v.split(".")[0])
    return n if -(2**63) <= n < 2**63 else None


def _float(v):
    if v is None:
        return None
    try:
        x = float(v)
    except ValueError:
        return None
    return None if math.isnan(x) else x


def parse(rows):
    """rows: (file_name, line_no, line). Returns (parsed rows, malformed keys)."""
    files = {}
    for f, n, line in rows:
        files.setdefault(f, []).append((n, line))
    out, bad = [], []
    for f, items in files.items():
        items.sort()
        clean = [(n, line.removeprefix("\ufeff").removesuffix("\r")) for n, line in items]
        header_text = next(t for n, t in clean if n == 1)
        header = [h.strip().lower() for h in header_text.split(",")]
        for n, text in clean:
            if n == 1 or text == "" or text.lower() == header_text.lower():
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                bad.append((f, n))
                continue
            rec = {h: (v if v != "" else None) for h, v in zip(header, fields)}
            out.append(
                (
                    f,
                    n,
                    _int(rec.get("order_id")),
                    _int(rec.get("user_id")),
                    _day(rec.get("order_date")),
                    rec.get("sku_id"),
                    _int(rec.get("quantity")),
                    _float(rec.get("placed_gmv")),
                    rec.get("warehouse_name"),
                )
            )
    return out, bad
