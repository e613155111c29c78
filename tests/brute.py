"""Plain-Python statements of the file and document readers, for comparison.

They read collected rows with the standard csv and json modules, one row at a
time, and share no code with the library.
"""

from __future__ import annotations

import csv
import json
import math
import re

HEADERS = {"基金/股票名称": "name", "盘价 (元)": "price", "七天内交易次数": "trades_7d",
           "涨跌百分比 (%)": "change_pct", "涨跌金额 (元)": "change_amount"}
FLOAT_MAX = 3.4028234663852886e38


def _float(s):
    if s is None:
        return None
    t = s.strip(" ")
    if t == "NaN":
        return math.nan
    if not re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", t):
        return None
    v = float(t)
    return v if abs(v) <= FLOAT_MAX else None


def _int(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?\d+", t):
        return None
    v = int(t)
    return v if -2**31 <= v < 2**31 else None


def csv_files(rows):
    """rows: (file_name, line_no, line). Returns (loaded, rejects) lists."""
    seen = set()
    files = {}
    for f, n, line in rows:
        if (f, n, line) in seen:
            continue
        seen.add((f, n, line))
        files.setdefault(f, {})[n] = line
    loaded, rejects = [], []
    for f, lines in files.items():
        if 1 not in lines:
            continue
        head = lines[1].rstrip("\r")
        if head.startswith("﻿"):
            head = head[1:]
        header = next(csv.reader([head]))
        for n, line in lines.items():
            if n == 1:
                continue
            text = line.rstrip("\r")
            if text == "":
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                rejects.append((f, n, "field_count", len(header), len(fields), text))
                continue
            rec = {HEADERS[h]: v for h, v in zip(header, fields) if h in HEADERS}
            name = rec.get("name")
            loaded.append((f, n, name if name != "" else None, _float(rec.get("price")), _int(rec.get("trades_7d")),
                           _float(rec.get("change_pct")), _float(rec.get("change_amount"))))
    return loaded, rejects


def load_json(body):
    if body is None or body.strip() == "":
        return None
    try:
        return json.loads(body, object_pairs_hook=lambda kv: ("obj", kv))
    except ValueError:
        return None


def is_obj(v):
    return isinstance(v, tuple) and len(v) == 2 and v[0] == "obj"


def num(v):
    return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else None


def text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return repr(v) if isinstance(v, float) else str(v)
    return None


def pairs_rows(docs):
    out = []
    for doc_id, shape, body in docs:
        d = load_json(body)
        if shape != "pairs" or not isinstance(d, list) or not all(isinstance(e, list) for e in d):
            continue
        for i, e in enumerate(d):
            out.append((doc_id, i + 1, text(e[0]) if len(e) > 0 else None, num(e[1]) if len(e) > 1 else None))
    return out


def map_rows(docs):
    out = []
    for doc_id, shape, body in docs:
        d = load_json(body)
        if shape != "map" or not is_obj(d):
            continue
        for i, (k, v) in enumerate(d[1]):
            out.append((doc_id, i + 1, k, num(v)))
    return out


def _items(v):
    return v if isinstance(v, list) else None


def nested_rows(docs):
    out = []
    for doc_id, shape, body in docs:
        d = load_json(body)
        if shape != "nested" or not is_obj(d) or not all(isinstance(v, list) for _, v in d[1]):
            continue
        for i, (k, rows) in enumerate(d[1]):
            if not rows:
                out.append((doc_id, i + 1, k, None, None, None, None))
            for j, r in enumerate(rows):
                r = _items(r)
                get = (lambda n: r[n] if r is not None and len(r) > n else None)
                out.append((doc_id, i + 1, k, j + 1, text(get(0)), num(get(1)), num(get(2))))
    return out


NAME_KEY, GAIN_KEY = "基金/股票名称", "总涨跌百分比"


def _member(obj, key):
    found = None
    for k, v in obj[1]:
        if k == key:
            found = v
    return found


def records_rows(docs):
    out = []
    for doc_id, shape, body in docs:
        d = load_json(body)
        if shape != "records" or not isinstance(d, list) or not all(is_obj(e) for e in d):
            continue
        for i, e in enumerate(d):
            out.append((doc_id, i + 1, text(_member(e, NAME_KEY)), num(_member(e, GAIN_KEY))))
    return out


def parses(shape, d, strict_map=False):
    if shape == "pairs":
        return isinstance(d, list) and all(isinstance(e, list) for e in d)
    if shape == "records":
        return isinstance(d, list) and all(is_obj(e) for e in d)
    if shape == "map":
        return is_obj(d) and (not strict_map or all(num(v) is not None for _, v in d[1]))
    if shape == "nested":
        return is_obj(d) and all(isinstance(v, list) for _, v in d[1])
    return False


def entry_names(shape, d):
    if shape == "pairs":
        return [text(e[0]) if e else None for e in d]
    if shape in ("map", "nested"):
        return [k for k, _ in d[1]]
    return [text(_member(e, NAME_KEY)) for e in d]


def health_rows(docs):
    out = []
    for doc_id, shape, body in docs:
        d = load_json(body)
        if d is None or not parses(shape, d, strict_map=True):
            out.append((doc_id, shape, False, None, None))
            continue
        names = [n for n in entry_names(shape, d) if n is not None]
        entries = len(d[1]) if is_obj(d) else len(d)
        out.append((doc_id, shape, True, entries, len(names) - len(set(names))))
    return out


def change_series_rows(docs_with_path):
    out = []
    for doc_id, path, body in docs_with_path:
        if path is None or not path.endswith("weekPriceChange.json"):
            continue
        d = load_json(body)
        if not is_obj(d):
            continue
        for i, (k, v) in enumerate(d[1]):
            first = v[0] if isinstance(v, list) and v and isinstance(v[0], list) else None
            get = (lambda n: num(first[n]) if first is not None and len(first) > n else None)
            out.append((doc_id, i + 1, k, "change_pct", get(1)))
            out.append((doc_id, i + 1, k, "change_amount", get(2)))
    return out


RUN_REPORTS = {"fundStockHighTrade": "pairs", "highVolumeRecommendation": "pairs", "stablePriceRecommendation": "pairs",
               "tradeDaysPrice": "pairs", "weeklyUpwardTrendRecommendation": "records", "weekPriceChange": "nested"}


def run_change_rows(docs_full):
    """docs_full: (run_id, path, body)."""
    sets = {}
    for run_id, path, body in docs_full:
        report = path.rsplit("/", 1)[-1][:-5] if path and path.endswith(".json") else None
        if report not in RUN_REPORTS:
            continue
        d = load_json(body)
        if d is None or not parses(RUN_REPORTS[report], d):
            continue
        names = {n for n in entry_names(RUN_REPORTS[report], d) if n is not None}
        sets.setdefault(report, {}).setdefault(run_id, set()).update(names)
    out = []
    for report, runs in sets.items():
        order = sorted(runs)
        for prev, cur in zip(order, order[1:]):
            out += [(report, cur, prev, n, "entered") for n in runs[cur] - runs[prev]]
            out += [(report, cur, prev, n, "left") for n in runs[prev] - runs[cur]]
    return out


def price_series_rows(docs_with_path):
    out = []
    for doc_id, path, body in docs_with_path:
        if path is None or not path.endswith("tradeDaysPrice.json"):
            continue
        d = load_json(body)
        if not isinstance(d, list):
            continue
        for i, e in enumerate(d):
            e = e if isinstance(e, list) else None
            out.append((doc_id, i + 1, text(e[0]) if e and len(e) > 0 else None,
                        num(e[1]) if e and len(e) > 1 else None))
    return out
