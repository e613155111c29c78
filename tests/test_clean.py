"""The clean quote table against a plain computation over the same rows."""

import math
import os
import sys
import uuid

from tickerlens import schema as S
from tickerlens.functions.text import normal_form
from tickerlens.plans import clean
from tickerlens.sources.tables import read_quotes


def bad(r) -> bool:
    measures = [r.price, r.change_pct, r.change_amount]
    if not normal_form(r.name) or any(m is not None and not math.isfinite(m) for m in measures):
        return True
    outside = ((r.price, 5, 2000), (r.trades_7d, 0, 1000), (r.change_pct, -100, 100))
    if any(x is not None and not low <= x <= high for x, low, high in outside):
        return True
    return None not in measures and abs(r.change_amount - r.price * r.change_pct / 100) > 0.011


def expected(rows) -> dict:
    best = {}
    for r in rows:
        if bad(r):
            continue
        key = (normal_form(r.name), r.trade_date, r.feed)
        row = (r.received_at, r.price, r.trades_7d, r.change_pct, r.change_amount)
        order = tuple((x is not None, x or 0) for x in row)
        best[key] = max(best.get(key, (order, row)), (order, row), key=lambda b: b[0])
    return {k: row for k, (_, row) in best.items()}


def test_clean_table_and_quarantine(spark, any_dir, scratch):
    quotes, root = read_quotes(spark, any_dir), os.path.join(scratch, uuid.uuid4().hex)
    rows = quotes.collect()
    version = clean.write_clean_table(quotes, root)
    got = clean.read_clean_table(spark, version).collect()
    assert {(r.name, r.trade_date, r.feed): (r.received_at, r.price, r.trades_7d, r.change_pct, r.change_amount) for r in got} == expected(rows)
    assert len(got) == len(expected(rows))
    apart = clean.read_quarantined(spark, version).select(*S.QUOTE_COLUMNS).collect()
    assert sorted(map(str, apart)) == sorted(str(r) for r in quotes.select(*S.QUOTE_COLUMNS).collect() if bad(r)) and apart


def test_order_and_reruns_change_nothing(spark, small_dir, scratch):
    quotes, root = read_quotes(spark, small_dir), os.path.join(scratch, uuid.uuid4().hex)
    first = clean.read_clean_table(spark, clean.write_clean_table(quotes, root)).collect()
    turned = quotes.union(quotes).orderBy("price").repartition(5)
    assert sorted(map(str, clean.read_clean_table(spark, clean.write_clean_table(turned, root)).collect())) == sorted(map(str, first))
    assert clean.read_clean_table(spark, clean.write_clean_table(quotes.limit(0), root)).count() == 0


def test_blank_names_are_those_without_a_normal_form(spark):
    signs = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    blank = [c for c in signs if not normal_form(c)]
    names = spark.createDataFrame([(c,) for c in signs if ord(c) < 0x3100] + [("",), (" 　\n",), (" a\n",)], "name string")
    found = {r.name for r in names.where(names.name.rlike(clean.BLANK_NAME)).collect()}
    assert found == {*blank, "", " 　\n"}
