"""Report documents: whole JSON files at any number of names, and positions in large tables."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tickerlens.operators.position import positioned
from tickerlens.plans import batch, reports
from tickerlens.sources.quote_csv import file_headers, read_quote_csv

HEADERS = ["基金/股票名称", "盘价 (元)", "七天内交易次数", "涨跌百分比 (%)", "涨跌金额 (元)"]
QUOTES = "name string, price float, trades_7d int, change_pct float, change_amount float"


def documents(folder):
    return {p.name: json.loads(p.read_text("utf-8")) for p in (folder / "static/data").iterdir() if p.suffix == ".json"}


@pytest.mark.parametrize("names", [0, 3, 3000])
def test_documents_are_whole_files(spark, tmp_path, names):
    """Names with quotes, commas, braces and line breaks, and measures that are missing or no numbers."""
    odd = [None, 'a"b', "x, [y", "基金·甲", "two\nlines", "{}", "NaN"]
    rows = [(odd[i] if i < len(odd) else f"n{i:05}", float(i % 997), i % 1500, 1.0 - i % 3, float(i % 7)) for i in range(names)]
    rows += [("N1", None, None, None, None), ("N2", float("nan"), 1, float("nan"), float("inf"))] if names else []
    quotes = spark.createDataFrame(rows, QUOTES)
    out = str(tmp_path / "out")
    batch.write_documents(spark, quotes, out, str(tmp_path / "work"))
    found = documents(tmp_path / "out")
    assert len(found) == 8
    expected = [tuple(r) for r in reports.net_change(quotes).collect()]
    got = [tuple(e) for e in found["fundStockPriceChange.json"]]
    assert str(got) == str(expected)
    prices = [(r[0] or "null", r[1]) for r in reports.mean_price(quotes).collect()]
    assert str(list(found["averagePrice.json"].items())) == str(prices)
    assert len(found["highVolumeRecommendation.json"]) == min(20, len(rows))

    back = batch.read_documents(spark, out)
    entries = {(r.report, r.position, r.metric): (r["name"], r.value) for r in back.collect()}
    assert len(entries) == back.count()
    for i, (name, value) in enumerate(expected, 1):
        assert str(entries["fundStockPriceChange", i, "total_change_amount"]) == str((name, value))
    for i, (name, value) in enumerate(prices, 1):
        assert str(entries["averagePrice", i, "avg_price"]) == str((name, value))


def test_a_csv_folder_becomes_documents_that_replace_earlier_ones(spark, tmp_path):
    """Two made-up files whose columns differ in order; one has 20 columns more, the other a line break in a name."""
    files, out = tmp_path / "in", tmp_path / "out"
    files.mkdir()
    (files / "a.csv").write_text(",".join(HEADERS) + '\n"A\nB",1.5,700,2,3\nC,,,,\n', "utf-8")
    batch.csv_folder_reports(spark, str(files), str(out))
    assert documents(out)["fundStockHighTrade.json"] == [["A\nB", 700]]
    more = [f"more{i}" for i in range(20)]
    (files / "b.csv").write_text("﻿" + ",".join([*more, *HEADERS[::-1]]) + "\n" + "x," * 20 + "3,2,900,1.5,D\n", "utf-8")
    batch.csv_folder_reports(spark, str(files), str(out))
    found = documents(out)
    assert len(found) == 8 and found["fundStockHighTrade.json"] == [["D", 900], ["A\nB", 700]]
    assert {p.name for p in out.iterdir()} == {"static"}


def test_csv_files_without_a_header_are_named(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("", "utf-8")
    assert read_quote_csv(spark, str(tmp_path)).count() == 0
    (tmp_path / "wrong.csv").write_text("1,2,3\n", "utf-8")
    with pytest.raises(ValueError, match="wrong.csv"):
        read_quote_csv(spark, str(tmp_path))


def test_headers_are_found_without_sorting_all_lines(spark, tmp_path):
    texts = {"a": "\ufeffx,y\n1,2\n\n3,4\n", "b": 'y,x\n"1\n2",3\n', "c": "1,2\n", "d": "", "e": "y,x\nx,y\n"}
    for name, text in texts.items():
        (tmp_path / f"{name}.csv").write_text(text, encoding="utf-8")
    found = file_headers(spark.read.text(str(tmp_path)), ["x", "y"])
    got = {r.file[-5]: (r.header, r.broken) for r in found.collect()}
    assert got == {"a": ("x,y", 0), "b": ("y,x", 1), "c": (None, 0), "e": ("x,y", 0)}
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert "Sort" not in plan.split("Exchange")[-1]  # what runs where lines are read


def test_positions(spark):
    rng = random.Random(1)
    rows = [(rng.randrange(50), i) for i in range(5000)]
    df = spark.createDataFrame(rows, "a int, b int").repartition(5)
    got = positioned(df, [F.desc("a"), F.asc("b")])
    assert sorted((r.position, r.a, r.b) for r in got.collect()) == [(i, *r) for i, r in enumerate(sorted(rows, key=lambda r: (-r[0], r[1])), 1)]
    assert positioned(df.limit(0), [F.asc("a")]).count() == 0
