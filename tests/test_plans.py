"""Physical plan shape of the core reports: one pruned scan, no Python, and
a partial aggregate before every shuffle."""

import re

import pytest

from tickerlens.plans import history, quality, reports, screens
from tickerlens.sources.tables import read_quotes

CORE = [
    reports.name_summary, reports.heavily_traded, reports.net_change, reports.mean_price,
    reports.most_traded_names, reports.most_traded_change, reports.most_traded_price,
    reports.volume_picks, reports.price_picks, reports.gain_picks, quality.latest_quotes,
    screens.price_trend, history.rolling_week_change, history.top_gainers_by_day,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("plan", CORE, ids=[p.__name__ for p in CORE])
def test_one_scan_no_python_partial_aggregation(spark, data_dir, plan):
    text = _plan(plan(read_quotes(spark, data_dir)))
    assert text.count("FileScan parquet") == 1
    assert "EvalPython" not in text and "MapInPandas" not in text
    shuffles = text.count("Exchange hashpartitioning")
    partials = len(re.findall(r"partial_", text))
    assert shuffles == 0 or partials >= 1


def test_scan_reads_only_needed_columns(spark, data_dir):
    text = _plan(reports.heavily_traded(read_quotes(spark, data_dir)))
    schema = re.search(r"ReadSchema: (struct<[^>]*>)", text).group(1)
    assert schema == "struct<name:string,trades_7d:int>"


def test_gain_filter_reaches_the_scan(spark, data_dir):
    text = _plan(reports.gain_picks(read_quotes(spark, data_dir)))
    pushed = re.search(r"PushedFilters: \[([^\]]*)\]", text).group(1)
    assert "GreaterThan(change_pct,0.0)" in pushed


def test_top_k_is_a_bounded_sort(spark, data_dir):
    text = _plan(reports.volume_picks(read_quotes(spark, data_dir)))
    assert "TakeOrderedAndProject(limit=20" in text and "Sort [" not in text


def test_more_quotes_are_grouped_by_more_tasks(spark, small_dir, monkeypatch):
    quotes = read_quotes(spark, small_dir)
    monkeypatch.setattr(quality, "TASK_ROWS", quotes.count() // 10, raising=False)
    dealt = re.findall(r"hashpartitioning\(name#\d+, trade_date#\d+, (\d+)\)", _plan(quality.feed_price_spread(quotes)))
    assert dealt in (["10"], ["11"])
