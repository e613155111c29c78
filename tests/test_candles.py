"""Candles against DuckDB, and by hand for late and unusable prices."""

import datetime
import re

from tests.oracle import assert_matches, duck
from tickerlens.plans import candles
from tickerlens.sources.tables import read_quotes


def test_price_candles(spark, any_dir):
    assert_matches(candles.price_candles(read_quotes(spark, any_dir)), duck(any_dir), candles.PRICE_CANDLES_SQL)


def test_late_and_unusable_prices(spark):
    """Quotes made up for the test: Friday's last price arrives on the next Monday."""
    day = lambda d, hour=0: datetime.datetime(2026, 1, d, hour)
    rows = [("A", day(30), 5.0, day(30, 9)), ("A", day(30), 7.0, day(30, 10)), ("A", day(29), 6.0, day(31)), ("A", day(30), 4.0, day(31, 1)), ("A", day(30), 4.0, day(31, 1))]
    rows += [("A", day(30), p, day(30, 1)) for p in (None, float("nan"), float("inf"), 0.0, -1.0)] + [(None, day(30), 1.0, day(30)), ("B", day(30), None, day(30))]
    quotes = spark.createDataFrame([(n, d.date(), p, r) for n, d, p, r in rows], "name string, trade_date date, price float, received_at timestamp")
    got = {tuple(r) for r in candles.price_candles(quotes).where("name is null or period != 'day' or starts_on > '2026-01-29'").collect()}
    monday, first, friday = (datetime.date(2026, 1, d) for d in (26, 1, 30))
    starts = {"day": friday, "week": monday, "month": first}
    assert got == {
        ("A", "day", friday, 5.0, 7.0, 4.0, 4.0, 3 + 1), ("A", "week", monday, 6.0, 7.0, 4.0, 4.0, 5), ("A", "month", first, 6.0, 7.0, 4.0, 4.0, 5),
        *((None, p, s, 1.0, 1.0, 1.0, 1.0, 1) for p, s in starts.items()),
    }


def test_quotes_without_a_date(spark):
    """Quotes made up for the test: their missing date is a day, a week and a month of its own."""
    at = datetime.datetime(2026, 1, 30)
    rows = [("A", None, 3.0, at), ("A", None, 2.0, at), ("A", None, 1.0, at + datetime.timedelta(1)), ("A", at.date(), 9.0, at)]
    quotes = spark.createDataFrame(rows, "name string, trade_date date, price float, received_at timestamp")
    got = sorted(tuple(r) for r in candles.price_candles(quotes).where("starts_on is null").collect())
    assert got == [("A", period, None, 2.0, 3.0, 1.0, 1.0, 3) for period in ("day", "month", "week")]


def test_weeks_and_months_are_made_where_the_days_are(spark, any_dir):
    found = candles.price_candles(read_quotes(spark, any_dir))
    found.collect()
    plan = found._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    dealt = {re.sub(r"#\d+", "", keys) for keys in re.findall(r" Exchange hashpartitioning\((.*?), \d+\)", plan)}
    assert dealt == {"name, trade_date", "name"} and plan.count("FileScan") == 1  # quotes are read once
