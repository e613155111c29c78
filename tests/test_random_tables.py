"""Differential test: random small quote tables with odd values, every
DuckDB-stated quote query, Spark against DuckDB."""

import datetime as dt
import random

import duckdb
import pyarrow as pa
import pytest

from tickerlens.plans import history, quality, reports, screens
from tests.oracle import rows_equal

CASES = [
    (reports.name_summary, reports.NAME_SUMMARY_SQL),
    (reports.heavily_traded_all, reports.HEAVILY_TRADED_ALL_SQL),
    (reports.net_change, reports.NET_CHANGE_SQL),
    (reports.mean_price, reports.MEAN_PRICE_SQL),
    (reports.most_traded_change, reports.MOST_TRADED_CHANGE_SQL),
    (reports.most_traded_price, reports.MOST_TRADED_PRICE_SQL),
    (reports.volume_picks, reports.VOLUME_PICKS_SQL),
    (reports.price_picks, reports.PRICE_PICKS_SQL),
    (reports.gain_picks, reports.GAIN_PICKS_SQL),
    (quality.quote_range_violations, quality.QUOTE_RANGE_VIOLATIONS_SQL),
    (quality.repeated_quote_rows, quality.REPEATED_QUOTE_ROWS_SQL),
    (quality.latest_quotes, quality.LATEST_QUOTES_SQL),
    (quality.feed_day_coverage, quality.FEED_DAY_COVERAGE_SQL),
    (screens.gain_loss_counts, screens.GAIN_LOSS_COUNTS_SQL),
    (screens.price_change_histogram, screens.PRICE_CHANGE_HISTOGRAM_SQL),
    (history.rolling_week_change, history.ROLLING_WEEK_CHANGE_SQL),
    (history.top_gainers_by_day, history.TOP_GAINERS_BY_DAY_SQL),
    (history.weekly_change, history.WEEKLY_CHANGE_SQL),
]


def _rows(seed: int, n: int = 300) -> list[dict]:
    # Made-up quotes with awkward values: NULL, empty and spaced names, NaN,
    # zero and out-of-range measures, exact repeats and many ties.
    rnd = random.Random(seed)
    names = [None, "", " A", "A", "a", "B", "ＢＢ", "C·基金", "D", "E"]
    floats = [None, float("nan"), 0.0, -0.0, 1.5, -2.25, 100.0, 2500.0, 3.0, -150.0]
    rows = []
    for _ in range(n):
        d = dt.date(2026, 1, 5) + dt.timedelta(days=rnd.randint(0, 20))
        rows.append({
            "name": rnd.choice(names),
            "trade_date": d,
            "price": rnd.choice(floats + [rnd.uniform(5, 2000)]),
            "trades_7d": rnd.choice([None, -1, 0, 3, 500, 501, 5000, rnd.randint(0, 1000)]),
            "change_pct": rnd.choice(floats + [round(rnd.uniform(-100, 100), 2)]),
            "change_amount": rnd.choice(floats + [round(rnd.uniform(-50, 50), 2)]),
            "feed": rnd.choice(["exchange", "vendor_a", "manual"]),
            "received_at": dt.datetime.combine(d, dt.time(8)) + dt.timedelta(minutes=rnd.randint(0, 3) * 60 * 24),
        })
    return rows + rows[: n // 10]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_spark_matches_duckdb_on_random_tables(spark, seed):
    rows = _rows(seed)
    # Arrow keeps NaN and NULL apart, which a pandas float column would not.
    arrow = pa.Table.from_pylist(rows, schema=pa.schema([
        ("name", pa.string()), ("trade_date", pa.date32()), ("price", pa.float32()), ("trades_7d", pa.int32()),
        ("change_pct", pa.float32()), ("change_amount", pa.float32()), ("feed", pa.string()),
        ("received_at", pa.timestamp("us")),
    ]))
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    con.register("quotes_pd", arrow)
    con.execute("""CREATE TABLE quotes AS SELECT name, trade_date::DATE AS trade_date, price, trades_7d,
                   change_pct, change_amount, feed, received_at::TIMESTAMPTZ AS received_at FROM quotes_pd""")
    schema = ("name string, trade_date date, price float, trades_7d int, change_pct float, change_amount float, "
              "feed string, received_at timestamp")
    quotes = spark.createDataFrame([tuple(r.values()) for r in rows], schema)
    for plan, sql in CASES:
        got = [tuple(r) for r in plan(quotes).collect()]
        want = con.execute(sql).fetchall()
        ok, msg = rows_equal(got, want, ordered=False)
        assert ok, f"{plan.__name__}: {msg}"
