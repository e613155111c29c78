"""Candle chart data: opening, highest, lowest and closing prices by period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.functions.dates import week_start


def price_candles(quotes: DataFrame) -> DataFrame:
    """Every name's candle per day, week (from Monday) and month of trading dates.

    Prices count in the order of their trading date, then of their arrival, so a
    late quote still belongs to its day. Prices that are missing, not finite or
    not above 0 are skipped. Quotes are folded into days where they are read. A
    name then has one row per date at most, however often it is quoted, so its
    days can meet in one task, which makes its weeks and months.
    """
    price = F.col(S.PRICE)
    at = F.struct(S.RECEIVED_AT, S.PRICE)
    days = quotes.where((price > 0) & (price < float("inf"))).groupBy(S.NAME, S.TRADE_DATE).agg(
        F.min(at)[S.PRICE].alias("open_price"), F.max(price).alias("high_price"), F.min(price).alias("low_price"),
        F.max(at)[S.PRICE].alias("close_price"), F.count("*").alias("quotes"),
    ).repartition(S.NAME)
    starts = {"week": week_start(S.TRADE_DATE), "month": F.trunc(S.TRADE_DATE, "month")}
    periods = F.array(*(F.struct(F.lit(p).alias("period"), day.alias("starts_on")) for p, day in starts.items()))
    day = F.coalesce(F.unix_date(S.TRADE_DATE), F.lit(0))  # quotes without a date are a period of their own
    longer = days.select("*", F.inline(periods)).groupBy(S.NAME, "period", "starts_on").agg(
        F.min_by("open_price", day).alias("open_price"), F.max("high_price").alias("high_price"), F.min("low_price").alias("low_price"),
        F.max_by("close_price", day).alias("close_price"), F.sum("quotes").alias("quotes"),
    )
    return days.withColumnRenamed(S.TRADE_DATE, "starts_on").withColumn("period", F.lit("day")).select(longer.columns).union(longer)


PRICE_CANDLES_SQL = """
WITH periods AS (
  SELECT *, unnest(['day', 'week', 'month']) AS period FROM quotes WHERE price > 0 AND isfinite(price)
)
SELECT name, period, CAST(date_trunc(period, trade_date) AS DATE) AS starts_on,
       FIRST(price ORDER BY trade_date, received_at, price) AS open_price, MAX(price) AS high_price, MIN(price) AS low_price,
       LAST(price ORDER BY trade_date, received_at, price) AS close_price, COUNT(*) AS quotes
FROM periods GROUP BY ALL
"""
