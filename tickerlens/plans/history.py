"""Reports over the trading-date axis: the past-week change and gain picks,
the daily mean price of the most traded names, rolling seven-day change and
the top gainers of each day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.functions.columns import not_nan, ranking_order
from tickerlens.functions.dates import day_number
from tickerlens.operators.rank import ranked_within
from tickerlens.plans import reports


def latest_trade_date(quotes: DataFrame) -> Column:
    """The latest trade_date, as a scalar subquery evaluated by Spark."""
    return quotes.select(F.max(S.TRADE_DATE)).scalar()


def past_week(quotes: DataFrame, as_of=None) -> DataFrame:
    """Rows whose trade_date lies in the seven days ending as_of (default: latest date)."""
    end = F.lit(as_of).cast("date") if as_of is not None else latest_trade_date(quotes)
    return quotes.where(F.col(S.TRADE_DATE).between(F.date_sub(end, 6), end))


def weekly_change(quotes: DataFrame, as_of=None, k: int = reports.K) -> DataFrame:
    """most_traded_change over the seven days ending as_of."""
    return reports.most_traded_change(past_week(quotes, as_of), k)


def weekly_gain_picks(quotes: DataFrame, as_of=None, k: int = reports.K) -> DataFrame:
    """gain_picks over the seven days ending as_of."""
    return reports.gain_picks(past_week(quotes, as_of), k)


def daily_mean_price(quotes: DataFrame, k: int = reports.K) -> DataFrame:
    """Mean price per trading day for each of the k most traded names.

    The ranked list holds at most k rows, so it is broadcast (a fixed size
    bound) and joined null-safely to the quotes; the daily aggregate then
    runs only over the kept names' rows.
    """
    top = reports.most_traded_names(quotes, k)
    kept = quotes.join(F.broadcast(top.withColumnRenamed(S.NAME, "_n")), F.col(S.NAME).eqNullSafe(F.col("_n")), "inner")
    return kept.groupBy("rank", S.NAME, S.TRADE_DATE).agg(
        F.avg(S.PRICE).alias("avg_price"), F.count(F.lit(1)).alias("quote_rows")
    )


def rolling_week_change(quotes: DataFrame) -> DataFrame:
    """Per name and trading date, change summed over the seven calendar days ending that date.

    Rows are first folded to one row per name and day, so the window that
    follows sees at most one row per calendar day of each name however many
    quotes a hot name has.
    """
    daily = (
        quotes.where(F.col(S.TRADE_DATE).isNotNull())
        .groupBy(S.NAME, S.TRADE_DATE)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(S.CHANGE_PCT).cast("double").alias("pct"),
            F.sum(S.CHANGE_AMOUNT).cast("double").alias("amount"),
        )
        .withColumn("_day", day_number(S.TRADE_DATE))
    )
    w = Window.partitionBy(S.NAME).orderBy("_day").rangeBetween(-6, 0)
    return daily.select(
        S.NAME,
        S.TRADE_DATE,
        F.sum("rows").over(w).alias("week_rows"),
        F.sum("pct").over(w).alias("week_change_pct"),
        F.sum("amount").over(w).alias("week_change_amount"),
    )


def top_gainers_by_day(quotes: DataFrame, k: int = 10) -> DataFrame:
    """For each trading date, the k names with the largest total percent change that day."""
    daily = (
        quotes.where(F.col(S.TRADE_DATE).isNotNull())
        .groupBy(S.TRADE_DATE, S.NAME)
        .agg(F.sum(not_nan(S.CHANGE_PCT)).cast("double").alias("day_change_pct"))
    )
    ranked = ranked_within(daily, [S.TRADE_DATE], ranking_order("day_change_pct"), k)
    return ranked.select(S.TRADE_DATE, "rank", S.NAME, "day_change_pct")


_WEEK = "trade_date BETWEEN (SELECT MAX(trade_date) FROM quotes) - 6 AND (SELECT MAX(trade_date) FROM quotes)"

WEEKLY_CHANGE_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY SUM(trades_7d) DESC NULLS LAST, name ASC NULLS LAST) AS INT) AS rank,
       name, SUM(change_pct) AS total_change_pct, SUM(change_amount) AS total_change_amount
FROM quotes WHERE {_WEEK} GROUP BY name QUALIFY rank <= 20 ORDER BY rank
"""

WEEKLY_GAIN_PICKS_SQL = f"""
SELECT name, SUM(change_pct) AS total_gain_pct FROM quotes
WHERE {_WEEK} AND change_pct > 0 AND NOT isnan(change_pct) GROUP BY name
ORDER BY total_gain_pct DESC NULLS LAST, name ASC NULLS LAST LIMIT 20
"""

DAILY_MEAN_PRICE_SQL = """
WITH top AS (SELECT name, CAST(ROW_NUMBER() OVER (ORDER BY SUM(trades_7d) DESC NULLS LAST, name ASC NULLS LAST) AS INT) AS rank
             FROM quotes GROUP BY name QUALIFY rank <= 20)
SELECT top.rank, q.name, q.trade_date, AVG(q.price) AS avg_price, COUNT(*) AS quote_rows
FROM quotes q JOIN top ON q.name IS NOT DISTINCT FROM top.name GROUP BY top.rank, q.name, q.trade_date
"""

ROLLING_WEEK_CHANGE_SQL = """
WITH d AS (SELECT name, trade_date, COUNT(*) AS c, SUM(change_pct) AS p, SUM(change_amount) AS a
           FROM quotes WHERE trade_date IS NOT NULL GROUP BY name, trade_date)
SELECT d.name, d.trade_date, SUM(e.c) AS week_rows, SUM(e.p) AS week_change_pct, SUM(e.a) AS week_change_amount
FROM d JOIN d AS e ON d.name IS NOT DISTINCT FROM e.name AND e.trade_date BETWEEN d.trade_date - 6 AND d.trade_date
GROUP BY d.name, d.trade_date
"""

TOP_GAINERS_BY_DAY_SQL = """
WITH d AS (SELECT trade_date, name, SUM(CASE WHEN NOT isnan(change_pct) THEN change_pct END) AS day_change_pct
           FROM quotes WHERE trade_date IS NOT NULL GROUP BY trade_date, name)
SELECT trade_date, CAST(ROW_NUMBER() OVER (PARTITION BY trade_date ORDER BY day_change_pct DESC NULLS LAST, name ASC NULLS LAST) AS INT) AS rank,
       name, day_change_pct FROM d QUALIFY rank <= 10
"""
