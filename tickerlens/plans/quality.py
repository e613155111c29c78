"""Data quality checks on the quote feed: range violations, repeated rows,
name spelling variants, late arrivals, per-feed coverage and the current quote
board."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.functions.columns import descending_text_key, usable
from tickerlens.functions.dates import utc_date
from tickerlens.functions.text import normal_name
from tickerlens.operators.latest import latest_per_key

PRICE_RANGE = (5.0, 2000.0)
TRADES_RANGE = (0, 1000)
PCT_RANGE = (-100.0, 100.0)
AMOUNT_TOLERANCE = 0.011


def _finite(c):
    x = F.col(c)
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def range_rules() -> list[tuple[str, object]]:
    """Each rule as (name, predicate). NULL measures break no range rule."""
    price, trades, pct, amount = (F.col(c) for c in (S.PRICE, S.TRADES, S.CHANGE_PCT, S.CHANGE_AMOUNT))
    expected = price.cast("double") * pct.cast("double") / 100
    return [
        ("name_missing", F.col(S.NAME).isNull() | (F.trim(S.NAME) == "")),
        ("price_range", price.isNotNull() & ~price.between(*PRICE_RANGE)),
        ("trades_range", trades.isNotNull() & ~trades.between(*TRADES_RANGE)),
        ("pct_range", pct.isNotNull() & (F.isnan(pct) | ~pct.between(*PCT_RANGE))),
        (
            "amount_mismatch",
            _finite(S.PRICE) & _finite(S.CHANGE_PCT) & _finite(S.CHANGE_AMOUNT)
            & (F.abs(amount.cast("double") - expected) > AMOUNT_TOLERANCE),
        ),
    ]


def quote_range_violations(quotes: DataFrame) -> DataFrame:
    """One row per quote row and broken rule, evaluated in a single scan."""
    rules = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in range_rules()])
    broken = F.filter(rules, lambda r: r.isNotNull())
    return quotes.select(F.explode(broken).alias("rule"), *S.QUOTE_COLUMNS)


def repeated_quote_rows(quotes: DataFrame) -> DataFrame:
    """Rows delivered more than once, identical in every column, with their copy count.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN.
    """
    return quotes.groupBy(*S.QUOTE_COLUMNS).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def name_variant_groups(quotes: DataFrame) -> DataFrame:
    """Normal forms stored under two or more spellings.

    Rows are first folded to one row per stored spelling; only those distinct
    spellings go through the normalising UDF.
    """
    spellings = quotes.groupBy(S.NAME).agg(F.count(F.lit(1)).alias("rows")).where(F.col(S.NAME).isNotNull())
    normal = spellings.withColumn("normal_name", normal_name(F.col(S.NAME))).where(F.col("normal_name") != "")
    return (
        normal.groupBy("normal_name")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("rows").alias("quote_rows"))
        .where(F.col("spellings") >= 2)
    )


def late_quotes(quotes: DataFrame) -> DataFrame:
    """Per trading date and feed: rows, rows received a UTC day or more later, largest delay."""
    delay = F.datediff(utc_date(S.RECEIVED_AT), F.col(S.TRADE_DATE))
    return quotes.groupBy(S.TRADE_DATE, S.FEED).agg(
        F.count(F.lit(1)).alias("quote_rows"),
        F.count_if(delay >= 1).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def feed_day_coverage(quotes: DataFrame) -> DataFrame:
    """Per trading date and feed: rows, distinct names and trade total."""
    return quotes.groupBy(S.TRADE_DATE, S.FEED).agg(
        F.count(F.lit(1)).alias("quote_rows"),
        F.countDistinct(S.NAME).alias("names"),
        F.sum(S.TRADES).cast("long").alias("total_trades"),
    )


def latest_order():
    """Newest-quote order: received time, trade date, the four measures, then smallest feed."""
    return [S.RECEIVED_AT, S.TRADE_DATE, S.PRICE, S.TRADES, S.CHANGE_PCT, S.CHANGE_AMOUNT, descending_text_key(S.FEED)]


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """The current quote board: the most recently received quote of every name."""
    return latest_per_key(quotes, [S.NAME], latest_order(), [c for c in S.QUOTE_COLUMNS if c != S.NAME]).select(
        *S.QUOTE_COLUMNS
    )


#: Quotes that one task groups at once.
TASK_ROWS = 250_000


def tasks_for(rows: int) -> int:
    return max(1, math.ceil(rows / TASK_ROWS))


def feed_price_spread(quotes: DataFrame) -> DataFrame:
    """Where feeds disagree: per name and trading date quoted by two or more feeds,
    the lowest and highest of the feeds' mean prices and their spread.

    Prices are first averaged per feed. Quotes are dealt by name and date before
    that, which serves both aggregates, to as many tasks as their number needs.
    """
    priced = quotes.where(F.col(S.NAME).isNotNull() & usable(S.PRICE)).select(S.NAME, S.TRADE_DATE, S.FEED, S.PRICE)
    per_feed = (
        priced.repartition(tasks_for(quotes.count()), S.NAME, S.TRADE_DATE)
        .groupBy(S.NAME, S.TRADE_DATE, S.FEED)
        .agg(F.avg(S.PRICE).alias("feed_price"))
    )
    spread = per_feed.groupBy(S.NAME, S.TRADE_DATE).agg(
        F.count(F.lit(1)).alias("feeds"),
        F.min("feed_price").alias("min_price"),
        F.max("feed_price").alias("max_price"),
    )
    return spread.where(F.col("feeds") >= 2).select(
        S.NAME, S.TRADE_DATE, "feeds", "min_price", "max_price",
        (F.col("max_price") - F.col("min_price")).alias("spread"),
        F.when(F.col("min_price") > 0, (F.col("max_price") - F.col("min_price")) / F.col("min_price"))
        .alias("relative_spread"),
    )


QUOTE_RANGE_VIOLATIONS_SQL = """
WITH r AS (
  SELECT 'name_missing' AS rule, * FROM quotes WHERE name IS NULL OR trim(name, ' ') = ''
  UNION ALL SELECT 'price_range', * FROM quotes WHERE price IS NOT NULL AND NOT (price BETWEEN 5 AND 2000)
  UNION ALL SELECT 'trades_range', * FROM quotes WHERE trades_7d IS NOT NULL AND NOT (trades_7d BETWEEN 0 AND 1000)
  UNION ALL SELECT 'pct_range', * FROM quotes WHERE change_pct IS NOT NULL AND (isnan(change_pct) OR NOT (change_pct BETWEEN -100 AND 100))
  UNION ALL SELECT 'amount_mismatch', * FROM quotes
    WHERE isfinite(price) AND isfinite(change_pct) AND isfinite(change_amount)
      AND abs(CAST(change_amount AS DOUBLE) - CAST(price AS DOUBLE) * CAST(change_pct AS DOUBLE) / 100) > 0.011)
SELECT * FROM r
"""

REPEATED_QUOTE_ROWS_SQL = """
SELECT name, trade_date, price, trades_7d, change_pct, change_amount, feed, received_at, COUNT(*) AS copies
FROM quotes GROUP BY ALL HAVING COUNT(*) >= 2
"""

LATE_QUOTES_SQL = """
SELECT trade_date, feed, COUNT(*) AS quote_rows,
       COUNT(*) FILTER (WHERE CAST(timezone('UTC', received_at) AS DATE) - trade_date >= 1) AS late_rows,
       CAST(MAX(CAST(timezone('UTC', received_at) AS DATE) - trade_date) AS INT) AS max_delay_days
FROM quotes GROUP BY trade_date, feed
"""

FEED_DAY_COVERAGE_SQL = """
SELECT trade_date, feed, COUNT(*) AS quote_rows, COUNT(DISTINCT name) AS names,
       CAST(SUM(trades_7d) AS BIGINT) AS total_trades
FROM quotes GROUP BY trade_date, feed
"""

LATEST_QUOTES_SQL = """
SELECT name, trade_date, price, trades_7d, change_pct, change_amount, feed, received_at FROM quotes
QUALIFY ROW_NUMBER() OVER (PARTITION BY name ORDER BY received_at DESC, trade_date DESC,
  price DESC NULLS LAST, trades_7d DESC NULLS LAST, change_pct DESC NULLS LAST,
  change_amount DESC NULLS LAST, feed ASC) = 1
"""

FEED_PRICE_SPREAD_SQL = """
WITH f AS (SELECT name, trade_date, feed, AVG(price) AS feed_price FROM quotes
           WHERE name IS NOT NULL AND price IS NOT NULL AND NOT isnan(price) GROUP BY name, trade_date, feed)
SELECT name, trade_date, COUNT(*) AS feeds, MIN(feed_price) AS min_price, MAX(feed_price) AS max_price,
       MAX(feed_price) - MIN(feed_price) AS spread,
       CASE WHEN MIN(feed_price) > 0 THEN (MAX(feed_price) - MIN(feed_price)) / MIN(feed_price) END AS relative_spread
FROM f GROUP BY name, trade_date HAVING COUNT(*) >= 2
"""
