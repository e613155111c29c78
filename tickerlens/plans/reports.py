"""The eight saved screening reports, the top-traded list that feeds two of
them, and the per-name summary that serves them all.

Every report groups quotes by name exactly as stored (case, spaces and
Unicode form matter; a NULL name is one group), counts every row including
repeats, skips NULL measures, and lets NaN propagate. Ties are broken by name
so the results are deterministic.

The SQL constants state the same results for DuckDB over a view named
``quotes``; the tests compare each report with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.functions.columns import is_gain, ranking_order
from tickerlens.operators.aggregate import name_summary as _summary
from tickerlens.operators.rank import page, ranked_top_k, top_k

K = 20
MIN_TRADES = 500
MIN_PRICE = 100.0


def name_summary(quotes: DataFrame) -> DataFrame:
    """One row per name with rows, trade total, mean price, change sums and gain sum."""
    return _summary(quotes)


def trade_totals(quotes: DataFrame) -> DataFrame:
    return quotes.groupBy(S.NAME).agg(F.sum(S.TRADES).alias("total_trades"))


def heavily_traded(quotes: DataFrame, k: int = K, min_trades: int = MIN_TRADES) -> DataFrame:
    """Top k names by trade total among totals strictly above min_trades."""
    totals = trade_totals(quotes).where(F.col("total_trades") > min_trades)
    return top_k(totals, ranking_order("total_trades"), k)


def heavily_traded_all(quotes: DataFrame, min_trades: int = MIN_TRADES) -> DataFrame:
    """Every name whose trade total is strictly above min_trades, most traded first."""
    totals = trade_totals(quotes).where(F.col("total_trades") > min_trades)
    return totals.orderBy(*ranking_order("total_trades"))


def net_change(quotes: DataFrame) -> DataFrame:
    """Signed total change amount of every name, ordered by name."""
    out = quotes.groupBy(S.NAME).agg(F.sum(S.CHANGE_AMOUNT).cast("double").alias("total_change_amount"))
    return out.orderBy(F.col(S.NAME).asc_nulls_last())


def net_change_page(quotes: DataFrame, page_no: int = 1, page_size: int = 100) -> DataFrame:
    """One page of net_change, numbered by position in name order."""
    out = quotes.groupBy(S.NAME).agg(F.sum(S.CHANGE_AMOUNT).cast("double").alias("total_change_amount"))
    return page(out, [F.col(S.NAME).asc_nulls_last()], page_no, page_size).select(
        "position", S.NAME, "total_change_amount"
    )


def mean_price(quotes: DataFrame) -> DataFrame:
    """Unweighted mean price of every name, highest first."""
    out = quotes.groupBy(S.NAME).agg(F.avg(S.PRICE).alias("avg_price"))
    return out.orderBy(*ranking_order("avg_price"))


def mean_price_page(quotes: DataFrame, page_no: int = 1, page_size: int = 100) -> DataFrame:
    """One page of mean_price, numbered by position in report order."""
    out = quotes.groupBy(S.NAME).agg(F.avg(S.PRICE).alias("avg_price"))
    return page(out, ranking_order("avg_price"), page_no, page_size).select("position", S.NAME, "avg_price")


def most_traded_names(quotes: DataFrame, k: int = K) -> DataFrame:
    """The k most traded names, numbered by rank."""
    return ranked_top_k(trade_totals(quotes), ranking_order("total_trades"), k).select("rank", S.NAME)


def most_traded_change(quotes: DataFrame, k: int = K) -> DataFrame:
    """Total percent and amount change of the k most traded names, in rank order.

    The change sums are computed in the same aggregate as the trade total, so
    the plan has one scan and one exchange and needs no join back to quotes.
    Percents are added, not compounded.
    """
    per_name = quotes.groupBy(S.NAME).agg(
        F.sum(S.TRADES).alias("total_trades"),
        F.sum(S.CHANGE_PCT).cast("double").alias("total_change_pct"),
        F.sum(S.CHANGE_AMOUNT).cast("double").alias("total_change_amount"),
    )
    ranked = ranked_top_k(per_name, ranking_order("total_trades"), k)
    return ranked.select("rank", S.NAME, "total_change_pct", "total_change_amount").orderBy("rank")


def most_traded_price(quotes: DataFrame, k: int = K) -> DataFrame:
    """Mean price of each of the k most traded names, listed in rank order."""
    per_name = quotes.groupBy(S.NAME).agg(F.sum(S.TRADES).alias("total_trades"), F.avg(S.PRICE).alias("avg_price"))
    ranked = ranked_top_k(per_name, ranking_order("total_trades"), k)
    return ranked.orderBy("rank").select(S.NAME, "avg_price")


def volume_picks(quotes: DataFrame, k: int = K) -> DataFrame:
    """High-volume recommendation: top k names by trade total, no threshold."""
    return top_k(trade_totals(quotes), ranking_order("total_trades"), k)


def price_picks(quotes: DataFrame, k: int = K, min_price: float = MIN_PRICE) -> DataFrame:
    """Top k names by mean price among means strictly above min_price."""
    means = quotes.groupBy(S.NAME).agg(F.avg(S.PRICE).alias("avg_price")).where(F.col("avg_price") > min_price)
    return top_k(means, ranking_order("avg_price"), k)


def gain_picks(quotes: DataFrame, k: int = K) -> DataFrame:
    """Top k names by the sum of their positive percent changes.

    Losses, zeros, NULL and NaN are dropped before grouping, so the filter
    runs in the scan stage and names without a gain are absent.
    """
    gains = quotes.where(is_gain()).groupBy(S.NAME).agg(F.sum(S.CHANGE_PCT).cast("double").alias("total_gain_pct"))
    return top_k(gains, ranking_order("total_gain_pct"), k)


# DuckDB statements of the same results, over a view named quotes.
NAME_SUMMARY_SQL = """
SELECT name, COUNT(*) AS quote_rows, CAST(SUM(trades_7d) AS BIGINT) AS total_trades,
       AVG(price) AS avg_price, SUM(change_pct) AS total_change_pct,
       SUM(change_amount) AS total_change_amount,
       SUM(change_pct) FILTER (WHERE change_pct > 0 AND NOT isnan(change_pct)) AS total_gain_pct
FROM quotes GROUP BY name
"""

HEAVILY_TRADED_SQL = """
SELECT name, CAST(SUM(trades_7d) AS BIGINT) AS total_trades FROM quotes GROUP BY name
HAVING SUM(trades_7d) > 500 ORDER BY total_trades DESC NULLS LAST, name ASC NULLS LAST LIMIT 20
"""

HEAVILY_TRADED_ALL_SQL = """
SELECT name, CAST(SUM(trades_7d) AS BIGINT) AS total_trades FROM quotes GROUP BY name
HAVING SUM(trades_7d) > 500 ORDER BY total_trades DESC NULLS LAST, name ASC NULLS LAST
"""

NET_CHANGE_SQL = """
SELECT name, SUM(change_amount) AS total_change_amount FROM quotes GROUP BY name ORDER BY name ASC NULLS LAST
"""

NET_CHANGE_PAGE_SQL = """
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY name ASC NULLS LAST) AS position, name,
         SUM(change_amount) AS total_change_amount
  FROM quotes GROUP BY name) WHERE position BETWEEN 1 AND 100
"""

MEAN_PRICE_SQL = """
SELECT name, AVG(price) AS avg_price FROM quotes GROUP BY name
ORDER BY avg_price DESC NULLS LAST, name ASC NULLS LAST
"""

MEAN_PRICE_PAGE_SQL = """
SELECT * FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY AVG(price) DESC NULLS LAST, name ASC NULLS LAST) AS position,
         name, AVG(price) AS avg_price
  FROM quotes GROUP BY name) WHERE position BETWEEN 1 AND 100
"""

MOST_TRADED_NAMES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY SUM(trades_7d) DESC NULLS LAST, name ASC NULLS LAST) AS INT) AS rank, name
FROM quotes GROUP BY name QUALIFY rank <= 20 ORDER BY rank
"""

MOST_TRADED_CHANGE_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY SUM(trades_7d) DESC NULLS LAST, name ASC NULLS LAST) AS INT) AS rank,
       name, SUM(change_pct) AS total_change_pct, SUM(change_amount) AS total_change_amount
FROM quotes GROUP BY name QUALIFY rank <= 20 ORDER BY rank
"""

MOST_TRADED_PRICE_SQL = """
SELECT name, avg_price FROM (
  SELECT ROW_NUMBER() OVER (ORDER BY SUM(trades_7d) DESC NULLS LAST, name ASC NULLS LAST) AS rank,
         name, AVG(price) AS avg_price
  FROM quotes GROUP BY name QUALIFY rank <= 20) ORDER BY rank
"""

VOLUME_PICKS_SQL = """
SELECT name, CAST(SUM(trades_7d) AS BIGINT) AS total_trades FROM quotes GROUP BY name
ORDER BY total_trades DESC NULLS LAST, name ASC NULLS LAST LIMIT 20
"""

PRICE_PICKS_SQL = """
SELECT name, AVG(price) AS avg_price FROM quotes GROUP BY name HAVING AVG(price) > 100
ORDER BY avg_price DESC NULLS LAST, name ASC NULLS LAST LIMIT 20
"""

GAIN_PICKS_SQL = """
SELECT name, SUM(change_pct) AS total_gain_pct FROM quotes
WHERE change_pct > 0 AND NOT isnan(change_pct) GROUP BY name
ORDER BY total_gain_pct DESC NULLS LAST, name ASC NULLS LAST LIMIT 20
"""
