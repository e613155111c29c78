"""Per-name screens over prices and changes: dispersion, linear price trend,
the stable-and-rising screen, gain/loss breadth and the change histogram.

All of them are single aggregates, so a hot name is folded by the partial
aggregate in each map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.functions.columns import is_gain, usable
from tickerlens.functions.dates import day_number
from tickerlens.operators.rank import top_k


def price_volatility(quotes: DataFrame) -> DataFrame:
    """Mean, sample standard deviation and coefficient of variation of price per name."""
    out = quotes.where(usable(S.PRICE)).groupBy(S.NAME).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(S.PRICE).alias("avg_price"),
        F.stddev_samp(F.col(S.PRICE).cast("double")).alias("stddev_price"),
    )
    cv = F.when(F.col("avg_price") != 0, F.col("stddev_price") / F.col("avg_price"))
    return out.withColumn("cv", cv)


def _trend_inputs(quotes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return quotes.where(usable(S.PRICE) & F.col(S.TRADE_DATE).isNotNull()).select(
        S.NAME, *by, day_number(S.TRADE_DATE).cast("double").alias("x"), F.col(S.PRICE).cast("double").alias("y")
    )


def price_trend(quotes: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Least-squares line of price on trading day per name (and ``by`` columns), with r squared.

    Groups need two rows on two distinct days; r2 is NULL when all prices are equal.
    """
    out = _trend_inputs(quotes, by).groupBy(S.NAME, *by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_r2("y", "x").alias("_r2"),
        F.min("x").alias("_x0"), F.max("x").alias("_x1"),
        F.min("y").alias("_y0"), F.max("y").alias("_y1"),
    )
    out = out.where((F.col("n") >= 2) & (F.col("_x1") > F.col("_x0")))
    r2 = F.when(F.col("_y1") > F.col("_y0"), F.col("_r2"))
    return out.select(S.NAME, *by, "n", "slope", "intercept", r2.alias("r2"))


def price_trend_by_feed(quotes: DataFrame) -> DataFrame:
    """The price trend of each name as each feed reports it, to see whether vendors
    disagree on direction; the same fit as price_trend, per (name, feed)."""
    return price_trend(quotes, (S.FEED,))


def stable_rising_screen(quotes: DataFrame, k: int = 20, min_rows: int = 10, max_cv: float = 0.1) -> DataFrame:
    """Names whose price varies little (cv <= max_cv) and trends upward, best slope first."""
    out = _trend_inputs(quotes).groupBy(S.NAME).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("y").alias("avg_price"),
        F.stddev_samp("y").alias("_sd"),
        F.regr_slope("y", "x").alias("slope"),
    )
    out = out.withColumn("cv", F.when(F.col("avg_price") != 0, F.col("_sd") / F.col("avg_price")))
    kept = out.where((F.col("n") >= min_rows) & (F.col("cv") <= max_cv) & (F.col("slope") > 0))
    return top_k(kept, [F.col("slope").desc(), F.col(S.NAME).asc_nulls_last()], k).select(
        S.NAME, "n", "avg_price", "cv", "slope"
    )


def gain_loss_counts(quotes: DataFrame) -> DataFrame:
    """Per name: rows that rose, fell, stayed flat, or have no usable percent."""
    pct = F.col(S.CHANGE_PCT)
    return quotes.groupBy(S.NAME).agg(
        F.count_if(is_gain()).alias("gains"),
        F.count_if(pct < 0).alias("losses"),
        F.count_if(pct == 0).alias("flat"),
        F.count_if(pct.isNull() | F.isnan(pct)).alias("unknown"),
    )


def price_change_histogram(quotes: DataFrame) -> DataFrame:
    """Percent changes in one-point buckets: rows and distinct names per bucket."""
    return (
        quotes.where(usable(S.CHANGE_PCT))
        .groupBy(F.floor(S.CHANGE_PCT).try_cast("int").alias("bucket"))
        .agg(F.count(F.lit(1)).alias("quote_rows"), F.countDistinct(S.NAME).alias("names"))
    )


PRICE_VOLATILITY_SQL = """
SELECT name, COUNT(*) AS n, AVG(price) AS avg_price, STDDEV_SAMP(price) AS stddev_price,
       CASE WHEN AVG(price) <> 0 THEN STDDEV_SAMP(price) / AVG(price) END AS cv
FROM quotes WHERE price IS NOT NULL AND NOT isnan(price) GROUP BY name
"""

PRICE_TREND_SQL = """
WITH t AS (SELECT name, CAST(trade_date - DATE '1970-01-01' AS DOUBLE) AS x, CAST(price AS DOUBLE) AS y
           FROM quotes WHERE price IS NOT NULL AND NOT isnan(price) AND trade_date IS NOT NULL)
SELECT name, COUNT(*) AS n, REGR_SLOPE(y, x) AS slope, REGR_INTERCEPT(y, x) AS intercept,
       CASE WHEN MAX(y) > MIN(y) THEN REGR_R2(y, x) END AS r2
FROM t GROUP BY name HAVING COUNT(*) >= 2 AND MAX(x) > MIN(x)
"""

STABLE_RISING_SCREEN_SQL = """
WITH t AS (SELECT name, CAST(trade_date - DATE '1970-01-01' AS DOUBLE) AS x, CAST(price AS DOUBLE) AS y
           FROM quotes WHERE price IS NOT NULL AND NOT isnan(price) AND trade_date IS NOT NULL),
s AS (SELECT name, COUNT(*) AS n, AVG(y) AS avg_price,
             CASE WHEN AVG(y) <> 0 THEN STDDEV_SAMP(y) / AVG(y) END AS cv, REGR_SLOPE(y, x) AS slope
      FROM t GROUP BY name)
SELECT * FROM s WHERE n >= 10 AND cv <= 0.1 AND slope > 0
ORDER BY slope DESC, name ASC NULLS LAST LIMIT 20
"""

GAIN_LOSS_COUNTS_SQL = """
SELECT name,
       COUNT(*) FILTER (WHERE change_pct > 0 AND NOT isnan(change_pct)) AS gains,
       COUNT(*) FILTER (WHERE change_pct < 0) AS losses,
       COUNT(*) FILTER (WHERE change_pct = 0) AS flat,
       COUNT(*) FILTER (WHERE change_pct IS NULL OR isnan(change_pct)) AS unknown
FROM quotes GROUP BY name
"""

PRICE_CHANGE_HISTOGRAM_SQL = """
SELECT CAST(floor(change_pct) AS INT) AS bucket, COUNT(*) AS quote_rows, COUNT(DISTINCT name) AS names
FROM quotes WHERE change_pct IS NOT NULL AND NOT isnan(change_pct) GROUP BY 1
"""

PRICE_TREND_BY_FEED_SQL = """
WITH t AS (SELECT name, feed, CAST(trade_date - DATE '1970-01-01' AS DOUBLE) AS x, CAST(price AS DOUBLE) AS y
           FROM quotes WHERE price IS NOT NULL AND NOT isnan(price) AND trade_date IS NOT NULL)
SELECT name, feed, COUNT(*) AS n, REGR_SLOPE(y, x) AS slope, REGR_INTERCEPT(y, x) AS intercept,
       CASE WHEN MAX(y) > MIN(y) THEN REGR_R2(y, x) END AS r2
FROM t GROUP BY name, feed HAVING COUNT(*) >= 2 AND MAX(x) > MIN(x)
"""
