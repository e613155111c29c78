"""Approximate statistics for very large quote tables: distinct names, median
price per name, trade-count quantiles and heavy names.

The quantile and distinct-count sketches are Spark's mergeable aggregates
(Greenwald-Khanna summaries and HyperLogLog++), so they combine inside each
map task and never gather a group's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.functions.columns import usable
from tickerlens.operators.sketch import heavy_names

QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_names(quotes: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct non-NULL names per feed, plus one row (feed NULL) for all rows."""
    return quotes.rollup(S.FEED).agg(F.approx_count_distinct(S.NAME, rsd).cast("double").alias("distinct_names"))


def approx_median_price(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per name, the row count and a price whose rank is within n/accuracy of the median rank."""
    return quotes.where(usable(S.PRICE)).groupBy(S.NAME).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(S.PRICE, 0.5, accuracy).cast("double").alias("median_price"),
    )


def approx_trade_quantiles(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The 50th, 90th and 99th percentiles of trades_7d over all rows."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    values = quotes.where(F.col(S.TRADES).isNotNull()).agg(
        F.percentile_approx(S.TRADES, qs, accuracy).alias("v")
    )
    return values.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("int").alias("value")
    )


def approx_heavy_names(quotes: DataFrame, min_share: float = 0.01, tolerance: float = 0.001) -> DataFrame:
    """Names holding at least min_share of all rows, with counts within tolerance of N."""
    return heavy_names(quotes, S.NAME, min_share, tolerance)
