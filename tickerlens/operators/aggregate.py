"""Per-name aggregation.

Every aggregate here is a declarative Spark aggregate, planned as a partial
hash aggregate before the shuffle and a final one after it. A name that holds
a large share of all rows is therefore combined inside each map task and
reaches the shuffle as one row per task, not as all of its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.functions.columns import gain_pct


def summary_measures() -> list[Column]:
    """Every per-name measure the eight reports need, as aggregate columns.

    Sums and means skip NULL measures, give NULL for a name whose values are
    all NULL, and let NaN propagate. Integer sums widen to bigint, float sums
    and means to double.
    """
    return [
        F.count(F.lit(1)).alias("quote_rows"),
        F.sum(S.TRADES).alias("total_trades"),
        F.avg(S.PRICE).alias("avg_price"),
        F.sum(S.CHANGE_PCT).cast("double").alias("total_change_pct"),
        F.sum(S.CHANGE_AMOUNT).cast("double").alias("total_change_amount"),
        F.sum(gain_pct()).cast("double").alias("total_gain_pct"),
    ]


def name_summary(quotes: DataFrame, keys: tuple[str, ...] = (S.NAME,)) -> DataFrame:
    """One row per name (or per the given keys) with all report measures."""
    return quotes.groupBy(*keys).agg(*summary_measures())


def totals_by_name(quotes: DataFrame, *aggs: Column) -> DataFrame:
    """Group quotes by name, exactly as stored (a NULL name is one group)."""
    return quotes.groupBy(S.NAME).agg(*aggs)
