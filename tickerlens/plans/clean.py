"""A trusted quote table: one row per instrument, trading date and feed.

Spellings of one instrument are merged, repeats and superseded versions go, and
rows that cannot be right are set apart unchanged, so that a bad correction
never replaces an earlier good quote.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.functions.text import normal_name
from tickerlens.operators.latest import latest_per_key
from tickerlens.plans.quality import range_rules
from tickerlens.plans.tables import by_date_for_write
from tickerlens.sources import store

#: White space of every script; a name of nothing else has no normal form.
BLANK_NAME = r"^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*\z"
KEY = [S.NAME, S.TRADE_DATE, S.FEED]
NEWEST = [S.RECEIVED_AT, S.PRICE, S.TRADES, S.CHANGE_PCT, S.CHANGE_AMOUNT]
COLUMNS = [*KEY, S.PRICE, S.TRADES, S.CHANGE_PCT, S.CHANGE_AMOUNT, S.RECEIVED_AT]


def is_bad() -> Column:
    """True for a quote without a usable name, with a measure that is NaN or
    infinite, or one that breaks a range rule. A missing measure is allowed."""
    measures = (F.col(c).cast("double") for c in (S.PRICE, S.CHANGE_PCT, S.CHANGE_AMOUNT))
    not_finite = [F.isnan(m) | (F.abs(m) == float("inf")) for m in measures]
    tests = [F.col(S.NAME).rlike(BLANK_NAME), *not_finite, *(rule for _, rule in range_rules())]
    return reduce(or_, (F.coalesce(t, F.lit(False)) for t in tests))


def clean_quotes(quotes: DataFrame) -> DataFrame:
    """The newest good row per normal name, trading date and feed.

    Of rows received at once the greatest measures win, in the order of NEWEST,
    with NULL lowest. Rows are first reduced under the names as they are
    written, so that only those keys are normalised in Python and a name with
    many quotes is folded where it is read.
    """
    written = latest_per_key(quotes.where(~is_bad()), KEY, NEWEST, NEWEST)
    return latest_per_key(written.withColumn(S.NAME, normal_name(S.NAME)), KEY, NEWEST, NEWEST).select(*COLUMNS)


def write_clean_table(quotes: DataFrame, root: str) -> str:
    """Write the clean table and the quarantined rows, and publish both at once
    as the next version under root. A stopped run leaves the last version."""
    staged = store.staging_dir(root)
    by_date_for_write(clean_quotes(quotes)).write.partitionBy(S.TRADE_DATE).parquet(f"{staged}/clean")
    quotes.where(is_bad()).select(*S.QUOTE_COLUMNS).write.parquet(f"{staged}/quarantine")
    return store.publish(quotes.sparkSession, staged, root)


def read_clean_table(spark: SparkSession, version: str) -> DataFrame:
    return spark.read.schema(S.QUOTES_SCHEMA).parquet(f"{version}/clean").select(*COLUMNS)


def read_quarantined(spark: SparkSession, version: str) -> DataFrame:
    """Bad rows as they came, repeated ones too."""
    return spark.read.schema(S.QUOTES_SCHEMA).parquet(f"{version}/quarantine")
