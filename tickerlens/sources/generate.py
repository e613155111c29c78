"""Synthetic quote tables, generated on the executors.

Each row is a pure function of its id and a seed, so the table is the same
whatever the partitioning and can be regenerated piece by piece.

- Names: distinct strings of ``length`` characters from 0-9 and A-Z. An
  affine map id -> (a * id + seed) mod 36^length is one-to-one when a is
  coprime to 36, so ids 0..n-1 give n distinct names without any lookup;
  the product is taken in decimal arithmetic so it cannot overflow.
- Measures: uniform draws from the first 15 hex digits of
  md5("seed:column:id"), in hundredths for price and percent.
- Change amount: price times percent over 100, rounded half away from zero
  to two decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schema as S

NAME_MULTIPLIER = 1743541808669  # coprime to 36, so the name map is one-to-one
NAME_ALPHABET_SIZE = 36


def _draw(seed: int, column: str, lo: int, hi: int) -> Column:
    """A uniform whole number in [lo, hi] drawn from the row id."""
    key = F.concat(F.lit(f"{seed}:{column}:"), F.col("id").cast("string"))
    h = F.conv(F.substring(F.md5(key), 1, 15), 16, 10).cast("long")
    return F.pmod(h, F.lit(hi - lo + 1)) + F.lit(lo)


def unique_names(seed: int, length: int = 8) -> Column:
    space = NAME_ALPHABET_SIZE ** length
    v = F.pmod(F.col("id").cast("decimal(38,0)") * F.lit(NAME_MULTIPLIER) + F.lit(seed), F.lit(space))
    return F.lpad(F.conv(v.cast("long").cast("string"), 10, 36), length, "0")


def generate_quotes(spark: SparkSession, n: int = 5000, seed: int = 42, length: int = 8,
                    partitions: int | None = None) -> DataFrame:
    """n quotes with distinct names: price 5-2000, trades 0-1000, percent -100..100."""
    if n > NAME_ALPHABET_SIZE ** length:
        raise ValueError(f"only {NAME_ALPHABET_SIZE ** length} distinct names of length {length}")
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    price_c = _draw(seed, S.PRICE, 500, 200000)
    pct_bp = _draw(seed, S.CHANGE_PCT, -10000, 10000)
    amount = F.round((price_c * pct_bp).cast("double") / 10000).cast("long").cast("double") / 100
    return ids.select(
        unique_names(seed, length).alias(S.NAME),
        (price_c.cast("double") / 100).cast("float").alias(S.PRICE),
        _draw(seed, S.TRADES, 0, 1000).cast("int").alias(S.TRADES),
        (pct_bp.cast("double") / 100).cast("float").alias(S.CHANGE_PCT),
        amount.cast("float").alias(S.CHANGE_AMOUNT),
    )


# DuckDB statement of generate_quotes(n=5000, seed=42).
GENERATED_QUOTES_SQL = """
SELECT name,
       CAST(price_c / 100 AS FLOAT) AS price,
       CAST(trades AS INT) AS trades_7d,
       CAST(pct_bp / 100 AS FLOAT) AS change_pct,
       CAST(CAST(ROUND(price_c * pct_bp / 10000) AS BIGINT) / 100 AS FLOAT) AS change_amount
FROM (SELECT to_base(CAST((CAST(id AS HUGEINT) * 1743541808669 + 42) % 2821109907456 AS BIGINT), 36, 8) AS name,
             CAST('0x' || substr(md5('42:price:' || id), 1, 15) AS BIGINT) % 199501 + 500 AS price_c,
             CAST('0x' || substr(md5('42:trades_7d:' || id), 1, 15) AS BIGINT) % 1001 AS trades,
             CAST('0x' || substr(md5('42:change_pct:' || id), 1, 15) AS BIGINT) % 20001 - 10000 AS pct_bp
      FROM range(5000) AS r(id)) AS t
"""
