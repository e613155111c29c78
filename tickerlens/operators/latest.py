"""Latest version of a row per key, as a partial aggregate.

Picking the newest row per key with a window function would send every row
of a key to one task and sort it there; a key holding a large share of the
rows would then be processed by a single task. Instead the ordering of the
rows is written as a struct and the newest row is the max() of that struct,
which Spark combines inside each map task before the shuffle.

Struct comparison orders fields left to right, with NULL lowest and NaN
highest, which is exactly the tie-breaking the quote board needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str], payload: list[str]) -> DataFrame:
    """For each key, the payload columns of the row with the greatest order tuple.

    order lists the sort fields from most to least significant; when every
    payload column is part of the order, ties are identical rows and the
    result is deterministic.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    packed = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order_cols)],
        *[F.col(c).alias(f"_p_{c}") for c in payload],
    )
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._p_{c}").alias(c) for c in payload])
