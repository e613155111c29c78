"""Dealing records out to shards by rendezvous hashing.

Every shard draws a number for a record's key, and the highest one takes the
record. The draws don't depend on each other, so a further shard only takes
over the records for which it draws highest, and removing one only moves its
own. A heavier shard draws higher in proportion to its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.tables import stored


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of a key among as many as there are weights.

    The key counts as text, so a whole number has one place in any numeric
    type; all null keys have the place of an empty text. Shards of weight 0
    take nothing.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be above 0")
    text = F.coalesce(key.cast("string"), F.lit(""))

    def draw(shard: int, weight: float) -> Column:
        number = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + 0.5) / float(1 << 53)
        return F.struct((-weight / F.log(number)).alias("drawn"), F.lit(shard).alias("shard"))

    return F.array_max(F.array(*(draw(i, float(w)) for i, w in enumerate(weights) if w > 0)))["shard"]


def numbered(rows: DataFrame, shard_column: str = "shard", name: str = "slot") -> DataFrame:
    """Add each row's number within its shard, from 0 without gaps.

    The rows are stored once. Each part of the stored table numbers its own
    rows and begins where the parts before it end, so no task sees a whole
    shard, however many rows share a key. A column of that name is replaced.
    """
    row, part, at = (F.col(f"placed.{x}") for x in ("row", "part", "at"))
    position = F.monotonically_increasing_id()
    rows = rows.drop(name)
    placed = F.struct(F.struct("*").alias("row"), F.shiftright(position, 33).alias("part"), position.alias("at"))
    placed = stored(rows.select(placed.alias("placed")), "sharding")
    shard = row[shard_column]
    counts = placed.groupBy(shard.alias("of_shard"), part.alias("of_part")).count()
    before = Window.partitionBy("of_shard").orderBy("of_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("of_shard", "of_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy(shard, part).orderBy(at)
    numbers = placed.withColumn("number", F.row_number().over(within) - 1)
    joined = numbers.join(starts, shard.eqNullSafe(F.col("of_shard")) & (part == F.col("of_part")))
    return joined.select("placed.row.*", (F.col("start") + F.col("number")).alias(name))


def write_shards(docs: DataFrame, path: str, weights: Sequence[float], id_column: str = "doc_id") -> None:
    """Write all rows and columns as Parquet, a folder shard=N for each shard
    that has rows. The path must not exist; a column named shard is replaced."""
    docs.withColumn("shard", shard_of(F.col(id_column), weights)).write.partitionBy("shard").parquet(path)
