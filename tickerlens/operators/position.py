"""Numbering the rows of a table of any size by their place in an order.

Tasks sort one range of the rows each. Once every range's number of rows is
known, a row's position is the number of rows before its range plus its place
there, so no task holds or counts the rows of others.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.sources.store import new_work_dir

#: Bits of a row's place within its range, as Spark's increasing ids have them.
PLACE_BITS = 33


def positioned(rows: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Add each row's position in the order, from 1.

    The sorted rows are stored once in the session's work folder, so that
    counting and numbering see the same ranges.
    """
    spark, at = rows.sparkSession, "_place"
    path = new_work_dir(spark, "positions")
    rows.orderBy(*order).withColumn(at, F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path)
    part = F.shiftright(at, PLACE_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    starts = placed.groupBy(part.alias("_part")).count().select("_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    numbered = placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
    place = F.col(at).bitwiseAND(F.lit((1 << PLACE_BITS) - 1))
    return numbered.select(*rows.columns, (F.col("_start") + place + 1).alias(name))
