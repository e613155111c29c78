"""Shards of records: stable, in proportion to weights, moving few records."""

import collections

import pytest
from pyspark.sql import functions as F

from tickerlens.llm import sharding


def shards(spark, weights, n=20000):
    rows = spark.range(n).select(sharding.shard_of(F.col("id"), weights).alias("s"))
    return [r.s for r in rows.collect()]


def test_one_more_shard_takes_rows_only_into_itself(spark):
    before, after = shards(spark, [1] * 8), shards(spark, [1] * 9)
    assert {b for a, b in zip(before, after) if a != b} == {8}
    assert 0.08 < sum(a != b for a, b in zip(before, after)) / len(before) < 0.14


def test_weights(spark):
    found = collections.Counter(shards(spark, [1, 2, 0, 5]))
    assert found[2] == 0
    assert all(abs(found[i] / 20000 - w / 8) < 0.02 for i, w in enumerate([1, 2, 0, 5]))
    heavier = shards(spark, [1, 2, 0, 7])
    assert all(b == 3 for a, b in zip(shards(spark, [1, 2, 0, 5]), heavier) if a != b)
    for wrong in ([], [0, 0], [1, -1]):
        with pytest.raises(ValueError):
            sharding.shard_of(F.col("id"), wrong)


def test_the_key_alone_decides(spark):
    rows = spark.createDataFrame([(7, "7", None), (7, "7", None)], "a int, b string, c string")
    places = rows.repartition(3).select(
        sharding.shard_of(F.col("a"), [1] * 50), sharding.shard_of(F.col("b"), [1] * 50),
        sharding.shard_of(F.col("a").cast("bigint"), [1] * 50),
    ).distinct().collect()
    assert len(places) == 1 and len(set(places[0])) == 1


def test_numbers_have_no_gaps(spark):
    """Mostly one repeated row, a null shard, and columns named like the helper's own."""
    rows = [(1, "x", 5, 5)] * 900 + [(i % 4, "y", i, 0) for i in range(200)] + [(None, "z", 1, 1)] * 3
    df = spark.createDataFrame(rows, "shard int, placed string, slot int, start int").repartition(7)
    out = sharding.numbered(df)
    assert set(out.columns) == {"shard", "placed", "start", "slot"}
    found = collections.defaultdict(list)
    for r in out.collect():
        found[r.shard].append(r.slot)
    sizes = collections.Counter(r[0] for r in rows)
    assert {k: sorted(v) for k, v in found.items()} == {k: list(range(n)) for k, n in sizes.items()}
    assert sharding.numbered(df.limit(0)).count() == 0


def test_written_folders(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"text {i}", -1) for i in range(50)], "doc_id int, text string, shard int")
    sharding.write_shards(docs, str(tmp_path / "out"), [1, 1, 1])
    back = spark.read.parquet(str(tmp_path / "out"))
    expected = docs.select("doc_id", "text", sharding.shard_of(F.col("doc_id"), [1, 1, 1]))
    assert sorted(back.select("doc_id", "text", "shard").collect()) == sorted(expected.collect())
