from pyspark.sql import functions as F

from tickerlens.sources.generate import GENERATED_QUOTES_SQL, generate_quotes
from tests.oracle import duck, rows_equal


def test_generated_quotes_match_sql(spark, small_dir):
    got = [tuple(r) for r in generate_quotes(spark, 5000, 42).collect()]
    want = duck(small_dir).execute(GENERATED_QUOTES_SQL).fetchall()
    ok, msg = rows_equal(got, want)
    assert ok, msg


def test_generation_ignores_partitioning_and_names_are_unique(spark):
    a = generate_quotes(spark, 20000, 7, partitions=1)
    b = generate_quotes(spark, 20000, 7, partitions=13)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    assert a.select("name").distinct().count() == 20000
    assert a.where(F.length("name") != 8).count() == 0
    r = a.agg(F.min("price"), F.max("price"), F.min("trades_7d"), F.max("trades_7d"),
              F.min("change_pct"), F.max("change_pct")).first()
    assert 5 <= r[0] and r[1] <= 2000 and 0 <= r[2] and r[3] <= 1000 and -100 <= r[4] and r[5] <= 100


def test_too_many_names_is_rejected(spark):
    import pytest

    with pytest.raises(ValueError):
        generate_quotes(spark, 37, 1, length=1)
