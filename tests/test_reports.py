import pytest

from tickerlens.plans import reports as R
from tickerlens.sources.tables import read_quotes
from tests.oracle import assert_matches, duck, rows_equal

CASES = [
    (R.name_summary, R.NAME_SUMMARY_SQL, False),
    (R.heavily_traded, R.HEAVILY_TRADED_SQL, True),
    (R.heavily_traded_all, R.HEAVILY_TRADED_ALL_SQL, True),
    (R.net_change, R.NET_CHANGE_SQL, True),
    (R.net_change_page, R.NET_CHANGE_PAGE_SQL, True),
    (R.mean_price, R.MEAN_PRICE_SQL, True),
    (R.mean_price_page, R.MEAN_PRICE_PAGE_SQL, True),
    (R.most_traded_names, R.MOST_TRADED_NAMES_SQL, True),
    (R.most_traded_change, R.MOST_TRADED_CHANGE_SQL, True),
    (R.most_traded_price, R.MOST_TRADED_PRICE_SQL, True),
    (R.volume_picks, R.VOLUME_PICKS_SQL, True),
    (R.price_picks, R.PRICE_PICKS_SQL, True),
    (R.gain_picks, R.GAIN_PICKS_SQL, True),
]


@pytest.mark.parametrize("plan,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, any_dir, plan, sql, ordered):
    assert_matches(plan(read_quotes(spark, any_dir)), duck(any_dir), sql, ordered)


@pytest.fixture(scope="module")
def boundary_quotes(spark):
    # Small hand-made quotes: thresholds, ties, repeated names and a repeated row.
    rows = [
        ("AAA", 100.0, 300, 10.0, 10.0),
        ("AAA", 200.0, 300, -25.0, -50.0),
        ("BBB", 100.0, 500, 5.0, 5.0),
        ("CCC", 100.25, 501, 0.0, 0.0),
        ("DDD", 50.0, 600, -50.0, -25.0),
        ("EEE", 400.0, 0, 2.5, 10.0),
        ("EEE", 400.0, 0, 2.5, 10.0),
    ]
    return spark.createDataFrame(rows, "name string, price float, trades_7d int, change_pct float, change_amount float")


def rows(df):
    return [list(r) for r in df.collect()]


def test_boundaries(boundary_quotes):
    q = boundary_quotes
    assert rows(R.heavily_traded(q)) == [["AAA", 600], ["DDD", 600], ["CCC", 501]]
    assert rows(R.net_change(q)) == [["AAA", -40], ["BBB", 5], ["CCC", 0], ["DDD", -25], ["EEE", 20]]
    assert rows(R.mean_price(q)) == [["EEE", 400], ["AAA", 150], ["CCC", 100.25], ["BBB", 100], ["DDD", 50]]
    assert rows(R.most_traded_names(q)) == [[1, "AAA"], [2, "DDD"], [3, "CCC"], [4, "BBB"], [5, "EEE"]]
    assert rows(R.most_traded_change(q)) == [
        [1, "AAA", -15, -40], [2, "DDD", -50, -25], [3, "CCC", 0, 0], [4, "BBB", 5, 5], [5, "EEE", 5, 20]]
    assert rows(R.volume_picks(q)) == [["AAA", 600], ["DDD", 600], ["CCC", 501], ["BBB", 500], ["EEE", 0]]
    assert rows(R.price_picks(q)) == [["EEE", 400], ["AAA", 150], ["CCC", 100.25]]
    assert rows(R.gain_picks(q)) == [["AAA", 10], ["BBB", 5], ["EEE", 5]]
    assert rows(R.most_traded_price(q)) == [["AAA", 150], ["DDD", 50], ["CCC", 100.25], ["BBB", 100], ["EEE", 400]]


def test_nulls_and_nan(spark):
    # Made-up rows: a NULL name, an all-NULL name and a NaN percent.
    q = spark.createDataFrame(
        [(None, 10.0, 600, 1.0, 1.0), ("ZZZ", None, None, None, None), ("NAN", 5.0, 700, float("nan"), 2.0)],
        "name string, price float, trades_7d int, change_pct float, change_amount float",
    )
    assert rows(R.volume_picks(q)) == [["NAN", 700], [None, 600], ["ZZZ", None]]
    assert rows(R.heavily_traded(q)) == [["NAN", 700], [None, 600]]
    assert rows(R.gain_picks(q)) == [[None, 1.0]]
    assert rows(R.price_picks(q)) == []
    mtc = rows(R.most_traded_change(q))
    assert mtc[0][1] == "NAN" and mtc[0][2] != mtc[0][2]  # NaN propagates
    assert rows(R.net_change(q))[-1] == [None, 1.0]


def test_result_independent_of_partitions(spark, any_dir):
    q = read_quotes(spark, any_dir)
    a = R.most_traded_change(q).collect()
    b = R.most_traded_change(q.repartition(3)).collect()
    ok, msg = rows_equal(a, b, ordered=True)
    assert ok, msg
    assert {r[1] for r in rows(R.most_traded_names(q))} == {r[0] for r in rows(R.volume_picks(q))}
