import math

import pytest
from pyspark.sql import functions as F

from tickerlens.plans import approx, history, quality, screens
from tickerlens.sources.tables import read_quotes
from tests.oracle import assert_matches, duck

QUOTE_CASES = [
    (quality.quote_range_violations, quality.QUOTE_RANGE_VIOLATIONS_SQL, False),
    (quality.repeated_quote_rows, quality.REPEATED_QUOTE_ROWS_SQL, False),
    (quality.late_quotes, quality.LATE_QUOTES_SQL, False),
    (quality.feed_day_coverage, quality.FEED_DAY_COVERAGE_SQL, False),
    (quality.latest_quotes, quality.LATEST_QUOTES_SQL, False),
    (screens.price_volatility, screens.PRICE_VOLATILITY_SQL, False),
    (screens.price_trend, screens.PRICE_TREND_SQL, False),
    (screens.price_trend_by_feed, screens.PRICE_TREND_BY_FEED_SQL, False),
    (screens.stable_rising_screen, screens.STABLE_RISING_SCREEN_SQL, True),
    (screens.gain_loss_counts, screens.GAIN_LOSS_COUNTS_SQL, False),
    (screens.price_change_histogram, screens.PRICE_CHANGE_HISTOGRAM_SQL, False),
    (history.weekly_change, history.WEEKLY_CHANGE_SQL, True),
    (history.weekly_gain_picks, history.WEEKLY_GAIN_PICKS_SQL, True),
    (history.daily_mean_price, history.DAILY_MEAN_PRICE_SQL, False),
    (history.rolling_week_change, history.ROLLING_WEEK_CHANGE_SQL, False),
    (history.top_gainers_by_day, history.TOP_GAINERS_BY_DAY_SQL, False),
    (quality.feed_price_spread, quality.FEED_PRICE_SPREAD_SQL, False),
]


@pytest.mark.parametrize("plan,sql,ordered", QUOTE_CASES, ids=[c[0].__name__ for c in QUOTE_CASES])
def test_quote_plan_matches_sql(spark, any_dir, plan, sql, ordered):
    assert_matches(plan(read_quotes(spark, any_dir)), duck(any_dir), sql, ordered)


def test_name_variant_groups_brute_force(spark, any_dir):
    from tickerlens.functions.text import normal_form

    q = read_quotes(spark, any_dir)
    counts = {r[0]: r[1] for r in q.groupBy("name").count().collect()}
    groups = {}
    for name, n in counts.items():
        if name is None:
            continue
        key = normal_form(name)
        if key == "":
            continue
        spell, rows = groups.get(key, (0, 0))
        groups[key] = (spell + 1, rows + n)
    want = {k: v for k, v in groups.items() if v[0] >= 2}
    got = {r.normal_name: (r.spellings, r.quote_rows) for r in quality.name_variant_groups(q).collect()}
    assert got == want and len(got) > 0


def test_name_variants_fold_full_width(spark):
    # Made-up spellings of one instrument: full-width letters, spaces and case.
    q = spark.createDataFrame([("ＡＢＣ１",), (" abc1",), ("ABC1",), ("ABC1",), (None,), ("　",)], "name string")
    got = {r.normal_name: (r.spellings, r.quote_rows) for r in quality.name_variant_groups(q).collect()}
    assert got == {"ABC1": (3, 4)}


def _rank_ok(values, target_rank, tol):
    values = sorted(values)
    return values, [i + 1 for i, v in enumerate(values) if abs(i + 1 - target_rank) <= tol]


def test_approx_median_price_within_rank_bound(spark, any_dir):
    q = read_quotes(spark, any_dir)
    got = {r.name: (r.n, r.median_price) for r in approx.approx_median_price(q).collect()}
    prices = {}
    for r in q.where(F.col("price").isNotNull() & ~F.isnan("price")).select("name", "price").collect():
        prices.setdefault(r.name, []).append(float(r.price))
    assert set(got) == set(prices)
    for name, vals in prices.items():
        n, med = got[name]
        assert n == len(vals)
        vals.sort()
        target = math.ceil(n / 2)
        tol = max(1, 0.01 * n)
        ranks = [i + 1 for i, v in enumerate(vals) if v == med]
        assert ranks and min(abs(r - target) for r in ranks) <= tol, name


def test_approx_trade_quantiles_within_rank_bound(spark, any_dir):
    q = read_quotes(spark, any_dir)
    vals = sorted(r[0] for r in q.where(F.col("trades_7d").isNotNull()).select("trades_7d").collect())
    n = len(vals)
    got = {r.q: r.value for r in approx.approx_trade_quantiles(q).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for qq, v in got.items():
        target = math.ceil(qq * n)
        ranks = [i + 1 for i, x in enumerate(vals) if x == v]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.001 * n


def test_approx_distinct_names_within_five_percent(spark, any_dir):
    q = read_quotes(spark, any_dir)
    got = {r.feed: r.distinct_names for r in approx.approx_distinct_names(q).collect()}
    exact = {r.feed: r.c for r in q.groupBy("feed").agg(F.countDistinct("name").alias("c")).collect()}
    exact[None] = q.select(F.countDistinct("name")).first()[0]
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_approx_heavy_names_bounds(spark, any_dir):
    q = read_quotes(spark, any_dir).repartition(7)
    n = q.count()
    exact = {r.name: r["count"] for r in q.groupBy("name").count().collect()}
    got = {r.name: (r.est_rows, r.share) for r in approx.approx_heavy_names(q).collect()}
    for name, c in exact.items():
        if c >= 0.01 * n:
            assert name in got
        if c < 0.009 * n:
            assert name not in got
    for name, (est, share) in got.items():
        assert abs(est - exact[name]) <= 0.001 * n
        assert abs(share - est / n) < 1e-12
