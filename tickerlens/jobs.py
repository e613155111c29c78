"""Runnable jobs: each takes a SparkSession and a data folder holding the
stored tables, and returns the job's result as a lazy DataFrame.

These are the entry points a scheduler or notebook calls; the plans they
wrap take DataFrames and can be composed freely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.plans import approx, batch, candles, clean, history, models, performance, quality, reports, screens, tables, watchlists
from tickerlens.sources import quote_files, report_docs, store
from tickerlens.sources.tables import read_quote_file_lines, read_quotes, read_report_docs, read_watchlists


def name_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.name_summary(read_quotes(spark, data_dir))


def heavily_traded(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.heavily_traded(read_quotes(spark, data_dir))


def heavily_traded_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.heavily_traded_all(read_quotes(spark, data_dir))


def net_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.net_change(read_quotes(spark, data_dir))


def net_change_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.net_change_page(read_quotes(spark, data_dir))


def mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mean_price(read_quotes(spark, data_dir))


def mean_price_page(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.mean_price_page(read_quotes(spark, data_dir))


def most_traded_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_traded_names(read_quotes(spark, data_dir))


def most_traded_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_traded_change(read_quotes(spark, data_dir))


def most_traded_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_traded_price(read_quotes(spark, data_dir))


def volume_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.volume_picks(read_quotes(spark, data_dir))


def price_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_picks(read_quotes(spark, data_dir))


def gain_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.gain_picks(read_quotes(spark, data_dir))


# Quality checks, screens, date-based reports and approximate statistics.

def quote_range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quote_range_violations(read_quotes(spark, data_dir))


def repeated_quote_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_quote_rows(read_quotes(spark, data_dir))


def name_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.name_variant_groups(read_quotes(spark, data_dir))


def late_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.late_quotes(read_quotes(spark, data_dir))


def feed_day_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_day_coverage(read_quotes(spark, data_dir))


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_quotes(read_quotes(spark, data_dir))


def price_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.price_volatility(read_quotes(spark, data_dir))


def price_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.price_trend(read_quotes(spark, data_dir))


def price_trend_by_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.price_trend_by_feed(read_quotes(spark, data_dir))


def stable_rising_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.stable_rising_screen(read_quotes(spark, data_dir))


def gain_loss_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.gain_loss_counts(read_quotes(spark, data_dir))


def price_change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return screens.price_change_histogram(read_quotes(spark, data_dir))


def weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.weekly_change(read_quotes(spark, data_dir))


def weekly_gain_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.weekly_gain_picks(read_quotes(spark, data_dir))


def daily_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.daily_mean_price(read_quotes(spark, data_dir))


def rolling_week_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.rolling_week_change(read_quotes(spark, data_dir))


def price_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return candles.price_candles(read_quotes(spark, data_dir))


def top_gainers_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.top_gainers_by_day(read_quotes(spark, data_dir))


def approx_distinct_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_names(read_quotes(spark, data_dir))


def approx_median_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_median_price(read_quotes(spark, data_dir))


def approx_trade_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_trade_quantiles(read_quotes(spark, data_dir))


def approx_heavy_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_heavy_names(read_quotes(spark, data_dir))


# Watchlists.

def _with_lists(spark: SparkSession, data_dir: str):
    return read_quotes(spark, data_dir), read_watchlists(spark, data_dir)


def watchlist_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlists.watchlist_quotes(*_with_lists(spark, data_dir))


def watchlist_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlists.watchlist_change(*_with_lists(spark, data_dir))


def watchlist_mean_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlists.watchlist_mean_price(*_with_lists(spark, data_dir))


def watchlist_change_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlists.watchlist_change_nested(*_with_lists(spark, data_dir))


def watchlist_gain_picks(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlists.watchlist_gain_picks(*_with_lists(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlists.watchlist_correlations(*_with_lists(spark, data_dir))


def watchlist_value_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.watchlist_value_series(*_with_lists(spark, data_dir))


def recommendation_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    return performance.recommendation_backtest(read_quotes(spark, data_dir))


def feed_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.feed_price_spread(read_quotes(spark, data_dir))


def watchlist_unknown_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return watchlists.watchlist_unknown_names(*_with_lists(spark, data_dir))


# Delivered quote files and stored report documents.

def quote_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_files.load_quote_lines(read_quote_file_lines(spark, data_dir))


def quote_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return quote_files.quote_line_rejects(read_quote_file_lines(spark, data_dir))


def pairs_doc_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_docs.pairs_doc_entries(read_report_docs(spark, data_dir))


def map_doc_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_docs.map_doc_entries(read_report_docs(spark, data_dir))


def nested_doc_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_docs.nested_doc_entries(read_report_docs(spark, data_dir))


def records_doc_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_docs.records_doc_entries(read_report_docs(spark, data_dir))


def report_doc_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_docs.report_doc_health(read_report_docs(spark, data_dir))


def latest_complete_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_docs.latest_complete_run(read_report_docs(spark, data_dir))


def report_run_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_docs.report_run_changes(read_report_docs(spark, data_dir))


def chart_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_docs.chart_price_series(read_report_docs(spark, data_dir))


def chart_change_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return report_docs.chart_change_series(read_report_docs(spark, data_dir))


# Batch outputs and stored tables. Each run writes under a fresh folder in
# the session's shared checkpoint folder and returns what it stored, read back.

def investment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quote files, write the eight report documents, read them back."""
    work = store.new_work_dir(spark, "investment_reports")
    quotes = quote_files.load_quote_lines(read_quote_file_lines(spark, data_dir))
    batch.write_reports(spark, quotes, f"{work}/reports", work)
    return batch.read_reports(spark, f"{work}/reports")


def quote_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{store.new_work_dir(spark, 'quote_csv_export')}/quotes_csv"
    tables.export_csv(read_quotes(spark, data_dir), path)
    return tables.read_exported_csv(spark, path)


def quote_partition_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all quotes, then reload the latest week, which replaces just those dates."""
    root = f"{store.new_work_dir(spark, 'quote_partition_write')}/quotes"
    quotes = read_quotes(spark, data_dir)
    tables.write_partitioned(quotes, root)
    tables.write_partitioned(history.past_week(quotes), root)
    return tables.read_partitioned(spark, root)


def clean_quote_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean table and its quarantine, and return the clean one."""
    root = store.new_work_dir(spark, "clean_quote_table")
    return clean.read_clean_table(spark, clean.write_clean_table(read_quotes(spark, data_dir), root))


def quote_upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all quotes, then merge the latest week again, which changes nothing."""
    work = store.new_work_dir(spark, "quote_upsert_latest")
    quotes = read_quotes(spark, data_dir)
    tables.upsert_latest(spark, quotes, f"{work}/latest", work)
    tables.upsert_latest(spark, history.past_week(quotes), f"{work}/latest", work)
    return tables.read_latest_table(spark, f"{work}/latest")


def name_summary_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the trading dates in two batches, then merge the first date again."""
    root = f"{store.new_work_dir(spark, 'name_summary_merge')}/store"
    quotes = read_quotes(spark, data_dir)
    even = F.unix_date(F.col("trade_date")) % 2 == 0
    tables.merge_summary(spark, quotes.where(even), root)
    tables.merge_summary(spark, quotes.where(~even | F.col("trade_date").isNull()), root)
    first = quotes.select(F.min("trade_date")).scalar()
    tables.merge_summary(spark, quotes.where(F.col("trade_date") == first), root)
    return tables.read_summary(spark, root)


def quote_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every delivered file, then rerun, which finds nothing new."""
    root = f"{store.new_work_dir(spark, 'quote_ingest')}/ingest"
    lines = read_quote_file_lines(spark, data_dir)
    tables.ingest_quote_files(spark, lines, root)
    tables.ingest_quote_files(spark, lines, root)
    return tables.read_ingested(spark, root)


# Models and forecasts.

def gain_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.gain_direction_model(read_quotes(spark, data_dir))


def instrument_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.instrument_clusters(read_quotes(spark, data_dir))


def next_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.next_price_forecast(read_quotes(spark, data_dir))
