"""The whole batch: quote files in, eight report documents out.

The per-name summary is computed once, with one shuffle of the quotes, and
written to the run's work folder; every report, including the top-traded
list that two of them share, is then a small query over that summary. The
eight documents go to a staging folder and are published together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.functions.columns import ranking_order
from tickerlens.operators.aggregate import name_summary
from tickerlens.operators.position import positioned
from tickerlens.operators.rank import ranked_top_k
from tickerlens.plans.reports import K, MIN_PRICE, MIN_TRADES
from tickerlens.sources import documents as D
from tickerlens.sources import store
from tickerlens.sources.quote_csv import read_quote_csv


def top_traded(summary: DataFrame, k: int = K) -> DataFrame:
    """The k most traded names with their measures, numbered by rank."""
    return ranked_top_k(summary, ranking_order("total_trades"), k)


def report_lines(summary: DataFrame, top: DataFrame, k: int = K) -> list[DataFrame]:
    """The lines of every report's document, from the per-name summary.

    ``top`` is the top-traded list, shared by the change and price reports.
    """
    def first(rows: DataFrame, measure: str) -> DataFrame:
        return ranked_top_k(rows, ranking_order(measure), k).withColumnRenamed("rank", "position")

    ranked = top.withColumnRenamed("rank", "position")
    by_name = positioned(summary.select(S.NAME, "total_change_amount"), [F.col(S.NAME).asc_nulls_last()])
    by_price = positioned(summary.select(S.NAME, "avg_price"), ranking_order("avg_price"))
    by_trades, over_price = D.pairs_entry("total_trades"), F.col("avg_price") > MIN_PRICE
    return [
        D.document_lines("fundStockHighTrade", first(summary.where(F.col("total_trades") > MIN_TRADES), "total_trades"), by_trades),
        D.document_lines("fundStockPriceChange", by_name, D.pairs_entry("total_change_amount")),
        D.document_lines("averagePrice", by_price, D.map_entry("avg_price")),
        D.document_lines("weekPriceChange", ranked, D.nested_entry("total_change_pct", "total_change_amount")),
        D.document_lines("tradeDaysPrice", ranked, D.pairs_entry("avg_price")),
        D.document_lines("highVolumeRecommendation", first(summary, "total_trades"), by_trades),
        D.document_lines("stablePriceRecommendation", first(summary.where(over_price), "avg_price"), D.pairs_entry("avg_price")),
        D.document_lines("weeklyUpwardTrendRecommendation", first(summary.where("total_gain_pct is not null"), "total_gain_pct"), D.records_entry("total_gain_pct")),
    ]


def write_documents(spark: SparkSession, quotes: DataFrame, staged: str, work_dir: str) -> None:
    """Compute the eight reports from quotes and write their documents below a new folder."""
    summary_path = f"{work_dir}/summary"
    name_summary(quotes).write.mode("overwrite").parquet(summary_path)
    write_from_summary(spark, spark.read.parquet(summary_path), staged)


def write_from_summary(spark: SparkSession, summary: DataFrame, staged: str) -> None:
    """As above, from a stored per-name summary."""
    store.work_root(spark)  # makes sure the session has a checkpoint folder
    # The top-traded list is computed once and stored; both reports that use it read that copy.
    top = top_traded(summary).checkpoint(eager=True)
    D.write_documents(spark, report_lines(summary, top), staged)


def write_reports(spark: SparkSession, quotes: DataFrame, out_root: str, work_dir: str) -> str:
    """Write the eight documents of these quotes and publish them as the newest set under out_root."""
    staged = store.staging_dir(out_root)
    write_documents(spark, quotes, staged, work_dir)
    return D.publish_set(spark, staged, out_root)


def write_reports_from_summary(spark: SparkSession, summary: DataFrame, out_root: str) -> str:
    """Write the eight documents from a stored per-name summary and publish them as one set."""
    staged = store.staging_dir(out_root)
    write_from_summary(spark, summary, staged)
    return D.publish_set(spark, staged, out_root)


def csv_folder_reports(spark: SparkSession, csv_path: str, out: str) -> None:
    """Read a folder of quote CSV files and write its eight report documents to
    static/data/NAME.json below an output folder, replacing earlier ones."""
    staged = store.staging_dir(out)
    write_documents(spark, read_quote_csv(spark, csv_path), staged, store.new_work_dir(spark, "csv_folder_reports"))
    D.place_documents(spark, staged, out)
    store.delete_made(spark, staged)


def read_reports(spark: SparkSession, out_root: str) -> DataFrame:
    """The current document set, flattened to (report, position, name, metric, value)."""
    current = D.current_set(spark, out_root)
    if current is None:
        return spark.createDataFrame([], "report string, position int, name string, metric string, value double")
    return read_documents(spark, current)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents below a folder, flattened in the same way."""
    return D.entries(D.read_lines(spark, folder))
