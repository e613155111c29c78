"""Readers for the stored Parquet tables.

Every reader returns a lazy DataFrame; Catalyst prunes the columns a job does
not use and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, table: str) -> str:
    """Location of one stored table inside a data folder."""
    return os.path.join(data_dir, f"{table}.parquet")


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def read_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quote feed: one row per quote message, in arrival order."""
    return read_table(spark, data_dir, "quotes")


def read_quote_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of delivered quote CSV files."""
    return read_table(spark, data_dir, "quote_file_lines")


def read_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlists")


def read_report_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report documents stored by earlier batch runs."""
    return read_table(spark, data_dir, "report_docs")
