"""Delivered quote CSV files, stored one row per physical line.

Line 1 of every file is its header. Columns bind by header text, so files
may order their columns freely and carry extra ones. Data lines whose field
count differs from their header's are rejected; the others become typed
quote rows.

The header of each file is joined back to its data lines by file name. The
header side has one row per file; Spark's adaptive execution broadcasts it
when its measured size is small and shuffles both sides otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.functions.columns import parse_float, parse_int
from tickerlens.functions.csv_fields import csv_fields

FILE_DATE_PATTERN = r"incoming/([0-9]{8})/"


def _clean_lines(lines: DataFrame) -> DataFrame:
    """Drop exact repeats of a delivered file, trailing CRs and the header's byte-order mark."""
    text = F.regexp_replace(F.col("line"), "\r+$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^﻿", "")).otherwise(text)
    return lines.select("file_name", "line_no", "line").distinct().withColumn("text", text)


def _split(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    clean = _clean_lines(lines)
    headers = clean.where(F.col("line_no") == 1).select("file_name", csv_fields(F.col("text")).alias("header"))
    data = clean.where((F.col("line_no") > 1) & (F.col("text") != "")).withColumn("fields", csv_fields(F.col("text")))
    joined = data.join(headers, "file_name", "inner")
    return joined, headers


def _field(label: str) -> Column:
    idx = F.array_position(F.col("header"), label)
    return F.get(F.col("fields"), (idx - 1).cast("int"))


def _typed(df: DataFrame) -> list[Column]:
    name = _field(S.HEADER_OF[S.NAME])
    return [
        F.when(name != "", name).alias(S.NAME),
        parse_float(_field(S.HEADER_OF[S.PRICE])).alias(S.PRICE),
        parse_int(_field(S.HEADER_OF[S.TRADES])).alias(S.TRADES),
        parse_float(_field(S.HEADER_OF[S.CHANGE_PCT])).alias(S.CHANGE_PCT),
        parse_float(_field(S.HEADER_OF[S.CHANGE_AMOUNT])).alias(S.CHANGE_AMOUNT),
    ]


def _classified(lines: DataFrame) -> DataFrame:
    joined, _ = _split(lines)
    return joined.withColumn("_ok", F.size("fields") == F.size("header"))


def load_quote_lines(lines: DataFrame) -> DataFrame:
    """Typed quote rows, one per well-formed data line of every file."""
    ok = _classified(lines).where(F.col("_ok"))
    return ok.select("file_name", "line_no", *_typed(ok))


def quote_line_rejects(lines: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their file's header."""
    bad = _classified(lines).where(~F.col("_ok"))
    return bad.select(
        "file_name",
        "line_no",
        F.lit("field_count").alias("reason"),
        F.size("header").cast("int").alias("expected"),
        F.size("fields").cast("int").alias("found"),
        F.col("text").alias("line"),
    )


def file_date(file_name: str | Column = "file_name") -> Column:
    """The date in a delivered file's folder name (incoming/YYYYMMDD/); NULL when there is none."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.try_to_timestamp(F.regexp_extract(c, FILE_DATE_PATTERN, 1), F.lit("yyyyMMdd")).cast("date")
