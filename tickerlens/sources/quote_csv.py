"""Quote CSV files under the five Chinese headers.

Reading binds columns by header text (all fields are read as strings and
typed afterwards), so column order and extra columns do not matter. Writing
quotes fields that hold a comma, a quote or a line break, doubles inner
quotes, and keeps spaces around names.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.functions.columns import parse_float, parse_int
from tickerlens.sources.store import new_work_dir

_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


def write_quote_csv(quotes: DataFrame, path: str) -> None:
    """Write quotes as UTF-8 CSV with the Chinese headers, replacing earlier output."""
    out = quotes.select(*[F.col(c).alias(S.HEADER_OF[c]) for c in S.CSV_COLUMNS])
    out.write.mode("overwrite").options(**_OPTIONS).csv(path)


def file_headers(text: DataFrame, headers: list[str]) -> DataFrame:
    """Each text file's line with all of the given headers, and whether any line
    has an odd number of quotes (1) as where a field goes on in the next line."""
    line = F.col("value")
    is_header = reduce(lambda a, b: a & b, (line.contains(h) for h in headers))
    lines = text.select(
        F.col("_metadata.file_path").alias("file"),
        F.when(is_header, F.regexp_replace(line, "^\ufeff", "")).alias("header"),
        (F.length(F.regexp_replace(line, '[^"]', "")) % 2).alias("broken"),
    )
    # Spark finds a group's smallest text by sorting its rows, so equal ones are folded first.
    few = lines.groupBy("file", "header").agg(F.max("broken").alias("broken"))
    return few.groupBy("file").agg(F.min("header").alias("header"), F.max("broken").alias("broken"))


def read_quote_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder of quote CSV files into typed quotes (name, price,
    trades_7d, change_pct, change_amount). Each file's columns bind by its own
    header, so files may differ in their order and in further columns. A file
    with rows but without that header is an error.

    A first pass over the plain lines finds the headers. It also tells whether
    any field holds a line break; only then is each file read in one piece.
    """
    headers = [S.HEADER_OF[c] for c in S.CSV_COLUMNS]
    found = file_headers(spark.read.text(path), headers)
    store = new_work_dir(spark, "csv_headers")
    found.write.parquet(store)
    found = spark.read.parquet(store)
    nameless, broken, most = found.agg(
        F.min(F.when(F.col("header").isNull(), F.col("file"))), F.max("broken"), F.max(F.length("header") - F.length(F.replace("header", F.lit(","))))
    ).first()
    if nameless is not None:
        raise ValueError(f"{nameless} has no line with the headers {', '.join(headers)}")

    columns = [f"c{i}" for i in range(max(len(headers), 1 + (most or 0)))]
    schema = ", ".join(f"{c} string" for c in columns)
    raw = spark.read.schema(schema).options(**_OPTIONS | {"header": False, "multiLine": bool(broken)}).csv(path)
    raw = raw.select(F.col("_metadata.file_path").alias("file"), F.array(*columns).alias("fields"))
    header = F.from_csv("header", schema)
    labels = found.select("file", F.array(*(header[c] for c in columns)).alias("labels"))
    known = F.array(*map(F.lit, headers))
    is_header = F.size(F.array_intersect(F.transform("fields", lambda x: F.regexp_replace(x, "^\ufeff", "")), known)) == len(headers)
    rows = raw.where(~is_header).join(labels, "file")

    def field(c: str):
        return F.get("fields", F.array_position("labels", S.HEADER_OF[c]).cast("int") - 1)

    name = field(S.NAME)
    return rows.select(
        F.when(name != "", name).alias(S.NAME),
        parse_float(field(S.PRICE)).alias(S.PRICE),
        parse_int(field(S.TRADES)).alias(S.TRADES),
        parse_float(field(S.CHANGE_PCT)).alias(S.CHANGE_PCT),
        parse_float(field(S.CHANGE_AMOUNT)).alias(S.CHANGE_AMOUNT),
    )
