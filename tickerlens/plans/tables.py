"""Stored quote tables that are kept current by repeated loads.

- A quote table partitioned by trading date, where a batch replaces just the
  dates it holds (dynamic partition overwrite).
- A latest-version table keyed by (name, trade_date, feed): a merge rewrites
  only the trading dates the batch touches, and merging the same rows again
  changes nothing.
- A per-name summary kept current from per-date partial sums, rolled up by
  month; re-merging a date replaces its contribution, a merge re-folds only
  the months it touched, and each merge publishes a whole new summary
  version, so readers never see half a merge.
- An ingest of delivered quote files that records the files it loaded and
  skips them on a rerun; a run that stops before its commit leaves no rows
  visible and its files are loaded again by the next run.
- A CSV export under the Chinese headers.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.functions.columns import gain_pct
from tickerlens.operators.latest import latest_per_key
from tickerlens.sources import quote_files, store
from tickerlens.sources.quote_csv import read_quote_csv, write_quote_csv

# ---------------------------------------------------------------- partitioned


def by_date_for_write(df: DataFrame) -> DataFrame:
    """Group rows by trading date before a date-partitioned write.

    The rebalance hint lets adaptive execution size the write tasks: a busy
    date is split over several tasks and quiet dates share one, so each date
    gets a few well-sized files instead of one file per task.
    """
    return df.hint("rebalance", S.TRADE_DATE)


def write_partitioned(batch: DataFrame, root: str) -> None:
    """Store a batch of quotes, replacing every stored row of the trading dates it holds."""
    (
        by_date_for_write(batch.select(*S.QUOTE_COLUMNS))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(S.TRADE_DATE)
        .parquet(root)
    )


def read_partitioned(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(S.QUOTES_SCHEMA).parquet(root).select(*S.QUOTE_COLUMNS)


# ---------------------------------------------------------------- latest version

UPSERT_KEYS = [S.NAME, S.TRADE_DATE, S.FEED]
UPSERT_ORDER = [S.RECEIVED_AT, S.PRICE, S.TRADES, S.CHANGE_PCT, S.CHANGE_AMOUNT]
UPSERT_COLUMNS = [S.NAME, S.TRADE_DATE, S.FEED, S.PRICE, S.TRADES, S.CHANGE_PCT, S.CHANGE_AMOUNT, S.RECEIVED_AT]


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per (name, trade_date, feed): latest received, then greatest measures."""
    payload = [S.PRICE, S.TRADES, S.CHANGE_PCT, S.CHANGE_AMOUNT, S.RECEIVED_AT]
    return latest_per_key(rows, UPSERT_KEYS, UPSERT_ORDER, payload).select(*UPSERT_COLUMNS)


def upsert_latest(spark: SparkSession, batch: DataFrame, root: str, work_dir: str) -> None:
    """Merge quote rows into the latest-version table stored under root.

    Only the trading dates present in the batch are read back (partition
    pruning through the semi-join), merged and rewritten. The merged dates are
    first materialised in the work folder, because Spark cannot overwrite
    partitions that the same job reads.
    """
    rows = batch.select(*UPSERT_COLUMNS)
    if store.exists(spark, root):
        stored = spark.read.schema(S.QUOTES_SCHEMA).parquet(root).select(*UPSERT_COLUMNS)
        touched = rows.select(S.TRADE_DATE).distinct()
        rows = stored.join(touched, S.TRADE_DATE, "left_semi").unionByName(rows)
    staged = f"{work_dir}/upsert-{uuid.uuid4().hex}"
    latest_versions(rows).write.parquet(staged)
    write_partitioned_latest(spark.read.parquet(staged), root)


def write_partitioned_latest(merged: DataFrame, root: str) -> None:
    (
        by_date_for_write(merged).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(S.TRADE_DATE)
        .parquet(root)
    )


def read_latest_table(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(S.QUOTES_SCHEMA).parquet(root).select(*UPSERT_COLUMNS)


# ---------------------------------------------------------------- summary merge


def date_contributions(quotes: DataFrame) -> DataFrame:
    """Partial sums and counts per (trade_date, name), the unit a merge replaces."""
    return partial_sums(quotes, [S.TRADE_DATE])


def partial_sums(quotes: DataFrame, by: list[str]) -> DataFrame:
    """Per name (and the given columns): counts and sums from which the summary is folded."""
    return quotes.groupBy(*by, S.NAME).agg(
        F.count(F.lit(1)).alias("quote_rows"),
        F.sum(S.TRADES).alias("sum_trades"),
        F.sum(F.col(S.PRICE).cast("double")).alias("sum_price"),
        F.count(S.PRICE).alias("n_price"),
        F.sum(F.col(S.CHANGE_PCT).cast("double")).alias("sum_pct"),
        F.sum(F.col(S.CHANGE_AMOUNT).cast("double")).alias("sum_amount"),
        F.sum(gain_pct().cast("double")).alias("sum_gain"),
    )


def fold_partial_sums(parts: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Add up partial sums of the same name (and ``by`` columns); they are associative."""
    return parts.groupBy(*(by or []), S.NAME).agg(
        *[F.sum(c).alias(c) for c in ("quote_rows", "sum_trades", "sum_price", "n_price", "sum_pct", "sum_amount", "sum_gain")]
    )


def summary_from_contributions(parts: DataFrame) -> DataFrame:
    """Fold per-date partial sums into one row per name.

    Sums skip NULL partials, so a name whose values are all NULL stays NULL;
    NaN propagates; the mean is the summed prices over the counted prices.
    """
    out = parts.groupBy(S.NAME).agg(
        F.sum("quote_rows").alias("quote_rows"),
        F.sum("sum_trades").cast("long").alias("total_trades"),
        F.sum("sum_price").alias("_sp"),
        F.sum("n_price").alias("_np"),
        F.sum("sum_pct").alias("total_change_pct"),
        F.sum("sum_amount").alias("total_change_amount"),
        F.sum("sum_gain").alias("total_gain_pct"),
    )
    avg = F.when(F.col("_np") > 0, F.col("_sp") / F.col("_np"))
    return out.select(
        S.NAME, "quote_rows", "total_trades", avg.alias("avg_price"),
        "total_change_pct", "total_change_amount", "total_gain_pct",
    )


def merge_summary(spark: SparkSession, quotes_batch: DataFrame, root: str) -> str:
    """Merge the quotes of the trading dates in a batch into the stored summary.

    Each date's partial sums replace that date's earlier ones. The months
    holding those dates are then re-folded into monthly partial sums, and the
    summary is folded from the monthly sums (never from the quotes, and not
    from every day of history) and published as a new version.
    """
    parts_root, months_root = f"{root}/contributions", f"{root}/months"
    contributions = date_contributions(quotes_batch)
    (
        by_date_for_write(contributions)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(S.TRADE_DATE)
        .parquet(parts_root)
    )
    month = F.trunc(F.col(S.TRADE_DATE), "month").alias("month")
    touched = quotes_batch.select(month).distinct()
    stored = spark.read.parquet(parts_root).withColumn("month", month)
    monthly = fold_partial_sums(stored.join(touched, "month", "left_semi"), ["month"])
    (
        monthly.hint("rebalance", "month")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(months_root)
    )
    summary_root = f"{root}/summary"
    staged = store.staging_dir(summary_root)
    summary_from_contributions(spark.read.parquet(months_root)).write.parquet(staged)
    return store.publish(spark, staged, summary_root)


def read_summary(spark: SparkSession, root: str) -> DataFrame:
    current = store.latest_version_dir(spark, f"{root}/summary")
    if current is None:
        raise FileNotFoundError(f"no summary has been merged under {root}")
    return spark.read.parquet(current)


# ---------------------------------------------------------------- ingest

INGEST_COLUMNS = ["file_name", "line_no", "file_date", *S.CSV_COLUMNS]


def typed_rows(lines: DataFrame) -> DataFrame:
    """The quote rows of delivered lines, with the date of their file."""
    return quote_files.load_quote_lines(lines).withColumn("file_date", quote_files.file_date()).select(*INGEST_COLUMNS)


def ingest_quote_files(spark: SparkSession, lines: DataFrame, root: str) -> str | None:
    """Load the files in ``lines`` that no earlier run has loaded.

    Typed rows go to root/quotes/run=ID and rejected lines to
    root/quarantine/run=ID; writing root/loaded/run=ID, the list of files the
    run loaded, is the commit. Readers take rows only from committed runs, so
    a run that stopped before its commit is invisible and its files are
    picked up again. Returns the run id, or None when nothing was new.
    """
    loaded_root = f"{root}/loaded"
    if runs := committed_runs(spark, root):
        done = spark.read.parquet(*(f"{loaded_root}/{r}" for r in runs)).select("file_name")
        lines = lines.join(done, "file_name", "left_anti")
    files = lines.select("file_name").distinct()
    if files.isEmpty():
        return None
    run = f"r{uuid.uuid4().hex}"  # a letter first, so the folder value always reads back as text
    typed_rows(lines).write.parquet(f"{root}/quotes/run={run}")
    quote_files.quote_line_rejects(lines).write.parquet(f"{root}/quarantine/run={run}")
    files.write.parquet(f"{loaded_root}/run={run}")
    return run


def committed_runs(spark: SparkSession, root: str) -> list[str]:
    """Folders of the runs whose list of files was written to its end."""
    loaded = f"{root}/loaded"
    return [r for r in store.list_children(spark, loaded) if r.startswith("run=") and store.exists(spark, f"{loaded}/{r}/_SUCCESS")]


def _committed(spark: SparkSession, root: str, part: str, made: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """What all finished runs stored; without any, no rows of the columns that `made` gives."""
    folders = [f"{root}/{part}/{r}" for r in committed_runs(spark, root)]
    if not folders:
        return made(spark.createDataFrame([], "file_name string, line_no int, line string"))
    return spark.read.parquet(*folders)


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    return _committed(spark, root, "quotes", typed_rows).select(*INGEST_COLUMNS)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _committed(spark, root, "quarantine", quote_files.quote_line_rejects)


# ---------------------------------------------------------------- CSV export

export_csv = write_quote_csv
read_exported_csv = read_quote_csv
