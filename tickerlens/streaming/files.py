"""Streaming jobs over arriving quote files.

Delivered CSV files arrive as new Parquet files of their lines (file_name,
line_no, line) in a landing folder; each landing file holds whole delivered
files, so a file's header arrives with its data lines. The file source reads
each landing file exactly once and records that in its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerlens import schema as S
from tickerlens.plans import batch, tables
from tickerlens.sources import store
from tickerlens.streaming.sinks import run_available


def line_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(S.FILE_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def run_file_ingest(stream: DataFrame, root: str, checkpoint: str) -> None:
    """Append typed rows of each new delivered file, quarantining bad lines.

    Each micro-batch is an ingest run (see plans.tables): files already
    recorded as loaded are skipped, and a batch replayed after a stop before
    its commit is loaded again with nothing visible from the first attempt.
    """
    def load(df: DataFrame, batch_id: int) -> None:
        tables.ingest_quote_files(df.sparkSession, df, root)

    run_available(stream.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint))


def run_report_refresh(stream: DataFrame, root: str, checkpoint: str) -> None:
    """After each micro-batch of new files, publish a fresh set of the eight report documents.

    New typed rows are ingested as above. Running per-name sums are kept as a
    versioned table together with the list of ingest runs they include; a
    batch folds in only the partial sums of runs not yet included, so its
    cost follows the new rows and the number of names, not the history. The
    eight documents are then written to staging and published together.
    """
    def refresh(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        ingest_root, totals_root = f"{root}/ingest", f"{root}/totals"
        tables.ingest_quote_files(spark, df, ingest_root)
        committed = _runs(spark, f"{ingest_root}/loaded")
        if not committed:
            return
        prev = store.latest_version_dir(spark, totals_root)
        committed_runs = spark.createDataFrame([(r,) for r in committed], "run string")
        new_runs = committed_runs
        if prev:
            new_runs = committed_runs.join(spark.read.parquet(f"{prev}/runs"), "run", "left_anti")
        current = prev
        if not new_runs.isEmpty():
            current = store.version_dir(totals_root, batch_id + 1)
            if (batch_id + 1) not in store.versions(spark, totals_root):
                rows = spark.read.parquet(f"{ingest_root}/quotes").join(new_runs, "run", "left_semi")
                sums = tables.partial_sums(rows, [])
                if prev:
                    sums = tables.fold_partial_sums(spark.read.parquet(f"{prev}/sums").unionByName(sums))
                staged = store.staging_dir(totals_root)
                sums.write.parquet(f"{staged}/sums")
                committed_runs.write.parquet(f"{staged}/runs")
                current = store.publish(spark, staged, totals_root, batch_id + 1)
        summary_path = f"{store.new_work_dir(spark, 'report_refresh')}/summary"
        tables.summary_from_contributions(spark.read.parquet(f"{current}/sums")).write.parquet(summary_path)
        batch.write_reports_from_summary(spark, spark.read.parquet(summary_path), f"{root}/reports")

    run_available(stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint))


def _runs(spark: SparkSession, folder: str) -> list[str]:
    """Run ids under a folder whose write completed."""
    return [
        name[len("run="):]
        for name in store.list_children(spark, folder)
        if name.startswith("run=") and store.exists(spark, f"{folder}/{name}/_SUCCESS")
    ]


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    return batch.read_reports(spark, f"{root}/reports")
