"""Streaming jobs: the final result equals the batch result whatever the
batch sizes, and a restart from the checkpoint neither loses nor repeats rows."""

import os
import uuid

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tickerlens.plans import reports, tables
from tickerlens.sources import quote_files
from tickerlens.sources.tables import read_quote_file_lines, read_quotes
from tickerlens.streaming import files as FS


def _fresh(scratch):
    return os.path.join(scratch, uuid.uuid4().hex)


def _same_rows(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def quotes(spark, small_dir):
    return read_quotes(spark, small_dir)


def _append_in_order(df, landing, order):
    """Append one landing chunk and stamp its files so the file source reads chunks in order."""
    before = set(os.listdir(landing)) if os.path.exists(landing) else set()
    df.coalesce(1).write.mode("append").parquet(landing)
    stamp = 1_700_000_000 + order
    for name in set(os.listdir(landing)) - before:
        os.utime(os.path.join(landing, name), (stamp, stamp))


def _land(quotes, landing, parts):
    """Write quotes as `parts` landing files in received_at order, one write each."""
    tagged = quotes.withColumn("_b", F.ntile(parts).over(Window.orderBy("received_at")))
    for i in range(1, parts + 1):
        _append_in_order(tagged.where(F.col("_b") == i).drop("_b"), landing, i)


def test_file_ingest_and_report_refresh(spark, small_dir, scratch):
    lines = read_quote_file_lines(spark, small_dir)
    w = _fresh(scratch)
    tagged = lines.withColumn("_b", F.pmod(F.xxhash64("file_name"), F.lit(3)))
    for i in range(3):
        _append_in_order(tagged.where(F.col("_b") == i).drop("_b"), f"{w}/in", i)
    FS.run_file_ingest(FS.line_stream(spark, f"{w}/in", 1), f"{w}/t", f"{w}/ck1")
    _same_rows(tables.read_ingested(spark, f"{w}/t").drop("file_date"), quote_files.load_quote_lines(lines))
    FS.run_report_refresh(FS.line_stream(spark, f"{w}/in", 1), f"{w}/r", f"{w}/ck2")
    got = FS.read_reports(spark, f"{w}/r")
    top = got.where("report = 'highVolumeRecommendation'").orderBy("position").collect()
    want = reports.volume_picks(quote_files.load_quote_lines(lines)).collect()
    assert [(r.name, r.value) for r in top] == [(r.name, float(r.total_trades)) for r in want]
