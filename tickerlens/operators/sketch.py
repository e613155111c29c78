"""Heavy-hitter sketch: names holding a large share of all rows, in one pass.

Each task counts the names of its own rows and forwards only those holding at
least ``local_share`` of that task's rows, plus the task's row count. A name
that holds at least a share s of all rows holds at least s of some task's
rows, so no heavy name is lost. A forwarded count can miss only the tasks
where the name stayed below the local share, which together is less than
``local_share`` of all rows; that bounds the undercount. The shuffle carries at
most 1/local_share rows per task however many distinct names there are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.shipping import ship_with_tasks
from tickerlens.sources import store

ship_with_tasks(__name__)

_SCHEMA = "name string, is_total boolean, cnt long"


def _local_counts(local_share: float):
    def count(batches):
        totals: dict = {}
        n = 0
        for pdf in batches:
            n += len(pdf)
            vc = pdf["name"].value_counts(dropna=False)
            for k, v in vc.items():
                key = None if (k is None or (isinstance(k, float) and pd.isna(k))) else k
                totals[key] = totals.get(key, 0) + int(v)
        floor = local_share * n
        rows = [(k, False, v) for k, v in totals.items() if v >= floor]
        rows.append((None, True, n))
        yield pd.DataFrame(rows, columns=["name", "is_total", "cnt"])

    return count


def heavy_names(df: DataFrame, name_col: str, min_share: float, local_share: float) -> DataFrame:
    """Names estimated to hold at least min_share - local_share of all rows.

    Every name with a true share of at least min_share is returned; est_rows
    undercounts by less than local_share of all rows; share = est_rows / N.
    """
    local = df.select(F.col(name_col).alias("name")).mapInPandas(_local_counts(local_share), _SCHEMA)
    # The merged candidates are few (at most 1/local_share per task); storing
    # them keeps the data to a single pass, and both the total and the final
    # filter read the stored copy.
    store.work_root(df.sparkSession)
    merged = local.groupBy("is_total", "name").agg(F.sum("cnt").alias("cnt")).checkpoint(eager=True)
    total = merged.select(F.sum(F.when(F.col("is_total"), F.col("cnt")))).scalar()
    cands = merged.where(~F.col("is_total"))
    out = cands.select(
        F.col("name"),
        F.col("cnt").cast("double").alias("est_rows"),
        (F.col("cnt") / total).alias("share"),
    )
    return out.where(F.col("share") >= F.lit(min_share - local_share))
