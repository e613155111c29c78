"""Name normalisation, the one place where Spark has no built-in.

Unicode NFKC folding (full-width letters, ideographic spaces) is not a Spark
expression, so it runs as an Arrow-batched pandas UDF. Callers apply it to
distinct names only, after a partial aggregate has folded the repeated rows,
so the Python side sees each spelling once per task.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerlens.functions.shipping import ship_with_tasks

ship_with_tasks(__name__)


def normal_form(name: str | None) -> str | None:
    """NFKC form, trimmed of white space, upper-cased."""
    if name is None:
        return None
    return unicodedata.normalize("NFKC", name).strip().upper()


@F.pandas_udf(T.StringType())
def normal_name(names: pd.Series) -> pd.Series:
    return names.map(normal_form, na_action="ignore")
