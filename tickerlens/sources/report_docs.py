"""Readers of stored report documents.

Each document body is outlined once (see functions.report_json); shape
checks, ordering and flattening are Spark expressions over that outline.
Positions are 1-based in text order, and a key written twice stays twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.functions.report_json import document_outline


def outlined(docs: DataFrame) -> DataFrame:
    """Documents with their outline in column ``o``."""
    return docs.withColumn("o", document_outline(F.col("body")))


def _all(kind: str) -> Column:
    return F.forall(F.col("o.entries"), lambda e: e["kind"] == kind)


def shape_parses(shape: Column, strict_map: bool = False) -> Column:
    """True when the outlined body is JSON of the given shape.

    pairs: array of arrays; map: object (of numbers when strict_map);
    nested: object of arrays; records: array of objects.
    """
    top = F.col("o.top")
    map_ok = (top == "object") & (_all("number") if strict_map else F.lit(True))
    return F.coalesce(
        F.when(shape == "pairs", (top == "array") & _all("array"))
        .when(shape == "map", map_ok)
        .when(shape == "nested", (top == "object") & _all("array"))
        .when(shape == "records", (top == "array") & _all("object")),
        F.lit(False),
    )


def report_of(path: str | Column = "path") -> Column:
    """Report file name of a document path, without folders and .json."""
    p = F.col(path) if isinstance(path, str) else path
    return F.regexp_extract(p, r"([^/]+)\.json$", 1)


def _entries(docs: DataFrame, shape: str) -> DataFrame:
    parsed = outlined(docs.where(F.col("shape") == shape)).where(shape_parses(F.lit(shape)))
    return parsed.select("doc_id", F.posexplode("o.entries").alias("pos", "e")).withColumn(
        "position", (F.col("pos") + 1).cast("int")
    )


def pairs_doc_entries(docs: DataFrame) -> DataFrame:
    """Rows of pairs documents: name (item 1 as text) and value (item 2 as double)."""
    return _entries(docs, "pairs").select(
        "doc_id", "position", F.col("e.item1").alias("name"), F.col("e.item2").alias("value")
    )


def map_doc_entries(docs: DataFrame) -> DataFrame:
    """Members of map documents in text order: key and numeric value."""
    return _entries(docs, "map").select("doc_id", "position", F.col("e.key").alias("name"), F.col("e.num").alias("value"))


def nested_doc_entries(docs: DataFrame) -> DataFrame:
    """Inner rows of nested documents; an empty list gives one row of NULLs."""
    e = _entries(docs, "nested")
    flat = e.select(
        "doc_id", F.col("position").alias("key_position"), F.col("e.key").alias("name"),
        F.posexplode_outer("e.inner").alias("rpos", "r"),
    )
    return flat.select(
        "doc_id", "key_position", "name",
        F.when(F.col("rpos").isNotNull(), (F.col("rpos") + 1).cast("int")).alias("row_position"),
        F.col("r.item1").alias("row_name"),
        F.col("r.item2").alias("change_pct"),
        F.col("r.item3").alias("change_amount"),
    )


def records_doc_entries(docs: DataFrame) -> DataFrame:
    """Elements of gain-pick record documents: name and total gain percent."""
    return _entries(docs, "records").select(
        "doc_id", "position", F.col("e.rec_name").alias("name"), F.col("e.rec_gain").alias("total_gain_pct")
    )


def entry_names(shape: Column) -> Column:
    """The name of every entry, by shape: pairs item 1, map and nested keys, records member."""
    return F.transform(
        F.col("o.entries"),
        lambda e: F.when(shape == "pairs", e["item1"])
        .when(shape.isin("map", "nested"), e["key"])
        .when(shape == "records", e["rec_name"]),
    )


def report_doc_health(docs: DataFrame) -> DataFrame:
    """Per document: parses in its declared shape, entries as written, repeated names."""
    o = outlined(docs)
    parses = shape_parses(F.col("shape"), strict_map=True)
    names = F.filter(entry_names(F.col("shape")), lambda n: n.isNotNull())
    repeated = F.size(names) - F.size(F.array_distinct(names))
    return o.select(
        "doc_id",
        "shape",
        parses.alias("parses"),
        F.when(parses, F.size("o.entries")).cast("int").alias("entries"),
        F.when(parses, repeated).cast("int").alias("repeated_names"),
    )


def _report_shape() -> Column:
    """Expected shape of a document, from its report file name."""
    rep = report_of("path")
    expr = None
    for name, shape in S.REPORTS:
        expr = F.when(rep == name, F.lit(shape)) if expr is None else expr.when(rep == name, F.lit(shape))
    return expr


def latest_complete_run(docs: DataFrame) -> DataFrame:
    """The newest run whose eight documents are all present and parse in their shape."""
    valid = (
        outlined(docs.where(report_of("path").isin([r for r, _ in S.REPORTS])))
        .where(shape_parses(_report_shape()))
        .groupBy("run_id")
        .agg(F.countDistinct(report_of("path")).alias("reports"))
        .where(F.col("reports") == len(S.REPORTS))
    )
    runs = docs.groupBy("run_id").agg(F.max("written_at").alias("written_at"), F.count(F.lit(1)).alias("documents"))
    complete = runs.join(valid.select("run_id"), "run_id", "left_semi")
    return complete.orderBy(F.col("written_at").desc(), F.col("run_id").desc()).limit(1)


RUN_CHANGE_REPORTS = (
    "fundStockHighTrade",
    "highVolumeRecommendation",
    "stablePriceRecommendation",
    "tradeDaysPrice",
    "weeklyUpwardTrendRecommendation",
    "weekPriceChange",
)


def report_run_changes(docs: DataFrame) -> DataFrame:
    """Names that entered or left each top-20 report between consecutive runs holding it."""
    from pyspark.sql import Window

    sel = outlined(docs.withColumn("report", report_of("path")).where(F.col("report").isin(list(RUN_CHANGE_REPORTS))))
    shape = _report_shape()
    ok = sel.where(shape_parses(shape))
    names = (
        ok.select("report", "run_id", F.explode(entry_names(shape)).alias("name"))
        .where(F.col("name").isNotNull())
        .distinct()
    )
    runs = ok.select("report", "run_id").distinct()
    w = Window.partitionBy("report").orderBy("run_id")
    pairs = runs.withColumn("previous_run_id", F.lag("run_id").over(w)).where(F.col("previous_run_id").isNotNull())
    cur = pairs.join(names, ["report", "run_id"])
    prev = pairs.join(
        names.withColumnRenamed("run_id", "previous_run_id"), ["report", "previous_run_id"]
    )
    entered = cur.join(prev, ["report", "run_id", "previous_run_id", "name"], "left_anti").withColumn(
        "change", F.lit("entered")
    )
    left = prev.join(cur, ["report", "run_id", "previous_run_id", "name"], "left_anti").withColumn(
        "change", F.lit("left")
    )
    cols = ["report", "run_id", "previous_run_id", "name", "change"]
    return entered.select(*cols).unionByName(left.select(*cols))


def chart_price_series(docs: DataFrame) -> DataFrame:
    """Bar chart data from tradeDaysPrice documents: name and mean price per element, in file order."""
    o = outlined(docs.where(F.col("path").endswith("tradeDaysPrice.json"))).where(F.col("o.top") == "array")
    e = o.select("doc_id", F.posexplode("o.entries").alias("pos", "e"))
    return e.select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.item1").alias("name"), F.col("e.item2").alias("avg_price"),
    )


def chart_change_series(docs: DataFrame) -> DataFrame:
    """Dual-axis chart data from weekPriceChange documents: percent and amount of each key's first row."""
    o = outlined(docs.where(F.col("path").endswith("weekPriceChange.json"))).where(F.col("o.top") == "object")
    e = o.select("doc_id", F.posexplode("o.entries").alias("pos", "e"))
    first = F.get(F.col("e.inner"), 0)
    series = F.array(
        F.struct(F.lit("change_pct").alias("series"), first["item2"].alias("value")),
        F.struct(F.lit("change_amount").alias("series"), first["item3"].alias("value")),
    )
    return e.select(
        "doc_id", (F.col("pos") + 1).cast("int").alias("position"), F.col("e.key").alias("name"),
        F.inline(series),
    )
