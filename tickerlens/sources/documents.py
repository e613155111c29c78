"""Writing and reading the eight report documents of a batch run.

Each row of a report becomes one JSON entry on a line of its own. Entries are
written in parallel, in the report's order, and joined to one file per report,
however many names it has. A set of documents is complete before it takes the
place of the earlier one, so a failed run leaves that whole.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens import schema as S
from tickerlens.sources import store


def json_scalar(c: Column) -> Column:
    """JSON text of a double: its number, with NaN and Infinity as bare tokens."""
    inner = F.to_json(F.array(c))
    text = F.substring(inner, F.lit(2), F.length(inner) - 2)
    special = F.when(F.isnan(c), F.lit("NaN")).when(c == F.lit(float("inf")), F.lit("Infinity")).when(
        c == F.lit(float("-inf")), F.lit("-Infinity")
    )
    return F.coalesce(special, text)


def _num(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(x.isNull(), F.lit("null")).otherwise(json_scalar(x))


def _str(c: str | Column) -> Column:
    x = F.col(c) if isinstance(c, str) else c
    return F.to_json(F.array(x)).substr(F.lit(2), F.length(F.to_json(F.array(x))) - 2)


def _key(c: str) -> Column:
    return _str(F.coalesce(F.col(c), F.lit("null")))


def pairs_entry(value: str) -> Column:
    return F.concat(F.lit("["), _str(S.NAME), F.lit(", "), _num(value), F.lit("]"))


def map_entry(value: str) -> Column:
    return F.concat(_key(S.NAME), F.lit(": "), _num(value))


def nested_entry(pct: str, amount: str) -> Column:
    return F.concat(
        _key(S.NAME), F.lit(": [["), _str(S.NAME), F.lit(", "), _num(pct), F.lit(", "), _num(amount), F.lit("]]")
    )


def records_entry(value: str) -> Column:
    return F.concat(
        F.lit("{"), _str(F.lit(S.RECORD_NAME_KEY)), F.lit(": "), _str(S.NAME), F.lit(", "),
        _str(F.lit(S.RECORD_GAIN_KEY)), F.lit(": "), _num(value), F.lit("}"),
    )


#: Opening and closing line of each document shape.
_BRACKETS = {"pairs": "[]", "records": "[]", "map": "{}", "nested": "{}"}

#: Where a viewer opens the documents, below the output folder.
FOLDER = "static/data"


def document_lines(report: str, rows: DataFrame, entry: Column) -> DataFrame:
    """The entries of one report, numbered by ``position``, as lines (report, position, line)."""
    line = F.concat(F.when(F.col("position") > 1, ", ").otherwise("  "), entry)
    return rows.select(F.lit(report).alias("report"), F.col("position").cast("bigint").alias("position"), line.alias("line"))


def write_documents(spark: SparkSession, lines: list[DataFrame], path: str) -> None:
    """Write all eight documents below a folder that does not exist yet.

    Tasks write ranges of the lines. A document's parts are then joined to the
    one file at static/data/NAME.json, without being parsed or held in memory.
    """
    ends = [(r, place, _BRACKETS[shape][i]) for r, shape in S.REPORTS for i, place in enumerate((0, (1 << 63) - 1))]
    everything = reduce(DataFrame.unionByName, lines, spark.createDataFrame(ends, "report string, position bigint, line string"))
    order = ["report", "position"]
    parts = f"{path}/_parts"
    everything.repartitionByRange(*order).sortWithinPartitions(*order).select("report", "line").write.partitionBy("report").text(parts)
    for report, _ in S.REPORTS:
        store.join_files(spark, f"{parts}/report={report}", f"{path}/{FOLDER}/{report}.json")
    store.delete_made(spark, parts)


def publish_set(spark: SparkSession, staged: str, root: str) -> str:
    """Publish a fully written document set as the newest set under root."""
    return store.publish(spark, staged, root)


def place_documents(spark: SparkSession, staged: str, folder: str) -> None:
    """Put each written document in the place of the earlier one below an output folder."""
    for report, _ in S.REPORTS:
        store.replace_file(spark, f"{staged}/{FOLDER}/{report}.json", f"{folder}/{FOLDER}/{report}.json")


def current_set(spark: SparkSession, root: str) -> str | None:
    return store.latest_version_dir(spark, root)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The entries of the documents below a folder, as (report, position, line).

    A file is read in blocks by several tasks; an entry's position is its place
    in its block and the number of entries before that.
    """
    text = spark.read.text(f"{folder}/{FOLDER}/*.json")
    block = ["report", "block"]
    lines = text.select(
        F.regexp_extract("_metadata.file_name", r"^(.+)\.json$", 1).alias("report"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("at"),
        F.col("value").alias("line"),
    ).where(F.length("line") > 1)
    path = store.new_work_dir(spark, "document_lines")
    lines.write.parquet(path)
    lines = spark.read.parquet(path)
    before = Window.partitionBy("report").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = lines.groupBy(block).count().select(*block, F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy(block).orderBy("at"))
    return lines.withColumn("place", place).join(starts, block).select("report", (F.col("start") + F.col("place")).cast("int").alias("position"), "line")


_METRICS = {
    "fundStockHighTrade": ["total_trades"],
    "fundStockPriceChange": ["total_change_amount"],
    "averagePrice": ["avg_price"],
    "weekPriceChange": ["total_change_pct", "total_change_amount"],
    "tradeDaysPrice": ["avg_price"],
    "highVolumeRecommendation": ["total_trades"],
    "stablePriceRecommendation": ["avg_price"],
    "weeklyUpwardTrendRecommendation": ["total_gain_pct"],
}


def number(text: Column) -> Column:
    """A JSON number's text as double; NaN and Infinity come with quotes."""
    return F.btrim(text, F.lit('"')).try_cast("double")


def entries(lines: DataFrame) -> DataFrame:
    """Document lines as (report, position, name, metric, value)."""
    entry = F.regexp_replace("line", "^(, |  )", "")
    item = F.from_json(entry, "array<string>")
    member = F.map_entries(F.from_json(F.concat(F.lit("{"), entry, F.lit("}")), "map<string,string>"))[0]
    change = F.from_json(F.concat(F.lit("{"), entry, F.lit("}")), "map<string,array<array<string>>>")
    row = F.map_values(change)[0][0]
    record = F.from_json(entry, "map<string,string>")
    #: By shape: the name and the values. The nested document repeats the name in its row, where a missing one stays null.
    read = {
        "pairs": (item[0], [item[1]]),
        "map": (member["key"], [member["value"]]),
        "nested": (row[0], [row[1], row[2]]),
        "records": (record[S.RECORD_NAME_KEY], [record[S.RECORD_GAIN_KEY]]),
    }
    out = []
    for shape, (name, values) in read.items():
        for metrics in {tuple(_METRICS[r]) for r, s in S.REPORTS if s == shape}:
            reports = [r for r, s in S.REPORTS if s == shape and tuple(_METRICS[r]) == metrics]
            found = F.array(*(F.struct(F.lit(m).alias("metric"), number(v).alias("value")) for m, v in zip(metrics, values)))
            out.append(lines.where(F.col("report").isin(reports)).select("report", "position", name.alias("name"), F.inline(found)))
    return reduce(DataFrame.unionByName, out)
