"""Quality rules for documents and for the hosts that they come from.

Documents fail by rules of their own. A host's share of failing documents,
drawn towards the share that is usual by a beta prior fitted to all hosts,
decides whether its other documents go too: a host with few documents needs
more evidence.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.spans import let
from tickerlens.llm.tables import stored

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: A host is rejected where more than this share of the documents that would
#: usually pass fail.
HOST_LIMIT = 0.5
#: Bits of a window's place in its text; the rest of a long holds its hash.
PLACE_BITS = 24


def words_of(text: Column) -> Column:
    return F.filter(F.split(text, "[\\x20\\x09-\\x0D]+"), lambda w: w != "")


def repeated_words(words: Column) -> Column:
    """Words inside of three-word windows that the text has twice or more.

    Hashes of the windows, with their places, are sorted, so that equal ones
    become neighbours.
    """

    def windows(w: Column) -> Column:
        def packed(word: Column, i: Column) -> Column:
            code = F.xxhash64(word, F.get(w, i + 1), F.get(w, i + 2))
            return F.shiftleft(code, PLACE_BITS).bitwiseOR(i.cast("bigint"))

        place = lambda x: x.bitwiseAND((1 << PLACE_BITS) - 1).cast("int")
        window = lambda x: F.slice(w, place(x) + 1, F.lit(3))
        same = lambda a, b: (F.shiftright(a, PLACE_BITS) == F.shiftright(b, PLACE_BITS)) & (window(a) == window(b))

        def covered(places: Column) -> Column:
            return F.aggregate(
                F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3)))), F.lit(0), lambda s, n: s + n
            )

        def repeats(codes: Column) -> Column:
            twice = F.filter(codes, lambda x, i: F.coalesce(same(x, F.get(codes, i - 1)), F.lit(False)) | F.coalesce(same(x, F.get(codes, i + 1)), F.lit(False)))
            return let(F.sort_array(F.transform(twice, place)), covered)

        return let(F.sort_array(F.transform(F.slice(w, F.lit(1), F.size(w) - 2), packed)), repeats)

    return F.when(F.size(words) >= 4, let(words, windows)).otherwise(0)


def measures(text: Column) -> dict[str, Column]:
    """Counts of a text that the rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.translate(x, SPACES, "") != "")
    repeats = let(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    counts = let(words_of(text), lambda w: F.struct(F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words")))
    return {
        "counts": counts,
        "repeats": repeats,
        "word_chars": F.char_length(F.translate(text, SPACES, "")),
        "n_symbols": F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, "")),
    }


MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measured(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds the MEASURES; base_failed, which tells that a text is too short or
    mostly repeats itself; and rules_failed, which adds texts that are full of
    symbols or repeat their lines.

    One repeated line does not count: short texts often end with their heading.
    """
    rows = docs.withColumns(measures(F.col(text_column)))
    rows = rows.withColumns({m: F.col(f"counts.{m}") for m in ("n_words", "n_repeat_words")} | {"n_dup_lines": F.col("repeats.n_dup_lines")})
    base = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    more = (2 * F.col("n_symbols") > F.col("n_words")) | (10 * (F.col("n_dup_lines") - 1) > 3 * F.col("repeats.n_lines"))
    rows = rows.withColumns({m: F.col(m).cast("bigint") for m in MEASURES} | {"base_failed": base, "rules_failed": base | more})
    return rows.drop("counts", "repeats")


def host_rates(rows: DataFrame, host: str) -> DataFrame:
    """Documents, failures and the shrunken failure rate of every host, and as
    `excess` the share of failures among documents that would usually pass.

    The prior's mean is the rate of all documents; its weight follows from how
    much more the hosts' rates differ than chance alone would make them.
    """
    hosts = rows.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n"), F.sum(F.col("rules_failed").cast("bigint")).alias("failed"))
    n = F.col("n").cast("double")
    total = hosts.agg(
        F.count("*").alias("hosts"), F.sum(n).alias("n"), F.sum("failed").alias("failed"),
        F.sum(n * n).alias("squares"), F.sum(F.col("failed") * F.col("failed") / n).alias("rates"),
    ).first()
    mean, weight = 0.0, 1.0
    if total["n"]:
        mean = total["failed"] / total["n"]
        chance = mean * (1 - mean)
        between = total["rates"] - total["n"] * mean * mean
        extra = (between - (total["hosts"] - 1) * chance) / max(1e-9, total["n"] - total["squares"] / total["n"])
        weight = min(1e6, max(1.0, chance / max(extra, 1e-9) - 1))
    rates = hosts.withColumn("rate", (F.col("failed") + mean * weight) / (n + weight))
    return rates.withColumn("excess", (F.col("rate") - mean) / max(1e-9, 1 - mean))


def judge(docs: DataFrame, host_column: str = "source", text_column: str = "text") -> DataFrame:
    """All rows with their MEASURES, base_failed, rules_failed and kept.

    kept is false where a document fails any rule itself or its host's excess
    of failures is above HOST_LIMIT. Documents without a host form one host. A null or empty text
    has no words and fails. Columns with the names of results are replaced.
    """
    rows = stored(measured(docs, text_column), "quality_rules")
    verdicts = host_rates(rows, host_column).select(F.col("host").alias("judged_host"), (F.col("excess") > HOST_LIMIT).alias("host_rejected"))
    joined = rows.join(verdicts, F.col(host_column).eqNullSafe(F.col("judged_host")), "left")
    return joined.withColumn("kept", ~F.col("rules_failed") & ~F.col("host_rejected")).drop("judged_host", "host_rejected")
