"""Secrets in texts: known forms, and strings too random to be words.

Long strings of letters and digits go through a battery of randomness tests for
the encoding they seem to be in. Whether one can still be ordinary text depends
on how often it changes between digits, small and capital letters for its
length; a text's candidates share one false-discovery rate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.spans import apart_from, let, spans

ASSIGN = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED = r"""^[A-Za-z_]+["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
#: Strings long enough to test, with a letter at least.
CANDIDATE = r"(?<![A-Za-z0-9_-])(?=[0-9_-]*+[A-Za-z])[A-Za-z0-9_-]{16,}+"
#: Strings in the other base64 alphabet, with a sign that the first lacks.
BASE64 = r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9]*+(?:[+/]|={1,2}(?![A-Za-z0-9=])))[A-Za-z0-9+/]{16,}+(?:={1,2}(?![A-Za-z0-9=]))?"

#: How often ordinary strings change their kind of character, per character.
TEXT_CHANGES = 0.08
#: The share of reported strings that may be ordinary ones.
FALSE_DISCOVERIES = 0.001
#: Standard deviations at which a test rejects randomness.
REJECTS = 3.3


def alphabet_size(word: Column) -> Column:
    """Symbols of the encoding that a string seems to be in."""
    return (
        F.when(word.rlike("^[0-9a-f]+$") | word.rlike("^[0-9A-F]+$"), 16.0)
        .when(word.rlike("^[A-Z2-7]+$"), 32.0)
        .when(word.rlike("^[0-9a-z]+$") | word.rlike("^[0-9A-Z]+$"), 36.0)
        .when(word.rlike("^[A-Za-z]+$"), 52.0)
        .otherwise(64.0)
    )


def uniform_z(symbols: Column, n: Column, size: Column) -> Column:
    """Chi-squared test of equally frequent symbols, as a normal deviate."""
    squares = F.aggregate(
        F.array_distinct(symbols), F.lit(0.0), lambda s, c: s + F.pow(F.size(F.filter(symbols, lambda x: x == c)).cast("double"), F.lit(2.0))
    )
    chi = size / n * squares - n
    free = size - 1
    return (F.pow(chi / free, F.lit(1 / 3)) - (1 - 2 / (9 * free))) / F.sqrt(2 / (9 * free))


def runs_z(values: Column, n: Column) -> Column:
    """Runs above and below the mean value, against those of a random order."""

    def test(mean: Column) -> Column:
        def of(above: Column) -> Column:
            high = F.size(F.filter(above, lambda x: x)).cast("double")
            expected = 2 * high * (n - high) / n + 1
            runs = 1 + F.size(F.filter(F.transform(above, lambda x, i: x != F.get(above, i - 1)), lambda x: x))
            return (runs - expected) / F.sqrt(F.greatest(F.lit(0.25), (expected - 1) * (expected - 2) / (n - 1)))

        return let(F.transform(values, lambda v: v > mean), of)

    return let(F.aggregate(values, F.lit(0.0), lambda s, v: s + v) / n, test)


def serial_z(values: Column, n: Column) -> Column:
    """Correlation of each symbol with the next."""

    def test(mean: Column) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda s, v: s + (v - mean) * (v - mean))
        next_to = F.transform(values, lambda v, i: (v - mean) * (F.coalesce(F.get(values, i + 1), mean) - mean))
        return F.aggregate(next_to, F.lit(0.0), lambda s, v: s + v) / F.greatest(total, F.lit(1e-9)) * F.sqrt(n)

    return let(F.aggregate(values, F.lit(0.0), lambda s, v: s + v) / n, test)


def made_of_words(word: Column) -> Column:
    """Whether a path or a string without digits has most characters in runs of
    small letters, as words and joined names do."""
    in_words = F.char_length(word) - F.char_length(F.regexp_replace(word, "[a-z]{3,}", ""))
    return (word.rlike("[+/]") | ~word.rlike("[0-9]")) & (2 * in_words >= F.char_length(word))


def looks_random(word: Column) -> Column:
    def test(symbols: Column) -> Column:
        n = F.size(symbols).cast("double")
        values = F.transform(symbols, lambda c: F.ascii(c).cast("double"))
        return (
            (uniform_z(symbols, n, alphabet_size(word)) < REJECTS)
            & let(values, lambda v: F.abs(runs_z(v, n)) < REJECTS)
            & let(values, lambda v: F.abs(serial_z(v, n)) < REJECTS)
        )

    return ~made_of_words(word) & let(F.filter(F.split(F.rtrim(word, F.lit("=")), ""), lambda c: c != ""), test)


def chance_as_text(word: Column) -> Column:
    """How likely ordinary text of this length changes its kind of character as
    often as this, by a Poisson tail."""
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(F.regexp_replace(word, "[_+/=-]", ""), "[0-9]+", "0"), "[a-z]+", "a"), "[A-Z]+", "A")
    expected = F.char_length(word) * TEXT_CHANGES

    def tail(changes: Column) -> Column:
        term = lambda i: F.exp(-expected + i * F.log(expected) - F.aggregate(F.sequence(F.lit(1), F.greatest(i, F.lit(1))), F.lit(0.0), lambda s, j: s + F.log(j.cast("double"))))
        below = F.when(changes > 0, F.aggregate(F.sequence(F.lit(0), F.greatest(changes - 1, F.lit(0))), F.lit(0.0), lambda s, i: s + term(i))).otherwise(0.0)
        return F.greatest(F.lit(0.0), 1 - below)

    return let(F.greatest(F.char_length(kinds) - 1, F.lit(0)), tail)


def random_spans(text: Column, known: Column) -> Column:
    """Strings that pass all tests, apart from known spans. Where they overlap,
    the one least likely to be text stays."""
    from tickerlens.llm.spans import matches

    rated = F.transform(
        F.concat(matches(text, CANDIDATE), matches(text, BASE64)),
        lambda m: F.struct(m["start"].alias("start"), m["end"].alias("end"), m["found"].alias("found"), chance_as_text(m["found"]).alias("p")),
    )

    def choose(found: Column) -> Column:
        # Benjamini and Hochberg: the largest p that is at most its rank's share.
        ranked = F.array_sort(F.transform(found, lambda m: m["p"]))
        passing = F.filter(ranked, lambda p: p <= F.array_position(ranked, p) * FALSE_DISCOVERIES / F.size(ranked))
        limit = F.coalesce(F.array_max(passing), F.lit(-1.0))
        kept = F.filter(found, lambda m: (m["p"] <= limit) & looks_random(m["found"]))
        by_chance = F.sort_array(F.transform(kept, lambda m: F.struct(m["p"].alias("p"), (m["start"] - m["end"]).alias("size"), m["start"].alias("start"), m["end"].alias("end"))))
        none = F.array().cast("array<struct<p:double,size:int,start:int,end:int>>")
        apart = F.aggregate(by_chance, none, lambda s, m: F.when(F.size(apart_from(F.array(m), s)) > 0, F.array_append(s, m)).otherwise(s))
        return F.transform(
            apart, lambda m: F.struct(m["start"].alias("start"), F.lit(3).alias("kind_no"), m["end"].alias("end"), F.lit("random").alias("kind"))
        )

    return apart_from(let(rated, choose), known)


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """Adds known and found: sorted spans of secrets in the whole text.

    `known` has credentials given a value ("assign"), access key ids ("access")
    and long hexadecimal strings ("hex"); `found` adds strings that only the
    randomness tests reveal ("random"). A null or empty text has no spans.
    Columns named known or found are replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    known = F.sort_array(
        F.concat(
            spans(text, "assign", 0, ASSIGN, lambda m: F.char_length(F.regexp_extract(m, ASSIGNED, 1)) >= 8),
            spans(text, "access", 1, ACCESS),
            spans(text, "hex", 2, HEX),
        )
    )
    return docs.withColumn("known", known).withColumn("found", F.sort_array(F.concat("known", random_spans(text, F.col("known")))))
