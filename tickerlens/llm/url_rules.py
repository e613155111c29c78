"""Allow and block rules for web addresses, by host and path prefix.

A host read backwards by its labels ("example.net" as "net.example.") turns
"this host and its subdomains" into one interval of sorted keys. Addresses and
rules are dealt out by ranges of those keys and sorted; a single sweep then
keeps the rules that are open at the current key on a stack, the widest at the
bottom.
"""

from __future__ import annotations

import json
from bisect import bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Addresses that one range of keys holds on average, up to a number of ranges.
#: A sweep holds only its stack, so larger ranges cost no memory.
ROWS_PER_RANGE, MOST_RANGES = 10_000, 2_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What follows the first :// up to a slash, question mark or hash, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    """Labels in reverse order, each ended by a character below all that hosts use."""
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.", -1)), "\x01"), F.lit("\x01"))


def judge(urls: DataFrame, rules: DataFrame, default: str = "allow", id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """The longest rule that fits each address, and its verdict.

    `rules` has host, path and verdict. A rule fits its host and all
    subdomains if the address's path starts with the rule's path; the most
    characters of host and path win, then the longer host, then the smaller
    verdict. Rules without a host, path or verdict are ignored.

    Returns id, host, path, rule (host and path in one) and verdict. A null
    address or one without :// has an empty host and path. Where no rule fits,
    rule is null and verdict the default. Repeated rows are judged each; other
    columns are dropped.
    """
    rows = urls.select(F.col(id_column).cast("string").alias("id"), F.col(url_column).alias("url"))
    rows = rows.select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    rows = rows.withColumn("key", host_key(F.col("host")))
    # Addresses of one host may be any share of all rows: a number drawn from
    # the row splits their range, and the rules go to every part.
    rows = rows.withColumn("spread", F.xxhash64("id", "path"))
    n = rows.count()
    borders = range_borders(rows, n, min(MOST_RANGES, -(-n // ROWS_PER_RANGE)))
    id_type = urls.schema[id_column].dataType.simpleString()

    ruled = rules.where("host is not null and path is not null and verdict is not null").select(
        F.translate("host", UPPER, LOWER).alias("host"), "path", "verdict"
    )
    ruled = ruled.withColumn("key", host_key(F.col("host")))
    last_key = F.concat(F.expr("substring(key, 1, length(key) - 1)"), F.lit("\x02"))
    ruled = ruled.withColumn(
        "part", F.explode(F.sequence(part_of(borders, F.col("key"), F.lit(-(1 << 63))), part_of(borders, last_key, F.lit(-(1 << 63)))))
    )
    both = ruled.select(
        "part", "key", F.lit(0).alias("kind"), F.lit(0).cast("bigint").alias("spread"), F.lit(None).cast("string").alias("id"), "host", "path", "verdict"
    ).unionByName(
        rows.select(
            part_of(borders, F.col("key"), F.col("spread")).alias("part"), "key", F.lit(1).alias("kind"), "spread", "id", "host", "path", F.lit(None).cast("string").alias("verdict")
        )
    )
    swept = (
        both.repartition(max(1, len(borders) + 1), "part")
        .sortWithinPartitions("part", "key", "kind", "spread")
        .mapInPandas(lambda batches: sweep(batches, default), "id string, host string, path string, rule string, verdict string")
    )
    return swept.withColumn("id", F.col("id").cast(id_type)).withColumnRenamed("id", id_column)


def range_borders(rows: DataFrame, n: int, parts: int) -> list[tuple[str, int]]:
    """Keys that cut the rows into parts of about equal size: at most one per
    part, found on a sample of some hundred rows for each."""
    if parts < 2:
        return []
    drawn = rows.select("key", "spread").sample(min(1.0, 200 * parts / n), seed=7)
    numbered = drawn.groupBy().agg(F.sort_array(F.collect_list(F.struct("key", "spread"))).alias("s")).first()["s"]
    return [tuple(numbered[i * len(numbered) // parts]) for i in range(1, parts)] if numbered else []


def part_of(borders: list[tuple[str, int]], key: Column, spread: Column) -> Column:
    """The number of borders at or below a key, found by halving steps."""
    if not borders:
        return F.lit(0)
    known = F.from_json(F.lit(json.dumps([{"key": k, "spread": s} for k, s in borders])), "array<struct<key: string, spread: bigint>>")
    steps = F.array(*(F.lit(1 << b) for b in reversed(range(len(borders).bit_length()))))
    sought = F.struct(key.alias("key"), spread.alias("spread"))
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(known, at + step - 1) <= sought, at + step).otherwise(at))


class OpenRule:
    """The rules of one host, open while keys start with the host's key."""

    def __init__(self, part: int, key: str, host: str) -> None:
        self.part, self.key, self.host = part, key, host
        self.paths: dict[str, str] = {}
        self.lengths: list[int] = []

    def add(self, path: str, verdict: str) -> None:
        self.paths[path] = min(verdict, self.paths.get(path, verdict))
        self.lengths = sorted({*self.lengths, len(path)})

    def longest(self, path: str) -> str | None:
        for n in self.lengths[bisect_right(self.lengths, len(path)) - 1 :: -1] if self.lengths and self.lengths[0] <= len(path) else []:
            if path[:n] in self.paths:
                return path[:n]
        return None


def sweep(batches: Iterator[pd.DataFrame], default: str) -> Iterator[pd.DataFrame]:
    """Judge addresses that come in order of their keys, each behind the rules
    whose interval begins at or before it."""
    stack: list[OpenRule] = []
    for batch in batches:
        out = []
        for part, key, kind, id_, host, path, verdict in zip(*(batch[c] for c in ("part", "key", "kind", "id", "host", "path", "verdict"))):
            while stack and not (stack[-1].part == part and key.startswith(stack[-1].key)):
                stack.pop()
            if kind == 0:
                if not stack or stack[-1].key != key:
                    stack.append(OpenRule(part, key, host))
                stack[-1].add(path, verdict)
                continue
            best = None
            for rule in stack:
                if (fits := rule.longest(path)) is not None:
                    found = (len(rule.host) + len(fits), len(rule.host), rule.host + fits, rule.paths[fits])
                    best = found if best is None or found[:2] > best[:2] else best
            out.append((id_, host, path, *(best[2:] if best else (None, default))))
        yield pd.DataFrame(out, columns=["id", "host", "path", "rule", "verdict"])
