"""Groups of documents that share most of their word shingles.

An exact similarity join by grouped prefixes. Shingles have one order everywhere,
that of their hashes. Two sets as similar as asked then share shingles within
short prefixes of that order, so only such pairs are compared.

- Documents with equal sets are one class; classes with equal prefixes and size
  are one group. Groups stand for their members until pairs are compared.
- Prefixes are longer than one shared shingle needs: a pair shares `common(n)`.
  Shingles that many documents hold ("warm") are therefore only needed by
  documents whose prefix has that many of them.
- Those documents form families around shared text, meeting at the rarest of
  their warm shingles: as many as leave too few for a similar pair to share.
  Each is compared with one leader for each of these. Two members can be alike, though not both like
  the leader, only if they differ from it in the same places, so a second prefix
  join over the differences finds the rest without comparing all with all. In a
  large family, differences are those from what most members share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.tables import discard, stored

#: Documents that share a shingle and are still compared with each other directly.
WARM = 32
#: Documents whose shingles a task holds at once.
HELD = 256
JOB = "similar_documents"


class Likeness:
    """Bounds that a least Jaccard similarity of a/b sets for sizes of sets."""

    def __init__(self, a: int, b: int) -> None:
        self.a, self.b = a, b

    def differing(self, n):
        """Shingles of a set that a similar one may lack."""
        return (n * (self.b - self.a)) // self.b if isinstance(n, int) else F.floor(n * (self.b - self.a) / self.b)

    def common(self, n: Column) -> Column:
        """Shingles that the prefixes of similar sets share, the smaller having n."""
        return 1 + F.floor(self.differing(n) / 2)

    def prefix(self, n: int) -> int:
        return min(n, self.differing(n) + 1 + self.differing(n) // 2)

    def sizes_fit(self, n: Column, m: Column) -> Column:
        return self.b * F.least(n, m) >= self.a * F.greatest(n, m)

    def holds(self, shared: Column, n: Column, m: Column) -> Column:
        return self.b * shared >= self.a * (n + m - shared)

    def apart(self, total: Column) -> Column:
        """The most places in which similar sets of this total size differ."""
        return F.floor(total * (self.b - self.a) / (self.b + self.a))


def shingles(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of a text's distinct shingles; of all its words, if fewer."""
    words = (text or "").encode("utf-8", "replace").lower().split()  # for bytes, both are about ASCII only
    if not words:
        return np.empty(0, np.uint64)
    # Hashing a word takes less time than finding it among many known ones.
    codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(width, len(words))
    n, mixed = len(words) - width + 1, np.full(1, width, np.uint64)
    for i in range(width):
        mixed = (mixed ^ (mixed >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + codes[i : i + n]
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return np.unique(mixed ^ (mixed >> np.uint64(27)))


def portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same rows, few at a time, as shingles take more memory than texts."""
    for batch in batches:
        for start in range(0, len(batch), HELD):
            yield batch.iloc[start : start + HELD]


def signatures(docs: DataFrame, width: int, like: Likeness) -> DataFrame:
    """Per document: the size of its set, a 128-bit hash of it, its prefix and
    one of that."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                found = shingles(text, width)
                high, low = divmod(xxhash.xxh3_128_intdigest(found.tobytes()), 1 << 64)
                prefix = found[: like.prefix(len(found))]
                rows.append((key, len(found), high - (1 << 63), low - (1 << 63), xxhash.xxh3_128_digest(prefix.tobytes()), prefix.view(np.int64)))
            yield pd.DataFrame(rows, columns=["id", "n", "high", "low", "start", "prefix"])

    return docs.mapInPandas(run, "id string, n bigint, high bigint, low bigint, start binary, prefix array<bigint>")


def sets_of(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """The whole shingle sets of some documents."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in portions(batches):
            found = [shingles(t, width).view(np.int64) for t in batch["text"]]
            yield pd.DataFrame({"id": batch["id"].array, "shingles": found})

    some = docs.join(ids, docs["id"] == ids["needed"], "left_semi")
    return some.mapInPandas(run, "id string, shingles array<bigint>").select(F.col("id").cast("bigint").alias("id"), "shingles")


def candidates(groups: DataFrame, prefixes: DataFrame, like: Likeness) -> tuple[DataFrame, DataFrame]:
    """Pairs of groups to compare, and groups with the leaders of their families."""
    # A group's members share its prefix: it has a mark of its own to meet at.
    own_mark = F.xxhash64("group", F.lit("group"))
    marks = F.when(F.col("members") > 1, F.concat("prefix", F.array(own_mark))).otherwise(F.col("prefix"))
    # Most shingles are in one group only: all else is added to those that are left.
    postings = groups.join(prefixes, "group").select(F.explode(marks).alias("token"), "group", "members")
    weights = postings.groupBy("token").agg(F.sum("members").alias("weight")).where("weight > 1")
    met = stored(postings.select("token", "group").join(weights, "token"), JOB)
    marked = met.withColumns({"warm": F.col("weight") > WARM, "own": F.col("token") == own_mark})
    warmth = marked.groupBy("group").agg(F.count(F.when(F.col("warm") & ~F.col("own"), 1)).alias("warmth"))
    shared = stored(marked.join(warmth.join(groups.select("group", "n"), "group"), "group"), JOB)
    discard(met)

    cold = shared.where("not warm").select("token", "group", "n", "warmth", "own")
    other = cold.toDF("token", "group_b", "n_b", "warmth_b", "own_b")
    met = cold.join(other, "token").where(
        ((F.col("group") < F.col("group_b")) | (F.col("own") & (F.col("group") == F.col("group_b")))) & like.sizes_fit(F.col("n"), F.col("n_b"))
    )
    counted = met.groupBy("group", "group_b").agg(
        F.count("*").alias("met"), F.min(F.least("n", "n_b")).alias("smaller"), F.min(F.least("warmth", "warmth_b")).alias("unseen")
    )
    enough = (F.col("group") == F.col("group_b")) | (F.col("met") + F.col("unseen") >= like.common(F.col("smaller")))

    smallest = F.ceil(F.col("n") * like.a / like.b)
    rarest = Window.partitionBy("group").orderBy("own", "weight", "token")
    families = shared.where("warm").where(F.col("own") | (F.col("warmth") >= like.common(smallest)))
    families = families.withColumn("at", F.row_number().over(rarest)).where(F.col("own") | (F.col("at") <= F.col("warmth") - like.common(smallest) + 1))
    leaders = families.groupBy("token").agg(F.max(F.struct("warmth", (-F.col("group")).alias("group"))).alias("leader"))
    led = families.join(leaders.select("token", (-F.col("leader.group")).alias("leader")), "token").select("leader", "group").distinct()
    pairs, led = stored(counted.where(enough).select("group", "group_b"), JOB), stored(led, JOB)
    discard(shared)
    return pairs, led


def compared(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """Pairs a, b with the sets of both and whether they are similar."""
    with_a = pairs.join(sets.toDF("a", "set_a"), "a")
    both = with_a.join(sets.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.withColumn("linked", like.holds(shared, F.size("set_a"), F.size("set_b")))


def alike(pairs: DataFrame, sets: DataFrame, like: Likeness) -> DataFrame:
    """The pairs a, b whose sets are similar.

    Half of the shingles tell most other pairs apart: they differ there in more
    places than similar sets do in all. Whole sets are only sent to the rest.
    """
    half = F.filter("shingles", lambda t: F.pmod(t, F.lit(2)) == 0)
    halves = sets.select("id", half.alias("half"), F.size("shingles").alias("n"))
    both = pairs.join(halves.toDF("a", "half_a", "n_a"), "a").join(halves.toDF("b", "half_b", "n_b"), "b")
    differing = F.size("half_a") + F.size("half_b") - 2 * F.size(F.array_intersect("half_a", "half_b"))
    near = stored(both.where(differing <= like.apart(F.col("n_a") + F.col("n_b"))).select("a", "b"), JOB)
    links = stored(compared(near, sets, like).where("linked").select("a", "b"), JOB)
    discard(near)
    return links


def centred(rows: DataFrame, like: Likeness) -> tuple[DataFrame, DataFrame]:
    """Members of large families with their differences from what most of the
    family shares, as the leader's own peculiarities are differences of all
    others. Also pairs of members, each with the one nearest to that centre.

    Similar members that have no difference in common are so near to the centre
    that both are like the nearest one, and so need not meet each other.
    """
    large = rows.groupBy("leader").agg(F.count("*").alias("size")).where(F.col("size") > WARM)
    held = rows.join(large, "leader").select("leader", "size", F.explode("tokens").alias("token")).groupBy("leader", "size", "token").count()
    turned = held.where(2 * F.col("count") > F.col("size")).groupBy("leader").agg(F.collect_set("token").alias("turned"))
    turned = large.select("leader").join(turned, "leader", "left").select("leader", F.coalesce("turned", F.array().cast("array<bigint>")).alias("turned"))
    moved = F.concat(F.array_except("tokens", "turned"), F.array_except("turned", "tokens"))
    rows = rows.join(turned, "leader", "left").withColumn("tokens", F.when(F.col("turned").isNull(), F.col("tokens")).otherwise(moved))
    # Sets with no common difference are similar if their distances add up to 0 at most.
    distance = (like.a + like.b) * F.size("tokens") - (like.b - like.a) * F.col("n")
    rows = stored(rows.withColumn("distance", F.when(F.col("turned").isNotNull(), distance)).drop("turned"), JOB)
    nearest = rows.where("distance is not null").groupBy("leader").agg(F.min(F.struct("distance", "member", "component")).alias("nearest"))
    rows = rows.join(nearest, "leader", "left").withColumn("near", F.coalesce(F.col("distance") + F.col("nearest.distance") <= 0, F.lit(False)))
    to_nearest = rows.where("near and component != nearest.component").select(F.col("member").alias("a"), F.col("nearest.member").alias("b"))
    joined = F.when(F.col("near"), F.col("nearest.component")).otherwise(F.col("component"))
    return rows.withColumn("component", joined).drop("distance", "nearest", "near"), to_nearest


def differences(stars: DataFrame, like: Likeness) -> DataFrame:
    """Pairs of a family's members that may be alike though nothing links them
    yet. `stars` has leaders as a, members as b and the component that each
    member is in so far; at least one of such a pair is unlike the leader.

    A member's differences are what it has beside the leader and what it lacks.
    In any one order of them, the first differences of similar members, one more
    than the places in which they may differ, have one in common. Differences
    that are rare in the family come first. Most members have too many that
    nobody shares to be like anyone; a part of all tokens suffices to tell.
    Where similar members first meet, enough differences are left to be shared.
    """
    n = F.size("set_b")
    rows = stars.select(
        F.col("a").alias("leader"), F.col("b").alias("member"), n.alias("n"), "component",
        F.floor(n * (like.b - like.a) / like.a + 1).cast("int").alias("first"),
        F.concat(F.sort_array(F.array_except("set_b", "set_a")), F.sort_array(F.array_except("set_a", "set_b"))).alias("tokens"),
    )
    place = ["leader", "token"]

    def holders(one: DataFrame) -> DataFrame:
        return one.groupBy(place).agg(F.count("*").alias("holders"), (F.min("component") < F.max("component")).alias("meets"))

    part = F.filter("tokens", lambda t: F.pmod(t, F.lit(4)) == 0)
    some = stored(rows.select("leader", "member", "component", "first", F.explode(part).alias("token")), JOB)
    alone = some.join(holders(some).where("not meets"), place).groupBy("leader", "member", "first").count().where("count >= first")
    open_rows = rows.join(alone, ["leader", "member"], "left_anti")
    open_rows, to_nearest = centred(open_rows, like)
    all_of = stored(open_rows.select("leader", F.explode("tokens").alias("token"), "member", "n", "component", "first", F.size("tokens").alias("differs")), JOB)
    rarest = Window.partitionBy("leader", "member").orderBy("holders", "token")
    discard(some)
    one = all_of.join(holders(all_of), place).withColumn("at", F.row_number().over(rarest)).where("at <= first and meets")
    one = one.select(*place, "member", "n", "component", "differs", (F.col("differs") - F.col("at")).alias("left"))
    one = stored(one, JOB)
    discard(all_of)
    two = one.toDF(*place, "member_b", "n_b", "component_b", "differs_b", "left_b")
    apart = like.apart(F.col("n") + F.col("n_b"))
    met = one.join(two, place).where(
        (F.col("member") < F.col("member_b")) & (F.col("component") != F.col("component_b")) & like.sizes_fit(F.col("n"), F.col("n_b"))
        & (F.abs(F.col("differs") - F.col("differs_b")) <= apart)
        & (2 * (1 + F.least("left", "left_b")) >= F.col("differs") + F.col("differs_b") - apart)
    )
    met = stored(met.select(F.col("member").alias("a"), F.col("member_b").alias("b")).unionByName(to_nearest).distinct(), JOB)
    discard(one)
    return met


def components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node that it reaches.

    Links are turned towards ever smaller neighbours until they are stars: first
    larger neighbours, then smaller ones move to the smallest neighbour.
    """
    edges, before = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct(), JOB), None
    while True:
        now = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if now == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        before = now
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v").distinct()
        large = stored(large, JOB)
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).where("u > v")
        old, edges = edges, stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), JOB)
        discard(old, large)


def groups(docs: DataFrame, width: int = 5, threshold: tuple[int, int] = (4, 5), id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: the size of its shingle set and the group that it is in.

    Words are parted by ASCII white space, A-Z count as a-z. Documents whose
    sets have a Jaccard similarity of at least the threshold are linked; a group
    is named by its smallest id, linked over any number of steps. Texts with
    fewer words than a shingle are one shingle; null and empty ones are alone.
    Ids must be whole numbers that name one text each; rows without an id have
    no group. Repeated rows come back as often; other columns are dropped.
    """
    like = Likeness(*threshold)
    id_type = docs.schema[id_column].dataType
    rows = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    signed = stored(signatures(rows, width, like).withColumn("id", F.col("id").cast("bigint")), JOB)
    named = signed.where("n > 0 and id is not null")
    classes = stored(named.groupBy("n", "high", "low", "start").agg(F.min("id").alias("class")), JOB)
    grouped = stored(classes.groupBy("n", "start").agg(F.min("class").alias("group"), F.count("*").alias("members")), JOB)
    members = stored(classes.join(grouped.select("n", "start", "group"), ["n", "start"]).select("class", "group"), JOB)

    prefixes = named.groupBy(F.col("id").alias("group")).agg(F.first("prefix").alias("prefix"))
    group_pairs, led = candidates(grouped, prefixes, like)
    prefixed, signed = signed, stored(signed.select("id", "n", "high", "low"), JOB)
    discard(prefixed)
    pairs = group_pairs.join(members.toDF("a", "group"), "group").join(members.toDF("b", "group_b"), "group_b")
    pairs = stored(pairs.where("group != group_b or a < b").select("a", "b"), JOB)
    led_by = stored(led.join(members, "group").select(F.col("leader").alias("a"), F.col("class").alias("b")).where("a != b"), JOB)
    discard(group_pairs, led, grouped, members)
    needed = pairs.select(F.explode(F.array("a", "b")).alias("needed")).unionByName(led_by.select(F.explode(F.array("a", "b")).alias("needed")))
    sets = stored(sets_of(rows, needed.distinct().select(F.col("needed").cast("string").alias("needed")), width), JOB)

    stars = stored(compared(led_by, sets, like), JOB)
    links = alike(pairs, sets, like)
    found = components(links.unionByName(stars.where("linked").select("a", "b")))
    split = stars.join(found, F.col("b") == F.col("node"), "left").withColumn("component", F.coalesce("component", "b"))
    differ = differences(split, like)
    rest = alike(differ, sets, like)
    discard(pairs, led_by, links, stars, differ, sets)
    found = components(rest.unionByName(found.toDF("a", "b")))

    named_classes = classes.select("n", "high", "low", "class").join(found, F.col("class") == F.col("node"), "left")
    named_classes = stored(named_classes.select("n", "high", "low", F.coalesce("component", "class").alias("component")), JOB)
    return signed.join(named_classes, ["n", "high", "low"], "left").select(
        F.col("id").cast(id_type).alias(id_column), F.col("n").alias("n_shingles"),
        F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).cast(id_type).alias("component_id"),
    )
