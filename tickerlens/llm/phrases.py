"""Phrases whose words occur together far more often than chance explains.

Phrases are counted by length, from single words up. A phrase can only be
frequent if both phrases that it loses a word to are, so each round passes over
all others. What was frequent in the round before comes as a bitmap of fixed
size: it may let through a phrase too many, which is then counted in vain, but
never holds one back.

Most pairs of words are rare although both words are frequent. So pairs are first
counted by their place in such a bitmap, which takes a few bytes for each: only
those whose place is met often enough can be frequent, and are counted as phrases.

A task counts in a burst trie: a shallow trie over word numbers with hash
containers below, which burst into a further level when they grow. When it is
full, its largest subtrees leave as sorted runs. Runs of equal prefix meet in
one partition, where their counts are added up.
"""

from __future__ import annotations

import gc
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.tables import stored

#: Bits of the map of frequent phrases; more phrases than this make rounds slower, not wrong.
MAP_BITS = 1 << 27
#: Entries of a container before it bursts, and of a task's tries before parts of them leave.
BURST, MOST_ENTRIES = 4096, 500_000
#: Words that are looked at together.
AT_ONCE = 1 << 18
#: Places that are counted together, and pairs that a task holds before their places leave.
SLICE, MOST_PAIRS = 1 << 15, 1 << 20
#: Bits of a word's number in a packed key, which holds three words at most.
WORD_BITS, PACKED = 20, 3

#: Stands where a piece ends, among its words; no text in UTF-8 has this byte.
END = b"\xff"
#: Capitals A-Z become small, what ends a piece becomes a line break, tabs become spaces.
FOLDED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + b"\n" * 9 + b" ")


def packed(words: list[np.ndarray]) -> np.ndarray:
    out = words[0]
    for more in words[1:]:
        out = (out << WORD_BITS) | more
    return out


class Level(dict):
    """A level of the trie: subtrees by word number. Everything else is a container."""


class BurstTrie:
    """Counts of phrases of equal length, as numbers of words."""

    def __init__(self, length: int, burst: int = BURST) -> None:
        self.stem = max(1, length - PACKED)  # words that the first level holds together
        self.rest, self.burst = length - self.stem, burst
        self.root, self.entries = Level(), 0

    def add(self, words: list[np.ndarray]) -> None:
        """Count phrases, given as their first words, their second ones and so on."""
        self._add(self.root, packed(words[: self.stem]), packed(words[self.stem :]), self.rest)

    def _add(self, level: Level, heads: np.ndarray, rests: np.ndarray, size: int) -> None:
        order = np.argsort(heads, kind="stable")
        heads, rests = heads[order], rests[order]
        starts = np.flatnonzero(np.diff(heads, prepend=-1))
        keys, ends = rests.tolist(), [*starts[1:].tolist(), len(heads)]
        for head, start, end in zip(heads[starts].tolist(), starts.tolist(), ends):
            node = level.get(head)
            if node is None:
                node = level[head] = Counter()
            if isinstance(node, Level):
                self._add(node, *self._split(rests[start:end], size), size - 1)
                continue
            before = len(node)
            node.update(keys[start:end])
            self.entries += len(node) - before
            if len(node) > self.burst and size > 1:
                level[head] = burst = Level()
                for key, n in node.items():
                    first, rest = self._split(key, size)
                    burst.setdefault(first, Counter())[rest] = n

    @staticmethod
    def _split(key, size: int):
        shift = WORD_BITS * (size - 1)
        return key >> shift, key & ((1 << shift) - 1)

    def __len__(self) -> int:
        return self.entries

    def spill(self, keep: int, at_once: int = 50_000) -> Iterator[tuple[list[np.ndarray], list[int]]]:
        """Remove the largest subtrees until at most `keep` entries are left:
        each one's phrases in order, as they were added, with their counts."""
        sizes = Counter({head: self._size(node) for head, node in self.root.items()})
        heads, lengths, keys, counts = [], [], [], []
        for head, size in sizes.most_common():
            if self.entries <= keep:
                break
            self.entries -= size
            self._empty(self.root.pop(head), self.rest, 0, keys, counts)
            heads.append(head)
            lengths.append(size)
            if len(keys) >= at_once:
                yield self._unpacked(np.repeat(heads, lengths), keys), counts
                heads, lengths, keys, counts = [], [], [], []
        if keys:
            yield self._unpacked(np.repeat(heads, lengths), keys), counts

    def _size(self, node: dict) -> int:
        return sum(map(self._size, node.values())) if isinstance(node, Level) else len(node)

    def _empty(self, node: dict, size: int, before: int, keys: list[int], counts: list[int]) -> None:
        found = sorted(node)
        if isinstance(node, Level):
            for first in found:
                self._empty(node[first], size - 1, before | first << WORD_BITS * (size - 1), keys, counts)
        else:
            keys += [before | key for key in found] if before else found
            counts += map(node.__getitem__, found)

    def _unpacked(self, heads: np.ndarray, keys: list[int]) -> list[np.ndarray]:
        places = [(heads, i) for i in range(self.stem)][::-1] + [(np.array(keys), i) for i in range(self.rest)][::-1]
        return [(numbers >> WORD_BITS * i) & ((1 << WORD_BITS) - 1) for numbers, i in places]


class Vocabulary(dict):
    """Numbers for words by first use, from 1, and a hash for each."""

    def __init__(self) -> None:
        self.hashes = np.zeros(1 << 12, np.uint64)
        self.restart()

    def restart(self) -> None:
        self.clear()
        self[END], self.words = 0, ["\n"]

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self.words)
        self.words.append(word.decode())
        if number == len(self.hashes):
            self.hashes = np.concatenate([self.hashes, np.zeros_like(self.hashes)])
        self.hashes[number] = xxhash.xxh3_64_intdigest(word)
        return number


def places(hashes: np.ndarray, length: int, seed: int) -> np.ndarray:
    """The bit of every phrase of some length, given the hashes of a row of words."""
    mixed = np.full(len(hashes) - length + 1, seed, np.uint64)
    for i in range(length):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[i : len(hashes) - length + 1 + i]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return ((mixed ^ (mixed >> np.uint64(32))) % np.uint64(MAP_BITS)).astype(np.int64)


RUN = "group string, phrase string, n bigint"


def counted_words(texts: DataFrame, most_entries: int = MOST_ENTRIES) -> DataFrame:
    """How often each word occurs in each language, as sorted runs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, Counter] = {}

        def rows() -> Iterator[pd.DataFrame]:
            for group, found in counts.items():
                words = sorted(found)
                yield pd.DataFrame({"group": group, "phrase": [w.decode() for w in words], "n": [found[w] for w in words]})
            counts.clear()

        for batch in batches:
            for group, text in zip(batch["group"], batch["text"]):
                counts.setdefault(group, Counter()).update(folded(text).split())
            if sum(map(len, counts.values())) > most_entries:
                yield from rows()
        yield from rows()

    return texts.mapInPandas(run, RUN)


def counted(texts: DataFrame, length: int, frequent: Broadcast, most_entries: int = MOST_ENTRIES, at_once: int = AT_ONCE) -> DataFrame:
    """How often each phrase of two or more words occurs in each language, as
    sorted runs, without phrases that hold a rare one. `texts` has group and text."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        gc.disable()  # nothing here refers back to itself, and each collection would visit all entries
        known, vocabulary = np.frombuffer(frequent.value, np.uint8), Vocabulary()
        tries: dict[str, BurstTrie] = {}

        def rows(share: float) -> Iterator[pd.DataFrame]:
            """What leaves when each trie keeps a share of its entries."""
            for group, trie in tries.items():
                for numbers, counts in trie.spill(int(share * len(trie))):
                    words = [map(vocabulary.words.__getitem__, n.tolist()) for n in numbers]
                    yield pd.DataFrame({"group": group, "phrase": list(map(" ".join, zip(*words))), "n": counts})

        for batch in batches:
            for group, texts_of_group in batch.groupby("group")["text"]:
                trie = tries.setdefault(group, BurstTrie(length))
                for numbers in numbered_words(texts_of_group, vocabulary, length - 1, at_once):
                    trie.add(phrases(numbers, vocabulary.hashes, length, known, seed_of(group)))
                    if len(vocabulary) > MOST_ENTRIES:
                        yield from rows(0)
                        vocabulary.restart()
                    elif sum(map(len, tries.values())) > most_entries:
                        yield from rows(0.5)
        yield from rows(0)

    return texts.mapInPandas(run, RUN)


def met_places(texts: DataFrame, least: int, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """The places in the map where at least `least` pairs of words fall. Places are
    counted in slices of the map, which hold few rows each, however common a pair is."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary, waiting = Vocabulary(), []

        def rows() -> pd.DataFrame:
            found, counts = np.unique(np.concatenate(waiting), return_counts=True)
            slices, starts = np.unique(found // SLICE, return_index=True)
            within = (found % SLICE).astype(np.int16)
            waiting.clear()
            return pd.DataFrame({"slice": slices, "places": np.split(within, starts)[1:], "counts": np.split(counts, starts)[1:]})

        for batch in batches:
            for group, texts_of_group in batch.groupby("group")["text"]:
                for numbers in numbered_words(texts_of_group, vocabulary, 1, AT_ONCE):
                    whole = (numbers[:-1] > 0) & (numbers[1:] > 0)
                    waiting.append(places(vocabulary.hashes[numbers], 2, seed_of(group))[whole].astype(np.int32))
                    if sum(map(len, waiting)) > most_pairs:
                        yield rows()
                    if len(vocabulary) > MOST_ENTRIES:
                        vocabulary.restart()
        if any(map(len, waiting)):
            yield rows()

    def often(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        found, counts = (rows[c].combine_chunks().flatten().to_numpy() for c in ("places", "counts"))
        return pa.table({"place": key[0].as_py() * SLICE + np.flatnonzero(np.bincount(found, counts) >= least)})

    parts = texts.mapInPandas(run, "slice bigint, places array<smallint>, counts array<bigint>")
    return parts.groupBy("slice").applyInArrow(often, "place bigint")


def seed_of(group: str) -> int:
    return xxhash.xxh32_intdigest(group)


def folded(text: str) -> bytes:
    return text.encode("utf-8", "replace").translate(FOLDED)


def numbered_words(texts: pd.Series, vocabulary: Vocabulary, overlap: int, at_once: int) -> Iterator[np.ndarray]:
    """The words of some texts as numbers, with 0 where a piece ends. Long runs
    of words come in parts, each with the end of the part before it."""
    waiting: list[bytes] = []
    for text in texts:
        waiting += folded(text).replace(b"\n", b" " + END + b" ").split()
        waiting.append(END)
        if len(waiting) >= at_once:
            yield from parts(waiting, vocabulary, overlap, at_once)
            waiting = []
    yield from parts(waiting, vocabulary, overlap, at_once)


def parts(found: list[bytes], vocabulary: Vocabulary, overlap: int, at_once: int) -> Iterator[np.ndarray]:
    for at in range(0, len(found), at_once):
        some = found[max(0, at - overlap) : at + at_once]
        yield np.fromiter(map(vocabulary.__getitem__, some), np.int64, len(some))


def known_size(length: int) -> int:
    """Words of the phrases in the map that helps to count longer ones; pairs have a map of their own."""
    return max(2, length - 1)


def phrases(numbers: np.ndarray, hashes: np.ndarray, length: int, known: np.ndarray, seed: int) -> list[np.ndarray]:
    """The phrases in a row of words, without those that hold a rare one: all
    first words, all second ones and so on."""
    n, size = max(0, len(numbers) - length + 1), known_size(length)
    fits = np.logical_and.reduce([numbers[i : i + n] > 0 for i in range(length)])
    if n:
        bits = places(hashes[numbers], size, seed)
        often = (known[bits >> 3] >> (bits & 7).astype(np.uint8)) & 1 > 0
        fits &= np.logical_and.reduce([often[i : i + n] for i in range(length - size + 1)])
    at = np.flatnonzero(fits)
    return [numbers[at + i] for i in range(length)]


def places_of(frequent: DataFrame) -> DataFrame:
    """The places of frequent phrases in the map."""

    def place(groups: pd.Series, found: pd.Series) -> pd.Series:
        hashes = [np.array([xxhash.xxh3_64_intdigest(w) for w in phrase.encode().split(b" ")], np.uint64) for phrase in found]
        return pd.Series([places(h, len(h), seed_of(g))[0] for g, h in zip(groups, hashes)], dtype="int64")

    return frequent.select(F.pandas_udf(place, "bigint")("group", "phrase").alias("place"))


def bitmap(found: DataFrame) -> bytes:
    """The map with the bits of some places set: MAP_BITS, whatever their number."""
    from_one = found.select((F.col("place") + 1).alias("place"))
    rows = from_one.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    out = bytearray(MAP_BITS // 8)
    for bucket, bits in rows.collect():
        out[(bucket - 1) * len(bits) : bucket * len(bits)] = bits
    return bytes(out)


def collocations(
    docs: DataFrame, longest: int = 5, least: int = 100, first: int = 2000, group_column: str = "lang", text_column: str = "text"
) -> DataFrame:
    """The phrases of 2 to `longest` words that stand out most, for each language.

    A-Z count as a-z. Phrases lie within pieces, which end at .,;:!? and line
    breaks. A phrase that occurs at least `least` times is cut in two where
    that explains it best: its score is floor(1000 * a * n / (l * r)), with its
    count a, its parts' counts l and r, and the language's words n. Phrases
    that only occur within one longer phrase are left out. Returns the `first`
    ones of each language: group, rank, phrase, a, l, r, n, score; ties go to
    the larger count, then to the first in byte order. A null language is
    "und", a null text empty; repeated rows count as often, other columns are
    dropped.
    """
    texts = docs.select(F.coalesce(F.col(group_column).cast("string"), F.lit("und")).alias("group"), F.coalesce(text_column, F.lit("")).alias("text"))
    frequent, known, totals = [], None, None
    for length in range(1, longest + 1):
        runs = counted_words(texts) if length == 1 else counted(texts, length, known)
        prefix = F.substring_index("phrase", " ", 2)  # one word alone may start a large part of all phrases
        counts = runs.repartition("group", prefix).groupBy("group", prefix, "phrase").agg(F.sum("n").alias("a")).select("group", "phrase", "a")
        often = F.col("a") >= least
        counts = stored(counts if length == 1 else counts.where(often), "phrases")
        if length == 1:
            totals = counts.groupBy("group").agg(F.sum("a").alias("n"))
            counts = counts.where(often)
        frequent.append(counts.select("group", "phrase", "a", F.lit(length).alias("length")))
        if length < longest:
            found = met_places(texts, least) if length == 1 else places_of(counts)
            known = docs.sparkSession.sparkContext.broadcast(bitmap(found))
    return ranked(reduce(DataFrame.unionByName, frequent), totals, first).withColumnRenamed("group", group_column)


def ranked(frequent: DataFrame, totals: DataFrame, first: int) -> DataFrame:
    """Score and rank phrases of several words by the counts of their parts."""
    candidates = frequent.where("length > 1").withColumn("words", F.split("phrase", " "))

    def part(start: int | Column, size: Column) -> Column:
        return F.array_join(F.slice("words", start, size), " ")

    last = F.col("length") - 1
    shorter = candidates.where("length > 2").select("group", "a", F.explode(F.array(part(1, last), part(2, last))).alias("phrase"))
    inside = shorter.groupBy("group", "phrase").agg(F.max("a").alias("within"))
    alone = candidates.join(inside, ["group", "phrase"], "left").where("within is null or within < a")

    k = F.col("k")
    cuts = alone.select("*", F.explode(F.sequence(F.lit(1), last)).alias("k"))
    cuts = cuts.select("group", "phrase", "a", "k", part(1, k).alias("left"), part(k + 1, F.col("length") - k).alias("right"))
    counts = frequent.select("group", "phrase", "a")
    cuts = cuts.join(counts.toDF("group", "left", "l"), ["group", "left"]).join(counts.toDF("group", "right", "r"), ["group", "right"])
    cuts = cuts.join(totals, "group")

    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alrn"}
    cuts = cuts.withColumn("above", exact["a"] * 1000 * exact["n"]).withColumn("below", exact["l"] * exact["r"])
    score = F.expr("above div below")
    weakest = cuts.groupBy("group", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("group").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = weakest.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= first)
    return best.select("group", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
