"""Groups of similar documents against a comparison of all pairs."""

import random
import tracemalloc

import pytest
from pyspark.sql import functions as F

from tickerlens.llm import similar


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        at = rng.randrange(len(words))
        rng.choice((lambda: words.pop(at), lambda: words.insert(at, f"n{rng.randrange(9999)}"), lambda: words.__setitem__(at, f"r{rng.randrange(9999)}")))()
    return words


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (2, "A b\tC d")], "doc_id bigint, text string")
    got = sorted(map(tuple, similar.groups(docs, 3).collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 2, 1), (None, 2, None), (2, 2, 1)], key=str)
    assert similar.groups(docs.limit(0)).count() == 0


def test_rare_words_take_no_lasting_memory():
    tracemalloc.start()
    for i in range(200):
        similar.shingles(" ".join(f"w{j}" for j in range(500 * i, 500 * i + 500)), 3)
    left, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert left < 1 << 20


def test_whole_sets_go_to_near_pairs_only(spark, monkeypatch):
    """Sets that share a third are told apart by half of their shingles."""
    sets = spark.createDataFrame([(i, [*range(200), *range(1000 * i, 1000 * i + 400)]) for i in range(1, 9)] + [(9, [*range(200), *range(1000, 1401)])], "id bigint, shingles array<bigint>")
    pairs = sets.select(F.col("id").alias("a")).join(sets.select(F.col("id").alias("b"))).where("a < b")
    whole, compared = [], similar.compared
    monkeypatch.setattr(similar, "compared", lambda near, *rest: whole.append(near.count()) or compared(near, *rest))
    assert [tuple(r) for r in similar.alike(pairs, sets, similar.Likeness(9, 10)).collect()] == [(1, 9)]
    assert whole == [1]


def test_members_of_a_large_family_do_not_all_meet(spark):
    """Made-up sets that each differ from one text in places of their own, and
    from their leader also in its places. Two of them are alike."""
    base, own = set(range(1000, 1100)), lambda i, k: set(range(10_000 * i, 10_000 * i + k))
    members = {i: (base - {1000 + i % 90, 1001 + i % 90, 1002 + i % 90}) | own(i, 8) for i in range(2, 202)}
    members[300] = members[2] - {1050} | {7}
    leader = (base - {1095, 1096, 1097}) | own(1, 8)
    rows = [(1, i, sorted(leader), sorted(m), i) for i, m in members.items()]
    stars = spark.createDataFrame(rows, "a bigint, b bigint, set_a array<bigint>, set_b array<bigint>, component bigint")
    like = similar.Likeness(9, 10)
    alike = {(i, j) for i in members for j in members if i < j and 10 * len(members[i] & members[j]) >= 9 * len(members[i] | members[j])}
    met = {tuple(sorted(r)) for r in similar.differences(stars, like).collect()}
    assert alike == {(2, 300)} and alike <= met
    assert len(met) < len(members)
