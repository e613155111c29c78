"""Standing phrases against a plain count of all phrases in memory."""

import collections
import random
import re

import numpy as np
import pandas as pd

from tickerlens.llm import phrases


def brute(rows, longest, least, first):
    counts = collections.defaultdict(collections.Counter)
    for lang, text in rows:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\x0a-\x0d]", text):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, longest + 1):
                for i in range(len(words) - size + 1):
                    counts[lang or "und"][tuple(words[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        n, found = sum(c for p, c in f.items() if len(p) == 1), []
        frequent = {p: c for p, c in f.items() if len(p) > 1 and c >= least}
        for p, a in frequent.items():
            if any(c >= a and len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) for q, c in frequent.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:first], 1):
            out.append((lang, rank, p.decode(), -a, l, r, n, -score))
    return sorted(out)


def rows_of(seed, n=400):
    """Made-up texts of few words with standing phrases, odd white space and marks."""
    rng = random.Random(seed)
    words = ["The", "the", "of", "é", "É", "中文", "x\x00y", "a b", "##", "-"] + [f"w{i}" for i in range(60)]
    fixed = ["New York", "as a matter of fact", "as a matter", "ha ha ha ha ha ha", "b a, b a"]
    rows = []
    for _ in range(n):
        some = [rng.choice(fixed) if rng.random() < 0.2 else rng.choice(words) for _ in range(rng.randrange(40))]
        rows.append((rng.choice(["en", "en", "de", None, "und"]), "".join(w + rng.choice([" ", " ", " ", "\t ", ". ", "\n", "\x0b"]) for w in some)))
    return [*rows, ("en", None), (None, ""), ("en", " "), ("xx", "alone"), ("en", "the " * 3000)]


def test_against_plain_counts(spark, monkeypatch):
    rows = rows_of(1)
    docs = spark.createDataFrame([(a, b, 1, "p") for a, b in rows], "lang string, text string, n int, phrase string").repartition(3)
    for first in (1000, 7):
        got = sorted(tuple(r) for r in phrases.collocations(docs, least=6, first=first).collect())
        assert got == brute(rows, 5, 6, first)
    got = phrases.collocations(docs, longest=3, least=6, first=50)
    assert sorted(map(tuple, got.collect())) == brute(rows, 3, 6, 50)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_a_full_trie_gives_up_its_largest_subtrees():
    def rows(run):
        return [row for words, counts in run for row in zip(zip(*(w.tolist() for w in words)), counts)]

    rng = np.random.default_rng(3)
    for length in (2, 3, 4, 5, 6):
        trie, expected, got = phrases.BurstTrie(length, burst=5), collections.Counter(), collections.Counter()
        for _ in range(30):
            some = [np.minimum(rng.integers(1, 9, 200), rng.integers(1, 9, 200)) for _ in range(length)]
            trie.add(some)
            expected.update(zip(*(x.tolist() for x in some)))
            if len(trie) > 30:
                run = rows(trie.spill(15, at_once=4))
                assert len(trie) <= 15
                for key, n in run:
                    got[key] += n
                stems = [[k for k, _ in run if k[: trie.stem] == s] for s in {k[: trie.stem] for k, _ in run}]
                assert all(part == sorted(part) for part in stems)
        for key, n in rows(trie.spill(0)):
            got[key] += n
        assert got == expected and len(trie) == 0


def total(frame):
    out = collections.Counter()
    for r in frame.collect():
        out[r.group, r.phrase] += r.n
    return out


def test_rare_pairs_never_leave_a_task(spark):
    texts = spark.createDataFrame([(a or "und", b or "") for a, b in rows_of(4, 200)], "`group` string, text string").repartition(3)
    send = spark.sparkContext.broadcast
    pairs = total(phrases.counted(texts, 2, send(b"\xff" * (phrases.MAP_BITS // 8))))
    often = {pair: n for pair, n in pairs.items() if n >= 6}
    for most_pairs in (phrases.MOST_PAIRS, 50):
        met = phrases.met_places(texts, 6, most_pairs)
        assert total(phrases.counted(texts, 2, send(phrases.bitmap(met)))) == often
    assert 0 < len(often) < len(pairs) / 4
    assert phrases.met_places(texts.where("group = 'xx'"), 1).count() == 0  # a single word


def test_small_limits_change_nothing(spark):
    """Texts longer than what is looked at together, and tries that are always full."""
    texts = spark.createDataFrame([(a or "und", b or "") for a, b in rows_of(2, 60)], "`group` string, text string").coalesce(1)
    everything = spark.sparkContext.broadcast(b"\xff" * (phrases.MAP_BITS // 8))

    usual = total(phrases.counted(texts, 3, everything))
    runs = phrases.counted(texts, 3, everything, most_entries=40, at_once=50)
    assert total(runs) == usual and runs.count() > len(usual)


def test_ends_of_pieces_are_no_words():
    (numbers,) = phrases.numbered_words(pd.Series(["ÿ b.\x0b b  \tÿ", ""]), phrases.Vocabulary(), 1, 100)
    assert numbers.tolist() == [1, 2, 0, 0, 2, 1, 0, 0]
