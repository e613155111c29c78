"""Repaired conversations against a search through all edits. All turns are made up."""

import itertools
import random
from functools import lru_cache

import pytest

from tickerlens.llm import conversations


def marked(rows):
    """Each row's fault: blank, duplicate, truncated or none."""
    seen, out = set(), []
    for role, text in rows:
        rest = (text or "").strip(" \t\n\x0b\x0c\r")
        out.append("blank" if not rest else "duplicate" if (role, text) in seen else "" if rest[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows):
    """Cost and first audit of the cheapest edits that give a good conversation."""
    found = marked(rows)
    follows = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @lru_cache(None)
    def best(i, last, inserted):
        options = [(0, "")] if i == len(rows) and last in ("", "a") else []
        if inserted < 3:
            for role in "ua":
                if (last, role) in follows:
                    cost, rest = best(i, role, inserted + 1)
                    options.append((cost + 2, "I" + rest))
        if i < len(rows):
            cost, rest = best(i + 1, last, 0)
            options.append((cost + 3, "D" + rest))
            if found[i] not in ("blank", "duplicate"):
                extra, own = found[i] == "truncated", (rows[i][0] or "-")[0]
                for letter, role, price in (("K", own, 0), ("R", "u", 2), ("R", "a", 2)):
                    if (last, role) in follows:
                        cost, rest = best(i + 1, role, 0)
                        options.append((cost + price + extra, letter + rest))
        return min(options, default=(10**6, ""))

    return best(0, "", 0)


def rebuilt(rows, audit):
    out, rest = [], list(rows)
    for letter in audit:
        role, text = (None, "") if letter == "I" else rest.pop(0)
        if letter != "D":
            turn = "user" if not out or out[-1][0][0] in "sa" else "assistant"
            out.append((role if letter == "K" else turn, text))
    return out


def expected(turns):
    turns = sorted(turns, key=lambda t: tuple((x is not None, x) if x is not None else (False,) for x in t))
    rows = [t[1:] for t in turns]
    known = {t[0] for t in turns} - {None}
    found, (cost, audit) = marked(rows), cheapest(rows)
    starts = [(r or "")[:1] for r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(starts))
    gaps = max(known) - min(known) + 1 - len(known) if known else 0
    return (gaps, *(found.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, rebuilt(rows, audit))


def made_up(rng, n):
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None, "", "agent"]
    texts = ["Yes.", "No!", "Well", "So?", " \n", "", None, "Fine. \t", "é"] + [f"Text {i}." for i in range(30)]
    return [(rng.choice([None, *range(n + 2), *range(n + 2)]), rng.choice(roles), rng.choice(texts)) for _ in range(n)]


@pytest.mark.parametrize("part_turns", [1024, 3])
def test_against_all_edits(spark, part_turns):
    rng = random.Random(part_turns)
    all_turns = {i: made_up(rng, rng.choice([1, 2, 3, 5, 8, 13, 30])) for i in range(150)}
    all_turns[None] = [(0, "user", "Hi."), (1, "assistant", "Hi."), (1, "assistant", "Hi.")]
    rows = [(key, *t, "x") for key, turns in all_turns.items() for t in turns]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, part string")
    found = conversations.repair(df, part_turns=part_turns).collect()
    got = {r.conv_id: (*r[1:8], [tuple(t) for t in r.turns]) for r in found}
    assert len(found) == len(all_turns) and {k: v for k, v in got.items() if v != expected(all_turns[k])} == {}
    assert conversations.repair(df.limit(0)).count() == 0


def test_blocks_give_what_single_rows_give():
    rng = random.Random(5)
    for n in range(40):
        symbols = [rng.randrange(conversations.SYMBOLS) for _ in range(n)]
        whole, end = conversations.cheapest_edits(symbols)
        cuts = sorted(rng.randrange(n + 1) for _ in range(3))
        parts = [symbols[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
        places = conversations.borders([conversations.summed_up(p) for p in parts])
        found = [conversations.cheapest_edits(p, *place) for p, place in zip(parts, places)]
        assert [e for letters, _ in found for e in letters] == whole and found[-1][1] == end
