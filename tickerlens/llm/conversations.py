"""Repairing the turns of conversations at the least cost.

A good conversation may begin with a system turn and then alternates between
user and assistant, the assistant last. Rows can be kept, given another role or
deleted, and empty turns inserted. Read from the end, the costs of repairing
the rest depend on four states: nothing said yet, only the system, the user, or
the assistant last. Less their smallest, these four costs form one of few
vectors. Tables hold for every vector and every block of a few rows which
vector comes before it, so a conversation is read block by block. Then each
block is expanded to follow the cheapest edits from the front; where several
are as cheap, the first in the order D, I, K, R is taken.

Long conversations are cut into parts. A part's rows together turn vectors into
vectors and states into states, so parts are summed up on their own, joined by
those sums, and repaired on their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Turns of a conversation that are repaired together.
PART_TURNS = 1024
#: Rows in a block.
BLOCK = 4
SPACES = " \t\n\x0b\x0c\r"

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state after the next turn that may be inserted.
INSERTED = (USER, USER, ASSISTANT, USER)
#: A row to delete, or 1 + twice the kind of its role (s, u, a or other), and one more if it is cut off.
SYMBOLS = 9
DELETE, INSERT, REROLE, CUT_OFF = 3, 2, 2, 1


def edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a row in a state: letter, cost and next state."""
    found = [("D", DELETE, state)]
    if symbol:
        kind, cut_off = divmod(symbol - 1, 2)
        fits = {START: {0: SYSTEM, 1: USER}, SYSTEM: {1: USER}, USER: {2: ASSISTANT}, ASSISTANT: {1: USER}}[state]
        if kind in fits:
            found.append(("K", cut_off * CUT_OFF, fits[kind]))
        found.append(("R", REROLE + cut_off * CUT_OFF, INSERTED[state]))
    return found


class Tables:
    """Cost vectors by number, 0 being the end of a conversation, and for each
    vector behind a block: the vector before it, and the state that the cheapest
    edits lead to from each state."""

    def __init__(self) -> None:
        vectors, self.steps = [(0, 4, 2, 0)], []
        numbers = {vectors[0]: 0}
        for after in vectors:  # grows as new ones are found
            for symbol in range(SYMBOLS):
                before = [min(cost + after[to] for _, cost, to in edits(symbol, q)) for q in range(4)]
                for _ in range(3):
                    before = [min(cost, INSERT + before[INSERTED[q]]) for q, cost in enumerate(before)]
                normal = tuple(cost - min(before) for cost in before)
                if normal not in numbers:
                    numbers[normal] = len(vectors)
                    vectors.append(normal)
                self.steps.append((numbers[normal], [self._cheapest(symbol, q, before, after) for q in range(4)]))
        self.size = len(vectors)
        self.before = np.array([to for to, _ in self.steps]).reshape(self.size, SYMBOLS)
        self.reached = np.array([[q for _, q in found] for _, found in self.steps]).reshape(self.size, SYMBOLS, 4)
        self.blocks, self.reached_by_block = self.before, self.reached
        for _ in range(BLOCK - 1):  # put one row before each block
            between = self.blocks
            self.blocks = self.before[between].swapaxes(1, 2).reshape(self.size, -1)
            first = self.reached[between].swapaxes(1, 2)  # vector, first row, block, state
            vector, block = np.ogrid[: self.size, : between.shape[1]]
            self.reached_by_block = self.reached_by_block[vector[:, None, :, None], block[:, None, :, None], first].reshape(self.size, -1, 4)

    @staticmethod
    def _cheapest(symbol: int, state: int, before: list[int], after: tuple[int, ...]) -> tuple[str, int]:
        letters = ""
        while True:
            best = {letter: to for letter, cost, to in edits(symbol, state) if cost + after[to] == before[state]}
            if "D" not in best and INSERT + before[INSERTED[state]] == before[state]:
                letters, state = letters + "I", INSERTED[state]
                continue
            letter = min(best)
            return letters + letter, best[letter]


tables = lru_cache(maxsize=1)(Tables)


def blocks_of(symbols: list[int]) -> tuple[list[int], list[int]]:
    """The rows before the first whole block, and the numbers of all blocks."""
    odd = len(symbols) % BLOCK
    numbers = [sum(s * SYMBOLS ** (BLOCK - 1 - i) for i, s in enumerate(symbols[at : at + BLOCK])) for at in range(odd, len(symbols), BLOCK)]
    return symbols[:odd], numbers


def summed_up(symbols: list[int]) -> bytes:
    """For every vector behind these rows: the one before them, and the state
    that they lead to from each state."""
    t = tables()
    odd, blocks = blocks_of(symbols)
    steps = [(t.before, t.reached, s) for s in odd] + [(t.blocks, t.reached_by_block, b) for b in blocks]
    behind = [np.arange(t.size)]
    for before, _, number in reversed(steps):
        behind.append(before[behind[-1], number])
    states = np.tile(np.arange(4), (t.size, 1))
    for (_, reached, number), vector in zip(steps, behind[-2::-1]):
        states = reached[vector[:, None], number, states]
    return np.column_stack([behind[-1], states]).astype(np.int16).tobytes()


def borders(parts: list[bytes]) -> list[tuple[int, int]]:
    """For each part of a conversation, the vector behind it and the state before it."""
    found = [np.frombuffer(p, np.int16).reshape(-1, 5) for p in parts]
    behind = [0]
    for part in reversed(found[1:]):
        behind.append(int(part[behind[-1], 0]))
    behind.reverse()
    states = [START]
    for part, vector in zip(found, behind[:-1]):
        states.append(int(part[vector, 1 + states[-1]]))
    return list(zip(behind, states))


def cheapest_edits(symbols: list[int], behind: int = 0, state: int = START) -> tuple[list[str], int]:
    """The edits for each row, inserted turns before it included, and the last state."""
    t = tables()
    odd, blocks = blocks_of(symbols)
    vectors = [behind]
    for block in reversed(blocks):
        vectors.append(int(t.blocks[vectors[-1], block]))
    found: list[str] = []
    ends = range(len(odd), len(symbols) + 1, BLOCK)
    for start, end, vector in zip([0, *ends], ends, reversed(vectors)):
        inside = []
        for symbol in reversed(symbols[start:end]):
            vector, steps = t.steps[vector * SYMBOLS + symbol]
            inside.append(steps)
        for steps in reversed(inside):
            letters, state = steps[state]
            found.append(letters)
    return found, state


def faults(turns: list[dict], repeats: set[int]) -> list[int]:
    """Each row's first fault: 1 blank, 2 said before, 3 cut off, or 0. `repeats`
    are the rows that an earlier part of the conversation has."""
    seen, found = set(), []
    for i, turn in enumerate(turns):
        text = (turn["text"] or "").rstrip(SPACES)
        said = (turn["role"], turn["text"])
        found.append(1 if not text else 2 if i in repeats or said in seen else 0 if text[-1] in ".!?" else 3)
        seen.add(said)
    return found


def initial(turn: dict) -> str:
    return (turn["role"] or "")[:1]


def symbols_of(turns: list[dict], found: list[int]) -> list[int]:
    return [0 if fault in (1, 2) else 1 + 2 * ("sua".find(initial(t)) % 4 if initial(t) else 3) + (fault == 3) for t, fault in zip(turns, found)]


def repaired_part(turns: list[dict], repeats: set[int], behind: int, state: int, last: bool) -> dict:
    """A part's faults, the edits and the turns that they leave."""
    found = faults(turns, repeats)
    letters, end = cheapest_edits(symbols_of(turns, found), behind, state)
    if last:
        letters.append({START: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}[end])
    out, cost = [], 0
    for turn, fault, edit in zip([*turns, {}], [*found, 0], letters):
        for letter in edit:
            if letter == "D":
                cost += DELETE
                continue
            cost += {"I": INSERT, "R": REROLE, "K": 0}[letter] + (fault == 3 and letter != "I") * CUT_OFF
            if letter == "K" and initial(turn) == "s":
                state = SYSTEM
            else:
                state = INSERTED[state]
            role = turn["role"] if letter == "K" else "user" if state == USER else "assistant"
            out.append({"role": role, "text": "" if letter == "I" else turn["text"]})
    initials = [initial(t) for t in turns]
    known = {t["turn"] for t in turns} - {None}
    return {
        "known": len(known), "least": min(known, default=None), "most": max(known, default=None),
        "blank": found.count(1), "duplicate": found.count(2), "truncated": found.count(3),
        "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        "first": initials[0], "last": initials[-1], "cost": cost, "audit": "".join(letters), "turns": out,
    }


PART = (
    "known bigint, least bigint, most bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
    "first string, last string, cost bigint, audit string, turns array<struct<role:string,text:string>>"
)


def repair(turns: DataFrame, id_column: str = "conv_id", part_turns: int = PART_TURNS) -> DataFrame:
    """The cheapest repair of every conversation.

    `turns` has the id, turn (a whole number), role and text; other columns are
    dropped. Rows are taken by turn, those without one first, and then by role
    and text. A role counts by its first letter. Blank rows and those that
    repeat an earlier role and text are deleted (3), others may be; another
    role costs 2, an inserted turn 2, and a row that stays although its text
    doesn't end a sentence 1. Null texts are blank; a null id is an id.

    Returns a row per conversation: the id, gaps (turn numbers missing), blank,
    duplicate, truncated (rows by their first fault), illegal (neighbours of
    roles that don't follow each other), cost, audit (the edits' initials in
    order) and turns, the repaired conversation.
    """
    key = ["id", "part"]
    part = F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(-(1 << 62)))
    rows = turns.select(F.struct(F.col(id_column).alias("key")).alias("id"), part.alias("part"), F.struct(F.col("turn").cast("bigint").alias("turn"), "role", "text").alias("row"))
    parts = rows.groupBy(key).agg(F.sort_array(F.collect_list("row")).alias("rows"))

    long = rows.groupBy("id").agg(F.min("part").alias("from"), F.max("part").alias("to")).where("from < to").select("id")
    said = rows.join(long, "id", "left_semi").select(*key, F.sha2(F.to_json(F.struct("row.role", "row.text")), 256).alias("said"))
    again = said.groupBy("id", "said").agg(F.min("part").alias("from"), F.max("part").alias("to")).where("from < to")
    again = said.join(again, ["id", "said"]).where("part > from").groupBy(key).agg(F.collect_set("said").alias("said"))
    hashed = F.transform("rows", lambda r: F.sha2(F.to_json(F.struct(r["role"].alias("role"), r["text"].alias("text"))), 256))
    repeats = F.filter(F.transform(hashed, lambda s, i: F.when(F.array_contains("said", s), i)), lambda i: i.isNotNull())
    parts = parts.join(again, key, "left").select(*key, "rows", F.when(F.col("said").isNotNull(), repeats).alias("repeats"))

    sums = parts.join(long, "id", "left_semi").select(*key, _sum_up("rows", "repeats").alias("sum"))
    joined = sums.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("part", "sum"))).alias("sums"))
    placed = joined.select("id", F.explode(F.arrays_zip(F.col("sums.part").alias("part"), _borders("sums.sum").alias("border"))).alias("at"))
    placed = placed.select("id", "at.part", "at.border.*")
    placed = parts.join(placed, key, "left").select(
        *key, "rows", "repeats", *(F.coalesce(c, F.lit(usual)).alias(c) for c, usual in (("behind", 0), ("state", START), ("last", True)))
    )
    done = placed.select(*key, _repaired("rows", "repeats", "behind", "state", "last").alias("done")).select(*key, "done.*")
    return _joined(done).select(F.col("id.key").alias(id_column), "gaps", *FIGURES, "audit", "turns")


def _dicts(rows: np.ndarray) -> list[dict]:
    return [r if isinstance(r, dict) else r.asDict() for r in rows]


def _repeats(found) -> set[int]:
    return set() if found is None else set(map(int, found))


def _sum_up(rows: str, repeats: str) -> Column:
    def run(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for all_rows, all_repeats in batches:
            turns = map(_dicts, all_rows)
            yield pd.Series([summed_up(symbols_of(t, faults(t, _repeats(r)))) for t, r in zip(turns, all_repeats)], dtype=object)

    return F.pandas_udf(run, "binary")(rows, repeats)


def _borders(sums: str) -> Column:
    def run(all_sums: pd.Series) -> pd.Series:
        out = []
        for parts in all_sums:
            found = borders(list(parts))
            out.append([{"behind": v, "state": q, "last": i == len(found)} for i, (v, q) in enumerate(found, 1)])
        return pd.Series(out)

    return F.pandas_udf(run, "array<struct<behind:int,state:int,last:boolean>>")(sums)


def _repaired(*columns: str) -> Column:
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [repaired_part(_dicts(rows), _repeats(again), int(v), int(q), last) for rows, again, v, q, last in zip(*batch)]
            yield pd.DataFrame(found, columns=[c.split()[0] for c in PART.split(", ")])

    return F.pandas_udf(run, f"struct<{PART}>")(*columns)


FIGURES = ("blank", "duplicate", "truncated", "illegal", "cost")


def _joined(parts: DataFrame) -> DataFrame:
    """Put the parts of each conversation together."""
    one = F.struct("part", "first", "last", "audit", "turns")
    found = parts.groupBy("id").agg(
        F.coalesce(F.max("most") - F.min("least") + 1 - F.sum("known"), F.lit(0)).alias("gaps"),
        *(F.sum(c).alias(c) for c in FIGURES),
        F.sort_array(F.collect_list(one)).alias("parts"),
    )
    pairs = F.zip_with(F.slice("parts", F.lit(1), F.size("parts") - 1), F.slice("parts", F.lit(2), F.size("parts")), lambda a, b: F.concat(a["last"], b["first"]))
    between = F.size(F.filter(pairs, lambda p: ~p.isin("su", "ua", "au")))
    return found.select(
        "id", "gaps", *(c if c != "illegal" else (F.col(c) + between).alias(c) for c in FIGURES),
        F.array_join("parts.audit", "").alias("audit"), F.flatten("parts.turns").alias("turns"),
    )
