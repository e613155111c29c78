"""Packing tokenised documents into training sequences of a fixed length.

Bounded-space online best-fit: a task holds a fixed number of open sequences.
A bitset over their free space finds the fullest one that still takes a piece.
When all are in use and none fits, the fullest closes. Pieces leave the task as
they are placed, so memory does not depend on the number of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_numbers

import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.bpe import PIECES, SPACES, read_ranks

#: Documents that a task looks at together; it places their longest pieces first.
LOOK_AHEAD = 1024


class OpenSequences:
    """The sequences of one task that still take pieces."""

    def __init__(self, size: int, most: int) -> None:
        self.size, self.most = size, most
        self.by_free: dict[int, list[int]] = {}
        self.bits = 0  # bit n is set while a sequence with n free places is open
        self.open = self.made = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece, and the piece's offset there."""
        fitting = self.bits >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.most:
                self._take((self.bits & -self.bits).bit_length() - 1)
            free, sequence = self.size, self.made
            self.made += 1
        left = free - length
        if left:
            self.by_free.setdefault(left, []).append(sequence)
            self.bits |= 1 << left
            self.open += 1
        return sequence, self.size - free

    def _take(self, free: int) -> int:
        same = self.by_free[free]
        sequence = same.pop()
        if not same:
            self.bits &= ~(1 << free)
        self.open -= 1
        return sequence


def cut(n: int, size: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: one if it fits, else pieces of
    full size behind a first one that takes the rest."""
    first = n % size or size
    return [(0, min(n, first)), *((at, size) for at in range(first, n, size))]


#: Runs of white space that the tokenizer's pattern can't take at once.
LONG_RUN = re.compile(f"[{SPACES}]{{4000,}}")


class TokenIds:
    """Ids of whole texts, as unsigned 32-bit little-endian bytes. Strings of
    special tokens are ordinary text."""

    def __init__(self, ranks: bytes) -> None:
        known = read_ranks(ranks)
        self.pieces = tiktoken.Encoding("pieces", pat_str=PIECES, mergeable_ranks=known, special_tokens={})
        self.whole = tiktoken.Encoding("whole", pat_str="(?s:.+)", mergeable_ranks=known, special_tokens={})

    def __call__(self, text: str | None) -> bytes:
        text, out, at = (text or "").encode("utf-8", "replace").decode(), [], 0
        for run in LONG_RUN.finditer(text):
            # The last space before a word belongs to the word.
            end = run.end() - (run.end() < len(text))
            out += [self._ids(self.pieces, text[at : run.start()]), self._ids(self.whole, text[run.start() : end])]
            at = end
        return b"".join([*out, self._ids(self.pieces, text[at:])])

    @staticmethod
    def _ids(encoding: tiktoken.Encoding, text: str) -> bytes:
        return encoding.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes() if text else b""


@lru_cache(maxsize=1)
def token_ids(ranks: bytes) -> TokenIds:
    return TokenIds(ranks)


def pack(
    docs: DataFrame,
    rank_path: str,
    size: int = 2048,
    end_id: int = 0,
    open_sequences: int = 1024,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Pack all documents into sequences of at most `size` tokens.

    A document is its text's ids and then end_id, so a null or empty text is
    one token. rank_path names the rank file of a byte-level BPE. Returns a row
    per piece: id,
    piece (from 0), start, length, ids (binary: little-endian unsigned 32-bit),
    sequence_id and offset. Repeated rows are packed as often as they occur;
    other columns are dropped.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_column].dataType.simpleString()
    end = pack_numbers("<I", end_id)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids_of = token_ids(ranks.value)
        bins = OpenSequences(size, open_sequences)
        task = TaskContext.get().partitionId() << 32
        for batch in batches:
            for at in range(0, len(batch), LOOK_AHEAD):
                some, pieces = batch.iloc[at : at + LOOK_AHEAD], []
                for key, text in zip(some["id"], some["text"]):
                    ids = ids_of(text) + end
                    for piece, (start, length) in enumerate(cut(len(ids) // 4, size)):
                        pieces.append((key, piece, start, length, ids[4 * start : 4 * (start + length)]))
                pieces.sort(key=lambda p: -p[3])
                rows = [(*p, task + sequence, offset) for p in pieces for sequence, offset in [bins.place(p[3])]]
                yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids", "sequence_id", "offset"])

    out = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text")).mapInPandas(
        run, "id string, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
    )
    return out.withColumn("id", F.col("id").cast(id_type)).withColumnRenamed("id", id_column)
