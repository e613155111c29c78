"""Byte-level BPE encoding and decoding by dynamic programming over prefixes.

For every prefix of a byte string, exactly one token can end a valid BPE
encoding of that prefix. Storing that token per prefix gives the encoding by
walking back from the end, lets text be appended without touching what is
already encoded, and limits the work after an edit to its neighbourhood.
"""

from __future__ import annotations

import base64
import gc
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import islice
from sys import getsizeof

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Splits text into the pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Unicode white space.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: Words with the space before them. No piece crosses such a boundary and no
#: piece depends on what lies beyond it, so chunks can be encoded on their own.
CHUNKS = re.compile(rf" ?[^{SPACES}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+")

#: Bytes of results that a worker remembers of a kind.
REMEMBERED = 200 << 20


def read_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Token bytes and their ids from the lines 'base64 id' of a rank file."""
    return {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines())}


class Remembered(dict):
    """Results by key, each made at first use. The latest ones take half of the
    memory; when that is full, they replace the older half, from which results
    that are used again come back."""

    def __init__(self, make, make_all=None) -> None:
        gc.set_threshold(200_000)  # each full collection visits all that is held here
        self.make = make
        self.make_all = make_all or (lambda keys: map(make, keys))
        self.older: dict = {}
        self.held = 0

    def _make_room(self) -> None:
        if self.held >= REMEMBERED // 2:
            self.older = self.copy()
            self.clear()
            self.held = 0

    def _hold(self, keys: Iterable, made: Iterable) -> None:
        """Count the bytes of new entries, their places in the table included."""
        self.held += sum(100 + getsizeof(k) + getsizeof(v) for k, v in zip(keys, made))

    def learn(self, keys: set) -> None:
        """Make results for keys that aren't among the latest, in sorted order."""
        self._make_room()
        again = self.older.keys() & keys
        self.update((k, self.older[k]) for k in again)
        new = sorted(keys - again)
        self.update(zip(new, self.make_all(new)))
        self._hold(keys, map(self.__getitem__, keys))

    def __missing__(self, key):
        self._make_room()
        made = self.older.get(key)
        self[key] = made = self.make(key) if made is None else made
        self._hold([key], [made])
        return made


class Prefixes:
    """The last token of every prefix of one piece of text."""

    def __init__(self, codec: ByteBPE, data: bytes = b"") -> None:
        self.codec, self.data, self.last = codec, b"", []
        self.append(data)

    def append(self, more: bytes) -> None:
        """Extend the text; stored tokens stay as they are."""
        start = len(self.data)
        self.data += more
        for end in range(start + 1, len(self.data) + 1):
            self.last.append(self._last_token(end))

    def replace(self, start: int, stop: int, new: bytes) -> None:
        """Put other bytes in place of data[start:stop]. Prefixes before the
        edit keep their tokens, and so do those behind it once as many in a
        row as the longest token has bytes are as they were."""
        old, tail = self.last[stop:], self.data[stop:]
        self.data, self.last = self.data[:start], self.last[:start]
        self.append(new)
        settled = len(self.data)
        self.data += tail
        same = 0
        for k, before in enumerate(old):
            token = self._last_token(settled + k + 1)
            self.last.append(token)
            same = same + 1 if token == before else 0
            if same >= self.codec.longest:
                self.last += old[k + 1 :]
                break

    def _last_token(self, end: int) -> int:
        endings, fits, data, last = self.codec.endings, self.codec.fits, self.data, self.last
        for start in range(end - 1, -1, -1):
            token = endings.get(data[start:end])
            if token is None:  # no token ends like this, so no longer one does
                break
            if token >= 0 and (start == 0 or fits[last[start - 1], token]):
                return token
        raise ValueError("the vocabulary lacks a single byte")

    def ids(self) -> list[int]:
        out, end = [], len(self.data)
        while end:
            out.append(self.last[end - 1])
            end -= len(self.codec.tokens[out[-1]])
        return out[::-1]


class ByteBPE:
    """A byte-level BPE vocabulary, given as token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {r: t for t, r in ranks.items()}
        self.longest = max(map(len, ranks))
        self.pieces = regex.compile(PIECES)
        #: Every ending of a token: its id where it is a token itself, else -1.
        self.endings = {t[i:]: ranks.get(t[i:], -1) for t in ranks for i in range(len(t))}
        self.fits = Remembered(lambda pair: self.adjacent(*pair))
        self.recent = Prefixes(self)
        self._halves: dict[int, tuple[int, int]] = {}

    def adjacent(self, left: int, right: int) -> bool:
        """Whether BPE leaves these two tokens side by side as they are.

        Goes back in time along their seam: as long as a token there was not
        built yet, its inner neighbour must not have merged across the seam.
        Ranks are the order in which tokens are built, on equal ranks the left
        one first.
        """
        ranks, tokens = self.ranks, self.tokens
        built = 1 << 60
        while True:
            across = ranks.get(tokens[left] + tokens[right])
            if across is not None and across < built:
                return False
            if left > right and len(tokens[left]) > 1:
                built = left
                left = self.halves(left)[1]
            elif len(tokens[right]) > 1:
                built = right + 1
                right = self.halves(right)[0]
            elif len(tokens[left]) > 1:
                built = left
                left = self.halves(left)[1]
            else:
                return True

    def halves(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge builds this one."""
        known = self._halves.get(token)
        if known is None:
            known = self._halves[token] = tuple(self.merged(self.tokens[token], below=token))
        return known

    def merged(self, data: bytes, below: int = 1 << 60) -> list[int]:
        """Plain BPE: merge the pair of lowest rank until none below a rank is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranked = [self.ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
            at = min(range(len(ranked)), key=ranked.__getitem__)
            if ranked[at] >= below:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def encode_piece(self, piece: str) -> list[int]:
        """Keeps the prefixes that this piece shares with the one before."""
        data = piece.encode("utf-8", "replace")
        whole = self.ranks.get(data)
        if whole is not None:
            return [whole]
        recent, same = self.recent, 0
        for a, b in zip(recent.data, data):
            if a != b:
                break
            same += 1
        recent.data = data[:same]
        del recent.last[same:]
        recent.append(data[same:])
        return recent.ids()

    def encode(self, text: str) -> list[int]:
        return [i for piece in self.pieces.findall(text) for i in self.encode_piece(piece)]

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(self.tokens[i] for i in ids)


def encoded(texts: Iterable[str], known: Remembered) -> Iterator[list]:
    """For each text, what `known` holds of its chunks. New chunks are made in
    sorted order, so that neighbours share long prefixes."""
    texts = iter(texts)
    while some := list(islice(texts, 256)):
        chunks = [CHUNKS.findall(t or "") for t in some]
        known.learn(set().union(*chunks) - known.keys())
        for c in chunks:
            yield list(map(known.__getitem__, c))


@lru_cache(maxsize=1)
def remembered_codec(ranks: bytes) -> tuple[ByteBPE, Remembered, dict[str, bytes]]:
    """What a worker keeps from one task to the next: the codec, the ids of
    known chunks as text, and each token's bytes by its id as text."""
    codec = ByteBPE(read_ranks(ranks))
    known = Remembered(lambda chunk: " ".join(map(str, codec.encode(chunk))))
    return codec, known, {str(i): t for i, t in codec.tokens.items()}


def encode_texts(docs: DataFrame, rank_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids of every text and the bytes that they decode to.

    Returns id, ids (decimal numbers joined by one space), n_tokens and decoded
    (binary). A null or empty text has no tokens. Repeated rows give repeated
    results; other columns are dropped. rank_path is read where the job is
    started and sent to the executors once.
    """
    with open(rank_path, "rb") as f:
        ranks = docs.sparkSession.sparkContext.broadcast(f.read())
    id_type = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        _, known, token = remembered_codec(ranks.value)
        for batch in batches:
            ids = [" ".join(chunks) for chunks in encoded(batch["text"], known)]
            yield pd.DataFrame({
                "id": batch["id"],
                "ids": ids,
                "n_tokens": [x.count(" ") + 1 if x else 0 for x in ids],
                "decoded": [b"".join(map(token.__getitem__, x.split())) for x in ids],
            })

    rows = docs.select(F.col(id_column).cast("string").alias("id"), F.col(text_column).alias("text"))
    out = rows.mapInPandas(encode, "id string, ids string, n_tokens bigint, decoded binary")
    return out.withColumn("id", F.col("id").cast(id_type)).withColumnRenamed("id", id_column)


def rank_file(folder: str | None = None) -> str:
    """The rank file in a tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
