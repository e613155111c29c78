"""Nearest neighbours by cosine, searched through low-dimensional projections.

A random Gaussian projection turns a distance d between unit vectors into
d times the root of a chi-square variable, whatever the vectors are. Projected
rows are indexed by a kd-tree: its upper part deals them out to cells, its lower
part orders a cell's rows in buckets. A query takes the buckets in order of
projected distance and computes true similarities, until a chi-square test says
that a row this far away in projection is too unlikely to be nearer than what
has been found. A first pass searches each query's own cell; the second visits
only the other cells that the test leaves open.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickerlens.llm.tables import stored

PROJECTED = 8
#: The chance with which the stopping test keeps a true neighbour.
KEPT = 0.99
#: Rows that the upper tree is fitted on, and the most cells that it has.
SAMPLE, MOST_CELLS = 20_000, 1024
#: Rows, or queries, of a cell that one task compares at a time.
BLOCK = 8192
BUCKET = 64


def chi_square_bound(p: float, degrees: int = PROJECTED) -> float:
    """The value that a chi-square variable of even degrees stays below with chance p."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(degrees // 2))
        low, high = (low, x) if 1 - above > p else (x, high)
    return high


REACH = chi_square_bound(KEPT)


def projection(dims: int) -> np.ndarray:
    return np.random.default_rng(dims).standard_normal((dims, PROJECTED))


def projected(vectors: np.ndarray) -> np.ndarray:
    units = vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
    return units @ projection(vectors.shape[1])


class Cells:
    """The upper kd-tree: medians of a sample along the widest axis."""

    def __init__(self, sample: np.ndarray, depth: int) -> None:
        self.depth = depth
        self.axis, self.at = np.zeros(2**depth, int), np.zeros(2**depth)
        self.low = np.full((2**depth, PROJECTED), -np.inf)
        self.high = np.full((2**depth, PROJECTED), np.inf)
        self._split(sample, 1, self.low[0].copy(), self.high[0].copy())

    def _split(self, sample: np.ndarray, node: int, low: np.ndarray, high: np.ndarray) -> None:
        if node >= 2**self.depth:
            self.low[node - 2**self.depth], self.high[node - 2**self.depth] = low, high
            return
        axis = int(np.ptp(sample, axis=0).argmax()) if len(sample) else 0
        at = float(np.median(sample[:, axis])) if len(sample) else 0.0
        self.axis[node], self.at[node] = axis, at
        right = sample[:, axis] > at
        for child, part in enumerate((sample[~right], sample[right])):
            below, above = low.copy(), high.copy()
            (above if child == 0 else below)[axis] = at
            self._split(part, 2 * node + child, below, above)

    def of(self, points: np.ndarray) -> np.ndarray:
        node = np.ones(len(points), int)
        for _ in range(self.depth):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] > self.at[node])
        return node - 2**self.depth


def away(point: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from a point to each of some boxes."""
    gap = np.maximum(np.maximum(low - point, point - high), 0.0)
    return (gap * gap).sum(axis=1)


def buckets_of(points: np.ndarray) -> list[np.ndarray]:
    """The lower kd-tree's leaves, as row numbers."""
    done, open_ = [], [np.arange(len(points))]
    while open_:
        rows = open_.pop()
        if len(rows) <= BUCKET:
            done.append(rows)
            continue
        values = points[rows][:, np.ptp(points[rows], axis=0).argmax()]
        order = np.argsort(values, kind="stable")
        open_ += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
    return done


def search(rows: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's nearest rows of one block. `reach` is the squared distance
    of its k-th nearest row so far, elsewhere."""
    found: list[tuple[int, int, float]] = []
    if len(rows) and len(queries):
        ids, vectors = rows["id"].to_numpy(), np.stack(rows["vector"]).astype(float)
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        points = projected(vectors)
        buckets = buckets_of(points)
        low = np.stack([points[b].min(axis=0) for b in buckets])
        high = np.stack([points[b].max(axis=0) for b in buckets])
        asked = np.stack(queries["vector"]).astype(float)
        for query, vector, point, reach in zip(queries["id"], asked, projected(asked), queries["reach"]):
            length, best = math.sqrt((vector * vector).sum()), []
            distance = away(point, low, high)
            for b in np.argsort(distance, kind="stable"):
                if distance[b] > REACH * reach + 1e-9:
                    break
                near = buckets[b]
                scores = (vectors[near] * vector).sum(axis=1) / (lengths[near] * length)
                best += [(-s, i) for s, i in zip(scores.tolist(), ids[near].tolist()) if i != query]
                best = sorted(best)[:k]
                if len(best) == k:
                    reach = min(reach, max(0.0, 2 + 2 * best[-1][0]))
            found += [(query, i, -s) for s, i in best]
    return pd.DataFrame(found, columns=["query_id", "id", "score"])


def usable(vector: Column) -> Column:
    """Not null, and neither zero nor holding null or non-finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0)


def search_cells(rows: DataFrame, queries: DataFrame, n_rows: dict[int, int], k: int) -> DataFrame:
    """Search queries in the cells that they name, in blocks of rows and queries."""
    n_queries = {r["cell"]: r["count"] for r in queries.groupBy("cell").count().collect()}
    blocks = {c: (-(-n_rows.get(c, 0) // BLOCK), -(-n // BLOCK)) for c, n in n_queries.items() if n_rows.get(c)}
    spark = rows.sparkSession
    parts = F.broadcast(spark.createDataFrame([(c, r, q) for c, (r, q) in blocks.items()], "cell int, row_blocks int, query_blocks int"))
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    key = ["cell", "row_block", "query_block"]
    left = rows.join(parts, "cell").withColumn("row_block", own("row_blocks")).withColumn("query_block", every("query_blocks"))
    queries = queries.select("cell", "id", "vector", "reach").toDF("cell", "id", "vector", "reach")  # columns of its own
    right = queries.join(parts, "cell").withColumn("query_block", own("query_blocks")).withColumn("row_block", every("row_blocks"))
    return (
        left.select(*key, "id", "vector").groupBy(*key)
        .cogroup(right.select(*key, "id", "vector", "reach").groupBy(*key))
        .applyInPandas(lambda a, b: search(a, b, k), "query_id bigint, id bigint, score double")
    )


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The k rows nearest to each row for which is_query holds, itself excluded.

    Returns query_id, rank (from 1), id_column and score, the cosine in double
    precision; equal scores go to the smaller id. Null, zero and non-finite
    vectors take no part, nor do vectors of another length than most. Ids must
    be whole numbers and set; a repeated id is one row to itself but any number
    of rows to others.
    """
    good = vectors.where(F.col(id_column).isNotNull() & usable(F.col(vector_column))).select(
        F.col(id_column).cast("bigint").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), is_query.alias("asks")
    )
    lengths = good.groupBy(F.size("vector").alias("dims")).count().orderBy(F.desc("count"), "dims").limit(1).collect()
    dims, n = lengths[0] if lengths else (1, 0)
    good = good.where(F.size("vector") == dims)
    depth = max(0, min(int(math.log2(MOST_CELLS)), math.ceil(math.log2(max(1, n / BLOCK)))))
    drawn = good.select("vector").sample(min(1.0, SAMPLE / max(1, n)), seed=1).collect() if depth else []
    cells = Cells(projected(np.array([r[0] for r in drawn])) if drawn else np.empty((0, PROJECTED)), depth)

    @F.pandas_udf("int")
    def cell_of(vector: pd.Series) -> pd.Series:
        return pd.Series(cells.of(projected(np.stack(vector))) if len(vector) else [], dtype="int32")

    rows = stored(good.withColumn("cell", cell_of("vector")), "neighbours")
    n_rows = {r["cell"]: r["count"] for r in rows.groupBy("cell").count().collect()}
    queries = rows.where("asks").withColumn("reach", F.lit(4.0))  # unit vectors are at most 2 apart
    first = stored(search_cells(rows, queries, n_rows, k), "neighbours")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    kth = first.withColumn("rank", F.row_number().over(best)).where(F.col("rank") == k)
    reached = kth.select(F.col("query_id").alias("id"), F.greatest(F.lit(0.0), 2 - 2 * F.col("score")).alias("found"))

    @F.pandas_udf("array<int>")
    def open_cells(vector: pd.Series, home: pd.Series, reach: pd.Series) -> pd.Series:
        points = projected(np.stack(vector)) if len(vector) else []
        near = (np.flatnonzero(away(p, cells.low, cells.high) <= REACH * r + 1e-9) for p, r in zip(points, reach))
        return pd.Series([c[c != h].tolist() for c, h in zip(near, home)])

    queries = queries.join(reached, "id", "left").withColumn("reach", F.coalesce("found", "reach"))
    more = stored(queries.select("id", "vector", "reach", F.explode(open_cells("vector", "cell", "reach")).alias("cell")), "neighbours")
    found = first.unionByName(search_cells(rows, more, n_rows, k))
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
