"""A quality score for documents from a factorisation machine.

Features are hashed words, figures on a text's structure, and its length. The
machine weighs all pairs of them through vectors of low rank; as the pairs' sum
is a difference of squares, a text is scored in time linear in its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled rows that training takes at most, about.
MOST_EXAMPLES = 20_000
HASHED_TO = 1 << 12
#: Texts whose features are in memory together.
AT_ONCE = 256

SPACES = b" \t\n\x0b\f\r"
#: Kinds of characters whose share of a text tells prose from lists, markup and shouting.
KINDS = (b"#*$%&<>=_~^", b"|", b"!?", b"0123456789", b".,;:", b"\n", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ")
FIGURES = len(KINDS) + 4


def features(texts: pd.Series) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each text, the buckets of its hashed words with their frequencies,
    and figures on its structure."""
    words_in, figures = [], np.zeros((len(texts), FIGURES))
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        words = data.lower().split()
        buckets = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)) % np.uint64(HASHED_TO)
        own, counts = np.unique(buckets, return_counts=True)
        words_in.append((own.astype(np.int32), counts / max(1.0, np.sqrt(counts @ counts))))
        n, chars = max(1, len(words)), max(1, len(data.translate(None, SPACES)))
        shares = [(len(data) - len(data.translate(None, kind))) / chars for kind in KINDS]
        repeats = np.count_nonzero(buckets[1:] == buckets[:-1])
        figures[i] = [*shares, repeats / n, len(set(words)) / n, chars / n / 10, np.log1p(chars) / 10]
    return words_in, figures


def examples(labelled: DataFrame) -> DataFrame:
    """Label and features of some texts, as vectors."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), AT_ONCE):
                some = batch.iloc[at : at + AT_ONCE]
                words_in, figures = features(some["text"])
                yield pd.DataFrame({
                    "label": some["label"].to_numpy(),
                    "buckets": [own for own, _ in words_in],
                    "frequencies": [values for _, values in words_in],
                    "figures": list(figures),
                })

    found = labelled.mapInPandas(run, "label double, buckets array<int>, frequencies array<double>, figures array<double>")
    sparse = F.udf(lambda at, values: SparseVector(HASHED_TO, at, values), VectorUDT())
    return found.select("label", sparse("buckets", "frequencies").alias("words"), array_to_vector("figures").alias("figures"))


class QualityModel:
    """Fitted on texts with labels 0 and 1; scores any texts. Each step of the
    training reads a batch of the examples, drawn anew."""

    def __init__(self, labelled: DataFrame, text_column: str = "text", label_column: str = "quality", batch: float = 0.1) -> None:
        rows = labelled.where(F.col(label_column).isin(0, 1)).select(F.col(text_column).alias("text"), F.col(label_column).cast("double").alias("label"))
        rows = examples(rows).persist()
        share = rows.agg(F.avg("label")).first()[0]
        #: With labels of one kind only, every text has that one's score.
        self.constant = 1.0 if share is None else share if share in (0.0, 1.0) else None
        if self.constant is None:
            scaler = StandardScaler(inputCol="figures", outputCol="scaled", withMean=True).fit(rows)
            both = VectorAssembler(inputCols=["words", "scaled"], outputCol="features").transform(scaler.transform(rows))
            machine = FMClassifier(factorSize=4, maxIter=120, miniBatchFraction=batch, stepSize=0.05, regParam=1e-3, initStd=0.01, seed=1).fit(both)
            self.mean, self.deviation = scaler.mean.toArray(), scaler.std.toArray()
            self.intercept, self.linear, self.factors = machine.intercept, machine.linear.toArray(), machine.factors.toArray()
        rows.unpersist()

    def score_texts(self, texts: pd.Series) -> np.ndarray:
        """The sum over all pairs of features is half of the square of their sum
        less the sum of their squares."""
        words_in, figures = features(texts)
        scaled = np.divide(figures - self.mean, self.deviation, out=np.zeros_like(figures), where=self.deviation > 0)
        structure = np.arange(HASHED_TO, len(self.linear))
        out = np.empty(len(texts))
        for i, (own, values) in enumerate(words_in):
            at, x = np.concatenate([own, structure]), np.concatenate([values, scaled[i]])
            weighted = x[:, None] * self.factors[at]
            pairs = (weighted.sum(axis=0) ** 2 - (weighted**2).sum(axis=0)).sum() / 2
            out[i] = self.intercept + x @ self.linear[at] + pairs
        return 1 / (1 + np.exp(-np.clip(out, -500, 500)))

    def scores(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """All rows and columns with score, 0 to 1; a null text counts as
        empty. A column named score is replaced."""
        if self.constant is not None:
            return docs.withColumn("score", F.lit(self.constant))

        def run(texts: pd.Series) -> pd.Series:
            parts = [self.score_texts(texts.iloc[at : at + AT_ONCE]) for at in range(0, len(texts), AT_ONCE)]
            return pd.Series(np.concatenate(parts) if parts else np.empty(0))

        once = F.pandas_udf(run, "double").asNondeterministic()  # else a filter by score computes it again
        return docs.withColumn("score", once(F.col(text_column)))


def held_out(doc_id: Column) -> Column:
    """A third of all documents, never used for training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, most_examples: int = MOST_EXAMPLES) -> QualityModel:
    """Fit on labelled documents outside the held-out third: all of them, or
    about most_examples chosen by a hash of their id."""
    known = labels.where("quality is not null and doc_id is not null").where(~held_out(F.col("doc_id"))).select("doc_id", "quality")
    share = min(1.0, most_examples / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    return QualityModel(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))
