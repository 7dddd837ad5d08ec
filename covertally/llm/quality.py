"""Score text quality with a regularised quadratic discriminant.

Each document becomes a short vector of transformed text statistics. Every class
has its own mean and covariance; covariances are shrunk towards the pooled one
and towards a multiple of the identity, so they stay well conditioned. The score
is the logistic of the difference of the classes' log densities, whose
Mahalanobis distances come from Cholesky factors made once.

Means and covariances are sums over all labelled rows, computed by Spark; only
one row per class reaches the Spark driver. Null and empty texts have a vector
like any other. Rows without a label do not train; if only one class is
labelled, its label is the score of every document.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from covertally.llm.spark_io import checkpointed
from covertally.llm.tokens import Slice, shingles, slices, words

FEATURES = ("symbols", "capitals", "digits", "exclamations", "other_punctuation", "bars", "repeated_neighbours",
            "repeated_runs", "word_length")


def _share(part: Slice, members: bytes) -> np.ndarray:
    """Bytes of each row that are in `members`."""
    table = np.zeros(256, dtype=np.int32)
    table[list(members)] = 1
    total = np.zeros(len(part.data) + 1, dtype=np.int32)
    np.cumsum(table[part.data], out=total[1:])
    return np.diff(total[part.offsets]).astype(float)


def _vectors(part: Slice) -> np.ndarray:
    found = words(part)
    n = np.bincount(found.row, minlength=part.rows).astype(float)
    size = np.diff(part.offsets).astype(float)
    # A few added words keep the shares of very short texts near zero.
    per_word, per_byte = n + 5, size + 30
    letters = _share(part, bytes(range(65, 91)) + bytes(range(97, 123)))
    same = found.row[1:][(found.hash[1:] == found.hash[:-1]) & (found.row[1:] == found.row[:-1])]
    at, runs = shingles(found, 3)
    order = np.lexsort((runs, found.row[at]))
    row, runs = found.row[at][order], runs[order]
    again = row[1:][(runs[1:] == runs[:-1]) & (row[1:] == row[:-1])]
    columns = [
        _share(part, b"#$%&*<>^~@\\{}=+_") / per_word,
        _share(part, bytes(range(65, 91))) / (letters + 20),
        _share(part, b"0123456789") / per_byte,
        _share(part, b"!") / per_word,
        _share(part, b".,;:?\"'()-/") / per_word,
        _share(part, b"|") / per_word,
        np.bincount(same, minlength=part.rows) / per_word,
        np.bincount(again, minlength=part.rows) / per_word,
    ]
    # Square roots spread small shares out; the limit keeps single extreme texts from deciding the fit.
    shares = [np.sqrt(np.minimum(c, 1.0)) for c in columns]
    return np.stack([*shares, np.minimum(np.log1p(size / np.maximum(n, 1)), 4.0)], axis=1)


def _vector_array(text: pa.Array) -> pa.Array:
    rows = [_vectors(part) for part in slices(text)]
    flat = np.concatenate(rows).ravel() if rows else np.empty(0)
    ends = np.arange(0, len(flat) + 1, len(FEATURES), dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))


def text_vector(text: Column) -> Column:
    return F.arrow_udf(_vector_array, "array<double>")(text)


@dataclass
class Discriminant:
    """Class means, inverse Cholesky factors and constants of the log densities; class 1 first."""

    means: list[np.ndarray]
    factors: list[np.ndarray]
    constants: list[float]

    def scores(self, x: np.ndarray) -> np.ndarray:
        if len(self.means) < 2:
            return np.full(len(x), self.constants[0] if self.constants else 0.5)
        density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(axis=1)
                   for m, f, c in zip(self.means, self.factors, self.constants, strict=True)]
        return 1 / (1 + np.exp(-np.clip(density[0] - density[1], -500, 500)))


def fit(labelled: DataFrame, vector: str = "vector", label: str = "label",
        pooled: float = 0.5, ridge: float = 0.02) -> Discriminant:
    """Fit on all rows with label 0 or 1.

    `pooled` is the weight of the common covariance in each class, `ridge` that
    of the identity scaled to the mean variance.
    """
    d = len(FEATURES)
    x = [F.get(F.col(vector), F.lit(i)) for i in range(d)]
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    rows = labelled.where(F.col(label).isin(0, 1)).groupBy(label).agg(
        F.count("*").alias("n"), F.array(*[F.sum(c) for c in x]).alias("sums"),
        F.array(*[F.sum(x[i] * x[j]) for i, j in pairs]).alias("products")).collect()
    rows = sorted(rows, key=lambda r: -r[label])
    if len(rows) < 2:
        return Discriminant([], [], [float(r[label]) for r in rows])
    means, scatter = [], []
    for r in rows:
        mean, products = np.array(r["sums"]) / r["n"], np.zeros((d, d))
        for (i, j), p in zip(pairs, r["products"], strict=True):
            products[i, j] = products[j, i] = p / r["n"]
        means.append(mean)
        scatter.append(products - np.outer(mean, mean))
    total = sum(r["n"] for r in rows)
    common = sum(s * r["n"] for s, r in zip(scatter, rows, strict=True)) / total
    factors, constants = [], []
    for s, r in zip(scatter, rows, strict=True):
        s = (1 - pooled) * s + pooled * common
        s = (1 - ridge) * s + (ridge * np.trace(s) / d + 1e-6) * np.eye(d)
        root = np.linalg.cholesky(s)
        factors.append(np.linalg.inv(root))
        constants.append(float(np.log(r["n"] / total) - np.log(np.diag(root)).sum()))
    return Discriminant(means, factors, constants)


def score(model: Discriminant, vector: Column) -> Column:
    def scores(vector: pa.Array) -> pa.Array:
        return pa.array(model.scores(vector.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))))

    return F.arrow_udf(scores, "double")(vector)


def _fit_on(rows: DataFrame, labels: DataFrame) -> Discriminant:
    label = labels.select("doc_id", F.col("quality").alias("label"))
    return fit(rows.where(~held_out(F.col("doc_id"))).join(label, "doc_id"))


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a checksum of their id, never trains."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score and class of every document."""
    rows = checkpointed(docs.select("doc_id", text_vector(F.col("text")).alias("vector")))
    scored = rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                         score(_fit_on(rows, labels), F.col("vector")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """Documents that score at least `limit`, with their columns unchanged."""
    model = _fit_on(docs.select("doc_id", text_vector(F.col("text")).alias("vector")), labels)
    return docs.where(score(model, text_vector(F.col("text"))) >= limit)
