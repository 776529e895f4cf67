"""Quality classifier: an additive model with pairwise interactions.

Shallow trees are boosted in turn on one feature at a time, then on the pairs of features that explain
most of what is left. Their sum is kept as one lookup table per feature and pair, so scoring a document
adds up a few table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import bounded, texts_of

#: Labelled rows used for fitting, at most: the sample is brought to one place.
MAX_TRAINING_ROWS = 20_000
#: Documents scoring at least this much are predicted good.
GOOD_FROM = 0.3

#: Bytes whose shares are features.
BYTE_CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "blanks": b" \t\r\n",
    "symbols": b"#*$%&<>@^_=+~\\/",
    "bars": b"|",
    "calls": b"!?",
    "stops": b".,;:",
    "non_ascii": bytes(range(128, 256)),
}
FEATURES = (*BYTE_CLASSES, "log_words", "word_length", "distinct_words", "doubled_words", "repeated_lines")


def _class_matrix() -> np.ndarray:
    matrix = np.zeros((256, len(BYTE_CLASSES)))
    for j, members in enumerate(BYTE_CLASSES.values()):
        matrix[list(members), j] = 1
    return matrix


def text_features(texts: list[str]) -> np.ndarray:
    """One row of ``FEATURES`` for each whole text."""
    counts, words_part = np.zeros((len(texts), 256)), np.zeros((len(texts), len(FEATURES) - len(BYTE_CLASSES)))
    for i, text in enumerate(texts):
        counts[i] = np.bincount(np.frombuffer(text.encode(errors="replace"), np.uint8), minlength=256)
        words, lines = text.split(), text.split("\n")
        n = max(1, len(words))
        words_part[i] = np.log1p(len(words)), sum(map(len, words)) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines)
    return np.hstack([counts @ _class_matrix() / np.maximum(1, counts.sum(axis=1, keepdims=True)), words_part])


def _leaves(gradient: np.ndarray, weight: np.ndarray, rate: float, penalty: float = 5.0) -> np.ndarray:
    """Steps of a tree with up to four leaves over the bins of one feature."""

    def cut(lo: int, hi: int) -> int:
        g, h = np.cumsum(gradient[lo:hi]), np.cumsum(weight[lo:hi])
        gain = g**2 / (h + penalty) + (g[-1] - g) ** 2 / (h[-1] - h + penalty)
        return lo + 1 + int(np.argmax(gain[:-1])) if hi - lo > 1 else hi

    n = len(gradient)
    middle = cut(0, n)
    bounds = sorted({0, cut(0, middle), middle, cut(middle, n) if middle < n else n, n})
    step = np.zeros(n)
    for lo, hi in zip(bounds, bounds[1:]):
        step[lo:hi] = rate * gradient[lo:hi].sum() / (weight[lo:hi].sum() + penalty)
    return step


def _quadrants(gradient: np.ndarray, weight: np.ndarray, rate: float, penalty: float = 5.0) -> tuple[np.ndarray, float]:
    """Steps and gain of the best tree that cuts each of two features once."""
    g, h = (np.pad(x.cumsum(0).cumsum(1), ((1, 0), (1, 0))) for x in (gradient, weight))
    a, b = g[1:-1, 1:-1], h[1:-1, 1:-1]
    top, left, all_g = g[1:-1, -1:], g[-1:, 1:-1], g[-1, -1]
    top_h, left_h, all_h = h[1:-1, -1:], h[-1:, 1:-1], h[-1, -1]
    parts = [(a, b), (top - a, top_h - b), (left - a, left_h - b), (all_g - top - left + a, all_h - top_h - left_h + b)]
    gain = sum(x**2 / (np.maximum(y, 0) + penalty) for x, y in parts)
    i, j = np.unravel_index(int(np.argmax(gain)), gain.shape)
    values = [rate * x[i, j] / (max(y[i, j], 0) + penalty) for x, y in parts]
    step = np.empty_like(gradient)
    step[: i + 1, : j + 1], step[: i + 1, j + 1 :], step[i + 1 :, : j + 1], step[i + 1 :, j + 1 :] = values
    return step, float(gain[i, j])


@dataclass
class AdditiveModel:
    """Lookup tables in log odds: one per feature over its bins, one per pair over coarser bins."""

    base: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    coarse: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of a good document for each row of features."""
        bins = [np.searchsorted(e, x, "right") for e, x in zip(self.edges, features.T)]
        wide = [c[b] for c, b in zip(self.coarse, bins)]
        odds = np.full(len(features), self.base)
        for table, b in zip(self.tables, bins):
            odds += table[b]
        for (i, j), table in self.pairs.items():
            odds += table[wide[i], wide[j]]
        return 1 / (1 + np.exp(-odds))


def fit(features: np.ndarray, good: np.ndarray, rounds: int = 120, pair_count: int = 8, pair_rounds: int = 40, rate: float = 0.15) -> AdditiveModel:
    """Fit by cyclic boosting. Without rows the model scores 0.5; with one class it scores close to that class."""
    n = len(good)
    share = (good.sum() + 1) / (n + 2)
    model = AdditiveModel(base=float(np.log(share / (1 - share))))
    if not 0 < good.sum() < n:
        return model
    model.edges = [np.unique(np.quantile(x, np.linspace(0, 1, 34)[1:-1])) for x in features.T]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    model.coarse = [np.arange(len(e) + 1) * 8 // (len(e) + 1) for e in model.edges]
    bins = [np.searchsorted(e, x, "right") for e, x in zip(model.edges, features.T)]
    odds = np.full(n, model.base)

    def residuals() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return good - p, p * (1 - p)

    for _ in range(rounds):
        for table, b in zip(model.tables, bins):
            g, h = (np.bincount(b, x, len(table)) for x in residuals())
            step = _leaves(g, h, rate)
            table += step
            odds += step[b]
    wide = [c[b] for c, b in zip(model.coarse, bins)]

    def grid(i: int, j: int) -> tuple[np.ndarray, float]:
        g, h = (np.bincount(wide[i] * 8 + wide[j], x, 64).reshape(8, 8) for x in residuals())
        return _quadrants(g, h, rate)

    chosen = sorted(combinations(range(len(bins)), 2), key=lambda ij: -grid(*ij)[1])[:pair_count]
    model.pairs = {ij: np.zeros((8, 8)) for ij in chosen}
    for _ in range(pair_rounds):
        for (i, j), table in model.pairs.items():
            step, _gain = grid(i, j)
            table += step
            odds += step[wide[i], wide[j]]
    return model


def _featured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text"):
        rows = text_features(texts_of(batch, "text"))
        yield pa.RecordBatch.from_arrays([batch.column("good"), pa.array(list(rows), pa.list_(pa.float64()))], ["good", "features"])


def train(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> AdditiveModel:
    """Fit on up to ``max_rows`` labelled documents, chosen by the hash of their doc_id.

    ``labels`` has doc_id and quality (1 good, 0 bad); null labels and ids are left out.
    """
    known = labels.where("quality is not null and doc_id is not null").select("doc_id", (F.col("quality") == 1).cast("double").alias("good"))
    share = min(1.0, 1.1 * max_rows / max(1, known.count()))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    chosen = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("good", "text")  # at most max_rows ids
    rows = chosen.mapInArrow(_featured, "good double, features array<double>").toPandas()
    return fit(np.array(rows["features"].tolist(), float).reshape(len(rows), len(FEATURES)), rows["good"].to_numpy(float))


def score_quality(docs: DataFrame, model: AdditiveModel, column: str = "quality_score") -> DataFrame:
    """Score every row of ``docs``: all its columns and ``column`` (0 to 1, higher is better), replacing one of that name.

    Null and empty texts are scored as texts without words. An empty table gives no rows.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text"):
            score = model.score(text_features(texts_of(batch, "text")))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, column])

    kept = docs.drop(column)
    return kept.mapInArrow(scored, kept.withColumn(column, F.lit(0.0)).schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure accuracy on it: one in five by its id."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string")), F.lit(5)) == 0, F.lit(False))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the model, fitted on the labelled ones, predicts to be good."""
    scored = score_quality(docs, train(docs, labels), "__score")
    return scored.where(F.col("__score") >= GOOD_FROM).drop("__score")


def trained_on(spark: SparkSession, root: str) -> AdditiveModel:
    """The model fitted on the labelled documents that are not held out."""
    labels = spark.read.parquet(f"{root}/labels.parquet")
    return train(spark.read.parquet(f"{root}/documents.parquet"), labels.where(~held_out(F.col("doc_id"))))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality score and prediction for every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    scored = score_quality(docs, trained_on(spark, root))
    score = F.col("quality_score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"), (score >= GOOD_FROM).cast("int").alias("predicted"))
