"""Toxicity scores from class-conditional Kneser-Ney models of how words are spelled.

One character model learns from documents labelled toxic and one from the others. Both discount their own
counts and fill up from the same backoff counts, so a rare expression differs between them only as far as
the labels say so. A word's log-likelihood ratio is the sum over its characters. A document is judged by
its few most telling words, its mean per character and its length, which a logistic curve turns into a score.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import bounded, texts_of
from starmart.llm.hashes import PrefixHashes
from starmart.llm.quality_model import held_out
from starmart.llm.text import staged

#: Characters in an n-gram of the class models, then of the shared models that they back off to.
ORDERS = (8, 4, 2, 1)
#: Absolute discount, and the probability of a character that no model has seen.
DISCOUNT, UNSEEN = 0.75, 1 / 5000
#: Marks the beginning and the end of a word.
BEGIN, END = "\x02", "\x03"
#: Words that decide about a document.
TELLING_WORDS = 3
#: N-grams whose weights scoring tasks hold, at most (16 bytes each): the most frequent ones. Words with others are joined.
MAX_HELD_GRAMS = 4_000_000
#: Ratios of such words that are sent to every task, at most; longer lists are joined by shuffling both sides.
MAX_SENT_WORDS = 300_000
#: What a curve looks at, see :func:`measured`.
MEASURES = ("telling", "ratio", "length")
#: Labelled documents used for the logistic curve, about, if these are no more than a fifth of them. The language models learn from all the others.
MAX_CURVE_ROWS = 20_000
#: Labels, and short n-grams, sent to every task, at most; longer lists are joined by shuffling both sides.
MAX_SENT_LABELS, MAX_SENT_GRAMS = 2_000_000, 500_000
#: False alarms that are as bad as one missed toxic document.
MISS_COST = 2.0
#: Documents at or above this score are predicted toxic.
TOXIC_FROM = 0.5
#: Bytes of text or words, and n-grams or words, handled at once.
BLOCK, CHUNK = 4 << 20, 1 << 16

WORD = re.compile(r"\w+")
#: A text's measures as far as the weights at hand give them, and its words that need others.
PARTS = pa.schema({"text_key": pa.string(), "top": pa.list_(pa.float64()), "total": pa.float64(), "characters": pa.int64(), "words": pa.int64(), "rare": pa.list_(pa.string())})


def _known(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Text and label of every labelled document; one with contradicting labels counts as toxic."""
    known = labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg((F.max("toxic") == 1).cast("int").alias("toxic"))
    share = min(0.2, MAX_CURVE_ROWS / max(1, known.count()))
    known = known.withColumn("for_curve", F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(_sent_if_few(known, MAX_SENT_LABELS), "doc_id").select("doc_id", "text", "toxic", "for_curve")


def _words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with the numbers of toxic and ordinary documents that have them."""
    for batch in bounded(batches, "text"):
        counts = Counter(), Counter()
        for text, toxic in zip(texts_of(batch, "text"), batch.column("toxic").to_pylist()):
            counts[toxic].update(set(WORD.findall(text.lower())))
        words = list(counts[0] | counts[1])
        numbers = [pa.array([c[w] for w in words], pa.int64()) for c in counts]
        yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *numbers], ["word", "ordinary", "toxic"])


def _tail(gram: Column, size: int) -> Column:
    return F.right(gram, F.lit(size))


def _context(gram: Column) -> Column:
    return F.left(gram, F.length(gram) - 1)


def _sent_if_few(rows: DataFrame, most: int) -> DataFrame:
    """``rows``, to be joined by sending them to every task if there are at most ``most``."""
    return F.broadcast(rows) if rows.count() <= most else rows


def _with_lower(grams: DataFrame, orders: tuple[int, ...]) -> DataFrame:
    """``grams`` with ``lower``: the shared Kneser-Ney probability of the last character of its shorter n-gram.

    ``orders`` are the sizes of the shorter n-grams. Each counts by the number of different longer ones that end in it.
    """
    if not orders:
        return grams.withColumn("lower", F.lit(UNSEEN))
    counts = grams.groupBy(_tail(F.col("gram"), orders[0]).alias("gram")).agg(F.count(F.lit(1)).alias("n")).withColumn("context", _context(F.col("gram")))
    contexts = counts.groupBy("context").agg(F.sum("n").alias("all"), F.count(F.lit(1)).alias("kinds"))
    shorter = _with_lower(counts, orders[1:]).join(contexts, "context").select(F.col("gram").alias("tail"), _smoothed("n", "all", "kinds", F.col("lower")).alias("lower"))
    shorter = _sent_if_few(staged(shorter, "toxicity-backoff"), MAX_SENT_GRAMS)
    return grams.withColumn("tail", _tail(F.col("gram"), orders[0])).join(shorter, "tail").drop("tail")


def _smoothed(n: str, whole: str, kinds: str, lower: Column) -> Column:
    """Discounted share of ``n`` in its context; what the discounts leave over goes to ``lower``."""
    own = F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) + DISCOUNT * F.col(kinds) * lower
    return F.when(F.col(whole) > 0, own / F.col(whole)).otherwise(lower)


def gram_weights(words: DataFrame) -> DataFrame:
    """Log-likelihood ratio, toxic to ordinary, of the last character of every n-gram: gram, weight and n (how often it is seen).

    ``words`` has word, toxic and ordinary (documents of each kind with the word).
    """
    marked = F.concat(F.lit(BEGIN), "word", F.lit(END))
    grams = F.transform(F.sequence(F.lit(2), F.length("word") + 2), lambda i: F.substring(marked, F.greatest(i - ORDERS[0] + 1, F.lit(1)), F.least(i, F.lit(ORDERS[0]))))
    grams = words.select(F.explode(grams).alias("gram"), "toxic", "ordinary").groupBy("gram").agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary")))
    grams = staged(grams, "toxicity-grams")
    stats = [f(c).alias(f"{c}_{name}") for c in ("toxic", "ordinary") for name, f in (("all", F.sum), ("kinds", lambda c: F.count_if(F.col(c) > 0)))]
    contexts = grams.groupBy(_context(F.col("gram")).alias("context")).agg(*stats, F.count(F.lit(1)).alias("kinds"))
    rows = _with_lower(grams, ORDERS[1:]).withColumn("context", _context(F.col("gram"))).join(contexts, "context")
    rows = rows.withColumns({"n": F.col("toxic") + F.col("ordinary"), "all": F.col("toxic_all") + F.col("ordinary_all")})
    rows = rows.withColumn("shared", _smoothed("n", "all", "kinds", F.col("lower")))
    toxic, ordinary = (_smoothed(c, f"{c}_all", f"{c}_kinds", F.col("shared")) for c in ("toxic", "ordinary"))
    return rows.select("gram", F.log(toxic / ordinary).alias("weight"), "n")


def _grams_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest n-gram that ends at each character of every word, with the word's key."""
    rows = lambda keys, grams: pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(grams, pa.string())], ["word_key", "gram"])
    keys, grams = [], []
    for batch in bounded(batches, "word", BLOCK):
        for key, word in zip(batch.column("word_key").to_pylist(), batch.column("word").to_pylist()):
            marked = BEGIN + word + END
            grams += [marked[max(0, i - ORDERS[0]) : i] for i in range(2, len(marked) + 1)]
            keys += [key] * (len(grams) - len(keys))
            if len(keys) >= CHUNK:
                yield rows(keys, grams)
                keys, grams = [], []
    yield rows(keys, grams)


def word_ratios(words: DataFrame, weights: DataFrame) -> DataFrame:
    """``words`` (each word once) with ``ratio``, its log-likelihood ratio; an n-gram that neither class has seen says nothing."""
    keyed = words.withColumn("word_key", F.unhex(F.md5("word")))
    sums = keyed.select("word_key", "word").mapInArrow(_grams_of, "word_key binary, gram string").join(weights, "gram").groupBy("word_key").agg(F.sum("weight").alias("ratio"))
    return keyed.join(sums, "word_key", "left").drop("word_key").fillna(0.0, ["ratio"])


def _codes(texts: list[str]) -> np.ndarray:
    """The characters of all ``texts``, one after the other, as numbers."""
    return np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The 64-bit hash of each n-gram, with its weight."""
    for batch in batches:
        grams = batch.column("gram").to_pylist()
        sizes = np.fromiter(map(len, grams), np.int64, len(grams))
        keys = PrefixHashes(_codes(grams)).of(np.cumsum(sizes) - sizes, sizes)
        yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), batch.column("weight")], ["key", "weight"])


@dataclass
class HeldWeights:
    """Weights of n-grams by their hash, in order of it; ``whole`` if no other n-gram has a weight."""

    keys: np.ndarray
    weights: np.ndarray
    whole: bool

    def ratios(self, words: list[str]) -> np.ndarray:
        """Log-likelihood ratio of each word; not a number if it may need a weight that is not held."""
        out = [np.zeros(0)]
        for i in range(0, len(words), CHUNK):
            data = _codes([BEGIN + w + END for w in words[i : i + CHUNK]])
            first = np.flatnonzero(data == ord(BEGIN))
            at = np.arange(len(data)) - np.repeat(first, np.diff(np.append(first, len(data))))
            ends = np.flatnonzero(at)
            sizes = np.minimum(at[ends] + 1, ORDERS[0])
            keys = PrefixHashes(data).of(ends + 1 - sizes, sizes).view(np.int64)
            found = np.searchsorted(self.keys[:-1], keys)
            own = np.where(self.keys[found] == keys, self.weights[found], 0.0 if self.whole else np.nan)
            out.append(np.add.reduceat(own, first - np.arange(len(first))))
        return np.concatenate(out)


def _held(weights: DataFrame, most: int) -> HeldWeights:
    """Weights of the most frequent n-grams, about as many as ``most`` allows."""
    level = F.floor(F.log2("n") * 8)
    levels = weights.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect()  # a few rows per power of two
    fits = [r["level"] for r, total in zip(levels, np.cumsum([r["count"] for r in levels])) if total <= most]
    rows = weights.where(level >= fits[-1] if fits else F.lit(False)).select("gram", "weight").mapInArrow(_hashed, "key long, weight double").toArrow()
    keys, values = (np.append(rows[c].to_numpy(), 0) for c in ("key", "weight"))
    order = np.append(np.argsort(keys[:-1]), len(keys) - 1)  # the last entry stands for what comes after all others
    return HeldWeights(keys[order], values[order], len(fits) == len(levels))


def _text_key() -> Column:
    return F.sha2(F.coalesce("text", F.lit("")), 256)


def measured(texts: DataFrame, weights: DataFrame) -> DataFrame:
    """Per distinct text: mean ratio of its most telling words, ratio per character, and the logarithm of its length.

    Returns text_key, telling, ratio and length. Tasks hold the weights of the most frequent n-grams, usually all of
    them; the ratios of words with other n-grams are joined to the texts that have them.
    """
    held = _held(weights, MAX_HELD_GRAMS)
    sent = texts.sparkSession.sparkContext.broadcast(held)

    def with_held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", BLOCK):
            seen: dict[str, int] = {}
            found = [np.array([seen.setdefault(w, len(seen)) for w in WORD.findall(text.lower())], np.int64) for text in texts_of(batch, "text")]
            words = list(seen)
            ratios, sizes = sent.value.ratios(words), np.fromiter(map(len, words), np.int64, len(words))
            rows = []
            for key, ids in zip(batch.column("text_key").to_pylist(), found):
                missing = np.isnan(ratios[ids])
                own = ratios[ids[~missing]]
                top = own if len(own) <= TELLING_WORDS else np.partition(own, -TELLING_WORDS)[-TELLING_WORDS:]
                rare = [words[i] for i in ids[missing]]
                rows.append({"text_key": key, "top": top.tolist(), "total": float(own.sum()), "characters": int(sizes[ids].sum()), "words": len(ids), "rare": rare})
            yield pa.RecordBatch.from_pylist(rows, PARTS)

    keyed = texts.select(_text_key().alias("text_key"), "text")
    parts = keyed.mapInArrow(with_held, "text_key string, top array<double>, total double, characters long, words long, rare array<string>")
    parts = parts.dropDuplicates(["text_key"])
    top, total = F.col("top"), F.col("total")
    if not held.whole:
        parts = staged(parts, "toxicity-parts")
        words = parts.select("text_key", F.explode("rare").alias("word"))
        ratios = _sent_if_few(staged(word_ratios(words.select("word").distinct(), weights), "toxicity-ratios"), MAX_SENT_WORDS)
        rare = words.join(ratios, "word").groupBy("text_key")
        rare = rare.agg(F.slice(F.sort_array(F.collect_list("ratio"), False), 1, TELLING_WORDS).alias("rare_top"), F.sum("ratio").alias("rare_total"))
        parts = parts.join(rare, "text_key", "left")
        top, total = F.concat("top", F.coalesce("rare_top", F.array().cast("array<double>"))), total + F.coalesce("rare_total", F.lit(0.0))
    return parts.select(
        "text_key",
        (F.aggregate(F.slice(F.sort_array(top, False), 1, TELLING_WORDS), F.lit(0.0), lambda a, b: a + b) / TELLING_WORDS).alias("telling"),
        F.when(F.col("words") > 0, total / F.col("characters")).otherwise(0.0).alias("ratio"),
        F.log1p("words").alias("length"),
    )


@dataclass
class ToxicityModel:
    """The weight of every n-gram (a table of gram, weight and n), and the logistic curve over a document's measures."""

    weights: DataFrame
    curve: np.ndarray


def fit_curve(measures: np.ndarray, toxic: np.ndarray, penalty: float = 0.01) -> np.ndarray:
    """Intercept and slopes of a logistic regression in which toxic rows weigh ``MISS_COST``; without rows every score is 0.5."""
    weight = np.where(toxic > 0, MISS_COST, 1.0)
    rows, beta = np.column_stack([np.ones(len(measures)), measures]), np.zeros(measures.shape[1] + 1)
    ridge = penalty * np.eye(len(beta))
    for _ in range(50 if len(rows) else 0):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        step = np.linalg.solve((rows.T * (weight * p * (1 - p))) @ rows + ridge, rows.T @ (weight * (toxic - p)) - ridge @ beta)
        beta += np.clip(step, -2, 2)
    return beta


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled rows of ``docs``: at least four in five for the language models, the rest for the curve.

    ``labels`` has doc_id and toxic (1 toxic, 0 not); null labels and ids are left out.
    """
    known = _known(docs, labels)
    words = known.where("not for_curve").select("text", "toxic").mapInArrow(_words, "word string, ordinary long, toxic long")
    words = words.groupBy("word").agg(*(F.sum(c).alias(c) for c in ("toxic", "ordinary")))
    weights = staged(gram_weights(words), "toxicity-weights")
    picked = staged(known.where("for_curve").select("toxic", "text"), "toxicity-curve")
    rows = picked.select("toxic", _text_key().alias("text_key")).join(measured(picked, weights), "text_key").select("toxic", *MEASURES).toPandas()
    return ToxicityModel(weights, fit_curve(rows[list(MEASURES)].to_numpy(float), rows["toxic"].to_numpy(float)))


def score_toxicity(docs: DataFrame, model: ToxicityModel, column: str = "toxicity") -> DataFrame:
    """Score every row of ``docs`` by its whole text: all its columns and ``column`` (0 to 1), replacing one of that name.

    Null and empty texts are scored as texts without words. Repeated rows are each scored; an empty table
    gives no rows.
    """
    start, *slopes = (float(c) for c in model.curve)
    at = sum((F.col(name) * slope for name, slope in zip(MEASURES, slopes)), F.lit(start))
    scores = measured(docs, model.weights).select(F.col("text_key").alias("__text_key"), (1 / (1 + F.exp(-at))).alias(column))
    return docs.drop(column).withColumn("__text_key", _text_key()).join(scores, "__text_key").drop("__text_key")


def scored_for_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score and prediction for every document; a fifth of the labels is held out to measure accuracy."""
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    model = train(docs, labels.where(~held_out(F.col("doc_id"))))
    scored = score_toxicity(docs.select("doc_id", "text"), model, "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))
