"""Rule-based quality filtering with cutoffs that carry a guarantee.

Each document gets a few measures of junk, and counts by its worst: the greatest share of any measure's usual
limit. Per language, a cutoff on that is allowed only if labelled good documents prove, by an exact binomial
test, that it wrongly rejects no more than the permitted share of good documents. Among the allowed cutoffs, the
one that separates labelled bad from good documents best is used. About 230 labelled good documents are enough.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import WHITE, staged, without_white_space, words_of

SYMBOLS = "#*$%&|<>"
#: Measures per thousand, the higher the worse.
MEASURES = {
    "symbols": lambda: F.try_divide(F.col("n_symbols") * 1000, F.col("word_chars")),
    "capitals": lambda: F.try_divide(F.col("n_capitals") * 1000, F.col("word_chars")),
    "dup_lines": lambda: F.try_divide(F.col("n_dup_lines") * 1000, F.col("n_lines")),
    "repeats": lambda: F.try_divide(F.col("n_repeat_words") * 1000, F.col("n_words")),
}

#: Per thousand, the amounts of each measure that common filtering rules for web text still let pass.
LIMITS = {"symbols": 100, "capitals": 300, "dup_lines": 300, "repeats": 300}


def repeated_words(sorted_grams: Column) -> Column:
    """Words lying in a three-word window that occurs twice or more.

    ``sorted_grams`` holds (gram, start) in order, so equal windows are neighbours.
    """
    same = lambda i, x: F.coalesce(F.get(sorted_grams, i)["gram"] == x["gram"], F.lit(False))
    found = F.filter(sorted_grams, lambda x, i: same(i - 1, x) | same(i + 1, x))
    starts = F.array_sort(F.transform(found, lambda x: x["start"]))
    first = F.struct(F.lit(-3).alias("last"), F.lit(0).cast("long").alias("words"))
    add = lambda acc, at: F.struct(at.alias("last"), (acc["words"] + F.least(F.lit(3), at - acc["last"])).alias("words"))
    return F.aggregate(starts, first, add, lambda acc: acc["words"])


def text_measures(docs: DataFrame) -> DataFrame:
    """Counts over every whole text: words, their characters, symbols, repeated lines and repeated words."""
    text = F.coalesce("text", F.lit(""))
    seen = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE))) > 0)
    counted = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("stratum"), text.alias("text"), words_of(F.col("text")).alias("words"), seen.alias("lines"))
    counted = counted.select(
        "doc_id",
        "stratum",
        F.xxhash64("text").alias("text_key"),
        F.size("words").cast("long").alias("n_words"),
        F.length(without_white_space(F.col("text"))).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("text", "[^A-Z]+", "")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.slice(F.transform("words", lambda w, i: F.xxhash64(w, F.get("words", i + 1), F.get("words", i + 2))), F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))).alias("grams"),
    )
    repeats = F.size(F.array_distinct("grams")) < F.size("grams")
    order = F.when(repeats, F.sort_array(F.transform("grams", lambda g, i: F.struct(g.alias("gram"), i.alias("start")))))
    counted = counted.withColumn("ordered", order)
    found = F.when(F.col("ordered").isNull(), F.lit(0).cast("long")).otherwise(repeated_words(F.col("ordered")))
    return counted.withColumn("n_repeat_words", found).drop("grams", "ordered")


def allowed_rejections(n: Column, risk: float, error: Column) -> Column:
    """Most rejections among ``n`` good documents that still prove a rejection rate below ``risk``.

    That is the largest k with P(X <= k) <= ``error`` for X binomial(n, ``risk``); -1 if there is none.
    """
    start = F.struct((n * math.log1p(-risk)).alias("log_p"), F.lit(0.0).alias("below"), F.lit(-1).cast("long").alias("k"))

    def add(acc: Column, i: Column) -> Column:
        below = acc["below"] + F.exp(acc["log_p"])
        step = F.log(F.greatest(n - i, F.lit(1)) / (i + 1) * (risk / (1 - risk)))
        return F.struct((acc["log_p"] + step).alias("log_p"), below.alias("below"), F.when(below <= error, i).otherwise(acc["k"]).alias("k"))

    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.ceil(n * risk)), start, add, lambda acc: acc["k"])


def certified_cutoffs(labelled: DataFrame, risk: float, error: float) -> DataFrame:
    """Stratum and cutoff on ``junk``; strata without a useful certified cutoff are absent.

    ``labelled`` has stratum, good, junk (whole numbers) and text_key. A cutoff rejects at most ``risk`` of a
    stratum's good documents, in all strata at once with probability 1 - ``error``, which is divided by the number of
    strata. Cutoffs are tested from lenient to strict up to the first failure, which needs no further correction.
    The test needs independent documents, so copies of a text count once, as bad if any of them is.
    """
    texts = labelled.groupBy("stratum", "text_key").agg(F.min("good").alias("good"), F.max("junk").alias("junk"))
    bins = texts.groupBy("stratum", F.col("junk").alias("cutoff")).agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
    above = "partition by stratum order by cutoff rows between 1 following and unbounded following"  # one row per value of junk
    bins = bins.selectExpr(
        "stratum", "cutoff", "sum(good) over (partition by stratum) as n_good", "sum(bad) over (partition by stratum) as n_bad",
        f"coalesce(sum(good) over ({above}), 0) as good_lost", f"coalesce(sum(bad) over ({above}), 0) as bad_caught",
    )
    sizes = bins.select("stratum", "n_good").distinct().selectExpr("*", "count(*) over () as tests")  # one row per stratum
    limits = sizes.select("stratum", allowed_rejections(F.col("n_good"), risk, error / F.col("tests")).alias("most"))
    gain = F.try_divide("bad_caught", "n_bad") - 10 * F.try_divide("good_lost", "n_good")
    useful = bins.join(limits, "stratum").where((F.col("good_lost") <= F.col("most")) & (F.col("bad_caught") > 0)).withColumn("gain", gain).where("gain > 0")
    return useful.groupBy("stratum").agg(F.max(F.struct("gain", "cutoff"))["cutoff"].alias("cutoff"))


def judge_quality(docs: DataFrame, labels: DataFrame, risk: float = 0.02, error: float = 0.05) -> DataFrame:
    """Counts, basic rule and verdict for every row of ``docs``.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, kept and
    failed (the measures beyond their cutoff). ``base_failed``: fewer than 50 words, or more than half of
    them in repeated three-word windows. ``labels`` has doc_id and quality (1 good, 0 bad); null labels
    are ignored, and of contradicting labels of one document the lower one counts. A null text has no
    words. A null language is a stratum of its own. Strata with too few labelled good documents to prove
    anything have no cutoffs, so only the basic rule rejects there. An empty table gives no rows.
    """
    measured = staged(text_measures(docs), "text-measures")
    of_limit = {m: F.coalesce(F.floor(value() * 100 / LIMITS[m]), F.lit(0)) for m, value in MEASURES.items()}
    measured = measured.withColumns(of_limit).withColumn("junk", F.greatest(*MEASURES))
    known = labels.where("quality is not null and doc_id is not null").groupBy("doc_id").agg((F.min("quality") == 1).alias("good"))
    cutoffs = staged(certified_cutoffs(measured.join(known, "doc_id"), risk, error), "quality-cutoffs")
    judged = measured.join(cutoffs, "stratum", "left")
    beyond = [F.when(F.col(m) > F.col("cutoff"), F.lit(m)) for m in MEASURES]
    base = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = judged.withColumns({"base_failed": base, "failed": F.array_compact(F.array(*beyond))})
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed",
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality verdict by certified rules on every document."""
    return judge_quality(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/labels.parquet"))
