"""URL filtering by host rules and by a path-template tree learned per host.

Explicit rules decide first. Every other URL is judged by its template: below each host, path segments
whose rule verdicts differ from their siblings' stay literal; all others
(identifiers, dates, branches that behave like the rest) merge into ``*``. A template is rejected when
the smoothed share of blocked URLs among its labelled ones is high.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.text import staged

#: Rows of a table that is sent to every task, at most, and parts that a frequent key is dealt to beyond that.
MOST_SENT, SALTS = 200_000, 16

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: (verdict, host, path prefix): a rule covers its host and all subdomains.
RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def host_of(url: Column) -> Column:
    """Text after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case; else empty."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Text after the host up to ``?``, ``#`` or the end; empty when the URL has no ``://``."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """Struct (rule, verdict) of the longest rule that fits; null when none does."""
    fitting = None
    for verdict, rule_host, prefix in sorted(rules, key=lambda r: -len(r[1] + r[2])):
        fits = ((host == rule_host) | host.endswith("." + rule_host)) & path.startswith(prefix)
        found = F.struct(F.lit(rule_host + prefix).alias("rule"), F.lit(verdict).alias("verdict"))
        fitting = F.when(fits, found) if fitting is None else fitting.when(fits, found)
    return fitting if fitting is not None else F.lit(None).cast("struct<rule:string,verdict:string>")


def path_templates(urls: DataFrame, z: float = 3.0) -> DataFrame:
    """Template, labelled and blocked counts of each distinct (host, path) in ``urls``.

    ``urls`` has host, path and verdict (``allow``, ``block`` or null for unlabelled). Level by level, a
    segment stays literal when its blocked or allowed share differs from its siblings' by more than chance
    explains. The likelihood ratio of the two shares decides, which holds for branches of any size; its
    bound is that of ``z`` standard errors, raised for the number of siblings, as among many identifiers
    some differ by chance. All others merge into ``*``. The search goes as deep as there are templates whose
    paths could still differ that much; what lies deeper counts as one more ``*``. Each path counts once however
    many rows have it, and shares are of all paths, so an unlabelled branch never merges into a labelled one
    that differs from it. Returns host, path, template, labelled, blocked.
    """
    totals = [F.sum(c).alias(c) for c in ("n", "blocked", "allowed")]
    nodes = urls.groupBy("host", "path").agg(F.max("verdict").alias("verdict")).select(
        "host", "path", F.lit(1).alias("n"), *[F.coalesce((F.col("verdict") == v).cast("int"), F.lit(0)).alias(f"{v}ed") for v in ("block", "allow")]
    )
    nodes = nodes.withColumns({"parts": F.filter(F.split("path", "/"), lambda s: s != ""), "template": F.lit("")})
    level = 1
    while True:
        nodes = staged(nodes.withColumn("segment", F.try_element_at("parts", F.lit(level))), "url-templates")
        branches = nodes.groupBy("host", "template", "segment").agg(*totals)
        parents = staged(branches.groupBy("host", "template").agg(*totals, F.count(F.lit(1)).alias("siblings"), F.count("segment").alias("deeper")), "url-templates")
        split = [2 * _surprise(F.col(c), F.col("n")) > z * z for c in ("blocked", "allowed")]  # if one segment took all of them
        if parents.where((F.col("deeper") > 0) & (split[0] | split[1])).isEmpty():
            break
        both = branches.where("segment is not null").alias("b").join(parents.alias("p"), ["host", "template"])
        bound = z * z + 2 * F.log("siblings")
        literal = both.where((_likelihood_ratio("blocked") > bound) | (_likelihood_ratio("allowed") > bound))
        literal = literal.select("host", "template", "segment", F.lit(True).alias("literal"))
        step = F.when(F.col("segment").isNull(), "").when(F.col("literal"), F.concat(F.lit("/"), "segment")).otherwise("/*")
        nodes = _matched(nodes, literal, ["host", "template", "segment"], "left")
        nodes, level = nodes.withColumn("template", F.concat("template", step)).drop("literal", "segment"), level + 1
    deeper = F.when(F.col("segment").isNotNull(), "/*").otherwise("")
    nodes = staged(nodes.select("host", "path", F.concat("template", deeper).alias("template"), "blocked", "allowed"), "url-templates")
    purity = nodes.groupBy("host", "template").agg(F.sum(F.col("blocked") + F.col("allowed")).alias("labelled"), F.sum("blocked").alias("blocked"))
    return _matched(nodes.select("host", "path", "template"), purity, ["host", "template"])


def _matched(rows: DataFrame, few: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """``rows`` with the columns of ``few``, which has each key once while a key may hold a third of ``rows``.

    Up to ``MOST_SENT`` rows are sent to every task. A longer table is copied once per salt, and every key of
    ``rows`` is dealt out over all salts.
    """
    few = staged(few, "url-templates")
    if few.count() <= MOST_SENT:
        return rows.join(F.broadcast(few), keys, how)
    salted = few.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return rows.withColumn("salt", F.pmod(F.hash("path"), F.lit(SALTS))).join(salted, [*keys, "salt"], how).drop("salt")


def _likelihood_ratio(count: str) -> Column:
    """Twice the log-likelihood gained by giving branch ``b`` and the rest of its parent ``p`` shares of their own."""
    own, whole, n, most = (F.col(c) for c in (f"b.{count}", f"p.{count}", "b.n", "p.n"))
    return 2 * (_surprise(whole, most) - _surprise(own, n) - _surprise(whole - own, most - n))


def _surprise(some: Column, n: Column) -> Column:
    """Negative log-likelihood of ``some`` hits among ``n`` at their own share."""
    return F.when((some > 0) & (some < n), -some * F.log(some / n) - (n - some) * F.log((n - some) / n)).otherwise(0.0)


def filter_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]] = RULES, reject_above: float = 0.8, prior_weight: float = 5.0, **tree
) -> DataFrame:
    """Judge the ``url`` of every row of ``pages``; returns page_id, host, path, rule, verdict, template, blocked_share.

    Rules label the URLs they cover, and templates spread those labels to the URLs without a rule. The
    blocked share of a template is smoothed towards the whole table's with the weight of
    ``prior_weight`` URLs; a share above ``reject_above`` blocks, provided the template has labelled
    URLs at all. A null url or one without ``://`` has an empty host and path, no rule, and is judged
    like any other template. Repeated rows are each judged; an empty table gives no rows.
    """
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    urls = urls.withColumns({c: F.coalesce(c, F.lit("")) for c in ("host", "path")})
    urls = urls.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules))
    urls = staged(urls.select("page_id", "host", "path", "found.rule", "found.verdict"), "url-rules")
    templates = path_templates(urls, **tree)
    labelled = urls.where("verdict is not null").select("host", "path", "verdict").distinct()
    overall = labelled.agg(F.coalesce(F.avg((F.col("verdict") == "block").cast("double")), F.lit(0.0)).alias("prior"))
    templates = templates.join(F.broadcast(overall))  # one row
    share = (F.col("blocked") + prior_weight * F.col("prior")) / (F.col("labelled") + prior_weight)
    judged = urls.join(templates.withColumn("blocked_share", share), ["host", "path"])
    learned = F.when((F.col("labelled") > 0) & (F.col("blocked_share") > reject_above), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce("verdict", learned).alias("verdict"), "template", "blocked_share")


def judged_pages(spark: SparkSession, root: str) -> DataFrame:
    """Verdict on the URL of every page."""
    return filter_urls(spark.read.parquet(f"{root}/pages.parquet"))
