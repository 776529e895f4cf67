"""Main text of web pages, by a style tree of each site.

Every block of text carries the branch of the document tree it stands in. The pages of a host are merged
branch by branch, and the entropy of a branch's text and of its layout over these pages gives its
importance: a branch that says or shows much the same on page after page, while the site's articles differ, is
dropped. Comments, adverts and menus can vary as much as articles, so tags and names that say what a
branch is for are heeded too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.batches import bounded, texts_of
from starmart.llm.text import staged
from starmart.llm.url_filter import host_of

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<(?:[!?][^>]*>?)|<(/?)([a-zA-Z][^\s/>]*)((?:"[^"]*"|'[^']*'|[^>"'])*)>?""", re.S)
NAMES = re.compile(r"""\b(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is not markup: it ends only at their own end tag.
RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
#: Elements without content.
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements inside a line of text; all others start and end a block.
INLINE = set("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
ASIDE = set("head nav aside footer form button select option noscript template svg canvas object dialog menu script style textarea title iframe noembed noframes".split())
#: Words in a class, id or role that name what is not main text.
ASIDE_NAMES = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary contentinfo consent cookie cookies discussion disqus dropdown "
    "footer gdpr menu menubar modal nav navbar navigation newsletter notice notices notification overlay pagination popup promo promoted related replies respond search share "
    "sharing sidebar signup skip social sponsor sponsored subscribe subscription toolbar widget".split()
)
#: Words that may stand beside them in a compound name, such as ``site-footer``. Any other word changes what is named.
BESIDE = set("area bar body block bottom box button buttons container content fixed form global inner item left link links list main mobile page primary right secondary section site thread top widget wrap wrapper".split())
#: Elements that hold the page, whatever their names say.
WHOLE = {"html", "body", "main"}
#: Text blocks that belong to the branch around them.
PLAIN = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
#: Branches of low importance sent to every task, at most; more are matched page by page.
MOST_SENT = 200_000
#: Open elements searched for the one that an end tag closes.
DEEPEST = 256
#: What ends an open paragraph without an end tag.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
HEADER_NAMES = {"header", "masthead"}


def names_aside(names: str, aside: set[str]) -> bool:
    """Whether one of the ``names`` (of classes, ids and roles) as a whole means something in ``aside``."""
    words = (set(re.split(r"[^a-z]+", name)) - {""} for name in names.split())
    return any(own & aside and own <= aside | BESIDE for own in words)


def blocks_of(page: str) -> list[tuple[int, str, str]]:
    """Blocks of text in page order that no name rules out: the key of their branch, their kind and the text.

    The key chains the tags and names from the root down to the block's container, without numbers, so it is the
    same on every page of the same layout. The kind is the block's tag, or ``a`` if all its text is a link outside
    the article. Unclosed and stray tags are put up with as browsers do.
    """
    open_tags: list[tuple[str, int, bool, bool, bool]] = [("", 0, False, False, False)]  # tag, branch, left out, in the article, in a link
    counts = Counter()
    blocks, line, linked = [], [], True

    def end_block() -> None:
        nonlocal linked
        if line:
            if text := " ".join(unescape("".join(line)).split()):
                tag, branch, *_ = open_tags[-1]
                blocks.append((branch, "a" if linked else tag if tag in PLAIN else "", text))
            line.clear()
        linked = True

    def close(names: set[str], stop: set[str] | None) -> None:
        """Close the last open element among ``names``, not beyond one of ``stop`` (None: any that starts a block)."""
        if not any(counts[name] for name in names):
            return
        for i in range(len(open_tags) - 1, max(0, len(open_tags) - DEEPEST), -1):
            tag = open_tags[i][0]
            if tag in names:
                counts.subtract(t[0] for t in open_tags[i:])
                del open_tags[i:]
                return
            if tag not in INLINE if stop is None else tag in stop:
                return

    at, size = 0, len(page)
    while at < size:
        found = MARKUP.search(page, at)
        if not open_tags[-1][2]:
            line.append(text := page[at : found.start() if found else size])
            linked = linked and (open_tags[-1][4] or not text.strip())
        if not found:
            break
        at = found.end()
        closing, tag, rest = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if tag == "br":
            line.append(" ")
            continue
        if tag not in INLINE and tag not in RAW:
            end_block()
        if closing:
            close({tag}, set() if tag not in INLINE else None)
            continue
        if tag in RAW:
            end = re.compile(f"</{tag}", re.I).search(page, at)
            at = end.start() if end else size
            if end:
                at = page.find(">", at) + 1 or size
            continue
        if tag in VOID:
            continue
        if tag not in INLINE:
            close({"p"}, {"article", "section", "div", "td", "th", "li", "blockquote", "button", "table"})
        if tag in CLOSES:
            close(CLOSES[tag], {"ul", "ol", "dl", "table"})
        _, branch, out, article, link = open_tags[-1]
        if not out:
            names = " ".join(a or b or c for _, a, b, c in NAMES.findall(rest)).lower() if rest else ""
            out = tag in ASIDE or (tag == "header" and not article) or (tag not in WHOLE and names_aside(names, ASIDE_NAMES if article else ASIDE_NAMES | HEADER_NAMES))
            article = article or tag in ("article", "main")
            link = (link or tag == "a") and not article
            if tag not in INLINE and tag not in PLAIN:
                branch = xxhash.xxh64_intdigest(f"{branch}/{tag} {re.sub('[0-9]+', '', names)}") >> 1
        open_tags.append((tag, branch, out, article, link))
        counts[tag] += 1
    end_block()
    return blocks


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("branch", pa.int64()), ("kind", pa.string()), ("text", pa.string())]))
    for batch in bounded(batches, "html"):
        blocks = [[dict(zip(("branch", "kind", "text"), block)) for block in blocks_of(page)] for page in texts_of(batch, "html")]
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(blocks, kind)], ["page_id", "url", "blocks"])


def _own_branches(pages: DataFrame, *columns: str) -> DataFrame:
    """One row per page and branch with text, with the branch's blocks as ``own``."""
    rows = pages.select(*columns, "blocks", F.explode(F.array_distinct(F.transform("blocks", lambda b: b["branch"]))).alias("branch"))
    return rows.withColumn("own", F.filter("blocks", lambda b: b["branch"] == F.col("branch"))).drop("blocks")


def style_tree(pages: DataFrame) -> DataFrame:
    """The merged pages of every host: host, branch, pages that have it, and its importance from 0 to 1.

    ``pages`` has host and blocks. Text and layout each count by their entropy over the pages, as a share of the
    greatest possible: 0 if all pages agree, 1 if no two do. The text of a branch that only holds links outside
    the article does not count. The importance is the mean of both.
    """
    own = _own_branches(pages, "host")
    only_links = F.forall("own", lambda b: b["kind"] == "a")
    text = F.when(only_links, F.lit(0).cast("long")).otherwise(F.xxhash64(F.transform("own", lambda b: b["text"])))
    layout = F.xxhash64(F.transform("own", lambda b: b["kind"]))
    seen = own.select("host", "branch", F.inline(F.array(*(F.struct(F.lit(i).alias("measure"), c.alias("value")) for i, c in enumerate((text, layout))))))
    values = seen.groupBy("host", "branch", "measure", "value").agg(F.count(F.lit(1)).alias("n"))
    measures = values.groupBy("host", "branch", "measure").agg(F.sum("n").alias("pages"), F.sum(F.col("n") * F.log("n")).alias("n_log_n"))
    varied = F.when(F.col("pages") > 1, 1 - F.col("n_log_n") / (F.col("pages") * F.log("pages"))).otherwise(1.0)
    return measures.groupBy("host", "branch").agg(F.max("pages").alias("pages"), F.avg(varied).alias("importance"))


def low_importance(pages: DataFrame, least: float, min_pages: int) -> DataFrame:
    """Host and branch of what is far less important than the host's most important branch.

    Only branches on ``min_pages`` pages are judged: fewer tell nothing about a site. On a site full of copies
    everything repeats, so nothing goes for that.
    """
    judged = style_tree(pages).where(F.col("pages") >= min_pages)
    most = judged.groupBy("host").agg(F.max("importance").alias("most"))
    return judged.join(most, "host").where(F.col("importance") < least * F.col("most")).select("host", "branch")


def extract_text(pages: DataFrame, least: float = 0.2, min_pages: int = 8) -> DataFrame:
    """Main text of every row of ``pages``: page_id, url, text and n_chars.

    Character references are decoded, white space inside a block becomes one blank, and blocks are joined
    by line breaks in page order. A null or empty html, or one without main text, gives an empty text. A
    null url belongs to the host without a name. Repeated rows are each extracted; an empty table gives
    no rows. Other columns are left out, whatever their names.
    """
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string"))
    parsed = rows.mapInArrow(_parsed, "page_id long, url string, blocks array<struct<branch:long,kind:string,text:string>>")
    parsed = staged(parsed.withColumns({"host": F.coalesce(host_of(F.col("url")), F.lit("")), "row": F.monotonically_increasing_id()}), "page-blocks")
    low = staged(low_importance(parsed, least, min_pages), "site-styles")
    if low.count() <= MOST_SENT:  # the texts stay where they are
        judged = parsed.join(F.broadcast(low.groupBy("host").agg(F.collect_set("branch").alias("low"))), "host", "left")
    else:
        own = _own_branches(parsed, "host", "row").select("host", "row", "branch").join(low, ["host", "branch"])
        judged = parsed.join(own.groupBy("row").agg(F.collect_set("branch").alias("low")), "row", "left")
    kept = F.filter("blocks", lambda b: F.col("low").isNull() | ~F.array_contains("low", b["branch"]))
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return judged.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))


def extracted_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(spark.read.parquet(f"{root}/pages.parquet"))
