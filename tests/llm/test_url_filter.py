"""Rules on hand-worked URLs, templates on made-up sites and against plain Python."""

import random
from collections import Counter, defaultdict
from math import log

import pytest

from starmart.llm import url_filter as uf


def judged(spark, urls, **options):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    return {r.page_id: r for r in uf.filter_urls(pages, **options).collect()}


def test_rules(spark):
    urls = {
        "http://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "https://m.example.com/en/1": ("m.example.com", "/en/1", "example.com/en/", "block"),
        "x://a.www.example.com/en/": ("a.www.example.com", "/en/", "www.example.com/en/", "allow"),
        "http://example.com/en": ("example.com", "/en", "com/", "allow"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://a.net/es/": ("a.net", "/es/", "net/es/", "block"),
        "http://a.net?u=http://b.com/": ("a.net", "", None, "allow"),
        "http://É.org#/x": ("É.org", "", None, "allow"),
        "example.com/en/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    found = judged(spark, [*urls, "http://a.net/es/"])
    assert [tuple(found[i])[1:5] for i in range(len(urls))] == list(urls.values()) and len(found) == len(urls) + 1
    assert judged(spark, []) == {}


def test_template_spreads_labels(spark):
    """Made-up site: rules cover some of the identifiers below one branch."""
    urls = [f"http://s.org/{branch}/{i}" for branch in ("ads", "news") for i in range(100)]
    rules = [("block", "s.org", f"/ads/{i}") for i in range(1, 10)] + [("allow", "s.org", "/news/1")]
    found = judged(spark, [*urls, "http://s.org/ads/x/deep/er/still"], rules=rules)
    assert {found[i].template for i in range(100)} == {"/ads/*"} and {found[i].template for i in range(100, 200)} == {"/news/*"}
    assert found[0].rule is None and found[0].verdict == "block" and {found[i].verdict for i in range(100, 200)} == {"allow"}


def test_clean_branch_of_a_small_host_stays_allowed(spark):
    """Made-up site: the rules block two of its languages; repeated rows change nothing."""
    urls = [f"http://small.net/{lang}/{i}" for lang, n in (("en", 12), ("de", 3), ("es", 19), ("fr", 19)) for i in range(n)]
    for times in (1, 10):
        found = judged(spark, urls * times)
        assert [found[i].verdict for i in range(len(urls) * times)] == (["allow"] * 15 + ["block"] * 38) * times


def test_clean_branch_deep_in_a_site_stays_allowed(spark):
    """Made-up site: its adverts and its news part at level four."""
    urls = [f"http://deep.org/a/b/c/{branch}/{i}" for branch in ("ads", "news") for i in range(60)]
    found = judged(spark, urls, rules=[("block", "deep.org", f"/a/b/c/ads/{i}") for i in range(1, 7)])
    assert [found[i].verdict for i in range(120)] == ["block"] * 60 + ["allow"] * 60


def expected_templates(labels, z=3.0):
    """Template of each path of one host, from {path: verdict}."""
    surprise = lambda k, n: -k * log(k / n) - (n - k) * log((n - k) / n) if 0 < k < n else 0.0
    parts = {p: [s for s in p.split("/") if s] for p in labels}
    templates, level = dict.fromkeys(labels, ""), 0
    while True:
        groups = defaultdict(lambda: defaultdict(list))
        for p, t in templates.items():
            groups[t][parts[p][level] if level < len(parts[p]) else None].append(labels[p])
        whole = {t: [v for b in branches.values() for v in b] for t, branches in groups.items()}
        if not any(set(groups[t]) != {None} and 2 * surprise(whole[t].count(v), len(whole[t])) > z * z for t in groups for v in ("block", "allow")):
            return {p: t + ("/*" if level < len(parts[p]) else "") for p, t in templates.items()}
        for p, t in list(templates.items()):
            if level < len(parts[p]):
                own, every = groups[t][parts[p][level]], whole[t]
                ratio = lambda v: 2 * (surprise(every.count(v), len(every)) - surprise(own.count(v), len(own)) - surprise(every.count(v) - own.count(v), len(every) - len(own)))
                literal = max(map(ratio, ("block", "allow"))) > z * z + 2 * log(len(groups[t]))
                templates[p] = f"{t}/{parts[p][level] if literal else '*'}"
        level += 1


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_templates_match_plain_python(spark, monkeypatch, most_sent):
    monkeypatch.setattr(uf, "MOST_SENT", most_sent)
    rng = random.Random(2)
    labels = {}
    for i in range(600):
        path = [rng.choice("abc") for _ in range(rng.randint(0, 3))] + [str(i)] * rng.randint(0, 1)
        hit = "ab" in "".join(path) or path[:1] == ["c"]
        labels["/" + "/".join(path)] = rng.choice(["block", None] if hit else ["allow", None, None])
    rows = [("h.org", p, v) for p, v in labels.items()] * 2
    found = uf.path_templates(spark.createDataFrame(rows, "host string, path string, verdict string")).collect()
    want = expected_templates(labels)
    assert {r.path: r.template for r in found} == want and len(set(want.values())) > 4
    blocked = Counter(want[p] for p, v in labels.items() if v == "block")
    assert all(r.blocked == blocked[r.template] for r in found)


def test_clashing_names_and_nulls(spark):
    rows = [(1, "http://a.net/es/", "x", "y", "z"), (None, None, "x", "y", "z")]
    pages = spark.createDataFrame(rows, "page_id long, url string, host string, template string, blocked string")
    assert sorted((str(r.page_id), r.verdict) for r in uf.filter_urls(pages).collect()) == [("1", "block"), ("None", "allow")]
