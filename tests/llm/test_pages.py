"""URL filter: rules, addresses and held-out accuracy.  HTML extraction: articles without their surroundings."""

from __future__ import annotations

import random

import pytest

from pulseboard.llm import html_extraction
from pulseboard.llm.html_extraction import common_lines, extract
from pulseboard.llm.page_text import page_lines
from pulseboard.llm.urls import judge_urls
from tests.llm.tables import prose

PAGES = "page_id long, url string, html string"


def _pages(spark, urls, html=None):
    return spark.createDataFrame([(k, u, (html or {}).get(k)) for k, u in enumerate(urls)], PAGES)


def test_addresses_and_rules(spark):
    cases = [
        ("https://www.Example.ORG/en/12", "www.example.org", "/en/12", "example.org/en/1", "block"),
        ("http://example.org/es/a?b#c", "example.org", "/es/a", "example.org/es/", "block"),
        ("http://other.org/x", "other.org", "/x", "org/", "allow"),
        ("http://a.com/fr/1", "a.com", "/fr/1", "com/fr/", "allow"),
        ("http://a.com/de/1", "a.com", "/de/1", "com/de/", "block"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://a.org", "a.org", "", None, None),
        ("http://a.net?x=/fr/", "a.net", "", None, None),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
    ]
    got = sorted(judge_urls(_pages(spark, [c[0] for c in cases])).collect(), key=lambda r: r["page_id"])
    for row, (_, host, path, rule, verdict) in zip(got, cases, strict=True):
        assert (row["host"], row["path"], row["rule"]) == (host, path, rule)
        assert verdict is None or row["verdict"] == verdict
    assert judge_urls(_pages(spark, [])).count() == 0


@pytest.mark.parametrize("word, given", [("casino", {}), ("kasyno", {"rejected_words": ["kasyno"]})])
def test_model_tells_unseen_hosts_apart(spark, word, given):
    """Made-up sites: the models learn from ruled URLs and are tested on hosts that no rule or word decides."""
    rng = random.Random(9)
    good = lambda site: f"https://{site}/articles/{'-'.join(prose(rng, 4).split())}"
    bad = lambda site: f"http://{site}/win{rng.randrange(10**6)}/free-bonus-{rng.randrange(10**4)}?id=1"
    urls = [good(f"{prose(rng, 1)}{k % 50}.org") for k in range(600)] + [bad(f"{word}-{prose(rng, 1)}{k % 50}.net") for k in range(600)]
    held_good = [good(f"{prose(rng, 1)}{k}.net") for k in range(200)]
    held_bad = [bad(f"best-{prose(rng, 1)}{k}.net") for k in range(200)]
    verdict = [r["verdict"] for r in sorted(judge_urls(_pages(spark, urls + held_good + held_bad), **given).collect(), key=lambda r: r["page_id"])]
    assert verdict[1200:1400].count("allow") >= 190
    assert verdict[1400:].count("block") >= 190


def test_without_rejected_examples_every_url_without_a_rule_is_allowed(spark):
    got = judge_urls(_pages(spark, ["http://a.org/x", "http://casino.net/win", "http://b.com/de/1"]), rejected_words=[]).collect()
    assert sorted((r["page_id"], r["verdict"]) for r in got) == [(0, "allow"), (1, "allow"), (2, "block")]


def test_marked_article_without_its_surroundings():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav>Home</nav><article><h1>A &amp; B</h1>"
        "<p>One\n  <b>two</b>&nbsp;three</p><script>x < 1</script><div class='comments'><p>reader</p></div></article><footer>(c)</footer></body>"
    )
    assert page_lines(page) == (["A & B", "One two three"], True)
    assert page_lines("")[0] == [] and page_lines("a < b <p")[0] and page_lines("<p>x</p><!-- y")[0] == ["x"]


def test_forms_go_but_not_the_article_in_them():
    search, article = "<form><label>Find</label><p>Search our site</p><button>Go</button></form>", "<article><p>Text</p></article>"
    assert page_lines(f"<form id=page>{search}<p>Menu</p>{article}<p>End</p></form>") == (["Text"], True)
    assert page_lines(f"<div>{search}<p>Text</p></div>") == (["Text"], False)
    assert page_lines("<article><p>Text</p><form><p>Write to us</p></form></article>") == (["Text"], True)
    assert page_lines("<form><h1>Title</h1><p>Text</p><label>Name</label><input></form>") == (["Title", "Text"], False)


def test_sentences_that_some_articles_share_stay(spark):
    """A third of a site's articles, side by side, have a sentence in common; its slogan is in all of them."""
    rng = random.Random(22)
    own = [f"{prose(rng, 20)}." for _ in range(30)]
    shared = lambda k: ["The match ended in a draw."] if k < 10 else []
    html = {k: "<article>" + "".join(f"<p>{x}</p>" for x in [own[k], *shared(k), "Read more on our site"]) + "</article>" for k in range(30)}
    got = {r["page_id"]: r["text"] for r in extract(_pages(spark, [f"https://site.net/news/{k:02}" for k in range(30)], html)).collect()}
    assert got == {k: " ".join([own[k], *shared(k)]) for k in range(30)}


def test_odd_pages(spark):
    """Repeated rows, a very long page, null ids and columns whose names are used inside."""
    long = " ".join(f"w{k}" for k in range(200_000))
    rows = [(1, "https://a.net/1", "<p>x</p>")] * 3 + [(2, "https://a.net/2", f"<p>{long}</p>"), (None, None, "<p>y</p>"), (3, "https://a.net/3", " ")]
    pages = spark.createDataFrame(rows, PAGES).selectExpr("*", *[f"'z' AS {c}" for c in ("id", "host", "path", "text", "lines", "range", "common")])
    got = sorted(((r["page_id"] or 0), r["text"]) for r in extract(pages).collect())
    assert got == [(0, "y"), (1, "x"), (1, "x"), (1, "x"), (2, long), (3, "")]


def test_lines_that_neighbours_share_go(spark):
    rng = random.Random(10)
    own = [f"{prose(rng, 20)}." for _ in range(6)]
    html = {k: f"<div>Welcome to the site</div><div>{own[k]}</div><div>All rights reserved</div>" for k in range(6)}
    pages = _pages(spark, [f"https://site.net/news/{k}" for k in range(6)] + [None, "https://site.net/news/9"], html | {7: "<p>"})
    got = {r["page_id"]: r["text"] for r in extract(pages).collect()}
    assert got == {**dict(enumerate(own)), 6: "", 7: ""}
    assert extract(_pages(spark, [])).count() == 0


def test_lines_that_articles_share_go(spark):
    rng = random.Random(20)
    own = [f"{prose(rng, 20)}." for _ in range(6)]
    html = {k: f"<article><p>{own[k]}</p><p>Read more on our site</p></article>" for k in range(6)}
    got = {r["page_id"]: r["text"] for r in extract(_pages(spark, [f"https://site.net/news/{k}" for k in range(6)], html)).collect()}
    assert got == dict(enumerate(own))


def test_large_sites_are_compared_in_one_order(spark, monkeypatch):
    """Pages alone in their folders, with runs of copies longer than a range."""
    rng = random.Random(21)
    own = [f"{prose(rng, 20)}." if k % 40 > 12 else "Not found." for k in range(300)]
    html = {k: f"<div>Welcome to the site</div><div>{own[k]}</div><div>Part {k // 7}</div>" if k % 40 > 12 else "<div>Not found.</div>" for k in range(300)}
    pages = _pages(spark, [f"https://site{k // 290}.net/2024/{k:03}/title/" for k in range(300)], html).repartition(3)
    texts = lambda: {r["page_id"]: r["text"] for r in extract(pages).collect()}
    whole = texts()
    assert len(whole) == 300 and not any("Welcome" in text for text in whole.values())
    monkeypatch.setattr(html_extraction, "RANGE", 8)
    assert texts() == whole


def test_common_lines_are_a_longest_common_subsequence():
    rng = random.Random(11)
    for _ in range(200):
        a, b = ([rng.choice("abcd") for _ in range(rng.randrange(9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        assert len(common_lines(a, b)) == best[-1][-1]
