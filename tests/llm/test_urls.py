from __future__ import annotations

import re

import pytest

from staffwise.llm import urls

SCHEMA = "page_id long, url string, host string, verdict string"

# Made-up addresses that the labelled ones don't hold.
NEW_WANTED = ["harbour-museum.example.org/en/81", "www.thnting.example.net/fr/7.html", "blog.bakery.example.com/es/12?page=2", "kinderbuch.example.de", ""]
NEW_UNWANTED = ["lucky-casino-club.example.org/en/81", "www.adult-films.example.net/fr/7.html", "topads.example.com/ads-banner/12", "herbal-pills.example.de", "free-poker.example"]


def by_hand(url):
    """Host, path and rule of an address, read sign by sign."""
    before, sign, rest = (url or "").partition("://")
    if not sign:
        return "", "", None
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest, re.DOTALL).groups()
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fitting = [r for r in urls.RULES if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
    return host, path, max(fitting, key=len, default=None)


ODD_URLS = [
    None, "", "no address", "http://", "https://A.Example.NET", "https://a.example.net/", "HTTP://example.net/en/x?y#z", "x://net/en/",
    "http://notexample.com/de/1", "http://example.com/de/1", "http://m.example.com/de", "http://a.org/fr/?q=/en/", "http://a.org?/fr/",
    "http://a.org#/fr/", "redirect?to=http://b.net/http://c.org/", "http://É.org/fr/\n/x", "http://a.b.net:80/", "http://a/" + "x" * 100_000, "//net/",
]


def test_hosts_paths_and_rules(spark):
    pages = spark.createDataFrame([(i, u, "mine", "mine") for i, u in enumerate(ODD_URLS * 2)], SCHEMA)
    found = urls.judged(pages, urls.default_scorer()).orderBy("page_id").collect()
    assert [(r.url, r.host, r.path, r.rule) for r in found] == [(u, *by_hand(u)) for u in ODD_URLS * 2]
    for row in found:
        assert row.verdict == (urls.RULES[row.rule] if row.rule else "block" if row.score >= 0.5 else "allow")
    assert urls.judged(pages.limit(0), urls.default_scorer()).count() == 0


def test_unseen_names_are_told_apart():
    model = urls.default_scorer()
    assert (model.scores(NEW_WANTED) < 0.5).all()
    assert (model.scores(NEW_UNWANTED) >= 0.5).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_pages(spark, root, folder):
    rows = urls.page_verdicts(spark, f"{root}/{folder}").collect()
    assert len(rows) == spark.read.parquet(f"{root}/{folder}/pages.parquet").count()
    spam = re.compile("casino|pills|bets|adult|spam|ads-")
    judged = [r for r in rows if r.rule is None]
    assert judged and all((r.verdict == "block") == bool(spam.search(r.host)) for r in judged)
