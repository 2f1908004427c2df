"""URL rules and link trust.  Hosts and pages are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from newsflow.llm.url_trust import host_links, host_of, host_trust, judge_urls, path_of

RULES = [("org/", "allow"), ("bad.org/", "block"), ("bad.org/ok", "allow"), ("net/x/", "block")]


def link(*hosts):
    return "".join(f"<a class='l' href=\"https://{h}/p?q\">x</a>" for h in hosts) + "<a href='/local'>y</a>"


@pytest.mark.parametrize("url, host, path", [
    ("http://WWW.Exämple.ORG/A/b?q#f", "www.exämple.org", "/A/b"), ("x://h?q/z", "h", ""), ("h/p", "", ""), (None, "", ""),
    ("://", "", ""), ("a://b://c/d", "b:", "//c/d"), ("http://h#://z", "h", ""), ("http:///p", "", "/p")])
def test_places(spark, url, host, path):
    row = spark.createDataFrame([(url,)], "url string").select(host_of(F.col("url")), path_of(F.col("url"))).first()
    assert tuple(row) == (host, path)


def test_verdicts(spark):
    pages = [(1, "http://good.org/", link("friend.com", "cousin.net")), (2, "http://www.bad.org/", link("good.org")),
             (3, "http://bad.org/okay", None), (4, "http://farm.com/1", link("spam.net", "spam.net")),
             (5, "http://spam.net/x/1", link("good.org")), (6, "http://friend.com/", ""), (7, "http://notbad.org/", ""),
             (8, None, link("spam.net")), (9, "no scheme", None), (4, "http://farm.com/1", link("spam.net", "spam.net")),
             (10, "http://feeder.com/", link("farm.com")), (11, "http://bad.org/", None)]
    frame = spark.createDataFrame([(*p, "theirs") for p in pages], "page_id int, url string, html string, verdict string")
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    found = sorted((r.page_id, r.rule or "", r.verdict) for r in judge_urls(frame, rules).collect())
    assert found == [
        (1, "org/", "allow"), (2, "bad.org/", "block"), (3, "bad.org/ok", "allow"), (4, "", "block"), (4, "", "block"),
        (5, "net/x/", "block"), (6, "", "allow"), (7, "org/", "allow"), (8, "", "allow"), (9, "", "allow"),
        (10, "", "block"), (11, "bad.org/", "block")]
    assert judge_urls(frame.limit(0), rules).count() == 0


def test_trust_equals_a_plain_pagerank(spark):
    edges = {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("c", "a"): 3, ("d", "c"): 1}
    links = spark.createDataFrame([(s, t, n) for (s, t), n in edges.items()], "source string, target string, links long")
    seeds = spark.createDataFrame([("a", "allow"), ("b", "block"), ("c", "block")], "host string, verdict string")
    found = {r.host: (r.trust, r.distrust) for r in host_trust(links, seeds, rounds=10).collect()}
    for side, start, steps in ((0, {"a": 1.0}, edges), (1, {"b": 0.5, "c": 0.5}, {(t, s): n for (s, t), n in edges.items()})):
        mass = start
        for _ in range(10):
            given = {h: 0.15 * m for h, m in start.items()}
            for (source, target), n in steps.items():
                all_links = sum(k for (s, _), k in steps.items() if s == source)
                given[target] = given.get(target, 0) + 0.85 * mass.get(source, 0) * n / all_links
            mass = given
        assert all(found.get(h, (0, 0))[side] == pytest.approx(m) for h, m in mass.items())


def test_links_leave_their_host(spark):
    page = ("h.com", link("other.com", "h.com", "OTHER.com") + "<a href=//third.com>z</a><link href='http://no.com'>")
    found = host_links(spark.createDataFrame([page], "host string, html string")).collect()
    assert sorted(map(tuple, found)) == [("h.com", "other.com", 2), ("h.com", "third.com", 1)]
