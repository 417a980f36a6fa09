"""URL parts, rules and host reputation on made-up addresses."""

from __future__ import annotations

from sifter.llm.url_reputation import Rule, filter_urls, host_reputation, with_site

RULES = [Rule("allow", "org"), Rule("block", "a.org", "/x/"), Rule("block", "com", "/de/")]


def test_parts_and_rules(spark):
    urls = {"HTTP://WWW.A.org/x/1?q#f": ("www.a.org", "/x/1", "a.org/x/", "block"),
            "http://ba.org/x/1": ("ba.org", "/x/1", "org/", "allow"), "http://a.org?x://y/": ("a.org", "", None, "allow"),
            "no scheme/x": ("", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow"),
            "x://É.COM/de/\n/b": ("É.com", "/de/\n/b", "com/de/", "block"), "a://b://c/d": ("b:", "//c/d", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, HOST string")
    got = {r.url: (r.host, r.path, r.rule, r.verdict) for r in filter_urls(pages, RULES).collect()}
    assert got == urls
    assert filter_urls(pages.limit(0), RULES).count() == 0


def test_reputation_shrinks_to_the_domain(spark):
    rows = [("bad.spam.net", 1)] * 40 + [("one.spam.net", 1)] * 30 + [("new.spam.net", None), (None, None)]
    rows += [(f"h{i}.fine.net", 0) for i in range(30) for _ in range(8)] + [("h1.fine.net", 1)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert got["bad.spam.net"].lower > 0.5 and got["new.spam.net"].rate > 0.5
    assert got["h1.fine.net"].rate < 1 / 9 and got["h2.fine.net"].rate < got["h1.fine.net"].rate
    assert all(0 <= r.rate <= 1 and r.lower <= r.rate for r in got.values())


def test_registered_domains(spark):
    want = {"a.b.spam.co.uk": ("spam.co.uk", "co.uk"), "spam.co.uk:8080": ("spam.co.uk", "co.uk"), "co.uk": ("co.uk", "co.uk"),
            "www.a.com.": ("a.com", "com"), "me@www.a.com:": ("a.com", "com"), "x.me.github.io": ("me.github.io", "github.io"),
            "w.a.any.ck": ("a.any.ck", "any.ck"), "10.0.0.1:80": ("10.0.0.1", "[address]"), "10.9.0.1": ("10.9.0.1", "[address]"),
            "[::1]:80": ("[::1]", "[address]"), "localhost": ("localhost", "localhost"), "": ("", "")}
    got = with_site(spark.createDataFrame([(h,) for h in want], "host string")).collect()
    assert {r.host: (r.domain, r.suffix) for r in got} == want


def test_new_host_of_a_bad_site_below_a_shared_suffix(spark):
    rows = [(f"h{i}.spam.co.uk", 1) for i in range(4) for _ in range(20)] + [("new.spam.co.uk", None)]
    rows += [(f"www.fine{i}.co.uk", 0) for i in range(40) for _ in range(8)] + [("new.fine1.co.uk", None)]
    got = {r.host: r for r in host_reputation(spark.createDataFrame(rows, "host string, bad int")).collect()}
    assert got["new.spam.co.uk"].lower > 0.5 > got["new.fine1.co.uk"].rate
