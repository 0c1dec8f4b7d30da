"""Web addresses: parts, rules, word splitting and verdicts on made-up sites."""

import math

from pyspark.sql import functions as F

from claimkit.llm import urls

PAGES = "page_id long, url string, html string, host string"


def test_parts_of_odd_addresses(spark):
    cases = {"HTTP://WWW.Ex.com/A/b?q#f": ("www.ex.com", "/A/b"), "x://h?q/": ("h", ""), "x://h#f": ("h", ""), "no scheme/a": ("", ""),
             "a://b://c/d": ("b:", "//c/d"), "://": ("", ""), None: ("", ""), "ftp://É.org\n/p\nq": ("É.org\n", "/p\nq")}
    rows = spark.createDataFrame([(u,) for u in cases], "url string")
    got = {r.url: (r.host, r.path) for r in rows.select("url", *[c.alias(n) for c, n in zip(urls.address_parts(F.col("url")), ("host", "path"))]).collect()}
    assert got == cases


def test_longest_rule_wins(spark):
    rules = [urls.Rule("allow", "org", "/"), urls.Rule("block", "a.org", "/x/"), urls.Rule("allow", "b.a.org", "/x/y")]
    cases = {("b.a.org", "/x/yz"): "b.a.org/x/y", ("b.a.org", "/x/"): "a.org/x/", ("ba.org", "/x/"): "org/", ("org", ""): None, ("x.com", "/"): None}
    rows = spark.createDataFrame(list(cases), "host string, path string")
    found = rows.select("host", "path", urls.longest_rule(rules, F.col("host"), F.col("path"))["rule"].alias("rule")).collect()
    assert {(r.host, r.path): r.rule for r in found} == cases


def test_likeliest_split():
    counts = {"free": 50, "bets": 20, "bet": 30, "s": 5, "here": 40, "the": 200, "there": 30}
    costs = {word: math.log(1000 / n) for word, n in counts.items()}
    assert urls.likeliest_split("freebetshere", costs, 1000) == ["free", "bets", "here"]
    assert urls.likeliest_split("qqbets", costs, 1000)[-1] == "bets"
    assert urls.likeliest_split("", costs, 1000) == []


def test_verdicts_learn_words_beside_the_marking_ones(spark, tmp_path):
    """`jackpot` marks nothing itself, but stands beside words that do.  Odd
    rows: no address, one that is all letters, repeated ids, a clashing column."""
    text = "<p class='casino'>casino jackpot garden recipes news free</p> " * 3
    sites = ["casinojackpot.com/en/1", "jackpotcasino.net/en/2"] * 20 + ["gardennews.com/en/3", "freerecipes.net/en/4"] * 60
    rows = [(i, f"https://www.{site}", text, "mine") for i, site in enumerate(sites)]
    rows += [(900, "https://jackpotjackpot.info/en/5", None, None), (901, "https://newsgarden.info/en/5", "", None), (902, None, None, None),
             (903, "https://" + "x" * 300_000, None, None), (903, "https://casino.org/", None, None), (None, "https://casino.org/", None, None)]
    got = urls.judge(spark.createDataFrame(rows, PAGES), [urls.Rule("allow", "org", "/")], str(tmp_path / "run")).collect()
    assert len(got) == len(rows)
    verdicts = {r.host: r.verdict for r in got}
    assert [verdicts[f"www.{h}"] for h in ("casinojackpot.com", "jackpotcasino.net", "gardennews.com", "freerecipes.net")] == ["block"] * 2 + ["allow"] * 2
    assert (verdicts["jackpotjackpot.info"], verdicts["newsgarden.info"], verdicts["casino.org"], verdicts[""]) == ("block", "allow", "allow", "allow")


def test_no_pages(spark, tmp_path):
    assert urls.judge(spark.createDataFrame([], PAGES), [], str(tmp_path / "run")).collect() == []
