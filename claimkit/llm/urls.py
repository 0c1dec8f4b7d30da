"""Judge web addresses by rules, and by the words in them where no rule fits.

Host names run words together.  The most likely split of a name is found with
word frequencies of the pages' own text (Viterbi over a unigram model).  The
words of host and path are then scored by multinomial naive Bayes, learned from
the addresses whose host holds one of a few words that mark unwanted sites,
against all others.  So the score also knows the words that such sites use
beside the marking ones.

NULL or malformed addresses have an empty host and path and no words; the model
judges them by the share of unwanted addresses alone.  Repeated addresses are
each judged.  Only ASCII letters are lower-cased.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimkit.llm.shared import written

# Words of host names that mark unwanted sites.
UNWANTED = ("ads", "adult", "bet", "bets", "casino", "gambling", "pills", "poker", "porn", "sex", "spam", "viagra", "xxx")
# Longer runs of letters are no words; they split into shorter ones.
LONGEST_WORD = 24
# Host names have at most 253 characters.  A longer run of letters is none, and
# stays one word.
LONGEST_NAME = 253


@dataclass(frozen=True)
class Rule:
    """A verdict on a host with its subdomains, for paths that start alike."""
    verdict: str
    host: str
    path: str


def address_parts(url: Column) -> tuple[Column, Column]:
    """Lower-cased host and path of an address; both empty without `://`."""
    def part(group: int) -> Column:
        return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits (struct of `rule` and `verdict`), or NULL."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), len(r.host))):
        fits = ((host == rule.host) | F.endswith(host, F.lit(f".{rule.host}"))) & F.startswith(path, F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def word_counts(texts: DataFrame, text: str) -> DataFrame:
    """How often each word occurs in the text of all pages, tags left out."""
    words = F.split(F.lower(F.regexp_replace(text, r"(?s)<[^>]*>", " ")), r"\P{L}+")
    return (texts.select(F.explode(words).alias("word")).filter(F.length("word").between(1, LONGEST_WORD))
            .groupBy("word").agg(F.count("*").alias("n")))


def likeliest_split(name: str, costs: dict[str, float], total: int) -> list[str]:
    """Split a run of letters into words of the least total cost.  A word that
    no text holds costs more the longer it is."""
    best: list[tuple[float, int]] = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        best.append(min((best[start][0] + costs.get(name[start:end], math.log(total + 1) + (end - start) * math.log(10)), start)
                        for start in range(max(0, end - LONGEST_WORD), end)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1]:end])
        end = best[end][1]
    return words[::-1]


def split_names(names: DataFrame, counts: DataFrame) -> DataFrame:
    """The words of every distinct `name`.  Each name is joined with the counts
    of the words that it could hold; `counts` is a written table."""
    total = counts.agg(F.sum("n")).first()[0] or 0
    # All substrings of up to LONGEST_WORD letters.
    starts = F.sequence(F.lit(1), F.length("name"))
    parts = F.flatten(F.transform(starts, lambda i: F.transform(
        F.sequence(F.lit(1), F.least(F.lit(LONGEST_WORD), F.length("name") - i + 1)), lambda k: F.substring(F.col("name"), i, k))))
    possible = names.filter(F.length("name") <= LONGEST_NAME)
    known = (possible.select("name", F.explode(F.array_distinct(parts)).alias("word")).join(counts, "word")
             .groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known")))

    @F.pandas_udf("array<string>")
    def split(names: pd.Series, known: pd.Series) -> pd.Series:
        return pd.Series([likeliest_split(name, {w["word"]: math.log(total / w["n"]) for w in ([] if words is None else words)}, total)
                          for name, words in zip(names, known)])

    return (possible.join(known, "name", "left").select("name", split("name", "known").alias("words"))
            .union(names.filter(F.length("name") > LONGEST_NAME).select("name", F.array("name"))))


def host_words(hosts: DataFrame, counts: DataFrame, folder: str) -> DataFrame:
    """The words of every distinct `host`, in order."""
    pieces = hosts.select("host", F.posexplode(F.split("host", r"\P{L}+")).alias("pos", "name")).filter("name <> ''")
    names = written(split_names(written(pieces.select("name").distinct(), f"{folder}/names"), counts), f"{folder}/words")
    return (pieces.join(names, "name").groupBy("host").agg(F.array_sort(F.collect_list(F.struct("pos", "words"))).alias("all"))
            .select("host", F.flatten(F.transform("all", lambda piece: piece.words)).alias("words")))


def naive_bayes(groups: DataFrame, label: str = "unwanted") -> DataFrame:
    """Log-odds of `label` for every group of addresses with the same `words`
    (`n` of them), with add-one smoothing."""
    tokens = groups.select("n", label, F.explode("words").alias("word"))

    def of(flag: bool) -> Column:
        return F.coalesce(F.sum(F.when(F.col(label) == flag, F.col("n"))), F.lit(0))

    per_word = tokens.groupBy("word").agg(of(True).alias("yes"), of(False).alias("no"))
    sums = per_word.agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"), F.count("*").alias("words")).first()
    rows = groups.agg(of(True).alias("yes"), of(False).alias("no")).first()
    prior = math.log((rows.yes + 1) / (rows.no + 1))
    if not sums.words:
        return groups.select("*", F.lit(prior).alias("score"))
    odds = (F.log((F.col("yes") + 1) / (sums.yes + sums.words)) - F.log((F.col("no") + 1) / (sums.no + sums.words))).alias("odds")
    scores = (groups.select("host", "shape", F.explode("words").alias("word")).join(per_word.select("word", odds), "word")
              .groupBy("host", "shape").agg(F.sum("odds").alias("odds")))
    return groups.join(scores, ["host", "shape"], "left").select(groups["*"], (prior + F.coalesce("odds", F.lit(0.0))).alias("score"))


def judge(pages: DataFrame, rules: Sequence[Rule], folder: str, unwanted: Sequence[str] = UNWANTED) -> DataFrame:
    """A verdict (allow or block) for every row of `pages` (page_id, url, html):
    page_id, host, path, rule, verdict and the model's `score`, the log-odds
    that the address is unwanted.

    Addresses are scored once per host and shape of the path, its digits left
    out, so a site with very many pages costs little."""
    counts = written(word_counts(pages, "html"), f"{folder}/counts")
    host, path = address_parts(F.col("url"))
    urls = pages.select("page_id", host.alias("host"), path.alias("path"))
    urls = urls.withColumn("shape", F.regexp_replace(F.lower("path"), r"\P{L}+", "/"))
    groups = written(urls.groupBy("host", "shape").agg(F.count("*").alias("n")), f"{folder}/groups")
    names = written(host_words(groups.select("host").distinct(), counts, folder), f"{folder}/hosts")
    path_words = F.filter(F.split("shape", "/"), lambda word: word != "")
    in_host = F.coalesce("words", F.array().cast("array<string>"))
    groups = groups.join(names, "host", "left").select(
        "host", "shape", "n", F.arrays_overlap(in_host, F.lit(list(unwanted))).alias("unwanted"), F.concat(in_host, path_words).alias("words"))
    scores = written(naive_bayes(written(groups, f"{folder}/features")).select("host", "shape", "score"), f"{folder}/scores")
    rule = longest_rule(rules, F.col("host"), F.col("path"))
    model = F.when(F.col("score") > 0, "block").otherwise("allow")
    return (urls.join(scores, ["host", "shape"]).withColumn("found", rule)
            .select("page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", model).alias("verdict"), "score"))
