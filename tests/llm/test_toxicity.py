import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from claimkit.llm import toxicity

# Made-up words; the last three stand for insults.
PLAIN = "bako riti lalu tuko migu neri sola vemi dupa hito".split()
RUDE = "grunzwik fnorbel zwackto".split()


def texts(n, seed):
    """Half of the texts have a rude word in every ten."""
    rng = random.Random(seed)
    for i in range(n):
        words = rng.choices(PLAIN, k=rng.randint(30, 90))
        if i % 2:
            for _ in range(len(words) // 10):
                words[rng.randrange(len(words))] = rng.choice(RUDE)
        yield i, " ".join(words), i % 2


def tables(spark, n=200):
    rows = list(texts(n, 6))
    return (spark.createDataFrame([(i, t, "x") for i, t, _ in rows], "doc_id long, text string, toxic string"),
            spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int"))


def test_held_out_texts(spark):
    docs, labels = tables(spark)
    part = F.col("doc_id") % 10
    out = toxicity.score_toxicity(docs, labels, part < 6, part.isin(6, 7)).filter(part > 7).collect()
    assert len(out) == 40
    assert np.mean([(r.toxicity >= 0.5) == r.doc_id % 2 for r in out]) >= 0.95


def plain_model(rows):
    """Function (class, context, letter) that gives the same probabilities, from
    dictionaries of strings."""
    held = {0: Counter(), 1: Counter()}
    for text, toxic in rows:
        line = f" {text} "
        held[toxic].update({("", line[i - 3:i + 1]) for i in range(3, len(line))}
                           | {("^" * max(0, 5 - i) + line[max(0, i - 5):i - 3], line[i - 3:i + 1]) for i in range(3, len(line))})
    seen = set(held[0]) | set(held[1])
    pairs = Counter(last[2:] for first, last in seen if not first)
    fours = Counter(last for first, last in seen if first)

    def after(counts, context, letter, shorter):
        own = {key[-1][-1]: n for key, n in counts.items() if (*key[:-1], key[-1][:-1]) == context}
        total = sum(own.values())
        return (max(own.get(letter, 0) - 0.75, 0) + 0.75 * len(own) * shorter) / total if total else shorter

    def probability(toxic, first, before, letter):
        shared = pairs[before[-1] + letter] / sum(n for pair, n in pairs.items() if pair[0] == before[-1])
        if first:
            shared = after({(last,): n for last, n in fours.items()}, (before,), letter, shared)
        return after(held[toxic], (first, before), letter, shared)

    return seen, probability


def test_probabilities_match_a_plain_model(spark, tmp_path):
    """Each letter's probability given those before it, in both classes; over
    all letters they sum to one, also after contexts that only one class has."""
    rows = [("bako bari", 1), ("bako riba", 0), ("bari bari ko", 0), ("kori", 1), ("ba", 0)]
    seen, probability = plain_model(rows)
    found = toxicity.class_probabilities(spark.createDataFrame(rows, "text string, toxic int"), str(tmp_path)).collect()

    def letters(code):
        return "".join(chr(code >> shift & 0xFFFF) for shift in (48, 32, 16, 0))

    assert len(found) == len(seen)
    for row in found:
        last = letters(row.last)
        # At a text's start there are fewer than six letters.
        start = letters(row.first)[:2] if row.first else "^^" if last[0] == " " else "^ "
        for toxic, p in ((1, row.p_toxic), (0, row.p_ordinary)):
            assert abs(p - probability(toxic, start if row.letters == 6 else "", last[:3], last[3])) < 1e-12
    alphabet = set("bakori ")
    for first, last in seen:
        for toxic in (0, 1):
            assert abs(sum(probability(toxic, first, last[:3], letter) for letter in alphabet) - 1) < 1e-9


def test_rare_stems_in_a_small_language(spark):
    """Few words carry the signal, each language has its own, and their parts
    of four letters are common in ordinary words."""
    rng, rows = random.Random(9), []
    syllables = {"aa": "ba ri la tu mi ne so ve du hi".split(), "bb": "ach lich keit ung sch ein ver zu ge st".split()}
    stems = {"aa": "rilatu", "bb": "achlich"}
    for i in range(1500):
        lang = "bb" if i % 3 == 0 else "aa"
        words = ["".join(rng.choices(syllables[lang], k=rng.randint(1, 4))) for _ in range(200)]
        words = [w for w in words if not w.startswith(stems[lang])]
        toxic = int(rng.random() < 0.15)
        for _ in range(4 * toxic):
            words[rng.randrange(len(words))] = stems[lang] + rng.choice(syllables[lang])
        rows.append((i, " ".join(words), lang, toxic))
    docs = spark.createDataFrame([r[:3] for r in rows], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(r[0], r[3]) for r in rows], "doc_id long, toxic int")
    part = F.col("doc_id") % 10
    out = {r.doc_id: r.toxicity >= 0.5 for r in toxicity.score_toxicity(docs, labels, part < 6, part.isin(6, 7)).filter(part > 7).collect()}
    for lang in stems:
        toxic, ordinary = ([out[i] for i, _, own, y in rows if i in out and own == lang and y == label] for label in (1, 0))
        assert np.mean(toxic) >= 0.85 and np.mean(ordinary) <= 0.05


def test_odd_rows(spark):
    docs, labels = tables(spark)
    odd = spark.createDataFrame([(900, None, None), (901, "", "x"), (902, "12 !?", "x"), (None, "bako", "x"), (903, "bako", "x"),
                                 (903, "bako", "x"), (904, "bako riti lalu " * 100_000 + " ".join(RUDE), "x")],
                                "doc_id long, text string, toxic string")
    marks = labels.union(spark.createDataFrame([(900, 1), (901, 0), (5000, 1), (903, None), (904, 7)], "doc_id long, toxic int"))
    part = F.coalesce(F.col("doc_id") % 10, F.lit(-1))
    out = toxicity.score_toxicity(docs.union(odd), marks, part < 6, part >= 6).filter("doc_id is null or doc_id >= 900").collect()
    scores = {r.doc_id: r.toxicity for r in out}
    assert len(out) == 7
    assert scores[900] == scores[901] == scores[902]
    assert all(0 <= s < 0.5 for s in scores.values())


def test_nothing_to_learn_from(spark):
    docs, labels = tables(spark, 4)
    everyone = F.lit(True)
    assert {r.toxicity for r in toxicity.score_toxicity(docs, labels.limit(0), everyone, everyone).collect()} == {0.5}
    assert toxicity.score_toxicity(docs.limit(0), labels, everyone, everyone).count() == 0


def test_only_texts_are_scored(spark):
    """What other columns say changes no score."""
    docs, labels = tables(spark, 100)
    part = F.col("doc_id") % 5
    first, second = [{r.doc_id: r.toxicity for r in toxicity.score_toxicity(docs.select("doc_id", "text", lang.alias("lang")), labels, part > 1, part == 1).collect()}
                     for lang in (F.lit("aa"), F.col("doc_id").cast("string"))]
    assert first == second
