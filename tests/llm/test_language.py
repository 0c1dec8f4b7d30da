import random

import numpy as np
from pyspark.sql import functions as F

from claimkit.llm import language

# Made-up languages: words of a few syllables each, with some syllables shared.
SYLLABLES = {"aa": "ba ko ri tu la".split(), "bb": "ßo ñe ri gu da".split(), "cc": "же ло ми ta ko".split()}


def text(lang, rng, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4))) for _ in range(words))


def labelled(spark, n=120):
    rng = random.Random(3)
    rows = [(i, lang, text(lang, rng)) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=n))]
    return spark.createDataFrame(rows, "doc_id long, lang string, text string")


def test_held_out_texts_get_their_language(spark):
    out = language.predict_languages(labelled(spark), F.col("doc_id") % 3 != 0).filter("doc_id % 3 = 0").collect()
    assert len(out) == 40
    assert all(r.lang_pred == r.lang and 0.5 < r.score <= 1 for r in out)


def test_filter_returns_every_language_of_a_gram(spark):
    fitted = language.fit(labelled(spark).select("lang", "text"))
    assert fitted.names == ["aa", "bb", "cc"]

    def known(word):
        codes = next(language.grams(word))
        masks = np.bitwise_and.reduce([fitted.planes[0][s] for s in language.slots(codes, fitted.planes.shape[1])])
        return int(np.bitwise_and.reduce(masks))
    assert known("baba") & 1
    assert known("riri") & 3 == 3


def test_false_positives_are_taken_off():
    """In a filter that is half full by chance, a text of unknown n-grams has
    a corrected share near zero."""
    planes = np.random.default_rng(1).integers(0, 2, (1, language.LEAST_SLOTS)).astype(np.uint64)
    fitted = language.LanguageFilter(["aa"], planes)
    rng = random.Random(4)
    name, share = fitted.identify(" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(3000)))
    assert name == "aa" and share < 0.03


def test_more_languages_than_a_mask_has_bits(spark):
    rows = [(f"l{i:02d}", chr(0x4E00 + i) * 9) for i in range(70)]
    fitted = language.fit(spark.createDataFrame(rows, "lang string, text string"))
    assert fitted.planes.shape[0] == 2
    assert [fitted.identify(t)[0] for _, t in rows] == [lang for lang, _ in rows]


def test_odd_rows(spark):
    rows = [(1, "aa", "bakobako koriko", "x"), (2, None, "bakoba", None), (3, "aa", None, "y"), (4, "bb", "", "y"), (5, "bb", "12 !? ½", "y"),
            (6, None, "bakobako " * 300_000, "y"), (None, "aa", "bakobako", "y"), (1, "aa", "bakobako koriko", "x"), (7, None, "q", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, score string")
    out = language.predict_languages(docs, F.lit(True))
    assert out.columns == ["doc_id", "lang", "text", "lang_pred", "score"]
    assert [(r.doc_id, r.lang_pred) for r in out.collect()] == [
        (1, "aa"), (2, "aa"), (3, "und"), (4, "und"), (5, "und"), (6, "aa"), (None, "aa"), (1, "aa"), (7, "aa")]


def test_nothing_to_learn_from(spark):
    docs = labelled(spark, 3)
    assert {r.lang_pred for r in language.predict_languages(docs, F.lit(False)).collect()} == {"und"}
    assert language.predict_languages(docs.limit(0), F.lit(True)).count() == 0


def test_filter_grows_with_the_languages(spark):
    """Made-up languages with more than half a million n-grams each would fill
    a small filter; their texts must still be told from text in neither."""
    rng = np.random.default_rng(7)

    def text(first, n):
        return "".join(map(chr, rng.integers(first, first + 3000, n)))

    rows = [(lang, text(first, 300_000)) for lang, first in (("aa", 0x4E00), ("bb", 0x6000)) for _ in range(2)]
    fitted = language.fit(spark.createDataFrame(rows, "lang string, text string"))
    assert fitted.planes.shape[1] > language.LEAST_SLOTS and fitted.false_share.max() < 0.05
    for lang, own in rows:
        name, score = fitted.identify(own[1000:3000])
        assert name == lang and score > 0.98
    assert fitted.identify(text(0x7000, 2000))[1] < 0.03
