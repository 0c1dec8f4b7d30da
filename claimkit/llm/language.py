"""Language identification with a bit-sliced Bloom filter of letter n-grams.

The filter is one array of 64-bit masks, one bit per language.  An n-gram
sets its languages' bits in a few slots; looking it up ANDs those slots and
so returns all languages that contain it at once.  A text's languages are
counted over all its n-grams, and each count is corrected for the share of
unknown n-grams that the filter would take for known ones in that language.
The language that knows most of the text wins.

An n-gram belongs to every language that uses it at least `SHARE` times as
often as the language that uses it most, so that quotations and boilerplate
in a foreign language do not blur the filter.  N-grams are counted over all
labelled texts.  Those that make up less than `RAREST` of a language tell
nothing about a text, so a language has at most 1 / RAREST of them.  The
filter has at least eight slots for each n-gram of the largest language; more
languages than a mask has bits take a further mask per slot.
"""

from __future__ import annotations

import re
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimkit.llm.shared import run_folder, written

GRAM = 4
LEAST_SLOTS = 1 << 20
PROBES = 3
SHARE = 0.1
RAREST = 5e-7
UNDETERMINED = "und"
WORD = re.compile(r"[^\W\d_]+")
LETTERS_AT_ONCE = 1 << 20
GRAMS_AT_ONCE = 1 << 22


def grams(text: str | None):
    """Arrays of a text's n-gram codes.  Words are lower-cased runs of letters
    with one space around them; texts without letters give nothing."""
    line = " ".join(WORD.findall((text or "").lower()))
    if not any(map(str.isalpha, line)):  # signs such as ½ pass for word characters
        return
    points = np.frombuffer(f" {line} ".ljust(GRAM).encode("utf-32-le", "replace"), np.uint32)
    for at in range(0, len(points) - GRAM + 1, LETTERS_AT_ONCE):
        part = points[at:at + LETTERS_AT_ONCE + GRAM - 1].astype(np.uint64)
        code = np.zeros(len(part) - GRAM + 1, np.uint64)
        for i in range(GRAM):  # 64 bits hold four characters of 16 bits exactly; rarer ones overlap
            code = (code << np.uint64(16)) ^ part[i:len(code) + i]
        yield code


def slots(codes: np.ndarray, size: int) -> list[np.ndarray]:
    """The PROBES slots of each n-gram code in a filter of `size` slots, a
    power of two."""
    mixed = codes * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    step = mixed >> np.uint64(32) | np.uint64(1)
    return [(mixed + np.uint64(i) * step & np.uint64(size - 1)).astype(np.int64) for i in range(PROBES)]


def count_grams(batches):
    """(lang, gram, n) of blocks of texts; rows (lang, text)."""
    schema = pa.schema([("lang", pa.string()), ("gram", pa.int64()), ("n", pa.int64())])
    held: dict[str, list[np.ndarray]] = {}

    def counted(lang):
        codes, n = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
        return pa.record_batch([pa.array([lang] * len(n)), pa.array(codes.view(np.int64)), pa.array(n)], schema=schema)

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            for codes in grams(text.as_py()):
                held.setdefault(lang, []).append(codes)
                if sum(map(len, held[lang])) >= GRAMS_AT_ONCE:
                    yield counted(lang)
    for lang in list(held):
        yield counted(lang)


def _add_slots(size: int):
    """Function that gives (slot, plane, mask) of every n-gram in a filter of
    `size` slots; rows (gram, language number)."""
    schema = pa.schema([("slot", pa.int64()), ("plane", pa.int64()), ("mask", pa.int64())])

    def add(batches):
        for batch in batches:
            number = batch.column(1).to_numpy()
            mask = np.uint64(1) << (number % 64).astype(np.uint64)
            for slot in slots(batch.column(0).to_numpy().view(np.uint64), size):
                yield pa.record_batch([pa.array(slot), pa.array(number // 64), pa.array(mask.view(np.int64))], schema=schema)

    return add


class LanguageFilter:
    """A fitted filter: `names[i]` is the language of bit i % 64 of plane i // 64."""

    def __init__(self, names: list[str], planes: np.ndarray):
        self.names, self.planes = names, planes
        filled = [(planes[i // 64] >> np.uint64(i % 64) & np.uint64(1)).mean() for i in range(len(names))]
        self.false_share = np.array(filled, float) ** PROBES

    def identify(self, text: str | None) -> tuple[str, float]:
        """The language that knows the largest share of the text's n-grams, and
        that share; ties go to the language first in order."""
        total, known = 0, np.zeros(len(self.names))
        for codes in grams(text):
            total += len(codes)
            at = slots(codes, self.planes.shape[1])
            for p, plane in enumerate(self.planes):
                masks = plane[at[0]]
                for slot in at[1:]:
                    masks &= plane[slot]
                for i in range(64 * p, min(64 * p + 64, len(self.names))):
                    known[i] += np.count_nonzero(masks & np.uint64(1 << i % 64))
        if not total or not self.names:
            return UNDETERMINED, 0.0
        share = np.clip((known / total - self.false_share) / np.maximum(1 - self.false_share, 1e-9), 0, 1)
        return self.names[int(share.argmax())], float(share.max())


def fit(texts: DataFrame) -> LanguageFilter:
    """Fit a filter on all rows (lang, text) of `texts`; rows with a NULL
    language or without letters teach nothing."""
    spark = texts.sparkSession
    folder = run_folder(spark, "language")
    counts = written(texts.filter("lang is not null").select(F.col("lang").cast("string"), F.col("text").cast("string"))
                     .mapInArrow(count_grams, "lang string, gram long, n long")
                     .groupBy("lang", "gram").agg(F.sum("n").alias("n")), f"{folder}/counts")
    # One row per language.
    totals = sorted((r.lang, number, r.n) for number, r in
                    enumerate(counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy("lang").collect()))
    if not totals:
        return LanguageFilter([], np.zeros((0, LEAST_SLOTS), np.uint64))
    sizes = F.broadcast(spark.createDataFrame(totals, "lang string, number long, total long"))
    rate = counts.join(sizes, "lang").withColumn("rate", F.col("n") / F.col("total"))
    most = F.max("rate").over(Window.partitionBy("gram"))
    own = written(rate.filter(F.col("rate") >= RAREST).withColumn("most", most).filter(F.col("rate") >= SHARE * F.col("most"))
                  .select("gram", "number"), f"{folder}/own")
    largest = own.groupBy("number").agg(F.count("*").alias("n")).agg(F.max("n")).first()[0]
    size = max(LEAST_SLOTS, 1 << (8 * largest - 1).bit_length())
    # At most `size` rows per 64 languages.
    masks = (own.mapInArrow(_add_slots(size), "slot long, plane long, mask long")
             .groupBy("plane", "slot").agg(F.bit_or("mask").alias("mask")).toArrow())
    planes = np.zeros(((len(totals) + 63) // 64, size), np.uint64)
    planes[masks["plane"].to_numpy(), masks["slot"].to_numpy()] = masks["mask"].to_numpy().view(np.uint64)
    return LanguageFilter([lang for lang, _, _ in totals], planes)


def identify(text: Column, fitted: LanguageFilter, spark) -> Column:
    """Column (lang, score) for a text column.  The score is the share of the
    text's n-grams that its language knows, from 0 to 1."""
    shared = spark.sparkContext.broadcast(fitted)

    @F.pandas_udf("lang string, score double")
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.identify(t) for t in texts], columns=["lang", "score"])

    return of(text.cast("string"))


def predict_languages(docs: DataFrame, learn_from: Column) -> DataFrame:
    """`docs` with two more columns, lang_pred and score.

    Learns from text and lang of the rows that `learn_from` selects and
    predicts every row from its text alone.  NULL texts and texts without a
    letter are 'und' with score 0, and so is every text when there is nothing
    to learn from.  Rows keep all their columns, save that lang_pred and
    score replace columns of those names."""
    return _with_languages(docs, fit(docs.filter(learn_from).select("lang", "text")))


def predict_unseen(docs: DataFrame, parts: int = 2) -> DataFrame:
    """As `predict_languages`, but every text is judged by a filter learned
    from the other parts of `docs` only, so no text vouches for itself.  Exact
    copies fall in the same part.  A language that only one text uses is
    unknown."""
    part = F.pmod(F.xxhash64(F.col("text").cast("string")), F.lit(parts))
    return reduce(DataFrame.unionByName, (
        _with_languages(docs.filter(part == i), fit(docs.filter(part != i).select("lang", "text"))) for i in range(parts)))


def _with_languages(docs: DataFrame, fitted: LanguageFilter) -> DataFrame:
    found = identify(F.col("text"), fitted, docs.sparkSession)
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    named = docs.select(F.struct(*rest).alias("row"), found.alias("found"))
    return named.select("row.*", F.col("found.lang").alias("lang_pred"), "found.score")
