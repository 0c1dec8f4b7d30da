"""Toxicity scores from class-conditional Kneser-Ney models of letters.

Two models are learned from labelled documents, one from toxic and one from
ordinary texts.  Each gives every letter a probability given the letters before
it, three or five of them.  A class's own counts are the documents in which a
sequence occurs, so that one text repeating itself teaches no more than once.
What is discounted from them goes to the letters as the next shorter context
has them, and these counts are shared: they are taken over both classes, and
count, as Kneser-Ney smoothing does, after how many different beginnings a
sequence occurs.  An expression that is rare in one class is thus judged by what
both have in common.

Most sequences differ between the classes by chance alone, and over a long text
these differences would drown the few expressions that matter.  The classes are
therefore compared where their counts differ by more than `ERRORS` standard
errors; elsewhere both use the shared counts, and the difference is zero.  At
each letter the longer context decides, and where it says nothing the shorter
one does.  A text's score is the mean over its letters.

Languages differ in how much their toxic texts stand out.  Texts are therefore
grouped by how often they use each pair of letters (k-means), which tells
languages apart without knowing them, and each group has its own threshold.
All labelled texts are counted, in Spark, and every sequence that speaks is in
the model, however many there are.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimkit.llm.language import grams
from claimkit.llm.shared import run_folder, written

DISCOUNT = 0.75
ERRORS = 3
# Log-likelihood differences per letter are calibrated in steps of 1 / STEPS, up to LIMIT.
STEPS, LIMIT = 10_000, 2.0
# Groups of texts that use the same letters, and the bins in which letter pairs are counted.
GROUPS, BINS = 4, 256
# A group with fewer labelled texts of either class takes the threshold of all texts.
LEAST_TEXTS = 5
SEQUENCES_AT_ONCE = 1 << 21
MIX = np.uint64(0x9E3779B97F4A7C15)


def sequences(text: str | None):
    """Pairs of arrays, for each letter of a text but the first few: the codes of
    the four letters that end two places before it (none at a text's start), and
    of the four that end with it.  Together they are its last six letters."""
    before = np.zeros(2, np.uint64)
    for codes in grams(text):
        codes = np.concatenate((before, codes))
        before = codes[-2:]
        yield codes[:-2], codes[2:]


def sequence_code(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """One code for six letters; for four letters, `first` is zero."""
    return first * MIX ^ last


def letter_profile(text: str | None) -> np.ndarray:
    """Square roots of the shares of a text's letter pairs, in hashed bins."""
    counts = np.zeros(BINS)
    for codes in grams(text):
        # The last two of a sequence's letters.
        pairs = (codes & np.uint64(0xFFFFFFFF)) * MIX
        counts += np.bincount((pairs >> np.uint64(56)).astype(int), minlength=BINS)
    return np.sqrt(counts / max(counts.sum(), 1))


def count_sequences(batches):
    """(toxic, letters, first, last, n): the number of texts that hold each
    sequence of four and of six letters, in blocks; rows (toxic, text)."""
    schema = pa.schema([("toxic", pa.int32()), ("letters", pa.int32()), ("first", pa.int64()), ("last", pa.int64()), ("n", pa.int64())])
    held: dict[tuple[int, int], list[tuple[np.ndarray, ...]]] = {}

    def summed(parts):
        first, last, n = map(np.concatenate, zip(*parts))
        _, at, place = np.unique(sequence_code(first, last), return_index=True, return_inverse=True)
        return first[at], last[at], np.bincount(place, n, len(at)).astype(np.int64)

    def block(key, first, last, n):
        labels = [pa.array(np.full(len(n), k, np.int32)) for k in key]
        return pa.record_batch([*labels, pa.array(first.view(np.int64)), pa.array(last.view(np.int64)), pa.array(n)], schema=schema)

    for batch in batches:
        for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            parts = list(sequences(text.as_py()))
            if not parts:
                continue
            first, last = map(np.concatenate, zip(*parts))
            for letters, start in ((4, np.zeros_like(first)), (6, first)):
                _, at = np.unique(sequence_code(start, last), return_index=True)
                own = held.setdefault((toxic, letters), [])
                own.append((start[at], last[at], np.ones(len(at), np.int64)))
                if sum(len(part[0]) for part in own) >= SEQUENCES_AT_ONCE:
                    own[:] = [summed(own)]
                    if len(own[0][0]) > SEQUENCES_AT_ONCE // 2:
                        yield block((toxic, letters), *own.pop())
    for key, own in held.items():
        if own:
            yield block(key, *summed(own))


def given_context(n: str, context: list[Column], shorter: Column | None = None) -> Column:
    """Interpolated Kneser-Ney probability of each row's last letter after its
    `context`, from the counts in column `n`: what is discounted goes to the
    letters as the `shorter` context has them.  A context that was never seen
    leaves all to the shorter one; the shortest discounts nothing."""
    after = Window.partitionBy(*context)
    total = F.sum(n).over(after)
    if shorter is None:
        return F.col(n) / total
    kinds = F.count(F.when(F.col(n) > 0, 1)).over(after)
    return F.when(total > 0, (F.greatest(F.col(n) - DISCOUNT, F.lit(0)) + DISCOUNT * kinds * shorter) / total).otherwise(shorter)


class ToxicityModel:
    """The log-likelihood differences (toxic minus ordinary) of the sequences
    that tell the classes apart, by their sorted codes, for four and for six
    letters; and what turns a text's difference into a score."""

    def __init__(self, tables: list[tuple[np.ndarray, np.ndarray]], centres: np.ndarray | None = None):
        self.tables, self.centres = tables, centres
        self.thresholds: dict[int, float] = {}
        self.threshold, self.width = 0.0, 1.0

    def difference(self, text: str | None) -> float:
        """Mean log-likelihood difference per letter; 0 without letters."""
        total, letters = 0.0, 0
        for first, last in sequences(text):
            found = np.zeros(len(last))
            for codes, (known, differences) in zip((last, sequence_code(first, last)), self.tables):
                if len(known):
                    at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                    found = np.where(known[at] == codes, differences[at], found)
            total += float(found.sum())
            letters += len(found)
        return total / letters if letters else 0.0

    def group(self, text: str | None) -> int:
        """The group whose texts use the most similar letters."""
        return 0 if self.centres is None else int(np.square(self.centres - letter_profile(text)).sum(axis=1).argmin())

    def score(self, text: str | None) -> float:
        threshold = self.thresholds.get(self.group(text), self.threshold) if self.thresholds else self.threshold
        return float(1 / (1 + np.exp(-np.clip((self.difference(text) - threshold) / self.width, -50, 50))))


def class_probabilities(texts: DataFrame, folder: str) -> DataFrame:
    """(letters, first, last, toxic, ordinary, p_toxic, p_ordinary) of every
    sequence in the rows (toxic, text): how many texts of each class hold it,
    and how likely each class has its last letter after the others."""
    each = [F.sum(F.when(F.col("toxic") == c, F.col("n")).otherwise(0)).alias(name) for c, name in ((1, "toxic"), (0, "ordinary"))]
    counts = written(texts.select(F.col("toxic").cast("int"), F.col("text").cast("string"))
                     .mapInArrow(count_sequences, "toxic int, letters int, first long, last long, n long")
                     .groupBy("letters", "first", "last").agg(*each), f"{folder}/sequences")
    four, six = (counts.filter(F.col("letters") == n) for n in (4, 6))
    # A code holds four letters of 16 bits.  No context has more rows than the alphabet has letters.
    before, pair = F.shiftrightunsigned("last", 16), F.col("last").bitwiseAND(0xFFFFFFFF)
    pairs = (four.groupBy(pair.alias("pair")).agg(F.count(F.lit(1)).alias("beginnings"))
             .select("pair", given_context("beginnings", [F.shiftrightunsigned("pair", 16)]).alias("shared")))
    after_three = (six.groupBy("last").agg(F.count(F.lit(1)).alias("beginnings")).withColumn("pair", pair).join(pairs, "pair")
                   .select("last", given_context("beginnings", [before], F.col("shared")).alias("shared")))

    def by_class(sequences: DataFrame) -> DataFrame:
        return sequences.select("letters", "first", "last", "toxic", "ordinary", *(
            given_context(c, [F.col("first"), before], F.col("shared")).alias(f"p_{c}") for c in ("toxic", "ordinary")))

    return by_class(four.withColumn("pair", pair).join(pairs, "pair")).union(by_class(six.join(after_three, "last")))


def learn(texts: DataFrame, folder: str) -> list[tuple[np.ndarray, np.ndarray]]:
    """The tables of a ToxicityModel, from all rows (toxic, text)."""
    nothing = (np.zeros(0, np.uint64), np.zeros(0))
    sizes = {r.toxic: r.n for r in texts.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return [nothing, nothing]
    share = sizes[1] / (sizes[0] + sizes[1])
    both = F.col("toxic") + F.col("ordinary")
    error = F.sqrt(both * share * (1 - share) + 1)
    telling = (class_probabilities(texts, folder).filter(F.abs(F.col("toxic") - both * share) > ERRORS * error)
               .select("letters", "first", "last", F.log(F.col("p_toxic") / F.col("p_ordinary")).alias("difference")).toArrow())
    letters, first, last, differences = (telling[c].to_numpy() for c in ("letters", "first", "last", "difference"))
    codes = sequence_code(first.view(np.uint64), last.view(np.uint64))
    tables = []
    for n in (4, 6):
        own = codes[letters == n]
        order = np.argsort(own)
        tables.append((own[order], differences[letters == n][order]))
    return tables


def best_threshold(steps: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """The difference from which on calling texts toxic gives the best F1, and
    the standard deviation of ordinary texts, from a histogram.  A text that
    both models find equally likely is never toxic."""
    order = np.argsort(-steps)
    caught, called = toxic[order].cumsum(), (toxic + ordinary)[order].cumsum()
    best = int(np.argmax(2 * caught / np.maximum(called + toxic.sum(), 1)))
    between = max(0.5, steps[order][best:best + 2].mean())
    mean = np.average(steps, weights=ordinary + 1e-9)
    return between / STEPS, max(1.0, np.sqrt(np.average((steps - mean) ** 2, weights=ordinary + 1e-9))) / STEPS


def group_by_letters(texts: DataFrame, folder: str) -> np.ndarray | None:
    """Centres of GROUPS groups of texts that use the same letters."""
    @F.pandas_udf("array<double>")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series([letter_profile(text) for text in texts])

    profiles = written(texts.select(profile(F.col("text").cast("string")).alias("profile")), f"{folder}/profiles")
    if profiles.isEmpty():
        return None
    means = KMeans(k=GROUPS, seed=1, featuresCol="letters").fit(profiles.select(array_to_vector("profile").alias("letters")))
    return np.array(means.clusterCenters())


def fit(docs: DataFrame, labels: DataFrame, learn_from: Column, calibrate_on: Column) -> ToxicityModel:
    """Learn from all labelled documents that `learn_from` selects, and set the
    thresholds on those that `calibrate_on` selects."""
    folder = run_folder(docs.sparkSession, "toxicity")
    # Labels grow with the corpus, so they are never broadcast.
    marks = labels.select("doc_id", "toxic").filter("toxic in (0, 1)").hint("merge")

    def labelled(rows: Column) -> DataFrame:
        return docs.filter(rows).select("doc_id", "text").join(marks, "doc_id").select("toxic", "text")

    known = labelled(learn_from)
    model = ToxicityModel(learn(known, folder), group_by_letters(known, folder))
    step = F.round(F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), apply(F.col("text"), model, "difference", docs))) * STEPS)
    histogram = (labelled(calibrate_on).select("toxic", step.cast("int").alias("step"), apply(F.col("text"), model, "group", docs).alias("group"))
                 .groupBy("group", "step").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("ordinary")).toPandas())
    if len(histogram):
        def best(rows: pd.DataFrame) -> tuple[float, float]:
            rows = rows.groupby("step", as_index=False)[["toxic", "ordinary"]].sum()
            return best_threshold(*(rows[c].to_numpy(float) for c in ("step", "toxic", "ordinary")))

        model.threshold, model.width = best(histogram)
        model.thresholds = {int(group): best(rows)[0] for group, rows in histogram.groupby("group")
                            if min(rows["toxic"].sum(), rows["ordinary"].sum()) >= LEAST_TEXTS}
    return model


def apply(text: Column, model: ToxicityModel, what: str, docs: DataFrame) -> Column:
    """Column of a model's `score`, `difference` or `group` for a text column."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([getattr(shared.value, what)(t) for t in texts], dtype=float)

    return of(text.cast("string"))


def score_toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column, calibrate_on: Column) -> DataFrame:
    """(doc_id, toxicity) for every row of `docs`, from its text alone.

    A score of 0.5 or more means toxic.  Texts without letters, NULL included,
    get the score of a text that both models find equally likely.  Labels
    other than 0 and 1, and labels of missing documents, teach nothing;
    without any labels every score is 0.5.  Repeated rows are scored each.  Only
    doc_id and text are read."""
    model = fit(docs, labels, learn_from, calibrate_on)
    return docs.select("doc_id", apply(F.col("text"), model, "score", docs).alias("toxicity"))
