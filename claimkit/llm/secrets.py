"""Find credentials in documents with patterns and a character network.

Patterns find the well-known shapes.  A small convolutional network reads
every candidate with the text around it, and adds those that look like
credentials although no pattern knows them.  A candidate is any run of eight
or more key characters that is not simply a word.

The network learns from labelled findings.  A corpus may know few shapes of
keys, so each credential is also shown as a random key of other letters and
lengths, and the words around findings are made into ordinary names.  Its outputs are calibrated to
probabilities on findings it did not learn from, and on the same findings
each shape of value gets its own threshold: the highest one that still keeps
the required share of the known credentials.

All findings count, however many there are.  They are split into chunks that a
task can hold.  One chunk gives the network its start; then all chunks learn on
from the same weights at once, and the mean of what they reach is the next start.
"""

from __future__ import annotations

import base64
import hashlib
import re
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from claimkit.llm.shared import run_folder, written

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Words in lower case, upper case or with a capital are no candidates.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?!(?:[A-Z]?[a-z]++|[A-Z]++)(?![A-Za-z0-9+/_-]))[A-Za-z0-9+/_-]{8,}+={0,2}")
KINDS = ("assign", "access", "hex", "learned")

# The network sees a value in pieces of PIECE characters, each with AROUND characters on either side.
PIECE, AROUND = 48, 24
WIDTH = PIECE + 2 * AROUND
ALPHABET, EMBEDDING, REACH, FILTERS = 130, 8, 5, 24  # ASCII, one for other characters, one for no character
CHUNK = 4000  # pieces of findings that a task learns from at once
ROUNDS = 3  # times that all chunks learn on from their mean
LEVELS = 1024  # steps that outputs are counted in for each unit
RECALL = 0.99
FOUND = "array<struct<kind:string,start:int,end:int>>"


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of the patterns' findings, in order."""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        spans += [(m.start(), kind, m.end()) for m in pattern.finditer(text)]
    return sorted(spans)


def touches(spans: list[tuple[int, int]]):
    """Function that tells whether a stretch overlaps one of the sorted
    `spans`; it must be asked in the order of the text."""
    reach, at = list(accumulate((end for _, end in spans), max)), 0

    def one(start: int, end: int) -> bool:
        nonlocal at
        while at < len(spans) and reach[at] <= start:
            at += 1
        return at < len(spans) and spans[at][0] < end

    return one


def candidates(text: str, spans: list[tuple[int, int, int]]) -> list[tuple[int, int, bool, str, str, str]]:
    """(start, end, known, before, value, after) of every candidate; known
    ones overlap the value that a pattern found.  The keyword before such a
    value is no candidate."""
    found = touches([(s, e) for s, _, e in spans])
    value = touches(sorted((ASSIGN.match(text, s).start(2) if kind == 0 else s, e) for s, kind, e in spans))
    out = []
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        known = value(start, end)
        if known or not found(start, end):
            out.append((start, end, known, text[max(0, start - AROUND):start], m[0], text[end:end + AROUND]))
    return out


def ordinary_names(findings: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    """Identifiers, file names and paths made of the words around ordinary
    findings, in the same surroundings."""
    forms = ("{0}_{1}", "{0}-{1}", "{0}{2}", "{0}_{3}_{1}", "{0}/{1}/{0}", "{2}{4}{2}", "{0}-{3}", "{0}{2}{4}", "{4}{2}V{5}", "{0}{3}", "{6}_{1}", "{6}_{7}")
    out = []
    for i, (before, _, after) in enumerate(findings):
        words = [w.lower() for w in re.findall("[A-Za-z]{4,}", f"{before} {after}")]
        if words:
            first, second = words[i % len(words)], words[-1 - i // 2 % len(words)]
            name = forms[i % len(forms)].format(first, second, second.capitalize(), 1990 + i % 50, first.capitalize(), i % 10,
                                               first.upper(), second.upper())
            if len(name) >= 8:
                out.append((before, name, after))
    return out


def pieces(before: str, value: str, after: str) -> np.ndarray:
    """Characters (pieces x WIDTH x 2) of a value and its surroundings: the
    number of each, and whether it belongs to the value."""
    text = before.rjust(AROUND, "\x81") + value + after.ljust(AROUND + PIECE, "\x81")
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(codes < 128, codes, np.where(codes == 0x81, 129, 128)).astype(np.uint8)
    inside = np.zeros(len(codes), np.uint8)
    inside[AROUND:AROUND + len(value)] = 1
    return np.stack([np.stack((codes[s:s + WIDTH], inside[s:s + WIDTH]), 1) for s in range(0, len(value), PIECE)])


def shape(value: str) -> int:
    """0: digits alone, 1: hex digits, 2: anything else."""
    return 0 if value.isdigit() else 1 if re.fullmatch(r"[0-9a-fA-F]+", value) else 2


def other_keys(findings: list[tuple[str, str, str]]) -> list[tuple[str, str, str]]:
    """A key of 10 to 43 letters, digits and signs for each credential, in its
    surroundings: what is left of a checksum of its value."""
    out = []
    for before, value, after in findings:
        digest = hashlib.sha256(value.encode("utf-8", "replace")).digest()
        key = base64.b64encode(digest).decode().rstrip("=")
        if digest[0] % 2:
            key = re.sub("[^A-Za-z0-9]", "", key)
        out.append((before, key[:10 + digest[1] % 34], after))
    return out


class CharacterNetwork:
    """Embedding, one convolution, and the strongest response of each filter
    inside the value and around it."""

    def __init__(self, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.weights = {
            "letters": rng.normal(0, 0.5, (ALPHABET, EMBEDDING)),
            "filters": rng.normal(0, 0.15, (REACH * (EMBEDDING + 1), FILTERS)), "bias": np.zeros(FILTERS),
            "out": rng.normal(0, 0.1, 2 * FILTERS), "shift": np.zeros(1)}
        self.slope, self.offset = 1.0, 0.0
        self.thresholds = np.full(3, 0.5)

    def flat(self) -> np.ndarray:
        """All weights in one row."""
        return np.concatenate([w.ravel() for w in self.weights.values()])

    def set_flat(self, flat: np.ndarray) -> None:
        ends = np.cumsum([w.size for w in self.weights.values()])
        self.weights = {k: part.reshape(w.shape) for (k, w), part in zip(self.weights.items(), np.split(np.array(flat), ends[:-1]))}

    def _forward(self, x: np.ndarray):
        w = self.weights
        seen = np.concatenate((w["letters"][x[:, :, 0]], x[:, :, 1:]), axis=2)
        windows = np.lib.stride_tricks.sliding_window_view(seen, REACH, axis=1).transpose(0, 1, 3, 2)
        windows = windows.reshape(len(x), WIDTH - REACH + 1, -1)
        response = np.maximum(windows @ w["filters"] + w["bias"], 0)
        inside = x[:, REACH // 2:WIDTH - REACH // 2, 1:].astype(bool)
        parts = np.where(inside, response, 0), np.where(inside, 0, response)
        pooled = np.concatenate([p.max(axis=1) for p in parts], axis=1)
        return pooled @ w["out"] + w["shift"], pooled, parts, windows

    def learn(self, x: np.ndarray, y: np.ndarray, epochs: int = 12, steps: int = 600, batch: int = 64, rate: float = 0.01) -> None:
        """Adam on the cross-entropy of labelled pieces, for `epochs` or at
        least `steps` batches."""
        rng, step = np.random.default_rng(2), 0
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        for _ in range(max(epochs, steps * batch // len(x))):
            order = rng.permutation(len(x))
            for at in range(0, len(x), batch):
                rows, step = order[at:at + batch], step + 1
                for k, g in self._gradients(x[rows], y[rows]).items():
                    mean[k] += 0.1 * (g - mean[k])
                    square[k] += 0.001 * (g * g - square[k])
                    self.weights[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.999**step)) + 1e-8)

    def _gradients(self, x: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        logit, pooled, parts, windows = self._forward(x)
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) / len(x)
        # Only the strongest response of a filter passes its error on.
        back = error[:, None] * w["out"] * (pooled > 0)
        each, at = np.arange(len(x))[:, None], np.concatenate([part.argmax(axis=1) for part in parts], axis=1)
        filters = np.einsum("nf,nfk->kf", back, windows[each, at]).reshape(-1, 2, FILTERS).sum(axis=1)
        # Error for each letter, place in the window and filter.
        letter = x[each[:, :, None], at[:, :, None] + np.arange(REACH), 0].astype(np.int64)
        place = (letter * REACH + np.arange(REACH)) * FILTERS + (np.arange(2 * FILTERS) % FILTERS)[:, None]
        errors = np.bincount(place.ravel(), np.repeat(back.ravel(), REACH), ALPHABET * REACH * FILTERS).reshape(ALPHABET, REACH, FILTERS)
        letters = np.einsum("arf,ref->ae", errors, w["filters"].reshape(REACH, EMBEDDING + 1, FILTERS)[:, :EMBEDDING], optimize=True)
        return {"letters": letters, "filters": filters, "bias": back.reshape(-1, 2, FILTERS).sum(axis=(0, 1)),
                "out": error @ pooled, "shift": error.sum(keepdims=True)}

    def logits(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        """One number for each (before, value, after): that of its most
        suspicious piece."""
        out, held = np.full(len(findings), -np.inf), []

        def read():
            x, of = np.concatenate([x for x, _ in held]), np.concatenate([of for _, of in held])
            for i in range(0, len(x), 256):
                np.maximum.at(out, of[i:i + 256], self._forward(x[i:i + 256])[0])
            held.clear()

        for i, finding in enumerate(findings):
            x = pieces(*finding)
            held.append((x, np.full(len(x), i)))
            if len(held) == 1024:
                read()
        if held:
            read()
        return out

    def probability(self, logit: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * logit + self.offset, -50, 50)))

    def probabilities(self, findings: list[tuple[str, str, str]]) -> np.ndarray:
        return self.probability(self.logits(findings))

    def outputs(self, findings: list[tuple[str, str, str]], y: np.ndarray) -> pd.DataFrame:
        """How many (n) of the findings have each label (secret), shape and
        logit, rounded down."""
        rows = pd.DataFrame({"secret": y == 1, "shape": [shape(v) for _, v, _ in findings],
                             "logit": np.floor(self.logits(findings) * LEVELS) / LEVELS})
        return rows.groupby(["secret", "shape", "logit"]).size().reset_index(name="n")

    def calibrate(self, outputs: pd.DataFrame) -> None:
        """Platt scaling, then a threshold for each shape.  A shape with fewer
        than ten known credentials takes the threshold of all."""
        outputs = outputs.sort_values(["logit", "secret", "shape"])
        logit, n, secret, shapes = (outputs[c].to_numpy() for c in ("logit", "n", "secret", "shape"))
        target = np.where(secret, (n[secret].sum() + 1) / (n[secret].sum() + 2), 1 / (n[~secret].sum() + 2))
        x = np.stack((logit, np.ones_like(logit)), 1)
        line = np.array([1.0, 0.0])
        for _ in range(50):  # Newton's method, held back by a weak prior
            p = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
            slope = x.T @ (n * (p - target)) + 1e-3 * (line - [1, 0])
            line = line - np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), slope).clip(-1, 1)
        self.slope, self.offset = max(line[0], 1e-3), line[1]
        p = self.probability(logit)
        for s in range(3):
            own = secret & (shapes == s)
            own = own if n[own].sum() >= 10 else secret
            so_far = n[own].cumsum()
            self.thresholds[s] = p[own][np.searchsorted(so_far, int((1 - RECALL) * so_far[-1]), "right")]


def lessons(findings: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[tuple[str, str, str]], np.ndarray]:
    """Pieces to learn from with their labels, and findings to calibrate on
    with theirs, from labelled findings (before, value, after, secret).

    Other keys and ordinary names are added to them.  Four of five are learned from and the fifth calibrates.  Each known
    credential is also shown in the surroundings of an ordinary value, so that
    the network judges the value and does not wait for a keyword."""
    rows = [tuple(r) for r in findings[["before", "value", "after"]].itertuples(index=False)]
    y = findings["secret"].to_numpy(float)
    ordinary = [r for r, label in zip(rows, y) if not label]
    keys, names = other_keys([r for r, label in zip(rows, y) if label]), ordinary_names(rows)
    rows, y = rows + keys + names, np.concatenate((y, np.ones(len(keys)), np.zeros(len(names))))
    x, labels = [np.zeros((0, WIDTH, 2), np.uint8)], []
    for i, (row, label) in enumerate(zip(rows, y)):
        if i % 5:
            other = ordinary[i % len(ordinary)] if ordinary else row
            for before, value, after in (row, (other[0], row[1], other[2])) if label else (row,):
                part = pieces(before, value, after)
                x.append(part)
                labels += [label] * len(part)
    return np.concatenate(x), np.array(labels), rows[::5], y[::5]


def train(findings: pd.DataFrame) -> CharacterNetwork | None:
    """Fit a network on labelled findings (see `lessons`).  None if a label is
    missing."""
    if min(findings["secret"].sum(), (~findings["secret"]).sum()) < 5:
        return None
    x, labels, held, y = lessons(findings)
    network = CharacterNetwork()
    network.learn(x, labels)
    network.calibrate(network.outputs(held, y))
    return network


def train_on_all(findings: DataFrame, folder: str) -> CharacterNetwork | None:
    """The same for findings of any number, learned from in the tasks."""
    size = F.ceil(F.length("value") / PIECE)
    labels = {r.secret: r for r in findings.groupBy("secret").agg(F.count("*").alias("n"), F.sum(size).alias("pieces")).collect()}
    if len(labels) < 2 or min(r.n for r in labels.values()) < 5:
        return None
    n_chunks = -(-sum(r.pieces for r in labels.values()) // CHUNK)
    order = F.xxhash64("before", "value", "after")
    chunks = written(findings.select("*", order.alias("order"), F.pmod(order, F.lit(n_chunks)).alias("chunk")), f"{folder}/chunks")
    network = CharacterNetwork()

    def in_order(chunk: pd.DataFrame) -> pd.DataFrame:
        return chunk.sort_values(["order", "value", "before", "after"], ignore_index=True)

    def in_tasks(chunks: DataFrame) -> GroupedData:
        # A set number of partitions: chunks are small, but take long.
        return chunks.repartition(n_chunks, "chunk").groupBy("chunk")

    def learned(chunks: DataFrame, **how) -> DataFrame:
        """Each chunk's weights, and how many pieces they come from."""
        def one(chunk: pd.DataFrame) -> pd.DataFrame:
            x, y, _, _ = lessons(in_order(chunk))
            if len(x):
                network.learn(x, y, **how)
            return pd.DataFrame({"at": range(network.flat().size), "weight": network.flat(), "n": len(x)})

        return in_tasks(chunks).applyInPandas(one, "at int, weight double, n long")

    first = chunks.agg(F.min("chunk")).first()[0]
    network.set_flat(learned(chunks.filter(F.col("chunk") == first)).toPandas().sort_values("at")["weight"])
    for _ in range(ROUNDS if n_chunks > 1 else 0):
        # Whole numbers, so that the mean is the same in whatever order they are added.
        part = F.round(F.col("weight") * 2**24).cast("decimal(20,0)") * F.col("n")
        mean = learned(chunks, epochs=1, steps=0, rate=0.003).groupBy("at").agg((F.sum(part).cast("double") / F.sum("n") / 2**24).alias("weight"))
        network.set_flat(mean.toPandas().sort_values("at")["weight"])

    def outputs(chunk: pd.DataFrame) -> pd.DataFrame:
        return network.outputs(*lessons(in_order(chunk))[2:])

    counts = in_tasks(chunks).applyInPandas(outputs, "secret boolean, shape int, logit double, n long")
    network.calibrate(counts.groupBy("secret", "shape", "logit").agg(F.sum("n").alias("n")).toPandas())
    return network


def _findings(text: Column) -> Column:
    """Column (known, candidates) of a text column."""

    @F.pandas_udf(f"known {FOUND}, candidates array<struct<start:int,end:int,known:boolean,before:string,value:string,after:string>>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            spans = known_spans(text or "")
            rows.append(([{"kind": KINDS[k], "start": s, "end": e} for s, k, e in spans],
                         [dict(zip(("start", "end", "known", "before", "value", "after"), c)) for c in candidates(text or "", spans)]))
        return pd.DataFrame(rows, columns=["known", "candidates"])

    return of(text.cast("string"))


def labelled_findings(found: DataFrame) -> DataFrame:
    """All different findings: candidates that a pattern knows, and others."""
    return (found.select(F.explode("candidates").alias("c")).select("c.before", "c.value", "c.after", F.col("c.known").alias("secret"))
            .distinct())


def scan(docs: DataFrame, findings: pd.DataFrame | None = None) -> DataFrame:
    """Credentials in every document.

    Returns one row per row of `docs`: doc_id, known (the patterns' findings)
    and spans (those and what the network adds), each an array of kind, start
    and end in characters, the end exclusive, ordered by start and then by
    kind.  `findings` are labelled findings to learn from; without them, the
    patterns' own findings and the other candidates of `docs` are used.  With
    fewer than five of either label, only the patterns count.  NULL and empty
    texts have no findings; other columns are not read."""
    folder = run_folder(docs.sparkSession, "secrets")
    found = written(docs.select("doc_id", _findings(F.col("text")).alias("f")).select("doc_id", "f.*"), f"{folder}/found")
    learned = train_on_all(labelled_findings(found), folder) if findings is None else train(findings)
    network = docs.sparkSession.sparkContext.broadcast(learned)

    @F.pandas_udf(FOUND)
    def all_spans(known: pd.Series, others: pd.Series) -> pd.Series:
        out = [[dict(s) for s in spans] for spans in known]
        unknown = [(spans, c) for spans, row in zip(out, others) for c in row if not c["known"]]
        if network.value and unknown:
            p = network.value.probabilities([(c["before"], c["value"], c["after"]) for _, c in unknown])
            for (spans, c), own in zip(unknown, p):
                if own >= network.value.thresholds[shape(c["value"])]:
                    spans.append({"kind": KINDS[3], "start": c["start"], "end": c["end"]})
        return pd.Series([sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]))) for spans in out])

    return found.select("doc_id", "known", all_spans("known", "candidates").alias("spans"))


def span_list(spans: str) -> Column:
    """A span array as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")
