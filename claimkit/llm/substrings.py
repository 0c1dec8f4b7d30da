"""Remove passages that repeat anywhere in a corpus, word for word.

A passage of `least` words contains a whole block of half that length,
wherever it lies in its document, if the document is cut into such blocks.
These fixed, non-overlapping blocks are the reference index.  Every rolling
window of a block's length, from every document, probes it.  Where a window
meets a block of another place, the passages around the hit are extended:
each window of `least` words that holds a hit is compared with all others of
its kind, and neighbouring repeats merge into maximal ones.  Windows are
compared by two independent hashes of 64 bits, both of which must repeat.

A row for each window would be far larger than the texts.  Documents are
therefore handled in chunks of a few million words.  A chunk sends its
windows' hashes, sorted and packed, by ranges of hash values; it sends a hash
that it has more than once just twice, which is all that counting repeats
needs, so a passage that a third of all rows share weighs no more than any
other in each chunk.  The owner of a range answers every chunk with those of
its hashes that are repeated.  Within a chunk, words are read a slice of
documents at a time, so that a task holds little more than texts and hashes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimkit.llm.shared import run_folder, written

CHUNK_WORDS = 1 << 21
# Texts of very long words, or of none, close a chunk by their size.
CHUNK_BYTES, ROW_BYTES = 1 << 25, 64
# Text of a chunk whose words are held at once: they take some fifty times its bytes.
SLICE_BYTES = 1 << 20
# Texts are written once and exchanged twice, so packing them tighter than by default pays.
TEXT_LEVEL = 5
RANGE_WORDS = 1 << 20
# Bits by which a probe's hash is longer than it takes to number all words.
SPARE_BITS = 13
# The same for each of the two hashes that compare windows: both are wrong for one window in 2**48.
COMPARE_BITS = 24
# Odd multipliers of the rolling hashes: the first finds and compares, the second confirms.
BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)

CHUNK = pa.schema([("chunk", pa.int64()), ("words", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                   ("size", pa.int64()), ("text", pa.binary())])
SENT = pa.schema([("range", pa.int64()), ("chunk", pa.int64()), ("n", pa.int64()), ("hashes", pa.binary()),
                  ("n_blocks", pa.int64()), ("blocks", pa.binary())])
ANSWER = pa.schema([("chunk", pa.int64()), ("n", pa.int64()), ("hashes", pa.binary())])


def pack(values: np.ndarray) -> bytes:
    """Sorted numbers as compressed differences, byte by byte."""
    steps = np.diff(values, prepend=np.uint64(0)).astype("<u8")
    return pa.compress(steps.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def among(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which values are in `wanted`, which is sorted.  The work follows the
    values, however many others are wanted."""
    if not len(wanted):
        return np.zeros(len(values), bool)
    return wanted[np.minimum(np.searchsorted(wanted, values), len(wanted) - 1)] == values


def _to_chunks(batches):
    """Chunks of documents (doc_id, text); in a chunk's text a document is a
    line of words with one space between them."""
    first, made, ids, lines, words, held = TaskContext.get().partitionId() << 32, 0, [], [], 0, 0
    packer = pa.Codec("zstd", compression_level=TEXT_LEVEL)

    def chunk():
        text = b"\n".join(lines)
        row = first + made, words, ids, len(text), packer.compress(text, asbytes=True)
        return pa.record_batch([pa.array([v], f.type) for v, f in zip(row, CHUNK)], schema=CHUNK)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            parts = (text.as_py() or "").encode("utf-8", "replace").split()
            ids.append(doc_id)
            lines.append(b" ".join(parts))
            words, held = words + len(parts), held + len(lines[-1]) + ROW_BYTES
            if words >= CHUNK_WORDS or held >= CHUNK_BYTES:
                yield chunk()
                made, ids, lines, words, held = made + 1, [], [], 0, 0
    if ids:
        yield chunk()


def mixed(codes: np.ndarray) -> np.ndarray:
    """The same numbers with every bit spread over all others."""
    codes = (codes ^ codes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return codes ^ codes >> np.uint64(32)


class Words:
    """The words of some documents, numbered through all of them; `confirm`
    makes the second hash available.  Text without a `size` is not compressed."""

    def __init__(self, text: bytes, size: int | None = None, confirm: bool = False):
        from xxhash import xxh64_intdigest

        self.lines = (text if size is None else pa.decompress(text, size, "zstd", asbytes=True)).split(b"\n")
        hashes = [np.fromiter(map(xxh64_intdigest, line.split()), np.uint64) for line in self.lines]
        self.lengths = np.array([len(h) for h in hashes])
        self.starts = self.lengths.cumsum() - self.lengths
        self.left = np.repeat(self.starts + self.lengths, self.lengths) - np.arange(self.lengths.sum())
        self.place = np.arange(len(self.left)) - np.repeat(self.starts, self.lengths)
        count = len(self.left)
        self.rolling = []
        for seed, base in enumerate(BASES[:1 + confirm]):
            # The second hash reads other numbers for the words, too.
            values = np.concatenate(hashes) if not seed else mixed(np.concatenate(hashes))
            power, undo = (np.cumprod(np.full(count, b, np.uint64), dtype=np.uint64) for b in (base, pow(base, -1, 2**64)))
            self.rolling.append((np.concatenate(([np.uint64(0)], np.cumsum(values * power, dtype=np.uint64))), undo))

    def starts_of(self, length: int) -> np.ndarray:
        """Where windows of `length` words start."""
        return np.flatnonzero(self.left >= length)

    def hashes(self, at: np.ndarray, length: int, which: int = 0) -> np.ndarray:
        """Hashes of the windows of `length` words that start at `at`."""
        sums, undo = self.rolling[which]
        return mixed((sums[at + length] - sums[at]) * undo[at])


def slices(text: bytes, size: int, confirm: bool = False):
    """The words of a chunk, a slice of whole documents at a time."""
    text, start, end = pa.decompress(text, size, "zstd", asbytes=True), 0, 0
    while end >= 0:
        end = text.find(b"\n", start + SLICE_BYTES)
        yield Words(text[start:end if end >= 0 else size], confirm=confirm)
        start = end + 1


def _send(chunk: int, hashes: np.ndarray, blocks: np.ndarray, ranges: int, shift: int):
    """A chunk's hashes without their last `shift` bits, by range, each twice
    at most; `blocks` are the hashes of reference blocks."""
    hashes, blocks = np.sort(hashes), np.unique(blocks)
    short = hashes >> np.uint64(shift)
    fresh = np.r_[np.ones(min(2, len(short)), bool), short[2:] != short[:-2]]
    hashes = hashes[fresh]
    owner, block_owner = ((h >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32) for h in (hashes, blocks))
    numbers = np.unique(owner)
    cuts = [(np.searchsorted(o, numbers), np.searchsorted(o, numbers, "right")) for o in (owner, block_owner)]
    rows = []
    for i, number in enumerate(numbers):
        own = hashes[cuts[0][0][i]:cuts[0][1][i]], blocks[cuts[1][0][i]:cuts[1][1][i]]
        rows.append((int(number), chunk, len(own[0]), pack(own[0] >> np.uint64(shift)), len(own[1]), pack(own[1] >> np.uint64(shift))))
    return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(zip(*rows) if rows else [()] * 6, SENT)], schema=SENT)


def _probe(length: int, ranges: int, shift: int):
    """Function that sends every rolling window of `length` words, and the
    blocks of that length that start at its multiples in each document."""

    def send(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                chunk, text, size = (batch.column(c)[i].as_py() for c in ("chunk", "text", "size"))
                windows, blocks = [], []
                for words in slices(text, size):
                    at = words.starts_of(length)
                    windows.append(words.hashes(at, length))
                    blocks.append(windows[-1][words.place[at] % length == 0])
                yield _send(chunk, np.concatenate(windows), np.concatenate(blocks), ranges, shift)

    return send


def _answer(sent: pa.Table, only_blocks: bool) -> pa.Table:
    """For each chunk its hashes that occur at two places at least and, with
    `only_blocks`, are those of a reference block."""
    rows = sent.to_pylist()
    values = [unpack(r["hashes"], r["n"]) for r in rows]
    found, times = np.unique(np.concatenate(values), return_counts=True)
    repeated = found[times > 1]
    if only_blocks:
        blocks = np.unique(np.concatenate([unpack(r["blocks"], r["n_blocks"]) for r in rows]))
        repeated = repeated[among(repeated, blocks)]
    out = [(r["chunk"], len(own), pack(own)) for r, v in zip(rows, values) if len(own := v[among(v, repeated)])]
    return pa.table([pa.array(list(c), f.type) for c, f in zip(zip(*out) if out else [()] * 3, ANSWER)], schema=ANSWER)


def _answered(answers) -> np.ndarray:
    """All hashes that a chunk got back, sorted."""
    parts = [unpack(a["hashes"], a["n"]) for a in answers or ()]
    return np.sort(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


def _extend(length: int, least: int, ranges: int, shift: int, compare_shift: int):
    """Function that sends both hashes of every window of `least` words that holds
    a hit."""

    def send(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                chunk, text, size, answers = (batch.column(c)[i].as_py() for c in ("chunk", "text", "size", "answers"))
                repeated, windows = _answered(answers), []
                for words in slices(text, size, confirm=True):
                    at = words.starts_of(length)
                    hits = np.zeros(len(words.left) + 1, np.int64)
                    hits[at[among(words.hashes(at, length) >> np.uint64(shift), repeated)] + 1] = 1
                    hits = hits.cumsum()
                    at = words.starts_of(least)
                    at = at[hits[at + least - length + 1] > hits[at]]
                    windows += [words.hashes(at, least, which) for which in (0, 1)]
                yield _send(chunk, np.concatenate(windows), np.empty(0, np.uint64), ranges, compare_shift)

    return send


def _remove(least: int, shift: int):
    """Function that gives each document without its repeated words."""
    kinds = {"doc_id": pa.int64(), "n_words": pa.int64(), "n_removed": pa.int64(), "text": pa.string(),
             "repeats": pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))}
    schema = pa.schema(list(kinds.items()))

    def clean(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                doc_ids, text, size, answers = (batch.column(c)[i].as_py() for c in ("doc_ids", "text", "size", "answers"))
                repeated, ids = _answered(answers), iter(doc_ids)
                for words in slices(text, size, confirm=True):
                    at = words.starts_of(least)
                    edges = np.zeros(len(words.left) + 1, np.int64)
                    again = at[among(words.hashes(at, least) >> np.uint64(shift), repeated)]
                    again = again[among(words.hashes(again, least, 1) >> np.uint64(shift), repeated)]
                    edges[again] += 1
                    edges[again + least] -= 1
                    gone = edges.cumsum()[:-1] > 0
                    rows = []
                    for line, start, n in zip(words.lines, words.starts, words.lengths):
                        own = gone[start:start + n]
                        if own.any():
                            line = b" ".join([w for w, out in zip(line.split(), own.tolist()) if not out])
                        turns = np.flatnonzero(np.diff(np.r_[False, own, False].astype(np.int8)))
                        repeats = [{"start": a, "length": b - a} for a, b in turns.reshape(-1, 2).tolist()]
                        rows.append((next(ids), n, int(own.sum()), line.decode(), repeats))
                    yield pa.record_batch([pa.array(list(c), f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return clean


def remove_repeats(docs: DataFrame, least: int = 35) -> DataFrame:
    """Every document without the words of passages that occur elsewhere.

    A word goes if some `least` consecutive words around it, in one document,
    also start at any other place of the corpus, the same document included.
    All copies go.  Returns one row per row of `docs`: doc_id, n_words,
    n_removed, text (the words left, with one space between them) and repeats
    (start and length of each maximal repeated passage, in words).  Words are
    parted by ASCII white space.  NULL and empty texts have no words; repeated
    rows repeat each other; an empty table gives no rows; columns other than
    doc_id and text are not read."""
    folder = run_folder(docs.sparkSession, "substrings")
    length = (least + 1) // 2
    chunks = written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
                     .mapInArrow(_to_chunks, "chunk long, words long, doc_ids array<long>, size long, text binary"),
                     f"{folder}/chunks")
    total = chunks.agg(F.sum("words")).first()[0] or 0
    ranges = total // RANGE_WORDS + 1
    shift, compare_shift = (max(0, 64 - total.bit_length() - spare) for spare in (SPARE_BITS, COMPARE_BITS))

    def ask(sent: DataFrame, name: str, only_blocks: bool) -> DataFrame:
        def answer(rows: pa.Table) -> pa.Table:
            return _answer(rows, only_blocks)

        answers = sent.groupBy("range").applyInArrow(answer, "chunk long, n long, hashes binary")
        return written(answers.groupBy("chunk").agg(F.collect_list(F.struct("n", "hashes")).alias("answers")), f"{folder}/{name}")

    columns = "range long, chunk long, n long, hashes binary, n_blocks long, blocks binary"
    hits = ask(chunks.select("chunk", "text", "size").mapInArrow(_probe(length, ranges, shift), columns), "hits", True)
    repeats = ask(chunks.select("chunk", "text", "size").join(hits, "chunk")
                  .mapInArrow(_extend(length, least, ranges, shift, compare_shift), columns), "repeats", False)
    return (chunks.select("chunk", "doc_ids", "text", "size").join(repeats, "chunk", "left")
            .mapInArrow(_remove(least, compare_shift), "doc_id long, n_words long, n_removed long, text string, "
                                        "repeats array<struct<start:long,length:long>>"))
