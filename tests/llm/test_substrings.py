import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from claimkit.llm import substrings


def plain(rows, least):
    docs = [(i, (t or "").encode().split()) for i, t in rows]
    seen = Counter(tuple(w[k:k + least]) for _, w in docs for k in range(len(w) - least + 1))
    out = []
    for i, w in docs:
        gone = {k + j for k in range(len(w) - least + 1) if seen[tuple(w[k:k + least])] > 1 for j in range(least)}
        out.append((i, len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode()))
    return sorted(out, key=str)


def got(docs, least):
    return sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in substrings.remove_repeats(docs, least).collect()), key=str)


@pytest.mark.parametrize("least", [5, 8, 35])
def test_matches_brute_force(spark, least):
    """Passages around the least length at any offset, in one or many documents."""
    rng = random.Random(least)
    own = (f"w{n}" for n in range(10**6))
    passages = [[next(own) for _ in range(n)] for n in (least - 1, least, least + 1, 2 * least, 3 * least + 2)]
    rows = []
    for i in range(120):
        words = []
        for _ in range(rng.randint(0, 4)):
            words += [next(own) for _ in range(rng.randint(0, 2 * least))]
            passage = rng.choice(passages)
            cut = rng.choice([0, 0, rng.randrange(len(passage))])
            words += passage[cut:]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(words)))
    rows += [(200, "same " * (least + 3)), (201, "same " * least), (202, "ab " * (least - 1) + "é"), (203, None), (204, " "), (204, "")]
    rows += [(205, " ".join(passages[4]) + " \x0b x")] * 2 + [(None, " ".join(passages[3])), (206, "long one " * 3000 + " ".join(passages[1]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' n_words").repartition(5)
    assert got(docs, least) == plain(rows, least)


def test_repeats_are_maximal(spark):
    rows = [(1, "a b c d e f g h i"), (2, "x b c d e f g y"), (3, "k l m n o p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = {r.doc_id: [tuple(s) for s in r.repeats] for r in substrings.remove_repeats(docs, 4).collect()}
    assert out == {1: [(1, 6)], 2: [(1, 6)], 3: []}
    assert substrings.remove_repeats(docs.limit(0)).count() == 0


def test_packed_hashes_come_back():
    values = np.sort(np.random.default_rng(1).integers(0, 2**64, 1000, dtype=np.uint64))
    for part in (values, values[:1], values[:0], values >> np.uint64(30)):
        assert (substrings.unpack(substrings.pack(part), len(part)) == part).all()


def test_chunks_close_on_unspaced_and_empty_texts(spark):
    """Very long words and empty texts bound a chunk by its size."""
    docs = spark.range(0, 600_000, 1, 1).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 40, F.repeat(F.lit("x"), 2_000_000)).alias("text"))
    chunks = docs.mapInArrow(substrings._to_chunks, "chunk long, words long, doc_ids array<long>, size long, text binary")
    sizes = chunks.select(F.size("doc_ids").alias("rows"), "size").collect()
    assert sum(r.rows for r in sizes) == 600_000
    assert max(r.rows for r in sizes) <= substrings.CHUNK_BYTES // substrings.ROW_BYTES + 1
    assert max(r["size"] for r in sizes) <= substrings.CHUNK_BYTES + 2_000_001


def test_second_hash_stands_alone():
    """It tells windows apart where the first one does not."""
    rows = [(1, " ".join(f"a{i}" for i in range(60))), (2, " ".join(f"b{i}" for i in range(60)))]
    text = "\n".join(t for _, t in rows).encode()
    words = substrings.Words(substrings.pa.compress(text, "zstd", asbytes=True), len(text), confirm=True)
    words.rolling[0] = tuple(np.zeros_like(a) for a in words.rolling[0])
    at = words.starts_of(35)
    assert len(np.unique(words.hashes(at, 35))) == 1
    assert len(np.unique(words.hashes(at, 35, 1))) == len(at) == 52


def test_a_chunk_is_read_in_slices():
    """All documents come back in order, and the memory for their words does not
    grow with the chunk."""
    import tracemalloc

    def peak(rows):
        lines = [b"", *(b"word%d " % i * 99 + b"end" for i in range(rows)), b"", b""]
        text = b"\n".join(lines)
        packed, seen = substrings.pa.compress(text, "zstd", asbytes=True), []
        tracemalloc.start()
        for words in substrings.slices(packed, len(text), confirm=True):
            seen += [hash(line) for line in words.lines]
        most = tracemalloc.get_traced_memory()[1] - 2 * len(text)
        tracemalloc.stop()
        assert seen == [hash(line) for line in lines]
        return most

    assert peak(16_000) < 1.3 * peak(4_000)
