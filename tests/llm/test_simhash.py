import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from claimkit.llm import simhash


def plain_fingerprint(text, words=3):
    parts = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\x0b\f\r":
        parts = parts.replace(c, " ")
    parts = [p for p in parts.split(" ") if p]
    if not parts:
        return 0
    shingles = [" ".join(parts[i:i + words]) for i in range(max(1, len(parts) - words + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, bits=2):
    """Smallest id reachable over links between all pairs."""
    ids, group = list(prints), {i: i for i in prints}

    def root(i):
        while group[i] != i:
            i = group[i]
        return i
    for a, b in combinations(ids, 2):
        if (prints[a] ^ prints[b]).bit_count() <= bits:
            a, b = sorted((root(a), root(b)))
            group[b] = a
    return {i: root(i) for i in ids}


@pytest.mark.parametrize("text", [None, "", " \n", "One", "two words", "É a b C\td", "a b c d e f " * 40])
def test_fingerprint_is_the_majority_of_shingle_hashes(text):
    assert simhash.text_fingerprint(text, 3) == plain_fingerprint(text)


def test_linked_fingerprints_share_a_bucket_and_no_link_is_lost():
    rng = random.Random(1)
    prints = np.array([rng.getrandbits(64) for _ in range(300)], np.uint64)
    for p in prints:
        for a, b in [(3, 3), (0, 63), (12, 13), (25, 51)]:
            q = np.uint64(int(p) ^ (1 << a) ^ (1 << b if a != b else 0))
            names = simhash.bucket_names(np.array([p, q]))
            assert (names[0] == names[1]).any()


@pytest.mark.parametrize("most", [simhash.BUCKET, 3])
def test_groups_match_all_pairs(spark, most):
    """Chains of near fingerprints, copies and strangers; also with buckets
    so small that members are linked without pairs."""
    rng = random.Random(2)
    prints, at = {}, rng.getrandbits(64)
    for i in range(150):
        prints[int(np.uint64(at).astype(np.int64))] = at
        at = rng.getrandbits(64) if i % 7 == 0 else at ^ (1 << rng.randrange(20)) ^ (1 << rng.randrange(20) if i % 2 else 0)
    df = spark.createDataFrame([(i,) for i in prints], "fingerprint long")
    groups = simhash.fingerprint_groups(df, simhash.run_folder(spark, "test"), most)
    got = {i: i for i in prints} | {r.fingerprint: r.group for r in groups.collect()}
    assert got == plain_groups(prints)


ROWS = [(5, "the same few words here", "x"), (3, "The same few  words here", None), (9, None, "y"), (8, " \n ", "z"),
        (None, "the same few words here", "n"), (7, "other text of its own " * 2000, "w"), (7, "twice", "v"), (7, "twice", "v")]


def test_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, fingerprint string")
    got = [tuple(r) for r in simhash.near_duplicate_groups(docs).select("doc_id", "component_id").collect()]
    assert sorted(got, key=str) == sorted([(5, 3), (3, 3), (None, 3), (9, 8), (8, 8), (7, 7), (7, 7), (7, 7)], key=str)
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.fingerprint) for r in kept.collect()) == [(3, None), (7, "v"), (7, "w"), (8, "z")]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicate_groups(docs).count() == 0
    assert simhash.drop_near_duplicates(docs).count() == 0
