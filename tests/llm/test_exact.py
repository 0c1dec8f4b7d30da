import hashlib
import random
import re

import numpy as np
from pyspark.sql import functions as F

from claimkit.llm import exact


def plain(rows):
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(r"[ \t-\r]", "", text or ""), []).append((-len(text or ""), doc))
    out = []
    for doc, text in rows:
        bare = re.sub(r"[ \t-\r]", "", text or "")
        keep = min(groups[bare])[1]
        out.append((doc, keep, len(groups[bare]), doc == keep, hashlib.sha256(bare.encode()).hexdigest()))
    return sorted(out)


def test_groups_match_brute_force(spark):
    rng = random.Random(5)
    texts = ["", " ", None, "a b", "ab", "a b", "é\tñ", "éñ", "x" * 100_000, "x" * 99_999 + " x"] + ["hot text"] * 20
    rows = [(i, rng.choice(texts)) for i in rng.sample(range(10_000), 600)] + [(20_000 + i, f"own {i}") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    assert sorted(map(tuple, exact.duplicate_groups(docs).collect())) == plain(rows)


def test_colliding_hashes_stay_apart():
    """Two different texts that share one hash value."""
    import pyarrow as pa
    fields = {"key": [7, 7, 7], "entry": [1, 2, 3], "rows": [1, 2, 4], "points": [3, 3, 5], "first_id": [30, 20, 10],
              "first_row": [1, 2, 3], "text": [b"one", b"two", b"one"]}
    out = [r for b in exact._own_buckets([pa.record_batch(fields)]) for r in b.to_pylist()]
    assert {r["entry"]: (r["keep_id"], r["group_size"]) for r in out} == {1: (10, 5), 3: (10, 5), 2: (20, 2)}


def test_directory_splits_only_overfull_buckets():
    full = exact.BUCKET_BYTES
    slots = exact.directory({0: full, 1: full, 8: full // 4, 15: full // 4}, 4)
    assert len(slots) == 16  # the first two values only differ in the last bit
    assert slots[0] != slots[1] and len(set(slots[8:])) == 1
    assert len(exact.directory({}, 4)) == 1
    rng = np.random.default_rng(1)
    sizes = dict(enumerate(rng.integers(0, full // 3, 256).tolist()))
    slots = exact.directory(sizes, 8)
    held = np.zeros(slots.max() + 1)
    np.add.at(held, slots[np.arange(256) >> (8 - (len(slots).bit_length() - 1))], list(sizes.values()))
    assert held.max() <= full and held.min() > 0


def test_repeated_and_unnamed_rows(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "b", None), (None, "b ", "y"), (2, "b", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, keep_id string")
    got = sorted(((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact.duplicate_groups(docs).collect()), key=str)
    assert got == sorted([(1, 1, 2, True), (1, 1, 2, False), (None, None, 3, True), (None, None, 3, False), (2, None, 3, False)], key=str)
    assert exact.duplicate_groups(docs.limit(0)).count() == 0


def test_blocks_close_on_short_and_empty_texts(spark):
    """Rows of one short text or of none count towards a block's size too."""
    docs = spark.range(0, 300_000, 1, 1).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 2 == 0, "a b").alias("text"))
    rows = docs.mapInArrow(exact._combine, exact.ENTRY_DDL)
    assert rows.filter("key is not null").count() == 2 * -(-300_000 // (exact.BLOCK_BYTES // exact.ROW_BYTES))
    out = exact.duplicate_groups(docs).groupBy("keep_id", "group_size").count().collect()
    assert sorted(map(tuple, out)) == [(0, 150_000, 150_000), (1, 150_000, 150_000)]
