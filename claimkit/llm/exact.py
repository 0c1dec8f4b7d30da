"""Exact duplicates through an extendible-hash index on shared files.

Texts are equal when they are the same but for ASCII white space.  Every
task first combines the copies it meets itself, so a text that a third of
all rows hold enters the index once per block of rows and not once per row.
The entries, with their texts, are written to shared files.

The index directory maps the leading bits of a text's hash to buckets.  It
starts with one bucket; a bucket that holds more than `BUCKET_BYTES` of text
splits in two, and the directory doubles when it has no bit left to tell the
halves apart.  Each bucket is one range of hash values with one owner task.
The owner chains the entries of one hash value and compares their bytes, so
texts whose hashes collide stay apart.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimkit.llm.shared import run_folder, written

WHITE_SPACE = b" \t\n\x0b\x0c\r"
BLOCK_BYTES = 1 << 24
ROW_BYTES = 256  # what a block holds for each row besides its text
BUCKET_BYTES = 1 << 20
MOST_BITS = 20

ENTRY = pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("entry", pa.int64()), ("sha256", pa.string()),
                   ("key", pa.int64()), ("rows", pa.int64()), ("points", pa.int64()), ("first_id", pa.int64()),
                   ("first_row", pa.int64()), ("text", pa.binary())])
ENTRY_DDL = ("doc_id long, row long, entry long, sha256 string, key long, rows long, points long, first_id long, "
             "first_row long, text binary")
LAST_ID = 2**63 - 1


def text_key(digest: bytes) -> int:
    """The hash that the index uses: the first 64 bits of the SHA-256."""
    return int.from_bytes(digest[:8], "big", signed=True)


def _combine(batches):
    """A row for each document; the first of each text in a block is its
    entry, with the block's number of copies, the best copy and the text."""
    task = TaskContext.get().partitionId() << 40
    row, block, held = 0, {}, 0

    def entries():
        rows = []
        for text, (sha, members) in block.items():
            points, _, best_id, best_row = min((-p, i is None, i or 0, r) for i, r, p in members)
            best = (text_key(sha), len(members), -points, None if _ else best_id, best_row, text)
            for doc_id, number, _ in members:
                rows.append((doc_id, number, members[0][1], sha.hex(), *best))
                best = (None,) * 6
        block.clear()
        return pa.record_batch([pa.array(list(c), f.type) for c, f in zip(zip(*rows), ENTRY)], schema=ENTRY)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or ""
            bare = text.encode("utf-8", "replace").translate(None, WHITE_SPACE)
            if bare not in block:
                block[bare] = hashlib.sha256(bare).digest(), []
                held += len(bare)
            block[bare][1].append((doc_id, task + row, len(text)))
            row, held = row + 1, held + ROW_BYTES
            if held >= BLOCK_BYTES:
                yield entries()
                held = 0
    if block:
        yield entries()


def directory(sizes: dict[int, int], bits: int) -> np.ndarray:
    """Bucket number of every leading-bits value, 2**depth of them.

    `sizes` has the bytes of text by the first `bits` bits of the hash."""
    weight = np.zeros((1 << bits) + 1, np.int64)
    for prefix, size in sizes.items():
        weight[prefix + 1] = size
    weight = weight.cumsum()
    depth, slots, splitting, buckets = 0, np.zeros(1, np.int64), [(0, 0)], 1
    while splitting:
        prefix, own = splitting.pop()
        below = bits - own
        if own == bits or weight[(prefix + 1) << below] - weight[prefix << below] <= BUCKET_BYTES:
            continue
        if own == depth:
            slots, depth = np.repeat(slots, 2), depth + 1
        upper = 2 * prefix + 1
        slots[upper << (depth - own - 1):(upper + 1) << (depth - own - 1)] = buckets
        buckets += 1
        splitting += [(2 * prefix, own + 1), (upper, own + 1)]
    return slots


def _own_buckets(batches):
    """(entry, keep_id, keep_row, group_size) of rows sorted by hash."""
    schema = pa.schema([("entry", pa.int64()), ("keep_id", pa.int64()), ("keep_row", pa.int64()), ("group_size", pa.int64())])
    key, chain = None, {}

    def resolved():
        out = [(entry, None if unnamed else keep, row, size)
               for entries, size, (_, unnamed, keep, row) in chain.values() for entry in entries]
        return pa.record_batch([pa.array(list(c), pa.int64()) for c in zip(*out)], schema=schema)

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("key", "entry", "rows", "points", "first_id", "first_row")]
        for at, (own, entry, rows, points, first_id, first_row) in enumerate(zip(*columns)):
            if own != key:
                if chain:
                    yield resolved()
                key, chain = own, {}
            text, best = batch.column("text")[at].as_py(), (-points, first_id is None, first_id or 0, first_row)
            # Looking a text up compares its bytes with those in the chain.
            entries, size, so_far = chain.get(text, ([], 0, best))
            entries.append(entry)
            chain[text] = entries, size + rows, min(so_far, best)
    if chain:
        yield resolved()


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """The duplicate group of every document.

    Returns one row per row of `docs`: doc_id, keep_id, group_size, kept and
    text_sha256.  Of equal texts the row with the most characters stays, then
    that with the smallest doc_id, rows without an id last; of rows that are
    equal in both, one stays.  A NULL text counts as empty, and empty texts
    equal each other and those of white space alone.  An empty table gives no
    rows; columns other than doc_id and text are not read."""
    spark = docs.sparkSession
    folder = run_folder(spark, "exact")
    rows = written(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_combine, ENTRY_DDL),
                   f"{folder}/entries")
    entries = rows.filter("key is not null")
    size = F.octet_length("text") + 1
    total = entries.agg(F.sum(size)).first()[0] or 0
    bits = min(MOST_BITS, max(1, total // BUCKET_BYTES).bit_length() + 3)
    # At most 2**MOST_BITS rows, sixteen a bucket.
    sizes = entries.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("prefix")).agg(F.sum(size).alias("bytes")).toPandas()
    slots = spark.sparkContext.broadcast(directory(dict(zip(sizes.prefix, sizes.bytes)), bits))

    @F.pandas_udf("long")
    def bucket(keys: pd.Series) -> pd.Series:
        depth = len(slots.value).bit_length() - 1
        prefix = keys.to_numpy().view(np.uint64) >> np.uint64(64 - depth) if depth else np.zeros(len(keys), np.int64)
        return pd.Series(slots.value[prefix])

    owned = (entries.select(bucket("key").alias("bucket"), "key", "entry", "rows", "points", "first_id", "first_row", "text")
             .repartition("bucket").sortWithinPartitions("key"))
    index = written(owned.mapInArrow(_own_buckets, "entry long, keep_id long, keep_row long, group_size long"),
                    f"{folder}/index")
    return rows.select("doc_id", "row", "entry", "sha256").join(index, "entry").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"), F.col("sha256").alias("text_sha256"))
