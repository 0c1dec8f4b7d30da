"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

A document's fingerprint has 64 bits, each the majority vote of its word
shingles' hashes.  Two documents are linked when their fingerprints differ in
at most `MAX_BITS` bits, and linked documents form groups.

Close fingerprints are found from their Hamming distances to many reference
fingerprints, the pivots.  Pivots come in families: a random one, and copies
of it with one block of bits flipped.  Within a family the difference of two
distances tells how far a fingerprint is from the pivot inside that block
alone.  Two fingerprints that differ in at most two bits agree entirely in
three of five blocks, and so in all of those blocks' distances: they meet in
the bucket that these distances name.  In a bucket, pairs with any two
distances further apart than MAX_BITS are discarded, since the triangle
inequality rules them out, and the others are verified bit by bit.

A bucket never yields all its pairs, only enough links to connect its
members.  A bucket with more than `BUCKET` distinct fingerprints is resolved
without pairs: every member joins the 65 fingerprints within one bit of it,
and members that share one of those are within two bits of each other.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimkit.llm.shared import run_folder, written
from claimkit.operators.graph import connected_components

MAX_BITS = 2
BUCKET = 4096
BLOCKS = [np.uint64(((1 << 64 * (b + 1) // 5) - 1) ^ ((1 << 64 * b // 5) - 1)) for b in range(5)]
_random = np.random.default_rng(64)
PIVOTS = _random.integers(0, 2**64, 8, dtype=np.uint64)
# Random odd factors that combine a block's distances, and so a bucket's, into one number.
FACTORS = _random.integers(0, 2**63, (len(BLOCKS), len(PIVOTS)), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHINGLES_AT_ONCE = 1 << 16


def text_fingerprint(text: str | None, words: int) -> int:
    """Fingerprint of one text, as an unsigned number; 0 without words.

    Words are split at ASCII white space, with A-Z in lower case; a text of
    fewer words than a shingle is one shingle."""
    from xxhash import xxh64_intdigest

    parts = (text or "").encode("utf-8", "replace").lower().split()
    if not parts:
        return 0
    line = b" ".join(parts)
    breaks = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(breaks + 1).tolist()]
    ends = [*breaks.tolist(), len(line)]
    ends = ends[words - 1:] or ends[-1:]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(ends), SHINGLES_AT_ONCE):
        hashes = [xxh64_intdigest(line[s:e], 42)
                  for s, e in zip(starts[at:at + SHINGLES_AT_ONCE], ends[at:at + SHINGLES_AT_ONCE])]
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(ends), bitorder="little").view("<u8")[0])


def fingerprint(text, words: int = 3):
    """Column of fingerprints (signed long) of a text column."""

    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([text_fingerprint(t, words) for t in texts], np.uint64).view(np.int64))

    return of(text)


def distance_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distances (prints x pivots x 1 + blocks): to each pivot, and to
    its copies with one block flipped."""
    family = np.array([np.uint64(0), *BLOCKS])
    return np.bitwise_count(prints[:, None, None] ^ PIVOTS[:, None] ^ family).astype(np.int8)


def bucket_names(prints: np.ndarray) -> np.ndarray:
    """The ten buckets (prints x 10) of each fingerprint: one for each three
    blocks, named by the distances to the pivots inside those blocks."""
    table = distance_table(prints).astype(np.int64)
    widths = np.bitwise_count(np.array(BLOCKS)).astype(np.int64)
    inside = (table[:, :, :1] - table[:, :, 1:] + widths) // 2
    block = np.einsum("npb,bp->nb", inside.astype(np.uint64), FACTORS)
    triples = list(combinations(range(len(BLOCKS)), len(BLOCKS) - MAX_BITS))
    return np.stack([block[:, t].sum(axis=1, dtype=np.uint64) * np.uint64(2 * i + 3) for i, t in enumerate(triples)], 1)


def bucket_links(prints: np.ndarray) -> list[tuple[int, int]]:
    """Enough links (index pairs) to connect all members of a bucket that are
    connected through links inside it."""
    table = distance_table(prints).reshape(len(prints), -1)
    group, links = np.arange(len(prints)), []
    for i in range(len(prints) - 1):
        rest = np.flatnonzero(group[i + 1:] != group[i]) + i + 1
        rest = rest[np.abs(table[rest] - table[i]).max(axis=1, initial=0) <= MAX_BITS]
        rest = rest[np.bitwise_count(prints[rest] ^ prints[i]) <= MAX_BITS]
        joined, first = np.unique(group[rest], return_index=True)
        links += [(i, int(j)) for j in rest[first]]
        group[np.isin(group, joined)] = group[i]
    return links


def _edges(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, hub) edges for a bucket's links.  A link's hub is a fingerprint
    between its two ends, at most one bit from either."""
    links = np.array(bucket_links(prints), np.int64).reshape(-1, 2)
    a, b = prints[links[:, 0]], prints[links[:, 1]]
    apart = a ^ b
    hub = a ^ (apart & (~apart + np.uint64(1)))
    return np.concatenate((a, b)), np.concatenate((hub, hub))


def _crowded_edges(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(node, hub) edges from each fingerprint to all within one bit of it."""
    near = np.array([0, *(1 << b for b in range(64))], np.uint64)
    return np.repeat(prints, len(near)), (prints[:, None] ^ near).ravel()


def _bucket_linker(most: int):
    """Function that gives the edges of every bucket.  Its rows (bucket,
    fingerprint) come sorted by bucket; at most `most` members of one bucket,
    and one batch, are held at a time."""
    schema = pa.schema([("node", pa.int64()), ("hub", pa.int64())])

    def out(edges):
        return pa.record_batch([pa.array(e.view(np.int64)) for e in edges], schema=schema)

    def link(batches):
        buckets, prints, crowded = np.empty(0, np.int64), np.empty(0, np.uint64), None
        for batch in batches:
            buckets = np.concatenate((buckets, batch.column(0).to_numpy()))
            prints = np.concatenate((prints, batch.column(1).to_numpy().view(np.uint64)))
            if crowded is not None:
                more = int((buckets == crowded).sum())
                if more:
                    yield out(_crowded_edges(prints[:more]))
                buckets, prints = buckets[more:], prints[more:]
            if not len(buckets):
                continue
            starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
            for s, e in zip(starts[:-1], starts[1:]):
                if e - s > 1:
                    yield out(_edges(prints[s:e]) if e - s <= most else _crowded_edges(prints[s:e]))
            buckets, prints = buckets[starts[-1]:], prints[starts[-1]:]
            if len(prints) > most:
                yield out(_crowded_edges(prints))
                crowded, buckets, prints = buckets[0], buckets[:0], prints[:0]
        if len(prints) > 1:
            yield out(_edges(prints))

    return link


def _to_buckets(batches):
    schema = pa.schema([("bucket", pa.int64()), ("fingerprint", pa.int64())])
    for batch in batches:
        prints = batch.column(0).to_numpy().view(np.uint64)
        names = bucket_names(prints)
        yield pa.record_batch([pa.array(names.ravel().view(np.int64)),
                               pa.array(np.repeat(prints, names.shape[1]).view(np.int64))], schema=schema)


def fingerprint_groups(prints: DataFrame, folder: str, most: int = BUCKET) -> DataFrame:
    """(fingerprint, group) of every distinct fingerprint that is linked to
    another; the group is the smallest signed fingerprint reachable."""
    buckets = prints.select("fingerprint").distinct().mapInArrow(_to_buckets, "bucket long, fingerprint long")
    edges = (buckets.repartition("bucket").sortWithinPartitions("bucket")
             .mapInArrow(_bucket_linker(most), "node long, hub long"))
    edges = written(edges, f"{folder}/links")
    return (connected_components(prints.sparkSession, edges, edges.select("node"), f"{folder}/groups")
            .select(F.col("node").alias("fingerprint"), F.col("component").alias("group")))


def _leaders(prints: DataFrame, ident: str, folder: str) -> DataFrame:
    """(fingerprint, leader) with the smallest `ident` of each group."""
    first = written(prints.groupBy("fingerprint").agg(F.min(ident).alias("first")), f"{folder}/distinct")
    grouped = written(first.join(fingerprint_groups(first, folder), "fingerprint", "left")
                      .withColumn("group", F.coalesce("group", "fingerprint")), f"{folder}/grouped")
    leader = written(grouped.groupBy("group").agg(F.min("first").alias("leader")), f"{folder}/leaders")
    return written(grouped.join(leader, "group").select("fingerprint", "leader"), f"{folder}/led")


def near_duplicate_groups(docs: DataFrame, words: int = 3) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per row of `docs`: doc_id, fingerprint (signed long) and
    component_id, the smallest doc_id reachable through links.  Texts without
    words, NULL included, have fingerprint 0 and are linked like others; a
    NULL doc_id never leads a group that has another; an empty table gives no
    rows; columns other than doc_id and text are not read."""
    folder = run_folder(docs.sparkSession, "simhash")
    prints = written(docs.select("doc_id", fingerprint("text", words).alias("fingerprint")), f"{folder}/prints")
    led = _leaders(prints, "doc_id", folder)
    return prints.join(led, "fingerprint").select("doc_id", "fingerprint", F.col("leader").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, words: int = 3) -> DataFrame:
    """`docs` with one row of each near-duplicate group, that with the
    smallest doc_id; of repeated doc_ids one row stays, and rows with a NULL
    doc_id stay only where their group has no other.  All columns are kept as
    they are."""
    folder = run_folder(docs.sparkSession, "simhash-drop")
    rows = written(docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"),
                               F.monotonically_increasing_id().alias("row"),
                               fingerprint("text", words).alias("fingerprint")), f"{folder}/rows")
    order = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), F.col("doc.doc_id").alias("id"), "row")
    led = _leaders(rows.select("fingerprint", order.alias("place")), "place", folder)
    stay = led.select(F.col("leader.row").alias("row")).distinct()
    return rows.join(stay, "row", "left_semi").select("doc.*")
