"""Pack tokenised documents into fixed-length training sequences.

Documents are tokenised where they lie; only documents longer than a
sequence are cut.  Which pieces share a sequence depends on their lengths
alone, so the packing is planned on the histogram of lengths, which has at
most `limit` rows however large the corpus is.  The plan is made by minimum
bin slack: the longest piece left opens a sequence, a subset-sum search over
the lengths still available finds the combination that fills it best, and
that combination is removed as often as the histogram holds it.

Each piece then finds its place from its rank among the pieces of its own
length.  Ranks are counted per task and summed over tasks, so no length is
ever gathered in one place.
"""

from __future__ import annotations

import json
import zlib
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimkit.llm.shared import run_folder, written

# How a byte-level vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def read_vocabulary(vocabulary: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Token bytes and ids of a byte-level BPE vocabulary in tokenizers' JSON
    format, and the ids of its added tokens, which are found in texts as they
    are written.  Such files write each byte as one printable character:
    printable Latin-1 bytes as themselves, the others as the characters from
    U+0100 on."""
    with open(vocabulary, encoding="utf-8") as f:
        spec = json.load(f)
    added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
    plain = [b for b in range(256) if chr(b).isprintable() and b not in (0x20,)]
    other = [b for b in range(256) if b not in set(plain)]
    to_byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    return {bytes(to_byte[c] for c in token): i
            for token, i in spec["model"]["vocab"].items() if token not in added}, added


def token_pieces(docs: DataFrame, vocabulary: str, limit: int, end_id: int, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, and the
    piece's task and its rank among the task's pieces of that length.

    A document is its token ids and `end_id`; NULL text counts as empty.  Of
    a document longer than `limit` the first piece takes the remainder, all
    others are full.  `with_ids` adds the piece's ids."""
    with open(vocabulary, encoding="utf-8") as f:
        tokens = docs.sparkSession.sparkContext.broadcast((*read_vocabulary(vocabulary), f.read()))
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64()), ("task", pa.int32()), ("nth", pa.int64())]
    if with_ids:
        fields.append(("ids", pa.list_(pa.int32())))
    schema = pa.schema(fields)

    def cut(batches):
        import tiktoken
        from tokenizers import Tokenizer

        ranks, added, spec = tokens.value
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)

        def encode(text: str) -> list[int]:
            try:
                return encoding.encode(text, allowed_special="all")
            except ValueError:  # white space in too long a run for the split pattern; slower, but reads any text
                return Tokenizer.from_str(spec).encode(text, add_special_tokens=False).ids

        task, seen = TaskContext.get().partitionId(), [0] * (limit + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array(encode(text.as_py() or "") + [end_id], dtype="<u4")
                first = len(ids) % limit or limit
                for piece, end in enumerate(range(first, len(ids) + 1, limit)):
                    start = max(0, end - limit) if piece else 0
                    part = ids[start:end]
                    row = (doc_id, piece, start, len(part), zlib.crc32(part.tobytes()), task, seen[len(part)])
                    seen[len(part)] += 1
                    rows.append(row + (part.astype(np.int32),) if with_ids else row)
            columns = list(zip(*rows)) or [()] * len(fields)
            yield pa.record_batch([pa.array(list(c), f.type) for c, f in zip(columns, schema)], schema=schema)

    kinds = {"int64": "long", "int32": "int"}
    ddl = ", ".join(f"{f.name} {kinds.get(str(f.type), 'array<int>')}" for f in schema)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, ddl)


def exactly(counts: list[int], room: int, most: int = 4) -> dict[int, int] | None:
    """Up to `most` available lengths that fill `room` without a gap, as few
    as can be; None if there are none.

    Bit s of `reach[k]` says whether k pieces can sum to s, were no length
    ever to run out; the walk back takes only what is there."""
    lengths = [n for n in range(room, 0, -1) if counts[n]]
    reach = [1]
    while not reach[-1] >> room & 1:
        if len(reach) > most:
            return None
        reach.append(reduce(or_, (reach[-1] << n for n in lengths), 0) & ((1 << (room + 1)) - 1))
    chosen: dict[int, int] = {}
    for before in reversed(reach[:-1]):
        length = next((n for n in lengths if n <= room and before >> (room - n) & 1 and chosen.get(n, 0) < counts[n]), None)
        if length is None:
            return None
        chosen[length] = chosen.get(length, 0) + 1
        room -= length
    return chosen


def fullest(counts: list[int], room: int) -> list[tuple[int, int]]:
    """The available lengths that together come closest to `room` without
    exceeding it, as (length, how many), longest first.

    `counts[n]` pieces of length n are available.  Bit s of `reach` says
    whether the lengths tried so far can sum to s.  A few long pieces are
    preferred to many short ones, since short pieces fill later gaps."""
    if few := exactly(counts, room):
        return list(few.items())
    whole = (1 << (room + 1)) - 1
    reach, stages = 1, []
    for length in range(room, 0, -1):
        if reach >> room:
            break
        left = min(counts[length], room // length)
        take = 1
        while left:
            take = min(take, left)
            stages.append((length, take, reach))
            reach |= (reach << (length * take)) & whole
            left -= take
            take *= 2
    total, chosen = reach.bit_length() - 1, {}
    for length, take, before in reversed(stages):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= length * take
    return list(chosen.items())


def plan_sequences(histogram: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int, int]]:
    """Minimum-bin-slack plan over a length histogram.

    Each row (length, first, each, times, sequence, offset) places pieces of
    one length: from rank `first` on, `each` of them side by side from
    `offset` in every one of `times` sequences numbered from `sequence`."""
    counts = [0] * (limit + 1)
    for length, n in histogram.items():
        counts[length] = n
    used, plan, sequence = [0] * (limit + 1), [], 0
    for longest in range(limit, 0, -1):
        while counts[longest]:
            counts[longest] -= 1
            mix = dict(fullest(counts, limit - longest))
            counts[longest] += 1
            mix[longest] = mix.get(longest, 0) + 1
            times = min(counts[length] // each for length, each in mix.items())
            offset = 0
            for length, each in sorted(mix.items(), reverse=True):
                plan.append((length, used[length], each, times, sequence, offset))
                used[length] += each * times
                counts[length] -= each * times
                offset += each * length
            sequence += times
    return plan


def pack(docs: DataFrame, vocabulary: str, limit: int = 1024, end_id: int = 2, with_ids: bool = False) -> DataFrame:
    """Pack all documents into as few sequences of at most `limit` tokens as
    minimum bin slack finds.

    Returns per piece doc_id, piece, start, length, ids_crc32, sequence_id
    and offset (and ids if `with_ids`).  Empty and NULL texts are pieces of
    one token; repeated rows are packed each; an empty table gives no rows;
    columns other than doc_id and text are not read."""
    spark = docs.sparkSession
    folder = run_folder(spark, "packing")
    pieces = written(token_pieces(docs, vocabulary, limit, end_id, with_ids), f"{folder}/pieces")
    per_task = written(pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n")), f"{folder}/lengths")
    histogram = {r.length: r.n for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(plan_sequences(histogram, limit) or np.empty((0, 6)), dtype=np.int64)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    steps = spark.sparkContext.broadcast({int(n): plan[plan[:, 0] == n, 1:] for n in np.unique(plan[:, 0])})

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        length, rank = length.to_numpy(), rank.to_numpy()
        out = np.empty((len(rank), 2), np.int64)
        for n in np.unique(length):
            own = length == n
            table = steps.value[int(n)]
            first, each, _, sequence, offset = table[np.searchsorted(table[:, 0], rank[own], "right") - 1].T
            turn, slot = np.divmod(rank[own] - first, each)
            out[own] = np.column_stack((sequence + turn, offset + slot * n))
        return pd.DataFrame(out, columns=["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    placed = pieces.join(starts, ["task", "length"]).withColumn("at", place("length", F.col("nth") + F.col("before")))
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset",
                         *(["ids"] if with_ids else []))
