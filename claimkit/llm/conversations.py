"""Repair the structure of chat conversations at the least cost.

A sound conversation is an optional system turn followed by pairs of a user and
an assistant turn, or is empty.  Blank and repeated turns must go.  Other turns
may be kept, given the other role, or deleted, and turns without text may be
inserted.  The cheapest repair wins; of equally cheap ones, the one whose edits'
initials (Delete, Insert, Keep, Rerole) come first in ASCII order.

Repairs are derivations.  An item says that the turns so far can be repaired so
that the conversation stands in some state (see `LEGAL`), and deductions
combine an item with an edit of the next turn.  Costs only grow, so an item is
final once it is the lightest on the agenda (Knuth's generalisation of
Dijkstra's algorithm).

Long conversations are cut into chunks, which tasks solve for every state they
may start in; combining the chunks' items is the same kind of deduction.  So a
conversation that holds much of the table still spreads over tasks, and no task
holds it in memory.

Turns are taken by number (NULL first), then role and text.  NULL roles and
texts count as empty, and turns with a NULL conversation id form one
conversation.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from claimkit.llm.shared import written

# State of a conversation -> role initial that may follow -> next state.
# 0: nothing yet, 1: after the system turn, 2: after a user, 3: after a pair.
LEGAL = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ENDS = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
CHUNK = 256

Weight = tuple[int, str]                          # cost, initials of the edits
Steps = dict[int, list[tuple[int, int, str]]]     # state -> next state, cost, edits
SPACE = " \t\n\v\f\r"


def lightest(start: dict[int, Weight], turns: list[Steps], inserts: bool = True) -> dict[int, Weight]:
    """The lightest derivation of every state after `turns`, from the states
    that may come before them."""
    agenda = [(cost, edits, 0, state) for state, (cost, edits) in start.items()]
    heapq.heapify(agenda)
    final, ends = set(), {}
    while agenda and len(ends) < len(LEGAL):
        cost, edits, done, state = heapq.heappop(agenda)
        if (done, state) in final:
            continue
        final.add((done, state))
        if inserts:
            for initial, following in LEGAL[state].items():
                if initial in ROLES:
                    heapq.heappush(agenda, (cost + INSERT, edits + "I", done, following))
        if done == len(turns):
            ends[state] = (cost, edits)
        else:
            for following, more, edit in turns[done].get(state, ()):
                heapq.heappush(agenda, (cost + more, edits + edit, done + 1, following))
    return ends


def edits_of(initial: str, fault: str | None) -> Steps:
    """What may be done with a turn in every state."""
    steps: Steps = {state: [(state, DELETE, "D")] for state in LEGAL}
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for state, legal in LEGAL.items():
            for role, following in legal.items():
                if role == initial:
                    steps[state].append((following, extra, "K"))
                if role in ROLES:
                    steps[state].append((following, extra + REROLE, "R"))
    return steps


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _in_batches(rows: Iterable[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    rows = iter(rows)
    while batch := list(islice(rows, size)):
        yield pa.RecordBatch.from_pylist(batch, schema)


def _order(text: Column) -> list[Column]:
    """Sort keys of turns within a conversation, short whatever the text."""
    return [F.col("turn"), F.col("role"), F.substring(text, 1, 64).alias("head"), F.xxhash64(text).alias("hash")]


ORDER = ("turn", "role", "head", "hash")


def _filled(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])


def turn_faults(turns: DataFrame) -> DataFrame:
    """The first fault of every turn: blank, duplicate (role and text came
    before), truncated (no full stop, question or exclamation mark at the end)
    or NULL.  Texts stay behind; their order keys stand for them."""
    text = F.col("text")
    last = F.substring(F.rtrim(text, F.lit(SPACE)), -1, 1)
    light = _filled(turns).select("conv_id", *_order(text), F.sha2(text, 256).alias("digest"), last.alias("last"))
    before = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy("turn")) > 1
    fault = (F.when(F.col("last") == "", "blank").when(before, "duplicate")
             .when(~F.col("last").isin(".", "!", "?"), "truncated"))
    return light.select("conv_id", *ORDER, fault.alias("fault"))


def _illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


def _chunks(turns: Iterable[dict], part: int, size: int) -> Iterator[dict]:
    """Solve runs of one conversation's turns for every state that they may
    start in."""
    number = 0
    for (conversation,), group in groupby(turns, key=lambda turn: (turn["conv_id"],)):
        # Only the first conversation here may have turns in an earlier partition.
        starts = LEGAL if number == 0 else (0,)
        while run := list(islice(group, size)):
            initials = [turn["role"][:1] for turn in run]
            steps = [edits_of(initial, turn["fault"]) for initial, turn in zip(initials, run)]
            yield {"conv_id": conversation, "chunk": (part << 32) + number, "first": initials[0], "last": initials[-1],
                   "illegal": sum(map(_illegal, initials, initials[1:])),
                   "items": [{"start": start, "end": end, "cost": cost, "edits": edits} for start in starts
                             for end, (cost, edits) in lightest({start: (0, "")}, steps).items()]}
            starts, number = LEGAL, number + 1


def _combined(chunks: Iterable[dict]) -> Iterator[dict]:
    """One repair per conversation from its chunks, taken in order."""
    for (conversation,), group in groupby(chunks, key=lambda chunk: (chunk["conv_id"],)):
        items, illegal, last = {0: (0, "")}, 0, None
        for chunk in group:
            steps: Steps = {}
            for item in chunk["items"]:
                steps.setdefault(item["start"], []).append((item["end"], item["cost"], item["edits"]))
            items = lightest(items, [steps], inserts=False)
            illegal += chunk["illegal"] + (last is not None and _illegal(last, chunk["first"]))
            last = chunk["last"]
        cost, edits = min(items[end] for end in ENDS if end in items)
        yield {"conv_id": conversation, "illegal": illegal, "cost": cost, "edits": edits}


def repairs(turns: DataFrame, folder: str, chunk: int = CHUNK) -> DataFrame:
    """The cheapest repair of every conversation (conv_id, turn, role, text):
    its `cost` and the initials of its `edits` in order, with what was wrong:
    `gaps` in the turn numbers, blank, duplicate and truncated turns, and
    neighbours whose roles may not follow one another (`illegal`).  Tasks solve
    `chunk` turns at a time, which does not change the result."""
    faults = written(turn_faults(turns), f"{folder}/faults")
    key = f"conv_id {faults.schema['conv_id'].dataType.simpleString()}"
    chunk_type = f"{key}, chunk long, first string, last string, illegal long, items array<struct<start:int,end:int,cost:long,edits:string>>"
    repair_type = f"{key}, illegal long, cost long, edits string"
    chunk_schema, repair_schema = [to_arrow_schema(StructType.fromDDL(kind)) for kind in (chunk_type, repair_type)]

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(_chunks(_rows(batches), TaskContext.get().partitionId(), chunk), chunk_schema)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(_combined(_rows(batches)), repair_schema)

    chunks = faults.repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER).mapInArrow(solve, chunk_type)
    found = chunks.repartition("conv_id").sortWithinPartitions("conv_id", "chunk").mapInArrow(combine, repair_type)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faults.groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(span, F.lit(0)).alias("gaps"), *[F.count_if(F.col("fault") == fault).alias(fault) for fault in ("blank", "duplicate", "truncated")])
    return found.join(counts, F.col("conv_id").eqNullSafe(F.col("id"))).select(
        "conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "edits")


def _edited(rows: Iterable[dict]) -> Iterator[dict]:
    """Carry out the edits, the first row of every conversation, on its turns."""
    for (conversation,), group in groupby(rows, key=lambda row: (row["conv_id"],)):
        state, at, edits = 0, 0, next(group)["text"]
        for turn in chain(group, [None]):
            while at < len(edits):
                edit, at = edits[at], at + 1
                if edit != "D":
                    initial = turn["role"][:1] if edit == "K" else next(r for r in LEGAL[state] if r in ROLES)
                    state = LEGAL[state][initial]
                    yield {"conv_id": conversation, "turn": None if edit == "I" else turn["turn"], "edit": edit,
                           "role": turn["role"] if edit == "K" else ROLES[initial], "text": "" if edit == "I" else turn["text"]}
                if edit != "I":
                    break


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns after their conversations' repairs (see `repairs`): conv_id,
    turn (NULL when inserted), edit, role and text.  Each conversation's turns
    lie together and in order, in one partition; they are streamed."""
    text = F.col("text")
    order = _filled(turns).select("conv_id", F.lit(1).alias("kind"), *_order(text), "text")
    first = [F.lit(None).cast(order.schema[c].dataType).alias(c) for c in ORDER]
    rows = plans.select("conv_id", F.lit(0).alias("kind"), *first, F.col("edits").alias("text")).union(order)
    schema = rows.schema
    kind = StructType([schema["conv_id"], schema["turn"], *StructType.fromDDL("edit string, role string, text string")])
    arrow = to_arrow_schema(kind)
    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "kind", *ORDER)
            .mapInArrow(lambda batches: _in_batches(_edited(_rows(batches)), arrow), kind))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's `role:text` lines, of turns that lie
    together and in order as `repaired_turns` returns them."""
    kind = StructType([repaired.schema["conv_id"], *StructType.fromDDL("sha256 string")])
    arrow = to_arrow_schema(kind)

    def digests(turns: Iterable[dict]) -> Iterator[dict]:
        for (conversation,), group in groupby(turns, key=lambda turn: (turn["conv_id"],)):
            digest = hashlib.sha256()
            for number, turn in enumerate(group):
                digest.update(f"{chr(10) if number else ''}{turn['role']}:{turn['text']}".encode())
            yield {"conv_id": conversation, "sha256": digest.hexdigest()}

    return repaired.mapInArrow(lambda batches: _in_batches(digests(_rows(batches)), arrow), kind)
