import os
import random
import zlib
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimkit.llm import packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def plain_ids(text):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


TEXTS = [None, "", " ", "one", "It's 12,5 km — naïve ñandú!\r\n\n\t x  y", "日本語 🙂 ­ \x00\x7f", "<|endoftext|> as text", "in  <|endoftext|><|endoftext|>\n the <|endoftext| middle", "a" * 5000,
         "word " * 700, "\n" * 300 + "end"]


def test_pieces_match_the_tokenizer(spark):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, length int")
    rows = packing.pack(docs, VOCABULARY, limit=100, end_id=2, with_ids=True).collect()
    for i, text in enumerate(TEXTS):
        ids, own = plain_ids(text), sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [x for r in own for x in r.ids] == ids
        assert [r.length for r in own] == [n for n in [len(ids) % 100] if n] + [100] * (len(ids) // 100)
        assert [r.start for r in own] == np.cumsum([0] + [r.length for r in own])[:-1].tolist()
        assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in own)


@pytest.mark.parametrize("text", ["x" + " " * 2_000_000 + "y", "\n" * 2_000_000, "ab" * 1_000_000])
def test_extreme_texts(spark, text):
    rows = packing.pack(spark.createDataFrame([(1, text)], "doc_id long, text string"), VOCABULARY, limit=1024, end_id=2, with_ids=True).collect()
    assert [x for r in sorted(rows, key=lambda r: r.piece) for x in r.ids] == plain_ids(text)


def check_sequences(rows, limit):
    """Every sequence is filled from 0 without gaps; returns their number."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= limit
    return len(sequences)


def first_fit(lengths, limit):
    """Sequences that first-fit decreasing needs."""
    room = []
    for n in sorted(lengths, reverse=True):
        at = next((i for i, left in enumerate(room) if left >= n), None)
        if at is None:
            room.append(limit - n)
        else:
            room[at] -= n
    return len(room)


def test_sequences_are_nearly_full(spark):
    rng = random.Random(1)
    docs = spark.createDataFrame([(i, "word " * rng.randint(0, 150)) for i in range(3000)], "doc_id long, text string")
    rows = packing.pack(docs.repartition(6), VOCABULARY, limit=64).collect()
    assert check_sequences(rows, 64) <= 1.01 * sum(r.length for r in rows) / 64 + 1


@pytest.mark.parametrize("lengths", [[41, 6, 23], [33, 31, 16, 17], [64, 1], [22, 21, 20, 43], range(1, 65)])
def test_as_few_sequences_as_first_fit_decreasing(lengths):
    rng = random.Random(3)
    pieces = rng.choices(lengths, k=2000)
    plan = packing.plan_sequences({n: pieces.count(n) for n in set(pieces)}, 64)
    assert max(first + times for _, _, _, times, first, _ in plan) <= 1.002 * first_fit(pieces, 64)


def test_fullest_combination_matches_brute_force():
    rng = random.Random(2)
    for _ in range(200):
        room, counts = rng.randint(0, 30), [0] * 31
        for n in rng.sample(range(1, 31), 4):
            counts[n] = rng.randint(0, 3)
        lengths = [n for n in range(1, 31) if counts[n]]
        best = max(s for take in product(*(range(counts[n] + 1) for n in lengths))
                   if (s := sum(n * t for n, t in zip(lengths, take))) <= room)
        found = packing.fullest(counts, room)
        assert sum(n * t for n, t in found) == best and all(t <= counts[n] for n, t in found)


@pytest.mark.parametrize("times", [1, 10**9])
def test_plan_grows_with_lengths_and_not_with_rows(times):
    histogram = {n: times * (n % 7 + 1) for n in range(1, 257)}
    plan = packing.plan_sequences(histogram, 256)
    placed = dict.fromkeys(histogram, 0)
    for length, _, each, repeats, _, _ in plan:
        placed[length] += each * repeats
    assert placed == histogram and len(plan) < 5000


def test_repeated_and_unnamed_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c"), (2, None)], "doc_id long, text string")
    rows = packing.pack(docs, VOCABULARY).collect()
    assert len(rows) == 4 and check_sequences(rows, 1024) == 1
    assert packing.pack(docs.limit(0), VOCABULARY).count() == 0
