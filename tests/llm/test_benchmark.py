import random

import pytest
from pyspark.sql import functions as F

from claimkit.llm import benchmark
from tests.conftest import data_root

# Made-up benchmark questions.
ITEMS = [
    (1, "On Monday Tom buys 12 apples and Tom gives 5 apples to Ann before they walk 3 km home together"),
    (2, "A train leaves the old station at noon and reaches the harbour after crossing seven long bridges"),
    (3, "Too short to tell"),
    (4, "A train leaves the old station at noon and reaches the harbour after crossing seven long bridges"),
    (5, None), (6, ""),
]
FILLER = "and so the story went on for a while without any question in it at all, "


def leaks(spark, rows, items=ITEMS):
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string, start string")
    found = benchmark.find_leaks(docs, spark.createDataFrame(items, "item_id long, text string").withColumn("doc_id", F.lit("x")))
    return sorted((r.doc_id, r.item_id, r.copies) for r in found.collect())


def test_reworded_copies_are_found_and_others_left(spark):
    other_values = "on Monday Bob buys 340 apples and Bob gives 7 apples to Eve before they walk 9 miles home together"
    mixed_values = "on Monday Bob buys 340 apples and Sue gives 7 apples to Eve before they walk 9 miles home together"
    rows = [(10, ITEMS[0][1]), (11, FILLER + other_values + ". " + FILLER), (12, FILLER + mixed_values), (13, FILLER * 9),
            (14, FILLER + ITEMS[1][1].upper() + "!"), (15, ITEMS[1][1][:45] + FILLER), (16, "It is too short, to tell"), (17, "It is too short you tell")]
    assert leaks(spark, [(i, t, "x", "y") for i, t in rows]) == [(10, 1, 1), (11, 1, 1), (14, 2, 1), (16, 3, 1)]


@pytest.mark.parametrize("before", range(9))
def test_a_copy_is_found_at_any_offset(spark, before):
    rows = [(1, "word " * before + ITEMS[1][1] + " word" * 5, None, None)]
    assert leaks(spark, rows) == [(1, 2, 1)]


def test_odd_rows(spark):
    rows = [(1, None, "x", "y"), (2, "", None, None), (None, ITEMS[1][1], "x", "y"), (3, ITEMS[1][1], "a", "b"),
            (3, ITEMS[1][1], "a", "b"), (3, "another text", "c", "d"), (4, FILLER * 3000 + (ITEMS[1][1] + ". ") * 3, "x", "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, item_id string, start string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = benchmark.find_leaks(docs, items).select("doc_id", "item_id", "copies").collect()
    assert sorted(map(tuple, found), key=str) == [(3, 2, 1), (4, 2, 3), (None, 2, 1)]
    kept = benchmark.drop_leaking(docs, items)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.item_id) for r in kept.collect()) == [(1, "x"), (2, None), (3, "c")]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, ITEMS[1][1])], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert benchmark.find_leaks(docs.limit(0), items).count() == 0
    assert benchmark.find_leaks(docs, items.limit(0)).count() == 0
    assert benchmark.drop_leaking(docs, items.limit(0)).count() == 1


def test_plans_run_no_python(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    plan = benchmark.find_leaks(docs.withColumn("text", F.upper("text")), docs.withColumnRenamed("doc_id", "item_id"))
    assert "Python" not in plan._jdf.queryExecution().toString()


def test_edited_copies_of_a_whole_benchmark_are_found(spark):
    """Every item with one word inserted, deleted and changed, each inside other
    text; and no item in text that holds none.  An unrelated short item makes
    no difference."""
    items = spark.read.parquet(f"{data_root()}/sf0.1/benchmark.parquet").select("item_id", "text")
    dice, rows, filler = random.Random(4), [], "and so the story went on for a while without any question at all, "
    texts = {r.item_id: r.text for r in items.collect()}
    edits = {"none": lambda w, i: w, "insert": lambda w, i: w[:i] + ["zebra"] + w[i:], "delete": lambda w, i: w[:i] + w[i + 1:],
             "change": lambda w, i: w[:i] + ["zebra"] + w[i + 1:]}
    for edit in edits.values():
        for text in texts.values():
            words = text.split()
            rows.append((len(rows), filler + " ".join(edit(words, dice.randrange(len(words)))) + " " + filler))
    rows.append((len(rows), filler * 50))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in benchmark.find_leaks(docs, items).collect()}
    same = {}
    for item, text in sorted(texts.items()):
        same.setdefault(text, item)
    wanted = [(n, same[text]) for n, text in enumerate(list(texts.values()) * len(edits))]
    for n, edit in enumerate(edits):
        part = wanted[n * len(texts):(n + 1) * len(texts)]
        assert sum(w in found for w in part) / len(part) >= (1 if edit == "none" else 0.95), edit
    assert found <= set(wanted)
    other = spark.createDataFrame([(-1, "An unrelated item of nine words stands beside them")], items.schema)
    assert found == {(r.doc_id, r.item_id) for r in benchmark.find_leaks(docs, items.union(other)).collect()}


def test_names_may_grow_and_tables_of_numbers_differ(spark):
    item = [(1, "While Ann picks 12 apples in the garden her brother Tom reads 3 books about the sea"), (2, "Add " + " ".join(map(str, range(20))))]
    rows = [(1, FILLER + "while Mary Ann Lee picks 7 apples in the garden her brother Tom reads 9 books about the sea", "", ""),
            (2, " ".join(map(str, range(100, 400))), "", ""), (3, "Add " + " ".join(map(str, range(40))), "", "")]
    assert leaks(spark, rows, item) == [(1, 1, 1), (3, 2, 1)]
