"""Find benchmark questions in documents, also with other numbers and names.

A text's template has typed placeholders for its numbers, its units and its
names, so a question that was given new values keeps its template.  Windows of
five template words are looked up at every place of every document.  A
document's hits on one item at neighbouring offsets make a copy.  Around it,
document and item are compared by the fewest words to insert, delete or
replace, so a copy is found with words added or left out too.

The slots must agree as well: where the item repeats a value, so must the
document, and where the item's values differ, so must the document's.  Only a
copy that is close word for word, values included, may have one that disagrees.

Items of up to eight words say too little for that.  They are matched word for
word.  Everything is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimkit.llm.shared import run_folder, written

WINDOW = 5
SHORT = 8
# Units that may follow a number.
UNITS = ("km|kilometers?|kilometres?|meters?|metres?|cm|mm|m|miles?|feet|foot|ft|inch(?:es)?|yards?|"
         "kg|kilograms?|grams?|mg|g|pounds?|lbs?|ounces?|oz|tons?|litres?|liters?|ml|l|gallons?|"
         "seconds?|minutes?|hours?|days?|weeks?|months?|years?|dollars?|cents?|euros?|rand|percent|degrees?")
# A slot is written as its type and value between two control characters.
SLOT, END = "\x01", "\x02"
NUMBER = r"(?<![\p{L}\p{N}])\p{N}++(?:[.,]\p{N}++)*+(?!\p{L})"
NAME = r"(?<=[\p{Ll}\p{N},;] )\p{Lu}\p{L}++"
TOKEN = rf"{SLOT}[^{END}]*{END}|[\p{{L}}\p{{N}}]+"


def tokens(text: Column) -> Column:
    """Lower-cased words and slots of a text, a slot with its type and value.
    Punctuation separates words and is dropped."""
    text = F.regexp_replace(text, rf"(?i)(?<=\p{{N}})[ -]?({UNITS})(?![\p{{L}}\p{{N}}])", f" {SLOT}u$1{END}")
    text = F.regexp_replace(text, f"({NUMBER})", f"{SLOT}n$1{END}")
    text = F.regexp_replace(text, f"({NAME})", f"{SLOT}a$1{END}")
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN), F.lit(0))


def plain_words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def template(word: Column) -> Column:
    """A slot without its value; other words as they are."""
    return F.when(word.startswith(SLOT), F.left(word, F.lit(2))).otherwise(word)


def windows(words: Column) -> Column:
    """(start, window) for every WINDOW words: a hash of their templates.  A
    window of nothing but slots, as in a table of numbers, keeps its values, or
    all such tables would look alike."""
    starts = F.sequence(F.lit(0), F.array_size(words) - WINDOW)

    def window(i: Column) -> Column:
        part = F.slice(words, i + 1, WINDOW)
        says_something = F.exists(part, lambda w: ~w.startswith(SLOT))
        return F.struct(i.alias("start"), F.when(says_something, F.xxhash64(F.transform(part, template))).otherwise(F.xxhash64(part)).alias("window"))

    return F.when(F.array_size(words) >= WINDOW, F.transform(starts, window))


def letters(words: Column) -> Column:
    """A text with one letter per word, the same for equal words, so that the
    edit distance of two such texts counts words.  Two different words share
    one of 27,648 letters by chance alone."""
    codes = F.transform(words, lambda w: F.hex(F.lit(0x3400) + F.pmod(F.xxhash64(w), F.lit(0x6C00))))
    return F.decode(F.unhex(F.array_join(codes, "")), "UTF-16BE")


def first_places(values: Column) -> Column:
    """For each value, the place where it came first.  Two lists with equal
    places map one to one onto each other."""
    return F.transform(values, lambda v: F.array_position(values, v))


def index_items(benchmark: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """The benchmark's longer items, and every window of their templates.

    Items that differ only in the values of their slots are one: any document
    that leaks one of them leaks all.  They go by the smallest item_id."""
    words = (benchmark.filter(F.array_size(plain_words(F.col("text"))) > SHORT).select("item_id", tokens(F.col("text")).alias("words"))
             .withColumn("template", F.transform("words", template)))
    slots = F.filter("words", lambda w: w.startswith(SLOT))
    items = written(words.groupBy("template", first_places(slots).alias("places"))
                    .agg(F.min(F.struct("item_id", "words")).alias("of"))
                    .select(F.xxhash64("template", "places").alias("item"), "of.item_id", "of.words"),
                    f"{folder}/items")
    parts = items.select("item", F.array_size("words").alias("length"), F.explode(windows(F.col("words"))).alias("w"))
    return items, written(parts.select("item", "length", F.col("w.start").alias("item_start"), "w.window"), f"{folder}/index")


def copies_of_items(rows: DataFrame, index: DataFrame) -> DataFrame:
    """Per document, the places that may hold an item: `offsets` are the places
    where the item would start, going by the windows that they share."""
    looked_up = (rows.select("doc_id", "text_key", tokens(F.col("text")).alias("words"))
                 .select("doc_id", "text_key", F.explode(windows(F.col("words"))).alias("w"))
                 .select("doc_id", "text_key", "w.start", "w.window"))
    hits = looked_up.join(index, "window").withColumn("offset", F.col("start") - F.col("item_start"))
    one = Window.partitionBy("doc_id", "text_key", "item").orderBy("offset")
    # Edits move the offset a little; the next copy is a whole item away.
    apart = F.coalesce(F.col("offset") - F.lag("offset").over(one) > F.col("length") / 4, F.lit(False))
    return (hits.withColumn("apart", apart.cast("int")).withColumn("copy", F.sum("apart").over(one))
            .groupBy("doc_id", "text_key", "item", "length", "copy").agg(F.collect_set("offset").alias("offsets")))


def least_edits(passage: str, words: str) -> Column:
    """Fewest edits that turn a stretch of the passage into the item, with the
    stretch's start; stretches begin near the `offsets`."""
    def distance(start: Column, longer: Column) -> Column:
        stretch = F.substring(passage, start + 1, F.length(words) + longer)
        return F.struct(F.levenshtein(stretch, words).alias("edits"), start.alias("start"))

    shifts = F.array(*map(F.lit, (-1, 0, 1)))
    starts = F.array_distinct(F.flatten(F.transform("offsets", lambda o: F.transform(shifts, lambda by: F.greatest(o + by, F.lit(0))))))
    return F.array_min(F.flatten(F.transform(starts, lambda start: F.transform(shifts, lambda longer: distance(start, longer)))))


def find_edited(rows: DataFrame, benchmark: DataFrame, similarity: float, folder: str) -> DataFrame:
    """Copies of the longer items: doc_id, text_key, item_id, start, similarity."""
    items, index = index_items(benchmark, folder)
    place = F.struct("item", "length", "offsets")
    places = written(copies_of_items(rows, index).groupBy("doc_id", "text_key").agg(F.collect_list(place).alias("places")), f"{folder}/places")

    same = rows.doc_id.eqNullSafe(places.doc_id) & (rows.text_key == places.text_key)
    held = rows.join(places, same).select(rows.doc_id, rows.text_key, "places", tokens(F.col("text")).alias("all"))
    # Each copy takes its stretch of the text along, with a word more on either side.
    first = F.greatest(F.array_min("p.offsets") - 1, F.lit(0))
    passages = (held.select("doc_id", "text_key", "all", F.explode("places").alias("p"))
                .select("doc_id", "text_key", "p.item", first.alias("first"), F.transform("p.offsets", lambda o: o - first).alias("offsets"),
                        F.slice("all", first + 1, F.array_max("p.offsets") - first + F.col("p.length") + 2).alias("found")).join(items, "item"))

    # The slots as (item's value, document's value), where the words on both
    # sides agree: edits shift the others.
    def agree(i: Column, offset: Column) -> Column:
        asked, given = F.get("words", i), F.get("found", i + offset)
        return asked.isNull() | F.coalesce(template(asked) == template(given), F.lit(False))

    places_in_item = F.sequence(F.lit(0), F.array_size("words") - 1)
    slots = F.array_distinct(F.flatten(F.transform("offsets", lambda o: F.transform(
        F.filter(places_in_item, lambda i: F.get("words", i).startswith(SLOT) & agree(i - 1, o) & agree(i, o) & agree(i + 1, o)),
        lambda i: F.struct(F.get("words", i).alias("asked"), F.get("found", i + o).alias("given"))))))
    one_to_one = first_places(F.col("slots.asked")) == first_places(F.col("slots.given"))
    coded = written(passages.withColumn("slots", slots).select(
        "doc_id", "text_key", "item_id", "first", "offsets", "words", "slots", *[letters(F.transform(words, form)).alias(f"{words}_{name}") for words in ("words", "found")
               for name, form in (("template", template), ("values", lambda w: w))]), f"{folder}/passages")
    edits = {name: least_edits(f"found_{name}", f"words_{name}") for name in ("template", "values")}
    close = {name: 1 - F.col(f"{name}.edits") / F.array_size("words") for name in edits}
    return (coded.select("*", *[edit.alias(name) for name, edit in edits.items()])
            .filter((close["template"] >= similarity) & (one_to_one | (close["values"] >= similarity)))
            .select("doc_id", "text_key", "item_id", (F.col("first") + F.col("template.start")).alias("start"), close["template"].alias("similarity")))


def find_short(rows: DataFrame, benchmark: DataFrame, folder: str) -> DataFrame:
    """Word-for-word copies of the items of up to SHORT words."""
    words = plain_words(F.col("text"))
    items = written(benchmark.select("item_id", words.alias("words")).filter(F.array_size("words").between(1, SHORT))
                    .groupBy(F.array_join("words", " ").alias("passage"), F.array_size("words").alias("length"))
                    .agg(F.min("item_id").alias("item_id")), f"{folder}/short")
    lengths = [r.length for r in items.select("length").distinct().collect()]

    def passages(length: int) -> Column:
        starts = F.sequence(F.lit(0), F.array_size("all") - length)
        found = F.transform(starts, lambda i: F.struct(i.alias("start"), F.array_join(F.slice("all", i + 1, length), " ").alias("passage")))
        return F.when(F.array_size("all") >= length, found).otherwise(F.array().cast("array<struct<start:int,passage:string>>"))

    found = F.concat(*map(passages, lengths)) if lengths else F.array().cast("array<struct<start:int,passage:string>>")
    texts = rows if lengths else rows.limit(0)
    return (texts.select("doc_id", "text_key", words.alias("all")).select("doc_id", "text_key", F.inline(found)).join(items, "passage")
            .select("doc_id", "text_key", "item_id", "start", F.lit(1.0).alias("similarity")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Which documents hold which benchmark items.

    Returns one row per document and item: doc_id, text_key (a hash of the
    document's text), item_id, start (the first place, in words and slots),
    copies, and similarity: one less the share of the item's template that must
    be edited to find it in the document, for the best copy.  Copies of at
    least `similarity` with consistent slots are returned.  NULL and empty
    texts hold nothing, and repeated rows count once."""
    folder = run_folder(docs.sparkSession, "benchmark")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    found = find_edited(rows, benchmark, similarity, folder).unionByName(find_short(rows, benchmark, folder))
    return (found.groupBy("doc_id", "text_key", "item_id")
            .agg(F.min("start").alias("start"), F.count_distinct("start").alias("copies"), F.max("similarity").alias("similarity")))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """`docs` without the rows whose text holds a benchmark item."""
    leaks = written(find_leaks(docs, benchmark, similarity).select("text_key").distinct(),
                    f"{run_folder(docs.sparkSession, 'benchmark-drop')}/leaking")
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc"), F.xxhash64("text").alias("text_key"))
    return rows.join(leaks, "text_key", "left_anti").select("doc.*")
