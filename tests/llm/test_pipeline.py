import random
import string

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_what_they_reject(spark, tmp_path):
    # Made-up corpus: two languages, a menu line on twelve sites, near copies, a leaked question and a text without letters.
    words = ["bako riti lalu tuko".split(), "ßoñe guda migu ñeri".split()]
    question = " ".join(f"q{w}uest" for w in "abcdefghijklmnopqrst")
    rows = []
    for i in range(24):
        own = " ".join(words[i % 2][(i * j + j * j) % 4] * (1 + (i + j) % 3) for j in range(60))
        rows.append((i, f"{own}\nHome menu", ["aa", "bb"][i % 2], f"s{i % 12}", 0))
    rows += [(100, rows[5][1], "bb", "s1", 0), (101, f"bako {question} {rows[6][1]}", "aa", "s1", 0), (102, "123 !!", None, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, kept = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.dtypes == docs.dtypes
        out.write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append({r.doc_id: r for r in docs.collect()})
    language, lines, near, benchmark = kept
    assert set(language) == {*range(24), 100, 101}
    assert set(lines) == set(language)
    assert [i for i, r in lines.items() if "menu" in r.text] == [0]
    assert all(r.n_chars == len(r.text) for r in lines.values())
    assert 5 in near and 100 not in near
    assert set(near) - set(benchmark) == {101}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").collect()} == set(benchmark)


def test_stages_run_on_an_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_labelled_gibberish_goes_and_short_texts_stay(spark, tmp_path):
    # Made-up texts: one language of a few syllables, and random letters that claim to be in it.
    rng = random.Random(4)

    def words(parts, n, length):
        return " ".join("".join(rng.choices(parts, k=length)) for _ in range(n))

    rows = [(i, words(["ba", "ko", "ri", "tu", "la"], 3 if i % 4 == 0 else 60, 3), "aa") for i in range(80)]
    gibberish = words(string.ascii_lowercase, 200, 7)
    rows += [(100, gibberish, "aa"), (101, gibberish, "aa"), (80, "A.", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, str(tmp_path)).collect()} == set(range(81))


def test_stages_keep_the_columns_of_their_input(spark, tmp_path):
    """Made-up rows: columns named as the operators' own, NULL ids and texts,
    repeated rows and a very long text."""
    menu, text = "\nHome menu", " ".join(["bako riti lalu tuko", "riti tuko bako", "lalu bako riti"] * 5)
    rows = [(i, f"{text} {'bako ' * (i % 5)}{menu}", "aa", f"s{i}", 7.5, "mine", i, i, -i) for i in range(14)]
    rows += [rows[3], (None, text + menu, "aa", "s1", 7.5, "mine", 0, 0, 0), (50, None, None, None, None, None, None, None, None),
             (51, "bako riti " * 200_000, "aa", "s2", 7.5, "mine", 51, 51, -51)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score double, lang_pred string, "
                                       "n_lines long, n_removed long, row long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    own = ["doc_id", "score", "lang_pred", "n_lines", "n_removed", "row"]
    for stage, gone in ((corpus_pipeline.known_language, {50}), (corpus_pipeline.without_boilerplate, set())):
        out = stage(spark, docs, str(tmp_path))
        assert out.dtypes == docs.dtypes
        assert sorted(map(str, out.select(own).collect())) == sorted(str(r) for r in docs.select(own).collect() if r.doc_id not in gone)
    assert out.filter("text like '%menu'").count() == 1
