from collections import defaultdict

from claimkit.llm.lines import remove_boilerplate


def plain(rows, min_sites):
    """Brute force over (doc_id, text, source) rows with distinct ids."""
    sites, first = defaultdict(set), {}
    for doc, text, source in sorted(rows):
        for pos, line in enumerate((text or "").split("\n")):
            if line.strip():
                sites[line.strip()].add(source or "")
                first.setdefault(line.strip(), (doc, pos))
    out = {}
    for doc, text, source in rows:
        lines = (text or "").split("\n")
        stay = [x for pos, x in enumerate(lines)
                if not x.strip() or len(sites[x.strip()]) < min_sites or first[x.strip()] == (doc, pos)]
        out[doc] = text and "\n".join(stay)
    return out


def test_lines_go_exactly_at_the_threshold(spark):
    rows = [(100 * n + i, f"own {n} {i}\n\non {n} sites\n  on {n} sites \t\nend", f"s{i % n}")
            for n in range(1, 30) for i in range(n + 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for least in (3, 12):
        got = {r.doc_id: r.text for r in remove_boilerplate(docs, least).collect()}
        assert got == plain(rows, least)


def test_odd_rows(spark):
    menu = "Home | About"
    rows = [(i, menu, f"s{i}", "x", 7) for i in range(5)]
    rows += [(9, None, "s1", None, 1), (9, f"{menu}\nnews", None, "y", 1), (9, f"{menu}\nnews", None, "y", 1),
             (None, f"kept\r\n{menu}", "s2", "z", 1), (10, "", "s3", "e", 1), (11, f"{menu}\n" * 20_000 + "end", "s4", "l", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, gone string, n_lines int")
    out = remove_boilerplate(docs, 5)
    assert out.columns == ["doc_id", "text", "source", "gone", "n_lines", "n_removed"]
    got = sorted(((r.doc_id, r.text, r.gone, r.n_lines, r.n_removed) for r in out.collect()), key=str)
    # The copy without an id sorts first and keeps the line.
    assert got == sorted([*((i, "", "x", 1, 1) for i in range(5)), (9, None, None, 0, 0), (9, "news", "y", 2, 1),
                          (9, "news", "y", 2, 1), (None, f"kept\r\n{menu}", "z", 2, 0), (10, "", "e", 1, 0),
                          (11, "\nend"[1:], "l", 20_001, 20_000)], key=str)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert remove_boilerplate(docs).count() == 0
