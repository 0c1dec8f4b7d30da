"""Cross-site boilerplate removal by how many distinct sites carry a line.

Menus, licence notes and cookie banners repeat on many sites; a line that
merely repeats inside one site does not.  Every line's sites are counted with
a HyperLogLog sketch, whose partial sketches merge by aggregation, so a line
that a third of all rows carry costs no more than any other.  A sketch is an
estimate: lines near the threshold are counted exactly before anything is
removed.

One copy of each removed line stays, in the document with the smallest id,
so that text which spread over many sites is still in the corpus once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimkit.llm.shared import run_folder, written

SKETCH_BITS = 12
# Four standard errors of a sketch with 2**SKETCH_BITS registers.
SKETCH_ERROR = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def text_lines(docs: DataFrame, site: str) -> DataFrame:
    """Lines that hold more than white space: doc_id, text_key, pos, line (a
    hash of the line without outer white space) and site.  Documents are
    known by doc_id and text_key, a hash of their text, so repeated rows count
    as one."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("text_key"),
                        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
                        F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    bare = F.btrim("line", F.lit(" \t\r\x0b\x0c"))
    return (lines.withColumn("line", bare).filter("line != ''")
            .select("doc_id", "text_key", "pos", F.xxhash64("line").alias("line"), "site"))


def widespread_lines(lines: DataFrame, min_sites: int, folder: str) -> DataFrame:
    """(line, first) of the lines on at least `min_sites` sites; `first` is the
    place of the copy that stays."""
    near = max(1.0, SKETCH_ERROR * min_sites)
    sites = F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS)))
    spread = written(lines.groupBy("line")
                     .agg(sites.alias("sites"), F.min(F.struct("doc_id", "text_key", "pos")).alias("first"))
                     .filter(F.col("sites") >= min_sites - near), f"{folder}/spread")
    unsure = spread.filter(F.col("sites") <= min_sites + near)
    exact = (lines.join(unsure, "line", "left_semi").groupBy("line", "site").agg(F.lit(1).alias("one"))
             .groupBy("line").agg(F.count("one").alias("exact")).filter(F.col("exact") >= min_sites))
    sure = spread.filter(F.col("sites") > min_sites + near)
    return written(sure.unionByName(unsure.join(exact, "line", "left_semi")).select("line", "first"),
                   f"{folder}/boilerplate")


def remove_boilerplate(docs: DataFrame, min_sites: int = 10, site: str = "source") -> DataFrame:
    """`docs` without the lines that at least `min_sites` distinct sites carry,
    and with two more columns: n_lines before, and n_removed.

    Every row stays, with empty text if all its lines went.  Lines compare
    without outer white space; blank lines are never removed.  A NULL site
    counts as one site, a NULL text stays NULL with no lines, and repeated
    rows lose the same lines.  Columns named n_lines and n_removed are
    replaced."""
    folder = run_folder(docs.sparkSession, "lines")
    lines = written(text_lines(docs, site), f"{folder}/lines")
    spread = widespread_lines(lines, min_sites, folder)
    gone = written(lines.join(spread, "line")
                   .filter(F.struct("doc_id", "text_key", "pos") != F.col("first"))
                   .groupBy("doc_id", "text_key").agg(F.collect_set("pos").alias("gone")), f"{folder}/gone")
    rest = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    rows = docs.select(F.struct(*rest).alias("doc"), F.xxhash64("text").alias("text_key"))
    same = rows.doc.doc_id.eqNullSafe(gone.doc_id) & (rows.text_key == gone.text_key)
    split = F.split("doc.text", "\n")
    joined = (rows.join(gone, same, "left")
              .select("doc", "gone", split.alias("lines"))
              .withColumn("stay", F.array_except(F.sequence(F.lit(0), F.array_size("lines") - 1), "gone")))
    text = F.when(F.col("gone").isNull(), F.col("doc.text")).otherwise(
        F.array_join(F.transform("stay", lambda i: F.get("lines", i)), "\n"))
    columns = [text.alias(c) if c.lower() == "text" else F.col(f"doc.`{c}`")
               for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    return joined.select(*columns, F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
                         F.coalesce(F.array_size("gone"), F.lit(0)).alias("n_removed"))
