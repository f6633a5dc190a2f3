"""Removal of boilerplate: lines that spread over many sites.

What matters is on how many distinct sites a line occurs, not how often: a refrain
repeated within one site is content, a licence notice on twenty sites is not.
A HyperLogLog sketch of the sites is kept for each line hash; sketches merge, so
partial ones are built before the shuffle and a line that a third of all documents
carry costs one sketch for each task. The sketch settles lines far from the
threshold. Those near it get an exact distinct count.

All steps are DataFrame and SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientele.llm.tables import stored

#: Distinct sites from which on a line is boilerplate.
SITES = 10
#: From this length on a line counts as more than a word even without blanks, as some scripts have none.
LONG_WORD = 20
#: A sketch has 2 ** SKETCH_BITS registers; its relative error is about 1.04 / sqrt of that.
SKETCH_BITS = 10
#: Relative distance from the threshold (over three errors) within which sites are counted exactly.
NEAR = 0.1


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _occurrences(documents: DataFrame) -> DataFrame:
    """Document, position, hash and site of every line but single words, which recur in any prose."""
    lines = documents.select(
        "doc_id", F.xxhash64("text").alias("text_key"), F.coalesce("source", F.lit("")).alias("site"),
        F.posexplode(_lines(F.col("text"))).alias("position", "line"),
    )
    line = F.trim("line")
    several = (F.length(line) >= LONG_WORD) | line.rlike(r"[\p{L}\p{N}].*\s.*[\p{L}\p{N}]")
    return lines.where(several).select("doc_id", "text_key", "position", "site", F.xxhash64(line).alias("hash"))


def spread_lines(occurrences: DataFrame, sites: int = SITES) -> DataFrame:
    """``hash`` of the lines on at least ``sites`` distinct sites, with their first document and position."""
    sketched = stored(
        occurrences.groupBy("hash").agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(SKETCH_BITS))).alias("about"),
            F.min(F.struct("doc_id", "position")).alias("first"),
        ).where(F.col("about") >= (1 - NEAR) * sites),
        "line-sites",
    )
    near = sketched.where(F.col("about") <= (1 + NEAR) * sites)
    exact = (
        occurrences.join(near.select("hash"), "hash").groupBy("hash").agg(F.count_distinct("site").alias("n_sites"))
        .where(F.col("n_sites") >= sites).select("hash")
    )
    return sketched.where(F.col("about") > (1 + NEAR) * sites).unionByName(near.join(exact, "hash")).select("hash", "first")


def without_boilerplate(documents: DataFrame, sites: int = SITES, keep: list[str] | None = None) -> DataFrame:
    """Per document: ``doc_id``, ``text`` without boilerplate lines, ``n_lines`` before and ``n_removed``.

    ``documents`` has ``doc_id``, ``text`` and ``source`` (the site; null is a site of
    its own). Lines are compared without surrounding blanks; a single word
    of less than ``LONG_WORD`` characters is never boilerplate. The first occurrence of
    a boilerplate line, by ``doc_id`` and position, stays, so no text is lost from the
    corpus: of an article copied to many sites one copy stays whole. A document may
    become empty but is never dropped. A null text stays null and has no lines.
    Columns of ``documents`` that ``keep`` names are returned as well.
    """
    occurrences = stored(_occurrences(documents), "lines")
    removed = (
        occurrences.join(spread_lines(occurrences, sites), "hash")
        .where(~F.struct("doc_id", "position").eqNullSafe(F.col("first")))
        .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set("position")).alias("removed"))
    )
    keep = keep or []
    lines = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text", *keep).join(removed, ["doc_id", "text_key"], "left")
    lines = lines.withColumn("lines", _lines(F.col("text")))
    # The runs of lines between removed ones, put together again.
    kept = F.expr("""flatten(transform(sequence(0, size(removed)), k -> slice(lines,
        IF(k = 0, 0, removed[k - 1] + 1) + 1,
        IF(k = size(removed), size(lines), removed[k]) - IF(k = 0, 0, removed[k - 1] + 1))))""")
    return lines.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("long").alias("n_lines"),
        F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long").alias("n_removed"),
        *keep,
    )
