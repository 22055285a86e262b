"""Removal of runs of lines that occurred earlier in the corpus.

A stretch is a run of whole lines that starts at some line and goes on, or ends at some line and goes
back, until it has at least ``least_words`` words. Every line of a longer run lies in a stretch within
that run, so equal runs are covered to both ends by equal stretches. The line with the smallest hash in
a stretch is its fingerprint. Stretches whose fingerprint occurs at one place only are set aside; the
others are compared as a whole. Of equal stretches the first one in the corpus stays, and the lines of
all later ones are removed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from stocklens.session import materialize


def repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """(row_key, removed): the sorted numbers of the lines to remove, for each text that has any."""
    lines = docs.select("doc_id", _row_key(), F.posexplode(F.split("text", "\n")).alias("line", "written"))
    bare = F.btrim("written", F.lit(" \t\r\f\x0b"))
    lines = lines.select(
        "doc_id",
        "row_key",
        "line",
        F.xxhash64(bare).alias("hash"),
        F.regexp_count("written", F.lit(r"\S+")).alias("words"),
    ).where("words > 0")
    lines = lines.dropDuplicates(["row_key", "line"])  # of rows equal in doc_id and text
    in_order = Window.partitionBy("row_key").orderBy("line")
    ends = F.sum("words").over(in_order.rowsBetween(Window.unboundedPreceding, 0))
    ahead = Window.partitionBy("row_key").orderBy("start").rangeBetween(0, least_words - 1)
    back = Window.partitionBy("row_key").orderBy("end").rangeBetween(1 - least_words, 0)
    placed = lines.withColumn("end", ends).withColumn("start", F.col("end") - F.col("words"))
    onward = F.when(F.max("end").over(ahead) - F.col("start") >= least_words, _lines_in(ahead))
    # A stretch that needs its last line to be long enough is already among those that go on.
    backward = F.when(F.col("start") - F.min("start").over(back) >= least_words, _lines_in(back))
    stretches = (
        placed.select("doc_id", "row_key", onward.alias("onward"), backward.alias("backward"))
        .select("doc_id", "row_key", F.explode(F.array_compact(F.array("onward", "backward"))).alias("in"))
        .select("doc_id", "row_key", "in.*")
    )
    stretches = materialize(
        stretches.select(
            "doc_id",
            "row_key",
            F.array_min("numbers").alias("line"),
            F.array_max("numbers").alias("last"),
            F.element_at("numbers", F.array_position("hashes", F.array_min("hashes")).cast("int")).alias("place"),
            F.array_min("hashes").alias("fingerprint"),
            F.xxhash64("hashes").alias("stretch"),
        )
    )
    place = F.xxhash64("row_key", "place")
    common = stretches.groupBy("fingerprint").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a < b")
    candidates = stretches.join(common.select("fingerprint"), "fingerprint", "left_semi")
    position = F.struct("doc_id", "row_key", "line")
    first = candidates.groupBy("stretch").agg(F.min(position).alias("first"), F.max(position).alias("end"))
    later = candidates.join(first.where("first < end"), "stretch").where(position > F.col("first"))
    removed = later.select("row_key", F.explode(F.sequence("line", "last")).alias("line"))
    return removed.groupBy("row_key").agg(F.array_sort(F.collect_set("line")).alias("removed"))


def _lines_in(window):
    return F.struct(F.collect_list("hash").over(window).alias("hashes"), F.collect_list("line").over(window).alias("numbers"))


def _row_key():
    return F.xxhash64("doc_id", "text").alias("row_key")


def without_repeated_lines(docs: DataFrame, least_words: int = 50) -> DataFrame:
    """``docs`` with repeated runs removed from ``text``; adds n_lines and n_removed.

    Columns of these names are replaced. The order of the corpus is that of doc_id (null first), then of lines. Lines are compared without
    the white space around them. Runs of fewer than ``least_words`` words stay, as do null and empty
    texts. Rows equal in doc_id and text count as one document.
    """
    removed = repeated_lines(docs, least_words)
    rows = docs.select(F.struct("*").alias("row"), _row_key()).join(removed, "row_key", "left")
    rows = rows.withColumn("lines", F.split("row.text", "\n"))
    # Whole slices between removed lines are kept, so the work is linear in the number of lines.
    slices = F.transform(
        F.arrays_zip(
            F.concat(F.array(F.lit(-1)), "removed").alias("after"),
            F.concat("removed", F.array(F.size("lines"))).alias("before"),
        ),
        lambda gap: F.slice("lines", gap["after"] + 2, gap["before"] - gap["after"] - 1),
    )
    found = {
        "text": F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(F.flatten(slices), "\n")),
        "n_lines": F.when(F.col("lines").isNull(), 0).otherwise(F.size("lines")).cast("long"),
        "n_removed": F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")).cast("long"),
    }
    others = [F.col(f"row.`{c}`") for c in docs.columns if c not in found]
    return rows.select(*others, *(column.alias(name) for name, column in found.items()))
