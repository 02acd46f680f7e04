"""Removal of passages that repeat across documents, found by windows of three lines.

Long lines are first cut into shorter ones at the ends of sentences, so that a window is a short
passage also where whole paragraphs stand in one line. Whether a line is cut at a place depends only
on the characters just before it; copies of a passage are so cut alike wherever they stand.

Every run of three consecutive lines with a word in it is hashed; a text of fewer lines is one window
as a whole. A window that occurs more than once in the whole collection stays where it occurs first, by
doc_id and position; the lines that later occurrences cover are removed. Overlapping windows merge, so a repeated passage of any length goes whole.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlake.llm.common import whole_text, written

WINDOW = 3
#: Before a line break, and before a blank after a sentence of 20 characters or more.
LINE_START = r"(?=[\n ])(?:(?=\n)|(?<=[.!?])(?<=[^.!?\n]{20}[.!?]{1,3}))"
BLANKS = " \t\n\v\f\r"
OWN = ["_text_hash", "_covered", "_lines", "_from", "_to"]


def _lines() -> Column:
    """The lines, each after the line break or blank that parts it from the one before."""
    return F.split(F.concat(F.lit("\n"), whole_text()), LINE_START, -1)


def _unparted(line: Column) -> Column:
    return line.substr(F.lit(2), F.length(line))


def _window_hashes(lines: Column) -> Column:
    """Two 64-bit hashes of each window, so that different lines never meet by chance; null if all lines are blank."""
    def hashed(start: Column) -> Column:
        window = [F.get(lines, start + i) for i in range(WINDOW)]
        worded = reduce(or_, (F.coalesce(F.btrim(line, F.lit(BLANKS)) != "", F.lit(False)) for line in window))
        return F.when(worded, F.struct(F.xxhash64(*window).alias("h1"), F.xxhash64(F.lit(1), *reversed(window)).alias("h2")))

    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(lines) - F.lit(WINDOW), F.lit(0))), hashed)


def later_windows(documents: DataFrame) -> DataFrame:
    """(doc_id, _text_hash, position) of every window that also occurs earlier."""
    windows = written(
        documents.select("doc_id", F.xxhash64(whole_text()).alias("_text_hash"), F.transform(_lines(), _unparted).alias("lines"))
        .select("doc_id", "_text_hash", F.posexplode(_window_hashes(F.col("lines"))).alias("position", "window")).filter("window is not null")
        .select("doc_id", "_text_hash", "position", "window.*"))
    place = F.struct("doc_id", "_text_hash", "position")
    repeated = (windows.groupBy("h1", "h2").agg(F.count("*").alias("times"), F.min(place).alias("first"))
                .filter("times > 1").drop("times"))
    return windows.join(repeated, ["h1", "h2"]).filter(place != F.col("first")).select(
        "doc_id", "_text_hash", "position")


def remove_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents without later copies of repeated three-line passages.

    Returns every row and column, with ``text`` cleaned and two columns added (or replaced, if the
    input has them): n_lines, the lines the text had once long ones were cut, and removed_lines. What
    stays keeps its line breaks and blanks. Texts of fewer than three lines go only if the whole text
    occurs earlier as such. Blank lines go only with lines that have words. A null text stays null and has one (empty) line. Rows that repeat both
    doc_id and text are one document and are treated alike; null doc_ids come first in the order.
    """
    starts = F.col("_covered")
    covered = later_windows(documents).groupBy("doc_id", "_text_hash").agg(
        F.sort_array(F.collect_set("position")).alias("_covered")).select(
        F.col("doc_id").alias("_doc_id"), F.col("_text_hash").alias("_covered_hash"),
        # A covered run starts where no earlier window reaches, and ends where none goes on.
        F.filter(starts, lambda p, i: (i == 0) | (p > F.get(starts, i - 1) + WINDOW)).alias("_from"),
        F.transform(F.filter(starts, lambda p, i: (i == F.size(starts) - 1) | (F.get(starts, i + 1) > p + WINDOW)),
                    lambda p: p + WINDOW).alias("_to"))
    joined = documents.withColumn("_text_hash", F.xxhash64(whole_text())).join(
        covered, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("_text_hash") == F.col("_covered_hash")), "left")

    def between(start: Column, end: Column) -> Column:
        return F.slice("_lines", start + 1, F.greatest(end - start, F.lit(0)))

    def kept(i: Column) -> Column:
        """What stays before removed run ``i``, after a line break if the run before had one."""
        lines = between(F.when(i == 0, 0).otherwise(F.get("_to", i - 1)), F.coalesce(F.get("_from", i), F.size("_lines")))
        joined, gone = F.array_join(lines, ""), between(F.get("_from", i - 1), F.get("_to", i - 1))
        broken = (i > 0) & (F.size(lines) > 0) & F.exists(gone, lambda line: line.startswith("\n"))
        return F.when(broken, F.concat(F.lit("\n"), _unparted(joined))).otherwise(joined)

    cleaned = _unparted(F.array_join(F.transform(F.sequence(F.lit(0), F.size("_from")), kept), ""))
    removed = F.aggregate(F.zip_with("_from", "_to", lambda a, b: F.least(b, F.size("_lines")) - a), F.lit(0), lambda x, y: x + y)
    changed = F.col("_from").isNotNull()
    return (joined.withColumn("_lines", _lines())
            .withColumn("text", F.when(changed, cleaned).otherwise(F.col("text")))
            .withColumn("n_lines", F.size("_lines"))
            .withColumn("removed_lines", F.when(changed, removed).otherwise(0))
            .drop("_doc_id", "_covered_hash", *OWN))
