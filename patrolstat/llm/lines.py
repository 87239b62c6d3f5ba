"""Remove line passages that occurred before: repeated windows of three consecutive lines.

Every window of three lines gets a hash. The first place of each repeated window is found by one
aggregation, and every later place is removed; windows overlap, so the covered lines of a document
are merged into spans before they are cut out. Everything is built-in functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patrolstat.sources.tables import read_table

LINES = 3


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it occurs there."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _window_hashes(lines: Column) -> Column:
    """Hash of each window by its first line; null for windows of blank lines alone."""
    starts = F.when(F.size(lines) >= LINES, F.sequence(F.lit(1), F.size(lines) - (LINES - 1))).otherwise(F.array().cast("array<int>"))

    def window(start: Column) -> Column:
        text = F.array_join(F.slice(lines, start, LINES), "\n")
        return F.when(F.trim(text, F.lit(" \t\r\n")) != "", F.xxhash64(text, F.length(text)))

    return F.transform(starts, window)


def _without(lines: Column, covered: Column) -> Column:
    """``lines`` less the windows that start at the sorted places ``covered`` (from 0)."""
    last = F.size(covered) - 1
    begins = F.filter(covered, lambda s, i: (i == 0) | (s - F.get(covered, i - 1) > LINES))
    ends = F.filter(covered, lambda s, i: (i == last) | (F.get(covered, i + 1) - s > LINES))
    kept_from = F.concat(F.array(F.lit(0)), F.transform(ends, lambda s: s + LINES))
    kept_to = F.concat(begins, F.array(F.size(lines)))
    spans = F.zip_with(kept_from, kept_to, lambda a, b: F.slice(lines, a + 1, b - a))
    return F.flatten(spans)


def remove_repeated_lines(docs: DataFrame, counts: bool = False) -> DataFrame:
    """``docs`` with the lines removed from ``text`` that lie in a repeated window.

    A window is repeated if the same three lines start earlier: in a smaller ``doc_id`` (null is
    smallest), or higher up in the same document. Lines end with a line feed and are compared
    exactly; windows are judged on the input. Texts of fewer than three lines and windows of blank
    lines stay. A null text stays null. Rows that share ``doc_id`` and text are one document, of
    which every row is treated alike. Other columns are unchanged; ``counts`` returns ``doc_id``,
    ``text``, ``n_lines`` and ``n_removed`` instead.
    """
    own = [f"column {i}" for i in range(len(docs.columns))]
    doc_id, text = (own[docs.columns.index(c)] for c in ("doc_id", "text"))
    keyed = docs.toDF(*own).withColumn("key", F.xxhash64(doc_id, text))
    lines = F.split(text, "\n", -1)
    windows = keyed.select(F.col(doc_id).alias("doc"), "key", F.posexplode(_once(lines, _window_hashes)).alias("start", "window"))
    place = F.struct("doc", "key", "start")
    windows = windows.where("window IS NOT NULL")
    first = windows.groupBy("window").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first < last")
    later = windows.join(first.select("window", "first"), "window").where(place > F.col("first"))
    covered = later.groupBy("key").agg(F.sort_array(F.collect_set("start")).alias("covered"))
    found = keyed.join(covered, "key", "left")
    kept = _once(lines, lambda all_lines: F.array_join(_without(all_lines, F.col("covered")), "\n"))
    new_text = F.when(F.col("covered").isNull(), F.col(text)).otherwise(kept)
    if counts:
        n_lines = F.length(text) - F.length(F.translate(text, "\n", "")) + 1
        covers = F.transform("covered", lambda s, i: F.least(F.lit(LINES), F.coalesce(F.get("covered", i + 1) - s, F.lit(LINES))))
        n_removed = F.aggregate(covers, F.lit(0), lambda a, b: a + b)
        zero = lambda n: F.coalesce(n, F.lit(0)).cast("long")
        return found.select(F.col(doc_id).alias("doc_id"), new_text.alias("text"), zero(n_lines).alias("n_lines"), zero(n_removed).alias("n_removed"))
    return found.withColumn(text, new_text).select(*own).toDF(*docs.columns)


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` after removal of repeated lines, with the number of lines before and removed."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"), counts=True)
