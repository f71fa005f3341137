"""Line dedup by overlapping windows of three consecutive lines.

Each window is hashed; a window that occurs more than once anywhere keeps its
first occurrence, and later ones are removed.  Removed windows of a document
overlap, so their covered lines are merged before the text is cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import by_document, let, saved, text_key, with_text
from quarry.sources.tables import table

WINDOW = 3


def _lines(text):
    """Numbered lines that hold more than white space, as structs (line, at)."""
    numbered = F.transform(F.split(text, "\n", -1), lambda line, i: F.struct(F.btrim(line).alias("line"), i.alias("at")))
    return F.filter(numbered, lambda x: x["line"].rlike(r"\S"))


def line_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per window: the document's ``doc_id`` and ``key``, the line numbers ``at``, and the digest (``w1``, ``w2``).

    The two hashes together have 128 bits, so that different windows do not meet
    even among trillions.
    """
    def windows(lines):
        def one(i):
            part = F.slice(lines, i, window)
            content = F.array_join(F.transform(part, lambda x: x["line"]), "\n")
            return F.struct(F.xxhash64(content).alias("w1"), F.xxhash64(F.lit(1), content).alias("w2"),
                            F.transform(part, lambda x: x["at"]).alias("at"))
        return F.when(F.size(lines) >= window,
                      F.transform(F.sequence(F.lit(1), F.greatest(F.size(lines) - window + 1, F.lit(1))), one))

    return (docs.select("doc_id", text_key(F.col("text")).alias("key"),
                        F.explode(let(_lines(F.col("text")), windows)).alias("w"))
            .select("doc_id", "key", "w.at", "w.w1", "w.w2"))


def repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Lines to remove per document: (``doc_id``, ``key``, ``lines``), line numbers from 0.

    The first occurrence is the one with the smallest ``doc_id`` (null first),
    then the smallest text hash, then the earliest line.
    """
    windows = line_windows(docs, window)
    place = F.struct("doc_id", "key", F.col("at")[0].alias("at"))
    repeated = saved(windows.groupBy("w1", "w2").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                     .where("n > 1").drop("n"), "repeated-windows")
    return (windows.join(repeated, ["w1", "w2"]).where(place != F.col("first"))
            .select("doc_id", "key", F.explode("at").alias("at"))
            .groupBy("doc_id", "key").agg(F.collect_set("at").alias("lines")))


def drop_repeated_lines(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without later occurrences of runs of ``window`` or more lines.

    All documents stay, with their columns; only ``text`` (and ``n_chars``)
    changes.  Blank lines do not count as lines and are kept.  Null and empty
    texts stay as they are.  Rows that repeat both ``doc_id`` and text are the
    same document: they get the same result and do not remove each other.
    """
    rows = by_document(docs, repeated_lines(docs, window).withColumnRenamed("lines", "gone"))
    gone = F.map_from_entries(F.transform("gone", lambda at: F.struct(at, F.lit(True))))
    kept = let(gone, lambda known: F.array_join(
        F.filter(F.split("row.text", "\n", -1), lambda line, at: ~F.map_contains_key(known, at)), "\n"))
    return with_text(docs, rows, F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(kept))


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents, without the runs of three or more lines that an earlier document or line already has."""
    return drop_repeated_lines(table(spark, root, "documents"))
