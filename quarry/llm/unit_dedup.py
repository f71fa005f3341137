"""Substring dedup: passages that repeat as whole lines or paragraphs, found by hash.

Units are compared by a digest of their normalised text.  The earliest unit of
each digest stays and all later ones are removed, or only those in runs of
enough words if a least length is asked for.  Offsets refer to the original text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.common import by_document, cut_text, saved, text_key, with_text

SEPARATORS = {"line": "\n", "paragraph": "\n\n"}


def text_units(text: str, separator: str) -> Iterator[tuple[int, int, int, int, int]]:
    """(start, end, words, digest in two halves) of each unit with a word; case and spacing do not count."""
    at = 0
    for unit in text.split(separator):
        found = unit.lower().split()
        if found:
            high, low = divmod(xxhash.xxh3_128_intdigest(" ".join(found).encode()), 1 << 64)
            yield at, at + len(unit), len(found), high, low
        at += len(unit) + len(separator)


def document_units(docs: DataFrame, unit: str = "line") -> DataFrame:
    """One row per unit: ``doc_id``, ``key``, its number ``at``, ``start``, ``end``, ``n_words`` and digest (``high``, ``low``)."""
    separator = SEPARATORS[unit]
    keyed = docs.where("text IS NOT NULL").select("doc_id", text_key(F.col("text")).alias("key"), "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = [list(text_units(t, separator)) for t in batch.column(2).to_pylist()]
            counts = np.fromiter(map(len, units), dtype=np.int64, count=len(units))
            owner = pa.array(np.repeat(np.arange(len(units)), counts))
            number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            values = np.array([u for found in units for u in found], dtype=np.uint64).reshape(-1, 5).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), batch.column(1).take(owner), *map(pa.array, (number, *values.T))],
                names=["doc_id", "key", "at", "start", "end", "n_words", "high", "low"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return keyed.mapInArrow(cut, f"doc_id {kind}, key long, at long, start long, end long, n_words long, high long, low long")


def repeated_passages(docs: DataFrame, unit: str = "line", min_words: int = 1) -> DataFrame:
    """Units to remove: ``doc_id``, ``key``, ``start``, ``end``, and the ``first`` occurrence that stays.

    Occurrences rank by ``doc_id`` (null first), text hash and position.  To
    spare headings, signatures and stock phrases, ``min_words`` lets runs of
    repeated units with fewer words stay; a passage that starts or ends inside
    a unit then counts without that unit.  Null and empty
    texts have no units; rows that repeat both ``doc_id`` and text are the same
    document and do not remove each other.
    """
    units = saved(document_units(docs, unit), "text-units")
    place = F.struct("doc_id", "key", "at", "start", "end")
    repeated = saved(units.groupBy("high", "low").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
                     .where("n > 1").drop("n"), "repeated-units")
    later = (units.join(repeated, ["high", "low"]).where(place != F.col("first"))
             .select("doc_id", "key", "at", "start", "end", "n_words", "first").dropDuplicates(["doc_id", "key", "at"]))
    if min_words <= 1:
        return later.select("doc_id", "key", "start", "end", "first")
    document = Window.partitionBy("doc_id", "key")
    runs = later.withColumn("run", F.col("at") - F.row_number().over(document.orderBy("at")))
    return (runs.withColumn("run_words", F.sum("n_words").over(Window.partitionBy("doc_id", "key", "run")))
            .where(F.col("run_words") >= min_words).select("doc_id", "key", "start", "end", "first"))


def drop_repeated_passages(docs: DataFrame, unit: str = "line", min_words: int = 1) -> DataFrame:
    """``docs`` without the units that :func:`repeated_passages` lists; all documents and columns stay."""
    spans = (repeated_passages(docs, unit, min_words).groupBy("doc_id", "key")
             .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("gone")))
    rows = by_document(docs, spans)
    return with_text(docs, rows, F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(cut_text(F.col("row.text"), F.col("gone"))))
