"""Long passages that earlier documents have as well, wherever lines break.

Units are windows of ``WINDOW`` words.  Of ``SPREAD`` neighbouring windows the one
with the least hash is kept, so equal passages keep equal windows whatever
surrounds them.  Digests are grouped globally, the earliest occurrence stays, and
later windows that overlap are joined to passages with their original offsets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import by_document, cut_text, pieces, saved, text_key, values, with_text
from quarry.sources.tables import table

WINDOW = 16
SPREAD = 8
MIN_WORDS = 50
FACTOR, STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\f\r"))


@lru_cache(2)
def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``FACTOR`` and of its inverse, modulo 2^64."""
    factors = np.array([FACTOR, pow(FACTOR, -1, 1 << 64)], dtype=np.uint64)
    return tuple(np.cumprod(np.concatenate([np.ones(1, dtype=np.uint64), np.repeat(f, n)]), dtype=np.uint64) for f in factors)


def stretches(numbers: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each stretch of ``numbers``, wherever it stands."""
    up, down = powers(1 << int(len(numbers)).bit_length())
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(numbers.astype(np.uint64) * up[:len(numbers)], dtype=np.uint64)])
    mixed = (sums[ends] - sums[starts]) * down[starts]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(STEP)
    return mixed ^ (mixed >> np.uint64(29))


def text_windows(text: bytes | None) -> Iterator[np.ndarray]:
    """Kept windows of a text, a piece at a time: first word, start and end (code points) and digest.

    Case of A-Z and spacing do not count.
    """
    known = np.empty((3, 0), dtype=np.int64)
    chars = word = 0
    last = -1
    for piece in pieces(text):
        raw = np.frombuffer(piece.lower(), dtype=np.uint8)
        edge = np.diff(np.concatenate([[False], ~IS_SPACE[raw], [False]]).astype(np.int8))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        at = chars + np.concatenate([[0], np.cumsum((raw & 0xC0) != 0x80)])
        chars = int(at[-1])
        known = np.concatenate([known, np.stack([at[starts], at[ends], stretches(raw.astype(np.uint64) + 1, starts, ends).view(np.int64)])], axis=1)
        n = known.shape[1] - WINDOW + 1
        if n < 1:
            continue
        first = np.arange(n)
        digests = stretches(known[2].view(np.uint64), first, first + WINDOW)
        spread = min(SPREAD, n)
        kept = np.unique(np.arange(n - spread + 1) + np.lib.stride_tricks.sliding_window_view(digests, spread).argmin(axis=1))
        kept = kept[kept + word > last]
        if len(kept):
            last = int(kept[-1]) + word
            yield np.stack([kept + word, known[0, kept], known[1, kept + WINDOW - 1], digests[kept].view(np.int64)])
        gone = max(0, n - SPREAD + 1)
        known, word = known[:, gone:], word + gone


def document_windows(docs: DataFrame) -> DataFrame:
    """One row per kept window: ``doc_id``, ``key``, ``word``, ``start``, ``end``, ``digest``."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(values(batch.column(2))):
                for found in text_windows(text):
                    owner = pa.array(np.full(found.shape[1], row))
                    yield pa.RecordBatch.from_arrays([batch.column(0).take(owner), batch.column(1).take(owner), *map(pa.array, found)], names=names)

    names = ["doc_id", "key", "word", "start", "end", "digest"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_key(F.col("text")).alias("key"), F.col("text").cast("binary")).mapInArrow(
        cut, f"doc_id {kind}, key long, word long, start long, end long, digest long")


def shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Passages to remove: ``doc_id``, ``key``, ``start``, ``end``, ``n_words``, and where the first occurrence starts (``first``).

    Every passage of ``min_words`` words that stands earlier as well is found,
    but for up to ``SPREAD`` - 1 words at each end; none is reported that is
    shorter by more than these.  Occurrences rank by ``doc_id`` (null first),
    text hash and position.  Texts with few words, null ones included, have no
    passages; rows that repeat both ``doc_id`` and text are the same document.
    """
    if min_words < WINDOW + 2 * SPREAD:
        raise ValueError(f"passages need {WINDOW + 2 * SPREAD} words or more")
    windows = saved(document_windows(docs), "passage-windows")
    place = F.struct("doc_id", "key", "word", "start")
    repeated = saved(windows.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first <> last").drop("last"), "repeated-windows")
    later = windows.join(repeated, "digest").where(place != F.col("first"))
    document = Window.partitionBy("doc_id", "key").orderBy("word")
    opens = F.coalesce(F.col("word") > F.lag("word").over(document) + WINDOW, F.lit(True))
    runs = later.withColumn("opens", opens.cast("int")).withColumn("run", F.sum("opens").over(document))
    return (runs.groupBy("doc_id", "key", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), (F.max("word") - F.min("word") + WINDOW).alias("n_words"), F.min_by("first", "word").alias("first"))
        .where(F.col("n_words") > min_words - 2 * SPREAD).drop("run"))


def drop_shared_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the passages of :func:`shared_passages`; all documents and columns stay."""
    spans = shared_passages(docs, min_words).groupBy("doc_id", "key").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("gone"))
    return with_text(docs, by_document(docs, spans), F.when(F.col("gone").isNull(), F.col("row.text")).otherwise(cut_text(F.col("row.text"), F.col("gone"))))


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """Every long passage that an earlier document has as well, with its offsets."""
    return shared_passages(table(spark, root, "documents")).select(
        "doc_id", "start", "end", "n_words", F.col("first.doc_id").alias("first_doc_id"), F.col("first.start").alias("first_start"))
