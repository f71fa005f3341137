"""Column expressions and small helpers shared by the corpus operators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import work_dir

SPACES = " \t\n\x0b\f\r"
GAP = r"[\x20\x09-\x0D]+"
SPACE = re.compile(rb"[\x20\x09-\x0D]")
PIECE = 1 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The words of ``text``: runs of characters between ASCII white space (null: none)."""
    trimmed = F.btrim(text, F.lit(SPACES))
    none = F.array().cast("array<string>")
    return F.when(F.length(trimmed) > 0, F.split(trimmed, GAP, -1)).otherwise(none)


def word_count(text: Column) -> Column:
    """Number of words in ``text`` (null: 0)."""
    return F.size(words(text)).cast("long")


def text_key(text: Column) -> Column:
    """A hash that, with ``doc_id``, tells documents apart even where ids are null or repeated."""
    return F.xxhash64(text)


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet to the shared working folder and read back.

    Later steps then read fixed rows of known size, and losing an executor
    costs no recomputation.
    """
    path = f"{work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def by_document(docs: DataFrame, details: DataFrame, how: str = "left") -> DataFrame:
    """Documents as ``row`` (all their columns), joined with ``details`` of the same ``doc_id`` and ``key``."""
    found = details.withColumnsRenamed({"doc_id": "_id", "key": "_key"})
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("_doc"), text_key(F.col("text")).alias("_hash"))
    same = F.col("_doc").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_key"))
    return rows.join(found, same, how)


def cut_text(text: Column, spans: Column) -> Column:
    """``text`` without ``spans``: ascending, disjoint structs (start, end) in code points, end exclusive."""
    edges = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"].cast("int")))
    stops = F.concat(F.transform(spans, lambda s: s["start"].cast("int")), F.array(F.length(text)))
    return F.array_join(F.zip_with(edges, stops, lambda a, b: F.substring(text, a + 1, b - a)), "")


def with_text(docs: DataFrame, rows: DataFrame, text: Column) -> DataFrame:
    """The documents in ``rows.row`` with a new ``text``; ``n_chars`` follows it. Columns are those of ``docs``."""
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return rows.select(*[new.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def values(column: pa.Array, step: int = 64) -> Iterator:
    """The Python values of an Arrow column, few at a time, so that long texts are not all held twice."""
    for at in range(0, len(column), step):
        yield from column.slice(at, step).to_pylist()


def pieces(text: bytes | None, size: int = PIECE) -> Iterator[bytes]:
    """A text in parts of about ``size`` bytes, each cut before white space, so that no word is split."""
    at, text = 0, text or b""
    while at < len(text):
        gap = SPACE.search(text, at + size)
        end = gap.start() if gap else len(text)
        yield text[at:end]
        at = end
