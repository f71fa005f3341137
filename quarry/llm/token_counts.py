"""Token counts per document of flat token files.

The files hold token ids of fixed width without an index; a separator id ends
each document.  Blocks of the files are scanned at once by NumPy.  A document
that spans blocks is stitched by a scan over the blocks' last separators, so no
task reads a whole file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import saved

BLOCK_TOKENS = 1 << 22


def separators(block: bytes, separator: int, dtype: str) -> np.ndarray:
    """Positions of ``separator`` in a block of token ids."""
    return np.flatnonzero(np.frombuffer(block, dtype=dtype) == separator)


def open_file(uri: str) -> pa.NativeFile:
    """The file of a URI as Spark writes it (``file:/path`` or ``store://...``)."""
    store, name = pa.fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", uri))
    return store.open_input_file(name)


def token_blocks(spark: SparkSession, path: str, width: int, block_tokens: int) -> DataFrame:
    """(``file``, ``block``, ``n_tokens``) for the files under ``path``; only their sizes are read."""
    files = spark.read.format("binaryFile").load(path).select("path", "length")
    tokens = F.expr(f"length div {width}")
    return (files.where(f"length >= {width}")
            .select(F.col("path").alias("file"), tokens.alias("all"), F.explode(F.sequence(
                F.lit(0).cast("long"), F.expr(f"(length div {width} - 1) div {block_tokens}"))).alias("block"))
            .select("file", "block", F.least(F.lit(block_tokens), F.col("all") - F.col("block") * block_tokens).alias("n_tokens")))


def count_tokens(spark: SparkSession, path: str, separator: int, dtype: str = "<u2", block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per document: ``file``, its number ``document`` in the file, ``start`` and ``n_tokens``.

    The separator is not counted.  Tokens after a file's last separator form a
    document too; an empty file has none, and bytes short of a whole token at a
    file's end are ignored.  ``path`` may be in any store that pyarrow opens.
    """
    width = np.dtype(dtype).itemsize
    schema = pa.schema([("file", pa.string()), ("block", pa.int64()), ("stop", pa.int64()), ("ends", pa.list_(pa.int64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            first, n = row["block"] * block_tokens, row["n_tokens"]
            with open_file(row["file"]) as file:
                ends = first + separators(file.read_at(n * width, first * width), separator, dtype)
            yield pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(
                (row["file"], row["block"], first + n, ends), schema.types)], schema=schema)

    blocks = token_blocks(spark, path, width, block_tokens).repartition("file", "block")
    scanned = saved(blocks.mapInArrow(scan, "file string, block long, stop long, ends array<long>"), "separator-positions")
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    carried = scanned.select("file", "block", "stop", F.size("ends").alias("n"), F.array_max("ends").alias("last")).select(
        "file", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"),
        F.coalesce(F.last("last", ignorenulls=True).over(before), F.lit(-1)).alias("end_before"),
        F.lead("block").over(order).isNull().alias("final"))
    rows = scanned.join(carried, ["file", "block"])
    open_end = F.col("final") & (F.coalesce(F.array_max("ends"), "end_before") < F.col("stop") - 1)
    rows = rows.withColumn("ends", F.when(open_end, F.array_append("ends", F.col("stop"))).otherwise(F.col("ends")))
    return (rows.select("file", "documents", F.posexplode(F.zip_with(
                F.array_prepend("ends", F.col("end_before")), "ends", lambda a, b: F.struct(a.alias("before"), b.alias("end")))).alias("at", "d"))
            .where("d.end IS NOT NULL")
            .select("file", (F.col("documents") + F.col("at")).alias("document"), (F.col("d.before") + 1).alias("start"),
                    (F.col("d.end") - F.col("d.before") - 1).alias("n_tokens")))
