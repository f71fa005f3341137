"""Mixing sources to target sizes by repeating documents.

Sizes are summed per source, each source gets a share of the wanted total by
its weight, and target / size is the source's repetition rate.  A document is
taken floor(rate) times, plus once more with a probability equal to the
fraction; the draw is a hash of its id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.common import saved, word_count
from quarry.sources.tables import table


def cyclic_weights(sources: DataFrame, weights: Sequence[float] = (3, 1, 2)) -> DataFrame:
    """``sources`` with ``weight``: the given weights in turn, by source in code-point order, null last.

    ``sources`` has one row per source, as a hand-set table of weights would.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, total: float, max_repeats: float) -> DataFrame:
    """Add ``target`` to sources with (source, source_size, weight).

    The targets sum to ``total`` times all sizes.  None exceeds ``max_repeats``
    times its source's size; what a full source cannot take goes to the others
    by weight.  With sources ordered by limit / weight the full ones come
    first, and the common level of the rest is the highest level that any
    number of full sources gives.
    """
    limit = F.col("source_size") * F.lit(float(max_repeats))
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everyone = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    wanted = F.sum("source_size").over(everyone) * F.lit(float(total))
    level = (wanted - F.coalesce(F.sum(limit).over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    return (sources.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(everyone))
            .withColumn("target", F.least(limit, F.col("_level") * F.col("weight")))
            .drop("_level"))


def repetitions(docs: DataFrame, weights: Sequence[float] | DataFrame = (3, 1, 2), total: float = 1.5,
                max_repeats: float = 2, seed: int = 1) -> DataFrame:
    """How often the mix takes each document.

    Returns ``row`` (the document with all its columns), ``size`` in words,
    ``source_size`` and ``target`` of its source, and ``copies``.  ``weights``
    is a cycle over the sources in order, or a table (source, weight); sources
    that the table lacks are left out.  A null source is a source of its own;
    null and empty texts have size 0 and follow their source's rate.  Rows with
    the same ``doc_id`` (or none) and text share their draw.
    """
    sized = docs.select(F.struct("*").alias("row"), F.col("source").alias("_source"),
                        word_count(F.col("text")).alias("size"))
    sources = sized.groupBy(F.col("_source").alias("source")).agg(F.sum("size").alias("source_size"))
    if isinstance(weights, DataFrame):
        w = weights.select(F.col("source").alias("_s"), F.col("weight").cast("double"))
        sources = sources.join(w, F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    else:
        sources = cyclic_weights(sources, weights)
    targets = saved(source_targets(sources, total, max_repeats), "source-targets")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    return (sized.join(targets, F.col("_source").eqNullSafe(F.col("source")))
            .select("row", "size", "source_size", "target",
                    _copies(rate, F.xxhash64("row.doc_id", "row.text"), seed).alias("copies")))


def _copies(rate: Column, document: Column, seed: int) -> Column:
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), document), 11) / F.lit(float(2 ** 53))
    return (F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] | DataFrame = (3, 1, 2), total: float = 1.5,
                max_repeats: float = 2, seed: int = 1) -> DataFrame:
    """The mixed corpus: every document as often as :func:`repetitions` says, columns unchanged."""
    taken = repetitions(docs, weights, total, max_repeats, seed).where("copies > 0")
    return (taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy"))
            .select("row.*"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that the mix takes from each document, beside its source's size and target."""
    plan = repetitions(table(spark, root, "documents"))
    return plan.select("row.doc_id", "size", "source_size", "target",
                       (F.col("copies") * F.col("size")).alias("taken"))
