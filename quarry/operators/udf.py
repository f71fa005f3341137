"""User-defined functions and stages, the vectorised way.

Library jobs use built-in expressions; these helpers are for callers who need
their own per-value logic.  Functions run on Arrow batches (pandas Series in,
Series out), never row by row.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.ml.feature import SQLTransformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def vectorized(fn: Callable[[object], object], return_type: str):
    """Wrap a per-value Python function as an Arrow-batched pandas UDF (NULLs pass through)."""

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None or (isinstance(v, float) and v != v) else fn(v))

    return apply


def map_column(df: DataFrame, col: str, fn: Callable[[object], object], return_type: str,
               out: str | None = None) -> DataFrame:
    """Apply a per-value function to a column, batch by batch."""
    return df.withColumn(out or col, vectorized(fn, return_type)(F.col(col)))


def register_function(spark: SparkSession, name: str, fn: Callable[[object], object], return_type: str) -> None:
    """Make a per-value function callable from SQL under ``name`` (vectorised)."""
    spark.udf.register(name, vectorized(fn, return_type))


def expression_stage(statement: str) -> SQLTransformer:
    """A stateless pipeline stage defined by SQL over ``__THIS__`` (saves and reloads with the pipeline)."""
    return SQLTransformer(statement=statement)
