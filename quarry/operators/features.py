"""Feature engineering: encoders, scalers, vector assembly, powers, pooling and splits.

Fitted steps (min-max, standard scaling) learn their parameters on the rows
given and return a fitted MLlib model or the parameters, so scoring rows are
transformed with training statistics.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import MinMaxScaler, Normalizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators.models import split_random
from quarry.operators.relational import with_scalars
from quarry.operators.reshape import one_hot, one_hot_long

__all__ = ["multi_hot", "index_labels", "assemble_vector", "scale_min_max", "scale_min_max_vector",
           "scale_standard", "normalize_rows", "scale_constant", "power_features", "pool_features",
           "split_temporal", "split_random", "one_hot", "one_hot_long", "vector_column_to_array",
           "array_column_to_vector"]


def multi_hot(df: DataFrame, col: str, sep: str, values: Sequence[str], prefix: str | None = None) -> DataFrame:
    """One 0/1 column per listed value, set when the delimited ``col`` holds it as a part."""
    parts = F.transform(F.split(F.coalesce(F.col(col), F.lit("")), sep), lambda p: F.trim(p))
    name = prefix or col
    return df.select("*", *[F.array_contains(parts, v).cast("int").alias(f"{name}_{v}") for v in values])


def index_labels(df: DataFrame, col: str, out: str = "label_index"):
    """Label to index, the most frequent label first (ties by label); returns (frame, fitted indexer)."""
    model = StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc",
                          handleInvalid="keep").fit(df)
    return model.transform(df), model


def assemble_vector(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns into one vector column (NULLs kept as NaN)."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="keep").transform(df)


def scale_min_max(train: DataFrame, cols: Sequence[str]):
    """Fit (x - min) / (max - min) per column on ``train``; a constant column maps to 0.5.

    Returns a function that scales any frame with the stored parameters (new
    data is not clipped), so training and scoring use the same scale.
    """
    stats = train.agg(*[F.min(c).alias(f"__lo_{c}") for c in cols], *[F.max(c).alias(f"__hi_{c}") for c in cols])

    def apply(df: DataFrame) -> DataFrame:
        out = with_scalars(df, stats)
        for c in cols:
            lo, hi = F.col(f"__lo_{c}"), F.col(f"__hi_{c}")
            out = out.withColumn(f"{c}_scaled", F.when(hi == lo, F.lit(0.5)).otherwise((F.col(c) - lo) / (hi - lo)))
        return out.drop(*[f"__lo_{c}" for c in cols], *[f"__hi_{c}" for c in cols])

    return apply


def scale_min_max_vector(train: DataFrame, vec: str, out: str = "scaled"):
    """MLlib MinMaxScaler fitted on ``train`` (constant features map to 0.5)."""
    return MinMaxScaler(inputCol=vec, outputCol=out).fit(train)


def scale_standard(train: DataFrame, vec: str, out: str = "scaled", with_mean: bool = True, with_std: bool = True):
    """MLlib StandardScaler fitted on ``train``: optional centring, division by the sample stddev."""
    return StandardScaler(inputCol=vec, outputCol=out, withMean=with_mean, withStd=with_std).fit(train)


def normalize_rows(df: DataFrame, vec: str, out: str = "normalized", p: float = 2.0) -> DataFrame:
    """Each vector divided by its p-norm."""
    return Normalizer(inputCol=vec, outputCol=out, p=p).transform(df)


def scale_constant(df: DataFrame, divisors: dict[str, float]) -> DataFrame:
    """Divide scalar or array columns by a known constant (e.g. pixel values by 255)."""
    out = df
    for c, d in divisors.items():
        dtype = df.schema[c].dataType.simpleString()
        if dtype.startswith("array"):
            out = out.withColumn(c, F.transform(c, lambda x: x / F.lit(d)))
        else:
            out = out.withColumn(c, F.col(c) / F.lit(d))
    return out


def power_features(df: DataFrame, col: str, k: int) -> DataFrame:
    """Add ``col``_2 .. ``col``_k, the powers 2..k of a column, in one projection."""
    return df.withColumns({f"{col}_{p}": F.pow(F.col(col), F.lit(p)) for p in range(2, k + 1)})


def pool_features(col: str, channels: int, how: str = "mean", out: str = "pooled") -> Column:
    """Pool a flat feature map (positions x channels, channel = index mod channels) per channel,
    or flatten nested arrays with ``how="flatten"``."""
    if how == "flatten":
        return F.flatten(F.col(col)).alias(out)

    def channel(c: int) -> Column:
        vals = F.filter(F.filter(col, lambda x, i: F.pmod(i, F.lit(channels)) == c), lambda x: x.isNotNull())
        total = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x.cast("double"))
        return total / F.size(vals) if how == "mean" else total

    return F.when(F.pmod(F.size(col), F.lit(channels)) == 0,
                  F.array(*[channel(c) for c in range(channels)])).alias(out)


def split_temporal(df: DataFrame, order: Sequence[str], n_train: int, n_test: int) -> DataFrame:
    """The first ``n_train`` rows by ``order`` are 'train', the next ``n_test`` 'test' (the rest dropped).

    Only the two cut keys are located; see ``recommend.cut_positions``.
    """
    from quarry.operators.recommend import cut_positions
    wanted = [p for p in (n_train - 1, n_train + n_test - 1) if p >= 0]
    cuts = dict(zip(wanted, cut_positions(df, list(order), wanted)))
    key = F.struct(*[F.col(c) for c in order])

    def upto(pos: int) -> Column:
        if pos < 0 or cuts.get(pos) is None:
            return F.lit(pos >= 0)
        return key <= F.struct(*[F.lit(v).cast(df.schema[c].dataType).alias(c) for c, v in zip(order, cuts[pos])])

    label = F.when(upto(n_train - 1), "train").when(upto(n_train + n_test - 1), "test")
    return df.withColumn("split", label).where(F.col("split").isNotNull())


def vector_column_to_array(df: DataFrame, vec: str, out: str | None = None) -> DataFrame:
    """MLlib vector to array<double> (for SQL-friendly output)."""
    return df.withColumn(out or vec, vector_to_array(vec))


def array_column_to_vector(df: DataFrame, arr: str, out: str | None = None) -> DataFrame:
    """array<float|double> to an MLlib dense vector."""
    return df.withColumn(out or arr, array_to_vector(F.transform(arr, lambda x: x.cast("double"))))
