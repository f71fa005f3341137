"""Reshaping, imputation, indicator encoding and outlier handling.

Operators that learn something from the data (means, modes, levels, fences)
compute it with one distributed aggregate and bring back only that bounded
result; applying it to the rows stays lazy and row-parallel.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators.relational import with_scalars


def _cols(keys: str | Sequence[str] | None) -> list[str]:
    if keys is None:
        return []
    return [keys] if isinstance(keys, str) else list(keys)


def melt(df: DataFrame, ids: Sequence[str], values: Sequence[str], var: str = "variable",
         value: str = "value", value_type: str = "double") -> DataFrame:
    """Wide to long: one row per (ids, value column), gaps kept as NULL."""
    cast = df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in values])
    return cast.unpivot(list(ids), list(values), var, value)


def pivot(df: DataFrame, index: str | Sequence[str], column: str, value: str,
          values: Sequence | None = None, agg: str = "first") -> DataFrame:
    """Long to wide; pass ``values`` to fix the output columns and skip a discovery pass."""
    grouped = df.groupBy(*_cols(index))
    p = grouped.pivot(column, list(values)) if values is not None else grouped.pivot(column)
    return p.agg(getattr(F, agg)(value))


def impute_mean(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Numeric gaps take the column mean (one aggregate row, broadcast to every task)."""
    means = df.agg(*[F.avg(c).alias(f"__mean_{i}") for i, c in enumerate(cols)])
    out = with_scalars(df, means)
    for i, c in enumerate(cols):
        out = out.withColumn(c, F.coalesce(F.col(c), F.col(f"__mean_{i}").cast(df.schema[c].dataType)))
    return out.drop(*[f"__mean_{i}" for i in range(len(cols))])


def column_modes(df: DataFrame, cols: Sequence[str]) -> dict[str, object]:
    """Most frequent non-NULL value of each column, the smallest on ties.

    All columns are stacked into (column, value) pairs and counted in one
    shuffle; a per-column top-1 keeps one row each, so only one value per
    column reaches the driver.
    """
    if not cols:
        return {}
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in cols])))
    counts = stacked.where(F.col("v").isNotNull()).groupBy("c", "v").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("c").orderBy(F.col("n").desc(), F.col("v").asc())
    top = counts.withColumn("r", F.row_number().over(w)).where(F.col("r") == 1).collect()
    return {r["c"]: r["v"] for r in top}


def impute_mode(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Gaps take the commonest value of their column (smallest on ties); works on strings."""
    modes = column_modes(df, cols)
    return df.select(*[
        F.coalesce(F.col(c), F.lit(modes.get(c)).cast(df.schema[c].dataType)).alias(c) if c in cols else F.col(c)
        for c in df.columns])


def impute_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Gaps take a given value per column."""
    return df.na.fill(dict(values))


def consolidate_categories(df: DataFrame, col: str, keywords: Sequence[str], out: str | None = None) -> DataFrame:
    """A label containing a keyword (any case) becomes that keyword; earlier keywords win."""
    expr: Column | None = None
    for k in keywords:
        cond = F.lower(F.col(col)).contains(k.lower())
        expr = F.when(cond, F.lit(k)) if expr is None else expr.when(cond, F.lit(k))
    expr = expr.otherwise(F.col(col)) if expr is not None else F.col(col)
    return df.withColumn(out or col, expr)


def learn_levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct non-NULL levels of each column as (column, level, first); ``first`` marks the smallest."""
    stacked = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("level")) for c in cols])))
    levels = stacked.where(F.col("level").isNotNull()).distinct()
    smallest = levels.groupBy("column").agg(F.min("level").alias("__min"))
    return levels.join(smallest, "column").select("column", "level", (F.col("level") == F.col("__min")).alias("first"))


def one_hot_long(df: DataFrame, id_col: str, cols: Sequence[str], drop_first: bool = True,
                 levels: DataFrame | None = None) -> DataFrame:
    """Indicators in long form: (id, feature = column_level, value 0/1).

    Levels are the sorted distinct values (learned here unless given); with
    ``drop_first`` the first level has no indicator.  A NULL answer gives 0
    for every level of its column; a level unseen at learning time gives 0s.
    """
    lv = levels if levels is not None else learn_levels(df, cols)
    if drop_first:
        lv = lv.where(~F.col("first"))
    answers = df.select(id_col, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("answer")) for c in cols])))
    joined = answers.join(lv, on="column", how="inner")
    return joined.select(id_col, F.concat_ws("_", "column", "level").alias("feature"),
                         F.coalesce((F.col("answer") == F.col("level")).cast("int"), F.lit(0)).alias("value"))


def one_hot(df: DataFrame, cols: Sequence[str], drop_first: bool = True, dummy_na: bool = False,
            levels: DataFrame | None = None) -> DataFrame:
    """Indicator columns named ``column_level`` in sorted level order, added in one projection."""
    lv = levels if levels is not None else learn_levels(df, cols)
    plan = {}
    for r in lv.orderBy("column", "level").collect():
        if drop_first and r["first"]:
            continue
        plan.setdefault(r["column"], []).append(r["level"])
    exprs = [F.col(c) for c in df.columns if c not in cols]
    for c in cols:
        for level in plan.get(c, []):
            exprs.append(F.coalesce((F.col(c).cast("string") == level).cast("int"), F.lit(0)).alias(f"{c}_{level}"))
        if dummy_na:
            exprs.append(F.col(c).isNull().cast("int").alias(f"{c}_nan"))
    return df.select(*exprs)


def tukey_fences(df: DataFrame, col: str, k: float = 1.5, by: Sequence[str] = ()) -> DataFrame:
    """Q1 - k IQR and Q3 + k IQR of ``col`` (interpolated quartiles), per group."""
    keys = list(by)
    q = df.where(F.col(col).isNotNull()).groupBy(*keys).agg(F.percentile(col, [0.25, 0.75]).alias("__q"))
    iqr = F.col("__q")[1] - F.col("__q")[0]
    return q.select(*keys, (F.col("__q")[0] - k * iqr).alias(f"{col}_low"),
                    (F.col("__q")[1] + k * iqr).alias(f"{col}_high"))


def flag_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """One flag per column: the value lies outside its Tukey fences (NULL is never an outlier)."""
    fences = df.agg(*[F.percentile(c, [0.25, 0.75]).alias(f"__q_{i}") for i, c in enumerate(cols)])
    out = with_scalars(df, fences)
    for i, c in enumerate(cols):
        q1, q3 = F.col(f"__q_{i}")[0], F.col(f"__q_{i}")[1]
        iqr = q3 - q1
        flag = (F.col(c) < q1 - k * iqr) | (F.col(c) > q3 + k * iqr)
        out = out.withColumn(f"{c}_outlier", F.coalesce(flag, F.lit(False)))
    return out.drop(*[f"__q_{i}" for i in range(len(cols))])


def remove_outliers(df: DataFrame, cols: Sequence[str], k: float = 1.5) -> DataFrame:
    """Keep rows inside the inclusive fences, column by column, recomputing after each.

    Column order matters; rows with a NULL in a processed column are dropped.
    """
    out = df
    for c in cols:
        fences = out.agg(F.percentile(c, [0.25, 0.75]).alias("__q"))
        q1, q3 = F.col("__q")[0], F.col("__q")[1]
        iqr = q3 - q1
        out = (with_scalars(out, fences).where((F.col(c) >= q1 - k * iqr) & (F.col(c) <= q3 + k * iqr))
               .drop("__q"))
    return out


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
