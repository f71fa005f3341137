"""Projections, filters, joins, set operations, sorts and top-k.

Thin, explicit wrappers: each states the semantics data-cleaning workflows
rely on (NULL handling, clashing names, tie-breaking) so that callers do not
have to remember Spark's defaults.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cols(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast; its size is fixed at one row whatever the
    input size.
    """
    return df.join(F.broadcast(one_row.limit(1)), how="inner", on=F.lit(True))


# -- projections and filters -------------------------------------------------------------

def project(df: DataFrame, keep: Sequence[str | int] | None = None,
            drop: Sequence[str | int] | None = None) -> DataFrame:
    """Keep or drop columns given by name or 0-based position."""
    def name(c: str | int) -> str:
        return df.columns[c] if isinstance(c, int) else c
    if keep is not None:
        df = df.select(*[name(c) for c in keep])
    if drop is not None:
        df = df.drop(*[name(c) for c in drop])
    return df


def select_by_type(df: DataFrame, kind: str = "numeric") -> DataFrame:
    """Only numeric columns (``kind="numeric"``) or only the others (``"categorical"``)."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    if kind == "numeric":
        return df.select(*numeric)
    if kind == "categorical":
        return df.select(*[c for c in df.columns if c not in numeric])
    raise ValueError("kind must be 'numeric' or 'categorical'")


def normalize_names(df: DataFrame, mapping: Mapping[str, str] | None = None) -> DataFrame:
    """Rename columns by ``mapping``; remaining spaces become underscores."""
    mapping = dict(mapping or {})
    renames = {c: mapping.get(c, c).replace(" ", "_") for c in df.columns}
    return df.withColumnsRenamed({k: v for k, v in renames.items() if k != v})


def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows where ``predicate`` is true (NULL counts as false)."""
    return df.where(predicate)


def between(col: str, lo, hi) -> Column:
    """Inclusive range test, for numbers and dates alike."""
    return F.col(col).between(lo, hi)


def filter_members(df: DataFrame, col: str, values: Sequence, negate: bool = False) -> DataFrame:
    """Rows whose ``col`` is in ``values``; with ``negate`` the rows that are not.

    The negated form keeps rows where ``col`` is NULL, as a "not one of these"
    list in a data-cleaning step means.
    """
    inside = F.col(col).isin(list(values))
    if negate:
        return df.where(F.col(col).isNull() | ~inside)
    return df.where(inside)


def filter_contains(df: DataFrame, col: str, pattern: str, regex: bool = False,
                    ignore_case: bool = False) -> DataFrame:
    """Rows whose ``col`` contains ``pattern`` (literal substring or regular expression)."""
    c = F.col(col)
    if regex:
        return df.where(c.rlike(("(?i)" if ignore_case else "") + pattern))
    if ignore_case:
        return df.where(F.lower(c).contains(pattern.lower()))
    return df.where(c.contains(pattern))


def drop_missing_rows(df: DataFrame, how: str = "any", subset: Sequence[str] | None = None,
                      blanks: bool = False) -> DataFrame:
    """Drop rows with any (or all) of ``subset`` missing; optionally count '' as missing."""
    cols = list(subset or df.columns)
    if blanks:
        df = df.select(*[F.nullif(F.col(c), F.lit("")).alias(c)
                         if c in cols and isinstance(df.schema[c].dataType, T.StringType) else F.col(c)
                         for c in df.columns])
    return df.na.drop(how=how, subset=cols)


def drop_empty_columns(df: DataFrame) -> DataFrame:
    """Drop columns that are NULL in every row (one aggregate pass decides which)."""
    counts = df.agg(*[F.count(c).alias(c) for c in df.columns]).first()
    empty = [c for c in df.columns if counts[c] == 0]
    return df.drop(*empty)


def incomplete_rows(df: DataFrame, out: str = "missing") -> DataFrame:
    """Add the number of NULL columns per row and keep rows with at least one."""
    gaps = sum((F.col(c).isNull().cast("int") for c in df.columns), F.lit(0))
    return df.withColumn(out, gaps).where(F.col(out) > 0)


def distinct_rows(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Distinct values or tuples of ``cols`` (all columns by default)."""
    return (df.select(*cols) if cols else df).distinct()


def sql_over_views(spark, sql: str, views: Mapping[str, DataFrame]) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, frame in views.items():
        frame.createOrReplaceTempView(name)
    return spark.sql(sql)


# -- joins ------------------------------------------------------------------------------

def _rename_clashes(left: DataFrame, right: DataFrame, on: Sequence[str],
                    suffixes: tuple[str, str]) -> tuple[DataFrame, DataFrame]:
    clash = (set(left.columns) & set(right.columns)) - set(on)
    left = left.withColumnsRenamed({c: c + suffixes[0] for c in clash})
    right = right.withColumnsRenamed({c: c + suffixes[1] for c in clash})
    return left, right


def join_inner(left: DataFrame, right: DataFrame, on: str | Sequence[str],
               suffixes: tuple[str, str] = ("_x", "_y"), null_safe: bool = False) -> DataFrame:
    """Equi-join on one or more key columns; other clashing names get suffixes.

    NULL keys never match unless ``null_safe`` is set.
    """
    keys = _cols(on)
    left, right = _rename_clashes(left, right, keys, suffixes)
    if not null_safe:
        return left.join(right, on=keys, how="inner")
    r = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = [left[k].eqNullSafe(r[f"__r_{k}"]) for k in keys]
    return left.join(r, on=cond, how="inner").drop(*[f"__r_{k}" for k in keys])


def join_outer(left: DataFrame, right: DataFrame, on: str | Sequence[str], side: str = "left",
               suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left, right or full outer equi-join."""
    if side not in ("left", "right", "full"):
        raise ValueError("side must be left, right or full")
    keys = _cols(on)
    left, right = _rename_clashes(left, right, keys, suffixes)
    return left.join(right, on=keys, how=side)


def join_many(frames: Sequence[DataFrame], on: str | Sequence[str], how: str = "inner") -> DataFrame:
    """Join several frames on the same key columns, left to right."""
    out = frames[0]
    for f in frames[1:]:
        out = out.join(f, on=_cols(on), how=how)
    return out


def join_semi(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key occurs in ``right`` (EXISTS)."""
    return left.join(right.select(*_cols(on)), on=_cols(on), how="left_semi")


def join_anti(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose key does not occur in ``right`` (NOT EXISTS)."""
    return left.join(right.select(*_cols(on)), on=_cols(on), how="left_anti")


def suspect_duplicates(left: DataFrame, right: DataFrame, block_on: str | Sequence[str],
                       id_col: str) -> DataFrame:
    """Pairs of records, one from each side, sharing the blocking key (ids differ)."""
    keys = _cols(block_on)
    r = right.select(*keys, F.col(id_col).alias("id_b"))
    pairs = left.select(*keys, F.col(id_col).alias("id_a")).join(r, on=keys, how="inner")
    return pairs.where(F.col("id_a") != F.col("id_b"))


# -- set operations ---------------------------------------------------------------------

def union_rows(frames: Sequence[DataFrame]) -> DataFrame:
    """Append frames by column name; missing columns become NULL; duplicates stay."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def intersect_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows present in both."""
    return a.intersect(b)


def except_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` absent from ``b``."""
    return a.subtract(b)


# -- sorts and top-k --------------------------------------------------------------------

def _order(keys: Sequence[str | tuple[str, str]]) -> list[Column]:
    out = []
    for k in keys:
        name, direction = (k, "asc") if isinstance(k, str) else k
        out.append(F.col(name).asc_nulls_last() if direction == "asc" else F.col(name).desc_nulls_last())
    return out


def sort_rows(df: DataFrame, keys: Sequence[str | tuple[str, str]]) -> DataFrame:
    """Sort by several keys with mixed directions; NULLs last."""
    return df.orderBy(*_order(keys))


def slice_rows(df: DataFrame, order: Sequence[str | tuple[str, str]], offset: int = 0,
               n: int | None = None) -> DataFrame:
    """Rows ``offset`` .. ``offset + n`` of the ordered frame (LIMIT/OFFSET, head, tail)."""
    out = df.orderBy(*_order(order)).offset(offset)
    return out.limit(n) if n is not None else out


def top_k(df: DataFrame, order: Sequence[str | tuple[str, str]], k: int,
          by: str | Sequence[str] | None = None, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall or per group, with a 1-based ``rank``.

    Per group this is ``row_number() <= k``, which Spark turns into a partial
    top-k before the shuffle, so a hot group ships at most k rows per task.
    Callers should make ``order`` total (end with an id) for reproducible ties.
    """
    ordering = _order(order)
    if by:
        w = Window.partitionBy(*_cols(by)).orderBy(*ordering)
        return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
    top = df.orderBy(*ordering).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*ordering)).cast("int"))
