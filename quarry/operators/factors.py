"""Latent-factor recommendation with MLlib's alternating least squares.

ALS solves the same problem as a serial stochastic-gradient factorisation
(squared error on observed ratings) but in parallel blocks of users and
items.  It needs 32-bit integer ids, so users and items of any id type are
numbered first; the numbering is kept with the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import stored


@dataclass
class FactorModel:
    """Fitted factors, and the numbers ``__u`` / ``__i`` of the trained users and items."""

    als: ALSModel
    users: DataFrame
    items: DataFrame

    def save(self, path: str) -> None:
        """Write the factors and both numberings below ``path``, a new folder."""
        self.als.save(f"{path}/factors")
        self.users.write.parquet(f"{path}/users")
        self.items.write.parquet(f"{path}/items")


def number_ids(df: DataFrame, col: str, out: str) -> DataFrame:
    """(``col``, ``out``): the distinct non-NULL ids, numbered from 0 in their order.

    Ids are range-partitioned and numbered within each partition; the sizes of
    the partitions before it are added.
    """
    ids = stored(df.select(col).where(F.col(col).isNotNull()).distinct().repartitionByRange(col)
                 .withColumn("__part", F.spark_partition_id()))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ids.groupBy("__part").agg(F.count(F.lit(1)).alias("__n")).select(
        "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    place = F.row_number().over(Window.partitionBy("__part").orderBy(col)) - 1
    return stored(ids.withColumn("__place", place).join(starts, "__part")
                  .select(col, (F.col("__start") + F.col("__place")).cast("int").alias(out)))


def fit_factors(ratings: DataFrame, user: str, item: str, rating: str, rank: int = 12,
                reg: float = 0.1, iterations: int = 15, seed: int = 42) -> FactorModel:
    """Fit user and item factors minimising squared error on the observed ratings (zeros included)."""
    users, items = number_ids(ratings, user, "__u"), number_ids(ratings, item, "__i")
    data = ratings.join(users, user).join(items, item).select("__u", "__i", F.col(rating).cast("float").alias("__r"))
    als = ALS(rank=rank, regParam=reg, maxIter=iterations, seed=seed, userCol="__u", itemCol="__i",
              ratingCol="__r", coldStartStrategy="nan", nonnegative=False)
    return FactorModel(als.fit(data), users, items)


def predict_ratings(model: FactorModel, pairs: DataFrame, user: str, item: str, out: str = "prediction") -> DataFrame:
    """Predicted rating of each (user, item) row; NULL when the user or the item was not trained."""
    numbered = pairs.join(model.users, user, "left").join(model.items, item, "left").fillna(-1, ["__u", "__i"])
    scored = model.als.transform(numbered)
    pred = F.col("prediction")
    return scored.withColumn(out, F.when(F.isnan(pred), None).otherwise(pred.cast("double"))).drop(
        "__u", "__i", *(["prediction"] if out != "prediction" else []))


def evaluate_ratings(predictions: DataFrame, user: str, item: str, actual: str, predicted: str,
                     known_users: DataFrame, known_items: DataFrame) -> DataFrame:
    """n, scored rows, cold users and items, and RMSE over scored rows."""
    cold_u = predictions.join(known_users, on=user, how="left_anti").agg(
        F.count_distinct(user).alias("cold_users"))
    cold_i = predictions.join(known_items, on=item, how="left_anti").agg(
        F.count_distinct(item).alias("cold_movies"))
    base = predictions.agg(
        F.count(F.lit(1)).alias("n_valid"), F.count(predicted).alias("scored"),
        F.sqrt(F.avg(F.pow(F.col(actual) - F.col(predicted), 2))).alias("rmse"))
    from quarry.operators.relational import with_scalars
    return with_scalars(with_scalars(base, cold_u), cold_i).select(
        F.col("n_valid").cast("long"), F.col("scored").cast("long"), F.col("cold_users").cast("long"),
        F.col("cold_movies").cast("long"), "rmse")


def prediction_grid(predictions: DataFrame, actual: str, predicted: str, lo: int = 0, hi: int = 10) -> DataFrame:
    """Counts of (actual, rounded and clipped prediction) in long form."""
    p = F.least(F.greatest(F.bround(F.col(predicted)), F.lit(float(lo))), F.lit(float(hi))).cast("int")
    return (predictions.where(F.col(predicted).isNotNull())
            .groupBy(F.col(actual).alias("actual"), p.alias("predicted")).agg(F.count(F.lit(1)).alias("count")))


#: Largest table of item factors that is sent to every task.
ITEM_BYTES = 256 << 20


def top_products(users: np.ndarray, items: np.ndarray, seen: tuple[np.ndarray, np.ndarray], n: int,
                 step: int = 256) -> tuple[np.ndarray, np.ndarray, int]:
    """Per user row the ``n`` largest dot products and their item rows (-1: none), and how many products were made.

    ``items`` must be ordered by length, the longest first, and ``seen`` holds
    user and item rows to leave out, ordered by item.  No product exceeds length
    times length, so a user is done once that cannot reach the n-th best.  Equal
    products keep the earlier item.
    """
    best, place = np.full((len(users), n), -np.inf, dtype=np.float32), np.full((len(users), n), -1)
    lengths, reach, made = np.linalg.norm(items, axis=1), np.linalg.norm(users, axis=1) * (1 + 1e-5), 0
    edges = np.searchsorted(seen[1], np.arange(0, len(items) + step, step))
    for block, at in enumerate(range(0, len(items), step)):
        open_ = np.flatnonzero(reach * lengths[at] >= best[:, -1])
        if not len(open_):
            break
        found = users[open_] @ items[at:at + step].T
        made += found.size
        gone = slice(edges[block], edges[block + 1])
        row = np.searchsorted(open_, seen[0][gone])
        inside = np.flatnonzero(open_[np.minimum(row, len(open_) - 1)] == seen[0][gone])
        found[row[inside], seen[1][gone][inside] - at] = -np.inf
        both = np.concatenate([best[open_], found], axis=1)
        where = np.concatenate([place[open_], np.broadcast_to(np.arange(at, at + found.shape[1]), found.shape)], axis=1)
        order = np.argsort(-both, axis=1, kind="stable")[:, :n]
        best[open_], place[open_] = np.take_along_axis(both, order, 1), np.take_along_axis(where, order, 1)
    return best, np.where(np.isfinite(best), place, -1), made


def recommend_unseen(model: FactorModel, seen: DataFrame, user: str, item: str, n: int = 5) -> DataFrame:
    """For every trained user, the ``n`` highest-predicted items the user has not rated: (user, rank, item, predicted).

    Items are sent to every task, longest factors first, and each user meets
    only as many as could still be among its best.  More items than fit in
    ``ITEM_BYTES`` are left to MLlib's blocks.
    """
    factors = model.als.itemFactors
    if factors.count() * (model.als.rank * 4 + 8) > ITEM_BYTES:
        return recommend_in_blocks(model, seen, user, item, n)
    table = factors.toArrow().combine_chunks()
    ids = table["id"].to_numpy()
    items = np.array(table["features"].to_pylist(), dtype=np.float32).reshape(len(ids), model.als.rank)
    order = np.lexsort((ids, -np.linalg.norm(items, axis=1)))
    shared = factors.sparkSession.sparkContext.broadcast((ids[order], items[order]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, items = shared.value
        by_id = np.argsort(ids)
        for batch in batches:
            for part in (batch.slice(at, 1024) for at in range(0, len(batch), 1024)):
                users = np.array(part["features"].to_pylist(), dtype=np.float32)
                counts = part["seen"].value_lengths().to_numpy()
                rows = by_id[np.searchsorted(ids, part["seen"].flatten().to_numpy(), sorter=by_id)]
                by_item = np.argsort(rows, kind="stable")
                best, place, _ = top_products(users, items, (np.repeat(np.arange(len(part)), counts)[by_item], rows[by_item]), n)
                u, rank = np.nonzero(place >= 0)
                yield pa.RecordBatch.from_arrays([part["id"].take(pa.array(u)), pa.array(rank + 1, pa.int32()), pa.array(ids[place[u, rank]], pa.int32()),
                                                  pa.array(best[u, rank].astype(np.float64))], names=["__u", "rank", "__i", "predicted"])

    rated = (seen.join(model.users, user).join(model.items, item).groupBy(F.col("__u").alias("id")).agg(F.collect_set("__i").alias("seen")))
    known = model.als.userFactors.join(rated, "id", "left").select("id", "features", F.coalesce("seen", F.array().cast("array<int>")).alias("seen"))
    return (known.mapInArrow(search, "__u int, rank int, __i int, predicted double")
            .join(model.users, "__u").join(model.items, "__i").select(user, "rank", item, "predicted"))


def recommend_in_blocks(model: FactorModel, seen: DataFrame, user: str, item: str, n: int = 5) -> DataFrame:
    """The same as :func:`recommend_unseen`, for any number of items.

    MLlib returns the top k items per user including seen ones.  Users are
    grouped by how many items they have seen, rounded up to a power of two,
    and each group asks for n + that many items; the seen ones are then
    dropped.  Every user gets exactly the unseen top n with a bounded number
    of jobs (one per size class), whatever the largest history.
    """
    seen = stored(seen.join(model.users, user).join(model.items, item).select("__u", "__i").distinct())
    per_user = seen.groupBy("__u").agg(F.count(F.lit(1)).alias("__seen"))
    per_user = stored(per_user.select("__u", F.pow(F.lit(2), F.ceil(F.log2("__seen"))).cast("long").alias("__class")))
    classes = sorted(r[0] for r in per_user.select("__class").distinct().collect())
    parts = [model.als.recommendForUserSubset(per_user.where(F.col("__class") == c).select("__u"), n + c) for c in classes]
    if not parts:
        return model.users.join(model.items).select(user, F.lit(1).alias("rank"), item, F.lit(0.0).alias("predicted")).limit(0)
    flat = reduce(DataFrame.unionByName, parts).select("__u", F.inline("recommendations")).select(
        "__u", "__i", F.col("rating").cast("double").alias("predicted"))
    w = Window.partitionBy("__u").orderBy(F.col("predicted").desc(), F.col("__i").asc())
    return (flat.join(seen, ["__u", "__i"], "left_anti")
            .withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .join(model.users, "__u").join(model.items, "__i").select(user, "rank", item, "predicted"))
