"""Model training and evaluation with MLlib pipelines.

Everything that is learned (means, levels, vocabularies, weights) is learned
on training rows only and kept in a ``PipelineModel`` that can be saved and
reloaded for scoring.  Splits are decided by a hash of (seed, key), so the
same seed gives the same split on any partitioning or row order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, IDF, Imputer, Normalizer,
                                OneHotEncoder, StringIndexer, VectorAssembler, VectorSlicer)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param.shared import HasLabelCol, HasPredictionCol
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.relational import with_scalars

#: Blocks of vectors while they are small; each two of them are one task of a nearest-neighbour search.
BLOCKS = 24
#: Most training rows of a task.
TRAINING_ROWS = 8192


# -- splits ----------------------------------------------------------------------------------

def unit_hash(key: str | Column, seed: int) -> Column:
    """A number in [0, 1) fixed by (seed, key): the first 8 hex digits of md5("seed:key") / 16^8."""
    k = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), k.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(4294967296.0)


def split_random(df: DataFrame, key: str, weights: dict[str, float], seed: int = 42, out: str = "split") -> DataFrame:
    """Label each row with a split name; shares follow ``weights`` (in order) up to sampling noise."""
    total = sum(weights.values())
    u = unit_hash(key, seed)
    expr = None
    edge = 0.0
    for name, w in weights.items():
        edge += w / total
        cond = u < F.lit(edge)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn(out, expr.otherwise(F.lit(list(weights)[-1])))


def unit_hash_sql(key: str, seed: int) -> str:
    """The same number in DuckDB SQL."""
    return f"CAST(('0x' || substr(md5('{seed}:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) / 4294967296.0"


def spread(rows: DataFrame, key: str, per_task: int = TRAINING_ROWS) -> DataFrame:
    """``rows`` in partitions of about ``per_task`` rows at most, however few files they come from.

    Tree learners keep every feature of a row in memory, so a task must not
    hold rows in proportion to the table.
    """
    tasks = math.ceil(rows.count() / per_task)
    return rows.repartition(tasks, key) if tasks > 1 else rows


# -- features ----------------------------------------------------------------------------------

def fit_features(train: DataFrame, string_cols: Sequence[str], numeric_cols: Sequence[str],
                 out: str = "features") -> tuple[PipelineModel, list[str]]:
    """Fit mean imputation of numeric columns and indicators of string columns on ``train``.

    Levels are sorted ascending and the first level gets no indicator; NULL
    and levels unseen at fit time give all zeros.  Indicators stay sparse.
    Returns the fitted model (standard MLlib stages, so it saves and reloads)
    and the feature names in vector order: numeric column names, then
    ``column_level`` indicators.
    """
    stages: list = []
    inputs: list[str] = []
    names: list[str] = list(numeric_cols)
    data = train
    if numeric_cols:
        imputed = [f"__num_{c}" for c in numeric_cols]
        imputer = Imputer(inputCols=list(numeric_cols), outputCols=imputed, strategy="mean").fit(data)
        stages.append(imputer)
        inputs += imputed
    if string_cols:
        indexer = StringIndexer(inputCols=list(string_cols), outputCols=[f"__idx_{c}" for c in string_cols],
                                stringOrderType="alphabetAsc", handleInvalid="keep").fit(data)
        data = indexer.transform(data)
        encoder = OneHotEncoder(inputCols=[f"__idx_{c}" for c in string_cols],
                                outputCols=[f"__vec_{c}" for c in string_cols], dropLast=False,
                                handleInvalid="keep").fit(data)
        stages += [indexer, encoder]
        for c, labels in zip(string_cols, indexer.labelsArray):
            levels = list(labels)
            if len(levels) < 2:
                continue
            stages.append(VectorSlicer(inputCol=f"__vec_{c}", outputCol=f"__ind_{c}",
                                       indices=list(range(1, len(levels)))))
            inputs.append(f"__ind_{c}")
            names += [f"{c}_{lv}" for lv in levels[1:]]
    stages.append(VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="keep"))
    return PipelineModel(stages=stages), names


def r2_table(df: DataFrame, y: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """n and R^2 = 1 - SSE/SST per group."""
    keys = list(by)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        (1 - F.sum(F.pow(F.col(y) - F.col(pred), 2)) / (F.count(F.lit(1)) * F.var_pop(y))).alias("r2"))


# -- classification metrics -----------------------------------------------------------------------

def confusion_matrix(pred: DataFrame, actual: str, predicted: str, classes: DataFrame | None = None) -> DataFrame:
    """Counts per (actual, predicted) over every pair of classes, zeros included."""
    counts = pred.groupBy(F.col(actual).alias("actual"), F.col(predicted).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    if classes is None:
        classes = pred.select(F.col(actual).alias("c")).union(pred.select(F.col(predicted).alias("c"))).distinct()
    cls = F.broadcast(classes.select(F.col(classes.columns[0]).alias("c")))
    grid = cls.select(F.col("c").alias("actual")).join(cls.select(F.col("c").alias("predicted")), how="inner",
                                                       on=F.lit(True))
    return grid.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def classification_report(pred: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Per class seen among actual labels: support, precision, recall and F1 (0 when undefined)."""
    tp = F.count(F.when(F.col(actual) == F.col(predicted), 1))
    per_actual = pred.groupBy(F.col(actual).alias("class")).agg(F.count(F.lit(1)).alias("support"),
                                                               tp.alias("tp"))
    per_pred = pred.groupBy(F.col(predicted).alias("class")).agg(F.count(F.lit(1)).alias("predicted_n"))
    r = per_actual.join(per_pred, "class", "left").fillna(0, ["predicted_n"])
    precision = F.when(F.col("predicted_n") > 0, F.col("tp") / F.col("predicted_n")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return r.select("class", F.col("support").cast("long"), precision.alias("precision"), recall.alias("recall"),
                    f1.alias("f1"))


def accuracy(pred: DataFrame, actual: str, predicted: str) -> Column:
    return F.avg(F.when(F.col(actual) == F.col(predicted), 1.0).otherwise(0.0))


class MacroF1Evaluator(Evaluator, HasLabelCol, HasPredictionCol):
    """Unweighted mean of per-class F1 over the classes present among the labels."""

    def __init__(self, labelCol: str = "label", predictionCol: str = "prediction"):
        super().__init__()
        self._set(labelCol=labelCol, predictionCol=predictionCol)

    def _evaluate(self, dataset: DataFrame) -> float:
        rep = classification_report(dataset, self.getLabelCol(), self.getPredictionCol())
        return float(rep.agg(F.avg("f1")).first()[0] or 0.0)

    def isLargerBetter(self) -> bool:
        return True


# -- text features ---------------------------------------------------------------------------------

def fit_smooth_tfidf(train: DataFrame, tokens: str, vocab: Sequence[str], out: str = "tfidf") -> PipelineModel:
    """Counts over a fixed vocabulary, times (ln((N+1)/(df+1)) + 1) with document frequencies from
    ``train``, L2-normalised; standard stages, so the model saves and reloads."""
    counter = CountVectorizerModel.from_vocabulary(list(vocab), inputCol=tokens, outputCol="__tf")
    idf = IDF(inputCol="__tf", outputCol="__idf").fit(counter.transform(train)).idf.toArray()
    scale = ElementwiseProduct(inputCol="__tf", outputCol="__tfidf", scalingVec=DenseVector(idf + 1.0))
    return PipelineModel(stages=[counter, scale, Normalizer(inputCol="__tfidf", outputCol=out, p=2.0)])


def top_terms(train: DataFrame, tokens: str, size: int | None = None, max_df: float = 1.0,
              min_df: int = 1) -> list[str]:
    """Vocabulary learned from training rows: most frequent terms (ties by term), optionally capped
    at ``size`` and skipping terms in more than ``max_df`` of the rows."""
    n = train.count()
    counts = (train.select(F.monotonically_increasing_id().alias("__d"), F.explode(tokens).alias("term"))
              .groupBy("term").agg(F.count(F.lit(1)).alias("occ"), F.count_distinct("__d").alias("df")))
    counts = counts.where((F.col("df") <= n * max_df) & (F.col("df") >= min_df))
    ordered = counts.orderBy(F.col("occ").desc(), F.col("term").asc())
    if size is not None:
        ordered = ordered.limit(size)
    return [r[0] for r in ordered.select("term").collect()]


def lowest_rows(df: DataFrame, draw: F.Column, key: str, n: int, slices: int = 1024) -> DataFrame:
    """The ``n`` rows with the lowest ``draw`` (between 0 and 1), ties by ``key``.

    Counts per slice of the range tell in which slice the last row lies, so
    only the rows of that slice are sorted.
    """
    drawn = df.withColumn("__draw", draw).withColumn("__slice", F.floor(F.col("__draw") * slices))
    taken, cut = 0, slices + 1
    for at, size in sorted(map(tuple, drawn.groupBy("__slice").count().collect())):
        if taken + size > n:
            cut = at
            break
        taken += size
    last = drawn.where(F.col("__slice") == cut).orderBy("__draw", key).limit(n - taken)
    return drawn.where(F.col("__slice") < cut).union(last).drop("__draw", "__slice")


# -- imbalanced ensembles -------------------------------------------------------------------------------

def fit_balanced_ensemble(train: DataFrame, features: str, label: str, bags: int = 10, seed: int = 42,
                          max_iter: int = 20, max_depth: int = 3, parallel: int = 4) -> list:
    """Boosted trees on class-balanced samples: every positive row plus a seeded sample of exactly as
    many negative rows (all, if there are fewer), one model per bag.

    Bags are independent, so their fits are submitted as concurrent Spark
    jobs from ``parallel`` driver threads.  ``train`` needs a ``__key``
    column that seeds the negative sampling.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml.classification import GBTClassifier
    train = train.select("__key", features, label).cache()
    counts = {r[0]: r[1] for r in train.groupBy(label).count().collect()}
    pos, neg = counts.get(1, 0), counts.get(0, 0)
    positive, negative = train.where(F.col(label) == 1), train.where(F.col(label) == 0)

    def fit(b: int):
        draw = unit_hash(F.concat_ws(":", F.lit(b), F.col("__key")), seed)
        sample = positive.union(lowest_rows(negative, draw, "__key", min(pos, neg)))
        gbt = GBTClassifier(featuresCol=features, labelCol=label, maxIter=max_iter, maxDepth=max_depth,
                            seed=seed + b)
        return gbt.fit(sample)

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        models = list(pool.map(fit, range(bags)))
    train.unpersist()
    return models


def ensemble_score(models: list, df: DataFrame, features: str, out: str = "score") -> DataFrame:
    """Mean positive-class probability over the bagged models."""
    scored = df
    cols = []
    for i, m in enumerate(models):
        p = f"__p{i}"
        scored = m.setProbabilityCol(p).setPredictionCol(f"__y{i}").setRawPredictionCol(f"__r{i}").transform(scored)
        scored = scored.withColumn(p, vector_to_array(p)[1]).drop(f"__y{i}", f"__r{i}")
        cols.append(p)
    return scored.withColumn(out, sum((F.col(c) for c in cols), F.lit(0.0)) / len(cols)).drop(*cols)


def auc(df: DataFrame, score: str, label: str) -> float:
    """Area under the ROC curve (ties handled by the evaluator's thresholding)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    return BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                         metricName="areaUnderROC").evaluate(df)


# -- vectors ---------------------------------------------------------------------------------------------

def gram_spectrum(df: DataFrame, vec: str, dim: int) -> np.ndarray:
    """Eigenvalues (descending) of A^T A for the rows of ``vec``, i.e. the squared singular values of A.

    Tasks add up one dim x dim matrix each, over whole Arrow batches; Spark
    sums these cell by cell, so only dim x dim numbers reach the driver.
    """
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim))
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(dim * dim)), pa.array(total.ravel())], names=["cell", "value"])

    cells = (df.select(F.col(vec).cast("array<double>")).mapInArrow(products, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).collect())
    gram = np.zeros(dim * dim)
    for cell, value in cells:
        gram[cell] = value
    gram = gram.reshape(dim, dim)
    vals = np.linalg.eigvalsh(gram)[::-1]
    return np.clip(vals, 0.0, None)


def _nearest(keys: np.ndarray, vectors: np.ndarray, other_keys: np.ndarray, others: np.ndarray, k: int,
             tile: int = 1 << 22) -> Iterator[tuple[np.ndarray, ...]]:
    """Keys, their ``k`` nearest others, and both distances, for some rows at a time."""
    # Of equal vectors only the first k + 1 can matter, one of which may be the row itself.
    by_vector = np.lexsort((other_keys, np.unique(others, axis=0, return_inverse=True)[1].ravel()))
    same = np.concatenate([[False], (others[by_vector[1:]] == others[by_vector[:-1]]).all(1)])
    place = np.arange(len(same)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(same))))
    kept = by_vector[place <= k]
    other_keys, others = other_keys[kept], others[kept]
    m = min(k, len(other_keys))
    lengths = (others * others).sum(1)
    step = max(1, tile // len(others))
    for at in range(0, len(keys), step):
        qk, qv = keys[at:at + step], vectors[at:at + step]
        d2 = qv @ (-2 * others.T)
        d2 += (qv * qv).sum(1)[:, None]
        d2 += lengths
        np.maximum(d2, 0.0, out=d2)
        d2[qk[:, None] == other_keys] = np.inf
        # Candidates: everything within a small margin of each row's m-th smallest value, so ties and
        # rounding of the expanded formula cannot drop a true neighbour; they are then ranked by the
        # directly computed distance and the neighbour id.
        kth = np.partition(d2, m - 1, axis=1)[:, m - 1]
        rows, cols = np.nonzero(d2 <= (kth + 1e-9 * np.maximum(kth, 1.0))[:, None])
        finite = np.isfinite(d2[rows, cols])
        rows, cols = rows[finite], cols[finite]
        diff = qv[rows] - others[cols]
        dist, man = np.sqrt((diff * diff).sum(1)), np.abs(diff).sum(1)
        order = np.lexsort((other_keys[cols], dist, rows))
        rows, cols, dist, man = rows[order], cols[order], dist[order], man[order]
        first = np.arange(len(rows)) - np.searchsorted(rows, rows, side="left") < m
        yield qk[rows[first]], other_keys[cols[first]], dist[first], man[first]


def block_count(rows: int, block_size: int) -> int:
    """Into how many blocks to cut ``rows`` vectors; every vector is copied so many times."""
    return max(1, math.ceil(rows / block_size), min(math.ceil(rows / 4096), BLOCKS))


def nearest_neighbors(df: DataFrame, key: str, vec: str, k: int = 5, block_size: int = 1 << 15) -> DataFrame:
    """Exact k nearest other rows by Euclidean distance, with Manhattan distance alongside.

    Rows are hashed into blocks; every two blocks meet in one task that works
    out their distances with NumPy, a tile at a time, and keeps only each row's
    k best.  The winners of all meetings are then reduced to the final k.  A
    row is copied once per block, and blocks grow up to ``block_size`` rows
    before they become more than ``BLOCKS``, so what moves grows with the rows.
    The work is quadratic, as an exact search of all pairs must be.
    """
    blocks = block_count(df.count(), block_size)
    rows = df.select(F.col(key).alias("key"), F.col(vec).cast("array<double>").alias("vector"),
                     F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int").alias("block"))
    met = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "key", "vector")

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        block, keys = table["block"].to_numpy(), table["key"].to_numpy()
        vectors = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in table["vector"].chunks]).reshape(len(keys), -1)
        sides = [(keys[block == b], vectors[block == b]) for b in (low, high)]
        for own, others in [sides] if low == high else [sides, sides[::-1]]:
            if len(own[0]) and len(others[0]):
                for found in _nearest(*own, *others, k):
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], names=["query", "neighbor", "distance", "manhattan"])

    pairs = met.groupBy("low", "high").applyInArrow(meet, "query long, neighbor long, distance double, manhattan double")
    w = Window.partitionBy("query").orderBy(F.col("distance").asc(), F.col("neighbor").asc())
    return (pairs.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
            .select(F.col("query").alias(key), "rank", F.col("neighbor").alias("neighbor_id"), "distance",
                    "manhattan"))


def simple_regression(df: DataFrame, x: str, y: str, intercept: bool = True) -> DataFrame:
    """One-feature least squares: n, slope, intercept and R^2.

    Without an intercept the slope is sum(xy) / sum(x^2) and R^2 is
    1 - SSE / sum(y^2), as MLlib reports it.
    """
    if intercept:
        ok = F.var_pop(x) > 0
        return df.agg(F.count(F.lit(1)).alias("n"), F.when(ok, F.regr_slope(y, x)).alias("slope"),
                      F.when(ok, F.regr_intercept(y, x)).alias("intercept"), F.when(ok, F.regr_r2(y, x)).alias("r2"))
    sums = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(x) * F.col(y)).alias("sxy"),
                  F.sum(F.col(x) * F.col(x)).alias("sxx"), F.sum(F.col(y) * F.col(y)).alias("syy"))
    slope = F.col("sxy") / F.col("sxx")
    sse = F.col("syy") - 2 * slope * F.col("sxy") + slope * slope * F.col("sxx")
    return sums.select("n", slope.alias("slope"), F.lit(0.0).alias("intercept"), (1 - sse / F.col("syy")).alias("r2"))


def regression_metrics(df: DataFrame, y: str, pred: str) -> DataFrame:
    """R^2, MSE and RMSE of predictions (rows with a prediction)."""
    scored = df.where(F.col(pred).isNotNull() & F.col(y).isNotNull())
    mse = F.avg(F.pow(F.col(y) - F.col(pred), 2))
    return scored.agg(F.count(F.lit(1)).alias("n"), (1 - mse / F.var_pop(y)).alias("r2"), mse.alias("mse"),
                      F.sqrt(mse).alias("rmse"))


def classification_metrics(pred: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Accuracy, macro precision, recall and F1, and balanced accuracy (mean recall)."""
    rep = classification_report(pred, actual, predicted)
    acc = pred.agg(accuracy(pred, actual, predicted).alias("accuracy"))
    macro = rep.agg(F.avg("precision").alias("precision"), F.avg("recall").alias("recall"),
                    F.avg("f1").alias("f1"), F.avg("recall").alias("balanced_accuracy"))
    return with_scalars(acc, macro)
