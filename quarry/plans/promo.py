"""Jobs over the randomised promotion trial (``promo_trial``).

Customers were randomly offered a promotion ('Yes') or not ('No'); purchases
are rare.  Revenue per purchase is 10 and each promotion costs 0.15.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import models as md
from quarry.operators.aggregates import median_split_means
from quarry.operators.experiments import incremental_value
from quarry.operators.relational import with_scalars
from quarry.sources.tables import table

FEATURES = ["v1", "v2", "v3", "v4", "v5", "v6", "v7"]
SEED = 42
REVENUE, COST = 10.0, 0.15


def _trial(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "promo_trial")


def promo_median_split(spark: SparkSession, root: str) -> DataFrame:
    """Purchase rate at or above versus below each feature's median, per promotion arm."""
    return median_split_means(_trial(spark, root), FEATURES, "purchase", by=["promotion"])


def _feature_union_sql() -> str:
    return " UNION ALL ".join(f"SELECT promotion, '{f}' AS feature, CAST({f} AS DOUBLE) AS x, purchase FROM promo_trial"
                              for f in FEATURES)


PROMO_MEDIAN_SPLIT_SQL = f"""
WITH l AS ({_feature_union_sql()}),
m AS (SELECT promotion, feature, quantile_cont(x, 0.5) AS median FROM l GROUP BY ALL)
SELECT l.promotion, l.feature, m.median, AVG(CASE WHEN l.x >= m.median THEN l.purchase END) AS rate_high,
       AVG(CASE WHEN l.x < m.median THEN l.purchase END) AS rate_low
FROM l JOIN m USING (promotion, feature) GROUP BY l.promotion, l.feature, m.median
"""


def promo_standardized(spark: SparkSession, root: str) -> DataFrame:
    """Each customer's features centred and divided by the sample standard deviation (0 when constant)."""
    t = _trial(spark, root)
    stats = t.agg(*[F.avg(f).alias(f"__m_{f}") for f in FEATURES], *[F.stddev_samp(f).alias(f"__s_{f}") for f in FEATURES])
    z = [F.when(F.col(f"__s_{f}") > 0, (F.col(f) - F.col(f"__m_{f}")) / F.col(f"__s_{f}")).otherwise(0.0) for f in FEATURES]
    return with_scalars(t, stats).select("customer_id", F.array(*z).alias("features"))


PROMO_STANDARDIZED_SQL = f"""
WITH s AS (SELECT {", ".join(f"AVG({f}) AS m_{f}, STDDEV_SAMP({f}) AS s_{f}" for f in FEATURES)} FROM promo_trial)
SELECT customer_id, [{", ".join(f"CASE WHEN s_{f} > 0 THEN ({f} - m_{f}) / s_{f} ELSE 0.0 END" for f in FEATURES)}] AS features
FROM promo_trial, s
"""


def promo_split(spark: SparkSession, root: str) -> DataFrame:
    """Customers per seeded split: train 0.7, valid 0.15, test 0.15, decided by customer_id alone."""
    s = md.split_random(_trial(spark, root), "customer_id", {"train": 0.7, "valid": 0.15, "test": 0.15}, SEED)
    return s.groupBy("split").agg(F.count(F.lit(1)).alias("customers"))


PROMO_SPLIT_SQL = f"""
WITH u AS (SELECT {md.unit_hash_sql('customer_id', SEED)} AS u FROM promo_trial)
SELECT CASE WHEN u < 0.7 THEN 'train' WHEN u < 0.85 THEN 'valid' ELSE 'test' END AS split,
       CAST(COUNT(*) AS BIGINT) AS customers
FROM u GROUP BY 1
"""


def promotion_value(spark: SparkSession, root: str) -> DataFrame:
    """Incremental response rate and net incremental revenue of the promotion."""
    return incremental_value(_trial(spark, root), F.col("promotion") == "Yes", "purchase", REVENUE, COST)


PROMOTION_VALUE_SQL = """
SELECT CAST(COUNT(*) FILTER (WHERE promotion = 'Yes') AS BIGINT) AS n_treated,
       CAST(COUNT(*) FILTER (WHERE promotion <> 'Yes') AS BIGINT) AS n_control,
       CAST(SUM(CASE WHEN promotion = 'Yes' THEN purchase ELSE 0 END) AS BIGINT) AS purchases_treated,
       CAST(SUM(CASE WHEN promotion <> 'Yes' THEN purchase ELSE 0 END) AS BIGINT) AS purchases_control,
       SUM(CASE WHEN promotion = 'Yes' THEN purchase ELSE 0 END) * 1.0 / COUNT(*) FILTER (WHERE promotion = 'Yes')
         - SUM(CASE WHEN promotion <> 'Yes' THEN purchase ELSE 0 END) * 1.0 / COUNT(*) FILTER (WHERE promotion <> 'Yes') AS irr,
       CAST(10 * SUM(CASE WHEN promotion = 'Yes' THEN purchase ELSE 0 END) - 0.15 * COUNT(*) FILTER (WHERE promotion = 'Yes')
         - 10 * SUM(CASE WHEN promotion <> 'Yes' THEN purchase ELSE 0 END) AS DOUBLE) AS nir
FROM promo_trial
"""


def _features(df: DataFrame) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        df.withColumn("__key", F.col("customer_id")))


def _split(spark: SparkSession, root: str) -> DataFrame:
    return md.split_random(_trial(spark, root), "customer_id", {"train": 0.7, "test": 0.3}, SEED)


def purchase_balanced_ensemble(spark: SparkSession, root: str, bags: int = 10) -> DataFrame:
    """Purchase model among promoted customers: boosted trees on 10 class-balanced bags, held-out AUC."""
    rows = _features(_split(spark, root).where(F.col("promotion") == "Yes")).cache()
    train, test = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    models = md.fit_balanced_ensemble(train, "features", "purchase", bags=bags, seed=SEED)
    scored = md.ensemble_score(models, test, "features", "score")
    area = md.auc(scored.withColumn("purchase", F.col("purchase").cast("double")), "score", "purchase")
    return spark.createDataFrame([(train.count(), test.count(), float(area))], "n_train bigint, n_test bigint, auc double")


def promotion_targeting(spark: SparkSession, root: str, bags: int = 10, share: float = 0.3) -> DataFrame:
    """Promote the held-out customers the purchase model scores in its top 30%; compare IRR and NIR
    of that choice with promoting everyone held out."""
    rows = _features(_split(spark, root)).cache()
    train = rows.where((F.col("split") == "train") & (F.col("promotion") == "Yes"))
    test = rows.where(F.col("split") == "test")
    models = md.fit_balanced_ensemble(train, "features", "purchase", bags=bags, seed=SEED)
    scored = md.ensemble_score(models, test, "features", "score").cache()
    cut = scored.agg(F.percentile_approx("score", 1 - share, 100_000).alias("__cut"))
    chosen = with_scalars(scored, cut).where(F.col("score") >= F.col("__cut"))
    treated = F.col("promotion") == "Yes"
    sel = incremental_value(chosen, treated, "purchase", REVENUE, COST).select(
        (F.col("n_treated") + F.col("n_control")).alias("selected"), "irr", "nir")
    base = incremental_value(scored, treated, "purchase", REVENUE, COST).select(
        F.col("irr").alias("irr_all"), F.col("nir").alias("nir_all"))
    return with_scalars(sel, base).select(F.col("selected").cast("long"), "irr", "nir", "irr_all", "nir_all")


# Customer groups by the values of these features.
GROUP_FEATURES = ["v1", "v4", "v5", "v6", "v7"]


def promotion_break_even(spark: SparkSession, root: str) -> DataFrame:
    """Treated purchases needed for the promotion to pay, overall and per customer group, against those it brought.

    A treated purchase earns 10, a promotion costs 0.15, and control purchases
    would have earned 10 anyway: control + 0.015 per treated customer are
    needed.  Whole numbers are kept in integer arithmetic.
    """
    groups = F.array(F.struct(F.lit("all").alias("feature"), F.lit(0).alias("value")),
                     *[F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in GROUP_FEATURES])
    treated = F.col("promotion") == "Yes"
    c = _trial(spark, root).select("purchase", treated.alias("treated"), F.explode(groups).alias("g")).groupBy("g.feature", "g.value").agg(
        F.count(F.when(F.col("treated"), 1)).alias("n_treated"),
        F.sum(F.when(F.col("treated"), F.col("purchase")).otherwise(0)).cast("long").alias("purchases_treated"),
        F.sum(F.when(~F.col("treated"), F.col("purchase")).otherwise(0)).cast("long").alias("purchases_control"))
    c = c.withColumn("needed", F.expr("purchases_control + (15 * n_treated + 999) div 1000"))
    gap = F.col("purchases_control") + F.lit(0.015) * F.col("n_treated") - F.col("purchases_treated")
    return c.select("feature", "value", "n_treated", "purchases_treated", "purchases_control", "needed",
                    (F.col("needed") - F.col("purchases_treated")).alias("missing"),
                    F.try_divide(100 * gap, "purchases_treated").alias("increase_pct"))


PROMOTION_BREAK_EVEN_SQL = f"""
WITH g AS (SELECT 'all' AS feature, 0 AS value, promotion, purchase FROM promo_trial
           {" ".join(f"UNION ALL SELECT '{f}', {f}, promotion, purchase FROM promo_trial" for f in GROUP_FEATURES)}),
c AS (SELECT feature, value, COUNT(*) FILTER (WHERE promotion = 'Yes') AS n,
             CAST(coalesce(SUM(purchase) FILTER (WHERE promotion = 'Yes'), 0) AS BIGINT) AS t,
             CAST(coalesce(SUM(purchase) FILTER (WHERE promotion <> 'Yes'), 0) AS BIGINT) AS k FROM g GROUP BY 1, 2)
SELECT feature, CAST(value AS INTEGER) AS value, n AS n_treated, t AS purchases_treated, k AS purchases_control,
       k + (15 * n + 999) // 1000 AS needed, k + (15 * n + 999) // 1000 - t AS missing,
       CASE WHEN t > 0 THEN 100 * (k + CAST(0.015 AS DOUBLE) * n - t) / t END AS increase_pct
FROM c
"""
