"""Model jobs: held-out quality against simple baselines, and their selection rules."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import messages, movies, promo, survey
from tests.conftest import data_root


@pytest.fixture(scope="module")
def sf01():
    return os.path.join(data_root(), "sf0.1")


def _majority_share(df, col):
    counts = [r["count"] for r in df.groupBy(col).count().collect()]
    return max(counts) / sum(counts)


def test_message_classifier_beats_majority(spark, sf01):
    cm = messages.message_confusion_matrix(spark, sf01)
    total = cm.agg(F.sum("count")).first()[0]
    acc = cm.where("actual = predicted").agg(F.sum("count")).first()[0] / total
    test = messages.labelled(spark, sf01).where("split = 'test'")
    assert acc >= _majority_share(test, "category") + 0.05
    assert cm.count() == messages.labelled(spark, sf01).select("category").distinct().count() ** 2


def test_message_training_rows_leave_their_file(spark, tmp_path):
    # Messages made up for the test; one file holds them all.
    spark.range(20_000).coalesce(1).selectExpr(
        "id AS message_id", "concat('help ', id) AS text", "'' AS original", "'direct' AS genre",
        "'Action' AS category", "1.0D AS category_confidence").write.parquet(f"{tmp_path}/messages.parquet")
    train = messages.labelled(spark, str(tmp_path)).where("split = 'train'")
    sizes = [r["count"] for r in train.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) > 14_000 and max(sizes) <= 8_192


def test_naive_bayes_beats_majority(spark, sf01):
    row = messages.message_naive_bayes(spark, sf01).first()
    test = messages.labelled(spark, sf01).where("split = 'test'")
    assert row.accuracy > _majority_share(test, "category")


def test_grid_search_chooses_one(spark):
    rows = messages.message_grid_search(spark, os.path.join(data_root(), "sf0.01")).collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1
    best = max(r.f1 for r in rows)
    assert [r for r in rows if r.chosen][0].f1 == best


def test_factor_model_beats_movie_means(spark, sf01):
    scored, train = movies.train_and_score(spark, sf01)
    means = train.groupBy("movie_id").agg(F.avg("rating").alias("m"))
    overall = train.agg(F.avg("rating")).first()[0]
    rows = scored.where(F.col("predicted").isNotNull()).join(means, "movie_id", "left")
    base = rows.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.coalesce("m", F.lit(overall)), 2)))).first()[0]
    rmse = movies.rating_factor_model(spark, sf01).first().rmse
    assert rmse < base


def test_balanced_ensemble_auc(spark, sf01):
    assert promo.purchase_balanced_ensemble(spark, sf01).first().auc >= 0.6


def test_targeting_beats_promoting_everyone(spark, sf01):
    row = promo.promotion_targeting(spark, sf01).first()
    assert row.irr > row.irr_all and row.nir > row.nir_all


def test_salary_cutoffs_choose_best(spark, sf01):
    rows = survey.salary_feature_cutoffs(spark, sf01).collect()
    chosen = [r for r in rows if r.chosen]
    assert len(chosen) == 1
    assert chosen[0].r2_validation >= max(r.r2_validation for r in rows) - 0.01


def test_lowest_rows_are_exact(spark):
    from pyspark.sql import functions as F

    from quarry.operators.models import lowest_rows
    df = spark.range(5000).withColumn("u", F.round(F.rand(3), 3)).cache()
    ordered = [r.id for r in df.orderBy("u", "id").collect()]
    for n in (0, 1, 137, 4999, 5000):
        assert sorted(r.id for r in lowest_rows(df, F.col("u"), "id", n).collect()) == sorted(ordered[:n])


def test_a_term_seen_once_reaches_the_features(spark):
    from quarry.plans.messages import message_features
    train = spark.createDataFrame([(["common", "once"], "A", 0.0), (["common"], "B", 1.0)], "tokens array<string>, category string, verb double")
    once = spark.createDataFrame([(["once"], "A", 0.0)], train.schema)
    assert message_features(train).transform(once).first().features.numNonzeros() == 1
