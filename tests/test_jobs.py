"""Jobs without an exact SQL answer, checked by their stated tolerance or by invariants."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from quarry.plans import messages, movies, playlog, promo
from tests.conftest import data_root


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_root(), "sf0.01")


def test_daily_listeners_within_five_percent(spark, root):
    est = {r.day: r.listeners_est for r in playlog.daily_listeners_approx(spark, root).collect()}
    log = spark.read.parquet(f"{root}/play_log.parquet").where("page = 'NextSong' AND user_id <> ''")
    exact = {r.day: r.n for r in log.groupBy(F.to_date(F.timestamp_millis("ts")).alias("day"))
             .agg(F.count_distinct("user_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_promo_split_is_stable_and_close_to_weights(spark):
    root = os.path.join(data_root(), "sf0.1")
    got = {r.split: r.customers for r in promo.promo_split(spark, root).collect()}
    total = sum(got.values())
    assert total == spark.read.parquet(f"{root}/promo_trial.parquet").count()
    for name, w in {"train": 0.7, "valid": 0.15, "test": 0.15}.items():
        assert abs(got[name] / total - w) <= 0.01
    shuffled = spark.read.parquet(f"{root}/promo_trial.parquet").repartition(7)
    from quarry.operators.models import split_random
    again = split_random(shuffled, "customer_id", {"train": 0.7, "valid": 0.15, "test": 0.15}, 42)
    assert {r.split: r["count"] for r in again.groupBy("split").count().collect()} == got


def test_factor_recommendations_laws(spark, root):
    recs = movies.factor_recommendations(spark, root).cache()
    seen = spark.read.parquet(f"{root}/movie_ratings.parquet").select("user_id", "movie_id").distinct()
    assert recs.join(seen, ["user_id", "movie_id"], "left_semi").count() == 0
    assert recs.groupBy("user_id", "movie_id").count().where("count > 1").count() == 0
    w = recs.alias("a").join(recs.alias("b"), (F.col("a.user_id") == F.col("b.user_id"))
                             & (F.col("a.rank") + 1 == F.col("b.rank")))
    assert w.where(F.col("b.predicted") > F.col("a.predicted")).count() == 0


def test_temporal_split_law(spark, root):
    split = movies.ratings_temporal_split(spark, root)
    last_train = split.where("split = 'train'").agg(F.max("rating_ts")).first()[0]
    first_valid = split.where("split = 'valid'").agg(F.min("rating_ts")).first()[0]
    assert first_valid >= last_train


def test_stems_cover_every_token(spark, root):
    stems = messages.message_stems(spark, root)
    tokens = messages.message_tokens(spark, root).select(F.explode("tokens").alias("token"))
    assert stems.count() == tokens.distinct().count()
    assert stems.agg(F.sum("n")).first()[0] == tokens.count()


def test_lemmas_keep_length(spark, root):
    lem = messages.message_lemmas(spark, root)
    assert lem.where(F.size("tokens") != F.size("lemmas")).count() == 0
