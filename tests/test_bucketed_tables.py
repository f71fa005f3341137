"""Bucketed catalogue tables: right totals, and joins that move no rows."""

import pytest

from quarry.plans import movies
from tests.oracle import assert_same


@pytest.fixture
def no_broadcast(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_join_needs_no_exchange(spark, sf001, no_broadcast):
    rated, catalogue = movies.store_rated_movies(spark, sf001, buckets=4)
    joined = catalogue.join(rated, "movie_id")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert joined.count() == movies.ratings(spark, sf001).count()


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_totals(spark, request, folder):
    root = request.getfixturevalue(folder)
    assert_same(movies.stored_movie_totals(spark, root), root, movies.STORED_MOVIE_TOTALS_SQL)


def test_history_needs_no_exchange_and_runs_again(spark, sf001, no_broadcast):
    expected = movies.ratings(spark, sf001).count()
    for _ in range(2):
        rated, catalogue = movies.store_rating_history(spark, sf001, buckets=4)
        plan = movies.yearly_ratings(rated, catalogue)._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert spark.table("rating_history").count() == expected
