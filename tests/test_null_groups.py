"""Rows without a group form a group of their own in every grouped statistic."""

import random

import pytest
from quarry.plans import movies


@pytest.fixture(scope="module")
def rows(spark):
    r = random.Random(1)
    made_up = [(g, i % 2, r.randrange(10), r.randrange(10)) for g in (None, "a") for i in range(60)]
    # Both groups hold the same values, so all their figures must be equal.
    made_up[60:] = [("a", *row[1:]) for row in made_up[:60]]
    return spark.createDataFrame(made_up, "g string, arm int, x int, y int")


def same_figures(df):
    found = {None: [], "a": []}
    for r in df.collect():
        found[r.g].append(tuple(v for k, v in r.asDict().items() if k != "g"))
    flat = {g: [v for row in sorted(figures) for v in row] for g, figures in found.items()}
    assert flat[None] and flat[None] == pytest.approx(flat["a"])


def test_two_ratings_in_one_second_both_count(spark, tmp_path):
    rows = [(u, "0000001", rating, 5) for u in (1, 2) for rating in (2, 8)] + [(3, "0000001", 5, 5)] * 2
    spark.createDataFrame(rows, "user_id long, movie_id string, rating int, rating_ts long").write.parquet(str(tmp_path / "movie_ratings.parquet"))
    assert movies.ratings(spark, str(tmp_path)).count() == 5
