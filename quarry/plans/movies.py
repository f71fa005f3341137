"""Jobs over movie ratings and the movie catalogue.

``movie_ratings`` holds raw rating events: a user may rate a movie again
later, and exact repeats (same user, movie, rating and time) occur.  Most jobs work
on one row per (user, movie) carrying the highest rating given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import recommend as rc
from quarry.session import stored, work_dir
from quarry.sources.tables import table

RATING_KEY = ["user_id", "movie_id", "rating", "rating_ts"]
LIKE_THRESHOLD = 7
# Release years and genres of the filtered popularity list.
FILTER_YEARS = [2015, 2016, 2017, 2018, 2019, 2020]
FILTER_GENRES = ["Drama", "Comedy"]


def ratings(spark: SparkSession, root: str) -> DataFrame:
    """Rating events with exact repeats removed."""
    return table(spark, root, "movie_ratings").dropDuplicates(RATING_KEY)


def pair_ratings(spark: SparkSession, root: str) -> DataFrame:
    """One row per (user, movie): highest rating, first and last rating time."""
    return table(spark, root, "movie_ratings").groupBy("user_id", "movie_id").agg(
        F.max("rating").alias("rating"), F.min("rating_ts").alias("first_ts"), F.max("rating_ts").alias("last_ts"))


# -- catalogue ---------------------------------------------------------------------------

def parse_catalog(movies: DataFrame) -> DataFrame:
    """Title, release year, century and genre list of each catalogue row.

    The year is the four-digit group in parentheses that ends the title;
    earlier parentheses stay in the name.
    """
    year = F.regexp_extract("title", r"\((\d{4})\)\z", 1)
    year = F.when(year != "", year.cast("int"))
    name = F.when(year.isNotNull(), F.regexp_replace("title", r" ?\(\d{4}\)\z", "")).otherwise(F.col("title"))
    genres = F.when(F.col("genre").isNull(), F.array().cast("array<string>")).otherwise(
        F.transform(F.split("genre", r"\|"), lambda g: F.trim(g)))
    return movies.select(
        "movie_id", F.col("movie_id").cast("long").alias("movie_key"), name.alias("name"), year.alias("year"),
        F.when(year.isNotNull(), F.concat(F.substring(year.cast("string"), 1, 2), F.lit("xx"))).alias("century"),
        genres.alias("genres"))


def movie_catalog_clean(spark: SparkSession, root: str) -> DataFrame:
    """Parsed catalogue: numeric key, name, release year, century and genre list."""
    return parse_catalog(table(spark, root, "movies"))


_CATALOG_CTE = r"""
cat AS (
  SELECT movie_id, CAST(movie_id AS BIGINT) AS movie_key,
         CASE WHEN regexp_matches(title, '\((\d{4})\)$')
              THEN regexp_replace(title, ' ?\(\d{4}\)$', '') ELSE title END AS name,
         CASE WHEN regexp_matches(title, '\((\d{4})\)$')
              THEN CAST(regexp_extract(title, '\((\d{4})\)$', 1) AS INTEGER) END AS year,
         CASE WHEN genre IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_transform(string_split(genre, '|'), lambda g: trim(g)) END AS genres,
         title
  FROM movies
)"""

MOVIE_CATALOG_CLEAN_SQL = f"""
WITH {_CATALOG_CTE}
SELECT movie_id, movie_key, name, year,
       CASE WHEN year IS NOT NULL THEN substr(CAST(year AS VARCHAR), 1, 2) || 'xx' END AS century, genres
FROM cat
"""


def movie_genre_flags(spark: SparkSession, root: str) -> DataFrame:
    """For every movie and every genre of the catalogue, whether the movie has it."""
    cat = movie_catalog_clean(spark, root)
    return rc.with_catalog_flags(cat, "movie_id", "genres")


MOVIE_GENRE_FLAGS_SQL = f"""
WITH {_CATALOG_CTE},
g AS (SELECT DISTINCT unnest(genres) AS genre FROM cat)
SELECT c.movie_id, g.genre, CAST(list_contains(c.genres, g.genre) AS INTEGER) AS flag FROM cat c CROSS JOIN g
"""


# -- ratings per user and movie -------------------------------------------------------------

def user_histories(spark: SparkSession, root: str, min_movies: int = 3) -> DataFrame:
    """Per user with at least three movies: movies seen and movies liked (highest rating >= 7)."""
    pairs = (table(spark, root, "movie_ratings").repartition("user_id")
             .groupBy("user_id", "movie_id").agg(F.max("rating").alias("rating")))
    per_user = pairs.groupBy("user_id").agg(
        F.array_sort(F.collect_list("movie_id")).alias("seen"),
        F.array_sort(F.collect_list(F.when(F.col("rating") >= LIKE_THRESHOLD, F.col("movie_id")))).alias("liked"))
    return per_user.select("user_id", "seen", "liked", F.size("seen").cast("long").alias("n_seen"),
                           F.size("liked").cast("long").alias("n_liked")).where(F.col("n_seen") >= min_movies)


USER_HISTORIES_SQL = """
WITH p AS (SELECT user_id, movie_id, MAX(rating) AS rating FROM movie_ratings GROUP BY user_id, movie_id)
SELECT user_id, list_sort(list(movie_id)) AS seen,
       list_sort(coalesce(list(movie_id) FILTER (WHERE rating >= 7), CAST([] AS VARCHAR[]))) AS liked,
       CAST(COUNT(*) AS BIGINT) AS n_seen, CAST(COUNT(*) FILTER (WHERE rating >= 7) AS BIGINT) AS n_liked
FROM p GROUP BY user_id HAVING COUNT(*) >= 3
"""


def _popular(spark: SparkSession, root: str) -> DataFrame:
    return rc.rank_popular(ratings(spark, root), "movie_id", "rating", "rating_ts", min_ratings=5)


def popular_movies(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The n most popular movies: best mean rating, then most ratings, then latest rating."""
    order = [*rc.popular_order(), F.col("movie_id").asc()]
    top = _popular(spark, root).orderBy(*order).limit(n)
    titles = table(spark, root, "movies").select("movie_id", "title")
    ranked = rc.attach_rank(top, order)
    return (ranked.join(titles, "movie_id", "left")
            .select("rank", "movie_id", "title", "avg_rating", "n_ratings", "last_ts"))


_POPULAR_CTE = """
pop AS (
  SELECT movie_id, AVG(rating) AS avg_rating, CAST(COUNT(*) AS BIGINT) AS n_ratings, MAX(rating_ts) AS last_ts
  FROM (SELECT DISTINCT user_id, movie_id, rating, rating_ts FROM movie_ratings)
  GROUP BY movie_id HAVING COUNT(*) >= 5
)"""

POPULAR_MOVIES_SQL = f"""
WITH {_POPULAR_CTE},
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY avg_rating DESC, n_ratings DESC, last_ts DESC, movie_id ASC) AS rank FROM pop)
SELECT CAST(r.rank AS INTEGER) AS rank, r.movie_id, m.title, r.avg_rating, r.n_ratings, r.last_ts
FROM r LEFT JOIN movies m ON m.movie_id = r.movie_id WHERE r.rank <= 20
"""


def popular_movies_filtered(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The most popular movies released in 2015-2020 with a Drama or Comedy genre."""
    cat = movie_catalog_clean(spark, root).where(
        F.col("year").isin(FILTER_YEARS) & F.arrays_overlap("genres", F.array(*[F.lit(g) for g in FILTER_GENRES])))
    kept = _popular(spark, root).join(cat.select("movie_id"), "movie_id", "left_semi")
    order = [*rc.popular_order(), F.col("movie_id").asc()]
    ranked = rc.attach_rank(kept.orderBy(*order).limit(n), order)
    titles = table(spark, root, "movies").select("movie_id", "title")
    return ranked.join(titles, "movie_id", "left").select("rank", "movie_id", "title", "avg_rating", "n_ratings")


POPULAR_MOVIES_FILTERED_SQL = f"""
WITH {_POPULAR_CTE}, {_CATALOG_CTE},
k AS (
  SELECT p.* FROM pop p JOIN cat c ON c.movie_id = p.movie_id
  WHERE c.year IN (2015, 2016, 2017, 2018, 2019, 2020) AND list_has_any(c.genres, ['Drama', 'Comedy'])
), r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY avg_rating DESC, n_ratings DESC, last_ts DESC, movie_id ASC) AS rank FROM k)
SELECT CAST(r.rank AS INTEGER) AS rank, r.movie_id, m.title, r.avg_rating, r.n_ratings
FROM r LEFT JOIN movies m ON m.movie_id = r.movie_id WHERE r.rank <= 20
"""


# -- user pairs and neighbours ----------------------------------------------------------------

def user_pair_overlap(spark: SparkSession, root: str) -> DataFrame:
    """User pairs (user_a < user_b) who rated at least three movies in common."""
    return rc.pair_overlap(table(spark, root, "movie_ratings"), "user_id", "movie_id", min_common=3)


USER_PAIR_OVERLAP_SQL = """
WITH d AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings)
SELECT a.user_id AS user_a, b.user_id AS user_b, CAST(COUNT(*) AS BIGINT) AS common
FROM d a JOIN d b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id HAVING COUNT(*) >= 3
"""


def _similarity(spark: SparkSession, root: str) -> DataFrame:
    pairs = pair_ratings(spark, root).select("user_id", "movie_id", "rating")
    return rc.user_similarity(pairs, "user_id", "movie_id", "rating", min_common=3)


def user_similarity(spark: SparkSession, root: str) -> DataFrame:
    """Pearson correlation and Euclidean distance of user pairs over at least three co-rated movies."""
    return _similarity(spark, root)


_SIMILARITY_CTE = """
p AS (SELECT user_id, movie_id, MAX(rating) AS rating FROM movie_ratings GROUP BY user_id, movie_id),
j AS (
  SELECT a.user_id AS user_a, b.user_id AS user_b, a.rating AS ra, b.rating AS rb
  FROM p a JOIN p b ON a.movie_id = b.movie_id AND a.user_id < b.user_id
),
sim AS (
  SELECT user_a, user_b, CAST(COUNT(*) AS BIGINT) AS common,
         CASE WHEN VAR_POP(ra) > 0 AND VAR_POP(rb) > 0 THEN CORR(ra, rb) END AS pearson,
         sqrt(SUM((ra - rb) * (ra - rb))) AS euclidean
  FROM j GROUP BY user_a, user_b HAVING COUNT(*) >= 3
)"""

USER_SIMILARITY_SQL = f"WITH {_SIMILARITY_CTE} SELECT * FROM sim"


def neighbor_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per user, up to 10 unseen movies liked by the nearest users (Euclidean distance)."""
    pairs = pair_ratings(spark, root)
    near = rc.deciding_neighbors(pairs, "user_id", "movie_id", "rating", LIKE_THRESHOLD, n, min_common=3)
    likes = pairs.where(F.col("rating") >= LIKE_THRESHOLD).select("user_id", F.col("movie_id").alias("item"))
    seen = pairs.select("user_id", F.col("movie_id").alias("item"))
    out = rc.neighbor_candidates(near, likes, seen, n=n)
    return out.select("user_id", "rank", F.col("item").alias("movie_id"), "distance")


NEIGHBOR_RECOMMENDATIONS_SQL = f"""
WITH {_SIMILARITY_CTE},
nb AS (SELECT user_a AS u, user_b AS v, euclidean AS d FROM sim UNION ALL SELECT user_b, user_a, euclidean FROM sim),
c AS (
  SELECT nb.u AS user_id, p.movie_id, MIN(nb.d) AS distance FROM nb JOIN p ON p.user_id = nb.v AND p.rating >= 7
  GROUP BY nb.u, p.movie_id
), f AS (SELECT c.* FROM c ANTI JOIN p ON p.user_id = c.user_id AND p.movie_id = c.movie_id),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY distance, movie_id) AS rank FROM f)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, distance FROM r WHERE rank <= 10
"""


def _features(spark: SparkSession, root: str) -> DataFrame:
    cat = movie_catalog_clean(spark, root)
    feats = F.filter(F.concat("genres", F.array("century")), lambda x: x.isNotNull())
    return cat.select("movie_id", feats.alias("features"))


def similar_movies(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each movie, up to 10 other movies sharing the most genre and century features."""
    return rc.similar_by_features(_features(spark, root), "movie_id", "features", k=k)


_SIMILAR_CTE = f"""
{_CATALOG_CTE},
f AS (
  SELECT movie_id, list_distinct(list_filter(list_concat(genres,
           [CASE WHEN year IS NOT NULL THEN substr(CAST(year AS VARCHAR), 1, 2) || 'xx' END]), lambda x: x IS NOT NULL)) AS feats
  FROM cat
), fe AS (SELECT movie_id, unnest(feats) AS feat FROM f),
s AS (
  SELECT a.movie_id, b.movie_id AS similar_id, COUNT(*) AS similarity
  FROM fe a JOIN fe b ON a.feat = b.feat AND a.movie_id <> b.movie_id GROUP BY a.movie_id, b.movie_id
), m AS (SELECT *, MAX(similarity) OVER (PARTITION BY movie_id) AS best FROM s),
sm AS (
  SELECT movie_id, similar_id, CAST(similarity AS INTEGER) AS similarity,
         ROW_NUMBER() OVER (PARTITION BY movie_id ORDER BY similar_id) AS r
  FROM m WHERE similarity = best
)"""

SIMILAR_MOVIES_SQL = f"WITH {_SIMILAR_CTE} SELECT movie_id, similar_id, similarity FROM sm WHERE r <= 10"


def content_recommendations(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Per user, up to 10 unseen movies similar to the user's best-rated movies, in walk order."""
    history = pair_ratings(spark, root).select("user_id", F.col("movie_id").alias("item"), "rating", "last_ts")
    similar = similar_movies(spark, root).select(F.col("movie_id").alias("item"), "similar_id")
    return rc.content_candidates(history, similar, n=n)


CONTENT_RECOMMENDATIONS_SQL = f"""
WITH {_SIMILAR_CTE},
p AS (SELECT user_id, movie_id, MAX(rating) AS rating, MAX(rating_ts) AS last_ts FROM movie_ratings GROUP BY ALL),
w AS (
  SELECT p.user_id, sm.similar_id, p.rating, p.last_ts, p.movie_id AS source_id
  FROM p JOIN sm ON sm.movie_id = p.movie_id AND sm.r <= 10
), u AS (SELECT w.* FROM w ANTI JOIN p ON p.user_id = w.user_id AND p.movie_id = w.similar_id),
fst AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, similar_id ORDER BY rating DESC, last_ts DESC, source_id) AS o FROM u
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY rating DESC, last_ts DESC, source_id, similar_id) AS rank
  FROM fst WHERE o = 1
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, similar_id AS movie_id, source_id FROM r WHERE rank <= 10
"""


def recommendation_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Users with a full (10), short or empty list from the neighbour and content recommenders."""
    users = table(spark, root, "movie_ratings").select("user_id").distinct()
    sim = _similarity(spark, root)
    out = None
    for name, recs, undefined in (
            ("neighbor", neighbor_recommendations(spark, root),
             sim.where(F.col("pearson").isNull()).agg(F.count(F.lit(1)).alias("u"))),
            ("content", content_recommendations(spark, root), None)):
        lengths = recs.groupBy("user_id").agg(F.count(F.lit(1)).alias("len"))
        per = users.join(lengths, "user_id", "left").select(F.coalesce("len", F.lit(0)).alias("len"))
        summary = per.agg(F.count(F.lit(1)).alias("users"), F.count(F.when(F.col("len") >= 10, 1)).alias("full"),
                          F.count(F.when((F.col("len") >= 1) & (F.col("len") < 10), 1)).alias("short"),
                          F.count(F.when(F.col("len") == 0, 1)).alias("empty"))
        if undefined is not None:
            summary = rc.with_scalars(summary, undefined).withColumn("undefined_pairs", F.col("u")).drop("u")
        else:
            summary = summary.withColumn("undefined_pairs", F.lit(0))
        summary = summary.select(F.lit(name).alias("recommender"), *[F.col(c).cast("long").alias(c) for c in
                                                                    ("users", "full", "short", "empty",
                                                                     "undefined_pairs")])
        out = summary if out is None else out.unionByName(summary)
    return out


RECOMMENDATION_COVERAGE_SQL = f"""
WITH {_SIMILARITY_CTE},
nb AS (SELECT user_a AS u, user_b AS v, euclidean AS d FROM sim UNION ALL SELECT user_b, user_a, euclidean FROM sim),
c AS (
  SELECT nb.u AS user_id, p.movie_id, MIN(nb.d) AS distance FROM nb JOIN p ON p.user_id = nb.v AND p.rating >= 7
  GROUP BY nb.u, p.movie_id
), fnb AS (SELECT c.* FROM c ANTI JOIN p ON p.user_id = c.user_id AND p.movie_id = c.movie_id),
nlen AS (SELECT user_id, least(COUNT(*), 10) AS len FROM fnb GROUP BY user_id),
{_SIMILAR_CTE.strip().removeprefix(chr(10))},
p2 AS (SELECT user_id, movie_id, MAX(rating) AS rating, MAX(rating_ts) AS last_ts FROM movie_ratings GROUP BY ALL),
w AS (SELECT p2.user_id, sm.similar_id FROM p2 JOIN sm ON sm.movie_id = p2.movie_id AND sm.r <= 10),
uu AS (SELECT DISTINCT w.user_id, w.similar_id FROM w ANTI JOIN p2 ON p2.user_id = w.user_id AND p2.movie_id = w.similar_id),
clen AS (SELECT user_id, least(COUNT(*), 10) AS len FROM uu GROUP BY user_id),
users AS (SELECT DISTINCT user_id FROM movie_ratings),
agg AS (
  SELECT 'neighbor' AS recommender, users.user_id, coalesce(nlen.len, 0) AS len FROM users LEFT JOIN nlen USING (user_id)
  UNION ALL
  SELECT 'content', users.user_id, coalesce(clen.len, 0) FROM users LEFT JOIN clen USING (user_id)
)
SELECT recommender, CAST(COUNT(*) AS BIGINT) AS users, CAST(COUNT(*) FILTER (WHERE len >= 10) AS BIGINT) AS full,
       CAST(COUNT(*) FILTER (WHERE len BETWEEN 1 AND 9) AS BIGINT) AS short,
       CAST(COUNT(*) FILTER (WHERE len = 0) AS BIGINT) AS empty,
       CAST(CASE WHEN recommender = 'neighbor' THEN (SELECT COUNT(*) FROM sim WHERE pearson IS NULL) ELSE 0 END AS BIGINT)
         AS undefined_pairs
FROM agg GROUP BY recommender
"""


# -- temporal split and latent factors ------------------------------------------------------

SPLIT_ORDER = ["rating_ts", "user_id", "movie_id", "rating"]


def temporal_split(events: DataFrame, train_share: float = 0.8, valid_share: float = 0.1) -> DataFrame:
    """Label the earliest rows 'train' and the following rows 'valid'; later rows are left out.

    Row counts are floor(share * n).  Only the two cut keys are located, by
    running counts; every row is then labelled by comparing its order key with
    the cuts.  ``events`` is read several times, so it is stored first.
    """
    events = stored(events)
    n = events.count()
    n_train = int(n * train_share)
    n_valid = int(n * valid_share)
    wanted = [p for p in (n_train - 1, n_train + n_valid - 1) if p >= 0]
    cuts = dict(zip(wanted, rc.cut_positions(events, SPLIT_ORDER, wanted)))
    key = F.struct(*[F.col(c) for c in SPLIT_ORDER])

    def upto(pos: int) -> F.Column:
        if pos < 0:
            return F.lit(False)
        return key <= F.struct(*[F.lit(v).cast(events.schema[c].dataType).alias(c)
                                 for c, v in zip(SPLIT_ORDER, cuts[pos])])

    label = F.when(upto(n_train - 1), F.lit("train")).when(upto(n_train + n_valid - 1), F.lit("valid"))
    return events.withColumn("split", label).where(F.col("split").isNotNull())


def ratings_temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Earliest 80% of rating events for training, the next 10% for validation."""
    return temporal_split(ratings(spark, root)).select("user_id", "movie_id", "rating", "rating_ts", "split")


RATINGS_TEMPORAL_SPLIT_SQL = """
WITH d AS (SELECT DISTINCT user_id, movie_id, rating, rating_ts FROM movie_ratings),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY rating_ts, user_id, movie_id, rating) AS rn, COUNT(*) OVER () AS n FROM d)
SELECT user_id, movie_id, rating, rating_ts, CASE WHEN rn <= floor(0.8 * n) THEN 'train' ELSE 'valid' END AS split
FROM r WHERE rn <= floor(0.8 * n) + floor(0.1 * n)
"""


FACTOR_RANK = 12
FACTOR_REG = 0.1


def train_and_score(spark: SparkSession, root: str, out_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit factors on the training rows and score the validation rows.

    Returns (validation rows with ``predicted``, training rows).  With
    ``out_dir`` the fitted model is saved there.
    """
    from quarry.operators.factors import fit_factors, predict_ratings
    split = stored(ratings_temporal_split(spark, root))
    train = split.where(F.col("split") == "train")
    valid = split.where(F.col("split") == "valid")
    model = fit_factors(train, "user_id", "movie_id", "rating", rank=FACTOR_RANK, reg=FACTOR_REG)
    if out_dir:
        model.save(out_dir)
    return predict_ratings(model, valid, "user_id", "movie_id", out="predicted"), train


def rating_factor_model(spark: SparkSession, root: str) -> DataFrame:
    """Latent factors (rank 12) trained on the earliest ratings, scored on the following ones.

    Saves the model and the actual-by-predicted grid next to each other in a
    fresh working folder and returns the error summary.
    """
    from quarry.operators.factors import evaluate_ratings, prediction_grid
    from quarry.session import work_dir
    out = work_dir(spark, "rating_factor_model")
    scored, train = train_and_score(spark, root, out)
    prediction_grid(scored, "rating", "predicted").write.mode("overwrite").parquet(f"{out}/grid")
    return evaluate_ratings(scored, "user_id", "movie_id", "rating", "predicted",
                            train.select("user_id").distinct(), train.select("movie_id").distinct())


def factor_recommendations(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """For every trained user, the five unseen movies with the highest predicted rating."""
    from quarry.operators.factors import fit_factors, recommend_unseen
    events = stored(ratings(spark, root))
    model = fit_factors(events, "user_id", "movie_id", "rating", rank=FACTOR_RANK, reg=FACTOR_REG)
    seen = events.select("user_id", "movie_id").distinct()
    recs = recommend_unseen(model, seen, "user_id", "movie_id", n=n)
    return recs.select(F.col("user_id").cast("long"), "rank", "movie_id", "predicted")


def rating_item_cooccurrence(spark: SparkSession, root: str, min_users: int = 3) -> DataFrame:
    """Movie pairs that at least three users have both rated, with the number of those users."""
    pairs = rc.pair_overlap(table(spark, root, "movie_ratings"), "movie_id", "user_id", min_users)
    return pairs.select(F.col("user_a").alias("movie_a"), F.col("user_b").alias("movie_b"), "common")


RATING_ITEM_COOCCURRENCE_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id FROM movie_ratings)
SELECT a.movie_id AS movie_a, b.movie_id AS movie_b, COUNT(*) AS common
FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id < b.movie_id GROUP BY ALL HAVING COUNT(*) >= 3
"""


def store_rated_movies(spark: SparkSession, root: str, buckets: int = 64) -> tuple[DataFrame, DataFrame]:
    """Write ratings and catalogue as tables with equal buckets of ``movie_id``; returns both."""
    from quarry.sources.files import write_table
    folder = work_dir(spark, "rated_movies")
    run = folder.rstrip("/").rsplit("-", 1)[-1]
    tables = {"ratings": ratings(spark, root), "movies": table(spark, root, "movies")}
    for name, rows in tables.items():
        write_table(rows, f"{name}_{run}", "errorifexists", f"{folder}/{name}", bucket_by=["movie_id"], buckets=buckets)
    return spark.table(f"ratings_{run}"), spark.table(f"movies_{run}")


def rating_totals(rated: DataFrame, movies: DataFrame) -> DataFrame:
    """Ratings, raters and mean rating of each movie with its title; movies without ratings included."""
    return (movies.join(rated, "movie_id", "left").groupBy("movie_id", "title")
            .agg(F.count("rating").alias("n_ratings"), F.count_distinct("user_id").alias("n_users"), F.avg("rating").alias("mean_rating")))


def stored_movie_totals(spark: SparkSession, root: str) -> DataFrame:
    """Rating totals per movie, read from bucketed tables: repeated joins need no shuffle of the ratings."""
    return rating_totals(*store_rated_movies(spark, root))


STORED_MOVIE_TOTALS_SQL = """
WITH r AS (SELECT DISTINCT user_id, movie_id, rating, rating_ts FROM movie_ratings)
SELECT m.movie_id, m.title, COUNT(r.rating) AS n_ratings, COUNT(DISTINCT r.user_id) AS n_users, AVG(r.rating) AS mean_rating
FROM movies m LEFT JOIN r USING (movie_id) GROUP BY ALL
"""


def rating_matrix_svd(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """The strongest latent features of the user-movie rating matrix, with the weight of every user and movie.

    A cell is the highest rating of a pair, 0 if there is none.  The squared
    error of the matrix rebuilt from 1 to ``k`` features is written to a fresh
    working folder.
    """
    from quarry.operators.decomposition import truncated_svd
    found = truncated_svd(pair_ratings(spark, root), "user_id", "movie_id", "rating", k)
    errors = [(i, found.squared_error(i)) for i in range(len(found.values) + 1)]
    spark.createDataFrame(errors, "components int, squared_error double").coalesce(1).write.parquet(
        f"{work_dir(spark, 'rating_matrix_svd')}/errors")
    strength = F.array(*[F.lit(s) for s in found.values]).cast("array<double>")
    sides = found.rows.select(F.lit("user").alias("side"), F.col("id").cast("string").alias("id"), "weights").union(
        found.columns.select(F.lit("movie"), "id", "weights"))
    value = F.get(strength, F.col("at"))
    return sides.select("side", "id", F.posexplode("weights").alias("at", "weight")).select(
        (F.col("at") + 1).alias("component"), "side", "id", "weight", value.alias("singular_value"),
        (value * value / F.lit(found.total)).alias("explained"))


def store_rating_history(spark: SparkSession, root: str, buckets: int = 64) -> tuple[DataFrame, DataFrame]:
    """Store clean ratings with their UTC date, and the parsed catalogue, in equal buckets of ``movie_id``.

    Every run writes tables of its own; the views ``rating_history`` and
    ``movie_history`` then show the newest ones, so a second run replaces what
    readers see and doubles nothing.
    """
    from quarry.functions.scalar import utc_date
    from quarry.sources.files import write_table
    folder = work_dir(spark, "rating_history")
    run = folder.rstrip("/").rsplit("-", 1)[-1]
    dated = ratings(spark, root).withColumn("rating_date", utc_date(F.col("rating_ts") * 1000))
    for name, rows in {"rating_history": dated, "movie_history": movie_catalog_clean(spark, root)}.items():
        write_table(rows, f"{name}_{run}", "errorifexists", f"{folder}/{name}", bucket_by=["movie_id"], buckets=buckets)
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {name}_{run}")
    return spark.table(f"rating_history_{run}"), spark.table(f"movie_history_{run}")


def yearly_ratings(rated: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Ratings and their mean per movie and calendar year; movies missing from the catalogue have no name."""
    yearly = rated.groupBy("movie_id", F.year("rating_date").alias("rating_year")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    named = catalogue.groupBy("movie_id").agg(F.min(F.struct("name", "year")).alias("film"))
    return yearly.join(named, "movie_id", "left").select(
        "movie_id", "rating_year", "film.name", F.col("film.year").alias("release_year"), "n_ratings", "avg_rating")


def movie_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Every movie's ratings per calendar year, read from stored tables that join without a shuffle."""
    return yearly_ratings(*store_rating_history(spark, root))


MOVIE_RATING_HISTORY_SQL = f"""
WITH {_CATALOG_CTE},
film AS (SELECT movie_id, MIN({{'name': name, 'year': year}}) AS film FROM cat GROUP BY ALL),
r AS (SELECT DISTINCT user_id, movie_id, rating, rating_ts FROM movie_ratings)
SELECT r.movie_id, CAST(year(make_timestamp(rating_ts * 1000000)) AS INTEGER) AS rating_year, film.film.name AS name,
       film.film.year AS release_year, COUNT(*) AS n_ratings, AVG(rating) AS avg_rating
FROM r LEFT JOIN film USING (movie_id) GROUP BY ALL
"""
