"""Building blocks for popularity, neighbourhood, content and factor recommenders.

Ratings stay in long form (user, item, rating); nothing is pivoted into a
user x item matrix.

Users are compared by sums over the items both rated, which
:mod:`quarry.operators.overlaps` adds up block by block.  Where the pairs of a
group are needed themselves, :func:`member_pairs` splits large groups into
slices of at most ``chunk`` members and joins slice pairs, so no single task
holds more than about chunk x chunk pairs of one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.overlaps import deciding_pairs, pair_sums
from quarry.operators.relational import with_scalars
from quarry.operators.windows import count_below
from quarry.session import stored


def best_rating(ratings: DataFrame, user: str = "user_id", item: str = "movie_id",
                rating: str = "rating") -> DataFrame:
    """One row per (user, item) with the highest rating given."""
    return ratings.groupBy(user, item).agg(F.max(rating).alias(rating))


def member_pairs(df: DataFrame, group: str, member: str, values: Sequence[str] = (),
                 chunk: int = 512) -> DataFrame:
    """All unordered pairs (a < b) of distinct members sharing a group, with their values.

    Returns (group, a, b, <value>_a..., <value>_b...).  ``df`` must hold one
    row per (group, member).  Groups larger than ``chunk`` are cut into
    ceil(size / chunk) hash slices; only slice pairs (i, j) with i <= j are
    joined, so each row is replicated about slices / 2 times per side and
    each unordered pair is produced exactly once.
    """
    sizes = df.groupBy(group).agg(F.count(F.lit(1)).alias("__size"))
    rows = df.join(sizes, on=group, how="inner")
    slices = F.greatest(F.ceil(F.col("__size") / F.lit(chunk)), F.lit(1)).cast("int")
    rows = rows.withColumn("__slices", slices).withColumn(
        "__slice", F.pmod(F.xxhash64(F.col(member)), F.col("__slices")).cast("int"))
    later = F.explode(F.sequence(F.col("__slice"), F.col("__slices") - 1))
    earlier = F.explode(F.sequence(F.lit(0), F.col("__slice")))
    left = rows.select(group, F.col("__slice").alias("__ls"), later.alias("__rs"),
                       F.col(member).alias("__m1"), *[F.col(v).alias(f"__{v}_1") for v in values])
    right = rows.select(group, earlier.alias("__ls"), F.col("__slice").alias("__rs"),
                        F.col(member).alias("__m2"), *[F.col(v).alias(f"__{v}_2") for v in values])
    joined = left.join(right, on=[group, "__ls", "__rs"], how="inner").where(
        (F.col("__ls") < F.col("__rs")) | (F.col("__m1") < F.col("__m2")))
    first = F.col("__m1") < F.col("__m2")
    return joined.select(
        group, F.least("__m1", "__m2").alias("a"), F.greatest("__m1", "__m2").alias("b"),
        *[F.when(first, F.col(f"__{v}_1")).otherwise(F.col(f"__{v}_2")).alias(f"{v}_a") for v in values],
        *[F.when(first, F.col(f"__{v}_2")).otherwise(F.col(f"__{v}_1")).alias(f"{v}_b") for v in values])


def pair_overlap(pairs_input: DataFrame, user: str, item: str, min_common: int = 3,
                 chunk: int = 1024) -> DataFrame:
    """User pairs (user_a < user_b) with at least ``min_common`` items in common."""
    pairs = pair_sums(pairs_input.select(user, item).distinct(), user, item, min_common=min_common, chunk=chunk)
    return pairs.withColumnsRenamed({"a": "user_a", "b": "user_b"})


def user_similarity(ratings: DataFrame, user: str, item: str, rating: str, min_common: int = 3,
                    chunk: int = 1024) -> DataFrame:
    """Pearson correlation and Euclidean distance of each user pair over co-rated items.

    ``ratings`` holds one rating per (user, item).  Sums are kept in integer
    arithmetic for integer ratings, so a constant rater gives exactly zero
    variance and a NULL correlation.
    """
    sums = pair_sums(ratings.withColumn(rating, F.col(rating).cast("long")), user, item, rating, min_common, chunk)
    n = F.col("common")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    pearson = F.when((va > 0) & (vb > 0), cov.cast("double") / F.sqrt(va.cast("double") * vb.cast("double")))
    apart = F.col("saa") + F.col("sbb") - 2 * F.col("sab")
    return sums.select(F.col("a").alias("user_a"), F.col("b").alias("user_b"), "common", pearson.alias("pearson"),
                       F.sqrt(apart.cast("double")).alias("euclidean"))


def deciding_neighbors(ratings: DataFrame, user: str, item: str, rating: str, liked_from: float, n: int = 10,
                       min_common: int = 3) -> DataFrame:
    """The neighbours that :func:`neighbor_candidates` needs to find the first ``n`` items of each user.

    Nearly all users have three items in common with a large share of the
    others, so the distances of :func:`user_similarity` are far too many to
    keep.  Only neighbours that are nearest of all who like one of the user's
    first ``n`` unseen items leave the comparison: (user_id, neighbor_id,
    distance), at most ``n`` per user.
    """
    pairs = deciding_pairs(ratings.withColumn(rating, F.col(rating).cast("long")), user, item, rating, liked_from, n, min_common)
    return pairs.select(F.col("member").alias("user_id"), F.col("other").alias("neighbor_id"),
                        F.sqrt(F.col("apart").cast("double")).alias("distance"))


def rank_popular(reviews: DataFrame, item: str, rating: str, ts: str, min_ratings: int = 5) -> DataFrame:
    """Per item: mean rating, number of ratings and latest rating time, for items with enough ratings."""
    return (reviews.groupBy(item).agg(F.avg(rating).cast("double").alias("avg_rating"),
                                      F.count(F.lit(1)).alias("n_ratings"), F.max(ts).alias("last_ts"))
            .where(F.col("n_ratings") >= min_ratings))


def popular_order() -> list[Column]:
    """Best mean rating, then most ratings, then latest rating."""
    return [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("last_ts").desc()]


def _top_candidates(distances: DataFrame, likes: DataFrame, seen: DataFrame, n: int) -> DataFrame:
    cand = (distances.join(likes.withColumnRenamed("user_id", "neighbor_id"), on="neighbor_id", how="inner")
            .groupBy("user_id", "item").agg(F.min("distance").alias("distance")))
    cand = cand.join(seen, on=["user_id", "item"], how="left_anti")
    w = Window.partitionBy("user_id").orderBy(F.col("distance").asc(), F.col("item").asc())
    return cand.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)


def neighbor_candidates(distances: DataFrame, likes: DataFrame, seen: DataFrame, n: int = 10,
                        band: int = 20) -> DataFrame:
    """Up to ``n`` unseen items per user, liked by the nearest neighbours.

    ``distances`` is (user_id, neighbor_id, distance) in both directions,
    ``likes`` (user_id, item) and ``seen`` (user_id, item).  An item's
    distance is that of the nearest neighbour liking it; ties go to the
    smaller item.

    Exact, in two passes.  The first pass joins only each user's ``band``
    nearest neighbours.  A user is settled when it has fewer neighbours than
    that, or when its n-th candidate is strictly nearer than its next
    neighbour: farther neighbours can only offer larger distances.  The others
    are joined again with the neighbours no farther than their n-th candidate,
    or with all if they have fewer than ``n`` candidates so far.
    """
    # Both passes read the neighbour table; it is materialised once in the checkpoint folder.
    distances = stored(distances)
    w = Window.partitionBy("user_id").orderBy(F.col("distance").asc(), F.col("neighbor_id").asc())
    ranked = distances.withColumn("__nr", F.row_number().over(w)).where(F.col("__nr") <= band + 1)
    near = ranked.where(F.col("__nr") <= band).drop("__nr")
    bound = ranked.where(F.col("__nr") == band + 1).select("user_id", F.col("distance").alias("__bound"))
    first = _top_candidates(near, likes, seen, n)
    tail = first.where(F.col("rank") == n).select("user_id", F.col("distance").alias("__nth"))
    status = bound.join(tail, "user_id", "left")
    open_users = status.where(F.col("__nth").isNull() | (F.col("__nth") >= F.col("__bound"))).select("user_id", "__nth")
    settled = first.join(open_users, "user_id", "left_anti")
    near_enough = F.col("__nth").isNull() | (F.col("distance") <= F.col("__nth"))
    rest = _top_candidates(distances.join(open_users, "user_id").where(near_enough).drop("__nth"), likes, seen, n)
    return settled.unionByName(rest)


def similar_by_features(items: DataFrame, item: str, features: str, k: int = 10) -> DataFrame:
    """For each item, the other items sharing the most features (ties: the k smallest ids).

    Items are grouped by their exact feature set ("signature"); signatures,
    not items, are compared, and each signature keeps only its k + 1 smallest
    item ids, so the work depends on the number of distinct feature sets.
    Returns (item, similar_id, similarity) for similarity > 0.
    """
    sig = items.select(item, F.array_sort(F.array_distinct(features)).alias("sig")).where(F.size("sig") > 0)
    w_id = Window.partitionBy("sig").orderBy(F.col(item).asc())
    groups = (sig.withColumn("__r", F.row_number().over(w_id)).where(F.col("__r") <= k + 1)
              .groupBy("sig").agg(F.array_sort(F.collect_list(item)).alias("ids")))
    groups = stored(groups.withColumn("__id", F.monotonically_increasing_id()))
    feats = groups.select("__id", (F.size("ids") > 1).alias("__several"), F.explode("sig").alias("feature"))
    a = feats.select(F.col("__id").alias("__a"), "feature")
    b = feats.select(F.col("__id").alias("__b"), "__several", "feature")
    shared = a.join(b, on="feature", how="inner").groupBy("__a", "__b", "__several").agg(F.count(F.lit(1)).alias("similarity"))
    # A signature matches itself only when another item carries it.
    shared = shared.where((F.col("__a") != F.col("__b")) | F.col("__several"))
    best = shared.groupBy("__a").agg(F.max("similarity").alias("similarity"))
    cands = (shared.join(best, ["__a", "similarity"]).join(groups.select(F.col("__id").alias("__b"), "ids"), "__b")
             .select("__a", "similarity", F.explode("ids").alias("similar_id")))
    w_c = Window.partitionBy("__a").orderBy(F.col("similar_id").asc())
    nearest = (cands.withColumn("__r", F.row_number().over(w_c)).where(F.col("__r") <= k + 1)
               .groupBy(F.col("__a").alias("__id"), "similarity").agg(F.array_sort(F.collect_list("similar_id")).alias("similar")))
    # Items meet one short list per signature, so nothing is sorted or grouped by item.
    per_item = sig.join(groups.select("sig", "__id").join(nearest, "__id").drop("__id"), on="sig", how="inner")
    others = F.slice(F.filter("similar", lambda other: other != F.col(item)), 1, k)
    return per_item.select(item, F.explode(others).alias("similar_id"), F.col("similarity").cast("int").alias("similarity"))


def content_candidates(history: DataFrame, similar: DataFrame, n: int = 10) -> DataFrame:
    """Walk each user's items best first and take their similar, unseen, not yet taken items.

    ``history`` is (user_id, item, rating, last_ts); ``similar`` is (item,
    similar_id).  A candidate is reached first through the best-ordered
    source item; candidates are then ordered by (source order, similar_id),
    which is the order of the walk, and the first ``n`` are kept.
    """
    src_key = F.struct((-F.col("rating")).alias("r"), (-F.col("last_ts")).alias("t"), F.col("item").alias("i"))
    walk = history.select("user_id", "item", src_key.alias("src")).join(similar, on="item", how="inner")
    seen = history.select("user_id", F.col("item").alias("similar_id"))
    walk = walk.join(seen, on=["user_id", "similar_id"], how="left_anti")
    first = walk.groupBy("user_id", "similar_id").agg(F.min("src").alias("src"))
    w = Window.partitionBy("user_id").orderBy(F.col("src").asc(), F.col("similar_id").asc())
    return (first.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
            .select("user_id", "rank", F.col("similar_id").alias("movie_id"), F.col("src.i").alias("source_id")))


def cut_positions(df: DataFrame, order: Sequence[str], positions: Sequence[int],
                  buckets: int = 64) -> list[tuple | None]:
    """The order keys found at the given 0-based positions of ``df`` sorted by ``order``.

    Rows are counted per value of the first (numeric) order column, and running
    counts tell which value holds each position.  Only the rows of that one
    value are then sorted by the other columns.  Positions beyond the data give
    None.
    """
    lead = order[0]
    counts = df.groupBy(lead).agg(F.count(F.lit(1)).alias("__n"))
    wanted = F.array(*[F.lit(int(p)).cast("long") for p in positions])
    placed = count_below(counts, [], lead, "__n", out="__below", buckets=buckets).select(
        lead, "__below", "__n", F.explode(wanted).alias("__at"))
    found = placed.where((F.col("__at") >= F.col("__below")) & (F.col("__at") < F.col("__below") + F.col("__n"))).distinct()
    place = F.row_number().over(Window.partitionBy("__at").orderBy(*[F.col(c).asc() for c in order])) - 1
    keys = (df.join(F.broadcast(found.select(F.col(lead).alias("__lead"), "__below", "__at")), F.col(lead).eqNullSafe(F.col("__lead")))
            .withColumn("__place", place + F.col("__below")).where(F.col("__place") == F.col("__at"))
            .select("__at", *order).collect())
    by_place = {r[0]: tuple(r[1:]) for r in keys}
    return [by_place.get(p) for p in positions]


def key_at_most(df: DataFrame, order: Sequence[str], key: tuple | None) -> Column:
    """Rows of ``df`` whose order key is <= ``key`` (all rows when key is None)."""
    if key is None:
        return F.lit(True)
    return F.struct(*[F.col(c) for c in order]) <= F.struct(
        *[F.lit(v).cast(df.schema[c].dataType).alias(c) for c, v in zip(order, key)])


def attach_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Number an already-limited frame 1..n in the given order."""
    return df.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def with_catalog_flags(items: DataFrame, item: str, values: str, out_value: str = "genre",
                       out_flag: str = "flag") -> DataFrame:
    """One row per (item, value of the whole catalogue) with a 0/1 flag for the item's own values."""
    vocab = items.select(F.explode(values).alias("__v")).agg(F.array_sort(F.collect_set("__v")).alias("__vocab"))
    grid = with_scalars(items.select(item, values), vocab)
    return grid.select(item, F.explode("__vocab").alias(out_value), values).select(
        item, out_value, F.array_contains(values, F.col(out_value)).cast("int").alias(out_flag))


def recommend_hybrid(requests: DataFrame, factor_recs: DataFrame, popular: DataFrame, similar: DataFrame,
                     known_users: DataFrame, known_items: DataFrame, n: int = 5) -> DataFrame:
    """Answer recommendation requests by route.

    ``requests`` is (request_id, kind 'user' or 'movie', id string).  A known
    user gets its factor recommendations ('factors'); an unknown user the
    popular list ('popular'); a known item its similar items, at most ``n``
    by similar id ('similar'); an unknown item nothing.  ``factor_recs`` is
    (user_id, rank, movie_id), ``popular`` (rank, movie_id), ``similar``
    (movie_id, similar_id), ``known_users`` (user_id) and ``known_items``
    (movie_id).
    """
    users = requests.where(F.col("kind") == "user").withColumn("user_id", F.col("id").cast("long"))
    known = users.join(known_users, "user_id", "left_semi")
    by_factors = known.join(factor_recs, "user_id", "inner").select(
        "request_id", "rank", "movie_id", F.lit("factors").alias("source"))
    unknown = users.join(known_users, "user_id", "left_anti")
    top = popular.where(F.col("rank") <= n).agg(
        F.array_sort(F.collect_list(F.struct("rank", "movie_id"))).alias("__top"))
    by_popular = with_scalars(unknown.select("request_id"), top).select(
        "request_id", F.inline("__top")).select("request_id", "rank", "movie_id", F.lit("popular").alias("source"))
    items = (requests.where(F.col("kind") == "movie").withColumnRenamed("id", "movie_id")
             .join(known_items, "movie_id", "left_semi"))
    w = Window.partitionBy("request_id").orderBy(F.col("similar_id").asc())
    by_similar = (items.join(similar, "movie_id", "inner")
                  .withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
                  .select("request_id", "rank", F.col("similar_id").alias("movie_id"),
                          F.lit("similar").alias("source")))
    return by_factors.unionByName(by_popular).unionByName(by_similar).select(
        F.col("request_id").cast("long"), F.col("rank").cast("int"), "movie_id", "source")
