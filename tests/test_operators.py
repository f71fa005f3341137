"""Skew-safe and pairwise operators against brute-force versions, on rows built here."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from quarry.operators import recommend as rc
from quarry.operators.models import block_count, nearest_neighbors, spread


def _events(n=600, users=6, hot_share=0.5, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        u = "hot" if rng.random() < hot_share else f"u{rng.randint(1, users)}"
        ts = rng.randint(0, 50) * 1000 * 60 * 7  # coarse times so ties occur
        rows.append((u, ts, i, "Home" if rng.random() < 0.2 else "NextSong"))
    return rows


def _brute_phase(rows):
    out = {}
    for u, ts, i, page in rows:
        out[i] = sum(1 for u2, ts2, _, p2 in rows if u2 == u and p2 == "Home" and ts2 >= ts)
    return out


@pytest.mark.parametrize("chunk", [2, 3, 1000])
def test_member_pairs_every_pair_once(spark, chunk):
    rng = random.Random(7)
    rows = sorted({(rng.choice(["m1", "m2", "m3"]) if i % 4 else "hot", rng.randint(1, 40)) for i in range(200)})
    df = spark.createDataFrame(rows, "movie string, user long")
    got = sorted((r.movie, r.a, r.b) for r in rc.member_pairs(df, "movie", "user", chunk=chunk).collect())
    want = sorted((m, a, b) for m in {m for m, _ in rows}
                  for a, b in itertools.combinations(sorted(u for mm, u in rows if mm == m), 2))
    assert got == want


def test_user_similarity_matches_brute_force(spark):
    rng = random.Random(9)
    pairs = {(u, m): rng.randint(0, 10) for u in range(1, 25) for m in rng.sample(range(15), 8)}
    df = spark.createDataFrame([(u, f"{m:07d}", r) for (u, m), r in pairs.items()],
                               "user_id long, movie_id string, rating int")
    got = {(r.user_a, r.user_b): r for r in rc.user_similarity(df, "user_id", "movie_id", "rating", chunk=4).collect()}
    users = sorted({u for u, _ in pairs})
    want = {}
    for a, b in itertools.combinations(users, 2):
        common = [m for (u, m) in pairs if u == a and (b, m) in pairs]
        if len(common) >= 3:
            xa = np.array([pairs[(a, m)] for m in common], float)
            xb = np.array([pairs[(b, m)] for m in common], float)
            p = np.corrcoef(xa, xb)[0, 1] if xa.std() > 0 and xb.std() > 0 else None
            want[(a, b)] = (len(common), p, float(np.sqrt(((xa - xb) ** 2).sum())))
    assert set(got) == set(want)
    for k, (n, p, e) in want.items():
        assert got[k].common == n and got[k].euclidean == pytest.approx(e)
        assert (got[k].pearson is None) if p is None else got[k].pearson == pytest.approx(p)


def test_similar_by_features_matches_brute_force(spark):
    rng = random.Random(11)
    feats = ["a", "b", "c", "d", "e"]
    items = [(f"{i:03d}", rng.sample(feats, rng.randint(0, 3))) for i in range(60)]
    df = spark.createDataFrame(items, "item string, features array<string>")
    got = sorted((r.item, r.similar_id, r.similarity) for r in rc.similar_by_features(df, "item", "features", k=4).collect())
    want = []
    for i, fi in items:
        sims = [(len(set(fi) & set(fj)), j) for j, fj in items if j != i]
        best = max((s for s, _ in sims), default=0)
        if best > 0:
            want += [(i, j, best) for j in sorted(j for s, j in sims if s == best)[:4]]
    assert got == sorted(want)


def test_nearest_neighbors_blocks_match_brute_force(spark):
    rng = np.random.default_rng(5)
    vecs = rng.normal(size=(70, 6))
    df = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in enumerate(vecs)], "id long, v array<double>")
    got = nearest_neighbors(df, "id", "v", k=3, block_size=16).collect()
    d = np.sqrt(((vecs[:, None, :] - vecs[None, :, :]) ** 2).sum(2))
    np.fill_diagonal(d, np.inf)
    want = {(i, r + 1): int(j) for i in range(70) for r, j in enumerate(np.lexsort((np.arange(70), d[i]))[:3])}
    assert {(r.id, r.rank): r.neighbor_id for r in got} == want


def test_copies_of_a_vector_do_not_grow_with_the_table():
    assert [block_count(n, 1 << 15) for n in (0, 70, 50_000, 100_000, 700_000)] == [1, 1, 13, 24, 24]


def test_nearest_neighbors_among_equal_vectors(spark):
    # Made-up vectors: 40 equal ones and two others.
    df = spark.createDataFrame([(i, [1.0, 0.0]) for i in range(40)] + [(40, [0.0, 1.0]), (41, [0.0, 0.9])], "id long, v array<double>")
    for size in (1 << 15, 7):
        got = {(r.id, r.rank): r.neighbor_id for r in nearest_neighbors(df, "id", "v", k=2, block_size=size).collect()}
        assert len(got) == 84 and [got[i, r] for i in (0, 1, 5, 40, 41) for r in (1, 2)] == [1, 2, 0, 2, 0, 1, 41, 0, 40, 0]


def test_similar_by_features_sorts_nothing_by_item(spark):
    df = spark.createDataFrame([("x", ["a"]), ("y", ["a"])], "item string, features array<string>")
    plan = rc.similar_by_features(df, "item", "features")._jdf.queryExecution().optimizedPlan().toString()
    assert "windowspecdefinition(item" not in plan


def test_training_rows_are_spread_over_tasks(spark):
    rows = spark.range(95).coalesce(1)
    dealt = spread(rows, "id", per_task=10)
    sizes = [len(p) for p in dealt.rdd.glom().collect()]
    assert len(sizes) == 10 and sum(sizes) == 95
    assert spread(rows, "id").rdd.getNumPartitions() == 1


def test_cut_positions_match_sorting(spark):
    rng = random.Random(13)
    rows = [(rng.randint(0, 30), rng.randint(0, 5), f"k{i}") for i in range(500)]
    df = spark.createDataFrame(rows, "ts long, u long, key string")
    order = ["ts", "u", "key"]
    ordered = sorted(rows)
    got = rc.cut_positions(df, order, [0, 123, 499, 600], buckets=8)
    assert got == [ordered[0], ordered[123], ordered[499], None]


def test_neighbor_candidates_two_pass_equals_single_join(spark):
    rng = random.Random(17)
    dist = [(u, v, float(rng.randint(1, 9))) for u in range(30) for v in range(30) if u != v and rng.random() < 0.6]
    likes = [(u, f"m{rng.randint(0, 40)}") for u in range(30) for _ in range(5)]
    seen = likes + [(u, f"m{rng.randint(0, 40)}") for u in range(30) for _ in range(3)]
    d = spark.createDataFrame(dist, "user_id long, neighbor_id long, distance double")
    lk = spark.createDataFrame(likes, "user_id long, item string").distinct()
    sn = spark.createDataFrame(seen, "user_id long, item string").distinct()
    two = sorted(tuple(r) for r in rc.neighbor_candidates(d, lk, sn, n=4, band=3).select(
        "user_id", "rank", "item", "distance").collect())
    one = sorted(tuple(r) for r in rc._top_candidates(d, lk, sn, 4).select("user_id", "rank", "item", "distance").collect())
    assert two == one
