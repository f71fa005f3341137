import random

import numpy as np
import xxhash
from pyspark.sql import functions as F

from quarry.llm import simhash
from quarry.llm.components import connected_components
from quarry.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates
from tests.llm.brute import ODD_TEXTS, documents, random_texts, words


def slow_fingerprint(text):
    w = words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(w[i:i + 3]) for i in range(len(w) - 2)] or [" ".join(w)] * bool(w)
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(points, radius):
    """{point: smallest linked point} by following links one at a time."""
    out = {}
    for p in sorted(points):
        if p not in out:
            out[p], waiting = p, [p]
            while waiting:
                at = waiting.pop()
                for q in points:
                    if q not in out and (at ^ q).bit_count() <= radius:
                        out[q] = p
                        waiting.append(q)
    return out


def near_points(seed, centres, around):
    r, out = random.Random(seed), set()
    for _ in range(centres):
        p = r.getrandbits(64)
        for _ in range(r.randrange(1, around)):
            out.add(p)
            p ^= sum(1 << b for b in r.sample(range(64), r.randrange(1, 4)))
    return sorted(out)


def joined(points, pairs):
    """{point: smallest point of its component} from pairs."""
    root = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(root[a], root[b])
            changed |= (root[a], root[b]) != (low, low)
            root[a] = root[b] = low
    return root


def test_fingerprints():
    for text in [*random_texts(1, 40), *ODD_TEXTS[:7], "A b", "É a É"]:
        assert fingerprint(None if text is None else text.encode()) == slow_fingerprint(text)


def test_shards_lose_no_link():
    points = near_points(2, 150, 8)
    for leaf in (8, 64, 100_000):
        pairs = simhash.shard_links(np.array(points, dtype=np.uint64), leaf=leaf).tolist()
        assert all((a ^ b).bit_count() <= 64 for a, b in pairs)
        assert joined(points, pairs) == groups(points, 2)
    # All points of a small cube are close together, so no cut separates them and neighbours are looked up.
    cube = list(range(1 << 9))
    assert set(joined(cube, simhash.shard_links(np.array(cube, dtype=np.uint64), leaf=4).tolist()).values()) == {0}


def test_routing_brings_linked_points_together():
    points = np.array(near_points(3, 400, 6), dtype=np.uint64)
    tree = simhash.build_tree(points[::3], 20, 2)
    shards = [set(part.tolist()) for _, part in simhash.route(tree, points, 2)]
    assert len(shards) > 10
    for p in points.tolist():
        for q in points.tolist():
            if p < q and (p ^ q).bit_count() <= 2:
                assert any(p in s and q in s for s in shards)


def test_components(spark):
    r = random.Random(4)
    pairs = [(r.randrange(400), r.randrange(400)) for _ in range(230)] + [(i, i + 1) for i in range(1000, 1060)] + [(5000, i) for i in range(5001, 5100)]
    links = spark.createDataFrame([*pairs, (None, 1), (7, 7)], "x long, y long")
    nodes = {p for a, b in pairs if a != b for p in (a, b)}
    assert {x.node: x.component for x in connected_components(links).collect()} == {k: v for k, v in joined({p for ab in pairs for p in ab}, pairs).items() if k in nodes}
    assert connected_components(links.limit(0)).count() == 0


def test_documents(spark):
    r = random.Random(5)
    texts = random_texts(6, 60, vocabulary=3000, longest=300)
    texts += [t.replace(r.choice(t.split()), "edited", 1) for t in texts if len(t.split()) > 100] + texts[:10] + ODD_TEXTS[:4] + [" ".join(["same"] * n) for n in (3, 4, 9)]
    docs = documents(spark, list(enumerate(texts))).withColumn("key", F.lit(1)).withColumn("fingerprint", F.lit(2))
    prints = [slow_fingerprint(t) for t in texts]
    group = groups(set(prints), 2)
    first = {}
    for i, p in enumerate(prints):
        first.setdefault(group[p], i)
    out = {x.doc_id: x for x in near_duplicates(docs).collect()}
    assert {i: (out[i].fingerprint % 2 ** 64, out[i]["first"].doc_id) for i in out} == {i: (p, first[group[p]]) for i, p in enumerate(prints)}
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(x.doc_id for x in kept.collect()) == sorted(first.values())


def test_odd_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    rows = drop_near_duplicates(documents(spark, [(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (None, "other words here now")])).collect()
    assert sorted((x.doc_id or 0, x.text) for x in rows) == [(0, "other words here now"), (4, "a b c d")]


def test_one_of_equal_rows_stays(spark):
    docs = documents(spark, [(None, "a b c d")] * 3 + [(7, "other words here now")] * 2 + [(8, None)] * 2 + [(9, "one more text of words")])
    rows = drop_near_duplicates(docs.withColumn("tags", F.create_map(F.lit("k"), F.lit(1)))).collect()
    assert sorted((x.doc_id or 0, x.text, x.tags["k"]) for x in rows) == [(0, "a b c d", 1), (7, "other words here now", 1), (8, None, 1), (9, "one more text of words", 1)]
