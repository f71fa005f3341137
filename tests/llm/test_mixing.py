import math

from pyspark.sql import functions as F

from quarry.llm.mixing import mix_sources, repetitions
from tests.llm.brute import ODD_TEXTS, documents, random_texts, words


def targets(sizes, weights=(3, 1, 2), total=1.5, most=2):
    """Share out by weight; hand on what a full source cannot take until nobody is above the limit."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, wanted = set(), total * sum(sizes.values())
    while True:
        left = wanted - sum(most * sizes[s] for s in full)
        share = sum(weight[s] for s in order if s not in full)
        out = {s: most * sizes[s] if s in full else left * weight[s] / share for s in order}
        over = {s for s in order if out[s] > most * sizes[s] * (1 + 1e-12)}
        if not over:
            return out
        full |= over


def test_targets_and_copies(spark):
    sources = ["b", "é", "Z", None, "a", "", "zz"]
    texts = random_texts(1, 3000) + ODD_TEXTS[:7]
    docs = documents(spark, [(i, t, None, sources[i * i % 7 if i % 3 else 0]) for i, t in enumerate(texts)]).cache()
    rows = repetitions(docs).select("row.doc_id", "row.text", "row.source", "size", "source_size", "target", "copies").collect()
    assert len(rows) == len(texts)
    sizes = {}
    for r in rows:
        assert r.size == len(words(r.text))
        sizes[r.source] = sizes.get(r.source, 0) + r.size
    expected = targets(sizes)
    for source in sizes:
        mine = [r for r in rows if r.source == source]
        assert all(math.isclose(r.target, expected[source]) and r.source_size == sizes[source] for r in mine)
        rate = expected[source] / sizes[source]
        assert {r.copies for r in mine} <= {math.floor(rate), math.ceil(rate)} and rate <= 2 + 1e-12
        spread = math.sqrt(sum(r.size ** 2 for r in mine)) / 2
        assert abs(sum(r.copies * r.size for r in mine) - expected[source]) <= 5 * spread + 1e-6
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns
    taken = {r.doc_id: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert taken == {r.doc_id: r.copies for r in rows if r.copies}


def test_odd_tables(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    only_null = documents(spark, [(None, None), (None, None)]).withColumn("size", F.lit(1)).withColumn("copies", F.lit("x"))
    assert [r.copies for r in repetitions(only_null).select("copies").collect()] == [0, 0]
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    chosen = mix_sources(documents(spark, [(1, "x y", None, "a"), (2, "x", None, "b")]), weights, total=2)
    assert [r.doc_id for r in chosen.collect()] == [1, 1]
