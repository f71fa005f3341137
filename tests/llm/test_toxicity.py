import random
from itertools import groupby, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm.toxicity import Decoder, character_model, count_characters, document_toxicity, find_markers, readings, score_toxicity, symbol
from tests.llm.brute import ODD_TEXTS, documents

WORDS = "the weather is good today and our garden grows well under warm rain while birds sing in every tree".split()


def made_up(seed, n):
    """Made-up texts, one in four with mild insults, which stand for toxic ones."""
    r, rows = random.Random(seed), []
    for i in range(n):
        words = r.choices(WORDS, k=r.randrange(8, 40))
        toxic = int(i % 4 == 0)
        for insult in r.sample(["dimwit", "numbskull", "blockhead"], 2) * toxic:
            words.insert(r.randrange(len(words)), insult)
        rows.append((i, " ".join(words), toxic))
    return rows


@pytest.fixture(scope="module")
def labelled(spark):
    return spark.createDataFrame(made_up(1, 400), "doc_id long, text string, toxic int").repartition(4)


@pytest.fixture(scope="module")
def decoder(labelled):
    return Decoder(character_model(count_characters(labelled)))


def test_characters_are_counted(spark):
    texts = ["Ab, é!", None, "", "b  a"]
    expected = np.zeros((28,) * 4)
    for codes in ([0, 0, 0, 1, 2, 0, 27, 0], [0, 0, 0, 2, 0, 1, 0]):
        for at in range(len(codes) - 3):
            expected[tuple(codes[at:at + 4])] += 1
    assert (count_characters(documents(spark, list(enumerate(texts)))) == expected).all()
    model = character_model(expected).reshape(-1, 28)
    assert np.allclose((10.0 ** model).sum(axis=1), 1, atol=1e-4)


def test_search_finds_the_likeliest_text(decoder):
    def score(text, cost):
        state, total = 0, cost
        for c in text + " ":
            if symbol(c) or state % 28:
                total += decoder.model[state * 28 + symbol(c)]
                state = (state * 28 + symbol(c)) % 28 ** 3
        return total

    for written in ("d1mw!t", "b-i.r", "r@in", "5ing", "g00d", "t-r333"):
        runs = [(c, len(list(g))) for c, g in groupby(written)]
        every = [("".join(t for t, _ in way), sum(c for _, c in way)) for way in product(*(readings(*run) for run in runs))]
        best = max(score(text, cost) for text, cost in every)
        restored = decoder.restore(written)
        assert any(" ".join(text.split()) == restored and abs(score(text, cost) - best) < 1e-3 for text, cost in every)


def test_disguised_words_are_restored(decoder):
    # Made-up disguises of a mild insult.
    for written in ("d1mw1t", "d-i-m-w-i-t", "dimwiiiit", "d.1.m.w.!.t", "d i m w i t", "dimwit***"):
        assert decoder.restore(written) == "dimwit"
    assert set().union(*decoder.text_words(b"Well, D I M W I T of the garden! NUMB5KULL")) >= {"well", "dimwit", "of", "the", "garden", "numbskull"}


def test_held_out_texts_are_told_apart(spark, labelled):
    new = [(i, text.replace("dimwit", "d1mw!t").replace("numbskull", "n u m b s k u l l"), toxic) for i, text, toxic in made_up(2, 200)]
    docs = spark.createDataFrame(new, "doc_id long, text string, toxic int").withColumn("score", F.lit("x")).withColumn("markers", F.lit(1))
    scores = {r.doc_id: (r.score, r.markers) for r in score_toxicity(docs.unionByName(labelled.withColumn("doc_id", F.col("doc_id") + 1000), allowMissingColumns=True), labelled).collect()}
    assert all((scores[i][0] >= 0.7) == bool(toxic) and bool(scores[i][1]) == bool(toxic) for i, _, toxic in new)


def test_copies_make_no_markers(spark, decoder, labelled):
    copies = spark.createDataFrame([(i, "a harmless sentence about seagulls and lighthouses on the coast", 1) for i in range(60)], labelled.schema)
    markers, rest = find_markers(labelled.union(copies), decoder)
    assert set(markers) == {"dimwit", "numbskull", "blockhead"} and rest < 0.05


def test_odd_rows(spark, labelled):
    rows = score_toxicity(documents(spark, list(enumerate(ODD_TEXTS)) + [(None, "dimwit"), (None, "dimwit")]), labelled).collect()
    assert len(rows) == len(ODD_TEXTS) + 2 and all(0 <= r.score <= 1 for r in rows)
    nothing = labelled.limit(0)
    assert score_toxicity(documents(spark, []), labelled).count() == 0
    assert [r.score for r in score_toxicity(documents(spark, [(1, "text")]), nothing).collect()] == [0.0]


def test_documents_learn_from_other_labels_only(spark, sf001):
    rows = document_toxicity(spark, sf001).collect()
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    assert len(rows) == spark.read.parquet(f"{sf001}/documents.parquet").count()
    held_out = [(r.predicted, labels[r.doc_id]) for r in rows if r.held_out and r.doc_id in labels]
    assert sum(p == y for p, y in held_out) > 0.93 * len(held_out)
    assert sum(p for p, y in held_out if not y) <= 0.02 * len(held_out)
