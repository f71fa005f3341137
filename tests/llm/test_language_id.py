import random

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.language_id import fit_language_model, predict_language, score_texts
from tests.llm.brute import ODD_TEXTS, documents

# Made-up languages: each has its own syllables.
SYLLABLES = {"aa": "ka ki ku ta to ra".split(), "bb": "sch ein ung ver en te".split(), "cc": "ção os ñe lla ue do".split()}


def text(r, lang, n):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randrange(1, 5))) for _ in range(n))


def test_held_out_accuracy_and_odd_rows(spark):
    r = random.Random(5)
    rows = [(i, text(r, lang, r.randrange(3, 80)), lang) for i, lang in enumerate(r.choices(list(SYLLABLES), [6, 2, 1], k=600))]
    model = fit_language_model(documents(spark, rows[:400] + [(-1, None, "aa"), (-2, "kaka", None)]))
    assert model.languages == sorted(SYLLABLES)
    docs = documents(spark, rows[400:] + [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]).withColumn("lang_pred", F.lit(7))
    out = {r.doc_id: r for r in predict_language(docs, model).collect()}
    assert len(out) == 200 + len(ODD_TEXTS)
    assert np.mean([out[i].lang_pred == lang for i, _, lang in rows[400:]]) > 0.99
    assert all(0 <= x.lang_score <= 1 for x in out.values())
    assert [out[1000 + i].lang_pred for i in range(4)] == ["und"] * 4 and out[1004].lang_pred != "und"


def test_long_text_equals_its_parts(spark):
    r = random.Random(6)
    model = fit_language_model(documents(spark, [(i, text(r, lang, 50), lang) for i in range(20) for lang in SYLLABLES]))
    texts = [text(r, "bb", 5), text(r, "aa", 90_000), "", text(r, "cc", 5)]
    together = score_texts(model, texts)
    assert np.allclose(together, np.vstack([score_texts(model, [t]) for t in texts]), atol=1e-6)
    assert together.argmax(axis=1).tolist()[:2] == [1, 0] and np.allclose(together.sum(axis=1), 1)


def test_nothing_to_learn_from(spark):
    docs = documents(spark, [(1, "some text")])
    assert [tuple(r) for r in predict_language(docs, fit_language_model(docs)).select("lang_pred", "lang_score").collect()] == [("und", 0.0)]
