import math
import random
from collections import Counter

from pyspark.sql import functions as F

from quarry.llm.quality_rules import binomial_cdf, judge_quality, text_measures
from tests.llm.brute import ODD_TEXTS, documents, random_texts, words


def repeats(w):
    windows = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    often = Counter(windows)
    return len({i + k for i, x in enumerate(windows) if often[x] > 1 for k in range(3)})


def test_measures(spark):
    texts = random_texts(1, 150, vocabulary=6) + ODD_TEXTS + ["a # b\na # b\n\n \na # b\n$x", "&|<>*%#$", "a a a a"]
    out = {r.doc_id: r for r in text_measures(documents(spark, list(enumerate(texts)))).collect()}
    for i, t in enumerate(texts):
        t, w = t or "", words(t)
        lines = [x for x in t.split("\n") if words(x)]
        assert (out[i].n_words, out[i].word_chars, out[i].n_symbols, out[i].n_dup_lines, out[i].n_repeat_words) == (
            len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in t), len(lines) - len(set(lines)), repeats(w)), t[:80]


def test_binomial(spark):
    cases = [(0, 900), (3, 900), (20, 900), (9, 10), (150, 40_000)]
    got = spark.createDataFrame(cases, "k long, n long").select("k", "n", binomial_cdf("k", "n", 0.004).alias("p")).collect()
    for r in got:
        exact = sum(math.exp(math.lgamma(r.n + 1) - math.lgamma(i + 1) - math.lgamma(r.n - i + 1) + i * math.log(.004) + (r.n - i) * math.log(.996)) for i in range(r.k + 1))
        assert math.isclose(r.p, exact, rel_tol=1e-6)


def test_rules_reject_poor_texts_only_where_labels_suffice(spark):
    r = random.Random(3)
    rows, labels = [], []
    for i in range(6000):
        poor = r.random() < 0.1
        # Made-up texts: the poor ones carry symbols after their words.
        text = " ".join(f"word{r.randrange(9999)}" + "###" * poor for _ in range(60))
        rows.append((i, text, "few" if i % 100 == 0 else None if i % 2 else "aa"))
        labels.append((i, None if i % 7 == 0 else int(not poor)))
    out = judge_quality(documents(spark, rows), spark.createDataFrame(labels + labels[:5], "doc_id long, quality int")).collect()
    assert len(out) == 6000
    for x in out:
        assert x.kept == (x.lang == "few" or x.n_symbols == 0)


def test_three_hundred_good_labels_certify_the_rules_of_each_language(spark):
    r = random.Random(5)
    rows, labels = [], []
    for lang in ("aa", "bb", "cc", "dd"):
        for i in range(340):
            # Made-up texts: the poor ones carry symbols, or capitals only.
            word = "word{}" if i < 300 else "word{}###" if i % 2 else "WORD{}"
            rows.append((len(rows), " ".join(word.format(r.randrange(9999)) for _ in range(60)), lang))
            labels.append((len(labels), int(i < 300)))
    out = judge_quality(documents(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int")).collect()
    assert {x.doc_id for x in out if x.kept} == {i for i, good in labels if good}


def test_odd_tables(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert judge_quality(documents(spark, []), labels).count() == 0
    out = judge_quality(documents(spark, [(None, None), (1, "w " * 60), (2, " ".join(map(str, range(60))))]).withColumn("rule", F.lit(1)), labels)
    assert {(x.doc_id, x.base_failed, x.kept) for x in out.collect()} == {(None, True, False), (1, True, False), (2, False, True)}
