import math
import random
from collections import Counter

import numpy as np
import pytest

from quarry.llm import language_model
from quarry.llm.language_model import END, score_documents, tokens, train_log_bilinear
from tests.llm.brute import ODD_TEXTS, documents


def chain_text(r, n):
    """Made-up text in which most words decide the next one."""
    at, out = r.randrange(40), []
    for _ in range(n):
        out.append(f"w{at}" if r.random() < 0.9 else f"rare{r.randrange(500)}")
        at = (at * 7 + 3) % 40 if r.random() < 0.8 else r.randrange(40)
    return " ".join(out)


@pytest.mark.parametrize("head", [1 << 21, 50])
def test_scores(spark, monkeypatch, head):
    monkeypatch.setattr(language_model, "HEAD", head)
    r = random.Random(1)
    texts = [chain_text(r, r.randrange(5, 120)) for _ in range(400)]
    rows = list(enumerate(texts[:300] + ["Once only", None]))
    held = list(enumerate(texts[300:] + ODD_TEXTS, 1000)) + [(5, "w1 W1"), (5, "w1 W1"), (None, "ONCE")]
    count = Counter(w for _, t in rows for w in tokens(None if t is None else t.encode()))
    total, different = count.total(), len(count)
    out = score_documents(documents(spark, held), documents(spark, rows)).collect()
    assert len(out) == len(held)
    expected = []
    for i, t in held:
        found = tokens(None if t is None else t.encode())
        base = sum(math.log10((count[w] + 1) / (total + different + 1)) for w in found)
        expected.append((i or 0, len(found), sum(count[w] > 0 for w in found), total, round(base, 4)))
    assert sorted((x.doc_id or 0, x.n_tokens, x.n_known, x.train_tokens, round(x.base_score, 4)) for x in out) == sorted(expected)
    test = [x for x in out if x.doc_id and 1000 <= x.doc_id < 1100]
    # The model knows which word follows, so it is clearly better than the counts alone.
    assert sum(x.score for x in test) > sum(x.base_score for x in test) + 0.2 * sum(x.n_tokens for x in test)


def test_training_recovers_the_observed_shares():
    r = np.random.default_rng(2)
    pairs = r.multinomial(200_000, r.dirichlet(np.full(64, 0.3))).reshape(8, 8).astype(float)
    learned = 10 ** train_log_bilinear(pairs, width=8, steps=800, prior=0)
    assert np.allclose(learned.sum(axis=1), 1, atol=1e-4)
    shares = pairs / pairs.sum(axis=1, keepdims=True)
    gap = (pairs * (np.log(np.maximum(shares, 1e-9)) - np.log(learned))).sum() / pairs.sum()
    assert 0 <= gap < 0.02


def test_nothing_to_learn_from(spark):
    out = score_documents(documents(spark, [(1, "a b")]), documents(spark, [])).collect()
    assert [(x.n_tokens, x.n_known, x.train_tokens, x.base_score) for x in out] == [(3, 0, 0, 0.0)] and math.isfinite(out[0].score)
    assert score_documents(documents(spark, []), documents(spark, [(1, "a")])).count() == 0
    assert tokens(None) == [END]
