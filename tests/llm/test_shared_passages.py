import random

import pytest

from quarry.llm import common
from quarry.llm.shared_passages import SPREAD, WINDOW, document_windows, drop_shared_passages, shared_passages, text_windows
from tests.llm.brute import ODD_TEXTS, documents


def prose(seed, n):
    r = random.Random(seed)
    return [f"é{r.randrange(10_000)}" for _ in range(n)]


def spaced(seed, words):
    r = random.Random(seed)
    return "".join(w + r.choice([" ", "\n", "  ", " \t"]) for w in words)


def test_equal_windows_have_equal_digests_only():
    shared = prose(1, 200)
    texts = [spaced(i, [*prose(10 + i, 30 * i), *shared, *prose(20 + i, 40)]) for i in range(3)]
    seen = {}
    for text in texts:
        for found in text_windows(text.encode()):
            for _, start, end, digest in found.T.tolist():
                words = text[start:end].split()
                assert len(words) == WINDOW and seen.setdefault(digest, words) == words
    assert len(seen) < 200


def test_pieces_do_not_matter(monkeypatch):
    text = spaced(3, prose(4, 3000)).encode()
    whole = [row for found in text_windows(text) for row in found.T.tolist()]
    monkeypatch.setattr("quarry.llm.shared_passages.pieces", lambda t: common.pieces(t, 700))
    assert [row for found in text_windows(text) for row in found.T.tolist()] == whole
    assert all(b[0] - a[0] <= SPREAD for a, b in zip(whole, whole[1:]))


@pytest.mark.parametrize("length, found", [(50, True), (70, True), (400, True), (33, False)])
def test_passages_inside_lines_are_found(spark, length, found):
    passage = prose(5, length)
    texts = [" ".join([*prose(30 + i, 5 * i), *passage, *prose(60 + i, 25)]).replace(passage[7 * i], passage[7 * i] + "\n", 1) for i in range(4)]
    rows = shared_passages(documents(spark, list(enumerate(texts)))).collect()
    assert sorted(r.doc_id for r in rows) == ([1, 2, 3] if found else [])
    for r in rows:
        words = texts[r.doc_id][r.start:r.end].split()
        at = passage.index(words[0])
        assert words == passage[at:at + len(words)] and len(words) == r.n_words >= length - 2 * (SPREAD - 1)
        assert r["first"].doc_id == 0 and texts[0][r["first"].start:].split()[0] == words[0]


def test_stock_lines_stay_and_copies_go(spark):
    stock = " ".join(prose(6, 12))
    copy = " ".join(prose(7, 300))
    texts = [f"{' '.join(prose(80 + i, 60))}\n{stock}\n{' '.join(prose(90 + i, 60))}" for i in range(6)] + [copy, copy]
    docs = documents(spark, list(enumerate(texts)))
    out = {r.doc_id: r.text for r in drop_shared_passages(docs).collect()}
    assert [out[i] for i in range(7)] == texts[:7]
    assert len(out[7].split()) < 2 * SPREAD


def test_odd_rows(spark):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)] + [(None, spaced(1, prose(8, 90)))] * 2
    docs = documents(spark, rows)
    assert drop_shared_passages(docs).count() == len(rows)
    assert {r.doc_id for r in shared_passages(docs).collect()} <= {len(ODD_TEXTS) - 1}
    assert document_windows(documents(spark, [])).count() == shared_passages(documents(spark, [])).count() == 0
