import random
from collections import Counter

import pytest

from quarry.llm.spelling import Acceptor, near_words, spelling_variants
from tests.llm.brute import ODD_TEXTS, documents


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def made_up_words(seed, n, letters="abé", longest=9):
    r = random.Random(seed)
    return sorted({"".join(r.choice(letters) for _ in range(r.randrange(2, longest))) for _ in range(n)})


def test_acceptor_accepts_pairs_one_edit_apart():
    words = made_up_words(1, 300)
    acceptor = Acceptor()
    state = acceptor.add(words)
    found = {tuple(sorted((words[i], words[j]))) for i, j in acceptor.near[state].tolist()}
    assert found == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}
    assert acceptor.size[state] == len(words)
    assert acceptor.add(words) == state and len(acceptor.arcs) < sum(map(len, words)) / 4


def test_acceptor_takes_very_long_words():
    long = "ab" * 20_000
    assert len(Acceptor().near) == 0
    acceptor = Acceptor()
    assert acceptor.near[acceptor.add(sorted([long, long[:9] + "c" + long[10:]]))].tolist() != []


@pytest.mark.parametrize("largest", [2, 1000])
def test_every_pair_is_found_once(spark, largest):
    words = made_up_words(2, 250)
    rows = near_words(spark.createDataFrame([(w, len(w)) for w in words], "word string, n long"), largest=largest, shard=60).collect()
    assert Counter((r.word, r.near, r.near_n) for r in rows) == Counter((a, b, len(b)) for a in words for b in words if one_edit(a, b))


def test_forms_and_roots(spark):
    # "colour" leads to "color"; the misspelt forms lead there in two steps or stay alone.
    counts = {"colors": 700, "colours": 100, "collours": 10, "kollours": 2, "banana": 40, "bananna": 9, "banena": 8, "Bananå": 1, "straße": 30, "strasse": 30, "short": 90}
    texts = [" ".join([w.upper() if w.isascii() and i % 3 == 0 else w] * 1) for w, n in counts.items() for i in range(n)]
    out = {r.word: r for r in spelling_variants(documents(spark, list(enumerate(texts + ODD_TEXTS[:6]))), min_count=2).collect()}
    assert {w: (r.form, r.root, r.n, r.form_n) for w, r in out.items()} == {
        "colors": (None, "colors", 700, None), "colours": ("colors", "colors", 100, 700), "collours": ("colours", "colors", 10, 100),
        "kollours": ("collours", "colors", 2, 10), "banana": (None, "banana", 40, None), "bananna": (None, "bananna", 9, None),
        "banena": ("banana", "banana", 8, 40), "straße": (None, "straße", 30, None), "strasse": (None, "strasse", 30, None)}
    assert (out["banana"].n_near, out["strasse"].n_near) == (2, 0)


def test_ties_take_the_first_word(spark):
    texts = ["gardez"] * 50 + ["garden"] * 50 + ["gardet"] * 5
    row = next(r for r in spelling_variants(documents(spark, [(1, t) for t in texts])).collect() if r.word == "gardet")
    assert (row.form, row.n_near) == ("garden", 2)


def test_no_words(spark):
    for rows in ([], [(None, None), (1, "")]):
        assert spelling_variants(documents(spark, rows)).count() == 0
