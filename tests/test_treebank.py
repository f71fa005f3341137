"""Treebank words: known sentences, a plain step-by-step version, and very long words."""

import random
import re

import pytest

from quarry.operators.text import treebank_words
from quarry.plans import documents

KNOWN = [
    ("They don't know Dr. Smith's 3.5 dogs.", "They do n't know Dr. Smith 's 3.5 dogs ."),
    ('He said, "I cannot go (yet)."', "He said , `` I can not go ( yet ) . ''"),
    ("We'll pay $1,000 at 10:30: all of it...", "We 'll pay $ 1,000 at 10:30 : all of it ..."),
    ("The boys' kites--red ones--WON'T fly!", "The boys ' kites -- red ones -- WO N'T fly !"),
    ("'s e.g. this 5% & \"that\"?", "'s e.g. this 5 % & `` that '' ?"),
    ("Don't.", "Do n't ."), ("a.b", "a.b"), (".", "."), ("---", "-- -"), ('("x")', "( `` x '' )"), ("Cannot's x''", "Can not 's x' '"),
]


def plain(sentence):
    """The rules one after the other, character by character for the marks."""
    out = []
    body = re.search(r"""\.["'”’“»›)\]}>]*$""", sentence)
    final = body.start() if body and sentence[body.start() - 1:body.start()] != "." else None
    for piece in re.finditer(r"\S+", sentence):
        at, word = piece.start(), ""

        def close():
            nonlocal word
            if not word:
                return
            end = re.search(r"(?i)(?<=.)(?:n't|'ll|'re|'ve|'s|'m|'d|')$", word)
            parts = [word[:end.start()], end[0]] if end else [word]
            if parts[0].lower() == "cannot":
                parts[:1] = [parts[0][:3], parts[0][3:]]
            out.extend(parts)
            word = ""

        while at < piece.end():
            c, size = sentence[at], 0
            if c == '"':
                close()
                out.append("``" if at == 0 or sentence[at - 1].isspace() or sentence[at - 1] in "([{<" else "''")
                at += 1
                continue
            if c in ";@#$%&*?!()[]{}<>" or (c in ",:" and not re.match("[0-9]", sentence[at + 1:at + 2])) or at == final:
                size = 1
            elif sentence.startswith("--", at):
                size = 2
            elif sentence.startswith("..", at):
                size = len(re.match(r"\.+", sentence[at:])[0])
            if size:
                close()
                out.append(sentence[at:at + size])
            else:
                word += c
            at += size or 1
        close()
    return out


def split(spark, sentences):
    rows = spark.createDataFrame(list(enumerate(sentences)), "i int, s string").select("i", treebank_words("s").alias("t"))
    return [r.t for r in sorted(rows.collect())]


def test_known_sentences(spark):
    assert [" ".join(t) for t in split(spark, [s for s, _ in KNOWN])] == [t for _, t in KNOWN]
    assert [" ".join(plain(s)) for s, _ in KNOWN] == [t for _, t in KNOWN]


def test_equals_rules_in_order(spark):
    r = random.Random(2)
    parts = ["a", "cannot", "Can", "n't", "'", "'s", "'LL", '"', ".", "..", "-", ",", ":", "5", "(", ")", "]", "<", ">", " ", " ", " ", "é", "😀", "”", "%"]
    sentences = [s for s in ("".join(r.choice(parts) for _ in range(r.randrange(1, 14))).strip() for _ in range(3000)) if s]
    for sentence, found in zip(sentences, split(spark, sentences)):
        assert found == plain(sentence), sentence


def test_long_words_and_no_text(spark):
    long = ["x" * 300_000, "." * 100_000 + "x", "a." * 100_000, '"' * 100_000, None]
    found = split(spark, long)
    assert found[0] == [long[0]] and found[1] == ["." * 100_000, "x"] and len(found[2]) == 2 and len(found[3]) == 100_000 and found[4] is None


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_nothing_but_white_space_is_lost(spark, request, folder):
    root = request.getfixturevalue(folder)
    key = ["doc_id", "sentence_no"]
    squeeze = lambda text: re.sub(r"\s|``|''|\"", "", text)
    words = sorted((r.doc_id, r.sentence_no, squeeze("".join(r.tokens))) for r in documents.document_words(spark, root).collect())
    whole = sorted((r.doc_id, r.sentence_no, squeeze(r.sentence)) for r in documents.document_sentences(spark, root).select(*key, "sentence").collect())
    assert words == whole
