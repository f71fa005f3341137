"""Plain single-machine versions of the corpus operators, and small made-up documents to run them on."""

from __future__ import annotations

import random
import re

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def documents(spark, rows):
    """(doc_id, text[, lang[, source]]) tuples as a documents table."""
    full = [(*r, *[None] * (4 - len(r)), None if r[1] is None else len(r[1])) for r in rows]
    return spark.createDataFrame(full, SCHEMA).repartition(3)


def words(text):
    return WORD.findall(text or "")


def random_texts(seed, n, vocabulary=30, longest=60):
    """Texts of few different words, so that runs of words repeat, with odd spacing."""
    r = random.Random(seed)
    return ["".join(f"w{r.randrange(vocabulary)}" + r.choice([" ", " ", "\n", " \t", ", "]) for _ in range(r.randrange(longest))) for _ in range(n)]


ODD_TEXTS = [None, "", "   ", "\n\n\n", "one", "Ünï çødé 漢字 😀 text", "a\x00b c\x1fd\x85e", "x" * 30_000, "word " * 20_000]
