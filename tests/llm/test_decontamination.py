import random
import re

from pyspark.sql import functions as F

from quarry.llm.decontamination import build_automaton, decontaminate, find_contamination, find_windows
from tests.llm.brute import ODD_TEXTS, documents, random_texts

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window):
    w, hit, found = words(text), set(), set()
    for name, item in items:
        parts = words(item)
        n = min(window, len(parts))
        windows = {tuple(parts[i:i + n]) for i in range(len(parts) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(name))
    return len(w), len(hit), sorted(found)


def items_of(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


def test_automaton():
    r = random.Random(1)
    for _ in range(300):
        window = r.randrange(1, 5)
        items = [(str(i), "".join(r.choices("abc", k=r.randrange(9)))) for i in range(r.randrange(5))]
        text = "".join(r.choices("abcd", k=40))
        runs, names = find_windows(build_automaton([(n, [c.encode() for c in t]) for n, t in items], window), [c.encode() for c in text])
        _, hit, found = expected(" ".join(text), [(n, " ".join(t)) for n, t in items], window)
        assert (sum(b - a + 1 for a, b in runs), sorted(names)) == (hit, found)
        assert all(a[1] + 1 < b[0] for a, b in zip(runs, runs[1:]))


def test_documents_in_one_block_and_in_several(spark):
    items = list(enumerate(random_texts(2, 25, vocabulary=6, longest=40))) + [(90, None), (91, ""), (92, "w1, W2"), (93, "一 é")]
    texts = random_texts(3, 120, vocabulary=7, longest=60) + ODD_TEXTS + ["w1-w2", "É 一 é"]
    docs = documents(spark, list(enumerate(texts))).withColumn("items", F.lit(0))
    for block_words in (100_000, 120):
        out = find_contamination(docs, items_of(spark, items), block_words=block_words).select("doc_id", "found.n_words", "found.n_hit", "found.items").collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in out} == {i: expected(t, items, 10) for i, t in enumerate(texts)}


def test_passages_are_cut(spark):
    passage = " ".join(f"Pässage{i}" for i in range(12))
    docs = documents(spark, [(1, f"Clean 😀 {'start ' * 20}{passage.replace("s", "S")}! And {'end ' * 20}"), (2, passage + " x"), (3, "clean text"), (4, None), (5, "")])
    out = decontaminate(docs, items_of(spark, [(1, passage)]))
    assert {r.doc_id: r.text for r in out.collect()} == {1: f"Clean 😀 {'start ' * 20}! And {'end ' * 20}", 3: "clean text", 4: None, 5: ""}
    assert decontaminate(docs, items_of(spark, [])).count() == 5 and decontaminate(docs.limit(0), items_of(spark, [(1, "a")])).count() == 0
