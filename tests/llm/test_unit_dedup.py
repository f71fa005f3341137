import random

from pyspark.sql import functions as F

from quarry.llm.unit_dedup import drop_repeated_passages, repeated_passages
from tests.llm.brute import ODD_TEXTS, documents


def expected(docs, separator, min_words):
    seen, out = {}, set()
    for doc_id in sorted(docs):
        at, run = 0, []
        units = (docs[doc_id] or "").split(separator) if docs[doc_id] is not None else []
        for unit in [*units, None]:
            normal = None if unit is None else " ".join(w.decode() for w in unit.lower().encode().split())
            if normal != "":
                first = seen.get(normal)
                if normal is None or first is None:
                    if sum(n for *_, n in run) >= min_words:
                        out |= {x[:4] for x in run}
                    run = []
                    if normal is not None:
                        seen[normal] = doc_id
                else:
                    run.append((doc_id, at, at + len(unit), first, len(normal.split())))
            at += len(unit or "") + len(separator)
    return out


def test_matches_brute_force(spark):
    r = random.Random(2)
    pool = ["a b c", "A  b c", "d", "é e f g", "", "h i", "😀 j k l m", "n"]
    docs = {i: "\n".join(r.choice(pool) + (f" {r.randrange(99)}" if r.random() < .5 else "") for _ in range(r.randrange(14))) for i in range(200)}
    docs |= {1000 + i: t for i, t in enumerate(ODD_TEXTS)}
    table = documents(spark, list(docs.items())).withColumn("start", F.lit(1)).withColumn("high", F.lit(1))
    for unit, separator, words in (("line", "\n", 5), ("paragraph", "\n\n", 1)):
        rows = repeated_passages(table, unit, words).collect()
        assert {(x.doc_id, x.start, x.end, x["first"].doc_id) for x in rows} == expected(docs, separator, words) and rows


def test_texts(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    docs = documents(spark, [(1, f"one\n{passage}\nshared line"), (2, f"two\n{passage.upper()}\nend\nshared line"), (3, None), (2, "x"), (None, "y")])
    out = drop_repeated_passages(docs, min_words=50)
    assert sorted((r.doc_id or 0, r.text or "") for r in out.collect()) == [(0, "y"), (1, f"one\n{passage}\nshared line"), (2, "two\n\nend\nshared line"), (2, "x"), (3, "")]
    assert drop_repeated_passages(documents(spark, [])).count() == 0


def test_passage_that_starts_and_ends_inside_lines_loses_its_whole_lines(spark):
    passage = "\n".join(" ".join(f"word{i}" for i in range(at, at + 15)) for at in range(0, 75, 15))
    docs = documents(spark, [(1, f"one {passage} one"), (2, f"two {passage} two")])
    assert {r.doc_id: r.text for r in drop_repeated_passages(docs).collect()} == {
        1: f"one {passage} one", 2: "\n".join(["two " + passage.split("\n")[0], "", "", "", passage.split("\n")[-1] + " two"])}
