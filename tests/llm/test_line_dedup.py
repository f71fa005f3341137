import random

from pyspark.sql import functions as F

from quarry.llm.line_dedup import drop_repeated_lines
from tests.llm.brute import ODD_TEXTS, documents


def expected(docs):
    """docs: {doc_id: text}, distinct ids; first occurrences by id, then position."""
    seen, out = set(), {}
    for doc_id in sorted(docs):
        text = docs[doc_id]
        lines = (text or "").split("\n")
        filled = [i for i, x in enumerate(lines) if x.strip()]
        gone = set()
        for k in range(len(filled) - 2):
            window = tuple(lines[i].strip(" ") for i in filled[k:k + 3])
            if window in seen:
                gone.update(filled[k:k + 3])
            seen.add(window)
        out[doc_id] = text if not gone else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return out


def test_matches_brute_force(spark):
    r = random.Random(3)
    docs = {i: "\n".join(r.choice(["a", "b", "c", " a", "", "d e"]) + str(r.randrange(2)) * r.randrange(2) for _ in range(r.randrange(12))) for i in range(300)}
    docs |= {1000 + i: t for i, t in enumerate(ODD_TEXTS)}
    table = documents(spark, list(docs.items())).withColumn("lines", F.lit(1)).withColumn("key", F.lit("k"))
    rows = drop_repeated_lines(table).collect()
    assert {x.doc_id: x.text for x in rows} == expected(docs)
    assert all(x.n_chars == (None if x.text is None else len(x.text)) and x.key == "k" for x in rows)


def test_repeated_and_unnamed_rows(spark):
    same = "a b\nc d\ne f\ng"
    rows = drop_repeated_lines(documents(spark, [(1, same), (1, same), (2, "x\n" + same), (None, same + "\nnew")])).collect()
    # Without an id comes first; the two rows of document 1 get the same result.
    assert sorted((r.doc_id or 0, r.text) for r in rows) == [(0, same + "\nnew"), (1, ""), (1, ""), (2, "x")]
    assert drop_repeated_lines(documents(spark, [])).count() == 0
