"""Text operators against plain-Python versions of the same rules, on made-up and real rows."""

from __future__ import annotations

import os
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from quarry.operators import text as tx
from tests.conftest import data_root

ABBR = ("Mr", "Mrs", "Ms", "Dr", "St", "e.g", "i.e")
END = re.compile(r"[.!?][\"'”’)\]]*(?=\s|$)")


def scan_sentences(text: str) -> list[str]:
    """Scan for terminators one by one; skip those right after an abbreviation."""
    out, start = [], 0
    for m in END.finditer(text):
        before = text[:m.start()]
        if any(re.search(rf"\b{re.escape(a)}$", before) for a in ABBR):
            continue
        out.append(text[start:m.end()])
        start = m.end()
    out.append(text[start:])
    return [s.strip() for s in out if s.strip()]


# Made-up sentences for the test, including abbreviations, quotes, brackets and odd spacing.
CASES = [
    (1, 'Dr. Smith went home. He said "hi!" Then (quietly.) left?  Yes'),
    (2, "Nothing ends here"),
    (3, ""),
    (4, "e.g. this stays. i.e. that too! Mr. and Mrs. Jones... arrived.\nNew line? ok."),
    (5, "A.B. is not a sentence end?No space. End."),
]


def test_sentences_match_plain_scan(spark):
    df = spark.createDataFrame(CASES, "doc_id long, text string")
    got = tx.split_sentences(df, "doc_id", "text").orderBy("doc_id", "sentence_no").collect()
    want = [(d, i + 1, s) for d, t in CASES for i, s in enumerate(scan_sentences(t))]
    assert [(r.doc_id, r.sentence_no, r.sentence) for r in got] == want


def test_sentences_on_documents(spark):
    root = os.path.join(data_root(), "sf0.001")
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    got = tx.split_sentences(docs, "doc_id", "text").groupBy("doc_id").agg(F.count("*").alias("n")).collect()
    want = {r.doc_id: len(scan_sentences(r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r.n for r in got} == {k: v for k, v in want.items() if v}


def test_message_tokens_ignore_case(spark):
    # Made-up message texts for the test.
    rows = [(1, "RT @Ann: Read THIS https://Example.com/X now!!"), (2, "rt @ann: read this HTTPS://example.com/x NOW!!")]
    df = spark.createDataFrame(rows, "id long, text string")
    toks = [r.t for r in df.select(tx.message_tokens("text").alias("t")).orderBy("id").collect()]
    assert toks[0] == toks[1] == ["ann", "read", "this", "urlplaceholder", "now"]


def test_verb_openers(spark):
    # Made-up message texts for the test.
    rows = [(1, "RT @x: hello"), (2, "rt @x: hello"), (3, "Nice day. Join us!"), (4, "We join. Later")]
    df = spark.createDataFrame(rows, "id long, text string")
    got = [r.v for r in df.select(tx.starts_with_verb("text", ["join"]).alias("v")).orderBy("id").collect()]
    assert got == [True, False, True, False]


def test_html_records(spark):
    # A made-up page for the test.
    html = ('<html><head><title>T &amp; U</title><script>var x="<li>";</script></head><body>'
            '<nav><ul><li><a href="/a">A</a></li><li>B <b>b</b></li></ul></nav><ul><li>not nav</li></ul>'
            '<p>Hello &lt;world&gt;</p></body></html>')
    df = spark.createDataFrame([(7, html), (8, None)], "page_id long, html string")
    rows = tx.extract_html(df, "page_id", "html", record_tag="li", within="nav").orderBy("page_id", "record_no").collect()
    assert [(r.record_no, r.kind, r.text, r.href) for r in rows if r.page_id == 7] == [
        (0, "page", "A B b not nav Hello <world>", "T & U"), (1, "record", "A", "/a"), (2, "record", "B b", None)]
    assert [(r.record_no, r.text) for r in rows if r.page_id == 8] == [(0, "")]


def test_ngrams_and_stop_words(spark):
    df = spark.createDataFrame([(["a", "b", "c"],), (["x"],), ([],)], "t array<string>")
    got = [r.g for r in df.select(tx.ngrams("t", 2).alias("g")).collect()]
    assert got == [["a b", "b c"], [], []]
    kept = df.select(tx.remove_stop_words("t", ["b"]).alias("k")).first().k
    assert kept == ["a", "c"]


def test_tf_idf_weights(spark):
    df = spark.createDataFrame([(1, ["x", "x", "y"]), (2, ["y"]), (3, [])], "doc long, tokens array<string>")
    got = {(r.doc, r.term): r for r in tx.tf_idf(df, "doc", "tokens").collect()}
    import math
    n = 3
    p_x, p_y = 2 * (math.log(n / 1) + 1), 1 * (math.log(n / 2) + 1)
    assert got[(1, "x")].plain == pytest.approx(p_x / math.hypot(p_x, p_y))
    assert got[(1, "x")].raw == pytest.approx(2 * math.log(4 / 2))
    assert got[(2, "y")].smooth == pytest.approx(1.0)
    assert got[(1, "y")].df == 2


def test_sentences_end_after_any_closing_mark(spark):
    from quarry.operators import text as tx
    rows = [(1, "He said “go.” Then »stop!« Dr. Who left.\n\n  Fine? (Yes.) End"), (2, "\n\n\t"), (3, None), (4, " One. \nTwo")]
    got = tx.split_sentences(spark.createDataFrame(rows, "id int, t string"), "id", "t").orderBy("id", "sentence_no").collect()
    assert [(r.id, r.sentence) for r in got] == [
        (1, "He said “go.”"), (1, "Then »stop!« Dr. Who left."), (1, "Fine?"), (1, "(Yes.)"), (1, "End"), (4, "One."), (4, "Two")]


def test_records_with_void_elements(spark):
    from quarry.operators import text as tx
    html = "<ul><li>one<br>more <a href='/1'>x</a></li><li><img src='a.png'>two</li><li>three<hr></li></ul>"
    got = tx.extract_html(spark.createDataFrame([(1, html), (2, None)], "id int, h string"), "id", "h").where("kind = 'record'")
    assert [(r.text, r.href) for r in got.orderBy("record_no").collect()] == [("one more x", "/1"), ("two", None), ("three", None)]


def test_lemmas_of_listed_forms_only(spark):
    from quarry.operators import text as tx
    docs = spark.createDataFrame([(1, ["children", "were", "mas", "tres", "tres"])], "id int, tokens array<string>")
    assert tx.lemmatize(docs, "id", "tokens", tx.english_lexicon(spark)).first().lemmas == ["child", "be", "mas", "tres", "tres"]
