"""Benchmark decontamination with a generalised suffix automaton over words.

The automaton holds every run of words of the benchmark items.  A document is
read word by word while the automaton keeps the longest run that ends there;
where it reaches the window length, the words of that run are part of a
benchmark passage.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import cut_text, saved, with_text
from quarry.sources.tables import table

WINDOW = 10
BLOCK_WORDS = 100_000
#: Bytes of words: digits, letters in lower case, everything outside ASCII; all others part words.
WORD_BYTES = bytes(b | 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<first:int,last:int,start:int,end:int>>>"


@dataclass
class Automaton:
    """State i has word transitions ``steps[i]``, suffix ``links[i]`` and longest run ``longest[i]``.

    ``report[i]`` is the shortest run that completes a window there, and
    ``windows[i]`` lists what is completed: (length, item ids).
    """

    steps: list[dict[bytes, int]]
    links: list[int]
    longest: list[int]
    report: list[int]
    windows: list[list[tuple[int, frozenset[str]]]]


def _add_word(a: Automaton, last: int, word: bytes) -> int:
    """Extend the item that ends in state ``last``; returns its new end."""
    def clone(at: int, to: int) -> int:
        a.steps.append(dict(a.steps[to]))
        a.links.append(a.links[to])
        a.longest.append(a.longest[at] + 1)
        copy = len(a.steps) - 1
        a.links[to] = copy
        while at >= 0 and a.steps[at].get(word) == to:
            a.steps[at][word] = copy
            at = a.links[at]
        return copy

    to = a.steps[last].get(word)
    if to is not None:
        return to if a.longest[to] == a.longest[last] + 1 else clone(last, to)
    a.steps.append({})
    a.links.append(0)
    a.longest.append(a.longest[last] + 1)
    new, at = len(a.steps) - 1, last
    while at >= 0 and word not in a.steps[at]:
        a.steps[at][word] = new
        at = a.links[at]
    if at >= 0:
        to = a.steps[at][word]
        a.links[new] = to if a.longest[to] == a.longest[at] + 1 else clone(at, to)
    return new


def build_automaton(items: list[tuple[str, list[bytes]]], window: int = WINDOW) -> Automaton:
    """Automaton of (id, words); an item shorter than ``window`` is one window of its own length."""
    a = Automaton([{}], [-1], [0], [], [])
    for _, words in items:
        last = 0
        for word in words:
            last = _add_word(a, last, word)
    ended: list[dict[int, set[str]]] = [{} for _ in a.steps]
    for name, words in items:
        state, length = 0, min(window, len(words))
        for i, word in enumerate(words, 1):
            state = a.steps[state][word]
            if i >= length:
                at = state
                while a.longest[a.links[at]] >= length:
                    at = a.links[at]
                ended[at].setdefault(length, set()).add(name)
    a.windows, a.report = [[] for _ in a.steps], [1 << 60] * len(a.steps)
    for state in sorted(range(1, len(a.steps)), key=a.longest.__getitem__):
        own = [(n, frozenset(names)) for n, names in ended[state].items()]
        a.windows[state] = own + a.windows[a.links[state]]
        a.report[state] = min((n for n, _ in a.windows[state]), default=1 << 60)
    return a


def find_windows(a: Automaton, words: list[bytes]) -> tuple[list[list[int]], set[str]]:
    """Merged runs [first, last] of ``words`` covered by windows, and the ids of their items."""
    steps, links, longest, report = a.steps, a.links, a.longest, a.report
    state, length, runs, names = 0, 0, [], set()
    for i, word in enumerate(words):
        to = steps[state].get(word)
        while to is None and state:
            state = links[state]
            length = longest[state]
            to = steps[state].get(word)
        if to is None:
            continue
        state = to
        length += 1
        if length >= report[state]:
            for n, found in a.windows[state]:
                if n <= length:
                    names |= found
                    first = i - n + 1
                    while runs and runs[-1][0] >= first:
                        runs.pop()
                    if runs and runs[-1][1] >= first - 1:
                        runs[-1][1] = i
                    else:
                        runs.append([first, i])
    return runs, names


def _offsets(text: bytes, runs: list[list[int]]) -> list[dict[str, int]]:
    """The runs with the code points at which they start and end (exclusive)."""
    inside = np.frombuffer(text.translate(WORD_BYTES), dtype=np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate([[False], inside, [False]])))
    points = np.concatenate([[0], np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)])
    return [{"first": a, "last": b, "start": int(points[edges[2 * a]]), "end": int(points[edges[2 * b + 1]])} for a, b in runs]


def search_text(a: Automaton, text: bytes | None, before: dict | None) -> dict:
    """What ``text`` shares with the items of ``a``, joined with what earlier blocks of items found."""
    words = (text or b"").translate(WORD_BYTES).split()
    runs, names = find_windows(a, words)
    if before and before["spans"]:
        names |= set(before["items"])
        merged: list[list[int]] = []
        for first, last in sorted(runs + [[s["first"], s["last"]] for s in before["spans"]]):
            if merged and first <= merged[-1][1] + 1:
                merged[-1][1] = max(merged[-1][1], last)
            else:
                merged.append([first, last])
        runs = merged
    return {"n_words": len(words), "n_hit": sum(b - a + 1 for a, b in runs), "items": sorted(names),
            "spans": _offsets(text, runs) if runs else []}


def _item_words(text: Column) -> Column:
    """Words of an item, as :data:`WORD_BYTES` parts them."""
    return F.filter(F.split(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
                            r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", -1), lambda w: F.length(w) > 0)


def item_blocks(items: DataFrame, window: int, block_words: int) -> tuple[DataFrame, int]:
    """Items as (``block``, ``id``, ``words``) in blocks of about ``block_words`` words, and the number of blocks.

    Items longer than a tenth of a block are cut into parts that overlap by a
    window less one word, so that no window is lost.
    """
    step = max(window, block_words // 10)
    found = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("null")).alias("id"), _item_words(F.col("text")).alias("words"))
    found = saved(found.where(F.size("words") > 0), "benchmark-words")
    total = found.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_words))
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - F.lit(window), F.lit(0)), F.lit(step))
    parts = found.select("id", "words", F.explode(starts).alias("at"))
    return parts.select(F.pmod(F.xxhash64("id", "at"), F.lit(blocks)).alias("block"), "id",
                        F.slice("words", F.col("at") + 1, step + window - 1).alias("words")), blocks


def _searcher(shared: Broadcast) -> Callable[..., Column]:
    def search(texts: pa.Array, before: pa.Array) -> pa.Array:
        a = shared.value
        return pa.array([search_text(a, t, b) for t, b in zip(texts.to_pylist(), before.to_pylist())], before.type)

    # Otherwise Spark runs the function once more for a filter on its result.
    return F.arrow_udf(search, FOUND).asNondeterministic()


def find_contamination(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``docs`` with ``found``: its number of words, of words inside windows, the item ids, and the covered spans.

    ``items`` holds ``item_id`` and ``text``.  A window is ``window`` consecutive
    words of an item, or all words of a shorter one.  Items without words are
    never found; an item without an id is named ``null``.  Null texts have no
    words.  The automaton of one block of items is broadcast at a time; further
    blocks are searched in further passes, so memory does not grow with the
    benchmark.
    """
    spark = docs.sparkSession
    parts, blocks = item_blocks(items, window, block_words)
    out = docs.withColumn("found", F.lit(None).cast(FOUND))
    for block in range(blocks):
        rows = parts.where(F.col("block") == block).select("id", "words").collect()
        shared = spark.sparkContext.broadcast(build_automaton([(r.id, [w.encode() for w in r.words]) for r in rows], window))
        out = out.withColumn("found", _searcher(shared)(F.col("text").cast("binary"), F.col("found")))
        if block < blocks - 1:
            out = saved(out, "searched-documents")
            shared.unpersist()
    return out


def decontaminate(docs: DataFrame, items: DataFrame, window: int = WINDOW, max_coverage: float = 0.5) -> DataFrame:
    """``docs`` without benchmark passages.

    Spans covered by windows are cut from the text.  A document of which they
    cover more than ``max_coverage`` is removed.  All others stay, columns
    unchanged; null and empty texts are never removed.
    """
    packed = docs.select(F.struct("*").alias("row"), "text")
    found = find_contamination(packed, items, window).where(
        F.col("found.n_hit") <= F.col("found.n_words") * F.lit(float(max_coverage)))
    text = F.when(F.size("found.spans") > 0, cut_text(F.col("text"), F.col("found.spans"))).otherwise(F.col("text"))
    return with_text(docs, found, text)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per document: words shared with benchmark items in runs of ten or more, and a digest of those items' ids."""
    docs = table(spark, root, "documents").select("doc_id", "text")
    return find_contamination(docs, table(spark, root, "benchmark")).select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("found.items", ","), 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))
