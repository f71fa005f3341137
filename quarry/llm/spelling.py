"""Spelling variants: words one edit apart, found by composing automata of the vocabulary.

The vocabulary is held as a minimised acceptor.  Composing it with a transducer
that makes one edit, and with the acceptor again, accepts exactly the pairs of
words that differ by one character.  As long as nothing was edited both
acceptors are in the same state, so the pairs below a state are worked out once,
however many words lead to it.

The composed machine is cut by its initial state: what stands before and after
the part of the word that may hold the edit.  A pair differs in one half of its
words only and agrees in the other, so words meet in groups that share a half.
A group that is still large is cut again, down to groups that share all but one
character and are as small as the alphabet.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.common import pieces, saved, values

GROUP = 20_000
SHARD = 50_000
GROUP_KEY = ["size", "low", "head", "tail"]


def count_words(docs: DataFrame, min_chars: int = 6) -> DataFrame:
    """(``word``, ``n``) over all texts: runs of Latin letters with A-Z in lower case, of ``min_chars`` or more."""
    run = re.compile(r"[a-zÀ-ÿ]{%d,}" % min_chars)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter()
            for text in values(batch.column(0)):
                for piece in pieces(text):
                    seen.update(run.findall(piece.lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    return docs.select(F.col("text").cast("binary")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Acceptor:
    """A minimised automaton for many sets of strings; states are numbered, and each stands for one set.

    The strings of a state are numbered in order, so a pair of strings is a pair
    of numbers.  An arc knows how many strings come before its own.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.final: list[bool] = []
        self.size: list[int] = []
        self.near: list[np.ndarray] = []
        self._known: dict[tuple, int] = {}
        self._common: dict[tuple[int, int], np.ndarray] = {}

    def add(self, strings: list[str]) -> int:
        """The state that accepts exactly these sorted, distinct strings."""
        path: list[tuple[list[bool], list[tuple[str, int]]]] = [([False], [])]
        last = ""
        for string in strings:
            self._close(path, last, len(os.path.commonprefix([last, string])))
            path += [([False], []) for _ in range(len(string) + 1 - len(path))]
            path[-1][0][0] = True
            last = string
        self._close(path, last, 0)
        return self._state(path[0][0][0], path[0][1])

    def _close(self, path: list, last: str, keep: int) -> None:
        while len(path) > keep + 1:
            (final,), arcs = path.pop()
            path[-1][1].append((last[len(path) - 1], self._state(final, arcs)))

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        key = (final, *arcs)
        if key not in self._known:
            at, out = int(final), {}
            for char, target in arcs:
                out[char] = (target, at)
                at += self.size[target]
            self._known[key] = len(self.arcs)
            self.arcs.append(out)
            self.final.append(final)
            self.size.append(at)
            self.near.append(self._one_edit(len(self.arcs) - 1))
        return self._known[key]

    def _one_edit(self, state: int) -> np.ndarray:
        """Pairs of strings of ``state`` that differ by one edit: copy a character and edit later, or edit now."""
        arcs, found = list(self.arcs[state].values()), []
        for i, (target, at) in enumerate(arcs):
            found.append(self.near[target] + at)
            found += [self.common(target, other) + (at, there) for other, there in arcs[:i]]
            found.append(self.common(target, state) + (at, 0))
        return np.concatenate(found) if found else np.empty((0, 2), dtype=np.int64)

    def common(self, first: int, second: int) -> np.ndarray:
        """Strings that both states accept, by their number in each."""
        waiting, known = [(first, second)], self._common
        while waiting:
            a, b = waiting[-1]
            if (a, b) not in known:
                shared = [] if a == b else [(*self.arcs[a][c], *self.arcs[b][c]) for c in self.arcs[a].keys() & self.arcs[b].keys()]
                open_ = [(x, y) for x, _, y, _ in shared if (x, y) not in known]
                if open_:
                    waiting += open_
                    continue
                if a == b:
                    known[a, b] = np.repeat(np.arange(self.size[a]), 2).reshape(-1, 2)
                else:
                    both = np.zeros((int(self.final[a] and self.final[b]), 2), dtype=np.int64)
                    known[a, b] = np.concatenate([both, *(known[x, y] + (i, j) for x, i, y, j in shared)])
            waiting.pop()
        return known[first, second]


def group_pairs(acceptor: Acceptor, words: list[str], size: int, low: int, high: int, tail: int) -> Iterator[tuple[str, str]]:
    """Pairs one edit apart in a group whose words agree before ``low`` and in their last ``tail`` characters.

    The longer word of a pair has ``size`` characters, and the edit lies from
    ``low`` to ``high`` in it.  Where a letter of a run was deleted, the last of
    the run counts, so each pair is found in one group only.
    """
    inner = sorted((w[low:len(w) - tail], w) for w in words)
    pairs = np.unique(np.sort(acceptor.near[acceptor.add([x for x, _ in inner])], axis=1), axis=0)
    for i, j in pairs.tolist():
        short, long = sorted((inner[i][1], inner[j][1]), key=len)
        if len(long) == size and (len(short) == size or low <= len(os.path.commonprefix([short, long])) < high):
            yield short, long


def _halves(rows: DataFrame) -> DataFrame:
    """Each row twice, with the edit in the first or the second half of where it was."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    halves = F.array(F.struct("low", middle.alias("high")), F.struct(middle.alias("low"), "high"))
    cut = rows.select("word", "n", "size", F.explode(halves).alias("part")).select("word", "n", "size", "part.*").where("low < high")
    rest = F.col("size") - F.col("high")
    return cut.withColumns({"head": F.substring("word", F.lit(1), F.col("low")),
                            "tail": F.substring("word", F.length("word") - rest + 1, rest)})


def word_groups(words: DataFrame, largest: int = GROUP) -> DataFrame:
    """Rows (``word``, ``n``, ``size``, ``low``, ``high``, ``head``, ``tail``) of all groups with two words or more."""
    length = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(length, length + 1)).alias("size")).withColumns({"low": F.lit(0), "high": F.col("size")})
    done = None
    while done is None or not rows.isEmpty():
        rows = saved(_halves(rows), "word-halves")
        sizes = rows.groupBy(GROUP_KEY).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
        rows = saved(rows.join(sizes, GROUP_KEY), "word-groups")
        ready = (F.col("members") <= largest) | (F.col("high") - F.col("low") == 1)
        done = rows.where(ready) if done is None else done.union(rows.where(ready))
        rows = rows.where(~ready).drop("head", "tail", "members")
    return done


def near_words(words: DataFrame, largest: int = GROUP, shard: int = SHARD) -> DataFrame:
    """Every pair of words one inserted, deleted or replaced code point apart, in both directions: ``word``, ``near``, ``near_n``.

    ``words`` has distinct ``word`` of two characters or more, and ``n``.
    Groups are gathered to shards of about ``shard`` rows.
    """
    groups = word_groups(words, largest)
    shards = groups.count() // shard + 1

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        acceptor, n = Acceptor(), dict(zip(rows["word"], rows["n"]))
        found = [p for (size, low, _, tail), group in rows.groupby(GROUP_KEY, sort=False)
                 for p in group_pairs(acceptor, group["word"].tolist(), size, low, int(group["high"].iat[0]), len(tail))]
        return pd.DataFrame([(a, b, n[b]) for a, b in found] + [(b, a, n[a]) for a, b in found], columns=["word", "near", "near_n"])

    return (groups.withColumn("shard", F.pmod(F.xxhash64(*GROUP_KEY), F.lit(shards)))
            .groupBy("shard").applyInPandas(pairs, "word string, near string, near_n long"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``forms`` (``word``, ``form``, ...) with ``root``: where following forms from word to word ends.

    Each round doubles the steps taken.  Forms must not lead in a circle.
    """
    steps = saved(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = saved(steps.join(onward, "root", "left"), "word-roots")
        steps = joined.select("word", F.coalesce("next", "root").alias("root"))
        if joined.where("next IS NOT NULL").isEmpty():
            return forms.join(steps, "word")


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """One row per frequent word of the texts: ``word``, ``form``, ``root``, ``n``, ``n_near``, ``form_n``.

    ``form`` is the commonest word one edit away (of equal ones the first in
    code-point order) if it occurs ``ratio`` times as often, else null; ``root``
    follows forms to the last.  Null and empty texts have no words, repeated rows
    count again, and other columns are ignored.
    """
    if min_chars < 2 or ratio < 2:
        raise ValueError("words need two characters, and a form must be commoner than its variant")
    words = saved(count_words(docs, min_chars).where(F.col("n") >= min_count), "frequent-words")
    best: Column = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    found = saved(words.join(near, "word", "left").withColumn("formed", -F.col("best.less") >= ratio * F.col("n"))
                  .select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                          F.expr("if(formed, best.near, null)").alias("form"), F.expr("if(formed, -best.less, null)").alias("form_n")), "near-words")
    roots = follow_forms(found.where("form IS NOT NULL").select("word", "form")).drop("form")
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
