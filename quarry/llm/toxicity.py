"""Toxicity of texts, also where insults are disguised by digits, signs, spacing or repeated letters.

A noisy channel turns words into what is written: ``idiot`` into ``1d10t``,
``i-d-i-o-t``, ``i d i o t`` or ``idiooot``.  Each suspicious token becomes a
lattice of the letters that its characters may stand for, and the Viterbi path
under a character model of the corpus restores it.  Restored texts are scored by
markers: words that labelled documents show to go with toxicity.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import pieces, saved, values
from quarry.sources.tables import table

#: Letters that a digit or sign may stand for.
READINGS = {"0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "(": "c", "+": "t"}
#: Log-probabilities (base 10) of the channel.
SWAPPED, DROPPED, ADDED, REPEATED = -1.0, -0.7, -1.5, -0.5
#: Gap, a to z, any other letter.
SYMBOLS = 28
CONTEXT = SYMBOLS ** 3
CODES = np.array([c - 96 if 97 <= c <= 122 else 255 if 128 <= c < 192 else 27 if c > 192 else 0 for c in range(256)], dtype=np.uint8)
SIGNS = re.escape("".join(c for c in READINGS if not c.isalnum()))
PLAIN = re.compile(rf"[^\w{SIGNS}]*([^\W\d_]+)[^\w{SIGNS}]*")
LETTERS = re.compile(r"[^\W\d_]+")
SPELLED = re.compile(r"(?<!\S)\S(?:\s+\S){2,}(?!\S)")
THREE = re.compile(r"([^\W\d_])\1\1")
#: Longer tokens are data, not disguised words.
LONGEST = 64
#: Labelled documents, at most about, that markers are learned from.
SAMPLE = 20_000
SHINGLE = 5


def count_characters(docs: DataFrame) -> np.ndarray:
    """How often each symbol follows each three others, over all texts (runs of other characters are one gap)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CONTEXT * SYMBOLS, dtype=np.int64)
        for batch in batches:
            for text in values(batch.column(0)):
                for piece in pieces(text):
                    codes = CODES[np.frombuffer(b"   " + piece.lower() + b" ", dtype=np.uint8)].astype(np.int64)
                    codes = codes[codes != 255]
                    codes = np.concatenate([[0, 0, 0], codes[1:][(codes[1:] > 0) | (codes[:-1] > 0)]])
                    total += np.bincount(((codes[:-3] * SYMBOLS + codes[1:-2]) * SYMBOLS + codes[2:-1]) * SYMBOLS + codes[3:], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["gram", "n"])

    grams = docs.select(F.col("text").cast("binary")).mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(CONTEXT * SYMBOLS)
    out[grams["gram"].to_numpy()] = grams["n"].to_numpy()
    return out.reshape((SYMBOLS,) * 4)


def character_model(counts: np.ndarray, prior: float = 5.0) -> np.ndarray:
    """Log-probability (base 10) of a symbol after three others; rare contexts lean on shorter ones."""
    chance = np.full(SYMBOLS, 1 / SYMBOLS)
    for order in range(4):
        seen = counts.sum(axis=tuple(range(3 - order)))
        chance = (seen + prior * chance) / (seen.sum(axis=-1, keepdims=True) + prior)
    return np.log10(chance).astype(np.float32).ravel()


def symbol(char: str) -> int:
    return ord(char) - 96 if "a" <= char <= "z" else 27 if char.isalpha() else 0


def readings(char: str, times: int) -> list[tuple[str, float]]:
    """What ``char``, written ``times`` times in a row, may stand for, with the channel's log-probability."""
    if char.isalpha():
        return [(char * times, 0.0)] if times < 3 else [(char, REPEATED), (char * 2, REPEATED)]
    if char in READINGS:
        return [(c, SWAPPED) for c in READINGS[char]] + [("", ADDED), (" ", ADDED)]
    return [("", DROPPED), (" ", DROPPED)]


class Decoder:
    """Restores words from what is written, under a character model."""

    def __init__(self, model: np.ndarray) -> None:
        self.model = array("f", model.tobytes())
        self.words = lru_cache(1 << 18)(self._words)

    def restore(self, written: str) -> str:
        """The likeliest text behind ``written`` (lower case), by Viterbi search; states are the last three symbols."""
        best: dict[int, tuple[float, tuple | None]] = {0: (0.0, None)}
        for char, run in groupby(written):
            step: dict[int, tuple[float, tuple | None]] = {}
            options = readings(char, len(list(run)))
            for before, (score, path) in best.items():
                for text, cost in options:
                    state, total, way = before, score + cost, path
                    for c in text:
                        code = symbol(c)
                        if code or state % SYMBOLS:
                            total += self.model[state * SYMBOLS + code]
                            state, way = (state * SYMBOLS + code) % CONTEXT, (way, c)
                    if state not in step or step[state][0] < total:
                        step[state] = (total, way)
            best = step
        _, way = max(((total + (self.model[state * SYMBOLS] if state % SYMBOLS else 0), way) for state, (total, way) in best.items()), key=lambda b: b[0])
        out = []
        while way:
            way, c = way
            out.append(c)
        return "".join(reversed(out)).strip()

    def _words(self, token: str) -> tuple[str, ...]:
        plain = PLAIN.fullmatch(token)
        if plain and not THREE.search(token):
            return (plain[1],)
        return tuple(self.restore(token).split() if len(token) <= LONGEST else LETTERS.findall(token))

    def text_words(self, text: bytes | None) -> Iterator[set[str]]:
        """The different restored words of each piece of a text."""
        for piece in pieces(text):
            lower = piece.decode().lower()
            found = {w for token in set(lower.split()) for w in self.words(token)}
            for spelled in SPELLED.finditer(lower):
                letters = "".join(spelled[0].split())
                for at in range(0, len(letters), LONGEST // 2):
                    found.update(self.restore(" ".join(letters[at:at + LONGEST])).split())
            yield found


def copy_mark(text: bytes) -> int:
    """Least hash over a text's runs of ``SHINGLE`` words: near copies mostly share it."""
    least = 1 << 32
    for piece in pieces(text):
        w = piece.lower().split()
        least = min(least, min((crc32(b" ".join(w[i:i + SHINGLE])) for i in range(max(1, len(w) - SHINGLE + 1))), default=least))
    return least


def find_markers(labelled: DataFrame, decoder: Decoder, sample: int = SAMPLE, false_share: float = 0.01) -> tuple[dict[str, float], float]:
    """Words that go with toxicity, each with the toxic share of its documents, and the toxic share without any of them.

    ``labelled`` has ``text`` and ``toxic`` (0 or 1; others are ignored).  About
    ``sample`` rows are used, chosen by a hash of the text.  Near copies count
    once, so that a text copied often cannot make markers of its words.  At most
    ``false_share`` of the markers are expected to be there by chance
    (Benjamini-Hochberg, with Chernoff's bound on the binomial tail).
    """
    spark = labelled.sparkSession
    shared = spark.sparkContext.broadcast(decoder.model.tobytes())
    rows = labelled.where("text IS NOT NULL AND toxic IN (0, 1)").select(F.col("text").cast("binary").alias("text"), F.col("toxic").cast("int").alias("toxic"))
    share = sample / max(rows.count(), 1)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d = Decoder(np.frombuffer(shared.value, dtype=np.float32))
        for batch in batches:
            texts = list(values(batch.column(0)))
            words = [list(set().union(*d.text_words(t))) for t in texts]
            yield pa.RecordBatch.from_arrays([pa.array(map(copy_mark, texts), pa.int64()), batch.column(1), pa.array(words, pa.list_(pa.string()))],
                                             names=["mark", "toxic", "words"])

    chosen = rows.where((F.abs(F.xxhash64("text") / 2.0 ** 63) < share)) if share < 1 else rows
    read_rows = saved(chosen.mapInArrow(read, "mark long, toxic int, words array<string>").groupBy("mark", "toxic").agg(F.any_value("words").alias("words")), "labelled-words")
    n, toxic = read_rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    if not 0 < toxic < n:
        return {}, toxic / n if n else 0.0
    base = toxic / n
    counts = saved(read_rows.select("toxic", F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic")), "word-labels")
    part = F.col("toxic") / F.col("n")
    divergence = part * F.log(part / base) + F.when(part < 1, (1 - part) * F.log((1 - part) / (1 - base))).otherwise(0)
    tested = counts.count()
    unlikely = (counts.where(part > base).withColumn("tail", F.exp(-F.col("n") * divergence))
                .where(F.col("tail") <= false_share).orderBy("tail", "word").collect())
    last = max((i for i, r in enumerate(unlikely, 1) if r.tail <= false_share * i / tested), default=0)
    markers = {r.word: (r.toxic + base) / (r.n + 1) for r in unlikely[:last]}
    without = read_rows.where(~F.arrays_overlap("words", F.array(*map(F.lit, markers)).cast("array<string>")))
    rest = without.agg((F.coalesce(F.sum("toxic"), F.lit(0)) + base) / (F.count(F.lit(1)) + 1)).first()[0]
    return markers, min(rest, base)


def score_toxicity(docs: DataFrame, labelled: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1, higher: toxic) and the ``markers`` found in each text of ``docs``.

    The character model comes from all texts of ``docs``, markers from
    ``labelled`` (``text``, ``toxic``).  Each marker alone would make a text toxic
    with the chance seen in labelled documents; the score is the chance that one
    does, or that a text without markers is toxic.  Null and empty texts have no
    markers.  Repeated rows and rows without an id are each scored.
    """
    decoder = Decoder(character_model(count_characters(docs)))
    markers, rest = find_markers(labelled, decoder, sample)
    shared = docs.sparkSession.sparkContext.broadcast((decoder.model.tobytes(), markers))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        d, known = Decoder(np.frombuffer(shared.value[0], dtype=np.float32)), shared.value[1]
        for batch in batches:
            found = [sorted(known.keys() & set().union(*d.text_words(t))) for t in values(batch.column(1))]
            scores = [1 - (1 - rest) * math.prod(1 - known[w] for w in words) for words in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(found, pa.list_(pa.string()))],
                                             names=["doc_id", "score", "markers"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(score, f"doc_id {kind}, score double, markers array<string>")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of two thirds of them.

    A document's label is held out if crc32 of its id leaves 1 modulo 3.
    """
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labelled = docs.where(~held_out).select("doc_id", "text").join(table(spark, root, "labels").select("doc_id", "toxic"), "doc_id")
    return score_toxicity(docs, labelled).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"), "markers")
