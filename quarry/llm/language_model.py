"""Scoring texts with a log-bilinear language model trained by noise-contrastive estimation.

Every frequent word is a class of its own; all others share classes by their
ending.  The network predicts the class of a token from the token before it,
and words of a shared class follow their smoothed counts.

Spark counts all words, and all neighbouring pairs of classes, of the whole
training text.  The pair table has a fixed size, whatever the corpus: it is
all that training needs, since it gives the exact expectation of the
noise-contrastive objective instead of a sampled one.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import saved
from quarry.sources.tables import table

OWN_CLASSES = 1023
ENDINGS = 256
#: Words with more than 1 / HEAD of all training tokens are broadcast; there are fewer than HEAD of them.
HEAD = 1 << 21
#: Stands for the end of a text, which no word equals.
END = b""


def tokens(text: bytes | None) -> list[bytes]:
    """Words with ASCII letters in lower case, then the end."""
    return [*(text or b"").lower().split(), END]


def ending_class(word: bytes) -> int:
    return OWN_CLASSES + 1 + zlib.crc32(word[-3:]) % ENDINGS


@dataclass
class Vocabulary:
    """Frequent words by number, and by that number their class and count; sums over all training tokens."""

    number: dict[bytes, int]
    classes: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_words: int
    shared_size: np.ndarray

    def look_up(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Number of each token (-1: not frequent), its class, and the tokens that are not frequent."""
        get = self.number.get
        numbers = np.array([get(w, -1) for w in found], dtype=np.int64)
        classes = self.classes[numbers]
        rare = [found[i] for i in np.flatnonzero(numbers < 0).tolist()]
        classes[numbers < 0] = [ending_class(w) for w in rare]
        return numbers, classes, rare


def count_words(texts: DataFrame) -> DataFrame:
    """(``word``, ``n``) over all rows of a text column; the end counts as the empty word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in batch.column(0).to_pylist():
                seen.update(tokens(text))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], names=["word", "n"])

    return (texts.select(F.col(texts.columns[0]).cast("binary")).mapInArrow(count, "word binary, n long")
            .groupBy(F.col("word").cast("string").alias("word")).agg(F.sum("n").alias("n")))


def fit_vocabulary(counts: DataFrame) -> Vocabulary:
    """Classes from all word counts; only frequent words and sums per class reach the driver."""
    n_tokens, n_words = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    frequent = counts.where(F.col("n") * HEAD > n_tokens).select("n", F.col("word").cast("binary")).toArrow()
    head = sorted(zip(*(column.to_pylist() for column in frequent.columns)), reverse=True)
    own = {w for _, w in head[:OWN_CLASSES] if w != END}
    number = {w: i for i, (_, w) in enumerate(head)}
    classes = np.array([0 if w == END else i + 1 if w in own else ending_class(w) for i, (_, w) in enumerate(head)] + [-1], dtype=np.int64)
    shared_own = spark_broadcast(counts, own | {END})

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(ENDINGS, dtype=np.int64)
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if word not in shared_own.value:
                    total[ending_class(word) - OWN_CLASSES - 1] += n + 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(ENDINGS)), pa.array(total)], names=["ending", "size"])

    rows = (counts.select(F.col("word").cast("binary"), "n").mapInArrow(sizes, "ending long, size long")
            .groupBy("ending").agg(F.sum("size").alias("size")).collect())
    shared_size = np.ones(ENDINGS, dtype=np.int64)
    for r in rows:
        shared_size[r.ending] += r["size"]
    return Vocabulary(number, classes, np.array([n for n, _ in head] + [0], dtype=np.int64), n_tokens, n_words, shared_size)


def spark_broadcast(df: DataFrame, value: object) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(value)


def count_pairs(texts: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """How often each class follows each class; a text's first word follows an end."""
    size = OWN_CLASSES + 1 + ENDINGS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * size, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0).to_pylist():
                classes = vocabulary.value.look_up(tokens(text))[1]
                np.add.at(total, np.concatenate([[0], classes[:-1]]) * size + classes, 1)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["pair", "n"])

    pairs = (texts.select(F.col(texts.columns[0]).cast("binary")).mapInArrow(count, "pair long, n long")
             .groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    out = np.zeros(size * size)
    out[pairs["pair"].to_numpy()] = pairs["n"].to_numpy()
    return out.reshape(size, size)


def train_log_bilinear(pairs: np.ndarray, width: int = 32, noise: int = 16, steps: int = 300, rate: float = 0.05,
                       prior: float = 30, seed: int = 1) -> np.ndarray:
    """Log-probability (base 10) of each class after each class.

    Score of class w after h: (vector of h, through a context matrix) . vector
    of w + bias of w.  Noise-contrastive estimation teaches the scores to tell
    each observed pair from ``noise`` classes drawn by frequency; both sums run
    over the whole table, weighted by how often each pair occurs.  Every
    context gets ``prior`` further tokens spread by frequency, which keeps
    seldom seen contexts close to it.  The scores are then normalised over all
    classes.
    """
    size = len(pairs)
    r = np.random.default_rng(seed)
    after = (pairs.sum(axis=0) + 0.5) / (pairs.sum() + 0.5 * size)
    pairs = pairs + prior * after
    seen = (pairs / pairs.sum()).astype(np.float32)
    false = (noise * seen.sum(axis=1, keepdims=True) * after).astype(np.float32)
    offset = np.log(noise * after).astype(np.float32)
    weights = [r.normal(0, 0.1, (size, width)).astype(np.float32), np.eye(width, dtype=np.float32),
               r.normal(0, 0.1, (size, width)).astype(np.float32), np.log(after).astype(np.float32)]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        context, matrix, target, bias = weights
        moved = context @ matrix
        chance = 1 / (1 + np.exp(np.clip(offset - (moved @ target.T + bias), -60, 60)))
        error = (seen + false) * chance - seen
        back = error @ target
        slopes = [back @ matrix.T, context.T @ back, error.T @ moved, error.sum(axis=0)]
        for w, g, m, v in zip(weights, slopes, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= rate * (1 - step / (steps + 1)) * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    context, matrix, target, bias = weights
    out = np.empty((size, size), dtype=np.float32)
    for at in range(0, size, 256):
        scores = context[at:at + 256] @ matrix @ target.T + bias
        scores -= scores.max(axis=1, keepdims=True)
        out[at:at + 256] = (scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))) / math.log(10)
    return out


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id`` with token counts and two scores of each text of ``docs``, learned from the texts of ``training``.

    ``base_score`` adds up log10((c + 1) / (N + V + 1)) over the tokens, by a
    token's training count c, all tokens N and different tokens V; ``score`` is
    the log-bilinear model's log10 probability of the text.  ``n_known`` tokens
    occur in training.  Null texts are empty and have the end as only token.
    Repeated rows and rows without an id are each scored.
    """
    texts = training.select("text")
    counts = saved(count_words(texts), "word-counts")
    words = fit_vocabulary(counts)
    vocabulary = spark_broadcast(docs, words)
    follows = spark_broadcast(docs, train_log_bilinear(count_pairs(texts, vocabulary)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, table_ = vocabulary.value, follows.value
        logs, sizes = np.log10(v.counts + 1), np.log10(v.shared_size)
        for batch in batches:
            out = []
            for text in batch.column(1).to_pylist():
                found = tokens(text)
                numbers, classes, rare = v.look_up(found)
                shared = classes > OWN_CLASSES
                known = logs[numbers]
                model = table_[np.concatenate([[0], classes[:-1]]), classes].sum(dtype=np.float64)
                model += known[shared].sum() - sizes[classes[shared] - OWN_CLASSES - 1].sum()
                out.append((len(found), len(found) - len(rare), known.sum(), model,
                            np.array([xxhash.xxh64_intdigest(w, 42) for w in rare], dtype=np.uint64).view(np.int64)))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(zip(*out), kinds))], names=["doc_id", *names])

    names = ["n_tokens", "n_frequent", "known", "model", "rare"]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.int64())]
    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = saved(docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        score, f"doc_id {kind}, n_tokens long, n_frequent long, known double, model double, rare array<long>")
        .withColumn("row", F.monotonically_increasing_id()), "scored-texts")
    rare = (scored.select("row", F.explode("rare").alias("hash"))
            .join(counts.where(F.col("n") * HEAD <= words.n_tokens).select(F.xxhash64("word").alias("hash"), "n"), "hash")
            .groupBy("row").agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_known")))
    logs = F.coalesce("rare_known", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(words.n_tokens).cast("long").alias("train_tokens"),
        (F.col("known") + logs - F.col("n_tokens") * math.log10(words.n_tokens + words.n_words + 1)).alias("base_score"),
        (F.col("model") + logs).alias("score"))


def document_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document, learned from six sevenths of them.

    A document is held out of learning if crc32 of its id leaves 2 modulo 7.
    """
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, F.lit(False))
    return score_documents(docs, docs.where(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
