"""Language identification: multinomial naive Bayes over hashed character n-grams.

Spark sums n-gram counts per language over all labelled texts.  The resulting
matrix of log-probabilities has a fixed size per language and is broadcast;
NumPy looks up and sums its rows for whole blocks of texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import table

ORDERS = (1, 2, 3)
BLOCK = 1 << 18


@dataclass
class LanguageModel:
    """Languages in order, and per n-gram bucket (rows) the log-probability in each (columns)."""

    languages: list[str]
    weights: np.ndarray
    prior: np.ndarray


def _pieces(texts: Iterable[str], block: int) -> Iterator[tuple[int, str]]:
    """(text number, piece) with texts of any length cut to at most ``block`` characters."""
    for i, text in enumerate(texts):
        for at in range(0, max(len(text), 1), block):
            yield i, text[at:at + block]


def _blocks(texts: Iterable[str], block: int) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces gathered into groups of about ``block`` characters."""
    owners, parts, size = [], [], 0
    for i, piece in _pieces(texts, block):
        owners.append(i)
        parts.append(piece)
        size += len(piece) + 3
        if size >= block:
            yield owners, parts
            owners, parts, size = [], [], 0
    if parts:
        yield owners, parts


def _hashed_grams(parts: list[str], buckets: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Bucket of the n-gram starting at each character, for each order, and where parts start.

    Parts are padded with spaces; n-grams that begin in the padding get the
    extra bucket ``buckets``, which weighs nothing.
    """
    parts = [p.lower() for p in parts]
    codes = np.frombuffer("  ".join([*parts, ""]).encode("utf-32-le"), dtype=np.uint32)
    lengths = np.fromiter(map(len, parts), dtype=np.int64, count=len(parts))
    starts = np.concatenate([[0], np.cumsum(lengths + 2)[:-1]])
    ends = starts + lengths
    grams, h = [], codes * np.uint32(2654435761)
    shift = np.uint32(32 - buckets.bit_length() + 1)
    for order in range(1, max(ORDERS) + 1):
        if order > 1:
            h = h.copy()
            h[:len(h) - order + 1] = (h[:len(h) - order + 1] ^ (codes[order - 1:] + np.uint32(order))) * np.uint32(2246822519)
        if order in ORDERS:
            bucket = ((h ^ (h >> np.uint32(15))) * np.uint32(3266489917) >> shift).astype(np.int32)
            bucket[ends] = buckets
            bucket[ends + 1] = buckets
            grams.append(bucket)
    return grams, starts


def fit_language_model(labelled: DataFrame, buckets: int = 1 << 15, max_languages: int = 200) -> LanguageModel:
    """Learn from all rows with a text and a ``lang``.

    The matrix takes ``buckets`` x 4 bytes per language.  More than
    ``max_languages`` different labels raise an error: such a column does not
    hold languages, and the matrix would no longer be small.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    priors = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).limit(max_languages + 1).collect()}
    if len(priors) > max_languages:
        raise ValueError(f"more than {max_languages} different values of lang")
    languages = sorted(priors)
    place = {lang: i for i, lang in enumerate(languages)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), buckets + 1), dtype=np.int64)
        for batch in batches:
            texts, langs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for lang in set(langs):
                for _, parts in _blocks((t for t, x in zip(texts, langs) if x == lang), BLOCK):
                    for bucket in _hashed_grams(parts, buckets)[0]:
                        totals[place[lang]] += np.bincount(bucket, minlength=buckets + 1)
        for i in range(len(languages)):
            found = np.flatnonzero(totals[i, :buckets])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(found), i, dtype=np.int32)), pa.array(found.astype(np.int32)),
                 pa.array(totals[i, found])], names=["place", "bucket", "n"])

    counts = (rows.mapInArrow(count, "place int, bucket int, n long")
              .groupBy("place", "bucket").agg(F.sum("n").alias("n")).toPandas())
    seen = np.ones((buckets, len(languages)), dtype=np.float64)
    seen[counts["bucket"], counts["place"]] += counts["n"]
    weights = np.log(seen / seen.sum(axis=0)) if languages else seen
    weights -= weights.mean(axis=1, keepdims=True) if languages else 0
    weights = np.vstack([weights, np.zeros((1, len(languages)))]).astype(np.float32)
    prior = np.log(np.array([priors[x] for x in languages], dtype=np.float64) / max(1, sum(priors.values())))
    return LanguageModel(languages, weights, prior)


def score_texts(model: LanguageModel, texts: list[str]) -> np.ndarray:
    """Posterior probability of each language (columns) for each text (rows)."""
    totals = np.tile(model.prior, (len(texts), 1))
    for owners, parts in _blocks(texts, max(4096, BLOCK * 4 // (4 + len(model.languages)))):
        grams, starts = _hashed_grams(parts, len(model.weights) - 1)
        for bucket in grams:
            np.add.at(totals, owners, np.add.reduceat(model.weights[bucket], starts, axis=0, dtype=np.float64))
    odds = np.exp(totals - totals.max(axis=1, keepdims=True))
    return odds / odds.sum(axis=1, keepdims=True)


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``lang_score``, its probability (columns of these names are replaced).

    A text that is null or has no letter gets ``und`` with score 0, as does
    every text if the model saw no labelled rows.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double>")
    def best(texts: pa.Array) -> pa.Array:
        m = shared.value
        odds = score_texts(m, [t or "" for t in texts.to_pylist()])
        top = odds.argmax(axis=1)
        return pa.StructArray.from_arrays(
            [pa.array([m.languages[i] for i in top], pa.string()), pa.array(odds[np.arange(len(top)), top])],
            names=["lang", "score"])

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    # Otherwise Spark runs the function once more for a filter on its result.
    best = best.asNondeterministic()
    found = best("text") if model.languages else F.lit(None).cast("struct<lang:string,score:double>")
    return (docs.withColumn("lang_pred", found)
            .withColumn("lang_score", F.when(known, F.coalesce("lang_pred.score", F.lit(0.0))).otherwise(F.lit(0.0)))
            .withColumn("lang_pred", F.when(known, F.coalesce("lang_pred.lang", F.lit("und"))).otherwise(F.lit("und"))))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of them.

    A document is held out of learning if crc32 of its id leaves 2 modulo 4.
    """
    docs = table(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = fit_language_model(docs.where(~held_out))
    return predict_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))
