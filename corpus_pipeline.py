"""Corpus preparation: from raw documents to a clean, mixed training corpus.

Each stage takes the documents that the one before it kept, as Parquet.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.common import saved
from quarry.llm.decontamination import decontaminate
from quarry.llm.language_id import fit_language_model, predict_language
from quarry.llm.line_dedup import drop_repeated_lines
from quarry.llm.mixing import mix_sources
from quarry.llm.simhash import drop_near_duplicates
from quarry.sources.tables import table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a recognisable language; give the others the predicted ``lang``.

    The model learns from the labelled documents.  Null texts and texts without
    letters go, and so do those whose best language has less than an even chance.
    """
    model = fit_language_model(docs)
    found = predict_language(docs.select(F.struct("*").alias("row"), "text"), model).where("lang_pred <> 'und' AND lang_score >= 0.5")
    return found.select(*[F.col("lang_pred" if c == "lang" else f"row.`{c}`").alias(c) for c in docs.columns])


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of lines that an earlier document has."""
    return drop_repeated_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of benchmark items."""
    return decontaminate(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that sources reach their target sizes."""
    return mix_sources(docs)


STAGES = [
    ("language identification", identify_language),
    ("line dedup", dedup_lines),
    ("near-duplicate removal", dedup_documents),
    ("benchmark decontamination", remove_benchmarks),
    ("source mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each one's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
