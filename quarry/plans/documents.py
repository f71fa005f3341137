"""Jobs over free-text documents and crawled web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import text as tx
from quarry.sources.tables import table


def document_sentences(spark: SparkSession, root: str) -> DataFrame:
    """Every document split into numbered, trimmed sentences (abbreviations such as 'Dr.' kept whole)."""
    return tx.split_sentences(table(spark, root, "documents"), "doc_id", "text")


def document_words(spark: SparkSession, root: str) -> DataFrame:
    """Every sentence of the documents as words and marks, by Treebank rules."""
    return document_sentences(spark, root).select("doc_id", "sentence_no", tx.treebank_words("sentence").alias("tokens"))


def page_records_extract(spark: SparkSession, root: str) -> DataFrame:
    """Visible text of each crawled page and one record per navigation link (li elements inside nav)."""
    return tx.extract_html(table(spark, root, "pages"), "page_id", "html", record_tag="li", within="nav")
