"""Corpus table schemas and helpers shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.operators.columns import make_unique_column_name

CORPUS_TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the Parquet file or directory ``<data_dir>/<table_name>.parquet``."""
    return spark.read.schema(CORPUS_TABLES[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def split_words(text: Column | str) -> Column:
    """Split text into an array of words. Null gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep one row per ``doc_id``, choosing the text that sorts last. Rows with a null id are all kept.

    The ids are checked for duplicates first, so texts are only shuffled when necessary.
    """
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row_col = make_unique_column_name(docs, "row")
    deduplicated = docs_with_id.groupBy("doc_id").agg(
        F.max_by(F.struct("*"), F.coalesce("text", F.lit(""))).alias(row_col)
    )
    return deduplicated.select(f"{row_col}.*").union(docs.filter("doc_id IS NULL"))
