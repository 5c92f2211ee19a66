"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import arrow_table, assert_same_rows, create_df
from wickwork.llm.tables import CORPUS_TABLES

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "  Two  words\n",
    "It's 42 O'CLOCK, isn't it?! They'll say 'sure'...",
    "Größe naïve ÉCOLE e\u0301cole J\u030c İstanbul ΟΔΟΣ ßẞ à\u00a0 \u00a0 x\u0085 y\u3000 z",
    "日本語のテキスト 😀👍🏽 مرحبا  नमस्ते  \u200b",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <s> </s>  <|endoftext|>  c",
    "nul\x00 byte \x1c separators\x1f <\u0338 a<\u0338",
    "same line\nsame line\r\nsame line\n\n\nsame line",
    "x" * 3000,
]


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate multi-line text from synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = ("ka", "lo", "mi", "ren", "tu", "sa", "vor", "el", "ni", "dra")
    word_ids = (int(vocab_size ** rng.random()) for _ in range(num_words))
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return "".join(word + rng.choice([" "] * 15 + [".\n"]) for word in words).rstrip()


def make_document_rows(texts: list[str | None]) -> list[dict]:
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": None if text is None else len(text),
        }
        for doc_id, text in enumerate(texts)
    ]


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return table(spark, "documents", make_document_rows(texts))


def table(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    return create_df(spark, CORPUS_TABLES[name], rows)


def write_corpus(output_dir: Path, **tables: list[dict]) -> str:
    """Write all corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in CORPUS_TABLES.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def run_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in CORPUS_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql)).to_pylist()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` matches the DuckDB result, comparing only the columns that the SQL selects."""
    expected = run_sql(sql, data_dir)
    assert_same_rows(df.select(*expected[0]).toArrow().to_pylist(), expected)
