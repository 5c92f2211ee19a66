"""Five-stage pipeline that converts raw documents into token ids for training.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All stages except the
last preserve the input columns. ``sf_dir`` is the table directory, from which the first stage reads its labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.llm import jaccard, mixing, queries
from wickwork.llm.pieces import PieceCodec
from wickwork.llm.pretokens import read_tokenizer
from wickwork.llm.surrogates import with_surrogates
from wickwork.llm.tables import read_corpus
from wickwork.sources import files


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop those scored as toxic. Without labels, no rows are dropped."""
    return docs.filter(
        queries.toxicity_score(spark, docs, sf_dir) < queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group, with one row per id. Texts without words are all kept."""
    queries.configure_session(spark)
    return jaccard.drop_near_duplicates(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. Keeps every row and recomputes ``n_chars`` for modified texts."""
    queries.configure_session(spark)
    replaced_df = with_surrogates(
        _wrap_document(docs, "doc_id", "text"), queries.get_surrogate_key(spark)
    )
    n_chars = F.when(F.size("entities") > 0, F.length("text")).otherwise(
        F.col("document.n_chars")
    )
    return _unwrap_document(
        replaced_df,
        F.col("document")
        .withField("text", F.col("text"))
        .withField("n_chars", n_chars),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of all words in the target proportions. A null source, language or topic is its own stratum."""
    profiled_df = mixing.with_token_count_and_topic(
        _wrap_document(docs, "doc_id", "text", "source", "lang")
    )
    sampling_df = mixing.with_sampling(
        files.stage(profiled_df.drop("text")), queries.MIX_TARGETS
    )
    return _unwrap_document(sampling_df.filter("sampled"), F.col("document"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``(doc_id, lang, source, ids, n_tokens)``. Null or empty text yields empty ``ids``."""
    queries.configure_session(spark)
    ids = PieceCodec(spark, read_tokenizer(queries.PIECE_MODEL)).encode(
        F.coalesce("text", F.lit(""))
    )
    encoded_df = docs.select("doc_id", "lang", "source", ids.alias("ids"))
    return encoded_df.withColumn("n_tokens", F.size("ids").cast("bigint"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", replace_personal_data),
    ("mixing", mix_sources),
    ("sentence_pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and reading it back for the next."""
    docs = read_corpus(spark, sf_dir, "documents")
    output_dir = files.new_temp_path(spark, "corpus")
    for name, stage_fn in STAGES:
        with files.staging(spark):
            result_df = stage_fn(spark, docs, sf_dir)
            result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


def _wrap_document(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, so operator output cannot overwrite its fields."""
    return docs.select(*columns, F.struct("*").alias("document"))


def _unwrap_document(df: DataFrame, document: Column) -> DataFrame:
    return df.select(document.alias("document")).select("document.*")
