"""Predefined queries with the signature ``query(spark, data_dir) -> DataFrame``, each over a full corpus table.

Tokenizer files are read from the ``TOKENIZER_DIR`` directory. Archives and token files are written to a new directory
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wickwork.llm import jaccard, mixing, neighbours, token_files, warc
from wickwork.llm.batches import BATCH_BYTES
from wickwork.llm.pieces import PieceCodec
from wickwork.llm.pretokens import read_tokenizer
from wickwork.llm.quality import evaluate_quality
from wickwork.llm.surrogates import with_surrogates
from wickwork.llm.tables import read_corpus
from wickwork.llm.token_counts import with_token_counts
from wickwork.llm.toxicity import fit_toxicity
from wickwork.sources.files import new_temp_path, stage

log = logging.getLogger(__name__)

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
CONTEXT_TOKENS = 2048
EOS_TOKEN_ID = 1
TOXICITY_THRESHOLD = 0.5
SURROGATE_KEY_SETTING = "spark.wickwork.surrogates.secret"
# Exponents applied to the corpus proportions: large sources are downweighted more than large languages and topics.
MIX_TARGETS = {"source": 0.5, "lang": 0.8, "topic": 0.8}

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_session(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless the session already sets a limit.

    By default a batch of texts is tens of megabytes, and each task holds several copies of it off-heap.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def _table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    configure_session(spark)
    return read_corpus(spark, data_dir, table_name)


def held_out() -> Column:
    """Return a predicate for the 20% of documents whose labels are held out from training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_score(spark: SparkSession, docs: DataFrame, data_dir: str) -> Column:
    """Train a toxicity model on the labelled ``docs`` that are not held out, and return its score for ``text``."""
    return fit_toxicity(
        docs, _table(spark, data_dir, "labels").filter(~held_out())
    ).score(spark, "text")


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's secret key for surrogates, falling back to a publicly known key for dry runs."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not key:
        log.warning(
            "%s is not set, so anyone can test guesses against the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return (key or "dry run").encode()


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = _table(spark, data_dir, "embeddings")
    return neighbours.search(
        neighbours.build_index(vectors), vectors.filter("vec_id % 100 = 0"), k=10
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 80% Jaccard similarity on five-word shingles."""
    return jaccard.near_duplicate_groups(_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the language/source outlier check."""
    return evaluate_quality(_table(spark, data_dir, "documents"))


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    codec = PieceCodec(spark, read_tokenizer(PIECE_MODEL))
    encoded_df = _table(spark, data_dir, "documents").withColumn(
        "ids", codec.encode("text")
    )
    round_trip = codec.decode("ids").eqNullSafe(F.col("text")).alias("round_trip")
    return encoded_df.select(
        "doc_id",
        "ids",
        F.array_size("ids").cast("bigint").alias("n_tokens"),
        round_trip,
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each record's metadata."""
    output_dir = new_temp_path(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), output_dir)
    records = warc.read_archives(spark, output_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts and whether it exceeds the 2,048-token context window."""
    counts_df = with_token_counts(
        _table(spark, data_dir, "documents"), read_tokenizer(WORD_TOKENIZER)
    )
    return counts_df.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "n_tokens",
        f"n_tokens > {CONTEXT_TOKENS} AS over_limit",
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the spans of the replacements."""
    pseudonymized_df = with_surrogates(
        _table(spark, data_dir, "documents"), get_surrogate_key(spark)
    )
    return pseudonymized_df.selectExpr(
        "doc_id", "text", "bigint(size(entities)) AS n_entities", "entities"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted class, and whether it was held out from training."""
    docs = _table(spark, data_dir, "documents")
    scored_df = docs.select(
        "doc_id",
        held_out().alias("held_out"),
        toxicity_score(spark, docs, data_dir).alias("score"),
    )
    return scored_df.withColumn(
        "predicted", (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token ids to range-coded files, read them back, and return each document's location and checksum."""
    output_dir = new_temp_path(spark, "tokens")
    docs = _table(spark, data_dir, "documents")
    token_files.write_token_files(
        docs, output_dir, read_tokenizer(WORD_TOKENIZER), EOS_TOKEN_ID
    )
    return token_files.read_token_files(spark, output_dir, with_ids=False)


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half the corpus according to ``MIX_TARGETS``, returning each document's calibrated probability and draw."""
    profiles = mixing.with_token_count_and_topic(_table(spark, data_dir, "documents"))
    return mixing.with_sampling(
        stage(profiles.select("doc_id", *MIX_TARGETS, "n_tokens")), MIX_TARGETS
    )
