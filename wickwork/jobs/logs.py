"""Log search support jobs that record rejected requests and backfill missing embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.vectors import is_usable_vector
from wickwork.search.embedding import encode, fit_encoder, invalid_embedding_reason
from wickwork.sources.store import Store, Table

REJECTED_SEARCHES = Table(
    "rejected_searches", "request_id bigint, reason string", key=("request_id",)
)

EMBEDDINGS = Table(
    "computed_embeddings",
    "kind string, id string, reason string, embedding array<float>",
)

# The ID and text columns for each kind of row that has an embedding.
_ID_AND_TEXT_COLUMNS = {
    "log": ("log_id", "content"),
    "query": ("request_id", "query_text"),
}


def validate_searches(
    requests: DataFrame, store: Store, needs_embedding: bool = False
) -> DataFrame:
    """Return the valid search requests, and record the invalid ones with a rejection reason."""
    reason = F.when(F.col("top_k") < 0, "negative_top_k")
    if needs_embedding:
        reason = reason.when(~is_usable_vector(), "unusable_embedding")
    searches = requests.filter("kind = 'search'")
    store.upsert(
        {
            REJECTED_SEARCHES: searches.withColumn("reason", reason).filter(
                "reason IS NOT NULL"
            )
        }
    )
    return searches.filter(reason.isNull())


def embed_missing(logs: DataFrame, searches: DataFrame, store: Store) -> None:
    """Compute and store embeddings for logs and queries whose embedding is missing, invalid or of the wrong dimension."""
    weights = fit_encoder(logs)
    reason = invalid_embedding_reason(weights.shape[1]).alias("reason")

    def select_rows_to_embed(df: DataFrame, kind: str) -> DataFrame:
        id_col, text_col = _ID_AND_TEXT_COLUMNS[kind]
        projected = df.select(
            F.lit(kind), F.col(id_col).cast("string"), reason, text_col
        ).toDF("kind", "id", "reason", "text")
        return projected.filter("reason IS NOT NULL")

    store.replace(
        {
            EMBEDDINGS: encode(
                select_rows_to_embed(logs, "log").union(
                    select_rows_to_embed(searches, "query")
                ),
                "text",
                weights,
            )
        }
    )


def with_stored_embeddings(df: DataFrame, store: Store, kind: str) -> DataFrame:
    """Replace the embeddings of logs (``kind="log"``) or searches (``"query"``) with computed ones where available."""
    computed = (
        store.read(EMBEDDINGS)
        .filter(F.col("kind") == kind)
        .selectExpr("id AS _id", "embedding AS _computed")
    )
    joined = df.join(
        computed,
        F.col(_ID_AND_TEXT_COLUMNS[kind][0]).cast("string") == F.col("_id"),
        "left",
    )
    return joined.withColumn("embedding", F.coalesce("_computed", "embedding")).select(
        *df.columns
    )
