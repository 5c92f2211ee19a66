"""Approximate nearest neighbour search using query-aware LSH with collision counting (QALSH; Huang et al., 2015).

The index stores vectors sorted by their projection onto each of many random lines. A query centres a window on its
own projection on every line, and a vector *collides* with the query once for each window that contains it. Vectors
that reach the collision threshold are verified by their exact distance. The windows are then widened (virtual
rehashing) until the search radius covers the neighbours found.

The index is sharded and the queries are split into bounded-size blocks, so neither has to fit on one machine. Each
block is broadcast to a scan of the stored shards, so only each task's top-k hits are shuffled, never the index.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wickwork.concurrency import run_concurrently
from wickwork.llm import batches
from wickwork.sources.files import stage, new_staging_path

_SHARD_SCHEMA = "dimension int, shard bigint, ids binary, vectors binary, orders binary"
_HIT_SCHEMA = "query_id bigint, vec_id bigint, score double"
_BLOCK_VALUES = 2**20
_MAX_CONCURRENT_BLOCKS = 4


@dataclass(frozen=True)
class LshConfig:
    """Parameters of the LSH index.

    ``window`` is the window half-width as a multiple of the search radius. A vector exactly at the radius becomes a
    candidate with a probability of about ``recall``, and closer vectors with a higher one. Increasing ``lines`` (the
    number of random projections) reduces false positives.
    """

    lines: int = 128
    window: float = 1.5
    recall: float = 0.95
    shard_rows: int = 8_192
    seed: int = 0

    @property
    def threshold(self) -> int:
        """The minimum number of collisions for a vector to become a candidate."""
        collision_prob = 2 * NormalDist().cdf(self.window) - 1
        stddev = math.sqrt(self.lines * collision_prob * (1 - collision_prob))
        return max(
            1,
            math.floor(
                self.lines * collision_prob - NormalDist().inv_cdf(self.recall) * stddev
            ),
        )

    def directions(self, dimension: int) -> np.ndarray:
        """Return the projection matrix, with one row per line, scaled to the typical norm of a Gaussian vector.

        Rows are orthogonalized in groups to reduce the variance of the collision counts.
        """
        rng = np.random.default_rng(self.seed)
        group_size = min(dimension, self.lines)
        bases = [
            np.linalg.qr(rng.standard_normal((dimension, group_size)))[0].T
            for _ in range(0, self.lines, group_size)
        ]
        return np.concatenate(bases)[: self.lines] * math.sqrt(dimension)


@dataclass(frozen=True)
class CollisionIndex:
    """A staged table of index shards. All vectors in a shard have the same dimension."""

    shards: DataFrame
    hashing: LshConfig


def filter_usable_vectors(vectors: DataFrame) -> DataFrame:
    """Return ``(id, vector, dimension)`` for rows with a non-null ``vec_id`` and a finite, non-zero ``embedding``."""
    df = vectors.selectExpr(
        "bigint(vec_id) AS id", "CAST(embedding AS array<double>) AS vector"
    )
    is_valid = "forall(vector, x -> coalesce(abs(x) < double('inf'), false)) AND exists(vector, x -> x != 0)"
    return df.filter(f"id IS NOT NULL AND {is_valid}").withColumn(
        "dimension", F.size("vector")
    )


def build_index(vectors: DataFrame, config: LshConfig = LshConfig()) -> CollisionIndex:
    """Index the usable ``(vec_id, embedding)`` rows. Sharding is by id hash, so duplicate vectors cause no skew."""
    num_shards = vectors.count() // config.shard_rows + 1

    def build_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("id")
        points = _to_vector_matrix(rows)
        orders = np.argsort(config.directions(points.shape[1]) @ points.T).astype(
            np.min_scalar_type(len(points))
        )
        arrays = {"ids": rows["id"].to_numpy(), "vectors": points, "orders": orders}
        keys = {name: rows[name][:1] for name in ("dimension", "shard")}
        return pa.table(
            keys | {name: [values.tobytes()] for name, values in arrays.items()}
        )

    sharded = filter_usable_vectors(vectors).withColumn(
        "shard", F.pmod(F.xxhash64("id"), F.lit(num_shards))
    )
    return CollisionIndex(
        stage(
            sharded.groupBy("dimension", "shard").applyInArrow(
                build_shard, _SHARD_SCHEMA
            )
        ),
        config,
    )


def search(
    index: CollisionIndex, queries: DataFrame, k: int = 10, block_rows: int = 4_096
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query as ``(query_id, rank, vec_id, score)``.

    ``queries`` has the columns ``(vec_id, embedding)``. ``score`` is the exact Euclidean distance, with ties broken
    by the smaller id. A query never matches its own id and only matches vectors of the same dimension; if there are
    fewer than ``k`` of those, all are returned. Rows with a null id, and vectors that are null, all zero or contain
    null or non-finite values, are excluded from both the index and the queries. Duplicate ids are scored by their
    nearest vector.

    Each broadcast block has about ``block_rows`` queries, or fewer if they would exceed 8 MB. The block size does not
    affect the results.
    """
    spark = queries.sparkSession
    config = index.hashing
    valid_queries = stage(filter_usable_vectors(queries).distinct())
    num_rows, num_values = valid_queries.agg(F.count("*"), F.sum("dimension")).first()
    num_blocks = max(num_rows // block_rows, (num_values or 0) // _BLOCK_VALUES) + 1
    valid_queries = valid_queries.withColumn(
        "block", F.pmod(F.xxhash64("id", "vector"), F.lit(num_blocks))
    )
    if num_blocks > 1:
        valid_queries = stage(valid_queries.hint("rebalance", "block"), ("block",))
    staging_path = new_staging_path(spark)

    def search_block(block_id: int) -> None:
        block = spark.sparkContext.broadcast(
            valid_queries.filter(F.col("block") == block_id).toArrow()
        )
        hits = index.shards.mapInArrow(
            lambda shards: _search_shards(shards, block.value, config, k), _HIT_SCHEMA
        )
        _rank_top_k(hits, k).write.parquet(f"{staging_path}/{block_id}")
        block.destroy()

    run_concurrently(spark, search_block, range(num_blocks), _MAX_CONCURRENT_BLOCKS)
    all_hits = spark.read.schema(_HIT_SCHEMA).parquet(
        staging_path, recursiveFileLookup=True
    )
    return _rank_top_k(
        all_hits.groupBy("query_id", "vec_id").agg(F.min("score").alias("score")), k
    )


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _search_shards(
    shards: Iterator[pa.RecordBatch], block: pa.Table, config: LshConfig, k: int
) -> Iterator[pa.RecordBatch]:
    """Yield each query's ``k`` nearest neighbours across all shards in one partition."""
    top_k = defaultdict(lambda: (np.zeros(0, np.int64), np.zeros(0)))
    for batch in shards:
        for row in range(len(batch)):
            queries = block.filter(
                pc.equal(block["dimension"], batch["dimension"][row])
            )
            if not len(queries):
                continue
            shard = _Shard(batch[row : row + 1].to_pylist()[0], config)
            for query_id, query in zip(
                queries["id"].to_pylist(), _to_vector_matrix(queries)
            ):
                ids, distances = map(
                    np.concatenate,
                    zip(top_k[query_id], shard.nearest(query_id, query, k)),
                )
                top_k[query_id] = _select_top_k(ids, distances, k)
    if top_k:
        ids, distances = zip(*top_k.values())
        query_ids = np.repeat(list(top_k), list(map(len, ids)))
        yield pa.record_batch(
            {
                "query_id": query_ids,
                "vec_id": np.concatenate(ids),
                "score": np.concatenate(distances),
            }
        )


def _to_vector_matrix(rows: pa.Table) -> np.ndarray:
    return batches.values_of(rows["vector"])[0].reshape(len(rows), -1)


class _Shard:
    """A deserialized shard. Its sorted projections are concatenated so that one binary search covers all lines."""

    _LEAST_GROWTH = 1.15

    def __init__(self, record: dict, config: LshConfig) -> None:
        self.window = config.window
        self.threshold = config.threshold
        self.ids = np.frombuffer(record["ids"], np.int64)
        self.points = np.frombuffer(record["vectors"]).reshape(len(self.ids), -1)
        self.directions = config.directions(record["dimension"])
        orders = np.frombuffer(
            record["orders"], np.min_scalar_type(len(self.ids))
        ).reshape(config.lines, -1)
        self.members = orders.ravel()
        self.projections = np.maximum.accumulate(
            np.take_along_axis(self.directions @ self.points.T, orders, 1), 1
        )
        self.lines = np.arange(config.lines)
        self.keys = self._keyed(self.projections.T).T.ravel()

    def _keyed(self, projections: np.ndarray) -> np.ndarray:
        """Encode ``(line, projection)`` sort keys as complex numbers, which NumPy orders by real part first."""
        keys = np.empty(projections.shape, complex)
        keys.real, keys.imag = self.lines, projections
        return keys

    def _first_radius(
        self, centres: np.ndarray, positions: np.ndarray, k: int
    ) -> float:
        """Estimate the radius at which a typical window contains ``k`` vectors, clamped to exceed rounding error."""
        columns = positions - self.lines * len(self.ids) + np.array([[-k], [k]])
        kth_projections = self.projections[
            self.lines, np.clip(columns, 0, len(self.ids) - 1)
        ]
        median_radius = (
            np.median(np.abs(kth_projections - centres).min(axis=0)) / self.window
        )
        return max(median_radius, 1e-12 * np.abs(centres).max(), 1e-300)

    def nearest(
        self, query_id: int, query: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        centres = self.directions @ query
        lows = highs = np.searchsorted(self.keys, self._keyed(centres))
        radius = self._first_radius(centres, lows, k)
        collisions = np.zeros(len(self.ids), np.int64)
        unverified = self.ids != query_id
        ids, distances = self.ids[:0], np.zeros(0)
        while unverified.any():
            new_lows = np.searchsorted(
                self.keys, self._keyed(centres - self.window * radius)
            )
            new_highs = np.searchsorted(
                self.keys, self._keyed(centres + self.window * radius), "right"
            )
            new_ranges = zip(
                [*new_lows.tolist(), *highs.tolist()],
                [*lows.tolist(), *new_highs.tolist()],
            )
            new_members = np.concatenate(
                [self.members[start:stop] for start, stop in new_ranges]
            )
            collisions += np.bincount(new_members, minlength=len(self.ids))
            lows, highs = new_lows, new_highs

            candidates = np.flatnonzero(
                unverified
                & ((collisions >= self.threshold) | (not math.isfinite(radius)))
            )
            unverified[candidates] = False
            new_distances = np.sqrt(
                np.square(self.points[candidates] - query).sum(axis=1)
            )
            ids, distances = _select_top_k(
                np.append(ids, self.ids[candidates]),
                np.append(distances, new_distances),
                k,
            )
            kth_distance = distances[-1] if len(ids) == k else math.inf
            if kth_distance <= radius:
                break
            # Collision counts grow at most linearly with the radius, so skip radii that would yield too few candidates.
            kth_collisions = np.partition(collisions, -min(k, len(collisions)))[
                -min(k, len(collisions))
            ]
            radius = min(
                kth_distance,
                radius
                * max(self._LEAST_GROWTH, self.threshold / max(kth_collisions, 1)),
            )
        return ids, distances


def _select_top_k(
    ids: np.ndarray, distances: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``k`` nearest distinct ids and their distances."""
    order = np.lexsort((ids, distances))
    order = order[np.sort(np.unique(ids[order], return_index=True)[1])[:k]]
    return ids[order], distances[order]
