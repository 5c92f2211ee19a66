"""Resample a corpus to a target token mixture using iterative proportional fitting (raking), entirely in Spark SQL.

Documents are aggregated into *cells*, one per combination of the target columns (e.g. source, language and topic).
Raking then rescales the cell weights to match each column's target marginals in turn, until all of them converge.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wickwork.llm.tables import WORD_PATTERN
from wickwork.operators.columns import make_unique_column_name
from wickwork.operators.skew import join_lookup
from wickwork.sources.files import stage

log = logging.getLogger(__name__)

# Either relative weights by column value (unlisted values get weight 0), or an exponent applied to the corpus's
# token distribution (1 preserves it, 0 makes it uniform).
Target = Mapping[object, float] | float

_SWEEPS_PER_STAGE = 2
# Cap the weights, which would otherwise grow unbounded for cells with infeasible targets.
_MAX_WEIGHT = 1e6


def with_token_count_and_topic(docs: DataFrame, topics: int = 8) -> DataFrame:
    """Add approximate ``n_tokens`` and ``topic`` columns for corpora that lack them.

    ``n_tokens`` is the word count. ``topic`` is a MinHash bucket of the words with at least five characters, so
    documents with more vocabulary overlap are more likely to share a topic. Null text gets 0 tokens and a null topic.
    """
    long_words = F.regexp_extract_all("text", F.lit(r"[^\x00-\x40]{5,}"), 0)
    topic = F.pmod(
        F.array_min(F.transform(long_words, lambda word: F.xxhash64(word))),
        F.lit(topics),
    )
    word_count = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
    return docs.withColumns(
        {"topic": topic.cast("int"), "n_tokens": word_count.cast("bigint")}
    )


def rake(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float,
    tolerance: float = 0.002,
    max_sweeps: int = 20,
) -> DataFrame:
    """Return ``(cell, tokens, probability)`` with the per-cell sampling probabilities that meet all targets.

    The expected sample contains ``keep_share`` of the total ``n_tokens``. Sampling is without replacement, so
    probabilities are capped at 1 and other cells compensate. Raking converges when every column's marginal error is
    at most ``tolerance`` times the token budget. Otherwise, a warning is logged and a best-effort fit is returned.
    """
    cells = stage(
        docs.groupBy(F.struct(*targets).alias("cell")).agg(
            F.sum(_token_count()).alias("tokens")
        )
    )
    windows = [Window.partitionBy(F.col("cell")[name]) for name in targets]
    target_cols = [f"goal{i}" for i in range(len(targets))]

    # Split each value's target weight across its cells, so that summing over cells gives the total over values.
    for target_col, (name, target), window in zip(
        target_cols, targets.items(), windows
    ):
        cells = cells.withColumn(
            target_col, _target_weight(name, target, window) / F.count("*").over(window)
        )
    cells = stage(cells)
    total_tokens, *target_totals = cells.agg(
        F.sum("tokens"), *map(F.sum, target_cols)
    ).first()
    budget = keep_share * (total_tokens or 0)
    for target_col, total in zip(target_cols, target_totals):
        cells = cells.withColumn(
            target_col, F.col(target_col) * (budget / total if total else 0.0)
        )
    cells = cells.withColumn("weight", F.lit(float(keep_share)))

    expected = F.col("tokens") * F.least("weight", F.lit(1.0))
    error = float("inf")
    for _ in range(0, max_sweeps, _SWEEPS_PER_STAGE):
        for target_col, window in [*zip(target_cols, windows)] * _SWEEPS_PER_STAGE:
            scale = F.coalesce(
                F.try_divide(
                    F.sum(target_col).over(window), F.sum(expected).over(window)
                ),
                F.lit(0.0),
            )
            cells = cells.withColumn(
                "weight", F.least(F.col("weight") * scale, F.lit(_MAX_WEIGHT))
            )
        cells = stage(cells)
        prev_error = error
        error = _max_marginal_error(cells, list(targets), target_cols, expected)
        if error <= tolerance * budget or prev_error - error <= tolerance * budget / 10:
            break
    if error > tolerance * budget:
        log.warning(
            "the targets are missed by %.0f of %.0f tokens; a smaller keep_share may meet them",
            error,
            budget,
        )
    return cells.select(
        "cell", "tokens", F.least("weight", F.lit(1.0)).alias("probability")
    )


def with_sampling(
    docs: DataFrame,
    targets: Mapping[str, Target],
    keep_share: float = 0.5,
    seed: int = 0,
) -> DataFrame:
    """Add or replace each document's calibrated ``probability`` and ``sampled`` flag; see ``rake``.

    ``docs`` must have ``doc_id``, ``n_tokens`` and the columns in ``targets``, and is scanned twice. The random draw
    is a deterministic hash of ``seed`` and ``doc_id``, so rows with the same id (or a null id) get the same draw. Null
    is treated as a regular value in the target columns, and null or negative ``n_tokens`` count as 0. Values whose
    documents have zero tokens in total are never sampled.
    """
    cell_col = make_unique_column_name(docs, "cell")
    prob_col = make_unique_column_name(docs, "chance")
    probabilities = (
        rake(docs, targets, keep_share)
        .select("cell", "probability")
        .toDF(cell_col, prob_col)
    )
    draw = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) / 2.0**53
    joined = join_lookup(
        docs.withColumn(cell_col, F.struct(*targets)),
        probabilities,
        [cell_col],
        ["doc_id"],
    )
    return joined.withColumns(
        {"probability": F.col(prob_col), "sampled": draw < F.col(prob_col)}
    ).drop(cell_col, prob_col)


def _token_count() -> Column:
    return F.greatest(F.col("n_tokens").cast("double"), F.lit(0.0))


def _target_weight(name: str, target: Target, window: WindowSpec) -> Column:
    """Return the relative target weight of a cell's value in column ``name``, or 0 if that value has no tokens."""
    available_tokens = F.sum("tokens").over(window)
    if isinstance(target, Mapping):
        weight_map = F.create_map(
            *(
                F.lit(part)
                for pair in target.items()
                if pair[0] is not None
                for part in pair
            )
        )
        value = F.col("cell")[name]
        weight = F.when(value.isNull(), target.get(None)).otherwise(
            F.try_element_at(weight_map, value)
        )
    else:
        weight = F.pow(available_tokens, target)
    return F.coalesce(F.when(available_tokens > 0, weight.cast("double")), F.lit(0.0))


def _max_marginal_error(
    cells: DataFrame, names: list[str], target_cols: list[str], expected: Column
) -> float:
    """Return the largest per-column L1 distance between the expected and target marginals, in tokens."""
    residuals = (
        F.struct(F.col("cell")[name].cast("string"), expected - F.col(col))
        for name, col in zip(names, target_cols)
    )
    by_cell = (
        cells.select(F.posexplode(F.array(*residuals)))
        .select("pos", "col.*")
        .toDF("name", "value", "miss")
    )
    by_value = by_cell.groupBy("name", "value").agg(F.abs(F.sum("miss")).alias("miss"))
    return max(
        (error for _, error in by_value.groupBy("name").sum("miss").collect()),
        default=0.0,
    )
