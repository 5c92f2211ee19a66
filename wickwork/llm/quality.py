"""Quality filtering in Spark SQL: two fixed rules, plus robust multivariate outlier detection per language and source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.llm import robust
from wickwork.llm.tables import WORD_PATTERN, split_words
from wickwork.operators.columns import with_computed
from wickwork.operators.skew import join_lookup
from wickwork.sources.files import stage

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Statistics transformed to be approximately normal. Each maps to a small regularization scale that keeps the covariance
# matrix invertible when a group has no variance.
FEATURES = {
    "ln(n_words)": 0.1,
    "ln(word_chars / n_words)": 0.01,
    "sqrt(n_symbols / n_words)": 0.01,
    "sqrt(n_dup_lines / n_lines)": 0.03,
    "sqrt(n_repeat_words / n_words)": 0.03,
}

# Sampling variance of each feature, given the text length. For the square root of a rare event's rate over n trials it
# is 1 / 4n. A repeated trigram adds six words at once, and word length has a coefficient of variation of about 0.4.
_NOISE_VARIANCES = (
    "0D",
    "0.16D / n_words",
    "0.25D / n_words",
    "0.25D / n_lines",
    "1.5D / n_words",
)
# Cap the variance so that a rate well above one third is never treated as noise, even in very short texts.
_MAX_NOISE_VARIANCE = 1 / 64
# A duplicate line also repeats its words, so the two features should not be penalized independently.
_NOISE_CORRELATIONS = {(3, 4): 0.5}

_SYMBOL = "[#*$%&|<>]"
# Grouping keys in fallback order. A document is scored against the first peer group that is large enough.
_PEER_GROUP_KEYS = (("lang", "source"), ("lang",), ())


def text_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source`` and the statistics of each full text, computed without a shuffle.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` counts words in any trigram that occurs more than once. ``base_failed`` flags texts that are
    too short or too repetitive. Null text is treated as empty.
    """
    df = docs.select(
        "doc_id", "lang", "source", F.coalesce("text", F.lit("")).alias("text")
    )
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    df = with_computed(df, words=split_words("text"), lines=lines)
    num_trigrams = "greatest(size(words) - 2, 0)"
    shifted_words = ", ".join(
        f"slice(words, {start}, {num_trigrams})" for start in (1, 2, 3)
    )
    positions = f"slice(sequence(0, {num_trigrams}), 1, {num_trigrams})"
    df = with_computed(
        df, runs=F.expr(f"sort_array(arrays_zip({shifted_words}, {positions}))")
    )

    # Duplicate trigrams are adjacent after sorting.
    is_duplicate = " AND ".join(
        f"runs[i - 1].`{field}` = runs[i].`{field}`" for field in (2, 1, 0)
    )
    word_positions = ", ".join(
        f"runs[i - {lag}].`3` + {offset}" for lag in (0, 1) for offset in range(3)
    )
    duplicate_indices = f"filter(slice(sequence(0, size(runs)), 2, greatest(size(runs) - 1, 0)), i -> {is_duplicate})"
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.expr(
            f"size(array_distinct(flatten(transform({duplicate_indices}, i -> array({word_positions})))))"
        ),
        "n_lines": F.size("lines"),
    }
    df = with_computed(
        df, **{name: value.cast("bigint") for name, value in counts.items()}
    )
    fails_base_rules = f"n_words < {max(min_words, 1)} OR 100 * n_repeat_words > {max_repeat_percent} * n_words"
    return df.selectExpr(
        "doc_id", "lang", "source", *counts, f"{fails_base_rules} AS base_failed"
    )


def evaluate_quality(
    docs: DataFrame,
    confidence: float = 0.999,
    support_fraction: float = 0.75,
    min_group_size: int = 50,
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and the robust ``distance`` for each row.

    A document is kept if it passes the base rules and the Mahalanobis distance of its ``FEATURES`` is within the
    ``confidence`` quantile for a normal distribution. The estimates are fitted on all documents of the same language
    and source that pass the base rules, and tolerate an outlier fraction of up to ``1 - support_fraction``. Groups with
    fewer than ``min_group_size`` such documents fall back to the language, then to the whole corpus. If that is also
    too small, only the base rules apply and the distance is null. It is also null for documents that fail those rules.

    The distance uses the peer group's covariance plus the sampling noise of the document's own counts, which decreases
    with its length. A single symbol or repeated phrase therefore does not make a document an outlier, even if most of
    its peers have none.

    A null language or source forms its own group. Duplicate rows are each counted and get the same result. Other
    columns are ignored.
    """
    feature_vector = F.array(
        *(F.expr(feature) / scale for feature, scale in FEATURES.items())
    )
    features_df = stage(text_statistics(docs)).withColumn(
        "x", F.when(~F.col("base_failed"), feature_vector)
    )
    group_keys = [
        F.to_json(F.struct(F.lit(level).alias("level"), *keys))
        for level, keys in enumerate(_PEER_GROUP_KEYS)
    ]
    points = features_df.filter("NOT base_failed").select(
        F.explode(F.array(*group_keys)).alias("group"), "x", "doc_id"
    )
    estimates = robust.fit_robust_estimates(
        stage(points), len(FEATURES), support_fraction
    )
    estimates = stage(
        estimates.filter(F.col("size") >= min_group_size).select("group", "estimate")
    )

    *level_dfs, corpus_df = (
        estimates.filter(f"get_json_object(group, '$.level') = '{n}'")
        for n in range(len(group_keys))
    )
    for level, level_df in enumerate(level_dfs):
        level_df = level_df.withColumnRenamed("estimate", f"estimate{level}")
        features_df = join_lookup(
            features_df.withColumn("group", group_keys[level]),
            level_df,
            ["group"],
            ["doc_id"],
            "left",
        )
    candidates = (
        *(f"estimate{level}" for level in range(len(level_dfs))),
        corpus_df.select("estimate").scalar(),
    )
    scales = FEATURES.values()
    noise = F.array(
        *(
            F.least(F.expr(var), F.lit(_MAX_NOISE_VARIANCE)) / scale**2
            for var, scale in zip(_NOISE_VARIANCES, scales)
        )
    )
    resolved_df = with_computed(
        features_df,
        estimate=F.coalesce(*candidates),
        noise=F.when(~F.col("base_failed"), noise),
    )
    adjusted_df = with_computed(
        resolved_df,
        widened=robust.add_noise_covariance(len(FEATURES), _NOISE_CORRELATIONS),
    )
    scored_df = adjusted_df.withColumn(
        "distance",
        F.sqrt(robust.squared_mahalanobis_distance(len(FEATURES), "widened")),
    )
    is_inlier = F.coalesce("distance", F.lit(0.0)) ** 2 <= robust.chi_squared_quantile(
        confidence, len(FEATURES)
    )
    is_kept = ~F.col("base_failed") & is_inlier
    return scored_df.select(
        "doc_id", *STATISTICS, "base_failed", is_kept.alias("kept"), "distance"
    )
