"""Labels, feature vectors and the train/validation split."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.functions.numbers import finite_or_null, is_finite, parse_double
from wickwork.schemas import OHLCV, ORDER_FEATURES

# Mappings from label string to class index.
SIDE_LABELS = {"BUY": 0, "SELL": 1}
TREND_LABELS = {"down": 0, "up": 1}


def encode_label(
    label_col: Column, labels: Mapping[str, int], default: int = 0
) -> Column:
    """Map a label string to its class index by exact match, using ``default`` for unknown or null labels."""
    return F.coalesce(
        *(F.when(label_col == name, index) for name, index in labels.items()),
        F.lit(default),
    )


def collector_label(side: Column) -> Column:
    """Return the class index stored for a collected order; any side other than ``BUY`` is treated as ``SELL``."""
    return encode_label(side, SIDE_LABELS, default=1)


def is_bullish_candle() -> Column:
    """Return whether a candle closed above its open; false for equal, null or non-finite prices."""
    is_bullish = (
        is_finite("open") & is_finite("close") & (F.col("close") > F.col("open"))
    )
    return F.coalesce(is_bullish, F.lit(False))


def trend() -> Column:
    """Return a candle's trend label, ``up`` or ``down``."""
    return F.when(is_bullish_candle(), "up").otherwise("down")


def candle_vector() -> Column:
    """Build a candle's unscaled feature vector: epoch seconds, then OHLCV with null or non-finite values set to 0."""
    values = (F.coalesce(finite_or_null(name), F.lit(0.0)) for name in OHLCV)
    return F.array(F.unix_seconds("start").cast("double"), *values)


def order_vector(amounts: Sequence[Column] | None = None) -> Column:
    """Parse an order's string amounts into an unscaled feature vector; unparseable values become 0.

    ``amounts`` defaults to the ``ORDER_FEATURES`` columns.
    """
    amount_cols = amounts or [F.col(name) for name in ORDER_FEATURES]
    return F.array(
        *(
            F.coalesce(parse_double(amount_col), F.lit(0.0))
            for amount_col in amount_cols
        )
    )


def assign_split(
    message_id: Column, train_fraction: float = 0.67, seed: int = 42
) -> Column:
    """Assign ``train`` or ``validation`` by hashing the message ID, so the split is deterministic across runs."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), message_id.cast("string")))
    hash_value = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return F.when(hash_value < train_fraction * 2**32, "train").otherwise("validation")


def predicted_class(score: Column, threshold: float = 0.5) -> Column:
    """Return 1 if the score is strictly above the threshold, else 0; null if the score is null."""
    return (score > threshold).cast("int")
