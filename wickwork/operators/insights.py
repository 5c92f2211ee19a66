"""Build prompts from accepted insight requests."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wickwork.functions.prompts import TEMPLATES, Template
from wickwork.functions.times import DAY, epoch_day, seconds
from wickwork.operators.candles import clean_series, starts_within
from wickwork.operators.pruning import find_covering_ranges
from wickwork.operators.trailing import with_snapshot_as_of
from wickwork.schemas import PRODUCT_KEY


def get_accepted_requests(validated: DataFrame, default_provider: str) -> DataFrame:
    """Return accepted requests with their ingest time as ``as_of``; a blank provider becomes ``default_provider``."""
    return validated.filter("reason IS NULL").select(
        "message_id",
        "correlation_id",
        "prompt_type",
        F.coalesce(F.nullif("provider", F.lit("")), F.lit(default_provider)).alias(
            "provider"
        ),
        "product_id",
        F.col("ingest_ts").alias("as_of"),
    )


def with_context(requests: DataFrame, candles: DataFrame) -> DataFrame:
    """Add indicators computed over the 24 hours before each request.

    The candle scan is pruned to time ranges around the requests, and only candles for the requested products and
    days are deduplicated.
    """
    ranges = (
        map(F.timestamp_micros, map(F.lit, bounds))
        for bounds in find_covering_ranges(requests, F.unix_micros("as_of"), 4)
    )
    in_range = reduce(
        or_,
        (starts_within(candles, start - seconds(DAY), end) for start, end in ranges),
        F.lit(False),
    )
    days = requests.select(
        *PRODUCT_KEY,
        F.explode(F.array(epoch_day("as_of") - 1, epoch_day("as_of"))).alias("_day"),
    )
    pruned = (
        candles.filter(in_range)
        .withColumn("_day", epoch_day("start"))
        .join(days.distinct(), days.columns, "left_semi")
    )
    return with_snapshot_as_of(requests, clean_series(pruned.drop("_day")))


def with_prompt(
    context: DataFrame, templates: Mapping[str, Template] = TEMPLATES
) -> DataFrame:
    """Add ``facts``, ``prompt`` and ``template_version`` by rendering the template for each row's ``prompt_type``."""
    cases = (
        F.when(F.col("prompt_type") == name, template.render())
        for name, template in templates.items()
    )
    return context.withColumn("_rendered", F.coalesce(*cases)).selectExpr(
        *context.columns, "_rendered.*"
    )
