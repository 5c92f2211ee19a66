"""Column expressions for parsing and formatting numbers and for handling null, NaN and infinity."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts "1d", "0x1p3", "inf" and "nan".
DECIMAL_NUMBER = r"[+-]?+(?:[0-9]++(?:\.[0-9]*+)?+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"
_PADDED_NUMBER = rf"\A *+{DECIMAL_NUMBER} *+\z"

AMOUNT_TYPE = "decimal(38,18)"


def is_finite(value: Column | str) -> Column:
    """Return true for finite values, false for NaN and infinity, and null for null."""
    return F.abs(value) < math.inf


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinity with null, preserving the column name."""
    return F.when(is_finite(col_name), F.col(col_name)).alias(col_name)


def _try_parse_number(text: Column) -> Column:
    return F.when(text.rlike(_PADDED_NUMBER), text).try_cast("double")


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number with optional sign, exponent and surrounding spaces; return null if invalid."""
    return F.nullif(
        F.nullif(_try_parse_number(text), F.lit(math.inf)), F.lit(-math.inf)
    )


def parse_amount(text: Column) -> Column:
    """Parse like ``parse_double``, but to a decimal rounded half up to 18 places; return null above 20 integer digits."""
    # The decimal cast expands the exponent digit by digit, so check for extreme magnitudes as a double first.
    magnitude = F.abs(_try_parse_number(text))
    return (
        F.when(magnitude < 1e-19, "0")
        .when(magnitude <= 1e20, text)
        .try_cast(AMOUNT_TYPE)
    )


def format_two_decimals(value: Column) -> Column:
    """Format a number for display with at most two decimal places, no exponent and no negative zero."""
    return F.call_function("format_number", F.round(value, 2) + 0.0, F.lit("0.##"))
