"""Parsing and formatting for the two dataset exchange formats: headerless CSV and LIBSVM."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from wickwork.functions.features import SIDE_LABELS, TREND_LABELS
from wickwork.schemas import CANDLE_FEATURES, OHLCV, ORDER_FEATURES


@dataclass(frozen=True)
class CsvLayout:
    """Schema of a CSV record: the numeric fields in order, followed by a label string."""

    folder: str
    numbers: tuple[str, ...]
    labels: Mapping[str, int]


CSV_LAYOUTS = {
    "candle": CsvLayout("historical", CANDLE_FEATURES, TREND_LABELS),
    "order": CsvLayout("orders", ORDER_FEATURES, SIDE_LABELS),
}

# Quoting begins only at the start of a field. Inner quotes are doubled; an unclosed quote runs to the end of the line.
_QUOTED_FIELD = r'"((?:[^"]++|"")*+)"?+'
_CSV_FIELD = rf",((?:{_QUOTED_FIELD})?+[^,]*+)"


def get_csv_layout(data_type: str) -> CsvLayout:
    """Return the CSV layout for a data type, raising ``ValueError`` if the type is unsupported."""
    if data_type not in CSV_LAYOUTS:
        raise ValueError(
            f"unsupported data type {data_type!r}; expected one of {sorted(CSV_LAYOUTS)}"
        )
    return CSV_LAYOUTS[data_type]


def split_csv_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, removing enclosing quotes but preserving whitespace.

    ``from_csv`` is avoided because it hides the field count and fails the job on a line with too many fields.
    """

    def unquote(field: Column) -> Column:
        content, suffix = (
            F.regexp_extract(field, f"(?s){_QUOTED_FIELD}(.*)", group)
            for group in (1, 2)
        )
        return F.when(
            field.startswith('"'),
            F.concat(F.regexp_replace(content, '""', '"'), suffix),
        ).otherwise(field)

    raw_fields = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD))
    return F.when(line.contains('"'), F.transform(raw_fields, unquote)).otherwise(
        F.split(line, ",")
    )


def candle_csv_line() -> Column:
    """Format a candle as ``start,open,high,low,close,volume,trend``, with epoch seconds and empty fields for nulls."""
    values = (F.coalesce(F.col(name).cast("string"), F.lit("")) for name in OHLCV)
    return F.concat_ws(",", F.unix_seconds("start"), *values, "trend")


def libsvm_line(num_features: int) -> Column:
    """Format the ``label`` and ``features`` columns as a LIBSVM line, ``label 1:v 2:v ...``, including zeros.

    ``num_features`` is the length of the longest feature vector.
    """
    pairs = ", ".join(
        f"'{index + 1}:' || get(features, {index})" for index in range(num_features)
    )
    return F.expr(f"concat_ws(' ', string(label), {pairs})")
