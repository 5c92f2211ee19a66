"""Parse, convert and profile the lines of stored datasets.

The input is a DataFrame with the text of each line in ``line``, plus any identifier columns. The identifier
columns are passed through, and neither parsing nor conversion requires a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wickwork.functions.features import encode_label
from wickwork.functions.lines import split_csv_fields, get_csv_layout, libsvm_line
from wickwork.functions.numbers import DECIMAL_NUMBER, parse_double
from wickwork.operators.columns import with_computed
from wickwork.operators.versions import get_latest_rows
from wickwork.schemas import DATASET_KEY, ORDER_FEATURES, PRODUCT_KEY

SPLITS = ("train", "validation")
LIBSVM_FOLDERS = (*SPLITS, "predict")
NUM_ORDER_FEATURES = len(ORDER_FEATURES)


def get_latest_files(versions: DataFrame) -> DataFrame:
    """Return the most recently modified version of each ``path``."""
    return get_latest_rows(versions, ["path"], ["modified_ts", "file_id"])


def split_files_into_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per line, with the ``dataset_lines`` columns, ``path`` and ``misplaced``.

    Paths have the form ``provider/product_id/folder/file_name``, where the product ID may contain slashes. A path
    with missing or empty segments yields a single ``misplaced`` row. Lines are split on LF, CRLF or a lone CR and
    are otherwise unchanged; their ``ingest_ts`` is the file's modification time.
    """
    with_parts = files.selectExpr(
        "path", "modified_ts", "content", "split(path, '/') AS parts"
    )
    validated = with_parts.selectExpr(
        "*", "size(parts) < 4 OR array_contains(parts, '') AS misplaced"
    )
    with_lines = with_computed(
        validated, pieces=F.expr(r"split(IF(misplaced, NULL, content), '\r\n|[\r\n]')")
    )
    lines_expr = "IF(misplaced, array(NULL), slice(pieces, 1, size(pieces) - int(element_at(pieces, -1) = '')))"
    path_exprs = {
        "provider": "parts[0]",
        "product_id": "array_join(slice(parts, 2, size(parts) - 3), '/')",
        "folder": "element_at(parts, -2)",
        "file_name": "element_at(parts, -1)",
    }
    parsed = with_lines.selectExpr(
        "*",
        *(f"IF(misplaced, NULL, {sql}) AS {name}" for name, sql in path_exprs.items()),
    )
    return parsed.selectExpr(
        "*", f"posexplode({lines_expr}) AS (index, line)"
    ).selectExpr(
        "xxhash64(path, index) AS line_id",
        "path",
        "IF(misplaced, 0, index + 1) AS line_no",
        "misplaced",
        *path_exprs,
        "line",
        "modified_ts AS ingest_ts",
    )


def _with_fields(lines: DataFrame, num_fields: int) -> tuple[DataFrame, list[Column]]:
    df = with_computed(
        lines.filter("line != ''"), _fields=split_csv_fields(F.col("line"))
    )
    return df, [F.expr(f"get(_fields, {index})") for index in range(num_fields)]


def parse_csv(lines: DataFrame, data_type: str) -> DataFrame:
    """Parse non-empty CSV lines strictly, adding ``status`` and, when it is ``ok``, ``numbers`` and ``label_text``.

    Empty and ``None`` numeric fields become null. A header row is treated as a malformed line.
    """
    layout = get_csv_layout(data_type)
    width = len(layout.numbers)
    df, (*raw_values, label) = _with_fields(lines, width + 1)
    df = with_computed(df, _numbers=F.array(*map(parse_double, raw_values)))
    bad_value = " OR ".join(
        f"(_numbers[{i}] IS NULL AND get(_fields, {i}) NOT IN ('', 'None'))"
        for i in range(width)
    )
    status = (
        F.when(F.size("_fields") != width + 1, "field_count")
        .when(F.expr(bad_value), "bad_value")
        .when(~label.isin(*layout.labels), "bad_label")
        .otherwise("ok")
    )
    is_valid = F.col("status") == "ok"
    return df.withColumn("status", status).select(
        *lines.columns,
        F.lit(data_type).alias("data_type"),
        "status",
        F.when(is_valid, F.col("_numbers")).alias("numbers"),
        F.when(is_valid, label).alias("label_text"),
    )


def convert_csv(lines: DataFrame, data_type: str) -> DataFrame:
    """Convert non-empty CSV lines leniently, adding ``label``, ``features`` and their ``libsvm_line`` encoding.

    Missing and unparseable numbers default to 0, unknown labels map to class 0, and extra fields are ignored.
    """
    layout = get_csv_layout(data_type)
    df, (*raw_values, label) = _with_fields(lines, len(layout.numbers) + 1)
    features = F.array(
        *(F.coalesce(parse_double(raw_value), F.lit(0.0)) for raw_value in raw_values)
    )
    converted = df.withColumns(
        {"label": encode_label(label, layout.labels), "features": features}
    )
    return converted.withColumn("libsvm_line", libsvm_line(len(raw_values))).drop(
        "_fields"
    )


def parse_libsvm(lines: DataFrame, num_features: int = NUM_ORDER_FEATURES) -> DataFrame:
    """Parse LIBSVM lines, adding ``well_formed`` and, when true, ``label``, dense ``features`` and ``last_index``.

    A well-formed line has a label of 0 or 1, followed by ``index:value`` pairs with ascending indices from 1 to
    ``num_features``. Omitted, empty and ``None`` values default to 0. Blank and comment-only lines are dropped.
    """
    return _parse_libsvm_keep_blank(lines, num_features).filter(
        "well_formed IS NOT NULL"
    )


def _parse_libsvm_keep_blank(lines: DataFrame, num_features: int) -> DataFrame:
    """Parse like ``parse_libsvm``, but keep blank and comment-only lines with a null ``well_formed``."""
    pairs_pattern = "".join(
        f"(?: {index}:(?:{DECIMAL_NUMBER}|None)?+)?+"
        for index in range(1, num_features + 1)
    )
    # Collapse whitespace and strip leading zeros from indices, running the regex only on the few lines that need it.
    df = with_computed(
        lines, _code=F.expr(r"btrim(substring_index(line, '#', 1), ' \t')")
    )
    needs_cleanup = (
        r"contains(_code, '\t') OR contains(_code, '  ') OR contains(_code, ' 0')"
    )
    df = with_computed(
        df,
        _text=F.expr(
            rf"IF({needs_cleanup}, regexp_replace(_code, '[ \t]+0*', ' '), _code)"
        ),
    )

    def build_token_expr(index: int) -> str:
        after_index = f"substring_index(_text, ' {index}:', -1)"
        return f"IF(contains(_text, ' {index}:'), substring_index({after_index}, ' ', 1), '') AS _token_{index}"

    def build_value_expr(index: int) -> str:
        return f"coalesce(try_cast(nullif(_token_{index}, '') AS double), 0D)"

    df = with_computed(
        df.selectExpr("*", *map(build_token_expr, range(1, num_features + 1))),
        _shaped=F.col("_text").rlike(rf"\A{DECIMAL_NUMBER}{pairs_pattern}\z"),
        _label=F.expr("try_cast(substring_index(_text, ' ', 1) AS double)"),
        _values=F.expr(
            f"array({', '.join(map(build_value_expr, range(1, num_features + 1)))})"
        ),
    )
    all_finite = (
        "greatest(array_max(_values), -array_min(_values)) < double('Infinity')"
    )
    last_pair = "substring_index(_text, ' ', -1)"
    last_index = f"IF(contains(_text, ' '), try_cast(substring_index({last_pair}, ':', 1) AS int), 0)"
    is_well_formed = (
        f"IF(_text = '', NULL, _shaped AND _label IN (0, 1) AND {all_finite})"
    )
    return df.selectExpr("*", f"{is_well_formed} AS well_formed").selectExpr(
        *lines.columns,
        "well_formed",
        "IF(well_formed, int(_label = 1), NULL) AS label",
        "IF(well_formed, _values, NULL) AS features",
        f"IF(well_formed, {last_index}, NULL) AS last_index",
    )


def profile_datasets(
    lines: DataFrame, num_features: int = NUM_ORDER_FEATURES
) -> DataFrame:
    """Return each product's sample and positive counts per split, malformed line count and feature count."""
    by_product = _parse_libsvm_keep_blank(lines, num_features).groupBy(*PRODUCT_KEY)
    return by_product.agg(
        F.expr("count_if(well_formed AND folder = 'train') AS training_samples"),
        F.expr("count_if(well_formed AND folder = 'validation') AS validation_samples"),
        F.expr("count_if(label = 1 AND folder = 'train') AS training_positives"),
        F.expr("count_if(label = 1 AND folder = 'validation') AS validation_positives"),
        F.expr("count_if(NOT well_formed) AS malformed_lines"),
        F.expr(
            "coalesce(max(IF(folder = 'train', last_index, NULL)), 0) AS feature_count"
        ),
    )


def compute_feature_deciles(
    samples: DataFrame,
    num_features: int = NUM_ORDER_FEATURES,
    rank_error: float = 0.002,
) -> DataFrame:
    """Compute approximate deciles of each feature per dataset, shuffling only mergeable sketches, not samples."""
    probs = F.lit([decile / 10 for decile in range(1, 10)])
    deciles = (
        F.percentile_approx(F.get("features", i), probs, int(1 / rank_error))
        for i in range(num_features)
    )
    return (
        samples.groupBy(*DATASET_KEY)
        .agg(F.count("*").alias("n_samples"), F.array(*deciles).alias("features"))
        .selectExpr("*", "posexplode(features) AS (feature, cuts)")
        .selectExpr("*", "posexplode(cuts) AS (step, cut)")
        .selectExpr(
            *DATASET_KEY,
            "feature + 1 AS feature_index",
            "step + 1 AS decile",
            "n_samples",
            "cut",
        )
    )
