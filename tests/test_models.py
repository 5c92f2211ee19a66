from __future__ import annotations

import json
import re

import numpy as np
import pytest

from tests.awkward import dataset_lines
from tests.support import at, create_df, run_sql, write_tables
from wickwork.jobs.conversion import MALFORMED_LINES
from wickwork.plans import models as model_queries
from wickwork.sources.files import stage

SAMPLE_SCHEMA = "number int, provider string, product_id string, split string, label int, features array<double>"


def make_learnable_samples(product_id: str, count: int, sign: int = 1) -> list[dict]:
    """Return samples with three features: a noisy predictor of the label, pure noise, and a constant."""
    rng = np.random.default_rng(count)
    return [
        {
            "number": index,
            "provider": "P",
            "product_id": product_id,
            "split": "validation" if index % 3 == 0 else "train",
            "label": int(sign * signal + 0.4 * label_noise > 0),
            "features": [1000 * signal, noise, 0.1],
        }
        for index, (signal, noise, label_noise) in enumerate(
            rng.normal(size=(count, 3))
        )
    ]


@pytest.fixture(scope="module")
def samples(spark):
    """Samples for two products with opposite label rules, to detect swapped models, and one single-class product."""
    single_class_rows = [
        row | {"label": 1} for row in make_learnable_samples("same", 9)
    ]
    return create_df(
        spark,
        SAMPLE_SCHEMA,
        [
            *make_learnable_samples("hot", 900),
            *make_learnable_samples("small", 300, -1),
            *single_class_rows,
        ],
    )


@pytest.fixture(scope="module")
def lines(spark):
    """Dataset lines for a trainable product and a prediction-only product. The malformed line is synthetic."""
    texts = [
        f"{row['label']} 1:{row['features'][0]} 2:{row['features'][1]}"
        for row in make_learnable_samples("", 260)
    ]
    train_val_files = {
        (0, "train", "a"): [*texts[:150], "broken"],
        (0, "validation", "a"): texts[150:200],
    }
    predict_files = {
        (0, "predict", "b"): texts[230:],
        (0, "predict", "a"): texts[200:230],
        (1, "predict", "a"): texts[:2],
    }
    return create_df(
        spark, "dataset_lines", dataset_lines(train_val_files | predict_files)
    )


def held_out(rows: list[dict], product_id: str) -> list[dict]:
    return [
        row
        for row in rows
        if row["product_id"] == product_id and row["split"] == "validation"
    ]


def test_pooled_training_is_independent_of_validation_labels_and_row_order(
    spark, result, data_dirs, tmp_path
):
    def flip_validation_label(row: dict) -> dict:
        line = re.sub("^[01](?= )", lambda match: str(1 - int(match[0])), row["line"])
        return row | {"line": line} if row["folder"] == "validation" else row

    rows = run_sql(
        "SELECT * FROM dataset_lines ORDER BY line", data_dirs["sample"]
    ).to_pylist()
    flipped_dir = write_tables(
        tmp_path, dataset_lines=[*map(flip_validation_label, rows)]
    )
    for query, sort_key, unchanged_col, changed_col in (
        ("train_random_forest", "line_id", "score", "label"),
        ("tune_forest", "max_depth", "train_auc", "val_auc"),
    ):
        before = result(query).sort_by(sort_key)
        after = (
            getattr(model_queries, query)(spark, flipped_dir)
            .toArrow()
            .sort_by(sort_key)
        )
        assert before[unchanged_col].equals(after[unchanged_col]) and not before[
            changed_col
        ].equals(after[changed_col])
