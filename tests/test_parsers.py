"""Fuzz tests that compare the Spark parsers with Python reference parsers on randomly corrupted input."""

from __future__ import annotations

import csv
import json
import math
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.awkward import message_body, queue, candle_payload
from tests.support import create_df, collect_records
from wickwork.functions.lines import split_csv_fields
from wickwork.functions.numbers import parse_double
from wickwork.operators.datasets import parse_libsvm
from wickwork.operators.messages import COLLECTION_BODY_SCHEMA, parse_bodies


def generate_corrupted_texts(text: str, alphabet: str, count: int = 4000) -> list[str]:
    rng = random.Random(11)

    def corrupt() -> str:
        characters = list(text)
        for _ in range(rng.randint(1, 3)):
            position = rng.randint(0, len(characters))
            characters[position : position + rng.randrange(2)] = rng.choices(
                alphabet, k=rng.randrange(3)
            )
        return "".join(characters)

    return [corrupt() for _ in range(count)]


def lines(spark, texts: list[str]):
    return create_df(spark, "line string", [{"line": text} for text in texts])


def number(text: str) -> float | None:
    try:
        return (
            float(text)
            if set(text) <= set("0123456789+-.eE ") and math.isfinite(float(text))
            else None
        )
    except ValueError:
        return None


def sample(line: str) -> tuple[int, list[float]] | None:
    label, *pairs = re.findall("[^ \t]+", line.split("#")[0])
    features, last_index = [0.0] * 8, 0
    for index, separator, raw_value in (pair.partition(":") for pair in pairs):
        value = 0.0 if raw_value in ("", "None") else number(raw_value)
        if not (
            separator
            and index.isdigit()
            and last_index < int(index) <= 8
            and value is not None
        ):
            return None
        last_index = int(index)
        features[last_index - 1] = value
    return (int(number(label)), features) if number(label) in (0, 1) else None


def test_parse_double_matches_reference(spark):
    parsed_df = lines(
        spark, generate_corrupted_texts("-12.5e3", "019+-.eE dfx_,\t")
    ).withColumn("value", parse_double(F.col("line")))
    assert [
        row for row in collect_records(parsed_df) if row["value"] != number(row["line"])
    ] == []


def test_split_csv_fields_matches_csv_reader(spark):
    parsed_df = lines(
        spark, generate_corrupted_texts('1,"2,5",,"a""b",up', '",x ')
    ).withColumn("fields", split_csv_fields(F.col("line")))
    assert [
        row
        for row in collect_records(parsed_df)
        if row["fields"] != next(csv.reader([row["line"]]))
    ] == []


def test_parse_libsvm_matches_reference(spark):
    for row in collect_records(
        parse_libsvm(
            lines(
                spark,
                generate_corrupted_texts(
                    "1 1:0.5 3:-2e3 4:None 7: 8:10", "0129:. \t#e-"
                ),
            )
        )
    ):
        assert (
            (row["label"], row["features"]) if row["well_formed"] else None
        ) == sample(row["line"]), row["line"]


def test_parse_bodies_matches_json_loads(spark):
    def parse_expected(body: str) -> tuple[bool, str | None]:
        try:
            document = json.loads(body, parse_constant=pytest.fail)
        except ValueError:
            return True, None
        return (
            (False, document.get("provider"))
            if isinstance(document, dict)
            else (True, None)
        )

    bodies = generate_corrupted_texts(
        json.dumps(message_body(candle_sticks=[candle_payload(open=1.5), None])),
        '{}[]",:\\ 0e\n',
    )
    parsed_df = parse_bodies(
        create_df(spark, "collection_messages", queue(bodies)), COLLECTION_BODY_SCHEMA
    )
    for row in collect_records(parsed_df.select("body", "corrupt", "provider")):
        assert (row["corrupt"], row["provider"]) == parse_expected(row["body"]), row[
            "body"
        ]
