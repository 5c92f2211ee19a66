"""Test replacing PII with surrogates. All names, numbers and credentials here are synthetic."""

from __future__ import annotations

import ipaddress
import re
from itertools import chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_document_rows,
    documents,
    generate_text,
    run_sql,
    table,
)
from tests.support import collect_records, sample_dir
from wickwork.llm import names, queries
from wickwork.llm.entities import PREFILTER_PATTERN, find_mentions
from wickwork.llm.surrogates import SurrogateGenerator, with_surrogates

KEY = b"made up for the test"
FRAGMENTS = [
    *" \n.,-:@",
    *(
        "12 ",
        "Madeup",
        " Road",
        "rue de ",
        "weg 4",
        "Dr. ",
        "Anna ",
        "Quell",
        "Иван ",
        "password=",
        "ftp://kit:",
    ),
    *(
        "kit@example.com",
        "192.0.2.17",
        "202-555-0143",
        "BE68 5390 0754 7034",
        " BIC",
        "4111111111111111",
    ),
]


def rewritten(text: str, key: bytes = KEY) -> str:
    return SurrogateGenerator(key).rewrite(text, {})["text"]


def text_outside_spans(text: str, spans: list[tuple[int, int]]) -> list[str]:
    boundaries = [0, *chain.from_iterable(spans), len(text)]
    return [text[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])]


def extract_surrogates(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["entities"]]


@pytest.mark.parametrize(
    ("kind", "text", "form"),
    [
        (
            "email",
            "Kit.Doe7@mail.example.com",
            r"[A-Z][a-z]{2}\.[A-Z][a-z]{2}\d@[a-z]{4}\.[a-z]{7}\.com",
        ),
        ("email", "почта@пример.рф", r"[а-я]{5}@[а-я]{6}\.рф"),
        ("email", "用户@例子.中国", r"[一-鿿]{2}@[一-鿿]{2}\.中国"),
        ("phone", "+1 (202) 555-0143", r"\+1 \([2-9]\d\d\) [2-9]\d\d-\d{4}"),
        ("phone", "+44 20 7946 0958", r"\+44 \d\d \d{4} \d{4}"),
        ("ipv4", "192.0.2.17", r"[12]\d\d\.\d\.\d\.[1-9]\d"),
        ("ipv6", "2001:db8::8a2e:370", r"\d{4}:[a-f]{2}\d::\d[a-f]\d[a-f]:\d{3}"),
        ("ssn", "000-12-3456", r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}"),
        ("card", "4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
        ("card", "378282246310005", r"3\d{14}"),
        ("iban", "GB82 WEST 1234 5698 7654 32", r"GB\d\d [A-Z]{4}( \d{4}){3} \d\d"),
        ("secret", 'token = "00ff00ff00ff"', r'token = "(\d\d[a-f]{2}){3}"'),
        ("secret", "db_password: Madeup-99", r"db_password: [A-Z][a-z]{5}-\d\d"),
        ("secret", "AKIA" + "MADEUP" * 2 + "TEST", r"AKIA[A-Z]{16}"),
        (
            "secret",
            "postgres://kit:Madeup!99@dbhost/x",
            r"postgres://kit:[A-Z][a-z]{5}!\d\d@dbhost/x",
        ),
        (
            "secret",
            "PRIVATE KEY-----\nMadeUp+MadeUp/MadeUp=\n-----END",
            r"PRIVATE KEY-----\n(\w{6}[+/=]){3}\n-----END",
        ),
        ("iban", "BE68 5390 0754 7034 BIC MADEUPXX", r"BE\d\d( \d{4}){3} BIC MADEUPXX"),
        (
            "iban",
            "ES91 2100 0418 4502 0005 1332 2024 EUR",
            r"ES\d\d( \d{4}){5} 2024 EUR",
        ),
        ("address", "12 Madeup Hill Road", r"[1-9]\d [A-Z][a-z]{5} [A-Z][a-z]{3} Road"),
        ("address", "7, rue de la Fiction", r"[1-9], rue de la [A-Z][a-z]{6}"),
        ("address", "Calle Inventada 104", r"Calle [A-Z][a-z]{8} [1-9]\d\d"),
        ("address", "Beispielstraße 3b", r"[A-Z][a-z]{7}straße [1-9][a-z]"),
    ],
)
def test_surrogate_preserves_format_and_entity_type(kind, text, form):
    surrogate = rewritten(f"see {text} now").removeprefix("see ").removesuffix(" now")
    assert pc.match_substring_regex(pa.array([text]), PREFILTER_PATTERN)[0].as_py()
    assert re.fullmatch(form, surrogate) and surrogate not in (
        text,
        rewritten(text, b"another key"),
    )
    (before,), (after,) = find_mentions(text), find_mentions(surrogate)
    assert before.kind == after.kind == kind and before.shape == after.shape


def test_ordinary_numbers_and_words_are_not_detected_as_pii():
    text = "Version 2.0, 1.2.3.4.5, at 12:30:45 on 2024-01-15 (1700000000000 ms), 3.1415926535897932"
    assert (
        find_mentions(
            text + ". The secret: patience of std::vector, Public License, a@b"
        )
        == []
    )
    assert (
        find_mentions(
            "Wall Street rose 3 points; 2 lanes of the road at http://host:8080/a, AB12 CDEF GHIJ"
        )
        == []
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map("".join)
)
def test_rewrite_preserves_text_outside_mentions(text):
    mentions = find_mentions(text)
    result = SurrogateGenerator(KEY).rewrite(text, {})
    spans = [(span["start"], span["end"]) for span in result["entities"]]
    assert all(
        previous.end <= current.start for previous, current in pairwise(mentions)
    )
    assert text_outside_spans(result["text"] or text, spans) == text_outside_spans(
        text, [mention[:2] for mention in mentions]
    )
    assert (
        not mentions
        or pc.match_substring_regex(pa.array([text]), PREFILTER_PATTERN)[0].as_py()
    )


def test_name_surrogates_preserve_gender_script_and_coreference():
    words = re.findall(
        r"\w+", rewritten("Anna Quell; Ms. Quell; Anna, QUELL; Peter Quell")
    )
    (
        first,
        last,
        _,
        titled_last,
        standalone_first,
        uppercase_last,
        other_first,
        other_last,
    ) = words
    assert (
        first in names.GIVEN_NAMES["LATIN", names.FEMALE]
        and other_first in names.GIVEN_NAMES["LATIN", names.MALE]
    )
    assert (titled_last, standalone_first, uppercase_last, other_last) == (
        last,
        first,
        last.upper(),
        last,
    )
    assert not {first, last, other_first} & {"Anna", "Quell", "Peter"}

    male_first, male_last, female_first, female_last = re.findall(
        r"[А-Я][а-я]+", rewritten("Иван Примеров и Ольга Примерова")
    )
    assert (
        male_first in names.GIVEN_NAMES["CYRILLIC", names.MALE]
        and female_first in names.GIVEN_NAMES["CYRILLIC", names.FEMALE]
    )
    assert (
        male_last.endswith("ов")
        and female_last == male_last + "а"
        and male_last != "Примеров"
    )
    assert re.fullmatch(
        r"Frau Dr\. [A-Z][a-z]+a [A-Z][a-z]+", rewritten("Frau Dr. Wiebke Quell")
    )


def test_surrogates_are_consistent_across_documents_and_edge_cases_are_unchanged(spark):
    long_text = f"{generate_text(0, 200_000)} 😀 202.555.0143, kit@example.com"
    texts = ["call +1 (202) 555-0143 or KIT@EXAMPLE.COM", long_text, *EDGE_CASE_TEXTS]
    rows = make_document_rows(texts)
    rows += [rows[0], rows[0] | {"doc_id": None}]
    docs_df = table(spark, "documents", rows).withColumns(
        {"row": F.lit(1), "result": F.lit(2), "entities": F.lit(3)}
    )
    pseudonymized_df = with_surrogates(docs_df, KEY)
    actual = collect_records(pseudonymized_df.orderBy("doc_id"))
    assert (
        pseudonymized_df.columns == docs_df.columns
        and actual[0]["text"] == actual[1]["text"] == actual[2]["text"] != texts[0]
    )
    (phone, email), (same_phone, same_email) = extract_surrogates(
        actual[0]
    ), extract_surrogates(actual[3])
    assert (
        re.sub(r"\D", "", phone) == re.sub(r"\D", "", same_phone)
        and email == same_email.upper()
    )
    assert [(row["text"], row["entities"], row["result"]) for row in actual[4:]] == [
        (text, [], 2) for text in EDGE_CASE_TEXTS
    ]


def test_resolves_collisions_in_small_value_space(spark):
    originals = [f"{i // 100:02d}@{i % 100:02d}.org" for i in range(1500)]
    assert len({rewritten(text) for text in originals}) < len(originals)
    surrogates = [
        row["text"]
        for row in collect_records(
            with_surrogates(documents(spark, originals * 2), KEY).orderBy("doc_id")
        )
    ]
    assert (
        surrogates[:1500] == surrogates[1500:]
        and len(set(surrogates)) == 1500
        and not set(surrogates) & set(originals)
    )
    assert all(re.fullmatch(r"\d\d@\d\d\.org", text) for text in surrogates)


def test_surrogate_query_replaces_all_pii_and_preserves_other_text(spark):
    data_dir = sample_dir("sf0.01")
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b(?:\d+\.){3}\d+|\b\d{16}\b|\b[0-9a-fA-F]{40}\b"
    )
    original_texts = {
        doc["doc_id"]: doc["text"]
        for doc in run_sql("SELECT * FROM documents", data_dir)
    }
    actual = collect_records(queries.surrogate_texts(spark, data_dir))
    assert (
        len(actual) == len(original_texts)
        and sum(row["n_entities"] for row in actual) > 30
    )
    for row in actual:
        text = original_texts[row["doc_id"]]
        assert not any(value in row["text"] for value in pii_pattern.findall(text))
        assert pii_pattern.sub("", row["text"]) == pii_pattern.sub("", text)
        ip_addresses = (
            surrogate
            for surrogate, span in zip(extract_surrogates(row), row["entities"])
            if span["kind"] == "ipv4"
        )
        assert all(map(ipaddress.ip_address, ip_addresses))
