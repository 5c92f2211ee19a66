"""Small edge-case tables. All rows, including the corrupted texts and chat prompts, are synthetic test data."""

from __future__ import annotations

import json
import random
from datetime import timedelta
from math import inf, nan

from tests.support import at
from wickwork.schemas import ORDER_FEATURES

PRODUCTS = [
    ("VELMORAX", "AAA-USD"),
    ("VELMORAX", "aaa-usd"),
    ("OTHER", "AAA-USD"),
    ("OTHER", "B/£ 50%~*=+"),
    (" ", "007"),
    ("OTHER", "__HIVE_DEFAULT_PARTITION__"),
    ("OTHER", "長" * 120),
]
NUMBER_TEXTS = [
    "1.5",
    " 2 ",
    "-3e2",
    "+.5",
    "7.",
    "",
    "None",
    "n/a",
    "nan",
    "inf",
    "1,204.50",
    "1d",
    "0x10",
    "1e999",
]
TIME_TEXTS = [
    "2025-03-01T10:00:00Z",
    "2025-03-02T01:59:59.999999999+02:00",
    "2025-03-02T00:00:00.5-03:30",
    "2025-03-20T00:00:00Z",
    "2025-02-30T00:00:00Z",
    "2025-03-01",
    "pending",
    None,
]
BROKEN_BODIES = [
    None,
    "",
    "  ",
    "\n",
    "{}",
    " {\n} ",
    "[]",
    "17",
    '"text"',
    "null",
    '{"provider": "X"',
    '{"a": 1} x',
    "{'a': 1}",
]


def product_fields(number: int) -> dict:
    return dict(zip(("provider", "product_id"), PRODUCTS[number % len(PRODUCTS)]))


def queue(bodies: list) -> list[dict]:
    """Build message rows ingested one hour apart, serializing dict bodies as JSON."""
    texts = [json.dumps(body) if isinstance(body, dict) else body for body in bodies]
    return [
        {"message_id": index, "ingest_ts": at(hours=index), "body": text}
        for index, text in enumerate(texts)
    ]


def candle_payload(**overrides) -> dict:
    return {
        "start": "1740787200",
        "open": "1",
        "high": "2",
        "low": "0.5",
        "close": "1.5",
        "volume": "9",
    } | overrides


def order_payload(**overrides) -> dict:
    return (
        {name: str(index + 1) for index, name in enumerate(ORDER_FEATURES)}
        | {"side": "BUY"}
        | overrides
    )


def message_body(number: int = 0, **members) -> dict:
    return product_fields(number) | {"correlation_id": f"c{number}"} | members


def _generate_candles(rng: random.Random) -> list[dict]:
    def random_value() -> float | None:
        return (
            rng.choice([None, nan, inf, -inf])
            if rng.random() < 0.08
            else rng.randint(1, 12) / 2
        )

    start_times = [
        at(hours=hour) for hour in (*range(-3, 52), 100, 124, 148, 149, 200, 400, 900)
    ]
    start_times += [at(hours=24, microseconds=-1), at(hours=10, microseconds=1)]
    return [
        {
            "candle_id": index,
            **product_fields(rng.choice([0, 0, 0, 0, 1, 1, 2, 3, 4, 5, 6])),
            "start": rng.choice(start_times),
            **{
                name: random_value()
                for name in ("open", "high", "low", "close", "volume")
            },
            "ingest_ts": at(days=rng.choice([3, 3, 33, 40, 41])),
        }
        for index in range(500)
    ]


def _generate_trades(rng: random.Random) -> list[dict]:
    def make_trade(index: int) -> dict:
        traded_at = at(
            minutes=rng.choice([0, 4, 5]) + 60 * rng.randrange(30),
            microseconds=rng.choice([0, 0, -1]),
        )
        delay = timedelta(seconds=rng.choice([0, 1, 30, 600, 600.000001, -1, 90_000]))
        amounts = {
            name: rng.choice([*range(1, 30), 0, -1, None, nan, inf])
            for name in ("price", "size")
        }
        return {
            "trade_id": 200 - index,
            **product_fields(index % 3),
            "traded_at": traded_at,
            **amounts,
            "ingest_ts": traded_at + delay,
        }

    return [make_trade(index) for index in range(600)]


def _generate_reports(rng: random.Random) -> list[dict]:
    numeric_strings = [
        *NUMBER_TEXTS,
        None,
        "0.1234567890123456785",
        "99999999999999999999.5",
        "1e20",
    ]
    order_configs = [
        None,
        {"market_market_ioc": None},
        {"market_market_ioc": {"quote_size": "1.5", "base_size": "x"}},
    ]
    return [
        {
            "record_id": index,
            "order_id": f"o{rng.randrange(25)}",
            **message_body(index % 4),
            "side": rng.choice(["BUY", "SELL", "buy", "SELL ", None]),
            "status": rng.choice(["OPEN", "FILLED", None]),
            "created_time": rng.choice(TIME_TEXTS),
            **{name: rng.choice(numeric_strings) for name in ORDER_FEATURES},
            "order_configuration": rng.choice(order_configs),
            "ingest_ts": at(days=rng.choice([0, 0, 20, 31, 200])),
        }
        for index in range(120)
    ]


def _collection_bodies() -> list:
    candles = [
        *(
            candle_payload(start=1740787200 + 60 * index, close=text)
            for index, text in enumerate(NUMBER_TEXTS)
        ),
        *(
            candle_payload(start=start)
            for start in (
                "",
                None,
                "1740787200000",
                "2025-03-01",
                -5,
                1.5,
                17.0,
                " 1",
                "0",
            )
        ),
        candle_payload(open=None),
        candle_payload(open=9, close=10.25, high=None, volume=[1]),
        {"open": "1"},
        *(None, "gap", json.dumps(candle_payload()), 3, []),
    ]
    orders = [
        *(order_payload(filled_size=text, side="SELL") for text in NUMBER_TEXTS),
        *(order_payload(order_id="o", last_fill_time=text) for text in TIME_TEXTS),
        order_payload(
            side=None,
            fee=None,
            total_fees=1.25e-7,
            order_configuration={"market_market_ioc": {"base_size": 2}},
        ),
        order_payload(order_configuration="none"),
        {"side": "BUY"},
        None,
    ]
    return [
        *BROKEN_BODIES,
        *(
            message_body(
                n,
                data_collection_type="historical",
                candle_sticks=candles,
                exit_positions=orders,
            )
            for n in range(8)
        ),
        *(
            message_body(n, entry_positions=orders[n:], exit_positions=orders[:n])
            for n in range(14)
        ),
        *(
            message_body(data_collection_type=kind)
            for kind in ("POSITION", "position", "", None, 3, "historical")
        ),
        message_body(entry_positions="[1]", exit_positions=orders),
        message_body(provider=""),
        message_body(product_id=None),
        message_body(provider=5, product_id=True, entry_positions=orders),
        json.dumps(message_body(entry_positions=orders), indent=1, ensure_ascii=False),
    ]


def _prompt_bodies() -> list:
    requests = [message_body(index, prompt="trend_analysis") for index in range(40)]
    overrides = [
        {"provider": None},
        {"provider": ""},
        {"product_id": "?"},
        {"product_id": ""},
        {"correlation_id": None},
    ]
    return [
        *requests,
        *(
            requests[0] | override
            for override in [*overrides, {"prompt": None}, {"prompt": "x"}]
        ),
        *BROKEN_BODIES,
    ]


def _task_bodies() -> list:
    def make_conversion_task(
        source: str | None, target: str | None = "out", **extra_fields
    ) -> dict:
        return message_body(
            operation="run", S3_CSV_KEY=source, S3_LIBSVM_KEY=target, **extra_fields
        )

    orders_key = "VELMORAX/AAA-USD/orders/a"
    return [
        *BROKEN_BODIES,
        *(
            message_body(n, operation="run", MODULE=module)
            for n in range(8)
            for module in ("train.py", "predict.py")
        ),
        *(
            message_body(operation="run", MODULE=module, product_id="?")
            for module in ("train.py", "predict.py", "Train.py")
        ),
        *({"operation": operation} for operation in ("stop", "run", "RUN", None)),
        *(
            make_conversion_task(orders_key, DATA_TYPE=kind)
            for kind in ("candle", "", "ORDER", None)
        ),
        *(
            make_conversion_task(source, "other")
            for source in (None, "", "nowhere", "VELMORAX/AAA-USD/orders/blank")
        ),
        make_conversion_task(orders_key, ""),
        make_conversion_task(
            "/".join((*PRODUCTS[3], "historical", "a")),
            "third",
            DATA_TYPE="candle",
            MODULE="",
        ),
    ]


def dataset_lines(files: dict[tuple[int, str, str], list[str]]) -> list[dict]:
    """Build one row per line, ingested six hours apart, from files keyed by (product index, folder, file name)."""
    rows = [
        {
            **product_fields(product_index),
            "folder": folder,
            "file_name": name,
            "line_no": line_no,
            "line": line,
        }
        for (product_index, folder, name), lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [
        row | {"line_id": index, "ingest_ts": at(hours=6 * index)}
        for index, row in enumerate(rows)
    ]


def _dataset_files() -> dict:
    def make_csv_lines(
        num_features: int, first_label: str, second_label: str
    ) -> list[str]:
        prefix = "1," * (num_features - 1)
        suffixes = [
            *(f"{text},{first_label}" for text in NUMBER_TEXTS),
            f'"1,5",{second_label}',
            f'"","{second_label}"',
            f"2,{second_label} ",
            f"2,{second_label},x",
            "2,",
        ]
        return [
            f"{prefix}3,{second_label}",
            *(prefix + suffix for suffix in suffixes),
            "",
            " ",
            "a,b",
            prefix * 4000,
        ]

    libsvm_lines = [
        *(f"1 2:{text}" for text in NUMBER_TEXTS),
        *(
            f"{label} 1:1 8:2"
            for label in ("0", "1.0", "+1", "-0", "1e0", "2", "-1", "BUY", "1d", "01")
        ),
        *(
            f"0 {pairs}"
            for pairs in (
                "2:1 1:1",
                "1:1 1:2",
                "0:1",
                "9:1",
                "11:1",
                "x:1",
                "3",
                "0",
                "03:4",
                "1:2:3",
                "7:",
            )
        ),
        *("", " \t", "# note", "1", "\t0\t 1:1  3:4 # 9:9", "1 1:1#"),
    ]
    lines_by_folder = {
        "historical": make_csv_lines(6, "down", "up"),
        "orders": make_csv_lines(8, "BUY", "SELL"),
    }
    lines_by_folder |= dict.fromkeys(("train", "validation", "predict"), libsvm_lines)
    files = {
        (n, folder, name): lines
        for n in (0, 3, 6)
        for folder, lines in lines_by_folder.items()
        for name in ("a", "B")
    }
    extra_files = {
        (0, "orders", "blank"): ["", ""],
        (1, "train", "a"): ["", "# only"],
        (4, "predict", "é"): ["1 1:1", "\r"],
    }
    return (
        files
        | extra_files
        | {
            (2, "train", "a"): ["1 1:1"],
            (2, "validation", "a"): ["0"],
            (5, "train", "a"): ["0", "1"],
        }
    )


def _scores(rng: random.Random) -> list[dict]:
    return [
        {
            "score_id": index,
            **product_fields(rng.choice([0, 0, 0, 1, 2])),
            "model_version": rng.choice([1, 1, 1, 2]),
            "split": rng.choice(["train", "validation", "validation", "Validation"]),
            "label": rng.choice([0, 0, 1, 1, 2, None]),
            "score": rng.choice(
                [0.0, -0.0, 0.5, 1.0, 7.0, None, nan, inf, rng.random(), rng.random()]
            ),
            "scored_at": at(days=2, microseconds=rng.choice([-1, 0])),
        }
        for index in range(300)
    ]


def _logs_and_requests() -> tuple[list[dict], list[dict]]:
    vectors = [
        [1, 2, 3],
        [2, 4, 6],
        [1, 2, 3],
        [-1, 0, 0],
        [3, 2, 1],
        [1, 1],
        [0, 0, 0],
        [1, nan, 1],
        [1, None, 1],
        [inf, 1, 1],
        [],
        None,
    ]
    texts = [
        "Feed down",
        "feed, DOWN!",
        "feed feed up",
        "Ünï 42 ünï",
        "order_filled",
        "",
        None,
        "?!",
        "the " * 3000 + "end",
    ]
    logs = [
        {
            "log_seq": 100 - n,
            "log_id": f"{'aBé'[n % 3]}{n}",
            "content": texts[n % 9],
            "embedding": vectors[n % 12],
        }
        for n in range(30)
    ]
    top_k_values = [1, 2, 5, None, 0, -1, 2000]
    search_requests = [
        {
            "kind": "search",
            "query_text": [*texts, "unknown"][n % 10],
            "top_k": top_k_values[n % 7],
            "embedding": vectors[n % 12],
        }
        for n in range(60)
    ]
    get_requests = [
        {"kind": "get", "log_id": log_id}
        for log_id in ("a0", "a0", "A0", " a0", "a6", None)
    ]
    return logs, [
        row | {"request_id": index}
        for index, row in enumerate(
            [*search_requests, *get_requests, {"kind": "other"}]
        )
    ]


def _configs_and_calls(rng: random.Random) -> tuple[list[dict], list[dict]]:
    def random_settings() -> dict:
        return {
            "temperature": rng.choice([None, None, 0.0, 0.7]),
            "max_tokens": rng.choice([None, None, 0, 50]),
            "system_prompt": rng.choice(
                [None, None, "", "Be brief.", "You are a helpful AI assistant."]
            ),
        }

    api_styles = ["chat", "converse", "chat", "converse", "converse", "legacy"]
    configs = [
        {
            "client_name": f"c{n}",
            "api_style": style,
            "model_name": "m",
            **random_settings(),
        }
        for n, style in enumerate(api_styles)
    ]
    client_names = [*(config["client_name"] for config in configs), "C0", None]
    prompts = ["hi", "hi", 'say "ü"\n', "", None, "🙂" * 4000, "x" * 4001]
    return configs, [
        {
            "call_id": n,
            "client_name": rng.choice(client_names),
            "prompt": rng.choice(prompts),
            **random_settings(),
        }
        for n in range(300)
    ]


def _file_versions() -> list[dict]:
    contents = [
        "",
        "\n",
        "\r\n\r",
        "a",
        "a\n",
        "a\r\nb\rc\n\nc",
        '\ufeff"x\x0c\u2028y\x85\n',
    ]
    valid_paths = [
        f"P/{'deep/' * 1100 * (n == 3)}A%2F+b/train/{n}.txt"
        for n in range(len(contents))
    ]
    invalid_paths = [
        "",
        "stray",
        "P/A/file",
        "/P/A/train/f",
        "P//train/f",
        "P/A/train/",
    ]
    files = [
        *zip(valid_paths, contents),
        *zip(invalid_paths, contents),
        *(("P/A/B/orders/f", text) for text in "xyz"),
    ]
    timestamps = [at(), *[at(hours=1)] * (len(files) - 2), at()]
    return [
        {"file_id": n, "path": path, "content": content, "modified_ts": modified_ts}
        for n, ((path, content), modified_ts) in enumerate(zip(files, timestamps))
    ]


def tables() -> dict[str, list[dict]]:
    """Build all input tables, adding exact duplicate rows to the tables that allow them."""
    rng = random.Random(7)
    logs, requests = _logs_and_requests()
    configs, calls = _configs_and_calls(rng)
    tables_allowing_duplicates = {
        "candles": _generate_candles(rng),
        "trades": _generate_trades(rng),
        "exchange_orders": _generate_reports(rng),
        "collection_messages": queue(_collection_bodies()),
        "prompt_messages": queue(_prompt_bodies()),
        "task_messages": queue(_task_bodies()),
        "chat_calls": calls,
    }
    return {
        name: rows + rows[::3] for name, rows in tables_allowing_duplicates.items()
    } | {
        "dataset_lines": dataset_lines(_dataset_files()),
        "dataset_files": _file_versions(),
        "model_scores": _scores(rng),
        "log_entries": logs,
        "log_requests": requests,
        "llm_configs": configs,
    }
