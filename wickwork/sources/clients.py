"""Clients for the two remote services: language models and the notification webhook.

A client is any picklable callable that takes one row as a dict, returns text, and raises on failure.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from urllib.parse import quote
from urllib.request import Request, urlopen

from pyspark.sql import SparkSession

Client = Callable[[dict], str]
Post = Callable[[str, str, Mapping[str, str], float], str]


class ServiceCallError(Exception):
    """Raised when a service call yields no usable response. The message is recorded as the call's error."""


@dataclass(frozen=True)
class DigestClient:
    """Stub model client for dry runs that returns the prompt's SHA-256 digest, so results can be verified.

    If ``sign_model`` is set, the model name and a newline are prepended to the prompt before hashing.
    """

    sign_model: bool = False
    longest_prompt: int | None = None

    def __call__(self, request: dict) -> str:
        prompt = request["messages"][-1]["content"]
        if self.longest_prompt is not None and len(prompt) > self.longest_prompt:
            raise ServiceCallError("too_long")
        text = f"{request['model_name']}\n{prompt}" if self.sign_model else prompt
        return hashlib.sha256(text.encode()).hexdigest()


@dataclass(frozen=True)
class FlakyReceiver:
    """Stub webhook for dry runs that fails if the correlation id's SHA-256 starts with a hex digit in ``failing``."""

    failing: str = ""

    def __call__(self, entry: dict) -> str:
        if (
            hashlib.sha256(entry["correlation_id"].encode()).hexdigest()[0]
            in self.failing
        ):
            raise ServiceCallError("unavailable")
        return "accepted"


def get_service_settings(
    spark: SparkSession, name: str
) -> tuple[str | None, str | None]:
    """Read ``spark.wickwork.<name>.url`` and ``spark.wickwork.<name>.token`` from the session config."""
    return spark.conf.get(f"spark.wickwork.{name}.url", None), spark.conf.get(
        f"spark.wickwork.{name}.token", None
    )


def post_json(url: str, body: str, headers: Mapping[str, str], timeout: float) -> str:
    """POST a JSON document and return the response body. Raises on an HTTP error status."""
    request = Request(
        url, body.encode(), {"Content-Type": "application/json", **headers}
    )
    with urlopen(request, timeout=timeout) as response:
        return response.read().decode()


def _build_auth_headers(token: str | None) -> dict[str, str]:
    return {"Authorization": f"Bearer {token}"} if token else {}


def _drop_none_values(**members: object) -> dict:
    return {key: value for key, value in members.items() if value is not None}


@dataclass(frozen=True)
class HostedModelClient:
    """Calls a hosted model's chat-completions or converse endpoint, depending on the request's ``api_style``."""

    url: str | None
    token: str | None = field(default=None, repr=False)
    timeout: float = 30
    post: Post = post_json

    def __call__(self, request: dict) -> str:
        if not self.url:
            raise ServiceCallError("no_endpoint")
        return (
            self._chat(request)
            if request["api_style"] == "chat"
            else self._converse(request)
        )

    def _chat(self, request: dict) -> str:
        params = {
            key: request[key] for key in ("messages", "temperature", "max_tokens")
        }
        response = self._send(
            "chat/completions", _drop_none_values(model=request["model_name"], **params)
        )
        return response["choices"][0]["message"]["content"]

    def _converse(self, request: dict) -> str:
        body = _drop_none_values(
            messages=[
                {"role": message["role"], "content": [{"text": message["content"]}]}
                for message in request["messages"]
            ],
            system=request["system_field"] and [{"text": request["system_field"]}],
            inferenceConfig=_drop_none_values(
                temperature=request["temperature"], maxTokens=request["max_tokens"]
            ),
        )
        response = self._send(
            f"model/{quote(request['model_name'], safe='')}/converse", body
        )
        return response["output"]["message"]["content"][0]["text"]

    def _send(self, path: str, body: dict) -> dict:
        url = f"{self.url.rstrip('/')}/{path}"
        return json.loads(
            self.post(
                url, json.dumps(body), _build_auth_headers(self.token), self.timeout
            )
        )


@dataclass(frozen=True)
class WebhookClient:
    """Posts an outbox entry's payload with an idempotency key, so the receiver can deduplicate deliveries."""

    url: str | None
    token: str | None = field(default=None, repr=False)
    timeout: float = 5
    post: Post = post_json

    def __call__(self, entry: dict) -> str:
        if not self.url:
            raise ServiceCallError("no_endpoint")
        headers = {
            "X-Correlation-Id": quote(entry["correlation_id"]),
            "Idempotency-Key": f"{entry['kind']}-{entry['message_id']}",
            **_build_auth_headers(self.token),
        }
        return self.post(self.url, entry["payload"], headers, self.timeout)
