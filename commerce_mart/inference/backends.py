"""The model backend protocol and an implementation for HTTP chat endpoints."""

import json
import time
import urllib.error
import urllib.request
from collections.abc import Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Protocol


class Backend(Protocol):
    """Returns the model's reply text, or raises. Must be picklable and thread-safe."""

    def __call__(self, prompt: str, *, max_tokens: int, temperature: float) -> str: ...


@dataclass(frozen=True)
class HttpBackend:
    """Posts a single-turn chat request and reads the reply at content[0].text.

    `extra_fields`, such as the model name, are added to every request. Rate limit errors, server
    errors and timeouts are retried with exponential backoff.
    """

    url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    extra_fields: Mapping[str, object] = field(default_factory=dict)
    timeout_seconds: float = 60.0
    retries: int = 3
    first_pause_seconds: float = 1.0

    def __call__(self, prompt: str, *, max_tokens: int, temperature: float) -> str:
        body = {
            **self.extra_fields,
            "max_tokens": max_tokens,
            "temperature": temperature,
            "messages": [{"role": "user", "content": prompt}],
        }
        headers = {"Content-Type": "application/json", **self.headers}
        request = urllib.request.Request(self.url, json.dumps(body).encode(), headers)
        for attempt in range(self.retries):
            try:
                return self._send(request)
            except OSError as exc:
                if not _is_retryable(exc):
                    raise
                time.sleep(self.first_pause_seconds * 2**attempt)
        return self._send(request)

    def _send(self, request: urllib.request.Request) -> str:
        with urllib.request.urlopen(request, timeout=self.timeout_seconds) as response:
            return json.load(response)["content"][0]["text"]


def _is_retryable(exc: OSError) -> bool:
    if isinstance(exc, urllib.error.HTTPError):
        return exc.code == HTTPStatus.TOO_MANY_REQUESTS or exc.code >= 500
    return True
