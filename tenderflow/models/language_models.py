"""A chat model client that classifies descriptions by sector. Runs on the executors."""

import json
import os
import re
import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark import cloudpickle

# Pickle these classes by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The business sectors that a model is allowed to return.
SECTORS = tuple(
    """assurance batiment dechets denrees energie espaces_verts formation fournitures informatique
    ingenierie proprete restauration sante securite transport voirie""".split()
)

SYSTEM_PROMPT = (
    "The user sends the description of a French public contract. Reply with only a JSON object "
    'whose member "sector" is one of {sectors}, or null if none fits.'
)

# Retryable HTTP status codes.
TRANSIENT_STATUSES = (408, 429, 500, 502, 503, 504)

_CODE_FENCE = re.compile(r"\s*```(?:json)?(.*)```\s*", re.DOTALL | re.IGNORECASE)

# Takes a chat-completions request body and returns the response body, or raises TimeoutError.
Transport = Callable[[bytes], bytes]


class ModelResponseError(Exception):
    """The model's response is missing or invalid, as opposed to a valid "no sector" result."""


@dataclass(frozen=True)
class ChatModel:
    """A chat model client. Responses are cached by `name`; change it to invalidate the cache."""

    name: str
    transport: Transport
    sectors: Sequence[str] = SECTORS

    def classify(self, text: str) -> str | None:
        """Return the text's sector, or None if none applies. Raise ModelResponseError otherwise."""
        messages = [
            {
                "role": "system",
                "content": SYSTEM_PROMPT.format(sectors=", ".join(self.sectors)),
            },
            {"role": "user", "content": text},
        ]
        request = json.dumps(
            {"model": self.name, "temperature": 0, "messages": messages}
        )
        try:
            response = self.transport(request.encode())
        except TimeoutError as error:
            raise ModelResponseError("timeout") from error
        return self._sector_in(response)

    def _sector_in(self, response: bytes) -> str | None:
        try:
            content = json.loads(response)["choices"][0]["message"]["content"]
            fence_match = _CODE_FENCE.fullmatch(content)
            sector = json.loads(fence_match[1] if fence_match else content)["sector"]
        except (ValueError, LookupError, TypeError) as error:
            raise ModelResponseError("unreadable") from error
        if sector is not None and sector not in self.sectors:
            raise ModelResponseError("unknown_sector")
        return sector


@dataclass(frozen=True)
class HttpTransport:
    """A chat-completions HTTP client. Transient errors are retried; persistent ones fail the job.

    The API key, if one is needed, is read on the executors from the environment variable named by
    `key_variable`, so that it never appears in a query plan or a log.
    """

    url: str
    key_variable: str | None = None
    attempts: int = 5
    backoff_seconds: float = 1
    timeout_seconds: float = 120

    def __call__(self, body: bytes) -> bytes:
        headers = {"Content-Type": "application/json"}
        last_error = None
        if self.key_variable:
            headers["Authorization"] = f"Bearer {os.environ[self.key_variable]}"
        request = urllib.request.Request(self.url, body, headers)
        for attempt in range(self.attempts):
            time.sleep(self.backoff_seconds * (2**attempt - 1))
            try:
                with urllib.request.urlopen(
                    request, timeout=self.timeout_seconds
                ) as response:
                    return response.read()
            except urllib.error.HTTPError as error:
                if error.code not in TRANSIENT_STATUSES:
                    raise
                last_error = error
            except OSError as error:
                last_error = error
        error_type = (
            TimeoutError if isinstance(last_error, TimeoutError) else ConnectionError
        )
        raise error_type(
            f"{self.url} gave no answer in {self.attempts} attempts"
        ) from last_error


@dataclass(frozen=True)
class ScriptedTransport:
    """Offline stub that returns the first matching keyword's reply. None or no match times out."""

    script: Sequence[tuple[str, str | None]]

    def __call__(self, body: bytes) -> bytes:
        prompt = json.loads(body)["messages"][-1]["content"].lower()
        reply = next(
            (reply for keyword, reply in self.script if keyword in prompt), None
        )
        if reply is None:
            raise TimeoutError
        return json.dumps({"choices": [{"message": {"content": reply}}]}).encode()
