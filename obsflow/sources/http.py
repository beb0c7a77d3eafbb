"""The HTTP client that Spark tasks use to call the weather service."""

from __future__ import annotations

import sys
import time
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone
from http.client import HTTPException, IncompleteRead
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import urlopen

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module's code by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The endpoint for each feed, the query parameter for the API key, and the service's time zone.
ENDPOINTS = {
    "surface": "kma_sfcdd.php",
    "marine": "sea_obs.php",
    "stations": "stn_inf.php",
}
API_KEY_PARAMETER = "authKey"
SERVICE_TIMEZONE = timezone(timedelta(hours=9))

RESPONSE_DDL = "fetched_at timestamp_ntz, status int, body string, error string"
_RESPONSE_ARROW_TYPES = {
    "fetched_at": pa.timestamp("us"),
    "status": pa.int32(),
    "body": pa.string(),
    "error": pa.string(),
}
_REQUESTS_PER_BATCH = 64

Transport = Callable[[str, float], tuple[int, str]]
"""Takes a URL and a timeout in seconds. Returns the status and body, or raises if no response is received."""


def urllib_transport(url: str, timeout: float) -> tuple[int, str]:
    """Send a GET request. The timeout also acts as an overall deadline for slowly streamed responses."""
    deadline = time.monotonic() + timeout
    try:
        response = urlopen(url, timeout=timeout)
    except HTTPError as error_response:
        response = error_response
    with response:
        content = bytearray()
        while chunk := response.read1(1 << 16):
            content += chunk
            if time.monotonic() > deadline:
                raise TimeoutError(f"no complete answer within {timeout} s")
        if len(content) < int(response.headers.get("Content-Length", 0)):
            raise IncompleteRead(bytes(content))
        return response.status, content.decode(
            response.headers.get_content_charset("utf-8"), "replace"
        )


@dataclass(frozen=True)
class HttpClient:
    """Sends requests with the API key and redacts the key from response bodies and error messages."""

    base_url: str
    access_key: str = field(repr=False)
    timeout: float = 30.0
    threads: int = 4
    transport: Transport = urllib_transport

    def answer_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Send a request for each row's ``feed`` and ``query_string``, and append the ``RESPONSE_DDL`` columns."""
        with ThreadPoolExecutor(self.threads) as pool:
            for batch in batches:
                for offset in range(0, batch.num_rows, _REQUESTS_PER_BATCH):
                    chunk = batch.slice(offset, _REQUESTS_PER_BATCH)
                    responses = pool.map(
                        self.get,
                        chunk["feed"].to_pylist(),
                        chunk["query_string"].to_pylist(),
                    )
                    for (name, arrow_type), values in zip(
                        _RESPONSE_ARROW_TYPES.items(), zip(*responses)
                    ):
                        chunk = chunk.append_column(name, pa.array(values, arrow_type))
                    yield chunk

    def get(
        self, feed: str, query_string: str
    ) -> tuple[datetime, int | None, str | None, str | None]:
        """Send one request and return its fetch time, status, body and error. Failures are returned, not raised."""
        query = f"{quote(query_string, safe='=&:')}&{API_KEY_PARAMETER}={quote(self.access_key, safe='')}"
        status = body = error = None
        try:
            status, body = self.transport(
                f"{self.base_url.rstrip('/')}/{ENDPOINTS[feed]}?{query}", self.timeout
            )
        except (OSError, HTTPException, ValueError, LookupError) as exc:
            error = f"{type(exc).__name__}: {exc}"
        return (
            datetime.now(SERVICE_TIMEZONE).replace(tzinfo=None),
            status,
            self._hide_key(body),
            self._hide_key(error),
        )

    def _hide_key(self, text: str | None) -> str | None:
        if not text or not self.access_key:
            return text
        return text.replace(self.access_key, "<key>").replace(
            quote(self.access_key, safe=""), "<key>"
        )
