"""Rate-limited HTTP client for the surf provider. Requests are sent from the executors."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, date, datetime
from urllib.parse import quote_plus, urlencode

import pyarrow as pa
from pyspark.sql import DataFrame

from swellframe.sources.feeds import get_feed
from swellframe.sources.inputs import SCHEMAS

Response = tuple[int, str | None, str]
Transport = Callable[[str, float], Response]

_PAYLOAD_SCHEMA = pa.schema(
    {
        "fetch_id": pa.int64(),
        "spot_id": pa.int64(),
        "feed": pa.string(),
        "start_date": pa.date32(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "status_code": pa.int32(),
        "content_type": pa.string(),
        "duration_ms": pa.int64(),
        "body": pa.string(),
        "error_text": pa.string(),
    }
)


def http_get(url: str, timeout_seconds: float) -> Response:
    """Send a GET and return its status, content type and body. Error statuses do not raise."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_seconds)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        body = response.read().decode("utf-8", errors="replace")
        return response.status, response.headers.get("Content-Type"), body


@dataclass(frozen=True)
class Provider:
    """Provider API client with connection and rate limit settings.

    At most ``connections`` requests run concurrently, regardless of cluster size, and each is
    followed by a delay of ``pause_seconds``.
    """

    base_url: str
    access_token: str | None = field(default=None, repr=False)
    connections: int = 2
    pause_seconds: float = 2.0
    timeout_seconds: float = 30.0
    transport: Transport = http_get

    def fetch(self, requests_df: DataFrame) -> DataFrame:
        """Fetch one raw response per row of ``fetch_id``, ``spot_id``, ``feed`` and ``start_date``.

        Every action on the result resends the requests, so materialize it before use.
        """
        params_df = requests_df.select("fetch_id", "spot_id", "feed", "start_date")
        return params_df.repartition(self.connections, "fetch_id").mapInArrow(
            self._fetch_all, SCHEMAS["feed_payloads"]
        )

    def url(self, spot_id: int, feed_name: str, start_date: date) -> str:
        """Build the request URL for a spot, feed and fetch window."""
        feed = get_feed(feed_name)
        query = {
            "spotId": spot_id,
            "start": start_date.isoformat(),
            "days": feed.window_days,
            "intervalHours": 1,
            **feed.request,
        }
        if self.access_token:
            query["accesstoken"] = self.access_token
        return f"{self.base_url.rstrip('/')}/{feed.name}?{urlencode(query)}"

    def _fetch_all(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for request in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [request | self._fetch_one(request)], _PAYLOAD_SCHEMA
                )
                time.sleep(self.pause_seconds)

    def _fetch_one(self, request: dict) -> dict:
        url = self.url(request["spot_id"], request["feed"], request["start_date"])
        start_time = time.monotonic()
        try:
            status_code, content_type, body = self.transport(url, self.timeout_seconds)
            result = {
                "status_code": status_code,
                "content_type": content_type,
                "body": body,
            }
        except (OSError, http.client.HTTPException) as error:
            result = {
                "error_text": self._without_token(f"{type(error).__name__}: {error}")
            }
        elapsed_ms = round((time.monotonic() - start_time) * 1000)
        return result | {"fetched_at": datetime.now(UTC), "duration_ms": elapsed_ms}

    def _without_token(self, message: str) -> str:
        if not self.access_token:
            return message
        return message.replace(quote_plus(self.access_token), "***")
