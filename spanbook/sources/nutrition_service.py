"""HTTP client that calls the nutrition service from executors with bounded concurrency."""

import http.client
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from spanbook.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_RESPONSE_SCHEMA = pa.schema(
    {
        "search_on": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "http_status": pa.int32(),
        "response_body": pa.string(),
        "attempts": pa.int32(),
    }
)


def http_get(url: str, timeout: float) -> tuple[int, str]:
    """GET ``url`` and return the status code and body. Raises only if no response is received."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode(errors="replace")


@dataclass(frozen=True)
class NutritionService:
    """Client for the ``GET <base_url>/<search term>`` endpoint.

    Timeouts, connection errors, 429s and server errors are retried up to ``attempts`` total
    attempts, with exponential backoff that starts at ``pause`` seconds and doubles each time.
    """

    base_url: str
    connections: int = 4
    timeout: float = 10.0
    attempts: int = 3
    pause: float = 0.5
    get: Callable[[str, float], tuple[int, str]] = http_get

    def ask(self, terms_df: DataFrame) -> DataFrame:
        """Return the final response for each distinct ``search_on``.

        The status is null if no response was received. Requests are sent every time the result is
        evaluated, so write it out before using it.
        """
        responses_df = (
            terms_df.select("search_on")
            .dropna()
            .distinct()
            .repartition(self.connections, "search_on")
            .mapInArrow(
                self._ask_all,
                from_arrow_schema(_RESPONSE_SCHEMA, prefer_timestamp_ntz=True),
            )
        )
        return responses_df.select(
            F.xxhash64("search_on", "fetched_at").alias("response_id"), "*"
        )

    def _ask_all(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            responses = [self._ask_one(term) for term in batch["search_on"].to_pylist()]
            yield pa.RecordBatch.from_pylist(responses, _RESPONSE_SCHEMA)

    def _ask_one(self, term: str) -> dict:
        url = f"{self.base_url.rstrip('/')}/{urllib.parse.quote(term, safe='')}"
        for attempt in range(1, self.attempts + 1):
            try:
                status, body = self.get(url, self.timeout)
            except (OSError, http.client.HTTPException):
                status, body = None, None
            is_retryable = status is None or status == 429 or status >= 500
            if not is_retryable or attempt == self.attempts:
                break
            time.sleep(self.pause * 2 ** (attempt - 1))
        now = datetime.now(UTC).replace(tzinfo=None)
        return dict(zip(_RESPONSE_SCHEMA.names, (term, now, status, body, attempt)))
