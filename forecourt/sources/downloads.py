"""Download the URLs in a DataFrame in parallel on the executors."""

import http.client
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    localtimestamp,
    max_by,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from forecourt.schemas import BOOLEAN, BINARY, INT, STRING, TIMESTAMP_NTZ, struct_of
from forecourt.session import materialize
from forecourt.sources.archives import OK, FirstMemberReader
from forecourt.storage.files import Folder
from forecourt.storage.parquet import empty_table, isolated_writer

TIMEOUT_SECONDS = 10

RESPONSES_PER_BATCH = 1_000
BYTES_PER_BATCH = 4 * 1024 * 1024

_RESPONSE_SCHEMA = struct_of(
    url=STRING, http_status=INT, body=BINARY, content_type=STRING
)
_LANDING_SCHEMA = StructType(
    [*_RESPONSE_SCHEMA, *struct_of(fetched_at=TIMESTAMP_NTZ, succeeded=BOOLEAN)]
)


class Response(NamedTuple):
    status: int | None
    body: bytes | None = None
    content_type: str | None = None


# Takes a URL and returns the fields of a `Response`; raises if no response is received.
Fetch = Callable[[str], tuple]

# Predicate that decides whether a response counts as a successful download.
Accept = Callable[[Response], bool]


def is_document(response: Response) -> bool:
    """Check for status 200 and a body. No-content responses and unresolved redirects count as failures."""
    return response.status == http.HTTPStatus.OK and response.body is not None


def is_archive(response: Response) -> bool:
    """Check for a non-error status and a ZIP body with an intact first member."""
    return response.status < 400 and FirstMemberReader(response.body).outcome == OK


def http_get(url: str) -> Response:
    """Fetch a URL (the default `Fetch`). Also supports `file:` URLs, so a directory can serve as a mirror."""
    request = urllib.request.Request(url, headers={"User-Agent": "forecourt"})
    try:
        with urllib.request.urlopen(request, timeout=TIMEOUT_SECONDS) as response:
            body = response.read()
            if request.type != "file":
                return Response(response.status, body, response.headers["Content-Type"])
            # Local files have no charset header, so detect UTF-8 from the content.
            is_utf8 = body.decode(errors="ignore").encode() == body
            return Response(200, body, "text/plain; charset=UTF-8" if is_utf8 else None)
    except urllib.error.HTTPError as error:
        return Response(error.code)
    except urllib.error.URLError as error:
        if isinstance(error.reason, FileNotFoundError):
            return Response(404)
        raise


@dataclass(frozen=True)
class Downloader:
    """Downloads URLs with retries. `connections` caps concurrent requests regardless of cluster size."""

    fetch: Fetch = http_get
    connections: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0
    urls_per_commit: int = 2_000
    seconds_per_commit: float = 60.0

    def fetch_urls(self, urls: DataFrame, accept: Accept = is_document) -> DataFrame:
        """Fetch each URL and return url, http_status, body and content_type.

        http_status is null if no response was received; body and content_type are null unless the response was
        accepted. The result is lazy, so every action fetches the URLs again.
        """
        partitioned_urls = urls.select("url").repartition(self.connections, "url")
        return partitioned_urls.mapInArrow(
            partial(self._fetch_all, accept), _RESPONSE_SCHEMA
        )

    def land(
        self, requests: DataFrame, landing_dir: str, accept: Accept = is_document
    ) -> DataFrame:
        """Download the URLs that have no body in `landing_dir` yet, and join the responses to `requests`.

        URLs are deduplicated, so each body is stored once. Failures are recorded without failing the job and are
        retried on the next call.

        Every commit is a job that scans the full URL list, so commits double in size while the site responds quickly.
        An interruption loses about `urls_per_commit` URLs or `seconds_per_commit` of work, whichever is more.
        """
        landing = Folder(requests.sparkSession, landing_dir)

        def read_landing() -> DataFrame:
            if not landing.has():
                return empty_table(requests.sparkSession, _LANDING_SCHEMA)
            return requests.sparkSession.read.schema(_LANDING_SCHEMA).parquet(
                landing.path
            )

        pending = materialize(
            requests.select("url")
            .distinct()
            .join(read_landing().where("succeeded"), "url", "left_anti")
        )
        n_buckets = -(-pending.count() // self.urls_per_commit)
        bucket = pmod(xxhash64("url"), lit(n_buckets))
        start, commit_size = 0, 1
        while start < n_buckets:
            started_at = time.monotonic()
            responses = self.fetch_urls(
                pending.where(bucket.between(start, start + commit_size - 1)), accept
            )
            landing_rows = responses.withColumns(
                {"fetched_at": localtimestamp(), "succeeded": isnotnull("body")}
            )
            isolated_writer(landing_rows).parquet(landing.path, mode="append")
            max_commit_size = int(
                commit_size * self.seconds_per_commit / (time.monotonic() - started_at)
            )
            start = start + commit_size
            commit_size = max(1, min(2 * commit_size, max_commit_size))

        attempts = read_landing()
        failures = (
            attempts.groupBy("url")
            .agg(
                F.max("succeeded").alias("succeeded"),
                max_by("http_status", "fetched_at").alias("http_status"),
                F.max("fetched_at").alias("fetched_at"),
            )
            .where(~col("succeeded"))
        )
        outcomes = attempts.where("succeeded").unionByName(
            failures, allowMissingColumns=True
        )
        return requests.join(outcomes.drop("succeeded"), "url")

    def _fetch_all(
        self, accept: Accept, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        schema = to_arrow_schema(_RESPONSE_SCHEMA)
        rows, n_bytes = [], 0
        for url in (url for batch in batches for url in batch["url"].to_pylist()):
            response = self._fetch_patiently(url)
            result = (
                response
                if response.status and accept(response)
                else Response(response.status)
            )
            rows.append((url, *result))
            n_bytes += len(result.body or b"")
            if len(rows) >= RESPONSES_PER_BATCH or n_bytes >= BYTES_PER_BATCH:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    def _fetch_patiently(self, url: str) -> Response:
        """Fetch a URL, retrying with quadratic backoff on no response, rate limiting (429) or a server error (5xx)."""
        response = Response(None)
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * attempt**2)
            try:
                response = Response(*self.fetch(url))
            except (OSError, ValueError, http.client.HTTPException):
                continue
            if (
                response.status < 500
                and response.status != http.HTTPStatus.TOO_MANY_REQUESTS
            ):
                break
        return response
