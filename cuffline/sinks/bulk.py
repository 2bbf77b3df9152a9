"""Executor-side bulk API client for the Elasticsearch sink."""

import json
import urllib.request
from collections.abc import Iterable, Iterator, Mapping
from http import HTTPStatus
from itertools import batched

import pyarrow as pa

BULK_SIZE = 1000
MAX_ID_BYTES = 512
REQUEST_TIMEOUT_SECONDS = 30

_REJECTION_SCHEMA = pa.schema(
    {"msg_partition": pa.int64(), "msg_offset": pa.int64(), "failed_field": pa.string()}
)


class Endpoint:
    """An Elasticsearch cluster URL with optional HTTP headers, such as for authorisation."""

    def __init__(self, url: str, headers: Mapping[str, str] | None = None) -> None:
        self._url = url.rstrip("/")
        self._headers = {"Content-Type": "application/json", **(headers or {})}

    def request(self, method: str, path: str, body: bytes | None = None) -> bytes:
        request = urllib.request.Request(
            f"{self._url}/{path}", body, self._headers, method=method
        )
        with urllib.request.urlopen(
            request, timeout=REQUEST_TIMEOUT_SECONDS
        ) as response:
            return response.read()


def send(
    endpoint: Endpoint, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Send each row's `action` in bulk requests and yield the rows rejected for invalid content.

    Rows with an oversized id are rejected locally, since they would fail the whole bulk request.
    """
    for rows in batched(
        (row for batch in batches for row in batch.to_pylist()), BULK_SIZE
    ):
        rows_to_send, rejected_rows = [], []
        for row in rows:
            if len(row["id"].encode()) > MAX_ID_BYTES:
                rejected_rows.append(row | {"failed_field": "id"})
            else:
                rows_to_send.append(row)
        for row, error in zip(
            rows_to_send, _post_bulk(endpoint, rows_to_send), strict=True
        ):
            if error:
                rejected_rows.append(row | {"failed_field": error})
        yield pa.RecordBatch.from_pylist(rejected_rows, _REJECTION_SCHEMA)


def _post_bulk(endpoint: Endpoint, rows: list[dict]) -> Iterator[str | None]:
    """Post one bulk request and yield each row's rejection message, or None.

    Version conflicts are ignored because the index already has a newer version. Cluster errors,
    such as overload, fail the write so that it can be retried.
    """
    body = "".join(row["action"] for row in rows).encode()
    for item in (
        json.loads(endpoint.request("POST", "_bulk", body))["items"] if rows else ()
    ):
        status = item["index"]["status"]
        error = item["index"].get("error")
        if error and status not in (HTTPStatus.BAD_REQUEST, HTTPStatus.CONFLICT):
            raise OSError(f"the index answered {status}: {error}")
        yield (
            f"{error['type']}: {error['reason']}"
            if status == HTTPStatus.BAD_REQUEST
            else None
        )
