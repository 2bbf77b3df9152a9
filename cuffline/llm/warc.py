"""WARC 1.1 archives with one gzip member per record, written and read by Spark tasks.

The reader is splittable without an index. Each task scans its byte range for the gzip magic number,
validates candidates by decoding them, and owns the records that start inside the range, reading
past its end to finish the last record.
"""

import datetime as dt
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    sha2,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cuffline.llm import files, warc_format
from cuffline.llm.warc_format import Record
from cuffline.storage import Location, pin, releasing_pins

MIN_REVISIT_BYTES = 100
SMALLEST_SPLIT = 256 << 10
LARGEST_SPLIT = 128 << 20
SUFFIX = ".warc.gz"
UNKNOWN_DATE = dt.datetime(1970, 1, 1, tzinfo=dt.UTC)

# The standard WARC profile for revisits detected by a matching payload digest.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
# Characters allowed unescaped in a URI, and the fallback URI for pages without a URL.
_URI_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="
_DEFAULT_URI = "about:blank"
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
    }
)


def write_archives(
    pages: DataFrame,
    folder: Location,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    fetched_at: dt.datetime = UNKNOWN_DATE,
) -> None:
    """Write one record per row of `page_id`, `url` and `html` to a folder with no existing archives.

    Payloads of at least `min_revisit_bytes` are deduplicated by SHA-256: the row with the smallest
    id becomes a response and the others become revisits of it. Rows tied on that id, such as
    duplicate rows, are all responses, and null ids sort last. Null html is treated as empty, and
    payloads are never truncated. Invalid URI characters are percent-encoded. Other columns are
    ignored, and empty input leaves an empty folder. Each archive is written to a temporary file and
    renamed when complete, so failed or retried tasks never lose or duplicate records.
    """
    if any(name.endswith(SUFFIX) for name in folder.names("")):
        raise FileExistsError(f"{folder} holds archives already")
    folder.make_folder()
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    hashed_pages = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        payload.alias("payload"),
        sha2(payload, 256).alias("digest"),
    )
    candidate = when(col("page_id").isNotNull(), struct("page_id", "url"))
    originals = (
        hashed_pages.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(candidate).alias("original"), count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    date = fetched_at.astimezone(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    with releasing_pins():
        pages_with_originals = hashed_pages.join(pin(originals), "digest", "left")
        written_files = pages_with_originals.mapInArrow(
            partial(_write_archive, folder.uri, date), "file string"
        )
        written_files.write.format("noop").mode("append").save()


def read_archives(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the `.warc.gz` files at `path` as one row per record, with one task per `split_bytes`.

    Each row has the record's `file`, `offset`, `record_type`, `url` and all `headers` keyed by
    lowercase name, plus the `page_id` and `refers_to` set by `write_archives`. `payload` is the
    block without its HTTP header, or null for a revisit. `payload_bytes` and the SHA-256
    `payload_digest` are computed from the full payload, or read from the headers for a revisit. A
    corrupt archive fails the read rather than dropping records. By default there are a few splits
    per core, each capped at `LARGEST_SPLIT`.
    """
    archive_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(path)
    )
    if split_bytes is None:
        total_bytes = archive_files.agg(F.sum("length")).first()[0] or 0
        bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
        split_bytes = min(max(bytes_per_core // 4, SMALLEST_SPLIT), LARGEST_SPLIT)
    starts = sequence(lit(0), col("length") - 1, lit(split_bytes))
    splits = archive_files.where("length > 0").select(
        "path", explode(starts).alias("start")
    )
    return splits.repartition(max(splits.count(), 1)).mapInArrow(
        partial(_read_splits, split_bytes), from_arrow_schema(_RECORD_SCHEMA)
    )


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        {name: value.as_py() for name, value in zip(batch.column_names, row)}
        for batch in batches
        for row in zip(*batch.columns)
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, path = files.resolve(folder)
    name = f"part-{TaskContext.get().partitionId():06d}{SUFFIX}"
    temp_path = f"{path}/_{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        archive.write(_encode_page_record(date, first_page))
        for page in pages:
            archive.write(_encode_page_record(date, page))
    fs.move(temp_path, f"{path}/{name}")
    yield pa.record_batch({"file": [name]})


def _encode_page_record(date: str, page: dict) -> bytes:
    page_id = page["page_id"]
    payload = page["payload"]
    original = page["original"]
    is_revisit = original is not None and original["page_id"] != page_id
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or _DEFAULT_URI, _URI_SAFE_CHARS),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page_id is not None:
        headers["Page-ID"] = page_id
    if is_revisit:
        headers["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        headers["WARC-Refers-To-Target-URI"] = quote(
            original["url"] or _DEFAULT_URI, _URI_SAFE_CHARS
        )
        headers["WARC-Refers-To-Date"] = date
        headers["Refers-To-Page-ID"] = original["page_id"]
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = warc_format.encode_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    return warc_format.encode_gzip_member(headers, block)


def _read_splits(
    size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = files.resolve(split["path"])
        with fs.open_input_file(path) as archive:
            records = warc_format.read_range(
                archive, split["start"], split["start"] + size
            )
            try:
                yield from _batch_records(split["path"], records)
            except warc_format.InvalidRecordError as error:
                raise ValueError(f"{split['path']} is damaged: {error}") from error


def _batch_records(file: str, records: Iterable[Record]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for record in records:
        rows.append(_record_to_row(file, record))
        buffered_bytes += len(record.block) + 1024
        if buffered_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
            rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(file: str, record: Record) -> dict:
    headers = record.headers
    http_headers = {}
    payload = record.block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, payload = warc_format.parse_message(payload)
    if headers.get("warc-type") == "revisit":
        algorithm, _, declared_digest = headers.get(
            "warc-payload-digest", ""
        ).partition(":")
        digest = declared_digest if algorithm == "sha256" else None
        payload = None
        length = _parse_int_header(http_headers, "content-length")
    else:
        length = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    return {
        "file": file,
        "offset": record.offset,
        "record_type": headers.get("warc-type"),
        "page_id": _parse_int_header(headers, "page-id"),
        "refers_to": _parse_int_header(headers, "refers-to-page-id"),
        "url": headers.get("warc-target-uri"),
        "payload": payload,
        "payload_bytes": length,
        "payload_digest": digest,
        "headers": headers,
    }


def _parse_int_header(headers: dict[str, str], name: str) -> int | None:
    text = headers.get(name, "")
    return int(text) if text.removeprefix("-").isdecimal() else None
