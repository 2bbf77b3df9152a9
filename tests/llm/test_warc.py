"""Test that WARC archives round-trip exactly for any byte-range split. All pages are synthetic."""

import gzip
import hashlib
import random
from collections import Counter

import pyarrow as pa
import pytest

from cuffline.llm import warc, warc_format
from tests.llm.corpora import collect_row_counts, generate_text, add_conflicting_columns

RNG = random.Random(10)
SHARED, SHORT = "é" * 50, "x" * 99

# Each entry is (page, ID of the original page if a revisit record is expected, else None).
PAGES = [
    *(
        ((n, f"http://a.example/{n}", generate_text(RNG, 80)), None)
        for n in range(100, 300)
    ),
    *(((n, "http://b.example/", SHARED), 2) for n in range(3, 100)),
    *(((2, None, SHARED), None),) * 2,
    ((None, "http://c.example/é\r\nWARC-Type: forged", SHARED), 2),
    *(((-1, "", SHORT), None), ((-2, "", SHORT), None)),
    *(((-3, "", None), None), ((-4, "", ""), None)),
    ((-5, "", "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x8b\x08"), None),
    ((-6, "", generate_text(RNG, 60_000)), None),
]


def make_pages_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def make_warc_member(block: bytes, **options) -> bytes:
    return warc_format.encode_gzip_member({"WARC-Type": "resource"}, block, **options)


def read_blocks_by_range(data: bytes, size: int) -> list[bytes]:
    splits = (
        (pa.BufferReader(data), start, start + size)
        for start in range(0, len(data), size)
    )
    return [
        record.block for split in splits for record in warc_format.read_range(*split)
    ]


@pytest.mark.parametrize("size", [1, 2, 77, 10_000])
def test_each_record_is_read_by_exactly_one_split(size):
    blocks = [b"", b"\x1f\x8b\x08" * 9, *(RNG.randbytes(n) for n in range(0, 200, 25))]
    assert (
        read_blocks_by_range(
            b"".join(make_warc_member(block, level=0) for block in blocks), size
        )
        == blocks
    )


@pytest.mark.parametrize("inner_records", [1, 3, 150])
def test_nested_archive_is_not_parsed_as_top_level_records(inner_records):
    nested_archive = b"".join(
        make_warc_member(RNG.randbytes(1000)) for _ in range(inner_records)
    )
    blocks = [b"first", nested_archive, gzip.compress(b"no record"), nested_archive]
    data = b"".join(make_warc_member(block, level=0) for block in blocks)
    assert read_blocks_by_range(data, len(data) // 23) == blocks


@pytest.mark.parametrize("size", [150, 10_000])
def test_corrupt_archive_raises_invalid_record_error(size):
    data = b"".join(make_warc_member(RNG.randbytes(100)) for _ in range(9))
    # Deliberately corrupt the archive by truncating, overwriting and prepending bytes.
    for corrupt_data in (data[:-5], data[:900] + b"junk" + data[904:], b"junk" + data):
        with pytest.raises(warc_format.InvalidRecordError):
            read_blocks_by_range(corrupt_data, size)


def test_pages_round_trip_as_response_or_revisit_records(spark, folder, tmp_path):
    warc.write_archives(
        make_pages_df(spark, [page for page, _ in PAGES]).coalesce(2), folder / "a b"
    )
    expected = Counter()
    for (page_id, _, html), original_id in PAGES:
        payload = (html or "").encode()
        type_and_payload = (
            ("response", payload) if original_id is None else ("revisit", None)
        )
        expected[
            page_id,
            original_id,
            *type_and_payload,
            len(payload),
            hashlib.sha256(payload).hexdigest(),
        ] += 1
    columns = (
        "page_id",
        "refers_to",
        "record_type",
        "payload",
        "payload_bytes",
        "payload_digest",
    )
    records_df = warc.read_archives(spark, (folder / "a b").path, split_bytes=30_000)
    assert collect_row_counts(records_df, *columns) == expected

    header_values = collect_row_counts(
        records_df, "headers['warc-record-id']", "headers['warc-refers-to-target-uri']"
    )
    assert {refers_to_uri for _, refers_to_uri in header_values} == {
        None,
        "about:blank",
    }
    assert len({record_id for record_id, _ in header_values}) == len(PAGES)
    for file in (tmp_path / "a b").iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(
            b"WARC/1.1\r\nWARC-Type: re"
        )
    with pytest.raises(FileExistsError):
        warc.write_archives(make_pages_df(spark, []), folder / "a b")


def test_ignores_partial_files_from_failed_tasks(spark, folder, tmp_path):
    warc.write_archives(make_pages_df(spark, []), folder)
    (tmp_path / "_part-000000.warc.gz.0f").write_bytes(make_warc_member(b"half")[:20])
    assert warc.read_archives(spark, folder.path).isEmpty()
