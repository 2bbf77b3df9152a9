"""Tests for the Kafka and Elasticsearch connectors. No external service is contacted."""

import io
import json
import urllib.error
import urllib.request

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit, spark_partition_id

from cuffline import schemas
from cuffline.sinks import bulk, topics
from cuffline.sinks.elasticsearch import ElasticsearchIndex
from cuffline.sinks.layout import ConsumerSinks
from cuffline.sinks.topics import KafkaTopic, to_kafka_records
from cuffline.sources.streams import from_kafka_records
from cuffline.streaming.consumer import Consumer
from tests.builders import make_dataframe, make_message, make_observation, rows_of


def make_fake_bulk_endpoint(
    status_by_id: dict[str, int], log_path: str
) -> bulk.Endpoint:
    """Build a fake bulk endpoint that returns a status per document ID and logs accepted items."""

    class FakeEndpoint(bulk.Endpoint):
        def request(self, method, path, body=None):
            lines = body.decode().splitlines() if method == "POST" else []
            items = []
            for action, source in zip(lines[::2], lines[1::2]):
                status = status_by_id.get(json.loads(action)["index"]["_id"])
                error = status and {"type": "some_exception", "reason": "made up"}
                items.append({"index": {"status": status or 201, "error": error}})
                if not status:
                    with open(log_path, "a") as log_file:
                        log_file.write(f"[{action}, {source}]\n")
            return json.dumps({"items": items}).encode()

    return FakeEndpoint("http://search.example")


def test_from_kafka_records_base64_encodes_invalid_utf8(spark):
    kafka_df = spark.sql(
        "SELECT binary('k') key, value, 't' topic, 0 partition, bigint(n) offset, now() timestamp"
        " FROM VALUES (1, binary('é')), (2, X'FF00'), (3, NULL) AS sent(n, value)"
    )
    messages = from_kafka_records(kafka_df)
    assert dict(messages.dtypes) == schemas.MESSAGE
    assert rows_of(messages, "msg_offset", "msg_value") == [
        (1, "é"),
        (2, "base64:/wA="),
        (3, None),
    ]


def test_kafka_headers_include_source_partition_and_offset(spark):
    messages = make_dataframe(
        spark, [make_message(7, "{}", partition=2)], schemas.MESSAGE
    )
    [record] = to_kafka_records(messages).collect()
    assert (record.key, record.value) == ("p1", "{}")
    assert dict(record.headers) == {"msg_partition": b"2", "msg_offset": b"7"}
    assert KafkaTopic("broker.example:9092", "alerts").options["kafka.acks"] == "all"


def test_hot_key_is_written_to_kafka_in_ordered_bounded_batches(spark, monkeypatch):
    batches = []

    def fake_save(writer, format, mode, **options):
        assert (format, options["kafka.enable.idempotence"]) == ("kafka", "true")
        batches.append(writer._df.withColumn("task", spark_partition_id()).collect())

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    keys = ["hot", "hot", "cold", None] * 15 + ["hot"] * 50
    rows = [make_message(n, str(n), key=key) for n, key in enumerate(keys)]
    topic = KafkaTopic("broker.example:9092", topics.RAW, per_send=20)
    topic.write(make_dataframe(spark, rows[::-1], schemas.MESSAGE).repartition(3))

    hot_key_batches = [
        [record for record in batch if record.key == "hot"] for batch in batches
    ]
    assert [
        (len(batch), len({record.task for record in batch}))
        for batch in hot_key_batches
    ] == [(20, 1)] * 4
    assert [int(r.value) for batch in hot_key_batches for r in batch] == [
        n for n in range(110) if keys[n] == "hot"
    ]
    assert sorted(int(record.value) for batch in batches for record in batch) == list(
        range(110)
    )


def test_rejected_documents_are_counted_and_do_not_block_others(
    spark, folder, tmp_path
):
    ids = ["o1", "o1", "refused", "outdated", "x" * 513]
    rows = [
        make_message(n, make_observation((150 + n, 95), id=doc_id))
        for n, doc_id in enumerate(ids)
    ]
    endpoint = make_fake_bulk_endpoint(
        {"refused": 400, "outdated": 409}, str(tmp_path / "accepted")
    )
    sinks = ConsumerSinks.under(folder / "sinks", index=ElasticsearchIndex(endpoint))
    consumer = Consumer(sinks, folder / "progress")
    consumer.replay(make_dataframe(spark, rows, schemas.MESSAGE), lit(0))

    [(action, source)] = map(
        json.loads, (tmp_path / "accepted").read_text().splitlines()
    )
    assert (action["index"]["_index"], source["lecture_pa"]) == (
        "observations-2026.02.23",
        "151/95",
    )
    rejects = rows_of(sinks.index_rejects.read(), "msg_offset", "failed_field")
    assert rejects == [(2, "some_exception: made up"), (4, "id")]
    totals = consumer.metrics.final_statistics()
    assert (totals["indexes_bulk"], totals["indexes_failed"], totals["retries"]) == (
        3,
        2,
        0,
    )


def test_http_429_fails_write_instead_of_rejecting_documents(tmp_path):
    batch = pa.record_batch({"id": ["a"], "action": ['{"index": {"_id": "a"}}\n{}\n']})
    with pytest.raises(OSError, match="429"):
        list(
            bulk.send(
                make_fake_bulk_endpoint({"a": 429}, str(tmp_path / "accepted")), [batch]
            )
        )


def test_index_template_is_installed_only_if_absent(monkeypatch):
    installed = []

    def fake_urlopen(request, timeout):
        if request.method == "PUT":
            installed.append(json.loads(request.data))
        elif not installed:
            raise urllib.error.HTTPError(request.full_url, 404, "absent", None, None)
        return io.BytesIO()

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    index = ElasticsearchIndex(bulk.Endpoint("http://search.example"))
    index.declare()
    index.declare()
    [template] = installed
    properties = template["template"]["mappings"]["properties"]
    assert template["index_patterns"] == ["observations-*"]
    assert [
        properties[name]["type"]
        for name in ("id", "nom_patient", "age_patient", "dateEmise")
    ] == [
        "keyword",
        "text",
        "integer",
        "date",
    ]
