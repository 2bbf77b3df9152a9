"""Exact deduplication by exchanging Golomb-coded fingerprints.

Based on Sanders, Schlag and Müller, "Communication efficient algorithms for fundamental big data
problems" (2013):

1. Each partition sorts short fingerprints of its texts and sends them, Golomb-coded, to the owner
   (reducer) of each fingerprint range. A fingerprint is sent at most twice per message, regardless
   of how often it occurs in the partition.
2. Owners respond to each message with a bitmap of the fingerprints they saw more than once. Tasks
   keep no state between stages, so both the message and its bitmap are written to shared storage.
3. The partitions are scanned again. Rows with a unique fingerprint skip the shuffle; only
   candidate duplicates are shuffled and compared byte by byte.

Each owner also writes an encoded list of all its duplicate fingerprints. If a partition contains
different rows on the second scan, as can happen after a shuffle or executor loss, it falls back to
these lists. This is slower, but ensures that whether a row is a candidate never depends on its
partition.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import dataset, fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    max_by,
    pandas_udf,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from cuffline.llm import arrays, columns, files, golomb
from cuffline.storage import pin, scratch_folder

FINGERPRINTS_PER_OWNER = 2_000_000
SPARSITY = 1024

_OWNER_MAILBOX_ID = -1
_MESSAGE_SCHEMA = "sender long, base long, code binary"


def mark_exact_duplicates(docs: DataFrame, **screen_options: int) -> DataFrame:
    """Return each row's `doc_id` and `text`, with its duplicate group's `keep_id` and `group_size`.

    The largest id in each group is marked as `kept`. Null text is treated as empty, and a null id
    sorts lowest. Identical rows are each counted and get the same result. Other columns are
    ignored, and empty input returns no rows. `screen_options` is passed to `screen`.
    """
    screened_df = screen(
        docs.select(columns.doc_id(), columns.text()), **screen_options
    )
    candidates_df = pin(screened_df.where("suspect").select("row.*"))
    groups_df = candidates_df.groupBy("text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    unique_df = screened_df.where("NOT suspect").selectExpr(
        "row.*", "row.doc_id AS keep_id", "1L AS group_size"
    )
    marked_df = unique_df.unionByName(candidates_df.join(pin(groups_df), "text"))
    return marked_df.withColumn("kept", expr("doc_id <=> keep_id"))


def drop_exact_duplicates(docs: DataFrame, **screen_options: int) -> DataFrame:
    """Return exactly one unmodified row per text: the one that `mark_exact_duplicates` keeps.

    Ties between rows with the same id and text are broken deterministically.
    """
    screened_df = screen(docs, **screen_options)
    ordering_key = struct(col("row.doc_id"), columns.tie_breaker())
    deduplicated_df = (
        screened_df.where("suspect")
        .select("row.*")
        .select(columns.row_struct(), columns.text())
        .groupBy("text")
        .agg(max_by("row", ordering_key).alias("row"))
    )
    return (
        screened_df.where("NOT suspect")
        .select("row.*")
        .union(deduplicated_df.select("row.*"))
    )


def screen(
    docs: DataFrame, sparsity: int = SPARSITY, per_owner: int = FINGERPRINTS_PER_OWNER
) -> DataFrame:
    """Return each `row` with a `suspect` flag that marks candidate duplicates.

    All duplicates are flagged, with a false positive rate of about 1 / `sparsity`. There is one
    owner per shuffle partition or one per `per_owner` rows, whichever gives more owners.
    """
    row_count = max(docs.count(), 1)
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    width = min(math.ceil(row_count / num_partitions), per_owner) * sparsity
    fingerprint = pmod(xxhash64(columns.text()), lit(row_count * sparsity))
    fingerprinted_df = docs.select(
        columns.row_struct(),
        spark_partition_id().alias("sender"),
        fingerprint.alias("print"),
    )
    responses_dir = scratch_folder(docs.sparkSession, "bitmaps") / "replies"
    (
        fingerprinted_df.select("sender", "print")
        .mapInArrow(partial(_send, width, per_owner), _MESSAGE_SCHEMA)
        .groupBy("base")
        .applyInArrow(_build_responses, f"{_MESSAGE_SCHEMA}, bitmap binary")
        .withColumn("mailbox", coalesce("sender", lit(_OWNER_MAILBOX_ID)))
        .repartition(coalesce("sender", "base"))
        .write.parquet(responses_dir.path, partitionBy="mailbox")
    )
    responses_uri = responses_dir.uri

    @pandas_udf("boolean")
    def is_candidate(
        batches: Iterator[tuple[pd.Series, pd.Series]],
    ) -> Iterator[pd.Series]:
        responses = None
        for sender_ids, fingerprints in batches:
            if responses is None:
                responses = _read_responses(responses_uri, int(sender_ids.iloc[0]))
            is_unique, is_duplicate = (
                fingerprints.isin(values) for values in responses
            )
            if len(unmatched := fingerprints[~is_unique & ~is_duplicate].to_numpy()):
                is_duplicate |= fingerprints.isin(
                    _lookup_duplicate_fingerprints(responses_uri, width, unmatched)
                )
            yield is_duplicate

    return fingerprinted_df.select(
        "row", is_candidate("sender", "print").alias("suspect")
    )


def _send(
    width: int, backlog: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's messages, flushing whenever `backlog` fingerprints are buffered."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= backlog:
            yield _messages(width, pa.Table.from_batches(buffer))
            buffer = []
    if sum(map(len, buffer)):
        yield _messages(width, pa.Table.from_batches(buffer))


def _messages(width: int, rows: pa.Table) -> pa.RecordBatch:
    fingerprints, counts = np.unique(rows["print"].to_numpy(), return_counts=True)
    owner_ids, offsets = np.divmod(
        np.repeat(fingerprints, np.minimum(counts, 2)), width
    )
    starts, _ = arrays.find_runs(owner_ids)
    return pa.record_batch(
        {
            "sender": np.full(len(starts), rows["sender"][0].as_py()),
            "base": owner_ids[starts] * width,
            "code": [
                golomb.encode(payload) for payload in np.split(offsets, starts[1:])
            ],
        }
    )


def _build_responses(messages: pa.Table) -> pa.Table:
    """Add a duplicate bitmap to each message, plus a null-sender row of the owner's duplicates."""
    payloads = [golomb.decode(encoded) for encoded in messages["code"].to_pylist()]
    received = np.concatenate(payloads)
    values, inverse, counts = np.unique(
        received, return_inverse=True, return_counts=True
    )
    duplicate_masks = np.split(
        counts[inverse] > 1, np.cumsum([len(payload) for payload in payloads])[:-1]
    )
    responses = messages.append_column(
        "bitmap", [[np.packbits(mask).tobytes() for mask in duplicate_masks]]
    )
    summary = pa.table(
        {"base": messages["base"][:1], "code": [golomb.encode(values[counts > 1])]}
    )
    return pa.concat_tables([responses, summary], promote_options="default")


def _read_responses(
    responses_uri: str, sender_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a sender's fingerprints, split into globally unique and duplicate arrays."""
    fingerprints = [np.empty(0, np.int64)]
    is_duplicate = [np.empty(0, bool)]
    for response in _read_messages(responses_uri, sender_id):
        fingerprints.append(golomb.decode(response["code"]) + response["base"])
        bitmap = np.frombuffer(response["bitmap"], np.uint8)
        is_duplicate.append(np.unpackbits(bitmap, count=len(fingerprints[-1])) == 1)
    fingerprints = np.concatenate(fingerprints)
    is_duplicate = np.concatenate(is_duplicate)
    return fingerprints[~is_duplicate], fingerprints[is_duplicate]


def _lookup_duplicate_fingerprints(
    responses_uri: str, width: int, fingerprints: np.ndarray
) -> np.ndarray:
    """Return the subset of `fingerprints` that their owners list as duplicates."""
    duplicates = [np.empty(0, np.int64)]
    owner_filter = pc.field("base").isin(np.unique(fingerprints // width * width))
    for summary in _read_messages(responses_uri, _OWNER_MAILBOX_ID, owner_filter):
        duplicates.append(
            np.intersect1d(
                fingerprints, golomb.decode(summary["code"]) + summary["base"]
            )
        )
    return np.concatenate(duplicates)


def _read_messages(
    responses_uri: str, mailbox_id: int, predicate: pc.Expression | None = None
) -> Iterator[dict]:
    filesystem, path = files.resolve(f"{responses_uri}/mailbox={mailbox_id}")
    if (
        mailbox_id == _OWNER_MAILBOX_ID
        or filesystem.get_file_info(path).type != fs.FileType.NotFound
    ):
        for batch in dataset.dataset(path, filesystem=filesystem).to_batches(
            filter=predicate
        ):
            yield from batch.to_pylist()
