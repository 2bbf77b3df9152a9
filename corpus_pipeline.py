"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, removes exact and near duplicates, mixes sources according to a curriculum
and packs the result. Each stage takes (spark, docs, sf_dir), and its output is written as Parquet
before the next stage reads it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, input_file_name, regexp_extract

from cuffline.llm import exact_dedup, mixing, packing, queries, simhash, toxicity
from cuffline.llm.tokens import Encoder
from cuffline.storage import releasing_pins, scratch_folder, write_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents using a classifier trained on the labels in `sf_dir`.

    Null and empty texts are scored as having no features. Duplicate rows get the same prediction.
    """
    return toxicity.drop_toxic(docs, queries.fit_toxicity_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on exact text, keeping the largest id. Null and empty texts count as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster. Texts with no words form one cluster."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and order rows according to the curriculum, dropping texts with no words."""
    return mixing.mix(docs, queries.build_curriculum())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including duplicates, and return chunks with token ids and their checksum.

    Spark does not guarantee file read order, so `shard` holds the part number of the row's input
    file, if any. Sort by `shard` and `sequence_id` to restore the curriculum order.
    """
    part_number = regexp_extract(input_file_name(), r"/part-(\d+)[^/]*$", 1).try_cast(
        "long"
    )
    packed_df = packing.pack_documents(docs, Encoder(), shard=part_number)
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks.

    Every stage handles texts of any length without truncation and returns no rows for empty input.
    All stages except the last preserve their input columns, regardless of column names.
    """
    docs = queries.read_table(spark, sf_dir)
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with releasing_pins():
            docs = write_table(stage(spark, docs, sf_dir), scratch_dir / name)
    return docs
