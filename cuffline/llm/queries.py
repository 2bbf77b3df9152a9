"""Queries that run each corpus operator with default settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, crc32, lower, lpad, sha2, size

from cuffline.llm import (
    columns,
    embedding_dedup,
    exact_dedup,
    lm_scoring,
    mixing,
    packing,
    simhash,
    substring_dedup,
    suffix_dedup,
    toxicity,
    warc,
)
from cuffline.llm.tokens import Encoder
from cuffline.storage import pin, scratch_folder


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return a predicate for the 25% holdout split. Documents with null ids are never held out."""
    return (crc32(columns.doc_id().cast("string")) % 4).eqNullSafe(2)


def fit_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    train_labels_df = read_table(spark, data_dir, "labels").where(~is_held_out())
    return toxicity.fit(read_table(spark, data_dir), train_labels_df)


def build_curriculum() -> mixing.Curriculum:
    """Assign sources decreasing, increasing or mid-peak schedules round-robin (mean weights 3, 1, 2)."""
    schedules = mixing.schedule_round_robin((4, 2), (0.5, 1.5), (1.5, 2.5, 1.5))
    return mixing.Curriculum(schedules, budget=1.5, max_epochs=2)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and whether the document is retained."""
    marked_df = exact_dedup.mark_exact_duplicates(read_table(spark, data_dir))
    return marked_df.withColumn("text_sha256", sha2("text", 256)).drop("text")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return the placement of each piece."""
    pieces_df = packing.pack_documents(read_table(spark, data_dir), Encoder())
    return pieces_df.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate component."""
    components_df = simhash.find_near_duplicates(read_table(spark, data_dir))
    return components_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_words_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 35-word spans that occur more than once."""
    cleaned_df = substring_dedup.remove_repeated_words(read_table(spark, data_dir))
    return cleaned_df.withColumn("kept_sha256", sha2("text", 256)).drop("spans", "text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and predictions from a classifier trained without the holdout labels."""
    score = fit_toxicity_model(spark, data_dir).score().alias("score")
    scored_df = read_table(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference between the high-quality subset and the corpus."""
    high_quality_df = read_table(spark, data_dir, "labels").where("quality = 1")
    return lm_scoring.cross_entropy_difference(
        read_table(spark, data_dir), high_quality_df
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edges at cosine similarity >= 0.9 and its connected component."""
    return embedding_dedup.find_similar_embeddings(
        read_table(spark, data_dir, "embeddings")
    )


def seen_bytes_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing all 50-byte spans that occur in an earlier document."""
    cleaned_df = suffix_dedup.remove_seen_bytes(read_table(spark, data_dir))
    summary_columns = {
        "n_spans": size("spans").cast("long"),
        "kept_sha256": sha2("kept", 256),
    }
    return cleaned_df.withColumns(summary_columns).drop("spans", "kept")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication and read their records back."""
    archive_dir = scratch_folder(spark, "archives")
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return warc.read_archives(spark, archive_dir.path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count under `build_curriculum`, sorted by first `position`."""
    docs = read_table(spark, data_dir)
    sizes_df = pin(docs.select("doc_id", "source", columns.word_count().alias("size")))
    plan_df = mixing.build_sampling_plan(
        sizes_df, build_curriculum(), col("size")
    ).selectExpr(
        "row.doc_id",
        "size",
        "source_size",
        "target",
        "size * cardinality(positions) AS taken",
        "get(positions, 0) AS position",
    )
    return plan_df.orderBy(asc_nulls_last("position"), "doc_id")
