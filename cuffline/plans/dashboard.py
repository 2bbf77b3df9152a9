"""Build the dashboard panels from the stored raw topic."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cuffline.operators import routing
from cuffline.operators.observations import get_valid_records
from cuffline.operators.trend import with_trend
from cuffline.reports import dashboard
from cuffline.sinks.index import DailyIndex
from cuffline.sources import tables
from cuffline.storage import new_workspace

# Saved dashboard filters (keyword arguments for `dashboard.document_filter`) and search term.
SAVED_FILTERS = {
    "category": {"category": "HYPOTENSION"},
    "level": {"levels": ["CRITIQUE"]},
    "patient": {"patient": "patient-1820d501"},
    "practitioner_and_level": {
        "practitioner": "praticien-101",
        "levels": ["ELEVE", "CRITIQUE"],
    },
}
SAVED_SEARCH = "zélvane"


def latest_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most recent alerts from the index documents."""
    return dashboard.latest_alerts(_load_documents(spark, data_dir))


def filter_index(
    spark: SparkSession, data_dir: str, filters: Mapping[str, Mapping] = SAVED_FILTERS
) -> DataFrame:
    """Write the index and apply named filters on category, level, patient and practitioner."""
    index = DailyIndex(new_workspace(spark, "index"))
    index.declare()
    routed = routing.route(tables.observation_messages(spark, data_dir))
    index.write(routing.index_documents(routed))
    conditions = {
        name: dashboard.document_filter(**criteria)
        for name, criteria in filters.items()
    }
    matches = index.search(reduce(or_, conditions.values()))
    return dashboard.apply_filters(matches, conditions).select(
        "filter_name",
        routing.index_name(col("day")).alias("index_name"),
        "id",
        "id_patient",
        "id_praticien",
        "lecture_pa",
        "categorie_pression_arterielle",
        "niveau_alerte",
    )


def search_by_name(
    spark: SparkSession, data_dir: str, word: str = SAVED_SEARCH
) -> DataFrame:
    """Search the index documents for patients by a single name token."""
    return dashboard.search_by_name(_load_documents(spark, data_dir), word)


def volume_normal_abnormal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count normal and abnormal observations per hour, including hours with no data."""
    return dashboard.hourly_volume(_load_valid_records(spark, data_dir))


def counts_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations and patients by alert level and category, with subtotals and a total."""
    return dashboard.counts_by_category(_load_valid_records(spark, data_dir))


def counts_by_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each patient's observations by category and include the latest classification."""
    display_columns = (
        "horodatageIngestion",
        "categorie_pression_arterielle",
        "score_risque",
        "lecture_pa",
    )
    return dashboard.counts_by_patient(
        with_trend(_load_valid_records(spark, data_dir), keep=display_columns)
    )


def counts_by_practitioner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations, patients and alerts per practitioner, even if inactive or unlisted."""
    practitioners = tables.practitioners(spark, data_dir)
    return dashboard.counts_by_practitioner(
        _load_valid_records(spark, data_dir), practitioners
    )


def recent_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's last 100 systolic values and the baseline mean for the next trend."""
    return dashboard.recent_history(_load_valid_records(spark, data_dir))


def _load_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_records(tables.observation_messages(spark, data_dir))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index documents without the trend, which these panels don't display."""
    classified = routing.judge(tables.observation_messages(spark, data_dir))
    return routing.get_latest_documents(classified.where(routing.ROUTES["index"]))
