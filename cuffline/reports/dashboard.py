"""Dashboard panels built from enriched records or index documents."""

from collections.abc import Collection
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    pmod,
    reverse,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from cuffline.functions import clinical
from cuffline.functions.text import has_word, null_if_empty
from cuffline.functions.times import HOUR, period_number, period_start
from cuffline.operators.sequences import top_per_key
from cuffline.operators.trend import mean_of_previous
from cuffline.schemas import ORIGIN, RECORD_ARRIVAL_ORDER
from cuffline.storage import pin

ALL = "ALL"
HISTORY_LENGTH = 100

_HISTORY_SALTS = 256

_CATEGORY_COLUMNS = {
    "normale": "NORMALE",
    "elevee": "ELEVEE",
    "stade_1": "HYPERTENSION_STADE_1",
    "stade_2": "HYPERTENSION_STADE_2",
    "crise": "CRISE_HYPERTENSIVE",
    "hypotension": "HYPOTENSION",
}


def latest_alerts(
    documents: DataFrame, limit: int = 100, per: str | None = None
) -> DataFrame:
    """Return the latest alert documents, ranked from 1, overall or grouped by the `per` column."""
    newest_first = [desc(name) for name in RECORD_ARRIVAL_ORDER]
    output_cols = (
        "id",
        "horodatageIngestion",
        "id_patient",
        "nom_patient",
        "id_praticien",
        "pression_systolique",
        "pression_diastolique",
        "categorie_pression_arterielle",
        "niveau_alerte",
    )
    alerts = documents.where(clinical.is_alert_level(col("niveau_alerte")))
    if per is not None:
        return top_per_key(alerts, [per], newest_first, limit).select(
            per, "position", *output_cols
        )
    return (
        alerts.select(*output_cols, *ORIGIN)
        .orderBy(*newest_first)
        .limit(limit)
        .select(
            row_number().over(Window.orderBy(*newest_first)).alias("position"),
            *output_cols,
        )
    )


def document_filter(
    category: str | None = None,
    levels: Collection[str] | None = None,
    patient: str | None = None,
    practitioner: str | None = None,
) -> Column:
    """Build a predicate for index documents that exactly match all the given criteria."""
    equality_filters = {
        "categorie_pression_arterielle": category,
        "id_patient": patient,
        "id_praticien": practitioner,
    }
    conditions = [
        col(name) == value
        for name, value in equality_filters.items()
        if value is not None
    ]
    if levels is not None:
        conditions.append(col("niveau_alerte").isin(*levels))
    return reduce(and_, conditions, lit(True))


def apply_filters(documents: DataFrame, filters: dict[str, Column]) -> DataFrame:
    """Return one row per document and matching filter, tagged with `filter_name`, in one scan."""
    matches = array_compact(
        array(*(when(condition, name) for name, condition in filters.items()))
    )
    return documents.where(reduce(or_, filters.values())).withColumn(
        "filter_name", explode(matches)
    )


def search_by_name(documents: DataFrame, word: str) -> DataFrame:
    """Count documents per patient and name spelling, for names that contain `word`."""
    return (
        documents.groupBy("id_patient", "nom_patient")
        .agg(
            count("*").alias("documents"), F.max("horodatageIngestion").alias("last_at")
        )
        .where(has_word(col("nom_patient"), word))
    )


def hourly_volume(records: DataFrame) -> DataFrame:
    """Count normal and abnormal records per hour, zero-filling gaps in the observed range."""
    hourly_counts = pin(
        records.groupBy(period_number("horodatageIngestion", HOUR).alias("hour")).agg(
            count_if(~col("anomalie_detectee")).alias("normal"),
            count_if("anomalie_detectee").alias("abnormal"),
        )
    )
    all_hours = (
        hourly_counts.selectExpr("min(hour) AS first", "max(hour) AS last")
        .selectExpr("explode(sequence(first, last, 24)) AS start", "last")
        .selectExpr("explode(sequence(start, least(start + 23, last))) AS hour")
    )
    return all_hours.join(hourly_counts, "hour", "left").select(
        period_start(col("hour"), HOUR).alias("hour_start"),
        zeroifnull("normal").alias("normal"),
        zeroifnull("abnormal").alias("abnormal"),
        expr("abnormal / (normal + abnormal) AS abnormal_share"),
    )


def counts_by_category(records: DataFrame) -> DataFrame:
    """Count records and patients by alert level and category, with level subtotals and a total."""
    per_patient = records.groupBy(
        "niveau_alerte",
        col("categorie_pression_arterielle").alias("categorie"),
        "score_risque",
        null_if_empty("id_patient").alias("patient"),
    ).count()
    keys = ["niveau_alerte", "categorie"]
    totals = per_patient.rollup(*keys).agg(
        F.sum("count").alias("observations"),
        count_distinct("patient").alias("patients"),
        expr("sum(score_risque * count) / sum(count) AS mean_risk"),
    )
    share_expr = "try_divide(observations, max(observations) OVER ()) AS share"
    summary = with_grand_total(totals.fillna(ALL), keys, ["observations", "patients"])
    return summary.selectExpr("* EXCEPT (mean_risk)", share_expr, "mean_risk")


def with_grand_total(
    rollup: DataFrame, keys: list[str], count_cols: list[str]
) -> DataFrame:
    """Ensure a grand total row exists, with zero `count_cols` if the rollup's input was empty."""
    total_row = rollup.sparkSession.range(1).select(
        *(lit(ALL).alias(key) for key in keys)
    )
    return rollup.join(total_row, keys, "full").fillna(0, count_cols)


def counts_by_patient(records: DataFrame) -> DataFrame:
    """Count each patient's records by category and include their latest classification."""
    category = col("categorie_pression_arterielle")
    classification = struct(
        category.alias("last_categorie"),
        col("indicateur_tendance").alias("last_tendance"),
        col("lecture_pa").alias("last_lecture_pa"),
    )
    return (
        records.groupBy("id_patient")
        .agg(
            count("*").alias("observations"),
            *(
                count_if(category == name).alias(column)
                for column, name in _CATEGORY_COLUMNS.items()
            ),
            F.max("score_risque").alias("max_risk"),
            max_by(classification, struct(*RECORD_ARRIVAL_ORDER)).alias("verdict"),
        )
        .selectExpr("* EXCEPT (verdict)", "verdict.*")
    )


def counts_by_practitioner(records: DataFrame, practitioners: DataFrame) -> DataFrame:
    """Summarise the workload of each practitioner on the staff list or referenced by a record."""
    alert_level = col("niveau_alerte")
    workload = records.groupBy(
        coalesce("id_praticien", lit("")).alias("id_praticien")
    ).agg(
        count("*").alias("observations"),
        count_distinct(null_if_empty("id_patient")).alias("patients"),
        count_if(clinical.is_alert_level(alert_level)).alias("alerts"),
        count_if(alert_level == clinical.CRITICAL).alias("critical"),
    )
    staff = practitioners.withColumn("listed", lit(True))
    return staff.join(workload, "id_praticien", "full").select(
        "id_praticien",
        isnotnull("listed").alias("listed"),
        "nom_praticien",
        *(zeroifnull(name).alias(name) for name in workload.columns[1:]),
        expr("alerts / observations AS alert_share"),
    )


def recent_history(records: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return each patient's latest systolic values, oldest first, and the next trend baseline.

    Records are salted first, and each salt bucket is counted and truncated to `length` separately.
    This bounds the list collected per patient, however many records they have.
    """
    salted_window = Window.partitionBy(
        "id_patient", pmod(xxhash64(*ORIGIN), lit(_HISTORY_SALTS))
    )
    rank_window = salted_window.orderBy(*(desc(name) for name in RECORD_ARRIVAL_ORDER))
    candidates = collect_list(struct(*RECORD_ARRIVAL_ORDER, "pression_systolique"))
    latest_values = F.slice(sort_array(candidates, asc=False), 1, length)[
        "pression_systolique"
    ]
    return (
        records.withColumns(
            {
                "rank": row_number().over(rank_window),
                "size": count("*").over(salted_window),
            }
        )
        .where(col("rank") <= length)
        .groupBy("id_patient")
        .agg(
            latest_values.alias("newest"),
            F.sum(when(col("rank") == 1, col("size"))).alias("observations"),
            F.max("horodatageIngestion").alias("last_at"),
        )
        .select(
            "id_patient",
            reverse("newest").alias("history"),
            "observations",
            "last_at",
            mean_of_previous(col("newest")).alias("next_reference"),
        )
    )
