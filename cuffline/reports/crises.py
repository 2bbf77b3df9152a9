"""Reports on sustained crises, built from readings labelled by the crisis rule."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lit, struct, when

from cuffline.functions import clinical
from cuffline.functions.times import DAY, MICROS_PER_SECOND, period_number
from cuffline.operators.crises import crisis_duration_seconds
from cuffline.operators.crisis_rule import READINGS_TO_START
from cuffline.operators.sequences import time_slice, with_running_sums
from cuffline.operators.tasks import repartition_by_key
from cuffline.schemas import READING_ARRIVAL_ORDER
from cuffline.storage import pin

LEAD_UP_SECONDS = 120


def build_episodes(labelled_readings: DataFrame) -> DataFrame:
    """Return one row per crisis, numbered per patient, with its end time and peak pressures."""

    def value_at_event(event: str, column: str) -> Column:
        return F.max(when(col("event") == event, col(column)))

    def peak_pressure(column: str) -> Column:
        return F.max(when(col("flagged"), col(column))).alias(f"peak_{column}")

    crises = pin(
        labelled_readings.where("start_id IS NOT NULL")
        .groupBy(col("start_id").alias("start_reading_id"), "id_patient")
        .agg(
            value_at_event("START", "id_praticien").alias("id_praticien"),
            lit(1).cast("bigint").alias("episode_no"),
            value_at_event("START", "received_at").alias("started_at"),
            crisis_duration_seconds(
                value_at_event("START", "duree_crise_secondes")
            ).alias("planned_seconds"),
            value_at_event("END", "received_at").alias("ended_at"),
            value_at_event("END", "received_at").isNull().alias("still_open"),
            count_if("flagged").alias("flagged_readings"),
            peak_pressure("systolique"),
            peak_pressure("diastolique"),
        )
    )
    return with_running_sums(
        crises,
        keys=["id_patient"],
        order=["started_at", "start_reading_id"],
        slice_of=period_number("started_at", DAY),
        amounts={"episode_no": col("episode_no")},
    )


def abnormal_runs(usable_readings: DataFrame) -> DataFrame:
    """Find each patient's runs of consecutive crisis-level readings (gaps and islands).

    The running count of non-crisis readings serves as the run ID.
    """
    is_crisis = clinical.is_crisis_level(col("systolique"), col("diastolique"))
    run_increments = {"run": (~is_crisis).cast("bigint")}
    arrival_key = struct(*READING_ARRIVAL_ORDER)
    return (
        with_running_sums(
            usable_readings,
            ["id_patient"],
            READING_ARRIVAL_ORDER,
            time_slice("received_at"),
            run_increments,
        )
        .where(is_crisis)
        .groupBy("id_patient", "run")
        .agg(
            F.min(arrival_key).alias("first"),
            F.max(arrival_key).alias("last"),
            count("*").alias("readings"),
            F.max("systolique").alias("peak_systolique"),
        )
        .selectExpr(
            "first.reading_id AS first_reading_id",
            "id_patient",
            "last.reading_id AS last_reading_id",
            "first.received_at AS first_at",
            "last.received_at AS last_at",
            "readings",
            "peak_systolique",
            f"readings >= {READINGS_TO_START} AS sustained",
        )
    )


def count_concurrent_crises(labelled_readings: DataFrame) -> DataFrame:
    """Count the active crises at each crisis start, overall and for the same practitioner.

    Uses a sweep line (+1 at each start, -1 at each deadline) to avoid a self-join.
    """
    starts = pin(
        labelled_readings.where("event = 'START'").select(
            "start_id", "id_praticien", "started", "deadline"
        )
    )
    boundary_events = starts.selectExpr(
        "start_id",
        "id_praticien",
        "stack(2, true, started, false, greatest(started, deadline)) AS (is_start, at)",
    ).selectExpr(
        "* EXCEPT (at)",
        "timestamp_micros(at) AS at",
        "explode(array_distinct(array(NULL, id_praticien))) AS scope",
    )
    deltas = {"level": expr("IF(is_start, 1L, -1L)")}
    return (
        with_running_sums(boundary_events, ["scope"], ["at"], time_slice("at"), deltas)
        .where("is_start")
        .groupBy(
            col("start_id").alias("start_reading_id"),
            "id_praticien",
            col("at").alias("started_at"),
        )
        .agg(
            expr("max(level) FILTER (WHERE scope IS NULL) AS running"),
            expr(
                "max(level) FILTER (WHERE scope IS NOT NULL) AS running_same_practitioner"
            ),
        )
    )


def alert_lead_time(
    classified_readings: DataFrame,
    lookback_seconds: int = LEAD_UP_SECONDS,
    tasks: int = 0,
) -> DataFrame:
    """Summarise the readings and urgent alerts in the `lookback_seconds` before each crisis.

    Time is bucketed by the lookback length, so each lookback covers the beginning of the crisis
    start's bucket and the end of the previous one. A probe row in the previous bucket marks where
    the lookback begins, so two running aggregates cover both parts without a range join. `tasks`,
    from `task_count`, sets the number of shuffle partitions.
    """
    bucket_micros = lookback_seconds * MICROS_PER_SECOND
    timeline = classified_readings.selectExpr(
        "*", "explode(IF(event = 'START', array(false, true), array(false))) AS probe"
    ).selectExpr(
        "id_patient",
        "probe",
        f"unix_micros(received_at) - IF(probe, {bucket_micros}L, 0) AS at",
        "IF(event = 'START', reading_id, NULL) AS start_reading_id",
        "IF(probe, NULL, reading_id) AS reading_id",
        "IF(probe, NULL, systolique) AS systolique",
        f"NOT probe AND niveau_alerte IN {clinical.URGENT_LEVELS} AS warning",
    )
    bucket_window = Window.partitionBy("id_patient", "bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    asc_window = bucket_window.orderBy("at", "reading_id")
    desc_window = bucket_window.orderBy(desc("at"), desc("reading_id"))
    metrics = {
        "readings": count("systolique"),
        "warnings": count_if("warning"),
        "first_warning": F.min(when(col("warning"), col("at"))),
        "lowest": F.min("systolique"),
    }
    partial_aggregates = {
        name: when(col("probe"), metric.over(desc_window)).otherwise(
            metric.over(asc_window)
        )
        for name, metric in metrics.items()
    }
    bucketed = timeline.withColumn("bucket", expr(f"at - pmod(at, {bucket_micros}L)"))
    return (
        repartition_by_key(bucketed, tasks, "id_patient", "bucket")
        .withColumns(partial_aggregates)
        .where("start_reading_id IS NOT NULL")
        .groupBy("start_reading_id", "id_patient")
        .agg(
            F.sum("readings").alias("readings_before"),
            F.sum("warnings").alias("warnings"),
            ((F.max("at") - F.min("first_warning")) / MICROS_PER_SECOND).alias(
                "lead_seconds"
            ),
            F.min("lowest").alias("lowest_systolique"),
        )
    )
