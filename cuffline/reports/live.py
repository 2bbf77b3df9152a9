"""Live dashboard built from the current contents of a consumer's sinks."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import avg, col, count_if, desc, lit, row_number

from cuffline.functions.text import extract_reference_id
from cuffline.functions.times import HOUR, period_number, period_start
from cuffline.operators.columns import union_by_name
from cuffline.reports import dashboard
from cuffline.sinks.layout import ConsumerSinks
from cuffline.storage import Location


def build_panels(
    output: Location, filters: Mapping[str, Mapping] | None = None, **criteria
) -> DataFrame:
    """Build the 'alerts' and 'hours' panels from the index and archive in a consumer's `output`.

    `criteria` are passed to `dashboard.document_filter` and pushed down to the scans of both
    stores. Each panel's rows are ranked newest first.

    `filters` are named sets of criteria that extend or override `criteria`. Each gets its own
    panels, identified by `filter_name`, and all filters share the same scans.
    """
    views = {
        name: {**criteria, **overrides}
        for name, overrides in (filters or {"": {}}).items()
    }
    conditions = {
        name: dashboard.document_filter(**view) for name, view in views.items()
    }
    has_unfiltered_view = any(
        all(value is None for value in view.values()) for view in views.values()
    )
    sinks = ConsumerSinks.under(output)
    practitioner_id = extract_reference_id(col("executant.reference"))
    archived = sinks.archive.read().withColumn("id_praticien", practitioner_id)
    indexed = sinks.index.search(
        None if has_unfiltered_view else reduce(or_, conditions.values())
    )
    archive_records, documents = (
        dashboard.apply_filters(df, conditions) for df in (archived, indexed)
    )
    panels = union_by_name(
        [
            _build_alerts_panel(documents),
            _build_hourly_panel(union_by_name([archive_records, documents])),
        ]
    )
    return panels if filters else panels.drop("filter_name")


def _build_alerts_panel(documents: DataFrame) -> DataFrame:
    return dashboard.latest_alerts(documents, per="filter_name").selectExpr(
        "filter_name",
        "'alerts' AS panel",
        "position",
        "horodatageIngestion AS ts",
        "id",
        "id_patient",
        "id_praticien",
        "categorie_pression_arterielle AS categorie",
        "double(pression_systolique) AS systolic",
        "double(pression_diastolique) AS diastolic",
    )


def _build_hourly_panel(records: DataFrame) -> DataFrame:
    """Compute record counts and mean pressures per filter and hour, omitting empty hours."""
    hour = period_start(period_number("horodatageIngestion", HOUR), HOUR)
    recency_rank = row_number().over(
        Window.partitionBy("filter_name").orderBy(desc("ts"))
    )
    return (
        records.groupBy("filter_name", hour.alias("ts"))
        .agg(
            avg("pression_systolique").alias("systolic"),
            avg("pression_diastolique").alias("diastolic"),
            count_if(~col("anomalie_detectee")).alias("normal"),
            count_if("anomalie_detectee").alias("abnormal"),
        )
        .withColumns({"panel": lit("hours"), "position": recency_rank})
    )
