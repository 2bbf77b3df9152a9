"""Parse, validate and enrich raw Observation messages without a shuffle."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat_ws,
    exists,
    isnotnull,
    lit,
    struct,
    try_variant_get,
    when,
)

from cuffline.functions import clinical, json_values, resources
from cuffline.functions.text import null_if_empty, extract_reference_id, strip
from cuffline.functions.times import utc_day
from cuffline.operators.columns import Stages, with_staged_columns, add_pushdown_barrier
from cuffline.operators.decoding import with_envelope
from cuffline.schemas import to_ddl

# Maps each header column to its top-level JSON field.
HEADER_MEMBERS = {
    "resource_type": "resourceType",
    "id": "id",
    "status": "status",
    "effective": "effectiveDateTime",
    "issued": "issued",
}

_RECORD_COLUMN_NAMES = {
    "resource_type": "typeRessource",
    "status": "statut",
    "effective": "dateTimeEffective",
    "issued": "dateEmise",
    "msg_value": "observation_complete",
}

_COMPONENT_DDL = (
    "struct<code:struct<coding:variant>,valueQuantity:struct<value:variant>>"
)
_EXTENSION_DDL = f"struct<url:string,{to_ddl(dict.fromkeys(resources.EXTENSION_VALUE_TYPES, 'variant'))}>"
_REFERENCE_DDL = "struct<reference:variant,display:variant>"

_SLOT_READERS = {
    "valueString": json_values.exact_string,
    "valueInteger": json_values.lenient_integer,
    "valueDecimal": json_values.lenient_number,
}


def inspect_messages(messages: DataFrame) -> DataFrame:
    """Parse and validate each message, setting a rejection `reason` if it is invalid.

    Adds `kind`, the header columns, both pressures, the patient attributes, the references and
    the producer's `crisis_marked` flag. Only the columns that the caller selects are computed.
    """
    parsed_messages = with_staged_columns(with_envelope(messages), _inspection_stages())
    return add_pushdown_barrier(
        parsed_messages.drop(
            "_void_id", "_components", "_extensions", "_subject", "_performer"
        )
    )


def enrich(parsed_messages: DataFrame) -> DataFrame:
    """Add `day` and all record fields except the trend. Values are undefined for rejected rows."""
    return with_staged_columns(
        parsed_messages.drop("envelope").withColumnsRenamed(_RECORD_COLUMN_NAMES),
        _enrichment_stages(),
    )


def get_valid_records(messages: DataFrame) -> DataFrame:
    """Return an enriched record for each valid message, without the trend."""
    return enrich(inspect_messages(messages).where("reason IS NULL"))


@cache
def _inspection_stages() -> Stages:
    envelope = col("envelope")
    raw_columns = {
        **{
            name: json_values.extract_field(envelope, path)
            for name, path in HEADER_MEMBERS.items()
        },
        "_components": json_values.extract_objects(
            envelope, "component", _COMPONENT_DDL
        ),
        "_extensions": json_values.extract_objects(
            envelope, "extension", _EXTENSION_DDL
        ),
        "_subject": json_values.extract_first_object(
            envelope, "subject", _REFERENCE_DDL
        )["reference"],
        "_performer": json_values.extract_first_object(
            envelope, "performer", _REFERENCE_DDL
        ),
    }
    typed_columns = {
        **{name: json_values.as_text(col(name)) for name in HEADER_MEMBERS},
        "_void_id": json_values.is_falsy(col("id")),
        "systolique": _extract_pressure(resources.SYSTOLIC_CODE),
        "diastolique": _extract_pressure(resources.DIASTOLIC_CODE),
        **{
            name: _extract_attribute(spec)
            for name, spec in resources.PATIENT_EXTENSIONS.items()
        },
        "crisis_marked": _extract_crisis_mark(),
        "id_patient": coalesce(
            extract_reference_id(_extract_string("_subject")), lit("")
        ),
        "executant": struct(
            _extract_string("_performer.reference").alias("reference"),
            _extract_string("_performer.display").alias("display"),
        ),
    }
    derived_columns = {
        "nom_patient": strip(concat_ws(" ", "prenom_patient", "nom_famille_patient")),
        "id_praticien": extract_reference_id(col("executant.reference")),
        "routing_key": coalesce(null_if_empty("id_patient"), "id"),
        "reason": _rejection_reason(),
    }
    return raw_columns, typed_columns, derived_columns


@cache
def _enrichment_stages() -> Stages:
    systolic = col("systolique")
    diastolic = col("diastolique")
    impact = col("impact_stress_systolique")
    systolic_adjusted = col("pression_systolique_ajustee")
    diastolic_adjusted = clinical.adjusted_diastolic(
        diastolic, impact, systolic_adjusted
    )
    category = clinical.classify_blood_pressure(
        systolic_adjusted, col("pression_diastolique_ajustee")
    )
    return (
        {
            "day": utc_day("received_at"),
            "horodatageIngestion": col("received_at"),
            "pression_systolique": systolic.try_cast("int"),
            "pression_diastolique": diastolic.try_cast("int"),
            "impact_stress_systolique": clinical.stress_impact(col("niveau_stress")),
        },
        {
            "lecture_pa": clinical.format_reading(
                "pression_systolique", "pression_diastolique"
            ),
            "pression_systolique_ajustee": clinical.adjusted_systolic(systolic, impact),
        },
        {"pression_diastolique_ajustee": diastolic_adjusted},
        {"categorie_pression_arterielle": category},
        clinical.build_risk_columns(col("categorie_pression_arterielle")),
    )


def _extract_string(column_name: str) -> Column:
    return json_values.exact_string(col(column_name))


def _last_non_null(
    items: Column, extract_value: Callable[[Column], Column], default: Column
) -> Column:
    return aggregate(
        items, default, lambda acc, item: coalesce(extract_value(item), acc)
    )


def _extract_pressure(code: str) -> Column:
    def has_code(component: Column) -> Column:
        coding = component["code"]["coding"]
        first_code = coalesce(
            try_variant_get(coding, "$[0].code", "string"),
            try_variant_get(coding, "$.code", "string"),
        )
        return first_code == code

    return _last_non_null(
        F.filter("_components", has_code),
        lambda component: json_values.lenient_number(
            component["valueQuantity"]["value"]
        ),
        lit(None).cast("double"),
    )


def _extract_attribute(spec: resources.ExtensionSpec) -> Column:
    return _last_non_null(
        F.filter("_extensions", lambda item: item["url"].endswith(spec.suffix)),
        lambda item: _SLOT_READERS[spec.slot](item[spec.slot]),
        lit(spec.default).cast(resources.EXTENSION_VALUE_TYPES[spec.slot]),
    )


def _extract_crisis_mark() -> Column:
    suffix, value_field, default = resources.CRISIS_EXTENSION
    has_crisis_flag = exists(
        "_extensions",
        lambda item: item["url"].endswith(suffix)
        & json_values.exact_boolean(item[value_field]),
    )
    return coalesce(has_crisis_flag, lit(default))


def _has_mistyped_url() -> Column:
    """Check whether any extension URL is a truthy non-string value.

    Only a string can start with 'http', so types are checked only if some URL lacks that prefix.
    """
    has_non_http_url = exists(
        "_extensions", lambda item: ~item["url"].startswith("http")
    )
    urls = json_values.extract_objects(
        col("envelope"), "extension", "struct<url:variant>"
    )["url"]
    return has_non_http_url & exists(
        urls,
        lambda url: json_values.exact_string(url).isNull() & ~json_values.is_falsy(url),
    )


def _rejection_reason() -> Column:
    systolic = col("systolique")
    diastolic = col("diastolique")
    has_mistyped_subject = isnotnull("_subject") & _extract_string("_subject").isNull()
    return (
        when(col("kind") != "object", col("kind"))
        .when(~col("resource_type").eqNullSafe("Observation"), "type")
        .when(col("_void_id"), "id")
        .when(systolic.isNull() | diastolic.isNull(), "comp")
        .when(~clinical.in_range(systolic, diastolic), "range")
        .when(~clinical.has_valid_pulse_pressure(systolic, diastolic), "gap")
        .when(_has_mistyped_url() | has_mistyped_subject, "enrich")
    )
