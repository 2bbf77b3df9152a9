"""Build HL7 FHIR R4 resources as JSON strings from flat columns."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, concat, lit, struct, to_json, when

from cuffline.functions.clinical import DEFAULT_STRESS
from cuffline.functions.text import split_first_word
from cuffline.functions.times import format_iso

# Code systems and the codes used from them.
LOINC = "http://loinc.org"
UCUM = "http://unitsofmeasure.org"
OBSERVATION_CATEGORIES = "http://terminology.hl7.org/CodeSystem/observation-category"
LOCAL_NAMESPACE = "http://example.org/fhir"
PANEL_CODE = "85354-9"
SYSTOLIC_CODE = "8480-6"
DIASTOLIC_CODE = "8462-4"

# Reference year for ages in the patient register.
REGISTER_YEAR = 2026


class ExtensionSpec(NamedTuple):
    """A FHIR extension's URL suffix, value[x] field name, and default value when absent."""

    suffix: str
    slot: str
    default: str | int | float | bool


# Patient context extensions, keyed by the record column they populate.
PATIENT_EXTENSIONS = {
    "prenom_patient": ExtensionSpec("/patient-prenom", "valueString", "Inconnu"),
    "nom_famille_patient": ExtensionSpec("/patient-nom", "valueString", "Patient"),
    "genre_patient": ExtensionSpec("/patient-genre", "valueString", "H"),
    "age_patient": ExtensionSpec("/patient-age", "valueInteger", 0),
    "groupe_age_patient": ExtensionSpec("/patient-groupe-age", "valueString", "adulte"),
    "niveau_stress": ExtensionSpec("/niveau-stress", "valueInteger", DEFAULT_STRESS),
    "imc_patient": ExtensionSpec("/patient-imc", "valueDecimal", 22.0),
    "poids_patient": ExtensionSpec("/patient-poids", "valueDecimal", 70.0),
    "taille_patient": ExtensionSpec("/patient-taille", "valueDecimal", 1.7),
}
CRISIS_EXTENSION = ExtensionSpec("/crise-hypertensive", "valueBoolean", False)

EXTENSION_VALUE_TYPES = {
    "valueString": "string",
    "valueInteger": "bigint",
    "valueDecimal": "double",
    "valueBoolean": "boolean",
}


def build_patient_resource(
    patient_id: Column, given: Column, family: Column, gender: Column, age: Column
) -> Column:
    """Build a Patient resource. The register only stores ages, so birth dates use January 1."""
    birth_date = concat((REGISTER_YEAR - age).cast("string"), lit("-01-01"))
    return to_json(
        _build_struct(
            resourceType="Patient",
            id=patient_id,
            identifier=_build_identifiers("patients", patient_id),
            name=_build_official_names(given, family),
            gender=gender,
            birthDate=birth_date,
        )
    )


def build_practitioner_resource(
    practitioner_id: Column, display_name: Column
) -> Column:
    """Build a Practitioner resource.

    The first word of the display name is used as the given name and the rest as the family name.
    """
    first_word, rest = split_first_word(display_name)
    given = coalesce(first_word, lit("Prénom"))
    family = coalesce(rest, lit("Nom"))
    return to_json(
        _build_struct(
            resourceType="Practitioner",
            id=practitioner_id,
            identifier=_build_identifiers("practitioners", practitioner_id),
            name=_build_official_names(given, family, prefix=["Dr"]),
        )
    )


def build_reference(resource_type: str, resource_id: Column, display: Column) -> Column:
    """Build a resource reference, or return null if the id is null."""
    reference = concat(lit(f"{resource_type}/"), resource_id)
    return when(
        resource_id.isNotNull(), _build_struct(reference=reference, display=display)
    )


def build_observation_resource(
    observation_id: Column,
    subject: Column,
    performer: Column,
    measured_at: Column,
    systolic: Column,
    diastolic: Column,
    context: dict[str, Column],
    in_crisis: Column,
) -> Column:
    """Build a blood-pressure panel Observation. `context` needs every `PATIENT_EXTENSIONS` key."""
    extensions = [
        _build_extension(spec, context[name])
        for name, spec in PATIENT_EXTENSIONS.items()
    ]
    extensions_with_crisis = array(
        *extensions, _build_extension(CRISIS_EXTENSION, lit(True))
    )
    measured_at_iso = format_iso(measured_at)
    vital_signs = _build_codeable_concept(
        OBSERVATION_CATEGORIES, "vital-signs", "Vital Signs"
    )
    return to_json(
        _build_struct(
            resourceType="Observation",
            id=observation_id,
            status="final",
            category=array(vital_signs),
            code=_build_codeable_concept(LOINC, PANEL_CODE, "Blood pressure panel"),
            subject=subject,
            performer=F.slice(array(performer), 1, performer.isNotNull().cast("int")),
            effectiveDateTime=measured_at_iso,
            issued=measured_at_iso,
            component=array(
                _build_component(SYSTOLIC_CODE, "Systolic blood pressure", systolic),
                _build_component(DIASTOLIC_CODE, "Diastolic blood pressure", diastolic),
            ),
            extension=F.slice(
                extensions_with_crisis, 1, in_crisis.cast("int") + len(extensions)
            ),
        ),
        {"ignoreNullFields": "true"},
    )


def _build_struct(**fields) -> Column:
    return struct(*(lit(value).alias(name) for name, value in fields.items()))


def _build_identifiers(system_name: str, value: Column) -> Column:
    return array(
        _build_struct(
            system=f"{LOCAL_NAMESPACE}/identifiers/{system_name}", value=value
        )
    )


def _build_official_names(given: Column, family: Column, **extra_fields) -> Column:
    return array(
        _build_struct(use="official", family=family, given=array(given), **extra_fields)
    )


def _build_codeable_concept(system: str, code: str, display: str) -> Column:
    return _build_struct(
        coding=array(_build_struct(system=system, code=code, display=display)),
        text=display,
    )


def _build_component(code: str, display: str, pressure: Column) -> Column:
    quantity = _build_struct(value=pressure, unit="mmHg", system=UCUM, code="mm[Hg]")
    return _build_struct(
        code=_build_codeable_concept(LOINC, code, display), valueQuantity=quantity
    )


def _build_extension(spec: ExtensionSpec, value: Column) -> Column:
    """Build an extension. Array elements share one schema, so unused value[x] fields are null."""
    value_fields = dict.fromkeys(EXTENSION_VALUE_TYPES) | {
        spec.slot: value.cast(EXTENSION_VALUE_TYPES[spec.slot])
    }
    return _build_struct(
        url=f"{LOCAL_NAMESPACE}/StructureDefinition{spec.suffix}", **value_fields
    )
