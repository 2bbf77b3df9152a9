"""Explicit schemas for all job inputs and outputs."""

from collections.abc import Mapping

Fields = Mapping[str, str]


def to_ddl(fields: Fields) -> str:
    """Convert a field mapping to a Spark DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in fields.items())


ORIGIN = {"msg_partition": "bigint", "msg_offset": "bigint"}

# Sort keys that define the arrival order of messages, readings and records.
MESSAGE_ARRIVAL_ORDER = ("received_at", "msg_partition", "msg_offset")
READING_ARRIVAL_ORDER = ("received_at", "reading_id")
RECORD_ARRIVAL_ORDER = ("horodatageIngestion", "msg_partition", "msg_offset")

MESSAGE = {
    **ORIGIN,
    "topic": "string",
    "received_at": "timestamp",
    "msg_key": "string",
    "msg_value": "string",
}

READING = {
    "reading_id": "bigint",
    "id_patient": "string",
    "id_praticien": "string",
    "measured_at": "timestamp",
    "received_at": "timestamp",
    "systolique": "int",
    "diastolique": "int",
    "niveau_stress": "int",
    "duree_crise_secondes": "double",
}

QUARANTINED_READING = {
    **READING,
    "reason": "string",
    "profile_reason": "string",
    "held_rows": "bigint",
}

PROFILE = {
    "id_patient": "string",
    "prenom": "string",
    "nom": "string",
    "genre": "string",
    "age": "int",
    "imc": "double",
    "taille": "double",
    "moyenne_sys": "double",
    "moyenne_dia": "double",
    "ecart_type_sys": "double",
    "ecart_type_dia": "double",
    "correlation": "double",
}

PRACTITIONER = {"id_praticien": "string", "nom_praticien": "string"}

STATE_ENTRY = {"state_key": "string", "state_json": "string", "saved_at": "timestamp"}

CRISIS_STATE = {
    "en_crise": "boolean",
    "compteur_mesures_anormales": "bigint",
    "ts_debut_crise": "double",
    "duree_crise_secondes": "double",
}

COMMIT = {"group_id": "string", **ORIGIN, "committed_at": "timestamp"}

OUTAGE = {"sink": "string", "down_from": "timestamp", "down_until": "timestamp"}

# An enriched observation without its raw document, as stored in the archive.
LIGHT_RECORD = {
    "id": "string",
    "typeRessource": "string",
    "statut": "string",
    "dateTimeEffective": "string",
    "dateEmise": "string",
    "horodatageIngestion": "timestamp",
    "id_patient": "string",
    "nom_patient": "string",
    "prenom_patient": "string",
    "nom_famille_patient": "string",
    "genre_patient": "string",
    "age_patient": "bigint",
    "groupe_age_patient": "string",
    "imc_patient": "double",
    "poids_patient": "double",
    "taille_patient": "double",
    "executant": "struct<reference:string,display:string>",
    "pression_systolique": "int",
    "pression_diastolique": "int",
    "pression_systolique_ajustee": "double",
    "pression_diastolique_ajustee": "double",
    "lecture_pa": "string",
    "niveau_stress": "bigint",
    "impact_stress_systolique": "double",
    "categorie_pression_arterielle": "string",
    "type_anomalie": "string",
    "anomalie_detectee": "boolean",
    "score_risque": "double",
    "niveau_alerte": "string",
    "indicateur_tendance": "string",
}

RECORD = {**LIGHT_RECORD, "observation_complete": "string"}

ANNOTATION = {"ml_proba": "double", "ml_prediction": "boolean"}

ALERT = {
    "ts": "timestamp",
    "id_patient": "string",
    "nom_patient": "string",
    "pa": "string",
    "categorie": "string",
    "type_anomalie": "string",
    "niveau_alerte": "string",
    "score_risque": "double",
    "tendance": "string",
    "niveau_stress": "bigint",
}

DEAD_LETTER = {
    "ts_echec": "timestamp",
    "reason": "string",
    "stage": "string",
    "raison": "string",
    "topic_original": "string",
    "partition": "bigint",
    "offset": "bigint",
    "cle": "string",
    "valeur": "string",
}

# The dead letter of a valid message also records the sinks it did not reach and its trend.
UNDELIVERED = {**DEAD_LETTER, "missed": "array<string>", "tendance": "string"}

INDEX_DOCUMENT = {
    **ORIGIN,
    **RECORD,
    "age_patient": "int",
    "niveau_stress": "int",
    "id_praticien": "string",
    "effective_at": "timestamp",
    "issued_at": "timestamp",
}

INDEX_REJECT = {**ORIGIN, **RECORD, "failed_field": "string"}

TREND_HISTORY = {
    "id_patient": "string",
    "received_at": "timestamp",
    **ORIGIN,
    "pression_systolique": "int",
}
