"""Find observations whose patient is missing from the directory or listed under another name."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, pandas_udf, struct, when

from cuffline.functions.text import strip
from cuffline.operators.columns import add_pushdown_barrier, union_by_name
from cuffline.operators.sequences import time_slice, with_last_known
from cuffline.schemas import MESSAGE_ARRIVAL_ORDER, ORIGIN
from cuffline.storage import pin


def orphan_observations(records: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return records with no current patient, the cause, and whether the message key matches one.

    `latest_changes` contains the latest change for each patient, including deletes.
    """
    patients = pin(latest_changes.select("id_patient", "deleted"))
    active_keys = patients.where("NOT deleted").selectExpr(
        "id_patient AS msg_key", "true AS key_known"
    )
    cause = (
        when(col("id_patient") == "", "no_subject")
        .when(isnull("deleted"), "never_published")
        .when(col("deleted"), "deleted")
    )
    return (
        records.join(patients, "id_patient", "left")
        .withColumn("cause", cause)
        .where("cause IS NOT NULL")
        .join(active_keys, "msg_key", "left")
        .select(*ORIGIN, "id", "id_patient", "cause", "niveau_alerte", "key_known")
        .fillna(False, ["key_known"])
    )


def identity_mismatches(records: DataFrame, changes: DataFrame) -> DataFrame:
    """Return records whose patient names differ from the directory as of their arrival time."""
    name_cols = ("nom_patient", "prenom_patient", "nom_famille_patient")
    version = struct(*MESSAGE_ARRIVAL_ORDER, "deleted", "prenom", "nom").alias(
        "version"
    )
    timeline = pin(
        union_by_name(
            [
                records.where("id_patient != ''").select(
                    "id_patient", *MESSAGE_ARRIVAL_ORDER, *name_cols
                ),
                changes.select("id_patient", "received_at", version),
            ]
        ).withColumn("is_record", isnull("version"))
    )
    as_of = with_last_known(
        timeline,
        keys=["id_patient"],
        order=["received_at", "is_record"],
        slice_of=time_slice("received_at"),
        values={"known": col("version")},
    )
    candidates = as_of.where(
        "is_record AND NOT known.deleted"
        " AND (known.prenom != prenom_patient OR known.nom != nom_famille_patient)"
    )
    comparisons = candidates.select(
        *ORIGIN,
        "id_patient",
        col("known.received_at").alias("version_at"),
        "nom_patient",
        col("known.prenom").alias("directory_prenom"),
        col("known.nom").alias("directory_nom"),
        _names_differ("known.prenom", "prenom_patient").alias("given_differs"),
        _names_differ("known.nom", "nom_famille_patient").alias("family_differs"),
    )
    return add_pushdown_barrier(comparisons).where("given_differs OR family_differs")


def _names_differ(directory_col: str, record_col: str) -> Column:
    """Check whether two names differ after trimming, Unicode normalisation and lowercasing.

    Spark has no built-in Unicode normalisation, so this uses a UDF. Filter out exact matches first.
    """

    @pandas_udf("string")
    def normalise(names: pd.Series) -> pd.Series:
        return names.astype("string").str.normalize("NFC").str.lower()

    return coalesce(
        normalise(strip(col(directory_col))) != normalise(strip(col(record_col))),
        lit(False),
    )
