"""Maintain the patient directory from its topic and use it to enrich the observation stream."""

from pyspark.sql import DataFrame

from cuffline.concurrency import run_concurrently
from cuffline.functions.times import utc_day
from cuffline.operators import directory
from cuffline.operators.observations import get_valid_records
from cuffline.schemas import MESSAGE, ORIGIN
from cuffline.sinks.changes import ChangeLog
from cuffline.sinks.daily import DailyPartitionedTable
from cuffline.storage import Location, pin
from cuffline.streaming.job import BatchwiseJob

ATTRIBUTED_OBSERVATION = {
    **ORIGIN,
    "id_patient": "string",
    "patient_known": "boolean",
    **directory.PATIENT_DETAILS,
    "id_praticien": "string",
    "practitioner_known": "boolean",
    "nom_praticien": "string",
}


class DirectoryUpsertJob(BatchwiseJob):
    """Applies upserts and deletes to the stored directory, regardless of arrival order."""

    def __init__(self, output: Location, progress: Location) -> None:
        super().__init__(progress)
        self.quarantine = DailyPartitionedTable(
            output / "quarantine", MESSAGE | {"reason": "string"}
        )
        self._deciding = ChangeLog(
            output / "patients", directory.CHANGE_SCHEMA, directory.deciding_changes
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = pin(directory.inspect_patient_messages(batch_df))
        effective_changes_df = directory.deciding_changes(directory.changes(parsed_df))
        rejected_df = parsed_df.where("reason IS NOT NULL").withColumn(
            "day", utc_day("received_at")
        )
        writes = [
            lambda: self._deciding.append(effective_changes_df, batch_id),
            lambda: self.quarantine.write(rejected_df, batch_id),
        ]
        run_concurrently(self.spark, writes)

    def read(self) -> DataFrame:
        return directory.current_patients(self._deciding.read())


class ObservationAttributionJob(BatchwiseJob):
    """Writes every valid observation, enriched from the patient and practitioner lookup tables."""

    def __init__(
        self,
        patients: DataFrame,
        practitioners: DataFrame,
        output: Location,
        progress: Location,
    ) -> None:
        super().__init__(progress)
        self.attributed = DailyPartitionedTable(output, ATTRIBUTED_OBSERVATION)
        self._registers = (patients, practitioners)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.attributed.write(
            directory.enrich_with_directory(
                get_valid_records(batch_df), *self._registers
            ),
            batch_id,
        )
