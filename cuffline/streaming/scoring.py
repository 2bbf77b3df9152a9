"""Annotate a stream of observations with predictions from a saved model."""

from pyspark.sql import DataFrame

from cuffline import schemas
from cuffline.concurrency import run_concurrently
from cuffline.ml.classifier import Classifier
from cuffline.ml.features import record_features
from cuffline.operators.observations import get_valid_records
from cuffline.operators.trend import trend_history, with_trend
from cuffline.sinks.changes import ChangeLog
from cuffline.sinks.daily import DailyPartitionedTable
from cuffline.storage import Location, pin
from cuffline.streaming.consumer import Annotate
from cuffline.streaming.job import BatchwiseJob


def load_annotator(model_dir: Location, progress: Location) -> Annotate:
    """Load the model as a scoring function. Raise if the job first ran with a different model."""
    classifier = Classifier.load(model_dir)
    model_id_file = progress / "model-id"
    if not model_id_file.exists():
        model_id_file.write_text(classifier.model.uid)
    elif model_id_file.read_text() != classifier.model.uid:
        raise ValueError(f"the job at {progress} was started with another model")
    return lambda records: classifier.score(record_features(records))


class ScoringJob(BatchwiseJob):
    """Writes every valid record with its predicted probability and rule-based classification."""

    def __init__(
        self, model_dir: Location, output: Location, progress: Location
    ) -> None:
        super().__init__(progress)
        self.scored = DailyPartitionedTable(
            output, schemas.ORIGIN | schemas.LIGHT_RECORD | schemas.ANNOTATION
        )
        self._history = ChangeLog(
            progress / "trend-history", schemas.TREND_HISTORY, trend_history
        )
        self._annotate = load_annotator(model_dir, progress)

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        valid_records = get_valid_records(batch).drop("observation_complete")
        records = pin(with_trend(valid_records, self._history.read(before=batch_id)))
        writes = [
            lambda: self.scored.write(self._annotate(records), batch_id),
            lambda: self._history.append(trend_history(records), batch_id),
        ]
        run_concurrently(self.spark, writes)
