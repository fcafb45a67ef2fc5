"""Streaming jobs that ingest and score bid requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.fields import predicted_label
from clickloom.jobs.ingest import parsed_feed
from clickloom.models.base import ClickModel
from clickloom.operators.cleaning import RAW_COLUMNS, clean
from clickloom.operators.columns import select_required
from clickloom.operators.statistics import CleaningStatistics
from clickloom.sources.json_feed import FIELD_TYPES, REQUEST_FIELDS, column_name
from clickloom.streaming.base import MicroBatchTable, StreamJob


class FeedIngestion(StreamJob):
    """Parses a stream of lines into a typed table and quarantines malformed lines."""

    def __init__(
        self, spark: SparkSession, folder: str, fields: Sequence[str] = REQUEST_FIELDS
    ):
        super().__init__(spark, folder)
        self._fields = fields
        schema = ", ".join(
            f"{column_name(field)} {FIELD_TYPES[field]}" for field in fields
        )
        self._records = MicroBatchTable(spark, self.path("records"), schema)
        self._broken = MicroBatchTable(
            spark, self.path("quarantine"), "file_name string, raw_line string"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._records.read()

    def quarantine(self) -> DataFrame:
        """Return the ``file_name`` and ``raw_line`` of each malformed line."""
        return self._broken.read()

    def _store(self, lines: DataFrame, batch_id: int) -> None:
        with parsed_feed(lines, self._fields) as feed:
            self._records.append(batch_id, feed.records)
            if feed.n_broken:
                self._broken.append(batch_id, feed.broken)


class RequestScoring(StreamJob):
    """Appends a predicted label and probability for each request with a non-null ``os``.

    The cleaning statistics are fixed, so predictions don't depend on batch boundaries. Each batch
    is scored as a static DataFrame, so skewed price keys are detected and spread across partitions
    when the model is applied through a join.
    """

    _KEYS = ("request_id", "publisher_id")
    _SCHEMA = (
        "label boolean, request_id bigint, publisher_id bigint, probability double"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        model: ClickModel,
        statistics: CleaningStatistics,
        zone: str = "UTC",
    ):
        super().__init__(spark, folder)
        self._model = model
        self._statistics = statistics
        self._zone = zone
        self._predictions = MicroBatchTable(
            spark, self.path("predictions"), self._SCHEMA
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        requests = select_required(stream, [*self._KEYS, *RAW_COLUMNS])
        return requests.writeStream.foreachBatch(self._score)

    def result(self) -> DataFrame:
        return self._predictions.read()

    def _score(self, requests: DataFrame, batch_id: int) -> None:
        scored = self._model.score(
            clean(requests, self._statistics, self._KEYS, self._zone)
        )
        label = predicted_label(col("prediction")).alias("label")
        self._predictions.append(
            batch_id, scored.select(label, *self._KEYS, "probability")
        )
