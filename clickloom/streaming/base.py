"""Base class and sink table shared by the streaming jobs."""

import posixpath
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.sources.storage import replacing
from clickloom.sources.tables import read_or_empty


class StreamJob(ABC):
    """Base class for jobs that incrementally update a persisted result from a stream."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark = spark
        self.folder = job_dir

    @abstractmethod
    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as ``1 minute``, or else ``availableNow``."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer(stream_df).option(
            "checkpointLocation", self.path("checkpoint")
        )
        return writer.trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all input that has arrived since the last run and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, name)


class MicroBatchTable:
    """An append-only Parquet table partitioned by micro-batch ID.

    Writes are idempotent: a batch replayed after a restart overwrites its own partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema

    def append(self, batch_id: int, df: DataFrame) -> None:
        with replacing(self._spark, f"{self._path}/batch={batch_id}") as write_path:
            df.write.parquet(write_path)

    def read(self) -> DataFrame:
        return read_or_empty(self._spark, self._path, self._schema).drop("batch")
