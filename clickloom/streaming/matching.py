"""Stream-stream join of scores to their impressions.

Spark's built-in stream-stream join either drops rows behind a watermark or keeps unbounded state.
This job instead logs both sides to Parquet, partitioned by hour. Each micro-batch reads the
opposite side only from the partitions it can match, and filters those rows by its join keys.
Either side may arrive arbitrarily late, and the cost per batch doesn't grow with the history.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from clickloom.defaults import CLICK_THRESHOLD
from clickloom.functions.numbers import floor_divide
from clickloom.functions.times import MICROS_PER_SECOND, SECONDS_PER_HOUR
from clickloom.operators.frequencies import filter_not_null
from clickloom.operators.joins import join_by_size, join_salted
from clickloom.operators.pinning import checkpoint_with_size, scratch_tables
from clickloom.sources.storage import escape_glob, exists, archive_path
from clickloom.sources.tables import create_local_dataframe
from clickloom.streaming.base import MicroBatchTable, StreamJob

_LOG_SCHEMA = (
    "is_score boolean, row_id bigint, micros bigint, model_name string, score double,"
    " publisher_id bigint, os string, hour bigint, batch bigint"
)
_MATCH_SCHEMA = (
    "label boolean, row_id bigint, model_name string, publisher_id bigint, os string,"
    " delay_seconds bigint"
)


def union_scores_and_impressions(
    scores: DataFrame, impressions: DataFrame
) -> DataFrame:
    """Union both streams into the single input that :class:`ScoreImpressionJoin` expects."""
    score_side = filter_not_null(scores, "score").selectExpr(
        "true AS is_score",
        "row_id",
        "unix_micros(scored_at) AS micros",
        "model_name",
        "score",
    )
    impression_side = impressions.selectExpr(
        "false AS is_score",
        "row_id",
        "unix_micros(received_at) AS micros",
        "publisher_id",
        "os",
    )
    return score_side.unionByName(impression_side, allowMissingColumns=True)


class ScoreImpressionJoin(StreamJob):
    """Appends a row for each score produced at most ``max_delay`` seconds after its impression."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_delay: int = SECONDS_PER_HOUR,
        threshold: float = CLICK_THRESHOLD,
    ):
        super().__init__(spark, folder)
        self._max_delay = max_delay
        self._threshold = threshold
        self._log = self.path("arrivals")
        self._matches = MicroBatchTable(spark, self.path("matches"), _MATCH_SCHEMA)

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._match)

    def result(self) -> DataFrame:
        return self._matches.read()

    def _match(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the matches that this batch completes. Each is emitted by exactly one batch."""
        hour = floor_divide(col("micros"), SECONDS_PER_HOUR * MICROS_PER_SECOND)
        with scratch_tables() as materialize:
            new_events = materialize(
                batch_df.withColumns({"hour": hour, "batch": lit(batch_id)})
            )
            scores = new_events.where("is_score")
            impressions = new_events.where("NOT is_score")
            matches = self._pairs(scores, impressions)
            if batch_id:
                old_scores = materialize(
                    self._earlier_partners(impressions, batch_id, is_score=True)
                )
                old_impressions = self._earlier_partners(
                    scores, batch_id, is_score=False
                )
                matches = matches.union(self._pairs(old_scores, impressions))
                matches = matches.union(self._pairs(scores, old_impressions))
            self._matches.append(batch_id, matches)
            self._append_to_log(new_events, batch_id)

    def _append_to_log(self, new_events: DataFrame, batch_id: int) -> None:
        """Append events to the log as one file per hour partition, or more for large partitions.

        A retry first archives any output of the interrupted attempt, committed or not.
        """
        batch_partitions = (
            f"hour={hour}/batch={batch_id}" for hour in _get_distinct_hours(new_events)
        )
        for folder in ("_temporary", *batch_partitions):
            archive_path(self.spark, f"{self._log}/{folder}")
        by_hour = new_events.hint("rebalance", "hour").sortWithinPartitions(
            "hour", "batch", "is_score"
        )
        by_hour.write.partitionBy("hour", "batch").parquet(self._log, mode="append")

    def _earlier_partners(
        self, new_events: DataFrame, batch_id: int, is_score: bool
    ) -> DataFrame:
        """Read logged scores or impressions with a matching join key from the hours in range."""
        max_offset = math.ceil(self._max_delay / SECONDS_PER_HOUR)
        direction = 1 if is_score else -1
        hours = {
            hour + direction * offset
            for hour in _get_distinct_hours(new_events)
            for offset in range(max_offset + 1)
        }
        partition_paths = [f"{self._log}/hour={hour}" for hour in sorted(hours)]
        existing_paths = [
            escape_glob(path) for path in partition_paths if exists(self.spark, path)
        ]
        if not existing_paths:
            return create_local_dataframe(self.spark, [], _LOG_SCHEMA)
        logged_events = (
            self.spark.read.schema(_LOG_SCHEMA)
            .option("basePath", self._log)
            .parquet(*existing_paths)
        )
        candidates = logged_events.where(
            (col("is_score") == is_score) & (col("batch") < batch_id)
        )
        return join_by_size(
            candidates,
            checkpoint_with_size(new_events.select("row_id").distinct()),
            "row_id",
            "inner",
        )

    def _pairs(self, scores: DataFrame, impressions: DataFrame) -> DataFrame:
        joined = join_salted(
            scores.selectExpr("row_id", "model_name", "score", "micros AS scored"),
            impressions.selectExpr(
                "row_id", "publisher_id", "os", "micros AS received"
            ),
            "row_id",
            "inner",
        )
        delay = col("scored") - col("received")
        return joined.where(
            delay.between(0, self._max_delay * MICROS_PER_SECOND)
        ).select(
            (col("score") > self._threshold).alias("label"),
            "row_id",
            "model_name",
            "publisher_id",
            "os",
            floor_divide(delay, MICROS_PER_SECOND).alias("delay_seconds"),
        )


def _get_distinct_hours(df: DataFrame) -> list[int]:
    return [
        row.hour
        for row in filter_not_null(df, "hour").select("hour").distinct().collect()
    ]
