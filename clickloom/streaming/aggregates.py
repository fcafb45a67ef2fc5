"""Running aggregates of impressions and scores.

Each micro-batch is aggregated into counts that are merged into a persisted table. The merge is
order-independent, so rows may arrive arbitrarily late and earlier input is never reprocessed.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, unix_seconds
from pyspark.sql.streaming import DataStreamWriter

from clickloom.defaults import CLICK_THRESHOLD, MIN_CATEGORY_ROWS
from clickloom.functions.fields import click_label
from clickloom.functions.numbers import safe_divide
from clickloom.functions.times import (
    SECONDS_PER_HOUR,
    hour_start,
    is_later_than,
    utc_date,
)
from clickloom.operators.frequencies import filter_not_null
from clickloom.operators.metrics import (
    CONFUSION_CELLS,
    confusion_counts,
    to_labeled_predictions,
)
from clickloom.operators.statistics import (
    PARTIAL_AGGREGATE_KEYS,
    PARTIAL_AGGREGATE_SCHEMA,
    cumulative_statistics_by_day,
    compute_partial_aggregates,
)
from clickloom.sources.merged_table import MergedTable
from clickloom.streaming.base import StreamJob


class RunningCounts(StreamJob):
    """Base job that persists running ``counts`` grouped by ``keys``, along with derived metrics.

    Only the ``inputs`` columns are selected, as column pruning does not apply across ``foreachBatch``.
    """

    inputs: tuple[str, ...]
    schema: str
    keys: tuple[str, ...]
    counts: tuple[str, ...]

    def __init__(self, spark: SparkSession, job_dir: str):
        super().__init__(spark, job_dir)
        self.table = MergedTable(spark, self.path("table"), self.schema, self._add_up)

    @abstractmethod
    def count(self, batch_df: DataFrame) -> DataFrame:
        """Aggregate one micro-batch into counts per key."""

    def derive(self, totals_df: DataFrame) -> DataFrame:
        """Add metrics derived from the counts."""
        return totals_df

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.select(*self.inputs).writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(str(batch_id), self.count(batch_df))

    def _add_up(self, df: DataFrame) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in self.counts]
        return self.derive(df.groupBy(*self.keys).agg(*sum_exprs))


class HourlyClickRate(RunningCounts):
    """Click-through rate per event hour and exchange, with a count of rows over an hour late."""

    inputs = ("epoch_seconds", "ad_exchange", "label", "received_at")
    schema = (
        "hour_start bigint, ad_exchange string, n_rows bigint, n_clicks bigint,"
        " click_rate double, n_late bigint"
    )
    keys = ("hour_start", "ad_exchange")
    counts = ("n_rows", "n_clicks", "n_late")

    def count(self, batch_df: DataFrame) -> DataFrame:
        event_time = col("epoch_seconds")
        hourly_df = filter_not_null(batch_df, "epoch_seconds").withColumn(
            "hour_start", hour_start(event_time)
        )
        return hourly_df.groupBy(*self.keys).agg(
            F.count("*").alias("n_rows"),
            F.sum(click_label(col("label"))).alias("n_clicks"),
            count_if(is_later_than("received_at", event_time, SECONDS_PER_HOUR)).alias(
                "n_late"
            ),
        )

    def derive(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumn("click_rate", safe_divide("n_clicks", "n_rows"))


class ModelMonitor(RunningCounts):
    """Confusion matrix counts, precision and recall per served model over sliding windows."""

    inputs = ("model_name", "score", "label", "scored_at")
    schema = (
        "model_name string, window_start bigint, tp bigint, fp bigint, fn bigint, tn bigint,"
        " click_precision double, click_recall double"
    )
    keys = ("model_name", "window_start")
    counts = tuple(CONFUSION_CELLS)

    def __init__(
        self,
        spark: SparkSession,
        job_dir: str,
        window_duration: str = "24 hours",
        slide_duration: str = "6 hours",
        threshold: float = CLICK_THRESHOLD,
    ):
        super().__init__(spark, job_dir)
        self._window = window_duration
        self._slide = slide_duration
        self._threshold = threshold

    def count(self, batch_df: DataFrame) -> DataFrame:
        window = F.window("scored_at", self._window, self._slide)
        counts_df = confusion_counts(
            to_labeled_predictions(batch_df, self._threshold), ["model_name", window]
        )
        return counts_df.withColumn("window_start", unix_seconds("window.start")).drop(
            "window"
        )

    def derive(self, totals_df: DataFrame) -> DataFrame:
        return totals_df.withColumns(
            {
                "click_precision": safe_divide("tp", expr("tp + fp")),
                "click_recall": safe_divide("tp", expr("tp + fn")),
            }
        )


class DailyStatistics(RunningCounts):
    """Cumulative cleaning statistics as of the end of each UTC ingestion date.

    Counts are stored per day, so a late row updates the statistics for its day and all later days.
    """

    inputs = ("os", "network", "ad_type", "bidfloor", "received_at")
    schema = f"received_day date, {PARTIAL_AGGREGATE_SCHEMA}"
    keys = ("received_day", *PARTIAL_AGGREGATE_KEYS)
    counts = ("n_rows", "floor_sum", "floor_rows")

    _VERSIONS_SCHEMA = (
        "received_day string, n_rows bigint, frequent_os string, network_mode string,"
        " type_mode string, bidfloor_mean double"
    )

    def __init__(
        self, spark: SparkSession, job_dir: str, min_os_rows: int = MIN_CATEGORY_ROWS
    ):
        super().__init__(spark, job_dir)
        self._min_os_rows = min_os_rows
        self._versions = MergedTable(
            spark, self.path("statistics"), self._VERSIONS_SCHEMA
        )

    def count(self, batch_df: DataFrame) -> DataFrame:
        dated_df = filter_not_null(batch_df, "os").withColumn(
            "received_day", utc_date("received_at")
        )
        return compute_partial_aggregates(dated_df, by=["received_day"])

    def result(self) -> DataFrame:
        return self._versions.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._store(batch_df, batch_id)
        daily_stats_df = cumulative_statistics_by_day(
            self.table.read(), "received_day", self._min_os_rows
        )
        day_string = col("received_day").cast("string")
        self._versions.replace(
            str(batch_id), daily_stats_df.withColumn("received_day", day_string)
        )
