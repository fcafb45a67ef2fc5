"""Daily job that maintains a table of the latest prediction for each request."""

import logging
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, struct, unix_micros, xxhash64

from clickloom.functions.fields import predicted_label
from clickloom.functions.times import utc_date
from clickloom.models.base import ClickModel
from clickloom.operators.cleaning import RAW_COLUMNS, clean
from clickloom.operators.pinning import temporarily_stored
from clickloom.operators.statistics import CleaningStatistics
from clickloom.sources.merged_table import MergedTable

log = logging.getLogger(__name__)

_SCHEMA = "request_id bigint, received_micros bigint, probability double, label boolean"

# A merge normally writes only its own day. The whole table is compacted after this many merges.
_DAYS_BETWEEN_REWRITES = 30


def get_prediction_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table of latest predictions per request, breaking ties by highest probability."""
    return MergedTable(
        spark, path, _SCHEMA, _get_latest_per_request, _DAYS_BETWEEN_REWRITES
    )


def merge_new_days(
    requests_df: DataFrame,
    model: ClickModel,
    statistics: CleaningStatistics,
    table_path: str,
    zone: str = "UTC",
) -> list[str]:
    """Score unprocessed UTC days, upsert them one at a time, and return the merged days.

    Each daily batch is identified by a content hash. A batch is skipped only if exactly the same
    rows, in any order, were already merged; any other batch for that day is merged too. If a run
    is interrupted, the next run completes it.
    """
    table = get_prediction_table(requests_df.sparkSession, table_path)
    dated_df = requests_df.withColumn("day", utc_date("received_at"))
    batch_ids = _compute_batch_ids(dated_df)
    merged_ids = table.batches()
    pending_days = sorted(
        day for day, batch_id in batch_ids.items() if batch_id not in merged_ids
    )
    if not pending_days:
        return []

    # Score all pending days in one scan. Predicate pushdown on the raw timestamp skips older files.
    is_recent = col("received_at") >= datetime.combine(pending_days[0], time(), UTC)
    pending_df = dated_df.where(is_recent & col("day").isin(pending_days))
    scored_df = model.score(
        clean(pending_df, statistics, ["request_id", "received_at", "day"], zone)
    )
    predictions_df = scored_df.select(
        "day",
        "request_id",
        unix_micros("received_at").alias("received_micros"),
        "probability",
        predicted_label(col("prediction")).alias("label"),
    )
    with temporarily_stored(predictions_df, partition_by=["day"]) as staged_df:
        for day in pending_days:
            table.merge(batch_ids[day], staged_df.where(col("day") == day).drop("day"))
            log.info("merged the predictions of %s", day)
    return [str(day) for day in pending_days]


def _compute_batch_ids(dated_df: DataFrame) -> dict[date, str]:
    """Build each day's batch ID from its row count and the summed hashes of its scoring inputs."""
    columns = [col(name) for name in ("request_id", "received_at", *RAW_COLUMNS)]
    # xxhash64 skips nulls, so hash their positions as well.
    row_hash = xxhash64(*columns, *map(isnull, columns), col("ad_size").cast("string"))
    daily_df = dated_df.groupBy("day").agg(
        count("*"), F.sum(row_hash.cast("decimal(28,0)"))
    )
    return {
        day: f"{day}_{n}-rows-{int(hash_sum) % 2**64:016x}"
        for day, n, hash_sum in daily_df.collect()
    }


def _get_latest_per_request(rows: DataFrame) -> DataFrame:
    latest = F.max(struct("received_micros", "probability", "label")).alias("latest")
    return rows.groupBy("request_id").agg(latest).select("request_id", "latest.*")
