"""Validate the JSON feed and convert it to a typed table."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    coalesce,
    col,
    count,
    count_if,
    every,
    isnull,
    size,
    when,
)

from clickloom.errors import InputError
from clickloom.operators.parallelism import ensure_min_partitions
from clickloom.operators.pinning import observe, temporarily_stored
from clickloom.sources.json_feed import (
    BLANK,
    BROKEN,
    FIELD_TYPES,
    RECORD,
    column_name,
    parse_lines,
    explode_record_fields,
)
from clickloom.sources.tables import replace_table

log = logging.getLogger(__name__)

# Non-string model fields, which can have type mismatches.
_TYPED_FIELDS = ("timestamp", "bidfloor", "size", "label")


@dataclass(frozen=True)
class ParsedFeed:
    """Result of parsing a feed: typed rows in ``records`` and malformed lines in ``broken``."""

    records: DataFrame
    broken: DataFrame
    n_records: int
    n_broken: int

    @property
    def n_lines(self) -> int:
        """Number of non-blank lines."""
        return self.n_records + self.n_broken


@contextmanager
def parsed_feed(
    lines: DataFrame,
    fields: Sequence[str],
    keep: Sequence[str] = (),
    required: Sequence[str] = (),
    partitions: Mapping[str, Column] | None = None,
) -> Iterator[ParsedFeed]:
    """Parse the lines once and yield a ``ParsedFeed`` that is valid within the ``with`` block.

    Records contain the ``keep`` columns followed by ``fields``. Partition fields take their value
    from the partition directory. Raises ``InputError`` if a ``required`` field is absent from every
    record; an explicit null counts as present.
    """
    is_malformed = col("status") == BROKEN
    quarantine_cols = {name: when(is_malformed, col(name)) for name in lines.columns}
    parsed_df = parse_lines(lines, fields).drop("mistyped")
    for field in set(fields) & set(partitions or ()):
        name = column_name(field)
        partition_value = partitions[field].try_cast(FIELD_TYPES[field])
        parsed_df = parsed_df.withColumn(name, coalesce(partition_value, name))
    parsed_df = parsed_df.withColumns(
        {k: v for k, v in quarantine_cols.items() if k not in keep}
    )

    count_exprs = {
        status: f"count_if(status = '{status}')" for status in (RECORD, BROKEN)
    }
    count_exprs |= {field: f"count({column_name(field)})" for field in required}
    observed_df, observation = observe(parsed_df, **count_exprs)
    with temporarily_stored(observed_df) as staged_df:
        counts = observation.get
        _require_fields(lines, [field for field in required if not counts[field]])
        log.info("records: %d, broken lines: %d", counts[RECORD], counts[BROKEN])
        records_df = staged_df.where(col("status") == RECORD).select(
            *keep, *map(column_name, fields)
        )
        malformed_df = staged_df.where(is_malformed).select(*lines.columns)
        yield ParsedFeed(records_df, malformed_df, counts[RECORD], counts[BROKEN])


def ingest(
    lines: DataFrame,
    fields: Sequence[str],
    table_path: str,
    quarantine_path: str,
    keep: Sequence[str] = (),
    partitions: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Write records to a typed table, quarantine malformed lines as is, and return the table."""
    with parsed_feed(
        ensure_min_partitions(lines), fields, keep, partitions=partitions
    ) as feed:
        replace_table(feed.broken, quarantine_path)
        return replace_table(feed.records, table_path)


def build_line_report(
    lines: DataFrame, group_cols: Sequence[str] = ("file_name",)
) -> DataFrame:
    """Count each file's blank and malformed lines, and records with type mismatches or no os."""
    status = col("status")
    return (
        parse_lines(ensure_min_partitions(lines), ("os", *_TYPED_FIELDS))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_lines"),
            count_if(status == BLANK).alias("n_blank"),
            count_if(status == RECORD).alias("n_records"),
            count_if(status == BROKEN).alias("n_broken"),
            count_if(size(array_remove("mistyped", "os")) > 0).alias("n_mistyped"),
            count_if(
                (status == RECORD) & isnull("os") & ~array_contains("mistyped", "os")
            ).alias("n_without_os"),
        )
    )


def build_field_report(lines: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Report the inferred type, presence count and null count of each top-level field."""
    fields_df = explode_record_fields(ensure_min_partitions(lines), group_cols)
    counts_df = fields_df.groupBy(*group_cols, "field_name", "value_type").count()
    value_type = col("value_type")
    inferred_type = (
        when(count(value_type) == 1, F.min(value_type))
        .when(every(value_type.isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return counts_df.groupBy(*group_cols, "field_name").agg(
        inferred_type.alias("inferred_type"),
        F.sum("count").alias("n_present"),
        F.sum(when(value_type.isNull(), col("count")).otherwise(0)).alias("n_null"),
    )


def _require_fields(lines: DataFrame, null_fields: list[str]) -> None:
    """Raise if an all-null field is absent from every record. This requires a second scan."""
    if not null_fields:
        return
    names_df = (
        explode_record_fields(lines)
        .select("field_name")
        .where(col("field_name").isin(null_fields))
    )
    present = {row.field_name for row in names_df.distinct().collect()}
    if missing := [field for field in null_fields if field not in present]:
        raise InputError(
            f"no record of the input has these fields: {', '.join(missing)}"
        )
