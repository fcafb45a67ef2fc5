"""Reader for the raw JSON Lines feed, which may have blank or truncated lines and type mismatches.

Spark's JSON source is too permissive for these jobs. It coerces any value in a string field to a
string, ignores content after the first object on a line, and emits rows for malformed lines. The
files are therefore read as text and each line is validated individually.
"""

import logging
import re
import secrets
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    expr,
    from_json,
    inline,
    lit,
    map_entries,
    map_keys,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    substr,
    try_url_decode,
    when,
)

from clickloom.errors import InputError
from clickloom.functions.literals import build_map_lookup
from clickloom.sources.storage import count_glob_matches, depth, escape_glob
from clickloom.sources.tables import batch_limit_options

log = logging.getLogger(__name__)

# Possible parse statuses of a line.
RECORD = "record"
BLANK = "blank"
BROKEN = "broken"

# Known record fields and their Spark SQL types.
FIELD_TYPES = {
    "impression_id": "bigint",
    "request_id": "bigint",
    "os": "string",
    "network": "string",
    "appOrSite": "string",
    "timestamp": "bigint",
    "bidfloor": "double",
    "size": "array<bigint>",
    "interests": "string",
    "type": "string",
    "label": "boolean",
    "user_id": "bigint",
    "publisher_id": "bigint",
    "ad_exchange": "string",
    "city": "string",
}
HISTORY_FIELDS = tuple(field for field in FIELD_TYPES if field != "request_id")
REQUEST_FIELDS = tuple(
    field for field in FIELD_TYPES if field not in ("impression_id", "label")
)
MODEL_FIELDS = (
    "os",
    "network",
    "appOrSite",
    "timestamp",
    "bidfloor",
    "size",
    "interests",
    "type",
)

_RENAMED_FIELDS = {
    "appOrSite": "app_or_site",
    "timestamp": "epoch_seconds",
    "size": "ad_size",
    "type": "ad_type",
}

# The strict parse adds this prefix to every JSON string and key, then reads all values as strings.
# No other JSON value starts with this letter, so the original type can still be determined.
_STRING_PREFIX = "s"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'

# Pattern that a strictly parsed value must match for each field type.
_JSON_TYPE_PATTERNS = {
    "string": f"^{_STRING_PREFIX}",
    "boolean": "^[tf]",
    "bigint": "^-?[0-9]+$",
    "double": '^"?-?[0-9I]',
    "array<bigint>": r"^\[[-0-9nul,\s]*\]$",
}

# Key for the envelope that wraps each line during parsing. Random to avoid collisions with input.
_SENTINEL = f"seal_{secrets.token_hex(6)}"

# Strings Spark may have coerced from a JSON array, object, boolean, number or overflowing number.
_MAYBE_NON_STRING_PATTERN = (
    r'^([\[{]|(true|false|-?[0-9.]+([eE][-+]?[0-9]+)?|"?-?Infinity"?)$)'
)

# JSON files, optionally compressed, and part files in a directory with a JSON extension.
_JSON_FILE_PATTERN = (
    r"(?i)\.(json|jsonl|ndjson)(\.(gz|bz2|deflate|lz4|snappy|zst))?(/[^/]+)?$"
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "fault",
}


def column_name(field: str) -> str:
    """Return the table column name for a feed field."""
    return _RENAMED_FIELDS.get(field, field)


@dataclass(frozen=True)
class Feed:
    """The JSON ``files`` under a path and their ``lines`` (``file_name`` and ``raw_line`` columns).

    ``partitions`` maps each Hive-style partition key, as in ``day=10``, to a string expression over
    ``lines``. ``skipped`` lists the non-JSON files. As in Spark, names starting with ``_`` or ``.``
    are hidden.
    """

    lines: DataFrame
    partitions: Mapping[str, Column]
    files: Sequence[str]
    skipped: Sequence[str]


def open_feed(spark: SparkSession, path: str) -> Feed:
    """Open a feed from a JSON file, glob pattern or directory tree, warning about skipped files."""
    if not count_glob_matches(spark, path):
        raise InputError(f"input {path} is missing")
    text_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    json_files, skipped_files = [], []
    for file in sorted(text_df.inputFiles()):
        (json_files if re.search(_JSON_FILE_PATTERN, file) else skipped_files).append(
            file
        )
    if not json_files and not re.search(_JSON_FILE_PATTERN, path):
        raise InputError(f"input {path} neither is nor holds a .json file")
    if skipped_files:
        log.warning(
            "skipped %d files not named as JSON, such as %s",
            len(skipped_files),
            skipped_files[0],
        )
    return Feed(
        _select_json_lines(text_df),
        _parse_partition_columns(json_files, depth(spark, path)),
        json_files,
        skipped_files,
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file_name`` and ``raw_line`` of every line in a feed."""
    return open_feed(spark, path).lines


def scan_json(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read all fields with Spark's built-in JSON source, for exploring a new feed.

    If no schema is given, it is inferred in an extra pass: columns are sorted by name, and
    mixed-type fields become strings. Each malformed line produces a row of nulls.
    """
    feed = open_feed(spark, path)
    paths = (
        [escape_glob(unquote(file)) for file in feed.files] if feed.skipped else path
    )
    return spark.read.json(paths, schema, recursiveFileLookup=True).drop(
        "_corrupt_record"
    )


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream lines from JSON files as they arrive in a directory tree."""
    reader = spark.readStream.options(**batch_limit_options(files_per_batch))
    return _select_json_lines(reader.text(path, lineSep="\n", recursiveFileLookup=True))


def parse_lines(lines_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Parse each line, adding its ``status``, a typed column per field and its ``mistyped`` fields.

    A field that is missing, null or of the wrong JSON type becomes null without affecting the rest.
    Most lines only need a single typed parse. Ambiguous lines fall back to a strict parse with
    prefixed strings, which is slower but identifies the JSON type of every value.
    """
    typed_ddl = ",".join(f"{field}:{FIELD_TYPES[field]}" for field in fields)
    string_ddl = ",".join(f"{_STRING_PREFIX}{field}:string" for field in fields)
    fallback_conditions = ["quick IS NULL"] + [
        f"quick.{field} RLIKE r'{_MAYBE_NON_STRING_PATTERN}'"
        for field in fields
        if FIELD_TYPES[field] == "string"
    ]
    line = col("raw_line")
    parsed_df = _with_parsed_object(
        lines_df, "quick", line, f"struct<{typed_ddl},{_SENTINEL}:string>"
    )
    fallback_line = when(expr(" OR ".join(fallback_conditions)), line)
    parsed_df = _with_parsed_object(
        parsed_df,
        "careful",
        _prefix_json_strings(fallback_line),
        f"struct<{string_ddl},{_SENTINEL}:string>",
    )

    status = (
        when(expr("quick IS NOT NULL OR careful IS NOT NULL"), RECORD)
        .when(line.rlike(r"\A[ \t]*\z"), BLANK)
        .otherwise(BROKEN)
    )
    mistyped_sql = ", ".join(
        f"IF({_strict_field_sql(field)} IS NOT NULL AND {column_name(field)} IS NULL, '{field}', NULL)"
        for field in fields
    )
    typed_cols = {column_name(field): expr(_typed_value_sql(field)) for field in fields}
    return parsed_df.withColumns(typed_cols).select(
        *lines_df.columns,
        status.alias("status"),
        *typed_cols,
        expr(
            f"IF(careful IS NULL, array(), array_compact(array({mistyped_sql}))) AS mistyped"
        ),
    )


def explode_record_fields(lines_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Explode each record into one row per top-level field, with ``field_name`` and ``value_type``.

    The type is string, boolean, bigint, double, array or struct, or null for a JSON null. If a
    record has duplicate keys, the last value is used.
    """
    records_df = _with_parsed_object(
        lines_df, "record", _prefix_json_strings(col("raw_line")), "map<string,string>"
    )
    keys = map_keys("record")
    entries = map_entries("record")
    last_entries = F.filter(
        entries,
        lambda entry, i: ~array_contains(
            F.slice(keys, i + 2, size(keys)), entry["key"]
        ),
    )
    has_duplicate_keys = size(array_distinct(keys)) < size(keys)
    deduplicated_entries = when(has_duplicate_keys, last_entries).otherwise(entries)

    raw_value = col("text")
    type_by_first_char = {_STRING_PREFIX: "string", "[": "array", "{": "struct"}
    value_type = coalesce(
        build_map_lookup(type_by_first_char | dict.fromkeys("tf", "boolean"), "string")(
            raw_value.substr(1, 1)
        ),
        when(raw_value.try_cast("bigint").isNotNull(), "bigint").when(
            raw_value.isNotNull(), "double"
        ),
    )
    return records_df.select(
        *keep, inline(deduplicated_entries).alias("name", "text")
    ).select(
        *keep,
        substr("name", lit(2)).alias("field_name"),
        value_type.alias("value_type"),
    )


def _select_json_lines(text_df: DataFrame) -> DataFrame:
    return text_df.where(
        col("_metadata.file_path").rlike(_JSON_FILE_PATTERN)
    ).selectExpr(
        "_metadata.file_path AS file_name",
        r"trim(TRAILING '\r' FROM value) AS raw_line",
    )


def _parse_partition_columns(
    files: Sequence[str], root_depth: int
) -> dict[str, Column]:
    """Parse ``name=value`` directories below the root, undoing both writer and URI escaping."""
    below_root = slice(root_depth + 1, -1)
    dir_names = {
        name for file in files for name in urlsplit(file).path.split("/")[below_root]
    }
    partition_cols = {}
    for name in sorted(
        {dir_name.partition("=")[0] for dir_name in dir_names if "=" in dir_name[1:]}
    ):
        raw_value = regexp_extract("file_name", f".*/{re.escape(name)}=([^/]*)/", 1)
        uri_value = when(~raw_value.isin("", "__HIVE_DEFAULT_PARTITION__"), raw_value)
        path_value = _url_decode(uri_value)
        partition_cols[unquote(unquote(name))] = coalesce(
            _url_decode(path_value), path_value
        )
    return partition_cols


def _url_decode(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def _prefix_json_strings(line: Column) -> Column:
    return regexp_replace(line, _JSON_STRING_PATTERN, f'"{_STRING_PREFIX}$1')


def _with_parsed_object(
    df: DataFrame, output_col: str, json_text: Column, object_type: str
) -> DataFrame:
    """Add a parsed JSON column, null unless the input is exactly one valid ``object_type`` object.

    Spark stops parsing after the first value, so the input is wrapped in an array and followed by a
    sentinel. Input that is not exactly one value, or that closes the array, displaces the sentinel.
    """
    wrapped_json = concat(
        lit(f'{{"{_SENTINEL}":['), json_text, lit(f',{{"{_SENTINEL}":""}}]}}')
    )
    schema = f"{_SENTINEL} array<{object_type}>, fault string"
    # The generator blocks predicate pushdown, so the JSON is parsed once, not once per reference.
    envelope = explode(array(from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)))
    is_valid = (
        f"frame.fault IS NULL AND get(frame.{_SENTINEL}, 1)['{_SENTINEL}'] IS NOT NULL"
    )
    return df.select("*", envelope.alias("frame")).selectExpr(
        "* EXCEPT (frame)",
        f"IF({is_valid}, get(frame.{_SENTINEL}, 0), NULL) AS {output_col}",
    )


def _strict_field_sql(field: str) -> str:
    return f"careful.{_STRING_PREFIX}{field}"


def _typed_value_sql(field: str) -> str:
    raw_sql = _strict_field_sql(field)
    field_type = FIELD_TYPES[field]
    conversions = {
        "string": f"substr({raw_sql}, 2)",
        "array<bigint>": f"from_json({raw_sql}, 'array<bigint>')",
    }
    converted_sql = conversions.get(
        field_type, f"""try_cast(btrim({raw_sql}, '"') AS {field_type})"""
    )
    return (
        f"CASE WHEN careful IS NULL THEN quick.{field}"
        f" WHEN {raw_sql} RLIKE r'{_JSON_TYPE_PATTERNS[field_type]}' THEN {converted_sql} END"
    )
