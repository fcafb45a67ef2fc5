"""DuckDB SQL fragments shared by multiple queries."""

CLICK = "coalesce(label, false)::INT"

OS_NAME = "CASE WHEN contains(lower(os), 'windows') THEN 'windows' ELSE lower(os) END"

UTC_HOUR = "(epoch_seconds % 86400 + 86400) % 86400 // 3600"

HOUR_OF_DAY = f"lpad(({UTC_HOUR})::VARCHAR, 2, '0')"

RECEIVED_DAY = "strftime(make_timestamp(epoch_us(received_at)), '%Y-%m-%d')"

BIDFLOOR_TEXT = "IF(bidfloor = 0, '0.0', bidfloor::VARCHAR)"

SIZE_LABEL = "coalesce(ad_size[1] || 'x' || ad_size[2], 'null')"

SIZE_LIST = "to_json(ad_size)::VARCHAR"

TAGS = """list_sort(list_distinct([
    upper(piece) FOR piece IN string_split(coalesce(interests, ''), ',')
    IF starts_with(piece, 'IAB')
]))"""

FLAG_DIGITS = """array_to_string([
    list_contains(tags, known)::INT
    FOR known IN (SELECT list(tag ORDER BY slot) FROM tag_vocabulary)
], '')"""

OUTCOMES = f"""outcomes AS (
    SELECT * REPLACE ({CLICK} AS label), (score > 0.4955)::INT AS prediction
    FROM score_log WHERE score IS NOT NULL
)"""

CONFUSION_COUNTS = """
    count(*) FILTER (label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (label = 0 AND prediction = 1) AS fp,
    count(*) FILTER (label = 1 AND prediction = 0) AS fn,
    count(*) FILTER (label = 0 AND prediction = 0) AS tn"""


def ratio(numerator: str, denominator: str) -> str:
    return f"coalesce(({numerator})::DOUBLE / nullif({denominator}, 0), 0)"


def weighted_f(beta: float) -> str:
    """Build the support-weighted F-beta expression for both classes. Beta 0 gives precision."""
    terms = []
    for tp, fp, fn in (("tp", "fp", "fn"), ("tn", "fn", "fp")):
        precision = ratio(tp, f"{tp} + {fp}")
        recall = ratio(tp, f"{tp} + {fn}")
        f_score = ratio(
            f"{1 + beta**2} * {precision} * {recall}",
            f"{beta**2} * {precision} + {recall}",
        )
        terms.append(f"{f_score} * ({tp} + {fn})")
    return ratio(" + ".join(terms), "tp + fp + fn + tn")


def bucket(key: str) -> str:
    return f"(('0x' || left(md5(concat('11:', {key})), 8))::BIGINT % 100)::INT"


def mode(column: str, source: str) -> str:
    return f"""(SELECT {column} FROM {source} WHERE {column} IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def carrier(code: str) -> str:
    return f"""CASE
        WHEN NOT coalesce(starts_with({code}, '208-'), false) THEN 'other'
        WHEN substr({code}, 5) IN ('1', '01', '2', '02', '91', '95') THEN 'orange'
        WHEN substr({code}, 5) IN ('9', '09', '10', '11', '13') THEN 'sfr'
        WHEN substr({code}, 5) IN ('20', '21') THEN 'bouygues'
        WHEN substr({code}, 5) IN ('15', '16') THEN 'free'
        ELSE 'NA' END"""


def row_id_cte(name: str, source: str) -> str:
    """Build a CTE that adds a surrogate ``row_id`` to a source that has no key."""
    return f"{name} AS MATERIALIZED (SELECT row_number() OVER () AS row_id, * FROM {source})"


def cleaned_cte(
    name: str, source: str, stats_source: str, min_os_rows: int = 100_000
) -> str:
    """Build a CTE that cleans ``source`` with statistics from ``stats_source``; labels stay raw."""
    stats_subquery = f"(FROM {stats_source} WHERE os IS NOT NULL)"
    return f"""{name} AS MATERIALIZED (
    SELECT * EXCLUDE (code, interests) REPLACE (
            CASE WHEN {OS_NAME} IN (
                SELECT {OS_NAME} FROM {stats_subquery} GROUP BY 1 HAVING count(*) >= {min_os_rows}
            ) THEN {OS_NAME} ELSE 'other' END AS os,
            {carrier("code")} AS network,
            coalesce(bidfloor, (SELECT avg(bidfloor) FROM {stats_subquery}), 0) AS bidfloor,
            {SIZE_LABEL} AS ad_size,
            coalesce(nullif(ad_type, 'CLICK'), {mode("ad_type", stats_subquery)}) AS ad_type
        ),
        {HOUR_OF_DAY} AS hour_of_day,
        {TAGS} AS tags
    FROM (
        SELECT *, coalesce(nullif(network, ''), {mode("network", stats_subquery)}) AS code
        FROM {source} WHERE os IS NOT NULL
    )
)"""


def feature_pairs_cte(name: str, cleaned_table: str) -> str:
    """Build a CTE that unpivots columns and tags into ``(row_id, feature, category)`` rows."""
    return f"""{name} AS (
    SELECT row_id,
        unnest(['os', 'network', 'app_or_site', 'hour_of_day', 'bidfloor', 'ad_size', 'ad_type']
            || known) AS feature,
        unnest([os, network, app_or_site, hour_of_day, {BIDFLOOR_TEXT}, ad_size, ad_type]
            || [list_contains(tags, tag)::INT::VARCHAR FOR tag IN known]) AS category
    FROM (SELECT *, (SELECT list(tag ORDER BY slot) FROM tag_vocabulary) AS known
        FROM {cleaned_table})
)"""


def dictionary(pairs_table: str) -> str:
    """Build the ``dictionary`` (non-null category indexes) and ``sizes`` (cardinalities) CTEs."""
    return f"""dictionary AS MATERIALIZED (
    SELECT feature, category, count(*) AS n_rows,
        (row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, category) - 1)::INT
            AS value_index
    FROM {pairs_table} WHERE category IS NOT NULL GROUP BY feature, category
),
sizes AS (SELECT feature, count(*)::INT AS n_values FROM dictionary GROUP BY feature)"""


def indexed_pairs_cte(name: str, pairs_table: str) -> str:
    """Build a CTE that looks up each pair's ``value_index`` in :func:`dictionary`."""
    return f"""{name} AS (
    SELECT row_id, feature, category, coalesce(value_index, n_values, 0) AS value_index
    FROM {pairs_table}
    LEFT JOIN dictionary USING (feature, category) LEFT JOIN sizes USING (feature)
)"""


def scored(name: str, source: str, stats_source: str) -> str:
    """Build CTEs for each ``source`` row's ``margin`` and ``probability`` using ``model_weights``.

    The ``<name>_terms`` CTE holds the ``contribution`` of each ``feature`` to the margin.
    """
    return f"""{cleaned_cte(f"{name}_rows", source, stats_source)},
{feature_pairs_cte(f"{name}_pairs", f"{name}_rows")},
{name}_weights AS (SELECT feature, category, sum(weight) AS weight FROM model_weights GROUP BY ALL),
{name}_terms AS (
    SELECT row_id, pair.feature, coalesce(listed.weight, fallback.weight, 0) AS contribution
    FROM {name}_pairs AS pair
    LEFT JOIN {name}_weights AS listed USING (feature, category)
    LEFT JOIN (FROM {name}_weights WHERE category IS NULL) AS fallback
        ON fallback.feature = pair.feature
),
{name} AS (
    SELECT *, 1 / (1 + exp(-margin)) AS probability
    FROM (
        SELECT row_id, sum(contribution) + coalesce(
            (SELECT weight FROM {name}_weights WHERE feature = 'intercept' AND category IS NULL), 0
        ) AS margin
        FROM {name}_terms GROUP BY row_id
    )
)"""


def naive_bayes(training_table: str) -> str:
    """Build the ``dictionary`` and ``parameters`` CTEs that fit naive Bayes on cleaned rows."""
    return f"""{feature_pairs_cte("training_pairs", training_table)},
{dictionary("training_pairs")},
{indexed_pairs_cte("training_indexes", "training_pairs")},
masses AS (
    SELECT {CLICK} AS label, feature,
        sum(IF(label, 0.985, 0.015))::DOUBLE + 1 AS class_mass,
        sum(IF(label, 0.985, 0.015) * value_index)::DOUBLE + 1 AS feature_mass
    FROM training_indexes JOIN {training_table} USING (row_id) GROUP BY ALL
),
parameters AS (
    SELECT label, feature,
        ln(class_mass / sum(class_mass) OVER (PARTITION BY feature)) AS log_prior,
        ln(feature_mass / sum(feature_mass) OVER (PARTITION BY label)) AS log_theta
    FROM masses
)"""


def naive_bayes_margins(cleaned_table: str) -> str:
    """Build the ``margins`` CTE with the :func:`naive_bayes` log-odds for each ``row_id``."""
    return f"""{feature_pairs_cte("scoring_pairs", cleaned_table)},
{indexed_pairs_cte("scoring_indexes", "scoring_pairs")},
margins AS (
    SELECT row_id, coalesce(max(score) FILTER (label = 1), -1e300)
        - coalesce(max(score) FILTER (label = 0), -1e300) AS margin
    FROM (
        SELECT row_id, label, log_prior + sum(value_index * log_theta) AS score
        FROM scoring_indexes JOIN parameters USING (feature) GROUP BY row_id, label, log_prior
    )
    GROUP BY row_id
)"""


def json_objects(source: str) -> str:
    """Build a subquery that adds ``record``, which is null unless the line is one JSON object."""
    return f"""(
    SELECT *, CASE WHEN json_valid(raw_line) AND regexp_matches(raw_line, '^\\s*[{{]')
        THEN raw_line END AS record
    FROM {source}
)"""


def json_field(field: str, sql_type: str) -> str:
    """Build an expression that extracts a field of ``record``, or null on a JSON type mismatch."""
    json_type = f"json_type(record, '$.{field}')"
    type_matches = {
        "VARCHAR": f"{json_type} = 'VARCHAR'",
        "BOOLEAN": f"{json_type} = 'BOOLEAN'",
        "BIGINT": f"{json_type} IN ('BIGINT', 'UBIGINT')",
        "DOUBLE": f"{json_type} IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
        "BIGINT[]": f"""{json_type} = 'ARRAY' AND list_has_all(
            ['BIGINT', 'UBIGINT', 'NULL'], json_type(record, '$.{field}[*]'))""",
    }[sql_type]
    return f"CASE WHEN {type_matches} THEN TRY_CAST(record ->> '$.{field}' AS {sql_type}) END"


def json_records(source: str) -> str:
    """Build the ``records`` CTE with the typed fields of each line that is one JSON object."""
    return f"""records AS MATERIALIZED (
    SELECT line_id AS row_id,
        {json_field("impression_id", "BIGINT")} AS impression_id,
        {json_field("request_id", "BIGINT")} AS request_id,
        {json_field("os", "VARCHAR")} AS os,
        {json_field("network", "VARCHAR")} AS network,
        {json_field("appOrSite", "VARCHAR")} AS app_or_site,
        {json_field("timestamp", "BIGINT")} AS epoch_seconds,
        {json_field("bidfloor", "DOUBLE")} AS bidfloor,
        {json_field("size", "BIGINT[]")} AS ad_size,
        {json_field("interests", "VARCHAR")} AS interests,
        {json_field("type", "VARCHAR")} AS ad_type,
        {json_field("label", "BOOLEAN")} AS label,
        {json_field("user_id", "BIGINT")} AS user_id,
        {json_field("publisher_id", "BIGINT")} AS publisher_id,
        {json_field("ad_exchange", "VARCHAR")} AS ad_exchange,
        {json_field("city", "VARCHAR")} AS city
    FROM {json_objects(source)} WHERE record IS NOT NULL
)"""
