"""Feature engineering queries: categorical encoding, scaling, vector assembly and PCA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, get, isnotnull, lit, when

from clickloom.defaults import BUCKET_SPLITS
from clickloom.functions.fields import click_label
from clickloom.functions.numbers import binarize, bucketize
from clickloom.functions.text import join_with_commas
from clickloom.functions.times import hour_of_day
from clickloom.models.components import PrincipalComponents
from clickloom.operators.cleaning import FEATURE_COLUMNS
from clickloom.operators.indexing import CategoryIndex, index_name
from clickloom.operators.parallelism import ensure_min_partitions
from clickloom.operators.pinning import materialize, temporarily_stored
from clickloom.operators.vectors import (
    OneHotEncoding,
    VectorLayout,
    find_categorical,
    index_categorical,
)
from clickloom.operators.wide_tags import write_multi_hot
from clickloom.plans import sql
from clickloom.plans.inputs import load_cleaned_history, load_tagged_impressions
from clickloom.sources.storage import new_work_path
from clickloom.sources.tables import read_table, read_vocabulary

_RAW_CATEGORIES = ("os", "network", "app_or_site", "bidfloor", "ad_type")


def _raw_pairs_sql(source: str) -> str:
    return f"""(
    SELECT row_id, unnest({list(_RAW_CATEGORIES)}) AS feature,
        unnest([os, network, app_or_site, {sql.BIDFLOOR_TEXT}, ad_type]) AS category
    FROM {source}
)"""


def _per_column_sql(value: str, suffix: str) -> str:
    return ", ".join(
        f"max({value}) FILTER (feature = '{name}') AS {name}_{suffix}"
        for name in _RAW_CATEGORIES
    )


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and return a frequency-ordered category index for each raw column."""
    index = CategoryIndex.fit(
        read_table(spark, data_dir, "impressions"), _RAW_CATEGORIES
    )
    index.save(new_work_path(spark, "dictionaries"))
    categories = index.table.where(isnotnull("category"))
    return categories.selectExpr(
        "feature AS column_name", "category", "value_index", "n_rows"
    )


CATEGORY_INDEX_SQL = f"""
WITH {sql.dictionary(_raw_pairs_sql("impressions"))}
SELECT feature AS column_name, category, value_index, n_rows FROM dictionary
"""


def apply_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode requests using categories fit on impressions. Nulls and unseen values share an index."""
    index = CategoryIndex.fit(
        read_table(spark, data_dir, "impressions"), _RAW_CATEGORIES
    )
    encoded = index.encode(read_table(spark, data_dir, "bid_requests"))
    return encoded.select("request_id", *map(index_name, _RAW_CATEGORIES))


APPLY_CATEGORY_INDEX_SQL = f"""
WITH {sql.row_id_cte("requests", "bid_requests")},
{sql.dictionary(_raw_pairs_sql("impressions"))},
{sql.indexed_pairs_cte("indexed", _raw_pairs_sql("requests"))}
SELECT request_id, {_per_column_sql("value_index", "index")}
FROM indexed JOIN requests USING (row_id) GROUP BY row_id, request_id
"""


def standard_scale_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the raw columns' category indices to zero mean and unit standard deviation."""
    df = read_table(spark, data_dir, "impressions")
    scaled = CategoryIndex.fit(df, _RAW_CATEGORIES).standardize(df)
    return scaled.select("row_id", *(f"{column}_scaled" for column in _RAW_CATEGORIES))


STANDARD_SCALE_FEATURES_SQL = f"""
WITH {sql.dictionary(_raw_pairs_sql("impressions"))},
{sql.indexed_pairs_cte("indexed", _raw_pairs_sql("impressions"))},
scaled AS (
    SELECT row_id, feature, coalesce((value_index - avg(value_index) OVER whole)
        / nullif(stddev_samp(value_index) OVER whole, 0), 0) AS z
    FROM indexed WINDOW whole AS (PARTITION BY feature)
)
SELECT row_id, {_per_column_sql("z", "scaled")} FROM scaled GROUP BY row_id
"""


def label_index_binarize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index labels by frequency and add a binary target that is 1 for the minority class."""
    df = read_table(spark, data_dir, "impressions")
    labels = df.select("row_id", click_label(F.col("label")).alias("label"))
    encoded = CategoryIndex.fit(labels, ["label"]).encode(labels, unseen="error")
    return encoded.withColumn("binary_label", binarize(F.col("label_index")))


LABEL_INDEX_BINARIZE_SQL = f"""
WITH labelled AS (SELECT row_id, {sql.CLICK} AS label FROM impressions),
classes AS (
    SELECT label, (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INT AS label_index
    FROM labelled GROUP BY label
)
SELECT row_id, label, label_index, (label_index > 0)::INT AS binary_label
FROM labelled JOIN classes USING (label)
"""


def multi_hot_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a flag column per observed tag and return each row's active column indices."""
    tagged = ensure_min_partitions(load_tagged_impressions(spark, data_dir), "row_id")
    wide = write_multi_hot(tagged, "row_id", new_work_path(spark, "multi-hot"))
    return wide.sparse().withColumn("set_columns", join_with_commas("set_columns"))


MULTI_HOT_TAGS_SQL = f"""
WITH numbered AS (
    SELECT row_id, dense_rank() OVER (ORDER BY tag) - 1 AS number
    FROM (SELECT row_id, unnest({sql.TAGS}) AS tag FROM impressions)
)
SELECT row_id, (SELECT count(DISTINCT number) FROM numbered)::INT AS n_columns,
    coalesce(string_agg(number, ',' ORDER BY number), '') AS set_columns
FROM impressions LEFT JOIN numbered USING (row_id) GROUP BY row_id
"""


def one_hot_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the main model's one-hot vector per cleaned row and return its active indices."""
    with temporarily_stored(load_cleaned_history(spark, data_dir)) as cleaned:
        index = CategoryIndex.fit(
            cleaned, FEATURE_COLUMNS, read_vocabulary(spark, data_dir)
        )
        encoder = OneHotEncoding(index)
        vectors = encoder.encode(cleaned, keep=["row_id"])
    string_columns = {
        col: join_with_commas(col) for col in ("column_positions", "tag_positions")
    }
    return encoder.describe(vectors).withColumns(string_columns)


ONE_HOT_FEATURE_VECTORS_SQL = f"""
WITH {sql.cleaned_cte("cleaned", "impressions", "impressions")},
{sql.feature_pairs_cte("pairs", "cleaned")},
{sql.dictionary("pairs")},
{sql.indexed_pairs_cte("indexed", "pairs")},
blocks AS (
    SELECT feature, place >= 0 AS is_tag, coalesce(n_values, 0) + 1 AS width,
        sum(width) OVER (ORDER BY place) - width AS start
    FROM (
        SELECT unnest({list(FEATURE_COLUMNS)}) AS feature, unnest(range(-7, 0)) AS place
        UNION ALL SELECT tag, slot FROM tag_vocabulary
    ) LEFT JOIN sizes USING (feature)
)
SELECT row_id, sum(width)::INT AS vector_size,
    array_to_string(list_sort(list(start + value_index) FILTER (NOT is_tag)), ',')
        AS column_positions,
    coalesce(array_to_string(
        list_sort(list(start + value_index) FILTER (is_tag AND category = '1')), ','
    ), '') AS tag_positions,
    sum(start + value_index)::BIGINT AS position_sum
FROM indexed JOIN blocks USING (feature) GROUP BY row_id
"""


def assemble_and_slice_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slice each vector to top-level tags, height and bid floor, and return non-zero entries."""
    vocabulary = read_vocabulary(spark, data_dir)
    ad_dimensions = {"width": get("ad_size", 0), "height": get("ad_size", 1)}
    df = load_tagged_impressions(spark, data_dir).withColumns(ad_dimensions)
    layout = VectorLayout.assemble(["bidfloor", *ad_dimensions], vocabulary)
    top_level_tags = [tag for tag in vocabulary if "-" not in tag]
    return layout.slice([*top_level_tags, "height", "bidfloor"]).explode(
        df, keep=["row_id"]
    )


ASSEMBLE_AND_SLICE_VECTORS_SQL = f"""
WITH tagged AS (
    SELECT *, {sql.TAGS} AS tags,
        (SELECT list(tag ORDER BY slot) FROM tag_vocabulary WHERE tag NOT LIKE '%-%') AS picked
    FROM impressions
),
entries AS (
    SELECT row_id, unnest(range(len(picked) + 2))::INT AS entry_no,
        unnest(picked || ['height', 'bidfloor']) AS entry_name,
        unnest([list_contains(tags, tag)::DOUBLE FOR tag IN picked] || [ad_size[2], bidfloor])
            AS entry_value
    FROM tagged
)
FROM entries WHERE entry_value <> 0
"""


def index_categorical_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive five numeric features and index those with at most ten distinct values from 0."""
    placement = F.col("app_or_site")
    features = {
        "bidfloor": coalesce("bidfloor", lit(0)),
        "width": coalesce(get("ad_size", 0), lit(0)),
        "size_length": coalesce(array_size("ad_size"), lit(-1)),
        "hour_of_day": coalesce(
            hour_of_day(F.col("epoch_seconds")).cast("int"), lit(-1)
        ),
        "placement": when(placement == "app", 1)
        .when(placement == "site", 2)
        .otherwise(3),
    }
    df = read_table(spark, data_dir, "impressions").select(
        "row_id", *(expr.cast("double").alias(name) for name, expr in features.items())
    )
    categories = find_categorical(df, list(features))
    indexed_df = index_categorical(df, categories)
    return indexed_df.withColumn("n_categorical", lit(len(categories)))


INDEX_CATEGORICAL_SLOTS_SQL = f"""
WITH entries AS (
    SELECT row_id, unnest(range(5)) AS entry, unnest([
        coalesce(bidfloor, 0), coalesce(ad_size[1], 0), coalesce(len(ad_size), -1),
        coalesce({sql.UTC_HOUR}, -1),
        CASE app_or_site WHEN 'app' THEN 1 WHEN 'site' THEN 2 ELSE 3 END
    ]) AS number
    FROM impressions
),
codes AS (
    SELECT entry, number, count(*) OVER (PARTITION BY entry) <= 10 AS is_categorical,
        row_number() OVER (PARTITION BY entry ORDER BY number <> 0, number) - 1 AS code
    FROM (SELECT DISTINCT entry, number FROM entries)
),
vectors AS (
    SELECT row_id, list(IF(is_categorical, code, number) ORDER BY entry) AS v,
        count(*) FILTER (is_categorical)::INT AS n_categorical
    FROM entries JOIN codes USING (entry, number) GROUP BY row_id
)
SELECT row_id, v[1] AS bidfloor, v[2] AS width, v[3] AS size_length, v[4] AS hour_of_day,
    v[5] AS placement, n_categorical
FROM vectors
"""


def bucketize_bidfloor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucketize bid floors at fixed split points and flag those above zero."""
    bidfloor = F.col("bidfloor")
    return read_table(spark, data_dir, "impressions").select(
        "row_id",
        bucketize(bidfloor, BUCKET_SPLITS).alias("bucket"),
        binarize(bidfloor).alias("above_zero"),
    )


BUCKETIZE_BIDFLOOR_SQL = """
SELECT row_id,
    CASE WHEN bidfloor < 0 THEN 0 WHEN bidfloor < 15 THEN 1 WHEN bidfloor >= 15 THEN 2 END
        AS bucket,
    (bidfloor > 0)::INT AS above_zero
FROM impressions
"""


def pca_tag_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten principal components of the tag flags with their explained variance."""
    layout = VectorLayout.assemble([], read_vocabulary(spark, data_dir))
    components = PrincipalComponents.fit(
        load_tagged_impressions(spark, data_dir), layout
    )
    return components.table(spark).withColumnRenamed("entry", "tag")


def pca_project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each cleaned row's vector of category indices onto ten principal components."""
    cleaned = materialize(load_cleaned_history(spark, data_dir))
    index = CategoryIndex.fit(
        cleaned, FEATURE_COLUMNS, read_vocabulary(spark, data_dir)
    )
    encoded = index.encode(cleaned)
    components = PrincipalComponents.fit(encoded, VectorLayout.of_indexes(index))
    return components.project(encoded).select("row_id", *components.names)
