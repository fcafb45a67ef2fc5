"""Test category indexing, feature vectors and PCA against pyspark.ml transformers and NumPy."""

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.ml import Pipeline
from pyspark.ml.feature import (
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
    VectorSlicer,
)

from clickloom.errors import InputError
from clickloom.models.components import PrincipalComponents
from clickloom.operators.indexing import CategoryIndex
from clickloom.operators.vectors import (
    OneHotEncoding,
    VectorLayout,
    find_categorical,
    index_categorical,
)
from clickloom.plans.features import (
    one_hot_feature_vectors,
    pca_project_features,
    pca_tag_components,
)
from clickloom.vocabulary import TagVocabulary
from tests import brute_force, made_up
from tests.compare import assert_same_rows, to_numpy_by_row_id


def test_null_and_unseen_values_share_the_last_index(spark, table, tmp_path):
    train_df = table(
        "x string", [(value,) for value in ("b", "a", "c", "c", None, None, None)]
    )
    CategoryIndex.fit(train_df, ["x"]).save(str(tmp_path))
    test_df = table("x string", [("a",), ("c",), ("zz",), (None,)])
    encoded_df = CategoryIndex.load(spark, str(tmp_path), ["x"]).encode(test_df)
    assert_same_rows(encoded_df, [("a", 1), ("c", 0), ("zz", 3), (None, 3)])


def test_index_breaks_ties_by_string_code_point_order(table):
    df = table("price double, text string", [(2.0, "😀"), (10.0, "Ａ")])
    encoded_df = CategoryIndex.fit(df, df.columns).encode(df)
    assert_same_rows(encoded_df, [(10.0, "Ａ", 0, 0), (2.0, "😀", 1, 1)])


def test_rejects_unseen_label(table):
    index = CategoryIndex.fit(table("label int", [(1,), (1,)]), ["label"])
    assert index.encode(table("label int", [(1,)]), unseen="error").collect() == [
        (1, 0)
    ]
    with pytest.raises(SparkRuntimeException, match="unseen label: 0"):
        index.encode(table("label int", [(0,)]), unseen="error").collect()


def test_indexing_and_scaling_match_spark_ml(history):
    columns = ["os", "app_or_site", "hour_of_day", "ad_size"]
    index_cols = [f"ml_{column}" for column in columns]
    stages = [
        StringIndexer(inputCols=columns, outputCols=index_cols, handleInvalid="keep"),
        VectorAssembler(inputCols=index_cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="scaled", withMean=True),
    ]
    scaled_df = CategoryIndex.fit(history.rows, columns).standardize(history.rows)
    for row in Pipeline(stages=stages).fit(scaled_df).transform(scaled_df).collect():
        assert [row[f"{column}_index"] for column in columns] == list(row.raw)
        assert [row[f"{column}_scaled"] for column in columns] == pytest.approx(
            list(row.scaled)
        )


def test_one_hot_vectors_match_reference(history, plain_history):
    encoding = OneHotEncoding(history.training.index)
    encoded_df = encoding.encode(history.rows, keep=["row_id"])
    vectors = [row.features for row in encoded_df.orderBy("row_id").collect()]
    expected = plain_history.encoder.one_hot(plain_history.rows)
    np.testing.assert_array_equal([vector.toArray() for vector in vectors], expected)
    position_sums = to_numpy_by_row_id(encoding.describe(encoded_df), "position_sum")
    assert list(position_sums) == [vector.indices.sum() for vector in vectors]


def test_one_hot_query_reads_materialized_vectors(spark, history_dir, plain_history):
    files = one_hot_feature_vectors(spark, history_dir).inputFiles()
    stored = spark.read.parquet(*files).orderBy("row_id").collect()
    expected = brute_force.CategoryEncoder(plain_history.rows, made_up.TAGS).one_hot(
        plain_history.rows
    )
    assert [row.features.indices for row in stored] == [
        list(np.flatnonzero(x)) for x in expected
    ]


def test_index_vectors_invert_majority_tag_flag(history, plain_history):
    index = history.training.index
    assert index.inverted_tags() == ["IAB2"]
    vectors_df = VectorLayout.of_indexes(index).with_vector(index.encode(history.rows))
    actual = [row.features.toArray() for row in vectors_df.orderBy("row_id").collect()]
    np.testing.assert_array_equal(
        actual, plain_history.encoder.indexes(plain_history.rows)
    )


def test_layout_slice_matches_vector_slicer(table):
    df = table(
        "price double, width int, interests array<string>",
        [(0.5, 320, ["A", "C", "unknown"]), (None, 0, []), (-1.0, None, ["B"])],
    )
    layout = VectorLayout.assemble(["price", "width"], TagVocabulary(["C", "B", "A"]))
    feature_names = ["A", "price", "C"]
    vectors_df = layout.slice(feature_names).with_vector(
        layout.with_vector(df, "whole"), "sliced"
    )
    slicer = VectorSlicer(inputCol="whole", outputCol="by_ml", names=feature_names)
    result = slicer.transform(vectors_df).collect()
    assert list(result[0].whole) == [0.5, 320, 1, 0, 1]
    assert [list(row.sliced) for row in result] == [list(row.by_ml) for row in result]
    with pytest.raises(InputError, match="height"):
        layout.slice(["height"])


def test_categorical_indexing_matches_vector_indexer(table):
    df = table(
        "ten double, eleven double, no_zero double",
        [(n % 10 - 4.0, n % 11 - 4.0, n % 3 + 1.5) for n in range(60)],
    )
    categorical = find_categorical(df, df.columns)
    assert list(categorical) == ["ten", "no_zero"]
    stages = [
        VectorAssembler(inputCols=df.columns, outputCol="raw"),
        VectorIndexer(inputCol="raw", outputCol="by_ml", maxCategories=10),
    ]
    indexed_df = index_categorical(
        Pipeline(stages=stages).fit(df).transform(df), categorical
    )
    assert all(list(row[:3]) == list(row.by_ml) for row in indexed_df.collect())
    with pytest.raises(SparkRuntimeException, match="unseen ten"):
        index_categorical(
            df.selectExpr("ten + 0.5 AS ten", "no_zero"), categorical
        ).collect()


def test_pca_tag_components_match_numpy(spark, history_dir):
    tag_lists = [
        (row["interests"] or "").split(",") for row in made_up.generate_impressions()
    ]
    flags = np.array(
        [[tag in tags for tag in made_up.TAGS] for tags in tag_lists], dtype=float
    )
    components, variance_ratios = brute_force.components(flags)

    rows = pca_tag_components(spark, history_dir).collect()
    actual = {(row.tag, row.component): row for row in rows}
    loadings = np.array(
        [[actual[tag, n].loading for n in range(1, 11)] for tag in made_up.TAGS]
    )
    assert len(actual) == loadings.size
    np.testing.assert_allclose(np.abs(loadings.T @ components), np.eye(10), atol=1e-8)
    np.testing.assert_allclose(
        [actual["IAB1", n].explained_share for n in range(1, 11)], variance_ratios
    )


def test_pca_projection_of_index_vectors_matches_numpy(
    spark, history_dir, plain_history
):
    x = brute_force.CategoryEncoder(plain_history.rows, made_up.TAGS).indexes(
        plain_history.rows
    )
    expected = x @ brute_force.components(x)[0]
    projected_df = pca_project_features(spark, history_dir)
    actual = to_numpy_by_row_id(projected_df, *projected_df.columns[1:])
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-7
    )


def test_pca_handles_zero_variance_vectors(table):
    layout = VectorLayout.assemble([], TagVocabulary("ABC"))
    df = table("interests array<string>", [(["A"],)] * 7)
    pca = PrincipalComponents.fit(df, layout, k=2)
    np.testing.assert_allclose(pca.loadings.T @ pca.loadings, np.eye(2))
    assert list(pca.explained_shares) == [0, 0]
    with pytest.raises(InputError, match="10 components"):
        PrincipalComponents.fit(df, layout)
