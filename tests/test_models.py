"""Tests for common classifier behavior, the decision tree, and model persistence."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import vector_to_array
from pyspark.sql.functions import col

from clickloom.errors import InputError
from clickloom.functions.fields import class_weight
from clickloom.models import naive_bayes, persistence
from clickloom.models.base import TrainingSet
from clickloom.models.scorecard import Scorecard
from clickloom.models.selection import CLASSIFIERS
from clickloom.models.spark_format import export_pipeline
from clickloom.models.tree import fit_tree
from clickloom.operators.vectors import VectorLayout
from clickloom.plans import training
from clickloom.plans.inputs import load_cleaned_history, load_served_model
from clickloom.sources.tables import table_path
from tests import brute_force, made_up
from tests.compare import assert_same_rows, to_numpy_by_row_id, data_dir


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_save_load_round_trip_preserves_predictions(spark, history, tmp_path, name):
    model = CLASSIFIERS[name](history.training)
    persistence.save_model(spark, model, str(tmp_path))
    loaded = persistence.load_model(spark, str(tmp_path)).model
    unlabelled_df = history.rows.drop("label")
    before, after = (
        to_numpy_by_row_id(m.score(unlabelled_df), "probability", "prediction")
        for m in (model, loaded)
    )
    np.testing.assert_array_equal(before, after)


@pytest.mark.parametrize("label", [0, 1])
def test_single_class_training_set_always_predicts_that_class(history, label):
    single_class_set = TrainingSet(
        history.rows.where(f"label = {label}"), history.training.vocabulary
    )
    for fit in CLASSIFIERS.values():
        scored_df = fit(single_class_set).score(history.rows)
        assert scored_df.select("probability", "prediction").distinct().collect() == [
            (label, label)
        ]


@pytest.mark.parametrize(
    "query", [training.logistic_onehot, training.decision_tree_pca]
)
def test_holdout_labels_do_not_leak_into_training(spark, history_dir, tmp_path, query):
    flipped_rows = [
        (
            row
            if brute_force.bucket(row["row_id"]) < 80
            else row | {"label": not row["label"]}
        )
        for row in made_up.generate_impressions()
    ]
    flipped_dir = made_up.write_tables(
        tmp_path, made_up.generate_edge_case_tables() | {"impressions": flipped_rows}
    )
    before, after = (
        to_numpy_by_row_id(query(spark, d), "probability")
        for d in (history_dir, flipped_dir)
    )
    np.testing.assert_allclose(before, after, atol=1e-9)


def test_naive_bayes_matches_spark_ml(history):
    index = history.training.index
    vectors_df = VectorLayout.of_indexes(index).with_vector(
        index.encode(history.training.rows)
    )
    expected = NaiveBayes(weightCol="w").fit(
        vectors_df.withColumn("w", class_weight(col("label")))
    )
    assert_same_rows(
        naive_bayes.fit_index_parameters(history.training),
        [
            (
                label,
                feature,
                float(expected.pi[label]),
                float(expected.theta[label, feature_idx]),
            )
            for label in (0, 1)
            for feature_idx, feature in enumerate([*index.columns, *index.vocabulary])
        ],
    )


def test_tree_gini_gain_is_close_to_greedy_reference(spark, history_dir, plain_history):
    scored_df = training.decision_tree_pca(spark, history_dir).where(
        "split_part = 'train'"
    )
    leaf, label, probability, prediction = to_numpy_by_row_id(
        scored_df, "leaf", "label", "probability", "prediction"
    ).T
    leaf_masks = [leaf == leaf_id for leaf_id in np.unique(leaf)]
    assert 8 < len(leaf_masks) <= 32
    for mask in leaf_masks:
        np.testing.assert_allclose(probability[mask], label[mask].mean())
    np.testing.assert_array_equal(prediction, probability > 0.5)

    x = plain_history.encoder.indexes(plain_history.train)
    greedy_gini = brute_force.greedy_tree_weighted_gini(
        x @ brute_force.components(x)[0], label
    )
    tree_gini = sum(brute_force.weighted_gini(label[mask]) for mask in leaf_masks)
    assert brute_force.weighted_gini(label) - tree_gini >= 0.8 * (
        brute_force.weighted_gini(label) - greedy_gini
    )


def test_tree_rules_reproduce_node_row_and_click_counts(history):
    tree = fit_tree(history.training)
    nodes = tree.rules().collect()
    projected_df = tree.components.project(
        tree.index.encode(history.training.rows)
    ).checkpoint()
    row_counts = projected_df.selectExpr(
        *(f"count_if({node.rule})" for node in nodes)
    ).first()
    click_counts = projected_df.selectExpr(
        *(f"count_if(label = 1 AND {node.rule})" for node in nodes)
    ).first()
    assert list(row_counts) == [node.train_rows for node in nodes]
    assert list(click_counts) == pytest.approx(
        [node.train_rows * node.click_share for node in nodes]
    )


def test_exported_nodes_form_valid_binary_tree(spark, history_dir):
    nodes = {
        row.node: row
        for row in training.decision_tree_rules(spark, history_dir).collect()
    }
    for node in nodes.values():
        children = [child for child in nodes.values() if child.parent == node.node]
        assert len(children) == (0 if node.is_leaf else 2)
        assert (
            node.is_leaf
            or sum(child.train_rows for child in children) == node.train_rows
        )
    importances = {
        n.split_feature: n.feature_importance for n in nodes.values() if not n.is_leaf
    }
    assert sum(importances.values()) == pytest.approx(1)
    assert max(node.depth for node in nodes.values()) == 5


def test_save_model_is_atomic(spark, history, tmp_path, monkeypatch):
    negative_model, positive_model = (
        Scorecard.constant(history.training.index, label, 0.5) for label in (0, 1)
    )

    def predict_with_saved_model() -> float:
        model = persistence.load_model(spark, str(tmp_path)).model
        return model.score(history.rows).first().probability

    def raise_connection_error(*_):
        raise OSError("connection lost")

    persistence.save_model(spark, negative_model, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(persistence.storage, "publish_text", raise_connection_error)
        persistence.save_model(spark, positive_model, str(tmp_path))
    assert predict_with_saved_model() == 0
    persistence.save_model(spark, positive_model, str(tmp_path))
    assert predict_with_saved_model() == 1


def test_load_model_rejects_missing_empty_and_unusable_models(spark, tmp_path):
    with pytest.raises(InputError, match="is missing"):
        persistence.load_model(spark, str(tmp_path / "absent"))
    with pytest.raises(InputError, match="is empty"):
        persistence.load_model(spark, str(tmp_path))
    made_up.write_parquet_file(tmp_path / "weights.parquet", "model_weights", [])
    with pytest.raises(InputError, match="is empty"):
        persistence.load_model(spark, str(tmp_path / "weights.parquet"))
    unknown_feature_weights = [
        {"weight_id": 1, "feature": "weather", "category": "rain", "weight": 1.0}
    ]
    made_up.write_parquet_file(
        tmp_path / "foreign.parquet", "model_weights", unknown_feature_weights
    )
    with pytest.raises(InputError, match="no usable weight"):
        persistence.load_model(spark, str(tmp_path / "foreign.parquet"))


def test_load_model_infers_tags_from_standalone_weight_table(spark):
    input_dir = data_dir("sf0.001")
    weights_only_model = persistence.load_model(
        spark, table_path(input_dir, "model_weights")
    ).model
    history_df = load_cleaned_history(spark, input_dir)
    models = weights_only_model, load_served_model(spark, input_dir)
    actual, expected = (
        to_numpy_by_row_id(model.score(history_df), "margin") for model in models
    )
    np.testing.assert_allclose(actual, expected, atol=1e-9)


def test_export_pipeline_uses_builtin_stages_and_only_overwrites_pipelines(
    spark, history, history_dir, tmp_path
):
    model = load_served_model(spark, history_dir)
    path = str(tmp_path / "pipeline")
    export_pipeline(Scorecard.constant(history.training.index, 1, 0.5), path)
    export_pipeline(model, path)
    pipeline = PipelineModel.load(path)
    assert all(
        type(stage).__module__.startswith("pyspark.") for stage in pipeline.stages
    )
    scored_df = pipeline.transform(history.rows)
    scored_df = scored_df.withColumn("margin", vector_to_array(col("rawPrediction"))[1])
    expected = to_numpy_by_row_id(model.score(history.rows), "margin", "prediction")
    np.testing.assert_allclose(
        to_numpy_by_row_id(scored_df, "margin", "prediction"), expected, atol=1e-9
    )
    with pytest.raises(InputError, match="will not replace"):
        export_pipeline(model, str(tmp_path))

    notes_file = tmp_path / "pipeline" / "notes.txt"
    notes_file.write_text("kept beside the model")
    with pytest.raises(InputError, match="will not replace"):
        export_pipeline(model, path)
    assert notes_file.exists()
