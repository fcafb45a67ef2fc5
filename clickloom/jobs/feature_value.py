"""Feature importance reports: association with clicks and feature ablation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    sqrt,
    when,
)

from clickloom.functions.fields import class_weight
from clickloom.functions.literals import constant
from clickloom.functions.numbers import cross_entropy, safe_divide
from clickloom.models.scorecard import Scorecard
from clickloom.operators.categories import (
    FLAG_OFF,
    FLAG_ON,
    INTERCEPT,
    to_category,
    aggregate_by_category,
)
from clickloom.operators.cleaning import FEATURE_COLUMNS
from clickloom.operators.lookups import apply_lookups
from clickloom.operators.pinning import checkpoint, temporarily_stored
from clickloom.sources.tables import create_local_dataframe
from clickloom.vocabulary import TagVocabulary


def compute_click_association(
    cleaned_df: DataFrame, columns: Sequence[str], vocabulary: TagVocabulary
) -> DataFrame:
    """Compute chi-square and Cramer's V against ``label`` for each column and tag flag.

    Every distinct value, including null, is a category. The input is scanned once, regardless of
    the number of features.
    """
    counts_df = aggregate_by_category(
        cleaned_df, columns, vocabulary, {"n_clicks": col("label")}
    )
    with temporarily_stored(counts_df) as staged_df:
        is_intercept = col("feature") == INTERCEPT
        n_rows, n_clicks = (
            staged_df.where(is_intercept).select("n_rows", "n_clicks").first()
        )
        click_rate = n_clicks / max(n_rows, 1)

        # With a binary label, a category's two cells deviate equally from their expected counts.
        expected = col("n_rows") * click_rate
        chi_term = safe_divide(
            (col("n_clicks") - expected) ** 2, expected * (1 - click_rate)
        )
        n_categories = count_if(col("n_rows") > 0)
        degrees_of_freedom = greatest(n_categories - 1, lit(0)) * int(
            0 < n_clicks < n_rows
        )
        chi_square = when(degrees_of_freedom > 0, F.sum(chi_term)).otherwise(0.0)
        return checkpoint(
            staged_df.where(~is_intercept)
            .groupBy("feature")
            .agg(
                n_categories.alias("n_categories"),
                chi_square.alias("chi_square"),
                degrees_of_freedom.alias("degrees_of_freedom"),
                sqrt(chi_square / max(n_rows, 1)).alias("cramers_v"),
            )
        )


def compute_ablation_losses(cleaned_df: DataFrame, model: Scorecard) -> DataFrame:
    """Compute, per feature, the weighted log loss with its margin contribution set to the mean.

    A loss above ``base_loss`` means the model relies on the feature; a lower loss means the feature
    hurts performance. Rows are scored once, and two aggregations then cover all features.
    """
    lookups = {
        f"_{c}": (model.lookups[c], to_category(cleaned_df, c)) for c in FEATURE_COLUMNS
    }
    scored_df = apply_lookups(model.with_margin(cleaned_df), lookups).select(
        "label",
        "margin",
        array(*lookups).cast("array<double>").alias("of_columns"),
        model.vocabulary.positions_in("interests").alias("tags"),
    )
    features = [*FEATURE_COLUMNS, *model.vocabulary]
    feature_idx = col("number")
    tag_idx = col("number") - len(FEATURE_COLUMNS)
    on_weight, off_weight = (
        get(
            constant(
                [model.lookups[t][flag] for t in model.vocabulary], "array<double>"
            ),
            tag_idx,
        )
        for flag in (FLAG_ON, FLAG_OFF)
    )
    tag_contribution = when(array_contains("tags", tag_idx), on_weight).otherwise(
        off_weight
    )
    contribution = coalesce(get("of_columns", feature_idx), tag_contribution)

    label, margin = col("label"), col("margin")
    row_weight = class_weight(label)
    with temporarily_stored(
        scored_df.withColumn("loss", cross_entropy(margin, label))
    ) as loss_df:
        base_loss = loss_df.agg(
            F.sum(row_weight * col("loss")) / F.sum(row_weight)
        ).first()[0]
        feature_indices = constant(list(range(len(features))), "array<int>")
        exploded_df = loss_df.withColumn("number", explode(feature_indices))
        # Clamp the mean to [min, max] so a constant contribution has no floating-point error.
        mean = least(
            greatest(avg(contribution), F.min(contribution)), F.max(contribution)
        )
        means = dict(exploded_df.groupBy("number").agg(mean).collect())
        means_array = constant(
            [means.get(i) for i in range(len(features))], "array<double>"
        )
        ablated_loss = cross_entropy(
            margin + (get(means_array, feature_idx) - contribution), label
        )
        loss_delta = F.sum(row_weight * (ablated_loss - col("loss"))) / F.sum(
            row_weight
        )
        losses = dict(
            exploded_df.groupBy("number").agg(lit(base_loss) + loss_delta).collect()
        )
    return create_local_dataframe(
        cleaned_df.sparkSession,
        [
            (feature, means.get(i), base_loss, losses.get(i))
            for i, feature in enumerate(features)
        ],
        "feature string, mean_contribution double, base_loss double, ablated_loss double",
    )
