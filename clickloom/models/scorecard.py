"""Additive models whose log-odds are the sum of one category weight per feature.

Both logistic models and naive Bayes have this form, so they share a table schema and a scorer.
Scoring needs no vectors: it is a projection, with joins only for lookups too large to inline.
"""

from collections.abc import Mapping
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, expr, isnotnull, lit, when

from clickloom.defaults import CLICK_THRESHOLD
from clickloom.functions.literals import build_map_lookup
from clickloom.functions.numbers import sigmoid
from clickloom.models.base import ClickModel
from clickloom.operators.categories import FLAG_OFF, FLAG_ON, INTERCEPT, to_category
from clickloom.operators.cleaning import FEATURE_COLUMNS
from clickloom.operators.columns import require_columns
from clickloom.operators.indexing import CategoryIndex
from clickloom.operators.lookups import Lookup, build_feature_lookups, apply_lookups
from clickloom.vocabulary import TagVocabulary

# Log-odds large enough for the sigmoid to saturate to exactly 0 or 1 in double precision.
_SATURATED_MARGIN = 1000.0


class Scorecard(ClickModel):
    """A model stored as a table of ``weight`` values, uniquely keyed by ``(feature, category)``.

    Null and unseen values fall back to the weight of the feature's null category, or 0 if there is
    none. The intercept is stored as the null category of the ``intercept`` feature. ``notes``
    holds training diagnostics.
    """

    def __init__(
        self,
        weights: DataFrame,
        vocabulary: TagVocabulary,
        threshold: float = CLICK_THRESHOLD,
        notes: Mapping[str, Any] | None = None,
    ):
        self.weights = weights
        self.vocabulary = vocabulary
        self.threshold = threshold
        self.notes = dict(notes or {})

    @classmethod
    def from_table(
        cls,
        table: DataFrame,
        vocabulary: TagVocabulary,
        threshold: float = CLICK_THRESHOLD,
    ) -> Self:
        """Import an external weight table, dropping unusable rows and summing duplicates."""
        require_columns(table, ["feature", "category", "weight"])
        feature = col("feature")
        category = col("category")
        is_flag = category.isNull() | category.isin(FLAG_OFF, FLAG_ON)
        is_valid = isnotnull("weight") & (
            feature.isin(*FEATURE_COLUMNS)
            | (vocabulary.knows(feature) & is_flag)
            | ((feature == INTERCEPT) & category.isNull())
        )
        weight = F.sum("weight").cast("double").alias("weight")
        return cls(
            table.where(is_valid).groupBy(feature, category).agg(weight),
            vocabulary,
            threshold,
        )

    @classmethod
    def linear_in_indexes(
        cls,
        index: CategoryIndex,
        coefficients: Mapping[str, float],
        intercept: float,
        threshold: float,
        notes: Mapping[str, Any] | None = None,
    ) -> Self:
        """Build a scorecard that multiplies each feature's category index by its coefficient."""
        coefficient = coalesce(
            build_map_lookup(coefficients, "double")(col("feature")), lit(0.0)
        )
        weight = when(col("feature") == INTERCEPT, intercept).otherwise(
            coefficient * col("value_index")
        )
        return cls(
            index.table.withColumn("weight", weight), index.vocabulary, threshold, notes
        )

    @classmethod
    def constant(cls, index: CategoryIndex, label: int, threshold: float) -> Self:
        """Build a scorecard that predicts ``label`` with probability 1, for single-class data."""
        return cls.linear_in_indexes(
            index, {}, _SATURATED_MARGIN if label else -_SATURATED_MARGIN, threshold
        )

    @cached_property
    def lookups(self) -> dict[str, Lookup]:
        low_cardinality_features = (INTERCEPT, *self.vocabulary)
        return build_feature_lookups(
            self.weights, "weight", FEATURE_COLUMNS, low_cardinality_features
        )

    def with_margin(self, cleaned: DataFrame, output_col: str = "margin") -> DataFrame:
        """Add a column with each row's margin (log-odds), the sum of its weights."""
        lookup_specs = {
            f"_{column}_weight": (self.lookups[column], to_category(cleaned, column))
            for column in FEATURE_COLUMNS
        }
        with_weights = apply_lookups(cleaned, lookup_specs)
        column_margin = expr(" + ".join(lookup_specs))

        # Start from a baseline with all tags absent, then adjust for the few that are present.
        tag_lookups = {tag: self.lookups[tag] for tag in self.vocabulary}
        baseline = self.lookups[INTERCEPT].default + sum(
            lookup[FLAG_OFF] for lookup in tag_lookups.values()
        )
        tag_deltas = {
            tag: lookup[FLAG_ON] - lookup[FLAG_OFF]
            for tag, lookup in tag_lookups.items()
        }
        get_tag_delta = build_map_lookup(tag_deltas, "double")
        tag_and_intercept_margin = aggregate(
            "interests",
            lit(float(baseline)),
            lambda acc, tag: acc + coalesce(get_tag_delta(tag), lit(0.0)),
        )
        return with_weights.select(
            *cleaned.columns,
            (column_margin + tag_and_intercept_margin).alias(output_col),
        )

    def with_probability(self, cleaned: DataFrame) -> DataFrame:
        return self.with_margin(cleaned).withColumn(
            "probability", sigmoid(col("margin"))
        )
