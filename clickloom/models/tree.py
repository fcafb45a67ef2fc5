"""A decision tree trained on the principal components of the category indexes."""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Any, Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr

from clickloom.defaults import N_COMPONENTS, SPLIT_SEED, TREE_BINS, TREE_DEPTH
from clickloom.functions.literals import build_map_lookup
from clickloom.models.base import ClickModel, TrainingSet
from clickloom.models.components import PrincipalComponents
from clickloom.operators.indexing import CategoryIndex
from clickloom.operators.pinning import temporarily_stored
from clickloom.operators.vectors import VectorLayout
from clickloom.sources.tables import create_local_dataframe

_RULES_SCHEMA = (
    "node int, parent int, depth int, is_leaf boolean, rule string, split_feature string,"
    " split_threshold double, train_rows bigint, click_share double, gini double, gain double,"
    " feature_importance double"
)


@dataclass(frozen=True)
class Node:
    """A tree node. The root is number 1, and the children of ``n`` are ``2n`` and ``2n + 1``.

    Rows with ``feature <= threshold`` go to the left (first) child. A leaf has no children.
    """

    number: int
    n_rows: int
    click_share: float
    feature: str | None = None
    threshold: float | None = None
    children: tuple["Node", ...] = ()

    @classmethod
    def from_dict(cls, fields: dict[str, Any]) -> Self:
        return cls(
            **(fields | {"children": tuple(map(cls.from_dict, fields["children"]))})
        )

    @property
    def gini(self) -> float:
        return 2 * self.click_share * (1 - self.click_share)

    @property
    def gain(self) -> float | None:
        """The decrease in Gini impurity from this node's split, or ``None`` for a leaf."""
        if not self.children:
            return None
        return (
            self.gini
            - sum(child.gini * child.n_rows for child in self.children) / self.n_rows
        )

    def walk(
        self, path: tuple[str, ...] = ()
    ) -> Iterator[tuple["Node", tuple[str, ...]]]:
        """Yield each node of this subtree in pre-order, along with its decision path."""
        yield self, path
        for child, comparison in zip(self.children, ("<=", ">")):
            yield from child.walk(
                (*path, f"{self.feature} {comparison} {self.threshold}")
            )

    def leaf_sql(self) -> str:
        """Return an SQL expression that evaluates to a row's leaf number."""
        if not self.children:
            return str(self.number)
        left_sql, right_sql = (child.leaf_sql() for child in self.children)
        return f"IF({self.feature} <= {self.threshold}D, {left_sql}, {right_sql})"


class TreeModel(ClickModel):
    """A decision tree that predicts the training click rate of each row's ``leaf``."""

    def __init__(
        self,
        index: CategoryIndex,
        components: PrincipalComponents,
        root: Node,
        threshold: float = 0.5,
    ):
        self.index = index
        self.components = components
        self.root = root
        self.vocabulary = index.vocabulary
        self.threshold = threshold

    def with_probability(self, cleaned: DataFrame) -> DataFrame:
        projected = self.components.project(self.index.encode(cleaned))
        rates = {str(node.number): node.click_share for node, _ in self.root.walk()}
        margin = expr(
            "CASE probability WHEN 0 THEN double('-inf') WHEN 1 THEN double('inf')"
            " ELSE ln(probability / (1 - probability)) END"
        )
        return (
            projected.select(*cleaned.columns, expr(self.root.leaf_sql()).alias("leaf"))
            .withColumn(
                "probability",
                build_map_lookup(rates, "double")(col("leaf").cast("string")),
            )
            .withColumn("margin", margin)
        )

    def feature_importances(self) -> dict[str, float]:
        """Return each component's fraction of the total weighted impurity decrease."""
        gains: Counter[str] = Counter()
        for node, _ in self.root.walk():
            if node.children:
                gains[node.feature] += node.gain * node.n_rows
        return {
            name: gains[name] / (gains.total() or 1) for name in self.components.names
        }

    def rules(self) -> DataFrame:
        """Return one row per node with its decision rule, split and training statistics."""
        importances = self.feature_importances()
        nodes = [
            {
                "node": node.number,
                "parent": node.number // 2 or None,
                "depth": len(path),
                "is_leaf": not node.children,
                "rule": " AND ".join(path) or "TRUE",
                "split_feature": node.feature,
                "split_threshold": node.threshold,
                "train_rows": node.n_rows,
                "click_share": node.click_share,
                "gini": node.gini,
                "gain": node.gain,
                "feature_importance": importances.get(node.feature),
            }
            for node, path in self.root.walk()
        ]
        return create_local_dataframe(
            self.index.table.sparkSession, nodes, _RULES_SCHEMA
        )


def fit_tree(
    training: TrainingSet,
    n_components: int = N_COMPONENTS,
    max_depth: int = TREE_DEPTH,
    max_bins: int = TREE_BINS,
) -> TreeModel:
    """Fit an unweighted decision tree using Gini impurity.

    Spark's classifier prunes sibling leaves that predict the same class, which at a 2% click rate
    leaves only the root. The regressor keeps them and chooses the same splits, because the variance
    of a 0/1 label is half its Gini impurity.
    """
    index = training.index
    with temporarily_stored(
        index.encode(training.rows).drop(*index.columns)
    ) as encoded:
        components = PrincipalComponents.fit(
            encoded, VectorLayout.of_indexes(index), n_components
        )
        if training.only_class is not None:
            root = Node(1, training.n_rows, float(training.only_class))
            return TreeModel(index, components, root)

        projected = components.project(encoded).select("label", *components.names)
        features = array_to_vector(array(*components.names)).alias("features")
        regressor = DecisionTreeRegressor(
            maxDepth=max_depth, maxBins=max_bins, seed=SPLIT_SEED
        )
        with training.stored_in_tasks(projected) as train_df:
            model = regressor.fit(train_df.select(features, "label"))
    return TreeModel(
        index, components, _read_node(model._call_java("rootNode"), components.names)
    )


def _read_node(java_node, names: list[str], node_id: int = 1) -> Node:
    """Recursively convert a JVM tree node, since the Python API does not expose tree nodes."""
    n_rows = java_node.impurityStats().rawCount()
    rate = java_node.prediction()
    if not java_node.numDescendants():
        return Node(node_id, n_rows, rate)
    split = java_node.split()
    children = (
        _read_node(java_node.leftChild(), names, 2 * node_id),
        _read_node(java_node.rightChild(), names, 2 * node_id + 1),
    )
    return Node(
        node_id, n_rows, rate, names[split.featureIndex()], split.threshold(), children
    )
