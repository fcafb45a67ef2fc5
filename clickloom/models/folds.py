"""K-fold cross-validation of the main model: fit on k - 1 folds and score the held-out fold."""

from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, posexplode

from clickloom.models import logistic
from clickloom.models.base import TrainingSet
from clickloom.models.packed import PackedDesign
from clickloom.models.scorecard import Scorecard
from clickloom.operators.parallelism import run_concurrently
from clickloom.operators.pinning import materialize
from clickloom.vocabulary import TagVocabulary


class Folds:
    """Cleaned rows with a ``fold`` column. Each fit encodes its rows once for all penalties."""

    def __init__(self, df: DataFrame, training: TrainingSet):
        self._rows = df
        self._training = training

    def held_out_scores(self, fold: int, penalties: Sequence[float]) -> DataFrame:
        """Materialize the held-out ``label`` and ``score`` for each penalty index (``number``)."""
        is_held_out = col("fold") == fold
        training = TrainingSet(
            self._rows.where(~is_held_out), self._training.vocabulary
        )
        held_out_df = self._rows.where(is_held_out)
        margin_cols = [f"margin_{i}" for i in range(len(penalties))]
        for model, name in zip(
            logistic.fit_regularization_path(training, penalties), margin_cols
        ):
            held_out_df = model.with_margin(held_out_df, name)
        scores = posexplode(array(*margin_cols)).alias("number", "score")
        return materialize(held_out_df.select("label", scores))

    def fit(self, penalty: float) -> Scorecard:
        """Fit the model on all folds."""
        return logistic.fit_one_hot_logistic(self._training, penalty)


class _PackedFolds(Folds):
    """Folds that are packed once and reused for every fit and for scoring.

    All folds share one category index, which does not affect the fitted models. Each fit derives
    its observed values and their counts from its own training rows.
    """

    def __init__(
        self, df: DataFrame, training: TrainingSet, n_folds: int, stack: ExitStack
    ):
        super().__init__(df, training)
        self._design = PackedDesign(training)
        fold_sizes = dict(df.groupBy("fold").count().collect())

        def materialize_fold(fold: int) -> DataFrame:
            blocks_df = self._design.pack(df.where(col("fold") == fold))
            fraction = fold_sizes.get(fold, 0) / training.n_rows
            return stack.enter_context(
                training.stored_in_tasks(blocks_df, share=fraction)
            )

        self._blocks = run_concurrently(
            df.sparkSession, materialize_fold, range(n_folds)
        )

    def held_out_scores(self, fold: int, penalties: Sequence[float]) -> DataFrame:
        logistic.require_positive_penalties(penalties)
        train_df = reduce(
            DataFrame.union, self._blocks[:fold] + self._blocks[fold + 1 :]
        )
        design = self._design.for_part(train_df)
        if not design.has_both_classes:
            return super().held_out_scores(fold, penalties)
        searches = logistic.search_penalties(design, train_df, penalties)
        return design.scores(self._blocks[fold], [result for result, _ in searches])

    def fit(self, penalty: float) -> Scorecard:
        blocks_df = reduce(DataFrame.union, self._blocks)
        [(result, notes)] = logistic.search_penalties(
            self._design, blocks_df, [penalty]
        )
        weights_df = self._design.weight_table(blocks_df, result)
        return Scorecard(weights_df, self._training.vocabulary, notes=notes)


@contextmanager
def in_folds(
    cleaned: DataFrame, vocabulary: TagVocabulary, n_folds: int
) -> Iterator[Folds]:
    """Yield folds assigned by split ``bucket`` modulo ``n_folds``, valid in the ``with`` block."""
    df = cleaned.withColumn("fold", col("bucket") % n_folds)
    training = TrainingSet(cleaned, vocabulary)
    with ExitStack() as stack:
        if n_folds > 1 and logistic.should_pack(training):
            yield _PackedFolds(df, training, n_folds, stack)
        else:
            yield Folds(df, training)
