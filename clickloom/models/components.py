"""Principal component analysis (PCA) of feature vectors."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_repeat, get, lit, zip_with

from clickloom.defaults import N_COMPONENTS
from clickloom.errors import InputError
from clickloom.functions.literals import constant
from clickloom.operators.vectors import VectorLayout


@dataclass(frozen=True)
class PrincipalComponents:
    """Principal components in descending order of explained variance.

    ``loadings`` has one row per layout entry and one unit-length column per component.
    """

    layout: VectorLayout
    loadings: np.ndarray
    explained_shares: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, layout: VectorLayout, k: int = N_COMPONENTS) -> Self:
        n_features = len(layout.names)
        if n_features < k:
            raise InputError(
                f"{k} components need as many vector entries, not {n_features}"
            )
        variances, eigenvectors = np.linalg.eigh(_covariance(df, layout))
        variances = np.maximum(variances[::-1], 0.0)
        loadings = eigenvectors[:, ::-1][:, :k]
        # Eigenvector signs are arbitrary. Make the largest entry positive for reproducibility.
        signs = np.sign(loadings[np.abs(loadings).argmax(axis=0), np.arange(k)])
        return cls(layout, loadings * signs, variances[:k] / (variances.sum() or 1.0))

    @property
    def names(self) -> list[str]:
        return [f"pc{i + 1}" for i in range(len(self.explained_shares))]

    def project(self, df: DataFrame) -> DataFrame:
        """Add ``pc1``, ``pc2``, etc. by projecting the uncentred vector onto each component."""
        loadings = constant(self.loadings.tolist(), "array<array<double>>")
        flag_projection = aggregate(
            self.layout.flag_places(),
            array_repeat(lit(0.0), len(self.names)),
            lambda acc, index: zip_with(acc, get(loadings, index), lambda a, b: a + b),
        )
        numeric_indices = self.layout.number_places()
        projections = []
        for i, (name, loading) in enumerate(zip(self.names, self.loadings.T.tolist())):
            terms = [
                f"coalesce({column}, 0) * {loading[j]}D"
                for column, j in numeric_indices.items()
            ]
            projections.append(f"{' + '.join([f'_flags[{i}]', *terms])} AS {name}")
        return df.withColumn("_flags", flag_projection).selectExpr(
            "* EXCEPT (_flags)", *projections
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return ``loading`` and ``explained_share`` for each ``component`` and ``entry``."""
        n_features, k = self.loadings.shape
        columns = {
            "component": np.repeat(np.arange(1, k + 1, dtype=np.int32), n_features),
            "entry": list(self.layout.names) * k,
            "loading": self.loadings.T.ravel(),
            "explained_share": np.repeat(self.explained_shares, n_features),
        }
        return spark.createDataFrame(pa.table(columns))


def _covariance(df: DataFrame, layout: VectorLayout) -> np.ndarray:
    """Compute the sample covariance matrix of the feature vectors in a single pass.

    Each task computes its partition's Gram matrix, with a 1 appended to each vector so that the
    matrix also holds the column sums and row count. Spark then sums the matrices element-wise.
    """
    width = len(layout.names) + 1
    numeric_indices = layout.number_places()

    def compute_gram_matrix(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((width, width))
        for batch in batches:
            vectors = np.zeros((batch.num_rows, width))
            flags = batch.column("flags")
            vectors[
                flags.value_parent_indices().to_numpy(), flags.flatten().to_numpy()
            ] = 1.0
            for name, index in numeric_indices.items():
                vectors[:, index] = batch.column(name).fill_null(0).to_numpy()
            vectors[:, -1] = 1.0
            gram += vectors.T @ vectors
        flat_indices = np.flatnonzero(np.triu(gram))
        yield pa.record_batch(
            {"cell": flat_indices, "product": gram.ravel()[flat_indices]}
        )

    sparse_df = df.select(layout.flag_places().alias("flags"), *numeric_indices)
    partial_df = sparse_df.mapInArrow(
        compute_gram_matrix, "cell bigint, product double"
    )
    flat_indices, sums = partial_df.groupBy("cell").sum("product").toArrow().columns

    upper = np.zeros((width, width))
    upper.flat[flat_indices.to_numpy()] = sums.to_numpy()
    gram = upper + np.triu(upper, 1).T
    n_rows, column_sums = gram[-1, -1], gram[-1, :-1]
    if n_rows < 2:
        return np.zeros((width - 1, width - 1))
    return (gram[:-1, :-1] - np.outer(column_sums, column_sums / n_rows)) / (n_rows - 1)
