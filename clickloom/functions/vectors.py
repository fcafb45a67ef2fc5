"""Build sparse ``pyspark.ml`` vectors from array columns.

Spark's built-in conversion only creates dense vectors, but its Parquet reader can deserialise
sparse ones. Rows are therefore written in the ``VectorUDT`` struct layout and read back as vectors.
"""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, lit, struct
from pyspark.sql.types import StructField, StructType

_SPARSE_VECTOR_TYPE = 0


def sparse_vector_struct(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector struct with ``values`` at the strictly ascending ``indices``."""
    return struct(
        lit(_SPARSE_VECTOR_TYPE).cast("tinyint").alias("type"),
        lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )


def indicator_vector_struct(size: int, indices: Column) -> Column:
    """Build a sparse vector struct with ones at the strictly ascending ``indices``."""
    return sparse_vector_struct(size, indices, array_repeat(lit(1.0), F.size(indices)))


def vector_schema(schema: StructType, name: str) -> StructType:
    """Return a read schema that loads the struct column ``name`` as ``VectorUDT``."""
    return StructType(
        [StructField(name, VectorUDT()) if f.name == name else f for f in schema]
    )
