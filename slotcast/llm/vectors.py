"""Helpers for validating embedding DataFrames and converting blocks of embeddings to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def has_integer_embeddings(vectors: DataFrame) -> bool:
    return isinstance(vectors.schema["embedding"].dataType.elementType, IntegralType)


def select_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding``, dropping rows with nulls or non-finite components.

    The valid rows are deduplicated by id, keeping the greatest vector.
    """
    element_type = "long" if has_integer_embeddings(vectors) else "double"
    typed_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"CAST(embedding AS array<{element_type}>) AS embedding",
    )
    valid_df = typed_df.where(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('infinity'))"
    )
    return valid_df.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def to_padded_matrix(embeddings: pa.ListArray) -> np.ndarray:
    """Return a matrix with one row per embedding, zero-padding the shorter ones."""
    lengths = embeddings.value_lengths().to_numpy()
    values = embeddings.flatten().to_numpy()
    matrix = np.zeros((len(embeddings), lengths.max(initial=1)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
