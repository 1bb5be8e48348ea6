"""Usable vectors of an embedding table."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows whose vectors have a direction.

    Null, empty and zero vectors and those with null or non-finite components are left out.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    good = F.expr("forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('Infinity'))")
    return rows.where(good & F.expr("exists(embedding, x -> x <> 0)") & F.col("vec_id").isNotNull())


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column whose lists are equally long, as rows of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)
