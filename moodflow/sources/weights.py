"""Model weight tables.

Weights are stored one tensor per row: ``name`` ('model.layer.kind'), ``model``,
``shape`` and the values flattened in row-major order. The layers of a model fix
its size (a few tens of thousands of numbers), whatever it is applied to, so the
driver loads it into NumPy and broadcasts it.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEIGHTS_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("shape", T.ArrayType(T.IntegerType())),
    T.StructField("values", T.ArrayType(T.DoubleType())),
])


def read_weights(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WEIGHTS_SCHEMA).parquet(path)


def load_tensors(weights: DataFrame, model: str | None = None) -> dict[str, np.ndarray]:
    """The tensors of one model as NumPy arrays keyed by tensor name."""
    if model is not None:
        weights = weights.filter(F.col("model") == model)
    out = {}
    for row in weights.select("name", "shape", "values").collect():
        arr = np.asarray(row["values"], dtype=np.float64)
        shape = tuple(row["shape"])
        if arr.size != int(np.prod(shape)):
            raise ValueError(f"tensor {row['name']} has {arr.size} values for shape {shape}")
        out[row["name"]] = arr.reshape(shape)
    return out


def tensors_to_rows(tensors: dict[str, np.ndarray], model: str) -> list[tuple]:
    """Tensor dict -> rows in the weight-table layout."""
    return [
        (name, model, [int(d) for d in arr.shape], [float(x) for x in arr.ravel()])
        for name, arr in tensors.items()
    ]
