"""Scoring with fitted or fixed weights, vectorised per Arrow batch.

Weights are small and of fixed size, so they are broadcast. The embedding rows of the
convolutional model travel to the blocks of posts that use them.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodflow.operators import nn
from moodflow.operators.blocks import map_with_vectors, numbers
from moodflow.session import ship_package

ARROW_CHUNK_ROWS = 512


def _matrix(col: pa.Array, n: int) -> np.ndarray:
    if n == 0:
        return np.zeros((0, 0))
    values = col.flatten().to_numpy(zero_copy_only=False)
    return np.asarray(values, dtype=np.float64).reshape(n, -1)


def _out_schema(df: DataFrame, keys: Sequence[str], extra: list[T.StructField]) -> T.StructType:
    fields = [df.schema[k] for k in keys]
    return T.StructType(fields + extra)


def mlp_probabilities(spark: SparkSession, df: DataFrame, params: dict, keys: Sequence[str],
                      features: str = "features", activation: str = "tanh") -> DataFrame:
    """(keys..., probability) from pooled features; null features give null."""
    ship_package(spark)
    shared = spark.sparkContext.broadcast(params)
    schema = _out_schema(df, keys, [T.StructField("probability", T.DoubleType())])
    arrow_schema = pa.schema([(f.name, _arrow_type(f.dataType)) for f in schema.fields])

    def score(batches):
        p = shared.value
        for batch in batches:
            n = batch.num_rows
            col = batch.column(features)
            valid = np.asarray(col.is_valid().to_numpy(zero_copy_only=False), dtype=bool)
            prob = np.full(n, np.nan)
            if valid.any():
                x = _matrix(col.filter(pa.array(valid)), int(valid.sum()))
                prob[valid], _ = nn.mlp_forward(p, x, activation=activation)
            arrays = [batch.column(k) for k in keys]
            arrays.append(pa.array(prob, pa.float64(), mask=~valid))
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.select(*keys, features).mapInArrow(score, schema)


def _arrow_type(dt: T.DataType) -> pa.DataType:
    mapping = {T.LongType: pa.int64(), T.IntegerType: pa.int32(), T.StringType: pa.string(),
               T.DoubleType: pa.float64(), T.BooleanType: pa.bool_()}
    for cls, at in mapping.items():
        if isinstance(dt, cls):
            return at
    if isinstance(dt, T.ArrayType) and isinstance(dt.elementType, T.DoubleType):
        return pa.list_(pa.float64())
    raise TypeError(f"no Arrow type for {dt}")


def embedding_matrix(table: DataFrame) -> np.ndarray:
    """The embedding table as a dense (V+2, D) array ordered by token_id, for training.

    The vocabulary comes from the training texts, of which a fit takes a fixed number, so
    the table does not grow with the export.
    """
    rows = table.orderBy("token_id").select("vector").toArrow()["vector"]
    return np.asarray(numbers(rows).flatten()).reshape(len(rows), -1)


def cnn_outputs(spark: SparkSession, df: DataFrame, params: dict, table: DataFrame,
                keys: Sequence[str], output: str = "probability", tokens: str = "token_ids"
                ) -> DataFrame:
    """(keys..., features) or (keys..., probability) from id sequences; a null sequence gives null."""
    shared = spark.sparkContext.broadcast(params)
    dim = params[f"cnn.conv{nn.cnn_widths(params)[0]}.weight"].shape[-1]
    width = params["cnn.out.weight"].shape[1]

    def run(places: np.ndarray, sizes: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        p = shared.value
        forward = nn.conv_pool if output == "features" else nn.cnn_forward
        rows = places.reshape(len(sizes), -1) if len(sizes) else places
        outs = [forward(p, vectors, rows[i:i + ARROW_CHUNK_ROWS])[0] for i in range(0, len(rows), ARROW_CHUNK_ROWS)]
        return np.concatenate(outs) if outs else np.zeros((0, width) if output == "features" else 0)

    kind = T.ArrayType(T.DoubleType()) if output == "features" else T.DoubleType()
    items = table.select(F.col("token_id").alias("item"), "vector")
    return map_with_vectors(df, keys, tokens, items, dim, run, T.StructField(output, kind))


def predicted(probability: str = "probability", threshold: float = 0.5) -> F.Column:
    """1 when the probability is strictly above the threshold, else 0 (null stays null)."""
    return (F.col(probability) > F.lit(threshold)).cast("int")
