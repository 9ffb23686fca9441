"""Helpers for running Python UDFs on text with bounded memory."""

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 1 << 20


def iter_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split an array of non-null texts into slices of at most `slice_bytes` bytes plus one text."""
    lengths = pc.binary_length(texts).to_numpy().astype(np.int64) + 1
    slice_ids = (np.cumsum(lengths) - lengths) // slice_bytes
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(texts)]))


def apply_text_udf(
    texts: Column,
    func: Callable[[pa.Array], list],
    return_type: pa.DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to non-null texts. It must return one value per text.

    Spark's batches can be large when texts are long, so `func` is called on one slice at a time.
    """

    def process_batch(batch: pa.Array) -> pa.Array:
        chunks = [
            pa.array(func(batch[rows]), return_type)
            for rows in iter_slices(batch, slice_bytes)
        ]
        return pa.chunked_array(chunks, return_type).combine_chunks()

    return arrow_udf(process_batch, from_arrow_type(return_type))(texts)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model with its class definition, which a plain broadcast pickles by reference."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())
