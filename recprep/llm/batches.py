"""Utilities for processing Arrow text batches in Python workers with bounded memory."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 1 << 20

Batches = Iterator[pa.RecordBatch]


def iter_text_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Yield consecutive slices of whole texts, exceeding ``chunk_bytes`` by less than one text."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    boundaries = np.flatnonzero(np.diff(end_offsets // chunk_bytes)) + 1
    for start, stop in pairwise([0, *boundaries.tolist(), len(texts)]):
        yield texts[start:stop]


def with_memory_release(
    func: Callable[[Batches], Batches],
) -> Callable[[Batches], Batches]:
    """Wrap a ``mapInArrow`` function to release unused Arrow memory to the OS after each batch.

    Arrow pools freed memory, and Spark reuses Python workers. Without this, a worker retains its
    peak memory allocation through all later stages.
    """

    def wrapper(batches: Batches) -> Batches:
        pool = pa.default_memory_pool()
        for result in func(batches):
            pool.release_unused()
            yield result
        pool.release_unused()

    return wrapper


def make_text_udf(
    func: Callable[[Any], Any], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func``, typically a NumPy routine, to each text."""
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = (
            list(map(func, chunk.to_pylist())) for chunk in iter_text_chunks(texts)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return arrow_udf(process_batch, data_type)


class WordCache:
    """Size-bounded cache that memoizes an expensive conversion for each distinct word."""

    def __init__(
        self, convert: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ):
        self._convert = convert
        self._most_bytes = max_bytes
        self._words = pa.array([], pa.string())
        self._values = convert(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        while self._words.nbytes + self._values.nbytes > self._most_bytes and len(
            self._words
        ):
            # Evict the newer half, since frequent words tend to be cached early.
            half = len(self._words) // 2
            self._words, self._values = self._words[:half], self._values[:half]
        encoded = words.cast(pa.string()).dictionary_encode()
        cache_indexes = pc.index_in(encoded.dictionary, self._words)
        is_miss = cache_indexes.is_null()
        new_words = encoded.dictionary.filter(is_miss)
        new_indexes = pa.array(
            np.arange(len(new_words), dtype=np.int32) + len(self._words)
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._values = pa.concat_arrays([self._values, self._convert(new_words)])
        values = self._values.take(
            pc.replace_with_mask(cache_indexes, is_miss, new_indexes)
        )
        return values.take(encoded.indices)
