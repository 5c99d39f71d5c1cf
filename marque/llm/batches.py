"""Run vectorized functions over a text column in slices, so memory use does not depend on Spark's batch size."""

from collections.abc import Callable, Iterator
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from marque.llm.columns import text_or_empty
from marque.plans.joins import unique_column_name

SLICE_BYTES = 1 << 20

Tool = TypeVar("Tool")


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def count_per_segment(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each segment."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = counts_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_python_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def get_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, along with the value offsets."""
    _, offset_buffer, data = (binary := values.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and value offsets."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        word_lists.offsets.to_numpy().astype(np.int64),
    )


def slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``limit`` bytes or list elements. An oversized value gets its own slice."""
    is_list = pa.types.is_list(values.type)
    offsets = (
        values.offsets.to_numpy().astype(np.int64)
        if is_list
        else get_byte_buffer(values)[1]
    )
    start = 0
    while start < len(values):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield values[start:end]
        start = end


def cache_per_worker(
    spark: SparkSession, factory: Callable[[], Tool]
) -> Callable[[], Tool]:
    """Return a getter that calls ``factory`` lazily and caches the result across consecutive tasks in a worker.

    A worker keeps its own copy of a broadcast value while its tasks use it. Eviction only costs a rebuild.
    """
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> Tool:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create


def with_batch_results(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], dict],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute``, which maps a slice of ``source`` to a dict of columns.

    Only ``source`` is sent to the Python workers, and no shuffle is needed.
    """
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(result_type))

    def to_arrow(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    @F.arrow_udf(result_type)
    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for columns in map(compute, slices(batch, limit)):
                yield pa.StructArray.from_arrays(
                    [to_arrow(columns[f.name], f.type) for f in fields], fields=fields
                )
                # Arrow's pool would otherwise retain the slice's freed memory, even while the worker is idle.
                pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not evaluate it again for a filter on its result.
    udf = compute_batches.asNondeterministic()
    temp_col = unique_column_name(df, "result")
    return (
        df.withColumn(temp_col, udf(source))
        .withColumns({n: F.col(temp_col)[n] for n in result_type.names})
        .drop(temp_col)
    )


def with_text_results(
    docs: DataFrame,
    compute: Callable[[pa.Array], dict],
    schema: str,
    limit: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``with_batch_results`` to the ``text`` column, treating nulls as empty strings."""
    return with_batch_results(docs, text_or_empty("text"), compute, schema, limit)
