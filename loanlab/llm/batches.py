"""Helpers for applying Python functions to size-limited Arrow batches and summing per-partition count arrays."""

import gc
import pickle
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Intermediate arrays are tens of times larger than the input text, so Arrow batches are processed in slices.
_SLICE_BYTES = 512 << 10
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SEGMENT_LENGTH = 4096
_SEGMENT_SCHEMA = "name string, start int, values binary"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to twice the slice size, unless a limit is already configured.

    Long texts fill Spark's default 64 MB batches, and each task holds several off-heap copies of its batch.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 2 * _SLICE_BYTES)


def iter_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Split an array of strings or lists into size-limited slices. Struct arrays are sized by their first field.

    Values must be non-null. Individual values are never split.
    """
    data = values.field(0) if isinstance(values, pa.StructArray) else values
    lengths = (
        pc.list_value_length(data)
        if isinstance(data, pa.ListArray)
        else pc.binary_length(data)
    ).to_numpy()
    boundaries = np.flatnonzero(np.diff(np.cumsum(lengths) // _SLICE_BYTES)) + 1
    return (
        values[start:end]
        for start, end in zip([0, *boundaries], [*boundaries, len(values)])
        if start < end
    )


def iter_values(batches: Iterable[pa.RecordBatch]) -> Iterator:
    """Yield the values of each batch's first column, converting one slice at a time to Python objects."""
    for batch in batches:
        for values in iter_slices(batch.column(0)):
            yield from values.to_pylist()


class _CloudpickleWrapper:
    """Serialises a broadcast value with cloudpickle so that its code is included, as it is for task closures."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._value),)


def with_computed(
    df: DataFrame,
    input_col: Column,
    ddl: str,
    batch_func: Callable[[pa.Array], Iterable],
) -> DataFrame:
    """Add the columns declared in ``ddl`` using an Arrow UDF. Only ``input_col`` is sent to Python, once per row.

    ``batch_func`` maps a slice of values to a struct array or to one tuple per value. It may capture a model whose size
    is independent of the input. Each worker deserialises it once and reuses it, along with its caches, across tasks.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(ddl)
    arrow_type = to_arrow_type(schema)
    broadcast_func = df.sparkSession.sparkContext.broadcast(
        _CloudpickleWrapper(batch_func)
    )

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers are reused across jobs, so free any model caches left by an earlier job.
        gc.collect()
        for batch in batches:
            for result in map(broadcast_func.value, iter_slices(batch)):
                yield (
                    result
                    if isinstance(result, pa.Array)
                    else pa.array(result, arrow_type)
                )
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic, or Spark would inline and re-evaluate it in every filter on its result.
    udf = F.arrow_udf(process_batches, schema).asNondeterministic()
    struct_col = f"computed_{uuid.uuid4().hex}"
    output_cols = {name: F.col(struct_col)[name] for name in schema.names}
    return (
        df.withColumn(struct_col, udf(input_col))
        .withColumns(output_cols)
        .drop(struct_col)
    )


def as_batch_function(func: Callable[..., tuple]) -> Callable[[pa.Array], list[tuple]]:
    """Wrap a scalar function as a batch function for :func:`with_computed`."""
    return lambda values: [func(value) for value in values.to_pylist()]


def sum_arrays(
    df: DataFrame,
    count_func: Callable[[Iterator[pa.RecordBatch]], Mapping[str, np.ndarray]],
    length: int,
) -> dict[str, np.ndarray]:
    """Apply ``count_func`` to each partition and sum the resulting integer arrays element-wise by name.

    All arrays must have size ``length``. They are shuffled in segments and summed in parallel, so only the totals are
    collected to the driver.
    """

    def to_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, counts in count_func(batches).items():
            starts = range(0, length, _SEGMENT_LENGTH)
            yield _pack_segments(
                {
                    (name, start): counts[start : start + _SEGMENT_LENGTH]
                    for start in starts
                }
            )

    def sum_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[tuple[str, int], np.ndarray] = {}
        for name, start, values in _unpack_segments(batches, length):
            sums[name, start] = sums.get((name, start), 0) + values
        yield _pack_segments(sums)

    limit_arrow_batch_size(df.sparkSession)
    segments_df = df.mapInArrow(to_segments, _SEGMENT_SCHEMA).repartition(
        "name", "start"
    )
    segment_sums = segments_df.mapInArrow(sum_segments, _SEGMENT_SCHEMA).toArrow()
    totals = {
        name: np.zeros(length, np.int64)
        for name in segment_sums["name"].unique().to_pylist()
    }
    for name, start, values in _unpack_segments(segment_sums.to_batches(), length):
        totals[name][start : start + len(values)] = values
    return totals


def _pack_segments(segments: Mapping[tuple[str, int], np.ndarray]) -> pa.RecordBatch:
    """Serialise each segment using the smallest unsigned dtype that fits its counts."""
    packed = [
        values.astype(np.min_scalar_type(values.max())).tobytes()
        for values in segments.values()
    ]
    names = [name for name, _ in segments]
    starts = [start for _, start in segments]
    columns = [
        pa.array(names, pa.string()),
        pa.array(starts, pa.int32()),
        pa.array(packed, pa.binary()),
    ]
    return pa.record_batch(columns, ["name", "start", "values"])


def _unpack_segments(
    batches: Iterable[pa.RecordBatch], length: int
) -> Iterator[tuple[str, int, np.ndarray]]:
    for batch in batches:
        for name, start, packed in zip(*batch.to_pydict().values()):
            itemsize = len(packed) // min(_SEGMENT_LENGTH, length - start)
            yield name, start, np.frombuffer(packed, f"u{itemsize}").astype(np.int64)
