"""Helpers for running vectorised Python code on size-limited Arrow batches in Spark tasks."""

import io
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path
from uuid import uuid4
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.workspace import write_scratch_file

# Bytes of text processed per slice. Intermediate arrays are tens of times larger.
SLICE_BYTES = 2 << 20

# Per-row overhead added to the text size, so that slices of empty strings are also bounded.
_ROW_BYTES = 256

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 7 << 20

Columns = Sequence[pa.Array | np.ndarray | list]
TextFunction = Callable[[pa.Array], Columns]


def apply_text_udf(
    text: str | Column,
    schema: str,
    init_task: Callable[[], TextFunction],
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply an Arrow UDF to ``text`` and return a struct column with the given ``schema``.

    ``init_task`` runs once per task and returns the function to apply to each slice of texts.
    Only the text is sent to Python; the other columns stay in the JVM.
    """
    prepare_session(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = init_task()
        for texts in batches:
            for row_slice in text_slices(texts, slice_bytes):
                yield _to_record_batch(
                    func(texts[row_slice]), arrow_schema
                ).to_struct_array()

    # Mark as nondeterministic so Spark does not re-evaluate the UDF when filtering on its result.
    return arrow_udf(compute, spark_schema).asNondeterministic()(sanitize_text(text))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column with the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = {
        name: col(temp_col)[name] for name in struct_df.schema[temp_col].dataType.names
    }
    return struct_df.withColumns(fields).drop(temp_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields lists of columns instead of record batches."""
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        ),
        spark_schema,
    )


def sanitize_text(text: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with input columns."""
    return f"_{uuid4().hex}"


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive slices of at most ``slice_bytes``; an oversized text gets its own slice."""
    return bounded_slices(pc.binary_length(texts).to_numpy() + _ROW_BYTES, slice_bytes)


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``, or holding one oversized item."""
    cumulative_sizes = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        limit = cumulative_sizes[start] - sizes[start] + max_size
        stop = max(
            start + 1, int(np.searchsorted(cumulative_sizes, limit, side="right"))
        )
        yield slice(start, stop)
        start = stop


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())
    if not offsets[-1]:
        return np.empty(0, np.uint8), offsets
    _, offset_buffer, data_buffer = values.buffers()
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    start = int(
        np.frombuffer(
            offset_buffer, np.int64 if is_large else np.int32, values.offset + 1
        )[-1]
    )
    return np.frombuffer(data_buffer, np.uint8, offsets[-1], start), offsets


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array that shares memory with ``data``; inverts ``flatten_binary_array``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Map each flattened position to the index of the item that contains it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true at the first position and wherever any key changes."""
    mask = np.ones(len(keys[0]), bool)
    mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return mask


def prepare_session(spark: SparkSession) -> None:
    """Distribute this package to the executors and limit the Arrow batch size.

    The limit saves memory, as several copies of each batch are held off-heap. A user-configured
    batch size is preserved.
    """
    _distribute_package(spark.sparkContext)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


@cache
def _distribute_package(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # Imported from an archive, which spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    context.addPyFile(
        write_scratch_file(SparkSession.active(), ".zip", buffer.getvalue())
    )


def _to_record_batch(columns: Columns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
