"""Helpers for computing columns from text in Arrow batches and adding them to DataFrames with arbitrary schemas."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.types import DataType

# A task's working memory is a small multiple of this or of its longest text, whichever is larger.
SLICE_BYTES = 1 << 20
SLICE_ROWS = 2_048

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB instead of the default 64 MB, unless the session already sets a limit.

    The JVM and the Python worker each hold several copies of a batch. Batch size does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, 4 * SLICE_BYTES)


def slices(texts: pa.Array, max_rows: int = SLICE_ROWS) -> Iterator[slice]:
    """Split a batch into row slices of about `SLICE_BYTES`. A longer text is kept whole in its own slice."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    start = 0
    while start < len(texts):
        byte_limit_stop = int(
            np.searchsorted(
                end_offsets,
                (end_offsets[start - 1] if start else 0) + SLICE_BYTES,
                side="right",
            )
        )
        stop = min(max(byte_limit_stop, start + 1), start + max_rows)
        yield slice(start, stop)
        start = stop


def map_text_batches(
    text_col: Column | str,
    func: Callable[[pa.Array], pa.Array],
    return_type: DataType | str,
    max_rows: int = SLICE_ROWS,
) -> Column:
    """Return a column computed by applying `func` to each slice of texts. Nulls are passed as empty strings."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slices(texts, max_rows):
                yield func(texts[row_slice].fill_null(""))

    return nondeterministic_arrow_udf(process_batches, return_type)(text_col)


def nondeterministic_arrow_udf(
    func: Callable, return_type: DataType | str
) -> Callable[..., Column]:
    """Create a nondeterministic Arrow UDF, so the optimiser cannot inline it into a later filter and run it twice."""
    return arrow_udf(func, return_type).asNondeterministic()


def record(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return `candidate`, prefixed with underscores as needed to avoid colliding with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, overwriting any existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)
