"""Helpers for running Python functions over text on the executors, in slices of bounded size.

Text is sanitized before it reaches Python: nulls become empty strings and invalid UTF-8 sequences become U+FFFD.
"""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from tillworks.sources.scratch import create_scratch_folder

# Bytes of text a task processes at a time. Splitting text into words uses about 20x its size in memory.
SLICE_BYTES = 2**21

_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this library importable on the executors, even if it isn't installed there."""
    sc = spark.sparkContext
    if sc in _contexts_with_package:
        return
    package_dir = Path(__file__).parents[1]
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for source_path in package_dir.rglob("*.py"):
                archive.writestr(
                    source_path.relative_to(package_dir.parent).as_posix(),
                    source_path.read_bytes(),
                )
        folder = create_scratch_folder(spark)
        folder.create_bytes("tillworks_sources.zip", buffer.getvalue())
        sc.addPyFile(folder.path("tillworks_sources.zip"))
    _contexts_with_package.add(sc)


def apply_text_udf(
    spark: SparkSession, func: Callable, result_type: str, text_col: str = "text"
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, producing one value per row.

    ``func`` takes a slice of texts as an Arrow array and returns a sequence of values.
    """
    ship_package(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def process_slices(texts: pa.Array) -> pa.Array:
        results = (
            func(texts[span].cast(pa.string())) for span in _compute_slices(texts)
        )
        return pa.concat_arrays([pa.array(result, arrow_type) for result in results])

    return process_slices(_sanitize_utf8(text_col))


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with batches sliced to bound the size of their ``text`` column."""
    ship_package(df.sparkSession)

    def process_slices(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        return func(
            batch[span] for batch in batches for span in _compute_slices(batch["text"])
        )

    return df.withColumn("text", _sanitize_utf8("text")).mapInArrow(
        process_slices, schema
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()


def _sanitize_utf8(text_col: str) -> Column:
    return make_valid_utf8(coalesce(text_col, lit("")))


def _compute_slices(texts: pa.Array) -> list[slice]:
    """Return slices of consecutive texts that start in the same ``SLICE_BYTES`` block. Texts are never split."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    boundaries = (
        np.flatnonzero(np.diff((sizes.cumsum() - sizes) // SLICE_BYTES)) + 1
    ).tolist()
    return list(map(slice, [0, *boundaries], [*boundaries, len(texts)]))
