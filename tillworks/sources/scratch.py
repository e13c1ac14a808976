"""Intermediate results, stored in the cluster's shared checkpoint directory so that they survive executor loss."""

import os
import re
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillworks.sources.folders import TemporaryFolder

# Keys are random strings, which Snappy, Spark's default codec, can't compress.
COMPRESSION = "zstd"

_scratch_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch scope", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset. It then gets a folder that lasts until Spark ends, inside
    ``$TILLWORKS_LOCAL_DIR`` or else the session's warehouse folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    parent_dir = os.environ.get("TILLWORKS_LOCAL_DIR") or spark.conf.get(
        "spark.sql.warehouse.dir"
    )
    sc.setCheckpointDir(TemporaryFolder(spark, parent_dir).location)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root, for use when the caller specifies no output location."""
    return f"{get_scratch_root(spark)}/tillworks_{uuid4().hex[:16]}"


def create_scratch_folder(spark: SparkSession) -> TemporaryFolder:
    """Create a temporary directory under the scratch root."""
    return TemporaryFolder(spark, get_scratch_root(spark))


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the data this thread materializes within the block on exit. For steps that write their own output."""
    with create_scratch_folder(spark) as folder:
        token = _scratch_scope.set(folder)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


def materialize(
    df: DataFrame, folder: TemporaryFolder | None = None, compression: str = COMPRESSION
) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, so that it is computed only once.

    This truncates lineage, lets each consumer prune independently and gives Spark accurate size statistics. The files
    share the lifetime of ``folder`` if given, otherwise the enclosing :func:`scratch_scope`, otherwise the session.
    """
    folder = folder or _scratch_scope.get() or create_scratch_folder(df.sparkSession)
    path = folder.path(uuid4().hex)
    df.write.parquet(path, compression=compression)
    return folder.spark.read.schema(df.schema).parquet(path)
