"""Estimate input sizes without triggering a Spark job."""

from collections.abc import Iterator
from itertools import accumulate
from urllib.parse import unquote

from pyspark.sql import DataFrame

from tillworks.sources.folders import Folder

# Below this size, a shuffle is cheaper than the extra scans or files needed to avoid it.
LARGE_INPUT_BYTES = 16 * 2**20

# On-disk bytes of purchases that one task can still sort in memory once expanded to line items with all mart columns.
INPUT_BYTES_PER_PARTITION = 4 * 2**20

INITIAL_PARTITIONS_OPTION = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def is_large(rows: DataFrame) -> bool:
    """Return whether a DataFrame's input files exceed ``LARGE_INPUT_BYTES`` in total. Must not affect query results."""
    if rows.isStreaming:
        return False
    return any(
        total_bytes > LARGE_INPUT_BYTES for total_bytes in accumulate(_file_sizes(rows))
    )


def tune_shuffle_partitions(rows: DataFrame) -> None:
    """Scale the session's initial shuffle partition count to the input size; AQE coalesces small partitions.

    With a fixed count, partitions grow with the input until sorts spill to disk. The count is never reduced.
    """
    conf = rows.sparkSession.conf
    required_partitions = sum(_file_sizes(rows)) // INPUT_BYTES_PER_PARTITION
    if required_partitions > int(
        conf.get(INITIAL_PARTITIONS_OPTION, None)
        or conf.get("spark.sql.shuffle.partitions")
    ):
        conf.set(INITIAL_PARTITIONS_OPTION, required_partitions)


def _file_sizes(rows: DataFrame) -> Iterator[int]:
    path_parts = (unquote(uri).rpartition("/") for uri in rows.inputFiles())
    return (
        Folder(rows.sparkSession, parent).size(name) for parent, _, name in path_parts
    )
